import random
from collections import Counter
from math import log

import pytest
from pyspark.sql.functions import length

from tests.llm.support import collect_row_counts, create_corpus_df
from understudy.llm import queries
from understudy.llm.mixing import Mixture, mix_sources

SCHEMA = "doc_id bigint, text string, source string"
SOURCE_TOKEN_COUNTS = [1_000_000, 50_000, 50_000, 2_000]


def compute_weights(exponent, token_counts=SOURCE_TOKEN_COUNTS):
    return [
        n_tokens**exponent / sum(count**exponent for count in token_counts)
        for n_tokens in token_counts
    ]


def entropy(weights):
    return -sum(weight * log(weight) for weight in weights)


def make_skewed_rows():
    rng = random.Random(0)
    sources = ["hot"] * 600 + ["warm"] * 120 + [None] * 40 + ["rare"] * 25
    return [
        (doc_id, "x" * rng.randrange(60), source)
        for doc_id, source in enumerate(sources)
    ]


def test_exponent_meets_target_entropy():
    weights = compute_weights(
        Mixture(evenness=0.8, max_epochs=1_000).exponent(Counter(SOURCE_TOKEN_COUNTS))
    )
    assert entropy(weights) == pytest.approx(
        0.2 * entropy(compute_weights(1)) + 0.8 * log(4)
    )


def test_max_epochs_is_enforced_and_balanced_corpus_is_not_reweighted():
    weights = compute_weights(
        Mixture(evenness=1, max_epochs=3, budget=2).exponent(
            Counter(SOURCE_TOKEN_COUNTS)
        )
    )
    assert weights[-1] * 2 * sum(SOURCE_TOKEN_COUNTS) / SOURCE_TOKEN_COUNTS[
        -1
    ] == pytest.approx(3)
    assert (
        Mixture().exponent({100: 5})
        == Mixture().exponent({})
        == Mixture(evenness=0).exponent({1: 1, 9: 1})
        == 1
    )
    with pytest.raises(ValueError, match="budget"):
        Mixture(budget=5, max_epochs=4)


def test_each_source_is_sampled_uniformly_to_its_token_budget(spark, tiny_shards):
    rows = make_skewed_rows()
    sampled_rows = mix_sources(
        create_corpus_df(spark, rows, SCHEMA), Mixture(evenness=0.9), length("text")
    ).collect()
    token_counts = Counter()
    for _, text, source in rows:
        token_counts[source] += len(text) + 1
    for source, weight in zip(
        token_counts, compute_weights(sampled_rows[0].exponent, token_counts.values())
    ):
        source_rows, budget = [
            row for row in sampled_rows if row.source == source
        ], weight * token_counts.total()
        assert source_rows[0].weight == pytest.approx(weight)
        for fraction in (0.25, 1):
            assert sum(
                row.n_tokens for row in source_rows if row.position < fraction
            ) == pytest.approx(fraction * budget, abs=31)
        samples_per_doc = Counter(row.doc_id for row in source_rows)
        sample_counts = [
            samples_per_doc[doc_id]
            for doc_id, _, doc_source in rows
            if doc_source == source
        ]
        assert max(sample_counts) - min(sample_counts) <= 1 and max(sample_counts) <= 4
    assert len({(row.doc_id, row.epoch) for row in sampled_rows}) == len(sampled_rows)
    rare_samples = sorted(
        (row.position, row.doc_id) for row in sampled_rows if row.source == "rare"
    )
    assert [doc_id for _, doc_id in rare_samples[:25]] != [
        doc_id for _, doc_id in rare_samples[25:50]
    ]


def test_sampling_depends_on_seed_but_not_partitioning(spark):
    docs = create_corpus_df(spark, make_skewed_rows(), SCHEMA)
    baseline, repartitioned, reseeded = (
        collect_row_counts(
            mix_sources(df, Mixture(seed=seed), length("text")),
            "doc_id",
            "epoch",
            "position",
        )
        for df, seed in [(docs, 0), (docs.repartition(7), 0), (docs, 1)]
    )
    assert baseline == repartitioned != reseeded


def test_samples_edge_case_rows_and_handles_empty_input(spark):
    rows = [
        (None, None, None),
        (1, "", None),
        (2, "twin", None),
        (2, "twin", None),
        (2, "word " * 50_000, None),
    ]
    upsampled_df = mix_sources(create_corpus_df(spark, rows, SCHEMA), Mixture(budget=2))
    assert collect_row_counts(
        upsampled_df, "doc_id", "text", "source", "block"
    ) == Counter((*row, "extra") for row in rows * 2)
    assert mix_sources(create_corpus_df(spark, [], SCHEMA)).collect() == []


def test_query_preserves_total_token_count(spark, tables):
    sources_df = queries.documents(spark, tables).select("doc_id", "source")
    chunks_df = queries.packed_pieces(spark, tables).join(sources_df, "doc_id")
    token_counts = dict(chunks_df.groupBy("source").sum("length").collect())
    sampled_rows = queries.source_mixture(spark, tables).collect()
    target_entropy = 0.2 * entropy(
        compute_weights(1, token_counts.values())
    ) + 0.8 * log(len(token_counts))
    assert sum(row.n_tokens for row in sampled_rows) == pytest.approx(
        sum(token_counts.values()), rel=0.05
    )
    assert entropy(
        {row.source: row.weight for row in sampled_rows}.values()
    ) == pytest.approx(target_entropy)
