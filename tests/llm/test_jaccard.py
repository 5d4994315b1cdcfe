import random
from collections import Counter

import pytest

from tests.llm.support import (
    collect_row_counts,
    create_corpus_df,
    apply_random_edits,
    brute_force_components,
    random_text,
    min_group_id,
)
from understudy.llm.jaccard import drop_near_duplicates, group_similar

COLUMNS = "doc_id", "n_shingles", "component_id", "component_size"


def brute_force_jaccard_groups(rows, threshold_percent, shingle_words):
    def build_shingles(text):
        words = (text or "").encode().lower().split()
        return {
            tuple(words[i : i + shingle_words])
            for i in range(max(len(words) - shingle_words + 1, bool(words)))
        }

    shingle_sets = [build_shingles(text) for _, text in rows]

    def is_similar(left, right):
        overlap = len(shingle_sets[left] & shingle_sets[right])
        return overlap and 100 * overlap >= threshold_percent * (
            len(shingle_sets[left]) + len(shingle_sets[right]) - overlap
        )

    grouped = zip(rows, shingle_sets, brute_force_components(len(rows), is_similar))
    return Counter(
        (row[0], len(shingles), min_group_id(rows, component), len(component))
        for row, shingles, component in grouped
    )


def make_near_duplicate_rows(seed):
    """Generate borderline near-duplicates, transitive chains, small-vocabulary texts and texts sharing a passage."""
    rng = random.Random(seed)
    original, shared_passage, chain_text = (
        random_text(rng, 150),
        random_text(rng, 40),
        random_text(rng, 100),
    )
    texts = [apply_random_edits(rng, original, rng.randrange(9)) for _ in range(120)]
    texts += [chain_text := apply_random_edits(rng, chain_text, 2) for _ in range(60)]
    texts += [
        f"{shared_passage} {random_text(rng, rng.randrange(12))}" for _ in range(50)
    ]
    texts += [random_text(rng, rng.randrange(1, 40), vocabulary=2) for _ in range(80)]
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize(("percent", "width"), [(85, 4), (50, 1)])
def test_components_match_brute_force(spark, percent, width):
    long_text = random_text(random.Random(0), 60_000, 10**9)
    edge_cases = [
        None,
        "",
        " \n",
        "One",
        "oNE ",
        "É",
        "é",
        "one two",
        "one two",
        long_text,
        f"{long_text} end",
    ]
    rows = [
        *make_near_duplicate_rows(percent),
        *enumerate(edge_cases, 1_000),
        (None, "one"),
        (None, "alone"),
        (5, "twin"),
        (5, "twin"),
    ]
    result_df = group_similar(create_corpus_df(spark, rows), percent / 100, width)
    assert collect_row_counts(result_df, *COLUMNS) == brute_force_jaccard_groups(
        rows, percent, width
    )


def test_sharding_does_not_change_components(spark, tiny_shards):
    rows = make_near_duplicate_rows(7)
    assert collect_row_counts(
        group_similar(create_corpus_df(spark, rows)), *COLUMNS
    ) == brute_force_jaccard_groups(rows, 80, 5)


def test_keeps_one_row_per_component_with_inclusive_threshold(spark):
    words = [f"w{i}" for i in range(14)]
    rows = [
        (4, " ".join(words)),
        (2, " ".join(words[:12])),
        (3, " ".join(words[5:])),
        (7, None),
        (8, None),
    ]
    docs = create_corpus_df(spark, [*rows, (9, "twin"), (9, "twin"), (None, "twin")])
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [2, 3, 7, 8, 9]


def test_empty_input_returns_empty_result(spark):
    assert group_similar(create_corpus_df(spark, [])).collect() == []
