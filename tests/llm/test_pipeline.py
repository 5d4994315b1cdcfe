import random
from collections import Counter

import duckdb
import pytest

import corpus_pipeline
from tests.llm.support import collect_row_counts, create_corpus_df, random_text
from tests.support import losing_shuffles_and_caches
from understudy.llm import queries, queries_sql
from understudy.llm.staging import materialise_result

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def run_stages(spark, docs_df, data_dir):
    return {
        name: (docs_df := materialise_result(stage(spark, docs_df, data_dir)))
        for name, stage in corpus_pipeline.STAGES
    }


def test_each_stage_transforms_previous_stage_output(spark, frame, tmp_path):
    rng = random.Random(0)
    # Synthetic texts: the first 100 are clean, and the next 20 are deliberately corrupted.
    texts = [random_text(rng, 200) for _ in range(100)] + [
        random_text(rng, 200).replace(" ", "### ") for _ in range(20)
    ]
    texts += [
        texts[0],
        f"{texts[1]}\n{random_text(rng, 200)}",
        f"new start {texts[2]} new end",
    ]
    texts += [random_text(rng, 20_000), None, ""]
    rows = [
        (doc_id, text, None, "rare" if doc_id % 10 == 5 else "hot", len(text or ""))
        for doc_id, text in enumerate(texts)
    ]
    docs_df = create_corpus_df(
        spark, [*rows, rows[3], (None, random_text(rng, 200), None, None, None)], SCHEMA
    )
    labels_df = frame(
        "doc_id bigint, quality int, toxic int",
        *((doc_id, int(doc_id < 100), 0) for doc_id in range(0, 120, 2)),
    )
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))

    *stage_dfs, packed_df = run_stages(spark, docs_df, str(tmp_path)).values()
    assert all(df.dtypes == docs_df.dtypes for df in stage_dfs)
    after_quality, after_line_dedup, after_doc_dedup, after_mixing = (
        Counter(row.doc_id for row in df.collect()) for df in stage_dfs
    )
    assert after_quality == Counter([*range(100), *range(120, 126), 3, None])
    assert after_quality - after_line_dedup == {120: 1}
    assert collect_row_counts(stage_dfs[1].where("doc_id = 121"), "n_chars") == {
        (len(texts[121].split("\n")[1]),): 1
    }
    assert after_line_dedup - after_doc_dedup == {122: 1, 3: 1}
    assert after_mixing[5] > 1 and set(after_mixing) < set(after_doc_dedup)
    assert (
        Counter(row.doc_id for row in packed_df.where("piece = 0").collect())
        == after_mixing
    )


def test_all_stages_handle_empty_input(spark, tables):
    assert not any(
        df.count()
        for df in run_stages(
            spark, create_corpus_df(spark, [], SCHEMA), tables
        ).values()
    )


def test_run_packs_most_documents_into_full_sequences(spark, tables):
    chunks = corpus_pipeline.run(spark, tables).collect()
    assert (
        len({row.doc_id for row in chunks})
        > 0.6 * queries.documents(spark, tables).count()
    )
    assert sum(row.length for row in chunks) > 0.97 * 2048 * len(
        {row.sequence_id for row in chunks}
    )


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.embedding_groups, queries_sql.COSINE_GROUPS),
        (queries.similar_documents, queries_sql.SHINGLE_GROUPS),
    ],
    ids=["embedding_groups", "similar_documents"],
)
def test_query_matches_reference_sql(spark, tables, query, sql):
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings"):
            connection.read_parquet(f"{tables}/{name}.parquet").create_view(name)
        assert collect_row_counts(query(spark, tables), "*") == Counter(
            connection.sql(sql).fetchall()
        )


@pytest.mark.parametrize(
    "name",
    ["repeated_passages", "similar_documents", "deduplicated_lines", "packed_pieces"],
)
def test_results_are_unchanged_after_shuffle_and_cache_loss(spark, tables, name):
    query = getattr(queries, name)
    with losing_shuffles_and_caches(spark):
        recovered_counts = collect_row_counts(query(spark, tables), "*")
    assert recovered_counts == collect_row_counts(query(spark, tables), "*")
