import random

import pytest

from tests.llm.support import collect_row_counts, create_corpus_df, random_text
from understudy.llm.cli import main

DOCUMENTS_SCHEMA = "doc_id bigint, text string, source string"


@pytest.fixture
def run(spark, tmp_path, monkeypatch):
    """Return a helper that runs a CLI job on a table in ``tmp_path`` and reads its output, named after the job."""
    monkeypatch.setattr("understudy.llm.cli.build_session", lambda: spark)

    def run_job(job, source, *options):
        main([job, str(tmp_path / source), str(tmp_path / job), *map(str, options)])
        return spark.read.parquet(str(tmp_path / job))

    return run_job


def test_jobs_chain_from_raw_documents_to_sequences(spark, tmp_path, run):
    # The password is a dummy value.
    texts = ["one two three", "One  two three", "MIT License password=abcdefghijklmnop"]
    create_corpus_df(
        spark,
        [(doc_id, text, "web") for doc_id, text in enumerate(texts)],
        DOCUMENTS_SCHEMA,
    ).write.parquet(f"{tmp_path}/raw")
    run("redact-secrets", "raw")
    deduplicated_df = run("drop-near-copies", "redact-secrets")
    assert set(collect_row_counts(deduplicated_df, "doc_id", "text")) == {
        (0, "one two three"),
        (2, "MIT License [assign]"),
    }
    assert set(
        collect_row_counts(run("scan-licenses", "drop-near-copies"), "doc_id", "labels")
    ) == {(0, ()), (2, ("mit",))}
    sampled_rows = run("mix", "drop-near-copies", "--budget", 2).collect()
    assert sorted(row.doc_id for row in sampled_rows) == [0, 0, 2, 2]
    lengths = [
        len(row.ids) // 4 for row in run("pack", "mix", "--capacity", 8).collect()
    ]
    assert max(lengths) <= 8 and sum(lengths) == sum(
        row.n_tokens for row in sampled_rows
    )


def test_options_are_passed_to_text_operators(spark, tmp_path, run):
    line = random_text(random.Random(0), 8)
    create_corpus_df(
        spark, [(0, f"{line} a\nend"), (1, f"{line} b\nend")]
    ).write.parquet(f"{tmp_path}/raw")
    create_corpus_df(spark, [(0, 3), (1, 3)], "doc_id bigint, grade int").write.parquet(
        f"{tmp_path}/rated"
    )
    assert set(
        collect_row_counts(
            run("remove-lines", "raw", "--max-edits", 0), "removed_lines"
        )
    ) == {((),), ((1,),)}
    assert set(
        collect_row_counts(
            run("remove-passages", "raw", "--min-bytes", 20), "kept_bytes"
        )
    ) == {(b"a\nend",), (b"b\nend",)}
    assert run(
        "drop-low-grades", "raw", "--ratings", tmp_path / "rated", "--min-grade", 4
    ).isEmpty()


def test_embedding_jobs_group_vectors_and_find_neighbours(spark, tmp_path, run):
    vectors = [(0, [1.0, 0.0]), (1, [2.0, 0.1]), (2, [0.0, 1.0])]
    create_corpus_df(
        spark, vectors, "vec_id bigint, embedding array<double>"
    ).write.parquet(f"{tmp_path}/vectors")
    assert set(
        collect_row_counts(run("group-vectors", "vectors"), "vec_id", "component_id")
    ) == {(0, 0), (1, 0), (2, 2)}
    neighbours_df = run(
        "find-neighbours", "vectors", "--queries", tmp_path / "vectors", "-k", 1
    )
    assert set(collect_row_counts(neighbours_df, "query_id", "vec_id")) == {
        (0, 1),
        (1, 0),
        (2, 1),
    }


def test_fails_fast_if_output_path_exists(tmp_path, run, capsys):
    (tmp_path / "pack").mkdir()
    with pytest.raises(SystemExit):
        run("pack", "absent")
    assert "already exists" in capsys.readouterr().err
