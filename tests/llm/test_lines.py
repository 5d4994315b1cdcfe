import random
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.support import (
    collect_row_counts,
    create_corpus_df,
    apply_random_edits,
    random_text,
)
from understudy.llm import queries
from understudy.llm.lines import remove_repeated_lines, within_edit_distance


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for left_token in left:
        prev_row, row = row, [row[0] + 1]
        for index, right_token in enumerate(right):
            row.append(
                min(
                    prev_row[index] + (left_token != right_token),
                    prev_row[index + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def brute_force_line_dedup(rows, max_edits, min_words):
    """Yield (id, deduplicated text, removed line numbers) per document. Rows must be sorted by id, with unique ids."""
    seen_lines = []
    for doc_id, text in rows:
        kept_lines, removed_indices = [], []
        for index, line in enumerate((text or "").split("\n")):
            words = line.encode().split()
            is_duplicate = words and any(
                within_edit_distance(
                    words,
                    seen_words,
                    max_edits if min(len(words), len(seen_words)) >= min_words else 0,
                )
                for seen_words in seen_lines
            )
            removed_indices.append(index) if is_duplicate else kept_lines.append(line)
            seen_lines.append(words)
        yield doc_id, None if text is None else "\n".join(kept_lines), tuple(
            removed_indices
        )


@given(st.text("abc", max_size=7), st.text("abc", max_size=7), st.integers(0, 3))
def test_within_edit_distance_matches_reference(left, right, max_edits):
    assert within_edit_distance(left, right, max_edits) == (
        edit_distance(left, right) <= max_edits
    )


@pytest.mark.parametrize(
    ("max_edits", "min_words"), [(0, 1), (1, 2), (1, 5), (2, 3), (3, 6)]
)
def test_line_deduplication_matches_brute_force(
    spark, tiny_shards, max_edits, min_words
):
    rng = random.Random(max_edits)
    word_counts = [*range(1, 14), 31, 32, 33, 34, 35, 36, 64, 72][
        : 21 if max_edits < 3 else 13
    ]
    originals = [
        random_text(rng, n_words, vocabulary)
        for n_words in word_counts
        for vocabulary in (3, 5_000)
    ] + ["", " \t"]
    lines = (
        apply_random_edits(rng, rng.choice(originals), rng.randrange(5))
        for _ in range(10_000)
    )
    rows = [
        (None, originals[9]),
        (0, None),
        (1, ""),
        (2, f"  {originals[9]}\r\n\n\nÄ {originals[9].upper()}"),
    ]
    rows += [
        (doc_id, "\n".join(next(lines) for _ in range(rng.randrange(8))))
        for doc_id in range(3, 120)
    ]
    result_df = remove_repeated_lines(
        create_corpus_df(spark, rows), max_edits, min_words
    )
    assert collect_row_counts(result_df, "doc_id", "text", "removed_lines") == Counter(
        brute_force_line_dedup(rows, max_edits, min_words)
    )


def test_handles_long_lines_skewed_variants_and_duplicate_rows(spark):
    long_line = random_text(random.Random(2), 40_000)
    rows = [
        (1, long_line),
        (1, long_line),
        (2, f"{long_line} more\nown"),
        (3, "same\none"),
        (3, "same\ntwo"),
    ]
    rows += [(4, "echo " * 100_000), (5, "echo " * 100_001)]
    rows += [
        (doc_id, f"this was posted by user{doc_id} today")
        for doc_id in range(10, 3_000)
    ]
    row_counts = collect_row_counts(
        remove_repeated_lines(create_corpus_df(spark, rows)), "doc_id", "text", "lines"
    )
    assert (
        row_counts[1, long_line, "extra"] == 2
        and row_counts[2, "own", "extra"] == row_counts[5, "", "extra"] == 1
    )
    assert sum("same" in text for doc_id, text, _ in row_counts if doc_id == 3) == 1
    assert [doc_id for doc_id, text, _ in row_counts if doc_id >= 10 and text] == [10]
    assert row_counts.total() == len(rows)


def test_handles_empty_input_and_rejects_invalid_max_edits(spark):
    assert remove_repeated_lines(create_corpus_df(spark, [])).collect() == []
    with pytest.raises(ValueError, match="max_edits"):
        remove_repeated_lines(create_corpus_df(spark, []), max_edits=2, min_words=2)


def test_query_removes_lines_within_one_edit(spark, tables):
    rows = sorted(queries.documents(spark, tables).select("doc_id", "text").collect())
    expected = Counter(
        (doc_id, text, len(removed))
        for doc_id, text, removed in brute_force_line_dedup(rows, 1, 5)
    )
    assert (
        collect_row_counts(queries.deduplicated_lines(spark, tables), "*") == expected
    )
