import hashlib
import random
import re
from collections import Counter, defaultdict
from itertools import groupby
from os.path import commonprefix

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    collect_row_counts,
    create_corpus_df,
    apply_random_edits,
    random_text,
)
from understudy.llm import queries
from understudy.llm.induced_sorting import permuted_lcp_array, suffix_array
from understudy.llm.repeats import remove_repeats


def brute_force_window_dedup(rows, width):
    """Yield (doc_id, removed spans, kept bytes) for each row by counting every ``width``-byte window."""
    texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        text[i : i + width] for text in texts for i in range(len(text) - width + 1)
    )
    for (doc_id, _), text in zip(rows, texts):
        removal_mask = bytearray(len(text))
        for i in range(len(text) - width + 1):
            if window_counts[text[i : i + width]] > 1:
                removal_mask[i : i + width] = b"\x01" * width
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(text)), removal_mask.__getitem__)
            if is_removed
        ]
        yield doc_id, tuple((run[0], run[-1] + 1) for run in runs), bytes(
            byte for byte, is_removed in zip(text, removal_mask) if not is_removed
        )


def brute_force_shared_spans(rows, width):
    """Yield the spans each row shares with another document by indexing every n-gram of ``width`` words."""

    def iter_ngrams(text):
        words = list(re.finditer(rb"\S+", (text or "").encode()))
        for i in range(len(words) - width + 1):
            yield tuple(word[0] for word in words[i : i + width]), words[
                i
            ].start(), words[i + width - 1].end()

    docs_by_ngram = defaultdict(set)
    for doc_id, text in rows:
        for ngram, _, _ in iter_ngrams(text):
            docs_by_ngram[ngram].add((doc_id, text))
    for _, text in rows:
        spans = []
        for ngram, start, end in iter_ngrams(text):
            if len(docs_by_ngram[ngram]) > 1:
                spans.append(
                    (spans.pop()[0] if spans and start < spans[-1][1] else start, end)
                )
        yield tuple(spans)


def make_edge_case_rows():
    rng = random.Random(1)
    passage = random_text(rng, 12)
    short_passage = random_text(rng, 20)[:39]
    original = random_text(rng, 150)
    texts = [
        None,
        "",
        "short",
        "a" * 700,
        "ab" * 300,
        "é€" * 9 + "x",
        "x" + "é€" * 9,
        original,
        "\0" * 41,
    ]
    texts += [
        passage[:20],
        passage[20:],
        "z" * 40,
        passage[:40],
        random_text(rng, 30_000) + passage,
    ]
    texts += [
        f"{random_text(rng, 6)} {short_passage} {random_text(rng, 6)}"
        for _ in range(120)
    ]
    texts += [
        f"{random_text(rng, 8)} {passage} {random_text(rng, 8)}" for _ in range(60)
    ]
    texts += [apply_random_edits(rng, original, 8) for _ in range(10)]
    duplicate_text = random_text(rng, 20)
    return [
        *enumerate(texts),
        (900, duplicate_text),
        (900, duplicate_text),
        (900, random_text(rng, 20)),
        (None, original),
    ]


@settings(deadline=None, max_examples=150)
@given(
    st.lists(
        st.sampled_from([b"a", b"b", b"ab", b"\0", b"\xff", b"a" * 70, b"abc" * 30]),
        max_size=40,
    )
)
def test_suffix_and_lcp_arrays_match_naive_sort(parts):
    data = b"".join(parts)
    suffix_order = sorted(range(len(data)), key=lambda pos: data[pos:])
    assert suffix_array(data).tolist() == suffix_order
    lcp_lengths = {
        pos: len(commonprefix([data[prev_pos:], data[pos:]]))
        for prev_pos, pos in zip(suffix_order, suffix_order[1:])
    }
    assert permuted_lcp_array(data, suffix_array(data)).tolist() == [
        lcp_lengths.get(pos, 0) for pos in range(len(data))
    ]


@pytest.mark.parametrize("width", [1, 40])
def test_removed_spans_match_brute_force(spark, width):
    rows = make_edge_case_rows() if width > 1 else [(1, "abca"), (2, "xb"), (3, None)]
    result_df = remove_repeats(create_corpus_df(spark, rows), width)
    assert collect_row_counts(
        result_df, "doc_id", "removed_spans", "kept_bytes"
    ) == Counter(brute_force_window_dedup(rows, width))
    assert collect_row_counts(result_df, "spans", "owner") == {
        ("extra", "extra"): len(rows)
    }


def test_splitting_skewed_anchors_preserves_result(spark, tiny_shards):
    rows = [row for row in make_edge_case_rows() if len(row[1] or "") < 10_000]
    result_df = remove_repeats(create_corpus_df(spark, rows), 40)
    assert collect_row_counts(
        result_df, "doc_id", "removed_spans", "kept_bytes"
    ) == Counter(brute_force_window_dedup(rows, 40))


def test_remove_repeats_handles_empty_input(spark):
    assert remove_repeats(create_corpus_df(spark, [])).collect() == []


@pytest.mark.parametrize("width", [1, 12])
def test_shared_spans_match_brute_force(spark, tiny_shards, width):
    rows = [row for row in make_edge_case_rows() if len(row[1] or "") < 10_000]
    accented_text = random_text(random.Random(2), 30).replace("w", "é")
    rows += [
        (901, accented_text),
        (901, " x\r\n" + accented_text.replace(" ", " \t")),
        (None, " \n "),
    ]
    rows += [
        (902, "ho " * 300),
        (903, "ho " * 12),
        (904, "ho " * 11),
        (905, "to and fro " * 90),
    ]
    result_df = remove_repeats(create_corpus_df(spark, rows), 40, shared_words=width)
    expected = zip(
        (doc_id for doc_id, _ in rows), brute_force_shared_spans(rows, width)
    )
    assert collect_row_counts(result_df, "doc_id", "shared_spans") == Counter(expected)
    assert collect_row_counts(
        result_df, "doc_id", "removed_spans", "kept_bytes"
    ) == Counter(brute_force_window_dedup(rows, 40))


def test_shared_spans_accept_empty_input_and_reject_zero_width(spark):
    assert remove_repeats(create_corpus_df(spark, []), shared_words=51).collect() == []
    with pytest.raises(ValueError, match="shared_words"):
        remove_repeats(create_corpus_df(spark, []), shared_words=0)


def test_query_reports_shared_passages_over_fifty_words_below_removal_threshold(
    spark, tmp_path
):
    rng = random.Random(3)
    over_limit = random_text(rng, 51)
    at_limit = random_text(rng, 50)
    intra_doc_repeat = random_text(rng, 51)
    texts = [
        f"a {over_limit} b",
        f"c {over_limit}",
        f"d {at_limit} e",
        f"f {at_limit} g",
        f"{intra_doc_repeat} h {intra_doc_repeat}",
        random_text(rng, 200),
    ]
    create_corpus_df(spark, enumerate(texts)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    result_df = queries.repeated_passages(spark, str(tmp_path))
    expected = Counter(
        (doc_id, 0, len(over_limit) if doc_id < 2 else 0)
        for doc_id in range(len(texts))
    )
    assert collect_row_counts(result_df, "doc_id", "n_removed", "n_shared") == expected


def test_query_counts_and_hashes_match_brute_force(spark, tables):
    rows = queries.documents(spark, tables).select("doc_id", "text").collect()
    expected = Counter(
        (
            doc_id,
            len(kept_bytes) + n_removed,
            n_removed,
            len(removed_spans),
            hashlib.sha256(kept_bytes).hexdigest(),
            n_shared,
        )
        for (doc_id, removed_spans, kept_bytes), shared_spans in zip(
            brute_force_window_dedup(rows, 400), brute_force_shared_spans(rows, 51)
        )
        for n_removed in [sum(end - start for start, end in removed_spans)]
        for n_shared in [sum(end - start for start, end in shared_spans)]
    )
    assert collect_row_counts(queries.repeated_passages(spark, tables), "*") == expected
