import os
import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate
from math import ceil
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.support import collect_row_counts, create_corpus_df, random_text
from understudy.llm import queries
from understudy.llm.complements import best_fit, count_sequences, plan_sequences
from understudy.llm.packing import assemble_sequences, split_into_chunks, pack
from understudy.llm.tokens import build_encoder


def read_tokenizer_definition(name="byte_bpe_50k.json"):
    return Path(os.environ["TOKENIZER_DIR"], name).read_text()


def reference_chunks(rows, capacity):
    tokenizer = Tokenizer.from_str(read_tokenizer_definition())
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for chunk_index, end in enumerate(range(len(ids), 0, -capacity)[::-1]):
            start = max(end - capacity, 0)
            yield doc_id, chunk_index, start, end - start, np.array(
                ids[start:end], "<u4"
            ).tobytes()


def sequence_sizes(packed_rows):
    """Yield each sequence's token count, asserting that its chunks are contiguous from offset 0."""
    rows_by_sequence = defaultdict(list)
    for row in sorted(packed_rows, key=lambda row: row.offset):
        rows_by_sequence[row.sequence_id].append(row)
    for rows in rows_by_sequence.values():
        *offsets, size = accumulate((row.length for row in rows), initial=0)
        assert [row.offset for row in rows] == offsets
        yield size


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_matches_reference_tokenizer(name):
    rng = random.Random(0)
    encode = build_encoder(read_tokenizer_definition(name))
    tokenizer = Tokenizer.from_str(read_tokenizer_definition(name))
    fragments = [
        *" \t\n\r\x0b\x1c\x85\xa0 　'sStd1²é中🙂.-\0",
        "  ",
        "'ll",
        "the",
        "\n\n",
    ]
    texts = ["", "a <|endoftext|> b", " " * 30_000 + "x", "ab" * 20_000]
    texts += ["".join(rng.choices(fragments, k=40)) for _ in range(500)]
    texts += [
        f"a{chr(code)}'s {chr(code)}1"
        for code in range(0, 0x32000, 23)
        if not 0xD800 <= code < 0xE000
    ]
    for text in texts:
        assert (
            encode(text.encode()).tolist()
            == tokenizer.encode(text, add_special_tokens=False).ids
        )


@given(st.dictionaries(st.integers(1, 40), st.integers(1, 10**12) | st.integers(1, 4)))
def test_plan_assigns_each_chunk_once_and_is_no_worse_than_best_fit(counts):
    plan = plan_sequences(counts, 40)
    assigned_counts = Counter()
    for lengths, n_sequences in plan:
        assert sum(lengths) <= 40 and n_sequences > 0
        for length in lengths:
            assigned_counts[length] += n_sequences
    assert assigned_counts == counts
    assert count_sequences(plan) <= count_sequences(best_fit(counts, 40))


def test_exact_complements_beat_best_fit_on_adversarial_input():
    counts = {51: 600, 27: 600, 26: 600, 23: 1_200}
    assert plan_sequences(counts, 100) == [((51, 26, 23), 600), ((27, 27, 23, 23), 300)]
    assert count_sequences(best_fit(counts, 100)) == 1_100


def test_assembled_sequences_preserve_all_chunks(spark):
    rng = random.Random(1)
    rows = [(doc_id, random_text(rng, rng.randrange(40))) for doc_id in range(150)]
    rows += [(200, None), (201, ""), (None, "x"), rows[3]]
    rows += [(202, " a" * 63), (203, " a" * 64), (204, random_text(rng, 20_000))]
    packed_df = pack(
        split_into_chunks(create_corpus_df(spark, rows), capacity=64), capacity=64
    )
    assert collect_row_counts(
        packed_df, "doc_id", "piece", "start", "length", "ids"
    ) == Counter(reference_chunks(rows, 64))
    chunks = packed_df.collect()
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    sizes = list(sequence_sizes(chunks))
    assert max(sizes) == 64 and sorted(sequences) == list(range(len(sizes)))
    for chunk in chunks:
        assert (
            sequences[chunk.sequence_id].ids[4 * chunk.offset :].startswith(chunk.ids)
        )
        assert chunk.offset in sequences[chunk.sequence_id].offsets


def test_pack_handles_empty_input_extra_columns_and_oversized_chunks(spark):
    assert pack(split_into_chunks(create_corpus_df(spark, []))).collect() == []
    chunks_df = create_corpus_df(
        spark, [(7, "old"), (3, "old")], "length bigint, offset string"
    )
    assert collect_row_counts(
        pack(chunks_df, 10, order=()), "length", "offset", "row"
    ) == {(7, 0, "extra"): 1, (3, 7, "extra"): 1}
    with pytest.raises(ValueError, match="1 pieces"):
        pack(chunks_df, 5, order=())


def test_query_packs_chunks_into_near_minimal_sequence_count(spark, tables):
    rows = queries.documents(spark, tables).select("doc_id", "text").collect()
    packed_rows = queries.packed_pieces(spark, tables).collect()
    expected = [(*row[:4], zlib.crc32(row[4])) for row in reference_chunks(rows, 2048)]
    assert sorted(row[:5] for row in packed_rows) == sorted(expected)
    sizes = list(sequence_sizes(packed_rows))
    assert max(sizes) <= 2048 and len(sizes) <= ceil(sum(sizes) / 2048) + 1
