"""Encode texts as token ids inside Spark tasks, using a public tokenizer."""

import json
import os
from collections.abc import Callable
from pathlib import Path

import numpy as np
import tiktoken
from pyspark.sql import Column, SparkSession
from tokenizers import Tokenizer

from understudy.llm.batches import make_text_udf
from understudy.llm.documents import text_bytes

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# The byte-level BPE pre-tokenizer pattern, and the bytes that map to themselves in its vocabulary.
BYTE_LEVEL_SPLIT = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]

# Stride and length of the samples used to detect long runs without a word boundary.
RUN_PROBE_STEP, RUN_PROBE_LENGTH = 4_096, 256

Encode = Callable[[bytes], np.ndarray]


def distribute_encoder(
    spark: SparkSession, tokenizer_file: str | None = None
) -> Callable[[], Encode]:
    """Broadcast a ``tokenizers`` file, needed only on the driver, and return an encoder getter for tasks to call.

    The file defaults to the byte-level BPE in ``$TOKENIZER_DIR``. Each worker builds the encoder once.
    """
    path = (
        Path(tokenizer_file)
        if tokenizer_file
        else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )
    broadcast = spark.sparkContext.broadcast(
        {"definition": path.read_text(encoding="utf-8")}
    )

    def get_encoder() -> Encode:
        if "encode" not in broadcast.value:
            broadcast.value["encode"] = build_encoder(broadcast.value["definition"])
        return broadcast.value["encode"]

    return get_encoder


def token_count(
    spark: SparkSession, text_column: str = "text", tokenizer_file: str | None = None
) -> Column:
    """Return the number of tokens in each text, or 0 for null."""
    get_encoder = distribute_encoder(spark, tokenizer_file)

    def count_tokens(texts: list[bytes]) -> list[int]:
        return [len(ids) for ids in map(get_encoder(), texts)]

    return make_text_udf(count_tokens, "bigint")(text_bytes(text_column))


def build_encoder(definition: str) -> Encode:
    """Build an encoder that matches ``tokenizers`` without adding special tokens. Invalid UTF-8 becomes U+FFFD.

    A plain byte-level BPE merges by rank, so ``tiktoken`` produces the same ids four times as fast. Texts
    containing a special token, or very long runs that stall ``tiktoken``, fall back to ``tokenizers``.
    """
    tokenizer = Tokenizer.from_str(definition)
    config = json.loads(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    ranks = _merge_ranks(config)
    special_tokens = [token["content"] for token in config["added_tokens"]]
    fast_encoder = ranks and tiktoken.Encoding(
        "ranks", pat_str=BYTE_LEVEL_SPLIT, mergeable_ranks=ranks, special_tokens={}
    )

    def encode(data: bytes) -> np.ndarray:
        text = data.decode(errors="replace")
        if (
            not fast_encoder
            or any(token in text for token in special_tokens)
            or _has_long_run(text)
        ):
            return np.array(tokenizer.encode(text, add_special_tokens=False).ids, "<u4")
        return fast_encoder.encode_to_numpy(text, disallowed_special=()).astype(
            "<u4", copy=False
        )

    return encode


def _merge_ranks(config: dict) -> dict[bytes, int] | None:
    """Map token bytes to ranks for a plain byte-level BPE whose ids follow its merge order; otherwise return None."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    if (
        model.get("type") != "BPE"
        or config["normalizer"]
        or any(map(model.get, unsupported_options))
    ):
        return None
    if (
        pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
    ):
        return None
    merged_tokens = ["".join(merge).replace(" ", "") for merge in model["merges"]]
    if [model["vocab"][token] for token in merged_tokens] != list(
        range(256, 256 + len(merged_tokens))
    ):
        return None
    non_printable = sorted(set(range(256)) - set(PRINTABLE_BYTES))
    char_to_byte = {chr(byte): byte for byte in PRINTABLE_BYTES} | {
        chr(256 + index): byte for index, byte in enumerate(non_printable)
    }
    return {
        bytes(map(char_to_byte.get, token)): model["vocab"][token]
        for token in [*char_to_byte, *merged_tokens]
    }


def _has_long_run(text: str) -> bool:
    probe_offsets = range(RUN_PROBE_STEP, len(text) - RUN_PROBE_LENGTH, RUN_PROBE_STEP)
    return any(
        len(text[offset : offset + RUN_PROBE_LENGTH].split(maxsplit=1)) < 2
        for offset in probe_offsets
    )
