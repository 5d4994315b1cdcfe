"""Grade document quality using ordinal regression on hashed text features."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, exp, length, lit, xxhash64

from understudy.functions.columns import col
from understudy.llm.arrays import (
    lengths_to_offsets,
    distinct_per_list,
    is_run_start,
    explode_indices,
)
from understudy.llm.batches import pack_binary, numbers, make_text_udf, unpack_binary
from understudy.llm.documents import with_derived_columns, keyed_texts, text_bytes
from understudy.llm.hashing import (
    WHITE_SPACE,
    hash_spans,
    positional_hashes,
    split_words,
)
from understudy.llm.ordinal import OrdinalModel, fit_ordinal

SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
PUNCTUATION = b".,;:?'\"()-"

# Byte classes whose relative frequencies are used as surface features of a text.
BYTE_CLASSES = (
    bytes(range(ord("A"), ord("Z") + 1)),
    b"0123456789",
    b" ",
    b"\n",
    PUNCTUATION,
    SEPARATORS.translate(None, PUNCTUATION + WHITE_SPACE),
    bytes(range(128, 256)),
)
RATIO_BINS = 16
STEM_BYTES = 4


def text_features(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of hashed features and the offsets that delimit each text.

    Features are the distinct lowercase words, their stems (so inflected forms share a weight), and
    cumulative bin indicators for surface statistics: the ratio of each byte class, the ratios of short,
    consecutively repeated and duplicate words, and the inverse word count.
    """
    words = split_words([text.lower() for text in texts], SEPARATORS)
    hashes, offsets = words.hashes(), words.bounds
    stems = hash_spans(words.data, words.starts, np.minimum(words.lengths, STEM_BYTES))
    distinct, distinct_offsets = distinct_per_list(
        np.column_stack([hashes, stems]).ravel(), 2 * offsets
    )
    n_words = np.diff(offsets)

    def count_per_text(mask: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(mask), offsets))

    repeats_previous = ~is_run_start(hashes)
    repeats_previous[offsets[offsets < len(hashes)]] = False
    word_counts = (
        count_per_text(words.lengths <= 3),
        count_per_text(repeats_previous),
        n_words - np.diff(distinct_offsets) / 2,
    )
    byte_counts = np.array(
        [np.bincount(np.frombuffer(text, np.uint8), minlength=256) for text in texts]
    )
    ratios = np.column_stack(
        [
            byte_counts[:, list(byte_class)].sum(axis=1)
            / np.maximum(byte_counts.sum(axis=1), 1)
            for byte_class in BYTE_CLASSES
        ]
        + [counts / np.maximum(n_words, 1) for counts in (*word_counts, 1)]
    )
    bins = (RATIO_BINS * np.sqrt(ratios)).astype(np.int64)
    flat_idx, bin_idx = explode_indices(bins.ravel())
    row, ratio_idx = np.divmod(flat_idx, ratios.shape[1])
    features = np.insert(
        distinct,
        distinct_offsets[row],
        positional_hashes(bin_idx.astype(np.uint64), ratio_idx),
    )
    return features, distinct_offsets + lengths_to_offsets(bins.sum(axis=1))


def fit_quality_model(
    docs: DataFrame,
    ratings: DataFrame,
    max_documents: int = 10_000,
    max_bytes: int = 48 << 20,
    penalty: float = 0.2,
    id_column: str = "doc_id",
    text_column: str = "text",
    grade_column: str = "grade",
) -> OrdinalModel:
    """Train a quality model on the documents with an integer grade in ``ratings`` (higher is better).

    Training uses a hash-based sample of at most ``max_documents`` rated documents and ``max_bytes``
    of untruncated text. Ratings with a null id or grade are ignored, a document with multiple ratings
    gets its lowest grade, and rows are deduplicated. With fewer than two distinct grades there are no
    classes to separate, so the model has no weights.
    """
    texts = keyed_texts(docs, id_column, text_column)
    grades = ratings.select(
        col(id_column).cast("bigint"), col(grade_column).cast("bigint")
    ).toDF("id", "grade")
    grades = grades.dropna().groupBy("id").agg(F.min("grade").alias("grade"))
    sizes = texts.select("doc", "doc.id", length("text").alias("n_bytes")).where(
        F.col("n_bytes") <= max_bytes
    )
    sort_keys = xxhash64("doc"), F.col("doc")
    sample = (
        sizes.distinct().join(grades, "id").orderBy(*sort_keys).limit(max_documents)
    )
    sample = sample.withColumn(
        "spent", F.sum("n_bytes").over(Window.orderBy(*sort_keys))
    ).where(F.col("spent") <= max_bytes)

    def hash_features(strings: list[bytes]) -> pa.Array:
        return pack_binary(*text_features(strings))

    training_docs = texts.join(
        broadcast(sample.select("doc", "grade")), "doc"
    ).distinct()
    examples = training_docs.select(
        "doc.*",
        "grade",
        make_text_udf(hash_features, "binary")("text").alias("features"),
    )
    examples = examples.toArrow().sort_by([("id", "ascending"), ("mark", "ascending")])
    features, n_features = unpack_binary(examples["features"], np.uint64)
    return fit_ordinal(
        features, lengths_to_offsets(n_features), *numbers(examples, "grade"), penalty
    )


def grade_documents(
    docs: DataFrame,
    model: OrdinalModel,
    min_grade: int,
    min_probability: float = 0.5,
    text_column: str = "text",
) -> DataFrame:
    """Add ``expected_grade``, ``tail_probability`` (the probability of at least ``min_grade``) and a ``kept`` flag.

    Returns one row per input row, scored only on its full text; null text is treated as empty. ``kept`` is
    true when the tail probability is at least ``min_probability``. A model trained on no ratings predicts
    nulls and keeps every row. Empty input gives empty output. Existing columns with the output names are
    overwritten, and all others are preserved.
    """

    def build_output_columns(score: Column) -> dict[str, Column]:
        grades = model.grades.tolist()
        increments = (
            _tail_probability(score, model, grade) * (grade - lower)
            for lower, grade in zip(grades, grades[1:])
        )
        tail_prob = _tail_probability(score, model, min_grade)
        return {
            "expected_grade": sum(
                increments, lit(min(grades, default=None)).cast("double")
            ),
            "tail_probability": tail_prob,
            "kept": coalesce(tail_prob >= min_probability, lit(True)),
        }

    return with_derived_columns(docs, _score(model, text_column), build_output_columns)


def drop_low_grades(
    docs: DataFrame,
    model: OrdinalModel,
    min_grade: int,
    min_probability: float = 0.5,
    text_column: str = "text",
) -> DataFrame:
    """Filter to the rows that `grade_documents` marks as kept, leaving the schema unchanged."""
    tail_prob = _tail_probability(_score(model, text_column), model, min_grade)
    return docs.where(coalesce(tail_prob >= min_probability, lit(True)))


def _score(model: OrdinalModel, text_column: str) -> Column:
    def score_texts(texts: list[bytes]) -> np.ndarray:
        return model.scores(*text_features(texts))

    # Mark the UDF nondeterministic so the optimiser does not evaluate it once for a filter and again for the output.
    return make_text_udf(score_texts, "double").asNondeterministic()(
        text_bytes(text_column)
    )


def _tail_probability(score: Column, model: OrdinalModel, grade: int) -> Column:
    """Return the probability of ``grade`` or higher."""
    if not len(model.grades):
        return lit(None).cast("double")
    threshold = [-np.inf, *model.thresholds, np.inf][
        np.searchsorted(model.grades, grade)
    ]
    return 1 / (1 + exp(float(threshold) - score))
