"""Temperature-based sampling of corpus sources.

A source's weight is its token share raised to an exponent, then normalised: 1 keeps the original
proportions and 0 weights all sources equally. The exponent is found by bisection. Each source is then
sampled in epochs until its token budget is met. Documents are hashed into blocks, and each epoch
permutes the blocks and the documents within them, so no task has to sort an entire source.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from math import ceil

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    sequence,
    struct,
    xxhash64,
)

from understudy.functions.columns import col
from understudy.llm.batches import hash_bucket
from understudy.llm.documents import (
    attach,
    with_derived_columns,
    text_bytes,
    unique_column_name,
)
from understudy.llm.staging import Store, materialise_result, staging
from understudy.llm.tokens import token_count
from understudy.operators.joins import lookup_join
from understudy.operators.ordering import with_running_totals

BLOCK_DOCUMENTS = 1_024
BISECTION_STEPS = 50

SCHEDULE_COLUMNS = ("n_tokens", "epoch", "position", "weight", "exponent")


@dataclass(frozen=True)
class Mixture:
    """Configuration for source mixing.

    ``evenness`` sets the target entropy of the weights, from the original distribution (0) to uniform (1).
    ``max_epochs`` caps how often any source is repeated and takes precedence over ``evenness``.
    ``budget`` is the output size as a multiple of the corpus token count.
    """

    evenness: float = 0.8
    max_epochs: float = 4.0
    budget: float = 1.0
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0 <= self.evenness <= 1 and 0 < self.budget <= self.max_epochs):
            raise ValueError(
                "evenness must be from 0 to 1, and budget above 0 and at most max_epochs"
            )

    def exponent(self, size_histogram: Mapping[int, int]) -> float:
        """Return the exponent that meets the target entropy, increased as needed to respect ``max_epochs``."""
        if len(size_histogram) < 2:
            return 1.0
        token_counts, source_counts = np.array(sorted(size_histogram.items()), float).T
        shares = token_counts / (token_counts @ source_counts)

        def weights(exponent: float) -> np.ndarray:
            return shares**exponent / (shares**exponent @ source_counts)

        def entropy(exponent: float) -> float:
            return -(weights(exponent) * np.log(weights(exponent))) @ source_counts

        def exceeds_max_epochs(exponent: float) -> bool:
            return self.budget * (weights(exponent) / shares).max() > self.max_epochs

        target_entropy = entropy(1) + self.evenness * (entropy(0) - entropy(1))
        return _bisect(
            lambda exponent: entropy(exponent) >= target_entropy
            or exceeds_max_epochs(exponent)
        )


def mix_sources(
    docs: DataFrame,
    mixture: Mixture = Mixture(),
    tokens: Column | None = None,
    source_column: str = "source",
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Build a training mixture with one row for each time a document is sampled.

    Adds ``n_tokens``; the zero-based ``epoch``; ``position``, a sort key from 0 to 1 that interleaves the
    sources in proportion to their weights; the source's ``weight``; and the ``exponent``.
    Each source meets its token budget to within half a document, and the sample counts of its documents
    differ by at most one. ``tokens`` defaults to `tokens.token_count`.

    Token counts include an end-of-document token, so null and empty texts are also sampled. Null is treated
    as a separate source. Rows with the same source, id and text are sampled together, and ids may be null.
    Empty input returns an empty DataFrame. Existing output columns are overwritten; other columns pass through.
    """
    source = col(source_column).cast("string")
    doc_key = struct(
        col(id_column).cast("bigint").alias("id"),
        xxhash64(source, text_bytes(text_column)).alias("mark"),
    )
    tokens = token_count(docs.sparkSession, text_column) if tokens is None else tokens
    row_tokens = docs.select(
        doc_key.alias("doc"),
        source.alias("source"),
        (greatest(tokens, lit(0)) + 1).alias("n_tokens"),
    )
    doc_tokens = row_tokens.groupBy("doc", "source").agg(
        F.max("n_tokens").alias("n_tokens"), F.sum("n_tokens").alias("tokens")
    )

    with staging(docs.sparkSession) as store:
        samples = _build_schedule(store(doc_tokens), mixture, store)
        schedule = materialise_result(
            samples.groupBy("doc").agg(
                collect_list(struct(*SCHEDULE_COLUMNS)).alias("draws")
            )
        )
    samples_column = unique_column_name()
    joined = attach(
        docs, doc_key, schedule, lambda result: {samples_column: result.draws}
    )
    return with_derived_columns(
        joined,
        explode(samples_column),
        lambda sample: {name: sample[name] for name in SCHEDULE_COLUMNS},
    ).drop(samples_column)


def _bisect(predicate: Callable[[float], bool]) -> float:
    """Find the point in [0, 1] where a monotonic predicate changes from true to false."""
    low, high = 0.0, 1.0
    for _ in range(BISECTION_STEPS):
        middle = (low + high) / 2
        low, high = (middle, high) if predicate(middle) else (low, middle)
    return high


def _build_schedule(doc_tokens: DataFrame, mixture: Mixture, store: Store) -> DataFrame:
    """Concatenate each source's epochs and keep the documents whose midpoint falls within its token budget."""
    sources = doc_tokens.groupBy("source").agg(
        F.sum("tokens").alias("supply"),
        F.ceil(count("*") / BLOCK_DOCUMENTS).alias("n_blocks"),
    )
    sources = store(sources)
    # Safe to collect: T total tokens allow fewer than sqrt(2T) distinct sizes, regardless of the number of sources.
    size_stats = (
        sources.groupBy("supply")
        .agg(count("*").alias("n"), F.max("n_blocks").alias("n_blocks"))
        .collect()
    )
    exponent = mixture.exponent({row.supply: row.n for row in size_stats})
    weight = F.pow("supply", exponent) / (
        sum(row.n * row.supply**exponent for row in sorted(size_stats)) or 1.0
    )
    budget = F.round(
        weight * mixture.budget * sum(row.n * row.supply for row in size_stats)
    )
    sources = sources.withColumns(
        {"weight": weight, "exponent": lit(exponent), "budget": budget}
    ).where("budget > 0")

    n_epochs = least(
        F.ceil(F.col("budget") / F.col("supply")), lit(ceil(mixture.max_epochs))
    ).cast("int")
    doc_epochs = lookup_join(doc_tokens, sources, ["source"], "inner").withColumns(
        {
            "block": hash_bucket(F.col("n_blocks"), "doc"),
            "epoch": explode(sequence(lit(0), n_epochs - 1)),
        }
    )
    block_keys = ["source", "epoch", "block"]
    blocks = doc_epochs.groupBy(*block_keys).agg(F.sum("tokens").alias("tokens"))
    blocks = blocks.withColumn("turn", xxhash64(lit(mixture.seed), *block_keys))
    max_blocks = max((row.n_blocks for row in size_stats), default=0)
    blocks = with_running_totals(
        blocks, ["source", "epoch"], ["turn", "block"], "tokens", max_blocks
    )

    block_window = Window.partitionBy(*block_keys).orderBy(
        xxhash64(lit(mixture.seed), "epoch", "doc"), "doc"
    )
    end_offset = (
        F.col("epoch") * F.col("supply")
        + F.col("before")
        + F.sum("tokens").over(block_window)
    )
    with_offsets = lookup_join(
        doc_epochs, blocks.select(*block_keys, "before"), block_keys, "inner"
    )
    return with_offsets.withColumn(
        "position", (end_offset - F.col("tokens") / 2) / F.col("budget")
    ).where("position < 1")
