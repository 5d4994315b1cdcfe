"""Lookup joins against derived tables whose size is not known in advance."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    desc,
    explode,
    lit,
    octet_length,
    pmod,
    shiftright,
    spark_partition_id,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, BinaryType, StringType

from understudy.functions.columns import col, collection_literal
from understudy.session import materialise

BROADCAST_BYTES = 64 << 20
HOT_KEY_ROWS = 500_000
HOT_KEY_MIN_SAMPLE_COUNT = 50
MAX_HOT_KEYS = 1_000
BITMAP_WORDS = 1 << 22


def measure_bytes(df: DataFrame) -> int:
    """Estimate the size of ``df``, in bytes, when stored in a join's hash table."""
    row_bytes = lit(24 + 8 * len(df.columns)).cast("bigint")
    for field in df.schema:
        if isinstance(field.dataType, StringType | BinaryType):
            row_bytes += coalesce(octet_length(col(field.name)), lit(0))
        elif isinstance(field.dataType, ArrayType):
            row_bytes += coalesce(4 * octet_length(to_json(col(field.name))), lit(0))
    return df.agg(F.sum(row_bytes)).first()[0] or 0


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str = "left",
    where: Column | None = None,
    table_bytes: int | None = None,
    keys: DataFrame | None = None,
) -> DataFrame:
    """Join ``rows`` to a lookup ``table`` that has few rows per join key, using null-safe equality.

    The table is materialised and its size estimated unless ``table_bytes`` is given. A small table is
    broadcast. A large one uses a sort-merge join, salting the hot keys in ``rows`` to mitigate skew.
    Pass ``keys`` to detect hot keys from a DataFrame that is cheaper to evaluate than ``rows``.
    """
    if table_bytes is None:
        table = materialise(table)
        table_bytes = measure_bytes(table)
    if table_bytes <= BROADCAST_BYTES:
        return _join(rows, broadcast(table), on, how, where)

    key_hash = xxhash64(*map(col, on))
    hot_hashes = (
        []
        if rows.isStreaming
        else _hot_hashes(rows if keys is None else keys, key_hash)
    )
    if not hot_hashes:
        return _join(rows, table.hint("merge"), on, how, where)

    n_salts = 4 * rows.sparkSession.sparkContext.defaultParallelism
    is_hot = key_hash.isin(hot_hashes)
    # Salt by input partition rather than by content, because rows may be exact duplicates.
    salt = spark_partition_id() % n_salts
    all_salts = when(
        is_hot, collection_literal(list(range(n_salts)), "array<int>")
    ).otherwise(array(lit(0)))
    salted_rows = rows.withColumn("_lane", when(is_hot, salt).otherwise(0))
    replicated_table = table.withColumn("_lane", explode(all_salts)).hint("merge")
    return _join(salted_rows, replicated_table, [*on, "_lane"], how, where).drop(
        "_lane"
    )


def filter_by_keys(rows: DataFrame, filter_keys: DataFrame) -> DataFrame:
    """Semi-join ``rows`` to a much smaller set of distinct keys, such as those of a batch, using null-safe equality.

    This avoids a full shuffle of ``rows``. If the keys are too large to broadcast, a fixed-size bitmap of
    their hashes is broadcast as a Bloom filter, and only the rows that pass it are joined.
    """
    on = filter_keys.columns
    filter_keys = materialise(filter_keys)
    key_bytes = measure_bytes(filter_keys)
    if key_bytes > BROADCAST_BYTES:
        key_hash = xxhash64(
            *(col(name).try_cast(rows.schema[name].dataType) for name in on)
        )
        word_index = pmod(shiftright(key_hash, 6), lit(BITMAP_WORDS))
        bitmask = call_function(
            "shiftleft", lit(1).cast("bigint"), key_hash.bitwiseAND(63).cast("int")
        )
        bitmap = filter_keys.groupBy(word_index.alias("_word")).agg(
            bit_or(bitmask).alias("_bits")
        )
        is_set = (word_index == F.col("_word")) & (
            F.col("_bits").bitwiseAND(bitmask) != 0
        )
        rows = rows.join(broadcast(bitmap), is_set, "left_semi")
    return lookup_join(rows, filter_keys, on, "left_semi", table_bytes=key_bytes)


def _hot_hashes(rows: DataFrame, key_hash: Column) -> list[int]:
    """Return the hashes of the most frequent keys in a sample. They affect partitioning, not the join result."""
    sampled_hashes = rows.select(key_hash.alias("hash")).sample(
        min(1.0, HOT_KEY_MIN_SAMPLE_COUNT / HOT_KEY_ROWS), seed=0
    )
    hot_key_counts = (
        sampled_hashes.groupBy("hash")
        .count()
        .where(F.col("count") >= HOT_KEY_MIN_SAMPLE_COUNT)
    )
    return [
        row.hash for row in hot_key_counts.orderBy(desc("count")).take(MAX_HOT_KEYS)
    ]


def _join(
    rows: DataFrame, table: DataFrame, on: Sequence[str], how: str, where: Column | None
) -> DataFrame:
    key_aliases = {name: f"_key{index}" for index, name in enumerate(on)}
    keys_match = reduce(
        and_,
        (col(name).eqNullSafe(F.col(alias)) for name, alias in key_aliases.items()),
    )
    condition = keys_match if where is None else keys_match & where
    return rows.join(table.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )
