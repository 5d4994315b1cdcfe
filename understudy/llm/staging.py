"""Stage intermediate tables in the cluster's shared storage, so they survive executor loss."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from understudy.session import make_scratch_path, with_settings

ROW_GROUP_BYTES = 16 << 20

STEP_SETTINGS = {
    # A step's shuffle files are unused once its table is written, so delete them without waiting for garbage collection.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Split skewed join keys across tasks, even at the cost of an extra shuffle. Spark cannot do this when
    # the other side comes directly from an aggregation on the join key, so that side is materialised first.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}

Store = Callable[[DataFrame], DataFrame]


def materialise_result(df: DataFrame) -> DataFrame:
    """Materialise ``df`` to a table that outlives staging, because an operator's result reads from it."""
    return _write(df, make_scratch_path(df.sparkSession, "result"))


@contextmanager
def staging(spark: SparkSession) -> Iterator[Store]:
    """Yield a function that materialises a DataFrame to a staging table. The tables are deleted on exit."""
    staging_dir = make_scratch_path(spark, "steps")
    step_ids = count()
    try:
        yield lambda df: _write(df, f"{staging_dir}/{next(step_ids)}")
    finally:
        path = spark._jvm.org.apache.hadoop.fs.Path(staging_dir)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def _write(df: DataFrame, path: str) -> DataFrame:
    spark = df.sparkSession
    with with_settings(spark, STEP_SETTINGS):
        options = {
            "parquet.block.size": ROW_GROUP_BYTES,
            "parquet.compression.codec.zstd.level": 1,
        }
        df.write.options(**options).parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)
