"""Column type and role inference for tables without a declared model."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    coalesce,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    rint,
    try_divide,
    when,
    xxhash64,
)
from pyspark.sql.types import StringType

from understudy.functions import parsing
from understudy.functions.columns import col, collection_literal, empty_to_null
from understudy.functions.values import parsed_value
from understudy.operators.cleaning import PARSERS_PER_METHOD
from understudy.operators.reshape import (
    melt,
    summarise_columns,
    with_columns_in_batches,
)
from understudy.schema import ColumnSpec, DataType, data_columns
from understudy.session import create_local_dataframe

CATEGORY_THRESHOLD = 20
TYPE_PRECEDENCE = (DataType.INTEGER, DataType.FLOAT, DataType.DATETIME, DataType.SSN)

# 2**14 registers give a standard error of 0.8%, so 5% is six standard errors.
SKETCH_LOG_REGISTERS = 14
SKETCH_ERROR = 0.05


def _with_type_checks(df: DataFrame, date_formats: Sequence[str]) -> DataFrame:
    """Add the parsed ``number`` and one boolean column per type, true if the string ``value`` is valid for it."""
    # The usual formats of all types start with a sign, decimal point or digit, so most text can skip regex matching.
    text = when(F.col("value") < ":", F.col("value"))
    number = F.col("number")
    date = parsing.parse_date(F.col("value") if date_formats else text, date_formats)
    type_checks = {
        DataType.INTEGER: number.isNotNull() & (number == rint(number)),
        DataType.FLOAT: number.isNotNull(),
        DataType.DATETIME: number.isNull() & date.isNotNull(),
        DataType.SSN: parsing.parse_ssn(text).isNotNull(),
    }
    type_flags = {
        data_type.value: F.col("value").isNull() | is_valid
        for data_type, is_valid in type_checks.items()
    }
    return df.withColumn("number", parsing.parse_number(text)).withColumns(type_flags)


def _narrowest_type(
    n_values: Column, declared: Mapping[str, DataType] | None
) -> Column:
    inferred = when(n_values == 0, DataType.STRING.value)
    for data_type in TYPE_PRECEDENCE:
        inferred = inferred.when(bool_and(data_type.value), data_type.value)
    declared = {
        name: DataType(data_type) for name, data_type in (declared or {}).items()
    }
    return _declared_or_inferred(
        inferred.otherwise(DataType.STRING.value), declared, "string"
    ).alias("data_type")


def _declared_or_inferred(
    inferred: Column, declared: Mapping | None, data_type: str
) -> Column:
    return coalesce(
        collection_literal(dict(declared or {}), f"map<string,{data_type}>")[
            F.col("column_name")
        ],
        inferred,
    )


def _weighted_cells(df: DataFrame) -> DataFrame:
    """Unpivot to (column_name, value, n). Zero-weight placeholder rows keep every column even if the table is empty."""
    names = data_columns(df)
    placeholders = create_local_dataframe(
        df.sparkSession,
        ((name, None, 0) for name in names),
        "name string, text string, n int",
    )
    return (
        melt(df, {name: col(name) for name in names})
        .withColumn("n", lit(1))
        .union(placeholders)
    )


def infer_types(
    df: DataFrame,
    declared: Mapping[str, DataType] | None = None,
    date_formats: Sequence[str] = (),
) -> DataFrame:
    """Infer the types of cleaned string columns, returning rows (column_name, data_type, n_values).

    Each column gets the narrowest type that is valid for all its values, unless its type is ``declared``.
    """
    n_values = count("value")
    by_column = _with_type_checks(_weighted_cells(df), date_formats).groupBy(
        "column_name"
    )
    return by_column.agg(
        _narrowest_type(n_values, declared), n_values.alias("n_values")
    )


def infer_roles(
    df: DataFrame,
    threshold: int = CATEGORY_THRESHOLD,
    types: Mapping[str, DataType] | None = None,
    categorical: Mapping[str, bool] | None = None,
    keys: Mapping[str, bool] | None = None,
    date_formats: Sequence[str] = (),
) -> DataFrame:
    """Infer the type, missing rate and roles of cleaned string columns in one pass, returning one row per column.

    A column with at most ``threshold`` distinct values is categorical. A column with no duplicates and
    at most one null is a candidate key. ``types``, ``categorical`` and ``keys`` override
    the inferred results.
    """
    text, number = F.col("value"), F.col("number")
    value_counts = (
        _weighted_cells(df).groupBy("column_name", "value").agg(F.sum("n").alias("n"))
    )
    # 40 and 40.0 are the same value if the column is inferred as numeric, so count both raw and normalised values.
    integer_value = when(
        F.col(DataType.INTEGER.value), parsed_value(text, DataType.INTEGER)
    )
    normalised = coalesce(integer_value.cast("string"), number.cast("string"), text)
    value_stats = (
        _with_type_checks(value_counts, date_formats)
        .groupBy("column_name", normalised.alias("meaning"))
        .agg(
            count(text).alias("n_spellings"),
            F.max("n").alias("n_commonest"),
            F.sum("n").alias("n"),
            *(
                bool_and(data_type.value).alias(data_type.value)
                for data_type in TYPE_PRECEDENCE
            ),
        )
    )
    n_missing = F.sum(when(F.col("meaning").isNull(), F.col("n")))
    column_stats = value_stats.groupBy("column_name").agg(
        _narrowest_type(count("meaning"), types),
        coalesce(try_divide(n_missing, F.sum("n")), lit(0.0)).alias("missing_rate"),
        array(count("meaning"), F.max("n")).alias("by_number"),
        array(F.sum("n_spellings"), F.max("n_commonest")).alias("by_text"),
    )

    is_numeric = F.col("data_type").isin(DataType.INTEGER.value, DataType.FLOAT.value)
    n_distinct, max_frequency = (
        when(is_numeric, F.col("by_number")).otherwise(F.col("by_text"))[i]
        for i in (0, 1)
    )
    is_categorical = _declared_or_inferred(
        n_distinct <= threshold, categorical, "boolean"
    )
    is_key = _declared_or_inferred(max_frequency <= 1, keys, "boolean")
    is_free_text = (F.col("data_type") == DataType.STRING.value) & ~is_categorical
    return column_stats.select(
        "column_name",
        "data_type",
        n_distinct.alias("n_distinct"),
        "missing_rate",
        is_categorical.alias("is_categorical"),
        is_key.alias("is_candidate_key"),
        is_free_text.alias("is_free_text"),
        (~is_key & ~is_free_text & (n_distinct > 0)).alias("in_network"),
    )


def column_specs(roles: DataFrame, names: Sequence[str]) -> list[ColumnSpec]:
    """Convert the result of `infer_roles` to column specs in the order of ``names``, skipping all-null columns."""
    specs = {
        row.column_name: ColumnSpec(
            row.column_name,
            DataType(row.data_type),
            row.is_categorical,
            row.is_candidate_key,
        )
        for row in roles.where(F.col("n_distinct") > 0).collect()
    }
    return [specs[name] for name in names if name in specs]


def apply_types(
    df: DataFrame, specs: Sequence[ColumnSpec], date_formats: Sequence[str] = ()
) -> DataFrame:
    """Select the cleaned string columns listed in ``specs`` and parse them into their storage types."""
    specs_to_parse = [spec for spec in specs if spec.data_type is not DataType.STRING]
    typed_columns = {
        spec.name: parsed_value(col(spec.name), spec.data_type, date_formats)
        for spec in specs_to_parse
    }
    return with_columns_in_batches(
        df.select(*(col(spec.name) for spec in specs)),
        typed_columns,
        PARSERS_PER_METHOD,
    )


def cast_inferred_types(
    df: DataFrame, columns: Sequence[str], dates: bool = False
) -> DataFrame:
    """Cast string ``columns`` whose non-null values are all integers, all numbers or, optionally, all dates.

    All-null columns are left unchanged.
    """

    def build_casts(text: Column) -> list[Column]:
        integer_value = when(text.rlike(r"\A[+-]?[0-9]+\z"), text.try_cast("bigint"))
        return [
            integer_value,
            parsing.parse_number(text),
            *([parsing.parse_date(text)] if dates else []),
        ]

    if not columns:
        return df
    values = melt(df, {name: col(name) for name in columns}).dropna()
    checks = values.groupBy("column_name").agg(
        *(bool_and(value.isNotNull()) for value in build_casts(F.col("value")))
    )
    typed_columns = {
        name: build_casts(col(name))[flags.index(True)]
        for name, *flags in checks.collect()
        if any(flags)
    }
    return with_columns_in_batches(df, typed_columns, PARSERS_PER_METHOD)


def estimate_roles(df: DataFrame, threshold: int = CATEGORY_THRESHOLD) -> DataFrame:
    """Estimate each column's distinct count with a HyperLogLog sketch, without shuffling the values.

    The categorical flag is still exact: columns with an estimate below or near the threshold
    get an exact distinct count, which is cheap because their cardinality is low.
    """
    values = {
        field.name: (
            empty_to_null(col(field.name))
            if isinstance(field.dataType, StringType)
            else col(field.name)
        )
        for field in df.schema
    }

    def build_aggregates(value: Column) -> list[Column]:
        sketch = hll_sketch_agg(
            when(value.isNotNull(), xxhash64(value)), SKETCH_LOG_REGISTERS
        )
        return [count(value), count("*") - count(value), hll_sketch_estimate(sketch)]

    estimates = summarise_columns(
        df, {name: build_aggregates(value) for name, value in values.items()}
    ).collect()
    candidates = {
        name: values[name].cast("string")
        for name, *_, estimate in estimates
        if estimate <= 2 * threshold + 2
    }
    exact_counts = (
        dict(
            melt(df, candidates)
            .dropna()
            .distinct()
            .groupBy("column_name")
            .count()
            .collect()
        )
        if candidates
        else {}
    )
    rows = [
        (
            name,
            n_missing,
            estimate,
            name in candidates and exact_counts.get(name, 0) <= threshold,
            n_missing <= 1 and estimate + 1 >= (1 - SKETCH_ERROR) * n_non_null,
        )
        for name, n_non_null, n_missing, estimate in estimates
    ]
    schema = """
        column_name string, n_missing bigint, distinct_estimate bigint, is_categorical boolean, may_be_key boolean
    """
    return create_local_dataframe(df.sparkSession, rows, schema)
