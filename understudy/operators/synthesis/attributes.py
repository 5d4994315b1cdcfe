"""Learn and bin the domain of each column, and encode tables as bin indices."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    explode,
    floor,
    least,
    length,
    lit,
    struct,
    when,
)

from understudy.functions.columns import col, collection_literal, integer_divide
from understudy.functions.values import modelled_value
from understudy.operators import codebooks
from understudy.operators.codebooks import Codebook
from understudy.operators.joins import measure_bytes
from understudy.operators.profiling import bins_by_rule, interquartile_ranges
from understudy.operators.reshape import break_codegen_stage, union_all
from understudy.schema import ColumnSpec, DataType
from understudy.session import run_in_parallel, create_local_dataframe

DEFAULT_BINS = 20


@dataclass(frozen=True)
class DeclaredDomains:
    """Domains declared by the data owner, so that they need not be inferred from private data.

    Declared ``categories`` get a bin even if they never occur. Values outside a declared range
    count as missing. Timestamps are declared as epoch seconds.
    """

    categories: Mapping[str, Sequence] = field(default_factory=dict)
    ranges: Mapping[str, tuple[float, float]] = field(default_factory=dict)


@dataclass(frozen=True, kw_only=True)
class Attribute(ColumnSpec):
    """A column with its learned domain.

    ``minimum`` and ``maximum`` are epoch seconds for timestamps and lengths for strings. Categorical
    columns have one bin per label in ``categories``; other columns have one per left edge in ``edges``.
    """

    minimum: float | None
    maximum: float | None
    missing_rate: float
    categories: Codebook | None = None
    edges: tuple[float, ...] = ()

    @property
    def n_bins(self) -> int:
        """The number of bins, which is also the index reserved for missing values."""
        return self.categories.size if self.is_categorical else len(self.edges)

    @property
    def domain_size(self) -> int:
        return self.n_bins + (self.missing_rate > 0)

    @property
    def in_network(self) -> bool:
        return not self.is_key and not self.is_free_text

    def binned(self, n_bins: int) -> "Attribute":
        """Return a copy with ``n_bins`` equal-width bins, or a single bin if the attribute is constant."""
        span = self.maximum - self.minimum
        edges = (
            self.minimum + index * span / n_bins
            for index in range(n_bins if span else 1)
        )
        return replace(self, edges=tuple(edges))


@dataclass(frozen=True)
class Domains:
    """A table's attributes, keyed by name, and its row count."""

    attributes: Mapping[str, Attribute]
    n_rows: int

    def __iter__(self):
        return iter(self.attributes.values())

    def __getitem__(self, name: str) -> Attribute:
        return self.attributes[name]

    @property
    def names(self) -> list[str]:
        return list(self.attributes)

    @property
    def sizes(self) -> dict[str, int]:
        return {attribute.name: attribute.domain_size for attribute in self}

    @property
    def label_bytes(self) -> int:
        """The size in bytes of the distributed codebooks, for callers that plan to collect them to the driver."""
        distributed = [
            attr.categories
            for attr in self
            if attr.is_categorical and not attr.categories.is_inline
        ]
        return sum(
            codebook.table_bytes or measure_bytes(codebook.table)
            for codebook in distributed
        )

    def only(self, names: Sequence[str]) -> "Domains":
        return Domains({name: self[name] for name in names}, self.n_rows)

    def for_network(self) -> "Domains":
        return self.only([attribute.name for attribute in self if attribute.in_network])


def _value_or_length(spec: ColumnSpec) -> Column:
    """Return the expression used for a column's range and histogram: its length for strings, otherwise its value."""
    value = modelled_value(spec)
    return length(value).cast("bigint") if spec.data_type is DataType.STRING else value


def learn_domains(
    df: DataFrame,
    specs: Sequence[ColumnSpec],
    bins: int | str = DEFAULT_BINS,
    declared: DeclaredDomains = DeclaredDomains(),
) -> Domains:
    """Compute each column's range, missing rate and bins. ``bins`` is a bin count or a rule such as ``fd``."""
    exprs = {spec.name: _value_or_length(spec) for spec in specs}
    for name in declared.ranges.keys() & exprs.keys():
        exprs[name] = when(exprs[name].between(*declared.ranges[name]), exprs[name])
    stats = (
        struct(F.count(value), F.min(value), F.max(value)) for value in exprs.values()
    )
    (n_rows, *stats), categories = run_in_parallel(
        df.sparkSession,
        df.agg(F.count("*"), *stats).first,
        lambda: _learn_categories(df, specs, declared),
    )

    attributes, n_values = {}, {}
    for spec, (count, *observed_range) in zip(specs, stats):
        minimum, maximum = declared.ranges.get(spec.name, observed_range)
        n_values[spec.name] = count
        attributes[spec.name] = Attribute(
            spec.name,
            spec.data_type,
            spec.is_categorical,
            spec.is_key,
            minimum=minimum,
            maximum=maximum,
            missing_rate=(n_rows - count) / n_rows if n_rows else 0.0,
            categories=categories.get(spec.name),
        )

    columns_to_bin = [
        name
        for name in attributes
        if name not in categories and attributes[name].minimum is not None
    ]
    n_bins = dict.fromkeys(columns_to_bin, bins)
    if columns_to_bin and isinstance(bins, str):
        # Exact quartiles require extra passes over the table, and Sturges' rule does not use them.
        iqrs = (
            {}
            if bins == "sturges"
            else interquartile_ranges(
                df, {name: exprs[name] for name in columns_to_bin}
            )
        )
        for name in columns_to_bin:
            span = attributes[name].maximum - attributes[name].minimum
            n_bins[name] = bins_by_rule(
                bins, max(n_values[name], 1), span, iqrs.get(name, 0)
            )
    return Domains(
        attributes
        | {name: attributes[name].binned(n_bins[name]) for name in columns_to_bin},
        n_rows,
    )


def _learn_categories(
    df: DataFrame, specs: Sequence[ColumnSpec], declared: DeclaredDomains
) -> dict[str, Codebook]:
    values = df.select(
        *(
            modelled_value(spec).alias(spec.name)
            for spec in specs
            if spec.is_categorical
        )
    )
    for name, data_type in values.dtypes:
        if name in declared.categories:
            labels = collection_literal(
                [str(label) for label in declared.categories[name]], "array<string>"
            )
            declared_df = df.sparkSession.range(1).select(
                explode(labels.cast(f"array<{data_type}>")).alias(name)
            )
            values = values.unionByName(declared_df, allowMissingColumns=True)
    return codebooks.build_codebooks(values)


def encode_bins(df: DataFrame, domains: Domains, keep: Sequence[str] = ()) -> DataFrame:
    """Replace each value with its bin index. Missing and out-of-domain values map to ``n_bins``."""
    values = (
        (modelled_value(attr) if attr.is_categorical else _value_or_length(attr)).alias(
            attr.name
        )
        for attr in domains
    )
    codebook_by_column = {
        attr.name: attr.categories for attr in domains if attr.is_categorical
    }
    encoded = codebooks.encode(df.select(*keep, *values), codebook_by_column)

    def encode_column(attribute: Attribute) -> Column:
        index = (
            col(attribute.name)
            if attribute.is_categorical
            else _bin_index(col(attribute.name), attribute)
        )
        return coalesce(index, lit(attribute.n_bins)).cast("int").alias(attribute.name)

    return break_codegen_stage(encoded).select(*keep, *map(encode_column, domains))


def _bin_index(value: Column, attribute: Attribute) -> Column:
    low = attribute.minimum
    high = attribute.maximum
    n_bins = attribute.n_bins
    if not n_bins:
        return lit(None)
    if n_bins == 1:
        index = lit(0)
    elif attribute.data_type is DataType.FLOAT or not isinstance(high - low, int):
        index = floor(n_bins * (value - low) / (high - low))
    else:
        # Bin integers with exact arithmetic to avoid rounding error, using decimal where bigint could overflow.
        exact_type = "bigint" if n_bins * (high - low) < 2**63 else "decimal(21,0)"
        index = integer_divide(
            (value.cast(exact_type) - low) * n_bins,
            lit(str(high - low)).cast(exact_type),
        )
    return when(value.between(low, high), least(index, lit(n_bins - 1)))


def bins_table(spark: SparkSession, domains: Domains) -> DataFrame:
    """Return one (column_name, bin, label, left_edge) row describing each bin."""
    distributed_attrs = [
        attr
        for attr in domains
        if attr.is_categorical and not attr.categories.is_inline
    ]
    rows = [
        (attr.name, index, None, float(edge))
        for attr in domains
        for index, edge in enumerate(attr.edges)
    ]
    for attr in domains:
        if attr.is_categorical:
            rows += [
                (attr.name, index, label, None)
                for index, label in enumerate(attr.categories.labels)
            ]
    inline_df = create_local_dataframe(
        spark, rows, "column_name string, bin int, label string, left_edge double"
    )
    distributed_dfs = (
        attr.categories.table.select(
            lit(attr.name).alias("column_name"),
            F.col("code").cast("int").alias("bin"),
            "label",
            lit(None).alias("left_edge"),
        )
        for attr in distributed_attrs
    )
    return union_all([inline_df, *distributed_dfs])


def domains_table(
    spark: SparkSession,
    domains: Domains,
    range_type: str = "double",
    max_label_bytes: int = 256 << 20,
) -> DataFrame:
    """Return one row per column with its type, categorical flag, range, missing rate and categories, if any.

    All categories are collected, so exceeding ``max_label_bytes`` raises ValueError; `bins_table` has no such limit.
    """
    if domains.label_bytes > max_label_bytes:
        raise ValueError(f"the categories take more than {max_label_bytes:,} bytes")
    rows = (
        (
            attr.name,
            attr.data_type.value,
            attr.is_categorical,
            attr.minimum,
            attr.maximum,
            attr.missing_rate,
            attr.categories.all_labels() if attr.is_categorical else None,
        )
        for attr in domains
    )
    schema = f"""
        column_name string, data_type string, is_categorical boolean, min_value {range_type}, max_value {range_type},
        missing_rate double, categories array<string>
    """
    return create_local_dataframe(spark, rows, schema)
