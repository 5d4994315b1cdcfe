"""Subcommands that profile tables, aggregate entity counts and evaluate synthetic tables."""

from argparse import Namespace

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from understudy.cli.options import (
    TRIGGER_INTERVAL,
    SEED,
    SINGLE_LINE,
    STORED_TABLE,
    Commands,
    names,
    option,
    boolean_option,
)
from understudy.operators.alignment import align_schemas
from understudy.operators.evaluation import disclosure, scores
from understudy.operators.evaluation.agreement import CORRELATIONS
from understudy.operators.evaluation.associations import CATEGORY_MEASURES, THEILS_U
from understudy.operators.evaluation.comparison import Comparison
from understudy.operators.evaluation.encoding import Encoding
from understudy.operators.evaluation.estimators import TargetType
from understudy.operators.evaluation.models import Training
from understudy.operators.evaluation.splits import equal_samples
from understudy.plans import catalog, evaluation, text
from understudy.schema import ROW_ID, DataType
from understudy.sources.tables import read_rows, stream_parquet
from understudy.sources.warehouse import VersionedOutput, Warehouse
from understudy.streaming import totals

commands = Commands()

REPORT = option("name", "the folder of reports to write to")
WRITES = option(
    "path", "Parquet with index_name, doc_key, doc_version and entity_count"
)
CATEGORICAL = names(
    "--categorical",
    "text always is; timestamps are unless other columns are named here",
)
MEASURE = option("--measure", choices=list(CORRELATIONS), default="pearson")
PAIR = (
    REPORT,
    option("real", "Parquet or CSV"),
    option("fake", "Parquet or CSV"),
    CATEGORICAL,
    option(
        "--category-threshold",
        "numeric columns with so few values are categories",
        type=int,
        default=0,
    ),
    names("--drop", "columns to leave out of both tables"),
    option("--real-separator"),
    option("--fake-separator"),
    SINGLE_LINE,
)


def _read_comparison(warehouse: Warehouse, args: Namespace) -> Comparison:
    categorical_args = args.categorical, args.category_threshold
    csv_args = args.real_separator, args.fake_separator, not args.single_line
    return evaluation.read_pair(
        warehouse.spark, args.real, args.fake, *categorical_args, args.drop, *csv_args
    )


def _write_report(
    warehouse: Warehouse, args: Namespace, title: str, df: DataFrame
) -> DataFrame:
    return evaluation.write_reports(warehouse, args.name, {title: df})[title]


@commands.add(*STORED_TABLE)
def profile(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Compute the count, mode, moments and exact percentiles of every modelled column."""
    return catalog.profile_table(warehouse, args.stage, args.table)


@commands.add(
    option("path", "a folder in which Parquet files arrive"),
    option("table"),
    TRIGGER_INTERVAL,
)
def watch_statistics(warehouse: Warehouse, args: Namespace) -> StreamingQuery:
    """Incrementally update the moments of a table's numeric columns as rows arrive."""
    specs = [
        spec
        for spec in warehouse.config.model_of(args.table).modelled
        if spec.data_type is not DataType.STRING
    ]
    return totals.track_statistics(
        warehouse,
        stream_parquet(warehouse.spark, args.path),
        args.table,
        specs,
        args.every,
    )


@commands.add(*STORED_TABLE, option("field"))
def export_records(warehouse: Warehouse, args: Namespace) -> VersionedOutput:
    """Export a text field as named records for an entity detection service."""
    return text.export_records(warehouse, args.stage, args.table, args.field)


@commands.add(WRITES, option("--table"), option("--field"))
def report_entities(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Aggregate detected entity counts for one or all fields into the stored report."""
    report = text.report_entities(
        warehouse, warehouse.spark.read.parquet(args.path), args.table, args.field
    )
    return report.read().orderBy("index_name", "entity_type")


@commands.add(WRITES, TRIGGER_INTERVAL)
def watch_entities(warehouse: Warehouse, args: Namespace) -> StreamingQuery:
    """Update the entity report as documents are indexed and replaced."""
    return totals.track_entities(
        warehouse, stream_parquet(warehouse.spark, args.path), args.every
    )


@commands.add(
    *PAIR,
    names(
        "--target",
        "the column to predict, or several categorical ones; by default, each of those in turn",
    ),
    option(
        "--target-type",
        choices=[member.value for member in TargetType],
        default=TargetType.CLASS,
    ),
    MEASURE,
    option(
        "--sample",
        "first cut both tables to this size; 0 for that of the smaller",
        type=int,
    ),
    boolean_option(
        "--include-pca", "count the principal components in the similarity score"
    ),
    option(
        "--training-rows",
        "the most rows that a classifier learns from",
        type=int,
        default=Training.max_rows,
    ),
    option(
        "--perceptron-rows",
        "the same for the perceptron",
        type=int,
        default=Training.max_perceptron_rows,
    ),
    option(
        "--max-weights",
        "the most classes times features of a model",
        type=int,
        default=Training.max_weights,
    ),
    option("--tree-depth", "up to 30", type=int, default=Training.max_depth),
    SEED,
)
def evaluate(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Score the similarity between a synthetic table and the real table."""
    comparison = _read_comparison(warehouse, args)
    if args.sample is not None:
        comparison = comparison.where(
            equal_samples(comparison, args.sample or None, args.seed)
        )
    training_args = args.seed, Training(
        args.training_rows, args.perceptron_rows, args.max_weights, args.tree_depth
    )
    if not args.target:
        return _write_report(
            warehouse,
            args,
            "targets",
            scores.evaluate_targets(comparison, args.measure, *training_args),
        )
    if len(args.target) > 1:
        return evaluation.evaluate_pair_for_targets(
            warehouse, args.name, comparison, args.target, args.measure, *training_args
        )
    scoring_args = *args.target, args.target_type, args.measure, args.include_pca
    return evaluation.evaluate_pair(
        warehouse, args.name, comparison, *scoring_args, *training_args
    )


@commands.add(
    *PAIR,
    option(
        "--categories",
        "the measure for two of them",
        choices=CATEGORY_MEASURES,
        default=THEILS_U,
    ),
)
def compare(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Compare pairwise column associations between a real and a synthetic table."""
    return evaluation.compare_pair(
        warehouse, args.name, _read_comparison(warehouse, args), args.categories
    )


@commands.add(*PAIR)
def audit(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Audit a synthetic table for duplicates and for exact or near matches to real rows."""
    return _write_report(
        warehouse,
        args,
        "audit",
        disclosure.audit_disclosure_risk(
            Encoding.fit(_read_comparison(warehouse, args))
        ),
    )


@commands.add(*PAIR)
def charts(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Write the data for all charts that compare a real and a synthetic table."""
    return evaluation.write_chart_tables(
        warehouse, args.name, _read_comparison(warehouse, args)
    )


@commands.add(
    *PAIR, option("--size", "by default, that of the smaller table", type=int), SEED
)
def sample(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Downsample a real and a synthetic table to exactly the same row count."""
    sample_df = evaluation.sample_pair(
        warehouse, args.name, _read_comparison(warehouse, args), args.size, args.seed
    )
    return sample_df.groupBy("kind", "chosen").count()


@commands.add(
    REPORT,
    option("real"),
    option("runs", "all runs in one table, with run_name"),
    CATEGORICAL,
    MEASURE,
)
def rank(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Rank synthesiser runs by similarity to the real table."""
    dfs = (read_rows(warehouse.spark, path) for path in (args.real, args.runs))
    real_df, runs_df = align_schemas(*dfs, carry=[ROW_ID, "run_name"])
    ranking_df = scores.rank_runs(
        Comparison.of_real(real_df, args.categorical).including_runs(runs_df),
        args.measure,
    )
    return _write_report(warehouse, args, "ranking", ranking_df).orderBy("place")


@commands.add(
    REPORT,
    option("path", "Parquet or CSV"),
    option("target"),
    names("--features", "by default, all other columns"),
    option("--count-by", "also count this column's values by the target's"),
    SEED,
)
def baselines(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Score three baseline classifiers that predict a target column from the other columns."""
    baseline_args = args.target, args.features, args.count_by, args.seed
    return evaluation.score_baselines(warehouse, args.name, args.path, *baseline_args)
