"""Load the query input datasets and prepare them for the operators."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from understudy.operators.alignment import align_schemas
from understudy.operators.cleaning import clean_cells
from understudy.operators.evaluation.comparison import Comparison
from understudy.schema import ROW_ID, ColumnSpec, DataType
from understudy.session import run_in_parallel, make_scratch_path
from understudy.sources.data_model import Config
from understudy.sources.tables import read_table, get_table_path
from understudy.sources.warehouse import Warehouse

# Queries use a fixed seed for reproducibility. A real data release needs a secret seed; see `Settings`.
SEED = 0

# Case fields that the text model is trained on and generates, in the order of a serialised record's lines.
RECORD_FIELDS = ["firstname", "lastname", "description"]

CASE_TEXT_SPECS = [
    ColumnSpec(name, DataType.STRING)
    for name in ("firstname", "lastname", "address", "description")
]


def read_tables(spark: SparkSession, folder: str, *table_names: str) -> list[DataFrame]:
    return run_in_parallel(
        spark,
        *(partial(read_table, spark, folder, table_name) for table_name in table_names)
    )


def create_temp_warehouse(
    spark: SparkSession, folder: str, **stage_by_table: str
) -> Warehouse:
    """Create an empty warehouse in the shared scratch directory and attach the given tables to their stages."""
    warehouse = Warehouse(spark, make_scratch_path(spark, "warehouse"))
    for table_name, stage in stage_by_table.items():
        warehouse.table(stage, table_name).attach(get_table_path(folder, table_name))
    return warehouse


def get_incident_specs() -> list[ColumnSpec]:
    """Return the specs of the modelled columns declared in the incidents data model."""
    return Config().model("incidents").modelled


def get_numeric_incident_specs() -> list[ColumnSpec]:
    return [
        spec for spec in get_incident_specs() if spec.data_type is not DataType.STRING
    ]


def load_clean_census(spark: SparkSession, folder: str) -> DataFrame:
    return clean_cells(read_table(spark, folder, "census_extract"))


def load_ledger_comparison(spark: SparkSession, folder: str) -> Comparison:
    """Build a comparison of the real ledger with an external synthesiser's output."""
    return Comparison.of(
        *read_tables(spark, folder, "real_transactions", "fake_transactions")
    )


def load_aligned_trials(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame]:
    """Return the real ledger and the raw trial output aligned to the ledger's schema."""
    return align_schemas(
        *read_tables(spark, folder, "real_transactions", "trial_transactions"),
        carry=[ROW_ID, "run_name"]
    )


def load_trial_comparison(spark: SparkSession, folder: str) -> Comparison:
    """Build a comparison of the real ledger with every trial run."""
    real_df, trials_df = load_aligned_trials(spark, folder)
    return Comparison.of_real(real_df).including_runs(trials_df)
