"""Queries that describe a table: domains, distributions, the Bayesian network and its conditional probabilities."""

from collections.abc import Iterable, Sequence
from dataclasses import asdict
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, coalesce, col, get, lit
from pyspark.sql.types import StructType

from understudy.functions.columns import collection_literal
from understudy.operators.synthesis import attributes, distributions, network
from understudy.operators.synthesis.attributes import Domains, learn_domains
from understudy.operators.synthesis.description import (
    Description,
    Mode,
    Settings,
    describe,
    report_privacy_cost,
)
from understudy.operators.synthesis.distributions import tally_sets, tally_table
from understudy.operators.synthesis.network import Edge, Network
from understudy.operators.synthesis.tally import Tally, subsets_up_to
from understudy.plans.synthesis import store_description
from understudy.queries.inputs import (
    CASE_TEXT_SPECS,
    SEED,
    load_clean_census,
    get_incident_specs,
    create_temp_warehouse,
)
from understudy.schema import ROW_ID
from understudy.session import create_local_dataframe, materialise
from understudy.sources.data_model import Config
from understudy.sources.descriptions import read_declared_domains
from understudy.sources.tables import read_table

EPSILON = 0.1
BUDGETS = (0, 0.1, 1, 10)
JOINT_COLUMNS = ["iso3", "event_date", "fatalities"]
CENSUS_CATEGORIES = [
    "sex",
    "education",
    "marital_status",
    "occupation",
    "income_band",
    "interview_day",
]
PRECISION_NETWORK = Network(
    (
        Edge("time_precision", ("geo_precision",)),
        Edge("in_country", ("geo_precision", "time_precision")),
        Edge("fatalities", ("geo_precision", "in_country")),
    )
)


def _tally_incidents(
    spark: SparkSession, folder: str, degree: int = 0
) -> tuple[Tally, Domains]:
    return _tally_incident_sets(
        spark,
        folder,
        subsets_up_to([spec.name for spec in get_incident_specs()], degree + 1),
    )


def _tally_incident_sets(
    spark: SparkSession, folder: str, column_sets: Sequence[Sequence[str]]
) -> tuple[Tally, Domains]:
    incidents_df = read_table(spark, folder, "incidents")
    domains = learn_domains(
        incidents_df,
        [spec for spec in get_incident_specs() if spec.name in chain(*column_sets)],
    )
    return tally_sets(incidents_df, domains, column_sets), domains


def _census_dependence(
    spark: SparkSession, folder: str, degree: int
) -> network.Dependence:
    return network.dependence_from_labels(
        load_clean_census(spark, folder).select(*CENSUS_CATEGORIES), degree
    )


def _edges_to_dataframe(
    spark: SparkSession, edges: Iterable[Edge], schema: str, **constant_columns: int
) -> DataFrame:
    column_names = StructType.fromDDL(schema).names
    records = (
        asdict(edge)
        | constant_columns
        | {
            "step": step,
            "parents": ",".join(edge.parents),
            "n_parents": len(edge.parents),
        }
        for step, edge in enumerate(edges, 1)
    )
    return create_local_dataframe(
        spark, ([record[name] for name in column_names] for record in records), schema
    )


def describe_domains(spark: SparkSession, folder: str) -> DataFrame:
    """Return each incident column's type, role, range, missing rate and categories, which suffice for random synthesis."""
    incidents_df = read_table(spark, folder, "incidents")
    warehouse = create_temp_warehouse(spark, folder)
    saved_description = store_description(
        warehouse,
        "incidents",
        lambda: describe(incidents_df, get_incident_specs(), Mode.RANDOM),
    )
    return attributes.domains_table(spark, saved_description.domains, "bigint")


def describe_distributions(spark: SparkSession, folder: str) -> DataFrame:
    """Return each incident column's category frequencies or 20-bin histogram, without noise."""
    tally, domains = _tally_incidents(spark, folder)
    marginals_df = materialise(distributions.marginals(tally, domains))
    description = Description(
        domains, marginals_df.select("column_name", "bin", "probability")
    )
    store_description(
        create_temp_warehouse(spark, folder), "incidents", lambda: description
    )
    return marginals_df


def describe_declared_domains(spark: SparkSession, folder: str) -> DataFrame:
    """Return incident column distributions over the categories and ranges declared by the data owner."""
    incidents_df = read_table(spark, folder, "incidents")
    declared = read_declared_domains(spark, Config().domains_file("incidents").as_uri())
    specs = [
        spec
        for spec in get_incident_specs()
        if spec.name in declared.categories or spec.name in declared.ranges
    ]
    domains = learn_domains(incidents_df, specs, declared=declared)
    return distributions.marginals(tally_table(incidents_df, domains), domains)


def describe_text_lengths(spark: SparkSession, folder: str) -> DataFrame:
    """Return the length distribution of each free-text column in the case records, without exposing the text."""
    cases_df = read_table(spark, folder, "case_records")
    domains = learn_domains(cases_df, CASE_TEXT_SPECS)
    length_bounds = collection_literal(
        {domain.name: [domain.minimum, domain.maximum] for domain in domains},
        "map<string,array<bigint>>",
    )
    length_columns = (
        length_bounds[col("column_name")][i].alias(name)
        for i, name in enumerate(["min_length", "max_length"])
    )
    marginals_df = distributions.marginals(tally_table(cases_df, domains), domains)
    return marginals_df.select(
        "column_name", "bin", *length_columns, "left_edge", "n", "probability"
    )


def compute_private_marginals(spark: SparkSession, folder: str) -> DataFrame:
    """Return each incident column's marginal distribution with Laplace noise added for differential privacy."""
    tally, domains = _tally_incidents(spark, folder)
    report_privacy_cost(EPSILON)
    return distributions.private_marginals(
        distributions.marginals(tally, domains), domains, EPSILON, SEED
    )


def sweep_privacy_budgets(spark: SparkSession, folder: str) -> DataFrame:
    """Measure the noise error in each column's distribution at several privacy budgets, to help choose a budget."""
    tally, domains = _tally_incidents(spark, folder)
    return distributions.compute_noise_error_by_budget(
        distributions.marginals(tally, domains), domains, BUDGETS, SEED
    )


def encode_bins(spark: SparkSession, folder: str) -> DataFrame:
    """Encode the modelled incident columns as bin indices, the input format for network learning."""
    incidents_df = read_table(spark, folder, "incidents")
    return attributes.encode_bins(
        incidents_df, learn_domains(incidents_df, get_incident_specs()), keep=[ROW_ID]
    )


def joint_counts_full_domain(spark: SparkSession, folder: str) -> DataFrame:
    """Count incidents for every combination of country, date and fatalities bins, including zero counts."""
    return distributions.joint_counts(
        *_tally_incident_sets(spark, folder, [JOINT_COLUMNS]), JOINT_COLUMNS
    )


def compute_private_joint_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Return the joint distribution of country, date and fatalities with noise added to every cell.

    The noise is calibrated for one table of a two-parent network over all modelled columns.
    """
    tally, domains = _tally_incident_sets(spark, folder, [JOINT_COLUMNS])
    n_tables = len(get_incident_specs()) - (len(JOINT_COLUMNS) - 1)
    scale = distributions.noise_scale(n_tables, domains.n_rows, EPSILON / 2)
    report_privacy_cost(EPSILON / 2 / n_tables)
    return distributions.private_joint(tally, domains, JOINT_COLUMNS, scale, SEED)


def mutual_information_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the mutual information between each incident column and every set of one or two candidate parents."""
    dependence = network.dependence_from_tally(
        _tally_incidents(spark, folder, degree=2)[0]
    )
    schema = "child string, parents string, n_parents int, mutual_information double"
    return _edges_to_dataframe(spark, dependence.all_edges(degree=2), schema)


def bayes_network(spark: SparkSession, folder: str) -> DataFrame:
    """Learn a Bayesian network of the incident reports by greedy search, with one parent per column and no noise."""
    learned_network = network.learn_network(
        network.dependence_from_tally(_tally_incidents(spark, folder, degree=1)[0]),
        degree=1,
    )
    edges_df = _edges_to_dataframe(
        spark,
        learned_network.edges,
        "step int, child string, parents string, mutual_information double",
    )
    return edges_df.withColumnRenamed("parents", "parent")


def bayes_network_auto_degree(spark: SparkSession, folder: str) -> DataFrame:
    """Learn the incident network by greedy search, choosing the maximum number of parents from the table size."""
    incidents_df = read_table(spark, folder, "incidents")
    domains = learn_domains(incidents_df, get_incident_specs())
    degree = network.choose_degree(domains.n_rows, len(domains.names))
    dependence = network.dependence_from_tally(
        tally_sets(incidents_df, domains, subsets_up_to(domains.names, degree + 1))
    )
    schema = (
        "step int, degree int, child string, parents string, mutual_information double"
    )
    return _edges_to_dataframe(
        spark, network.learn_network(dependence, degree).edges, schema, degree=degree
    )


def parent_choice_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Return each candidate edge's selection probability in a private census network that already has sex and education."""
    dependence = _census_dependence(spark, folder, degree=1)
    candidates = dependence.candidates(["sex", "education"], degree=1)
    schema = """
        child string, parents string, mutual_information double, sensitivity double, exponent double, probability double
    """
    edges_df = _edges_to_dataframe(
        spark,
        network.exponential_mechanism(dependence, candidates, EPSILON / 2),
        schema,
    )
    return edges_df.withColumnRenamed("parents", "parent")


def learn_private_bayes_network(spark: SparkSession, folder: str) -> DataFrame:
    """Learn a two-parent network over six census columns, sampling edges with the exponential mechanism."""
    learned_network = network.learn_network(
        _census_dependence(spark, folder, degree=2), 2, EPSILON / 2, SEED
    )
    report_privacy_cost(EPSILON / 2)
    schema = (
        "step int, child string, parents string, n_candidates int, probability double"
    )
    return _edges_to_dataframe(spark, learned_network.edges, schema)


def conditional_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Return the incident network's conditional probabilities, read back from its saved description."""
    incidents_df = read_table(spark, folder, "incidents")

    def build_description() -> Description:
        return describe(
            incidents_df, get_incident_specs(), Mode.CORRELATED, Settings(dense=True)
        )

    saved_description = store_description(
        create_temp_warehouse(spark, folder), "incidents", build_description
    )
    parent_by_child = collection_literal(
        {
            child: "".join(parents)
            for child, parents in saved_description.network.families()
        },
        "map<string,string>",
    )
    return saved_description.conditionals.select(
        "child",
        parent_by_child[col("child")].alias("parent"),
        coalesce(get("parent_bins", 0), lit(-1)).alias("parent_bin"),
        "child_bin",
        "probability",
    )


def compute_private_conditional_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Compute differentially private conditional probabilities for a fixed two-parent network."""
    tally, domains = _tally_incident_sets(
        spark, folder, distributions.joint_column_sets(PRECISION_NETWORK)
    )
    conditionals_df = distributions.conditional_tables(
        tally, domains, PRECISION_NETWORK, EPSILON / 2, SEED
    )
    report_privacy_cost(EPSILON / 2)
    return conditionals_df.withColumn(
        "parent_bins", array_join(col("parent_bins").cast("array<string>"), ",")
    )
