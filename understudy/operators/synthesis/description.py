"""Build a table description: the statistics needed to generate synthetic data, without any source rows."""

import logging
import math
import secrets
from collections.abc import Sequence
from dataclasses import dataclass
from enum import StrEnum

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from understudy.functions.columns import collection_literal
from understudy.operators.synthesis import distributions
from understudy.operators.synthesis.attributes import (
    DEFAULT_BINS,
    DeclaredDomains,
    Domains,
    bins_table,
    learn_domains,
)
from understudy.operators.synthesis.network import (
    Network,
    choose_degree,
    dependence_from_tally,
    learn_network,
    require_two_columns,
)
from understudy.operators.synthesis.tally import Tally
from understudy.schema import ColumnSpec

UNPROTECTED = ("row count", "ranges", "categories", "missing rates")

logger = logging.getLogger(__name__)


class Mode(StrEnum):
    RANDOM = "random"
    INDEPENDENT = "independent"
    CORRELATED = "correlated"


class Layout(StrEnum):
    """Storage layout of a description: a single JSON document, or a metadata file with tables in sibling directories."""

    DOCUMENT = "document"
    TABLES = "tables"


class UnlistedParentsPolicy(StrEnum):
    """Fallback distribution for sampling a child whose parent bins are missing from the conditional table."""

    UNIFORM = "uniform"
    MARGINAL = "marginal"


DEFAULT_EPSILON = {Mode.RANDOM: 0.0, Mode.INDEPENDENT: 0.1, Mode.CORRELATED: 0.0}


@dataclass(frozen=True)
class Settings:
    """Settings for building a table description.

    ``epsilon`` is the privacy budget; 0 disables noise and None uses the mode's default.
    Correlated mode spends it twice, on the marginals and on the network with its conditional tables,
    unless ``split_budget`` is set. ``noise_on_counts`` leaves the conditional tables nearly exact and
    therefore nearly unprotected; the reported privacy cost reflects this.

    ``degree`` is the maximum number of parents per column, or None to choose it automatically.
    Noise-free tables omit zero-count cells unless ``dense`` is set; the model is the same either way.
    Anyone who knows ``seed`` can reproduce and subtract the noise, so leave it as None for any
    published output. A new secret seed is then generated.
    """

    epsilon: float | None = None
    degree: int | None = 1
    bins: int | str = DEFAULT_BINS
    declared: DeclaredDomains = DeclaredDomains()
    split_budget: bool = False
    noise_on_counts: bool = False
    dense: bool = False
    seed: int | None = None
    layout: Layout = Layout.DOCUMENT

    def epsilon_for(self, mode: Mode) -> float:
        return (
            DEFAULT_EPSILON[mode]
            if self.epsilon is None or mode is Mode.RANDOM
            else self.epsilon
        )

    def degree_for(self, mode: Mode, domains: Domains) -> int:
        if mode is not Mode.CORRELATED:
            return 0
        return self.degree or choose_degree(
            domains.n_rows, len(domains.for_network().names)
        )


@dataclass(frozen=True)
class Description:
    """Domains, ``marginals`` (column_name, bin, probability) and, in correlated mode, a network with
    its ``conditionals`` (child, parent_bins, child_bin, probability).

    ``epsilon_spent`` is None if no noise was added. The row count, ranges, categories and missing
    rates are never protected by noise.
    """

    domains: Domains
    marginals: DataFrame
    network: Network | None = None
    conditionals: DataFrame | None = None
    epsilon_spent: float | None = None
    unlisted: UnlistedParentsPolicy = UnlistedParentsPolicy.UNIFORM


def describe(
    df: DataFrame,
    specs: Sequence[ColumnSpec],
    mode: Mode,
    settings: Settings = Settings(),
) -> Description:
    """Build a description of the columns of ``df`` listed in ``specs``."""
    mode = Mode(mode)
    domains = learn_domains(df, specs, settings.bins, settings.declared)
    if mode is Mode.RANDOM:
        return uniform_description(df.sparkSession, domains)
    tally = distributions.tally_table(df, domains, settings.degree_for(mode, domains))
    return describe_tally(
        tally.materialised() if mode is Mode.CORRELATED else tally,
        domains,
        mode,
        settings,
    )


def describe_tally(
    tally: Tally, domains: Domains, mode: Mode, settings: Settings = Settings()
) -> Description:
    """Build a description from counts computed by `tally_table` up to the degree in ``settings``."""
    if mode is Mode.RANDOM:
        return uniform_description(tally.counts.sparkSession, domains)

    seed = secrets.randbits(128) if settings.seed is None else settings.seed
    epsilon = settings.epsilon_for(mode)
    if mode is Mode.INDEPENDENT:
        return Description(
            domains,
            _compute_marginals(tally, domains, epsilon, seed),
            epsilon_spent=report_privacy_cost(epsilon),
        )

    epsilon = epsilon / 2 if settings.split_budget else epsilon
    network_domains = domains.for_network()
    require_two_columns([attr.name for attr in network_domains if attr.n_bins])
    network = learn_network(
        dependence_from_tally(tally, network_domains.names),
        settings.degree_for(mode, domains),
        epsilon / 2,
        seed,
    )
    # Adding the same noise to counts instead of proportions makes it n_rows times weaker and multiplies the privacy cost by n_rows.
    tables_epsilon = epsilon / 2 * (domains.n_rows if settings.noise_on_counts else 1)
    _warn_if_noise_dominates(
        network_domains, distributions.joint_column_sets(network), tables_epsilon
    )
    conditionals = distributions.conditional_tables(
        tally, network_domains, network, tables_epsilon, seed, settings.dense
    )
    epsilon_spent = report_privacy_cost(
        math.fsum([epsilon, epsilon / 2, tables_epsilon])
    )
    return Description(
        domains,
        _compute_marginals(tally, domains, epsilon, seed),
        network,
        conditionals,
        epsilon_spent,
    )


def uniform_description(spark: SparkSession, domains: Domains) -> Description:
    """Build a description from the domains alone, with a uniform distribution over each column's bins."""
    n_bins = collection_literal(
        {attr.name: attr.n_bins for attr in domains}, "map<string,int>"
    )[col("column_name")]
    marginals = bins_table(spark, domains).select(
        "column_name", "bin", (1 / n_bins).alias("probability")
    )
    return Description(domains, marginals)


def report_privacy_cost(epsilon: float) -> float | None:
    """Log the privacy cost and the unprotected statistics. Return the cost, or None if no noise was added."""
    if epsilon:
        logger.info(
            "spent a privacy budget of %g; not protected: %s",
            epsilon,
            ", ".join(UNPROTECTED),
        )
    return epsilon or None


def _compute_marginals(
    tally: Tally, domains: Domains, epsilon: float, seed: int
) -> DataFrame:
    _warn_if_noise_dominates(domains, [[name] for name in domains.names], epsilon)
    exact = distributions.marginals(tally, domains)
    marginals = (
        distributions.private_marginals(exact, domains, epsilon, seed)
        if epsilon
        else exact
    )
    return marginals.select("column_name", "bin", "probability")


def _warn_if_noise_dominates(
    domains: Domains, column_sets: Sequence[Sequence[str]], epsilon: float
) -> None:
    """Warn if the noise scale exceeds the mean cell probability of any table. Mitigation is left to the caller."""
    scale = distributions.noise_scale(len(column_sets), domains.n_rows, epsilon)
    noise_dominated = [
        names
        for names in column_sets
        if scale * math.prod(domains[name].domain_size for name in names) > 1
    ]
    if noise_dominated:
        logger.warning(
            "noise outweighs the average cell in %d of %d tables, such as that of %s; "
            "fewer bins, a lower degree or a larger budget would keep more",
            *(len(noise_dominated), len(column_sets), ", ".join(noise_dominated[0])),
        )
