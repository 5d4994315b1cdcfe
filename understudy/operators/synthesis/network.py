"""Greedy Bayesian network structure learning, with exact selection or the exponential mechanism.

Follows Zhang et al., "Private Data Release via Bayesian Networks" (2017).
Every set of ``degree + 1`` columns is a candidate at some step, regardless of column order.
Spark therefore precomputes the entropies of all sets, and the search only compares scores.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit

from understudy.functions import draws
from understudy.functions.columns import ZERO_TOLERANCE, col
from understudy.operators import codebooks
from understudy.operators.synthesis.tally import Tally, subsets_up_to
from understudy.session import run_in_parallel

# Automatic degree selection is capped at 3 and targets a signal-to-noise ratio of 4 at this privacy budget.
DEFAULT_DEGREE = 3
TARGET_USEFULNESS = 4
USEFULNESS_EPSILON = 0.1


@dataclass(frozen=True)
class Edge:
    """A child column, its parents, and the selection statistics from its search step."""

    child: str
    parents: tuple[str, ...]
    mutual_information: float | None = None
    sensitivity: float | None = None
    exponent: float | None = None
    probability: float | None = None
    n_candidates: int | None = None


@dataclass(frozen=True)
class Network:
    """A Bayesian network stored as edges in sampling order. The root is the first edge's only parent."""

    edges: tuple[Edge, ...]

    @property
    def root(self) -> str:
        return self.edges[0].parents[0]

    @property
    def degree(self) -> int:
        return max(len(edge.parents) for edge in self.edges)

    def families(self) -> list[tuple[str, tuple[str, ...]]]:
        """Return (column, parents) pairs in sampling order, starting with the root."""
        return [(self.root, ()), *((edge.child, edge.parents) for edge in self.edges)]

    def links(self) -> list[list[str]]:
        """Return all parent-child pairs, each sorted by column name."""
        return [
            sorted([edge.child, parent])
            for edge in self.edges
            for parent in edge.parents
        ]


@dataclass(frozen=True)
class Dependence:
    """Joint entropies of all small column subsets of a table. Its size is independent of the row count."""

    columns: list[str]
    n_rows: int
    entropy: dict[frozenset[str], float]
    binary_columns: frozenset[str]

    def mutual_information(self, child: str, parents: Sequence[str]) -> float:
        entropy_sum = (
            self.entropy[frozenset([child])] + self.entropy[frozenset(parents)]
        )
        mutual_info = entropy_sum - self.entropy[frozenset([child, *parents])]
        return mutual_info if mutual_info >= ZERO_TOLERANCE else 0.0

    def edge(self, child: str, parents: Sequence[str]) -> Edge:
        return Edge(
            child, tuple(sorted(parents)), self.mutual_information(child, parents)
        )

    def candidates(self, visited: Sequence[str], degree: int) -> list[Edge]:
        """Return an edge for each unvisited child and each maximum-size set of visited parents, sorted by name."""
        children = [name for name in self.columns if name not in visited]
        parent_sets = list(combinations(visited, min(degree, len(visited))))
        edges = (
            self.edge(child, parents) for child in children for parents in parent_sets
        )
        return sorted(edges, key=lambda edge: (edge.child, ",".join(edge.parents)))

    def all_edges(self, degree: int) -> Iterator[Edge]:
        """Every column with every set of up to ``degree`` other columns."""
        for child in self.columns:
            other_cols = [name for name in self.columns if name != child]
            for size in range(1, degree + 1):
                yield from (
                    self.edge(child, parents)
                    for parents in combinations(other_cols, size)
                )

    def sensitivity(self, edge: Edge) -> float:
        """Return the maximum change that a single row can cause in the edge's mutual information."""
        n = self.n_rows
        if n < 2:
            raise ValueError("a private network needs at least two rows")
        if edge.child in self.binary_columns or (
            len(edge.parents) == 1 and edge.parents[0] in self.binary_columns
        ):
            return (math.log(n) + (n - 1) * math.log1p(1 / (n - 1))) / n
        return (2 * math.log((n + 1) / 2) + (n - 1) * math.log1p(2 / (n - 1))) / n


def require_two_columns(columns: Sequence[str]) -> None:
    if len(columns) < 2:
        raise ValueError("a Bayesian network needs at least two usable columns")


def dependence_from_tally(
    tally: Tally, columns: Sequence[str] | None = None
) -> Dependence:
    """Compute dependence statistics for ``columns`` (default: all). The tally must cover their subsets up to size ``degree + 1``."""
    columns = list(tally.sizes if columns is None else columns)
    require_two_columns(columns)
    entropy = dict.fromkeys(map(frozenset, tally.column_sets), 0.0)
    binary_cols = set()
    for set_id, value, n_occupied in tally.entropies().collect():
        entropy[frozenset(tally.column_sets[set_id])] = value
        if n_occupied <= 2:
            binary_cols.update(tally.column_sets[set_id])
    return Dependence(columns, tally.n_rows, entropy, frozenset(binary_cols))


def dependence_from_labels(df: DataFrame, degree: int) -> Dependence:
    """Compute dependence statistics for up to ``degree`` parents, treating every value, including null, as a category."""
    codebook_by_col, n_rows = run_in_parallel(
        df.sparkSession, lambda: codebooks.build_codebooks(df), df.count
    )
    encoded = codebooks.encode(df, codebook_by_col).withColumns(
        {name: coalesce(col(name) + 1, lit(0)) for name in codebook_by_col}
    )
    sizes = {name: codebook.size + 1 for name, codebook in codebook_by_col.items()}
    return dependence_from_tally(
        Tally.of(encoded, sizes, subsets_up_to(df.columns, degree + 1), n_rows)
    )


def choose_degree(
    n_rows: int, n_columns: int, epsilon: float = USEFULNESS_EPSILON
) -> int:
    """Return the smallest degree whose mean per-cell signal-to-noise ratio is at most 4.

    Falls back to ``DEFAULT_DEGREE`` if that degree is 0 or no degree qualifies.
    """
    for degree in range(min(DEFAULT_DEGREE + 1, n_columns)):
        if (
            epsilon * n_rows / ((n_columns - degree) * 2 ** (degree + 3))
            <= TARGET_USEFULNESS
        ):
            return degree or DEFAULT_DEGREE
    return DEFAULT_DEGREE


def exponential_mechanism(
    dependence: Dependence, candidates: Sequence[Edge], epsilon: float
) -> list[Edge]:
    """Return the candidates with their selection probabilities. ``epsilon`` is the total budget across all steps."""
    step_budget = epsilon / (len(dependence.columns) - 1)
    sensitivities = [dependence.sensitivity(edge) for edge in candidates]
    exponents = [
        edge.mutual_information * step_budget / (2 * s)
        for edge, s in zip(candidates, sensitivities)
    ]
    max_exponent = max(exponents)
    weights = [math.exp(exponent - max_exponent) for exponent in exponents]
    total = math.fsum(weights)
    probabilities = [
        weight / total if weight / total >= ZERO_TOLERANCE else 0.0
        for weight in weights
    ]
    return [
        replace(
            edge, sensitivity=sensitivity, exponent=exponent, probability=probability
        )
        for edge, sensitivity, exponent, probability in zip(
            candidates, sensitivities, exponents, probabilities
        )
    ]


def learn_network(
    dependence: Dependence,
    degree: int,
    epsilon: float = 0,
    seed: int = 0,
    root: str | None = None,
) -> Network:
    """Build a network greedily, adding one column at a time and choosing its parents by mutual information.

    Without a privacy budget, the root defaults to the first column and the highest-scoring candidate
    is selected, with ties broken by name. With a budget, the default root and every edge are sampled.
    """
    if degree < 1:
        raise ValueError("the degree of a network is at least 1")
    rng = draws.create_rng(seed, "network")
    visited = [
        root or (rng.choice(dependence.columns) if epsilon else dependence.columns[0])
    ]
    edges = []
    while candidates := dependence.candidates(visited, degree):
        if epsilon:
            candidates = exponential_mechanism(dependence, candidates, epsilon)
            (edge,) = rng.choices(
                candidates, [candidate.probability for candidate in candidates]
            )
        else:
            best_score = max(candidate.mutual_information for candidate in candidates)
            edge = next(
                candidate
                for candidate in candidates
                if candidate.mutual_information >= best_score - ZERO_TOLERANCE
            )
        edges.append(replace(edge, n_candidates=len(candidates)))
        visited.append(edge.child)
    return Network(tuple(edges))
