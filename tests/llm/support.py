"""Synthetic corpus generators and reference implementations shared by the operator tests."""

import random
from collections import Counter
from collections.abc import Callable, Iterable, Sequence
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from understudy.session import create_local_dataframe

# Names that operators use for intermediate or output columns.
CONFLICTING_COLUMNS = "doc key row node root size tokens place first owner start end spans lines block mark id kept score".split()


def random_text(rng: random.Random, n_words: int, vocabulary: int = 5_000) -> str:
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n_words))


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    """Randomly replace, insert or delete up to ``n_edits`` words."""
    words = text.split(" ")
    for _ in range(n_edits):
        pos = rng.randrange(len(words) or 1)
        words[pos : pos + rng.randrange(2)] = [random_text(rng, 1)] * rng.randrange(2)
    return " ".join(words)


def create_corpus_df(
    spark: SparkSession,
    rows: Iterable[Sequence],
    schema: str = "doc_id bigint, text string",
) -> DataFrame:
    """Create a multi-partition DataFrame with extra columns to expose column name collisions."""
    df = create_local_dataframe(spark, rows, schema)
    return df.withColumns(
        {name: lit("extra") for name in [*CONFLICTING_COLUMNS, "odd.name"]}
    ).repartition(3)


def collect_row_counts(df: DataFrame, *columns: str) -> Counter:
    """Collect the selected columns into a Counter of rows for order-independent comparison. Lists become tuples."""

    def to_hashable(value: object) -> object:
        return (
            tuple(map(to_hashable, value)) if isinstance(value, list | tuple) else value
        )

    return Counter(map(to_hashable, df.select(*columns).collect()))


def brute_force_components(
    n_nodes: int, has_edge: Callable[[int, int], bool]
) -> list[set[int]]:
    """Return the connected component of each node, computed by checking all pairs."""
    components = [{node} for node in range(n_nodes)]
    for left, right in combinations(range(n_nodes), 2):
        if components[left] is not components[right] and has_edge(left, right):
            merged = components[left] | components[right]
            for node in merged:
                components[node] = merged
    return components


def min_group_id(rows: Sequence[Sequence], row_indices: Iterable[int]) -> int | None:
    return min(
        (rows[index][0] for index in row_indices if rows[index][0] is not None),
        default=None,
    )
