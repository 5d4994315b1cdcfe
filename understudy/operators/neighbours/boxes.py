"""Executor-side geometry: a k-d tree of bounding boxes and nearest-neighbour search within one cell.

A point is a row of numeric coordinates followed by label indices. The distance between two different
indices is that of their one-hot encodings: each index other than -1 adds 1 to the squared distance.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast

# Each box stores its label indices as a 64-bit mask in addition to their range; bit 0 is reserved for -1.
LABEL_BITS = 63
POINTS_PER_LEAF = 384
QUERIES_PER_STEP = 50_000
SCORES_PER_BLOCK = 1 << 17
GAPS_PER_BLOCK = 1 << 12
PAIRS_PER_BATCH = 1 << 17

# Points that differ by this much in a coordinate are excluded from each other's search radius.
GROUP_SEPARATION = 2.0**200

# A function that takes point indices and one node index per point.
PairwiseFunction = Callable[[np.ndarray, np.ndarray], np.ndarray]


class Matches(NamedTuple):
    """Query and target indices, with the squared distance of each pair."""

    query: np.ndarray
    target: np.ndarray
    squared: np.ndarray


def label_bits(label_indices: np.ndarray) -> np.ndarray:
    return np.left_shift(
        1,
        np.where(label_indices < 0, 0, 1 + label_indices.astype(np.int64) % LABEL_BITS),
    )


def label_distance(label: np.ndarray, other: np.ndarray) -> np.ndarray:
    return (label != other) * (2.0 - (label < 0) - (other < 0))


def squared_distance(
    points: np.ndarray, other: np.ndarray, n_numbers: int
) -> np.ndarray:
    deltas = points[:, :n_numbers] - other[:, :n_numbers]
    return np.einsum("ij,ij->i", deltas, deltas) + label_distance(
        points[:, n_numbers:], other[:, n_numbers:]
    ).sum(1)


@dataclass
class BoxTree:
    """An array-backed k-d tree. A node's children are ``left`` and ``left + 1``; leaves have ``left == 0``."""

    n_numbers: int
    left: np.ndarray
    axis: np.ndarray
    threshold: np.ndarray
    low: np.ndarray | None = None
    high: np.ndarray | None = None
    labels: np.ndarray | None = None

    @classmethod
    def around(cls, points: np.ndarray, n_numbers: int, leaf_size: int) -> "BoxTree":
        """Build a tree by repeated median splits.

        Split first on axes spanning `GROUP_SEPARATION`, then on labels, then on the highest-variance numeric axis.
        """
        # Store each group with one row per axis, since NumPy reduces along rows several times faster.
        groups = [np.ascontiguousarray(points.T)]
        nodes = []
        while len(nodes) < len(groups):
            group, groups[len(nodes)] = groups[len(nodes)], None
            spans = np.ptp(group, axis=1) if group.shape[1] > leaf_size else np.zeros(0)
            varying = spans > 0
            if not varying.any():
                nodes.append((0, 0, 0.0))
                continue
            by_label = varying[n_numbers:].any() and spans.max() < GROUP_SEPARATION
            axis = (
                n_numbers + varying[n_numbers:].argmax()
                if by_label
                else (group - group[:, :1]).var(1).argmax()
            )
            values = group[axis]
            threshold = min(np.median(values), values[values < values.max()].max())
            nodes.append((len(groups), axis, threshold))
            groups += [
                group.compress(values <= threshold, 1),
                group.compress(values > threshold, 1),
            ]
        tree = cls(n_numbers, *map(np.array, zip(*nodes)))
        return tree.enclosing(
            tree.leaf_of(points), points, points, label_bits(points[:, n_numbers:])
        )

    def leaf_of(self, points: np.ndarray) -> np.ndarray:
        return self._descend(
            len(points),
            lambda rows, nodes: points[rows, self.axis[nodes]] > self.threshold[nodes],
        )

    def regions(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the exclusive lower and inclusive upper bounds of the leaf regions, which cover the whole space."""
        low = np.full(self.low.shape, -np.inf)
        high = np.full(self.low.shape, np.inf)
        for node in np.flatnonzero(self.left):
            left, axis = self.left[node], self.axis[node]
            low[left : left + 2], high[left : left + 2] = low[node], high[node]
            high[left, axis] = low[left + 1, axis] = self.threshold[node]
        return low[self.left == 0], high[self.left == 0]

    def enclosing(
        self, leaves: np.ndarray, low: np.ndarray, high: np.ndarray, labels: np.ndarray
    ) -> "BoxTree":
        """Return a copy in which each node has the minimum bounding box of the boxes given for its leaves."""

        def aggregate_bounds(
            leaf_bounds: np.ndarray, merge: np.ufunc, identity: float
        ) -> np.ndarray:
            bounds = np.full((len(self.left), leaf_bounds.shape[1]), identity)
            for axis in range(leaf_bounds.shape[1]):
                merge.at(bounds[:, axis], leaves, leaf_bounds[:, axis])
            for node in np.flatnonzero(self.left)[::-1]:
                bounds[node] = merge(
                    bounds[self.left[node]], bounds[self.left[node] + 1]
                )
            return bounds

        low = aggregate_bounds(low, np.minimum, np.inf)
        high = aggregate_bounds(high, np.maximum, -np.inf)
        return replace(
            self, low=low, high=high, labels=aggregate_bounds(labels, np.bitwise_or, 0)
        )

    def nearby_leaf(self, points: np.ndarray) -> np.ndarray:
        """Return the leaf each point reaches by greedily descending into the nearer child box."""
        dist = self._gaps_from(points)
        return self._descend(
            len(points),
            lambda rows, nodes: dist(rows, self.left[nodes] + 1)
            < dist(rows, self.left[nodes]),
        )

    def leaves_within(
        self, points: np.ndarray, squared: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return all (point index, leaf) pairs where the leaf's box is within the point's squared search radius."""
        return tuple(map(np.concatenate, zip(*self.batches_within(points, squared))))

    def batches_within(
        self, points: np.ndarray, squared: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the `leaves_within` pairs in batches of bounded size, regardless of how many leaves are in range."""
        box_distance = self._gaps_from(points)
        squared = np.minimum(squared, GROUP_SEPARATION**2 / 2)
        stack = [(np.arange(len(points)), np.zeros(len(points), np.int64))]
        batch = []
        n_pairs = 0
        while stack:
            rows, nodes = stack.pop()
            if len(rows) > GAPS_PER_BLOCK:
                mid = len(rows) // 2
                stack += [(rows[mid:], nodes[mid:]), (rows[:mid], nodes[:mid])]
                continue
            in_range = box_distance(rows, nodes) <= squared[rows]
            rows, nodes = rows[in_range], nodes[in_range]
            is_leaf = self.left[nodes] == 0
            batch.append((rows[is_leaf], nodes[is_leaf]))
            n_pairs += np.count_nonzero(is_leaf)
            if not is_leaf.all():
                stack.append(
                    (
                        np.repeat(rows[~is_leaf], 2),
                        (self.left[nodes[~is_leaf], None] + [0, 1]).ravel(),
                    )
                )
            if n_pairs >= PAIRS_PER_BATCH or not stack:
                yield tuple(map(np.concatenate, zip(*batch)))
                batch, n_pairs = [], 0

    def _gaps_from(self, points: np.ndarray) -> PairwiseFunction:
        """Return a function that computes the minimum squared distance from selected points to node boxes."""
        (coords, labels), (low, low_labels), (high, high_labels) = (
            map(np.ascontiguousarray, np.hsplit(array, [self.n_numbers]))
            for array in (points, self.low, self.high)
        )
        bits = label_bits(labels)

        def box_label_distance(rows: np.ndarray, nodes: np.ndarray) -> np.ndarray:
            label = labels.take(rows, 0)
            bit = bits.take(rows, 0)
            mask = self.labels.take(nodes, 0)
            absent = (
                (label < low_labels.take(nodes, 0))
                | (label > high_labels.take(nodes, 0))
                | (bit & mask == 0)
            )
            return np.einsum("ij->i", absent * (2 - (bit & 1) - (mask & 1)))

        # Most cells contain a single label combination, so the label distance is the same for all their boxes.
        is_uniform = (low_labels[0] == high_labels[0]).all()
        root_dist = (
            box_label_distance(np.arange(len(points)), np.zeros(len(points), np.int64))
            if is_uniform
            else None
        )

        def box_distance(rows: np.ndarray, nodes: np.ndarray) -> np.ndarray:
            row_coords = coords.take(rows, 0)
            deltas = row_coords - np.minimum(
                np.maximum(row_coords, low.take(nodes, 0)), high.take(nodes, 0)
            )
            label_dist = (
                root_dist.take(rows) if is_uniform else box_label_distance(rows, nodes)
            )
            return np.einsum("ij,ij->i", deltas, deltas) + label_dist

        return box_distance

    def _descend(self, n_points: int, goes_right: PairwiseFunction) -> np.ndarray:
        nodes = np.zeros(n_points, np.int64)
        rows = np.arange(n_points)
        while len(rows := rows[self.left[nodes[rows]] > 0]):
            nodes[rows] = self.left[nodes[rows]] + goes_right(rows, nodes[rows])
        return nodes


class Cell:
    """A search index over one task's targets. Distance ties are broken by input order."""

    def __init__(
        self,
        targets: np.ndarray,
        n_numbers: int,
        tree: dict | None = None,
        members: dict | None = None,
    ):
        self.targets, self.n_numbers = targets, n_numbers
        self.tree = (
            BoxTree(**tree)
            if tree
            else BoxTree.around(targets, n_numbers, POINTS_PER_LEAF)
        )
        self.members = members or _group_by_key(
            np.arange(len(targets)), self.tree.leaf_of(targets)
        )

    def plain(self) -> dict:
        """Return broadcastable constructor arguments that restore this cell without rebuilding its index."""
        return vars(self) | {"tree": vars(self.tree)}

    def nearest(
        self, queries: np.ndarray, limits: np.ndarray, k: int, shrink: float
    ) -> Matches:
        """Return each query's ``k`` nearest targets within its limit, sorted by query and distance.

        A ``shrink`` below 1 prunes targets that would not reduce the squared distance by that factor.
        """
        initial_leaves = self.tree.nearby_leaf(queries)
        matches = _top_k_matches(
            [*self._scans(queries, np.arange(len(initial_leaves)), initial_leaves, k)],
            k,
        )
        squared_radii = np.minimum(
            limits, kth_distance(matches, len(initial_leaves), k) * shrink
        )
        for rows, leaves in self.tree.batches_within(queries, squared_radii):
            unscanned = leaves != initial_leaves[rows]
            matches = _top_k_matches(
                [matches, *self._scans(queries, rows[unscanned], leaves[unscanned], k)],
                k,
            )
        return Matches(
            *(
                array[matches.squared * shrink <= limits[matches.query]]
                for array in matches
            )
        )

    def _scans(
        self, queries: np.ndarray, rows: np.ndarray, leaves: np.ndarray, k: int
    ) -> Iterator[Matches]:
        """Scan one leaf per selected query, in blocks because all queries may map to the same leaf."""
        for leaf, query_rows in _group_by_key(rows, leaves).items():
            block_size = max(SCORES_PER_BLOCK // len(self.members[leaf]), 1)
            for start in range(0, len(query_rows), block_size):
                yield self._scan(
                    queries, leaf, query_rows[start : start + block_size], k
                )

    def _scan(
        self, queries: np.ndarray, leaf: int, rows: np.ndarray, k: int
    ) -> Matches:
        """Rank a leaf's targets by matrix product, then recompute the top-k distances to avoid its rounding error."""
        members = self.members[leaf]
        n_numbers = self.n_numbers
        query_points = queries[rows]
        candidates = self.targets[members]
        offsets = candidates[:, :n_numbers] - candidates[0, :n_numbers]
        group_axes = np.flatnonzero(np.abs(offsets).max(axis=0) >= GROUP_SEPARATION)
        offsets[:, group_axes] = 0
        scores = (query_points[:, :n_numbers] - candidates[0, :n_numbers]) @ (
            -2 * offsets.T
        )
        scores += np.einsum("ij,ij->i", offsets, offsets)
        for axis in group_axes:
            scores += (query_points[:, axis, None] - candidates[:, axis]) ** 2
        for axis in n_numbers + np.flatnonzero(
            np.ptp(candidates[:, n_numbers:], axis=0)
        ):
            scores += label_distance(query_points[:, axis, None], candidates[:, axis])
        top_matches = []
        for _ in range(min(k, len(members))):
            best = scores.argmin(1)
            scores[np.arange(len(rows)), best] = np.inf
            top_matches.append(
                (
                    rows,
                    members[best],
                    squared_distance(query_points, candidates[best], n_numbers),
                )
            )
        return Matches(*map(np.concatenate, zip(*top_matches)))


@dataclass(frozen=True)
class CellSearch:
    """A task that searches one cell's targets and emits one row per (query, match) pair.

    Rows contain the ``kept`` query columns and the ``brought`` target columns; the first target column
    breaks ties. If ``atlas`` (the global cell tree and a sample of the targets) is provided, rows also
    list the cells that could contain a closer match.
    """

    axes: list[str]
    n_numbers: int
    kept: list[str]
    brought: list[str]
    k: int
    shrink: float
    atlas: Broadcast | None = None

    @property
    def added_columns(self) -> str:
        return (
            "squared double"
            if self.atlas is None
            else "squared double, limit double, reach array<int>"
        )

    def run(self, query_table: pa.Table, targets: pa.Table) -> pa.Table:
        if not len(query_table) or not len(targets):
            return pa.table({})
        targets = targets.sort_by(self.brought[0])
        cell = Cell(np.column_stack(targets.select(self.axes).columns), self.n_numbers)
        offsets = range(0, len(query_table), QUERIES_PER_STEP)
        return pa.concat_tables(
            self._step(query_table.slice(i, QUERIES_PER_STEP), targets, cell)
            for i in offsets
        )

    def _step(self, query_table: pa.Table, targets: pa.Table, cell: Cell) -> pa.Table:
        points = np.column_stack(query_table.select(self.axes).columns)
        matches = cell.nearest(
            points, query_table["limit"].to_numpy(), self.k, self.shrink
        )
        columns = {name: query_table[name].take(matches.query) for name in self.kept}
        columns |= {
            name: targets[name].take(matches.target) for name in self.brought
        } | {"squared": matches.squared}
        if self.atlas is not None:
            limits = self._limits(points, matches)
            rows, candidate_cells = BoxTree(**self.atlas.value["tree"]).leaves_within(
                points, limits
            )
            # Attach the candidate cells to each query's first match only; later matches get an empty list.
            end_offsets = np.cumsum(
                np.bincount(rows, minlength=len(points))[matches.query]
                * (ranks(matches) == 0)
            )
            candidate_cells = pa.array(
                candidate_cells[np.argsort(rows, kind="stable")], pa.int32()
            )
            columns["limit"] = limits[matches.query]
            columns["reach"] = pa.ListArray.from_arrays(
                pa.array(np.append(0, end_offsets), pa.int32()), candidate_cells
            )
        return pa.table(columns)

    def _limits(self, points: np.ndarray, matches: Matches) -> np.ndarray:
        """Return each query's squared search radius, using the target sample to tighten loose initial bounds."""
        limits = kth_distance(matches, len(points), self.k) * self.shrink
        loose = np.flatnonzero(limits >= 1)
        if len(loose) and self.atlas.value["sample"]:
            sample_knn = Cell(**self.atlas.value["sample"]).nearest(
                points[loose], limits[loose], self.k, shrink=1.0
            )
            limits[loose] = np.minimum(
                limits[loose], kth_distance(sample_knn, len(loose), self.k) * (1 + 1e-9)
            )
        return limits


def ranks(matches: Matches) -> np.ndarray:
    """Return the zero-based rank of each match within its query. Matches must already be sorted."""
    return np.arange(len(matches.query)) - np.searchsorted(matches.query, matches.query)


def kth_distance(matches: Matches, n_queries: int, k: int) -> np.ndarray:
    """Return the squared distance of each query's ``k``-th match, or infinity if it has fewer matches."""
    squared = np.full(n_queries, np.inf)
    is_kth = ranks(matches) == k - 1
    squared[matches.query[is_kth]] = matches.squared[is_kth]
    return squared


def _top_k_matches(parts: list[Matches], k: int) -> Matches:
    query, target, squared = map(np.concatenate, zip(*parts))
    order = np.lexsort((target, squared, query))
    order = order[ranks(Matches(query[order], target, squared)) < k]
    return Matches(query[order], target[order], squared[order])


def _group_by_key(values: np.ndarray, keys: np.ndarray) -> dict[int, np.ndarray]:
    order = np.argsort(keys, kind="stable")
    unique_keys, starts = np.unique(keys[order], return_index=True)
    return dict(zip(unique_keys.tolist(), np.split(values[order], starts[1:])))
