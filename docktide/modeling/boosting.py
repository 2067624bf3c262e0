"""Histogram-based gradient boosting with squared-error loss, using about one Spark job per tree.

Each tree level needs an aggregation over all cells, and running one job per level per tree is dominated by scheduling
overhead. Training is therefore pipelined: each job adds one level to several trees, each a level behind its
predecessor. Splits are chosen on the residuals of the earlier trees at their current depth. A tree's final splits and
leaf values are computed after all earlier trees are complete, so no tree increases the training error.

Random forests use the same histograms. Their trees are independent, so they all grow level by level together.

Cells stay cached on the executors. Only the sums per node and bin are sent to the driver.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from functools import partial, reduce
from itertools import batched, chain, count, pairwise
from typing import NamedTuple

import numpy as np
from pyspark import RDD
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from docktide.storage.scratch import IterationCache

_TASK_CELLS = 400_000
_REDUCE_FAN_IN = 64

# Approximate number of nodes aggregated per forest job. These histograms are large, so the reduce fan-in is lower.
_FOREST_NODES = 1024
_FOREST_FAN_IN = 8

# Cells per chunk and histogram bins per node, sized to fit in the CPU cache.
_SWEEP_CELLS = 50_000
_BUNDLE_BINS = 700

# There are too few run segments to amortize the cost of unpacking a large feature bundle.
_PIECE_BUNDLE_BINS = 32

# Trees share a scan only if their joint histogram averages at least this many cells per entry.
_OVERLAY_CELLS = 4

# Below this average run length, processing individual cells is cheaper than processing runs.
_MIN_RUN_CELLS = 4

# Recomputing node assignments for a few levels is cheaper than re-caching the cells after every pass.
_CACHE_PASSES = 4
_CHECKPOINT_PASSES = 32

# Per-row gains below this threshold are floating-point noise.
_MIN_GAIN = 1e-18

# Histogram sums by node and bin. Most bins of a deep node are empty, so tasks send a sparse (mask, values) pair.
_Sums = np.ndarray | tuple[np.ndarray, np.ndarray]


class Level(NamedTuple):
    """One level of a tree. The first four arrays describe its nodes, the last two their children.

    A node with zero ``gain`` is not split and passes through to the next level as a single child.
    """

    feature: np.ndarray
    last_left_bin: np.ndarray
    gain: np.ndarray
    first_child: np.ndarray
    weight: np.ndarray
    value: np.ndarray


class _CellBlock(NamedTuple):
    """One partition's cells, with their residuals from the completed trees and their node in each active tree."""

    bins: np.ndarray
    weights: np.ndarray
    residuals: np.ndarray
    places: list[np.ndarray]

    def root(self) -> np.ndarray:
        return np.zeros(len(self.weights), np.uint8)

    def children(self, level: Level, node: np.ndarray) -> np.ndarray:
        n_cells, node = len(node), node.astype(np.intp)
        bins = self.bins.take((level.feature * n_cells).take(node) + np.arange(n_cells))
        return level.first_child.take(node) + (bins > level.last_left_bin.take(node))

    def per_cell(self, value: np.ndarray, node: np.ndarray) -> np.ndarray:
        return value.take(node)

    def sums(self, values: list[np.ndarray], sizes: list[int]) -> np.ndarray:
        offsets = np.cumsum([0, *map(len, values)])
        histograms = _Histograms(self.bins, sizes, offsets[-1], _BUNDLE_BINS)
        for start in range(0, len(self.weights), _SWEEP_CELLS):
            chunk = slice(start, start + _SWEEP_CELLS)
            stats = self.weights[chunk].astype(complex)
            residuals = self.residuals[chunk].copy()
            for value, nodes, offset in zip(values, self.places, offsets):
                np.multiply(residuals, stats.real, out=stats.imag)
                node = nodes[chunk].astype(np.intp)
                residuals -= value.take(node)
                histograms.add(node + offset, chunk, stats)
        return np.hstack(histograms.by_feature())


class _RunSegments(NamedTuple):
    """The segments into which a tree splits the runs, with the start cell, run and node of each."""

    start: np.ndarray
    run: np.ndarray
    node: np.ndarray


class _RunBlock(NamedTuple):
    """Like :class:`_CellBlock`, for runs of cells that are sorted by the first feature and equal in all others.

    Stations share calendar and weather features, so runs are long. A node covers one contiguous segment of a run.
    Segments are routed and aggregated as a unit; only the first feature's histogram needs individual cells. ``bins``
    holds the bins of each run's first cell. A cell's key packs its run index into the high bits and its first-feature
    bin into the low ``bin_bits``.
    """

    bins: np.ndarray
    starts: np.ndarray
    keys: np.ndarray
    bin_bits: int
    weights: np.ndarray
    residuals: np.ndarray
    places: list[_RunSegments]

    def root(self) -> _RunSegments:
        n_runs = len(self.starts)
        return _RunSegments(
            self.starts,
            np.arange(n_runs, dtype=self.keys.dtype),
            np.zeros(n_runs, np.uint8),
        )

    def children(self, level: Level, segments: _RunSegments) -> _RunSegments:
        start = segments.start
        run = segments.run
        node = segments.node.astype(np.intp)
        feature = level.feature.take(node)
        last_left_bin = level.last_left_bin.take(node)
        left = level.first_child.take(node)
        child = left + (
            self.bins.take(feature * len(self.starts) + run) > last_left_bin
        )
        if not len(candidates := np.flatnonzero(feature == 0)):
            return segments._replace(node=child)
        first_right = self.keys.searchsorted(
            run[candidates] << self.bin_bits | last_left_bin[candidates], side="right"
        )
        all_right = first_right <= start[candidates]
        child[candidates] = left[candidates] + all_right
        is_split = ~all_right & (first_right < self._ends(segments)[candidates])
        split_idx = candidates[is_split]
        right_segments = first_right[is_split], run[split_idx], left[split_idx] + 1
        return _RunSegments(
            *(
                np.insert(old, split_idx + 1, new)
                for old, new in zip((start, run, child), right_segments)
            )
        )

    def per_cell(self, value: np.ndarray, segments: _RunSegments) -> np.ndarray:
        return value.take(segments.node).repeat(self._ends(segments) - segments.start)

    def sums(self, values: list[np.ndarray], sizes: list[int]) -> np.ndarray:
        starts = self._fragments()
        weight, residual_sum = (
            np.add.reduceat(x, starts, dtype=float)
            for x in (self.weights, self.weights * self.residuals)
        )
        offsets = np.cumsum([0, *map(len, values)])
        nodes = []
        predictions = [np.zeros(len(starts))]
        other_hists = _Histograms(
            self.bins[1:], sizes[1:], offsets[-1], _PIECE_BUNDLE_BINS
        )
        for value, segments, offset in zip(values, self.places, offsets):
            node = segments.node.astype(np.intp)
            first_fragments = starts.searchsorted(segments.start)
            stats = np.add.reduceat(
                weight + 1j * (residual_sum - weight * predictions[-1]), first_fragments
            )
            other_hists.add(node + offset, segments.run.astype(np.intp), stats)
            nodes.append(node.repeat(np.diff(first_fragments, append=len(starts))))
            predictions.append(predictions[-1] + value.take(nodes[-1]))
        width = sizes[0]
        first_hist = np.zeros(offsets[-1] * width, complex)
        for trees, joint_nodes in _bundle_trees(
            nodes, len(self.keys) // (_OVERLAY_CELLS * width)
        ):
            joint_hist = self._sweep(starts, joint_nodes, predictions[trees[0]], width)
            node = np.zeros((len(joint_hist), 1), np.intp)
            for tree in trees:
                node[joint_nodes, 0] = nodes[tree]
                np.add.at(
                    first_hist,
                    ((node + offsets[tree]) * width + np.arange(width)).ravel(),
                    joint_hist.ravel(),
                )
                joint_hist.imag -= joint_hist.real * values[tree].take(node)
        return np.hstack([first_hist.reshape(-1, width), *other_hists.by_feature()])

    def _fragments(self) -> np.ndarray:
        """Return the start index of each fragment, a contiguous range of cells that no active tree splits."""
        is_start = np.zeros(len(self.keys), bool)
        for segments in self.places:
            is_start[segments.start] = True
        return np.flatnonzero(is_start).astype(np.int32)

    def _sweep(
        self,
        starts: np.ndarray,
        joint_nodes: np.ndarray,
        predictions: np.ndarray,
        width: int,
    ) -> np.ndarray:
        """Build the first feature's histogram by joint node, subtracting per-fragment ``predictions`` from residuals."""
        hist = np.zeros((joint_nodes.max() + 1) * width, complex)
        bounds = np.append(starts, len(self.keys))
        chunk_starts = np.flatnonzero(np.diff(starts // _SWEEP_CELLS, prepend=-1))
        lengths = np.diff(bounds)
        for start, end in pairwise([*chunk_starts, len(starts)]):
            chunk = slice(bounds[start], bounds[end])
            length = lengths[start:end]
            stats = self.weights[chunk].astype(complex)
            np.multiply(
                self.residuals[chunk] - predictions[start:end].repeat(length),
                stats.real,
                out=stats.imag,
            )
            flat_idx = (joint_nodes[start:end] * width).repeat(length)
            flat_idx += self.keys[chunk] & np.intp(2**self.bin_bits - 1)
            np.add.at(hist, flat_idx, stats)
        return hist.reshape(-1, width)

    def _ends(self, segments: _RunSegments) -> np.ndarray:
        return np.append(segments.start[1:], np.int32(len(self.keys)))


class _Histograms:
    """Sums by node and bin. Complex values accumulate weight (real) and weighted residual (imaginary) in one pass."""

    def __init__(
        self, bins: np.ndarray, sizes: list[int], n_nodes: int, max_bins: int
    ) -> None:
        bundles = _bundle_features(bins, sizes, max_bins)
        self._grids = [
            (np.zeros((n_nodes, *shape), complex), joint_bins)
            for shape, joint_bins in bundles
        ]

    def add(
        self, node: np.ndarray, where: slice | np.ndarray, stats: np.ndarray
    ) -> None:
        for grid, bins in self._grids:
            flat_idx = node * grid[0].size
            flat_idx += bins[where]
            np.add.at(grid.reshape(-1), flat_idx, stats)

    def by_feature(self) -> list[np.ndarray]:
        grids = [grid for grid, _ in self._grids]
        return [
            np.einsum(grid, range(grid.ndim), [0, axis])
            for grid in grids
            for axis in range(1, grid.ndim)
        ]


def fit_boosted_trees(
    cells: DataFrame,
    bins: dict[str, int],
    trees: int,
    depth: int,
    learning_rate: float,
    min_leaf_share: float,
) -> list[list[Level]]:
    """Fit gradient-boosted trees on the materialized ``cells`` and return the levels of each tree.

    ``bins`` maps each bin column to its number of bins. The first tree is trained on its own without shrinkage; the
    values of the others are already scaled by ``learning_rate``.
    """
    blocks = _build_blocks(cells, bins)
    sizes = list(bins.values())
    spans = list(pairwise(np.cumsum([0, *sizes])))
    reduce_depth = max(
        1, math.ceil(math.log(blocks.getNumPartitions(), _REDUCE_FAN_IN))
    )
    finished_trees = []
    active_trees = []
    levels = []
    completed = False
    pass_counter = count()
    with IterationCache(
        cells.sparkSession, _CHECKPOINT_PASSES // _CACHE_PASSES
    ) as iteration_cache:
        while len(finished_trees) < trees:
            begun = len(finished_trees) + len(active_trees) < (
                trees if finished_trees else 1
            )
            if begun:
                active_trees.append([])
            blocks = blocks.map(
                partial(_advance_level, levels=levels, completed=completed, begun=begun)
            )
            if next(pass_counter) % _CACHE_PASSES == 0:
                blocks = iteration_cache.cache(blocks)
            values = [tree[-1].value if tree else np.zeros(1) for tree in active_trees]
            sums = _to_dense(
                blocks.map(
                    partial(_histogram_sums, values=values, sizes=sizes)
                ).treeReduce(_merge_sums, reduce_depth)
            )
            ends = np.cumsum([len(value) for value in values[:-1]], dtype=int)
            sums_by_tree = np.split(np.stack([sums.real, sums.imag]), ends, axis=1)
            shrinkage, leaf_share = learning_rate if finished_trees else 1.0, (
                min_leaf_share if depth else 1.0
            )
            levels = [
                _find_best_splits(tree_sums, spans, shrinkage, leaf_share)
                for tree_sums in sums_by_tree
            ]
            for tree, level in zip(active_trees, levels, strict=True):
                tree.append(level)
            if completed := len(active_trees[0]) >= depth:
                finished_trees.append(active_trees.pop(0))
    return finished_trees


def grow_forest(
    cells: DataFrame,
    bins: dict[str, int],
    trees: int,
    depth: int,
    min_leaf_share: float,
    max_features: int,
    seed: int,
) -> list[list[Level]]:
    """Fit a random forest on all cells, sampling ``max_features`` candidate features at each node.

    See :func:`fit_boosted_trees` for the other arguments and the return value.
    """
    blocks = _build_blocks(cells, bins)
    sizes = list(bins.values())
    spans = list(pairwise(np.cumsum([0, *sizes])))
    reduce_depth = max(
        1, math.ceil(math.log(blocks.getNumPartitions(), _FOREST_FAN_IN))
    )
    forest = [[] for _ in range(trees)]
    rng = np.random.default_rng(seed)
    with IterationCache(cells.sparkSession) as iteration_cache:
        blocks = iteration_cache.cache(blocks)
        for _ in range(max(1, depth)):
            for batch in batched(
                forest, max(1, _FOREST_NODES // max(map(_count_leaves, forest)))
            ):
                sums = _to_dense(
                    blocks.map(
                        partial(_leaf_histogram_sums, trees=batch, sizes=sizes)
                    ).treeReduce(_merge_sums, reduce_depth)
                )
                ends = np.cumsum(
                    [_count_leaves(tree) for tree in batch[:-1]], dtype=int
                )
                for tree, tree_sums in zip(
                    batch,
                    np.split(np.stack([sums.real, sums.imag]), ends, axis=1),
                    strict=True,
                ):
                    feature_mask = (
                        rng.random((_count_leaves(tree), len(sizes))).argsort(axis=1)
                        < max_features
                    )
                    leaf_share = min_leaf_share if depth else 1.0
                    tree.append(
                        _find_best_splits(
                            tree_sums,
                            spans,
                            1.0,
                            leaf_share,
                            feature_mask.repeat(sizes, axis=1),
                        )
                    )
    return forest


def _count_leaves(tree: list[Level]) -> int:
    return len(tree[-1].value) if tree else 1


def _leaf_histogram_sums(
    block: _CellBlock | _RunBlock, trees: Sequence[list[Level]], sizes: list[int]
) -> _Sums:
    """Compute :func:`_histogram_sums` on the raw labels for the current leaves of ``trees``."""
    assignments = [
        reduce(lambda nodes, level: block.children(level, nodes), tree, block.root())
        for tree in trees
    ]
    return _histogram_sums(
        block._replace(places=assignments),
        [np.zeros(_count_leaves(tree)) for tree in trees],
        sizes,
    )


def _build_blocks(cells: DataFrame, bins: dict[str, int]) -> RDD:
    """Pack each partition's cells into arrays, grouping them into runs unless the runs would be too short."""
    (first_col, *other_cols), sizes = bins, list(bins.values())
    n_cells, n_runs = cells.agg(
        F.count("*"), F.approx_count_distinct(F.xxhash64(*(other_cols or bins)))
    ).first()
    n_partitions = math.ceil(n_cells / _TASK_CELLS)
    if not other_cols or n_cells < _MIN_RUN_CELLS * n_runs:
        sorted_df = (
            cells.repartition(n_partitions, *bins)
            .sortWithinPartitions(*bins)
            .select(*bins, "weight", "label")
        )
        return sorted_df.rdd.mapPartitions(partial(_pack_cells, sizes=sizes))
    run = F.collect_list(F.struct(F.col(first_col).alias("bin"), "weight", "label"))
    runs_df = (
        cells.repartition(n_partitions, *other_cols)
        .groupBy(*other_cols)
        .agg(run.alias("run"))
    )
    sorted_df = runs_df.sortWithinPartitions(*other_cols).select(
        *other_cols, "run.bin", "run.weight", "run.label"
    )
    return sorted_df.rdd.mapPartitions(partial(_pack_runs, sizes=sizes))


def _pack_cells(rows: Iterable[Row], sizes: Sequence[int]) -> Iterator[_CellBlock]:
    columns = _numbers(rows).reshape(-1, len(sizes) + 2).T
    weights = _downcast(columns[-2], columns[-2].max(initial=0))
    yield _CellBlock(
        _downcast(columns[:-2], max(sizes) - 1), weights, columns[-1].copy(), []
    )


def _pack_runs(rows: Iterable[Row], sizes: Sequence[int]) -> Iterator[_RunBlock]:
    if not (columns := list(zip(*rows))):
        return
    cell_bins, weights, labels = map(_numbers, columns[-3:])
    lengths = np.array([len(run) for run in columns[-1]])
    bin_bits = (sizes[0] - 1).bit_length()
    starts = (lengths.cumsum() - lengths).astype(np.int32)
    keys = np.arange(len(starts)).repeat(lengths) << bin_bits | cell_bins.astype(int)
    order = keys.argsort()
    keys = keys[order]
    cell_bins = cell_bins[order]
    weights = weights[order]
    labels = labels[order]
    bins = _downcast(np.array([cell_bins[starts], *columns[:-3]]), max(sizes) - 1)
    yield _RunBlock(
        bins,
        starts,
        _downcast(keys, keys[-1]),
        bin_bits,
        _downcast(weights, weights.max()),
        labels,
        [],
    )


def _numbers(groups: Iterable[Iterable[float]]) -> np.ndarray:
    values = np.fromiter(chain.from_iterable(groups), float)
    if not np.isfinite(values).all():
        raise ValueError("features and labels must be finite and not null")
    return values


def _downcast(values: np.ndarray, max_value: float) -> np.ndarray:
    return values.astype(np.min_scalar_type(int(max_value)), order="C")


def _advance_level(
    block: _CellBlock | _RunBlock, levels: list[Level], completed: bool, begun: bool
) -> _CellBlock | _RunBlock:
    """Route every cell one level down in each active tree.

    If ``completed``, remove the oldest tree and subtract its predictions from the residuals. If ``begun``, add a new
    tree with all cells at its root.
    """
    assignments = [
        block.children(level, nodes)
        for level, nodes in zip(levels, block.places, strict=True)
    ]
    residuals = (
        block.residuals - block.per_cell(levels[0].value, assignments.pop(0))
        if completed
        else block.residuals
    )
    if begun:
        assignments.append(block.root())
    return block._replace(residuals=residuals, places=assignments)


def _histogram_sums(
    block: _CellBlock | _RunBlock, values: list[np.ndarray], sizes: list[int]
) -> _Sums:
    """Return sparse sums of weights and weighted residuals by node and bin, for all active trees and features."""
    sums = block.sums(values, sizes)
    non_empty = sums.real > 0
    return non_empty, sums[non_empty]


def _to_dense(sums: _Sums) -> np.ndarray:
    if isinstance(sums, np.ndarray):
        return sums
    non_empty, stats = sums
    dense = np.zeros(non_empty.shape, complex)
    dense[non_empty] = stats
    return dense


def _merge_sums(left: _Sums, right: _Sums) -> np.ndarray:
    total = _to_dense(left)
    total += _to_dense(right)
    return total


def _bundle_trees(
    nodes: list[np.ndarray], max_nodes: int
) -> list[tuple[list[int], np.ndarray]]:
    """Bundle adjacent trees that have few distinct node combinations.

    Each bundle holds its tree indices and the joint node of each fragment.
    """
    bundles = []
    for tree, node in reversed(list(enumerate(nodes))):
        if bundles and bundles[-1][1].max() < max_nodes:
            later_trees, joint_nodes = bundles[-1]
            pair_id = joint_nodes * (node.max() + 1) + node
            rank = (np.bincount(pair_id) > 0).cumsum()
            if rank[-1] <= max_nodes:
                bundles[-1] = [tree, *later_trees], rank.take(pair_id) - 1
                continue
        bundles.append(([tree], node))
    return bundles


def _bundle_features(
    bins: np.ndarray, sizes: list[int], max_bins: int
) -> list[tuple[list[int], np.ndarray]]:
    """Bundle adjacent low-cardinality features so that they are aggregated in one pass.

    Each bundle holds its features' bin counts and the joint bin of each cell.
    """
    bundles = []
    for feature_bins, n_bins in zip(bins, sizes, strict=True):
        if bundles and math.prod(bundles[-1][0]) * n_bins <= max_bins:
            shape, joint_bins = bundles.pop()
            bundles.append(
                ([*shape, n_bins], joint_bins.astype(np.uint16) * n_bins + feature_bins)
            )
        else:
            bundles.append(([n_bins], feature_bins))
    return bundles


def _find_best_splits(
    sums: np.ndarray,
    spans: list[tuple[int, int]],
    shrinkage: float,
    min_leaf_share: float,
    candidate_mask: np.ndarray | bool = True,
) -> Level:
    """Find the split that most reduces squared error at each node of a tree. Ties go to the lowest feature and bin."""
    starts = np.array([start for start, _ in spans])
    left = np.concatenate(
        [sums[..., start:end].cumsum(axis=2) for start, end in spans], axis=2
    )
    no_split_bin = spans[0][1] - 1
    parent = left[..., [no_split_bin]]
    right = parent - left
    is_valid = candidate_mask & (
        np.minimum(left[0], right[0]) >= max(1, min_leaf_share * parent[0].sum())
    )
    numerator = (left[1] * right[0] - right[1] * left[0]) ** 2
    gains = np.divide(
        numerator,
        left[0] * right[0] * parent[0] ** 2,
        out=np.zeros_like(numerator),
        where=is_valid,
    )
    is_split = gains.max(axis=1) > _MIN_GAIN
    node = np.arange(len(gains))
    best_bin = np.where(is_split, gains.argmax(axis=1), no_split_bin)
    feature = np.searchsorted(starts, best_bin, side="right") - 1
    child_sums = np.stack([left[:, node, best_bin], right[:, node, best_bin]], axis=2)
    weight, residual_sum = child_sums[:, child_sums[0] > 0]
    first_child = (node + is_split.cumsum() - is_split).astype(
        np.min_scalar_type(len(weight) - 1)
    )
    last_left_bin = (best_bin - starts[feature]).astype(
        np.min_scalar_type(spans[-1][1])
    )
    return Level(
        feature,
        last_left_bin,
        gains[node, best_bin],
        first_child,
        weight,
        shrinkage * residual_sum / weight,
    )
