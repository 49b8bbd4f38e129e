"""Multiclass gradient boosting on Spark. MLlib's gradient-boosted trees only support binary classification.

The training rows and their running scores stay on the executors, in cached blocks. Roots and other large nodes
are split level by level: one job builds gradient and Hessian histograms per node and feature value, from which
the splits are chosen. The vectors of the remaining nodes are then shuffled by node, and the task that receives a
node grows its subtree. The trees of all classes, depths and folds are trained in the same jobs. Gradients are
quantized to a fixed grid, which makes their sums exact, so the trees do not depend on the partitioning.
"""

from __future__ import annotations

import gc
import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import accumulate, groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, Broadcast, StorageLevel
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pergola.models.splits import (
    SplitCriterion,
    Splits,
    SparseHistogram,
    build_gradient_histogram,
)
from pergola.models.training import TrainingSet
from pergola.models.trees import (
    MAX_DEPTH,
    TREE_SCHEMA,
    TreeRouter,
    take_unchecked,
    materialize_trees,
)
from pergola.runtime import get_shared_dir

ROWS_PER_BLOCK = 16_000

# A non-root node with at most this many vectors has its subtree grown by a single task.
ROWS_PER_BRANCH = 100_000

_SHUFFLED_ROWS_PER_TASK = 2_000_000
_MAX_TABLE_CELLS = 1_000_000
_GRID = 2.0**-20
_CHECKPOINT_ROUNDS = 10

# GC freeze threshold: more objects than a task in this module creates, but fewer than a worker's imports do.
_MANY_OBJECTS = 20_000


class _TrainingBlock(NamedTuple):
    """Distinct vectors of one training set: ``bins`` by vector, ``counts`` by class, ``scores`` by depth and class."""

    cell: int
    bins: np.ndarray
    counts: np.ndarray
    scores: np.ndarray


class _TreeNodes(NamedTuple):
    """Node arrays for several trees, roots first. Bins up to ``cut`` go to node ``left``, the rest to ``left + 1``.

    Leaves have ``feature`` set to -1.
    """

    feature: np.ndarray
    cut: np.ndarray
    left: np.ndarray
    score: np.ndarray

    @classmethod
    def leaves(cls, scores: np.ndarray) -> _TreeNodes:
        return cls(
            *(np.full(len(scores), value, np.int32) for value in (-1, 0, 0)), scores
        )

    @classmethod
    def joined(cls, parts: Iterable[_TreeNodes]) -> _TreeNodes:
        return cls(*map(np.concatenate, zip(*parts)))

    def split(
        self, splits: Splits, criterion: SplitCriterion, first_child: int
    ) -> _TreeNodes:
        """Record the splits and return the child nodes, whose IDs start at ``first_child``."""
        self.feature[splits.node], self.cut[splits.node] = (
            criterion.feature_of_bin[splits.cut],
            splits.cut,
        )
        self.left[splits.node] = first_child + 2 * np.arange(len(splits.node))
        return _TreeNodes.leaves(criterion.step(splits.sides.ravel()))

    def layers(self, roots: np.ndarray) -> list[np.ndarray]:
        """Return the node IDs and their root IDs for each level of the given trees."""
        layers = [np.tile(roots, (2, 1))]
        while (internal := layers[-1][:, self.feature[layers[-1][0]] >= 0]).size:
            layers.append(
                np.stack(
                    [
                        (self.left[internal[0], None] + [0, 1]).ravel(),
                        np.repeat(internal[1], 2),
                    ]
                )
            )
        return layers

    def router(self) -> TreeRouter:
        return TreeRouter(
            self.feature,
            self.cut.astype(np.min_scalar_type(self.cut.max())),
            self.left,
            self.left + 1,
        )


# Per training set: its current trees, and for each node its root ID if it is an active leaf, otherwise -1.
_ActiveLeaves = dict[int, tuple[_TreeNodes, np.ndarray]]


@dataclass(frozen=True)
class GradientBoosting:
    """Gradient boosting learner that fits one tree per class on the softmax loss for ``size`` rounds.

    Leaf values are Newton steps with L2 regularization ``ridge``. A split must gain more than ``min_gain``; the
    default is the AIC penalty for one extra parameter. The seed breaks ties between equally good splits.
    """

    size: int
    max_depth: int
    seed: int
    learning_rate: float = 0.1
    ridge: float = 1.0
    min_gain: float = 2.0

    def grow(
        self, training_sets: Sequence[TrainingSet], depths: Sequence[int]
    ) -> DataFrame:
        """Train and materialize the trees for each training set and depth."""
        spark = training_sets[0].counts.sparkSession
        sc = spark.sparkContext
        get_shared_dir(spark)
        builders = [_RoundBuilder(self, training, depths) for training in training_sets]
        layouts = [builder.layout for builder in builders]
        blocks = _build_block_rdd(training_sets, [layout.prior for layout in layouts])
        previous_blocks = None
        pending_rounds, tree_dfs = {}, []
        for stage in range(1, self.size + 1):
            blocks.persist(StorageLevel.MEMORY_AND_DISK)
            if stage % _CHECKPOINT_ROUNDS == 1:
                blocks.checkpoint()
            for builder in builders:
                builder.plant()
            _split_large_nodes(blocks, builders)
            if previous_blocks:
                previous_blocks.unpersist()
            _grow_small_nodes(blocks, builders)
            pending_rounds[stage] = sc.broadcast(
                [builder.harvest().plain() for builder in builders]
            )
            # Unlike a mapped RDD, a union keeps no Python reference to earlier rounds, so Spark can free them.
            blocks, previous_blocks = (
                sc.union(
                    [
                        blocks.mapPartitions(
                            partial(_update_scores, pending_rounds[stage])
                        )
                    ]
                ),
                blocks,
            )
            if stage % _CHECKPOINT_ROUNDS == 0 or stage == self.size:
                tree_dfs.append(
                    materialize_trees(_build_tree_df(spark, pending_rounds, layouts))
                )
                for round_broadcast in pending_rounds.values():
                    round_broadcast.unpersist()
                pending_rounds = {}
        previous_blocks.unpersist()
        return reduce(DataFrame.union, tree_dfs)


class _TrainingMetadata(NamedTuple):
    """The feature value of each bin and the log prior of each class for one training set."""

    values: np.ndarray
    prior: np.ndarray


class _BoostingRound(NamedTuple):
    """One round's trees for a training set: one per class for each group in ``depths``.

    For each tree of the next round, ``sources`` holds the root ID and depth limit of the tree whose scores it uses.
    """

    nodes: _TreeNodes
    depths: list[list[int]]
    sources: list[tuple[int, int]]

    def plain(self) -> tuple:
        """Convert to plain tuples. Broadcasts do not ship class definitions, and workers may lack this package."""
        return tuple(self.nodes), self.depths, self.sources

    @classmethod
    def of(cls, plain: tuple) -> _BoostingRound:
        return cls(_TreeNodes(*plain[0]), *plain[1:])


class _RoundBuilder:
    """Builds the current round's trees for one training set.

    Depth limits share trees until a tree exceeds one of them; from then on that limit gets separate trees. For
    each node, ``root`` is its root ID, ``size`` its vector count, and ``levels`` the remaining depth below it.
    """

    def __init__(
        self, settings: GradientBoosting, training: TrainingSet, depths: Sequence[int]
    ):
        self._rates = settings.learning_rate, settings.ridge, settings.min_gain
        self._random = np.random.default_rng(settings.seed)
        self._feature_of_bin = np.repeat(
            np.arange(len(training.values)), [len(values) for values in training.values]
        )
        self._n_classes = len(training.classes.labels)
        self._depths = [sorted(set(depths))]

        class_counts = dict(training.counts.groupBy("class_no").sum("n").collect())
        prior = np.log(
            [class_counts.get(class_no, 0) + 0.5 for class_no in range(self._n_classes)]
        )
        self.layout = _TrainingMetadata(np.concatenate(training.values), prior)

    def plant(self) -> None:
        self.levels = np.repeat(
            [group[-1] for group in self._depths], self._n_classes
        ).clip(1, MAX_DEPTH)
        self.root = np.arange(len(self.levels))
        self.nodes, self.size = _TreeNodes.leaves(np.zeros(len(self.root))), np.full(
            len(self.root), np.inf
        )
        precedence = self._random.permutation(self._feature_of_bin[-1] + 1)
        self.rule = SplitCriterion(self._feature_of_bin, precedence, *self._rates)

    def wanted(self, size_threshold: int) -> np.ndarray:
        """Return the root ID of each splittable leaf with more than ``size_threshold`` vectors, -1 for other nodes."""
        return np.where((self.levels > 0) & (self.size > size_threshold), self.root, -1)

    def split(self, histogram: SparseHistogram) -> None:
        """Apply the best split to each leaf in the histogram, if it exceeds the minimum gain."""
        node_ids = histogram.keys >> 32
        node_totals = np.zeros(len(self.root), complex)
        is_first_feature = self._feature_of_bin[histogram.keys & 0xFFFFFFFF] == 0
        np.add.at(
            node_totals, node_ids[is_first_feature], histogram.slopes[is_first_feature]
        )
        self.nodes.score[node_ids] = self.rule.step(node_totals[node_ids])

        splits, sizes = self.rule.best_of_sums(histogram)
        parents = np.repeat(splits.node, 2)
        self.nodes = _TreeNodes.joined(
            [self.nodes, self.nodes.split(splits, self.rule, len(self.root))]
        )
        self.root, self.size = np.append(self.root, self.root[parents]), np.append(
            self.size, sizes
        )
        self.levels = np.append(self.levels, self.levels[parents] - 1)
        self.levels[node_ids] = 0

    def graft(self, subtree_batches: Iterable[tuple[np.ndarray, _TreeNodes]]) -> None:
        """Attach subtrees, replacing each given leaf with the root of its subtree."""
        parts, n_nodes = [self.nodes], len(self.root)
        for leaves, subtrees in subtree_batches:
            offset = n_nodes - len(leaves)
            subtrees = subtrees._replace(
                left=np.where(subtrees.feature >= 0, subtrees.left + offset, 0)
            )
            for tree_column, subtree_column in zip(self.nodes, subtrees):
                tree_column[leaves] = subtree_column[: len(leaves)]
            parts.append(_TreeNodes(*(column[len(leaves) :] for column in subtrees)))
            n_nodes = offset + len(subtrees.left)
        self.nodes = _TreeNodes.joined(parts)

    def harvest(self) -> _BoostingRound:
        """Finish the round and move each depth limit that a tree has exceeded into its own group."""
        depths, self._depths, sources = self._depths, [], []
        for group_idx, group in enumerate(depths):
            roots = range(
                group_idx * self._n_classes, (group_idx + 1) * self._n_classes
            )
            actual_depth = len(self.nodes.layers(np.array(roots))) - 1
            for limit, subgroup in groupby(group, partial(min, actual_depth)):
                self._depths.append(list(subgroup))
                sources += [(root, limit) for root in roots]
        return _BoostingRound(self.nodes, depths, sources)


def _build_block_rdd(
    training_sets: Sequence[TrainingSet], priors: Sequence[np.ndarray]
) -> RDD:
    """Build the blocks, with at most one partition per core. An RDD avoids query planning for the many short jobs."""
    values = [training.values for training in training_sets]
    n_classes = [len(training.classes.labels) for training in training_sets]
    bounds = list(
        accumulate(
            (math.ceil(training.n_rows / ROWS_PER_BLOCK) for training in training_sets),
            initial=0,
        )
    )
    training_dfs = (
        training.counts.withColumns(
            {
                "cell": F.lit(cell),
                "block": start + F.pmod(F.hash("vector"), F.lit(end - start)),
            }
        )
        for cell, (training, start, end) in enumerate(
            zip(training_sets, bounds, bounds[1:])
        )
    )

    def build_blocks(rows: Iterable[Row]) -> Iterator[_TrainingBlock]:
        for _, block_rows in groupby(rows, itemgetter(-1)):
            vectors, class_nos, row_counts, (cell, *_), _ = zip(*block_rows)
            distinct, inverse = np.unique(vectors, axis=0, return_inverse=True)
            counts = np.zeros((n_classes[cell], len(distinct)), np.int32)
            counts[class_nos, inverse.ravel()] = row_counts
            offsets = accumulate(map(len, values[cell]), initial=0)
            bins = [
                offset + np.searchsorted(bin_values, column)
                for offset, bin_values, column in zip(offsets, values[cell], distinct.T)
            ]
            bins = np.column_stack(bins).astype(np.min_scalar_type(np.max(bins)))
            yield _TrainingBlock(
                cell,
                bins,
                counts,
                np.repeat(priors[cell][:, None], len(distinct), axis=1),
            )

    training_df = reduce(DataFrame.union, training_dfs)
    n_partitions = min(
        bounds[-1], training_df.sparkSession.sparkContext.defaultParallelism
    )
    return (
        training_df.repartitionById(n_partitions, "block")
        .sortWithinPartitions("block")
        .rdd.mapPartitions(build_blocks)
    )


def _get_active_leaves(
    fits: Sequence[_RoundBuilder], size_threshold: int
) -> _ActiveLeaves:
    return {
        cell: (builder.nodes, roots)
        for cell, builder in enumerate(fits)
        if (roots := builder.wanted(size_threshold)).max() >= 0
    }


def _split_large_nodes(blocks: RDD, fits: Sequence[_RoundBuilder]) -> None:
    """Split the roots, then every node too large for a single task, using one histogram job per level."""
    while active_leaves := _get_active_leaves(fits, ROWS_PER_BRANCH):
        block_histograms = blocks.mapPartitions(
            partial(_sum_partition_gradients, active_leaves)
        ).collect()
        for cell in active_leaves:
            fits[cell].split(
                SparseHistogram.merged(
                    SparseHistogram(*histogram)
                    for block_cell, histogram in block_histograms
                    if block_cell == cell
                )
            )


def _grow_small_nodes(blocks: RDD, fits: Sequence[_RoundBuilder]) -> None:
    """Shuffle the vectors of the active leaves into load-balanced partitions and grow their subtrees there."""
    if not (active_leaves := _get_active_leaves(fits, 1)):
        return
    leaves = [
        (cell, int(node))
        for cell, (_, roots) in active_leaves.items()
        for node in np.flatnonzero(roots >= 0)
    ]
    n_rows = sum(fits[cell].size[node] for cell, node in leaves)
    parallelism = min(blocks.context.defaultParallelism, n_rows / ROWS_PER_BLOCK)
    loads = np.zeros(math.ceil(max(parallelism, n_rows / _SHUFFLED_ROWS_PER_TASK)))
    task_by_leaf = {}
    costs = [
        builder.size * np.minimum(builder.levels + 1, np.log2(builder.size + 1))
        for builder in fits
    ]
    for cell, node in sorted(leaves, key=lambda leaf: -costs[leaf[0]][leaf[1]]):
        task_by_leaf[cell, node] = int(loads.argmin())
        loads[task_by_leaf[cell, node]] += costs[cell][node]

    shuffled_rdd = blocks.mapPartitions(
        partial(_key_vectors_by_task, active_leaves, task_by_leaf)
    ).partitionBy(len(loads), itemgetter(0))
    subtrees_rdd = shuffled_rdd.mapPartitions(
        partial(
            _grow_partition_subtrees,
            [(builder.rule, builder.levels) for builder in fits],
        )
    )
    subtree_batches = subtrees_rdd.collect()
    subtrees_rdd.cleanShuffleDependencies()
    for cell in active_leaves:
        fits[cell].graft(
            (roots, _TreeNodes(*nodes))
            for batch_cell, roots, nodes in subtree_batches
            if batch_cell == cell
        )


def _update_scores(
    finished: Broadcast, blocks: Iterable[_TrainingBlock]
) -> Iterator[_TrainingBlock]:
    _freeze_gc_objects()
    for cell, cell_blocks in groupby(blocks, itemgetter(0)):
        nodes, _, sources = _BoostingRound.of(finished.value[cell])
        router = nodes.router()
        for block in cell_blocks:
            scores = block.scores[[root for root, _ in sources]]
            for class_scores, (root, limit) in zip(scores, sources):
                class_scores += take_unchecked(
                    nodes.score, router.descend(block.bins, root, max(limit, 1))
                )
            yield block._replace(scores=scores)


def _freeze_gc_objects() -> None:
    # Workers run a full garbage collection after each task, which takes longer than the task itself.
    # Imported modules never become garbage, so freeze them to exclude them from collection.
    if len(gc.get_objects()) > _MANY_OBJECTS:
        gc.collect()
        gc.freeze()


def _iter_active_vectors(
    wanted: _ActiveLeaves, block: _TrainingBlock
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield, per tree, the leaf IDs, bins, and quantized gradients and Hessians of the vectors in active leaves."""
    if block.cell not in wanted:
        return
    (nodes, roots), row_counts = wanted[block.cell], block.counts.sum(axis=0).astype(
        float
    )
    router = nodes.router()
    is_active = roots >= 0
    n_classes = len(block.counts)
    for group_idx, group_roots in groupby(
        np.unique(roots[is_active]), lambda root: root // n_classes
    ):
        scores = block.scores.reshape(-1, *block.counts.shape)[group_idx]
        probs = np.exp(scores - scores.max(axis=0))
        probs /= probs.sum(axis=0)
        for root in group_roots:
            node_ids = router.descend(block.bins, root)
            class_probs = probs[root % n_classes]
            expected = row_counts * class_probs
            gradients = np.column_stack(
                [
                    block.counts[root % n_classes] - expected,
                    expected * (1 - class_probs),
                ]
            )
            columns, active_indices = (
                node_ids,
                block.bins,
                np.rint(gradients / _GRID),
            ), np.flatnonzero(take_unchecked(is_active, node_ids))
            if len(active_indices):
                yield (
                    columns
                    if len(active_indices) == len(node_ids)
                    else tuple(
                        take_unchecked(column, active_indices) for column in columns
                    )
                )


def _dequantize_gradients(quantized: np.ndarray) -> np.ndarray:
    return (quantized * _GRID).view(complex).ravel()


def _sum_partition_gradients(
    wanted: _ActiveLeaves, blocks: Iterable[_TrainingBlock]
) -> Iterator[tuple[int, tuple]]:
    """Yield each block's histogram as a plain tuple, to avoid serializing the class with every result."""
    _freeze_gc_objects()
    for block in blocks:
        if histograms := [
            SparseHistogram.of(node_ids, bins, _dequantize_gradients(quantized))
            for node_ids, bins, quantized in _iter_active_vectors(wanted, block)
        ]:
            yield block.cell, tuple(SparseHistogram.merged(histograms))


def _key_vectors_by_task(
    wanted: _ActiveLeaves,
    task_of: dict[tuple[int, int], int],
    blocks: Iterable[_TrainingBlock],
) -> Iterator[tuple]:
    """Yield each block's vectors for each active leaf, keyed by (task, training set, leaf)."""
    _freeze_gc_objects()
    for block in blocks:
        for node_ids, bins, quantized in _iter_active_vectors(wanted, block):
            quantized = quantized.astype(
                np.min_scalar_type(-int(np.abs(quantized).max()) - 1)
            )
            for leaf in np.flatnonzero(np.bincount(node_ids)).tolist():
                row_indices = np.flatnonzero(node_ids == leaf)
                yield (task_of[block.cell, leaf], block.cell, leaf), (
                    take_unchecked(bins, row_indices),
                    take_unchecked(quantized, row_indices),
                )


def _grow_partition_subtrees(
    fits: Sequence[tuple[SplitCriterion, np.ndarray]], dealt: Iterable[tuple]
) -> Iterator[tuple]:
    """Grow a partition's subtrees and yield (training set, leaf IDs, nodes). Small leaves are batched together."""
    _freeze_gc_objects()
    vectors_by_cell = defaultdict(lambda: defaultdict(list))
    for (_, cell, leaf), vectors in dealt:
        vectors_by_cell[cell][leaf].append(vectors)
    for cell, vectors_by_leaf in vectors_by_cell.items():
        (criterion, remaining_depths), leaves = fits[cell], np.array(
            sorted(vectors_by_leaf)
        )
        sizes = np.array(
            [sum(len(bins) for bins, _ in vectors_by_leaf[leaf]) for leaf in leaves]
        )
        batch_ids = (sizes.cumsum() - sizes) // (2 * ROWS_PER_BLOCK)
        for in_batch in (batch_ids == batch_id for batch_id in np.unique(batch_ids)):
            bins, quantized = map(
                np.concatenate,
                zip(
                    *(
                        part
                        for leaf in leaves[in_batch]
                        for part in vectors_by_leaf.pop(leaf)
                    )
                ),
            )
            node_ids = np.repeat(np.arange(in_batch.sum()), sizes[in_batch])
            yield cell, leaves[in_batch], tuple(
                _grow_subtrees(
                    criterion,
                    remaining_depths[leaves[in_batch]],
                    node_ids,
                    bins,
                    _dequantize_gradients(quantized),
                )
            )


def _grow_subtrees(
    criterion: SplitCriterion,
    remaining_depths: np.ndarray,
    node_ids: np.ndarray,
    bins: np.ndarray,
    gradients: np.ndarray,
) -> _TreeNodes:
    """Grow up to ``remaining_depths`` levels below a set of nodes, given all their vectors and each one's node ID."""
    n_bins, row_indices, histogram = (
        len(criterion.feature_of_bin),
        np.arange(len(node_ids)),
        None,
    )
    layers = [
        _TreeNodes.leaves(
            criterion.step(
                np.bincount(node_ids, gradients.real)
                + 1j * np.bincount(node_ids, gradients.imag)
            )
        )
    ]
    n_nodes = 0

    def should_use_dense_histogram() -> bool:
        return len(remaining_depths) * n_bins <= min(
            _MAX_TABLE_CELLS, 4 * len(row_indices) * bins.shape[1]
        )

    while True:
        layer = layers[-1]
        n_nodes = n_nodes + len(remaining_depths)
        if histogram is None and should_use_dense_histogram():
            histogram = build_gradient_histogram(
                node_ids,
                take_unchecked(bins, row_indices),
                take_unchecked(gradients, row_indices),
                len(remaining_depths),
                n_bins,
            )
        if histogram is None:
            splits, _ = criterion.best_of_sums(
                SparseHistogram.merged(
                    [
                        SparseHistogram.of(
                            node_ids,
                            take_unchecked(bins, row_indices),
                            take_unchecked(gradients, row_indices),
                        )
                    ]
                )
            )
        else:
            splits = criterion.best_of_table(histogram)
        splits = Splits(
            *(column[remaining_depths[splits.node] > 0] for column in splits)
        )
        layers.append(layer.split(splits, criterion, n_nodes))

        has_active_children = (layer.feature >= 0) & (remaining_depths > 1)
        if not has_active_children.any():
            return _TreeNodes.joined(layers)
        if not has_active_children.all():
            active_indices = np.flatnonzero(
                take_unchecked(has_active_children, node_ids)
            )
            node_ids, row_indices = take_unchecked(
                node_ids, active_indices
            ), take_unchecked(row_indices, active_indices)
        row_bins = take_unchecked(
            bins.ravel(),
            row_indices * bins.shape[1]
            + take_unchecked(layer.feature.astype(np.intp), node_ids),
        )
        node_ids = take_unchecked(layer.left - np.intp(n_nodes), node_ids) + (
            row_bins > take_unchecked(layer.cut.astype(bins.dtype), node_ids)
        )
        remaining_depths = np.repeat(remaining_depths[splits.node] - 1, 2)
        reuse_histogram = histogram is not None and should_use_dense_histogram()
        histogram = (
            _build_child_histograms(
                histogram[splits.node], node_ids, row_indices, bins, gradients
            )
            if reuse_histogram
            else None
        )


def _build_child_histograms(
    parent_histograms: np.ndarray,
    node_ids: np.ndarray,
    rows: np.ndarray,
    bins: np.ndarray,
    gradients: np.ndarray,
) -> np.ndarray:
    """Build the smaller child's histogram and derive its sibling's by subtracting it from the parent's."""
    sizes = np.bincount(node_ids, minlength=2 * len(parent_histograms))
    smaller_children = 2 * np.arange(len(parent_histograms)) + (
        sizes[1::2] < sizes[::2]
    )
    is_smaller = np.zeros(len(sizes), bool)
    is_smaller[smaller_children] = True
    selected_indices = np.flatnonzero(take_unchecked(is_smaller, node_ids))
    rows = take_unchecked(rows, selected_indices)
    histograms = build_gradient_histogram(
        take_unchecked(node_ids, selected_indices),
        take_unchecked(bins, rows),
        take_unchecked(gradients, rows),
        len(sizes),
        parent_histograms.shape[1],
    )
    histograms[smaller_children ^ 1] = parent_histograms - histograms[smaller_children]
    return histograms


def _build_tree_df(
    spark: SparkSession,
    rounds: dict[int, Broadcast],
    layouts: Sequence[_TrainingMetadata],
) -> DataFrame:
    """Build a DataFrame with one row per tree from the given completed rounds."""
    schema = StructType.fromDDL(TREE_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def build_tree_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for stage in (stage for batch in batches for stage in batch["id"].to_pylist()):
            for cell, (round_tuple, layout) in enumerate(
                zip(rounds[stage].value, layouts)
            ):
                columns = _build_tree_columns(
                    cell, stage, _BoostingRound.of(round_tuple), layout
                )
                yield pa.record_batch(columns, arrow_schema.names).cast(arrow_schema)

    n_partitions = min(len(rounds), spark.sparkContext.defaultParallelism)
    return spark.range(min(rounds), max(rounds) + 1, 1, n_partitions).mapInArrow(
        build_tree_batches, schema
    )


def _build_tree_columns(
    cell: int, stage: int, finished: _BoostingRound, layout: _TrainingMetadata
) -> list[pa.Array]:
    """Convert a round's trees to Arrow columns, nodes in level order. First-round scores include the log priors."""
    nodes = finished.nodes
    depths = [group for group in finished.depths for _ in layout.prior]
    n_trees = len(depths)
    level_order = np.concatenate(nodes.layers(np.arange(n_trees)), axis=1)
    node_ids, root_ids = level_order[:, np.argsort(level_order[1], kind="stable")]
    offsets = np.searchsorted(root_ids, np.arange(n_trees + 1))
    local_ids = np.empty_like(node_ids)
    local_ids[node_ids] = np.arange(len(node_ids)) - offsets[root_ids]
    left = local_ids[nodes.left[node_ids]]
    target = root_ids % len(layout.prior)
    score = nodes.score[node_ids] + (layout.prior[target] if stage == 1 else 0)
    node_columns = (
        nodes.feature[node_ids],
        layout.values[nodes.cut[node_ids]],
        left,
        left + 1,
        target,
        score,
    )
    tree_columns = [cell] * n_trees, [stage] * n_trees, depths
    return [
        *map(pa.array, tree_columns),
        *(pa.ListArray.from_arrays(offsets, column) for column in node_columns),
    ]
