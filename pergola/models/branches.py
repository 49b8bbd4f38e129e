"""Training for the deep levels of random forest trees.

Deep levels have many small nodes, and aggregating each node's statistics across the cluster costs more than
moving its rows. The rows are therefore shuffled once, by the leaf they have reached, and the task that receives
a leaf grows its subtree. Each subtree is trained on a bootstrap sample of the rows in its leaf.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pergola.models.training import TrainingSet
from pergola.models.trees import (
    NODE_SCHEMA,
    TreeRouter,
    Tree,
    to_matrix,
    take_unchecked,
)
from pergola.operators.cells import apply_by_cell

# A tree's leaves are assigned round-robin to parts of about this many rows.
ROWS_PER_PART = 50_000

# Batch sizes for routing: the number of rows and trees a task processes at a time.
_ROUTED_ROWS, _ROUTED_TREES = 50_000, 50
_PARTS_PER_PARTITION = 50

# A row's bootstrap count is Poisson distributed with mean 1.
_POISSON_CDF = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(18)])

_SAMPLE_BATCH_SCHEMA = "cell int, stage int, part int, rows binary"
_SUBTREE_SCHEMA = f"cell int, stage int, part int, leaves array<int>, {NODE_SCHEMA}"
_TREE_SCHEMA = f"cell int, stage int, {NODE_SCHEMA}"


def deepen_trees(
    top_trees_df: DataFrame,
    training_sets: Sequence[TrainingSet],
    n_trees: int,
    depths: range,
    seed: int,
) -> DataFrame:
    """Extend the ``n_trees`` trees of each training set from depth ``depths.start`` to ``depths.stop``."""
    values = [training.values for training in training_sets]
    n_classes = [len(training.classes.labels) for training in training_sets]
    n_parts = [math.ceil(training.n_rows / ROWS_PER_PART) for training in training_sets]
    subtree_schema, tree_schema = (
        to_arrow_schema(StructType.fromDDL(ddl))
        for ddl in (_SUBTREE_SCHEMA, _TREE_SCHEMA)
    )

    def sample_and_route(row_batch: pa.Table, trees: pa.Table) -> pa.Table:
        cell = trees["training"][0].as_py()
        sample_batches = list(
            _iter_sample_batches(
                row_batch,
                trees,
                values[cell],
                n_classes[cell],
                depths.start,
                n_parts[cell],
            )
        )
        stages, parts, rows = zip(*sample_batches) if sample_batches else ([], [], [])
        return pa.table(
            {"cell": [cell] * len(rows), "stage": stages, "part": parts, "rows": rows}
        )

    def grow_part_subtrees(sample_batches: pa.Table) -> pa.Table:
        cell, stage, part = (
            sample_batches[name][0].as_py() for name in ("cell", "stage", "part")
        )
        rows = np.frombuffer(
            b"".join(sample_batches["rows"].to_pylist()),
            _sample_dtype(values[cell], n_classes[cell]),
        )
        leaves, node_ids = _factorize(rows["leaf"].astype(np.intp))
        rng = np.random.default_rng([seed % 2**64, stage, part])
        nodes = _grow_subtrees(
            rows, node_ids, values[cell], n_classes[cell], len(depths), rng
        )
        return _to_single_row_table([cell, stage, part, leaves, *nodes], subtree_schema)

    def assemble_tree(top_tree: pa.Table, subtrees: pa.Table) -> pa.Table:
        tree = _attach_subtrees(Tree.of(top_tree, 0), subtrees.sort_by("part"))
        return _to_single_row_table(
            [top_tree["cell"][0].as_py(), top_tree["stage"][0].as_py(), *tree],
            tree_schema,
        )

    # Split each training set's trees into batches, one cell per batch, and replicate its rows to each of them.
    n_batches = math.ceil(n_trees / _ROUTED_TREES)
    tree_batches_df = top_trees_df.withColumns(
        {
            "training": F.col("cell"),
            "cell": F.expr(f"cell * {n_batches} + stage % {n_batches}"),
        }
    )
    training_dfs = (
        training.one_by_one().select(
            "vector",
            "class_no",
            F.xxhash64(F.lit(seed), "vector", "class_no", "copy").alias("name"),
            F.explode(
                F.sequence(F.lit(i * n_batches), F.lit((i + 1) * n_batches - 1))
            ).alias("cell"),
        )
        for i, training in enumerate(training_sets)
    )
    samples_df = apply_by_cell(
        reduce(DataFrame.union, training_dfs),
        tree_batches_df,
        sample_and_route,
        StructType.fromDDL(_SAMPLE_BATCH_SCHEMA),
        _ROUTED_ROWS,
    )

    n_cores = top_trees_df.sparkSession.sparkContext.defaultParallelism
    n_partitions = n_cores * math.ceil(
        n_trees * sum(n_parts) / _PARTS_PER_PARTITION / n_cores
    )
    tree_keys = ["cell", "stage"]
    subtrees_df = (
        samples_df.repartition(n_partitions, *tree_keys, "part")
        .groupBy(*tree_keys, "part")
        .applyInArrow(grow_part_subtrees, _SUBTREE_SCHEMA)
    )
    grouped_top_trees, grouped_subtrees = (
        df.repartition(n_partitions, *tree_keys).groupBy(*tree_keys)
        for df in (top_trees_df, subtrees_df)
    )
    return grouped_top_trees.cogroup(grouped_subtrees).applyInArrow(
        assemble_tree, _TREE_SCHEMA
    )


def _sample_dtype(values: Sequence[np.ndarray], n_classes: int) -> np.dtype:
    """Return the dtype of a sampled row. Its ``bins`` are indices into each feature's distinct values."""
    bins_spec = np.min_scalar_type(max(map(len, values))), (len(values),)
    return np.dtype(
        [
            ("leaf", "i4"),
            ("class_no", np.min_scalar_type(n_classes)),
            ("draws", "u1"),
            ("bins", *bins_spec),
        ]
    )


def _iter_sample_batches(
    row_batch: pa.Table,
    trees: pa.Table,
    values: Sequence[np.ndarray],
    n_classes: int,
    depth: int,
    n_parts: int,
) -> Iterator[tuple[int, int, bytes]]:
    """Yield (stage, part, serialized rows) for each tree's bootstrap rows that reach a leaf at the full ``depth``."""
    matrix = to_matrix(row_batch["vector"])
    row_hashes = row_batch["name"].to_numpy().view(np.uint64)
    rows = np.zeros(len(row_batch), _sample_dtype(values, n_classes))
    rows["class_no"] = row_batch["class_no"].to_numpy()
    rows["bins"] = np.column_stack(
        [
            np.searchsorted(bin_values, column)
            for bin_values, column in zip(values, matrix.T)
        ]
    )
    for tree_idx, stage in enumerate(trees["stage"].to_pylist()):
        tree = Tree.of(trees, tree_idx)
        sample_counts = _bootstrap_counts(row_hashes, stage)
        router = TreeRouter(tree.feature, tree.threshold, tree.left, tree.right)
        sample_indices = np.flatnonzero(sample_counts)
        parent_ids = router.descend(
            take_unchecked(matrix, sample_indices), 0, depth - 1
        )
        reaches_depth = tree.feature[parent_ids] >= 0
        sample_indices = sample_indices[reaches_depth]
        sample = take_unchecked(rows, sample_indices)
        leaf_ids = router.descend(
            take_unchecked(matrix, sample_indices), parent_ids[reaches_depth], 1
        )
        sample["leaf"], sample["draws"] = leaf_ids, sample_counts[sample_indices]
        part_ids = take_unchecked(np.cumsum(tree.feature < 0) % n_parts, leaf_ids)
        for part in np.flatnonzero(np.bincount(part_ids)).tolist():
            yield stage, part, take_unchecked(
                sample, np.flatnonzero(part_ids == part)
            ).tobytes()


def _bootstrap_counts(row_hashes: np.ndarray, stage: int) -> np.ndarray:
    """Return each row's bootstrap count for a tree. Uses SplitMix64 on the row hash, so row order does not matter."""
    bits = row_hashes + np.uint64(stage * 0x9E3779B97F4A7C15 % 2**64)
    bits = (bits ^ bits >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    bits = (bits ^ bits >> 27) * np.uint64(0x94D049BB133111EB)
    return np.searchsorted(_POISSON_CDF, ((bits ^ bits >> 31) >> 11) * 2.0**-53)


def _grow_subtrees(
    rows: np.ndarray,
    node_ids: np.ndarray,
    values: Sequence[np.ndarray],
    n_classes: int,
    max_depth: int,
    rng: np.random.Generator,
) -> Tree:
    """Grow subtrees below ``node_ids`` with Gini splits over sqrt(n_features) random features. Roots come first."""
    n_features = len(values)
    max_bins = max(map(len, values))
    bin_values = np.concatenate(values)
    feature_offsets = np.cumsum([0, *map(len, values)])
    bins, row_offsets = rows["bins"].ravel(), np.arange(len(rows)) * n_features
    class_no, weights = rows["class_no"].astype(np.intp), rows["draws"].astype(float)
    layers, n_nodes, n_active = [], 0, node_ids.max() + 1

    def count_classes(group_ids: np.ndarray, n_groups: int) -> np.ndarray:
        return np.bincount(
            class_no * n_groups + group_ids, weights, n_classes * n_groups
        ).reshape(n_classes, -1)

    while n_active:
        node_counts, n_nodes = count_classes(node_ids, n_active), n_nodes + n_active
        feature, split_bin, best_purity = (
            np.full(n_active, -1),
            np.zeros(n_active, np.intp),
            _weighted_gini_purity(node_counts) * (1 + 1e-12),
        )
        n_candidates = (
            math.ceil(math.sqrt(n_features)) if len(layers) < max_depth else 0
        )
        for candidate_features in (
            rng.random((n_active, n_features)).argsort(axis=1).T[:n_candidates].copy()
        ):
            keys, group_ids = _factorize(
                node_ids * max_bins
                + take_unchecked(
                    bins, row_offsets + take_unchecked(candidate_features, node_ids)
                )
            )
            key_nodes = keys // max_bins
            starts = np.flatnonzero(np.diff(key_nodes, prepend=-1))
            left_counts = count_classes(group_ids, len(keys))
            left_counts[:, starts[1:]] -= node_counts[:, :-1]
            purity = _weighted_gini_purity(
                np.cumsum(left_counts, axis=1, out=left_counts)
            ) + _weighted_gini_purity(node_counts.take(key_nodes, axis=1) - left_counts)
            max_purity = np.maximum.reduceat(purity, starts)
            best_indices = np.flatnonzero(
                (purity == max_purity[key_nodes]) & (purity > best_purity[key_nodes])
            )
            best_indices = best_indices[
                np.diff(key_nodes[best_indices], prepend=-1) != 0
            ]
            improved_nodes = key_nodes[best_indices]
            (
                feature[improved_nodes],
                split_bin[improved_nodes],
                best_purity[improved_nodes],
            ) = (
                candidate_features[improved_nodes],
                keys[best_indices] % max_bins,
                max_purity[improved_nodes],
            )

        is_split, threshold = feature >= 0, np.zeros(n_active)
        lower, upper = (
            bin_values[
                feature_offsets[feature[is_split]] + split_bin[is_split] + offset
            ]
            for offset in (0, 1)
        )
        threshold[is_split] = np.clip(
            lower / 2 + upper / 2, lower, np.nextafter(upper, lower)
        )
        left_child = 2 * (np.cumsum(is_split) - 1)
        children = (
            np.where(is_split, n_nodes + left_child + offset, -1) for offset in (0, 1)
        )
        layers.append(
            Tree(
                feature,
                threshold,
                *children,
                node_counts.argmax(axis=0),
                np.ones(n_active),
            )
        )

        active_indices, n_active = (
            np.flatnonzero(take_unchecked(is_split, node_ids)),
            2 * is_split.sum(),
        )
        node_ids, row_offsets, class_no, weights = (
            take_unchecked(column, active_indices)
            for column in (node_ids, row_offsets, class_no, weights)
        )
        node_ids = take_unchecked(left_child, node_ids) + (
            take_unchecked(bins, row_offsets + take_unchecked(feature, node_ids))
            > take_unchecked(split_bin, node_ids)
        )
    return Tree(*map(np.concatenate, zip(*layers)))


def _weighted_gini_purity(counts: np.ndarray) -> np.ndarray:
    """Return total count * (1 - Gini impurity) for each column of class counts."""
    return np.einsum("ij,ij->j", counts, counts) / np.maximum(counts.sum(axis=0), 1)


def _factorize(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys and each key's index among them. Avoids a sort when the keys are small."""
    if keys.max() > 16 * len(keys):
        return np.unique(keys, return_inverse=True)
    is_used = np.bincount(keys) > 0
    return np.flatnonzero(is_used), take_unchecked(np.cumsum(is_used) - 1, keys)


def _attach_subtrees(top_tree: Tree, subtrees: pa.Table) -> Tree:
    """Attach subtrees at their leaves, which keep their predictions so the tree can still be truncated there."""
    parts, n_nodes = [top_tree := Tree(*map(np.array, top_tree))], len(top_tree.feature)
    for row_idx in range(len(subtrees)):
        leaves, nodes = subtrees["leaves"][row_idx].values.to_numpy(), Tree.of(
            subtrees, row_idx
        )
        offset = n_nodes - len(leaves)
        left, right = (
            np.where(nodes.feature >= 0, child_ids + offset, -1)
            for child_ids in (nodes.left, nodes.right)
        )
        nodes = nodes._replace(left=left, right=right)
        for name in ("feature", "threshold", "left", "right"):
            getattr(top_tree, name)[leaves] = getattr(nodes, name)[: len(leaves)]
        parts.append(Tree(*(column[len(leaves) :] for column in nodes)))
        n_nodes = offset + len(nodes.feature)
    return Tree(*map(np.concatenate, zip(*parts)))


def _to_single_row_table(
    fields: Sequence[int | np.ndarray], schema: pa.Schema
) -> pa.Table:
    columns = [
        (
            pa.ListArray.from_arrays([0, len(value)], value)
            if np.ndim(value)
            else pa.array([value])
        )
        for value in fields
    ]
    return pa.table(columns, schema.names).cast(schema)
