"""Exact k-nearest-neighbour search and classification as a spatial join.

The training points are partitioned into cells of bounded size. Each query first searches its home
cell, the one that contains it. The distance to its k-th neighbour there bounds the search radius,
so it is then sent only to the other cells whose bounding box lies within that radius. Those cells
contribute only points that rank ahead of that neighbour. No query is compared with every point,
however far away its neighbours are.

Training points that span several cells are shuffled once and reused by all later searches.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from typing import Any, ClassVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from pergola.functions.numeric import all_finite
from pergola.models.space import PointIndex, KdTree, squared_distances
from pergola.operators.cells import PartitionedModel, apply_by_cell
from pergola.runtime import checkpoint

CELL_POINTS = 100_000

# Cell boundaries are computed from a sample of the points. The sample affects load balance, never results.
_SAMPLE_PER_CELL = 32
_MAX_SAMPLE = 4_000_000
_QUERIES_AT_ONCE = 10_000

# A task holds its queries and their results in memory.
QUERIES_PER_TASK = 50_000


@dataclass
class KnnModel:
    """Classifier that takes a majority vote of the ``k`` nearest training ``points`` (``id``, ``label``, ``point``).

    Neighbours are ranked by squared Euclidean distance rounded to nine decimals, then by ascending id.
    An id may be a struct.
    """

    kind: ClassVar[str] = "neighbours"

    points: DataFrame
    features: Sequence[str]
    k: int
    cell_points: int = CELL_POINTS

    @classmethod
    def fit(
        cls,
        rows: DataFrame,
        features: Sequence[str],
        label_col: str,
        id_col: str,
        k: int,
        cell_points: int = CELL_POINTS,
        distinct_points: bool = False,
    ) -> KnnModel:
        """Store the labelled rows with finite features as training points.

        Among duplicate points, only the k with the smallest ids can ever be neighbours. Spark applies
        that limit before the shuffle, so a point repeated a billion times costs k rows. Set
        ``distinct_points`` to skip that shuffle when ``rows`` is known to have no duplicate points.
        """
        training_df = rows.filter(all_finite(features) & F.col(label_col).isNotNull())
        if not distinct_points:
            point_window = Window.partitionBy(*features).orderBy(id_col)
            training_df = training_df.withColumn(
                "_copy", F.row_number().over(point_window)
            ).filter(F.col("_copy") <= k)
        points = training_df.select(
            F.col(id_col).alias("id"),
            F.col(label_col).alias("label"),
            _point_column(features),
        )
        return cls(checkpoint(points), features, k, cell_points)

    def to_saved(self) -> tuple[DataFrame, dict[str, Any]]:
        """Return the table and the JSON settings to store in the registry."""
        return self.points, {
            "features": list(self.features),
            "k": self.k,
            "cell_points": self.cell_points,
        }

    @classmethod
    def from_saved(cls, table: DataFrame, settings: dict[str, Any]) -> KnnModel:
        """Restore a model from the output of :meth:`to_saved`."""
        return cls(table, **settings)

    def predict(self, rows: DataFrame) -> DataFrame:
        """Add ``prediction`` to the rows with finite features; null if the model has no training points."""
        result_df = self.search(rows)
        return result_df.withColumn(
            "prediction", majority_vote(F.col("neighbours.label"))["label"]
        ).drop("neighbours")

    def search(self, rows: DataFrame, slack: float = 1.0) -> DataFrame:
        """Add ``neighbours``, nearest first, to the rows with finite features.

        Each neighbour has an ``id``, a ``label`` and a ``distance``. A ``slack`` above 1 prunes more
        aggressively: the i-th result may then be up to ``slack`` times as far as the true i-th neighbour.
        """
        queries = rows.filter(all_finite(self.features))
        point_col = _point_column(self.features)
        neighbour = F.expr("struct(0D AS rank, id, label, 0D AS distance)")
        neighbours_field = self.points.select(
            F.array(neighbour).alias("neighbours")
        ).schema.toNullable()[0]
        if self._n_points == 0:
            return queries.withColumn(
                "neighbours", F.array().cast(neighbours_field.dataType)
            )

        tree, cells = self._cells
        search_cell = partial(_search_cell, k=self.k, slack=slack)
        # Each task gets a copy of its cell, which should not be much larger than the task's batch of queries.
        max_task_rows = max(QUERIES_PER_TASK, self._cell_size // 2)

        def run_search(
            probes_df: DataFrame,
            search_fn: Callable = search_cell,
            *extra_fields: StructField,
        ) -> DataFrame:
            schema = StructType(
                [
                    *probes_df.drop("cell").schema.toNullable(),
                    neighbours_field,
                    *extra_fields,
                ]
            )
            return apply_by_cell(
                probes_df, cells, search_fn, schema, max_task_rows, derived=[point_col]
            )

        # The checkpoint in apply_by_cell materializes these ids before anything depends on them.
        queries = queries.withColumn("_query", F.monotonically_increasing_id())
        if tree is None:
            return run_search(queries.withColumn("cell", F.lit(0))).drop("_query")

        # Search and find candidate cells in one UDF, since each UDF in a stage needs its own Python worker per core.
        def search_home_cell(batch: pa.Table, cell: pa.Table) -> pa.Table:
            result = search_cell(batch, cell)
            return result.append_column(
                "_near",
                _find_candidate_cells(
                    tree, result.append_column("point", batch["point"]), slack
                ),
            )

        def search_candidate_cell(batch: pa.Table, cell: pa.Table) -> pa.Table:
            return search_cell(
                batch, cell, reach=pc.struct_field(batch["_last"], "rank").to_numpy()
            )

        candidates_field = StructField("_near", ArrayType(LongType()))
        home_df = checkpoint(
            run_search(
                queries.withColumn("cell", _assign_cell(tree, point_col)),
                search_home_cell,
                candidates_field,
            )
        )
        boundary_df = home_df.filter("size(_near) > 0")
        probes_df = boundary_df.select(
            "_query",
            *self.features,
            F.array_max("neighbours").alias("_last"),
            F.explode("_near").alias("cell"),
        )
        closer_neighbours = F.filter(
            "neighbours", lambda candidate: candidate < F.col("_last")
        )
        extra_neighbours_df = (
            run_search(probes_df, search_candidate_cell)
            .filter("array_min(neighbours) < _last")
            .select("_query", closer_neighbours.alias("neighbours"))
            .groupBy("_query")
            .agg(F.flatten(F.collect_list("neighbours")).alias("_more"))
        )
        merged_df = boundary_df.join(extra_neighbours_df, "_query", "left").withColumn(
            "neighbours",
            F.slice(
                F.sort_array(F.concat("neighbours", F.coalesce("_more", F.array()))),
                1,
                self.k,
            ),
        )
        output_cols = [*rows.columns, "neighbours"]
        return (
            home_df.filter("size(_near) = 0")
            .select(*output_cols)
            .union(merged_df.select(*output_cols))
        )

    @cached_property
    def _n_points(self) -> int:
        return self.points.count()

    @property
    def _sampled_per_cell(self) -> int:
        return max(_SAMPLE_PER_CELL, 4 * self.k)

    @property
    def _cell_size(self) -> int:
        """Target points per cell: ``cell_points``, increased if the sample would exceed ``_MAX_SAMPLE``."""
        return max(
            self.cell_points, self._n_points * self._sampled_per_cell // _MAX_SAMPLE
        )

    @cached_property
    def _cells(self) -> tuple[None, DataFrame] | tuple[KdTree, PartitionedModel]:
        """The k-d tree of cells (None if there is only one cell) and the points with their assigned ``cell``."""
        if self._n_points <= self.cell_points:
            return None, self.points.withColumn("cell", F.lit(0))

        fraction = min(self._sampled_per_cell / self._cell_size, 1.0)
        sample = self.points.select("point").sample(fraction, seed=0).toArrow()
        tree = KdTree.split(_to_matrix(sample["point"]), self._sampled_per_cell, self.k)

        leaves = np.flatnonzero(tree.left < 0).tolist()
        cells = PartitionedModel.of(
            self.points.withColumn("cell", _assign_cell(tree, F.col("point"))), leaves
        )
        coordinates = [F.col("point")[axis] for axis in range(len(self.features))]
        boxes = (
            cells.table.groupBy("cell")
            .agg(
                F.array(*map(F.min, coordinates)).alias("low"),
                F.array(*map(F.max, coordinates)).alias("high"),
            )
            .toArrow()
        )
        tree.enclose(
            boxes["cell"].to_numpy(),
            _to_matrix(boxes["low"]),
            _to_matrix(boxes["high"]),
        )
        return tree, cells


def majority_vote(labels: Column) -> Column:
    """Return the most frequent ``label`` in an array and its ``votes``; ties go to the smallest label."""

    def count_votes(label: Column) -> Column:
        votes = F.size(labels) - F.size(F.array_remove(labels, label))
        return F.struct(
            (-votes).alias("order"), label.alias("label"), votes.alias("votes")
        )

    return F.array_min(F.transform(F.array_distinct(labels), count_votes))


def _point_column(features: Sequence[str]) -> Column:
    return F.array(*features).cast("array<double>").alias("point")


def _to_matrix(points: pa.Array | pa.ChunkedArray) -> np.ndarray:
    values = points.combine_chunks() if isinstance(points, pa.ChunkedArray) else points
    return values.flatten().to_numpy().reshape(len(values), -1 if len(values) else 0)


def _assign_cell(tree: KdTree, point_col: Column) -> Column:
    @F.arrow_udf("bigint")
    def find_home_cell(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for points in batches:
            yield pa.array(tree.home(_to_matrix(points)))

    return find_home_cell(point_col)


def _find_candidate_cells(
    tree: KdTree, home_results: pa.Table, slack: float
) -> pa.ChunkedArray:
    """For each query, list the other cells within the distance of its farthest neighbour so far."""
    chunks = []
    for batch in home_results.to_batches(_QUERIES_AT_ONCE):
        sq_dists = pc.list_flatten(batch["neighbours"]).field("rank").to_numpy()
        sq_radii = (
            sq_dists[pc.list_value_length(batch["neighbours"]).to_numpy().cumsum() - 1]
            / slack**2
        )
        query_idx, cell_ids = tree.within(_to_matrix(batch["point"]), sq_radii)
        order = np.argsort(query_idx, kind="stable")
        chunks.append(
            pa.ListArray.from_arrays(
                np.searchsorted(query_idx[order], np.arange(len(batch) + 1)),
                cell_ids[order],
            )
        )
    return pa.chunked_array(chunks, pa.list_(pa.int32()))


def _search_cell(
    queries: pa.Table,
    cell: pa.Table,
    k: int,
    slack: float,
    reach: np.ndarray | float = np.inf,
) -> pa.Table:
    """Return ``queries`` with their ``neighbours`` in one cell; ``reach`` is the squared search radius."""
    sort_keys = cell.select(["id", "label"]).flatten()
    cell = cell.take(
        pc.sort_indices(
            sort_keys, [(i, "ascending") for i in range(sort_keys.num_columns)]
        )
    )
    points = _to_matrix(cell["point"])
    query_points = _to_matrix(queries["point"])
    reach = np.broadcast_to(reach, len(query_points))
    chunks = []
    with np.errstate(over="ignore", invalid="ignore"):
        index = PointIndex(points, k)
        for start in range(0, len(query_points), _QUERIES_AT_ONCE):
            batch = query_points[start : start + _QUERIES_AT_ONCE]
            best_idx, sq_dists = index.nearest(
                batch, slack, reach[start : start + _QUERIES_AT_ONCE]
            )
            distances = np.sqrt(squared_distances(batch[:, None], points[best_idx]))
            ids, labels = (
                cell[name].take(best_idx.ravel()).combine_chunks()
                for name in ("id", "label")
            )
            neighbours = pa.StructArray.from_arrays(
                [pa.array(sq_dists.ravel()), ids, labels, pa.array(distances.ravel())],
                names=["rank", "id", "label", "distance"],
            )
            chunks.append(
                pa.ListArray.from_arrays(
                    np.arange(len(batch) + 1) * index.k, neighbours
                )
            )
    return queries.drop_columns(["cell", "point"]).append_column(
        "neighbours", pa.chunked_array(chunks)
    )
