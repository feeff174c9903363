"""Exact and approximate k-nearest-neighbour join of ``(row_id, features)`` rows by Euclidean distance.

* The approximate join clusters the candidates into k-means cells of about ``4 sqrt(n)`` rows and routes each query
  only to its nearest cells. The number of cells to probe is calibrated on the data for a target recall.
* The exact join is a brute-force search, as distance bounds prune too little in a hundred noisy dimensions to be
  worth their cost. Its work grows with the number of queries times the number of candidates. Each side is shuffled
  and stored only once, in strips (row blocks), and a task reads one strip from each side.

Queries and candidates are grouped into tiles of bounded size, so a skewed cell is split across many tasks.
A tile returns only ``k`` rows per query; the full set of query-candidate pairs is never emitted.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import RDD
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelsift.functions.vectors import array_literal, to_matrix
from reelsift.operators.blocks import RowBlocks, row_slices
from reelsift.operators.cells import (
    DOT_PRODUCT_TOLERANCE,
    VoronoiCells,
    distance_chunks,
    sample_vectors,
    squared_norms,
)
from reelsift.session import materialize, ship_package
from reelsift.sources.tables import create_local_dataframe

# Distances equal to this many decimals are treated as ties, which are broken by the lower id.
DISTANCE_DECIMALS = 9

RECALL_PROBES = 256
DEFAULT_RECALL = 0.9

MAX_TILE_ROWS = 65_536
MIN_TILE_QUERIES = 256

_PAIRS = pa.schema(
    {"row_id": pa.int64(), "neighbor_id": pa.int64(), "distance": pa.float64()}
)
_PAIRS_DDL = "row_id bigint, neighbor_id bigint, distance double"
_TIE_TOLERANCE = 2 * 10.0**-DISTANCE_DECIMALS
_TARGET_GROUPS = 128
_QUERY_BATCH_SIZE = 4096
# Sized so that the matrix product of points and targets stays in the CPU cache until its group minima are computed.
_SCREENED_POINTS = 256
_SCREENED_TARGETS = 1024
_SCREENED_GROUP = 64
# Squared-norm limits for float32 dot products: no overflow up to the upper one, possible underflow below the lower.
_MOST_SINGLE, _LEAST_SINGLE = 1e30, 1e-30


def nearest_neighbors(
    queries: DataFrame,
    k: int,
    candidates: DataFrame | None = None,
    recall: float | None = None,
) -> DataFrame:
    """Return ``(row_id, place, neighbor_id, distance)`` for up to ``k`` nearest candidates of each query.

    Without ``candidates``, this is a self-join that excludes self-matches. With a ``recall`` below 1, the search is
    approximate and aims to find that fraction of the true neighbours; reported distances are exact either way.
    """
    within_table = candidates is None
    max_duplicates = k + within_table
    members = materialize(
        _limit_duplicate_vectors(
            queries if within_table else candidates, max_duplicates
        )
    )
    n_members = members.count()
    if not n_members:
        return _first_places(
            create_local_dataframe(queries.sparkSession, [], _PAIRS_DDL), k
        )

    ship_package(queries.sparkSession)
    if recall is None or recall >= 1:
        return _first_places(
            _brute_force_search(
                queries.select("row_id", "features"),
                members,
                n_members,
                k,
                within_table,
            ),
            k,
        )
    index = _CellIndex.build(members, n_members, queries, k, within_table, recall)
    routed_queries = index.route_to_nearest(queries.select("row_id", "features"))
    return _first_places(index.search(routed_queries), k)


def _limit_duplicate_vectors(candidates: DataFrame, max_duplicates: int) -> DataFrame:
    """Keep the ``max_duplicates`` lowest ids per distinct vector. Ties break by id, so the rest are never neighbours.

    Spark applies the limit in each task before the shuffle, so a heavily duplicated vector does not cause skew.
    """
    vector_window = Window.partitionBy(F.xxhash64("features"), "features").orderBy(
        "row_id"
    )
    ranked = candidates.select(
        "row_id", "features", F.row_number().over(vector_window).alias("copy")
    )
    return ranked.where(F.col("copy") <= max_duplicates).drop("copy")


def _first_places(pairs: DataFrame, k: int) -> DataFrame:
    rounded = F.rint(F.col("distance") * 10.0**DISTANCE_DECIMALS)
    rank_window = Window.partitionBy("row_id").orderBy(rounded, "neighbor_id")
    ranked = pairs.select(
        "row_id",
        F.row_number().over(rank_window).alias("place"),
        "neighbor_id",
        "distance",
    )
    return ranked.where(F.col("place") <= k)


def _brute_force_search(
    queries: DataFrame, members: DataFrame, n_members: int, k: int, within_table: bool
) -> DataFrame:
    """Return each query's ``k`` nearest neighbours within each strip of candidates."""
    spark = queries.sparkSession
    n_queries = queries.count()
    if not n_queries:
        return create_local_dataframe(spark, [], _PAIRS_DDL)
    n_tile_cols = math.ceil(n_members / MAX_TILE_ROWS)
    queries_per_core = n_queries * n_tile_cols / spark.sparkContext.defaultParallelism
    n_tile_rows = math.ceil(
        n_queries / min(max(queries_per_core, MIN_TILE_QUERIES), MAX_TILE_ROWS / 2)
    )
    tiles = _materialize_strips(queries, n_queries, n_tile_rows).cartesian(
        _materialize_strips(members, n_members, n_tile_cols)
    )
    serialized_pairs = tiles.flatMap(partial(_search_strips, k, within_table))
    return spark.createDataFrame(serialized_pairs, "pairs binary").mapInArrow(
        _unpack_pairs, _PAIRS_DDL
    )


def _materialize_strips(rows: DataFrame, n_rows: int, n_strips: int) -> RDD:
    with RowBlocks.pack(
        rows, "row_id", _ids_and_features, n_rows, n_strips, MAX_TILE_ROWS
    ) as strips:
        strips.checkpoint()
    return strips.rdd


def _search_strips(
    k: int, within_table: bool, tile: tuple[tuple, tuple]
) -> Iterator[tuple[bytes]]:
    (query_ids, points), members = tile[0], _TileCandidates(*tile[1])
    for rows in row_slices(len(points), _QUERY_BATCH_SIZE):
        pairs = pa.concat_tables(
            _search_slice(query_ids[rows], points[rows], members, k, within_table)
        )
        yield (pickle.dumps(pairs.combine_chunks()),)


def _unpack_pairs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for pairs in batch["pairs"]:
            yield from pickle.loads(pairs.as_py()).to_batches()


@dataclass(frozen=True)
class _CellIndex:
    """Inverted file (IVF) index: candidates with their assigned ``cell``, plus cell sizes and search parameters."""

    members: DataFrame
    cells: VoronoiCells
    sizes: np.ndarray
    n_first_cells: int
    k: int
    within_table: bool

    @classmethod
    def build(
        cls,
        members: DataFrame,
        n_members: int,
        queries: DataFrame,
        k: int,
        within_table: bool,
        recall: float,
    ) -> _CellIndex:
        n_cells = math.ceil(math.sqrt(n_members) / 4)
        n_probe_cells = 1
        with RowBlocks.pack(members, "row_id", _features, n_members) as blocks:
            cells = VoronoiCells.fit(
                blocks, sample_vectors(members, n_members, n_cells, "cell seed")
            )
            if n_queries := queries.count():
                probes = sample_vectors(
                    queries, n_queries, RECALL_PROBES, "recall probe"
                )
                # In a self-join a probe also matches itself, which must not count towards the recall.
                adjusted_recall = (recall * k + within_table) / (k + within_table)
                n_probe_cells = cells.count_for_recall(
                    blocks, probes, k + within_table, adjusted_recall
                )

        @F.arrow_udf("int")
        def assign_cell(features: pa.Array) -> pa.Array:
            return pa.array(cells.homes(to_matrix(features)))

        assigned = materialize(members.withColumn("cell", assign_cell("features")))
        return cls(
            assigned,
            cells,
            _count_rows_per_cell(assigned, len(cells)),
            n_probe_cells,
            k,
            within_table,
        )

    def route_to_nearest(self, queries: DataFrame) -> DataFrame:
        """Add the ``cells`` to search for each query. They always contain enough candidates for its top ``k``."""
        find_nearest = partial(
            self.cells.nearest,
            n_cells=self.n_first_cells,
            sizes=self.sizes,
            min_members=self.k + self.within_table,
        )

        @F.arrow_udf("array<int>")
        def find_nearest_cells(features: pa.Array) -> pa.Array:
            return find_nearest(to_matrix(features))

        return materialize(queries.withColumn("cells", find_nearest_cells("features")))

    def search(self, routed_queries: DataFrame) -> DataFrame:
        """Return each query's ``k`` nearest neighbours within each tile.

        A cell's queries and members are each split into strips, forming a grid of tiles with one row per query strip
        and one column per member strip. Tiles are assigned to tasks round-robin.
        """
        cell_queries = routed_queries.select(
            "row_id", "features", F.explode("cells").alias("cell")
        )
        query_counts = _count_rows_per_cell(cell_queries, len(self.sizes))
        n_cores = routed_queries.sparkSession.sparkContext.defaultParallelism
        queries_per_strip = int(
            np.clip(
                math.ceil(query_counts.sum() / n_cores), MIN_TILE_QUERIES, MAX_TILE_ROWS
            )
        )
        n_query_strips = -(-query_counts // queries_per_strip)
        n_member_strips = -(-self.sizes // MAX_TILE_ROWS)
        n_tiles = n_query_strips * n_member_strips
        tile_offset, n_tile_rows, n_tile_cols = (
            array_literal(per_cell, "bigint")[F.col("cell")]
            for per_cell in (
                np.cumsum(n_tiles) - n_tiles,
                n_query_strips,
                n_member_strips,
            )
        )

        def hash_to_strip(n_strips: Column) -> Column:
            return F.pmod(F.xxhash64("row_id"), n_strips)

        def explode_strips(n_strips: Column) -> Column:
            return F.explode(F.sequence(F.lit(0), n_strips - 1))

        def assign_tiles(
            df: DataFrame, tile_row: Column, tile_col: Column, is_query: bool
        ) -> DataFrame:
            tiled = df.where(n_tile_rows * n_tile_cols > 0).select(
                "*", tile_row.alias("down"), tile_col.alias("across")
            )
            tile = tile_offset + F.col("down") * n_tile_cols + F.col("across")
            return tiled.select(
                tile.alias("tile"),
                F.lit(is_query).alias("is_query"),
                "row_id",
                "features",
            )

        tiled_queries = assign_tiles(
            cell_queries,
            hash_to_strip(n_tile_rows),
            explode_strips(n_tile_cols),
            is_query=True,
        )
        tiled_members = assign_tiles(
            self.members,
            explode_strips(n_tile_rows),
            hash_to_strip(n_tile_cols),
            is_query=False,
        )
        max_tasks = max(
            n_cores,
            int(routed_queries.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        )
        n_tasks = int(np.clip(n_tiles.sum(), 1, max_tasks))
        task_rows = tiled_queries.union(tiled_members).withColumn(
            "task", (F.col("tile") % n_tasks).cast("int")
        )
        tiles = task_rows.repartitionById(n_tasks, "task").groupBy("task", "tile")
        k, within_table = self.k, self.within_table
        return tiles.applyInArrow(
            lambda tile: _search_tile(tile, k, within_table), _PAIRS_DDL
        )


def _features(table: pa.Table) -> np.ndarray:
    return to_matrix(table["features"])


def _ids_and_features(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    return table["row_id"].to_numpy(), _features(table)


def _count_rows_per_cell(rows: DataFrame, n_cells: int) -> np.ndarray:
    counts = dict(rows.groupBy("cell").count().collect())
    return np.array([counts.get(cell, 0) for cell in range(n_cells)])


def _search_tile(tile: pa.Table, k: int, within_table: bool) -> pa.Table:
    """Search one tile. Only the candidates are copied in full; the queries are extracted in batches."""
    members = tile.filter(pc.invert(tile["is_query"])).combine_chunks()
    if members.num_rows in (0, tile.num_rows):
        return _PAIRS.empty_table()
    members = _TileCandidates(*_ids_and_features(members))
    results = []
    for rows in row_slices(tile.num_rows, _QUERY_BATCH_SIZE):
        if (queries := tile[rows].filter(tile["is_query"][rows])).num_rows:
            results += _search_slice(
                *_ids_and_features(queries), members, k, within_table
            )
    return pa.concat_tables(results)


def _search_slice(
    query_ids: np.ndarray,
    points: np.ndarray,
    members: _TileCandidates,
    k: int,
    within_table: bool,
) -> Iterator[pa.Table]:
    """Shortlist candidates with a fast but inexact matrix product, then rerank them by exact distance."""
    member_ids, targets = members.ids, members.targets
    for query_idx, member_idx in members.shortlists(
        points, min(k + within_table, len(targets))
    ):
        distances = np.empty(len(query_idx))
        for chunk in distance_chunks(len(query_idx), points.shape[1]):
            distances[chunk] = np.sqrt(
                squared_norms(points[query_idx[chunk]] - targets[member_idx[chunk]])
            )
        is_self = within_table & (query_ids[query_idx] == member_ids[member_idx])
        order = np.lexsort(
            (
                member_ids[member_idx],
                distances.round(DISTANCE_DECIMALS),
                is_self,
                query_idx,
            )
        )
        top_k = order[
            (np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx) < k)
            & ~is_self[order]
        ]
        yield pa.table(
            [
                query_ids[query_idx[top_k]],
                member_ids[member_idx[top_k]],
                distances[top_k],
            ],
            schema=_PAIRS,
        )


class _TileCandidates:
    """The candidates of a tile, with a centred float32 copy used to prune nearly all of them.

    Pruning allows for a per-pair bound on the rounding error, so no true neighbour is dropped.
    """

    def __init__(self, ids: np.ndarray, targets: np.ndarray):
        self.ids, self.targets = ids, targets
        self._centre = np.median(targets[:_SCREENED_TARGETS], axis=0)
        self._error = 2 * (targets.shape[1] + 4) * float(np.finfo(np.float32).eps)
        self._lengths = np.zeros(
            math.ceil(len(targets) / _SCREENED_GROUP) * _SCREENED_GROUP
        )
        self._single = np.empty((len(targets), targets.shape[1] + 1), np.float32)
        self._products = np.full(
            (len(self._lengths), _SCREENED_POINTS), np.inf, np.float32
        )
        with np.errstate(over="ignore"):
            for rows in row_slices(len(targets), _SCREENED_TARGETS):
                centred = targets[rows] - self._centre
                self._lengths[rows] = squared_norms(centred)
                self._single[rows, :-1], self._single[rows, -1] = (
                    centred,
                    (1 - self._error) * self._lengths[rows],
                )

    def shortlists(
        self, points: np.ndarray, count: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield ``(point, target)`` indices like ``_shortlist_candidates``, the fallback when float32 cannot prune."""
        for rows in row_slices(len(points), _SCREENED_POINTS):
            shortlist = self._screen(points[rows] - self._centre, count)
            for point_idx, target_idx in (
                [shortlist]
                if shortlist
                else _shortlist_candidates(points[rows], self.targets, count)
            ):
                yield point_idx + rows.start, target_idx

    def _screen(
        self, centred: np.ndarray, count: int
    ) -> tuple[np.ndarray, np.ndarray] | None:
        sq_norms = squared_norms(centred)
        max_sq_norms = self._lengths.reshape(-1, _SCREENED_GROUP).max(axis=1)
        if (
            len(max_sq_norms) < 2 * count
            or not sq_norms.max() + max_sq_norms.max() < _MOST_SINGLE
        ):
            return None
        right = np.vstack([-2 * centred.T, np.ones(len(centred))]).astype(np.float32)
        # Adding ``point_terms`` to the products gives lower bounds on the squared distances.
        products = self._products[:, : len(centred)]
        point_terms = (1 - self._error) * sq_norms - _LEAST_SINGLE
        minima = []
        for rows in row_slices(len(products), _SCREENED_TARGETS):
            np.matmul(
                self._single[rows], right, out=products[: len(self._single)][rows]
            )
            minima.append(
                products[rows].reshape(-1, _SCREENED_GROUP, len(centred)).min(axis=1)
            )
        minima = np.ascontiguousarray(np.concatenate(minima).T)
        bounds = np.partition(
            minima + 2 * self._error * max_sq_norms, count - 1, axis=1
        )[:, count - 1]
        limits = (
            np.sqrt(bounds + (1 + self._error) * sq_norms + _LEAST_SINGLE)
            + _TIE_TOLERANCE
        ) ** 2 - point_terms
        point_idx, group_idx = np.divmod(
            np.flatnonzero(minima <= limits[:, None]), len(max_sq_norms)
        )
        is_close = (
            products.reshape(len(max_sq_norms), _SCREENED_GROUP, -1)[
                group_idx, :, point_idx
            ]
            <= limits[point_idx, None]
        )
        if np.count_nonzero(is_close) > _SCREENED_GROUP * count * len(centred):
            return None
        pair_idx, offset = np.nonzero(is_close)
        return point_idx[pair_idx], group_idx[pair_idx] * _SCREENED_GROUP + offset


def _shortlist_candidates(
    points: np.ndarray, targets: np.ndarray, count: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of ``(point, target)`` indices guaranteed to include each point's ``count`` nearest targets.

    Targets are grouped round-robin. The minima of ``count`` groups bound the search radius, which avoids a full sort.
    """
    sq_norms = squared_norms(points)
    target_sq_norms = squared_norms(targets)
    errors = DOT_PRODUCT_TOLERANCE * (sq_norms + target_sq_norms.max())
    left = np.column_stack([-2 * points, np.ones(len(points))])
    right = np.vstack([targets.T, target_sq_norms])
    n_groups = min(max(count, _TARGET_GROUPS), len(targets))
    for rows in distance_chunks(len(points), len(targets)):
        # Squared distances minus each point's squared norm.
        partial_sq_dists = left[rows] @ right
        grouped = partial_sq_dists[:, : len(targets) // n_groups * n_groups].reshape(
            len(partial_sq_dists), -1, n_groups
        )
        bounds = np.partition(grouped.min(axis=1), count - 1, axis=1)[:, count - 1]
        radii = np.sqrt(bounds + sq_norms[rows] + errors[rows]) + _TIE_TOLERANCE
        is_close = (
            partial_sq_dists <= (radii**2 - sq_norms[rows] + errors[rows])[:, None]
        )
        point_idx, target_idx = np.divmod(np.flatnonzero(is_close), len(targets))
        yield point_idx + rows.start, target_idx
