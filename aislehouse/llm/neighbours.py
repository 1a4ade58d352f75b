"""Nearest neighbours by cosine, through vantage-point trees over shards of the vectors.

On unit vectors the nearest by cosine are the nearest by distance. Each shard
is a tree: a node's vantage point splits its vectors into a near and a far half.
A query enters a half only if the triangle inequality allows a closer vector
there than those it has. ``ease`` multiplies the bound that lets it skip a half:
at 1 the search is exact, above it faster and approximate.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aislehouse.sources.tables import write_table

SHARD = 16_384
LEAF = 256
#: Queries that are sent to every shard at once; more are searched block by block.
QUERY_BLOCK = 50_000
#: Points beyond the wanted ones that a shard looks at again in double precision.
SPARE = 3
EASE = 1.2
#: Rounding of distances between unit vectors in single precision.
SLACK = 1e-5


class VantageTree:
    """A tree over unit vectors, searched for many queries at once."""

    def __init__(self, points: np.ndarray, seed: int = 0) -> None:
        self.points = points
        self.order = np.arange(len(points))
        self.nodes: list[tuple] = []
        self._random = np.random.default_rng(seed)
        self._grow(0, len(points))

    def _grow(self, a: int, b: int) -> int:
        """Add the node of ``order[a:b]``: a leaf, or (vantage, radius, near, far)."""
        number = len(self.nodes)
        self.nodes.append((a, b))
        if b - a > LEAF:
            mine = self.order[a:b]
            vantage = self.points[mine[self._random.integers(len(mine))]]
            away = distances(self.points[mine], vantage[None])[:, 0]
            ranked = np.argsort(away, kind="stable")
            self.order[a:b] = mine[ranked]
            middle = (b - a) // 2
            radius = (away[ranked[middle - 1]], away[ranked[middle]])
            self.nodes[number] = (vantage, radius, self._grow(a, a + middle), self._grow(a + middle, b))
        return number

    def search(self, queries: np.ndarray, k: int, ease: float) -> np.ndarray:
        """Each query's ``k`` nearest points found, as positions, with -1 where there are fewer."""
        best = np.full((len(queries), k), np.inf, np.float32)
        found = np.full((len(queries), k), -1)
        waiting = [(0, np.arange(len(queries)), np.zeros(len(queries), np.float32))]
        while waiting:
            number, active, bound = waiting.pop()
            open_to = bound * ease <= best[active, -1] + SLACK
            active, bound = active[open_to], bound[open_to]
            if not len(active):
                continue
            node = self.nodes[number]
            if len(node) == 2:
                mine = self.order[node[0] : node[1]]
                away = np.concatenate([best[active], distances(queries[active], self.points[mine])], axis=1)
                place = np.concatenate([found[active], np.broadcast_to(mine, (len(active), len(mine)))], axis=1)
                first = np.argpartition(away, k - 1, axis=1)[:, :k]
                first = np.take_along_axis(first, np.argsort(np.take_along_axis(away, first, 1), axis=1), 1)
                best[active], found[active] = np.take_along_axis(away, first, 1), np.take_along_axis(place, first, 1)
                continue
            vantage, (inner, outer), near, far = node
            away = distances(queries[active], vantage[None])[:, 0]
            in_near = away <= (inner + outer) / 2
            # The last one is searched first: each query starts with the half that it lies in.
            waiting += [
                (far, active[in_near], np.maximum(bound, outer - away)[in_near]),
                (near, active[~in_near], np.maximum(bound, away - inner)[~in_near]),
                (near, active[in_near], bound[in_near]),
                (far, active[~in_near], bound[~in_near]),
            ]
        return found


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Distances between unit vectors, a row for each of ``a``."""
    return np.sqrt(np.maximum(2 - 2 * (a @ b.T), 0))


def _unit(vectors: np.ndarray) -> np.ndarray:
    return (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(np.float32)


def _cosines(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Row by row, in an order of summation that equal vectors share."""
    return np.sum(a * b, axis=1) / (np.sqrt(np.sum(a * a, axis=1)) * np.sqrt(np.sum(b * b, axis=1)))


def search_shard(ids: np.ndarray, vectors: np.ndarray, queries: tuple, k: int, ease: float) -> pa.RecordBatch:
    """The ``k`` nearest vectors of one shard for each query (query_id, vec_id, score)."""
    query_ids, asked = queries
    order = np.argsort(ids)
    ids, vectors = ids[order], vectors[order]
    distinct, kind = np.unique(vectors.view(f"V{vectors.itemsize * vectors.shape[1]}").ravel(), return_inverse=True)
    # Equal vectors are one point of the tree; with a query's own row, no more than k + 1 of them matter.
    by_kind = np.argsort(kind, kind="stable")
    first = np.searchsorted(kind[by_kind], np.arange(len(distinct)))
    copies = np.minimum(np.bincount(kind), k + 1)
    points = vectors[by_kind[first]]
    found = VantageTree(_unit(points)).search(_unit(asked), min(k + 1 + SPARE, len(points)), ease)
    query, column = np.nonzero(found >= 0)
    point = found[query, column]
    score = _cosines(asked[query], points[point])
    repeats = copies[point]
    nth = np.arange(repeats.sum()) - np.repeat(np.cumsum(repeats) - repeats, repeats)
    row = by_kind[np.repeat(first[point], repeats) + nth]
    query, score = np.repeat(query, repeats), np.repeat(score, repeats)
    other = ids[row] != query_ids[query]
    query, score, row = query[other], score[other], row[other]
    ranked = np.lexsort((ids[row], -score, query))
    query, score, row = query[ranked], score[ranked], row[ranked]
    rank = np.arange(len(query)) - np.searchsorted(query, query)
    best = rank < k
    return pa.RecordBatch.from_arrays(
        [pa.array(query_ids[query[best]]), pa.array(ids[row[best]]), pa.array(score[best])],
        names=["query_id", "vec_id", "score"],
    )


def sound_vectors(rows: DataFrame, vec_id: str, vector: str) -> DataFrame:
    """``id`` and ``vector`` of rows with an id and a vector of finite numbers that aren't all zero."""
    values = F.col(vector).cast("array<double>")
    finite = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return rows.select(F.col(vec_id).cast("long").alias("id"), values.alias("vector")).where(
        F.col("id").isNotNull() & finite & F.exists(values, lambda x: x != 0)
    )


def _arrays(table: pa.Table | pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    vectors = table.column("vector")
    flat = (vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors).flatten()
    return table.column("id").to_numpy(), flat.to_numpy(zero_copy_only=False).reshape(table.num_rows, -1)


def nearest(
    vectors: DataFrame, queries: DataFrame, k: int = 5, ease: float = EASE, vec_id: str = "vec_id", vector: str = "embedding"
) -> DataFrame:
    """Find each query's ``k`` nearest vectors by cosine, itself left out.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the cosine
    in double precision; equal scores come in the order of ids. Vectors that are
    null, empty or zero, or hold a null or a value that isn't finite, take no
    part, nor do rows without an id. A query that is repeated counts once. All
    vectors must have one length.
    """
    spark = vectors.sparkSession
    points = sound_vectors(vectors, vec_id, vector)
    asked = write_table(sound_vectors(queries, vec_id, vector).distinct(), "queries")
    shards = max(1, -(-vectors.count() // SHARD))
    blocks = max(1, -(-asked.count() // QUERY_BLOCK))
    parts = []
    for block in range(blocks):
        mine = asked.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).toArrow()
        if mine.num_rows:
            sent = spark.sparkContext.broadcast(_arrays(mine))

            def search(batches: Iterable[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
                rows = pa.Table.from_batches(held) if (held := [b for b in batches if b.num_rows]) else None
                for a in range(0, rows.num_rows if rows else 0, 2 * SHARD):
                    yield search_shard(*_arrays(rows.slice(a, 2 * SHARD)), sent.value, k, ease)

            parts.append(points.repartition(shards, "id").mapInArrow(search, "query_id long, vec_id long, score double"))
    if not parts:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    found = parts[0]
    for part in parts[1:]:
        found = found.union(part)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
