"""Exact nearest neighbours by a block matrix join: the largest inner products of a set of query vectors.

Queries and candidates are dealt to tiles, each of which holds a bounded group of candidates and a
slice of the queries. A tile keeps its candidates as 8-bit integers too, longest first, and multiplies
them with blocks of queries. The rounding of both sides bounds how far such a product can be from the
true one, so only pairs that may reach a query's best so far are computed again from the original
vectors in double precision. Heaps keep the best of a tile, and the best of all tiles are then ranked.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyflux.session import ship_package

TILE_ROWS = 131_072  # candidates of one tile, which a task holds in memory
SLICE = 20  # tiles are about so many times longer in candidates than in queries
BLOCK = 2_048


class Vectors:
    """Vectors beside their 8-bit form: ``scale * small`` is within ``error`` of the vector, of length ``norm``."""

    def __init__(self, ids: np.ndarray, values: np.ndarray):
        self.ids, self.values = ids, values
        wide = values.astype(np.float64)
        self.scale = np.abs(wide).max(axis=1) / 127
        small = np.rint(wide / self.scale[:, None])
        self.small = small.astype(np.int8)
        unit = np.abs(wide).max(axis=1, keepdims=True)  # so that squares of very large or small values stay in range
        self.norm = unit[:, 0] * np.sqrt(((wide / unit) ** 2).sum(axis=1))
        self.error = unit[:, 0] * np.sqrt(((wide / unit - small / 127) ** 2).sum(axis=1))

    def take(self, rows: np.ndarray | slice) -> Vectors:
        part = object.__new__(Vectors)
        part.__dict__ = {k: v[rows] for k, v in self.__dict__.items()}
        return part


def inner(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of rows, summed in order of the components, so that equal vectors get equal results."""
    total = np.zeros(len(a))
    for j in range(a.shape[1]):
        total += a[:, j].astype(np.float64) * b[:, j]
    return total


def nearest(queries: Vectors, candidates: list[Vectors], best: int) -> Iterator[tuple[int, int, float]]:
    """The ``best`` candidates of every query among blocks of them, as (query, candidate, inner product)."""
    heaps: list[list] = [[] for _ in queries.ids]
    least = np.full(len(queries.ids), -np.inf)  # the lowest product that still counts
    small = queries.small.astype(np.float32)
    for block in candidates:
        # Sums of 8-bit products are whole numbers that float32 holds exactly for up to 1,040 components.
        parts = [small[:, k:k + 1024] @ block.small[:, k:k + 1024].T.astype(np.float32) for k in range(0, small.shape[1], 1024)]
        tile = parts[0] if len(parts) == 1 else np.sum(parts, axis=0, dtype=np.float64)
        unit = block.scale.max()
        tile *= (block.scale / unit).astype(np.float32)
        off = queries.error * block.norm.max() + (queries.norm + queries.error) * block.error.max()
        per = queries.scale * unit
        slack = 1e-6 * 127 * 127 * small.shape[1]
        if len(block.ids) > best and np.isneginf(least).any():  # one more than wanted, as a query may meet itself
            sure = np.partition(tile, len(block.ids) - best - 1, axis=1)[:, len(block.ids) - best - 1]
            least = np.maximum(least, (sure - slack) * per - off)
        rows, cols = np.nonzero(tile >= ((least - off) / per - slack)[:, None])
        other = queries.ids[rows] != block.ids[cols]
        rows, cols = rows[other], cols[other]
        for start in range(0, len(rows), 1 << 18):
            q, c = rows[start:start + (1 << 18)], cols[start:start + (1 << 18)]
            scores = inner(queries.values[q], block.values[c])
            for i, score, vec in zip(q.tolist(), scores.tolist(), block.ids[c].tolist()):
                if len(heaps[i]) < best:
                    heapq.heappush(heaps[i], (score, -vec))
                else:
                    heapq.heappushpop(heaps[i], (score, -vec))
        full = np.array([heap[0][0] if len(heap) == best else -np.inf for heap in heaps])
        least = np.maximum(least, full)
    for query, heap in zip(queries.ids.tolist(), heaps):
        for score, vec in heap:
            yield query, -vec, score


def _tiles(best: int) -> Callable:
    def tiles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come by tile, candidates before queries."""
        tile, held, blocks = None, [], None
        for batch in batches:
            keys = np.stack([batch.column(c).to_numpy() for c in range(4)])  # two numbers of the tile, length, side
            starts = np.flatnonzero(np.any(keys[:, 1:] != keys[:, :-1], axis=0)) + 1
            for lo, hi in zip([0, *starts.tolist()], [*starts.tolist(), len(batch)]):
                if lo == hi:
                    continue
                *at, size, query = keys[:, lo].tolist()
                if tile != (*at, size):
                    tile, held, blocks = (*at, size), [], None
                ids = batch.column(4)[lo:hi].to_numpy()
                values = batch.column(5)[lo:hi].flatten().to_numpy().reshape(hi - lo, size)
                if not query:
                    held.append((ids, values))
                    continue
                if blocks is None:
                    blocks = []
                    if held:
                        all_rows = Vectors(np.concatenate([i for i, _ in held]), np.concatenate([v for _, v in held]))
                        order = np.argsort(-all_rows.norm, kind="stable")
                        blocks = [all_rows.take(order[k:k + BLOCK]) for k in range(0, len(order), BLOCK)]
                    held = []
                for k in range(0, hi - lo, BLOCK):
                    rows = list(nearest(Vectors(ids[k:k + BLOCK], values[k:k + BLOCK]), blocks, best))
                    if rows:
                        yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["query_id", "vec_id", "score"])

    return tiles


def search(vectors: DataFrame, is_query: Column, best: int = 20, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Each query's ``best`` nearest other vectors (all, if fewer): query_id, rank (from 1), id, score.

    Nearness is the inner product in double precision; equal scores go by ascending id. Ids are integers. Rows without
    an id, and vectors that are null, zero, empty or hold null or non-finite components, take no part. Vectors of
    different lengths never meet. Repeated rows are candidates once each; a query given twice is one query.
    """
    ship_package(vectors.sparkSession)
    v = F.col("vector")
    number = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"), is_query.alias("query")).filter(
        F.col("id").isNotNull() & v.isNotNull() & number & F.exists(v, lambda x: x != 0))
    by_size = -(-vectors.count() // TILE_ROWS)
    groups, slices = max(by_size, vectors.sparkSession.sparkContext.defaultParallelism), max(-(-by_size // SLICE), 1)
    place = F.xxhash64("id")

    def dealt(some: DataFrame, group: Column, part: Column, query: int) -> DataFrame:
        return some.select(group.alias("group"), part.alias("slice"), F.size("vector").alias("size"), F.lit(query).alias("query"), "id", "vector")

    candidates = dealt(rows, F.pmod(place, F.lit(groups)).cast("int"), F.explode(F.sequence(F.lit(0), F.lit(slices - 1))), 0)
    queries = dealt(rows.filter("query").dropDuplicates(["id", "vector"]), F.explode(F.sequence(F.lit(0), F.lit(groups - 1))),
                    F.pmod(place, F.lit(slices)).cast("int"), 1)
    found = (candidates.unionByName(queries).repartition("group", "slice").sortWithinPartitions("group", "slice", "size", "query")
             .mapInArrow(_tiles(best), "query_id long, vec_id long, score double"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), F.asc("vec_id"))
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= best).select(
        "query_id", "rank", F.col("vec_id").alias(id_col), "score")
