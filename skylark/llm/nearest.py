"""Exact top-k search by inner product over integer vectors.

Vectors are cut into segments.  The means and deviations of two vectors'
segments bound their inner product from above, because within a segment it is
at most ``length * (mean * mean + deviation * deviation)``.  A candidate is
tried with one segment, then with more and shorter ones.  Only those that could
still reach a query's best ``k`` are computed exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skylark.llm.sized import stored
from skylark.tables import read_table

#: Queries sent to all tasks at a time.
QUERY_GROUP = 4096
#: Candidates compared at a time.
ROWS = 1024
LEVELS = (1, 4, 16)


def segment_statistics(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Scaled means and deviations, whose inner products are upper bounds."""
    edges = np.unique(np.linspace(0, vectors.shape[1], segments + 1).astype(int))[:-1]
    lengths = np.diff(np.append(edges, vectors.shape[1]))
    sums = np.add.reduceat(vectors, edges, axis=1)
    squares = np.add.reduceat(vectors * vectors, edges, axis=1)
    spread = np.sqrt(np.maximum(squares - sums * sums / lengths, 0))
    return np.concatenate([sums / np.sqrt(lengths), spread], axis=1)


class TopK:
    """The best ``k`` of all candidates seen so far, for a group of queries."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int):
        self.ids, self.vectors, self.k = ids, vectors.astype(np.float64), k
        self.statistics = [segment_statistics(self.vectors, s) for s in LEVELS]
        self.largest = np.abs(self.vectors).max(initial=0)
        self.best: list[list[tuple[int, int]]] = [[] for _ in ids]
        self.least = np.full(len(ids), -np.inf)

    def add(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        values = vectors.astype(np.float64)
        rows, queries = np.arange(len(ids)), np.arange(len(self.ids))
        for segments, statistics in zip(LEVELS, self.statistics, strict=True):
            bound = segment_statistics(values[rows], segments) @ statistics[queries].T
            able = bound * (1 + np.sign(bound) * 1e-9) + 1e-3 >= self.least[queries]
            rows, queries = rows[able.any(1)], queries[able.any(0)]
            if not len(rows):
                return
        exact = values.shape[1] * self.largest * np.abs(values).max(initial=0) < 2**53
        scores = (values[rows] @ self.vectors[queries].T if exact
                  else vectors[rows] @ self.vectors[queries].astype(np.int64).T)
        able = (scores >= self.least[queries]) & (ids[rows][:, None] != self.ids[queries])
        repeated = len(np.unique(ids[rows])) < len(rows)
        for column in np.flatnonzero(able.any(0)):
            chosen = np.flatnonzero(able[:, column])
            own = scores[chosen, column]
            if repeated:
                # Repeated rows take one place only.
                pairs = np.column_stack([own.astype(np.int64), ids[rows[chosen]]])
                chosen = chosen[np.unique(pairs, axis=0, return_index=True)[1]]
                own = scores[chosen, column]
            if len(chosen) > self.k:
                # Ties at the edge all stay, so that the smallest ids can win.
                chosen = chosen[own >= np.partition(own, -self.k)[-self.k]]
                own = scores[chosen, column]
            query = queries[column]
            found = self.best[query] + list(zip((-own).astype(np.int64).tolist(), ids[rows[chosen]].tolist(), strict=True))
            self.best[query] = sorted(set(found))[:self.k]
            if len(self.best[query]) == self.k:
                self.least[query] = -self.best[query][-1][0]

    def rows(self) -> pa.RecordBatch:
        found = [(q, i, -s) for q, best in zip(self.ids.tolist(), self.best, strict=True) for s, i in best]
        return pa.RecordBatch.from_arrays([pa.array([f[j] for f in found], pa.int64()) for j in range(3)],
                                          ["query_id", "vec_id", "score"])


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int) -> DataFrame:
    """The ``k`` candidates with the highest inner product for each query.

    ``vectors`` needs ``vec_id`` and ``vector``, an array of whole numbers.
    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; ties go to
    the smaller ``vec_id``, and a query is no candidate of its own.  Rows whose
    id or vector is null, empty or holds a null take no part.  Vectors are only
    compared with those of the same length.  Repeated rows count once.

    Queries are taken in groups of about ``QUERY_GROUP``.  Each group is sent to
    all tasks, and every task returns at most ``k`` rows per query.
    """
    vectors = (vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("vector").cast("array<long>").alias("vector"),
                              is_query.alias("query"))
               .where("vec_id is not null and size(vector) > 0 and forall(vector, x -> x is not null)"))
    queries = stored(vectors.where("query").groupBy("vec_id").agg(F.min("vector").alias("vector")), "query-vectors")
    groups = -(-queries.count() // QUERY_GROUP)
    best = vectors.sparkSession.createDataFrame([], "query_id long, vec_id long, score long")
    for group in range(groups):
        rows = queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(groups)) == group).toArrow()
        found = vectors.select("vec_id", "vector").mapInArrow(
            _searcher(vectors, _matrices(rows), k), "query_id long, vec_id long, score long")
        best = best.unionByName(found)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (best.distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def _matrices(rows: pa.RecordBatch | pa.Table) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Ids and vectors as arrays, for each length of vector."""
    if isinstance(rows, pa.Table):
        rows = rows.combine_chunks()
    ids, vectors = rows.column("vec_id").to_numpy(), rows.column("vector")
    if isinstance(vectors, pa.ChunkedArray):
        vectors = pa.concat_arrays(vectors.chunks) if vectors.num_chunks else pa.array([], pa.list_(pa.int64()))
    sizes = np.array(vectors.value_lengths())
    return {int(n): (ids[sizes == n], vectors.filter(pa.array(sizes == n)).flatten().to_numpy().reshape(-1, n))
            for n in np.unique(sizes)}


def _searcher(vectors: DataFrame, queries: dict, k: int):
    shared = vectors.sparkSession.sparkContext.broadcast(queries)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tops = {n: TopK(ids, own, k) for n, (ids, own) in shared.value.items()}
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS):
                for n, (ids, own) in _matrices(batch.slice(start, ROWS)).items():
                    if n in tops:
                        tops[n].add(ids, own)
        for top in tops.values():
            yield top.rows()

    return search


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one.

    Components are scaled to whole numbers.  Vectors with a component that is
    null or not finite take no part.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors = read_table(spark, tables_dir, "embeddings").where(finite).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 256)).alias("vector"))
    return nearest_vectors(vectors, F.col("vec_id") % 50 == 0, 5)
