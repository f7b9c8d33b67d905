"""Near-duplicate embeddings by an exact metric range join.

Unit vectors with a cosine of at least c are at most r = sqrt(2 - 2c) apart.  Pivots
split the vectors into cells, each vector into that of its nearest pivot.  A pair that spans
two cells is found in the cell of the lower number, which the other vector visits if
the triangle inequality leaves room for a partner there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from intake.llm.components import connected_components
from intake.llm.tables import stage

CHUNK = 2_048  # vectors that one task holds while others stream past
MAX_PIVOTS = 1_024
DOUBT = 1e-4  # products in single precision this close to the limit are taken again in double


def near_duplicates(vectors: DataFrame, min_cosine: float, id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """(id, n_links, component) for each row.

    ``n_links`` counts the other rows with a cosine of at least ``min_cosine``;
    ``component`` is the smallest id that links reach.  Null and zero vectors, those with
    null or non-finite components, and those of unequal length link with nothing.
    Equal vectors are compared once and counted as often as they occur.
    """
    own = vectors.select(F.col(id).alias("id"), F.col(vector).alias("vector"))
    usable = F.expr("coalesce(forall(vector, x -> x is not null and abs(x) < double('infinity')) and exists(vector, x -> x != 0), false)")
    own = own.withColumn("usable", usable)
    classes = stage(own.where("usable").groupBy("vector").agg(F.min("id").alias("first"), F.count("*").alias("copies")), "vectors")
    found = None
    for (size,) in classes.select(F.size("vector")).distinct().collect():
        part = _links(classes.where(F.size("vector") == size), min_cosine)
        found = part if found is None else found.union(part)
    if found is None:
        return own.select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component"))
    found = stage(found, "vector-links")
    counts = found.groupBy(F.col("a").alias("first")).agg(F.sum("n").alias("n"))
    groups = connected_components(found.where("b is not null").select("a", "b")).withColumnRenamed("node", "first")
    rated = classes.join(counts, "first", "left").join(groups, "first", "left").select(
        "vector", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n"), F.coalesce("component", "first").alias("root"))
    linked = own.where("usable").join(rated, "vector").select("id", F.col("n").alias("n_links"), F.col("root").alias("component"))
    return linked.union(own.where("not usable").select("id", F.lit(0).cast("long"), "id"))


def _links(classes: DataFrame, min_cosine: float) -> DataFrame:
    """(a, b, n) rows: ``a`` has n more links; ``b``, where not null, belongs to its component."""
    radius = np.sqrt(2 - 2 * min_cosine)
    wanted = min(MAX_PIVOTS, 1 + classes.count() // CHUNK)
    pivots = _unit(np.array([r[0] for r in classes.orderBy(F.xxhash64("first"), "first").limit(wanted).select("vector").collect()], float))

    @F.arrow_udf("struct<cell: int, distance: double>")
    def nearest(vectors: pa.Array) -> pa.Array:
        away = _distances(_matrix(vectors), pivots)
        return pa.StructArray.from_arrays([pa.array(away.argmin(1), pa.int32()), pa.array(away.min(1))], names=["cell", "distance"])

    homes = stage(classes.withColumn("home", nearest.asNondeterministic()("vector")).select("first", "copies", "vector", "home.*"), "cells")
    chunks, reach = np.zeros(len(pivots), np.int64), np.zeros(len(pivots))
    for cell, n, distance in homes.groupBy("cell").agg(F.count("*"), F.max("distance")).collect():
        chunks[cell], reach[cell] = 1 + n // CHUNK, distance
    starts = chunks.cumsum() - chunks

    @F.arrow_udf("array<int>")
    def visits(ids: pa.Array, vectors: pa.Array, cells: pa.Array) -> pa.Array:
        """The chunk where a vector is at home, then those where it is a visitor."""
        away, found = _distances(_matrix(vectors), pivots), []
        for first, distances, cell in zip(ids.to_pylist(), away, cells.to_pylist()):
            own = first * 0x9E3779B97F4A7C15 % 2**64 % int(chunks[cell])
            near = np.flatnonzero(distances[:cell] <= np.minimum(reach[:cell], radius + distances[cell]) + radius + 1e-6)
            found.append([starts[cell] + own, *range(starts[cell], starts[cell] + own),
                          *(c for k in near for c in range(starts[k], starts[k] + chunks[k]))])
        return pa.array(found, pa.list_(pa.int32()))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk = None
        for key, visitor, ids, copies, rows in _groups(batches):
            if chunk is None or key != chunk.key:
                if chunk:
                    yield chunk.result()
                chunk = _Chunk(key, min_cosine)
            if visitor:
                yield chunk.meet(ids, copies, rows)
            else:
                chunk.add(ids, copies, rows)
        if chunk:
            yield chunk.result()

    dealt = homes.select("first", "copies", "vector", F.posexplode(visits.asNondeterministic()("first", "vector", "cell")).alias("at", "chunk"))
    dealt = dealt.select("chunk", (F.col("at") > 0).alias("visitor"), "first", "copies", "vector")
    return dealt.repartition("chunk").sortWithinPartitions("chunk", "visitor").mapInArrow(compare, "a long, b long, n long")


class _Chunk:
    """Vectors at home in one chunk, the links found so far, and which of them belong together."""

    def __init__(self, key: int, min_cosine: float):
        self.key, self.limit = key, min_cosine
        self.parts: list[tuple[np.ndarray, ...]] = []
        self.ids: np.ndarray | None = None

    def add(self, *part: np.ndarray) -> None:
        self.parts.append(part)

    def _close(self) -> None:
        """All home vectors are here: compare them with each other."""
        if self.ids is None:
            parts = self.parts or [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros((0, 1)))]
            self.ids, self.copies, self.rows = (np.concatenate(p) for p in zip(*parts))
            self.labels, self.links = np.arange(len(self.ids)), np.zeros(len(self.ids), np.int64)
            for start in range(0, len(self.ids), 1024):
                near = self._near(self.rows[start:start + 1024])
                near[np.arange(len(near)), start + np.arange(len(near))] = False
                self.links[start:start + 1024] += near @ self.copies
                near[np.arange(len(near)), start + np.arange(len(near))] = near.any(1)
                self._join(near)

    def _near(self, rows: np.ndarray) -> np.ndarray:
        close = rows.astype(np.float32) @ self.rows.astype(np.float32).T
        near = close >= self.limit
        a, b = np.nonzero(np.abs(close - self.limit) < DOUBT)
        near[a, b] = np.einsum("ij,ij->i", rows[a], self.rows[b]) >= self.limit
        return near

    def _join(self, near: np.ndarray) -> None:
        """Give one label to all home vectors that a row links."""
        for row in near[near.sum(1) > 1]:
            labels = self.labels[row]
            if (labels != labels[0]).any():
                self.labels[np.isin(self.labels, labels)] = labels.min()

    def meet(self, ids: np.ndarray, copies: np.ndarray, rows: np.ndarray) -> pa.RecordBatch:
        """Compare visitors with the home vectors; return the visitors' links."""
        self._close()
        if not len(self.ids):
            return _rows(ids[:0], ids[:0], ids[:0])
        near = self._near(rows)
        linked = near.any(1)
        near = near[linked]
        self.links += copies[linked] @ near
        self._join(near)
        return _rows(ids[linked], self.ids[near.argmax(1)], near @ self.copies)

    def result(self) -> pa.RecordBatch:
        self._close()
        linked = self.links > 0
        return _rows(self.ids[linked], self.ids[self.labels[linked]], self.links[linked])


def _rows(a: np.ndarray, b: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in (a, b, n)], names=["a", "b", "n"])


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """(chunk, visitor, ids, copies, unit vectors) for runs of at most 1024 equal (chunk, visitor) rows."""
    for batch in batches:
        chunk, visitor, ids, copies = (batch.column(k).to_numpy(zero_copy_only=False) for k in range(4))
        mark = chunk.astype(np.int64) * 2 + visitor
        starts = np.r_[0, np.flatnonzero(np.diff(mark)) + 1, len(mark)] if len(mark) else []
        for a, b in zip(starts, starts[1:]):
            for k in range(a, b, 1024):
                end = min(k + 1024, b)
                yield int(chunk[k]), bool(visitor[k]), ids[k:end], copies[k:end], _matrix(batch.column(4).slice(k, end - k))


def _matrix(vectors: pa.Array) -> np.ndarray:
    return _unit(vectors.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(vectors), -1)) if len(vectors) else np.zeros((0, 1))


def _unit(rows: np.ndarray) -> np.ndarray:
    rows = rows / np.abs(rows).max(1, keepdims=True)
    return rows / np.sqrt((rows * rows).sum(1, keepdims=True))


def _distances(rows: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(0, 2 - 2 * rows @ pivots.T)) if len(rows) else np.zeros((0, len(pivots)))
