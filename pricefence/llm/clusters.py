"""Clusters of vectors around centroids, by way of a vector-approximation file.

Each component of a vector is kept as a cell of four bits beside the full
vector.  A table per centroid gives the least and greatest distance for every
cell, so a sum of looked-up values bounds the distance of a vector.  Most vectors
have one centroid that no other can beat; full vectors are compared only where
the bounds of several centroids overlap.  Whole numbers keep every sum exact.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricefence.sources.storage import materialize

UNITS = 256
# Components stay below this, so that squared distances fit into a long.
LIMIT = 1 << 19
CELLS = 16
_STEP_VECTORS = 2048


@dataclass(frozen=True)
class Cells:
    """The cells of each dimension: `inner` edges between them, and the `low` and `high` value that each can hold."""

    inner: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, least: np.ndarray, greatest: np.ndarray) -> Cells:
        """Cells that hold about equal shares of `sample`; the outer ones reach to `least` and `greatest`."""
        inner = np.quantile(sample, np.arange(1, CELLS) / CELLS, axis=0, method="nearest").astype(np.int64).T
        return cls(inner, np.column_stack([least, inner]), np.column_stack([inner - 1, greatest]))

    def pack(self, vectors: np.ndarray) -> np.ndarray:
        """Cells of whole vectors, two to a byte."""
        found = np.column_stack([np.searchsorted(edges, column, side="right") for edges, column in zip(self.inner, vectors.T)])
        found = np.pad(found.astype(np.uint8), ((0, 0), (0, found.shape[1] % 2)))
        return found[:, ::2] << 4 | found[:, 1::2]

    def tables(self, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Least and greatest squared distance to each centroid, by place of a byte and its value."""
        below, above = self.low[:, :, None] - centroids.T[:, None, :], centroids.T[:, None, :] - self.high[:, :, None]
        near = np.maximum(np.maximum(below, above), 0) ** 2
        far = np.maximum(np.abs(below), np.abs(above)) ** 2

        def paired(values: np.ndarray) -> np.ndarray:
            values = np.pad(values, ((0, len(values) % 2), (0, 0), (0, 0)))
            return (values[::2, :, None] + values[1::2, None, :]).reshape(len(values) // 2, CELLS * CELLS, -1)
        return paired(near), paired(far)


def nearest_centroids(vectors: np.ndarray, packed: np.ndarray, tables: tuple[np.ndarray, np.ndarray],
                      centroids: np.ndarray) -> np.ndarray:
    """The nearest centroid of each vector; ties go to the smaller number."""
    near, far = (sum(table[i][column] for i, column in enumerate(packed.T)) for table in tables)
    possible = near <= far.min(axis=1, keepdims=True)
    best = possible.argmax(axis=1)
    open_ = np.flatnonzero(possible.sum(axis=1) > 1)
    row, centroid = np.nonzero(possible[open_])
    distance = np.full((len(open_), len(centroids)), np.iinfo(np.int64).max)
    distance[row, centroid] = ((vectors[open_[row]] - centroids[centroid]) ** 2).sum(axis=1)
    best[open_] = distance.argmin(axis=1)
    return best


def _matrix(column: pa.Array, dtype: str) -> np.ndarray:
    """Equally long binary values as rows of a matrix."""
    joined = b"".join(column.to_pylist())
    return np.frombuffer(joined, dtype=dtype).reshape(len(column), -1)


def _steps(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    for batch in batches:
        for at in range(0, len(batch), _STEP_VECTORS):
            step = batch.slice(at, _STEP_VECTORS)
            yield step, _matrix(step.column("vector"), "<i4").astype(np.int64), _matrix(step.column("cells"), "u1")


def cluster_vectors(table: DataFrame, key: str = "vec_id", vector: str = "embedding", size: int = 64, clusters: int = 40,
                    rounds: int = 5, seed: int = 2, sample: int = 4096) -> tuple[DataFrame, np.ndarray]:
    """`key`, `cluster` and `distance` (squared) of every vector, and the final centroids.

    Components x count as floor(256 x).  Vectors start as centroids in the order
    of the SHA-256 of `<seed>:<key>`.  In each round every vector goes to its
    nearest centroid, and centroids with vectors move to the floor of their mean.
    At last the vectors are assigned once more.  Vectors of another size, or with
    a component that is NULL, not finite or beyond 2^19, are left out.  The cells
    are cut by a sample of at most `sample` vectors, which changes the work but
    not the result.
    """
    spark = table.sparkSession
    usable = (F.size(vector) == size) & F.forall(F.col(vector), lambda x: F.abs(x) < LIMIT)
    rows = table.where(usable).select(F.col(key).alias("key"), F.col(vector).cast("array<double>").alias("x"))

    def units(column: pa.Array) -> np.ndarray:
        return np.floor(column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size) * UNITS).astype(np.int64)

    def extremes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                found = units(batch.column("x"))
                yield pa.RecordBatch.from_pydict({"at": pa.array(range(size), pa.int32()), "least": found.min(axis=0), "greatest": found.max(axis=0)})

    ends = (rows.select("x").mapInArrow(extremes, "at int, least long, greatest long").groupBy("at")
            .agg(F.min("least"), F.max("greatest")).orderBy("at").collect())
    if not ends:
        return rows.select(F.col("key").alias(key), F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")), np.zeros((0, size), np.int64)
    first = rows.orderBy(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("key").cast("string")), 256).asc_nulls_last(), "key", "x").limit(max(sample, clusters))
    drawn = np.floor(np.array([r["x"] for r in first.select("x").collect()]) * UNITS).astype(np.int64)
    centroids = drawn[:clusters]
    cells = Cells.fit(drawn, *(np.array([r[i] for r in ends]) for i in (1, 2)))

    def approximate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = units(batch.column("x"))
            yield pa.RecordBatch.from_pydict({
                "key": batch.column("key"), "vector": pa.array([v.tobytes() for v in found.astype("<i4")], pa.binary()),
                "cells": pa.array([c.tobytes() for c in cells.pack(found)], pa.binary())})

    key_type = rows.schema["key"].dataType.simpleString()
    stored, _ = materialize(rows.mapInArrow(approximate, f"key {key_type}, vector binary, cells binary"), "vectors")

    for _ in range(rounds):
        def add_up(batches: Iterator[pa.RecordBatch], centroids: np.ndarray = centroids) -> Iterator[pa.RecordBatch]:
            tables = cells.tables(centroids)
            sums, counts = np.zeros((len(centroids), size), np.int64), np.zeros(len(centroids), np.int64)
            for _, vectors, packed in _steps(batches):
                found = nearest_centroids(vectors, packed, tables, centroids)
                np.add.at(sums, found, vectors)
                counts += np.bincount(found, minlength=len(centroids))
            used = np.flatnonzero(counts)
            yield pa.RecordBatch.from_pydict({"cluster": pa.array(used, pa.int32()), "n": counts[used],
                                              "sums": pa.array(sums[used].tolist(), pa.list_(pa.int64()))})

        moved = (stored.mapInArrow(add_up, "cluster int, n long, sums array<long>")
                 .select("cluster", "n", F.posexplode("sums").alias("at", "value"))
                 .groupBy("cluster", "at").agg(F.sum(F.col("value").cast("decimal(38,0)")), F.sum("n")).collect())
        centroids = centroids.copy()
        for cluster, at, total, n in moved:
            centroids[cluster, at] = int(total) // n

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = cells.tables(centroids)
        for step, vectors, packed in _steps(batches):
            found = nearest_centroids(vectors, packed, tables, centroids)
            distance = ((vectors - centroids[found]) ** 2).sum(axis=1)
            yield pa.RecordBatch.from_pydict({"key": step.column("key"), "cluster": pa.array(found, pa.int32()), "distance": distance})

    result = stored.mapInArrow(assign, f"key {key_type}, cluster int, distance long")
    return result.withColumnRenamed("key", key), centroids


def embedding_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster, distance and centroid digest of every embedding, with the summed distances of its cluster and of all."""
    found, centroids = cluster_vectors(spark.read.parquet(f"{tables_dir.rstrip('/')}/embeddings.parquet"))
    found, _ = materialize(found, "clusters")
    # One row per cluster.
    sums = {r["cluster"]: r["inertia"] for r in found.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    digest = lambda centroid: hashlib.sha256(",".join(map(str, centroid.tolist())).encode()).hexdigest()
    about = spark.createDataFrame([(i, inertia, sum(sums.values()), digest(centroids[i])) for i, inertia in sums.items()],
                                  "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(about), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
