"""Approximate nearest neighbours by cross-polytope hashing.

A fast pseudo-rotation (random signs and a Hadamard transform, three times)
turns each unit vector; its bucket is the signed axis that it then lies
nearest to.  Each of several tables has its own rotation.  Queries look into
the buckets of their nearest axes in every table, and what they find there is
ranked by exact distance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sarraf.plans import tables

#: Vectors of a bucket that one task compares; larger buckets are cut into parts.
PART = 20_000


def rotate(unit: np.ndarray, seed: int) -> np.ndarray:
    """Pseudo-random rotation of rows, padded with zeros to a power of two."""
    width = 1 << (unit.shape[1] - 1).bit_length()
    turned = np.zeros((len(unit), width))
    turned[:, :unit.shape[1]] = unit
    signs = np.random.default_rng([seed, width]).choice([-1.0, 1.0], (3, width))
    for flips in signs:
        turned *= flips
        half = 1
        while half < width:
            pairs = turned.reshape(len(unit), -1, 2, half)
            turned = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(len(unit), width)
            half *= 2
    return turned


def nearest_axes(vectors: np.ndarray, seed: int, count: int) -> np.ndarray:
    """For each row the ``count`` nearest signed axes, nearest first: 2 * axis, or 2 * axis + 1 for its negative side."""
    turned = rotate(vectors / np.linalg.norm(vectors, axis=1, keepdims=True), seed)
    sides = np.stack([turned, -turned], axis=2).reshape(len(turned), -1)
    return np.argsort(-sides, axis=1, kind="stable")[:, :count]


def _with_axes(vectors: DataFrame, n_tables: int, probes: int | None) -> DataFrame:
    """A row for each table and probed bucket: (size, table, axis) with the vector.  No ``probes``: all buckets."""

    @F.pandas_udf("array<struct<table: int, axis: int>>")
    def buckets(embeddings: pd.Series) -> pd.Series:
        out: list = [None] * len(embeddings)
        sizes = embeddings.map(len).to_numpy()
        for size in np.unique(sizes):
            own = np.flatnonzero(sizes == size)
            rows = np.stack([np.asarray(embeddings.iloc[i], dtype=float) for i in own])
            axes = [nearest_axes(rows, t, probes or 2 << (int(size) - 1).bit_length()) for t in range(n_tables)]
            for at, i in enumerate(own):
                out[i] = [{"table": t, "axis": int(a)} for t in range(n_tables) for a in axes[t][at]]
        return pd.Series(out, dtype=object)

    return vectors.select(F.size("embedding").alias("size"), F.explode(buckets("embedding")).alias("bucket"), "vec_id",
                          "embedding").select("size", "bucket.*", "vec_id", "embedding")


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    flat = column.combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(float)
    return flat.reshape(len(column), -1)


def _rank_bucket(k: int):
    """The k nearest rows of a bucket's part for each query that looks into it."""

    def rank(queries: pa.Table, rows: pa.Table) -> pa.Table:
        out: list[tuple[int, int, float]] = []
        if queries.num_rows and rows.num_rows:
            ids, vectors = rows["vec_id"].to_numpy(), _matrix(rows["embedding"])
            for query_id, query in zip(queries["vec_id"].to_pylist(), _matrix(queries["embedding"])):
                distance = np.sqrt(((vectors - query) ** 2).sum(axis=1))
                distance[ids == query_id] = np.inf
                worst = np.partition(distance, k - 1)[k - 1] if len(distance) > k else np.inf
                near = np.flatnonzero((distance <= worst) & (distance < np.inf))
                near = near[np.lexsort((ids[near], distance[near]))][:k]
                out += [(query_id, i, d) for i, d in zip(ids[near].tolist(), distance[near].tolist())]
        columns = list(zip(*out)) or [[], [], []]
        return pa.table({"query_id": pa.array(columns[0], pa.int64()), "vec_id": pa.array(columns[1], pa.int64()),
                         "score": pa.array(columns[2], pa.float64())})

    return rank


def _search(queries: DataFrame, vectors: DataFrame, k: int, n_tables: int, probes: int | None) -> DataFrame:
    """The k nearest of what the probed buckets hold: (query_id, vec_id, score)."""
    bucket = ["size", "table", "axis"]
    rows = _with_axes(vectors, n_tables, 1)
    parts = rows.groupBy(*bucket).agg(F.ceil(F.count("*") / PART).alias("parts"))
    rows = rows.join(parts, bucket).withColumn("part", F.pmod(F.xxhash64("vec_id"), "parts")).drop("parts")
    asked = _with_axes(queries, n_tables, probes).join(parts, bucket).withColumn(
        "part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))).drop("parts")
    found = (asked.groupBy(*bucket, "part").cogroup(rows.groupBy(*bucket, "part"))
             .applyInArrow(_rank_bucket(k), "query_id long, vec_id long, score double"))
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.distinct().withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def nearest(vectors: DataFrame, is_query: F.Column, k: int = 10, n_tables: int = 8, probes: int = 16) -> DataFrame:
    """The k nearest other vectors of each query by Euclidean distance: query_id, rank, vec_id, score.

    ``vectors`` has vec_id and embedding; ``is_query`` selects the queries.
    ``score`` is the exact distance; ties go to the smaller vec_id.  Vectors
    of different length never meet.  Null, zero and non-finite vectors and
    rows without vec_id take no part; repeated rows count once.  A query that
    finds fewer than k is compared with all vectors.
    """
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    usable = vectors.select("vec_id", "embedding").filter("vec_id is not null and size(embedding) > 0").filter(
        finite & F.exists("embedding", lambda x: x != 0)).dropDuplicates()
    # Of equal vectors, only the k + 1 smallest ids can be among a query's k nearest.
    among_equal = F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    rows = tables.stage(usable.withColumn("n", among_equal).filter(F.col("n") <= k + 1).drop("n"), "distinct_vectors")
    queries = usable.filter(is_query)
    found = tables.stage(_search(queries, rows, k, n_tables, probes), "neighbours")
    full = found.filter(F.col("rank") == k).select(F.col("query_id").alias("vec_id"))
    lacking = tables.stage(queries.join(full, "vec_id", "left_anti"), "lacking_queries")
    if not lacking.isEmpty():
        found = found.join(lacking.select(F.col("vec_id").alias("query_id")), "query_id", "left_anti").unionByName(
            _search(lacking, rows, k, 1, None))
    return found.select("query_id", "rank", "vec_id", "score")
