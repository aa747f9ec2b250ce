"""Nearest neighbours by cosine, found through cross-polytope hashing.

A fast Hadamard transform with random signs rotates every unit vector, and the
signed axis nearest to the rotated vector is its bucket (Andoni et al.,
"Practical and optimal LSH for angular distance", 2015). Several tables with
other signs give vectors more chances to meet. A query looks into the buckets
of its nearest few axes in every table, and whatever it finds is ranked by the
exact cosine of the original vectors.

Equal vectors are searched for once, and a bucket is split into blocks of
bounded size, so neither many copies nor a crowded direction fills one task.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from edgeweave.llm.common import stored

TABLES, PROBES = 12, 8
# Vectors of one bucket that meet a query in one task, at most about this many.
BLOCK = 1 << 15


def _rotated(vectors: np.ndarray, table: int) -> np.ndarray:
    """Three rounds of random signs and a Hadamard transform, the same on every machine."""
    n = 1 << max(1, (vectors.shape[1] - 1).bit_length())
    x = np.zeros((len(vectors), n))
    x[:, : vectors.shape[1]] = vectors
    signs = np.random.default_rng([table, n]).choice([-1.0, 1.0], (3, n))
    for row in signs:
        x, half = x * row, 1
        while half < n:
            pairs = x.reshape(len(x), -1, 2, half)
            x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], 2).reshape(len(x), n)
            half *= 2
    return x


def _buckets(vector: Column, probes: int) -> Column:
    """For each table the ``probes`` nearest signed axes, as table << 32 | axis."""

    def run(vectors: pa.Array) -> pa.Array:
        out = np.empty((len(vectors), TABLES * probes), np.int64)
        lengths = np.array([len(v) for v in vectors], int)
        for d in np.unique(lengths):
            own = np.flatnonzero(lengths == d)
            x = vectors.take(pa.array(own)).flatten().to_numpy(zero_copy_only=False).reshape(len(own), d).astype(float)
            for t in range(TABLES):
                near = _rotated(x, t)
                axes = np.argsort(-np.concatenate([near, -near], 1), axis=1, kind="stable")[:, :probes]
                out[own, t * probes : (t + 1) * probes] = axes + (t << 32)
        return pa.ListArray.from_arrays(pa.array(np.arange(len(vectors) + 1) * TABLES * probes, pa.int32()), pa.array(out.ravel()))

    return F.arrow_udf(run, "array<bigint>")(vector)


def _nearest(k: int):
    """The k + 1 nearest of a block's vectors for each query that looks into it."""

    def unit(table: pa.Table) -> np.ndarray:
        x = table["vector"].combine_chunks().flatten().to_numpy().reshape(len(table), -1).astype(float)
        x /= np.abs(x).max(axis=1, keepdims=True)
        return x / np.linalg.norm(x, axis=1, keepdims=True)

    def search(queries: pa.Table, block: pa.Table) -> pa.Table:
        found = {"query": np.zeros(0, np.int64), "near": np.zeros(0, np.int64), "score": np.zeros(0)}
        if len(queries) and len(block):
            block = block.sort_by("one")
            one, ids, most = unit(block), block["one"].to_numpy(), min(k + 1, len(block))
            parts = []
            for at in range(0, len(queries), 256):
                some = queries.slice(at, 256)
                score = np.clip(unit(some) @ one.T, -1, 1)
                # Stable, so that the smaller id comes first among equals.
                top = np.argsort(-np.round(score, 12), axis=1, kind="stable")[:, :most]
                parts.append((np.repeat(some["one"].to_numpy(), most), ids[top].ravel(), np.take_along_axis(score, top, 1).ravel()))
            found = dict(zip(found, map(np.concatenate, zip(*parts))))
        return pa.table(found)

    return search


def _found(looking: DataFrame, filed: DataFrame, k: int) -> DataFrame:
    """(query, near, score): the k + 1 nearest vectors that share a key with each query."""
    key = ["size", "bucket", "block"]
    found = looking.groupBy(*key).cogroup(filed.groupBy(*key)).applyInArrow(_nearest(k), "query bigint, near bigint, score double")
    # A pair that met in several tables counts once.
    found = found.groupBy("query", "near").agg(F.max("score").alias("score"))
    order = [F.round("score", 12).desc(), F.col("near")]
    return found.withColumn("place", F.row_number().over(Window.partitionBy("query").orderBy(*order))).where(F.col("place") <= k + 1).drop("place")


def nearest_neighbours(embeddings: DataFrame, queries: Column, k: int = 5) -> DataFrame:
    """The ``k`` nearest rows of every query row, by cosine.

    ``embeddings`` needs vec_id and embedding, and the condition ``queries``
    picks the query rows; other columns are ignored. Returns query_id, rank (from
    1), vec_id and score, ties going to the smaller vec_id. A query's own vec_id
    is never among its neighbours. Vectors that are null, empty or zero, or hold
    a null or a non-finite component, take no part, and vectors of different
    lengths never meet. A query gets fewer than ``k`` only if there are no more.
    An empty table gives an empty result.
    """
    numbers = F.transform("embedding", lambda x: x.cast("double"))
    usable = F.forall(numbers, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != math.inf)) & F.exists(numbers, lambda x: x != 0)
    rows = embeddings.where(F.col("vec_id").isNotNull() & usable).select("vec_id", numbers.alias("vector"), queries.alias("asks"))
    # The first k + 1 of equal vectors are enough to answer any query.
    copies = Window.partitionBy("vector").orderBy("vec_id")
    first = rows.select("vec_id", "vector").distinct().withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1)
    asking = rows.groupBy("vector").agg(F.max("asks").alias("asks"))
    classes = first.groupBy("vector").agg(F.array_sort(F.collect_list("vec_id")).alias("ids")).join(asking, "vector")
    classes = stored(classes.withColumn("one", F.col("ids")[0]), "vectors")

    blocks = max(1, math.ceil(classes.count() / BLOCK))
    size = F.size("vector").alias("size")
    block = F.pmod(F.xxhash64("one"), F.lit(blocks)).alias("block")
    in_all = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)).cast("array<bigint>"))
    filed = classes.select("one", "vector", size, block, F.explode(_buckets(F.col("vector"), 1)).alias("bucket"))
    looking = classes.where("asks").select("one", "vector", size, F.explode(_buckets(F.col("vector"), PROBES)).alias("bucket"))
    found = stored(_found(looking.withColumn("block", in_all), filed, k), "vectors-found")

    # Queries that met too few others are compared with all vectors of their length, block by block.
    met = found.join(classes.select(F.col("one").alias("near"), F.size("ids").alias("n")), "near").groupBy("query").agg(F.sum("n").alias("n"))
    enough = met.where(F.col("n") > k).select(F.col("query").alias("one"))
    few = stored(classes.where("asks").join(enough, "one", "left_anti").select("one", "vector", size, F.lit(0).alias("bucket")), "vectors-alone")
    every = classes.select("one", "vector", size, F.lit(0).alias("bucket"), block).join(few.select("size").distinct(), "size", "left_semi")
    found = found.join(few.select(F.col("one").alias("query")), "query", "left_anti").unionByName(_found(few.withColumn("block", in_all), every, k))

    answers = found.join(classes.select(F.col("one").alias("near"), "ids"), "near").select("query", "score", F.explode("ids").alias("vec_id"))
    asked = rows.where("asks").select(F.col("vec_id").alias("query_id"), "vector").distinct().join(classes.select("vector", F.col("one").alias("query")), "vector").drop("vector")
    best = Window.partitionBy("query_id").orderBy(F.round("score", 12).desc(), "vec_id")
    ranked = asked.join(answers, "query").where("vec_id <> query_id").dropDuplicates(["query_id", "vec_id"]).withColumn("rank", F.row_number().over(best))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
