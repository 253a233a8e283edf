"""Nearest vectors by shifted space-filling curves, completed to the exact answer.

Vectors are projected to eight dimensions in several random ways, each with its own shift, and put in the order of a
Hilbert curve. Spark partitions each order by range into blocks. A query is compared with the vectors of its own block
and of the two beside it on every curve; the merged and reranked windows give ten near vectors and so a radius. Every
other block is then looked up by its centre and extent: where nothing can lie within the radius it is passed over,
otherwise its vectors are compared too. So no neighbour is lost, also where vectors have no structure to go by; for
these, all blocks are read.

Vectors that are null, zero, of another length than most, or hold null or non-finite components take no part. Rows with the same vec_id are one vector, the smallest by components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pluvio.llm.common import keep

AXES, BITS = 8, 8
PART = 8192  # queries that a task compares with a block at once


def hilbert_keys(places: np.ndarray) -> list[bytes]:
    """Places along the Hilbert curve of points on a grid of 2**BITS steps an axis, as sortable bytes.

    Walks from the coarsest bit to the finest, and turns the finer ones into the frame of the cell that was entered.
    """
    x = places.T.astype(np.uint32).copy()
    for bit in range(BITS - 1, 0, -1):
        finer = np.uint32((1 << bit) - 1)
        for axis in range(AXES):
            inside = (x[axis] >> bit & 1).astype(bool)
            swap = np.where(inside, 0, (x[0] ^ x[axis]) & finer)
            x[0] ^= np.where(inside, finer, swap).astype(np.uint32)
            x[axis] ^= (swap if axis else np.zeros_like(swap)).astype(np.uint32)
    for axis in range(1, AXES):
        x[axis] ^= x[axis - 1]
    flip = np.zeros_like(x[0])
    for bit in range(BITS - 1, 0, -1):
        flip ^= np.where(x[-1] >> bit & 1, (1 << bit) - 1, 0).astype(np.uint32)
    x ^= flip
    bits = (x[None] >> np.arange(BITS - 1, -1, -1, dtype=np.uint32)[:, None, None] & 1).astype(np.uint8)
    return [row.tobytes() for row in np.packbits(bits.reshape(BITS * AXES, -1), axis=0).T]


def usable(vectors: DataFrame) -> DataFrame:
    """vec_id and vector (doubles) of the vectors that take part."""
    rows = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("vector")).filter(
        F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists("vector", lambda x: x != 0))
    length = rows.agg(F.mode(F.size("vector"))).first()[0]
    return keep(rows.filter(F.size("vector") == F.lit(length)).groupBy("vec_id").agg(F.min("vector").alias("vector")), "vectors")


def blocks_of(rows: DataFrame, curves: int, block: int, seed: int) -> DataFrame:
    """curve, block, vec_id and vector: each vector once on every curve; blocks follow the curves in order."""
    n, dims, square = rows.agg(F.count("*"), F.max(F.size("vector")), F.avg(F.aggregate(
        "vector", F.lit(0.0), lambda a, x: a + x * x))).first()
    scale = np.sqrt((square or 1) / max(1, dims or 1))
    random = np.random.default_rng(seed)
    axes = [random.normal(size=(dims or 1, AXES)) / np.sqrt(dims or 1) for _ in range(curves)]
    shifts = random.random((curves, AXES))

    @F.pandas_udf("array<binary>")
    def keys(vectors: pd.Series) -> pd.Series:
        if vectors.empty:
            return vectors
        x = np.stack(vectors.to_numpy()) / scale
        grid = [np.clip((x @ a + 4 + s) / 9, 0, 1) for a, s in zip(axes, shifts)]
        return pd.Series(list(zip(*(hilbert_keys((g * (2**BITS - 1)).astype(np.uint32)) for g in grid))))

    return keep(rows.select("vec_id", "vector", F.posexplode(keys("vector")).alias("curve", "key"))
                .repartitionByRange(curves * (n // block + 1), "curve", "key", "vec_id")
                .select("curve", F.spark_partition_id().alias("block"), "vec_id", "vector"), "curves")


def nearest_in_blocks(queries: DataFrame, rows: DataFrame, k: int, part: int) -> DataFrame:
    """query_id, vec_id and score: of each block, the k vectors nearest to each query (query_id, query, radius, block).

    Queries are dealt into parts, each of which gets the blocks anew, so that no task holds more than one part and a block.
    """
    def compare(asked: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        out = {"query_id": [], "vec_id": [], "score": []}
        if len(asked) and len(block):
            x, ids = np.stack(block["vector"].to_numpy()), block["vec_id"].to_numpy()
            centre = x.mean(axis=0)
            extent = np.sqrt(((x - centre) ** 2).sum(axis=1).max())
            q = np.stack(asked["query"].to_numpy())
            near = np.sqrt(((q - centre) ** 2).sum(axis=1)) - extent <= asked["radius"].to_numpy() * (1 + 1e-9) + 1e-9
            names, q, norms = asked["query_id"].to_numpy()[near], q[near], (x ** 2).sum(axis=1)
            for lo in range(0, len(q), 256):
                some = q[lo:lo + 256]
                rough = norms - 2 * some @ x.T + (some ** 2).sum(axis=1)[:, None]
                last = np.partition(rough, min(k, len(x) - 1), axis=1)[:, min(k, len(x) - 1)]  # one more, for the query
                slack = 1e-9 * (norms.max() + (some ** 2).sum(axis=1))
                for name, v, close in zip(names[lo:], some, rough <= (last + slack)[:, None]):
                    close = np.flatnonzero(close & (ids != name))
                    score = np.sqrt(((x[close] - v) ** 2).sum(axis=1))
                    best = np.lexsort((ids[close], score))[:k]
                    out["query_id"] += [name] * len(best)
                    out["vec_id"] += ids[close][best].tolist()
                    out["score"] += score[best].tolist()
        return pd.DataFrame(out)

    parts = queries.groupBy("block").count().agg(F.max("count")).first()[0] or 0
    parts = F.lit(parts // part + 1).cast("long")
    queries = queries.withColumn("part", F.pmod(F.xxhash64("query_id"), parts))
    rows = rows.select("block", "vec_id", "vector", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)).alias("part"))
    return queries.groupBy("block", "part").cogroup(rows.groupBy("block", "part")).applyInPandas(
        compare, "query_id long, vec_id long, score double")


def best(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (found.dropDuplicates(["query_id", "vec_id"]).withColumn("rank", F.row_number().over(order))
            .filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))


def nearest(vectors: DataFrame, is_query, k: int = 10, curves: int = 4, block: int = 4096, seed: int = 1,
            exact: bool = True, part: int = PART) -> DataFrame:
    """query_id, rank, vec_id and score (Euclidean distance): the k nearest other vectors of each query, ties by vec_id.

    `is_query` is a condition on vec_id. With `exact` off, only the windows on the curves count.
    """
    rows = blocks_of(usable(vectors), curves, block, seed)
    queries = rows.filter(is_query).select(F.col("vec_id").alias("query_id"), F.col("vector").alias("query"), "curve", "block")
    beside = F.explode(F.array(F.col("block") - 1, F.col("block"), F.col("block") + 1)).alias("block")
    window = keep(best(nearest_in_blocks(queries.select("query_id", "query", F.lit(float("inf")).alias("radius"), beside),
                                         rows, k, part), k), "windows")
    if not exact:
        return window
    one = rows.filter("curve = 0")
    radius = window.groupBy("query_id").agg(F.when(F.count("*") == k, F.max("score")).alias("radius"))
    last = one.agg(F.max("block")).first()[0] or 0
    rest = queries.filter("curve = 0").join(radius, "query_id", "left").select(
        "query_id", "query", F.coalesce("radius", F.lit(float("inf"))).alias("radius"),
        F.explode(F.sequence(F.lit(0), F.lit(last))).alias("block"))
    return best(window.select("query_id", "vec_id", "score").union(nearest_in_blocks(rest, one, k, part)), k)
