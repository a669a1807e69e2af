"""Nearest neighbours by collision-counting hashing.

Vectors are projected on single directions, and each projection is kept as a
sorted array. Around a query's own projection a window opens in every array.
Vectors that lie in most of the windows are near the query; only those are
compared exactly. The windows widen step by step (virtual rehashing) until
enough vectors pass. Vectors of different lengths are kept in arrays of their
own, as one long vector would else hide which of the short ones are near.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

NEIGHBOURS = 20
#: Windows in which a vector must lie, as a share of all.
COLLISIONS = 0.8
#: Windows start at this half-width, in standard deviations of a projection, and grow by this factor.
FIRST_WIDTH, GROWTH = 1.2, 1.15
#: Vectors to compare exactly: so many for each neighbour wanted, plus a share of the block.
PER_NEIGHBOUR, SHARE = 20, 0.04
#: Vectors searched together have at least this share of the longest one's length.
LEAST_LENGTH = 0.9
BLOCK_ROWS, BLOCK_QUERIES = 20_000, 5_000


def directions(size: int) -> np.ndarray:
    """Random orthogonal directions, as many as the vectors have dimensions and 64 at least, from a fixed seed."""
    random = np.random.default_rng(5)
    bases = [np.linalg.qr(random.normal(size=(size, size)))[0] for _ in range(-(-64 // size))]
    return np.concatenate(bases, axis=1)


class CollisionIndex:
    """Sorted projections of vectors of similar length.

    For inner products the vectors get one more coordinate that brings all of
    them to the length of the longest, and queries are scaled to it; then the
    nearest vector is the one with the largest product.
    """

    def __init__(self, vectors: np.ndarray):
        squares = np.einsum("ij,ij->i", vectors, vectors)
        self.longest = np.sqrt(squares.max())
        missing = np.sqrt(squares.max() - squares)
        self.directions = directions(vectors.shape[1] + 1)
        projected = np.column_stack([vectors, missing]) @ self.directions
        self.order = np.argsort(projected, axis=0, kind="stable").T.copy()
        self.values = np.take_along_axis(projected.T, self.order, axis=1)
        self.width = np.maximum(projected.std(axis=0), 1e-9)

    def candidates(self, query: np.ndarray, wanted: int) -> np.ndarray:
        """Positions of at least `wanted` vectors (or all) that lie in most windows around the query."""
        count = self.order.shape[1]
        if wanted >= count:
            return np.arange(count)
        scaled = query / np.abs(query).max()
        centre = np.append(scaled * (self.longest / np.linalg.norm(scaled)), 0.0) @ self.directions
        inside = np.zeros(count, dtype=np.int64)
        enough = int(np.ceil(COLLISIONS * len(centre)))
        low = high = None
        half = FIRST_WIDTH * self.width
        while True:
            opened = [(np.searchsorted(v, c - h), np.searchsorted(v, c + h, side="right")) for v, c, h in zip(self.values, centre, half)]
            if low is None:
                added = [order[a:b] for order, (a, b) in zip(self.order, opened)]
            else:
                added = [part for order, (a, b), c, d in zip(self.order, opened, low, high) for part in (order[a:c], order[d:b])]
            inside += np.bincount(np.concatenate(added), minlength=count)
            low, high = zip(*opened)
            found = np.flatnonzero(inside >= enough)
            if len(found) >= wanted:
                return found
            half = half * GROWTH


def length_ranges(vectors: np.ndarray) -> list[np.ndarray]:
    """Positions of the vectors, in ascending order, by ranges of similar length."""
    lengths = np.linalg.norm(vectors, axis=1)
    order = np.argsort(lengths, kind="stable")
    ranges, end = [], len(order)
    while end:
        start = min(int(np.searchsorted(lengths[order], LEAST_LENGTH * lengths[order[end - 1]])), end - 1)
        ranges.append(np.sort(order[start:end]))
        end = start
    return ranges


def _search_block(rows: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
    """The nearest vectors of one block for each query of another."""
    found = []
    if len(rows) and len(queries):
        rows = rows.sort_values("vec_id", kind="stable")
        ids = rows["vec_id"].to_numpy()
        vectors = np.stack(rows["embedding"]).astype(np.float64)
        indexes = [(at, CollisionIndex(vectors[at]), int(PER_NEIGHBOUR * NEIGHBOURS + SHARE * len(at))) for at in length_ranges(vectors)]
        for query_id, query in zip(queries["vec_id"], queries["embedding"]):
            query = np.asarray(query, dtype=np.float64)
            near = np.sort(np.concatenate([at[index.candidates(query, wanted)] for at, index, wanted in indexes]))
            near = near[ids[near] != query_id]
            score = np.einsum("ij,j->i", vectors[near], query)
            best = np.argsort(-score, kind="stable")[:NEIGHBOURS]
            found.append(pd.DataFrame({"query_id": query_id, "vec_id": ids[near[best]], "score": score[best]}))
    return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}).astype({"query_id": "int64", "vec_id": "int64"})


def usable(column: str = "embedding") -> Column:
    """Whether a vector is present, not all zero, and free of NULL, NaN and infinite components."""
    bad = F.exists(column, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~bad & F.exists(column, lambda x: x != 0), F.lit(False))


def nearest_neighbours(vectors: DataFrame, queries: Column) -> DataFrame:
    """(query_id, rank, vec_id, score): for rows where `queries` holds, the 20 others with the largest inner product.

    Vectors and queries are dealt into blocks of bounded size, and each pair
    of blocks is searched in a task of its own, which returns 20 rows a query.
    Ties go to the smaller vec_id. Vectors that are not usable, or of another
    length than most, take no part. Rows that repeat a vec_id count once. With
    fewer than 20 others all are returned; an empty table gives no rows.
    """
    valid = vectors.select(F.col("vec_id").cast("long"), "embedding", queries.alias("query")).where(usable() & F.col("vec_id").isNotNull())
    size = valid.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    valid = valid.where(F.size("embedding") == (size.n if size else 0)).dropDuplicates(["vec_id"])
    total, asked = valid.agg(F.count("*"), F.count_if("query")).first()
    row_blocks, query_blocks = max(1, -(-total // BLOCK_ROWS)), max(1, -(-asked // BLOCK_QUERIES))
    dealt = lambda blocks: F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")
    each = lambda blocks: F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    rows = valid.select("vec_id", "embedding", dealt(row_blocks).alias("a"), each(query_blocks).alias("b"))
    asking = valid.where("query").select("vec_id", "embedding", dealt(query_blocks).alias("b"), each(row_blocks).alias("a"))
    found = rows.groupBy("a", "b").cogroup(asking.groupBy("a", "b")).applyInPandas(_search_block, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= NEIGHBOURS).select("query_id", "rank", "vec_id", "score")


def run_nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search the stored vectors for the neighbours of every twentieth one."""
    return nearest_neighbours(spark.read.parquet(f"{data_dir}/embeddings.parquet"), F.col("vec_id") % 20 == 0)
