"""Cut a corpus into shards along a Hilbert curve over its metadata.

Documents close on the curve are alike in source, language and size, so each
shard covers a small box of all three, and readers that filter on any of them
can skip most shards by their minimum and maximum values.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlens.llm.ordering import broadcast_if_small, with_running_total

CELL_BITS = 5


def hilbert_index(cells: np.ndarray, bits: int = CELL_BITS) -> np.ndarray:
    """Position on the Hilbert curve of each row of `cells` (rows x dimensions, values below 2**bits).

    The coordinates are turned into the curve's transposed form by undoing its
    reflections and swaps from the highest bit down, then Gray-decoded and
    interleaved.
    """
    x = cells.astype(np.int64).T.copy()
    dims = len(x)
    for bit in range(bits - 1, 0, -1):
        q = 1 << bit
        for i in range(dims):
            high = (x[i] & q) != 0
            swap = np.where(high, 0, (x[0] ^ x[i]) & (q - 1))
            x[0] = np.where(high, x[0] ^ (q - 1), x[0] ^ swap)
            x[i] ^= swap
    for i in range(1, dims):
        x[i] ^= x[i - 1]
    flip = np.zeros_like(x[0])
    for bit in range(bits - 1, 0, -1):
        flip ^= np.where(x[-1] & (1 << bit), (1 << bit) - 1, 0)
    x ^= flip
    index = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for i in range(dims):
            index = (index << 1) | ((x[i] >> bit) & 1)
    return index


@F.pandas_udf(T.LongType())
def _curve(a: pd.Series, b: pd.Series, c: pd.Series) -> pd.Series:
    return pd.Series(hilbert_index(np.column_stack([a, b, c])))


def _cells(docs: DataFrame, column: str) -> DataFrame:
    """Cell of each value of a label column: its place among all rows sorted by that column."""
    counts = docs.groupBy(column).agg(F.count("*").alias("_n"))
    ordered = Window.orderBy(F.col(column).asc_nulls_last())
    before = F.coalesce(F.sum("_n").over(ordered.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    total = F.sum("_n").over(Window.partitionBy())
    return counts.select(
        F.col(column).alias(f"_{column}"), F.floor(before * (1 << CELL_BITS) / total).cast("int").alias(f"_{column}_cell")
    )


def _with_curve(docs: DataFrame, size: Column) -> DataFrame:
    """Add `curve`, the Hilbert index of (source, lang, magnitude of the size); NULL labels sort last."""
    for column, cells in [(c, broadcast_if_small(_cells(docs, c))) for c in ("source", "lang")]:
        docs = docs.join(cells, docs[column].eqNullSafe(cells[f"_{column}"]), "left").drop(f"_{column}")
    magnitude = F.least(F.floor(F.log2(size.cast("double"))), F.lit((1 << CELL_BITS) - 1)).cast("int")
    return docs.withColumn("curve", _curve("_source_cell", "_lang_cell", magnitude)).drop("_source_cell", "_lang_cell")


def _size() -> Column:
    return F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 8


def assign_shards(docs: DataFrame, shards: int = 24) -> DataFrame:
    """Shard and slot of each document: equal runs of the order by (curve, doc_id).

    Row counts of any two shards differ by one at most; slots run from 0
    without gaps. A document weighs its UTF-8 bytes plus 8 for its length
    field. NULL text counts as empty, NULL source and language sort last,
    repeated rows each get their own slot, and an empty table gives no rows.
    """
    narrow = docs.select("doc_id", "source", "lang", _size().alias("size"), F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"))
    placed = with_running_total(_with_curve(narrow, F.col("size")), [F.col("curve"), F.col("doc_id"), F.col("text_crc32")], F.lit(1))
    total = F.broadcast(placed.agg(F.count("*").alias("_total")))
    shard = F.expr(f"rank * {shards} div _total")
    return placed.crossJoin(total).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        shard.cast("int").alias("shard"),
        (F.col("rank") - F.expr(f"((rank * {shards} div _total) * _total + {shards - 1}) div {shards}")).alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
        "curve",
    )


def shard_documents(docs: DataFrame, shards: int = 24, copy: str | None = None) -> DataFrame:
    """The documents with their `shard` and `curve`, each shard sorted along the curve.

    Only the first key of each shard comes back to the driver. Texts are
    shuffled once, to the partition that holds their shard. Copies of a
    document (equal in doc_id, source, language and magnitude of the size) stay
    in one shard; if `copy` names a column, it numbers them from 0. A column that
    is already named `shard`, `curve` or like `copy` is replaced.
    """
    columns = [c for c in docs.columns if c not in ("shard", "curve", copy)]
    starts = assign_shards(docs, shards).groupBy("shard").agg(F.min(F.struct("curve", "doc_id")).alias("start")).orderBy("shard").collect()
    keyed = _with_curve(docs.select(*columns), _size())
    shard = F.lit(-1)
    for row in starts:
        at = F.lit(row.start.curve).cast("long")
        reached = (F.col("curve") > at) | ((F.col("curve") == at) & (F.coalesce("doc_id", F.lit(-(2**63))) >= F.lit(row.start.doc_id if row.start.doc_id is not None else -(2**63))))
        shard = F.when(reached, F.lit(row.shard)).otherwise(shard)
    place = ["shard", "curve", "doc_id"]
    placed = keyed.withColumn("shard", shard.cast("int")).select(*columns, "shard", "curve").repartitionByRange(*place)
    if copy:
        # Equal rows already lie in one partition, so this needs no further shuffle.
        placed = placed.withColumn(copy, F.row_number().over(Window.partitionBy(*place).orderBy("doc_id")) - 1)
    return placed.sortWithinPartitions(*place)


def run_assign_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place all stored documents in 24 shards."""
    return assign_shards(spark.read.parquet(f"{data_dir}/documents.parquet"))
