"""Global positions and running totals over a table that no single task can sort, and joins with small tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_INDEX_BITS = 33
#: A table goes whole to every task only up to this size, written out as JSON.
SMALL_BYTES = 32 << 20


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """The table, written once and measured; marked for broadcast if it has at most SMALL_BYTES.

    For tables with a row per source or language. Spark's own estimate of them
    grows with the documents they are counted from, and it would shuffle all
    texts by those few keys. A larger table is joined by a shuffle.
    """
    written = df.checkpoint()
    size = written.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    return F.broadcast(written) if size <= SMALL_BYTES else written


def with_running_total(df: DataFrame, keys: list[Column], value: Column) -> DataFrame:
    """Add `rank` (from 0) and `before` (total of `value` in all earlier rows), ordered by `keys`.

    Rows are range-partitioned and sorted once, then written to the checkpoint
    folder, so that a lost executor cannot change an order already counted.
    Only one count and one total per partition meet in a single task. An empty
    table stays empty; rows equal in `keys` get consecutive ranks.
    """
    placed = (
        df.withColumn("_value", F.coalesce(value.cast("long"), F.lit(0)))
        .repartitionByRange(*keys)
        .sortWithinPartitions(*keys)
        .withColumn("_at", F.monotonically_increasing_id())
        .checkpoint()
        .withColumn("_part", F.shiftright("_at", _INDEX_BITS))
    )
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (
        placed.groupBy("_part")
        .agg(F.count("*").alias("_rows"), F.sum("_value").alias("_total"))
        .select(
            "_part",
            F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_rows_before"),
            F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_total_before"),
        )
    )
    within = Window.partitionBy("_part").orderBy("_at").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition, so the broadcast stays at a few bytes for each task.
    return (
        placed.withColumn("_inner", F.coalesce(F.sum("_value").over(within), F.lit(0)))
        .join(F.broadcast(parts), "_part")
        .withColumn("rank", F.col("_rows_before") + F.col("_at").bitwiseAND(F.lit((1 << _INDEX_BITS) - 1)))
        .withColumn("before", F.col("_total_before") + F.col("_inner"))
        .drop("_part", "_at", "_value", "_inner", "_rows_before", "_total_before")
    )
