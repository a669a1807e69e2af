"""Mix sources to target weights under a curriculum that changes during training.

Each source has a weight that rises or falls linearly over training time. The
integral of that schedule is the source's token demand up to any moment.
Inverting it turns a document's place in its source into a training position.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.llm.ordering import broadcast_if_small, with_running_total

WORD = r"[^\x20\x09-\x0D]+"
#: Weights given to the sources in code-point order, repeating.
WEIGHTS = (5.0, 2.0, 1.0)
#: Change of each weight over training, as a share of its mean: -1 fades out to nothing, 1 starts from nothing.
TRENDS = (-0.5, 0.0, 0.5)


def _words(text: str = "text") -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def _order_key() -> Column:
    """A fixed pseudo-random order of the documents within a source."""
    return F.xxhash64("doc_id")


def _place() -> Column:
    """The order key as a share of all keys, above 0 and at most 1."""
    return (_order_key() + 1.0) / 2.0**64 + 0.5


def _in_turn(values: tuple[float, ...]) -> Column:
    """The values dealt to the sources in code-point order, over and over; NULL is last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return F.element_at(F.array(*map(F.lit, values)), (place % len(values) + 1).cast("int"))


def source_targets(sized: DataFrame, share: float = 1.5, most: float = 2.0) -> DataFrame:
    """One row per source: size, target, trend, and where it starts in source order.

    All targets together take `share` of all words. They are proportional to
    the weights, but none exceeds `most` times its source; what is cut off goes
    to the others by weight. Filling the sources in order of how soon they are
    full finds that balance in one pass. NULL is a source of its own, last.
    """
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    so_far = Window.unboundedPreceding
    per_source = sized.groupBy("source").agg(F.sum("size").alias("source_size")).select(
        "source",
        "source_size",
        _in_turn(WEIGHTS).alias("weight"),
        _in_turn(TRENDS).alias("trend"),
        F.coalesce(F.sum("source_size").over(in_order.rowsBetween(so_far, -1)), F.lit(0)).alias("source_start"),
    )
    fullest = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last())
    cap = F.col("source_size") * most
    left = F.sum("source_size").over(Window.partitionBy()) * share - F.coalesce(F.sum(cap).over(fullest.rowsBetween(so_far, -1)), F.lit(0.0))
    level = left / F.sum("weight").over(fullest.rowsBetween(0, Window.unboundedFollowing))
    filled = per_source.withColumn("_level", level)
    open_level = F.max(F.when(F.col("_level") * F.col("weight") < cap, F.col("_level"))).over(Window.partitionBy())
    return filled.withColumn("target", F.least(cap, F.coalesce(open_level * F.col("weight"), cap))).drop("_level")


def _moment(share: Column, trend: Column) -> Column:
    """Solve (1 - trend) * t + trend * t**2 = share of the source's demand for t."""
    return F.when(trend == 0, share).otherwise((F.sqrt((1 - trend) * (1 - trend) + 4 * trend * share) - (1 - trend)) / (2 * trend))


def _plan(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Documents with their place in their source, and one row per source."""
    sized = docs.select("doc_id", "source", _words().alias("size"))
    key = _order_key()
    placed = with_running_total(sized, [F.col("source").asc_nulls_last(), key, F.col("doc_id"), F.col("size")], F.col("size"))
    targets = source_targets(placed).withColumnRenamed("source", "_source")
    joined = (
        placed.join(targets, placed.source.eqNullSafe(targets["_source"]))
        .drop("_source")
        .withColumn("before", F.col("before") - F.col("source_start"))
        .withColumn("passes", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(F.lit(0)).cast("int"))
        .withColumn("extra", F.col("before") + F.col("size") / 2 < F.col("target") - F.col("passes") * F.col("source_size"))
        .withColumn("copies", F.col("passes") + F.col("extra").cast("int"))
    )
    return joined, targets


def mix_sources(docs: DataFrame) -> DataFrame:
    """Words taken from each document and the moments (0 to 1) at which training sees it.

    A source is read in a fixed pseudo-random order, over and over, until its
    target is met to within half a document; documents are taken whole. Rows
    come sorted by their first moment, those not taken last. NULL or empty
    text has size 0 and takes nothing. Repeated rows count as documents of
    their own. An empty table gives no rows.
    """
    planned, _ = _plan(docs)
    size = F.col("size")

    def moment(copy: Column) -> Column:
        return _moment(F.least((copy * F.col("source_size") + F.col("before") + size / 2) / F.col("target"), F.lit(1.0)), F.col("trend"))

    taken = (size > 0) & (F.col("copies") > 0)
    moments = F.when(taken, F.transform(F.sequence(F.lit(0), F.col("copies") - 1), moment)).otherwise(F.array().cast("array<double>"))
    return planned.select(
        "doc_id", "size", "source_size", "target", (size * F.col("copies")).cast("long").alias("taken"), "source", moments.alias("moments")
    ).orderBy(F.try_element_at("moments", F.lit(1)).asc_nulls_last(), "doc_id")


def mix_documents(docs: DataFrame) -> DataFrame:
    """The documents as the mix takes them: repeated, kept once or left out, same columns.

    Within a source, whether a document gets an extra copy depends only on
    whether its order key is below a limit. So one small row per source is
    joined to the texts, which are not shuffled for it. Documents without
    words are kept once.
    """
    planned, _ = _plan(docs)
    limits = broadcast_if_small(
        planned.groupBy("source")
        .agg(F.max("passes").alias("_passes"), F.max(F.when(F.col("extra") & (F.col("size") > 0), _order_key())).alias("_until"))
        .withColumnRenamed("source", "_source")
    )
    copies = F.when(_words() == 0, 1).otherwise(F.col("_passes") + F.coalesce((_order_key() <= F.col("_until")).cast("int"), F.lit(0)))
    return (
        docs.join(limits, docs.source.eqNullSafe(limits["_source"]))
        .withColumn("_copy", F.explode(F.array_repeat(F.lit(1), copies.cast("int"))))
        .select(*[docs[c] for c in docs.columns])
    )


def source_schedules(mixed: DataFrame) -> DataFrame:
    """One row per source of mixed documents: rows that are first and second copies, where each part ends, and the trend."""
    per_doc = mixed.groupBy("source", "doc_id").agg(F.count("*").alias("_n")).withColumn("_place", _place())
    parts = per_doc.groupBy("source").agg(
        F.sum(F.expr("(_n + 1) div 2")).alias("_first"),
        F.sum(F.expr("_n div 2")).alias("_second"),
        F.max("_place").alias("_first_end"),
        F.max(F.when(F.col("_n") > 1, F.col("_place"))).alias("_second_end"),
    )
    return broadcast_if_small(parts.withColumn("_trend", _in_turn(TRENDS)).withColumnRenamed("source", "_source"))


def add_moments(docs: DataFrame, schedules: DataFrame, copy: str) -> DataFrame:
    """Mixed documents with the `moment` (0 to 1) at which training sees each row, in place of the column `copy`.

    `copy` numbers the rows equal in doc_id from 0. First copies fill the first
    part of their source's schedule and second copies the rest, both in the
    order in which `mix_sources` reads the source. A document's place in that
    order is read off its order key, which is spread evenly, so texts are not
    shuffled; the moments agree with those of `mix_sources` up to the chance
    spread of keys and sizes. Further rows of an id alternate between both
    parts. Rows without a doc_id share one place in each part. An empty table
    gives no rows, and a column that is already named `moment` is replaced.
    """
    first = F.col("_first") * _place() / F.col("_first_end")
    second = F.col("_first") + F.col("_second") * _place() / F.col("_second_end")
    # An id that occurs under several sources may have a second copy where its source has none.
    reached = F.when(F.col(copy) % 2 == 0, first).otherwise(F.coalesce(second, first))
    share = F.least(reached / (F.col("_first") + F.col("_second")), F.lit(1.0))
    return docs.join(schedules, docs.source.eqNullSafe(schedules["_source"])).select(
        *[docs[c] for c in docs.columns if c not in (copy, "moment")], _moment(share, F.col("_trend")).alias("moment")
    )


def run_mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix all stored documents."""
    return mix_sources(spark.read.parquet(f"{data_dir}/documents.parquet"))
