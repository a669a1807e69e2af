"""Join rows whose periods of time overlap, as an equality join on time buckets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def earlier(end: Column, micros: Column) -> Column:
    """The timestamp `micros` microseconds before `end`; NULL and negative values count as 0."""
    return end - F.make_dt_interval(secs=F.greatest(F.coalesce(micros, F.lit(0)), F.lit(0)).cast("decimal(24,6)") * F.lit(0.000001).cast("decimal(7,6)"))


def seconds_between(start: Column, end: Column) -> Column:
    """Seconds from `start` to `end` with their fraction."""
    return F.timestamp_diff("MICROSECOND", start, end) / F.lit(1e6)


def join_overlapping(left: DataFrame, right: DataFrame, by: list[str], left_span: tuple[str, str], right_span: tuple[str, str], bucket_secs: int = 3600) -> DataFrame:
    """All pairs of rows with equal `by` columns whose periods overlap or touch.

    Each row is listed once for every time bucket that its period meets, so
    Spark joins on equal buckets. The later of the two starts lies in both
    periods; a pair is kept only in the bucket of that moment, so it appears
    once. Apart from `by`, the columns of both sides must have different names.
    """

    def bucket(moment: Column) -> Column:
        return F.floor(F.timestamp_diff("SECOND", F.lit("1970-01-01").cast("timestamp_ntz"), moment) / bucket_secs)

    def listed(side: DataFrame, start: str, end: str) -> DataFrame:
        return side.where(F.col(start) <= F.col(end)).withColumn("_bucket", F.explode(F.sequence(bucket(F.col(start)), bucket(F.col(end)))))

    pairs = listed(left, *left_span).join(listed(right, *right_span), [*by, "_bucket"])
    later = F.greatest(left_span[0], right_span[0])
    return pairs.where((later <= F.least(left_span[1], right_span[1])) & (F.col("_bucket") == bucket(later))).drop("_bucket")
