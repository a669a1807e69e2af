"""Jobs that run again pick up new files, late rows and new sources, whatever was loaded before."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

from pyspark.sql import functions as F
from fleetlens.plans.fleet import write_dated_report
from fleetlens.plans.incremental import index_health_history, merge_table_stats_latest, upsert_digest_summary
from fleetlens.plans.ingest import ingest_statement_log, ingest_telemetry_exports
from fleetlens.plans.reviews import write_daily_review
from fleetlens.session import read_table
from fleetlens.streaming.sessions import stream_blocking_alerts


def rows(df):
    return Counter(map(str, df.select(*sorted(df.columns)).collect()))


def test_summary_counts_later_rows_of_a_merged_day(spark, sf0001, scratch_dir):
    log = read_table(spark, sf0001, "statement_log")
    upsert_digest_summary(log.where(F.hour("logged_at") < 12), f"{scratch_dir}/a")
    twice = upsert_digest_summary(log, f"{scratch_dir}/a")
    assert rows(twice) == rows(upsert_digest_summary(log, f"{scratch_dir}/b"))


def test_second_source_with_the_same_capture_time(spark, sf0001, scratch_dir):
    stats = read_table(spark, sf0001, "table_stats").withColumn("captured_at", F.lit("2026-12-01").cast("timestamp_ntz")).dropDuplicates(["source_id", "schema_name", "table_name"])
    merge_table_stats_latest(stats.where("source_id = 1"), f"{scratch_dir}/a")
    assert rows(merge_table_stats_latest(stats, f"{scratch_dir}/a")) == rows(stats)


def test_health_history_adds_a_late_source(spark, sf0001, scratch_dir):
    catalog, stats = read_table(spark, sf0001, "index_catalog"), read_table(spark, sf0001, "index_stats")
    index_health_history(catalog, stats.where("source_id % 2 = 0"), f"{scratch_dir}/a")
    assert rows(index_health_history(catalog, stats, f"{scratch_dir}/a")) == rows(index_health_history(catalog, stats, f"{scratch_dir}/b"))


def test_ingest_reads_a_new_file_in_a_known_folder(spark, sf0001, scratch_dir):
    log = read_table(spark, sf0001, "statement_log")
    # Rows made invalid for this test: negative counters go to quarantine.
    log = log.withColumn("disk_reads", F.when(F.col("statement_id") % 50 == 0, -1).otherwise(F.col("disk_reads")))
    raw = f"{scratch_dir}/raw"
    log.where("statement_id % 2 = 0").write.parquet(raw)
    ingest_statement_log(spark, raw, f"{scratch_dir}/a")
    log.where("statement_id % 2 = 1").write.mode("append").parquet(raw)
    twice = ingest_statement_log(spark, raw, f"{scratch_dir}/a")
    assert rows(twice) == rows(ingest_statement_log(spark, raw, f"{scratch_dir}/b"))
    assert twice.where("disk_reads < 0").count() == 0
    assert twice.count() == log.where("disk_reads >= 0").select("statement_id").distinct().count()


def test_telemetry_counts_follow_new_rows(spark, sf0001, scratch_dir):
    stats = read_table(spark, sf0001, "table_stats")
    raw = f"{scratch_dir}/raw"
    stats.where("source_id = 1").write.parquet(raw)
    ingest_telemetry_exports(spark, {"table_stats": raw}, f"{scratch_dir}/a")
    stats.where("source_id != 1").write.mode("append").parquet(raw)
    counts = ingest_telemetry_exports(spark, {"table_stats": raw}, f"{scratch_dir}/a").first()
    assert (counts.rows_read, counts.rows_duplicate, counts.rows_written) == (stats.count(), 0, stats.count())


def test_alerts_do_not_depend_on_the_order_of_exports(spark, sf0001, scratch_dir):
    samples = read_table(spark, sf0001, "session_samples")
    source = f"{scratch_dir}/samples"
    os.makedirs(source)
    newest_first = samples.orderBy(F.desc("sample_time")).coalesce(1)
    newest_first.write.option("maxRecordsPerFile", samples.count() // 3 + 1).mode("append").parquet(source)
    found = stream_blocking_alerts(spark, source, f"{scratch_dir}/t", f"{scratch_dir}/c", files_per_batch=1)
    waits = samples.where("blocking_session IS NOT NULL").groupBy("source_id", "sample_time", F.col("blocking_session").alias("blocking_sid")).agg(
        F.count_distinct("sid").alias("waiter_count"), F.max("seconds_in_wait").alias("max_wait_seconds")
    )
    assert rows(found) == rows(waits.where("waiter_count >= 2 OR max_wait_seconds >= 300"))


def test_daily_review_run_again_with_late_rows(spark, sf0001, scratch_dir):
    log = read_table(spark, sf0001, "statement_log")
    write_daily_review(log.where("statement_id % 3 != 0"), f"{scratch_dir}/a")
    again = write_daily_review(log, f"{scratch_dir}/a")
    assert rows(again) == rows(write_daily_review(log, f"{scratch_dir}/b"))
    assert again.count() == again.select("log_date", "source_id", "schema_key", "digest_text").distinct().count()


def test_second_report_on_the_same_day(spark, scratch_dir):
    day = dt.date(2026, 12, 31)
    for n in (3, 5):
        assert write_dated_report(spark.range(n), f"{scratch_dir}/reports", day).count() == n
