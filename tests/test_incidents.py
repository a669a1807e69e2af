"""Blocking incidents from made-up samples: the batch reports against plain SQL, the stream in any order and over restarts."""

from __future__ import annotations

import datetime as dt
import os
import random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from fleetlens.operators.sessions import STATEMENTS_DURING_INCIDENTS_SQL, run_statements_during_incidents
from fleetlens.streaming.sessions import (
    STREAM_BLOCKING_ALERTS_SQL,
    STREAM_BLOCKING_INCIDENTS_SQL,
    stream_blocking_alerts,
    stream_blocking_incidents,
)
from tests.oracle import assert_same, connect

T0 = dt.datetime(2026, 12, 30, 22)


def made_up_tables(folder, seed):
    """Session samples with overlapping waits and absent blockers, and statements of all lengths around them."""
    rng = random.Random(seed)
    samples = []
    for source in (1, 2):
        for k in rng.sample(range(60), 30):
            for sid in rng.sample(range(8), 5):
                blocker = rng.choice([None, None, rng.randrange(10)])
                samples.append(
                    dict(source_id=source, sample_time=T0 + dt.timedelta(minutes=5 * k), sid=sid, serial_no=rng.randrange(3), username=rng.choice([None, "app"]),
                         status="ACTIVE", program=f"p{k}", module=None, event="lock", wait_class=None, seconds_in_wait=rng.choice([-5, 0, 30, 300, 900, 4000]),
                         sql_id=rng.choice([None, "a", "b", "c", "d"]), blocking_session=blocker)
                )
    samples += samples[::9]
    log = [
        dict(statement_id=i, source_id=rng.choice([1, 2, 3]), event_time=T0 + dt.timedelta(seconds=rng.randrange(-900, 20000)), sql_id=rng.choice("abcdef"),
             timer_wait=rng.choice([None, -7, 0, 1_999_999, 3 * 10**12, 5 * 10**15]))
        for i in range(400)
    ]
    log += log[::11]
    os.makedirs(folder)
    text, stamp = pa.string(), pa.timestamp("us")
    types = dict(source_id=pa.int64(), sample_time=stamp, sid=pa.int64(), serial_no=pa.int64(), username=text, status=text, program=text, module=text, event=text,
                 wait_class=text, seconds_in_wait=pa.int64(), sql_id=text, blocking_session=pa.int64())
    pq.write_table(pa.Table.from_pylist(samples, pa.schema(list(types.items()))), f"{folder}/session_samples.parquet")
    types = dict(statement_id=pa.int64(), source_id=pa.int64(), event_time=stamp, sql_id=text, timer_wait=pa.int64())
    pq.write_table(pa.Table.from_pylist(log, pa.schema(list(types.items()))), f"{folder}/statement_log.parquet")
    return folder


@pytest.mark.parametrize("seed", [1, 2])
def test_statements_during_incidents(spark, scratch_dir, seed):
    folder = made_up_tables(f"{scratch_dir}/data", seed)
    found = run_statements_during_incidents(spark, folder)
    assert_same(found, connect(folder), STATEMENTS_DURING_INCIDENTS_SQL)
    assert {(r.was_waiting, r.was_blocking) for r in found.collect()} >= {(False, False), (True, True)}


@pytest.mark.parametrize("stream,sql", [(stream_blocking_incidents, STREAM_BLOCKING_INCIDENTS_SQL), (stream_blocking_alerts, STREAM_BLOCKING_ALERTS_SQL)])
def test_stream_in_any_order_with_a_restart(spark, scratch_dir, stream, sql):
    folder = made_up_tables(f"{scratch_dir}/data", 3)
    samples = spark.read.parquet(f"{folder}/session_samples.parquet").withColumn("_part", F.pmod(F.xxhash64("sid", "sample_time"), F.lit(4)))
    for parts in ([2, 0], [3, 1]):
        for part in parts:
            samples.where(F.col("_part") == part).drop("_part").coalesce(1).write.mode("append").parquet(f"{scratch_dir}/arriving")
        found = stream(spark, f"{scratch_dir}/arriving", f"{scratch_dir}/found", f"{scratch_dir}/progress", files_per_batch=1)
    assert_same(found, connect(folder), sql)
    # Started again without new samples, the stream leaves everything as it is.
    again = stream(spark, f"{scratch_dir}/arriving", f"{scratch_dir}/found", f"{scratch_dir}/progress")
    assert_same(again, connect(folder), sql)


def test_incident_is_reported_while_it_is_open(spark, scratch_dir):
    folder = made_up_tables(f"{scratch_dir}/data", 4)
    samples = spark.read.parquet(f"{folder}/session_samples.parquet")
    samples.where(F.col("sample_time") < F.lit(T0 + dt.timedelta(hours=2))).coalesce(1).write.parquet(f"{scratch_dir}/arriving")
    early = stream_blocking_incidents(spark, f"{scratch_dir}/arriving", f"{scratch_dir}/found", f"{scratch_dir}/progress")
    con = duckdb.connect()
    con.execute(f"CREATE VIEW session_samples AS SELECT * FROM '{scratch_dir}/arriving/*.parquet'")
    assert_same(early, con, STREAM_BLOCKING_INCIDENTS_SQL)
    assert early.count() > 0
