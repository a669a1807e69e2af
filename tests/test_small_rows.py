"""Checks for queries whose result has no plain-SQL statement: brute-force
versions over small rows built here (with NULLs, copies and repeated keys),
exact round trips, accuracy bounds of the approximate jobs, and re-runs of the
restart-safe jobs."""

from __future__ import annotations

import datetime as dt
import math
import os
import random
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from fleetlens.operators import layout, profile, sessions, workload
from fleetlens.plans import incremental, ingest
from fleetlens.session import new_work_dir, table_path

# ---------------------------------------------------------------- blocking chains


def _walk(pointers: dict[int, int | None], sid: int) -> tuple:
    """Follow blocker links from ``sid``: (root, depth, root_present, in_cycle)."""
    seen = {sid}
    cur, depth = pointers[sid], 1
    while True:
        if cur not in pointers:
            return cur, depth, False, False
        if pointers[cur] is None:
            return cur, depth, True, False
        if cur in seen:
            return None, None, None, True
        seen.add(cur)
        cur, depth = pointers[cur], depth + 1


def _session_rows(seed: int) -> list[tuple]:
    rng = random.Random(seed)
    rows = []
    t0 = dt.datetime(2024, 1, 1)
    for source in (1, 2):
        for k in range(4):
            when = t0 + dt.timedelta(minutes=k)
            sids = rng.sample(range(1, 60), rng.randint(1, 25))
            for sid in sids:
                r = rng.random()
                if r < 0.3:
                    target = None
                elif r < 0.4:
                    target = rng.randint(60, 70)  # a blocker not in the sample
                elif r < 0.45:
                    target = sid  # blocks itself
                else:
                    target = rng.choice(sids)
                rows.append((source, when, sid, target))
    rows += rows[::7]  # repeated copies of some rows
    # A long chain 1 <- 2 <- ... <- 40 ending at an absent session, and a two-session deadlock.
    long_when = t0 + dt.timedelta(hours=1)
    rows += [(3, long_when, i, i - 1 if i > 1 else 999) for i in range(1, 41)]
    rows += [(3, long_when, 50, 51), (3, long_when, 51, 50), (3, long_when, 52, 50), (3, long_when, 53, None)]
    return rows


def test_blocking_chains_match_brute_force(spark):
    rows = _session_rows(7)
    df = spark.createDataFrame(
        rows, "source_id long, sample_time timestamp_ntz, sid long, blocking_session long"
    )
    got = {
        (r.source_id, r.sample_time, r.sid): (r.root_sid, r.depth, r.root_present, r.in_cycle)
        for r in sessions.blocking_chains(df).collect()
    }
    samples: dict[tuple, dict[int, int | None]] = {}
    for source, when, sid, target in rows:
        samples.setdefault((source, when), {})[sid] = target
    want = {}
    for (source, when), pointers in samples.items():
        for sid, target in pointers.items():
            if target is not None:
                want[(source, when, sid)] = _walk(pointers, sid)
    assert got == want
    assert want[(3, dt.datetime(2024, 1, 1, 1), 40)] == (999, 40, False, False)
    assert want[(3, dt.datetime(2024, 1, 1, 1), 52)][3] is True


# ---------------------------------------------------------------- layout report


def test_layout_report_round_trip(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "table")
    os.makedirs(folder)
    files = {
        "part-a.parquet": [5, 1, 9, None],
        "part-b.parquet": [10, 12, 11],
        "part-c.parquet": [7, 8, None, 8],
        "part-d.parquet": [20, 30],
    }
    for name, keys in files.items():
        pq.write_table(pa.table({"source_id": pa.array(keys, pa.int64()), "v": pa.array(range(len(keys)))}),
                       os.path.join(folder, name))
    got = [tuple(r) for r in layout.layout_report(spark, folder).collect()]
    want, prior = [], None
    for name in sorted(files):
        present = [k for k in files[name] if k is not None]
        lo, hi = min(present), max(present)
        want.append((name, len(files[name]), lo, hi, prior is not None and lo < prior))
        prior = hi if prior is None else max(prior, hi)
    assert got == want
    assert sum(r[1] for r in got) == spark.read.parquet(folder).count()


# ---------------------------------------------------------------- approximate profile and histogram


def _profile_input(spark):
    rng = random.Random(3)
    rows = []
    for i in range(30000):
        rows.append(
            (
                i,  # 30,000 distinct values
                rng.randint(0, 4999) if i % 11 else None,  # about 5,000 distinct, some NULL
                rng.choice(["a", "bb", "ccc", None]),  # few values and NULLs
                rng.randint(0, 800),  # just under 1,000 distinct
            )
        )
    return spark.createDataFrame(rows, "id long, wide long, label string, small long")


def test_profile_columns_approx_is_within_bounds(spark):
    df = _profile_input(spark)
    exact = {r.column_name: r for r in profile.profile_columns(df).collect()}
    approx = {r.column_name: r for r in profile.profile_columns_approx(df).collect()}
    assert set(exact) == set(approx)
    for name, e in exact.items():
        a = approx[name]
        assert (a.row_count, a.null_count, a.min_value, a.max_value) == (e.row_count, e.null_count, e.min_value, e.max_value)
        assert math.isclose(a.avg_length or 0, e.avg_length or 0, rel_tol=1e-9)
        if e.distinct_count < 1000:
            assert a.distinct_count == e.distinct_count, name
        else:
            assert abs(a.distinct_count - e.distinct_count) <= 0.05 * e.distinct_count, name


def test_column_histogram_approx_endpoints(spark):
    rng = random.Random(5)
    values = [rng.randint(0, 100000) for _ in range(20000)] + [42] * 3000 + [None] * 50
    df = spark.createDataFrame([(v,) for v in values], "rows_examined long")
    buckets = 20
    got = profile.column_histogram_approx(df, "rows_examined", buckets=buckets).orderBy("bucket").collect()
    present = sorted(v for v in values if v is not None)
    n = len(present)
    assert {r.histogram_type for r in got} == {"HEIGHT BALANCED"}
    ends = [r.endpoint_value for r in got]
    assert ends == sorted(ends)
    for r in got:
        target = math.ceil(r.bucket * n / buckets)
        first = present.index(r.endpoint_value) + 1
        last = n - present[::-1].index(r.endpoint_value)
        assert first - 0.01 * n <= target <= last + 0.01 * n, r
        assert r.cumulative_count == last, r


def test_column_histogram_approx_frequency_is_exact(spark):
    values = [1, 1, 2, 3, 3, 3, None, 7]
    df = spark.createDataFrame([(v,) for v in values], "rows_examined long")
    got = [tuple(r) for r in profile.column_histogram_approx(df, "rows_examined", buckets=10).orderBy("bucket").collect()]
    assert got == [("FREQUENCY", 1, 1, 2), ("FREQUENCY", 2, 2, 3), ("FREQUENCY", 3, 3, 6), ("FREQUENCY", 4, 7, 7)]


# ---------------------------------------------------------------- plan checklist


def test_plan_step_flags(spark):
    steps = spark.createDataFrame(
        [
            (1, "TABLE ACCESS FULL", 5000, 10, 10),
            (2, "MERGE JOIN CARTESIAN", 10, 100, 5),
            (3, "SORT ORDER BY", 1, 1, 1),
            (4, "INDEX RANGE SCAN", 2, 1, 50),
            (5, "index unique scan", None, None, 3),
            (6, "HASH JOIN", 100, 0, 0),
            (7, "NESTED LOOPS", 100, 10, 9),
            (8, None, None, None, None),
        ],
        "step_id int, operation string, cost long, estimated_rows long, actual_rows long",
    )
    got = sorted((r.step_id, r.flag, r.severity) for r in workload.plan_step_flags(steps).collect())
    assert got == sorted(
        [
            (1, "FULL_SCAN", "WARN"), (1, "HIGH_COST", "WARN"),
            (2, "CARTESIAN_JOIN", "WARN"), (2, "BAD_ESTIMATE", "WARN"),
            (3, "SORT", "WARN"),
            (4, "INDEX_RANGE_SCAN", "GOOD"), (4, "BAD_ESTIMATE", "WARN"),
            (5, "INDEX_UNIQUE_SCAN", "GOOD"),
            (6, "HASH_JOIN", "GOOD"),
            (7, "NESTED_LOOPS", "GOOD"),
        ]
    )


# ---------------------------------------------------------------- re-runs add nothing


@pytest.fixture(scope="module")
def small_dir() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return os.path.join(root, "odd")


def _multiset(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_ingest_statement_log_rerun_adds_nothing(spark, small_dir):
    target = new_work_dir(spark, "rerun_ingest")
    raw = table_path(small_dir, "statement_log")
    first = _multiset(ingest.ingest_statement_log(spark, raw, target))
    again = _multiset(ingest.ingest_statement_log(spark, raw, target))
    assert first == again
    ids = [r[0] for r in first]
    assert len(ids) == len(set(ids))


def test_ingest_telemetry_rerun_keeps_tables(spark, small_dir):
    target = new_work_dir(spark, "rerun_telemetry")
    exports = {name: table_path(small_dir, name) for name in ingest.TELEMETRY_IDS}
    first = _multiset(ingest.ingest_telemetry_exports(spark, exports, target))
    again = _multiset(ingest.ingest_telemetry_exports(spark, exports, target))
    assert first == again
    written = spark.read.parquet(f"{target}/wait_events").count()
    assert written == dict((r[0], r[4]) for r in first)["wait_events"]


def test_upserts_rerun_change_nothing(spark, small_dir):
    stats = spark.read.parquet(table_path(small_dir, "table_stats"))
    target = new_work_dir(spark, "rerun_merge")
    assert _multiset(incremental.merge_table_stats_latest(stats, target)) == _multiset(
        incremental.merge_table_stats_latest(stats, target)
    )
    log = spark.read.parquet(table_path(small_dir, "statement_log"))
    summary = new_work_dir(spark, "rerun_summary")
    assert _multiset(incremental.upsert_digest_summary(log, summary)) == _multiset(
        incremental.upsert_digest_summary(log, summary)
    )


def test_exact_distinct_counts_agree_with_spark_equality(spark):
    rows = [
        (0.0, bytes([0, 255]), dt.date(2024, 1, 1), "a", Decimal("1.5")),
        (-0.0, bytes([0, 255]), dt.date(2024, 1, 1), "A", Decimal("1.50")),
        (float("nan"), bytes([255]), None, "a ", None),
        (float("nan"), None, dt.date(2023, 12, 31), None, Decimal("2.25")),
        (None, bytes([]), dt.date(2023, 12, 31), "", Decimal("2.25")),
        (1e-300, bytes([0xC3]), dt.date(1, 1, 1), "ü", Decimal("-0.00")),
    ]
    df = spark.createDataFrame(rows, "x double, b binary, d date, s string, m decimal(10,2)")
    want = df.agg(*[F.count_distinct(c).alias(c) for c in df.columns]).first().asDict()
    got = {r.column_name: r.distinct_count for r in profile.profile_columns(df).collect()}
    assert got == want


def test_hot_key_of_a_projection_is_split_over_files(spark, scratch_dir):
    rows = spark.range(4000).select(F.when(F.col("id") % 4 == 0, F.col("id")).otherwise(7).alias("k"), F.col("id").alias("v"))
    copy = layout.covering_projection(rows, ["k"], ["v"], f"{scratch_dir}/copy", files=8)
    assert _multiset(copy) == _multiset(rows)
    files = copy.groupBy(F.col("_metadata.file_path")).agg(F.min("k").alias("low"), F.max("k").alias("high"), F.count("*").alias("n")).collect()
    files.sort(key=lambda f: (f.low, f.high))
    assert max(f.n for f in files) < 1500
    assert all(a.high <= b.low for a, b in zip(files, files[1:]))


def test_literal_heavy_pattern_is_reported(spark):
    # Statements made up for this test: one pattern under 12 literals, another under 2.
    texts = [f"select * from t where a = {i}" for i in range(12)] + [f"select b from t where a = '{i}'" for i in range(2)]
    log = spark.createDataFrame(
        [(n, 1, f"s{n}", t, 5, 1, 1, dt.datetime(2026, 10, 1)) for n, t in enumerate(texts)] * 2,
        "statement_id long, source_id long, sql_id string, sql_text string, timer_wait long, rows_examined long, rows_sent long, event_time timestamp_ntz",
    ).withColumn("schema_name", F.lit(None).cast("string"))
    found = workload.literal_heavy_digests(log).collect()
    assert [tuple(r) for r in found] == [(1, None, "SELECT * FROM T WHERE A = ?", 12, 12)]


@pytest.mark.parametrize("keys", [None, ["k"]])
def test_compaction_keeps_both_limits(spark, scratch_dir, keys):
    rows = spark.range(10_007).selectExpr("id", "IF(id % 3 = 0, 7, id % 50) AS k").repartition(13)
    copy = layout.compact_table(rows, f"{scratch_dir}/copy", keys, files=8, rows_per_file=1251)
    assert copy.exceptAll(rows).count() == rows.exceptAll(copy).count() == 0
    per_file = copy.groupBy(F.input_file_name()).agg(F.count("*"), F.min("k"), F.max("k")).collect()
    assert len(per_file) == 8 and max(n for _, n, _, _ in per_file) == 1251
    if keys:
        ranges = sorted((low, high) for _, _, low, high in per_file)
        assert all(a[1] <= b[0] for a, b in zip(ranges, ranges[1:]))
    with pytest.raises(ValueError):
        layout.compact_table(rows, f"{scratch_dir}/other", keys, files=8, rows_per_file=1250)
