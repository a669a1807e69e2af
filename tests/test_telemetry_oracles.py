"""Wait, session, index and capacity reports match their reference SQL at sf0.01 and on the odd tables."""

from __future__ import annotations

import pytest

from fleetlens.operators import capacity as c
from fleetlens.operators import executed_plans as e
from fleetlens.operators import indexes as i
from fleetlens.operators import sessions as s
from fleetlens.operators import waits as w
from tests.oracle import assert_same, connect

CASES = [
    (w.run_top_wait_events, w.TOP_WAIT_EVENTS_SQL),
    (w.run_latest_snapshot_waits, w.LATEST_SNAPSHOT_WAITS_SQL),
    (w.run_wait_event_deltas, w.WAIT_EVENT_DELTAS_SQL),
    (w.run_wait_class_intervals, w.WAIT_CLASS_INTERVALS_SQL),
    (w.run_wait_level_shifts, w.WAIT_LEVEL_SHIFTS_SQL),
    (w.run_file_io_latency, w.FILE_IO_LATENCY_SQL),
    (s.run_active_session_waits, s.ACTIVE_SESSION_WAITS_SQL),
    (s.run_blocking_sessions, s.BLOCKING_SESSIONS_SQL),
    (s.run_session_wait_profile, s.SESSION_WAIT_PROFILE_SQL),
    (i.run_index_deleted_pct, i.INDEX_DELETED_PCT_SQL),
    (i.run_index_health_sweep, i.INDEX_HEALTH_SWEEP_SQL),
    (i.run_index_fragmentation, i.INDEX_FRAGMENTATION_SQL),
    (i.run_fragmentation_actions, i.FRAGMENTATION_ACTIONS_SQL),
    (i.run_rebuild_worklist, i.REBUILD_WORKLIST_SQL),
    (i.run_index_columns_listing, i.INDEX_COLUMNS_LISTING_SQL),
    (i.run_index_definitions, i.INDEX_DEFINITIONS_SQL),
    (i.run_index_sizes, i.INDEX_SIZES_SQL),
    (i.run_index_table_ratio, i.INDEX_TABLE_RATIO_SQL),
    (i.run_missing_index_advice, i.MISSING_INDEX_ADVICE_SQL),
    (i.run_seq_scan_hotspots, i.SEQ_SCAN_HOTSPOTS_SQL),
    (i.run_index_usage_flags, i.INDEX_USAGE_FLAGS_SQL),
    (i.run_unused_indexes, i.UNUSED_INDEXES_SQL),
    (i.run_unused_index_storage_waste, i.UNUSED_INDEX_STORAGE_WASTE_SQL),
    (i.run_index_write_overhead, i.INDEX_WRITE_OVERHEAD_SQL),
    (i.run_redundant_indexes, i.REDUNDANT_INDEXES_SQL),
    (s.run_statements_during_incidents, s.STATEMENTS_DURING_INCIDENTS_SQL),
    (s.run_blocking_incidents, s.BLOCKING_INCIDENTS_SQL),
    (e.run_plan_regressions, e.PLAN_REGRESSIONS_SQL),
    (e.run_table_time_shares, e.TABLE_TIME_SHARES_SQL),
    (i.run_index_drop_list, i.INDEX_DROP_LIST_SQL),
    (e.run_unindexed_filters, e.UNINDEXED_FILTERS_SQL),
    (e.run_misestimated_tables, e.MISESTIMATED_TABLES_SQL),
    (c.run_stats_staleness, c.STATS_STALENESS_SQL),
    (c.run_tablespace_usage, c.TABLESPACE_USAGE_SQL),
    (c.run_table_sizes, c.TABLE_SIZES_SQL),
    (c.run_tablespace_growth_rate, c.TABLESPACE_GROWTH_RATE_SQL),
    (c.run_tablespace_days_to_full, c.TABLESPACE_DAYS_TO_FULL_SQL),
]


@pytest.mark.parametrize("run,sql", CASES, ids=[c[0].__name__[4:] for c in CASES])
def test_matches_reference_sql(spark, oracle_dir, run, sql):
    assert_same(run(spark, oracle_dir), connect(oracle_dir), sql)
