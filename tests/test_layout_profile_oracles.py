"""Layout and profile jobs match their reference SQL on DuckDB at sf0.01 and on the odd tables."""

from __future__ import annotations

import pytest

from fleetlens.operators import bitmaps as b
from fleetlens.operators import layout as l
from fleetlens.operators import profile as p
from tests.oracle import assert_same, connect

CASES = [
    (l.run_bitmap_summary, l.BITMAP_SUMMARY_SQL),
    (b.run_bitmap_filter_counts, b.BITMAP_FILTER_COUNTS_SQL),
    (l.run_vacuum_versions, l.VACUUM_VERSIONS_SQL),
    (p.run_profile_columns, p.PROFILE_COLUMNS_SQL),
    (p.run_column_histogram, p.COLUMN_HISTOGRAM_SQL),
    (p.run_refresh_stale_profiles, p.REFRESH_STALE_PROFILES_SQL),
]


@pytest.mark.parametrize("run,sql", CASES, ids=[c[0].__name__[4:] for c in CASES])
def test_matches_reference_sql(spark, oracle_dir, run, sql):
    assert_same(run(spark, oracle_dir), connect(oracle_dir), sql)
