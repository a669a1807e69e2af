"""Statement-log reports match their reference SQL on DuckDB at sf0.01 and on the odd tables."""

from __future__ import annotations

import pytest

from fleetlens.operators import workload as w
from tests.oracle import assert_same, connect

CASES = [
    (w.run_top_sql_by_elapsed, w.TOP_SQL_BY_ELAPSED_SQL),
    (w.run_top_sql_by_disk_reads, w.TOP_SQL_BY_DISK_READS_SQL),
    (w.run_digest_rollup, w.DIGEST_ROLLUP_SQL),
    (w.run_top_statement_digests, w.TOP_STATEMENT_DIGESTS_SQL),
    (w.run_literal_heavy_digests, w.LITERAL_HEAVY_DIGESTS_SQL),
    (w.run_digest_latency_regressions, w.DIGEST_LATENCY_REGRESSIONS_SQL),
    (w.run_statement_latency_percentiles, w.STATEMENT_LATENCY_PERCENTILES_SQL),
    (w.run_slow_statements, w.SLOW_STATEMENTS_SQL),
]


@pytest.mark.parametrize("run,sql", CASES, ids=[c[0].__name__[4:] for c in CASES])
def test_matches_reference_sql(spark, oracle_dir, run, sql):
    assert_same(run(spark, oracle_dir), connect(oracle_dir), sql)
