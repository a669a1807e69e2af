"""Each business query matches its reference SQL on DuckDB at sf0.01 and on the odd tables."""

from __future__ import annotations

import pytest

from fleetlens.operators import business as b
from tests.oracle import assert_same, connect

CASES = [
    (b.run_department_roster, b.DEPARTMENT_ROSTER_SQL),
    (b.run_filter_dept_status, b.FILTER_DEPT_STATUS_SQL),
    (b.run_filter_salary_above, b.FILTER_SALARY_ABOVE_SQL),
    (b.run_lookup_email_ci, b.LOOKUP_EMAIL_CI_SQL),
    (b.run_lookup_email_normalized, b.LOOKUP_EMAIL_NORMALIZED_SQL),
    (b.run_lookup_typed_key, b.LOOKUP_TYPED_KEY_SQL),
    (b.run_filter_hire_year, b.FILTER_HIRE_YEAR_SQL),
    (b.run_filter_orders_period, b.FILTER_ORDERS_PERIOD_SQL),
    (b.run_filter_status_or_dept, b.FILTER_STATUS_OR_DEPT_SQL),
    (b.run_filter_name_prefix, b.FILTER_NAME_PREFIX_SQL),
    (b.run_employee_directory, b.EMPLOYEE_DIRECTORY_SQL),
    (b.run_employee_department_lookup, b.EMPLOYEE_DEPARTMENT_LOOKUP_SQL),
    (b.run_customer_spend, b.CUSTOMER_SPEND_SQL),
    (b.run_customers_not_in, b.CUSTOMERS_NOT_IN_SQL),
    (b.run_customers_not_exists, b.CUSTOMERS_NOT_EXISTS_SQL),
    (b.run_customers_with_orders, b.CUSTOMERS_WITH_ORDERS_SQL),
    (b.run_salary_with_dept_avg, b.SALARY_WITH_DEPT_AVG_SQL),
    (b.run_salary_diff_from_avg, b.SALARY_DIFF_FROM_AVG_SQL),
    (b.run_dept_headcount, b.DEPT_HEADCOUNT_SQL),
    (b.run_dept_salary_stats, b.DEPT_SALARY_STATS_SQL),
    (b.run_monthly_revenue, b.MONTHLY_REVENUE_SQL),
    (b.run_top_earners, b.TOP_EARNERS_SQL),
    (b.run_paginate_earners, b.PAGINATE_EARNERS_SQL),
    (b.run_cached_departments, b.CACHED_DEPARTMENTS_SQL),
    (b.run_union_status_dept, b.UNION_STATUS_DEPT_SQL),
    (b.run_compare_results, b.COMPARE_RESULTS_SQL),
]


@pytest.mark.parametrize("run,sql", CASES, ids=[c[0].__name__[4:] for c in CASES])
def test_matches_reference_sql(spark, oracle_dir, run, sql):
    assert_same(run(spark, oracle_dir), connect(oracle_dir), sql)
