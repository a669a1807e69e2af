"""Business queries over the company schema: filters, joins, aggregates,
top-k, paging and set operations.

Each operator takes DataFrames and returns a DataFrame; nothing is collected.
Where a query has a slow and a fast textbook form, the operator is written in
the form that lets Catalyst push filters to the Parquet scan and keeps joins
on aggregated (small) inputs. ``run_*`` functions bind an operator to the
stored tables in a data folder. ``*_SQL`` constants state each result in
plain SQL over the same tables, for checking the plans on another engine.
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.exprs import full_name, round_ratio
from fleetlens.functions.sqltext import rr
from fleetlens.session import read_table



def order_by_pay() -> list[Column]:
    """Best paid first, NULL salaries before all others (the Oracle rule), ties by id."""
    return [F.desc_nulls_first("salary"), F.asc("employee_id")]


def money_avg(c: str) -> Column:
    """Mean of a DECIMAL(18,2) column as the correctly rounded double.

    Sum and count are exact integers of cents, so one IEEE division rounds once.
    """
    cents = (F.sum(c) * 100).cast("long")
    n = F.count(c)
    return F.when(n > 0, cents.cast("double") / (n * 100).cast("double"))


def _money_avg_sql(c: str) -> str:
    return f"(CAST(CAST(sum({c}) * 100 AS BIGINT) AS DOUBLE) / NULLIF(count({c}) * 100, 0))"


# ---------------------------------------------------------------- filters


def department_roster(emp: DataFrame, dept: int = 1) -> DataFrame:
    """Employees of one department with full name, title and salary, by last name."""
    return (
        emp.where(F.col("department_id") == dept)
        .orderBy(F.asc_nulls_last("last_name"), "employee_id")
        .select("employee_id", full_name().alias("full_name"), "job_title", "salary")
    )


DEPARTMENT_ROSTER_SQL = """
SELECT employee_id, concat(first_name, ' ', last_name) AS full_name, job_title, salary
FROM employees WHERE department_id = 1
"""


def filter_dept_status(emp: DataFrame, dept: int = 1, status: str = "Active") -> DataFrame:
    """Employees of one department that also have one status (both equalities pushed)."""
    return emp.where((F.col("department_id") == dept) & (F.col("status") == status)).select(
        "employee_id", full_name().alias("full_name"), "job_title", "salary"
    )


FILTER_DEPT_STATUS_SQL = """
SELECT employee_id, concat(first_name, ' ', last_name) AS full_name, job_title, salary
FROM employees WHERE department_id = 1 AND status = 'Active'
"""


def filter_salary_above(emp: DataFrame, floor: int = 50000) -> DataFrame:
    """Employees paid strictly more than ``floor``."""
    return emp.where(F.col("salary") > F.lit(floor)).select(
        "employee_id", "first_name", "last_name", "salary"
    )


FILTER_SALARY_ABOVE_SQL = """
SELECT employee_id, first_name, last_name, salary FROM employees WHERE salary > 50000
"""


def lookup_email_ci(emp: DataFrame, email: str) -> DataFrame:
    """Employees whose email matches without regard to letter case.

    ``upper(email)`` on the stored column cannot be pushed to Parquet; at scale
    use ``expression_key_table`` and filter its stored key instead.
    """
    return emp.where(F.upper("email") == F.upper(F.lit(email))).select(
        "employee_id", "first_name", "last_name", "email"
    )


LOOKUP_EMAIL_CI_SQL = """
SELECT employee_id, first_name, last_name, email FROM employees
WHERE upper(email) = upper((SELECT email FROM employees ORDER BY employee_id LIMIT 1))
"""


def lookup_email_normalized(emp: DataFrame, email: str) -> DataFrame:
    """Employees whose stored email equals the lower-cased argument.

    The literal is folded, so the equality is pushed to the scan; stored
    upper-case letters or blanks do not match (the rewrite assumes lower-case
    storage).
    """
    return emp.where(F.col("email") == F.lower(F.lit(email))).select(
        "employee_id", "first_name", "last_name", "email"
    )


LOOKUP_EMAIL_NORMALIZED_SQL = """
SELECT employee_id, first_name, last_name, email FROM employees
WHERE email = lower(upper((SELECT email FROM employees ORDER BY employee_id LIMIT 1)))
"""

_INT_TEXT = re.compile(r"[+-]?[0-9]+")


def parse_key(key: int | str) -> int | None:
    """A key given as a number or as decimal text; text that is not a 64-bit integer is None."""
    if isinstance(key, bool):
        return None
    if isinstance(key, int):
        return key
    text = str(key).strip()
    if not _INT_TEXT.fullmatch(text):
        return None
    value = int(text)
    return value if -(2**63) <= value < 2**63 else None


def lookup_typed_key(emp: DataFrame, key: int | str = 5) -> DataFrame:
    """Employee by id given as text or number; the literal is typed to the column
    so the equality reaches the Parquet scan."""
    value = parse_key(key)
    cond = F.col("employee_id") == F.lit(value).cast("long") if value is not None else F.lit(False)
    return emp.where(cond).select("employee_id", "first_name", "last_name", "job_title")


LOOKUP_TYPED_KEY_SQL = """
SELECT employee_id, first_name, last_name, job_title FROM employees
WHERE employee_id = (SELECT min(employee_id) FROM employees)
"""


def filter_hire_year(emp: DataFrame, year: int = 2020) -> DataFrame:
    """Employees hired in one calendar year, as a half-open date range (pushed down)."""
    lo, hi = dt.date(year, 1, 1), dt.date(year + 1, 1, 1)
    return emp.where((F.col("hire_date") >= F.lit(lo)) & (F.col("hire_date") < F.lit(hi))).select(
        "employee_id", "email", "hire_date"
    )


def filter_hire_year_by_function(emp: DataFrame, year: int = 2020) -> DataFrame:
    """The same rows through ``year(hire_date)``; kept to compare with the range form."""
    return emp.where(F.year("hire_date") == year).select("employee_id", "email", "hire_date")


FILTER_HIRE_YEAR_SQL = """
SELECT employee_id, email, hire_date FROM employees
WHERE hire_date >= DATE '2020-01-01' AND hire_date < DATE '2021-01-01'
"""


def filter_orders_period(
    orders: DataFrame, lo: str = "2024-01-01", hi: str = "2024-12-31", status: str = "Delivered"
) -> DataFrame:
    """Orders of one status inside an inclusive date range; copies are kept."""
    lo_d, hi_d = dt.date.fromisoformat(lo), dt.date.fromisoformat(hi)
    return orders.where(
        F.col("order_date").between(F.lit(lo_d), F.lit(hi_d)) & (F.col("status") == status)
    ).select("order_id", "customer_id", "order_date", "status", "total_amount")


FILTER_ORDERS_PERIOD_SQL = """
SELECT order_id, customer_id, order_date, status, total_amount FROM customer_orders
WHERE order_date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31' AND status = 'Delivered'
"""


def filter_status_or_dept(emp: DataFrame, status: str = "Active", dept: int = 1) -> DataFrame:
    """Employees with a status or in a department; ``Or`` is pushed in one scan."""
    return emp.where((F.col("status") == status) | (F.col("department_id") == dept)).select(
        "employee_id", "first_name", "last_name", "status"
    )


FILTER_STATUS_OR_DEPT_SQL = """
SELECT employee_id, first_name, last_name, status FROM employees
WHERE status = 'Active' OR department_id = 1
"""


def filter_name_prefix(emp: DataFrame, prefix: str = "Ka") -> DataFrame:
    """Employees whose last name starts with ``prefix`` (case-sensitive, pushed as StringStartsWith)."""
    return emp.where(F.col("last_name").startswith(prefix)).select(
        "employee_id", "first_name", "last_name"
    )


FILTER_NAME_PREFIX_SQL = """
SELECT employee_id, first_name, last_name FROM employees WHERE starts_with(last_name, 'Ka')
"""

# ---------------------------------------------------------------- joins


def employee_directory(
    emp: DataFrame, dept: DataFrame, status: str = "Active", dept_id: int | None = None
) -> DataFrame:
    """Employees with department name and salary, best paid first.

    The filter is applied before the join, so it reaches the employee scan;
    the department side is small and Spark broadcasts it when its measured
    size is under the broadcast threshold.
    """
    cond = F.col("status") == status if dept_id is None else F.col("department_id") == dept_id
    e = emp.where(cond).select("employee_id", "first_name", "last_name", "department_id", "salary")
    return (
        e.join(dept.select("department_id", "department_name"), "department_id", "inner")
        .orderBy(*order_by_pay())
        .select("employee_id", full_name().alias("full_name"), "department_name", "salary")
    )


EMPLOYEE_DIRECTORY_SQL = """
SELECT e.employee_id, concat(e.first_name, ' ', e.last_name) AS full_name, d.department_name, e.salary
FROM employees e JOIN departments d ON e.department_id = d.department_id
WHERE e.status = 'Active'
"""


def employee_department_lookup(emp: DataFrame, dept: DataFrame, employee_id: int) -> DataFrame:
    """Name and department name of one employee.

    The one-row employee side is broadcast into the department scan, the
    Spark form of the nested-loop lookup.
    """
    one = emp.where(F.col("employee_id") == employee_id).select(
        "employee_id", "first_name", "last_name", "department_id"
    )
    return (
        F.broadcast(one)
        .join(dept.select("department_id", "department_name"), "department_id", "inner")
        .select("employee_id", "first_name", "last_name", "department_name")
    )


EMPLOYEE_DEPARTMENT_LOOKUP_SQL = """
SELECT e.employee_id, e.first_name, e.last_name, d.department_name
FROM employees e JOIN departments d ON e.department_id = d.department_id
WHERE e.employee_id = (SELECT min(e2.employee_id) FROM employees e2
                       JOIN departments d2 ON e2.department_id = d2.department_id)
"""


def customer_spend(orders: DataFrame, cust: DataFrame) -> DataFrame:
    """Order count and total per customer, shown by name.

    Orders are aggregated per customer before the join (map-side partial
    aggregation absorbs customers with many orders), so the join moves one
    row per customer instead of one per order. Customers are hash-joined.
    """
    per_customer = (
        orders.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("order_count"), F.sum("total_amount").alias("total_spent"))
    )
    return per_customer.join(
        cust.select("customer_id", "first_name", "last_name").hint("shuffle_hash"), "customer_id", "inner"
    ).select("first_name", "last_name", "order_count", "total_spent")


CUSTOMER_SPEND_SQL = """
SELECT c.first_name, c.last_name, count(*) AS order_count,
       CAST(sum(o.total_amount) AS DECIMAL(28,2)) AS total_spent
FROM customer_orders o JOIN customers c ON o.customer_id = c.customer_id
GROUP BY c.customer_id, c.first_name, c.last_name
"""


def customers_not_in(cust: DataFrame, orders: DataFrame, status: str = "Delivered") -> DataFrame:
    """``customer_id NOT IN (ids of orders with status)`` with SQL's NULL rule.

    Built as an anti join plus two scalar subqueries (does the list hold a
    NULL, is it empty), instead of the null-aware anti join that broadcasts
    the whole list: the list grows with the orders table.
    """
    keys = orders.where(F.col("status") == status).select("customer_id")
    has_null = keys.select(F.max(F.col("customer_id").isNull().cast("int")).alias("h")).scalar()
    non_empty = keys.select(F.count(F.lit(1)).alias("n")).scalar()
    kept = cust.join(keys.where(F.col("customer_id").isNotNull()).distinct(), "customer_id", "left_anti")
    return kept.where(
        (F.coalesce(has_null, F.lit(0)) == 0)
        & (F.col("customer_id").isNotNull() | (non_empty == 0))
    ).select("customer_id", "first_name", "last_name")


CUSTOMERS_NOT_IN_SQL = """
SELECT customer_id, first_name, last_name FROM customers
WHERE customer_id NOT IN (SELECT customer_id FROM customer_orders WHERE status = 'Delivered')
"""


def customers_not_exists(cust: DataFrame, orders: DataFrame, status: str = "Delivered") -> DataFrame:
    """Customers with no order of ``status``; NULL order keys match nothing."""
    keys = orders.where(F.col("status") == status).select("customer_id")
    return cust.join(keys.distinct(), "customer_id", "left_anti").select("customer_id", "first_name", "last_name")


CUSTOMERS_NOT_EXISTS_SQL = """
SELECT c.customer_id, c.first_name, c.last_name FROM customers c
WHERE NOT EXISTS (SELECT 1 FROM customer_orders o
                  WHERE o.status = 'Delivered' AND o.customer_id = c.customer_id)
"""


def customers_with_orders(cust: DataFrame, orders: DataFrame) -> DataFrame:
    """Customers with at least one order, each once. Order keys are made distinct
    in each task first, so a customer with very many orders fills no single one."""
    return cust.join(orders.select("customer_id").distinct(), "customer_id", "left_semi").select(
        "customer_id", "first_name", "last_name"
    )


CUSTOMERS_WITH_ORDERS_SQL = """
SELECT c.customer_id, c.first_name, c.last_name FROM customers c
WHERE EXISTS (SELECT 1 FROM customer_orders o WHERE o.customer_id = c.customer_id)
"""


def _dept_salary_totals(emp: DataFrame) -> DataFrame:
    return (
        emp.where(F.col("department_id").isNotNull())
        .groupBy("department_id")
        .agg(
            (F.sum("salary") * 100).cast("long").alias("_sum_cents"),
            F.count("salary").alias("_n"),
        )
        .withColumn(
            "dept_avg_salary",
            F.when(F.col("_n") > 0, F.col("_sum_cents").cast("double") / (F.col("_n") * 100).cast("double")),
        )
    )


def salary_with_dept_avg(emp: DataFrame) -> DataFrame:
    """Every employee's salary beside the department average.

    The correlated subquery becomes a per-department aggregate (one row per
    department, broadcast when small) joined back with a left outer join, so
    a large department is never shuffled into one task.
    """
    avg = _dept_salary_totals(emp).select("department_id", "dept_avg_salary")
    return emp.join(avg, "department_id", "left").select(
        "employee_id", "first_name", "last_name", "salary", "dept_avg_salary"
    )


SALARY_WITH_DEPT_AVG_SQL = f"""
SELECT e.employee_id, e.first_name, e.last_name, e.salary,
       (SELECT {_money_avg_sql('e2.salary')} FROM employees e2
        WHERE e2.department_id = e.department_id) AS dept_avg_salary
FROM employees e
"""


def salary_diff_from_avg(emp: DataFrame) -> DataFrame:
    """Employees with department average and the exact difference, by department.

    ``salary - sum / n`` is computed as ``(salary n - sum) / n`` in integer
    cents and rounded half away from zero once.
    """
    totals = _dept_salary_totals(emp)
    cents = (F.col("salary") * 100).cast("long")
    diff = round_ratio(
        cents.cast("decimal(38,0)") * F.col("_n") - F.col("_sum_cents"), F.col("_n") * 100, 2
    )
    return (
        emp.join(totals, "department_id", "inner")
        .withColumn("diff_from_avg", F.when(F.col("salary").isNotNull(), diff))
        .orderBy("department_id", F.desc_nulls_first("salary"), "employee_id")
        .select(
            "employee_id", "first_name", "last_name", "department_id", "salary",
            "dept_avg_salary", "diff_from_avg",
        )
    )


SALARY_DIFF_FROM_AVG_SQL = f"""
WITH t AS (SELECT department_id, CAST(sum(salary) * 100 AS BIGINT) AS s, count(salary) AS n
           FROM employees WHERE department_id IS NOT NULL GROUP BY department_id)
SELECT e.employee_id, e.first_name, e.last_name, e.department_id, e.salary,
       CAST(t.s AS DOUBLE) / NULLIF(t.n * 100, 0) AS dept_avg_salary,
       CASE WHEN e.salary IS NOT NULL THEN
         {rr('CAST(e.salary * 100 AS BIGINT) * t.n - t.s', 't.n * 100', 2)} END AS diff_from_avg
FROM employees e JOIN t ON e.department_id = t.department_id
"""

# ---------------------------------------------------------------- aggregates


def dept_headcount(emp: DataFrame, depts: Sequence[int] = (1, 2, 3)) -> DataFrame:
    """Headcount and average salary, filtered on the group key after grouping;
    Catalyst moves the key filter below the aggregate to the scan."""
    return (
        emp.groupBy("department_id")
        .agg(F.count(F.lit(1)).alias("headcount"), money_avg("salary").alias("avg_salary"))
        .where(F.col("department_id").isin(list(depts)))
    )


DEPT_HEADCOUNT_SQL = f"""
SELECT department_id, count(*) AS headcount, {_money_avg_sql('salary')} AS avg_salary
FROM employees GROUP BY department_id HAVING department_id IN (1, 2, 3)
"""


def dept_salary_stats(
    emp: DataFrame, depts: Sequence[int] = (1, 2, 3), status: str = "Active", more_than: int = 1
) -> DataFrame:
    """Count, average, maximum and minimum salary of one status, groups above ``more_than``."""
    return (
        emp.where(F.col("department_id").isin(list(depts)) & (F.col("status") == status))
        .groupBy("department_id")
        .agg(
            F.count(F.lit(1)).alias("headcount"),
            money_avg("salary").alias("avg_salary"),
            F.max("salary").alias("max_salary"),
            F.min("salary").alias("min_salary"),
        )
        .where(F.col("headcount") > more_than)
        .orderBy(F.desc_nulls_first("avg_salary"), "department_id")
    )


DEPT_SALARY_STATS_SQL = f"""
SELECT department_id, count(*) AS headcount, {_money_avg_sql('salary')} AS avg_salary,
       max(salary) AS max_salary, min(salary) AS min_salary
FROM employees WHERE department_id IN (1, 2, 3) AND status = 'Active'
GROUP BY department_id HAVING count(*) > 1
"""


def monthly_revenue(orders: DataFrame, parallelism: int | None = None) -> DataFrame:
    """Order count and exact revenue per calendar year and month."""
    src = orders.repartition(parallelism) if parallelism else orders
    return (
        src.groupBy(F.year("order_date").alias("order_year"), F.month("order_date").alias("order_month"))
        .agg(F.count(F.lit(1)).alias("order_count"), F.sum("total_amount").alias("revenue"))
        .orderBy("order_year", "order_month")
    )


MONTHLY_REVENUE_SQL = """
SELECT CAST(year(order_date) AS INTEGER) AS order_year, CAST(month(order_date) AS INTEGER) AS order_month,
       count(*) AS order_count, CAST(sum(total_amount) AS DECIMAL(28,2)) AS revenue
FROM customer_orders GROUP BY 1, 2
"""

# ---------------------------------------------------------------- top-k and paging


def top_earners(emp: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` best paid, NULL salaries first, ties by id (``TakeOrderedAndProject``)."""
    return (
        emp.orderBy(*order_by_pay())
        .limit(n)
        .select("employee_id", "first_name", "last_name", "job_title", "salary")
    )


TOP_EARNERS_SQL = """
SELECT employee_id, first_name, last_name, job_title, salary FROM employees
ORDER BY salary DESC NULLS FIRST, employee_id LIMIT 5
"""


def paginate_earners(emp: DataFrame, offset: int = 5, n: int = 5) -> DataFrame:
    """One page of the best-paid order: rows ``offset`` to ``offset + n``."""
    return (
        emp.orderBy(*order_by_pay())
        .limit(offset + n)
        .offset(offset)
        .select("employee_id", "first_name", "last_name", "salary")
    )


PAGINATE_EARNERS_SQL = """
SELECT employee_id, first_name, last_name, salary FROM employees
ORDER BY salary DESC NULLS FIRST, employee_id LIMIT 5 OFFSET 5
"""


def cached_departments(dept: DataFrame) -> DataFrame:
    """All departments by name, kept in memory; later queries over the same
    plan read the cached rows instead of the table."""
    return (
        dept.select("department_id", "department_name", "location", "budget")
        .orderBy("department_name", "department_id")
        .persist()
    )


CACHED_DEPARTMENTS_SQL = """
SELECT department_id, department_name, location, budget FROM departments
"""

# ---------------------------------------------------------------- set operations


def union_status_dept(emp: DataFrame, status: str = "Active", dept: int = 1) -> DataFrame:
    """``filter_status_or_dept`` as a duplicate-removing union of two filters."""
    cols = ["employee_id", "first_name", "last_name", "status"]
    a = emp.where(F.col("status") == status).select(*cols)
    b = emp.where(F.col("department_id") == dept).select(*cols)
    return a.unionByName(b).distinct()


UNION_STATUS_DEPT_SQL = """
SELECT employee_id, first_name, last_name, status FROM employees WHERE status = 'Active'
UNION
SELECT employee_id, first_name, last_name, status FROM employees WHERE department_id = 1
"""


def compare_results(before: DataFrame, after: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Rows whose multiplicity differs between two results, with side and copies.

    One shuffle: each side counts +1 or -1 per row and a grouped sum over all
    compared columns (NULLs group together) leaves the differences.
    """
    cols = list(cols or before.columns)
    signed = before.select(*cols, F.lit(1).alias("_d")).unionByName(after.select(*cols, F.lit(-1).alias("_d")))
    diff = signed.groupBy(*cols).agg(F.sum("_d").alias("_net")).where(F.col("_net") != 0)
    return diff.select(
        *cols,
        F.when(F.col("_net") > 0, "before_only").otherwise("after_only").alias("side"),
        F.abs("_net").cast("long").alias("copies"),
    )


COMPARE_RESULTS_SQL = """
WITH before AS (
  SELECT customer_id, first_name, last_name FROM customers
  WHERE customer_id NOT IN (SELECT customer_id FROM customer_orders WHERE status = 'Pending')),
after AS (
  SELECT c.customer_id, c.first_name, c.last_name FROM customers c
  WHERE NOT EXISTS (SELECT 1 FROM customer_orders o WHERE o.status = 'Pending' AND o.customer_id = c.customer_id)),
s AS (SELECT *, 1 AS d FROM before UNION ALL SELECT *, -1 AS d FROM after),
g AS (SELECT customer_id, first_name, last_name, sum(d) AS net FROM s GROUP BY ALL)
SELECT customer_id, first_name, last_name,
       CASE WHEN net > 0 THEN 'before_only' ELSE 'after_only' END AS side, CAST(abs(net) AS BIGINT) AS copies
FROM g WHERE net <> 0
"""

# ---------------------------------------------------------------- bound to stored tables


def _emp(spark: SparkSession, d: str) -> DataFrame:
    return read_table(spark, d, "employees")


def run_department_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    return department_roster(_emp(spark, data_dir))


def run_filter_dept_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_dept_status(_emp(spark, data_dir))


def run_filter_salary_above(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_salary_above(_emp(spark, data_dir))


def _lowest_email(emp: DataFrame) -> str | None:
    row = emp.agg(F.min_by("email", "employee_id").alias("e")).first()
    return row["e"] if row else None


def run_lookup_email_ci(spark: SparkSession, data_dir: str) -> DataFrame:
    emp = _emp(spark, data_dir)
    return lookup_email_ci(emp, _lowest_email(emp) or "")


def run_lookup_email_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    emp = _emp(spark, data_dir)
    return lookup_email_normalized(emp, (_lowest_email(emp) or "").upper())


def run_lookup_typed_key(spark: SparkSession, data_dir: str) -> DataFrame:
    emp = _emp(spark, data_dir)
    lowest = emp.agg(F.min("employee_id").alias("k")).first()["k"]
    return lookup_typed_key(emp, str(lowest))


def run_filter_hire_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_hire_year(_emp(spark, data_dir))


def run_filter_orders_period(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_orders_period(read_table(spark, data_dir, "customer_orders"))


def run_filter_status_or_dept(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_status_or_dept(_emp(spark, data_dir))


def run_filter_name_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_name_prefix(_emp(spark, data_dir))


def run_employee_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    return employee_directory(_emp(spark, data_dir), read_table(spark, data_dir, "departments"))


def run_employee_department_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    emp, dept = _emp(spark, data_dir), read_table(spark, data_dir, "departments")
    lowest = emp.join(dept.select("department_id"), "department_id", "left_semi").agg(
        F.min("employee_id").alias("k")
    ).first()["k"]
    return employee_department_lookup(emp, dept, lowest if lowest is not None else -1)


def run_customer_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_spend(read_table(spark, data_dir, "customer_orders"), read_table(spark, data_dir, "customers"))


def run_customers_not_in(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers_not_in(read_table(spark, data_dir, "customers"), read_table(spark, data_dir, "customer_orders"))


def run_customers_not_exists(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers_not_exists(
        read_table(spark, data_dir, "customers"), read_table(spark, data_dir, "customer_orders")
    )


def run_customers_with_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers_with_orders(
        read_table(spark, data_dir, "customers"), read_table(spark, data_dir, "customer_orders")
    )


def run_salary_with_dept_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    return salary_with_dept_avg(_emp(spark, data_dir))


def run_salary_diff_from_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    return salary_diff_from_avg(_emp(spark, data_dir))


def run_dept_headcount(spark: SparkSession, data_dir: str) -> DataFrame:
    return dept_headcount(_emp(spark, data_dir))


def run_dept_salary_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return dept_salary_stats(_emp(spark, data_dir))


def run_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_revenue(read_table(spark, data_dir, "customer_orders"))


def run_top_earners(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_earners(_emp(spark, data_dir))


def run_paginate_earners(spark: SparkSession, data_dir: str) -> DataFrame:
    return paginate_earners(_emp(spark, data_dir))


def run_cached_departments(spark: SparkSession, data_dir: str) -> DataFrame:
    return cached_departments(read_table(spark, data_dir, "departments"))


def run_union_status_dept(spark: SparkSession, data_dir: str) -> DataFrame:
    return union_status_dept(_emp(spark, data_dir))


def run_compare_results(spark: SparkSession, data_dir: str) -> DataFrame:
    cust, orders = read_table(spark, data_dir, "customers"), read_table(spark, data_dir, "customer_orders")
    return compare_results(
        customers_not_in(cust, orders, status="Pending"), customers_not_exists(cust, orders, status="Pending")
    )
