"""Snippets for the reference SQL that tests run on DuckDB beside each query.

The reference SQL states what a query returns in plain SQL over the same
tables, so an independent engine can check the DataFrame plan.
"""

from __future__ import annotations


def rr(n: str, d: str, scale: int, zero_as_one: bool = True) -> str:
    """``n / d`` rounded half away from zero in integer arithmetic, as DOUBLE."""
    p = 10**scale
    den = f"(CASE WHEN ({d}) = 0 THEN 1 ELSE ({d}) END)" if zero_as_one else f"NULLIF(({d}), 0)"
    return (
        f"(CAST((CASE WHEN ({n}) < 0 THEN -1 ELSE 1 END) * "
        f"((2 * abs(CAST(({n}) AS HUGEINT)) * {p} + abs(CAST({den} AS HUGEINT))) "
        f"// (2 * abs(CAST({den} AS HUGEINT)))) AS DOUBLE) / {p}.0)"
    )


def rd(x: str, scale: int) -> str:
    """Round a DOUBLE half away from zero on its shortest decimal text, as Spark does."""
    return f"CAST(round(CAST(CAST(({x}) AS VARCHAR) AS DECIMAL(38,10)), {scale}) AS DOUBLE)"


def latest(table: str, ts: str, alias: str | None = None) -> str:
    """Rows of ``table`` at each source's greatest ``ts``."""
    alias = alias or table
    return (
        f"(SELECT _t.* FROM {table} _t JOIN (SELECT source_id AS _s, max({ts}) AS _m "
        f"FROM {table} GROUP BY source_id) _l ON _t.source_id = _l._s AND _t.{ts} = _l._m) {alias}"
    )


def digest(col: str = "sql_text") -> str:
    """Statement normalisation matching ``exprs.digest_text``."""
    t = f"regexp_replace({col}, '''([^'']|'''')*''', '?', 'g')"
    t = f"regexp_replace({t}, '\\b[0-9]+(\\.[0-9]+)?\\b', '?', 'g')"
    t = f"regexp_replace({t}, '[ \\t\\n]+', ' ', 'g')"
    return f"upper(trim({t}))"
