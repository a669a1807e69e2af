"""Column helpers shared by the operators.

All helpers build JVM-side expressions, so they stay inside whole-stage code
generation; none of them is a Python UDF.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

DEC0 = DecimalType(38, 0)
MB = 1048576


def as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def full_name(first: Column | str = "first_name", last: Column | str = "last_name") -> Column:
    """First name, one space, last name; a NULL part counts as empty text."""
    return F.concat_ws("", as_col(first), F.lit(" "), as_col(last))


def idiv(a: Column, b: Column) -> Column:
    """Exact integer division of non-negative decimals ``a`` and ``b`` (b > 0).

    ``a - a % b`` is a multiple of ``b``, so the decimal quotient is an exact
    integer and no rounding of the decimal result can move it.
    """
    return ((a - a % b) / b).cast(DEC0)


def round_ratio(num: Column | str, den: Column | str, scale: int, zero_as_one: bool = True) -> Column:
    """``num / den`` rounded half away from zero to ``scale`` places, as double.

    The quotient is exact: both sides are integers, and rounding is done in
    integer arithmetic as ``(2|n| 10^s + d) div 2d`` with the sign restored.
    With ``zero_as_one`` a zero divisor counts as 1; otherwise it gives NULL.
    """
    n = as_col(num).cast(DEC0)
    d = as_col(den).cast(DEC0)
    if zero_as_one:
        d = F.when(d == 0, F.lit(1).cast(DEC0)).otherwise(d)
    else:
        d = F.when(d != 0, d)
    p = 10**scale
    d_abs = F.abs(d)
    q = idiv(F.abs(n) * F.lit(2 * p).cast(DEC0) + d_abs, d_abs * F.lit(2).cast(DEC0))
    neg = (n < 0) != (d < 0)
    signed = F.when(neg, -q).otherwise(q).cast("long")
    return signed.cast("double") / F.lit(float(p))


def round_decimal(x: Column | str, scale: int) -> Column:
    """Round a decimal (or integer) half away from zero, returned as double."""
    return F.round(as_col(x), scale).cast("double")


def round_double(x: Column | str, scale: int) -> Column:
    """Round a double half away from zero on its shortest decimal form."""
    return F.round(as_col(x), scale)


def pretty_size(b: Column | str) -> Column:
    """Readable size: the first of bytes, kB, MB, GB, TB, PB (powers of 1024)
    whose half-up rounded value is below 10240, e.g. ``'20 kB'``."""
    units = ["bytes", "kB", "MB", "GB", "TB", "PB"]
    x = as_col(b).cast(DEC0)
    out = None
    for i, unit in enumerate(units):
        p = 1024**i
        if i == 0:
            v = x
        else:
            v = idiv(x + F.lit(p // 2).cast(DEC0), F.lit(p).cast(DEC0))
        text = F.concat(v.cast("long").cast("string"), F.lit(" " + unit))
        if out is None:
            out = F.when(v < 10240, text)
        elif i < len(units) - 1:
            out = out.when(v < 10240, text)
        else:
            out = out.otherwise(text)
    return F.when(x.isNotNull(), out)


def top_k(df: DataFrame, by: Sequence[str], order: Sequence[Column], k: int) -> DataFrame:
    """Keep the first ``k`` rows of each ``by`` group in ``order``.

    The filter sits directly on ``row_number`` so Spark plans a partial
    per-partition group limit before the shuffle; a hot group ships at most k
    rows per input partition.
    """
    w = Window.partitionBy(*by).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= k).drop("_rank")


def latest_rows(df: DataFrame, ts_col: str, by: Iterable[str] = ("source_id",)) -> DataFrame:
    """Rows at each group's greatest ``ts_col`` (per source by default).

    The filter sits directly on ``rank()``, so Spark drops older rows in each
    input partition before the shuffle; only candidates for the newest
    snapshot of a group travel.
    """
    w = Window.partitionBy(*by).orderBy(F.desc(ts_col))
    return df.withColumn("_rank", F.rank().over(w)).where(F.col("_rank") == 1).drop("_rank")


# Patterns for statement normalisation: a single-quoted string literal in which
# a doubled quote stays inside, a number (digits with an optional fraction) not
# touching an ASCII letter, digit or underscore, and a run of blanks, tabs and
# newlines.
STRING_LITERAL = r"'(?:[^']++|'')*'"
NUMBER_LITERAL = r"(?<![A-Za-z0-9_])[0-9]+(?:\.[0-9]+)?(?![A-Za-z0-9_])"
BLANK_RUN = r"[ \t\n]+"


def digest_text(sql_text: Column | str = "sql_text") -> Column:
    """Normalised statement pattern: literals become ``?``, blanks collapse,
    ends are trimmed and the text is upper-cased."""
    t = F.regexp_replace(as_col(sql_text), STRING_LITERAL, "?")
    t = F.regexp_replace(t, NUMBER_LITERAL, "?")
    t = F.regexp_replace(t, BLANK_RUN, " ")
    return F.upper(F.trim(t))


def schema_key(schema: Column | str = "schema_name") -> Column:
    """Schema name compared without case; NULL stays NULL and forms its own group."""
    return F.lower(as_col(schema))


def ps_to_ms(x: Column | str) -> Column:
    """Picoseconds to milliseconds as double."""
    return as_col(x).cast("double") / F.lit(1e9)
