"""Compare a DataFrame with reference SQL run on DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os
from collections import Counter

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import types as T


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for path in sorted(glob.glob(os.path.join(data_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _spark_type(t: T.DataType) -> str:
    if isinstance(t, T.DecimalType):
        return f"DECIMAL({t.precision},{t.scale})"
    return {
        T.LongType: "BIGINT",
        T.IntegerType: "INTEGER",
        T.StringType: "VARCHAR",
        T.DoubleType: "DOUBLE",
        T.DateType: "DATE",
        T.TimestampNTZType: "TIMESTAMP",
        T.TimestampType: "TIMESTAMP WITH TIME ZONE",
        T.BooleanType: "BOOLEAN",
        T.BinaryType: "BLOB",
    }[type(t)]


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.10g}")
    if isinstance(v, decimal.Decimal):
        return v.normalize()
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def rows_of(df: DataFrame) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def assert_same(df: DataFrame, con: duckdb.DuckDBPyConnection, sql: str, check_types: bool = True) -> None:
    rel = con.sql(sql)
    duck_cols = list(rel.columns)
    assert list(df.columns) == duck_cols, (df.columns, duck_cols)
    if check_types:
        spark_types = [_spark_type(f.dataType) for f in df.schema.fields]
        duck_types = [str(t) for t in rel.types]
        assert spark_types == duck_types, list(zip(duck_cols, spark_types, duck_types))
    got = Counter(rows_of(df))
    want = Counter(tuple(_norm(v) for v in r) for r in rel.fetchall())
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"rows differ: {sum(missing.values())} missing, {sum(extra.values())} extra; "
        f"missing e.g. {list(missing)[:3]}, extra e.g. {list(extra)[:3]}"
    )
