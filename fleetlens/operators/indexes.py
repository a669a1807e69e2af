"""Index reports over exported catalogs and index statistics.

Indexes are identified by ``source_id``, ``table_name`` and ``index_name``;
every join uses all three, since names repeat across databases. "Latest"
statistics are each source's newest ``captured_at``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.functions.exprs import DEC0, MB, idiv, latest_rows, pretty_size, round_ratio, round_double, top_k
from fleetlens.functions.sqltext import latest, rd, rr
from fleetlens.session import read_table

INDEX_KEY = ["source_id", "table_name", "index_name"]


def catalog_indexes(catalog: DataFrame) -> DataFrame:
    """One row per named index of the catalog with its index-level attributes."""
    return (
        catalog.where(F.col("index_name").isNotNull())
        .groupBy(*INDEX_KEY)
        .agg(
            F.any_value("platform").alias("platform"),
            F.any_value("schema_name").alias("schema_name"),
            F.any_value("index_type").alias("index_type"),
            F.max("is_unique").alias("is_unique"),
            F.max("is_primary").alias("is_primary"),
            F.max("status").alias("status"),
            F.max("is_temporary").alias("is_temporary"),
        )
    )


def _pct_deleted():
    return round_ratio(F.col("deleted_leaf_rows").cast(DEC0) * 100, "leaf_rows", 2)


_PCT_DELETED_SQL = rr("100 * deleted_leaf_rows", "leaf_rows", 2)


def index_deleted_pct(index_stats: DataFrame, name: str = "IX_STAFF_1") -> DataFrame:
    """Structure of one named index at each source's latest capture, with percent deleted."""
    s = latest_rows(index_stats, "captured_at").where(F.col("index_name") == name)
    return s.select(
        "source_id", "table_name", "index_name", "height", F.col("page_count").alias("blocks"),
        "leaf_rows", "leaf_blocks", "deleted_leaf_rows", _pct_deleted().alias("pct_deleted"),
    )


INDEX_DELETED_PCT_SQL = f"""
SELECT source_id, table_name, index_name, height, page_count AS blocks, leaf_rows, leaf_blocks,
       deleted_leaf_rows, {_PCT_DELETED_SQL} AS pct_deleted
FROM {latest('index_stats', 'captured_at', 's')} WHERE index_name = 'IX_STAFF_1'
"""


def index_health_sweep(catalog: DataFrame, index_stats: DataFrame) -> DataFrame:
    """Every VALID index's height, leaf rows, deleted rows and percent deleted at
    the latest capture; an index without a statistics row is skipped."""
    valid = catalog.where(F.col("status") == "VALID").select(*INDEX_KEY).distinct()
    s = latest_rows(index_stats, "captured_at")
    return s.join(valid, INDEX_KEY, "inner").select(
        *INDEX_KEY, "height", "leaf_rows", "deleted_leaf_rows", _pct_deleted().alias("pct_deleted")
    )


INDEX_HEALTH_SWEEP_SQL = f"""
SELECT s.source_id, s.table_name, s.index_name, height, leaf_rows, deleted_leaf_rows, {_PCT_DELETED_SQL} AS pct_deleted
FROM {latest('index_stats', 'captured_at', 's')}
JOIN (SELECT DISTINCT source_id, table_name, index_name FROM index_catalog WHERE status = 'VALID') c
  ON s.source_id = c.source_id AND s.table_name = c.table_name AND s.index_name = c.index_name
"""


def index_fragmentation(index_stats: DataFrame, catalog: DataFrame, more_than: int = 100) -> DataFrame:
    """Indexes over ``more_than`` pages with their fragmentation, worst first."""
    s = latest_rows(index_stats, "captured_at").where(F.col("page_count") > more_than)
    idx = catalog_indexes(catalog).select(*INDEX_KEY, "index_type")
    return (
        s.join(idx, INDEX_KEY, "inner")
        .select(
            *INDEX_KEY, "index_type",
            round_double("avg_fragmentation_pct", 2).alias("fragmentation_pct"), "page_count",
        )
        .orderBy(F.desc_nulls_last("fragmentation_pct"), *INDEX_KEY)
    )


INDEX_FRAGMENTATION_SQL = f"""
SELECT s.source_id, s.table_name, s.index_name, c.index_type, {rd('avg_fragmentation_pct', 2)} AS fragmentation_pct,
       s.page_count
FROM {latest('index_stats', 'captured_at', 's')}
JOIN (SELECT source_id, table_name, index_name, any_value(index_type) AS index_type FROM index_catalog
      WHERE index_name IS NOT NULL GROUP BY ALL) c
  ON s.source_id = c.source_id AND s.table_name = c.table_name AND s.index_name = c.index_name
WHERE s.page_count > 100
"""


def fragmentation_actions(fragmentation: DataFrame) -> DataFrame:
    """REBUILD above 30%, REORGANIZE from 5% to 30% (on the rounded value), else NONE."""
    pct = F.col("fragmentation_pct")
    action = F.when(pct > 30, "REBUILD").when(pct >= 5, "REORGANIZE").otherwise("NONE")
    return fragmentation.select(*INDEX_KEY, "fragmentation_pct", "page_count", action.alias("action"))


FRAGMENTATION_ACTIONS_SQL = f"""
WITH f AS ({INDEX_FRAGMENTATION_SQL})
SELECT source_id, table_name, index_name, fragmentation_pct, page_count,
       CASE WHEN fragmentation_pct > 30 THEN 'REBUILD' WHEN fragmentation_pct >= 5 THEN 'REORGANIZE' ELSE 'NONE' END AS action
FROM f
"""


def rebuild_worklist(catalog: DataFrame, index_stats: DataFrame, above_pct: float | None = None) -> DataFrame:
    """Valid, non-temporary indexes with their online-rebuild statement.

    With ``above_pct`` only indexes whose swept percent deleted exceeds it are
    kept. Statements are output text; nothing is executed.
    """
    idx = (
        catalog.where((F.col("status") == "VALID") & (F.col("is_temporary") == F.lit(False)))
        .where(F.col("index_name").isNotNull())
        .select(*INDEX_KEY)
        .distinct()
    )
    if above_pct is not None:
        hot = index_health_sweep(catalog, index_stats).where(F.col("pct_deleted") > above_pct)
        idx = idx.join(hot.select(*INDEX_KEY), INDEX_KEY, "left_semi")
    return idx.select(
        *INDEX_KEY, F.concat(F.lit("ALTER INDEX "), "index_name", F.lit(" REBUILD ONLINE")).alias("rebuild_statement")
    )


REBUILD_WORKLIST_SQL = """
SELECT DISTINCT source_id, table_name, index_name, 'ALTER INDEX ' || index_name || ' REBUILD ONLINE' AS rebuild_statement
FROM index_catalog WHERE status = 'VALID' AND is_temporary = false AND index_name IS NOT NULL
"""


def index_columns_listing(catalog: DataFrame, tables: Sequence[str] = ("staff",)) -> DataFrame:
    """Index columns of the named tables (names compared without case); heaps are left out."""
    names = [t.lower() for t in tables]
    return (
        catalog.where(F.lower("table_name").isin(names) & F.col("column_name").isNotNull())
        .select(
            "source_id", "platform", "table_name", "index_name", "index_type", "is_unique", "is_primary",
            "status", "column_position", "column_name", "descend", "is_included",
        )
        .orderBy("source_id", "table_name", "index_name", "column_position")
    )


INDEX_COLUMNS_LISTING_SQL = """
SELECT source_id, platform, table_name, index_name, index_type, is_unique, is_primary, status,
       column_position, column_name, descend, is_included
FROM index_catalog WHERE lower(table_name) IN ('staff') AND column_name IS NOT NULL
"""


def _key_text(include_desc: bool = True):
    """Text of one key column: its name, plus ' DESC' when descending."""
    suffix = F.when(F.col("descend") == "DESC", F.lit(" DESC")).otherwise(F.lit(""))
    return F.concat(F.col("column_name"), suffix) if include_desc else F.col("column_name")


def _ordered_join(cond, text, sep: str = ", "):
    """Join the texts of the rows meeting ``cond`` in column-position order.

    Runs inside one index's group, whose size is its column count.
    """
    items = F.collect_list(F.when(cond, F.struct(F.col("column_position").alias("p"), text.alias("t"))))
    return F.array_join(F.transform(F.array_sort(items), lambda x: x["t"]), sep)


def index_definitions(catalog: DataFrame, schema: str = "public") -> DataFrame:
    """Each index's definition statement rebuilt from its catalog rows."""
    rows = catalog.where((F.col("schema_name") == schema) & F.col("index_name").isNotNull())
    included = F.coalesce(F.col("is_included"), F.lit(False))
    g = rows.groupBy(*INDEX_KEY).agg(
        F.any_value("schema_name").alias("schema_name"),
        F.max("is_unique").alias("_unique"),
        _ordered_join(~included & F.col("column_name").isNotNull(), _key_text()).alias("_keys"),
        _ordered_join(included & F.col("column_name").isNotNull(), F.col("column_name")).alias("_incl"),
    )
    definition = F.concat(
        F.lit("CREATE "),
        F.when(F.col("_unique"), F.lit("UNIQUE ")).otherwise(F.lit("")),
        F.lit("INDEX "), F.col("index_name"), F.lit(" ON "), F.col("schema_name"), F.lit("."), F.col("table_name"),
        F.lit(" ("), F.col("_keys"), F.lit(")"),
        F.when(F.col("_incl") != "", F.concat(F.lit(" INCLUDE ("), F.col("_incl"), F.lit(")"))).otherwise(F.lit("")),
    )
    return g.select("source_id", "schema_name", "table_name", "index_name", definition.alias("definition"))


INDEX_DEFINITIONS_SQL = """
WITH r AS (SELECT * FROM index_catalog WHERE schema_name = 'public' AND index_name IS NOT NULL),
g AS (SELECT source_id, table_name, index_name, any_value(schema_name) AS schema_name, bool_or(is_unique) AS u,
             string_agg(CASE WHEN NOT coalesce(is_included, false) AND column_name IS NOT NULL
                        THEN column_name || CASE WHEN descend = 'DESC' THEN ' DESC' ELSE '' END END, ', '
                        ORDER BY column_position) AS k,
             string_agg(CASE WHEN coalesce(is_included, false) THEN column_name END, ', ' ORDER BY column_position) AS i
      FROM r GROUP BY source_id, table_name, index_name)
SELECT source_id, schema_name, table_name, index_name,
       'CREATE ' || CASE WHEN u THEN 'UNIQUE ' ELSE '' END || 'INDEX ' || index_name || ' ON ' || schema_name || '.'
       || table_name || ' (' || coalesce(k, '') || ')' || CASE WHEN i IS NOT NULL THEN ' INCLUDE (' || i || ')' ELSE '' END
       AS definition
FROM g
"""


def index_sizes(catalog: DataFrame, index_stats: DataFrame) -> DataFrame:
    """Index attributes with unrounded size in MB at the latest capture, largest first."""
    idx = catalog_indexes(catalog).select(*INDEX_KEY, "index_type", "is_unique", "is_primary", "status")
    s = latest_rows(index_stats, "captured_at")
    return (
        idx.join(s, INDEX_KEY, "inner")
        .select(
            *INDEX_KEY, "index_type", "is_unique", "is_primary", "status", "height", "leaf_blocks", "leaf_rows",
            "page_count", (F.col("size_bytes").cast("double") / MB).alias("size_mb"),
        )
        .orderBy(F.desc_nulls_last("size_mb"), *INDEX_KEY)
    )


INDEX_SIZES_SQL = f"""
SELECT c.source_id, c.table_name, c.index_name, c.index_type, c.is_unique, c.is_primary, c.status,
       s.height, s.leaf_blocks, s.leaf_rows, s.page_count, CAST(s.size_bytes AS DOUBLE) / 1048576 AS size_mb
FROM (SELECT source_id, table_name, index_name, any_value(index_type) AS index_type, bool_or(is_unique) AS is_unique,
             bool_or(is_primary) AS is_primary, max(status) AS status
      FROM index_catalog WHERE index_name IS NOT NULL GROUP BY ALL) c
JOIN {latest('index_stats', 'captured_at', 's')}
  ON s.source_id = c.source_id AND s.table_name = c.table_name AND s.index_name = c.index_name
"""


def index_table_ratio(table_stats: DataFrame, catalog: DataFrame, index_stats: DataFrame) -> DataFrame:
    """Per table: size, index count, index size and index-to-table percentage.

    Indexes are counted and summed per table first, so the joins are on one
    row per table.
    """
    t = latest_rows(table_stats, "captured_at")
    idx = catalog.where(F.col("index_name").isNotNull()).select(*INDEX_KEY).distinct()
    counts = idx.groupBy("source_id", "table_name").agg(F.count(F.lit(1)).alias("_count"))
    sizes = (
        latest_rows(index_stats, "captured_at")
        .join(idx, INDEX_KEY, "left_semi")
        .groupBy("source_id", "table_name")
        .agg(F.sum(F.col("size_bytes").cast("decimal(20,0)")).alias("_ibytes"))
    )
    j = t.join(counts, ["source_id", "table_name"], "left").join(sizes, ["source_id", "table_name"], "left")
    return j.select(
        "source_id",
        "table_name",
        round_ratio("data_bytes", F.lit(MB), 2).alias("table_mb"),
        F.coalesce(F.col("_count"), F.lit(0)).cast("long").alias("index_count"),
        round_ratio("_ibytes", F.lit(MB), 2).alias("index_mb"),
        round_ratio(F.col("_ibytes") * 100, "data_bytes", 2).alias("index_pct"),
    )


INDEX_TABLE_RATIO_SQL = f"""
WITH i AS (SELECT DISTINCT source_id, table_name, index_name FROM index_catalog WHERE index_name IS NOT NULL),
c AS (SELECT source_id, table_name, count(*) AS n FROM i GROUP BY ALL),
z AS (SELECT s.source_id, s.table_name, sum(s.size_bytes) AS b FROM {latest('index_stats', 'captured_at', 's')}
      JOIN i ON s.source_id = i.source_id AND s.table_name = i.table_name AND s.index_name = i.index_name GROUP BY ALL)
SELECT t.source_id, t.table_name, {rr('t.data_bytes', '1048576', 2)} AS table_mb, coalesce(c.n, 0) AS index_count,
       {rr('z.b', '1048576', 2)} AS index_mb, {rr('100 * z.b', 't.data_bytes', 2)} AS index_pct
FROM {latest('table_stats', 'captured_at', 't')}
LEFT JOIN c ON c.source_id = t.source_id AND c.table_name = t.table_name
LEFT JOIN z ON z.source_id = t.source_id AND z.table_name = t.table_name
"""


def missing_index_advice(hints: DataFrame, k: int = 20) -> DataFrame:
    """Per source, the ``k`` most valuable missing-index suggestions with a
    generated create statement (output text, never run)."""
    h = latest_rows(hints, "captured_at")
    score = F.round(
        F.col("avg_total_user_cost") * F.col("avg_user_impact") * (F.col("user_seeks") + F.col("user_scans")).cast("double"),
        0,
    )
    eq, ineq, incl = F.col("equality_columns"), F.col("inequality_columns"), F.col("included_columns")
    cols = F.concat(
        F.coalesce(eq, F.lit("")),
        F.when(eq.isNotNull() & ineq.isNotNull(), F.lit(",")).otherwise(F.lit("")),
        F.coalesce(ineq, F.lit("")),
    )
    statement = F.concat(
        F.lit("CREATE INDEX [IX_"), F.col("table_name"), F.lit("_missing_"), F.col("index_handle").cast("string"),
        F.lit("] ON "), F.col("statement"), F.lit(" ("), cols, F.lit(")"),
        F.when(incl.isNotNull(), F.concat(F.lit(" INCLUDE ("), incl, F.lit(")"))).otherwise(F.lit("")),
    )
    out = h.select(
        "source_id", "index_handle", score.alias("improvement_score"), "user_seeks", "user_scans", "avg_user_impact",
        "table_name", "equality_columns", "inequality_columns", "included_columns", statement.alias("create_statement"),
    )
    return top_k(out, ["source_id"], [F.desc_nulls_last("improvement_score"), F.asc("index_handle")], k)


MISSING_INDEX_ADVICE_SQL = f"""
WITH h AS (SELECT * FROM {latest('missing_index_hints', 'captured_at', 'x')}),
r AS (SELECT source_id, index_handle,
             {rd('avg_total_user_cost * avg_user_impact * CAST(user_seeks + user_scans AS DOUBLE)', 0)} AS improvement_score,
             user_seeks, user_scans, avg_user_impact, table_name, equality_columns, inequality_columns, included_columns,
             'CREATE INDEX [IX_' || table_name || '_missing_' || CAST(index_handle AS VARCHAR) || '] ON ' || statement
             || ' (' || coalesce(equality_columns, '')
             || CASE WHEN equality_columns IS NOT NULL AND inequality_columns IS NOT NULL THEN ',' ELSE '' END
             || coalesce(inequality_columns, '') || ')'
             || CASE WHEN included_columns IS NOT NULL THEN ' INCLUDE (' || included_columns || ')' ELSE '' END
             AS create_statement
      FROM h)
SELECT * FROM r QUALIFY row_number() OVER (PARTITION BY source_id ORDER BY improvement_score DESC NULLS LAST, index_handle) <= 20
"""


def seq_scan_hotspots(table_stats: DataFrame, more_than: int = 50, schema: str = "public") -> DataFrame:
    """Tables of one schema read by more than ``more_than`` sequential scans."""
    t = latest_rows(table_stats, "captured_at").where(
        (F.col("schema_name") == schema) & (F.col("seq_scan") > more_than)
    )
    return t.select(
        "source_id", "schema_name", "table_name", "seq_scan", "seq_tup_read", "idx_scan",
        idiv(F.col("seq_tup_read").cast(DEC0), F.col("seq_scan").cast(DEC0)).cast("long").alias("rows_per_scan"),
        pretty_size("data_bytes").alias("table_size"),
    ).orderBy(F.desc_nulls_last("seq_tup_read"), "source_id", "table_name")


def _pretty_size_sql(b: str) -> str:
    units = ["bytes", "kB", "MB", "GB", "TB", "PB"]
    parts = []
    for i, unit in enumerate(units):
        p = 1024**i
        v = f"CAST({b} AS HUGEINT)" if i == 0 else f"((CAST({b} AS HUGEINT) + {p // 2}) // {p})"
        text = f"CAST(CAST({v} AS BIGINT) AS VARCHAR) || ' {unit}'"
        parts.append(f"WHEN {v} < 10240 THEN {text}" if i < len(units) - 1 else f"ELSE {text}")
    return "CASE " + " ".join(parts) + " END"


SEQ_SCAN_HOTSPOTS_SQL = f"""
SELECT source_id, schema_name, table_name, seq_scan, seq_tup_read, idx_scan,
       CAST(seq_tup_read // seq_scan AS BIGINT) AS rows_per_scan, {_pretty_size_sql('data_bytes')} AS table_size
FROM {latest('table_stats', 'captured_at', 't')} WHERE schema_name = 'public' AND seq_scan > 50
"""


def index_usage_flags(index_stats: DataFrame) -> DataFrame:
    """Per index at the latest capture: used since monitoring began, unused first."""
    s = latest_rows(index_stats, "captured_at").where(F.col("index_name").isNotNull())
    first = index_stats.where(F.col("index_name").isNotNull()).groupBy(*INDEX_KEY).agg(
        F.min("captured_at").alias("start_monitoring")
    )
    reads = [F.coalesce(F.col(c), F.lit(0)) > 0 for c in ("user_seeks", "user_scans", "user_lookups")]
    used = F.when(reads[0] | reads[1] | reads[2], "YES").otherwise("NO")
    return (
        s.join(first, INDEX_KEY, "inner")
        .select("source_id", "index_name", "table_name", F.lit("YES").alias("monitoring"), used.alias("used"), "start_monitoring")
        .orderBy("used", "index_name", "source_id", "table_name")
    )


INDEX_USAGE_FLAGS_SQL = f"""
SELECT s.source_id, s.index_name, s.table_name, 'YES' AS monitoring,
       CASE WHEN coalesce(user_seeks, 0) > 0 OR coalesce(user_scans, 0) > 0 OR coalesce(user_lookups, 0) > 0
            THEN 'YES' ELSE 'NO' END AS used, f.start_monitoring
FROM {latest('index_stats', 'captured_at', 's')}
JOIN (SELECT source_id, table_name, index_name, min(captured_at) AS start_monitoring FROM index_stats
      WHERE index_name IS NOT NULL GROUP BY ALL) f
  ON s.source_id = f.source_id AND s.table_name = f.table_name AND s.index_name = f.index_name
"""


def _unused(index_stats: DataFrame, catalog: DataFrame) -> DataFrame:
    s = latest_rows(index_stats, "captured_at").where(F.col("index_name").isNotNull())
    idx = catalog_indexes(catalog).select(*INDEX_KEY, "is_primary")
    idle = [F.coalesce(F.col(c), F.lit(0)) == 0 for c in ("user_seeks", "user_scans", "user_lookups")]
    return s.join(idx, INDEX_KEY, "inner").where(idle[0] & idle[1] & idle[2])


def unused_indexes(index_stats: DataFrame, catalog: DataFrame) -> DataFrame:
    """Catalog indexes with no seeks, scans or lookups at the latest capture.

    Primary and unique indexes are listed too; the report never advises a drop.
    """
    return _unused(index_stats, catalog).select(
        "source_id", "schema_name", "table_name", "index_name", "is_primary",
        F.coalesce(F.col("user_updates"), F.lit(0)).alias("user_updates"),
        "size_bytes", "last_user_seek", "last_user_scan",
    ).orderBy(F.desc("user_updates"), *INDEX_KEY)


_UNUSED_CTE = f"""
u AS (SELECT s.*, c.is_primary FROM {latest('index_stats', 'captured_at', 's')}
      JOIN (SELECT source_id, table_name, index_name, bool_or(is_primary) AS is_primary FROM index_catalog
            WHERE index_name IS NOT NULL GROUP BY ALL) c
        ON s.source_id = c.source_id AND s.table_name = c.table_name AND s.index_name = c.index_name
      WHERE coalesce(user_seeks, 0) = 0 AND coalesce(user_scans, 0) = 0 AND coalesce(user_lookups, 0) = 0)
"""

UNUSED_INDEXES_SQL = f"""
WITH {_UNUSED_CTE}
SELECT source_id, schema_name, table_name, index_name, is_primary, coalesce(user_updates, 0) AS user_updates,
       size_bytes, last_user_seek, last_user_scan FROM u
"""


def index_write_overhead(index_stats: DataFrame) -> DataFrame:
    """Indexes whose upkeep outweighs their use at each source's latest capture:
    writes (updates) above reads (seeks, scans and lookups), most excess first.

    Missing counters count as 0; writes per read uses the guarded ratio, so an
    index never read shows its writes. Rows without an index name (heaps) are
    left out.
    """
    s = latest_rows(index_stats, "captured_at").where(F.col("index_name").isNotNull())
    reads = sum(F.coalesce(F.col(c), F.lit(0)) for c in ("user_seeks", "user_scans", "user_lookups"))
    out = s.select(
        "source_id", "schema_name", "table_name", "index_name",
        reads.alias("reads"),
        F.coalesce(F.col("user_updates"), F.lit(0)).alias("writes"),
        "size_bytes",
    ).distinct()
    return (
        out.where(F.col("writes") > F.col("reads"))
        .select(
            "source_id", "schema_name", "table_name", "index_name", "reads", "writes",
            round_ratio("writes", "reads", 2).alias("writes_per_read"),
            "size_bytes",
        )
        .orderBy(F.desc(F.col("writes") - F.col("reads")), *INDEX_KEY)
    )


INDEX_WRITE_OVERHEAD_SQL = f"""
WITH s AS (SELECT DISTINCT source_id, schema_name, table_name, index_name,
                  coalesce(user_seeks, 0) + coalesce(user_scans, 0) + coalesce(user_lookups, 0) AS reads,
                  coalesce(user_updates, 0) AS writes, size_bytes
           FROM {latest('index_stats', 'captured_at', 'x')} WHERE index_name IS NOT NULL)
SELECT source_id, schema_name, table_name, index_name, reads, writes, {rr('writes', 'reads', 2)} AS writes_per_read,
       size_bytes
FROM s WHERE writes > reads
"""


def unused_index_storage_waste(index_stats: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per source: how many indexes go unused and how much index storage they hold."""
    size = F.coalesce(F.col("size_bytes"), F.lit(0)).cast("decimal(20,0)")
    total = latest_rows(index_stats, "captured_at").groupBy("source_id").agg(F.sum(size).alias("_total"))
    unused = _unused(index_stats, catalog).groupBy("source_id").agg(
        F.count(F.lit(1)).alias("unused_count"), F.sum(size).alias("_unused")
    )
    j = total.join(unused, "source_id", "left")
    return j.select(
        "source_id",
        F.coalesce(F.col("unused_count"), F.lit(0)).cast("long").alias("unused_count"),
        F.coalesce(F.col("_unused"), F.lit(0)).cast("long").alias("unused_bytes"),
        F.col("_total").cast("long").alias("total_index_bytes"),
        round_ratio(F.coalesce(F.col("_unused"), F.lit(0)) * 100, "_total", 2).alias("unused_pct"),
    )


UNUSED_INDEX_STORAGE_WASTE_SQL = f"""
WITH {_UNUSED_CTE},
t AS (SELECT source_id, sum(coalesce(size_bytes, 0)) AS total FROM {latest('index_stats', 'captured_at', 's')} GROUP BY ALL),
v AS (SELECT source_id, count(*) AS n, sum(coalesce(size_bytes, 0)) AS b FROM u GROUP BY ALL)
SELECT t.source_id, coalesce(v.n, 0) AS unused_count, CAST(coalesce(v.b, 0) AS BIGINT) AS unused_bytes,
       CAST(t.total AS BIGINT) AS total_index_bytes, {rr('100 * coalesce(v.b, 0)', 't.total', 2)} AS unused_pct
FROM t LEFT JOIN v ON t.source_id = v.source_id
"""


def redundant_indexes(catalog: DataFrame) -> DataFrame:
    """Non-unique, non-primary indexes whose key is a leading prefix of another
    index on the same table.

    Every index emits one row per prefix of its key (as many as its key
    columns), and candidates are matched by an equi-join on the prefix text,
    so no table's indexes are paired all against all.
    """
    rows = catalog.where(
        F.col("index_name").isNotNull() & F.col("column_name").isNotNull() & ~F.coalesce(F.col("is_included"), F.lit(False))
    )
    item = F.struct(F.col("column_position").alias("p"), F.col("column_name").alias("c"), F.col("descend").alias("d"))
    keys = rows.groupBy(*INDEX_KEY).agg(
        F.transform(F.array_sort(F.collect_list(item)), lambda x: F.struct(x["c"].alias("c"), x["d"].alias("d"))).alias("key"),
        F.max("is_unique").alias("_u"),
        F.max("is_primary").alias("_pk"),
    )
    plain = ~F.coalesce(F.col("_u"), F.lit(False)) & ~F.coalesce(F.col("_pk"), F.lit(False))
    a = keys.where(plain).select(
        "source_id", "table_name", F.col("index_name"), F.to_json("key").alias("_k"), F.size("key").alias("_len"), "key"
    )
    b = keys.select(
        "source_id", "table_name", F.col("index_name").alias("covered_by"), plain.alias("_b_plain"),
        F.size("key").alias("_b_len"),
        F.posexplode(F.sequence(F.lit(1), F.size("key"))).alias("_i", "_n"),
        "key",
    ).select(
        "source_id", "table_name", "covered_by", "_b_plain", "_b_len", "_n",
        F.to_json(F.slice("key", 1, F.col("_n"))).alias("_k"),
    )
    pairs = a.join(b, ["source_id", "table_name", "_k"], "inner").where(
        (F.col("index_name") != F.col("covered_by"))
        & (F.col("_n") == F.col("_len"))
        & ~((F.col("_b_len") == F.col("_len")) & F.col("_b_plain") & (F.col("index_name") <= F.col("covered_by")))
    )
    key_text = F.array_join(
        F.transform(
            "key", lambda x: F.concat(x["c"], F.when(x["d"] == "DESC", F.lit(" DESC")).otherwise(F.lit("")))
        ),
        ", ",
    )
    return pairs.select("source_id", "table_name", "index_name", "covered_by", key_text.alias("key_columns"))


REDUNDANT_INDEXES_SQL = """
WITH r AS (SELECT * FROM index_catalog WHERE index_name IS NOT NULL AND column_name IS NOT NULL
           AND NOT coalesce(is_included, false)),
k AS (SELECT source_id, table_name, index_name, bool_or(is_unique) AS u, bool_or(is_primary) AS pk,
             list(column_name || '|' || coalesce(descend, '') ORDER BY column_position) AS key,
             string_agg(column_name || CASE WHEN descend = 'DESC' THEN ' DESC' ELSE '' END, ', ' ORDER BY column_position) AS txt
      FROM r GROUP BY source_id, table_name, index_name)
SELECT a.source_id, a.table_name, a.index_name, b.index_name AS covered_by, a.txt AS key_columns
FROM k a JOIN k b ON a.source_id = b.source_id AND a.table_name = b.table_name AND a.index_name <> b.index_name
WHERE NOT coalesce(a.u, false) AND NOT coalesce(a.pk, false)
  AND len(a.key) <= len(b.key) AND b.key[1:len(a.key)] = a.key
  AND NOT (len(a.key) = len(b.key) AND NOT coalesce(b.u, false) AND NOT coalesce(b.pk, false) AND a.index_name <= b.index_name)
"""


def _cat(spark: SparkSession, d: str) -> DataFrame:
    return read_table(spark, d, "index_catalog")


def _stats(spark: SparkSession, d: str) -> DataFrame:
    return read_table(spark, d, "index_stats")


def index_usage_trend(index_usage: DataFrame) -> DataFrame:
    """Reads and writes that each index gained since its previous capture.

    After a restart the counters begin at 0, so the whole counter is the gain.
    ``usage`` tells an index that stopped being read from one never read.
    """
    w = Window.partitionBy("source_id", "table_name", "index_name").orderBy("captured_at")
    rows = index_usage.where(F.col("index_name").isNotNull()).select(
        "source_id", "table_name", "index_name", "captured_at", "startup_time", "reads", "writes"
    ).distinct()
    gained = lambda c: F.when(F.col("startup_time") == F.lag("startup_time").over(w), F.col(c) - F.lag(c).over(w)).otherwise(F.col(c))
    before = F.max("reads").over(w.rowsBetween(Window.unboundedPreceding, -1))
    trend = rows.select(
        "source_id", "table_name", "index_name", "captured_at", F.lag("captured_at").over(w).alias("previous_at"),
        gained("reads").alias("reads_gained"), gained("writes").alias("writes_gained"), before.alias("_before"),
    ).where(F.col("previous_at").isNotNull())
    usage = F.when(F.col("reads_gained") > 0, "USED").when(F.col("_before") > 0, "STOPPED").otherwise("NEVER")
    return trend.withColumn("usage", usage).drop("_before")


INDEX_USAGE_TREND_SQL = """
WITH u AS (SELECT DISTINCT source_id, table_name, index_name, captured_at, startup_time, reads, writes FROM index_usage
           WHERE index_name IS NOT NULL),
n AS (SELECT *, row_number() OVER (PARTITION BY source_id, table_name, index_name ORDER BY captured_at) AS n FROM u),
g AS (SELECT a.source_id, a.table_name, a.index_name, a.captured_at, b.captured_at AS previous_at,
             a.reads - CASE WHEN a.startup_time = b.startup_time THEN b.reads ELSE 0 END AS reads_gained,
             a.writes - CASE WHEN a.startup_time = b.startup_time THEN b.writes ELSE 0 END AS writes_gained
      FROM n a JOIN n b USING (source_id, table_name, index_name) WHERE a.n = b.n + 1)
SELECT *, CASE WHEN reads_gained > 0 THEN 'USED'
               WHEN EXISTS (SELECT 1 FROM u WHERE u.source_id = g.source_id AND u.table_name = g.table_name
                            AND u.index_name = g.index_name AND u.captured_at < g.captured_at AND u.reads > 0) THEN 'STOPPED'
               ELSE 'NEVER' END AS usage FROM g
"""


def run_index_usage_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return index_usage_trend(read_table(spark, data_dir, "index_usage"))


def run_index_deleted_pct(spark: SparkSession, data_dir: str) -> DataFrame:
    return index_deleted_pct(_stats(spark, data_dir))


def run_index_health_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    return index_health_sweep(_cat(spark, data_dir), _stats(spark, data_dir))


def run_index_fragmentation(spark: SparkSession, data_dir: str) -> DataFrame:
    return index_fragmentation(_stats(spark, data_dir), _cat(spark, data_dir))


def run_fragmentation_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    return fragmentation_actions(index_fragmentation(_stats(spark, data_dir), _cat(spark, data_dir)))


def run_rebuild_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    return rebuild_worklist(_cat(spark, data_dir), _stats(spark, data_dir))


def run_index_columns_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    return index_columns_listing(_cat(spark, data_dir))


def run_index_definitions(spark: SparkSession, data_dir: str) -> DataFrame:
    return index_definitions(_cat(spark, data_dir))


def run_index_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    return index_sizes(_cat(spark, data_dir), _stats(spark, data_dir))


def run_index_table_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    return index_table_ratio(read_table(spark, data_dir, "table_stats"), _cat(spark, data_dir), _stats(spark, data_dir))


def run_missing_index_advice(spark: SparkSession, data_dir: str) -> DataFrame:
    return missing_index_advice(read_table(spark, data_dir, "missing_index_hints"))


def run_seq_scan_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    return seq_scan_hotspots(read_table(spark, data_dir, "table_stats"))


def run_index_usage_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return index_usage_flags(_stats(spark, data_dir))


def run_unused_indexes(spark: SparkSession, data_dir: str) -> DataFrame:
    return unused_indexes(_stats(spark, data_dir), _cat(spark, data_dir))


def run_unused_index_storage_waste(spark: SparkSession, data_dir: str) -> DataFrame:
    return unused_index_storage_waste(_stats(spark, data_dir), _cat(spark, data_dir))


def run_redundant_indexes(spark: SparkSession, data_dir: str) -> DataFrame:
    return redundant_indexes(_cat(spark, data_dir))


def run_index_write_overhead(spark: SparkSession, data_dir: str) -> DataFrame:
    return index_write_overhead(_stats(spark, data_dir))


def index_drop_list(catalog: DataFrame, index_usage: DataFrame, index_stats: DataFrame) -> DataFrame:
    """Indexes that can go without losing an access path in use, with the writes and bytes that each would save.

    An index goes as UNUSED if none of its captures saw new reads, and as
    REDUNDANT if its key begins the key of another index that can take its
    place: one that is usable, and in use or needed for a constraint.
    """
    key = ["source_id", "table_name", "index_name"]
    needed = F.coalesce("is_unique", F.lit(False)) | F.coalesce("is_primary", F.lit(False))
    indexes = catalog.where(F.col("index_name").isNotNull()).groupBy(*key).agg(
        F.bool_or(needed).alias("_needed"), F.bool_or(F.coalesce(F.col("status") == "UNUSABLE", F.lit(False))).alias("_unusable")
    )
    usage = index_usage_trend(index_usage).groupBy(*key).agg(
        F.sum("writes_gained").alias("writes_saved"), (~F.coalesce(F.bool_or(F.col("reads_gained") > 0), F.lit(False))).alias("_idle")
    )
    known = indexes.join(usage, key, "left").withColumn("_idle", F.coalesce("_idle", F.lit(False)))
    able = known.where(~F.col("_unusable") & (F.col("_needed") | ~F.col("_idle"))).select("source_id", "table_name", F.col("index_name").alias("covered_by"))
    covered = redundant_indexes(catalog).join(able, ["source_id", "table_name", "covered_by"], "left_semi").groupBy(*key).agg(F.min("covered_by").alias("_by"))
    sizes = latest_rows(index_stats, "captured_at").where(F.col("index_name").isNotNull()).groupBy(*key).agg(F.max("size_bytes").alias("size_bytes"))
    reason = F.when(F.col("_idle"), "UNUSED").when(F.col("_by").isNotNull(), "REDUNDANT")
    return (
        known.where(~F.col("_needed")).join(covered, key, "left").withColumn("reason", reason).where(F.col("reason").isNotNull())
        .join(sizes, key, "left")
        .select(*key, "reason", F.when(~F.col("_idle"), F.col("_by")).alias("covered_by"), "writes_saved", "size_bytes")
    )


INDEX_DROP_LIST_SQL = f"""
WITH i AS (SELECT source_id, table_name, index_name, bool_or(coalesce(is_unique, false) OR coalesce(is_primary, false)) AS needed,
                  bool_or(coalesce(status, '') = 'UNUSABLE') AS unusable
           FROM index_catalog WHERE index_name IS NOT NULL GROUP BY ALL),
u AS (SELECT source_id, table_name, index_name, CAST(sum(writes_gained) AS BIGINT) AS writes_saved, count_if(reads_gained > 0) = 0 AS idle
      FROM ({INDEX_USAGE_TREND_SQL}) GROUP BY ALL),
k AS (SELECT i.*, writes_saved, coalesce(idle, false) AS idle FROM i LEFT JOIN u USING (source_id, table_name, index_name)),
c AS (SELECT r.source_id, r.table_name, r.index_name, min(r.covered_by) AS c FROM ({REDUNDANT_INDEXES_SQL}) r
      JOIN k ON k.source_id = r.source_id AND k.table_name = r.table_name AND k.index_name = r.covered_by
      WHERE NOT k.unusable AND (k.needed OR NOT k.idle) GROUP BY ALL),
s AS (SELECT DISTINCT source_id, table_name, index_name, size_bytes FROM index_stats
      QUALIFY rank() OVER (PARTITION BY source_id ORDER BY captured_at DESC) = 1)
SELECT source_id, table_name, index_name, CASE WHEN idle THEN 'UNUSED' ELSE 'REDUNDANT' END AS reason,
       CASE WHEN NOT idle THEN c.c END AS covered_by, writes_saved, size_bytes
FROM k LEFT JOIN c USING (source_id, table_name, index_name) LEFT JOIN s USING (source_id, table_name, index_name)
WHERE NOT needed AND (idle OR c.c IS NOT NULL)
"""


def run_index_drop_list(spark: SparkSession, data_dir: str) -> DataFrame:
    return index_drop_list(_cat(spark, data_dir), read_table(spark, data_dir, "index_usage"), _stats(spark, data_dir))
