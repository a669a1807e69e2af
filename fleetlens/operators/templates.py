"""Group statement patterns that an application builds from one template."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.operators.workload import digest_rollup
from fleetlens.session import read_table

_NOT_IN_WORD = (r"(?<![\p{L}\p{N}_])", r"(?![\p{L}\p{N}_])")
CLAUSE_ENDS = ["GROUP", "HAVING", "ORDER", "LIMIT", "FOR", "UNION"]


def _collapse_lists(text: Column) -> Column:
    """One ``?`` for a list of them, then one ``(?)`` for a list of those."""
    text = F.regexp_replace(text, r"\?(?: *, *\?)++", "?")
    return F.regexp_replace(text, r"\(\?\)(?: *, *\(\?\))++", "(?)")


def _without_conditions(text: Column) -> Column:
    """Leave out each WHERE clause outside round brackets, up to the next clause outside brackets.

    The text is cut before every bracket and clause word. The pieces are then
    read in order, keeping track of how many brackets are open.
    """
    mark = "\u0001"
    words = "|".join(["WHERE", *CLAUSE_ENDS])
    pieces = F.split(F.regexp_replace(text, rf"[()]|{_NOT_IN_WORD[0]}(?:{words}){_NOT_IN_WORD[1]}", mark + "$0"), mark)

    def read(state: Column, piece: Column) -> Column:
        open_brackets = F.when(piece.startswith("("), state["open"] + 1).when(piece.startswith(")"), F.greatest(state["open"] - 1, F.lit(0))).otherwise(state["open"])
        word = F.regexp_extract(piece, r"^[A-Z]+", 0)
        outside = state["open"] == 0
        skipped = F.when(outside & state["inner"] & (word == "WHERE"), True).when(outside & state["inner"] & word.isin(CLAUSE_ENDS), False).otherwise(state["skipped"])
        return F.struct(
            open_brackets.alias("open"), skipped.alias("skipped"), F.lit(True).alias("inner"), F.when(skipped, state["kept"]).otherwise(F.concat(state["kept"], piece)).alias("kept")
        )

    # The first piece stands before all marks, so no clause begins there.
    start = F.struct(F.lit(0).alias("open"), F.lit(False).alias("skipped"), F.lit(False).alias("inner"), F.lit("").alias("kept"))
    return F.when(text.contains("WHERE"), F.aggregate(pieces, start, read, lambda state: state["kept"])).otherwise(text)


def template_text(digest: Column) -> Column:
    """The pattern without conditions, list lengths and repeated blanks."""
    # Long lists are shortened first, which the later steps would do anyway.
    short = _collapse_lists(_without_conditions(_collapse_lists(digest)))
    return F.trim(F.regexp_replace(short, " +", " "))


def statement_templates(log: DataFrame) -> DataFrame:
    """Statement patterns grouped by template, with the runs and the time of all their variants."""
    named = digest_rollup(log).withColumn("template_text", template_text(F.col("digest_text")))
    return named.groupBy("source_id", "schema_key", "template_text").agg(
        F.count(F.lit(1)).alias("patterns"),
        F.sum("distinct_sql_ids").alias("distinct_texts"),
        F.sum("executions").alias("executions"),
        (F.sum(F.col("sum_timer_wait").cast("double")) / 1e9).alias("total_ms"),
    )


def run_statement_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    return statement_templates(read_table(spark, data_dir, "statement_log"))
