"""Find names in spite of typing errors."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.session import read_table

MOST_ERRORS = 2


def _shortened(name: Column) -> Column:
    """All texts that arise when one character is left out."""
    left_out = F.transform(F.sequence(F.lit(1), F.length(name)), lambda i: F.concat(F.substring(name, F.lit(1), i - 1), F.substring(name, i + 1, F.length(name))))
    return F.when(F.length(name) > 0, left_out).otherwise(F.array().cast("array<string>"))


def variants(name: Column) -> Column:
    """The name, and what is left of it without one or two characters."""
    once = _shortened(name)
    return F.array_distinct(F.concat(F.array(name), once, F.flatten(F.transform(once, _shortened))))


def fuzzy_name_lookup(employees: DataFrame, searched: DataFrame, column: str = "last_name") -> DataFrame:
    """Employees' last names within two typing errors of the searched names, with the number of employees.

    A typing error inserts, deletes or replaces one character. Names that close
    leave a common text when at most two characters are taken out of each, so
    candidates are found by joining on those texts and then measured. Each
    distinct name is handled once, however many people have it.
    """
    known = employees.where(F.col("last_name").isNotNull()).groupBy("last_name").agg(F.count(F.lit(1)).alias("employees"))
    asked = searched.select(F.col(column).alias("searched_name")).where(F.col("searched_name").isNotNull()).distinct()
    candidates = (
        asked.withColumn("_left", F.explode(variants(F.col("searched_name"))))
        .join(known.withColumn("_left", F.explode(variants(F.col("last_name")))), "_left")
        .select("searched_name", "last_name", "employees").distinct()
    )
    errors = F.levenshtein("searched_name", "last_name", MOST_ERRORS)
    return candidates.select("searched_name", "last_name", errors.alias("errors"), "employees").where(F.col("errors") >= 0)


def run_fuzzy_name_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the last names of all customers among the employees."""
    return fuzzy_name_lookup(read_table(spark, data_dir, "employees"), read_table(spark, data_dir, "customers"))
