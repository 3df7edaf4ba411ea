"""Data-quality checks: NULL counts, key violations, rule failures and the post-load report."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class QualityGateError(RuntimeError):
    """A required check failed; ``report`` holds the checks that were run."""

    def __init__(self, message: str, report=None):
        super().__init__(message)
        self.report = report


def null_counts(df: DataFrame, subset: Column, required: list[str]) -> DataFrame:
    """One row per column: NULL rows overall and within ``subset``, whether it is required, and pass/fail.

    A single aggregate pass computes every count; the wide row is then unpivoted.
    """
    aggs = []
    for c in df.columns:
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"a_{c}"))
        aggs.append(F.count_if(F.col(c).isNull() & subset).alias(f"s_{c}"))
    wide = df.agg(*aggs)
    stacked = ", ".join(f"'{c}', `a_{c}`, `s_{c}`" for c in df.columns)
    long = wide.selectExpr(f"stack({len(df.columns)}, {stacked}) AS (column_name, null_rows, null_plays)")
    req = F.col("column_name").isin(*required)
    return long.select(
        "column_name", "null_rows", "null_plays", req.alias("required"),
        (~req | (F.col("null_plays") == 0)).alias("passed"),
    )


def key_violations(df: DataFrame, key: str) -> DataFrame:
    """Key values that are NULL or on more than one row, with their row counts."""
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("rows"))
    return counts.where(F.col(key).isNull() | (F.col("rows") > 1))


def check_row(table: str, check: str, observed: Column, passed: Column) -> list[Column]:
    return [F.lit(table).alias("table_name"), F.lit(check).alias("check_name"),
            observed.cast("long").alias("observed"), passed.alias("passed")]


def table_checks(df: DataFrame, table: str, key: list[str]) -> DataFrame:
    """``not_empty``, ``key_not_null`` and ``key_unique`` for one table.

    Rows are counted per key value first (combined map-side), and the three figures come from one
    aggregate over those counts.
    """
    key_null = F.lit(False)
    for k in key:
        key_null = key_null | F.col(k).isNull()
    per_key = df.groupBy(*key).agg(F.count(F.lit(1)).alias("c")).withColumn("_null", key_null)
    totals = per_key.agg(
        F.coalesce(F.sum("c"), F.lit(0)).alias("n"),
        F.coalesce(F.sum(F.when(F.col("_null"), F.col("c"))), F.lit(0)).alias("nulls"),
        F.count_if(~F.col("_null") & (F.col("c") > 1)).alias("dups"),
    )
    return totals.select(F.explode(F.array(
        F.struct(*check_row(table, "not_empty", F.col("n"), F.col("n") > 0)),
        F.struct(*check_row(table, "key_not_null", F.col("nulls"), F.col("nulls") == 0)),
        F.struct(*check_row(table, "key_unique", F.col("dups"), F.col("dups") == 0)),
    )).alias("c")).select("c.*")


def integrity_report(model: dict[str, DataFrame], fact: str, references: dict[str, str],
                     checks: list[tuple[str, str, int]]) -> DataFrame:
    """One row per check of a loaded model: (check_name, kind, expected, observed, passed).

    ``references`` maps each id column of the fact to the table that must hold its values. ``checks`` are
    (name, query, expected); a query names the model's tables in braces and gives one number.
    """
    spark = model[fact].sparkSession
    found = []
    for column, table in references.items():
        orphans = model[fact].where(F.col(column).isNotNull()).join(model[table].select(column), column, "left_anti")
        found.append((f"orphan_{column}", "orphan", 0, orphans.agg(F.count(F.lit(1)))))
    found += [(name, "caller", expected, spark.sql(query, **model)) for name, query, expected in checks]
    rows = [number.toDF("observed").select(
        F.lit(name).alias("check_name"), F.lit(kind).alias("kind"), F.lit(expected).cast("long").alias("expected"),
        F.col("observed").cast("long"), F.col("observed").eqNullSafe(expected).alias("passed"))
        for name, kind, expected, number in found]
    return reduce(DataFrame.unionByName, rows)
