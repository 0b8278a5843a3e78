"""Data-quality reports: stage row counts, key audits and quarantined rows."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantline.functions.dates import leading_year
from grantline.operators.clean import FIRST_FILING_YEAR, FIRST_GRANT_YEAR
from grantline.operators.rows import side_by_side


def _row_count(df: DataFrame, alias: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).cast("long").alias(alias))


def stage_row_counts(stages: Mapping[str, tuple[DataFrame, DataFrame]]) -> DataFrame:
    """``table_name, rows_in, rows_out`` for each (input, output) pair of a stage.

    Each count is a global aggregate of one row, so the union is tiny; inputs
    may be unions of several tables (the relationship stage reads two).
    """
    parts = []
    for name, (rows_in, rows_out) in stages.items():
        parts.append(
            side_by_side(_row_count(rows_in, "rows_in"), _row_count(rows_out, "rows_out")).select(
                F.lit(name).alias("table_name"), "rows_in", "rows_out"
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def key_audit(tables: Mapping[str, tuple[DataFrame, str]]) -> DataFrame:
    """``table_name, n_rows, n_duplicate_keys, n_null_keys`` per (table, key).

    One aggregate per key; the NULL key forms one group whose size is the
    number of NULL-key rows, so a single pass gives all three figures.
    """
    parts = []
    for name, (df, key) in tables.items():
        per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
        parts.append(
            per_key.agg(
                F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("n_rows"),
                F.count_if(F.col(key).isNotNull() & (F.col("n") > 1)).cast("long").alias("n_duplicate_keys"),
                F.coalesce(F.sum(F.when(F.col(key).isNull(), F.col("n"))), F.lit(0)).cast("long").alias("n_null_keys"),
            ).select(F.lit(name).alias("table_name"), "n_rows", "n_duplicate_keys", "n_null_keys")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _reason(date_col: str) -> F.Column:
    return F.when(F.col(date_col).isNull(), F.lit("missing")).otherwise(F.lit("unreadable"))


def rejected_patent_rows(raw_patents: DataFrame) -> DataFrame:
    """``patent_id, patent_date, reason``: grant rows with no readable year."""
    return raw_patents.where(leading_year(F.col("patent_date")).isNull()).select(
        "patent_id", "patent_date", _reason("patent_date").alias("reason")
    )


def rejected_application_rows(
    scoped_applications: DataFrame, first_year: int = FIRST_FILING_YEAR
) -> DataFrame:
    """``feed_row, patent_id, filing_date, reason``: in-scope records failing the year check."""
    year = leading_year(F.col("filing_date"))
    reason = (
        F.when(F.col("filing_date").isNull(), F.lit("missing"))
        .when(year.isNull(), F.lit("unreadable"))
        .when(year < F.lit(first_year), F.lit("before_%d" % first_year))
    )
    return (
        scoped_applications.select("feed_row", "patent_id", "filing_date", reason.alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def pre_scope_patent_rows(raw_patents: DataFrame, first_year: int = FIRST_GRANT_YEAR) -> DataFrame:
    """Grant rows with a readable year before ``first_year`` (neither kept nor rejected)."""
    return raw_patents.where(leading_year(F.col("patent_date")) < F.lit(first_year))


def relationship_null_sides(relationships: DataFrame) -> DataFrame:
    """``n_rows, n_null_inventor, n_null_company, n_patents`` of the link table."""
    return relationships.agg(
        F.count(F.lit(1)).cast("long").alias("n_rows"),
        F.count_if(F.col("inventor_id").isNull()).cast("long").alias("n_null_inventor"),
        F.count_if(F.col("company_id").isNull()).cast("long").alias("n_null_company"),
        F.countDistinct("patent_id").cast("long").alias("n_patents"),
    )


def link_audit(rows: DataFrame, column: str, targets: DataFrame, target: str, feed: str) -> DataFrame:
    """How the values of ``column`` find those of ``target``: one row of counts.

    Both sides are counted per value before they meet, so frequent values are
    one row each. Zeros where nothing is found.
    """
    found = rows.groupBy(F.col(column).alias("value")).agg(F.count("*").alias("n"))
    known = targets.select(F.col(target).alias("value"), F.lit(True).alias("known")).where("value IS NOT NULL").distinct()
    met = found.join(known, "value", "full")
    total = lambda condition: F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0))
    missing = F.col("value").isNotNull() & F.col("known").isNull()
    return met.agg(
        total(F.lit(True)).alias("n_rows"),
        total(F.col("value").isNull()).alias("n_null"),
        total(missing).alias("n_unmatched"),
        F.count_if(missing).alias("n_unmatched_values"),
        F.count_if(F.col("n").isNull()).alias("n_unused"),
    ).select(F.lit(feed).alias("feed"), F.lit(column).alias("column_name"), "*")


def unmatched_rows(rows: DataFrame, column: str, targets: DataFrame, target: str) -> DataFrame:
    """The rows, whole, whose value in ``column`` is no value of ``target``; rows without a value are left out."""
    known = targets.select(F.col(target).alias(column)).distinct()
    return rows.where(F.col(column).isNotNull()).join(known, column, "left_anti").select(rows.columns)
