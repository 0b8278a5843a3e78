"""Report tables: the leaderboard, chart series, pie shares and the JSON summary.

Reports start from bounded inputs (three totals, top-10 and top-20 lists and
one row per year), so everything here runs on a handful of rows. List
positions are assigned with ``row_number`` over the list's own order, so tied
counts still get different positions, as in a printed list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from grantline.functions.formatting import percent_label, thousands
from grantline.operators.analytics import PATENT_COUNT
from grantline.operators.rows import side_by_side

REPORT_SIZE = 10


def numbered(df: DataFrame, *order) -> DataFrame:
    """Add a 1-based ``position`` following ``order`` (a short list only)."""
    return df.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("int"))


def _list_section(section: str, lst: DataFrame, label: str, value: str) -> DataFrame:
    return lst.select(
        F.lit(section).alias("section"),
        F.col("position"),
        F.col(label).cast("string").alias("label"),
        F.col(value).cast("long").alias("value"),
    )


def leaderboard_report(
    totals: DataFrame, inventors: DataFrame, companies: DataFrame, countries: DataFrame
) -> DataFrame:
    """``section, position, label, value, value_text``: totals then three top lists.

    ``inventors``, ``companies`` and ``countries`` are numbered lists (a
    ``position`` column) such as :func:`report_lists` returns; only their
    first ten entries are shown.
    """
    total_rows = totals.select(
        F.explode(
            F.array(
                F.struct(F.lit(1).alias("position"), F.lit("Total Patents").alias("label"), F.col("total_patents").alias("value")),
                F.struct(F.lit(2).alias("position"), F.lit("Total Inventors").alias("label"), F.col("total_inventors").alias("value")),
                F.struct(F.lit(3).alias("position"), F.lit("Total Companies").alias("label"), F.col("total_companies").alias("value")),
            )
        ).alias("t")
    ).select(
        F.lit("totals").alias("section"),
        F.col("t.position").cast("int").alias("position"),
        F.col("t.label").alias("label"),
        F.col("t.value").cast("long").alias("value"),
    )
    first = F.col("position") <= F.lit(REPORT_SIZE)
    rows = (
        total_rows.unionByName(_list_section("top_inventors", inventors.where(first), "name", PATENT_COUNT))
        .unionByName(_list_section("top_companies", companies.where(first), "name", PATENT_COUNT))
        .unionByName(_list_section("top_countries", countries.where(first), "country", PATENT_COUNT))
    )
    return rows.withColumn("value_text", thousands(F.col("value")))


def country_share(countries: DataFrame) -> DataFrame:
    """``country, patents, share_pct, share_text`` for the first ten countries.

    The share is of the sum over these ten rows, not of all grants.
    """
    top = countries.where(F.col("position") <= F.lit(REPORT_SIZE))
    total = F.sum(PATENT_COUNT).over(Window.partitionBy())
    share = F.try_divide(F.lit(100.0) * F.col(PATENT_COUNT), total)
    return top.select(
        "country",
        F.col(PATENT_COUNT).cast("long").alias("patents"),
        share.cast("double").alias("share_pct"),
    ).withColumn("share_text", percent_label(F.col("share_pct")))


def chart_series(inventors: DataFrame, companies: DataFrame, yearly: DataFrame) -> DataFrame:
    """``chart, position, label, value`` for the two bar charts and the year line.

    Bar charts list the top ten reversed, so the highest count is drawn last
    (on top); the yearly series is in ascending year.
    """

    def bars(chart: str, lst: DataFrame) -> DataFrame:
        top = lst.where(F.col("position") <= F.lit(REPORT_SIZE))
        flipped = Window.orderBy(F.col("position").desc())
        return top.select(
            F.lit(chart).alias("chart"),
            F.row_number().over(flipped).cast("int").alias("position"),
            F.col("name").alias("label"),
            F.col(PATENT_COUNT).cast("long").alias("value"),
        )

    years = numbered(yearly, F.col("year").asc()).select(
        F.lit("yearly").alias("chart"),
        F.col("position"),
        F.col("year").cast("string").alias("label"),
        F.col("patents_granted").cast("long").alias("value"),
    )
    return bars("inventors", inventors).unionByName(bars("companies", companies)).unionByName(years)


def _ranked_array(lst: DataFrame, label: str, alias: str) -> DataFrame:
    item = F.struct(
        F.col("position").cast("int").alias("rank"),
        F.col(label).alias(label),
        F.col(PATENT_COUNT).cast("long").alias("patents"),
    )
    top = lst.where(F.col("position") <= F.lit(REPORT_SIZE))
    arr = F.coalesce(
        F.sort_array(F.collect_list(item)),
        F.array().cast(f"array<struct<rank:int,{label}:string,patents:bigint>>"),
    )
    return top.agg(arr.alias(alias))


def summary_report(
    totals: DataFrame, inventors: DataFrame, companies: DataFrame, countries: DataFrame
) -> DataFrame:
    """One row: the three totals and the ranked top-ten arrays.

    The arrays are built by ``collect_list`` over at most ten rows each and
    sorted by rank; an empty list gives an empty array.
    """
    return side_by_side(
        totals.select(
            F.col("total_patents").cast("long"),
            F.col("total_inventors").cast("long"),
            F.col("total_companies").cast("long"),
        ),
        _ranked_array(inventors, "name", "top_inventors"),
        _ranked_array(companies, "name", "top_companies"),
        _ranked_array(countries, "country", "top_countries"),
    )
