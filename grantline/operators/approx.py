"""Approximate answers for very large feeds.

Distinct counts use HyperLogLog++ sketches (``approx_count_distinct``) with a
1% relative standard deviation: each group keeps a fixed-size sketch, merged
map-side, so no (group, patent) pair is ever shuffled. Quantiles use
``percentile_approx`` with a rank error of 1/``accuracy``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantline.operators.analytics import PATENT_COUNT, located_inventors, ranked
from grantline.operators.rows import side_by_side

RELATIVE_SD = 0.01


def approx_summary_totals(patents: DataFrame, inventors: DataFrame, companies: DataFrame) -> DataFrame:
    """Exact grant rows; estimated distinct inventor and company ids."""
    p = patents.agg(F.count(F.lit(1)).alias("total_patents"))
    i = inventors.agg(F.approx_count_distinct("inventor_id", RELATIVE_SD).cast("long").alias("total_inventors"))
    c = companies.agg(F.approx_count_distinct("assignee_id", RELATIVE_SD).cast("long").alias("total_companies"))
    return side_by_side(p, i, c)


def approx_top_countries(inventors: DataFrame, locations: DataFrame, n: int = 20) -> DataFrame:
    """``country, patent_count`` of the ``n`` countries by estimated distinct grants."""
    counts = located_inventors(inventors, locations).groupBy("country").agg(
        F.approx_count_distinct("patent_id", RELATIVE_SD).cast("long").alias(PATENT_COUNT)
    )
    return ranked(counts, "country", n)


def approx_top_companies(companies: DataFrame, n: int = 20) -> DataFrame:
    """``name, patent_count`` of the ``n`` companies by estimated distinct grants.

    The name is pinned as in the exact query: the row with the smallest
    ``(patent_id, name)``, NULL first.
    """
    counts = companies.groupBy("assignee_id").agg(
        F.approx_count_distinct("patent_id", RELATIVE_SD).cast("long").alias(PATENT_COUNT),
        F.min(F.struct("patent_id", F.col("name").isNotNull().alias("has_name"), "name")).alias("first"),
    )
    return ranked(counts, "assignee_id", n).select(F.col("first.name").alias("name"), PATENT_COUNT)


def approx_count_quantiles(counts: DataFrame, accuracy: int = 10000) -> DataFrame:
    """``quantile, patent_count`` for q = 0.1 .. 0.9 over per-group counts."""
    qs = [round(0.1 * k, 1) for k in range(1, 10)]
    est = counts.agg(F.percentile_approx(PATENT_COUNT, qs, accuracy).alias("v"))
    return est.where(F.col("v").isNotNull()).select(
        F.posexplode("v").alias("k", "value")
    ).select(
        F.element_at(F.lit(qs), F.col("k") + F.lit(1)).cast("double").alias("quantile"),
        F.col("value").cast("long").alias(PATENT_COUNT),
    )
