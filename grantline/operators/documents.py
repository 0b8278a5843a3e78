"""Grants as nested records for a search index."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DOCUMENT = (
    "patent_id string, year int, titles array<string>, abstracts array<string>, filing_date string, "
    "inventors array<struct<inventor_id:string,name:string,country:string>>, companies array<struct<company_id:string,name:string>>"
)


def patent_documents(
    patents: DataFrame, abstracts: DataFrame, applications: DataFrame, inventors: DataFrame, locations: DataFrame, companies: DataFrame
) -> DataFrame:
    """One record per grant id, with the columns of ``DOCUMENT``.

    Every table gives narrow rows of its own, which are stacked and gathered by
    grant in one grouping; nothing is joined to grants, so inventors never
    multiply companies. Rows of other grants than those of ``patents`` are
    passed over, so the tables need not be scoped before. Arrays hold distinct
    elements in ascending order, NULL first, and are empty where nothing is.
    """
    located = inventors.join(locations, "location_id", "left")
    rows = [
        patents.select("patent_id", "year", F.col("patent_title").alias("title")),
        abstracts.select("patent_id", F.col("patent_abstract").alias("abstract")),
        applications.select("patent_id", "filing_date"),
        located.select("patent_id", F.struct("inventor_id", "name", "country").alias("inventor")),
        companies.select("patent_id", F.struct(F.col("assignee_id").alias("company_id"), "name").alias("company")),
    ]
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), rows).where("patent_id IS NOT NULL")
    all_of = lambda name: F.sort_array(F.collect_set(name))
    return stacked.groupBy("patent_id").agg(
        F.min("year").alias("year"),
        all_of("title").alias("titles"),
        all_of("abstract").alias("abstracts"),
        F.min("filing_date").alias("filing_date"),
        all_of("inventor").alias("inventors"),
        all_of("company").alias("companies"),
    ).where("year IS NOT NULL")
