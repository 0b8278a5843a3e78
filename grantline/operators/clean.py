"""Cleaning operators: raw feeds in, cleaned tables out.

Every operator takes DataFrames that already had the null-token rule applied
(see :func:`grantline.sources.read_feed`) and returns a lazy DataFrame. The
grant table decides scope: child feeds keep only rows whose ``patent_id``
appears among the kept grants. Scoping is a left-semi join, so Spark's
adaptive execution may broadcast the id side when its measured size is small
and otherwise shuffles both sides; the id set is never collected.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantline.functions.dates import leading_year
from grantline.functions.nulls import NULL_TOKENS
from grantline.functions.text import display_name

FIRST_GRANT_YEAR = 2015
FIRST_FILING_YEAR = 1900

PATENT_COLUMNS = ("patent_id", "patent_type", "patent_date", "patent_title", "year")
INVENTOR_COLUMNS = ("patent_id", "inventor_id", "name", "location_id")
COMPANY_COLUMNS = ("patent_id", "assignee_id", "name", "assignee_type")
LOCATION_COLUMNS = ("location_id", "country")
APPLICATION_COLUMNS = ("patent_id", "filing_date")
RELATIONSHIP_COLUMNS = ("patent_id", "inventor_id", "company_id")
ABSTRACT_COLUMNS = ("patent_id", "patent_abstract")


def clean_patents(raw_patents: DataFrame, first_year: int = FIRST_GRANT_YEAR) -> DataFrame:
    """Grants from ``first_year`` on, with ``year`` taken from the date text.

    Rows whose year cannot be read are dropped; there is no upper bound, no
    type filter and no deduplication, and the text columns are unchanged.
    """
    year = leading_year(F.col("patent_date"))
    return raw_patents.select(
        "patent_id", "patent_type", "patent_date", "patent_title", year.alias("year")
    ).where(F.col("year") >= F.lit(first_year))


def in_scope_ids(patents: DataFrame) -> DataFrame:
    """The distinct grant ids of a cleaned patents table."""
    return patents.select("patent_id").distinct()


def scope_to_patents(child: DataFrame, patents: DataFrame) -> DataFrame:
    """Rows of ``child`` whose ``patent_id`` is a grant of ``patents``.

    A grant listed twice still keeps each child row once; NULL ids never match.
    The id side is deduplicated first (combined map-side), so even a grant
    whose repeated rows make up a large share of the feed is one row in the
    join; adaptive execution can split a hot key only on the child side of a
    semi join.
    """
    return child.join(in_scope_ids(patents), on="patent_id", how="left_semi")


def clean_abstracts(raw_abstracts: DataFrame, patents: DataFrame) -> DataFrame:
    """Abstracts of in-scope grants; repeats and NULL text stay."""
    return scope_to_patents(raw_abstracts.select(*ABSTRACT_COLUMNS), patents)


def inventor_names(raw_inventors: DataFrame, tokens: Sequence[str] = NULL_TOKENS) -> DataFrame:
    """(patent, inventor, display name, place) of all rows."""
    return raw_inventors.select(
        "patent_id",
        "inventor_id",
        display_name(
            F.col("disambig_inventor_name_first"), F.col("disambig_inventor_name_last"), tokens
        ).alias("name"),
        "location_id",
    )


def named_inventor_rows(
    raw_inventors: DataFrame, patents: DataFrame, tokens: Sequence[str] = NULL_TOKENS
) -> DataFrame:
    """(patent, inventor, display name, place) of in-scope grants, repeats kept."""
    return scope_to_patents(inventor_names(raw_inventors, tokens), patents)


def clean_inventors(
    raw_inventors: DataFrame, patents: DataFrame, tokens: Sequence[str] = NULL_TOKENS
) -> DataFrame:
    """Distinct (patent, inventor, display name, place) rows of in-scope grants."""
    return named_inventor_rows(raw_inventors, patents, tokens).distinct()


def clean_locations(raw_locations: DataFrame) -> DataFrame:
    """Distinct (place, country) pairs of places that have a country."""
    return (
        raw_locations.select("location_id", F.col("disambig_country").alias("country"))
        .where(F.col("country").isNotNull())
        .distinct()
    )


def organisations(raw_assignees: DataFrame) -> DataFrame:
    """(patent, owner, organisation, type) of all owners but individuals, who have no organisation."""
    return raw_assignees.where(F.col("disambig_assignee_organization").isNotNull()).select(
        "patent_id",
        "assignee_id",
        F.col("disambig_assignee_organization").alias("name"),
        "assignee_type",
    )


def clean_companies(raw_assignees: DataFrame, patents: DataFrame) -> DataFrame:
    """Distinct (patent, owner, organisation, type) rows of in-scope grants; names are kept as written."""
    return scope_to_patents(organisations(raw_assignees), patents).distinct()


def readable_filing(applications: DataFrame, first_year: int = FIRST_FILING_YEAR) -> DataFrame:
    """Application records whose filing year is readable and at least ``first_year``."""
    return applications.where(leading_year(F.col("filing_date")) >= F.lit(first_year))


def clean_applications(
    raw_applications: DataFrame, patents: DataFrame, first_year: int = FIRST_FILING_YEAR
) -> DataFrame:
    """One application per in-scope grant: the first valid record in feed order.

    The filing-year check runs first; only then is the record with the smallest
    ``feed_row`` kept, even when a later record has an earlier date. ``min`` of
    a (feed_row, filing_date) struct is a plain aggregate, so each map task
    keeps one candidate per grant before the shuffle.
    """
    valid = readable_filing(scope_to_patents(raw_applications, patents), first_year)
    return first_filings(valid).select(*APPLICATION_COLUMNS)


def first_filings(applications: DataFrame) -> DataFrame:
    """(patent, filing date, feed row) of each grant's first record in feed order."""
    first = applications.groupBy("patent_id").agg(F.min(F.struct("feed_row", "filing_date")).alias("first"))
    return first.select("patent_id", "first.filing_date", "first.feed_row")


def build_relationships(inventors: DataFrame, companies: DataFrame) -> DataFrame:
    """All inventor x company combinations per grant, NULL for a missing side.

    Both sides are reduced to distinct pairs (combined map-side) before the
    join. When the inputs already come hash-partitioned on ``patent_id`` (a
    shuffled scope join, or tables read back from a layout bucketed on it),
    the distinct and the join reuse that partitioning instead of shuffling
    again.
    """
    pairs_i = inventors.select("patent_id", "inventor_id").distinct()
    pairs_c = companies.select("patent_id", F.col("assignee_id").alias("company_id")).distinct()
    return pairs_i.join(pairs_c, on="patent_id", how="full").select(*RELATIONSHIP_COLUMNS)
