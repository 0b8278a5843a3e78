"""The cleaned tables of one feed folder, as lazy DataFrames built once."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from grantline.functions.dates import year_at_least_prefilter
from grantline.functions.nulls import NULL_TOKENS
from grantline.operators import clean
from grantline.sources.feeds import read_feed


class Cleaned:
    """Raw feeds of ``feed_dir`` and the cleaned tables derived from them.

    Each property is one DataFrame object, so a query that uses a table twice
    shares one plan and Spark reuses the exchange instead of recomputing.
    ``tokens`` is the missing-value rule of every raw read.
    """

    def __init__(
        self,
        spark: SparkSession,
        feed_dir: str,
        first_year: int = clean.FIRST_GRANT_YEAR,
        first_filing_year: int = clean.FIRST_FILING_YEAR,
        tokens: Sequence[str] = NULL_TOKENS,
        scope: DataFrame | None = None,
    ) -> None:
        self.spark = spark
        self.feed_dir = feed_dir
        self.first_year = first_year
        self.first_filing_year = first_filing_year
        self.tokens = tuple(tokens)
        self._scope = scope

    def raw(
        self, name: str, columns: Sequence[str] | None = None, raw_filter: Column | None = None
    ) -> DataFrame:
        return read_feed(self.spark, self.feed_dir, name, self.tokens, columns, raw_filter)

    @cached_property
    def patents(self) -> DataFrame:
        early = year_at_least_prefilter(F.col("patent_date"), self.first_year)
        return clean.clean_patents(self.raw("patents", raw_filter=early), self.first_year)

    @cached_property
    def scope(self) -> DataFrame:
        """The grants that scope every child feed (a ``patent_id`` column).

        Defaults to the cleaned patents themselves; a job that cleans several
        feeds passes the distinct in-scope ids, computed once.
        """
        return self._scope if self._scope is not None else clean.in_scope_ids(self.patents)

    @cached_property
    def inventors(self) -> DataFrame:
        return clean.clean_inventors(self.raw("inventors"), self.scope, self.tokens)

    @cached_property
    def inventor_links(self) -> DataFrame:
        """Scoped, named inventor rows before deduplication.

        Distinct counts and pinned minimums do not change under repeated rows,
        so aggregations that go through a join (countries, country leaders)
        read this instead of :attr:`inventors` and skip one shuffle of the
        largest feed.
        """
        return clean.named_inventor_rows(self.raw("inventors"), self.scope, self.tokens)

    @cached_property
    def locations(self) -> DataFrame:
        return clean.clean_locations(self.raw("locations"))

    @cached_property
    def companies(self) -> DataFrame:
        return clean.clean_companies(self.raw("assignees"), self.scope)

    @cached_property
    def applications(self) -> DataFrame:
        early = year_at_least_prefilter(F.col("filing_date"), self.first_filing_year)
        raw = self.raw("applications", raw_filter=early)
        return clean.clean_applications(raw, self.scope, self.first_filing_year)

    @cached_property
    def abstracts(self) -> DataFrame:
        return clean.clean_abstracts(self.raw("abstracts"), self.scope)

    @cached_property
    def relationships(self) -> DataFrame:
        return clean.build_relationships(self.inventors, self.companies)
