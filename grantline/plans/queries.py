"""One function per named query.

Every function takes ``(spark, data_dir)``, where ``data_dir`` holds the raw
feeds as Parquet datasets named ``g_patent``, ``g_patent_abstract``,
``g_inventor``, ``g_location``, ``g_assignee`` and ``g_application``, and
returns a DataFrame. Queries that must store something first (cleaned tables,
reports, lookup layouts) write below ``<shared folder>/grantline/<query name>``
(see :mod:`grantline.sources.workspace`) and replace what an earlier run left
there.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantline.functions.nulls import EMPTY_ONLY, NULL_TOKENS
from grantline.operators import (
    analytics, approx, clean, companies, documents, matching, networks, places, quality, ranking, reports,
)
from grantline.plans import jobs, questions
from grantline.plans.cleaned import Cleaned
from grantline.sources import files
from grantline.sources.feeds import FEEDS, read_feed, read_feed_tsv
from grantline.sources.tables import lookup, read_lookup_layout, write_lookup_layout
from grantline.sources.workspace import reliable_checkpoint, work_path

# ---------------------------------------------------------------- cleaning


def normalize_null_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """The inventor feed, all columns, with every missing-value token as NULL."""
    return read_feed(spark, data_dir, "inventors", NULL_TOKENS, columns=())


def _stored(spark: SparkSession, query: str, table: str, rows: DataFrame) -> DataFrame:
    """``rows`` written as the cleaned table, replacing that of an earlier run, and read back."""
    path = work_path(spark, query, table)
    rows.write.mode("overwrite").parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def clean_patents(spark: SparkSession, data_dir: str, first_year: int = clean.FIRST_GRANT_YEAR) -> DataFrame:
    """Grants from ``first_year`` on, with their grant year, written as a table and read back."""
    return _stored(spark, "clean_patents", "patents", Cleaned(spark, data_dir, first_year).patents)


def in_scope_patent_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """The distinct ids of the grants kept by :func:`clean_patents`."""
    return clean.in_scope_ids(Cleaned(spark, data_dir).patents)


def clean_abstracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Abstracts of in-scope grants."""
    return Cleaned(spark, data_dir).abstracts


def clean_inventors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct patent-inventor rows with display names, written as a table and read back."""
    return _stored(spark, "clean_inventors", "inventors", Cleaned(spark, data_dir).inventors)


def clean_inventors_keep_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """As :func:`clean_inventors`, but only the empty string counts as missing.

    Scope still comes from the grants cleaned with the full missing-value rule.
    """
    c = Cleaned(spark, data_dir)
    raw = read_feed(spark, data_dir, "inventors", EMPTY_ONLY)
    return clean.clean_inventors(raw, c.patents, EMPTY_ONLY)


def clean_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct place-country pairs, written as a table and read back."""
    return _stored(spark, "clean_locations", "locations", Cleaned(spark, data_dir).locations)


def clean_locations_keep_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place-country pairs where only the empty string counts as missing."""
    return clean.clean_locations(read_feed(spark, data_dir, "locations", EMPTY_ONLY))


def clean_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct patent-company rows of organisations, written as a table and read back."""
    return _stored(spark, "clean_companies", "companies", Cleaned(spark, data_dir).companies)


def clean_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first valid application record of each in-scope grant, written as a table and read back."""
    return _stored(spark, "clean_applications", "applications", Cleaned(spark, data_dir).applications)


def build_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """All inventor-company combinations per in-scope grant, written as a table and read back."""
    return _stored(spark, "build_relationships", "relationships", Cleaned(spark, data_dir).relationships)


def read_patent_feed_tsv(spark: SparkSession, tsv_path: str) -> DataFrame:
    """The grant feed read from headed tab-separated text at ``tsv_path``."""
    return read_feed_tsv(spark, tsv_path, FEEDS["patents"].columns)


def clean_csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned grants written as headed CSV and read back by header name."""
    path = work_path(spark, "clean_csv_round_trip", "patents")
    files.write_clean_csv(Cleaned(spark, data_dir).patents, path)
    return files.read_clean_csv(spark, path, columns=clean.PATENT_COLUMNS, int_columns=("year",))


# ---------------------------------------------------------------- jobs


def clean_raw_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaning job; returns ``table_name, n_rows`` of the six tables."""
    return jobs.clean_raw_feeds(spark, data_dir, work_path(spark, "clean_raw_feeds"))


def clean_raw_feeds_with_abstracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaning job with abstracts; returns ``table_name, n_rows`` of seven tables."""
    return jobs.clean_raw_feeds(
        spark, data_dir, work_path(spark, "clean_raw_feeds_with_abstracts"), include_abstracts=True
    )


def load_clean_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean, then publish the six tables by name; returns their row counts."""
    base = work_path(spark, "load_clean_tables")
    jobs.clean_raw_feeds(spark, data_dir, f"{base}/clean")
    return jobs.load_clean_tables(spark, f"{base}/clean", f"{base}/tables")


def build_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean, load and write every report; returns the leaderboard rows."""
    base = work_path(spark, "build_reports")
    jobs.clean_raw_feeds(spark, data_dir, f"{base}/clean")
    jobs.load_clean_tables(spark, f"{base}/clean", f"{base}/tables")
    return jobs.build_reports(spark, f"{base}/reports")


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole run from raw feeds; returns the headline totals."""
    return jobs.full_refresh(spark, data_dir, work_path(spark, "full_refresh"))


# ---------------------------------------------------------------- analytics


def summary_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grant rows, distinct inventors and distinct companies."""
    c = Cleaned(spark, data_dir)
    return analytics.summary_totals(c.patents, c.inventors, c.companies)


def top_inventors(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The ``n`` inventors with the most distinct grants."""
    return analytics.top_inventors(Cleaned(spark, data_dir).inventors, n)


def top_companies(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The ``n`` companies with the most distinct grants."""
    return analytics.top_companies(Cleaned(spark, data_dir).companies, n)


def top_countries(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The ``n`` inventor countries with the most distinct grants."""
    c = Cleaned(spark, data_dir)
    return analytics.top_countries(c.inventor_links, c.locations, n)


def yearly_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grant rows per year."""
    return analytics.yearly_trends(Cleaned(spark, data_dir).patents)


def patent_details(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The first ``n`` grant-inventor-country-company rows in column order."""
    c = Cleaned(spark, data_dir)
    return analytics.patent_details(
        c.patents, c.inventors, c.locations, c.companies, n, inventor_rows=c.inventor_links
    )


def patent_details_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every grant-inventor-country-company row."""
    c = Cleaned(spark, data_dir)
    return analytics.patent_details(c.patents, c.inventors, c.locations, c.companies, None)


def top_inventor_per_country(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The ``n`` strongest country leaders."""
    c = Cleaned(spark, data_dir)
    return analytics.top_inventor_per_country(c.inventor_links, c.locations, n)


def country_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The leader of every country."""
    c = Cleaned(spark, data_dir)
    return analytics.country_leaders(c.inventor_links, c.locations)


def inventor_patent_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct grants of every inventor id."""
    return analytics.inventor_patent_counts(Cleaned(spark, data_dir).inventors)


def company_patent_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct grants of every company id."""
    return analytics.company_patent_counts(Cleaned(spark, data_dir).companies)


def country_patent_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct grants of every inventor country."""
    c = Cleaned(spark, data_dir)
    return analytics.country_patent_counts(c.inventor_links, c.locations)


def inventor_ranking(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """Rank, dense rank and decile of the first ``n`` inventors over all inventors."""
    counts = analytics.inventor_patent_counts(Cleaned(spark, data_dir).inventors)
    return ranking.inventor_ranking(ranking.materialized(counts), n)


def inventor_ranking_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank, dense rank and decile of every inventor."""
    counts = analytics.inventor_patent_counts(Cleaned(spark, data_dir).inventors)
    return ranking.inventor_ranking_full(ranking.materialized(counts))


# ---------------------------------------------------------------- reports


def _lists(spark: SparkSession, data_dir: str, persist: bool = False, clean_once: bool = True) -> jobs.ReportLists:
    """The reports' inputs. Inventors and companies are cleaned once where several lists need them."""
    c = Cleaned(spark, data_dir)
    people, owners = c.inventor_links, c.companies
    if clean_once:
        people, owners = jobs.run_concurrently([lambda: reliable_checkpoint(c.inventors), lambda: reliable_checkpoint(owners)])
    return jobs.report_lists(c.patents, people, c.locations, owners, persist)


def leaderboard_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals and numbered top-10 inventors, companies and countries."""
    lists = _lists(spark, data_dir)
    return reports.leaderboard_report(lists.totals, lists.inventors, lists.companies, lists.countries)


def country_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each top-10 country's share of the top-10 total."""
    return reports.country_share(_lists(spark, data_dir, clean_once=False).countries)


def chart_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plot-ready bar and line chart rows."""
    lists = _lists(spark, data_dir, clean_once=False)
    return reports.chart_series(lists.inventors, lists.companies, lists.yearly)


def export_report_csvs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the four CSV reports and return their rows read back."""
    out = work_path(spark, "export_report_csvs")
    jobs.export_report_csvs(_lists(spark, data_dir, persist=True), out)
    return jobs.read_report_csvs(spark, out)


def summary_report_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """The summary object (also written as ``summary_report.json``)."""
    lists = _lists(spark, data_dir, persist=True)
    summary = reports.summary_report(lists.totals, lists.inventors, lists.companies, lists.countries)
    files.write_json_report(summary, work_path(spark, "summary_report_json", "summary_report.json"))
    return summary


# ---------------------------------------------------------------- quality


def stage_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows read and kept by each cleaning stage."""
    c = Cleaned(spark, data_dir)
    people, owners = jobs.run_concurrently([lambda: reliable_checkpoint(c.inventors), lambda: reliable_checkpoint(c.companies)])
    link_inputs = people.select(F.lit(1).alias("x")).unionByName(owners.select(F.lit(1).alias("x")))
    return quality.stage_row_counts(
        {
            "patents": (c.raw("patents", ["patent_id"]), c.patents),
            "inventors": (c.raw("inventors", ["patent_id"]), people),
            "locations": (c.raw("locations", ["location_id"]), c.locations),
            "companies": (c.raw("assignees", ["patent_id"]), owners),
            "applications": (c.raw("applications", ["patent_id"]), c.applications),
            "relationships": (link_inputs, clean.build_relationships(people, owners)),
        }
    )


def key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated and missing key values of the cleaned keyed tables."""
    c = Cleaned(spark, data_dir)
    return quality.key_audit(
        {
            "patents": (c.patents, "patent_id"),
            "locations": (c.locations, "location_id"),
            "applications": (c.applications, "patent_id"),
        }
    )


def key_audit_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated and missing key values of the raw keyed feeds."""
    c = Cleaned(spark, data_dir)
    return quality.key_audit(
        {
            "g_patent": (c.raw("patents", ["patent_id"]), "patent_id"),
            "g_location": (c.raw("locations", ["location_id"]), "location_id"),
            "g_application": (c.raw("applications", ["patent_id"]), "patent_id"),
        }
    )


def rejected_patent_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw grant rows dropped for an unreadable grant year."""
    return quality.rejected_patent_rows(Cleaned(spark, data_dir).raw("patents"))


def rejected_application_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """In-scope application records dropped by the filing-year check."""
    c = Cleaned(spark, data_dir)
    scoped = clean.scope_to_patents(c.raw("applications"), c.patents)
    return quality.rejected_application_rows(scoped, c.first_filing_year)


def relationship_null_sides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row, NULL-side and grant counts of the link table."""
    return quality.relationship_null_sides(Cleaned(spark, data_dir).relationships)


# ---------------------------------------------------------------- lookups


def _smallest(df: DataFrame, key: str):
    return df.where(F.col(key).isNotNull()).agg(F.min(key)).first()[0]


def patents_by_year(spark: SparkSession, data_dir: str, year: int = 2020) -> DataFrame:
    """Cleaned grants of ``year`` from the year-partitioned patents table."""
    path = work_path(spark, "patents_by_year", "patents")
    write_lookup_layout(Cleaned(spark, data_dir).patents, path, "year", by_value=True)
    return lookup(spark, path, "year", year, by_value=True).select(*clean.PATENT_COLUMNS)


def _relationships_by(spark: SparkSession, data_dir: str, key: str, value) -> DataFrame:
    path = work_path(spark, f"relationships_by_{key}", "relationships")
    write_lookup_layout(Cleaned(spark, data_dir).relationships, path, key)
    if value is None:
        value = _smallest(read_lookup_layout(spark, path)[0], key)
    return lookup(spark, path, key, value).select(*clean.RELATIONSHIP_COLUMNS)


def relationships_by_patent(spark: SparkSession, data_dir: str, patent_id: str | None = None) -> DataFrame:
    """Links of one grant (default: the smallest grant id)."""
    return _relationships_by(spark, data_dir, "patent_id", patent_id)


def relationships_by_inventor(spark: SparkSession, data_dir: str, inventor_id: str | None = None) -> DataFrame:
    """Links of one inventor id (default: the smallest inventor id)."""
    return _relationships_by(spark, data_dir, "inventor_id", inventor_id)


def relationships_by_company(spark: SparkSession, data_dir: str, company_id: str | None = None) -> DataFrame:
    """Links of one company id (default: the smallest company id)."""
    return _relationships_by(spark, data_dir, "company_id", company_id)


def inventors_by_location(spark: SparkSession, data_dir: str, location_id: str | None = None) -> DataFrame:
    """Cleaned inventor rows of one place (default: the smallest place id)."""
    path = work_path(spark, "inventors_by_location", "inventors")
    write_lookup_layout(Cleaned(spark, data_dir).inventors, path, "location_id")
    if location_id is None:
        location_id = _smallest(read_lookup_layout(spark, path)[0], "location_id")
    return lookup(spark, path, "location_id", location_id).select(*clean.INVENTOR_COLUMNS)


# ---------------------------------------------------------------- estimates


def approx_summary_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline totals with estimated distinct counts."""
    c = Cleaned(spark, data_dir)
    return approx.approx_summary_totals(c.patents, c.inventors, c.companies)


def approx_top_countries(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """Top countries by estimated distinct grants."""
    c = Cleaned(spark, data_dir)
    return approx.approx_top_countries(c.inventor_links, c.locations, n)


def approx_top_companies(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """Top companies by estimated distinct grants."""
    return approx.approx_top_companies(Cleaned(spark, data_dir).companies, n)


def approx_inventor_count_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated deciles of grants per inventor."""
    counts = analytics.inventor_patent_counts(Cleaned(spark, data_dir).inventors)
    return approx.approx_count_quantiles(counts)


# ---------------------------------------------------------------- further analyses


def patents_by_type_and_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grant rows per year and grant type."""
    return analytics.patents_by_type_and_year(Cleaned(spark, data_dir).patents)


def inventor_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inventor ids that carry more than one display name."""
    return analytics.inventor_name_variants(Cleaned(spark, data_dir).inventor_links)


def company_inventor_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct grants per company and inventor country."""
    c = Cleaned(spark, data_dir)
    return analytics.company_inventor_countries(c.companies, c.inventor_links, c.locations)


def company_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Company ids that carry more than one organisation name."""
    return analytics.company_name_variants(Cleaned(spark, data_dir).companies)


def application_lag_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deciles of days from filing to grant, per grant year."""
    c = Cleaned(spark, data_dir)
    return analytics.application_lag_by_year(c.patents, c.applications)


def inventor_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inventors located in several countries, with grants per country."""
    c = Cleaned(spark, data_dir)
    return analytics.inventor_moves(c.inventor_links, c.locations)


def country_share_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each inventor country's share of the located grants of every year."""
    c = Cleaned(spark, data_dir)
    return analytics.country_share_by_year(c.patents, c.inventor_links, c.locations)


def company_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """One portfolio line per company."""
    c = Cleaned(spark, data_dir)
    return companies.company_profiles(c.patents, c.inventors, c.locations, c.companies)


def company_inventor_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many inventors each company gained from each other company."""
    c = Cleaned(spark, data_dir)
    return companies.company_inventor_flow(c.patents, c.inventors, c.companies)


def inventor_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Co-inventors and network of every inventor."""
    return networks.inventor_networks(Cleaned(spark, data_dir).inventors)


def patent_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """One nested record per grant, written as JSON lines and read back."""
    c = Cleaned(spark, data_dir)
    filings = clean.first_filings(clean.readable_filing(c.raw("applications"), c.first_filing_year))
    found = documents.patent_documents(
        c.patents, c.raw("abstracts"), filings, clean.inventor_names(c.raw("inventors")), c.locations, clean.organisations(c.raw("assignees"))
    )
    path = work_path(spark, "patent_documents", "documents.json")
    found.write.mode("overwrite").option("ignoreNullFields", False).json(path)
    return spark.read.schema(documents.DOCUMENT).json(path)


#: Columns of the raw feeds that refer to a column of another feed.
LINKS = (
    ("abstracts", "patent_id", "patents", "patent_id"),
    ("inventors", "patent_id", "patents", "patent_id"),
    ("assignees", "patent_id", "patents", "patent_id"),
    ("applications", "patent_id", "patents", "patent_id"),
    ("inventors", "location_id", "locations", "location_id"),
    ("assignees", "location_id", "locations", "location_id"),
)


def feed_link_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well the raw feeds' references find their target; rows that find none are written apart, whole, per link."""
    counts = []
    tasks = []
    for name, column, target, key in LINKS:
        rows, targets = (read_feed(spark, data_dir, feed, columns=()) for feed in (name, target))
        feed = FEEDS[name].table
        counts.append(quality.link_audit(rows, column, targets, key, feed))
        path = work_path(spark, "feed_link_audit", feed, column)
        lost = quality.unmatched_rows(rows, column, targets, key)
        tasks.append(lambda lost=lost, path=path: lost.write.mode("overwrite").parquet(path))
    jobs.run_concurrently(tasks)
    return reduce(DataFrame.unionByName, counts)


def answer_seven_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and load the tables, then answer the seven questions in a session of its own, from the stored tables."""
    base = work_path(spark, "answer_seven_questions")
    jobs.clean_raw_feeds(spark, data_dir, f"{base}/clean")
    jobs.load_clean_tables(spark, f"{base}/clean", f"{base}/tables")
    return questions.answer_questions(spark.newSession(), f"{base}/tables", f"{base}/answers")


def innovation_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grants and inventors within 50 km of every place where inventors live."""
    c = Cleaned(spark, data_dir)
    return places.innovation_hotspots(c.inventors, c.raw("locations", ["location_id", "latitude", "longitude"]))


def inventor_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How central every inventor is among co-inventors."""
    return networks.inventor_influence(Cleaned(spark, data_dir).inventors)


def likely_duplicate_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of company ids whose names are equal or one typing error apart."""
    c = Cleaned(spark, data_dir)
    return companies.likely_duplicates(c.companies, c.inventors)


def link_new_inventors(spark: SparkSession, data_dir: str, new_from: int = 2025) -> DataFrame:
    """The known ids of the people named on grants from ``new_from`` on, found without those grants' own ids."""
    c = Cleaned(spark, data_dir)
    return matching.link_new_inventors(c.patents, c.inventors, new_from)
