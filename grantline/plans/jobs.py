"""The clean, load and report jobs, and the full refresh that chains them.

Every job replaces its outputs whole (Spark's overwrite mode), so a run that
stops part-way and is started again ends with exactly the outputs of one
uninterrupted run: nothing is appended and no part of an old run survives.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from grantline.functions.nulls import EMPTY_ONLY
from grantline.operators import analytics, clean, reports
from grantline.plans.cleaned import Cleaned
from grantline.sources import files
from grantline.sources.feeds import FEEDS, convert_tsv_feeds
from grantline.sources.tables import publish_table, write_lookup_layout
from grantline.sources.workspace import reliable_checkpoint

TABLE_COUNTS_SCHEMA = StructType(
    [StructField("table_name", StringType(), False), StructField("n_rows", LongType(), False)]
)

# Cleaned tables in the order the load job publishes them, with their columns.
TABLE_COLUMNS = {
    "patents": clean.PATENT_COLUMNS,
    "applications": clean.APPLICATION_COLUMNS,
    "inventors": clean.INVENTOR_COLUMNS,
    "locations": clean.LOCATION_COLUMNS,
    "companies": clean.COMPANY_COLUMNS,
    "relationships": clean.RELATIONSHIP_COLUMNS,
}
TABLE_NAMES = tuple(TABLE_COLUMNS)


def run_concurrently(tasks: Sequence[Callable[[], object]], workers: int = 4) -> list:
    """Run independent Spark actions from a small thread pool; results in order.

    Each task submits its own Spark job; running them side by side keeps the
    cluster busy while one job waits on its last tasks. An error in any task
    is raised here.
    """
    if len(tasks) <= 1:
        return [t() for t in tasks]
    with ThreadPoolExecutor(max_workers=min(workers, len(tasks))) as pool:
        futures = [pool.submit(t) for t in tasks]
        return [f.result() for f in futures]


def _write_counted(df: DataFrame, path: str, fmt: str) -> int:
    """Write ``df`` (replacing ``path``) and return the rows written.

    The count is observed while the rows are written, so no second pass over
    the (text) output is needed. The observation sits directly under the
    write, in the final stage, whose task results Spark applies once.
    """
    obs = Observation()
    observed = df.observe(obs, F.count(F.lit(1)).alias("n"))
    if fmt == "csv":
        files.write_clean_csv(observed, path)
    else:
        observed.write.mode("overwrite").parquet(path)
    return int(obs.get["n"])


def read_clean_table(spark: SparkSession, path: str, fmt: str = "csv") -> DataFrame:
    """Read a cleaned table written by :func:`clean_raw_feeds`."""
    if fmt == "csv":
        ints = ("year",) if path.rstrip("/").endswith("patents") else ()
        return files.read_clean_csv(spark, path, int_columns=ints)
    return spark.read.parquet(path)


def clean_raw_feeds(
    spark: SparkSession,
    feed_dir: str,
    out_dir: str,
    first_year: int = clean.FIRST_GRANT_YEAR,
    first_filing_year: int = clean.FIRST_FILING_YEAR,
    include_abstracts: bool = False,
    fmt: str = "csv",
) -> DataFrame:
    """Clean the raw feeds of ``feed_dir`` into tables below ``out_dir``.

    Writes ``patents``, ``inventors``, ``locations``, ``companies``,
    ``applications`` (and ``abstracts`` when enabled), then builds
    ``relationships`` from the inventor and company tables as written. Returns
    ``table_name, n_rows`` for the tables written.
    """
    grants = Cleaned(spark, feed_dir, first_year, first_filing_year)
    out = out_dir.rstrip("/")
    counts: list[tuple[str, int]] = [("patents", _write_counted(grants.patents, f"{out}/patents", fmt))]
    # The in-scope ids are computed once and kept in the checkpoint folder, so
    # the four child feeds do not each re-read and re-filter the grant feed.
    scope = reliable_checkpoint(clean.in_scope_ids(grants.patents))
    c = Cleaned(spark, feed_dir, first_year, first_filing_year, scope=scope)
    stages = [
        ("inventors", c.inventors),
        ("locations", c.locations),
        ("companies", c.companies),
        ("applications", c.applications),
    ]
    if include_abstracts:
        stages.append(("abstracts", c.abstracts))
    written = run_concurrently(
        [lambda name=name, df=df: _write_counted(df, f"{out}/{name}", fmt) for name, df in stages]
    )
    counts.extend(zip([name for name, _ in stages], written))
    inventors = read_clean_table(spark, f"{out}/inventors", fmt)
    companies = read_clean_table(spark, f"{out}/companies", fmt)
    rel = clean.build_relationships(inventors, companies)
    counts.append(("relationships", _write_counted(rel, f"{out}/relationships", fmt)))
    return spark.createDataFrame(counts, TABLE_COUNTS_SCHEMA)


def clean_downloads(spark: SparkSession, tsv_dir: str, out_dir: str, **options) -> DataFrame:
    """:func:`clean_raw_feeds` on the feeds as downloaded: tab-separated files under their published names.

    The files are converted to Parquet below ``<out_dir>/feeds`` once.
    Applications are numbered in file order where the file does not do so.
    """
    feeds = f"{out_dir.rstrip('/')}/feeds"
    names = [name for name in FEEDS if name != "abstracts" or options.get("include_abstracts")]
    convert_tsv_feeds(spark, tsv_dir, feeds, names=names)
    return clean_raw_feeds(spark, feeds, out_dir, **options)


def load_clean_tables(
    spark: SparkSession, clean_dir: str, tables_dir: str, fmt: str = "csv"
) -> DataFrame:
    """Publish the six cleaned tables of ``clean_dir`` as named tables.

    Each table is read back by header name as text (null-token rule applied,
    ``year`` as an integer), stored once as Parquet below ``tables_dir`` (the
    patents table partitioned by year) and published under its name,
    replacing an earlier table of that name. Returns ``table_name, n_rows``.
    """
    src = clean_dir.rstrip("/")
    dst = tables_dir.rstrip("/")

    schemas = {}

    def load(name: str) -> None:
        df = read_clean_table(spark, f"{src}/{name}", fmt).select(*TABLE_COLUMNS[name])
        schemas[name] = df.schema
        if name == "patents":
            write_lookup_layout(df, f"{dst}/{name}", "year", by_value=True)
        else:
            df.write.mode("overwrite").parquet(f"{dst}/{name}")

    run_concurrently([lambda name=name: load(name) for name in TABLE_NAMES])
    loaded = []
    for name in TABLE_NAMES:
        stored = spark.read.schema(schemas[name]).parquet(f"{dst}/{name}").select(*TABLE_COLUMNS[name])
        publish_table(spark, name, stored)
        # Parquet row counts come from file footers; counting the stored table
        # is exact even when a write stage was retried.
        loaded.append(stored.count())
    return spark.createDataFrame(list(zip(TABLE_NAMES, loaded)), TABLE_COUNTS_SCHEMA)


def open_loaded_tables(spark: SparkSession, tables_dir: str) -> None:
    """Publish the tables that an earlier run of :func:`load_clean_tables` stored below ``tables_dir``."""
    for name in TABLE_NAMES:
        columns = ", ".join(f"{c} {'int' if c == 'year' else 'string'}" for c in TABLE_COLUMNS[name])
        publish_table(spark, name, spark.read.schema(columns).parquet(f"{tables_dir.rstrip('/')}/{name}"))


@dataclass
class ReportLists:
    """The bounded inputs every report is built from."""

    totals: DataFrame
    inventors: DataFrame
    companies: DataFrame
    countries: DataFrame
    yearly: DataFrame


def numbered_top(counts: DataFrame, key: str, n: int) -> DataFrame:
    """The first ``n`` groups with a 1-based ``position`` in list order."""
    top = analytics.ranked(counts, key, n)
    return reports.numbered(top, F.col(analytics.PATENT_COUNT).desc(), F.col(key).asc_nulls_first())


def report_lists(
    patents: DataFrame,
    inventors: DataFrame,
    locations: DataFrame,
    companies: DataFrame,
    persist: bool = False,
) -> ReportLists:
    """Totals, top-10 inventors and companies, top-20 countries and all years.

    With ``persist`` the small results are checkpointed to the shared folder
    once, so the several report sinks read them instead of recomputing the
    aggregations, and a lost executor does not lose them.
    """
    lists = ReportLists(
        totals=analytics.summary_totals(patents, inventors, companies),
        inventors=numbered_top(analytics.inventor_patent_counts(inventors), "inventor_id", reports.REPORT_SIZE),
        companies=numbered_top(analytics.company_patent_counts(companies), "assignee_id", reports.REPORT_SIZE),
        countries=numbered_top(analytics.country_patent_counts(inventors, locations), "country", 20),
        yearly=analytics.yearly_trends(patents),
    )
    if persist:
        parts = (lists.totals, lists.inventors, lists.companies, lists.countries, lists.yearly)
        lists = ReportLists(*run_concurrently([lambda df=df: reliable_checkpoint(df) for df in parts]))
    return lists


def export_report_csvs(lists: ReportLists, out_dir: str) -> None:
    """Write the four ranked CSV reports below ``out_dir`` (one part file each)."""
    out = out_dir.rstrip("/")
    def ranked_file(lst: DataFrame, label: str, name: str) -> None:
        body = lst.select("position", label, F.col(analytics.PATENT_COUNT).alias("patents"))
        files.write_clean_csv(
            body.coalesce(1).sortWithinPartitions("position").drop("position"),
            f"{out}/{name}",
        )

    ranked_file(lists.inventors, "name", "top_inventors.csv")
    ranked_file(lists.companies, "name", "top_companies.csv")
    ranked_file(lists.countries, "country", "country_trends.csv")
    files.write_clean_csv(lists.yearly, f"{out}/yearly_trends.csv", single_file=True, order_by=["year"])


REPORT_FILES = ("top_inventors.csv", "top_companies.csv", "country_trends.csv", "yearly_trends.csv")


def read_report_csvs(spark: SparkSession, out_dir: str) -> DataFrame:
    """``report, position, label, value`` read back from the four CSV reports.

    Each report folder holds one part file written in list order, so the
    position is the order of lines within that file. Only an empty field
    reads as NULL: a label such as ``NA`` is a real name here.
    """
    out = out_dir.rstrip("/")
    parts = []
    for report in REPORT_FILES:
        raw = files.read_clean_csv(spark, f"{out}/{report}", tokens=EMPTY_ONLY, multi_line=True)
        first, second = raw.columns[0], raw.columns[1]
        ordered = raw.withColumn("_line", F.monotonically_increasing_id())
        parts.append(
            reports.numbered(ordered, F.col("_line")).select(
                F.lit(report).alias("report"),
                F.col("position"),
                F.col(first).cast("string").alias("label"),
                F.col(second).try_cast("bigint").alias("value"),
            )
        )
    out_df = parts[0]
    for p in parts[1:]:
        out_df = out_df.unionByName(p)
    return out_df


def build_reports(spark: SparkSession, out_dir: str) -> DataFrame:
    """The report job over the published tables.

    Writes the four CSV reports, ``summary_report.json``, ``chart_series`` and
    ``country_share`` below ``out_dir``, all from the same checkpointed lists,
    and returns the leaderboard rows.
    """
    out = out_dir.rstrip("/")
    lists = report_lists(
        spark.table("patents"),
        spark.table("inventors"),
        spark.table("locations"),
        spark.table("companies"),
        persist=True,
    )
    summary = reports.summary_report(lists.totals, lists.inventors, lists.companies, lists.countries)
    run_concurrently(
        [
            lambda: export_report_csvs(lists, out),
            lambda: files.write_json_report(summary, f"{out}/summary_report.json"),
            lambda: files.write_clean_csv(
                reports.chart_series(lists.inventors, lists.companies, lists.yearly),
                f"{out}/chart_series.csv",
                single_file=True,
                order_by=["chart", "position"],
            ),
            lambda: files.write_clean_csv(
                reports.country_share(lists.countries),
                f"{out}/country_share.csv",
                single_file=True,
                order_by=[F.col("patents").desc(), "country"],
            ),
        ]
    )
    return reports.leaderboard_report(lists.totals, lists.inventors, lists.companies, lists.countries)


def full_refresh(spark: SparkSession, feed_dir: str, out_dir: str) -> DataFrame:
    """Clean, load and report in one run; returns the headline totals.

    Outputs go to ``<out_dir>/clean``, ``<out_dir>/tables`` and
    ``<out_dir>/reports``, each replaced whole.
    """
    out = out_dir.rstrip("/")
    clean_raw_feeds(spark, feed_dir, f"{out}/clean")
    load_clean_tables(spark, f"{out}/clean", f"{out}/tables")
    build_reports(spark, f"{out}/reports")
    return analytics.summary_totals(spark.table("patents"), spark.table("inventors"), spark.table("companies"))
