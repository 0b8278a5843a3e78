"""The raw patent feeds and how they are read.

Each feed is one dataset named after the patent office's bulk file
(``g_patent``, ``g_inventor`` ...) inside a feed folder. Columns are always
chosen by name, never by position, every text value is read as text, and the
null-token rule turns missing-value markers into NULL before any other step.
"""

from __future__ import annotations

import csv
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from grantline.functions.nulls import NULL_TOKENS, apply_null_tokens
from grantline.sources.records import read_records
from grantline.sources.workspace import exists


@dataclass(frozen=True)
class Feed:
    """A raw feed: its dataset name, its full schema and the columns cleaning uses.

    The schema is given to the reader, so no file footer has to be read to
    plan a query; Parquet resolves columns by name, so extra columns in the
    files are ignored and the order of columns does not matter.
    """

    table: str
    schema_ddl: str
    columns: tuple[str, ...]

    def path(self, feed_dir: str) -> str:
        return f"{feed_dir.rstrip('/')}/{self.table}.parquet"

    @property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.schema_ddl)


FEEDS: dict[str, Feed] = {
    "patents": Feed(
        "g_patent",
        "patent_id STRING, patent_type STRING, patent_date STRING, wipo_kind STRING, "
        "num_claims INT, withdrawn INT, filename STRING, patent_title STRING",
        ("patent_id", "patent_type", "patent_date", "patent_title"),
    ),
    "abstracts": Feed(
        "g_patent_abstract",
        "patent_id STRING, patent_abstract STRING",
        ("patent_id", "patent_abstract"),
    ),
    "inventors": Feed(
        "g_inventor",
        "patent_id STRING, inventor_sequence INT, inventor_id STRING, "
        "disambig_inventor_name_first STRING, disambig_inventor_name_last STRING, "
        "gender_code STRING, location_id STRING",
        (
            "patent_id",
            "inventor_id",
            "disambig_inventor_name_first",
            "disambig_inventor_name_last",
            "location_id",
        ),
    ),
    "locations": Feed(
        "g_location",
        "location_id STRING, disambig_city STRING, disambig_state STRING, "
        "disambig_country STRING, latitude DOUBLE, longitude DOUBLE",
        ("location_id", "disambig_country"),
    ),
    "assignees": Feed(
        "g_assignee",
        "patent_id STRING, assignee_sequence INT, assignee_id STRING, "
        "disambig_assignee_individual_name_first STRING, "
        "disambig_assignee_individual_name_last STRING, "
        "disambig_assignee_organization STRING, assignee_type STRING, location_id STRING",
        ("patent_id", "assignee_id", "disambig_assignee_organization", "assignee_type"),
    ),
    "applications": Feed(
        "g_application",
        "application_id STRING, patent_id STRING, patent_application_type STRING, "
        "filing_date STRING, series_code STRING, rule_47_flag STRING, feed_row BIGINT",
        ("patent_id", "filing_date", "feed_row"),
    ),
}


def read_feed(
    spark: SparkSession,
    feed_dir: str,
    name: str,
    tokens: Sequence[str] = NULL_TOKENS,
    columns: Sequence[str] | None = None,
    raw_filter: Column | None = None,
) -> DataFrame:
    """Read feed ``name`` from ``feed_dir``: chosen columns, null-token rule applied.

    ``columns=None`` takes the columns the cleaning job uses; pass ``()`` for
    every column. Selecting before anything else lets the Parquet scan read
    only those columns. ``raw_filter`` is a condition on the raw values,
    applied before the null-token rule so that it reaches the Parquet reader
    as a pushed filter.
    """
    feed = FEEDS[name]
    df = spark.read.schema(feed.schema_ddl).parquet(feed.path(feed_dir))
    if raw_filter is not None:
        df = df.where(raw_filter)
    cols = feed.columns if columns is None else tuple(columns)
    if cols:
        df = df.select(*cols)
    return apply_null_tokens(df, tokens)


def read_feed_tsv(
    spark: SparkSession,
    path: str,
    columns: Sequence[str] | None,
    tokens: Sequence[str] = NULL_TOKENS,
    order: str | None = None,
) -> DataFrame:
    """Read a headed tab-separated feed, a file or a folder of files, all values as text.

    Columns are picked by header name (``None`` keeps every column). Double
    quotes enclose fields holding a tab, line break or quote, with inner quotes
    doubled; backslashes are plain text. Files are read in splits of any size,
    also where quoted fields hold line breaks. ``order``, unless the header has
    it, adds a column that numbers the records in file order from 0.
    """
    header, records = read_records(spark, path, order)
    names = next(csv.reader([header], delimiter="\t"))
    schema = StructType([StructField(name, StringType()) for name in names])
    options = {"sep": "\t", "quote": '"', "escape": '"', "multiLine": "true", "mode": "FAILFAST", "maxCharsPerColumn": "-1"}
    parsed = records.withColumn("record", F.from_csv("record", schema.toDDL(), options))
    df = parsed.select("record.*", *([order] if order and order not in names else []))
    if columns is not None:
        df = df.select(*columns)
    return apply_null_tokens(df, tokens)


#: Bulk downloads call some files by a longer name.
DOWNLOAD_SUFFIXES = (".tsv", "_disambiguated.tsv")


def _download_path(spark: SparkSession, folder: str, table: str) -> str:
    """The file of ``table`` in ``folder``, under whichever of its names is there."""
    paths = [f"{folder.rstrip('/')}/{table}{suffix}" for suffix in DOWNLOAD_SUFFIXES]
    for path in paths:
        if exists(spark, path):
            return path
    raise FileNotFoundError(f"none of {', '.join(paths)} exists")


def convert_tsv_feeds(
    spark: SparkSession,
    tsv_dir: str,
    feed_dir: str,
    file_names: dict[str, str] | None = None,
    names: Sequence[str] | None = None,
) -> dict[str, str]:
    """Convert headed TSV feeds into the Parquet feed folder the jobs read.

    Each feed ``<table>.tsv`` or ``<table>_disambiguated.tsv`` (or the file
    named in ``file_names``, keyed by feed name) is read by header name, every value as text, and written to
    ``<feed_dir>/<table>.parquet`` with the feed's column types (``try_cast``,
    so an unreadable number becomes NULL rather than failing the job).
    Missing-value tokens are kept as written; the cleaning jobs apply them.
    Columns absent from a file are absent from its Parquet dataset and read
    back as NULL, but for ``feed_row``, which then numbers the records in file
    order. Returns feed name -> written path.
    """
    file_names = file_names or {}
    written = {}
    for name in names or tuple(FEEDS):
        feed = FEEDS[name]
        named = file_names.get(name)
        src = f"{tsv_dir.rstrip('/')}/{named}" if named else _download_path(spark, tsv_dir, feed.table)
        order = "feed_row" if "feed_row" in feed.schema.names else None
        raw = read_feed_tsv(spark, src, None, tokens=(), order=order)
        typed = [
            F.col(f.name).try_cast(f.dataType).alias(f.name)
            for f in feed.schema.fields
            if f.name in raw.columns
        ]
        dst = feed.path(feed_dir)
        raw.select(*typed).write.mode("overwrite").parquet(dst)
        written[name] = dst
    return written
