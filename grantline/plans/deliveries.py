"""Cleaned tables that are kept up to date delivery by delivery.

A store folder holds the six cleaned tables, cut into buckets of neighbouring
grant numbers. A delivery (any part of the raw feeds) is merged into the
buckets it touches; all others stay as they are, and no earlier delivery is
read again. Rows whose grant has not arrived wait in the same buckets.

Every delivery writes new folders and then adds one file to the store's
ledger, which says where each bucket now lies. That file is the switch: readers
see all of a delivery or nothing, and a run that stops before it can simply be
started again. One run at a time may write to a store. Folders that no bucket
lies in any more, or that a stopped run left, are listed by
:func:`unused_folders` for whoever cleans up.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from grantline.functions.nulls import NULL_TOKENS
from grantline.operators import clean
from grantline.plans.jobs import TABLE_COLUMNS, run_concurrently
from grantline.sources.feeds import FEEDS, read_feed
from grantline.sources.tables import publish_table
from grantline.sources.workspace import exists

#: Grants whose numbers differ in their last digits only share a bucket, so a weekly release touches few.
LAST_DIGITS = 6
BUCKETS = 4096
#: One row per delivery: which buckets of each table it touched, and which of them hold rows in its folder.
LEDGER = "delivery string, version int, folder string, parts array<struct<name:string,touched:array<int>,filled:array<int>>>"
#: Where a row of a stored table lies; ``waiting`` is 1 until its grant arrives.
PLACE = "folder string, bucket int, waiting int"


def bucket_of(table: str) -> Column:
    """The bucket of a row by its grant number; places, which are few, share one."""
    if table == "locations":
        return F.lit(0)
    key = F.col("patent_id")
    return (F.crc32(F.regexp_replace(F.coalesce(key, F.lit("")), f".{{1,{LAST_DIGITS}}}$", "").cast("binary")) % BUCKETS).cast("int")


@dataclass
class Ledger:
    """The deliveries applied to a store, and the folder of every filled bucket of each table."""

    deliveries: list[str] = field(default_factory=list)
    places: dict[str, dict[int, str]] = field(default_factory=lambda: {name: {} for name in TABLE_COLUMNS})


def read_ledger(spark: SparkSession, store: str) -> Ledger:
    """What the store holds now. It has one small file per delivery."""
    ledger = Ledger()
    if exists(spark, f"{store}/ledger"):
        for row in sorted(spark.read.schema(LEDGER).json(f"{store}/ledger").collect(), key=lambda r: r.version):
            ledger.deliveries.append(row.delivery)
            for part in row.parts:
                places = ledger.places[part.name]
                for bucket in part.touched:
                    places.pop(bucket, None)
                places.update(dict.fromkeys(part.filled, row.folder))
    return ledger


def _schema(name: str) -> str:
    kinds = {"year": "int", "feed_row": "long"}
    columns = (*TABLE_COLUMNS[name], *(["feed_row"] if name == "applications" else []))
    return ", ".join(f"{column} {kinds.get(column, 'string')}" for column in columns)


def _read(spark: SparkSession, store: str, name: str, places: Mapping[int, str]) -> DataFrame:
    """The rows of these buckets, those that wait included."""
    if not places:
        return spark.createDataFrame([], f"{_schema(name)}, {PLACE}")
    paths = [f"{store}/{name}/folder={folder}/bucket={bucket}" for bucket, folder in sorted(places.items())]
    return spark.read.schema(f"{_schema(name)}, {PLACE}").option("basePath", f"{store}/{name}").parquet(*paths)


def stored_table(spark: SparkSession, store: str, name: str) -> DataFrame:
    """One of the six cleaned tables as of the last delivery."""
    rows = _read(spark, store, name, read_ledger(spark, store).places[name])
    return rows.where("waiting = 0").select(*TABLE_COLUMNS[name])


def publish_stored_tables(spark: SparkSession, store: str) -> None:
    """Make the six tables of ``store`` queryable by name."""
    for name in TABLE_COLUMNS:
        publish_table(spark, name, stored_table(spark, store, name))


def read_delivery(spark: SparkSession, feed_dir: str) -> dict[str, DataFrame]:
    """The raw feeds that lie in ``feed_dir``; a delivery need not have all."""
    return {name: read_feed(spark, feed_dir, name) for name, feed in FEEDS.items() if exists(spark, feed.path(feed_dir))}


def _cleaned(feeds: Mapping[str, DataFrame], first_year: int, first_filing_year: int) -> dict[str, DataFrame]:
    """The delivery's rows in the shape of the stored tables, whether their grant is known or not."""
    steps = {
        "patents": ("patents", lambda raw: clean.clean_patents(raw, first_year)),
        "inventors": ("inventors", lambda raw: clean.inventor_names(raw, NULL_TOKENS)),
        "companies": ("assignees", clean.organisations),
        "applications": ("applications", lambda raw: clean.readable_filing(raw, first_filing_year).select("patent_id", "filing_date", "feed_row")),
        "locations": ("locations", clean.clean_locations),
    }
    return {name: step(feeds[feed]) for name, (feed, step) in steps.items() if feed in feeds}


def apply_delivery(
    spark: SparkSession,
    store: str,
    name: str,
    feeds: Mapping[str, DataFrame],
    first_year: int = clean.FIRST_GRANT_YEAR,
    first_filing_year: int = clean.FIRST_FILING_YEAR,
) -> bool:
    """Merge the raw feeds of the delivery ``name`` into ``store``; False if it was applied before.

    ``feeds`` maps feed names to rows that had the null-token rule applied (see
    :func:`read_delivery`). After any number of deliveries, in any order, the
    tables hold what the cleaning job gives for all their rows together.
    """
    store = store.rstrip("/")
    ledger = read_ledger(spark, store)
    if name in ledger.deliveries:
        return False
    new = _cleaned(feeds, first_year, first_filing_year)
    folder = f"{len(ledger.deliveries):06d}-{uuid.uuid4().hex}"

    by_grant = {
        row.bucket
        for table, rows in new.items() if table != "locations"
        for row in rows.select(bucket_of(table).alias("bucket")).distinct().collect()
    }
    touched = dict.fromkeys(TABLE_COLUMNS, sorted(by_grant)) | {"locations": [0] if "locations" in new else []}

    def merged(table: str) -> DataFrame:
        """All rows of the touched buckets, those of the delivery included."""
        places = {b: at for b, at in ledger.places[table].items() if b in touched[table]}
        old = _read(spark, store, table, places).drop("folder", "bucket", "waiting")
        return old.unionByName(new[table].select(old.columns)) if table in new else old

    def write(table: str, rows: DataFrame) -> DataFrame:
        """Store the touched buckets of a table anew and read them back."""
        if "waiting" not in rows.columns:
            rows = rows.withColumn("waiting", F.lit(0))
        path = f"{store}/{table}/folder={folder}"
        placed = rows.withColumn("bucket", bucket_of(table)).repartition("bucket")
        placed.write.partitionBy("bucket", "waiting").parquet(path)
        return spark.read.schema(f"{_schema(table)}, bucket int, waiting int").parquet(path)

    written = {"patents": write("patents", merged("patents"))}
    grants = clean.in_scope_ids(written["patents"]).withColumn("waiting", F.lit(0))

    def write_child(table: str, rows: DataFrame) -> DataFrame:
        known = rows.where("patent_id IS NOT NULL").join(grants, "patent_id", "left")
        return write(table, known.withColumn("waiting", F.coalesce("waiting", F.lit(1))))

    tasks = {
        "inventors": lambda: write_child("inventors", merged("inventors").distinct()),
        "companies": lambda: write_child("companies", merged("companies").distinct()),
        "applications": lambda: write_child("applications", clean.first_filings(merged("applications"))),
        "locations": lambda: write("locations", merged("locations").distinct()),
    }
    written |= zip(tasks, run_concurrently(list(tasks.values())))
    links = clean.build_relationships(*(written[table].where("waiting = 0") for table in ("inventors", "companies")))
    written["relationships"] = write("relationships", links)
    parts = [
        (table, touched[table], sorted(row.bucket for row in df.select("bucket").distinct().collect()))
        for table, df in written.items()
    ]
    _switch(spark, store, (name, len(ledger.deliveries), folder, parts))
    return True


def _switch(spark: SparkSession, store: str, entry: tuple) -> None:
    """Make a written delivery the store's current state: one file appears, whole or not at all."""
    spark.createDataFrame([entry], LEDGER).coalesce(1).write.mode("append").json(f"{store}/ledger")


def unused_folders(spark: SparkSession, store: str) -> list[str]:
    """Bucket folders of ``store`` that its tables no longer need."""
    ledger = read_ledger(spark, store)
    hadoop, conf = spark.sparkContext._jvm.org.apache.hadoop.fs, spark.sparkContext._jsc.hadoopConfiguration()
    out = []
    for table, places in ledger.places.items():
        pattern = hadoop.Path(f"{store}/{table}/folder=*/bucket=*")
        for status in pattern.getFileSystem(conf).globStatus(pattern) or []:
            path = status.getPath()
            folder, bucket = path.getParent().getName().partition("=")[2], int(path.getName().partition("=")[2])
            if places.get(bucket) != folder:
                out.append(path.toString())
    return out
