"""Incremental cleaning and totals with Structured Streaming.

Feed files arriving in a folder are read as a stream. Every job writes through
a checkpointed sink, so a job stopped at any point and started again from the
same checkpoint neither loses nor repeats input rows:

* cleaned rows go to a Parquet file sink, whose commit log makes appends
  exactly-once;
* running counts go through ``foreachBatch`` into a table partitioned by the
  grouping key, replacing only the partitions a batch touched (dynamic
  partition overwrite), which is idempotent when a batch is replayed.

Deduplication and stream-stream joins keep state for every key seen, because
rows may arrive in any order and late rows have no time bound. On a large
cluster run these jobs with the RocksDB state store provider
(``spark.sql.streaming.stateStore.providerClass``) so state lives on local
disk and in checkpoints rather than in executor memory.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from grantline.functions.nulls import NULL_TOKENS, apply_null_tokens
from grantline.operators import clean
from grantline.operators.rows import side_by_side
from grantline.sources.feeds import FEEDS
from grantline.sources.workspace import reliable_checkpoint, work_path


def read_feed_stream(
    spark: SparkSession,
    source: str,
    name: str,
    tokens: Sequence[str] = NULL_TOKENS,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the Parquet files of feed ``name`` arriving at ``source``.

    The feed's fixed schema is used, columns are chosen by name and the
    null-token rule is applied, as in the batch reader.
    """
    # by default, files a week older than the newest one seen would be skipped without a word
    reader = spark.readStream.schema(FEEDS[name].schema_ddl).option("maxFileAge", "36500d")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    folder, file_name = _split_source(spark, source)
    if file_name is not None:
        reader = reader.option("pathGlobFilter", file_name)
    return apply_null_tokens(reader.parquet(folder).select(*FEEDS[name].columns), tokens)


def _split_source(spark: SparkSession, source: str) -> tuple[str, str | None]:
    """A file stream watches a folder: for a single feed file, watch its folder
    and only files of that name."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(source)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.getFileStatus(path).isDirectory():
        return source, None
    return path.getParent().toString(), path.getName()


def _run(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def start_clean_patents(
    spark: SparkSession,
    source: str,
    table: str,
    checkpoint: str,
    first_year: int = clean.FIRST_GRANT_YEAR,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Append cleaned grants of newly arrived feed files to ``table``."""
    raw = read_feed_stream(spark, source, "patents", max_files_per_trigger=max_files_per_trigger)
    writer = (
        clean.clean_patents(raw, first_year)
        .writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(table)


def start_clean_inventors(
    spark: SparkSession,
    source: str,
    patents: DataFrame,
    table: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Append new distinct cleaned inventor rows, scoped by a fixed patents table.

    ``patents`` needs only a ``patent_id`` column; pass a stored snapshot (for
    example checkpointed distinct ids), since it is joined in every batch.

    A row equal to one already emitted, in this or any earlier batch, is not
    emitted again: the deduplication state remembers every row written.
    """
    raw = read_feed_stream(spark, source, "inventors", max_files_per_trigger=max_files_per_trigger)
    named = clean.named_inventor_rows(raw, patents).dropDuplicates(list(clean.INVENTOR_COLUMNS))
    writer = (
        named.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(table)


def _replace_touched_years(table: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        (
            batch.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("year")
            .parquet(table)
        )

    return write


def start_yearly_trends(
    spark: SparkSession,
    source: str,
    table: str,
    checkpoint: str,
    first_year: int = clean.FIRST_GRANT_YEAR,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Keep ``table`` (partitioned by year) holding grant rows per year.

    Each batch carries the new running counts of the years it touched and
    replaces just those year partitions.
    """
    raw = read_feed_stream(spark, source, "patents", max_files_per_trigger=max_files_per_trigger)
    counts = (
        clean.clean_patents(raw, first_year)
        .groupBy("year")
        .agg(F.count(F.lit(1)).alias("patents_granted"))
    )
    writer = (
        counts.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_replace_touched_years(table))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def start_distinct_linked_ids(
    spark: SparkSession,
    child: DataFrame,
    id_column: str,
    patents_source: str,
    table: str,
    checkpoint: str,
    first_year: int = clean.FIRST_GRANT_YEAR,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Append each non-NULL ``id_column`` value once, as soon as it is linked to an in-scope grant.

    A stream-stream inner join pairs child rows with grant rows whichever
    arrives first; the deduplication after it emits each id once. Grant ids
    and (grant, id) pairs are deduplicated before the join, so repeated rows
    of one grant neither grow the join state nor multiply its output.
    """
    grants = (
        clean.clean_patents(
            read_feed_stream(spark, patents_source, "patents", max_files_per_trigger=max_files_per_trigger),
            first_year,
        )
        .select(F.col("patent_id").alias("grant_id"))
        .dropDuplicates(["grant_id"])
    )
    pairs = (
        child.where(F.col(id_column).isNotNull() & F.col("patent_id").isNotNull())
        .select("patent_id", id_column)
        .dropDuplicates(["patent_id", id_column])
    )
    linked = (
        pairs.join(grants, F.col("patent_id") == F.col("grant_id"), "inner")
        .select(id_column)
        .dropDuplicates([id_column])
    )
    writer = (
        linked.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(table)


# Bumped whenever a stream's plan changes: a checkpoint only resumes the plan
# that wrote it, so a changed job starts in a new folder.
STREAM_PLAN_VERSION = 2


def _stream_dir(spark: SparkSession, job: str, data_dir: str) -> str:
    tag = hashlib.sha1(data_dir.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return work_path(spark, job, f"v{STREAM_PLAN_VERSION}", tag)


def stream_clean_patents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the grant-cleaning stream over the grant feed; return the cleaned table."""
    base = _stream_dir(spark, "stream_clean_patents", data_dir)
    _run(start_clean_patents(spark, FEEDS["patents"].path(data_dir), f"{base}/patents", f"{base}/_checkpoint"))
    return spark.read.parquet(f"{base}/patents").select(*clean.PATENT_COLUMNS)


def stream_clean_inventors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the inventor-cleaning stream scoped by the cleaned grants; return its table."""
    from grantline.plans.cleaned import Cleaned

    base = _stream_dir(spark, "stream_clean_inventors", data_dir)
    # The grant table is fixed for the run: snapshot its distinct ids once, so
    # each micro-batch joins against stored ids instead of re-reading the feed.
    patents = reliable_checkpoint(clean.in_scope_ids(Cleaned(spark, data_dir).patents))
    _run(
        start_clean_inventors(
            spark, FEEDS["inventors"].path(data_dir), patents, f"{base}/inventors", f"{base}/_checkpoint"
        )
    )
    return spark.read.parquet(f"{base}/inventors").select(*clean.INVENTOR_COLUMNS)


def stream_yearly_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the per-year count stream; return the count table in year order."""
    base = _stream_dir(spark, "stream_yearly_trends", data_dir)
    _run(start_yearly_trends(spark, FEEDS["patents"].path(data_dir), f"{base}/yearly", f"{base}/_checkpoint"))
    table = spark.read.schema("patents_granted long, year int").parquet(f"{base}/yearly")
    return table.select(F.col("year").cast("int"), F.col("patents_granted").cast("long")).orderBy("year")


def stream_summary_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the three totals streams; return the headline totals from their tables."""
    base = _stream_dir(spark, "stream_summary_totals", data_dir)
    patents_src = FEEDS["patents"].path(data_dir)
    inventors = read_feed_stream(spark, FEEDS["inventors"].path(data_dir), "inventors")
    owners = read_feed_stream(spark, FEEDS["assignees"].path(data_dir), "assignees").where(
        F.col("disambig_assignee_organization").isNotNull()
    )
    # The three streams are independent; they run side by side.
    running = [
        start_clean_patents(spark, patents_src, f"{base}/patents", f"{base}/_checkpoint_patents"),
        start_distinct_linked_ids(
            spark, inventors, "inventor_id", patents_src, f"{base}/inventor_ids", f"{base}/_checkpoint_inventors"
        ),
        start_distinct_linked_ids(
            spark, owners, "assignee_id", patents_src, f"{base}/company_ids", f"{base}/_checkpoint_companies"
        ),
    ]
    try:
        for query in running:
            _run(query)
    finally:  # if one fails, the others must not run on
        for query in running:
            query.stop()
    p = spark.read.parquet(f"{base}/patents").agg(F.count(F.lit(1)).alias("total_patents"))
    i = spark.read.parquet(f"{base}/inventor_ids").agg(F.count(F.lit(1)).alias("total_inventors"))
    c = spark.read.parquet(f"{base}/company_ids").agg(F.count(F.lit(1)).alias("total_companies"))
    return side_by_side(p, i, c)


__all__ = [
    "read_feed_stream",
    "start_clean_patents",
    "start_clean_inventors",
    "start_yearly_trends",
    "start_distinct_linked_ids",
    "stream_clean_patents",
    "stream_clean_inventors",
    "stream_yearly_trends",
    "stream_summary_totals",
]
