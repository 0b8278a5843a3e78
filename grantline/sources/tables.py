"""Publishing cleaned tables and laying them out for fast lookups.

A declared index in a relational store becomes a storage layout here:

* by year - the patents table is partitioned by ``year``, so a year lookup
  reads one directory;
* by key - other tables are split into hash buckets of the lookup key (one
  directory per bucket) and sorted by the key inside each file, so a lookup
  reads one bucket and skips row groups by their min/max statistics.

Rows of a hot key (one place may hold a tenth of all inventor rows) are
spread over several write tasks by a deterministic salt, so no single task
writes a whole hot bucket.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

BUCKET_COLUMN = "lookup_bucket"
#: What a layout says about itself, in a folder inside it that readers of the table pass over.
LAYOUT = "_layout"
LAYOUT_SCHEMA = "table_schema string, buckets int"


def publish_table(spark: SparkSession, name: str, df: DataFrame) -> DataFrame:
    """Make ``df`` queryable as ``name`` in SQL, replacing any earlier table."""
    df.createOrReplaceTempView(name)
    return spark.table(name)


def sql_over_tables(spark: SparkSession, text: str, **params) -> DataFrame:
    """Run Spark SQL over the published tables with named parameters.

    ``sql_over_tables(spark, "SELECT ... LIMIT :n", n=10)`` binds ``:n`` as a
    typed literal, so values never become part of the SQL text.
    """
    return spark.sql(text, args=params) if params else spark.sql(text)


def _bucket_of(key: Column, buckets: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(buckets))


def write_lookup_layout(
    df: DataFrame,
    path: str,
    key: str,
    buckets: int = 64,
    salts: int | None = None,
    by_value: bool = False,
) -> None:
    """Replace ``path`` with ``df`` stored for lookups on ``key``.

    ``by_value`` partitions by the key's own values (right for a low-cardinality
    key such as ``year``), each written by up to ``salts`` tasks (by default
    one per 64 shuffle partitions, at least 8). Otherwise rows go to
    ``buckets`` hash buckets, dealt to the files by ranges of the key: the rows
    of an ordinary key lie in one file, those of a hot key span several. The
    schema and number of buckets are stored with the table.
    """
    row_hash = F.xxhash64(*[F.col(c) for c in df.columns])
    if by_value:
        partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
        salt = F.pmod(row_hash, F.lit(salts or max(8, partitions // 64)))
        part, out = key, df.repartition(F.col(key), salt).sortWithinPartitions(key)
    else:
        part = BUCKET_COLUMN
        out = df.withColumn(part, _bucket_of(F.col(key), buckets)).repartitionByRange(part, key, row_hash)
        out = out.sortWithinPartitions(part, key)
    out.write.mode("overwrite").partitionBy(part).parquet(path)
    about = df.sparkSession.createDataFrame([(out.schema.json(), buckets)], LAYOUT_SCHEMA)
    about.coalesce(1).write.mode("overwrite").json(f"{path}/{LAYOUT}")


def read_lookup_layout(spark: SparkSession, path: str) -> tuple[DataFrame, int]:
    """All rows of a stored layout, with its bucket column, and its number of buckets."""
    about = spark.read.schema(LAYOUT_SCHEMA).json(f"{path}/{LAYOUT}").first()
    return spark.read.schema(StructType.fromJson(json.loads(about.table_schema))).parquet(path), about.buckets


def lookup(spark: SparkSession, path: str, key: str, value, by_value: bool = False) -> DataFrame:
    """Rows of a layout written by :func:`write_lookup_layout` with ``key == value``.

    The bucket (or partition) filter prunes directories before any file is
    opened; the key filter is pushed into the Parquet reader.
    """
    df, buckets = read_lookup_layout(spark, path)
    if by_value:
        return df.where(F.col(key) == F.lit(value))
    hit = df.where((F.col(BUCKET_COLUMN) == _bucket_of(F.lit(value), buckets)) & (F.col(key) == F.lit(value)))
    return hit.drop(BUCKET_COLUMN)
