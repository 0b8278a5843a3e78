"""The operators applied to the tables of a data folder.

Every function takes ``(spark, data_dir)``, reads the Parquet datasets it needs
from that folder whole, and returns the operator's result for every row.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantline.llm.licenses import scan_licenses
from grantline.llm.mixing import mix_sources
from grantline.llm.pages import extract_pages
from grantline.llm.pieces import checked_pieces
from grantline.llm.quality import quality_verdicts
from grantline.llm.secrets import scan_secrets
from grantline.llm.simhash import simhash_groups
from grantline.llm.token_files import read_token_files, write_token_files
from grantline.llm.toxicity import score_toxicity
from grantline.llm.vectors import vector_links
from grantline.llm.warc import archived_pages
from grantline.sources.workspace import work_path


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words taken of each document by a mix whose sources weigh 3, 1, 2 in turn."""
    return mix_sources(_table(spark, data_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of each document."""
    return simhash_groups(_table(spark, data_dir, "documents"))


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, base rules and outlier verdict of each document."""
    return quality_verdicts(_table(spark, data_dir, "documents"))


def with_pieces(docs: DataFrame) -> DataFrame:
    """Sampled piece ids of each document, their number, and whether they decode to the same text."""
    encoded = docs.select("doc_id", checked_pieces(F.col("doc_id"), F.col("text")).alias("found"))
    return encoded.select("doc_id", "found.pieces", F.coalesce(F.array_size("found.pieces"), F.lit(0)).alias("n_pieces"), "found.lossless")


def sampled_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """:func:`with_pieces` of all documents."""
    return with_pieces(_table(spark, data_dir, "documents"))


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every secret candidate of the documents with its score."""
    return scan_secrets(_table(spark, data_dir, "documents"))


def embedding_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and near-duplicate component of every vector."""
    return vector_links(_table(spark, data_dir, "embeddings"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from two thirds of the labels by a hash of the document id."""
    docs = _table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    labels = _table(spark, data_dir, "labels").where(~held_out).select("doc_id", F.col("toxic").alias("label"))
    scored = score_toxicity(docs, labels)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted", "segments")


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place, length and checksum of every document's token ids, read back from newly written token files."""
    folder = work_path(spark, "token_files", uuid.uuid4().hex)
    write_token_files(_table(spark, data_dir, "documents"), folder)
    return read_token_files(spark, folder).select("doc_id", "start", "n_tokens", "ids_crc32")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    return extract_pages(_table(spark, data_dir, "pages"))


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """License notices in the documents."""
    return scan_licenses(_table(spark, data_dir, "documents"))


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's record in newly written web archives, read back."""
    return archived_pages(_table(spark, data_dir, "pages"), work_path(spark, "page_archives", uuid.uuid4().hex))
