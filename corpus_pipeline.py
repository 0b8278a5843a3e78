"""From raw documents to training pieces, one stage after another.

Each stage takes all that the one before kept and, but for the last, returns
the columns of ``documents``. Stages are written as Parquet and read again, so
a run that loses executors repeats no finished stage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantline.llm.mixing import mix_sources
from grantline.llm.quality import quality_verdicts
from grantline.llm.queries import with_pieces
from grantline.llm.secrets import redact_secrets, scan_secrets
from grantline.llm.simhash import simhash_groups
from grantline.sources.workspace import reliable_checkpoint, work_path


def _numbered(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``docs`` as ``row``, a stored number, and ``doc``, the whole row; and ``docs`` with that number as ``doc_id``.

    Operators run on the second, so that rows without an id or with that of
    another row are told apart.
    """
    rows = reliable_checkpoint(docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc")))
    return rows, rows.select(*(F.col("row").alias(c) if c == "doc_id" else F.col("doc")[c].alias(c) for c in docs.columns))


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the base rules and are no outliers of their language and source."""
    rows, keyed = _numbered(docs)
    kept = quality_verdicts(keyed).where("kept").select(F.col("doc_id").alias("row"))
    return rows.join(kept, "row", "left_semi").select("doc.*")


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates: that with the smallest id, one without an id only if none has any."""
    rows, keyed = _numbered(docs)
    groups = simhash_groups(keyed).select(F.col("doc_id").alias("row"), "component_id")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row"))["row"].alias("row")
    kept = rows.select("row", "doc.doc_id").join(groups, "row").groupBy("component_id").agg(first).select("row")
    return rows.join(kept, "row", "left_semi").select("doc.*")


def secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with secrets replaced by a mark and ``n_chars`` brought up to date."""
    rows, keyed = _numbered(docs)
    findings = reliable_checkpoint(scan_secrets(keyed).withColumnRenamed("doc_id", "row"))
    clean = redact_secrets(rows.select("row", "doc", "doc.text"), findings, "row")
    new = {"text": F.col("text"), "n_chars": F.length("text").cast(docs.schema["n_chars"].dataType)}
    return clean.select(*(new.get(c, F.col("doc")[c]).alias(c) for c in docs.columns))


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix takes them: a document taken twice is there twice.

    Ids and texts alone decide, so the same documents in another order or
    other files give the same mix.
    """
    rows, _ = _numbered(docs)
    sized = rows.select("row", "doc.text", "doc.source", F.xxhash64("doc.doc_id", "doc.text").alias("draw"))
    taken = mix_sources(sized, "row", draw="draw").where("taken > 0").select("row", F.expr("taken div size").cast("int").alias("times"))
    return rows.join(taken, "row").withColumn("turn", F.explode(F.sequence(F.lit(1), "times"))).select("doc.*")


def piece_encoding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sampled piece ids of every document."""
    return with_pieces(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("SimHash near-dedup", near_duplicates),
    ("secret scans", secrets),
    ("mixing sources to target weights", source_mix),
    ("SentencePiece encoding and decoding", piece_encoding),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The last stage's result for the ``documents`` of ``sf_dir``; stages lie in a new folder of the shared work folder."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    folder = work_path(spark, "corpus_pipeline", uuid.uuid4().hex)
    for number, (_, stage) in enumerate(STAGES, 1):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
