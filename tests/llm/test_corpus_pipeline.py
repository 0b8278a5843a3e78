"""Stages of the corpus pipeline on made-up documents without an id or with that of another."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

import corpus_pipeline as stages


WORDS = ["".join(random.Random(i).choices("abcdefghilmnoprstu", k=2 + i % 8)) for i in range(3000)]
TEXTS = [" ".join(random.Random(i).choices(WORDS, k=200)) for i in range(5)]
ROWS = [*zip((None, None, 7, 7, 8), TEXTS), (8, TEXTS[4]), (None, TEXTS[4])]


def _docs(spark, rows):
    return spark.createDataFrame([(i, t, "en", "a", len(t)) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long").coalesce(1)


def test_one_row_of_each_group_stays(spark):
    kept = stages.near_duplicates(spark, _docs(spark, ROWS), "").collect()
    assert sorted((r.doc_id or 0, r.text) for r in kept) == sorted((i or 0, t) for i, t in ROWS[:5])


def _contents(rows):
    return sorted((r.doc_id or 0, r.text, r.source) for r in rows)


def test_same_mix_in_any_order_of_rows(spark):
    rows = [(i % 70 if i % 9 else None, " ".join(random.Random(i).choices(WORDS, k=5 + i % 40))) for i in range(160)]
    docs = _docs(spark, rows + rows[:3]).withColumn("source", F.col("doc_id") % 3).withColumn("row", F.lit("clash"))
    mixed = stages.source_mix(spark, docs, "")
    assert mixed.columns == docs.columns
    assert _contents(mixed.collect()) == _contents(stages.source_mix(spark, docs.repartition(7), "").collect())
    size = lambda found: sum(len(r.text.split()) for r in found)
    assert 1.4 * size(docs.collect()) < size(mixed.collect()) <= 1.5 * size(docs.collect())


def test_secrets_go_and_clean_documents_stay(spark):
    chosen = random.Random(2)
    # made up for the test: random tokens that are no real keys
    keys = ["".join(chosen.choices("0123456789abcdef", k=40)) for _ in range(30)]
    rows = [(i, f"{TEXTS[i % 5]} api_token = {key} end") for i, key in enumerate(keys)] + [(None, TEXTS[0]), (3, TEXTS[1]), (5, None)]
    found = stages.secrets(spark, _docs(spark, [(i, t) for i, t in rows if t]).unionByName(_docs(spark, [(5, "")])), "").collect()
    assert len(found) == len(rows)
    assert not [r for r in found if any(key in r.text for key in keys)]
    assert all(r.n_chars == len(r.text) for r in found)
    assert {(r.doc_id, r.text) for r in found} >= {(None, TEXTS[0]), (3, TEXTS[1])}


def test_short_documents_go(spark):
    long = [(i if i % 2 else None, " ".join(random.Random(i).choices(WORDS, k=120))) for i in range(40)]
    kept = stages.quality_rules(spark, _docs(spark, [*long, (100, "too short"), (None, "")]), "").collect()
    assert {r.text for r in kept} <= {t for _, t in long} and len(kept) >= 30


def test_run_writes_every_stage(spark, tmp_path):
    texts = [" ".join(random.Random(i).choices(WORDS, k=150)) for i in range(60)]
    _docs(spark, list(enumerate(texts))).write.parquet(str(tmp_path / "documents.parquet"))
    pieces = stages.run(spark, str(tmp_path)).collect()
    assert pieces and all(r.lossless and r.n_pieces for r in pieces)
