"""The distributed ranking equals plain window functions over all groups."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from grantline.operators import ranking


def brute_force(df):
    by_count = Window.orderBy(F.col("patent_count").desc())
    total = Window.orderBy(F.col("patent_count").desc(), F.col("inventor_id").asc_nulls_first())
    return df.select(
        "inventor_id",
        F.rank().over(by_count).cast("long").alias("rank"),
        F.dense_rank().over(by_count).cast("long").alias("dense_rank"),
        F.ntile(10).over(total).cast("long").alias("decile"),
        "name",
        "patent_count",
    )


def groups(spark, n, seed, prefix_heavy=False, shared_prefix=""):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        ident = shared_prefix + (f"aaaa{i:05d}" if prefix_heavy and i % 2 else f"{rnd.getrandbits(32):08x}-{i}")
        rows.append((ident, f"name {i}", rnd.choice([1, 1, 1, 2, 2, 3, 5, 8, 13])))
    rows.append((None, None, 2))
    return spark.createDataFrame(rows, "inventor_id string, name string, patent_count long")


@pytest.mark.parametrize("n,seed,heavy", [(0, 1, False), (6, 2, False), (22, 3, False), (499, 4, True), (1998, 5, False)])
def test_full_ranking_matches_windows(spark, n, seed, heavy):
    df = groups(spark, n, seed, heavy)
    got = sorted(map(tuple, ranking.inventor_ranking_full(df, prefix_chars=2).collect()), key=repr)
    want = sorted(map(tuple, brute_force(df).collect()), key=repr)
    assert got == want


def test_full_ranking_with_shared_id_prefix(spark):
    df = groups(spark, 700, 9, shared_prefix="inventor-0000-")
    got = sorted(map(tuple, ranking.inventor_ranking_full(df, prefix_chars=2).collect()), key=repr)
    want = sorted(map(tuple, brute_force(df).collect()), key=repr)
    assert got == want


@pytest.mark.parametrize("n", [0, 6, 22, 499])
def test_top_ranking_matches_windows(spark, n):
    df = groups(spark, n, n + 11)
    got = [tuple(r) for r in ranking.inventor_ranking(df, 20).collect()]
    total = Window.orderBy(F.col("patent_count").desc(), F.col("inventor_id").asc_nulls_first())
    want = [
        tuple(r)
        for r in brute_force(df)
        .withColumn("pos", F.row_number().over(total))
        .where("pos <= 20")
        .orderBy("pos")
        .select("rank", "dense_rank", "decile", "name", "patent_count")
        .collect()
    ]
    assert got == want


@pytest.mark.parametrize("total", [1, 7, 10, 23, 1999])
def test_ntile_formula(spark, total):
    df = spark.range(1, total + 1).select(F.col("id").alias("pos"))
    got = [r[0] for r in df.select(ranking.ntile_of(F.col("pos"), F.lit(total))).orderBy("pos").collect()]
    q, r = divmod(total, 10)
    want = []
    for bucket in range(1, 11):
        want += [bucket] * (q + 1 if bucket <= r else q)
    assert got == want
