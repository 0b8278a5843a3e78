"""Joins whose large side may hold a third of its rows under one key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_salted(rows: DataFrame, facts: DataFrame, on: str, spread: str, parts: int = 32) -> DataFrame:
    """Inner join of ``rows`` with ``facts``, which has one row per ``on``.

    ``facts`` is repeated ``parts`` times and each row picks one copy by the
    hash of ``spread``, so a hot key is dealt to that many tasks. An aggregate
    by ``on`` that follows then combines within each task before its shuffle.
    """
    dealt = rows.withColumn("_part", F.pmod(F.xxhash64(spread), F.lit(parts)).cast("int"))
    copies = facts.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    return dealt.join(copies, [on, "_part"]).drop("_part")
