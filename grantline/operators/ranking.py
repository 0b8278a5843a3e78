"""Rank, dense rank and decile of every group, without a one-task window.

A plain ``RANK() OVER (ORDER BY count DESC)`` sends every row to one task. The
ranking here needs only small histograms:

* ``rank`` is 1 plus the number of groups with a larger count, and
  ``dense_rank`` is the position of the count among the distinct counts; both
  come from the histogram of counts, which has one row per distinct count.
* The position of a group in the total order (count descending, id ascending,
  NULL first) is the number of groups before its *block* plus its row number
  inside the block. A block is the groups of one count whose ids share the
  same first ``prefix_chars`` characters; id prefixes are monotone in the id
  order, so blocks are consecutive runs of the total order. Only the block
  window runs per group, and blocks split the large low-count bins into many
  small tasks.
* The decile cuts positions 1..N into 10 consecutive buckets whose sizes
  differ by at most one, the larger first (the rule of ``NTILE(10)``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from grantline.operators.analytics import PATENT_COUNT

RANK_COLUMNS = ("rank", "dense_rank", "decile")


def materialized(groups: DataFrame) -> DataFrame:
    """Write ``groups`` once to the checkpoint folder and read it from there.

    The ranking reads the groups several times (histograms and the ranked
    rows); without this each read would recompute the per-group counts from
    the raw feeds. The checkpoint folder is shared storage, so the result
    also survives the loss of an executor.
    """
    from grantline.sources.workspace import reliable_checkpoint

    return reliable_checkpoint(groups)


def ntile_of(position: Column, total: Column, buckets: int = 10) -> Column:
    """Bucket of 1-based ``position`` among ``total`` rows, as ``NTILE(buckets)``."""
    q = F.floor(total / F.lit(buckets))
    r = total - q * F.lit(buckets)
    big = r * (q + F.lit(1))
    first_part = F.floor((position - F.lit(1)) / (q + F.lit(1))) + F.lit(1)
    second_part = r + F.floor((position - F.lit(1) - big) / q) + F.lit(1)
    return F.when(position <= big, first_part).otherwise(second_part).cast("long")


def _count_levels(groups: DataFrame) -> DataFrame:
    """One row per distinct count: ``rank``, ``dense_rank`` and the total ``n_groups``.

    The input has one row per distinct count value (at most a few thousand),
    so the un-partitioned windows here run over a tiny table.
    """
    levels = groups.groupBy(PATENT_COUNT).agg(F.count(F.lit(1)).alias("n_at"))
    order = Window.orderBy(F.col(PATENT_COUNT).desc())
    before = Window.orderBy(F.col(PATENT_COUNT).desc()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    everything = Window.partitionBy()
    return levels.select(
        PATENT_COUNT,
        "n_at",
        (F.coalesce(F.sum("n_at").over(before), F.lit(0)) + F.lit(1)).cast("long").alias("rank"),
        F.row_number().over(order).cast("long").alias("dense_rank"),
        F.sum("n_at").over(everything).cast("long").alias("n_groups"),
    )


def _shared_prefix_length(groups: DataFrame, key: str) -> int:
    """Length of the common prefix of the smallest and largest non-NULL id."""
    ends = groups.agg(F.min(key).alias("lo"), F.max(key).alias("hi")).first()
    lo, hi = (ends["lo"], ends["hi"]) if ends is not None else (None, None)
    if lo is None or hi is None:
        return 0
    n = 0
    for a, b in zip(lo, hi):
        if a != b:
            break
        n += 1
    return n


def rank_groups(
    groups: DataFrame,
    key: str,
    buckets: int = 10,
    prefix_chars: int = 4,
) -> DataFrame:
    """Add ``position``, ``rank``, ``dense_rank`` and ``decile`` to every group.

    ``groups`` has one row per ``key`` value (NULL allowed once) and a
    ``patent_count`` column. Every id lies between the smallest and the
    largest id, so all ids share their common prefix; the block takes
    ``prefix_chars`` characters past it, which keeps blocks small even when
    all ids start alike (``inv-000...``). Finding that prefix reads two
    values.
    """
    shared = _shared_prefix_length(groups, key)
    # "0" for the NULL id, else "1" + prefix: ordering stays NULL first.
    head = F.substring(F.col(key), 1, shared + prefix_chars)
    block = F.coalesce(F.concat(F.lit("1"), head), F.lit("0"))
    keyed = groups.withColumn("block", block)
    levels = _count_levels(groups)
    blocks = keyed.groupBy(PATENT_COUNT, "block").agg(F.count(F.lit(1)).alias("n_block"))
    in_level = Window.partitionBy(PATENT_COUNT).orderBy("block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    block_start = (
        blocks.join(levels, on=PATENT_COUNT)
        .select(
            PATENT_COUNT,
            "block",
            "rank",
            "dense_rank",
            "n_groups",
            (F.col("rank") - F.lit(1) + F.coalesce(F.sum("n_block").over(in_level), F.lit(0))).alias(
                "start"
            ),
        )
    )
    inside = Window.partitionBy(PATENT_COUNT, "block").orderBy(F.col(key).asc_nulls_first())
    placed = keyed.join(block_start, on=[PATENT_COUNT, "block"], how="inner")
    positioned = placed.withColumn(
        "position", (F.col("start") + F.row_number().over(inside)).cast("long")
    )
    return positioned.withColumn(
        "decile", ntile_of(F.col("position"), F.col("n_groups"), buckets)
    ).drop("block", "start")


def rank_top(groups: DataFrame, key: str, n: int, buckets: int = 10) -> DataFrame:
    """The first ``n`` groups of the total order with rank, dense rank and decile.

    Only the first ``n`` groups are sorted (a per-partition top-n); rank and
    dense rank come from the count histogram and the decile from the group
    total, so the result equals slicing the full ranking.
    """
    levels = _count_levels(groups)
    top = groups.orderBy(F.col(PATENT_COUNT).desc(), F.col(key).asc_nulls_first()).limit(n)
    order = Window.orderBy(F.col(PATENT_COUNT).desc(), F.col(key).asc_nulls_first())
    numbered = top.withColumn("position", F.row_number().over(order).cast("long"))
    out = numbered.join(levels, on=PATENT_COUNT, how="inner")
    return out.withColumn("decile", ntile_of(F.col("position"), F.col("n_groups"), buckets))


def inventor_ranking(counts: DataFrame, n: int = 20, buckets: int = 10) -> DataFrame:
    """``rank, dense_rank, decile, name, patent_count`` for the first ``n`` inventors.

    ``counts`` is the output of ``inventor_patent_counts``.
    """
    ranked_rows = rank_top(counts, "inventor_id", n, buckets)
    return ranked_rows.orderBy("position").select(*RANK_COLUMNS, "name", PATENT_COUNT)


def inventor_ranking_full(counts: DataFrame, buckets: int = 10, prefix_chars: int = 4) -> DataFrame:
    """``inventor_id, rank, dense_rank, decile, name, patent_count`` for every inventor."""
    ranked_rows = rank_groups(counts, "inventor_id", buckets, prefix_chars)
    return ranked_rows.select("inventor_id", *RANK_COLUMNS, "name", PATENT_COUNT)
