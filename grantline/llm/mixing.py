"""Mix sources to target weights with hash thresholds instead of a sort.

Every row has a fixed hash. A source's budget is met by taking all rows below
a hash threshold, found from histograms: sum the sizes by hash bucket, find the
bucket in which the running sum passes the budget, and refine only that bucket
by the next bits of the hash.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from grantline.llm.skew import join_salted
from grantline.sources.workspace import reliable_checkpoint

BUCKET_BITS = 12
LEVELS = 3


def word_count(text: Column) -> Column:
    """Words separated by ASCII white space; NULL has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """``sources(source, source_size)`` with ``rank``, ``weight`` and ``target``.

    Sources in code-point order, NULL last, take ``weights`` in turn and share
    ``share`` times the sum of all sizes by weight. A target stops at ``most``
    times its source's size; the excess goes to the others by weight, until no
    target is above.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("rank") % len(weights) + 1).cast("int"))
    ranked = reliable_checkpoint(
        sources.withColumn("rank", F.row_number().over(order) - 1)
        .withColumn("weight", turn)
        .withColumn("cap", F.col("source_size") * float(most))
    )
    total = ranked.agg(F.sum("source_size")).first()[0] or 0
    level, full = 0.0, -1
    while True:  # the level only rises, and stops once no further source is full
        above = F.col("cap") <= F.col("weight") * level
        now, kept, open_weight = ranked.agg(
            F.count_if(above), F.sum(F.when(above, F.col("cap"))), F.sum(F.when(~above, F.col("weight")))
        ).first()
        if now == full or not open_weight:
            break
        full, level = now, (total * share - (kept or 0.0)) / open_weight
    return ranked.withColumn("target", F.least("cap", F.col("weight") * level)).drop("cap")


def _thresholds(rows: DataFrame, budgets: DataFrame) -> DataFrame:
    """``(rank, below)``: rows of a source with ``h < below`` stay within its budget."""
    found = budgets.select("rank", "budget", F.lit(0).cast("long").alias("below"))
    for level in range(LEVELS):
        shift = BUCKET_BITS * (LEVELS - 1 - level)
        inside = join_salted(rows, found, "rank", "h").where(F.shiftright("h", shift + BUCKET_BITS) == F.col("below"))
        histogram = inside.groupBy("rank", F.shiftright("h", shift).alias("bucket")).agg(
            F.sum("size").alias("words"), F.first("budget").alias("budget")
        )
        running = F.sum("words").over(Window.partitionBy("rank").orderBy("bucket"))
        passed = (
            histogram.withColumn("running", running)
            .where("running > budget")
            .groupBy("rank")
            .agg(F.min(F.struct("bucket", (F.col("budget") - F.col("running") + F.col("words")).alias("left"))).alias("at"))
        )
        found = reliable_checkpoint(
            found.join(passed, "rank", "left").select(
                "rank",
                F.coalesce("at.left", "budget").alias("budget"),
                F.coalesce("at.bucket", F.shiftleft(F.col("below") + 1, BUCKET_BITS)).alias("below"),
            )
        )
    return found.select("rank", "below")


def mix_sources(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    source: str = "source",
    weights: Sequence[float] = (3, 1, 2),
    share: float = 1.5,
    most: float = 2,
    seed: int = 7,
    passes: int = 3,
    draw: str | None = None,
) -> DataFrame:
    """``(key, size, source_size, target, taken)``: how many words the mix takes of every row.

    ``taken`` is the row's size times how often it is taken. A source with a
    target of several times its size gives all its rows that many whole times,
    and rows below its hash threshold once more. What the threshold row would
    overshoot is filled in further passes by rows that still fit. The same
    rows and seed give the same mix; rows are drawn by the hash of ``key``, or
    of ``draw`` if keys differ from run to run. NULL and empty texts have size 0 and are
    taken 0 words; NULL is a source of its own; rows that repeat a key are
    taken or left together; an empty table gives no rows.
    """
    rows = reliable_checkpoint(
        docs.select(
            F.col(key).alias("key"),
            F.col(source).alias("source"),
            word_count(F.col(text)).alias("size"),
            F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(draw or key)), 64 - BUCKET_BITS * LEVELS).alias("h"),
        )
    )
    targets = reliable_checkpoint(
        source_targets(rows.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, most)
        .withColumn("whole", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0))
    )
    rows = reliable_checkpoint(
        rows.join(targets.select(F.col("source").alias("s"), "rank"), F.col("source").eqNullSafe(F.col("s")))
        .select("key", "size", "h", "rank", F.lit(False).alias("more"))
    )
    budgets = targets.select("rank", (F.col("target") - F.col("whole") * F.col("source_size")).alias("rest"))
    for _ in range(passes):
        used = rows.where("more").groupBy("rank").agg(F.sum("size").alias("used"))
        left = reliable_checkpoint(
            budgets.join(used, "rank", "left").select("rank", (F.col("rest") - F.coalesce("used", F.lit(0))).alias("budget"))
        )
        fits = join_salted(rows, left, "rank", "h").where("NOT more AND size > 0 AND size <= budget").drop("budget")
        limits = reliable_checkpoint(left.join(_thresholds(fits, left), "rank"))
        take = F.col("more") | ((F.col("size") <= F.col("budget")) & (F.col("h") < F.col("below")))
        rows = reliable_checkpoint(
            join_salted(rows, limits, "rank", "h").select("key", "size", "h", "rank", take.alias("more"))
        )
    return join_salted(rows, targets, "rank", "h").select(
        F.col("key").alias(key),
        "size",
        "source_size",
        "target",
        (F.col("size") * (F.col("whole") + F.col("more").cast("int"))).cast("long").alias("taken"),
    )
