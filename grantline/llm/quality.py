"""Quality rules: fixed base rules, then robust multivariate outliers.

Every text gets counts of words, characters, symbols, repeated lines and
repeated word windows. Texts that pass the base rules are judged against the
others of their language and source: the minimum-covariance-determinant
estimate, found by concentration steps over all rows of the group, gives a
centre and spread that junk cannot move, and texts far from it by Mahalanobis
distance are rejected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantline.llm.skew import join_salted
from grantline.sources.workspace import reliable_checkpoint

SPACES = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

#: The judged statistics, as SQL over the counts, each with the spread below
#: which differences never matter (most texts have no symbol or repeat at all).
STATISTICS = {
    "word_length": ("ln(word_chars / n_words)", 0.1),
    "symbols": ("sqrt(n_symbols / word_chars)", 0.03),
    "dup_lines": ("sqrt(n_dup_lines / n_words)", 0.1),
    "repeats": ("sqrt(n_repeat_words / n_words)", 0.2),
}
#: Chi-squared quantiles for as many degrees of freedom as STATISTICS: the
#: share of rows that fit the estimate (75%) and the rejection limit (99.99%).
FIT_SHARE, FIT_QUANTILE, LIMIT = 0.75, 5.385, 23.51


def text_counts(text: str | None) -> tuple[int, int, int, int, int]:
    """:data:`COUNTS` of one text; NULL counts as empty."""
    text = text or ""
    words = text.encode("utf-8", "replace").split()
    lines = [line for line in text.split("\n") if line.strip(SPACES)]
    windows = list(zip(words, words[1:], words[2:]))
    repeated = 0
    if len(set(windows)) < len(windows):
        seen: dict[tuple[bytes, bytes, bytes], int] = {}
        covered = np.zeros(len(words), dtype=bool)
        for at, window in enumerate(windows):
            first = seen.setdefault(window, at)
            if first != at:
                covered[first : first + 3] = covered[at : at + 3] = True
        repeated = int(covered.sum())
    return (
        len(words),
        len(text) - sum(map(text.count, SPACES)),
        sum(map(text.count, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated,
    )


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = np.array([text_counts(t.as_py()) for t in batch.column(3)], dtype=np.int64).reshape(-1, len(COUNTS))
        yield pa.RecordBatch.from_arrays([*batch.columns[:3], *map(pa.array, found.T)], ["key", "lang", "source", *COUNTS])


def _named(*columns: str) -> Column:
    """A hash of the columns' values in which NULL differs from any value."""
    return F.xxhash64(*[x for c in columns for x in (F.isnull(c), F.col(c))])


def _with_groups(rows: DataFrame, least: int) -> DataFrame:
    """Adds ``grp``: by language and source where that has ``least`` rows, else by language, else all the rest."""
    sizes = reliable_checkpoint(rows.groupBy("lang", "source").agg(F.count("*").alias("n")))
    rest = sizes.where(F.col("n") < least)
    langs = rest.groupBy("lang").agg(F.sum("n").alias("of_lang"))
    groups = sizes.join(langs.withColumnRenamed("lang", "l"), F.col("lang").eqNullSafe(F.col("l")), "left").select(
        _named("lang", "source").alias("pair"),
        F.when(F.col("n") >= least, _named("lang", "source"))
        .when(F.col("of_lang") >= least, _named("lang"))
        .otherwise(F.lit(0))
        .alias("grp"),
    )
    return join_salted(rows.withColumn("pair", _named("lang", "source")), reliable_checkpoint(groups), "pair", "key").drop("pair")


def _inverted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows of group, centre, covariance and scale, with the covariance inverted after widening it by the floors."""
    floors = np.diag([floor**2 for _, floor in STATISTICS.values()])
    n = len(STATISTICS)
    for batch in batches:
        spread = np.array(batch["spread"].tolist(), dtype=float).reshape(-1, n, n)
        shape = spread * batch["scale"].to_numpy(dtype=float)[:, None, None] + floors
        yield batch[["grp", "centre"]].assign(shape=list(np.linalg.inv(shape).reshape(-1, n * n)))


def _estimate(rows: DataFrame, scale: Column) -> DataFrame:
    """``(grp, centre, shape)`` from the rows of each group."""
    names = list(STATISTICS)
    moments = rows.groupBy("grp").agg(
        F.array(*[F.avg(a) for a in names]).alias("centre"),
        F.array(*[F.covar_pop(a, b) for a in names for b in names]).alias("spread"),
        scale.alias("scale"),
    )
    return reliable_checkpoint(
        moments.mapInPandas(_inverted, "grp long, centre array<double>, shape array<double>")
    )


def _distances(rows: DataFrame, estimate: DataFrame) -> DataFrame:
    """Adds ``distance``, the squared Mahalanobis distance from the group's centre."""
    names = list(STATISTICS)
    terms = [
        f"shape[{i * len(names) + j}] * ({a} - centre[{i}]) * ({b} - centre[{j}])"
        for i, a in enumerate(names)
        for j, b in enumerate(names)
    ]
    return join_salted(rows, estimate, "grp", "key").withColumn("distance", F.expr(" + ".join(terms))).drop("centre", "shape")


def quality_verdicts(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    lang: str = "lang",
    source: str = "source",
    least_words: int = 50,
    most_repeated: float = 0.5,
    least_rows: int = 50,
    steps: int = 4,
) -> DataFrame:
    """``(key, counts..., base_failed, distance, kept)`` for every row.

    ``base_failed``: fewer than ``least_words`` words, or more than
    ``most_repeated`` of them in three-word windows that occur twice. Such rows
    are rejected and do not enter the estimates. Groups with fewer than
    ``least_rows`` rows are judged with the others of their language, and
    those left over together; fewer than that in all are kept, with a NULL
    distance. NULL texts count as empty, NULL languages and sources are groups
    of their own, repeated rows each get a verdict, and an empty table gives
    no rows.
    """
    chosen = docs.select(
        F.col(key).alias("key"), F.col(lang).alias("lang"), F.col(source).alias("source"), F.col(text).alias("text")
    )
    kept_types = ", ".join(f"{c} {chosen.schema[c].dataType.simpleString()}" for c in ("key", "lang", "source"))
    counted = reliable_checkpoint(
        chosen.mapInArrow(_counted, kept_types + "".join(f", {c} long" for c in COUNTS)).withColumn(
            "base_failed", F.expr(f"n_words < {least_words} OR n_repeat_words > {most_repeated} * n_words")
        )
    )
    passed = counted.where("NOT base_failed").select(
        "*", *[F.expr(sql).alias(name) for name, (sql, _) in STATISTICS.items()]
    )
    rows = reliable_checkpoint(_with_groups(passed, least_rows))

    middles = rows.groupBy("grp").agg(*[F.percentile_approx(n, 0.5).alias(f"{n}_mid") for n in STATISTICS])
    away = join_salted(rows, reliable_checkpoint(middles), "grp", "key").withColumn(
        "away", F.expr(" + ".join(f"pow(({n} - {n}_mid) / {floor}, 2)" for n, (_, floor) in STATISTICS.items()))
    )
    nearer = away.groupBy("grp").agg(F.percentile_approx("away", 0.5).alias("half"))
    estimate = _estimate(join_salted(away, reliable_checkpoint(nearer), "grp", "key").where("away <= half"), F.lit(1.0))
    for _ in range(steps):
        measured = _distances(rows, estimate)
        inner = measured.groupBy("grp").agg(F.percentile_approx("distance", FIT_SHARE).alias("within"))
        fitting = join_salted(measured, reliable_checkpoint(inner), "grp", "key").where("distance <= within")
        # the fitting rows are the narrow part of the group: widen their spread to that of all clean rows
        estimate = _estimate(fitting, F.greatest(F.lit(1.0), F.max("within") / FIT_QUANTILE))

    enough = rows.groupBy("grp").agg(F.count("*").alias("n")).where(F.col("n") >= least_rows).select("grp")
    judged = _distances(rows, reliable_checkpoint(estimate.join(enough, "grp")))
    alone = rows.join(enough, "grp", "left_anti").withColumn("distance", F.lit(None).cast("double"))
    names = ["key", *COUNTS, "base_failed", "distance"]
    return (
        judged.select(*names)
        .union(alone.select(*names))
        .union(counted.where("base_failed").withColumn("distance", F.lit(None).cast("double")).select(*names))
        .withColumn("kept", ~F.col("base_failed") & (F.coalesce("distance", F.lit(0.0)) <= LIMIT))
        .withColumnRenamed("key", key)
    )
