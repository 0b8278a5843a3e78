"""Toxicity by maximum-scoring segments.

Every word has a log-odds score between toxic and other labelled texts, with a
Dirichlet prior that shrinks the scores of rare words. Toxic
passages are the segments of a text whose summed score cannot be raised by
making them longer or shorter; one scan finds them all. How high the best
segment of a harmless text of some length gets follows an extreme-value law,
which turns a text's segments into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantline.sources.workspace import reliable_checkpoint

#: How sure a word's score must be to count, in standard deviations (the root of its likelihood ratio).
SURE = 4.0
#: The score of every other word: passages end where none of the scored words follow.
PLAIN = -0.05
#: Letters of a word that count as its beginning, the longest first.
BEGINNINGS = (7, 6, 5)
#: Segments that score less are no passages.
LEAST = 1.0
EDGES = "[^\\p{L}\\p{N}]+"


def _words(text: Column) -> Column:
    """Lower-cased runs of letters and digits."""
    return F.split(F.lower(text), EDGES)


def _with_beginnings(words: Column) -> Column:
    """The distinct words and, marked with a star, what the longer ones begin with."""
    starts = [F.transform(F.filter(words, lambda w: F.length(w) > n), lambda w: F.concat(F.left(w, F.lit(n)), F.lit("*"))) for n in BEGINNINGS]
    return F.array_distinct(F.concat(words, *starts))


def score_of(word: str, scores: dict[str, float]) -> float | None:
    """The word's own score, else that of its longest scored beginning: inflected and compound words share it."""
    if word in scores:
        return scores[word]
    starts = (word[:n] + "*" for n in BEGINNINGS if len(word) > n)
    return next((scores[start] for start in starts if start in scores), None)


def word_scores(labelled: DataFrame, text: str = "text", label: str = "label", prior: float = 0.5) -> dict[str, float]:
    """Log-odds of the words and beginnings of words that are surely more or less frequent in texts with label 1.

    A word counts once per text, over all ``labelled`` rows. The Dirichlet
    prior adds ``prior`` to every word's count on either side. The words come
    to the driver, so ``labelled`` should have a bounded number of rows.
    """
    each = labelled.select(F.col(label).alias("label"), F.explode(_with_beginnings(_words(F.col(text)))).alias("word"))
    counts = reliable_checkpoint(
        each.where("word <> ''").groupBy("word").agg(F.sum("label").alias("bad"), F.sum(1 - F.col("label")).alias("good"))
    )
    words, bad, good = counts.agg(F.count("*"), F.sum("bad"), F.sum("good")).first()
    if not bad or not good:
        return {}

    def odds(side: str, total: int) -> str:
        return f"ln(({side} + {prior}) / ({total + prior * words} - {side} - {prior}))"

    def surplus(side: str, total: int) -> str:
        """A side's part of the likelihood ratio against an even spread."""
        return f"if({side} = 0, 0, {side} * ln({side} / ((bad + good) * {total / (bad + good)}D)))"

    scored = counts.select(
        "word",
        F.expr(f"{odds('bad', bad)} - {odds('good', good)}").alias("score"),
        F.expr(f"2 * ({surplus('bad', bad)} + {surplus('good', good)})").alias("ratio"),
    )
    return {r.word: r.score for r in scored.where(F.col("ratio") > SURE**2).collect()}


def top_segments(scores: Sequence[float], places: Sequence[int]) -> list[tuple[float, int, int]]:
    """All maximal segments ``(score, first place, last place)`` of a text.

    ``places`` are the positions of words with their own ``scores``; the words
    between them count :data:`PLAIN`. Each segment knows the last earlier one
    that starts from a lower sum, so those in between are never looked at again
    and the work is linear in the number of words.
    """
    found: list[tuple[float, float, int, int, int]] = []  # sums before and after, first and last place, earlier one from a lower sum
    total, before = 0.0, -1
    for score, place in zip(scores, places):
        total += PLAIN * (place - before - 1)
        before = place
        low, total = total, total + score
        if score <= 0:
            continue
        first, at = place, len(found) - 1
        while at >= 0 and found[at][0] >= low:
            at = found[at][4]
        while at >= 0 and found[at][1] < total:
            low, _, first, _, lower = found[at]
            del found[at:]
            at = lower
        found.append((low, total, first, place, at))
    return [(high - low, first, last) for low, high, first, last, _ in found]


def toxic_segments(
    docs: DataFrame, scores: dict[str, float], key: str = "doc_id", text: str = "text", least: float = LEAST, keep: tuple[str, ...] = ()
) -> DataFrame:
    """``(key, n_words, segments)`` and the columns ``keep``, with the segments that score at least ``least``.

    Places count words from 0.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = lru_cache(1 << 18)(lambda word: score_of(word, scores))
        for batch in batches:
            sizes, segments = [], []
            for words in batch.column(1):
                words = words.as_py() or []
                scored = [(score, i) for i, w in enumerate(words) if (score := known(w)) is not None]
                sizes.append(len(words))
                best = top_segments(*zip(*scored)) if scored else []
                segments.append([{"score": s, "first": a, "last": b} for s, a, b in best if s >= least])
            kind = pa.list_(pa.struct([("score", pa.float64()), ("first", pa.int32()), ("last", pa.int32())]))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(segments, kind), *batch.columns[2:]],
                ["key", "n_words", "segments", *keep],
            )

    rows = docs.select(F.col(key).alias("key"), _words(F.coalesce(F.col(text), F.lit(""))).alias("words"), *keep)
    kinds = [f"{name} {rows.schema[name].dataType.simpleString()}" for name in ("key", *keep)]
    made = "n_words long, segments array<struct<score:double,first:int,last:int>>"
    return rows.mapInArrow(scan, ", ".join([kinds[0], made, *kinds[1:]]))


def _fit_logistic(x: np.ndarray, y: np.ndarray, steps: int = 50) -> np.ndarray:
    """Weights of a logistic regression with a small ridge, by Newton's method; the last one is the constant."""
    x = np.column_stack([x, np.ones(len(x))])
    weights = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (y - p) - 1e-2 * weights
        curve = (x * (p * (1 - p))[:, None]).T @ x + 1e-2 * np.eye(x.shape[1])
        weights += np.clip(np.linalg.solve(curve, slope), -5, 5)
    return weights


def _chance_law(harmless: DataFrame) -> tuple[float, float]:
    """How many segments a word of a harmless text starts by chance, and how fast their number falls with their score.

    Segments above :data:`LEAST` come at a steady rate and exceed it by an
    exponentially distributed score, so the best one of a text follows a Gumbel
    law whose location grows with the logarithm of its length.
    """
    excess = F.aggregate("segments", F.lit(0.0), lambda total, s: total + s["score"] - LEAST)
    words, found, above = harmless.agg(F.sum("n_words"), F.sum(F.size("segments")), F.sum(excess)).first()
    # one more segment of the usual excess keeps both figures above zero
    return ((found or 0) + 1) / ((words or 0) + 1), ((above or 0.0) + 1) / ((found or 0) + 1)


def _evidence(rate: float, scale: float) -> list[Column]:
    """How unlikely a harmless text of this length has such a best segment (-ln of the chance), and all segments' score."""
    best = F.array_max(F.transform("segments", lambda s: s["score"]))
    expected = rate * F.col("n_words") * F.exp((LEAST - best) / scale)
    surprise = -F.log(F.greatest(-F.expm1(-expected), F.lit(1e-300)))
    whole = F.aggregate("segments", F.lit(0.0), lambda total, s: total + s["score"])
    return [F.coalesce(surprise, F.lit(0.0)).alias("surprise"), F.log1p(whole).alias("whole")]


def score_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    threshold: float = 0.7,
    most_fitted: int = 50_000,
) -> DataFrame:
    """``(key, score, predicted, segments)`` for every row of ``docs``.

    ``labels(key, label)`` marks the rows to learn from with 1 or 0; a key
    labelled twice counts as 1 if any of its rows says so. The model is fitted to
    about ``most_fitted`` of them at most, chosen by a hash of the key, so they
    fit in every task's memory and no text is shuffled to meet its label. NULL
    and empty texts have no segments and get the score of such texts. Without
    labels of both kinds every score is 0.
    """
    labels = labels.where(F.col("label").isin(0, 1)).groupBy(key).agg(F.max("label").alias("label"))
    labels = reliable_checkpoint(labels)
    share = most_fitted / max(labels.count(), 1)
    fitted = F.broadcast(labels.where(F.pmod(F.xxhash64(key), F.lit(1 << 30)) < int(min(share, 1) * (1 << 30))))
    half = F.pmod(F.xxhash64(F.lit("half"), key), F.lit(2)).alias("half")
    known = reliable_checkpoint(docs.select(key, F.col(text).alias("text")).join(fitted, key).select(F.col(key).alias("key"), "text", "label", half))

    # each half is scanned with the words of the other, as texts without labels will be
    scanned = [
        toxic_segments(known.where(F.col("half") == at), word_scores(known.where(F.col("half") != at)), "key", keep=("label",)) for at in (0, 1)
    ]
    scanned = reliable_checkpoint(scanned[0].union(scanned[1]))
    law = _chance_law(scanned.where("label = 0"))
    fit = np.array(scanned.select("label", *_evidence(*law)).collect(), dtype=float).reshape(-1, 3)
    scores = word_scores(known)
    if not scores or len(set(fit[:, 0])) < 2:
        score = F.lit(0.0)
    else:
        *weights, constant = _fit_logistic(fit[:, 1:], fit[:, 0]).tolist()
        raised = sum((F.col(n) * w for n, w in zip(("surprise", "whole"), weights)), F.lit(constant))
        score = 1 / (1 + F.exp(-raised))
    found = toxic_segments(docs, scores, key, text)
    return found.select("key", "segments", *_evidence(*law)).select(
        F.col("key").alias(key), score.alias("score"), (score >= threshold).cast("int").alias("predicted"), "segments"
    )
