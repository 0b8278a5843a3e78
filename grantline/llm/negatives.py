"""Hard negatives for contrastive training: close to an anchor, but clearly less than its positives.

Vectors become whole numbers, so that scores are exact and the same on every
machine. Anchors meet all vectors in tiles, whose products are found by
Strassen's recursion: seven half-size products instead of eight. Each tile
keeps only the few best of every anchor, and such short lists merge in any
order. A first pass finds the positives, whose scores then bound a second pass.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from grantline.sources.workspace import reliable_checkpoint

#: Tiles this narrow are multiplied directly.
LEAF = 32
#: Rows of the other side that a tile has at most.
TILE = 1024
NONE = np.iinfo(np.int64).min


def products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Inner products of all int64 rows of ``left`` with all of ``right``, exact as far as they fit 64 bits."""
    (rows, width), columns = left.shape, len(right)
    if min(rows, width, columns) <= LEAF:
        return left @ right.T
    if rows % 2 or width % 2 or columns % 2:
        left, right = np.pad(left, ((0, rows % 2), (0, width % 2))), np.pad(right, ((0, columns % 2), (0, width % 2)))
        return products(left, right)[:rows, :columns]
    r, w, c = rows // 2, width // 2, columns // 2
    a11, a12, a21, a22 = left[:r, :w], left[:r, w:], left[r:, :w], left[r:, w:]
    b11, b21, b12, b22 = right[:c, :w], right[:c, w:], right[c:, :w], right[c:, w:]
    out = np.zeros((rows, columns), dtype=np.int64)
    o11, o12, o21, o22 = out[:r, :c], out[:r, c:], out[r:, :c], out[r:, c:]
    for a, b, plus, minus in (
        (a11 + a22, b11 + b22, (o11, o22), ()),
        (a21 + a22, b11, (o21,), (o22,)),
        (a11, b12 - b22, (o12, o22), ()),
        (a22, b21 - b11, (o11, o21), ()),
        (a11 + a12, b22, (o12,), (o11,)),
        (a21 - a11, b11 + b12, (o22,), ()),
        (a12 - a22, b21 + b22, (o11,), ()),
    ):
        product = products(a, b)
        for part in plus:
            part += product
        for part in minus:
            part -= product
    return out


def best_of(scores: np.ndarray, keys: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, key and score of the ``most`` highest scores of each row, ties by smaller key; ``NONE`` never counts.

    ``keys`` ascend along the columns.
    """
    if scores.shape[1] > most:
        limit = np.partition(scores, -most, axis=1)[:, -most]
        row, column = np.nonzero((scores >= limit[:, None]) & (scores != NONE))
    else:
        row, column = np.nonzero(scores != NONE)
    found = scores[row, column]
    order = np.lexsort((column, -found, row))
    row, column, found = row[order], column[order], found[order]
    first = np.searchsorted(row, row)
    kept = np.arange(len(row)) - first < most
    return row[kept], keys[column[kept]], found[kept]


def _whole(vectors: pa.Array, scale: int) -> np.ndarray:
    rows = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(scale * rows).astype(np.int64).reshape(len(vectors), -1)


def _meet(scale: int, compare):
    """Streams cells, each cell's anchors before the others by ascending key; yields what ``compare`` finds in a tile."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell, anchors = None, []
        for batch in batches:
            cells, others = batch.column(0).to_numpy(), batch.column(1).to_numpy(zero_copy_only=False)
            cuts = np.flatnonzero((np.diff(cells) != 0) | (np.diff(others.astype(np.int8)) != 0)) + 1
            for start, end in zip([0, *cuts], [*cuts, len(cells)]):
                for at in range(start, end, TILE):
                    part = batch.slice(at, min(TILE, end - at))
                    rows = [c.to_numpy() for c in part.columns[2:4]] + [_whole(part.column(4), scale), part.column(5).to_pylist()]
                    if cells[at] != cell:
                        cell, anchors = cells[at], []
                    if others[at]:
                        for some in anchors:
                            yield from compare(some, rows)
                    else:
                        anchors.append(rows)

    return run


def _cells(rows: DataFrame, anchors: DataFrame, block: int) -> DataFrame:
    """Every anchor next to every row, in cells of about ``block`` anchors and ``block`` rows."""
    n_rows, n_anchors = (-(-df.count() // block) or 1 for df in (rows, anchors))
    place = lambda n: F.pmod(F.xxhash64("key"), F.lit(n))
    all_of = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias("of")
    columns = "key", "label", "vector"
    left = anchors.select(all_of(n_rows), F.lit(False).alias("other"), *columns, "positives")
    left = left.withColumn("cell", F.col("of").cast("long") * n_anchors + place(n_anchors))
    right = rows.select(all_of(n_anchors), F.lit(True).alias("other"), *columns, F.lit(None).alias("positives"))
    right = right.withColumn("cell", F.col("of") + place(n_rows) * n_anchors)
    ordered = ("cell", "other", *columns, "positives")
    return left.select(*ordered).unionByName(right.select(*ordered)).repartition("cell").sortWithinPartitions("cell", "other", "key")


def _first(found: DataFrame, group: list[str], key: str, score: str, most: int) -> DataFrame:
    """The ``most`` best rows of each group with their ``rank``; map tasks pass on no more than that."""
    order = Window.partitionBy(*group).orderBy(F.col(score).desc(), key)
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def hard_negatives(
    vectors: DataFrame,
    anchors: Column | None = None,
    key: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
    positives: int = 5,
    negatives: int = 3,
    window: tuple[int, int] = (50, 95),
    scale: int = 256,
    block_rows: int = 2048,
) -> DataFrame:
    """``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)``.

    A component ``x`` counts as ``floor(scale * x)``, and a score is the inner
    product of two vectors. The positives of an anchor are the ``positives``
    best other vectors of its label, its negatives for one of them the
    ``negatives`` best of other labels that score between the two percentages
    ``window`` of the positive. Higher scores come first, then smaller keys;
    where fewer exist there are fewer rows.

    ``anchors`` says which rows are anchors (all if left out). Rows with a NULL
    key, label or vector, or with a NULL or non-finite component take no part;
    of rows that repeat a key the smallest does. An empty table gives no rows.
    All vectors must have one length, and scores must fit 64 bits.
    """
    low, high = window
    sound = ~F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = vectors.select(
        F.col(key).cast("long").alias("key"), F.col(label).cast("long").alias("label"), F.col(vector).alias("vector"),
        (F.lit(True) if anchors is None else anchors).alias("anchor"),
    )
    rows = rows.where("key IS NOT NULL AND label IS NOT NULL AND vector IS NOT NULL").where(sound)
    rows = rows.groupBy("key").agg(F.min(F.struct("label", "vector", "anchor")).alias("row")).select("key", "row.*")
    rows = reliable_checkpoint(rows)
    pairs = "anchor_id long, positive_id long, positive_score long"

    def find_positives(some: list, others: list) -> Iterator[pa.RecordBatch]:
        (keys, labels, left, _), (other_keys, other_labels, right, _) = some, others
        for same in np.intersect1d(labels, other_labels):
            a, b = np.flatnonzero(labels == same), np.flatnonzero(other_labels == same)
            scores = products(left[a], right[b])
            scores[keys[a][:, None] == other_keys[b]] = NONE
            row, found, score = best_of(scores, other_keys[b], positives)
            yield pa.RecordBatch.from_arrays(list(map(pa.array, (keys[a][row], found, score))), ["anchor_id", "positive_id", "positive_score"])

    def find_negatives(some: list, others: list) -> Iterator[pa.RecordBatch]:
        (keys, labels, left, known), (other_keys, other_labels, right, _) = some, others
        scores = products(left, right)
        scores[labels[:, None] == other_labels] = NONE
        for turn in range(max(map(len, known))):
            rows = np.array([i for i, found in enumerate(known) if turn < len(found)])
            ids, bounds = (np.array([known[i][turn][name] for i in rows], dtype=np.int64) for name in ("positive_id", "positive_score"))
            near = scores[rows]
            # whole numbers between the two shares of the positive's score
            near[(near < -(-low * bounds // 100)[:, None]) | (near > (high * bounds // 100)[:, None])] = NONE
            row, found, score = best_of(near, other_keys, negatives)
            values = keys[rows][row], ids[row], bounds[row], found, score
            yield pa.RecordBatch.from_arrays(list(map(pa.array, values)), ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"])

    chosen = rows.where("anchor").drop("anchor")
    kind = "array<struct<positive_id:long,positive_score:long>>"
    close = _cells(rows, chosen.withColumn("positives", F.lit(None).cast(kind)), block_rows).mapInArrow(_meet(scale, find_positives), pairs)
    close = _first(close, ["anchor_id"], "positive_id", "positive_score", positives)
    lists = close.groupBy(F.col("anchor_id").alias("key")).agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    known = reliable_checkpoint(chosen.join(lists, "key"))
    hard = _cells(rows, known, block_rows).mapInArrow(_meet(scale, find_negatives), f"{pairs}, negative_id long, negative_score long")
    hard = _first(hard, ["anchor_id", "positive_id"], "negative_id", "negative_score", negatives)
    return hard.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
