"""Near-duplicate vectors: an exact range join in a metric space.

Unit vectors have cosine ``c`` exactly when they are ``sqrt(2 - 2c)`` apart.
Each vector belongs to the cell of its nearest pivot. By the triangle
inequality it can only be linked with a member of another cell if it is within
that cell's radius plus the link distance of its pivot; there it is sent as
well. Cells then join on their own, in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantline.llm.components import connected_components
from grantline.sources.workspace import reliable_checkpoint

#: Pivots are compared with every vector and held by every task.
MOST_PIVOTS = 4096
#: Above the rounding error of a 32-bit product of unit vectors; closer calls are made in 64 bits.
UNSURE = 1e-4


def _matrix(vectors: pa.Array) -> np.ndarray:
    """Unit rows in double precision."""
    rows = vectors.values.to_numpy(zero_copy_only=False)[vectors.offsets[0].as_py() : vectors.offsets[-1].as_py()]
    rows = rows.astype(np.float64).reshape(len(vectors), -1)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _distances(rows: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(0.0, 2.0 - 2.0 * rows @ pivots.T))


def _spanning_links(mask: np.ndarray, left: np.ndarray, right: np.ndarray) -> tuple[list[int], list[int]]:
    """Links that join what ``mask`` (left by right) joins, fewer than there are linked vectors."""
    rows, columns = np.flatnonzero(mask.any(axis=1)), np.flatnonzero(mask.any(axis=0))
    mask = mask[np.ix_(rows, columns)]
    left, right = left[rows], right[columns]
    new_row, new_column = np.ones(len(rows), bool), np.ones(len(columns), bool)
    a, b = [], []
    for first in range(len(rows)):
        reached = [first] if new_row[first] else []
        new_row[first] = False
        while reached:
            row = reached.pop()
            near = np.flatnonzero(mask[row] & new_column)
            new_column[near] = False
            a += [left[row]] * len(near)
            b += right[near].tolist()
            for column in near:
                more = np.flatnonzero(mask[:, column] & new_row)
                new_row[more] = False
                a += left[more].tolist()
                b += [right[column]] * len(more)
                reached += more.tolist()
    return a, b


def _linked(home: np.ndarray, others: np.ndarray, cosine: float) -> np.ndarray:
    """Which rows of ``home`` and ``others`` have at least this cosine, decided in double precision."""
    near = home.astype(np.float32) @ others.astype(np.float32).T
    mask = near >= cosine
    i, j = np.nonzero(np.abs(near - cosine) < UNSURE)
    mask[i, j] = np.einsum("ij,ij->i", home[i], others[j]) >= cosine
    return mask


def _join_blocks(cosine: float):
    """Streams rows ordered by block, a block's own before those sent to it; yields counts and links."""

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, ids, home = None, np.empty(0, np.int64), None
        for batch in batches:
            blocks, guests = batch.column(0).to_numpy(), batch.column(1).to_numpy(zero_copy_only=False)
            keys, rows = batch.column(2).to_numpy(), _matrix(batch.column(3))
            cuts = np.flatnonzero((np.diff(blocks) != 0) | (np.diff(guests.astype(np.int8)) != 0)) + 1
            for start, end in zip([0, *cuts], [*cuts, len(blocks)]):
                if start == end:
                    continue
                found, some = keys[start:end], rows[start:end]
                if blocks[start] != block:
                    block, ids, home = blocks[start], np.empty(0, np.int64), np.empty((0, rows.shape[1]))
                if not guests[start]:  # the block's own rows also meet each other
                    inner = _linked(some, some, cosine)
                    np.fill_diagonal(inner, False)
                    a, b = _spanning_links(inner, found, found)
                    yield _facts(found, inner.sum(axis=1), a, b)
                if len(ids):
                    mask = _linked(home, some, cosine)
                    a, b = _spanning_links(mask, ids, found)
                    yield _facts(np.append(ids, found), np.append(mask.sum(axis=1), mask.sum(axis=0)), a, b)
                if not guests[start]:
                    ids, home = np.append(ids, found), np.vstack([home, some])

    return join


def _facts(ids: np.ndarray, counts: np.ndarray, a: list[int], b: list[int]) -> pa.RecordBatch:
    """Rows of ``(a, b, n)``: a vector's links so far with no ``b``, or one link with no ``n``."""
    some = counts > 0
    counted, none = int(some.sum()), [None] * len(a)
    return pa.RecordBatch.from_arrays(
        [
            pa.array(np.append(ids[some], np.array(a, np.int64)), pa.int64()),
            pa.array([None] * counted + b, pa.int64()),
            pa.array(counts[some].tolist() + none, pa.int64()),
        ],
        ["a", "b", "n"],
    )


def vector_links(
    vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", cosine: float = 0.9, block_rows: int = 2048, seed: int = 5
) -> DataFrame:
    """``(key, n_links, component_id, kept)``: one row per key, compared with all others.

    ``n_links`` counts the other vectors with at least ``cosine``,
    ``component_id`` is the smallest key reachable over links, and ``kept``
    marks the row that has it. NULL vectors, zero vectors and those with NULL
    or non-finite components link with nothing. Rows that repeat a key count as
    one vector (the smallest); equal vectors under different keys link. An
    empty table gives no rows. All vectors must have one length.
    """
    rows = reliable_checkpoint(vectors.groupBy(F.col(key).cast("long").alias("key")).agg(F.min(vector).alias("vector")))
    sound = (
        ~F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
        & F.exists("vector", lambda x: x != 0)
    )
    usable = rows.where(F.col("vector").isNotNull() & sound)
    total = usable.count()
    chosen = usable.orderBy(F.xxhash64(F.lit(seed), "key")).limit(min(MOST_PIVOTS, -(-total // block_rows)))
    pivots = np.array([r.vector for r in chosen.collect()], dtype=np.float64).reshape(-1, len(chosen.head(1)[0].vector) if total else 1)
    pivots /= np.linalg.norm(pivots, axis=1, keepdims=True)

    def to_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            away = _distances(_matrix(batch.column(1)), pivots)
            cell = away.argmin(axis=1)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(cell), pa.array(away[np.arange(len(cell)), cell])], ["key", "cell", "away"]
            )

    cells = {} if not total else {
        r.cell: (r.n, r.radius)
        for r in usable.mapInArrow(to_cells, "key long, cell long, away double")
        .groupBy("cell").agg(F.count("*").alias("n"), F.max("away").alias("radius")).collect()
    }
    blocks_of = np.array([-(-cells.get(c, (0, 0))[0] // block_rows) for c in range(len(pivots))], dtype=np.int64)
    reach = np.array([cells.get(c, (0, -9.0))[1] for c in range(len(pivots))]) + np.sqrt(2 - 2 * cosine) + 1e-7
    first_block = np.cumsum(blocks_of) - blocks_of
    cell_of = np.repeat(np.arange(len(pivots)), blocks_of)

    def to_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1024):
                part = batch.slice(at, 1024)
                away = _distances(_matrix(part.column(1)), pivots)
                cell = away.argmin(axis=1)
                own = first_block[cell] + part.column(2).to_numpy() % blocks_of[cell]
                near = (away <= reach)[:, cell_of]
                other = np.arange(len(cell_of))
                # of two blocks one sends to the other, in turn, so that each pair of vectors meets once
                sends = (own[:, None] < other) ^ ((own[:, None] + other) % 2 == 1)
                near &= sends
                near[np.arange(len(own)), own] = True
                row, block = np.nonzero(near)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(block), pa.array(block != own[row]), part.column(0).take(pa.array(row)), part.column(1).take(pa.array(row))],
                    ["block", "guest", "key", "vector"],
                )

    kind = rows.schema["vector"].dataType.simpleString()
    dealt = usable.select("key", "vector", F.pmod(F.xxhash64("key"), F.lit(1 << 40)).alias("turn"))
    sent = dealt.mapInArrow(to_blocks, f"block long, guest boolean, key long, vector {kind}")
    joined = sent.repartition("block").sortWithinPartitions("block", "guest")
    facts = reliable_checkpoint(joined.mapInArrow(_join_blocks(cosine), "a long, b long, n long"))
    counts = facts.where("b IS NULL").groupBy(F.col("a").alias("key")).agg(F.sum("n").alias("n_links"))
    groups = connected_components(facts.where("b IS NOT NULL").select("a", "b")).withColumnRenamed("node", "key")
    component = F.coalesce("component", "key")
    return rows.select("key").join(counts, "key", "left").join(groups, "key", "left").select(
        F.col("key").alias(key),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        (component == F.col("key")).alias("kept"),
    )
