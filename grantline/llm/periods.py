"""Periodic runs: stretches of text that repeat the same words over and over.

A run is a stretch of words with smallest period ``q`` that is at least twice
as long as ``q`` and that no neighbouring word extends. Every run holds, from
one of its places on, the longest Lyndon word of that place in one of the two
orders of the words. So each place gives two candidates, and how far a
candidate repeats forwards and backwards is the longest common extension of
two places: the depth of the lowest common ancestor of two leaves in the
suffix tree of the text, or of its reversal.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Odd multipliers that mix the words of a window into one number.
MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5], dtype=np.uint64)


class SuffixTree:
    """Suffix tree of whole numbers above 0, built online by Ukkonen's algorithm; an end mark 0 is added.

    ``rank`` is the place of every suffix in ascending order.
    """

    def __init__(self, symbols: list[int]) -> None:
        text = [*symbols, 0]
        total, kinds = len(text), max(text) + 1
        # edges into nodes: text[begin:end]; leaves reach to the end of the text and remember their suffix
        begin, end, link, suffix = [0], [0], [0], [-1]
        children: dict[int, int] = {}
        node = edge = length = waiting = 0
        for at, symbol in enumerate(text):
            waiting += 1
            unlinked = 0
            while waiting:
                if not length:
                    edge = at
                key = node * kinds + text[edge]
                child = children.get(key)
                if child is None:
                    children[key] = len(begin)
                    branch = node
                else:
                    first = begin[child]
                    span = end[child] - first
                    if length >= span:
                        node, edge, length = child, edge + span, length - span
                        continue
                    if text[first + length] == symbol:
                        length += 1
                        if unlinked:
                            link[unlinked] = node
                        break
                    branch = children[key] = len(begin)
                    begin.append(first)
                    end.append(first + length)
                    link.append(0)
                    suffix.append(-1)
                    begin[child] = first + length
                    children[branch * kinds + text[first + length]] = child
                    children[branch * kinds + symbol] = len(begin)
                begin.append(at)
                end.append(total)
                link.append(0)
                suffix.append(at - waiting + 1)
                if unlinked:
                    link[unlinked] = branch
                unlinked = branch if child is not None else 0
                waiting -= 1
                if node:
                    node = link[node]
                elif length:
                    length -= 1
                    edge = at - waiting + 1
        self._walk(children, kinds, begin, end, suffix)

    def _walk(self, children: dict[int, int], kinds: int, begin: list[int], end: list[int], suffix: list[int]) -> None:
        """Euler tour from leaf to leaf, in order: ``met`` is the depth of the highest node passed on the way."""
        keys = np.fromiter(children.keys(), np.int64, len(children))
        order = np.argsort(keys)
        below = np.fromiter(children.values(), np.int64, len(children))[order]
        starts = np.searchsorted(keys[order] // kinds, np.arange(len(begin) + 1)).tolist()
        below = below.tolist()
        leaves, met, depth = [], [], [0] * len(begin)
        highest, stack = 0, [(0, 0)]
        while stack:
            node, at = stack.pop()
            if at > starts[node]:
                highest = depth[node]
            child = below[at] if node or at else below[0]
            if at + 1 < starts[node + 1]:
                stack.append((node, at + 1))
            if suffix[child] < 0:
                depth[child] = depth[node] + end[child] - begin[child]
                stack.append((child, starts[child]))
            else:
                leaves.append(suffix[child])
                met.append(highest)
                highest = depth[node]
        self.rank = np.empty(len(leaves), dtype=np.int64)
        self.rank[leaves] = np.arange(len(leaves))
        lowest = [np.array(met, dtype=np.int32)]
        while 2 ** len(lowest) <= len(met):
            half = 2 ** (len(lowest) - 1)
            lowest.append(np.minimum(lowest[-1][:-half], lowest[-1][half:]))
        self.lowest = lowest

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Lengths of the common beginnings of the suffixes ``a`` and ``b``, which differ pair by pair."""
        first, last = np.minimum(self.rank[a], self.rank[b]) + 1, np.maximum(self.rank[a], self.rank[b]) + 1
        level = np.frexp((last - first).astype(np.float64))[1] - 1
        out = np.empty(len(first), dtype=np.int64)
        for power in np.unique(level):
            some = level == power
            row = self.lowest[power]
            out[some] = np.minimum(row[first[some]], row[last[some] - 2**power])
        return out


def _next_lower(rank: list[int]) -> list[int]:
    """For each place the next one with a lower rank, or the last place."""
    last = len(rank) - 1
    found = [last] * len(rank)
    for at in range(last - 1, -1, -1):
        other, own = at + 1, rank[at]
        while other < last and rank[other] > own:
            other = found[other]
        found[at] = other
    return found


def runs_of(symbols: list[int], least: int) -> np.ndarray:
    """All runs of at least ``least`` symbols (whole numbers above 0): rows of start, length and period, in that order."""
    n = len(symbols)
    forward, backward = SuffixTree(symbols), SuffixTree(symbols[::-1])
    found = []
    for rank in (forward.rank, n - forward.rank):
        i = np.arange(n)
        j = np.array(_next_lower(rank.tolist()), dtype=np.int64)[:n]
        left, right = backward.common(n - i, n - j), forward.common(i, j)
        found.append(np.stack([i - left, j + right - i + left, j - i], axis=1))
    runs = np.unique(np.concatenate(found), axis=0)
    return runs[runs[:, 1] >= np.maximum(least, 2 * runs[:, 2])]


def _stretches(words: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of all stretches that can hold a run of ``least`` words.

    A run of at least ``2 * width`` words consists of windows of ``width``
    words that come again one period on, so within half the run's length. A
    stretch without such windows holds none; what is left is looked at again.
    """
    width = max(1, least // 2)
    starts, ends = np.array([0]), np.array([len(words)])
    while True:
        keep = ends - starts >= max(least, 2)
        starts, ends = starts[keep], ends[keep]
        if not len(starts):
            return starts, ends
        sizes = ends - starts - width + 1
        owner = np.repeat(np.arange(len(starts)), sizes)
        place = np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + starts[owner]
        mixed = owner.astype(np.uint64) * MIX[3]
        for k in range(width):
            mixed = (mixed ^ words[place + k]) * MIX[k % 3]
            mixed ^= mixed >> np.uint64(31)
        order = np.argsort(mixed, kind="stable")
        near = mixed[order[1:]] == mixed[order[:-1]]
        near &= place[order[1:]] - place[order[:-1]] <= (ends - starts)[owner[order[1:]]] // 2
        covered = np.zeros(len(words) + width + 1, dtype=np.int64)
        again = np.unique(place[np.concatenate([order[1:][near], order[:-1][near]])])
        covered[again] += 1
        covered[again + width] -= 1
        # windows of different stretches never touch: a border counts as uncovered
        inside = np.cumsum(covered)[: len(words) + 1] > 0
        edges = np.zeros(len(words) + 2, dtype=bool)
        edges[1:] = inside
        borders = np.unique(np.concatenate([np.flatnonzero(edges[1:] != edges[:-1]), starts[inside[starts]]]))
        new_starts = borders[inside[borders]]
        new_ends = np.append(borders, len(words))[np.searchsorted(borders, new_starts, side="right")]
        if len(new_starts) == len(starts) and (new_starts == starts).all() and (new_ends == ends).all():
            return starts, ends
        starts, ends = new_starts, new_ends


def word_runs(words: list[bytes], least: int = 12) -> np.ndarray:
    """All runs of at least ``least`` words: rows of start, length and period, by start, then period."""
    if len(words) < least:
        return np.empty((0, 3), dtype=np.int64)
    known: dict[bytes, int] = {}
    numbers = np.array([known.setdefault(word, len(known) + 1) for word in words], dtype=np.uint64)
    starts, ends = _stretches(numbers, least)
    if not len(starts):
        return np.empty((0, 3), dtype=np.int64)
    # one text of all stretches, each closed by a number of its own, so that no run leaves its stretch
    sizes = ends - starts + 1
    joined = np.concatenate([np.append(numbers[a:b], len(known) + 1 + i) for i, (a, b) in enumerate(zip(starts, ends))])
    _, dense = np.unique(joined, return_inverse=True)
    runs = runs_of((dense + 1).tolist(), least)
    first = np.cumsum(sizes) - sizes
    runs[:, 0] += (starts - first)[np.searchsorted(first, runs[:, 0], side="right") - 1]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def collapsed(words: list[bytes], runs: np.ndarray) -> bytes:
    """The words joined by one space, without those that a run repeats: all of it after its first period."""
    if len(runs):
        dropped = np.zeros(len(words) + 1, dtype=np.int64)
        np.add.at(dropped, runs[:, 0] + runs[:, 2], 1)
        np.add.at(dropped, runs[:, 0] + runs[:, 1], -1)
        words = [words[i] for i in np.flatnonzero(np.cumsum(dropped)[:-1] == 0)]
    return b" ".join(words)


RUNS = "array<struct<start:long,length:long,period:long>>"


def periodic_runs(docs: DataFrame, key: str = "doc_id", text: str = "text", least: int = 12) -> DataFrame:
    """``(key, n_words, runs, collapsed)``: the periodic runs of every text, and the text without what they repeat.

    Words are parted by ASCII white space and numbered from 0. ``runs`` has
    every run of at least ``least`` words, by start, then period; ``collapsed``
    keeps the first period of each run and joins the kept words by one space.
    NULL and empty texts have no words, no runs and an empty ``collapsed``.
    Rows that repeat a key or a text each give a row; an empty table gives
    none. A text is worked on whole in one task, which needs about 1 KB for
    each of its words that lie in repetitive stretches.
    """
    kind = docs.schema[key].dataType.simpleString()

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                counts, found, kept = [], [], []
                for value in part.column(1):
                    words = (value.as_py() or b"").split()
                    runs = word_runs(words, least)
                    counts.append(len(words))
                    found.append([dict(zip(("start", "length", "period"), run)) for run in runs.tolist()])
                    kept.append(collapsed(words, runs))
                kinds = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(counts, pa.int64()), pa.array(found, pa.list_(kinds)), pa.array(kept).cast(pa.string())],
                    [key, "n_words", "runs", "collapsed"],
                )

    rows = docs.select(F.col(key), F.col(text).cast("binary").alias("text"))
    return rows.mapInArrow(find, f"`{key}` {kind}, n_words long, runs {RUNS}, collapsed string")


def run_digests(docs: DataFrame, key: str = "doc_id", text: str = "text", least: int = 12) -> DataFrame:
    """:func:`periodic_runs` in short: their number, the longest one, and SHA-256 digests of all and of the collapsed text.

    Of runs of one length the first counts as longest, then that of the
    smallest period. ``exponent_milli`` says how often the longest run holds
    its period, in thousandths. Texts without runs have NULL there.
    """
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    found = periodic_runs(docs, key, text, least).withColumn("longest", longest)
    return found.select(
        key,
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("longest.start")).alias("start"),
        F.col("longest.length").alias("length"),
        (-F.col("longest.period")).alias("period"),
        F.expr("1000 * longest.length div -longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
        "n_words",
    )
