"""Sampled segmentations of texts into SentencePiece pieces, and their lossless decoding.

All ways to cut a text into pieces form a lattice. Forward filtering sums the
weights of all cuts that end at each position; backward sampling then walks
from the end and draws each piece by its share of those sums, so a whole
segmentation is drawn with exactly its probability. The draws are a function of
a row's key, the seed and the position, so a row gets the same segmentation on
every run, machine and partitioning.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

SPACE = "▁"
#: Extra cost of writing a character as bytes, so that pieces are preferred.
BYTE_COST = 10.0
#: Characters handled at once, in whole words.
WINDOW = 1 << 17


def default_model() -> str:
    """The public 32,000-piece model in the folder named by TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@dataclass(frozen=True)
class PieceTable:
    """A model's pieces as a trie whose steps are looked up for many positions at once."""

    steps: np.ndarray  # open-addressing table of node * 2**21 + character, -1 where empty
    nodes: np.ndarray  # node reached by the step in the same slot
    piece: np.ndarray  # piece that ends at a node, -1 if none
    weight: np.ndarray  # its weight
    longest: int
    first_byte: int
    byte_weight: float
    cut_at_spaces: bool
    surfaces: list[bytes]

    @classmethod
    def load(cls, model: str, smoothing: float) -> PieceTable:
        """Read ``model``. Log weights are the model's scores, flattened by ``smoothing`` in (0, 1].

        A BPE model scores a piece by its merge rank; by Zipf's law its
        frequency then falls as one over the rank.
        """
        processor = SentencePieceProcessor(model_file=model)
        ids = range(processor.get_piece_size())
        first_byte = processor.piece_to_id("<0x00>")
        if not processor.is_byte(first_byte):
            raise ValueError(f"{model} has no byte pieces, so rare characters could not be decoded")
        special = {i for i in ids if processor.is_byte(i) or processor.is_control(i) or processor.is_unknown(i)}
        texts = {i: processor.id_to_piece(i) for i in ids if i not in special and not processor.is_unused(i)}
        scores = np.array([processor.get_score(i) for i in texts])
        logs = (-np.log1p(-scores) if np.array_equal(scores, np.round(scores)) else scores) * smoothing
        known: dict[tuple[int, int], int] = {}
        ends: dict[int, tuple[int, float]] = {}
        for (i, text), log in zip(texts.items(), logs):
            at = 0
            for char in text:
                at = known.setdefault((at, ord(char)), len(known) + 1)
            ends[at] = i, log
        bits = max(10, (4 * len(known)).bit_length())
        steps, nodes = np.full(1 << bits, -1, dtype=np.int64), np.zeros(1 << bits, dtype=np.int64)
        keys = np.array([node << 21 | char for node, char in known], dtype=np.int64)
        for slot, key, node in zip(_slots(keys, bits).tolist(), keys.tolist(), known.values()):
            while steps[slot] >= 0:
                slot = (slot + 1) % len(steps)
            steps[slot], nodes[slot] = key, node
        piece, weight = np.full(len(known) + 1, -1, dtype=np.int32), np.zeros(len(known) + 1)
        for at, (i, log) in ends.items():
            piece[at], weight[at] = i, np.exp(log)
        surfaces = [texts.get(i, "").replace(SPACE, " ").encode() for i in ids]
        for byte in range(256):
            surfaces[first_byte + byte] = bytes([byte])
        return cls(
            steps, nodes, piece, weight, max(map(len, texts.values())), first_byte, float(np.exp(logs.min() - BYTE_COST)),
            not any(SPACE in t.lstrip(SPACE) for t in texts.values()), surfaces,
        )

    def step(self, at: np.ndarray, chars: np.ndarray) -> np.ndarray:
        """The trie node after reading ``chars`` from the nodes ``at``; 0 where no piece goes on so."""
        keys = at << 21 | chars
        slots = _slots(keys, len(self.steps).bit_length() - 1)
        held = self.steps[slots]
        found = np.where(held == keys, self.nodes[slots], 0)
        open_ = np.flatnonzero((held != keys) & (held >= 0))
        while len(open_):
            slots[open_] = (slots[open_] + 1) % len(self.steps)
            held = self.steps[slots[open_]]
            hit = held == keys[open_]
            found[open_[hit]] = self.nodes[slots[open_[hit]]]
            open_ = open_[~hit & (held >= 0)]
        return found


def _slots(keys: np.ndarray, bits: int) -> np.ndarray:
    return ((keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - bits)).astype(np.int64)


def _draws(seeds: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Uniform numbers in [0, 1) that depend only on seed and position."""
    x = seeds + positions.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return ((x ^ (x >> np.uint64(31))) >> np.uint64(11)) * 2.0**-53


def _matches(
    table: PieceTable, chars: np.ndarray, word_end: np.ndarray, slot: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Weight and id, by length and ``slot`` of the last character, of all pieces found; 0 and -1 where there is none."""
    weights = np.zeros((table.longest, len(chars)))
    pieces = np.full((table.longest, len(chars)), -1, dtype=np.int32)
    at, node = np.arange(len(chars)), np.zeros(len(chars), dtype=np.int64)
    for length in range(table.longest):
        node = table.step(node, chars[at + length])
        on = node > 0
        at, node = at[on], node[on]
        end = slot[at + length]
        weights[length, end] = table.weight[node]
        pieces[length, end] = table.piece[node]
        on = at + length + 1 < word_end[at]
        at, node = at[on], node[on]
        if not len(at):
            break
    weights[0, pieces[0] < 0] = table.byte_weight
    return weights[: length + 1], pieces[: length + 1]


def _filter_forward(weights: np.ndarray, reaching: np.ndarray) -> np.ndarray:
    """By slot, the running shares of the last piece's length among all cuts up to there.

    ``reaching`` says how many words have a first, second, ... character; slots
    hold those characters in turn. Each word keeps the summed weights of the
    cuts up to its last few positions, relative to the newest, so long words
    neither overflow nor vanish.
    """
    shares = np.ones(weights.shape, dtype=np.float32)
    past: list[np.ndarray] = []
    start = 0
    for count in reaching.tolist():
        here = slice(start, start + count)
        past = [np.ones(count), *past[: len(weights) - 1]]
        running, total = [], 0.0
        for sums, weight in zip(past, weights):
            total = total + sums[:count] * weight[here]
            running.append(total)
        for length, share in enumerate(running):
            shares[length, here] = share / total
        past = [sums[:count] / total for sums in past]
        start += count
    return np.ascontiguousarray(shares.T)


def _distinct(chars: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first word of each spelling, and for every word the index of its spelling in that list."""
    place = np.arange(len(chars)) - np.repeat(starts, lengths)
    mixed = (chars.astype(np.uint64) + np.uint64(1)) * np.uint64(0xBF58476D1CE4E5B9) ^ place.astype(np.uint64) << np.uint64(40)
    mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    hashes = np.add.reduceat(mixed ^ (mixed >> np.uint64(32)), starts)
    _, first, spelling = np.unique(hashes, return_index=True, return_inverse=True)
    same = np.repeat(starts[first[spelling]], lengths) + place
    if np.array_equal(lengths, lengths[first[spelling]]) and np.array_equal(chars, chars[same]):
        return first, spelling
    return np.arange(len(starts)), np.arange(len(starts))  # two spellings share a hash: take every word by itself


def _sample_words(
    table: PieceTable, chars: np.ndarray, starts: np.ndarray, seeds: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Sampled pieces of the words that begin at ``starts``: at each piece's first character its id, else -2.

    A single character that is no piece has id -1. ``seeds`` and ``offsets``
    are each word's row seed and its place in the text. The lattice is built
    once per spelling, the draws are made for every word.
    """
    lengths = np.diff(np.append(starts, len(chars)))
    first, spelling = _distinct(chars, starts, lengths)
    order = np.argsort(-lengths[first], kind="stable")  # longest spelling first
    rank = np.empty(len(first), dtype=np.int64)
    rank[order] = np.arange(len(first))
    sizes = lengths[first]
    begin = np.cumsum(sizes) - sizes
    place = np.arange(sizes.sum()) - np.repeat(begin, sizes)
    reaching = np.bincount(place)  # spellings that have a first, second, ... character
    turn = np.cumsum(reaching) - reaching
    weights, pieces = _matches(
        table,
        chars[place + np.repeat(starts[first], sizes)],
        np.repeat(begin + sizes, sizes),
        turn[place] + np.repeat(rank, sizes),
    )
    shares = _filter_forward(weights, reaching)

    ids = np.full(len(chars), -2, dtype=np.int32)
    word, left = rank[spelling], lengths
    while len(left):  # one piece of every unfinished word, from its end
        end = turn[left - 1] + word
        size = (shares[end] > _draws(seeds, offsets + left)[:, None]).argmax(axis=1)
        left = left - size - 1
        ids[starts + left] = pieces[size, end]
        on = left > 0
        word, left, starts, seeds, offsets = word[on], left[on], starts[on], seeds[on], offsets[on]
    return ids


def _with_bytes(table: PieceTable, ids: np.ndarray, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Piece ids with characters of id -1 spelt out as UTF-8 byte pieces, and how many ids each entry became."""
    size = np.where(ids >= 0, 1, 1 + (points > 0x7F) + (points > 0x7FF) + (points > 0xFFFF))
    out, point, count = (np.repeat(x, size) for x in (ids, points, size))
    nth = np.arange(len(out)) - np.repeat(np.cumsum(size) - size, size)
    lead = np.array([0, 0, 0xC0, 0xE0, 0xF0])[count]
    bits = point >> (6 * (count - 1 - nth))
    byte = np.where(nth > 0, 0x80 | (bits & 0x3F), lead | bits)
    return np.where(out >= 0, out, table.first_byte + byte).astype(np.int32), size


def _windows(starts: np.ndarray, total: int) -> Iterator[tuple[int, int]]:
    """Runs of whole words of about :data:`WINDOW` characters, as indices into ``starts``."""
    first = 0
    while first < len(starts):
        last = max(first + 1, int(np.searchsorted(starts, starts[first] + WINDOW, side="right")) - 1)
        if total - starts[first] <= WINDOW:
            last = len(starts)
        yield first, last
        first = last


def encode_batch(table: PieceTable, texts: list[str], seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sampled piece ids of all texts one after another, and how many each text has."""
    marked = [" " + t for t in texts]  # the mark that pieces at the start of a word carry; decoding drops it
    points = np.frombuffer("".join(marked).encode("utf-32-le"), dtype="<u4").astype(np.int64)
    sizes = np.array([len(t) for t in marked])
    text_start = np.cumsum(sizes) - sizes
    # a text's own mark character is spelt as bytes, else it would decode as a space
    chars = np.where(points == ord(" "), ord(SPACE), np.where(points == ord(SPACE), 0, points))
    first = np.zeros(len(points), dtype=bool)
    if table.cut_at_spaces:
        space = points == ord(" ")
        first[1:] = space[1:] & ~space[:-1]
    first[text_start] = True
    starts = np.flatnonzero(first)
    text = np.searchsorted(text_start, starts, side="right") - 1
    out, counts = [], np.zeros(len(texts), dtype=np.int64)
    for a, b in _windows(starts, len(points)):
        low, high = starts[a], starts[b] if b < len(starts) else len(points)
        ids = _sample_words(table, chars[low:high], starts[a:b] - low, seeds[text[a:b]], starts[a:b] - text_start[text[a:b]])
        at = np.flatnonzero(ids > -2)
        spelt, size = _with_bytes(table, ids[at], points[low:high][at])
        out.append(spelt)
        counts += np.bincount(np.searchsorted(text_start, at + low, side="right") - 1, size, len(texts)).astype(np.int64)
    return np.concatenate(out) if out else np.empty(0, np.int32), counts


def _lists(ids: np.ndarray, counts: np.ndarray, missing: np.ndarray) -> pa.Array:
    offsets = pa.array(np.append(0, np.cumsum(counts)).astype(np.int32))
    return pa.ListArray.from_arrays(offsets, pa.array(ids), mask=pa.array(missing))


def _encoder(table: PieceTable):
    """Encodes an array of row seeds and one of texts to lists of ids."""

    def encode(seeds: pa.Array, texts: pa.Array) -> pa.Array:
        seeds = seeds.to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)
        parts, at = [], 0
        while at < len(texts):  # few enough texts at once that their characters fit in memory
            end, size = at, 0
            while end < len(texts) and (end == at or size < 4 * WINDOW):
                size += len(texts[end].as_py() or "")
                end += 1
            some = texts[at:end]
            missing = np.asarray(some.is_null())
            ids, counts = encode_batch(table, [t or "" for t in some.to_pylist()], seeds[at:end])
            parts.append(_lists(ids, counts, missing))
            at = end
        return pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.int32()))

    return encode


def _decoder(surfaces: list[bytes]):
    """Decodes an array of lists of ids to texts, one by one."""

    def decode(lists: pa.Array) -> Iterator[str | None]:
        ids, offsets = lists.values.to_numpy(), lists.offsets.to_numpy()
        for start, end, valid in zip(offsets, offsets[1:], np.asarray(lists.is_valid())):
            spelt = b"".join([surfaces[i] for i in ids[start:end].tolist()])
            yield spelt[1:].decode("utf-8", "replace") if valid else None

    return decode


def encode_pieces(key: Column, text: Column, model: str | None = None, smoothing: float = 0.5, seed: int = 1) -> Column:
    """Piece ids of ``text`` as an array, one segmentation sampled per row.

    Smaller ``smoothing`` makes rare pieces and longer spellings likelier. The
    draw depends on ``key`` and ``seed`` alone: rows that repeat a key and text
    get the same ids, and a NULL key counts as a key. NULL texts give NULL,
    empty ones an array with the bare word mark.
    """
    run = _encoder(PieceTable.load(model or default_model(), smoothing))

    @F.arrow_udf("array<int>")
    def encode(seeds: pa.Array, texts: pa.Array) -> pa.Array:
        return run(seeds, texts)

    # not for its results, which are fixed, but so that Spark runs it once where a query uses the column twice
    return encode.asNondeterministic()(F.xxhash64(F.lit(seed), key), text)


def decode_pieces(pieces: Column, model: str | None = None) -> Column:
    """The text that an array of piece ids stands for; NULL stays NULL."""
    run = _decoder(PieceTable.load(model or default_model(), 1.0).surfaces)

    @F.arrow_udf("string")
    def decode(lists: pa.Array) -> pa.Array:
        return pa.array(list(run(lists)), pa.string())

    return decode(pieces)


def checked_pieces(key: Column, text: Column, model: str | None = None, smoothing: float = 0.5, seed: int = 1) -> Column:
    """``struct(pieces, lossless)``: :func:`encode_pieces`, and whether the ids decode to the same text.

    Both steps share a Python worker, which spares a second one and the way there.
    """
    table = PieceTable.load(model or default_model(), smoothing)
    encode, decode = _encoder(table), _decoder(table.surfaces)

    @F.arrow_udf("pieces array<int>, lossless boolean")
    def check(seeds: pa.Array, texts: pa.Array) -> pa.Array:
        lists = encode(seeds, texts)
        same = [text.as_py() == found for text, found in zip(texts, decode(lists))]
        return pa.StructArray.from_arrays([lists, pa.array(same, pa.bool_())], ["pieces", "lossless"])

    return check.asNondeterministic()(F.xxhash64(F.lit(seed), key), text)
