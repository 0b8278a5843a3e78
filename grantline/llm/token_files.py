"""Token ids in compressed files that many readers can decode at once.

Ids are coded by a static range asymmetric numeral system: one frequency table,
counted over the whole collection, serves all files. They are written in
independent blocks of whole documents. A block interleaves many coder states,
so that one array operation codes one id of each, and notes the states at
regular checkpoints, from which parts of a block can be decoded side by side.
Every block carries a checksum of its ids.

A written folder holds ``frequencies`` (id, frequency) and ``blocks`` (part,
block, keys, sizes, lanes, words, checkpoints, crc32), both as Parquet.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from grantline.sources.workspace import reliable_checkpoint

#: Frequencies add up to 2 ** SCALE.
SCALE = 20
LOW = np.uint64(1 << 31)
LANES = 1024
#: Ids of each lane between two checkpoints.
CHECKPOINT = 256
BLOCK_IDS = 1 << 19
#: Where a text can be cut without changing its ids: pieces never span these borders.
CUTS = re.compile(r" ?\S+|\s+(?= \S)|\s+\S*")
#: Words of one space and no other, and how the vocabulary writes that space.
SPACED, SPACE = re.compile(r" \S+"), "\u0120"
#: Words whose ids a task remembers before it starts afresh, at about 200 bytes each.
CACHE = 1_500_000


def default_tokenizer() -> str:
    """The public byte-level vocabulary in the folder named by TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


class TextEncoder:
    """Encodes texts word by word with a byte-level vocabulary and remembers the ids of words already seen."""

    def __init__(self, tokenizer: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks share out the cores
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.added = [added.content for added in self.tokenizer.get_added_tokens_decoder().values()]
        vocabulary = self.tokenizer.get_vocab()
        self.spaced = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self.spaced[[number for piece, number in vocabulary.items() if piece.startswith(SPACE)]] = True
        self.known: dict[str, bytes] = {}

    def _ids(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(found.ids, dtype="<u4") for found in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, new: set[str]) -> None:
        """Remember the ids of ``new`` words; those behind a space are encoded in one go and told apart by it."""
        spaced = [word for word in new if SPACED.fullmatch(word)]
        other = list(new.difference(spaced))
        self.known.update(zip(other, (ids.tobytes() for ids in self._ids(other))))
        if spaced:
            (ids,) = self._ids(["".join(spaced)])
            starts = (np.flatnonzero(self.spaced[ids]) * ids.itemsize).tolist()
            data = ids.tobytes()
            self.known.update(zip(spaced, (data[a:b] for a, b in zip(starts, [*starts[1:], len(data)])), strict=True))

    def encode(self, text: str, end: int) -> bytes:
        """Ids of ``text`` and the ``end`` id, as little-endian 32-bit integers."""
        if any(added in text for added in self.added):  # these are pieces of their own, across words
            return self._ids([text])[0].tobytes() + end.to_bytes(4, "little")
        words = CUTS.findall(text)
        if len(self.known) > CACHE:
            self.known.clear()
        self._learn(set(words).difference(self.known))
        return b"".join(map(self.known.__getitem__, words)) + end.to_bytes(4, "little")


@lru_cache(maxsize=1)
def worker_encoder(tokenizer: str) -> TextEncoder:
    """The encoder of a Python worker, which keeps its words from task to task."""
    return TextEncoder(tokenizer)


def scaled_frequencies(ids: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Frequencies of at least 1 that add up to 2 ** SCALE, close to the shares of ``counts``."""
    frequencies = np.maximum(1, (counts / counts.sum() * (1 << SCALE)).astype(np.int64))
    over = int(frequencies.sum()) - (1 << SCALE)
    for at in np.argsort(-frequencies, kind="stable"):  # the commonest ids bear the rounding
        change = min(over, int(frequencies[at]) - 1) if over > 0 else over
        frequencies[at] -= change
        over -= change
        if not over:
            break
    return frequencies


def encode_block(ids: np.ndarray, frequency: np.ndarray, start: np.ndarray) -> tuple[int, bytes, list[tuple[int, bytes]]]:
    """``(lanes, words, checkpoints)`` of a block; a checkpoint is the place in ``words`` and the lanes' states.

    ``frequency`` and ``start`` (running sum) are indexed by id.
    """
    lanes = max(1, min(LANES, len(ids) // 64))
    steps = -(-len(ids) // lanes)
    state = np.full(lanes, LOW)
    words, checkpoints = [], []
    for step in range(steps - 1, -1, -1):
        some = ids[step * lanes : (step + 1) * lanes]
        f, c, x = frequency[some], start[some], state[: len(some)]
        full = x >= f << np.uint64(63 - SCALE)
        words.append((x[full] & np.uint64(0xFFFFFFFF)).astype("<u4"))
        x = np.where(full, x >> np.uint64(32), x)
        whole = x // f
        state[: len(some)] = (whole << np.uint64(SCALE)) + (x - whole * f) + c
        if step % CHECKPOINT == 0:
            checkpoints.append((len(words), state.astype("<u8").tobytes()))
    sizes = np.cumsum([0, *map(len, words[::-1])])
    stream = np.concatenate(words[::-1]).tobytes() if words else b""
    return lanes, stream, [(int(sizes[len(words) - done]), states) for done, states in checkpoints[::-1]]


def decode_part(
    words: np.ndarray, states: bytes, count: int, lanes: int, symbol: np.ndarray, frequency: np.ndarray, start: np.ndarray
) -> np.ndarray:
    """``count`` ids from a checkpoint on; ``symbol`` gives the id of each place in the frequency range."""
    ids = np.empty(count, dtype=np.int64)
    state, at = np.frombuffer(states, dtype="<u8").copy(), 0
    for first in range(0, count, lanes):
        x = state[: min(lanes, count - first)]
        place = x & np.uint64((1 << SCALE) - 1)
        some = symbol[place]
        ids[first : first + lanes] = some
        x = frequency[some] * (x >> np.uint64(SCALE)) + place - start[some]
        low = np.flatnonzero(x < LOW)
        x[low] = x[low] << np.uint64(32) | words[at : at + len(low)]
        at += len(low)
        state[: len(x)] = x
    return ids


def decode_block(block: dict, symbol: np.ndarray, frequency: np.ndarray, start: np.ndarray) -> np.ndarray:
    """All ids of a block, checked against its checksum."""
    words, total = np.frombuffer(block["words"], dtype="<u4").astype(np.uint64), sum(block["sizes"])
    length = block["lanes"] * CHECKPOINT
    parts = [
        decode_part(words[c["at"] :], c["states"], min(length, total - i * length), block["lanes"], symbol, frequency, start)
        for i, c in enumerate(block["checkpoints"])
    ]
    ids = np.concatenate(parts).astype("<u4")
    if crc32(ids) != block["crc32"]:
        raise ValueError(f"block {block['part']}/{block['block']} is damaged: its ids do not match their checksum")
    return ids


def _tables(frequencies: list) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Frequency and running sum by id, the known ids and their frequencies, from ``(id, frequency)`` rows."""
    ids = np.array([r[0] for r in frequencies], dtype=np.int64)
    counts = np.array([r[1] for r in frequencies], dtype=np.int64)
    frequency, start = np.zeros((2, ids.max() + 1 if len(ids) else 1), dtype=np.uint64)
    frequency[ids], start[ids] = counts, np.cumsum(counts) - counts
    return frequency, start, ids, counts


def write_token_files(
    docs: DataFrame, folder: str, key: str = "doc_id", text: str = "text", tokenizer: str | None = None, end: int = 2
) -> None:
    """Write the token ids of all texts, each followed by ``end``, to ``folder`` in ascending order of ``key``.

    NULL texts count as empty and hold ``end`` alone; rows that repeat a key
    are all written; an empty table gives files without blocks.
    """
    with open(tokenizer or default_tokenizer(), encoding="utf-8") as file:
        vocabulary = file.read()

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, number = worker_encoder(vocabulary), 0
        keys: list[int] = []
        found: list[bytes] = []
        size = 0

        def block() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(found), dtype="<u4")
            small = ids.astype("<u2") if ids.max() < 1 << 16 else ids
            values = [number], [keys], [[len(x) // 4 for x in found]], [small.itemsize], [small.tobytes()]
            kinds = pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.int32(), pa.binary()
            return pa.RecordBatch.from_arrays(list(map(pa.array, values, kinds)), ["block", "keys", "sizes", "width", "ids"])

        for batch in batches:
            for k, t in zip(batch.column(0).to_pylist(), batch.column(1)):
                keys.append(k)
                found.append(encoder.encode(t.as_py() or "", end))
                size += len(found[-1]) // 4
                if size >= BLOCK_IDS:
                    yield block()
                    number, size, keys, found = number + 1, 0, [], []
        if keys:
            yield block()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, dtype=np.int64)
        for batch in batches:
            for width, ids in zip(batch.column(0).to_pylist(), batch.column(1)):
                found = np.bincount(np.frombuffer(ids.as_buffer(), dtype=f"<u{width}"), minlength=len(total))
                found[: len(total)] += total
                total = found
        ids = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(total[ids])], ["id", "n"])

    ordered = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text")).repartitionByRange("key")
    kinds = "block long, keys array<long>, sizes array<long>, width int, ids binary"
    blocks = ordered.sortWithinPartitions("key").mapInArrow(tokenize, kinds)
    blocks = reliable_checkpoint(blocks.select(F.spark_partition_id().cast("long").alias("part"), "*"))

    counted = blocks.select("width", "ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))
    rows = sorted(counted.collect())  # one row per id of the vocabulary at most
    ids, counts = np.array([r[0] for r in rows], np.int64), np.array([r[1] for r in rows], np.int64)
    table = list(zip(ids.tolist(), scaled_frequencies(ids, counts).tolist())) if rows else []
    spark = docs.sparkSession
    spark.createDataFrame(table, "id long, frequency long").coalesce(1).write.mode("overwrite").parquet(f"{folder}/frequencies")
    frequency, start, _, _ = _tables(table)

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = np.frombuffer(row.pop("ids"), dtype=f"<u{row.pop('width')}")
                lanes, words, checkpoints = encode_block(ids, frequency, start)
                row |= {"lanes": lanes, "words": words, "crc32": crc32(ids.astype("<u4"))}
                row["checkpoints"] = [{"at": at, "states": states} for at, states in checkpoints]
                yield pa.RecordBatch.from_pylist([row], schema=BLOCKS)

    blocks.mapInArrow(compress, BLOCKS_DDL).write.mode("overwrite").option("compression", "none").parquet(f"{folder}/blocks")


BLOCKS_DDL = (
    "part long, block long, keys array<long>, sizes array<long>, lanes long, words binary, "
    "checkpoints array<struct<at:long,states:binary>>, crc32 long"
)
BLOCKS = pa.schema(
    {
        "part": pa.int64(),
        "block": pa.int64(),
        "keys": pa.list_(pa.int64()),
        "sizes": pa.list_(pa.int64()),
        "lanes": pa.int64(),
        "words": pa.binary(),
        "checkpoints": pa.list_(pa.struct({"at": pa.int64(), "states": pa.binary()})),
        "crc32": pa.int64(),
    }
)


def read_token_files(spark: SparkSession, folder: str, key: str = "doc_id") -> DataFrame:
    """``(key, start, ids, n_tokens, ids_crc32)`` of every document in the files of ``folder``.

    ``start`` is the number of ids before the document, ``ids`` its ids as
    little-endian 32-bit integers. Damaged blocks raise an error.
    """
    table = sorted(spark.read.schema("id long, frequency long").parquet(f"{folder}/frequencies").collect())
    frequency, start, known, counts = _tables(table)
    blocks = spark.read.schema(BLOCKS_DDL).parquet(f"{folder}/blocks")

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        symbol = np.repeat(known, counts)
        for batch in batches:
            for at in range(batch.num_rows):
                block = batch.slice(at, 1).to_pylist()[0]
                ids = decode_block(block, symbol, frequency, start)
                ends = np.cumsum(block["sizes"])
                begins = ends - block["sizes"]
                found = [ids[a:b].tobytes() for a, b in zip(begins, ends)]
                n = len(found)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([block["part"]] * n, pa.int64()), pa.array([block["block"]] * n, pa.int64()),
                        pa.array(block["keys"], pa.int64()), pa.array(begins, pa.int64()), pa.array(found, pa.binary()),
                        pa.array(block["sizes"], pa.int64()), pa.array(list(map(crc32, found)), pa.int64()),
                    ],
                    ["part", "block", "key", "within", "ids", "n_tokens", "ids_crc32"],
                )

    sizes = blocks.select("part", "block", F.aggregate("sizes", F.lit(0).cast("long"), lambda a, b: a + b).alias("n"))
    parts = sizes.groupBy("part").agg(F.sum("n").alias("n"))
    earlier = parts.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("of_part"))
    inside = F.sum("n").over(Window.partitionBy("part").orderBy("block")) - F.col("n")
    offsets = reliable_checkpoint(
        sizes.withColumn("of_block", inside).join(earlier, "part").select("part", "block", (F.col("of_block") + F.col("of_part")).alias("before"))
    )
    documents = blocks.mapInArrow(expand, "part long, block long, key long, within long, ids binary, n_tokens long, ids_crc32 long")
    return documents.join(offsets, ["part", "block"]).select(
        F.col("key").alias(key),
        (F.col("before") + F.col("within")).alias("start"),
        "ids",
        "n_tokens",
        "ids_crc32",
    )
