"""Near-duplicate texts by SimHash, with a covering family of bit masks.

A text's fingerprint has one bit per bit of the shingle hash: 1 if more than
half of its shingles have it set. Two texts are linked when their fingerprints
differ in at most ``radius`` bits. Links are found without comparing all
pairs and without missing one: each of the 64 bits gets a nonzero binary code
of ``radius + 1`` digits, and each of the ``2 ** (radius + 1) - 1`` masks keeps
the bits whose code has an odd product with the mask's number. Up to
``radius`` differing bits span at most ``radius`` dimensions, so some mask
drops them all and the pair meets in that mask's table.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantline.llm.components import connected_components
from grantline.operators.networks import join_counted
from grantline.sources.workspace import reliable_checkpoint

BITS = 64
SEED = 42


def fingerprint(text: str | None, words: int = 4) -> int:
    """SimHash of the ``words``-word shingles of ``text``; 0 if it has no word.

    A-Z are lower-cased, words are separated by ASCII white space and joined by
    one space; repeated shingles count each time, and a text with fewer words
    is one shingle.
    """
    tokens = (text or "").encode("utf-8", "replace").lower().split()
    if not tokens:
        return 0
    n = max(1, len(tokens) - words + 1)
    counts = np.zeros(BITS, dtype=np.int64)
    digest = xxhash.xxh64_intdigest
    for at in range(0, n, 65536):
        hashes = np.fromiter(
            (digest(b" ".join(tokens[i : i + words]), SEED) for i in range(at, min(n, at + 65536))), dtype="<u8"
        )
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts * 2 > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = 4) -> DataFrame:
    """``(key, fp)``: each row's key and its fingerprint as a signed long."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t.as_py(), words) for t in batch.column(1)], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], ["key", "fp"])

    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    return rows.mapInArrow(hashed, f"key {rows.schema['key'].dataType.simpleString()}, fp long")


def covering_masks(radius: int) -> list[int]:
    """Bit masks of which at least one drops any given ``radius`` bits."""
    codes = [i % (2 ** (radius + 1) - 1) + 1 for i in range(BITS)]
    return [
        sum(1 << i for i, code in enumerate(codes) if (code & number).bit_count() % 2)
        for number in range(1, 2 ** (radius + 1))
    ]


def _signed(mask: int) -> int:
    return mask - 2**64 if mask >= 2**63 else mask


def _links_in_bucket(radius: int):
    """Links among one bucket's fingerprints: for each, the first one within the radius that joins it to others."""

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = [], []
            for fps in batch.column(0):
                values = np.sort(np.array(fps.values, dtype=np.int64))
                unseen = np.ones(len(values), dtype=bool)
                while unseen.any():  # breadth first: one row of comparisons for each fingerprint
                    reached = [int(np.argmax(unseen))]
                    unseen[reached[0]] = False
                    while reached:
                        at = reached.pop()
                        near = np.flatnonzero(unseen & (np.bitwise_count((values ^ values[at]).view(np.uint64)) <= radius))
                        unseen[near] = False
                        left += [values[at]] * len(near)
                        right += values[near].tolist()
                        reached += near.tolist()
            yield pa.RecordBatch.from_arrays([pa.array(left, pa.int64()), pa.array(right, pa.int64())], ["a", "b"])

    return linked


def _links_through_midpoints(fps: DataFrame, radius: int) -> DataFrame:
    """Links of a dense set of fingerprints, in work linear in their number.

    Two fingerprints within ``radius`` share a point that is within half of it
    (rounded up) of one and half of it (rounded down) of the other. Each
    fingerprint is sent to all points that near, and tied at each point to the
    smallest fingerprint within the rounded-down half. Every tie is a link.
    """
    flips = [sum(1 << i for i in bits) for k in range((radius + 1) // 2 + 1) for bits in combinations(range(BITS), k)]
    flip = F.explode(F.from_json(F.lit(str([_signed(x) for x in flips])), "array<long>"))
    sent = fps.select("fp", flip.alias("flip")).select(
        "fp", F.expr("fp ^ flip").alias("point"), F.expr(f"bit_count(flip) <= {radius // 2}").alias("close")
    )
    anchors = sent.groupBy("point").agg(F.min(F.when(F.col("close"), F.col("fp"))).alias("b"), F.count("*").alias("n"))
    ties = sent.join(anchors.where("n > 1 AND b IS NOT NULL"), "point").where("fp <> b")
    return ties.select(F.col("fp").alias("a"), "b").distinct()


def fingerprint_links(fps: DataFrame, radius: int = 4, largest_bucket: int = 2048) -> DataFrame:
    """Links ``(a, b)`` that connect whatever ``fps(fp)`` are joined by steps of ``radius`` bits or fewer.

    ``fps`` holds each fingerprint once. Buckets of up to ``largest_bucket``
    fingerprints are compared inside a task, which returns fewer links than
    fingerprints; fuller ones take :func:`_links_through_midpoints`, so no
    bucket is held whole in one task and no link is lost.
    """
    tables = F.array(*[F.lit(_signed(m)) for m in covering_masks(radius)])
    placed = fps.select("fp", F.posexplode(tables).alias("i", "mask")).select(
        F.xxhash64("i", F.expr("fp & mask")).alias("bucket"), "fp"
    )
    sizes = reliable_checkpoint(placed.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1"))
    shared = reliable_checkpoint(join_counted(placed, sizes, "bucket", "n"))
    small = shared.where(F.col("n") <= largest_bucket).groupBy("bucket").agg(F.collect_list("fp").alias("fps"))
    links = small.select("fps").mapInArrow(_links_in_bucket(radius), "a long, b long")
    dense = shared.where(F.col("n") > largest_bucket).select("fp").distinct()
    if not dense.isEmpty():
        links = links.union(_links_through_midpoints(reliable_checkpoint(dense), radius))
    return links


def simhash_groups(
    docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = 4, radius: int = 4, largest_bucket: int = 2048
) -> DataFrame:
    """``(key, fingerprint, component_id)``: the group of near-duplicates of every row.

    ``fingerprint`` is 16 lowercase hex digits; ``component_id`` is the
    smallest key reachable over links, the row's own included. NULL, empty and
    blank texts have fingerprint zero and group like any other. Repeated rows
    and keys are kept as they come, other columns are ignored, and an empty
    table gives no rows.
    """
    docs = reliable_checkpoint(fingerprints(docs, key, text, words))
    classes = reliable_checkpoint(docs.groupBy("fp").agg(F.min("key").alias("first"), F.count("*").alias("copies")))
    groups = connected_components(fingerprint_links(classes.select("fp"), radius, largest_bucket))
    classes = reliable_checkpoint(classes.join(groups.withColumnRenamed("node", "fp"), "fp", "left").withColumn(
        "component", F.coalesce("component", "fp")
    ))
    lowest = reliable_checkpoint(classes.groupBy("component").agg(F.min("first").alias("component_id"), F.count("*").alias("n")))
    classes = reliable_checkpoint(join_counted(classes, lowest, "component", "n").select("fp", "copies", "component_id"))
    return join_counted(docs, classes, "fp", "copies").select(
        F.col("key").alias(key), F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id"
    )
