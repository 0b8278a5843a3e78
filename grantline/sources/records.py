"""Separated text whose quoted fields hold line breaks, read by many tasks.

A line ends a record if the number of double quotes up to it is even. A first
pass counts the quotes of every split, which tells for each whether it begins
within a quoted field. Splits then put their records together on their own;
only records that reach over the end of a split are joined afterwards.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from grantline.sources.workspace import reliable_checkpoint

#: A record, the split it began in and its turn among those; ``part_of`` marks parts of a record cut by a split's end.
RECORDS = "file long, block long, turn long, part_of long, record string"


def _assemble(inside: dict[tuple[int, int], int]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Puts the lines of splits together to records.

    ``inside`` has the splits that begin within a record, and where it began.
    The function is sent to executors as it stands, so it uses no other of this module.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split, held, is_open, turn, part_of = None, [], False, 0, None

        def found(texts: pa.Array, first: int, origin: int | None) -> pa.RecordBatch:
            n = len(texts)
            columns = [[split[0]] * n, [split[1]] * n, range(first, first + n), [origin] * n]
            names = ["file", "block", "turn", "part_of", "record"]
            return pa.RecordBatch.from_arrays([*(pa.array(c, pa.int64()) for c in columns), texts], names)

        def rest() -> Iterator[pa.RecordBatch]:
            """What the end of the split cuts off."""
            if held:
                yield found(pa.array(["\n".join(held)]), turn, split[1] if part_of is None else part_of)

        for batch in batches:
            files, blocks, lines = batch.column(0).to_numpy(), batch.column(1).to_numpy(), batch.column(2)
            odd = pc.count_substring(lines, '"').to_numpy() % 2
            borders = np.flatnonzero((np.diff(files) != 0) | (np.diff(blocks) != 0)) + 1
            for start, end in zip([0, *borders], [*borders, len(files)]):
                if start == end:
                    continue
                if split != (files[start], blocks[start]):
                    yield from rest()
                    split, held, turn = (int(files[start]), int(blocks[start])), [], 0
                    part_of = inside.get(split)
                    is_open = part_of is not None
                after = np.flatnonzero((np.cumsum(odd[start:end]) + is_open) % 2 == 0) + start + 1
                if is_open and len(after):
                    text = pa.array(["\n".join(held + lines[start : after[0]].to_pylist())])
                    yield found(text, turn, part_of)
                    turn += part_of is None
                    start, after, held, part_of, is_open = after[0], after[1:], [], None, False
                if not is_open and len(after):
                    begin = np.append(start, after[:-1])
                    if len(after) == after[-1] - start:
                        texts = lines[start : after[-1]]
                    else:
                        texts = pa.array(["\n".join(lines[a:b].to_pylist()) for a, b in zip(begin, after)])
                    yield found(texts, turn, None)
                    turn += len(after)
                    start = after[-1]
                if start < end:
                    held += lines[start:end].to_pylist()
                    is_open = True
        yield from rest()

    return run


def read_records(spark: SparkSession, path: str, order: str | None = None) -> tuple[str, DataFrame]:
    """The header line of the text at ``path`` and its records, in no order, as a column ``record``.

    Double quotes enclose fields that hold a line break, with inner quotes
    doubled. ``path`` is a file or a folder of files that all begin with the
    same header; blank lines are passed over. ``order`` adds a column with each
    record's place in the files, counted from 0, files taken by path. A quoted
    field that is never closed is an error.
    """
    source = spark.read.option("lineSep", "\n").text(path)
    file, block = F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block")
    header = source.first()
    if header is None:
        raise ValueError(f"{path} has no header")

    odd = (F.length("value") - F.length(F.replace("value", F.lit('"')))) % 2
    counted = source.select(file, block, F.col("_metadata.file_path").alias("path"), odd.alias("odd"))
    splits = reliable_checkpoint(counted.groupBy("path", "file", "block").agg((F.sum("odd") % 2).alias("turns"), F.max("odd").alias("any")))
    in_file = Window.partitionBy("path").orderBy("block")
    opened = splits.withColumn("open", (F.sum("turns").over(in_file) - F.col("turns")) % 2 == 1)
    # the record that is open at a split's beginning began in the last split that is not all within it
    own = F.when(~F.col("open") | (F.col("any") == 1), F.col("block"))
    began = F.last(own, ignorenulls=True).over(in_file.rowsBetween(Window.unboundedPreceding, -1))
    inside = {(r.file, r.block): r.began for r in opened.withColumn("began", began).where("open").collect()}
    unclosed = splits.groupBy("path").agg((F.sum("turns") % 2).alias("odd")).where("odd = 1").first()
    if unclosed:
        raise ValueError(f"{unclosed.path} ends within a quoted field")

    lines = source.select(file, block, "value")
    records = lines.mapInArrow(_assemble(inside), RECORDS).where("part_of IS NULL").drop("part_of")
    if inside:
        cut = {*inside, *((name, began) for (name, _), began in inside.items())}
        keys = [F.xxhash64(F.lit(name).cast("long"), F.lit(begin).cast("long")) for name, begin in cut]
        parts = lines.where(F.xxhash64("file", "block").isin(keys)).mapInArrow(_assemble(inside), RECORDS).where("part_of IS NOT NULL")
        parts = parts.groupBy("file", F.col("part_of").alias("begin")).agg(F.sort_array(F.collect_list(F.struct("block", "turn", "record"))).alias("parts"))
        text = F.array_join(F.transform("parts", lambda part: part["record"]), "\n")
        records = records.unionByName(parts.select("file", F.col("begin").alias("block"), F.col("parts")[0]["turn"].alias("turn"), text.alias("record")))
    # a file's first record is its header
    records = records.where("NOT (block = 0 AND turn = 0)")
    if order:
        counts = records.groupBy("file", "block").agg(F.count("*").alias("n"), F.min("turn").alias("first"))
        before = F.sum("n").over(Window.orderBy("path", "block")) - F.col("n") - F.col("first")
        starts = counts.join(splits, ["file", "block"]).select("file", "block", before.alias("before"))
        records = records.join(starts, ["file", "block"]).withColumn(order, F.col("before") + F.col("turn"))
    columns = ["record", *([order] if order else [])]
    if header.value.endswith("\r"):
        records = records.withColumn("record", F.regexp_replace("record", "\r$", ""))
    return header.value.removesuffix("\r"), records.where("record != ''").select(columns)
