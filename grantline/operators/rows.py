"""Combining single-row results without a join."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def side_by_side(*rows: DataFrame) -> DataFrame:
    """One row holding the columns of several one-row DataFrames.

    Each input is a global aggregate (exactly one row) with its own column
    names. The rows are stacked with NULL in the columns they lack and
    collapsed with ``first(..., ignorenulls)``, so no join of any kind is
    planned.
    """
    names = [c for r in rows for c in r.columns]
    types = {f.name: f.dataType for r in rows for f in r.schema.fields}
    padded = [
        r.select(*[F.col(c) if c in r.columns else F.lit(None).cast(types[c]).alias(c) for c in names])
        for r in rows
    ]
    stacked = reduce(lambda a, b: a.unionByName(b), padded)
    return stacked.agg(*[F.first(c, ignorenulls=True).alias(c) for c in names])
