"""Grant and filing years, read from the first four characters of a date."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def leading_year(col: Column) -> Column:
    """The first four characters of ``col`` as an integer year.

    NULL when ``col`` is NULL, shorter than four characters, or its first four
    characters are not all ASCII digits. The rest of the text is never checked,
    so ``2019-02-30`` and ``2018-06-12 00:00:00`` both give a year.
    """
    head = F.substring(col, 1, 4)
    return F.when(head.rlike("^[0-9]{4}$"), head.cast("int"))


def year_at_least_prefilter(col: Column, first_year: int) -> Column | None:
    """A cheap condition every row with ``leading_year(col) >= first_year`` meets.

    For a four-digit ``first_year``, a text whose first four characters are
    digits forming a year of at least ``first_year`` also compares at least
    ``str(first_year)`` as text. The comparison is a plain column predicate,
    so the Parquet reader can skip row groups by their min/max statistics;
    the exact check still runs afterwards. ``None`` when no such shortcut
    holds.
    """
    if 1000 <= first_year <= 9999:
        return col >= F.lit(str(first_year))
    return None
