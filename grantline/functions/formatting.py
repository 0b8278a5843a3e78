"""Number formatting for console and chart reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def thousands(col: Column) -> Column:
    """Whole number with a comma between every three digits: ``1,234,567``."""
    return F.format_number(col.cast("long"), 0)


def percent_label(col: Column) -> Column:
    """One-decimal percent label such as ``48.4%``."""
    return F.format_string("%1.1f%%", col)
