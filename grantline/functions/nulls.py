"""The missing-value rule applied to every raw text column.

Patent feeds mark missing values in many ways. A text value that equals one of
the tokens below exactly (case and white space included) is read as NULL; any
other text is kept as written. Passing ``EMPTY_ONLY`` keeps real values such as
the country code ``NA`` (Namibia) or the surname ``None``.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# The missing-value tokens of the common CSV readers (pandas' default na_values).
NULL_TOKENS: tuple[str, ...] = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Only the empty string counts as missing.
EMPTY_ONLY: tuple[str, ...] = ("",)


def _sql_text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _token_list(tokens: Sequence[str]) -> str:
    return ", ".join(_sql_text(t) for t in tokens)


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def null_if_token(col: Column | str, tokens: Sequence[str] = NULL_TOKENS) -> Column:
    """NULL when ``col`` equals one of ``tokens``, else ``col`` unchanged."""
    c = F.col(col) if isinstance(col, str) else col
    if not tokens:
        return c
    listed = F.expr(f"array({_token_list(tokens)})")
    return F.when(F.array_contains(listed, c), F.lit(None).cast(StringType())).otherwise(c)


def apply_null_tokens(
    df: DataFrame,
    tokens: Sequence[str] = NULL_TOKENS,
    columns: Iterable[str] | None = None,
) -> DataFrame:
    """Apply the null-token rule to every string column (or to ``columns``).

    Column order, names and non-text columns are unchanged. The rule is one
    SQL projection, so it is planned in a single step and stays inside the
    scan's whole-stage-codegen span.
    """
    if not tokens:
        return df
    wanted = set(columns) if columns is not None else None
    listed = _token_list(tokens)
    exprs = []
    for field in df.schema.fields:
        name = _quoted(field.name)
        is_text = isinstance(field.dataType, StringType)
        if is_text and (wanted is None or field.name in wanted):
            exprs.append(f"CASE WHEN {name} IN ({listed}) THEN CAST(NULL AS STRING) ELSE {name} END AS {name}")
        else:
            exprs.append(name)
    return df.selectExpr(*exprs)
