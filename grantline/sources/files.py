"""Headed CSV text and JSON report files.

Spark writes every dataset as a folder of part files. Report writers coalesce
their (bounded, already ranked) rows to one part, so each report folder holds a
single file in list order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantline.functions.nulls import NULL_TOKENS, apply_null_tokens

# Writer options that keep text exactly: doubled quotes instead of backslash
# escapes, no trimming, NULL as an empty field.
_CSV_WRITE = {
    "header": True,
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "lineSep": "\n",
}


def write_clean_csv(
    df: DataFrame, path: str, single_file: bool = False, order_by: Sequence = ()
) -> None:
    """Replace ``path`` with ``df`` as headed comma-separated text.

    ``single_file`` coalesces to one part file, sorted by ``order_by``; use it
    only for bounded results such as reports.
    """
    out = df
    if single_file:
        out = df.coalesce(1)
        if order_by:
            out = out.sortWithinPartitions(*order_by)
    out.write.mode("overwrite").options(**_CSV_WRITE).csv(path)


def read_clean_csv(
    spark: SparkSession,
    path: str,
    columns: Sequence[str] | None = None,
    tokens: Sequence[str] = NULL_TOKENS,
    int_columns: Sequence[str] = (),
    long_columns: Sequence[str] = (),
    multi_line: bool = True,
) -> DataFrame:
    """Read headed CSV written by :func:`write_clean_csv` back, by header name.

    Every value is read as text and the null-token rule applied; the named
    integer columns are then converted with ``try_cast``.
    """
    df = (
        spark.read.option("header", True)
        .option("sep", ",")
        .option("quote", '"')
        .option("escape", '"')
        .option("inferSchema", False)
        .option("multiLine", multi_line)
        .option("mode", "FAILFAST")
        .csv(path)
    )
    if columns is not None:
        df = df.select(*columns)
    df = apply_null_tokens(df, tokens)
    casts = {c: "int" for c in int_columns} | {c: "bigint" for c in long_columns}
    return df.select(
        *[F.col(c).try_cast(casts[c]).alias(c) if c in casts else F.col(c) for c in df.columns]
    )


def write_json_report(df: DataFrame, path: str, pretty: bool = True) -> None:
    """Replace ``path`` with ``df``'s rows as JSON objects.

    NULL fields are written as ``null`` rather than dropped, and non-ASCII
    text is kept as it is. ``pretty`` indents each object for people to read
    (read such files back with the ``multiLine`` JSON option); otherwise each
    object is one line.
    """
    options = {"ignoreNullFields": "false", "pretty": "true" if pretty else "false"}
    body = F.to_json(F.struct(*[F.col(c) for c in df.columns]), options)
    df.select(body.alias("value")).coalesce(1).write.mode("overwrite").text(path)
