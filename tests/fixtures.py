"""Small hand-made feeds, written as Parquet datasets for the readers.

All values are invented for the tests: ids, names, places and dates are not
real records.
"""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.parquet as pq

from grantline.sources.feeds import FEEDS

_ARROW = {"string": pa.string(), "integer": pa.int32(), "long": pa.int64(), "double": pa.float64()}


def write_feeds(folder: str, feeds: dict[str, list[dict]]) -> str:
    """Write each feed (keyed by FEEDS name) with its full schema; missing columns are NULL."""
    os.makedirs(folder, exist_ok=True)
    for name, feed in FEEDS.items():
        rows = feeds.get(name, [])
        fields = [(f.name, _ARROW[f.dataType.typeName()]) for f in feed.schema.fields]
        schema = pa.schema(fields)
        cols = {n: [r.get(n) for r in rows] for n, _ in fields}
        pq.write_table(pa.table(cols, schema=schema), os.path.join(folder, f"{feed.table}.parquet"))
    return folder


def _split(line: str) -> list[str | None]:
    return [v if v != "" else None for v in line.split("|")]


def table(columns: str, *lines: str) -> list[dict]:
    """Rows from ``a|b|c`` lines; an empty field is NULL."""
    names = columns.split("|")
    return [dict(zip(names, _split(line))) for line in lines]


def edge_feeds() -> dict[str, list[dict]]:
    """The edge-case feeds: scope cut-off, repeats, namesakes, missing parts, bad dates."""
    patents = table(
        "patent_id|patent_type|patent_date|patent_title",
        "0100|utility|2014-12-30|Hinge",
        "0101|utility|2015-01-06|Valve",
        "0102|utility|2015-06-02|Pump",
        "D103|design|2016-03-01|Lamp",
        "0104|utility|2016-07-05|Filter",
        "0105|plant|2026-01-06|Rose",
    )
    abstracts = table(
        "patent_id|patent_abstract",
        "0100|Old text",
        "0101|A valve",
        "0101|A valve",
        "0102|",
    )
    inventors = table(
        "patent_id|inventor_id|disambig_inventor_name_first|disambig_inventor_name_last|location_id",
        "0100|i1|Ann|Lee|L1",
        "0101|i1|Ann|Lee|L1",
        "0101|i1|Ann|Lee|L1",
        "0102|i1|Anne|Lee|L2",
        "D103|i1|Ann|Lee|L1",
        "0101|i2|Bo|Kim|L2",
        "0102|i2|Bo|Kim|L2",
        "0101|i3||Roe|L3",
        "0102|i3||Roe|L3",
        "0102|i4|Bo|Kim|L1",
        "D103|i5|||",
        "D103|i6|Cy|Oke|L4",
    )
    for i, row in enumerate(inventors):
        row["inventor_sequence"] = i
    locations = table(
        "location_id|disambig_country",
        "L1|US",
        "L1|US",
        "L2|JP",
        "L3|",
        "L4|NA",
        "L5|DE",
    )
    assignees = table(
        "patent_id|assignee_id|disambig_assignee_organization|assignee_type",
        "0100|a1|Acme, Inc.|2",
        "0101|a1|Acme, Inc.|2",
        "0101|a2|Borel|3",
        "0102|a1|Acme, Inc.|2",
        "0102|a1|Acme, Inc.|3",
        "D103|a3||4",
        "0104|a2|Borel|3",
    )
    for i, row in enumerate(assignees):
        row["assignee_sequence"] = i
    applications = table(
        "patent_id|filing_date",
        "0100|2012-01-01",
        "0101|1074-05-01",
        "0101|2013-05-01",
        "0101|2012-02-02",
        "0102|1900-01-01",
        "D103|1899-12-31",
    )
    for i, row in enumerate(applications):
        row["feed_row"] = i + 1
        row["application_id"] = f"00/{i:08d}"
    return {
        "patents": patents,
        "abstracts": abstracts,
        "inventors": inventors,
        "locations": locations,
        "assignees": assignees,
        "applications": applications,
    }
