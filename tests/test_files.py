"""Text round trips: TSV feed reading and headed CSV writing/reading."""

from __future__ import annotations

import os

import pytest

from grantline.operators import clean
from grantline.plans import queries as q
from grantline.sources import files
from grantline.sources.feeds import read_feed_tsv
from grantline.sources.workspace import work_path
from tests.compare import as_multiset, rows_of_spark
from tests.fixtures import edge_feeds, write_feeds

# Invented grant rows whose titles hold the characters CSV/TSV quoting must survive.
TRICKY_TITLES = [
    'He said "hi", then left',
    "tab\tinside",
    "line one\nline two",
    "ends with a backslash \\",
    "   leading blanks",
    "trailing blanks   ",
    "non-ASCII: Ünïcødé — 特許",
    "comma, separated, words",
    '""',
]


def _tsv_field(value):
    if value is None:
        return ""
    if any(ch in value for ch in '\t\n"'):
        return '"' + value.replace('"', '""') + '"'
    return value


def test_tsv_reader_picks_columns_by_name(spark, tmp_path):
    header = ["filename", "patent_title", "withdrawn", "patent_id", "wipo_kind", "patent_date", "num_claims", "patent_type"]
    rows = []
    for i, title in enumerate(TRICKY_TITLES + [None, "NA"]):
        rec = {
            "filename": "ipg150106.xml",
            "patent_title": title,
            "withdrawn": "0",
            "patent_id": f"0{1000 + i}",
            "wipo_kind": "B2",
            "patent_date": "2015-01-06" if i % 2 else "n/a",
            "num_claims": str(i),
            "patent_type": "utility",
        }
        rows.append(rec)
    path = os.path.join(tmp_path, "g_patent.tsv")
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write("\t".join(header) + "\n")
        for rec in rows:
            fh.write("\t".join(_tsv_field(rec[h]) for h in header) + "\n")
    got = read_feed_tsv(spark, path, ("patent_id", "patent_type", "patent_date", "patent_title")).collect()
    assert [r.patent_id for r in got] == [r["patent_id"] for r in rows]
    titles = [r.patent_title for r in got]
    assert titles[: len(TRICKY_TITLES)] == TRICKY_TITLES
    assert titles[-2:] == [None, None]
    assert [r.patent_date for r in got][:2] == [None, "2015-01-06"]
    assert q.read_patent_feed_tsv(spark, path).columns == ["patent_id", "patent_type", "patent_date", "patent_title"]


def test_clean_csv_round_trip(spark, tmp_path):
    data = [(f"0{2000 + i}", "utility", "2016-01-05", t, 2016) for i, t in enumerate(TRICKY_TITLES)]
    data.append(("D2999", None, "2017-02-07", None, 2017))
    df = spark.createDataFrame(data, "patent_id string, patent_type string, patent_date string, patent_title string, year int")
    path = str(tmp_path / "patents")
    files.write_clean_csv(df, path)
    back = files.read_clean_csv(spark, path, columns=clean.PATENT_COLUMNS, int_columns=("year",))
    assert back.dtypes == df.dtypes
    assert sorted(map(tuple, back.collect())) == sorted(data, key=lambda r: r)


def test_clean_csv_round_trip_query_equals_clean_patents(spark):
    from tests.conftest import data_dir

    feeds = data_dir("odd")
    a = sorted(map(tuple, q.clean_csv_round_trip(spark, feeds).collect()), key=repr)
    b = sorted(map(tuple, q.clean_patents(spark, feeds).collect()), key=repr)
    assert a == b


def test_report_csvs_read_back_in_order(spark):
    from tests.conftest import data_dir

    got = q.export_report_csvs(spark, data_dir("odd")).collect()
    reports = {}
    for r in got:
        reports.setdefault(r.report, []).append((r.position, r.label, r.value))
    assert set(reports) == {"top_inventors.csv", "top_companies.csv", "country_trends.csv", "yearly_trends.csv"}
    countries = [v for _, _, v in sorted(reports["country_trends.csv"])]
    assert countries == sorted(countries, reverse=True)
    years = [int(lbl) for _, lbl, _ in sorted(reports["yearly_trends.csv"])]
    assert years == sorted(years)


def test_report_labels_keep_token_like_names(spark, tmp_path):
    from pyspark.sql import functions as F

    from grantline.plans import jobs

    # Invented company names that look like missing-value markers.
    lst = spark.createDataFrame(
        [(1, "NA", 5), (2, "None", 4), (3, None, 3), (4, 'Q "R", S', 2)], "position int, name string, patent_count long"
    )
    countries = spark.createDataFrame([(1, "NA", 9)], "position int, country string, patent_count long")
    yearly = spark.createDataFrame([(2020, 7)], "year int, patents_granted long")
    totals = spark.createDataFrame([(1, 1, 1)], "total_patents long, total_inventors long, total_companies long")
    out = str(tmp_path / "reports")
    jobs.export_report_csvs(jobs.ReportLists(totals, lst, lst, countries, yearly), out)
    back = jobs.read_report_csvs(spark, out).where(F.col("report") == "top_companies.csv").orderBy("position")
    assert [(r.position, r.label, r.value) for r in back.collect()] == [
        (1, "NA", 5), (2, "None", 4), (3, None, 3), (4, 'Q "R", S', 2)
    ]


def test_convert_tsv_feeds_round_trip(spark, tmp_path):
    from grantline.plans import queries as named
    from grantline.sources.feeds import FEEDS, convert_tsv_feeds
    from tests.conftest import data_dir

    feeds = data_dir("odd")
    tsv_dir = tmp_path / "tsv"
    tsv_dir.mkdir()
    for feed in FEEDS.values():
        table = spark.read.parquet(feed.path(feeds)).toPandas()
        with open(tsv_dir / f"{feed.table}.tsv", "w", encoding="utf-8", newline="") as fh:
            fh.write("\t".join(table.columns) + "\n")
            for rec in table.itertuples(index=False):
                fh.write("\t".join(_tsv_field(None if v is None or v != v else str(v)) for v in rec) + "\n")
    out = str(tmp_path / "parquet")
    convert_tsv_feeds(spark, str(tsv_dir), out)
    for feed in FEEDS.values():
        assert spark.read.parquet(feed.path(out)).dtypes == spark.read.parquet(feed.path(feeds)).dtypes
    for name in ("clean_patents", "clean_inventors", "clean_locations", "clean_companies",
                 "clean_applications", "summary_totals", "key_audit_raw", "rejected_patent_rows"):
        a = sorted(map(tuple, getattr(named, name)(spark, out).collect()), key=repr)
        b = sorted(map(tuple, getattr(named, name)(spark, feeds).collect()), key=repr)
        assert a == b, name


@pytest.mark.parametrize("query, table", [
    (q.clean_patents, "patents"), (q.clean_inventors, "inventors"), (q.clean_locations, "locations"),
    (q.clean_companies, "companies"), (q.clean_applications, "applications"), (q.build_relationships, "relationships"),
])
def test_cleaned_table_is_stored_and_replaced(spark, tmp_path, query, table):
    feeds = write_feeds(str(tmp_path / "feeds"), edge_feeds())
    query(spark, feeds)
    found = rows_of_spark(query(spark, feeds))
    stored = spark.read.parquet(work_path(spark, query.__name__, table))
    assert found and as_multiset(rows_of_spark(stored)) == as_multiset(found)
