"""Storage layouts and published tables hold exactly the rows written."""

from __future__ import annotations

from grantline.operators import clean
from grantline.plans import jobs
from grantline.plans.cleaned import Cleaned
from grantline.sources.tables import BUCKET_COLUMN, lookup, write_lookup_layout
from tests.conftest import data_dir


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_bucket_layout_round_trip_and_lookups(spark, tmp_path):
    c = Cleaned(spark, data_dir("odd"))
    rel = c.relationships
    path = str(tmp_path / "rel")
    write_lookup_layout(rel, path, "inventor_id", buckets=16)
    stored = spark.read.parquet(path).drop(BUCKET_COLUMN).select(*clean.RELATIONSHIP_COLUMNS)
    assert rows(stored) == rows(rel)
    some = [r.inventor_id for r in rel.where("inventor_id IS NOT NULL").select("inventor_id").distinct().limit(5).collect()]
    for value in some:
        got = lookup(spark, path, "inventor_id", value).select(*clean.RELATIONSHIP_COLUMNS)
        assert rows(got) == rows(rel.where(rel.inventor_id == value))
    assert lookup(spark, path, "inventor_id", None).count() == 0


def test_year_layout_round_trip(spark, tmp_path):
    patents = Cleaned(spark, data_dir("odd")).patents
    path = str(tmp_path / "patents")
    write_lookup_layout(patents, path, "year", by_value=True)
    stored = spark.read.parquet(path).select(*clean.PATENT_COLUMNS)
    assert rows(stored) == rows(patents)


def test_loaded_tables_equal_cleaned_tables(spark, tmp_path):
    feeds = data_dir("odd")
    out = str(tmp_path / "clean")
    jobs.clean_raw_feeds(spark, feeds, out)
    jobs.load_clean_tables(spark, out, str(tmp_path / "tables"))
    c = Cleaned(spark, feeds)
    for name, df in [
        ("patents", c.patents),
        ("inventors", c.inventors),
        ("locations", c.locations),
        ("companies", c.companies),
        ("applications", c.applications),
        ("relationships", c.relationships),
    ]:
        published = spark.table(name)
        assert published.columns == df.columns, name
        assert rows(published) == rows(df), name
