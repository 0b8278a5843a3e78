"""Deliveries in any split and order give the tables of one cleaning run."""

from __future__ import annotations

import random

import pytest

from grantline.plans import deliveries
from grantline.plans.cleaned import Cleaned
from grantline.plans.jobs import TABLE_COLUMNS
from tests.compare import assert_same_rows, rows_of_spark
from tests.fixtures import edge_feeds, write_feeds


def split(feeds: dict[str, list[dict]], parts: int, chosen: random.Random) -> list[dict[str, list[dict]]]:
    out = [{name: [] for name in feeds} for _ in range(parts)]
    for name, rows in feeds.items():
        for row in rows:
            chosen.choice(out)[name].append(row)
    return out


def assert_store_equals(spark, store: str, feed_dir: str) -> None:
    whole = Cleaned(spark, feed_dir)
    for name in TABLE_COLUMNS:
        assert_same_rows(rows_of_spark(deliveries.stored_table(spark, store, name)), rows_of_spark(getattr(whole, name)))


def test_stopped_delivery_counts_once(spark, scratch_dir, monkeypatch):
    feeds, store = edge_feeds(), f"{scratch_dir}/store"
    children = {name: rows for name, rows in feeds.items() if name != "patents"}
    early = deliveries.read_delivery(spark, write_feeds(f"{scratch_dir}/early", children))
    late = deliveries.read_delivery(spark, write_feeds(f"{scratch_dir}/late", {"patents": feeds["patents"]}))
    assert deliveries.apply_delivery(spark, store, "early", early)
    assert deliveries.stored_table(spark, store, "inventors").count() == 0

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as stopped:
        stopped.setattr(deliveries, "_switch", stop)
        with pytest.raises(KeyboardInterrupt):
            deliveries.apply_delivery(spark, store, "late", late)
    assert deliveries.stored_table(spark, store, "patents").count() == 0
    left = set(deliveries.unused_folders(spark, store))
    assert left
    assert deliveries.apply_delivery(spark, store, "late", late)
    assert_store_equals(spark, store, write_feeds(f"{scratch_dir}/all", feeds))
    assert left < set(deliveries.unused_folders(spark, store))


def test_only_touched_buckets_are_rewritten(spark, scratch_dir):
    store = f"{scratch_dir}/store"
    patent = {"patent_type": "utility", "patent_date": "2020-01-07", "patent_title": "Hinge"}
    for name, number in (("a", "10100001"), ("b", "11200001"), ("c", "11200002")):
        folder = write_feeds(f"{scratch_dir}/{name}", {"patents": [patent | {"patent_id": number}]})
        deliveries.apply_delivery(spark, store, name, deliveries.read_delivery(spark, folder))
    places = deliveries.read_ledger(spark, store).places["patents"]
    assert sorted(folder[:6] for folder in places.values()) == ["000000", "000002"]
    deliveries.publish_stored_tables(spark, store)
    assert spark.sql("SELECT count(*) FROM patents").first()[0] == 3
