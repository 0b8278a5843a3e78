"""Places within reach of each other, at the date line and the poles as well."""

from __future__ import annotations

from grantline.operators.places import innovation_hotspots, near_pairs


def test_near_across_date_line_and_pole(spark):
    rows = [("a", 0.0, 179.9), ("b", 0.0, -179.9), ("c", 0.0, 179.0), ("n", 89.9, 0.0), ("m", 89.9, 180.0), ("x", 45.0, 0.0), ("y", 45.44, 0.0), ("z", 45.46, 0.0)]
    found = near_pairs(spark.createDataFrame(rows, "location_id string, latitude double, longitude double"), 50)
    pairs = {tuple(r) for r in found.where("location_id < near_id").collect()}
    assert pairs == {("a", "b"), ("m", "n"), ("x", "y"), ("y", "z")}


def test_counts_around_a_place(spark):
    places = [("a", 10.0, 10.0), ("a", 50.0, 10.0), ("b", 10.1, 10.0), ("c", 50.1, 10.0), ("d", float("nan"), 1.0), ("e", None, 1.0), ("f", 91.0, 1.0), ("g", 10.0, 10.0)]
    people = [("1", "i", None, "a"), ("1", "i", None, "a"), ("1", "j", None, "b"), ("2", None, None, "c"), ("3", "k", None, "d"), ("3", "k", None, None), ("4", "k", None, "f")]
    table = spark.createDataFrame(people, "patent_id string, inventor_id string, name string, location_id string")
    got = innovation_hotspots(table, spark.createDataFrame(places, "location_id string, latitude double, longitude double")).collect()
    assert {r.location_id: tuple(r)[1:] for r in got} == {"a": (2, 1, 2, 2), "b": (1, 1, 1, 2), "c": (1, 1, 2, 1)}
