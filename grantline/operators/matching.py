"""Finding the known inventor behind a name that comes without an id."""

from __future__ import annotations

import unicodedata

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantline.sources.workspace import reliable_checkpoint


def name_keys(names: DataFrame) -> DataFrame:
    """``(name, key)`` per distinct name; spellings that differ in case, form of accents or white space share a key."""

    @F.arrow_udf("string")
    def fold(texts: pa.Array) -> pa.Array:
        folded = (unicodedata.normalize("NFD", text).casefold() for text in texts.to_pylist())
        return pa.array([unicodedata.normalize("NFC", " ".join(text.split())) for text in folded], pa.string())

    return names.where("name IS NOT NULL").select("name").distinct().select("name", fold("name").alias("key"))


def link_new_inventors(patents: DataFrame, inventors: DataFrame, new_from: int = 2025) -> DataFrame:
    """``(patent_id, name, location_id, inventor_id)`` for the inventors of grants from the year ``new_from`` on.

    Ids come from earlier grants alone; those on new grants are not read. A
    name that one known person has means that person. Of several namesakes it
    means the one who was at the same place before. It stays without an id if
    that is none or several of them, if nobody is known by it, or if it is NULL.
    """
    years = patents.groupBy("patent_id").agg(F.min("year").alias("year"))
    new_grants = years.where(F.col("year") >= new_from).select("patent_id")
    new = inventors.drop("inventor_id").join(new_grants, "patent_id", "left_semi")
    new = reliable_checkpoint(new.select("patent_id", "name", "location_id").distinct())
    known = inventors.where("inventor_id IS NOT NULL AND name IS NOT NULL")
    known = known.join(years.where(F.col("year") < new_from), "patent_id", "left_semi")
    known = known.select("name", "location_id", "inventor_id").distinct()

    people = reliable_checkpoint(known.join(name_keys(known), "name").select("key", "location_id", "inventor_id").distinct())
    one = F.when(F.min("inventor_id") == F.max("inventor_id"), F.min("inventor_id"))
    by_name = people.groupBy("key").agg(one.alias("only"))
    by_place = people.groupBy("key", "location_id").agg(one.alias("only_there"))

    # names and places are looked up once each, however many grants they stand on
    asked = new.where("name IS NOT NULL").select("name", "location_id").distinct()
    asked = asked.join(name_keys(new), "name").join(by_name, "key").join(by_place, ["key", "location_id"], "left")
    answers = asked.select(
        F.col("name").alias("asked_name"), F.col("location_id").alias("asked_place"), F.coalesce("only", "only_there").alias("inventor_id")
    ).where("inventor_id IS NOT NULL")
    found = new.join(answers, F.expr("name = asked_name AND location_id <=> asked_place"), "left")
    return found.select("patent_id", "name", "location_id", "inventor_id")
