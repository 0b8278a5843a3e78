"""Portfolios of companies and the movement of inventors between them."""

from __future__ import annotations

import unicodedata
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from grantline.operators.analytics import company_patent_counts
from grantline.sources.workspace import reliable_checkpoint


def _owners(companies: DataFrame) -> DataFrame:
    """Distinct ``patent_id, company_id`` of owners that have an id."""
    return companies.where("assignee_id IS NOT NULL").select("patent_id", F.col("assignee_id").alias("company_id")).distinct()


def company_profiles(patents: DataFrame, inventors: DataFrame, locations: DataFrame, companies: DataFrame) -> DataFrame:
    """One row per company id: grants, active years, inventors, countries, leading inventor and jointly owned grants.

    Each measure is first counted per company and inventor, country or partner,
    which combines within map tasks, so the largest company is no burden. The
    few figures per company are then stacked and gathered in one grouping.
    """
    owners = _owners(companies)
    years = owners.join(patents.select("patent_id", "year"), "patent_id").groupBy("company_id")
    people = inventors.where("inventor_id IS NOT NULL").select("patent_id", "inventor_id").distinct()
    shared = owners.join(people, "patent_id").groupBy("company_id", "inventor_id").agg(F.count("*").alias("n"))
    places = inventors.join(locations, "location_id").select("patent_id", "country").distinct()
    countries = owners.join(places, "patent_id").select("company_id", "country").distinct().groupBy("company_id")
    joint = owners.groupBy("patent_id").agg(F.count("*").alias("n")).where("n > 1").select("patent_id")
    joint = owners.join(joint, "patent_id")
    pairs = joint.join(joint.select("patent_id", F.col("company_id").alias("partner")), "patent_id").where("company_id != partner")

    names = company_patent_counts(companies).where("assignee_id IS NOT NULL")
    figures = [
        names.select(F.col("assignee_id").alias("company_id"), "name", "patent_count"),
        years.agg(F.min("year").alias("first_year"), F.max("year").alias("last_year")),
        # most shared grants first, then the smallest id
        shared.groupBy("company_id").agg(
            F.count("*").alias("inventor_count"), F.min(F.struct(-F.col("n"), "inventor_id"))["inventor_id"].alias("lead_inventor_id")
        ),
        countries.agg(F.count("*").alias("country_count")),
        joint.groupBy("company_id").agg(F.count("*").alias("joint_patent_count")),
        pairs.select("company_id", "partner").distinct().groupBy("company_id").agg(F.count("*").alias("partner_count")),
    ]
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), figures)
    one = lambda name: F.max(name).alias(name)
    count = lambda name: F.coalesce(F.max(name), F.lit(0)).alias(name)
    return stacked.groupBy("company_id").agg(
        one("name"), count("patent_count"), one("first_year"), one("last_year"), count("inventor_count"), count("country_count"),
        one("lead_inventor_id"), count("joint_patent_count"), count("partner_count"),
    )


def company_inventor_flow(patents: DataFrame, inventors: DataFrame, companies: DataFrame) -> DataFrame:
    """``from_company_id, to_company_id, inventor_count``: inventors that a company gained from another.

    Someone joins a company in their first year with it, if they were with any
    company before, and comes from every company of the latest such year.
    """
    years = patents.select("patent_id", "year").distinct()
    people = inventors.where("inventor_id IS NOT NULL").select("patent_id", "inventor_id").distinct()
    active = people.join(_owners(companies), "patent_id").join(years, "patent_id")
    by_year = active.groupBy("inventor_id", "year").agg(F.collect_set("company_id").alias("at"))
    before = F.lag("at").over(Window.partitionBy("inventor_id").orderBy("year")).alias("before")
    steps = by_year.select("inventor_id", "year", "at", before).withColumn("to_company_id", F.explode("at"))
    joined = steps.groupBy("inventor_id", "to_company_id").agg(F.min_by("before", "year").alias("before"))
    pairs = joined.select(F.explode("before").alias("from_company_id"), "to_company_id")
    return pairs.groupBy("from_company_id", "to_company_id").agg(F.count("*").alias("inventor_count"))


def name_cores(companies: DataFrame) -> DataFrame:
    """Distinct ``company_id, core``: names in lower case and composed form, reduced to letters, marks and numbers."""

    @F.arrow_udf("string")
    def compose(names: pa.Array) -> pa.Array:
        return pa.array([unicodedata.normalize("NFC", name) for name in names.to_pylist()], pa.string())

    named = companies.where("assignee_id IS NOT NULL AND name IS NOT NULL")
    lower = named.select(F.col("assignee_id").alias("company_id"), F.lower("name").alias("name")).distinct()
    core = F.regexp_replace(compose("name"), r"[^\p{L}\p{M}\p{N}]", "")
    return lower.select("company_id", core.alias("core")).where("core != ''").distinct()


def likely_duplicates(companies: DataFrame, inventors: DataFrame) -> DataFrame:
    """``(company_a, company_b, name_distance, shared_inventor_count)``: ids whose names are equal or one error apart.

    Two cores that differ by one character are equal once at most one is taken
    out of each. So cores meet under the hashes of all they leave with one
    character less, not pair by pair, and only those that meet are compared.
    """
    named = reliable_checkpoint(name_cores(companies))
    cores = named.select("core").distinct()
    less = F.transform(F.sequence(F.lit(1), F.length("core")), lambda i: F.concat(F.col("core").substr(F.lit(1), i - 1), F.col("core").substr(i + 1, F.length("core"))))
    keys = F.array_distinct(F.transform(F.array_append(less, F.col("core")), lambda text: F.xxhash64(text)))
    met = cores.select("core", F.explode(keys).alias("key"))
    close = met.join(met.select("key", F.col("core").alias("other")), "key").where("core < other").select("core", "other").distinct()
    close = close.where(F.levenshtein("core", "other") == 1)

    b = named.select(F.col("company_id").alias("id_b"), F.col("core").alias("other"))
    same = named.join(b.withColumnRenamed("other", "core"), "core").select("company_id", "id_b", F.lit(0).alias("distance"))
    one_off = named.join(close, "core").join(b, "other").select("company_id", "id_b", F.lit(1).alias("distance"))
    pairs = same.unionByName(one_off).where("company_id != id_b").groupBy(
        F.least("company_id", "id_b").alias("company_a"), F.greatest("company_id", "id_b").alias("company_b")
    ).agg(F.min("distance").alias("name_distance"))
    pairs = reliable_checkpoint(pairs)

    people = inventors.where("inventor_id IS NOT NULL").select("patent_id", "inventor_id").distinct()
    known = pairs.select(F.explode(F.array("company_a", "company_b")).alias("company_id")).distinct()
    people = _owners(companies).join(known, "company_id", "left_semi").join(people, "patent_id").select("company_id", "inventor_id").distinct()
    shared = pairs.join(people.withColumnRenamed("company_id", "company_a"), "company_a")
    shared = shared.join(people.withColumnRenamed("company_id", "company_b"), ["company_b", "inventor_id"])
    counts = shared.groupBy("company_a", "company_b").agg(F.count("*").alias("shared_inventor_count"))
    return pairs.join(counts, ["company_a", "company_b"], "left").fillna(0, ["shared_inventor_count"])
