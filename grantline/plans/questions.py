"""The seven analytical questions, answered from stored tables alone.

The first four are plain SQL over the tables by name; the others need steps
that one statement would plan badly (see the functions they call).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from grantline.operators import analytics, ranking
from grantline.plans.jobs import open_loaded_tables, run_concurrently
from grantline.sources.tables import sql_over_tables

#: The name of an id is that of its smallest grant and name, NULL first.
COUNTS_BY_ID = """
SELECT min(struct(patent_id, name IS NOT NULL, name)).name AS name, count(DISTINCT patent_id) AS patent_count
FROM {table} GROUP BY {key} ORDER BY patent_count DESC, {key} NULLS FIRST LIMIT :n
"""
TOP_INVENTORS = COUNTS_BY_ID.format(table="inventors", key="inventor_id")
TOP_COMPANIES = COUNTS_BY_ID.format(table="companies", key="assignee_id")
TOP_COUNTRIES = """
SELECT country, count(DISTINCT patent_id) AS patent_count
FROM inventors JOIN locations USING (location_id) GROUP BY country ORDER BY patent_count DESC, country LIMIT :n
"""
YEARLY_TRENDS = "SELECT year, count(*) AS patents_granted FROM patents WHERE year IS NOT NULL GROUP BY year ORDER BY year"

#: A question's answer as stored: one row per answer row, in order.
ANSWER = "position int, fields array<string>"


def answers(spark: SparkSession, n: int = 20) -> dict[str, DataFrame]:
    """Each question's answer, in order, from the tables published by name."""
    patents, inventors, locations, companies = map(spark.table, ("patents", "inventors", "locations", "companies"))
    return {
        "Q1": sql_over_tables(spark, TOP_INVENTORS, n=n),
        "Q2": sql_over_tables(spark, TOP_COMPANIES, n=n),
        "Q3": sql_over_tables(spark, TOP_COUNTRIES, n=n),
        "Q4": sql_over_tables(spark, YEARLY_TRENDS),
        "Q5": analytics.patent_details(patents, inventors, locations, companies, n),
        "Q6": analytics.top_inventor_per_country(inventors, locations, n),
        "Q7": ranking.inventor_ranking(ranking.materialized(analytics.inventor_patent_counts(inventors)), n),
    }


def answer_questions(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Answer all questions from the tables that a load job stored below ``tables_dir``; no feed is read.

    Each answer is written as a table ``<out_dir>/Q1`` to ``Q7``, replacing an
    earlier one. Returns ``question, position, fields`` of all answers, values
    as text.
    """
    open_loaded_tables(spark, tables_dir)
    out = out_dir.rstrip("/")

    def store(question: str, answer: DataFrame) -> None:
        numbered = answer.withColumn("_at", F.monotonically_increasing_id())  # ascends in the order of the answer
        position = F.row_number().over(Window.orderBy("_at")).alias("position")
        fields = F.array(*[F.col(c).cast("string") for c in answer.columns]).alias("fields")
        numbered.select(position, fields).write.mode("overwrite").parquet(f"{out}/{question}")

    found = answers(spark)
    run_concurrently([lambda q=q, a=a: store(q, a) for q, a in found.items()])
    read = [spark.read.schema(ANSWER).parquet(f"{out}/{q}").select(F.lit(q).alias("question"), "*") for q in found]
    return reduce(DataFrame.unionByName, read)
