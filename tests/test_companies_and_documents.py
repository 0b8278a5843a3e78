"""Portfolios, inventor flow, nested records, link checks and the seven questions on small hand-made feeds."""

from __future__ import annotations

import json
import glob
import os
import random
import subprocess
import sys
import unicodedata

from grantline.operators import companies, documents, quality
from grantline.plans import jobs, queries, questions
from grantline.sources.workspace import work_path
from tests.fixtures import edge_feeds, table, write_feeds

PATENTS = "patent_id string, patent_type string, patent_date string, patent_title string, year int"
INVENTORS = "patent_id string, inventor_id string, name string, location_id string"
COMPANIES = "patent_id string, assignee_id string, name string, assignee_type string"


def small_tables(spark, grants: list[tuple[str, int, str, str]]):
    """Cleaned tables from ``(patent, year, inventors, companies)``, ids parted by spaces."""
    patents = [(p, None, None, None, year) for p, year, _, _ in grants]
    people = [(p, i, i.upper(), "L") for p, _, inventors, _ in grants for i in inventors.split()]
    owners = [(p, c, f"{c} Inc.", "2") for p, _, _, names in grants for c in names.split()]
    return spark.createDataFrame(patents, PATENTS), spark.createDataFrame(people, INVENTORS), spark.createDataFrame(owners, COMPANIES)


def flow(grants) -> dict[tuple[str, str], int]:
    """Inventor flow by walking every inventor's years."""
    years: dict[str, dict[int, set]] = {}
    for _, year, inventors, names in grants:
        for inventor in inventors.split():
            if names.split():
                years.setdefault(inventor, {}).setdefault(year, set()).update(names.split())
    moves = set()
    for inventor, at in years.items():
        known: set = set()
        for before, year in zip([None, *sorted(at)], sorted(at)):
            if before is not None:
                moves |= {(inventor, old, new) for new in at[year] - known for old in at[before]}
            known |= at[year]
    counts: dict[tuple[str, str], int] = {}
    for _, old, new in moves:
        counts[old, new] = counts.get((old, new), 0) + 1
    return counts


def test_flow_over_gaps_and_several_companies(spark):
    grants = [("1", 2015, "ann bo", "a b"), ("2", 2019, "ann", "c"), ("3", 2020, "ann bo", "a d"), ("4", 2020, "cy", "a"), ("5", 2020, "cy", "d"), ("5", 2021, "cy", "d")]
    want = {("a", "c"): 1, ("b", "c"): 1, ("c", "d"): 1, ("a", "d"): 1, ("b", "d"): 1}
    assert flow(grants) == want
    chosen = random.Random(1)
    some = [(str(n), chosen.randint(2015, 2024), " ".join(chosen.sample("pqrstuv", 2)), " ".join(chosen.sample("abcde", chosen.randint(0, 2)))) for n in range(120)]
    for rows in (grants, some):
        patents, people, owners = small_tables(spark, rows)
        got = companies.company_inventor_flow(patents, people, owners).collect()
        assert {tuple(r)[:2]: r.inventor_count for r in got} == flow(rows)


def test_profile_of_joint_and_lone_owners(spark):
    rows = [("1", 2015, "ann bo", "a b"), ("2", 2018, "bo", "a"), ("3", 2020, "", "a c b"), ("4", 2021, "cy", "d")]
    patents, people, owners = small_tables(spark, rows)
    places = spark.createDataFrame([("L", "US"), ("L", "CA")], "location_id string, country string")
    got = {r.company_id: tuple(r)[1:] for r in companies.company_profiles(patents, people, places, owners).collect()}
    assert got == {
        "a": ("a Inc.", 3, 2015, 2020, 2, 2, "bo", 2, 2),
        "b": ("b Inc.", 2, 2015, 2020, 2, 2, "ann", 2, 2),
        "c": ("c Inc.", 1, 2020, 2020, 0, 0, None, 1, 2),
        "d": ("d Inc.", 1, 2021, 2021, 1, 2, "cy", 0, 0),
    }


def test_documents_as_json_lines(spark, tmp_path):
    feeds = write_feeds(str(tmp_path), edge_feeds())
    got = {r.patent_id: r for r in queries.patent_documents(spark, feeds).collect()}
    assert set(got) == {"0101", "0102", "D103", "0104", "0105"}
    assert got["0105"].asDict(recursive=True) == {
        "patent_id": "0105", "year": 2026, "titles": ["Rose"], "abstracts": [], "filing_date": None, "inventors": [], "companies": []
    }
    assert [tuple(i) for i in got["0101"].inventors] == [("i1", "Ann Lee", "US"), ("i2", "Bo Kim", "JP"), ("i3", "Roe", None)]
    assert got["0101"].filing_date == "2013-05-01"
    lines = [json.loads(line) for path in glob.glob(work_path(spark, "patent_documents", "documents.json", "part-*")) for line in open(path.removeprefix("file:"))]
    assert {line["patent_id"] for line in lines} == set(got)
    assert all(list(line) == [part.split()[0] for part in documents.DOCUMENT.replace(", ", ",").split(",") if " " in part] for line in lines)


def test_links_without_target(spark, tmp_path):
    places = table("location_id|disambig_country", "a|US", "a|US", "b|JP", "|DE")
    people = table("patent_id|inventor_id|location_id", "1|x|a", "1|y|z", "2|y|z", "2|z|")
    feeds = write_feeds(str(tmp_path), {"locations": places, "inventors": people})
    got = {tuple(r)[:2]: tuple(r)[2:] for r in queries.feed_link_audit(spark, feeds).collect()}
    assert len(got) == 6 and got["g_assignee", "location_id"] == (0, 0, 0, 0, 2)
    assert got["g_inventor", "location_id"] == (4, 1, 2, 1, 1)
    assert got["g_inventor", "patent_id"] == (4, 0, 4, 2, 0)
    lost = spark.read.parquet(work_path(spark, "feed_link_audit", "g_inventor", "location_id"))
    assert sorted((r.patent_id, r.inventor_id) for r in lost.collect()) == [("1", "y"), ("2", "y")]
    people, places = (spark.read.parquet(f"{feeds}/{name}.parquet") for name in ("g_inventor", "g_location"))
    (law,) = quality.link_audit(people, "location_id", places, "location_id", "g_inventor").collect()
    found = people.join(places.select("location_id").distinct(), "location_id").count()
    assert law.n_rows - law.n_null - law.n_unmatched == found


def test_questions_in_a_process_of_their_own(spark, tmp_path):
    feeds = write_feeds(str(tmp_path / "feeds"), edge_feeds())
    jobs.clean_raw_feeds(spark, feeds, str(tmp_path / "clean"))
    jobs.load_clean_tables(spark, str(tmp_path / "clean"), str(tmp_path / "tables"))
    run = [queries.top_inventors, queries.top_companies, queries.top_countries, queries.yearly_trends]
    run += [queries.patent_details, queries.top_inventor_per_country, queries.inventor_ranking]
    text = lambda value: None if value is None else str(value)
    want = {f"Q{n}": [[text(v) for v in row] for row in query(spark, feeds).collect()] for n, query in enumerate(run, 1)}
    write_feeds(feeds, {})  # later changes of the feeds don't count

    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    command = [sys.executable, "-m", "grantline", "--cores", "2", "answer", str(tmp_path / "tables"), str(tmp_path / "out")]
    subprocess.run(command, check=True, cwd=root, timeout=300, capture_output=True)
    for question, rows in want.items():
        stored = spark.read.schema(questions.ANSWER).parquet(str(tmp_path / "out" / question)).orderBy("position").collect()
        assert [r.fields for r in stored] == rows
        assert [r.position for r in stored] == list(range(1, len(rows) + 1))


def one_error_apart(a: str, b: str) -> bool:
    """Whether one character inserted, removed or replaced turns ``a`` into ``b``, by trying every place."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(a == b[:i] + b[i + 1 :] for i in range(len(b)))


def test_names_one_error_apart(spark):
    chosen = random.Random(3)
    names = ["Acme, Inc.", "ACME INC", "Acne Inc", "Acmé Inc", "Acme\u0301 Inc", "A.", "B", "", "?!", None, "Acme Incs", "Äcme Incs"]
    names += ["".join(chosen.choices("ab", k=chosen.randint(1, 5))) for _ in range(40)]
    owners = [(str(n % 30), f"c{n:02}" if n != 6 else None, name, None) for n, name in enumerate(names)] + [("1", "c00", "Other name", None)]
    people = [(str(n), f"i{n % 7}", None, None) for n in range(30)] + [("2", None, None, None), ("1", "i3", None, None)]
    cores: dict[str, set] = {}
    worked: dict[str, set] = {}
    for patent, company, name, _ in owners:
        core = "".join(c for c in unicodedata.normalize("NFC", (name or "").lower()) if unicodedata.category(c)[0] in "LMN")
        if company and core:
            cores.setdefault(company, set()).add(core)
        if company:
            worked.setdefault(company, set()).update(i for p, i, _, _ in people if p == patent and i)
    want = {}
    for a in cores:
        for b in cores:
            near = any(one_error_apart(x, y) for x in cores[a] for y in cores[b])
            if a < b and (near or cores[a] & cores[b]):
                want[a, b] = (0 if cores[a] & cores[b] else 1, len(worked[a] & worked[b]))
    got = companies.likely_duplicates(spark.createDataFrame(owners, COMPANIES), spark.createDataFrame(people, INVENTORS)).collect()
    assert len(got) == len(want) and {tuple(r)[:2]: tuple(r)[2:] for r in got} == want
