"""Inventor networks against union-find over all pairs."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from grantline.operators import networks

INVENTORS = "patent_id string, inventor_id string, name string, location_id string"


def by_pairs(rows: list[tuple]) -> dict[str, tuple]:
    teams: dict[str, set] = {}
    for patent, inventor, *_ in rows:
        if inventor is not None:
            teams.setdefault(patent, set()).add(inventor)
    parent = {i: i for team in teams.values() for i in team}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    others = {i: set() for i in parent}
    for team in teams.values():
        for i in team:
            others[i] |= team - {i}
        for i in team:
            low, high = sorted((root(i), root(min(team))))
            parent[high] = low
    sizes = Counter(root(i) for i in parent)
    return {i: (len(others[i]), root(i), sizes[root(i)]) for i in parent}


def assert_networks(spark, rows: list[tuple]) -> None:
    got = networks.inventor_networks(spark.createDataFrame(rows, INVENTORS)).collect()
    assert {r.inventor_id: tuple(r)[1:] for r in got} == by_pairs(rows)
    assert len(got) == len({r.inventor_id for r in got})


def random_rows(seed: int, grants: int, people: int) -> list[tuple]:
    chosen = random.Random(seed)
    rows = []
    for grant in range(grants):
        for _ in range(chosen.choice([1, 1, 2, 3, 6])):
            inventor = chosen.choice([None, "Zoë", "ſ"]) if chosen.random() < 0.02 else f"i{chosen.randrange(people):x}"
            rows += [(f"p{grant}", inventor, chosen.choice(["Ann", "Anne"]), None)] * chosen.choice([1, 1, 2])
    return rows


@pytest.mark.parametrize("seed", [1, 2])
def test_random_grants(spark, seed):
    assert_networks(spark, random_rows(seed, 150, 200 * seed))


def test_long_chain_and_large_team(spark, monkeypatch):
    order = list(range(150))
    random.Random(4).shuffle(order)
    chain = [(f"c{i}", f"n{order[j]:03}", None, None) for i in range(149) for j in (i, i + 1)]
    team = [("large", f"t{i:04}", None, None) for i in range(1500)] + [("other", "t0007", None, None), ("other", "u", None, None)]
    monkeypatch.setattr(networks, "LARGE", 50)  # also broadcast the facts of keys that are large here
    monkeypatch.setattr(networks, "SHARE", 20)
    assert_networks(spark, chain + team)


def test_no_inventors(spark):
    assert networks.inventor_networks(spark.createDataFrame([], INVENTORS)).count() == 0
    assert networks.inventor_networks(spark.createDataFrame([("p", None, None, None)], INVENTORS)).count() == 0
    assert networks.inventor_influence(spark.createDataFrame([], INVENTORS)).count() == 0


def test_influence_solves_its_equations(spark):
    rows = random_rows(7, 120, 90) + [("alone", "z", "Ann", None)]
    rows += [(f"star{i}", who, None, None) for i in range(40) for who in ("hub", f"s{i}")]
    people = sorted({r[1] for r in rows if r[1] is not None})
    place = {who: at for at, who in enumerate(people)}
    member = np.zeros((len({r[0] for r in rows}), len(people)))
    grants = {name: at for at, name in enumerate(sorted({r[0] for r in rows}))}
    for grant, who, *_ in rows:
        if who is not None:
            member[grants[grant], place[who]] = 1
    strength = member.T @ member
    np.fill_diagonal(strength, 0)
    passed = strength / np.maximum(1, strength.sum(axis=0))
    exact = np.linalg.solve(np.eye(len(people)) - 0.85 * passed, np.full(len(people), 0.15))
    exact[strength.sum(axis=0) == 0] = 1
    got = {r.inventor_id: r.influence for r in networks.inventor_influence(spark.createDataFrame(rows, INVENTORS)).collect()}
    assert set(got) == set(people)
    assert max(abs(got[who] / exact[place[who]] - 1) for who in people) < 0.01
    assert np.mean(list(got.values())) == pytest.approx(1, abs=0.01)


def test_influence_takes_few_steps(spark, monkeypatch):
    rounds = []
    stored = networks.reliable_checkpoint
    monkeypatch.setattr(networks, "reliable_checkpoint", lambda df: rounds.append(df.columns) or stored(df))
    stars = [(f"star{i}", who, None, None) for i in range(60) for who in (f"hub{i % 2}", f"s{i}")] + [("hubs", f"hub{i}", None, None) for i in range(2)]
    got = {r.inventor_id: r.influence for r in networks.inventor_influence(spark.createDataFrame(stars, INVENTORS)).collect()}
    assert np.mean(list(got.values())) == pytest.approx(1, abs=0.01)
    assert networks.STEPS * sum("before" in columns for columns in rounds[1:]) <= 35
