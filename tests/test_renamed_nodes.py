"""Airports behind digit codes, told by distances: made-up networks with known answers, and the given flights."""

from __future__ import annotations

import random

import pytest

from conftest import duck, folder
from tarmac.operators.renamed_nodes import match_nodes
from tarmac.plans import star_folder

LINKS = "a string, b string, length int"


def test_renamed_nodes_are_found_from_part_of_their_links(spark):
    rng = random.Random(5)
    names = [f"K{i}" for i in range(60)]
    renamed = dict(zip(names, (str(n) for n in rng.sample(range(10_000, 99_999), 60)), strict=True))
    # Made-up links from three hubs and between others; many share a length.
    links = {tuple(sorted((rng.choice(names[:3]) if rng.random() < 0.5 else rng.choice(names), rng.choice(names)))) for _ in range(400)}
    known = [(a, b, rng.randint(50, 250)) for a, b in sorted(links)]
    unknown = [(renamed[b], renamed[a], n) for a, b, n in known if rng.random() < 0.7]
    got = dict(map(tuple, match_nodes(spark.createDataFrame(unknown, LINKS), spark.createDataFrame(known, LINKS)).collect()))
    linked = {x for a, b, _ in unknown if a != b for x in (a, b)}
    assert got == {new: old for old, new in renamed.items() if new in linked}


def test_no_match_is_given_twice_or_without_a_common_length(spark):
    unknown = spark.createDataFrame([("1", "2", 10), ("1", "3", 10), ("4", "5", 99), ("6", "6", 10), ("7", None, 10)], LINKS)
    known = spark.createDataFrame([("A", "B", 10), ("A", "C", 11), (None, "D", 10)], LINKS)
    got = dict(map(tuple, match_nodes(unknown, known).collect()))
    assert set(got) < {"1", "2", "3"} and sorted(got.values()) == ["A", "B"]
    assert match_nodes(unknown.limit(0), known).count() == 0


@pytest.mark.parametrize(("data", "least"), [("sf0.001", 0.7), ("sf0.01", 0.9), ("sf0.1", 0.9), ("odd", 0.9)])
def test_recovered_airports_fit_the_flights(spark, data, least):
    rows = star_folder.airport_code_recovery(spark, folder(data)).collect()
    airport = {r["code"]: r["airport"] for r in rows}
    given = [a for a in airport.values() if a is not None]
    assert len(airport) == len(rows) and len(set(given)) == len(given)
    used = duck("""SELECT code, count(*) AS n FROM (
        SELECT DISTINCT i, unnest([ORIGIN_AIRPORT, DESTINATION_AIRPORT]) AS code
        FROM (SELECT *, row_number() OVER () AS i FROM flights)) WHERE regexp_full_match(code, '[0-9]+') GROUP BY code""", folder(data))
    assert {r["code"]: r["flights"] for r in rows} == dict(zip(used["code"], used["n"], strict=True))

    routes = duck("""SELECT ORIGIN_AIRPORT AS a, DESTINATION_AIRPORT AS b, DISTANCE AS d, count(*) AS n FROM flights
                     WHERE a IS NOT NULL AND b IS NOT NULL GROUP BY ALL""", folder(data))
    routes = list(routes.itertuples(index=False, name=None))
    usual = {(a, b, d) for a, b, d, _ in routes if not a.isdigit() and not b.isdigit()}
    pairs = {(a, b) for a, b, _ in usual}
    coded = [((airport[a], airport[b]), d, n) for a, b, d, n in routes if a.isdigit() and b.isdigit()]
    found = sum(n for pair, _, n in coded if pair in pairs)
    assert found >= least * sum(n for *_, n in coded)
    assert sum(n for pair, d, n in coded if (*pair, d) in usual) >= 0.99 * found
