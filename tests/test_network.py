"""Airport importance against the exact solution of its equations, and paths against searching every way."""

from __future__ import annotations

import random

import numpy as np
import pytest

from conftest import folder
from tarmac.plans import star_folder
from tarmac.plans.network import airport_importance, critical_airports, shortest_routes


def exact(flights):
    """(departures, arrivals, importance) per airport, solved as one dense linear system."""
    legs = [(a, b) for a, b in flights if a is not None and b is not None]
    if not legs:
        return {}
    names = sorted({x for leg in legs for x in leg})
    at, n = {x: i for i, x in enumerate(names)}, len(names)
    counts = np.zeros((n, n))
    for a, b in legs:
        counts[at[b], at[a]] += 1
    out = counts.sum(axis=0)
    share = np.where(out > 0, counts / np.maximum(out, 1), 1 / n)
    solved = np.linalg.solve(np.eye(n) - 0.85 * share, np.full(n, 0.15 / n))
    return {x: (int(out[i]), int(counts[i].sum()), solved[i]) for x, i in at.items()}


def check(got, expected):
    got = {r["airport"]: r for r in got.collect()}
    assert got.keys() == expected.keys()
    for airport, (departures, arrivals, importance) in expected.items():
        row = got[airport]
        assert (row["departures"], row["arrivals"]) == (departures, arrivals)
        assert row["importance"] == pytest.approx(importance, rel=1e-3)
    assert sum(r["importance"] for r in got.values()) == pytest.approx(1 if expected else 0)


@pytest.mark.parametrize("legs", [
    [],
    [("A", None)],
    [("A", "A")],
    # B has no departures, C and D swap forever, one leg repeats and one returns to its origin.
    [("A", "B"), ("A", "B"), ("A", "C"), ("C", "D"), ("D", "C"), ("A", "A"), ("D", None)],
])
def test_small_networks(spark, legs):
    schema = "ORIGIN_AIRPORT string, DESTINATION_AIRPORT string"
    check(airport_importance(spark.createDataFrame(legs, schema)), exact(legs))


def test_whole_table(spark):
    path = folder("sf0.001")
    legs = star_folder.StarFolder(spark, path).flights().select("ORIGIN_AIRPORT", "DESTINATION_AIRPORT")
    check(star_folder.airport_importance(spark, path), exact([tuple(r) for r in legs.collect()]))


def reached(links, start, gone=None):
    found, open_ = {start}, [start]
    while open_:
        open_ = [b for a, b in links if a in open_ and b not in found and b != gone]
        found.update(open_)
    return found


def critical(legs):
    links = {x for a, b in legs if None not in (a, b) and a != b for x in ((a, b), (b, a))}
    out = {}
    for gone in {a for a, _ in links}:
        left, sizes = reached(links, gone) - {gone}, []
        while left:
            part = reached(links, min(left), gone)
            left, sizes = left - part, [*sizes, len(part)]
        if len(sizes) > 1:
            out[gone] = (len(sizes), sum(sizes) - max(sizes))
    return out


def test_airports_that_others_depend_on(spark):
    """Made-up networks: a line, a ring with a tail, a star, two separate networks, and sparse random ones."""
    rng = random.Random(7)
    nets = [list(zip("abcde", "bcdef")), [*zip("abcd", "bcda"), ("f", "d"), ("f", "g")], [("x", y) for y in "abcd"]]
    nets += [[(f"{rng.randrange(14):02}", f"{rng.randrange(14):02}") for _ in range(16)] for _ in range(3)]
    # One table holds all of them as separate networks.
    legs = [tuple(f"{i}{x}" for x in leg) for i, net in enumerate(nets) for leg in net] + [("z", None), ("z", "z")]
    table = spark.createDataFrame(legs + legs[:5], "ORIGIN_AIRPORT string, DESTINATION_AIRPORT string")
    assert {r["airport"]: (r["parts"], r["cut_off"]) for r in critical_airports(table).collect()} == critical(legs)
    assert critical_airports(table.where("false")).count() == 0


def test_critical_airports_of_the_whole_table(spark):
    path = folder("sf0.001")
    legs = {tuple(r) for r in star_folder.StarFolder(spark, path).flights().select(
        "ORIGIN_AIRPORT", "DESTINATION_AIRPORT").distinct().collect()}
    got = star_folder.critical_airports(spark, path).collect()
    assert {r["airport"]: (r["parts"], r["cut_off"]) for r in got} == critical(legs)


def test_journeys_stop_where_they_say(spark):
    legs = [("A", "B", 5), ("A", "B", 4), ("B", "C", 4), ("A", "C", 9), ("C", "D", 1), ("D", "E", 1), ("A", "A", 1), ("C", None, 1)]
    table = spark.createDataFrame(legs, "ORIGIN_AIRPORT string, DESTINATION_AIRPORT string, DISTANCE int")
    got = {r["origin_airport"] + r["destination_airport"]: tuple(r)[2:] for r in shortest_routes(table).collect()}
    assert got == {"AB": (4, 1, []), "BC": (4, 1, []), "CD": (1, 1, []), "DE": (1, 1, []), "AC": (8, 2, ["B"]),
                   "BD": (5, 2, ["C"]), "CE": (2, 2, ["D"]), "AD": (9, 3, ["B", "C"]), "BE": (6, 3, ["C", "D"]),
                   "AE": (11, 3, ["C", "D"])}
