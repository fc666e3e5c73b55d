"""Shifts of a share against all ways to cut a history, and silent aircraft over interrupted streams."""

from __future__ import annotations

import math
import os
from itertools import combinations

import numpy as np
import pyarrow.parquet as pq

from conftest import duck, folder
from tarmac.operators.change_points import best_periods
from tarmac.plans import star_folder


def cost(n, k, days):
    return 2 * (math.log(days) - sum(x * math.log(x / n) for x in (k, n - k) if x))


def test_no_other_way_to_cut_costs_less():
    rng = np.random.default_rng(2)
    for days in (1, 2, 9, 10):
        n = rng.integers(1, 40, days)
        k = rng.binomial(n, np.where(np.arange(days) < 5, 0.1, 0.7))
        ways = [[0, *cuts, days] for r in range(days) for cuts in combinations(range(1, days), r)]
        costs = [sum(cost(n[a:b].sum(), k[a:b].sum(), 30) for a, b in zip(way, way[1:], strict=False)) for way in ways]
        got = best_periods(n, k, 2 * math.log(30))
        assert [a for a, _ in got] + [days] == ways[int(np.argmin(costs))]


def test_periods_cover_all_flights_of_an_airline(spark):
    path = folder("odd")
    got = star_folder.late_share_breaks(spark, path).toPandas().fillna({"airline": "?"})
    rows = duck("""SELECT coalesce(AIRLINE, '?') AS airline, count(*) AS n, count(*) FILTER (CANCELLED = 1) AS cancelled,
                   count(*) FILTER (coalesce(DEPARTURE_DELAY, ARRIVAL_DELAY) > 0) AS late FROM flights GROUP BY ALL""", path)
    for measure in ("late", "cancelled"):
        own = got[got["measure"] == measure].groupby("airline").agg({"flights": "sum", "matching": "sum"})
        expected = rows.set_index("airline").reindex(own.index)
        assert len(own) == len(rows)
        assert (own["flights"] == expected["n"]).all()
        assert (own["matching"] == expected[measure]).all()
    ordered = got.sort_values(["airline", "measure", "first_date"])
    same = (ordered["measure"] == ordered["measure"].shift()) & (ordered["airline"] == ordered["airline"].shift())
    assert (ordered["first_date"] > ordered["last_date"].shift())[same].all()
