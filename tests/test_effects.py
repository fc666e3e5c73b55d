"""Adjusted delays against solving the whole least-squares problem row by row."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from conftest import duck, folder
from tarmac.plans import star_folder, trends
from tarmac.schema import FLIGHTS_SCHEMA


@pytest.mark.parametrize("data", ["sf0.001", "odd"])
def test_adjusted_delays_solve_the_whole_problem(spark, data):
    path = folder(data)
    rows = duck("""SELECT coalesce(AIRLINE, '?') AS a, coalesce(ORIGIN_AIRPORT, '?') AS o, coalesce(DESTINATION_AIRPORT, '?') AS d,
                   YEAR * 12 + MONTH AS m, ARRIVAL_DELAY AS y FROM flights WHERE ARRIVAL_DELAY IS NOT NULL""", path)
    design = np.hstack([np.ones((len(rows), 1)), *(pd.get_dummies(rows[c]).to_numpy(float) for c in "aodm")])
    penalty = np.eye(design.shape[1])
    penalty[0, 0] = 0
    effects = np.linalg.solve(design.T @ design + penalty, design.T @ rows["y"].to_numpy(float))
    names = sorted(rows["a"].unique())
    plain = rows.groupby("a")["y"].agg(["size", "mean"])
    got = {r["airline"] or "?": r for r in star_folder.airline_delay_adjusted(spark, path).collect()}
    assert sorted(got) == names
    for i, name in enumerate(names):
        assert got[name]["flights"] == plain["size"][name]
        assert got[name]["mean_delay"] == pytest.approx(plain["mean"][name])
        assert got[name]["adjusted_delay"] == pytest.approx(effects[0] + effects[1 + i], rel=1e-6)


def test_no_flights_give_no_airlines(spark):
    assert trends.airline_delay_adjusted(spark.createDataFrame([], FLIGHTS_SCHEMA)).count() == 0
