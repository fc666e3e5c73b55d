"""Each query with reference SQL returns the same rows as that SQL run by DuckDB."""

from __future__ import annotations

import pytest

from conftest import assert_same_rows, duck, folder
from tarmac.plans import star_folder, star_operators
from tarmac.plans.oracles import load_oracles

ORACLES = load_oracles()
FOLDERS = ["sf0.01", "odd"]


def query(name):
    return getattr(star_folder, name, None) or getattr(star_operators, name)


@pytest.mark.parametrize("data", FOLDERS)
@pytest.mark.parametrize("name", sorted(ORACLES))
def test_query_matches_reference_sql(spark, name, data):
    path = folder(data)
    expected = duck(ORACLES[name], path)
    got = query(name)(spark, path)
    assert_same_rows(got, expected)


def test_route_pair_keeps_null_destinations(spark):
    path = folder("odd")
    got = star_operators.route_pair(spark, path)
    assert got.columns == ["AIRLINE", "route"]
    rows = got.where("route.destination IS NULL").count()
    expected = duck("SELECT count(*) AS n FROM flights WHERE DESTINATION_AIRPORT IS NULL", path)
    assert rows == int(expected["n"][0]) and rows > 0
    assert got.count() == int(duck("SELECT count(*) AS n FROM flights", path)["n"][0])
