"""Estimated distinct routes stay within 5% (rounded up to a whole route) of the exact count."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from conftest import folder
from tarmac.plans import star_folder
from tarmac.plans.reports import unique_routes_approx
from tarmac.plans.star_folder import StarFolder


@pytest.mark.parametrize("data", ["sf0.01", "sf0.1", "odd"])
def test_estimate_within_bound_for_every_code(spark, data):
    path = folder(data)
    est = {r.airline: r.unique_routes for r in star_folder.unique_routes_approx(spark, path).collect()}
    exact = {r.airline: r.n for r in StarFolder(spark, path).flights()
             .groupBy(F.col("AIRLINE").alias("airline"))
             .agg(F.count_distinct(F.struct("ORIGIN_AIRPORT", "DESTINATION_AIRPORT")).alias("n"))
             .collect()}
    assert set(est) == set(exact)
    for code, n in exact.items():
        assert abs(est[code] - n) <= math.ceil(0.05 * n), (code, est[code], n)


def test_repeated_rows_do_not_change_the_estimate(spark):
    fl = StarFolder(spark, folder("sf0.01")).flights()
    once = {r.airline: r.unique_routes for r in unique_routes_approx(fl).collect()}
    twice = {r.airline: r.unique_routes for r in unique_routes_approx(fl.unionByName(fl)).collect()}
    assert once == twice
