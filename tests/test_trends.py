"""The filter cube against separately filtered flights, and forecasts against a constant guess."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from conftest import folder
from tarmac.functions.expressions import late_departure_first, non_empty
from tarmac.plans import star_folder


@pytest.mark.parametrize("data", ["sf0.001", "odd"])
def test_cube_answers_each_setting_as_filtering_would(spark, data):
    path = folder(data)
    cube = star_folder.dashboard_cube(spark, path).cache()
    flights = star_folder.flights_labelled(spark, path).cache()
    keys = {"year": F.col("YEAR").cast("string"), "month": F.col("MONTH").cast("string"),
            "airline": F.col("airline_name"), "airport": F.col("origin_name")}
    for chosen in [(), ("year",), ("airline",), ("month", "airport"), ("year", "month", "airline", "airport")]:
        expected = (flights.withColumn("route", F.struct("ORIGIN_AIRPORT", "DESTINATION_AIRPORT"))
                    .select(*[(keys[k] if k in chosen else F.lit("ALL")).alias(f"{k}_choice") for k in keys], "route",
                            late_departure_first().alias("late"), non_empty("CANCELLATION_REASON").alias("gone"))
                    .groupBy(*[f"{k}_choice" for k in keys])
                    .agg(F.count(F.lit(1)), F.count_if("late"), F.count_if("gone"), F.count_distinct("route")))
        got = cube
        for k in keys:
            is_all = F.coalesce(F.col(k) == "ALL", F.lit(False))
            got = got.where(~is_all if k in chosen else is_all)
        assert sorted(map(repr, map(tuple, got.collect()))) == sorted(map(repr, map(tuple, expected.collect())))


def test_forecasts_beat_the_median_and_cover_every_flight(spark):
    path = folder("sf0.01")
    flights = star_folder.StarFolder(spark, path).flights()
    forecasts = star_folder.arrival_delay_forecast(spark, path).cache()
    assert forecasts.count() == flights.where("YEAR = 2016 AND CANCELLED = 0").count()
    assert forecasts.where("predicted IS NULL").count() == 0
    guess = flights.where("YEAR < 2016").agg(F.median("ARRIVAL_DELAY")).first()[0]
    errors = forecasts.agg(F.avg(F.abs(F.col("predicted") - F.col("arrival_delay"))),
                           F.avg(F.abs(F.lit(guess) - F.col("arrival_delay")))).first()
    assert errors[0] <= 0.6 * errors[1]
