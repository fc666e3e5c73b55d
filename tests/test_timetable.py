"""Timetable, completeness and history queries on few made-up flights, worked out by hand or by plain loops."""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from conftest import folder
from tarmac.operators.distinct_history import distinct_in_any_period, store_monthly_values
from tarmac.operators.similar_codes import nearest_codes
from tarmac.plans import star_folder, timetable
from tarmac.schema import FLIGHTS_SCHEMA


def flights(spark, rows):
    """Made-up flights: dicts with a date ``on`` and any columns; the others have plain values."""
    plain = {"AIRLINE": "AA", "FLIGHT_NUMBER": 1, "ORIGIN_AIRPORT": "X", "DESTINATION_AIRPORT": "Y",
             "SCHEDULED_DEPARTURE": 900, "CANCELLED": 0, "LOADED_AT": datetime(2017, 1, 1, tzinfo=timezone.utc)}
    full = [plain | {"YEAR": r["on"].year, "MONTH": r["on"].month, "DAY": r["on"].day} | r for r in rows]
    return spark.createDataFrame([tuple(r.get(f.name) for f in FLIGHTS_SCHEMA) for r in full], FLIGHTS_SCHEMA)


def test_codes_without_a_common_character_have_no_repair(spark):
    schema = "kind string, code string"
    codes = spark.createDataFrame([("a", c) for c in (" c1", "C", "zz", "", "12345", "É", None, "xC")] + [("b", "C1")], schema)
    listed = spark.createDataFrame([("a", c) for c in ("C1", "C2", "é1", "Cy", "C1", None)], schema)
    got = sorted(map(tuple, nearest_codes(codes, listed, "kind").collect()), key=repr)
    assert got == sorted([
        ("a", " c1", "C1", 0), ("a", "C", "C1", 1), ("a", "C", "C2", 1), ("a", "C", "Cy", 1), ("a", "zz", None, None),
        ("a", "", None, None), ("a", "12345", "C2", 4),  # the 1 of C1 is too far from its place to save anything
        ("a", "É", None, None), ("a", "xC", None, None), ("b", "C1", None, None)], key=repr)


def test_crowding_reaches_across_midnight(spark):
    day = date(2016, 2, 29)
    rows = [(day, 2345), (day, 2345), (day + timedelta(1), 15), (day + timedelta(1), 16), (day, 2315), (day, 2314)]
    got = timetable.departure_congestion(flights(spark, [
        {"on": on, "SCHEDULED_DEPARTURE": at, "FLIGHT_NUMBER": i} for i, (on, at) in enumerate(rows)] + [{"on": day, "SCHEDULED_DEPARTURE": 2314, "FLIGHT_NUMBER": 5, "CANCELLED": 1}]))
    assert {r["flight_number"]: r["nearby_departures"] for r in got.collect()} == {0: 3, 1: 3, 2: 3, 3: 1, 4: 3, 5: 1}


def test_periods_list_exactly_the_dates_flown(spark):
    path = folder("odd")
    got = star_folder.schedule_periods(spark, path)
    listed = (got.withColumn("on", F.explode(F.sequence("first_date", "last_date")))
              .where(F.expr("contains(weekdays, cast(weekday(on) + 1 as string))")).select("airline", "flight_number", "on"))
    flown = star_folder.StarFolder(spark, path).flights().select(
        "AIRLINE", "FLIGHT_NUMBER", F.make_date("YEAR", "MONTH", "DAY")).distinct()
    assert listed.count() == flown.count()
    assert listed.exceptAll(flown).count() == 0


def test_neighbours_of_a_cancelled_flight_may_lie_months_away(spark):
    new = datetime(2018, 1, 1, tzinfo=timezone.utc)
    got = timetable.last_flown_before_cancellation(flights(spark, [
        {"on": date(2014, 3, 1), "AIRLINE": None}, {"on": date(2015, 5, 5), "CANCELLED": 1},
        {"on": date(2015, 5, 5), "FLIGHT_NUMBER": 2},  # at the very same time
        {"on": date(2016, 7, 1)}, {"on": date(2016, 7, 1), "CANCELLED": 1, "LOADED_AT": new},
        {"on": date(2016, 7, 1), "SCHEDULED_DEPARTURE": 901},
        {"on": date(2016, 7, 2), "CANCELLED": 1, "DESTINATION_AIRPORT": "Z"},
        {"on": date(2016, 7, 2), "CANCELLED": 1, "DESTINATION_AIRPORT": None}]))
    assert {(r["year"], r["destination_airport"]): tuple(r)[8:] for r in got.collect()} == {
        (2015, "Y"): (date(2014, 3, 1), 900, date(2016, 7, 1), 901),
        (2016, "Y"): (date(2015, 5, 5), 900, date(2016, 7, 1), 901), (2016, "Z"): (None,) * 4}


def test_months_may_be_stored_in_any_order_and_twice(spark, scratch_dir):
    seen = {(2015, 3): "ab", (2015, 1): "a", (2014, 12): "bc", (2015, 7): "c"}
    path = f"{scratch_dir}/months"
    for month, values in [*seen.items(), ((2015, 3), "b")]:
        rows = spark.createDataFrame([(*month, "k", v) for v in values], "YEAR int, MONTH int, k string, v string")
        store_monthly_values(rows, ["v"], "k", path)
    got = {(tuple(r["first"]), tuple(r["last"])): r["distinct_values"]
           for r in distinct_in_any_period(spark.read.parquet(path), ["v"], "k").collect()}
    assert got == {(a, b): len({v for m, vs in seen.items() if a <= m <= b for v in vs}) for a in seen for b in seen if a <= b}
