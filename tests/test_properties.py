"""Laws that hold for any flights table, checked on generated tables with odd values."""

from __future__ import annotations

import math
from datetime import datetime, timedelta

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tarmac.functions.expressions import late_departure_first, late_either
from tarmac.operators.lookups import Dimension
from tarmac.plans import audits, reports, views
from tarmac.plans.profiles import DASHBOARD, WAREHOUSE
from tarmac.schema import FLIGHTS_SCHEMA

CODES = st.sampled_from(["AA", "BB", "CC", "ZZ", " AA", "aa", None])
PORTS = st.sampled_from(["AAA", "BBB", "CCC", "XXX", None])
DELAY = st.one_of(st.none(), st.integers(-30, 30))
REASON = st.sampled_from([None, "", "A", "B", "C", "D", "B "])


@st.composite
def flight(draw):
    dep, arr = draw(DELAY), draw(DELAY)
    return {
        "YEAR": draw(st.sampled_from([2014, 2015, 2016])), "MONTH": draw(st.integers(1, 12)),
        "DAY": 1, "DAY_OF_WEEK": 1, "AIRLINE": draw(CODES), "FLIGHT_NUMBER": draw(st.integers(1, 5)),
        "TAIL_NUMBER": None, "ORIGIN_AIRPORT": draw(PORTS) or "AAA",
        "DESTINATION_AIRPORT": draw(PORTS), "SCHEDULED_DEPARTURE": 600, "DEPARTURE_TIME": None,
        "DEPARTURE_DELAY": dep, "DISTANCE": 100, "ARRIVAL_DELAY": arr, "DIVERTED": 0,
        "CANCELLED": 0, "CANCELLATION_REASON": draw(REASON),
        "AIR_SYSTEM_DELAY": draw(DELAY), "SECURITY_DELAY": None, "AIRLINE_DELAY": draw(DELAY),
        "LATE_AIRCRAFT_DELAY": None, "WEATHER_DELAY": None, "SOURCE_FILE": "f.csv",
        "LOADED_AT": datetime(2015, 1, 1) + timedelta(hours=draw(st.integers(0, 5000))),
    }


TABLES = st.lists(flight(), min_size=0, max_size=40)
SETTINGS = settings(max_examples=6, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture,
                                           HealthCheck.too_slow])


def dims(spark):
    # Made up for the test: a repeated code (last row wins) and a code with no name.
    al = spark.createDataFrame([("AA", "Alder"), ("BB", "Birch"), ("CC", None), ("AA", "Aspen")],
                               "IATA_CODE string, AIRLINE string")
    ap = spark.createDataFrame([("AAA", "Ashford"), ("BBB", "Bayview"), ("CCC", "Ashford")],
                               "IATA_CODE string, AIRPORT string")
    return (Dimension(al.coalesce(1), "IATA_CODE", "AIRLINE"),
            Dimension(ap.coalesce(1), "IATA_CODE", "AIRPORT"))


def frame(spark, rows):
    return spark.createDataFrame([[r[f.name] for f in FLIGHTS_SCHEMA.fields] for r in rows],
                                 FLIGHTS_SCHEMA)


def total(df, c):
    return df.agg(F.sum(c)).first()[0] or 0


@SETTINGS
@given(TABLES)
def test_counts_sum_to_rows_and_labels_keep_row_count(spark, rows):
    fl = frame(spark, rows)
    al, ap = dims(spark)
    assert total(reports.monthly_flights(fl, al, ap, DASHBOARD), "flights") == len(rows)
    assert audits.flights_labelled(fl, al, ap).count() == len(rows)
    assert total(reports.delay_rate(fl, al, DASHBOARD, year=None), "flights") == len(rows)


@SETTINGS
@given(TABLES)
def test_departure_first_implies_either(spark, rows):
    fl = frame(spark, rows)
    bad = fl.where(late_departure_first() & ~late_either()).count()
    assert bad == 0
    rec = reports.delay_rule_reconciliation(fl).collect()
    for r in rec:
        assert r.late_either - r.late_departure_first == r.left_on_time_arrived_late
        assert r.late_departure_first <= r.late_either <= r.flights


@SETTINGS
@given(TABLES)
def test_cancellation_total_is_its_parts(spark, rows):
    fl = frame(spark, rows)
    _, ap = dims(spark)
    for r in reports.cancellations(fl, ap, DASHBOARD).collect():
        assert r.cancelled == r.carrier + r.weather + r.national_air_system + r.security
    for r in reports.cancellations(fl, ap, WAREHOUSE).collect():
        assert r.cancelled >= r.carrier + r.weather + r.national_air_system + r.security


@SETTINGS
@given(TABLES)
def test_all_filters_change_nothing_and_repeats_leave_routes(spark, rows):
    fl = frame(spark, rows)
    al, ap = dims(spark)
    r1 = reports.monthly_flights(fl, al, ap, DASHBOARD)
    assert views.monthly_flights_filtered(r1).count() == r1.count()
    once = sorted((tuple(r) for r in reports.unique_routes(fl, al, WAREHOUSE).collect()), key=repr)
    twice = sorted((tuple(r) for r in reports.unique_routes(fl.unionByName(fl), al,
                                                           WAREHOUSE).collect()), key=repr)
    assert once == twice


@SETTINGS
@given(TABLES)
def test_monthly_rate_sums_to_yearly_rate(spark, rows):
    fl = frame(spark, rows)
    al, _ = dims(spark)
    monthly = reports.monthly_delay_rate(fl, al).where("year = 2015")
    yearly = reports.delay_rate(fl, al, DASHBOARD)
    assert total(monthly, "delayed") == total(yearly, "delayed")
    assert total(monthly, "flights") == total(yearly, "flights")
    for r in yearly.collect():
        assert 0.0 <= r.delay_fraction <= 1.0 and not math.isnan(r.delay_fraction)


@SETTINGS
@given(TABLES)
def test_route_counts_agree_with_unique_routes(spark, rows):
    fl = frame(spark, rows)
    al, _ = dims(spark)
    per_code = {r.airline: r.unique_routes for r in reports.unique_routes_approx(fl).collect()}
    listed = audits.route_list(fl).groupBy("airline").count().collect()
    assert {r.airline: r["count"] for r in listed} == per_code
    assert total(reports.route_flight_counts(fl, al), "flights") == len(rows)
