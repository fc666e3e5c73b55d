"""Both report families on a 12-flight fixture, read from CSV, with hand-checked results."""

from __future__ import annotations

import os

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tarmac.operators.lookups import Dimension
from tarmac.plans import reports, views
from tarmac.plans.profiles import DASHBOARD, WAREHOUSE
from tarmac.sources.csv import csv_scan, read_flights_csv

AIRLINES = """IATA_CODE,AIRLINE
AA,Alder Air
BB,Birch Air
CC,Cedar Air
DD,Dune Air
"""
AIRPORTS = """IATA_CODE,AIRPORT
AAA,Ashford
BBB,Bayview
CCC,Cliffside
"""
FLIGHT_HEADER = ("YEAR,MONTH,AIRLINE,ORIGIN_AIRPORT,DESTINATION_AIRPORT,DEPARTURE_DELAY,ARRIVAL_DELAY,"
                 "CANCELLATION_REASON,AIR_SYSTEM_DELAY,SECURITY_DELAY,AIRLINE_DELAY,"
                 "LATE_AIRCRAFT_DELAY,WEATHER_DELAY")
FLIGHTS = [
    "2015,1,AA,AAA,BBB,10,20,,5,0,15,0,0",
    "2015,1,AA,AAA,BBB,-3,16,,16,0,0,0,0",
    "2015,2,AA,BBB,AAA,,7,,,,,,",
    "2015,10,AA,AAA,CCC,,,A,,,,,",
    "2015,2,BB,AAA,BBB,5,-2,,,,,,",
    "2015,2,BB,BBB,,0,0,,,,,,",
    "2014,12,BB,BBB,AAA,30,40,,0,1,9,20,10",
    "2015,1,BB,AAA,BBB,,,B,,,,,",
    "2015,1,CC,CCC,AAA,-5,-9,,,,,,",
    "2015,1,XX,90001,AAA,12,,C,,,,,",
    "2015,1,YY,90002,AAA,4,3,,,,,,",
    "2015,10,AA,BBB,BBB,,,D,,,,,",
]
Q = "Invalid IATA Code"


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)


def load(spark, root, airlines=AIRLINES, airports=AIRPORTS, flights=FLIGHTS):
    """Write the fixture as CSV (flights split over two files) and read it back."""
    _write(f"{root}/airlines.csv", airlines)
    _write(f"{root}/airports.csv", airports)
    half = len(flights) // 2
    _write(f"{root}/flights/part1.csv", "\n".join([FLIGHT_HEADER] + flights[:half]) + "\n")
    _write(f"{root}/flights/part2.csv", "\n".join([FLIGHT_HEADER] + flights[half:]) + "\n")
    fl = read_flights_csv(spark, f"{root}/flights/*.csv")
    al = Dimension(csv_scan(spark, f"{root}/airlines.csv"), "IATA_CODE", "AIRLINE")
    ap = Dimension(csv_scan(spark, f"{root}/airports.csv"), "IATA_CODE", "AIRPORT")
    return fl, al, ap


def rows(df):
    return sorted([tuple(r) for r in df.collect()], key=repr)


def ms(*r):
    return sorted(r, key=repr)


@pytest.fixture()
def star(spark, scratch_dir):
    return load(spark, scratch_dir)


R1W = [("Alder Air", "Ashford", 2015, 1, 2), ("Alder Air", "Ashford", 2015, 10, 1),
       ("Alder Air", "Bayview", 2015, 2, 1), ("Alder Air", "Bayview", 2015, 10, 1),
       ("Birch Air", "Ashford", 2015, 1, 1), ("Birch Air", "Ashford", 2015, 2, 1),
       ("Birch Air", "Bayview", 2014, 12, 1), ("Birch Air", "Bayview", 2015, 2, 1),
       ("Cedar Air", "Cliffside", 2015, 1, 1)]


def test_monthly_flights(star):
    fl, al, ap = star
    assert rows(reports.monthly_flights(fl, al, ap, WAREHOUSE)) == ms(*R1W)
    assert rows(reports.monthly_flights(fl, al, ap, DASHBOARD)) == ms(
        *R1W, (Q, Q, 2015, 1, 1), (Q, Q, 2015, 1, 1))


def test_delay_rate(star):
    fl, al, _ = star
    assert rows(reports.delay_rate(fl, al, DASHBOARD)) == ms(
        ("Alder Air", 2, 5, 0.4), ("Birch Air", 1, 3, 1 / 3), ("Cedar Air", 0, 1, 0.0),
        (Q, 1, 1, 1.0), (Q, 1, 1, 1.0))
    assert rows(reports.delay_rate(fl, al, WAREHOUSE)) == ms(
        ("Alder Air", 3, 5, 0.6), ("Birch Air", 2, 4, 0.5), ("Cedar Air", 0, 1, 0.0))


def test_delay_counts(star):
    fl, al, _ = star
    assert rows(reports.delay_counts(fl, al, DASHBOARD)) == ms(
        ("Alder Air", 2), ("Birch Air", 2), (Q, 2))
    got = [tuple(r) for r in reports.delay_counts(fl, al, WAREHOUSE).collect()]
    assert got == [("Alder Air", 3), ("Birch Air", 2), ("Cedar Air", 0)]


def test_cancellations(star):
    _, _, ap = star
    fl = star[0]
    assert rows(reports.cancellations(fl, ap, DASHBOARD)) == ms(
        ("Ashford", 2, 1, 1, 0, 0), ("Bayview", 1, 0, 0, 0, 1), (Q, 1, 0, 0, 1, 0))
    assert rows(reports.cancellations(fl, ap, WAREHOUSE)) == ms(
        ("Ashford", 2, 1, 1, 0, 0), ("Bayview", 1, 0, 0, 0, 1), ("Cliffside", 0, 0, 0, 0, 0))


def test_delay_causes(star):
    fl, _, ap = star
    w = [("Ashford", 21, 0, 15, 0, 0), ("Bayview", 0, 1, 9, 20, 10),
         ("Cliffside", None, None, None, None, None)]
    assert rows(reports.delay_causes(fl, ap, WAREHOUSE)) == ms(*w)
    nulls = (Q, None, None, None, None, None)
    assert rows(reports.delay_causes(fl, ap, DASHBOARD)) == ms(*w, nulls, nulls)


def test_unique_routes(star):
    fl, al, _ = star
    got = [tuple(r) for r in reports.unique_routes(fl, al, WAREHOUSE).collect()]
    assert got == [("Alder Air", 4), ("Birch Air", 3), ("Cedar Air", 1)]
    assert rows(reports.unique_routes(fl, al, DASHBOARD)) == ms(
        ("Alder Air", 4), ("Birch Air", 3), ("Cedar Air", 1), (Q, 1), (Q, 1))


def test_duplicated_code_last_row_wins_or_multiplies(spark, scratch_dir):
    fl, al, _ = load(spark, scratch_dir, airlines=AIRLINES + "AA,Aspen Air\n")
    dash = rows(reports.unique_routes(fl, al, DASHBOARD))
    assert ("Aspen Air", 4) in dash and ("Alder Air", 4) not in dash
    ware = rows(reports.unique_routes(fl, al, WAREHOUSE))
    assert ("Aspen Air", 4) in ware and ("Alder Air", 4) in ware


def test_shared_name_merges_only_in_dashboard_delay_counts(spark, scratch_dir):
    fl, al, _ = load(spark, scratch_dir, airlines=AIRLINES.replace("Birch Air", "Alder Air"))
    assert rows(reports.delay_counts(fl, al, DASHBOARD)) == ms(("Alder Air", 4), (Q, 2))
    assert rows(reports.delay_counts(fl, al, WAREHOUSE)) == ms(
        ("Alder Air", 3), ("Alder Air", 2), ("Cedar Air", 0))


def test_listed_code_with_null_name_keeps_null(spark, scratch_dir):
    fl, al, _ = load(spark, scratch_dir, airlines=AIRLINES.replace("CC,Cedar Air", "CC,"))
    assert (None, 1) in rows(reports.unique_routes(fl, al, DASHBOARD))
    assert (None, 1) in rows(reports.unique_routes(fl, al, WAREHOUSE))


def test_reason_with_extra_letters(spark, scratch_dir):
    flights = list(FLIGHTS)
    flights[3] = flights[3].replace(",A,", ",AB,")
    fl, _, ap = load(spark, scratch_dir, flights=flights)
    assert ("Ashford", 2, 1, 1, 0, 0) in rows(reports.cancellations(fl, ap, DASHBOARD))
    assert ("Ashford", 2, 0, 1, 0, 0) in rows(reports.cancellations(fl, ap, WAREHOUSE))


@pytest.mark.parametrize("reason", ["E", "a", " A"])
def test_unknown_reason_fails_dashboard_only(spark, scratch_dir, reason):
    flights = list(FLIGHTS)
    flights[3] = flights[3].replace(",A,", f",{reason},")
    fl, _, ap = load(spark, scratch_dir, flights=flights)
    with pytest.raises(PySparkException):
        reports.cancellations(fl, ap, DASHBOARD).collect()
    assert ("Ashford", 2, 0, 1, 0, 0) in rows(reports.cancellations(fl, ap, WAREHOUSE))


def test_fractional_delay_fails(spark, scratch_dir):
    flights = list(FLIGHTS)
    flights[0] = flights[0].replace(",10,20,", ",1.5,20,")
    fl, al, _ = load(spark, scratch_dir, flights=flights)
    with pytest.raises(PySparkException):
        reports.delay_rate(fl, al, DASHBOARD).collect()


def test_header_only_flights(spark, scratch_dir):
    fl, al, ap = load(spark, scratch_dir, flights=[])
    assert reports.monthly_flights(fl, al, ap, DASHBOARD).count() == 0
    assert reports.unique_routes(fl, al, WAREHOUSE).count() == 0
    assert [tuple(r) for r in views.year_choices(fl).collect()] == [(1, "ALL")]


def test_reordered_csv_header_is_refused(spark, scratch_dir):
    _write(f"{scratch_dir}/d/a.csv", "IATA_CODE,AIRLINE\nAA,Alder Air\n")
    _write(f"{scratch_dir}/d/b.csv", "AIRLINE,IATA_CODE\nBirch Air,BB\n")
    with pytest.raises((PySparkException, Py4JJavaError), match="header does not conform"):
        csv_scan(spark, f"{scratch_dir}/d/*.csv", columns=["IATA_CODE", "AIRLINE"]).collect()


# Views: order is part of the result.

def test_monthly_views_order_and_hidden_column(star):
    fl, al, ap = star
    r1 = reports.monthly_flights(fl, al, ap, DASHBOARD)
    got = [tuple(r) for r in views.monthly_flights_filtered(r1, year="2015").collect()]
    keys = [(g[2], g[3], g[0], g[1]) for g in got]
    assert keys == sorted(keys) and len(got) == 10
    kept = views.monthly_flights_for_airline(r1, "Alder Air", filter_hidden=True)
    assert kept.columns == ["airport", "year", "month", "flights"]
    assert [tuple(r) for r in kept.collect()] == [
        ("Ashford", 2015, 1, 2), ("Bayview", 2015, 2, 1), ("Ashford", 2015, 10, 1),
        ("Bayview", 2015, 10, 1)]
    assert views.monthly_flights_for_airline(r1, "Alder Air", filter_hidden=False).count() == 11
    ap_view = views.monthly_flights_for_airport(r1, "Ashford", filter_hidden=False)
    assert ap_view.columns == ["airline", "year", "month", "flights"] and ap_view.count() == 11


def test_ranked_views(star):
    fl, al, ap = star
    rate = [r.delay_fraction for r in views.delay_rate_ranked(
        reports.delay_rate(fl, al, DASHBOARD)).collect()]
    assert rate == sorted(rate)
    routes = [r.unique_routes for r in views.unique_routes_ranked(
        reports.unique_routes(fl, al, DASHBOARD)).collect()]
    assert routes == sorted(routes, reverse=True)
    one = views.delay_counts_for_airline(reports.delay_counts(fl, al, DASHBOARD), "Birch Air")
    assert [tuple(r) for r in one.collect()] == [("Birch Air", 2)]
    canc = views.cancellations_for_airport(reports.cancellations(fl, ap, DASHBOARD))
    assert [r.airport for r in canc.collect()] == ["Ashford", "Bayview", Q]


def test_choice_lists(star):
    fl, al, ap = star
    assert [tuple(r) for r in views.year_choices(fl).orderBy("position").collect()] == [
        (1, "ALL"), (2, "2014"), (3, "2015")]
    assert [r.value for r in views.month_choices(fl).orderBy("position").collect()] == [
        "ALL", "1", "2", "10", "12"]
    assert [r.value for r in views.airline_choices(al).orderBy("position").collect()] == [
        "ALL", "Alder Air", "Birch Air", "Cedar Air", "Dune Air"]


def test_filters_compare_numbers_and_exact_names(star):
    fl, al, ap = star
    r1 = reports.monthly_flights(fl, al, ap, DASHBOARD)
    assert views.monthly_flights_filtered(r1, year="2015", month="1",
                                          airline="alder air").count() == 0
    got = views.monthly_flights_filtered(r1, year="2015", month="01", airline="Alder Air")
    assert [tuple(r) for r in got.collect()] == [("Alder Air", "Ashford", 2015, 1, 2)]
    assert views.monthly_flights_filtered(r1).count() == r1.count()
    assert r1.agg(F.sum("flights")).first()[0] == len(FLIGHTS)
