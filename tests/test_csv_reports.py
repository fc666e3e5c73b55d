"""Reports from CSV deliveries against the same reports from parquet, and reruns of stored outputs."""

from __future__ import annotations

from collections import Counter
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from conftest import folder
from tarmac.operators.lookups import Dimension
from tarmac.plans import audits, jobs, reports, star_folder
from tarmac.plans.profiles import DASHBOARD, WAREHOUSE
from tarmac.schema import FLIGHT_COLUMNS, FLIGHTS_SCHEMA
from tarmac.sources.tables import read_dimension_csv, write_dimension_csv

SUBJECTS = ["airline", "airport", "year", "month"]


def each_report(flights, airlines, airports, profile):
    """The six reports, each computed from the flights on its own."""
    return {
        "monthly_flights": reports.monthly_flights(flights, airlines, airports, profile),
        "delay_rate": reports.delay_rate(flights, airlines, profile),
        "delay_counts": reports.delay_counts(flights, airlines, profile),
        "cancellations": reports.cancellations(flights, airports, profile),
        "delay_causes": reports.delay_causes(flights, airports, profile),
        "unique_routes": reports.unique_routes(flights, airlines, profile),
    }


def listed(name, report):
    """One tuple per report row and measure."""
    for row in report.collect():
        row = row.asDict()
        subject = tuple(row.get(c) for c in SUBJECTS)
        for measure in row.keys() - set(SUBJECTS):
            yield (name, *subject, measure, None if row[measure] is None else float(row[measure]))


@pytest.mark.parametrize("data", ["sf0.001", "odd"])
def test_reports_from_csv_equal_reports_from_parquet(spark, data):
    path = folder(data)
    s = star_folder.StarFolder(spark, path)

    def empty_is_null(dim):
        return Dimension(dim.table.withColumn(dim.name, F.nullif(dim.name, F.lit(""))), dim.key, dim.name, dim.order)

    built = each_report(star_folder.flight_csv_load(spark, path), empty_is_null(s.airlines()),
                        empty_is_null(s.airports()), DASHBOARD)
    expected = Counter(row for name, report in built.items() for row in listed(name, report))
    for _ in range(2):  # a rerun replaces what is stored
        got = star_folder.csv_reports_job(spark, path)
        assert got.columns == ["report", *SUBJECTS, "measure", "value"]
        assert Counter(map(tuple, got.collect())) == expected
    assert spark.table("spark_catalog.flight_reports.delay_rate").count() == built["delay_rate"].count()


@pytest.mark.parametrize("data", ["sf0.001", "odd"])
@pytest.mark.parametrize("profile", [DASHBOARD, WAREHOUSE], ids=lambda p: p.name)
def test_reports_from_shared_counts_equal_reports_on_their_own(spark, data, profile):
    s = star_folder.StarFolder(spark, folder(data))
    with jobs.counted_once(s.flights(), profile) as counts:
        shared = reports.six_reports(counts, s.airlines(), s.airports(), profile)
        for name, alone in each_report(s.flights(), s.airlines(), s.airports(), profile).items():
            assert shared[name].schema.simpleString() == alone.schema.simpleString()
            assert Counter(map(tuple, shared[name].collect())) == Counter(map(tuple, alone.collect())), name


def test_csv_dimension_keeps_order_spaces_and_quotes(spark, scratch_dir):
    # Names made up for the test.
    names = [("A", "old"), ("B", ' two  "quoted", words '), ("A", "new"), ("C", None), ("D", "")]
    spark.createDataFrame(names, "IATA_CODE string, AIRLINE string").coalesce(1).write.parquet(f"{scratch_dir}/in")
    write_dimension_csv(spark, f"{scratch_dir}/in", f"{scratch_dir}/csv")
    current = read_dimension_csv(spark, f"{scratch_dir}/csv", "AIRLINE").current()
    assert {tuple(r) for r in current.collect()} == {("A", "new"), names[1], ("C", None), ("D", None)}


def test_partitioned_flights_are_replaced_in_place(spark, scratch_dir):
    first = star_folder.flights_partitioned_write(spark, folder("sf0.001"), scratch_dir).collect()
    again = star_folder.flights_partitioned_write(spark, folder("sf0.001"), scratch_dir).collect()
    assert sorted(first) == sorted(again)


def test_correction_audit_on_worked_rows(spark):
    def flight(number, landed, **values):
        row = dict.fromkeys(FLIGHT_COLUMNS) | {"YEAR": 2015, "FLIGHT_NUMBER": number, "LOADED_AT": datetime(2015, 1, landed)}
        return tuple((row | values)[c] for c in FLIGHT_COLUMNS)

    rows = [
        flight(1, 1), flight(1, 1),  # delivered twice, never corrected
        flight(2, 1, DEPARTURE_DELAY=5), flight(2, 2, ARRIVAL_DELAY=5),  # one value moved to another column
        flight(3, 1, CANCELLED=0), flight(3, 3, CANCELLED=1), flight(3, 2, CANCELLED=1), flight(3, 3, CANCELLED=1),
    ]
    flights = spark.createDataFrame(rows, FLIGHTS_SCHEMA).select(*FLIGHT_COLUMNS)
    got = {r["FLIGHT_NUMBER"]: (r["versions"], r["previous_loaded_at"].day, r["latest_loaded_at"].day, r["changed"])
           for r in audits.correction_audit(flights).collect()}
    assert got == {2: (2, 1, 2, "DEPARTURE_DELAY,ARRIVAL_DELAY"), 3: (3, 2, 3, "")}
