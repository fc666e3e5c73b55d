"""Whole runs: the dashboard job, the warehouse job and the partitioned flights store.

Dashboard job
    Reads the three inputs by column name, scans the flights once into counts
    per month and route, lists the four filter choices, computes each of the six
    reports once (persisted) and serves the nine views from those results.
    Every report is materialised before anything is stored, so a failing
    report (such as an unknown cancellation reason) stops the run before any
    output is written.  Each output is then stored as its own table (a
    complete new version, published by name) and counted from storage.

Warehouse job
    Reads the inputs as catalog tables, computes the six warehouse reports
    from one scan of the flights
    and stores each under its table name, replacing earlier contents, then
    reads each stored table back whole.

Partitioned flights
    Stores the flights table partitioned by YEAR and MONTH so reports that
    filter on a period read only its folders.
"""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.operators.lookups import Dimension
from tarmac.plans import reports, views
from tarmac.plans.profiles import DASHBOARD, WAREHOUSE, Profile
from tarmac.schema import ALL, FLIGHT_COLUMNS
from tarmac.sources.store import SESSION_CATALOG, VersionedTable, cut_lineage, store_table


@contextmanager
def counted_once(flights: DataFrame, profile: Profile) -> Iterator[DataFrame]:
    """The counts that all reports share, from one scan of the flights and kept while they are in use."""
    counts = reports.route_months(flights, profile).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        counts.count()
        yield counts
    finally:
        counts.unpersist()


@dataclass(frozen=True)
class DashboardChoices:
    """Filter choices of a dashboard session ('ALL' means no filter)."""

    year: str = ALL
    month: str = ALL
    airline: str = ALL
    airport: str = ALL


@dataclass
class DashboardOutputs:
    reports: dict[str, DataFrame] = field(default_factory=dict)
    choices: dict[str, DataFrame] = field(default_factory=dict)
    views: dict[str, DataFrame] = field(default_factory=dict)

    def all(self) -> dict[str, DataFrame]:
        return {**self.reports, **self.choices, **self.views}


def dashboard_outputs(counts: DataFrame, airlines: Dimension, airports: Dimension,
                      choices: DashboardChoices, airline_view: str, airport_view: str,
                      persist: bool = True,
                      subject_choices: DashboardChoices | None = None) -> DashboardOutputs:
    """Build every dashboard output lazily from the flights' ``route_months``.

    Reports are persisted once when ``persist``.

    ``choices`` filter the monthly view; ``airline_view`` and ``airport_view``
    are the carrier and airport chosen for the two single-subject monthly
    views, whose year and month come from ``subject_choices`` (by default
    the same ``choices``).
    """
    subject = subject_choices or choices
    out = DashboardOutputs(reports.six_reports(counts, airlines, airports, DASHBOARD))
    r = out.reports
    if persist:
        for name in r:
            r[name] = r[name].persist(StorageLevel.MEMORY_AND_DISK)

    c = out.choices
    c["year_choices"] = views.year_choices(counts)
    c["month_choices"] = views.month_choices(counts)
    c["airline_choices"] = views.airline_choices(airlines)
    c["airport_choices"] = views.airport_choices(airports)

    v = out.views
    v["monthly_flights_filtered"] = views.monthly_flights_filtered(
        r["monthly_flights"], choices.year, choices.month, choices.airline, choices.airport)
    v["monthly_flights_for_airline"] = views.monthly_flights_for_airline(
        r["monthly_flights"], airline_view, year=subject.year, month=subject.month,
        filter_hidden=False)
    v["monthly_flights_for_airport"] = views.monthly_flights_for_airport(
        r["monthly_flights"], airport_view, year=subject.year, month=subject.month,
        filter_hidden=False)
    v["delay_rate_ranked"] = views.delay_rate_ranked(r["delay_rate"])
    v["delay_counts_for_airline"] = views.delay_counts_for_airline(r["delay_counts"], airline_view)
    v["delay_counts_ranked"] = views.delay_counts_ranked(r["delay_counts"])
    v["cancellations_for_airport"] = views.cancellations_for_airport(r["cancellations"],
                                                                     airport_view)
    v["delay_causes_for_airport"] = views.delay_causes_for_airport(r["delay_causes"], airport_view)
    v["unique_routes_ranked"] = views.unique_routes_ranked(r["unique_routes"])
    return out


def dashboard_job(spark: SparkSession, flights: DataFrame, airlines: Dimension,
                  airports: Dimension, out_root: str, choices: DashboardChoices,
                  airline_view: str, airport_view: str, database: str = "dashboard",
                  parallel_writes: int = 8,
                  subject_choices: DashboardChoices | None = None) -> DataFrame:
    """Run the whole dashboard and store every output; returns (output, rows).

    The six reports are materialised first (concurrently), then the outputs
    are stored concurrently as separate Spark jobs, ``parallel_writes`` at a
    time; each is counted back from storage.
    """

    def store(item):
        name, df = item
        path = store_table(spark, df, database, name, out_root)
        return name, spark.read.parquet(path).count()

    with counted_once(flights, DASHBOARD) as counts:
        outputs = dashboard_outputs(counts, airlines, airports, choices, airline_view, airport_view,
                                    subject_choices=subject_choices)
        try:
            with ThreadPoolExecutor(max_workers=parallel_writes) as pool:
                list(pool.map(lambda df: df.count(), outputs.reports.values()))
            with ThreadPoolExecutor(max_workers=parallel_writes) as pool:
                stored = list(pool.map(store, outputs.all().items()))
        finally:
            for df in outputs.reports.values():
                df.unpersist()
    return spark.createDataFrame(stored, "output string, rows bigint")


def csv_reports_job(spark: SparkSession, flights: DataFrame, airlines: Dimension, airports: Dimension,
                    out_root: str, database: str = "flight_reports", catalog: str = SESSION_CATALOG) -> DataFrame:
    """Compute the six dashboard reports, store each under a three-part name and list what is stored.

    Returns one row per report row and measure: ``report``, ``airline``, ``airport``, ``year`` and
    ``month`` (NULL where the report has no such column), ``measure`` and ``value``.  A rerun replaces
    the stored tables.
    """

    def store(item: tuple[str, DataFrame]) -> DataFrame:
        name, report = item
        store_table(spark, report, database, name, out_root, catalog=catalog)
        return measures(spark.table(f"{catalog}.{database}.{name}"), name)

    with counted_once(flights, DASHBOARD) as counts, ThreadPoolExecutor(max_workers=6) as pool:
        built = reports.six_reports(counts, airlines, airports, DASHBOARD)
        return reduce(DataFrame.unionByName, list(pool.map(store, built.items())))


SUBJECTS = {"airline": "string", "airport": "string", "year": "int", "month": "int"}


def measures(report: DataFrame, name: str, value_type: str = "double") -> DataFrame:
    """One row per row and measure of a report, under columns that all reports share."""
    values = [c for c in report.columns if c not in SUBJECTS]
    wide = report.select(F.lit(name).alias("report"),
                         *[(F.col(c) if c in report.columns else F.lit(None)).cast(t).alias(c)
                           for c, t in SUBJECTS.items()],
                         *[F.col(c).cast(value_type).alias(c) for c in values])
    return wide.unpivot(["report", *SUBJECTS], values, "measure", "value")


def report_reconciliation(flights: DataFrame, airlines: Dimension, airports: Dimension) -> DataFrame:
    """Every figure on which the dashboard and warehouse reports of the same name disagree.

    Rows of a report with the same labels are added up first, measure by measure.  A figure that one side
    lacks, or has only as NULL, is NULL there, which differs from 0.  Fractions are left out, as they follow
    from the counts.
    """
    sides = []
    for profile in (DASHBOARD, WAREHOUSE):
        # Stored, as six reports read them; this also fails on an unusual reason, whatever is read later.
        counts = cut_lineage(reports.route_months(flights, profile))
        for name, report in reports.six_reports(counts, airlines, airports, profile).items():
            figures = measures(report.drop("delay_fraction"), name, "bigint")
            sides.append(figures.select("report", *SUBJECTS, "measure", *[
                (F.col("value") if profile is p else F.lit(None).cast("bigint")).alias(p.name) for p in (DASHBOARD, WAREHOUSE)]))
    return (reduce(DataFrame.unionByName, sides).groupBy("report", *SUBJECTS, "measure")
            .agg(F.sum(DASHBOARD.name).alias(DASHBOARD.name), F.sum(WAREHOUSE.name).alias(WAREHOUSE.name))
            .where(~F.col(DASHBOARD.name).eqNullSafe(F.col(WAREHOUSE.name))))


WAREHOUSE_TABLES = {
    "monthly_flights": "FLIGHTS_BY_AIRLINE_AIRPORT_MONTHLY",
    "delay_rate": "ON_TIME_PERCENTAGE_PER_AIRLINE",
    "delay_counts": "AIRLINES_MOST_DELAYS",
    "cancellations": "CANCELLATION_REASONS_BY_AIRPORT",
    "delay_causes": "DELAY_REASONS_BY_AIRPORT",
    "unique_routes": "AIRLINES_DISTINCT_ROUTES",
}


def warehouse_job(spark: SparkSession, source_database: str, target_database: str,
                  out_root: str, parallel_writes: int = 6) -> DataFrame:
    """Compute the warehouse reports from catalog tables, store them by name, read them back.

    Inputs are the catalog tables ``flights``, ``airlines`` and ``airports``
    of ``source_database``.  Returns (table_name, rows) counted from the
    stored tables.  The six tables are stored concurrently as separate jobs.
    """
    flights = spark.table(f"{source_database}.flights")
    airlines = Dimension(spark.table(f"{source_database}.airlines"), "IATA_CODE", "AIRLINE")
    airports = Dimension(spark.table(f"{source_database}.airports"), "IATA_CODE", "AIRPORT")

    def store(item):
        table, df = WAREHOUSE_TABLES[item[0]], item[1]
        store_table(spark, df, target_database, table, out_root)
        return table, spark.table(f"{target_database}.{table}").count()

    with counted_once(flights, WAREHOUSE) as counts, ThreadPoolExecutor(max_workers=parallel_writes) as pool:
        stored = list(pool.map(store, reports.six_reports(counts, airlines, airports, WAREHOUSE).items()))
    return spark.createDataFrame(stored, "table_name string, rows bigint")


def write_flights_partitioned(flights: DataFrame, root: str) -> tuple[int, str]:
    """Store flights partitioned by YEAR and MONTH as a new complete version under ``root``.

    The rows are rebalanced on (YEAR, MONTH) before the write, so each month
    is written by few tasks (few files per folder) while adaptive execution
    splits a month that is much larger than the others over several tasks.
    """
    spark = flights.sparkSession
    spread = flights.select(*FLIGHT_COLUMNS).hint("rebalance", "YEAR", "MONTH")
    return VersionedTable(spark, root).commit(spread, partition_by=["YEAR", "MONTH"])


def partition_row_counts(spark: SparkSession, path: str) -> DataFrame:
    """Rows stored per (year, month) partition of a partitioned flights folder."""
    stored = spark.read.parquet(path)
    return stored.groupBy(F.col("YEAR").alias("year"), F.col("MONTH").alias("month")) \
                 .agg(F.count(F.lit(1)).alias("rows"))
