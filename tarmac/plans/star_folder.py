"""Run any report, view, audit or job against a folder of star-schema tables.

The folder holds ``flights.parquet``, ``airlines.parquet``, ``airports.parquet``
and, for the CSV landing, ``flight_files.parquet``.  Every function here takes
``(spark, folder)`` and returns a DataFrame, so a scheduler or a notebook can
call any of them the same way.

Jobs that store tables write under a fresh run folder inside the shared
folder the session names (``spark.checkpoint.dir``, see
``tarmac.sources.store``) and return what they read back from storage.

The dashboard's saved filter choices used by the views are keyword
arguments; their defaults are one example session (year 2015, March, the
carrier 'Harbor Aviation Co.', the airport 'Brightwater Air Terminal').
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, TimestampType

from tarmac.operators.distinct_history import distinct_in_any_period, store_monthly_values
from tarmac.operators.incremental import DailyCountsTable, landing_batches
from tarmac.operators.lookups import Dimension
from tarmac.operators.versions import HistoryTable
from tarmac.plans import audits, completeness, jobs, network, nightly, reports, timetable, trends, views
from tarmac.plans.profiles import DASHBOARD, WAREHOUSE
from tarmac.schema import ALL, FLIGHT_COLUMNS, FLIGHT_IDENTITY
from tarmac.sources import csv as csv_io
from tarmac.sources.landing import Landing, parse_deliveries
from tarmac.sources.store import BatchLog, new_run_dir, register_external
from tarmac.sources.tables import (
    read_airlines,
    read_airports,
    read_dimension_csv,
    read_flights,
    read_parquet,
    write_dimension_csv,
)
from tarmac.streaming import overdue, records, running
from tarmac.streaming.sources import read_flights_stream, read_lines_stream

EXAMPLE_YEAR = "2015"
EXAMPLE_MONTH = "3"
EXAMPLE_AIRLINE = "Harbor Aviation Co."
EXAMPLE_AIRPORT = "Brightwater Air Terminal"


@dataclass
class StarFolder:
    """Lazy readers for the tables of one folder."""

    spark: SparkSession
    folder: str

    def path(self, table: str) -> str:
        return f"{self.folder.rstrip('/')}/{table}.parquet"

    def flights(self) -> DataFrame:
        return read_flights(self.spark, self.path("flights"))

    def airlines(self) -> Dimension:
        return read_airlines(self.spark, self.path("airlines"))

    def airports(self) -> Dimension:
        return read_airports(self.spark, self.path("airports"))

    def flight_files(self) -> DataFrame:
        return read_parquet(self.spark, self.path("flight_files")).select("file_name", "line_no",
                                                                            "line")


# Dashboard reports.

def monthly_flights(spark: SparkSession, folder: str) -> DataFrame:
    s = StarFolder(spark, folder)
    return reports.monthly_flights(s.flights(), s.airlines(), s.airports(), DASHBOARD)


def delay_rate(spark: SparkSession, folder: str) -> DataFrame:
    s = StarFolder(spark, folder)
    return reports.delay_rate(s.flights(), s.airlines(), DASHBOARD)


def delay_rate_all_years(spark: SparkSession, folder: str) -> DataFrame:
    s = StarFolder(spark, folder)
    return reports.delay_rate(s.flights(), s.airlines(), DASHBOARD, year=None)


def delay_counts(spark: SparkSession, folder: str) -> DataFrame:
    s = StarFolder(spark, folder)
    return reports.delay_counts(s.flights(), s.airlines(), DASHBOARD)


def cancellations(spark: SparkSession, folder: str) -> DataFrame:
    s = StarFolder(spark, folder)
    return reports.cancellations(s.flights(), s.airports(), DASHBOARD)


def delay_causes(spark: SparkSession, folder: str) -> DataFrame:
    s = StarFolder(spark, folder)
    return reports.delay_causes(s.flights(), s.airports(), DASHBOARD)


def unique_routes(spark: SparkSession, folder: str) -> DataFrame:
    s = StarFolder(spark, folder)
    return reports.unique_routes(s.flights(), s.airlines(), DASHBOARD)


# Warehouse reports.

def monthly_flights_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    s = StarFolder(spark, folder)
    return reports.monthly_flights(s.flights(), s.airlines(), s.airports(), WAREHOUSE)


def delay_rate_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    s = StarFolder(spark, folder)
    return reports.delay_rate(s.flights(), s.airlines(), WAREHOUSE)


def delay_counts_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    s = StarFolder(spark, folder)
    return reports.delay_counts(s.flights(), s.airlines(), WAREHOUSE)


def cancellations_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    s = StarFolder(spark, folder)
    return reports.cancellations(s.flights(), s.airports(), WAREHOUSE)


def delay_causes_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    s = StarFolder(spark, folder)
    return reports.delay_causes(s.flights(), s.airports(), WAREHOUSE)


def unique_routes_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    s = StarFolder(spark, folder)
    return reports.unique_routes(s.flights(), s.airlines(), WAREHOUSE)


# Further reports.

def airport_delay_rate(spark: SparkSession, folder: str) -> DataFrame:
    s = StarFolder(spark, folder)
    return reports.airport_delay_rate(s.flights(), s.airports())


def monthly_delay_rate(spark: SparkSession, folder: str) -> DataFrame:
    s = StarFolder(spark, folder)
    return reports.monthly_delay_rate(s.flights(), s.airlines())


def route_flight_counts(spark: SparkSession, folder: str) -> DataFrame:
    s = StarFolder(spark, folder)
    return reports.route_flight_counts(s.flights(), s.airlines())


def monthly_cancellations(spark: SparkSession, folder: str) -> DataFrame:
    return reports.monthly_cancellations(StarFolder(spark, folder).flights())


def delay_causes_by_airline(spark: SparkSession, folder: str) -> DataFrame:
    s = StarFolder(spark, folder)
    return reports.delay_causes_by_airline(s.flights(), s.airlines())


def delay_rule_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    return reports.delay_rule_reconciliation(StarFolder(spark, folder).flights())


def unique_routes_approx(spark: SparkSession, folder: str) -> DataFrame:
    return reports.unique_routes_approx(StarFolder(spark, folder).flights())


def cancellation_rate_by_airline(spark: SparkSession, folder: str) -> DataFrame:
    s = StarFolder(spark, folder)
    return reports.cancellation_rate_by_airline(s.flights(), s.airlines())


def busiest_routes(spark: SparkSession, folder: str) -> DataFrame:
    s = StarFolder(spark, folder)
    return reports.busiest_routes(s.flights(), s.airlines())


def dashboard_cube(spark: SparkSession, folder: str) -> DataFrame:
    s = StarFolder(spark, folder)
    return trends.dashboard_cube(s.flights(), s.airlines(), s.airports())


def delay_rate_history(spark: SparkSession, folder: str) -> DataFrame:
    return trends.delay_rate_history(StarFolder(spark, folder).flights())


def aircraft_delay_chains(spark: SparkSession, folder: str) -> DataFrame:
    return trends.aircraft_delay_chains(StarFolder(spark, folder).flights())


def route_reliability(spark: SparkSession, folder: str) -> DataFrame:
    return trends.route_reliability(StarFolder(spark, folder).flights())


def arrival_delay_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecasts for the flights of 2016, with a model learned from the years before and stored."""
    return trends.arrival_delay_forecast(spark, StarFolder(spark, folder).flights(),
                                         new_run_dir(spark, "arrival_delay_model"))


def airport_importance(spark: SparkSession, folder: str) -> DataFrame:
    return network.airport_importance(StarFolder(spark, folder).flights())


def landing_lag_by_file(spark: SparkSession, folder: str) -> DataFrame:
    return reports.landing_lag_by_file(StarFolder(spark, folder).flights())


def cancellations_by_airline_month(spark: SparkSession, folder: str) -> DataFrame:
    s = StarFolder(spark, folder)
    return reports.cancellations_by_airline_month(s.flights(), s.airlines())


def delay_causes_share(spark: SparkSession, folder: str) -> DataFrame:
    s = StarFolder(spark, folder)
    return reports.delay_causes_share(s.flights(), s.airports())


# Audits and row-level outputs.

def unmatched_codes(spark: SparkSession, folder: str) -> DataFrame:
    s = StarFolder(spark, folder)
    return audits.unmatched_codes(s.flights(), s.airlines(), s.airports())


def duplicate_dimension_keys(spark: SparkSession, folder: str) -> DataFrame:
    s = StarFolder(spark, folder)
    return audits.duplicate_dimension_keys(s.airlines(), s.airports())


def cancellation_reason_audit(spark: SparkSession, folder: str) -> DataFrame:
    return audits.cancellation_reason_audit(StarFolder(spark, folder).flights())


def delay_columns(spark: SparkSession, folder: str) -> DataFrame:
    return audits.delay_columns(StarFolder(spark, folder).flights())


def delay_flags(spark: SparkSession, folder: str) -> DataFrame:
    return audits.delay_flags(StarFolder(spark, folder).flights())


def flights_labelled(spark: SparkSession, folder: str) -> DataFrame:
    s = StarFolder(spark, folder)
    return audits.flights_labelled(s.flights(), s.airlines(), s.airports())


def correction_audit(spark: SparkSession, folder: str) -> DataFrame:
    return audits.correction_audit(StarFolder(spark, folder).flights())


def route_list(spark: SparkSession, folder: str) -> DataFrame:
    return audits.route_list(StarFolder(spark, folder).flights())


# Filter choices.

def year_choices(spark: SparkSession, folder: str) -> DataFrame:
    return views.year_choices(StarFolder(spark, folder).flights())


def month_choices(spark: SparkSession, folder: str) -> DataFrame:
    return views.month_choices(StarFolder(spark, folder).flights())


def airline_choices(spark: SparkSession, folder: str) -> DataFrame:
    return views.airline_choices(StarFolder(spark, folder).airlines())


def airport_choices(spark: SparkSession, folder: str) -> DataFrame:
    return views.airport_choices(StarFolder(spark, folder).airports())


# Views.

def monthly_flights_filtered(spark: SparkSession, folder: str, year: str = EXAMPLE_YEAR,
                             month: str = EXAMPLE_MONTH, airline: str = EXAMPLE_AIRLINE,
                             airport: str = ALL) -> DataFrame:
    return views.monthly_flights_filtered(monthly_flights(spark, folder), year, month, airline, airport)


def monthly_flights_for_airline(spark: SparkSession, folder: str, airline: str = EXAMPLE_AIRLINE,
                                year: str = EXAMPLE_YEAR, month: str = ALL) -> DataFrame:
    """The dashboard's airline view as it behaves there: column hidden, choice not applied."""
    return views.monthly_flights_for_airline(monthly_flights(spark, folder), airline, year=year,
                                             month=month, filter_hidden=False)


def monthly_flights_for_airline_filtered(spark: SparkSession, folder: str,
                                         airline: str = EXAMPLE_AIRLINE, year: str = EXAMPLE_YEAR,
                                         month: str = ALL) -> DataFrame:
    """The airline view with the chosen airline applied as a filter."""
    return views.monthly_flights_for_airline(monthly_flights(spark, folder), airline, year=year,
                                             month=month, filter_hidden=True)


def monthly_flights_for_airport(spark: SparkSession, folder: str, airport: str = EXAMPLE_AIRPORT,
                                year: str = EXAMPLE_YEAR, month: str = ALL) -> DataFrame:
    """The dashboard's airport view as it behaves there: column hidden, choice not applied."""
    return views.monthly_flights_for_airport(monthly_flights(spark, folder), airport, year=year,
                                             month=month, filter_hidden=False)


def delay_rate_ranked(spark: SparkSession, folder: str) -> DataFrame:
    return views.delay_rate_ranked(delay_rate(spark, folder))


def delay_counts_for_airline(spark: SparkSession, folder: str,
                             airline: str = EXAMPLE_AIRLINE) -> DataFrame:
    return views.delay_counts_for_airline(delay_counts(spark, folder), airline)


def delay_counts_ranked(spark: SparkSession, folder: str) -> DataFrame:
    return views.delay_counts_ranked(delay_counts(spark, folder))


def cancellations_for_airport(spark: SparkSession, folder: str,
                              airport: str = EXAMPLE_AIRPORT) -> DataFrame:
    return views.cancellations_for_airport(cancellations(spark, folder), airport)


def delay_causes_for_airport(spark: SparkSession, folder: str,
                             airport: str = EXAMPLE_AIRPORT) -> DataFrame:
    return views.delay_causes_for_airport(delay_causes(spark, folder), airport)


def unique_routes_ranked(spark: SparkSession, folder: str) -> DataFrame:
    return views.unique_routes_ranked(unique_routes(spark, folder))


# Sources.

def airlines_csv_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Write the airline list as one headered CSV file and read it back as text by header name."""
    s = StarFolder(spark, folder)
    path = new_run_dir(spark, "airlines_csv")
    csv_io.write_csv(s.airlines().listed(), path, single_file=True)
    return csv_io.csv_scan(spark, path)


def flight_csv_load(spark: SparkSession, folder: str) -> DataFrame:
    """Land the delivered CSV lines: store accepted rows and the quarantine, return the rows."""
    run = new_run_dir(spark, "flight_csv_load")
    return _landed(spark, folder, run).accepted()


def _landed(spark: SparkSession, folder: str, run: str) -> Landing:
    """Parse the delivered lines once into ``run``, and store the quarantine beside them."""
    landing = parse_deliveries(StarFolder(spark, folder).flight_files()).stored(f"{run}/parsed")
    landing.rejects().write.mode("errorifexists").parquet(f"{run}/rejects")
    return landing


def flight_csv_rejects(spark: SparkSession, folder: str) -> DataFrame:
    return parse_deliveries(StarFolder(spark, folder).flight_files()).rejects()


def delivery_file_audit(spark: SparkSession, folder: str) -> DataFrame:
    return parse_deliveries(StarFolder(spark, folder).flight_files()).audit()


# Timetable and completeness.

def landing_completeness(spark: SparkSession, folder: str) -> DataFrame:
    return completeness.landing_completeness(StarFolder(spark, folder).flights())


def code_repairs(spark: SparkSession, folder: str) -> DataFrame:
    s = StarFolder(spark, folder)
    return audits.code_repairs(s.flights(), s.airlines(), s.airports())


def airport_code_recovery(spark: SparkSession, folder: str) -> DataFrame:
    return audits.airport_code_recovery(StarFolder(spark, folder).flights())


def departure_congestion(spark: SparkSession, folder: str) -> DataFrame:
    return timetable.departure_congestion(StarFolder(spark, folder).flights())


def schedule_periods(spark: SparkSession, folder: str) -> DataFrame:
    return timetable.schedule_periods(StarFolder(spark, folder).flights())


def last_flown_before_cancellation(spark: SparkSession, folder: str) -> DataFrame:
    return timetable.last_flown_before_cancellation(StarFolder(spark, folder).flights())


def shortest_routes(spark: SparkSession, folder: str) -> DataFrame:
    return network.shortest_routes(StarFolder(spark, folder).flights())


def critical_airports(spark: SparkSession, folder: str) -> DataFrame:
    return network.critical_airports(StarFolder(spark, folder).flights())


def airline_delay_adjusted(spark: SparkSession, folder: str) -> DataFrame:
    return trends.airline_delay_adjusted(StarFolder(spark, folder).flights())


def late_share_breaks(spark: SparkSession, folder: str) -> DataFrame:
    return trends.late_share_breaks(StarFolder(spark, folder).flights())


def unique_routes_any_period(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct routes per airline code for every span of months, from the routes stored once per month."""
    path, route = new_run_dir(spark, "monthly_routes"), ["ORIGIN_AIRPORT", "DESTINATION_AIRPORT"]
    store_monthly_values(StarFolder(spark, folder).flights(), route, "AIRLINE", path)
    return distinct_in_any_period(spark.read.parquet(path), route, "AIRLINE").select(
        F.col("AIRLINE").alias("airline"), F.col("first.YEAR").alias("first_year"),
        F.col("first.MONTH").alias("first_month"), F.col("last.YEAR").alias("last_year"),
        F.col("last.MONTH").alias("last_month"), F.col("distinct_values").alias("unique_routes"))


# Stored outputs and whole jobs.

def flights_partitioned_write(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Store flights partitioned by year and month; return the rows stored per partition.

    ``store`` is the folder of an earlier run whose contents to replace; without it, a fresh one is made.
    """
    root = store or new_run_dir(spark, "flights_partitioned")
    _, path = jobs.write_flights_partitioned(StarFolder(spark, folder).flights(), root)
    return jobs.partition_row_counts(spark, path)


def flights_latest_version(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Merge landed flights batch by batch into a current table: the newest version of each flight.

    ``store`` is the folder of an earlier run, to which only what landed since is merged.
    """
    flights = StarFolder(spark, folder).flights()
    table = records.latest_table(spark, store or new_run_dir(spark, "flights_latest"))
    for end, batch in landing_batches(flights, "LOADED_AT", table.last_batch()):
        table.merge(batch, end)
    return table.read(flights.schema).select(*FLIGHT_COLUMNS)


def flights_history(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Every version of every flight, from its LOADED_AT until ``valid_to``, when a newer one landed.

    ``store`` is the folder of an earlier run, to which only what landed since is merged.
    """
    flights = StarFolder(spark, folder).flights()
    table = HistoryTable(spark, store or new_run_dir(spark, "flights_history"), identity=FLIGHT_IDENTITY,
                         order="LOADED_AT", partition_by=["YEAR", "MONTH"])
    for end, batch in landing_batches(flights, "LOADED_AT", table.last_batch()):
        table.merge(batch, end)
    return table.read(StructType([*flights.schema, StructField("valid_to", TimestampType())])).select(*FLIGHT_COLUMNS, "valid_to")


def monthly_flights_merge(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Add the landing days not yet counted to a stored monthly count table, the newest ones day by day.

    ``store`` is the folder of an earlier run to go on with; without it, a fresh table is made.
    """
    flights = StarFolder(spark, folder).flights()
    table = DailyCountsTable(spark, store or new_run_dir(spark, "monthly_merge"),
                             keys=["year", "month", "airline", "origin_airport"],
                             landed_at="LOADED_AT")
    landed = flights.select(F.col("YEAR").alias("year"), F.col("MONTH").alias("month"), F.col("AIRLINE").alias("airline"),
                            F.col("ORIGIN_AIRPORT").alias("origin_airport"), "LOADED_AT")
    table.add_newest_singly(landed)
    out = table.read()
    if out is None:
        return spark.createDataFrame([], "year int, month int, airline string, "
                                         "origin_airport string, flights bigint")
    return out.select("year", "month", "airline", "origin_airport", "flights")


def dashboard_job(spark: SparkSession, folder: str) -> DataFrame:
    """The whole dashboard run with the example session's choices.

    The monthly view is filtered to 2015, March and 'Harbor Aviation Co.';
    the single-airline and single-airport views show 2015, all months.
    """
    s = StarFolder(spark, folder)
    choices = jobs.DashboardChoices(year=EXAMPLE_YEAR, month=EXAMPLE_MONTH, airline=EXAMPLE_AIRLINE,
                                    airport=ALL)
    subject = jobs.DashboardChoices(year=EXAMPLE_YEAR, month=ALL)
    return jobs.dashboard_job(spark, s.flights(), s.airlines(), s.airports(),
                              new_run_dir(spark, "dashboard"), choices,
                              airline_view=EXAMPLE_AIRLINE, airport_view=EXAMPLE_AIRPORT,
                              subject_choices=subject)


def report_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    s = StarFolder(spark, folder)
    return jobs.report_reconciliation(s.flights(), s.airlines(), s.airports())


def nightly_reports_job(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """The warehouse reports over each flight's newest version, kept up to date batch by batch.

    ``store`` is the folder of an earlier run to go on with; without it, fresh tables are made.
    """
    s = StarFolder(spark, folder)
    return nightly.nightly_reports_job(spark, s.flights(), s.airlines(), s.airports(),
                                       store or new_run_dir(spark, "nightly_reports"))


def csv_reports_job(spark: SparkSession, folder: str) -> DataFrame:
    """The dashboard reports from CSV deliveries: land them, compute and store the reports, list every figure.

    The carrier and airport lists are delivered as one CSV file each and read back as text by header name.
    Records that the landing rejects are set aside with a reason and reach no report.
    """
    s, run = StarFolder(spark, folder), new_run_dir(spark, "csv_reports")
    for name in ("airlines", "airports"):
        write_dimension_csv(spark, s.path(name), f"{run}/{name}")
    return jobs.csv_reports_job(spark, _landed(spark, folder, run).accepted(),
                                read_dimension_csv(spark, f"{run}/airlines", "AIRLINE"),
                                read_dimension_csv(spark, f"{run}/airports", "AIRPORT"), f"{run}/reports")


def warehouse_job(spark: SparkSession, folder: str, source_database: str = "flight_sources",
                  target_database: str = "flight_warehouse") -> DataFrame:
    """Register the folder's tables in the catalog, then run the warehouse job on them."""
    s = StarFolder(spark, folder)
    for name in ("flights", "airlines", "airports"):
        register_external(spark, source_database, name, s.path(name))
    return jobs.warehouse_job(spark, source_database, target_database,
                              new_run_dir(spark, "warehouse"))


# Streams: each runs the stream over everything available, then returns its sink.  `run` is the folder
# of an earlier run whose checkpoint to resume from; without it, a fresh one is made.

def flight_csv_stream(spark: SparkSession, folder: str, run: str | None = None) -> DataFrame:
    s = StarFolder(spark, folder)
    run = run or new_run_dir(spark, "flight_csv_stream")
    q = records.start_csv_landing(read_lines_stream(spark, s.path("flight_files")),
                                  f"{run}/accepted", f"{run}/rejects", f"{run}/checkpoint")
    q.awaitTermination()
    return BatchLog(spark, f"{run}/accepted").read()


def _running(spark: SparkSession, folder: str, name: str, build, keys: list[str],
             run: str | None) -> DataFrame:
    s = StarFolder(spark, folder)
    run = run or new_run_dir(spark, name)
    agg = build(read_flights_stream(spark, s.path("flights")))
    q = running.start_upsert(agg, keys, f"{run}/table", f"{run}/checkpoint")
    q.awaitTermination()
    return running.read_upsert_table(spark, f"{run}/table", keys)


def monthly_flights_stream(spark: SparkSession, folder: str, run: str | None = None) -> DataFrame:
    return _running(spark, folder, "monthly_flights_stream", running.monthly_counts,
                    ["year", "month", "airline", "origin_airport"], run)


def delay_rate_stream(spark: SparkSession, folder: str, run: str | None = None) -> DataFrame:
    return _running(spark, folder, "delay_rate_stream", running.delay_rate_by_code, ["airline"], run)


def cancellations_stream(spark: SparkSession, folder: str, run: str | None = None) -> DataFrame:
    return _running(spark, folder, "cancellations_stream", running.cancellations_by_origin,
                    ["origin_airport"], run)


def delay_causes_stream(spark: SparkSession, folder: str, run: str | None = None) -> DataFrame:
    return _running(spark, folder, "delay_causes_stream", running.delay_causes_by_origin,
                    ["origin_airport"], run)


def unique_routes_stream(spark: SparkSession, folder: str, run: str | None = None) -> DataFrame:
    return _running(spark, folder, "unique_routes_stream", running.unique_routes_by_code,
                    ["airline"], run)


def flights_labelled_stream(spark: SparkSession, folder: str, run: str | None = None) -> DataFrame:
    s = StarFolder(spark, folder)
    run = run or new_run_dir(spark, "flights_labelled_stream")
    q = records.start_labelled(read_flights_stream(spark, s.path("flights")), s.airlines(),
                               s.airports(), f"{run}/table", f"{run}/checkpoint")
    q.awaitTermination()
    return spark.read.parquet(f"{run}/table")


def flights_latest_stream(spark: SparkSession, folder: str, run: str | None = None) -> DataFrame:
    s = StarFolder(spark, folder)
    run = run or new_run_dir(spark, "flights_latest_stream")
    q = records.start_latest(read_flights_stream(spark, s.path("flights")), f"{run}/table",
                             f"{run}/checkpoint")
    q.awaitTermination()
    return records.latest_table(spark, f"{run}/table").read(s.flights().schema).select(*FLIGHT_COLUMNS)


def monthly_flights_watermarked(spark: SparkSession, folder: str,
                                allowance_days: int = 30, run: str | None = None) -> DataFrame:
    s = StarFolder(spark, folder)
    run = run or new_run_dir(spark, "monthly_flights_watermarked")
    q = records.start_watermarked(read_flights_stream(spark, s.path("flights")), f"{run}/table",
                                  f"{run}/checkpoint", allowance_days)
    q.awaitTermination()
    return records.closed_months(running.read_upsert_table(spark, f"{run}/table", records.MONTH_KEYS))


def aircraft_overdue_stream(spark: SparkSession, folder: str, run: str | None = None) -> DataFrame:
    """Aircraft that sent no record for 30 days.  ``flights`` may be a file or a folder of files in landing order."""
    run = run or new_run_dir(spark, "aircraft_overdue_stream")
    flights = read_flights_stream(spark, StarFolder(spark, folder).path("flights"))
    overdue.start_overdue(flights, f"{run}/table", f"{run}/checkpoint").awaitTermination()
    return spark.read.schema("tail_number string, last_seen timestamp, overdue_at timestamp").parquet(f"{run}/table")
