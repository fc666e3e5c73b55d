"""Each building block applied on its own to a star-schema folder.

One ``(spark, folder)`` function per operator of ``tarmac.functions``,
``tarmac.operators``, ``tarmac.sources`` and ``tarmac.plans.views``, run over
the folder's whole flights, airlines and airports tables.  They let a user
check one operator on real data in isolation (and compare it with the SQL in
``sql/``) before relying on it inside a report.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions import expressions as E
from tarmac.operators import aggregates
from tarmac.operators import lookups as L
from tarmac.plans import reports, views
from tarmac.plans.profiles import DASHBOARD, WAREHOUSE
from tarmac.plans.star_folder import StarFolder
from tarmac.schema import DELIVERED_COLUMNS, FLIGHTS_SCHEMA
from tarmac.sources import csv as csv_io
from tarmac.sources.store import cut_lineage, new_run_dir, register_external, store_table

REASON_COLUMNS = list(E.REASON_CLASSES.values())


# Scans, sources and sinks.

def csv_scan(spark: SparkSession, folder: str) -> DataFrame:
    """The airport list written as one headered CSV file and scanned back, every column text."""
    path = new_run_dir(spark, "csv_scan")
    csv_io.write_csv(spark.read.parquet(StarFolder(spark, folder).path("airports")), path, single_file=True)
    return csv_io.csv_scan(spark, path)


def csv_glob_scan(spark: SparkSession, folder: str) -> DataFrame:
    """The flights written as many CSV files and read back through one glob, typed by name.

    As with any CSV input, an empty text field reads back as NULL.
    """
    flights = StarFolder(spark, folder).flights().select(*DELIVERED_COLUMNS)
    path = new_run_dir(spark, "csv_glob_scan")
    csv_io.write_csv(flights, path)
    return csv_io.read_flights_csv(spark, f"{path}/*.csv")


def table_scan(spark: SparkSession, folder: str, database: str = "flight_sources") -> DataFrame:
    """The flights read through the catalog by qualified name."""
    register_external(spark, database, "flights", StarFolder(spark, folder).path("flights"))
    return spark.table(f"{database}.flights")


def report_table_roundtrip(spark: SparkSession, folder: str,
                           database: str = "flight_reports") -> DataFrame:
    """The warehouse monthly report stored as a named table and read back whole."""
    s = StarFolder(spark, folder)
    report = reports.monthly_flights(s.flights(), s.airlines(), s.airports(), WAREHOUSE)
    store_table(spark, report, database, "FLIGHTS_BY_AIRLINE_AIRPORT_MONTHLY",
                new_run_dir(spark, "report_table_roundtrip"))
    return spark.table(f"{database}.FLIGHTS_BY_AIRLINE_AIRPORT_MONTHLY")


def cached_report_reuse(spark: SparkSession, folder: str) -> DataFrame:
    """The dashboard monthly report computed once, persisted, and serving two views.

    Returns the rows of both views, tagged by view.  Both are served from the
    one persisted report; their rows are then stored in shared storage and
    the cache is released, so the session keeps no cached data afterwards.
    """
    s = StarFolder(spark, folder)
    report = reports.monthly_flights(s.flights(), s.airlines(), s.airports(), DASHBOARD) \
                    .persist(StorageLevel.MEMORY_AND_DISK)
    try:
        by_year = views.monthly_flights_filtered(report, year="2015").withColumn("view",
                                                                                F.lit("2015"))
        by_month = views.monthly_flights_filtered(report, month="3").withColumn("view",
                                                                               F.lit("march"))
        return cut_lineage(by_year.unionByName(by_month), new_run_dir(spark, "cached_report_reuse"))
    finally:
        report.unpersist()


# Projections, filters and predicates.

def project_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Two columns of every flight: the departure and arrival delay."""
    return StarFolder(spark, folder).flights().select("DEPARTURE_DELAY", "ARRIVAL_DELAY")


def rename_columns(spark: SparkSession, folder: str) -> DataFrame:
    """The dashboard delay-cause report renamed by position to the source's column names."""
    s = StarFolder(spark, folder)
    report = reports.delay_causes(s.flights(), s.airports(), DASHBOARD)
    return report.toDF("AIRPORT", "AIR_SYSTEM_DELAY_COUNT", "SECURITY_DELAY_COUNT",
                       "AIRLINE_DELAY_COUNT", "LATE_AIRCRAFT_DELAY_COUNT", "WEATHER_DELAY_COUNT")


def replace_column(spark: SparkSession, folder: str) -> DataFrame:
    """Cause sums per origin with the origin code replaced in place by its dashboard label."""
    s = StarFolder(spark, folder)
    sums = aggregates.multi_sum(s.flights(), ["ORIGIN_AIRPORT"], reports.CAUSE_OUTPUT)
    labelled = L.label_with_default(sums, "ORIGIN_AIRPORT", s.airports(), "_label")
    return labelled.withColumn("ORIGIN_AIRPORT", F.col("_label")).drop("_label") \
                   .select("ORIGIN_AIRPORT", *reports.CAUSE_OUTPUT.values())


def drop_column(spark: SparkSession, folder: str) -> DataFrame:
    """The dashboard monthly report without its airline column, nothing re-aggregated."""
    s = StarFolder(spark, folder)
    return reports.monthly_flights(s.flights(), s.airlines(), s.airports(), DASHBOARD).drop("airline")


def optional_filters(spark: SparkSession, folder: str) -> DataFrame:
    """Flights under the filters year 2015 and month 3, airline and airport left at ALL."""
    cond = E.optional_filters({"YEAR": 2015, "MONTH": 3, "AIRLINE": "ALL", "ORIGIN_AIRPORT": None})
    return StarFolder(spark, folder).flights().where(cond)


def filter_year(spark: SparkSession, folder: str) -> DataFrame:
    """The flights of 2015."""
    return StarFolder(spark, folder).flights().where(F.col("YEAR") == 2015)


def filter_non_empty(spark: SparkSession, folder: str) -> DataFrame:
    """The flights whose cancellation reason is neither NULL nor empty."""
    return StarFolder(spark, folder).flights().where(E.non_empty("CANCELLATION_REASON"))


def delay_flag_departure_first(spark: SparkSession, folder: str) -> DataFrame:
    """Every flight's identity with its lateness by the departure-first rule."""
    return StarFolder(spark, folder).flights().select(
        "YEAR", "MONTH", "DAY", "AIRLINE", "FLIGHT_NUMBER", "ORIGIN_AIRPORT", "SCHEDULED_DEPARTURE",
        "LOADED_AT", E.late_departure_first().alias("late"))


def delay_flag_either(spark: SparkSession, folder: str) -> DataFrame:
    """Every flight's identity with its lateness by the either-delay rule."""
    return StarFolder(spark, folder).flights().select(
        "YEAR", "MONTH", "DAY", "AIRLINE", "FLIGHT_NUMBER", "ORIGIN_AIRPORT", "SCHEDULED_DEPARTURE",
        "LOADED_AT", E.late_either().alias("late"))


def filter_delayed(spark: SparkSession, folder: str) -> DataFrame:
    """The flights late by the departure-first rule."""
    return StarFolder(spark, folder).flights().where(E.late_departure_first())


# Joins.

def lookup_with_default(spark: SparkSession, folder: str) -> DataFrame:
    """Every flight with its carrier's current name, unknown codes under the default label."""
    s = StarFolder(spark, folder)
    return L.label_with_default(s.flights(), "AIRLINE", s.airlines(), "airline_name")


def inner_join_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Flights per carrier code, named by an inner join on every listed carrier row."""
    s = StarFolder(spark, folder)
    counts = aggregates.grouped_count(s.flights(), ["AIRLINE"])
    return L.inner_join_dimension(counts, "AIRLINE", s.airlines(), "airline_name")


def star_join(spark: SparkSession, folder: str) -> DataFrame:
    """Flights per (airline, origin) code pair labelled from both dimensions by defaulting joins."""
    s = StarFolder(spark, folder)
    counts = aggregates.grouped_count(s.flights(), ["AIRLINE", "ORIGIN_AIRPORT"])
    labelled = L.star_labels(counts, [("AIRLINE", s.airlines(), "airline"),
                                      ("ORIGIN_AIRPORT", s.airports(), "airport")],
                             keep_unknown=True)
    return labelled.select("airline", "airport", "flights")


# Aggregations.

def grouped_count(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per (YEAR, MONTH, AIRLINE, ORIGIN_AIRPORT) codes."""
    return aggregates.grouped_count(StarFolder(spark, folder).flights(),
                                    ["YEAR", "MONTH", "AIRLINE", "ORIGIN_AIRPORT"])


def conditional_count(spark: SparkSession, folder: str) -> DataFrame:
    """Late flights (either rule) per carrier code, codes without late flights kept at 0."""
    return aggregates.conditional_counts(StarFolder(spark, folder).flights(), ["AIRLINE"],
                                         {"delayed": E.late_either()})


def conditional_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Late (departure-first), all and late share per carrier code in one pass."""
    counts = aggregates.conditional_counts(StarFolder(spark, folder).flights(), ["AIRLINE"],
                                           {"delayed": E.late_departure_first()}, total="flights")
    return counts.withColumn("delay_fraction", E.safe_ratio("delayed", "flights"))


def count_by_label(spark: SparkSession, folder: str) -> DataFrame:
    """Late flights per carrier display name (codes sharing a name merge)."""
    s = StarFolder(spark, folder)
    return reports.delay_counts(s.flights(), s.airlines(), DASHBOARD)


def category_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per origin code, zero-filled counts of the exact reasons A-D and their total."""
    return aggregates.category_counts(StarFolder(spark, folder).flights(), ["ORIGIN_AIRPORT"],
                                      "CANCELLATION_REASON", E.REASON_CLASSES, total="total")


def multi_sum(spark: SparkSession, folder: str) -> DataFrame:
    """Per origin code, the sums of the five delay causes (all-NULL groups stay NULL)."""
    return aggregates.multi_sum(StarFolder(spark, folder).flights(), ["ORIGIN_AIRPORT"],
                                reports.CAUSE_OUTPUT)


def distinct_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The distinct (AIRLINE, ORIGIN_AIRPORT, DESTINATION_AIRPORT) code triples."""
    return aggregates.distinct_rows(StarFolder(spark, folder).flights(),
                                    ["AIRLINE", "ORIGIN_AIRPORT", "DESTINATION_AIRPORT"])


def distinct_tuple_count(spark: SparkSession, folder: str) -> DataFrame:
    """Per carrier code, the exact number of distinct (origin, destination) pairs, NULLs included."""
    return aggregates.distinct_tuple_count(StarFolder(spark, folder).flights(), ["AIRLINE"],
                                           ["ORIGIN_AIRPORT", "DESTINATION_AIRPORT"], "routes")


# Sorts.

def sort_by_keys(spark: SparkSession, folder: str) -> DataFrame:
    """The dashboard monthly report sorted by year, month, airline, airport."""
    s = StarFolder(spark, folder)
    report = reports.monthly_flights(s.flights(), s.airlines(), s.airports(), DASHBOARD)
    return views.sort_by_keys(report, "year", "month", "airline", "airport")


def sort_by_measure(spark: SparkSession, folder: str) -> DataFrame:
    """The warehouse route counts, most routes first."""
    s = StarFolder(spark, folder)
    return views.sort_by_measure(reports.unique_routes(s.flights(), s.airlines(), WAREHOUSE),
                                 "unique_routes")


def sort_by_hidden_column(spark: SparkSession, folder: str) -> DataFrame:
    """The dashboard monthly report sorted by airline label first, then shown without it."""
    s = StarFolder(spark, folder)
    report = reports.monthly_flights(s.flights(), s.airlines(), s.airports(), DASHBOARD)
    return views.sort_by_hidden_column(report, ["airline", "year", "month", "airport"], "airline")


# Set operations.

def parameter_domain(spark: SparkSession, folder: str) -> DataFrame:
    """The legal values of the month filter: 'ALL', then the months present, in numeric order."""
    return aggregates.parameter_domain(StarFolder(spark, folder).flights(), "MONTH",
                                       order_as="int")


# Scalar functions.

def cast_numeric_strings(spark: SparkSession, folder: str) -> DataFrame:
    """Every flight's delays as text (empty when missing) parsed back to integers."""
    text = StarFolder(spark, folder).flights().select(
        *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c)
          for c in ("DEPARTURE_DELAY", "ARRIVAL_DELAY")])
    types = {f.name: f.dataType for f in FLIGHTS_SCHEMA.fields}
    return csv_io.cast_numeric_strings(text, {c: types[c] for c in text.columns})


def null_default(spark: SparkSession, folder: str) -> DataFrame:
    """Every flight's delays with NULL replaced by 0."""
    return StarFolder(spark, folder).flights().select(
        E.null_default("DEPARTURE_DELAY").alias("DEPARTURE_DELAY"),
        E.null_default("ARRIVAL_DELAY").alias("ARRIVAL_DELAY"))


def case_indicator(spark: SparkSession, folder: str) -> DataFrame:
    """Every flight's 0/1 indicators: positive departure delay, reason A, reason not empty."""
    reason = F.col("CANCELLATION_REASON")
    return StarFolder(spark, folder).flights().select(
        E.case_indicator(F.col("DEPARTURE_DELAY") > 0).alias("departed_late"),
        E.case_indicator(reason == "A").alias("carrier_reason"),
        E.case_indicator(reason != "").alias("any_reason"))


def safe_ratio(spark: SparkSession, folder: str) -> DataFrame:
    """Per origin code, the share of flights with a non-empty cancellation reason."""
    counts = aggregates.conditional_counts(StarFolder(spark, folder).flights(), ["ORIGIN_AIRPORT"],
                                           {"cancelled": E.non_empty("CANCELLATION_REASON")},
                                           total="flights")
    return counts.withColumn("cancel_fraction", E.safe_ratio("cancelled", "flights"))


def decode_reason(spark: SparkSession, folder: str) -> DataFrame:
    """Every flight with a non-empty reason, with its class by first letter (others fail)."""
    kept = StarFolder(spark, folder).flights().where(E.non_empty("CANCELLATION_REASON"))
    return kept.select("ORIGIN_AIRPORT", "CANCELLATION_REASON",
                       E.reason_class_by_first_letter().alias("reason_class"))


def row_total(spark: SparkSession, folder: str) -> DataFrame:
    """Per origin code, the four first-letter reason counts and their sum across the row."""
    kept = StarFolder(spark, folder).flights().where(E.non_empty("CANCELLATION_REASON")) \
        .select("ORIGIN_AIRPORT", E.reason_class_by_first_letter().alias("_class"))
    counts = kept.groupBy("ORIGIN_AIRPORT").agg(
        *[F.count_if(F.col("_class") == name).alias(name) for name in REASON_COLUMNS])
    return counts.withColumn("cancelled", E.row_total(*REASON_COLUMNS))


def route_pair(spark: SparkSession, folder: str) -> DataFrame:
    """Every flight's carrier code and directed route as one (origin, destination) pair."""
    return StarFolder(spark, folder).flights().select("AIRLINE", E.route_pair().alias("route"))
