"""The flight reports.

Each report takes the flights DataFrame and the ``Dimension`` tables it
labels from, and returns a lazy DataFrame.  The six source reports are
written once and take ``profile=`` (``DASHBOARD`` or ``WAREHOUSE``, see
``tarmac.plans.profiles``); the further reports are single-profile.

Every report aggregates the fact table first and labels afterwards, so the
dimension join sees one row per code.  Column names are lower snake case and
identical in both profiles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions.expressions import (
    REASON_CLASSES,
    late_departure_first,
    late_either,
    left_on_time_arrived_late,
    non_empty,
    reason_class_by_first_letter,
    row_total,
    safe_ratio,
)
from tarmac.operators.aggregates import (
    approx_tuple_count,
    distinct_tuple_count,
    grouped_count,
    multi_sum,
)
from tarmac.operators.lookups import (
    Dimension,
    inner_join_dimension,
    label_with_default,
    star_labels,
)
from tarmac.plans.profiles import DASHBOARD, Profile
from tarmac.schema import CAUSE_COLUMNS

REASON_COLUMNS = list(REASON_CLASSES.values())
CAUSE_OUTPUT = {c: c.lower() for c in CAUSE_COLUMNS}
_UNSET = object()


def _label(df: DataFrame, code: str, dim: Dimension, out: str, profile: Profile) -> DataFrame:
    if profile.keep_unknown_codes:
        return label_with_default(df, code, dim, out)
    return inner_join_dimension(df, code, dim, out)


def monthly_flights(flights: DataFrame, airlines: Dimension, airports: Dimension,
                    profile: Profile = DASHBOARD) -> DataFrame:
    """Flights per year, month, airline and origin airport, labelled with both names."""
    return _named_months(grouped_count(flights, ["YEAR", "MONTH", "AIRLINE", "ORIGIN_AIRPORT"]),
                         airlines, airports, profile)


def _named_months(counts: DataFrame, airlines: Dimension, airports: Dimension, profile: Profile) -> DataFrame:
    labelled = star_labels(counts, [("AIRLINE", airlines, "airline"),
                                    ("ORIGIN_AIRPORT", airports, "airport")],
                           keep_unknown=profile.keep_unknown_codes)
    return labelled.select("airline", "airport", F.col("YEAR").alias("year"),
                           F.col("MONTH").alias("month"), "flights")


def _late_counts(flights: DataFrame, keys: list[str], late) -> DataFrame:
    return flights.groupBy(*keys).agg(F.count_if(late).alias("delayed"),
                                      F.count(F.lit(1)).alias("flights"))


def delay_rate(flights: DataFrame, airlines: Dimension, profile: Profile = DASHBOARD,
               year=_UNSET) -> DataFrame:
    """Late flights, all flights and the late share per airline.

    ``year`` defaults to the profile's period (2015 for the dashboard, all
    years for the warehouse); ``None`` means all years.  ``delay_fraction``
    is the *late* share, between 0 and 1.
    """
    year = profile.delay_rate_year if year is _UNSET else year
    src = flights if year is None else flights.where(F.col("YEAR") == F.lit(year))
    return _named_rates(_late_counts(src, ["AIRLINE"], profile.late_rule()), airlines, profile)


def _named_rates(counts: DataFrame, airlines: Dimension, profile: Profile) -> DataFrame:
    labelled = _label(counts, "AIRLINE", airlines, "airline", profile)
    return labelled.select("airline", "delayed", "flights",
                           safe_ratio("delayed", "flights").alias("delay_fraction"))


def delay_counts(flights: DataFrame, airlines: Dimension,
                 profile: Profile = DASHBOARD) -> DataFrame:
    """Late flights per airline.

    Dashboard: counted per display name, so codes sharing a name (and all
    unknown codes) merge, and airlines without late flights are absent.
    Warehouse: per listed code with zeros kept, largest first.
    """
    return _named_delays(flights.groupBy("AIRLINE").agg(F.count_if(profile.late_rule()).alias("delayed")),
                         airlines, profile)


def _named_delays(per_code: DataFrame, airlines: Dimension, profile: Profile) -> DataFrame:
    if profile.delay_counts_by_name:
        labelled = label_with_default(per_code.where("delayed > 0"), "AIRLINE", airlines, "airline")
        return labelled.groupBy("airline").agg(F.sum("delayed").cast("bigint").alias("delayed"))
    out = _label(per_code, "AIRLINE", airlines, "airline", profile).select("airline", "delayed")
    return out.orderBy(F.desc("delayed")) if profile.sort_rankings else out


def cancellations(flights: DataFrame, airports: Dimension,
                  profile: Profile = DASHBOARD) -> DataFrame:
    """Cancellations per origin airport, split into the four reasons.

    Dashboard: only rows with a non-empty reason, classed by its first
    letter (any other letter fails the job); origins without such rows are
    absent; ``cancelled`` is the sum of the four.
    Warehouse: every origin kept; ``cancelled`` counts any non-empty reason
    and the four classes count exact matches only.
    """
    if profile.exact_reasons:
        reason = F.col("CANCELLATION_REASON")
        counts = flights.groupBy("ORIGIN_AIRPORT").agg(
            F.count_if(non_empty(reason)).alias("cancelled"),
            *[F.count_if(reason == F.lit(code)).alias(name) for code, name in REASON_CLASSES.items()])
    else:
        cls = reason_class_by_first_letter("CANCELLATION_REASON")
        # Testing the class here makes an unknown reason fail the job whatever is read of the report.
        kept = flights.where(non_empty("CANCELLATION_REASON") & cls.isNotNull()).select(
            "ORIGIN_AIRPORT", cls.alias("_class"))
        counts = kept.groupBy("ORIGIN_AIRPORT").agg(
            *[F.count_if(F.col("_class") == F.lit(name)).alias(name) for name in REASON_COLUMNS]
        ).withColumn("cancelled", row_total(*REASON_COLUMNS))
    labelled = _label(counts, "ORIGIN_AIRPORT", airports, "airport", profile)
    return labelled.select("airport", "cancelled", *REASON_COLUMNS)


def delay_causes(flights: DataFrame, airports: Dimension,
                 profile: Profile = DASHBOARD) -> DataFrame:
    """Total minutes of each delay cause per origin airport; all-NULL sums stay NULL."""
    sums = multi_sum(flights, ["ORIGIN_AIRPORT"], CAUSE_OUTPUT)
    labelled = _label(sums, "ORIGIN_AIRPORT", airports, "airport", profile)
    return labelled.select("airport", *CAUSE_OUTPUT.values())


def unique_routes(flights: DataFrame, airlines: Dimension,
                  profile: Profile = DASHBOARD) -> DataFrame:
    """Distinct directed (origin, destination) routes per airline; a NULL destination counts."""
    counts = distinct_tuple_count(flights, ["AIRLINE"], ["ORIGIN_AIRPORT", "DESTINATION_AIRPORT"],
                                  "unique_routes")
    out = _label(counts, "AIRLINE", airlines, "airline", profile).select("airline", "unique_routes")
    return out.orderBy(F.desc("unique_routes")) if profile.sort_rankings else out


# All six reports from one scan.

def route_months(flights: DataFrame, profile: Profile = DASHBOARD, *further: Column) -> DataFrame:
    """Everything that the six reports count, per month, airline and route: one scan serves them all.

    ``further`` are more aggregates to take along.
    """
    reason = F.col("CANCELLATION_REASON")
    if profile.exact_reasons:
        cancelled = [F.count_if(reason == F.lit(code)).alias(name) for code, name in REASON_CLASSES.items()]
    else:
        cls = F.when(non_empty(reason), reason_class_by_first_letter("CANCELLATION_REASON"))
        cancelled = [F.count_if(cls == F.lit(name)).alias(name) for name in REASON_COLUMNS]
    return flights.groupBy("YEAR", "MONTH", "AIRLINE", "ORIGIN_AIRPORT", "DESTINATION_AIRPORT").agg(
        F.count(F.lit(1)).alias("flights"), F.count_if(profile.late_rule()).alias("delayed"),
        F.count_if(non_empty(reason)).alias("cancelled"), *cancelled,
        *[F.sum(c).alias(out) for c, out in CAUSE_OUTPUT.items()], *further)


def six_reports(counts: DataFrame, airlines: Dimension, airports: Dimension,
                profile: Profile = DASHBOARD) -> dict[str, DataFrame]:
    """The six reports by name, from the ``route_months`` of the same profile."""

    def total(keys: list[str], measures: list[str], source: DataFrame = counts) -> DataFrame:
        return source.groupBy(*keys).agg(*[F.sum(m).alias(m) for m in measures])

    year = profile.delay_rate_year
    of_year = counts if year is None else counts.where(F.col("YEAR") == F.lit(year))
    cancelled = total(["ORIGIN_AIRPORT"], ["cancelled", *REASON_COLUMNS])
    if not profile.exact_reasons:
        cancelled = cancelled.where("cancelled > 0")
    return {
        "monthly_flights": _named_months(total(["YEAR", "MONTH", "AIRLINE", "ORIGIN_AIRPORT"], ["flights"]),
                                         airlines, airports, profile),
        "delay_rate": _named_rates(total(["AIRLINE"], ["delayed", "flights"], of_year), airlines, profile),
        "delay_counts": _named_delays(total(["AIRLINE"], ["delayed"]), airlines, profile),
        "cancellations": _label(cancelled, "ORIGIN_AIRPORT", airports, "airport", profile).select(
            "airport", "cancelled", *REASON_COLUMNS),
        "delay_causes": _label(total(["ORIGIN_AIRPORT"], list(CAUSE_OUTPUT.values())), "ORIGIN_AIRPORT", airports,
                               "airport", profile).select("airport", *CAUSE_OUTPUT.values()),
        "unique_routes": unique_routes(counts, airlines, profile),
    }


# Further reports over the same star schema.

def airport_delay_rate(flights: DataFrame, airports: Dimension) -> DataFrame:
    """Late share per origin airport over all years (departure-first rule, dashboard labels)."""
    counts = _late_counts(flights, ["ORIGIN_AIRPORT"], late_departure_first())
    labelled = label_with_default(counts, "ORIGIN_AIRPORT", airports, "airport")
    return labelled.select("airport", "delayed", "flights",
                           safe_ratio("delayed", "flights").alias("delay_fraction"))


def monthly_delay_rate(flights: DataFrame, airlines: Dimension) -> DataFrame:
    """Late share per airline for every year and month (departure-first rule)."""
    counts = _late_counts(flights, ["YEAR", "MONTH", "AIRLINE"], late_departure_first())
    labelled = label_with_default(counts, "AIRLINE", airlines, "airline")
    return labelled.select("airline", F.col("YEAR").alias("year"), F.col("MONTH").alias("month"),
                           "delayed", "flights",
                           safe_ratio("delayed", "flights").alias("delay_fraction"))


def route_flight_counts(flights: DataFrame, airlines: Dimension) -> DataFrame:
    """Flights on each directed route of each airline; airline labelled, airports as codes."""
    counts = grouped_count(flights, ["AIRLINE", "ORIGIN_AIRPORT", "DESTINATION_AIRPORT"])
    labelled = label_with_default(counts, "AIRLINE", airlines, "airline")
    return labelled.select("airline", F.col("ORIGIN_AIRPORT").alias("origin_airport"),
                           F.col("DESTINATION_AIRPORT").alias("destination_airport"), "flights")


def monthly_cancellations(flights: DataFrame) -> DataFrame:
    """Cancellations per year and month: any non-empty reason, and exact counts of A-D."""
    reason = F.col("CANCELLATION_REASON")
    return flights.groupBy(F.col("YEAR").alias("year"), F.col("MONTH").alias("month")).agg(
        F.count_if(non_empty(reason)).alias("cancelled"),
        *[F.count_if(reason == F.lit(code)).alias(name) for code, name in REASON_CLASSES.items()])


def delay_causes_by_airline(flights: DataFrame, airlines: Dimension) -> DataFrame:
    """Total minutes of each delay cause per listed airline (inner join)."""
    sums = multi_sum(flights, ["AIRLINE"], CAUSE_OUTPUT)
    labelled = inner_join_dimension(sums, "AIRLINE", airlines, "airline")
    return labelled.select("airline", *CAUSE_OUTPUT.values())


def delay_rule_reconciliation(flights: DataFrame) -> DataFrame:
    """Per airline code, late counts under both rules and the flights where they differ."""
    return flights.groupBy(F.col("AIRLINE").alias("airline")).agg(
        F.count(F.lit(1)).alias("flights"),
        F.count_if(late_departure_first()).alias("late_departure_first"),
        F.count_if(late_either()).alias("late_either"),
        F.count_if(left_on_time_arrived_late()).alias("left_on_time_arrived_late"))


def unique_routes_approx(flights: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct directed routes per airline code (HyperLogLog sketch, no labels)."""
    return approx_tuple_count(flights, ["AIRLINE"], ["ORIGIN_AIRPORT", "DESTINATION_AIRPORT"],
                              "unique_routes", lg_config_k).withColumnRenamed("AIRLINE", "airline")


def cancellation_rate_by_airline(flights: DataFrame, airlines: Dimension) -> DataFrame:
    """Cancelled flights (CANCELLED = 1), all flights and the cancelled share per airline code.

    Dashboard labels: unknown codes are kept, each as its own default-labelled row.
    """
    counts = flights.groupBy("AIRLINE").agg(
        F.count_if(F.col("CANCELLED") == 1).alias("cancelled"), F.count(F.lit(1)).alias("flights"))
    labelled = label_with_default(counts, "AIRLINE", airlines, "airline")
    return labelled.select("airline", "cancelled", "flights",
                           safe_ratio("cancelled", "flights").alias("cancel_fraction"))


def busiest_routes(flights: DataFrame, airlines: Dimension, top: int = 5) -> DataFrame:
    """The ``top`` directed routes of each airline code by flights flown.

    Ties are broken by origin, then destination (ascending, NULL first), so
    the ranking is deterministic.  Routes are counted first; the ranking
    window then runs over one row per (airline, route), so its partitions are
    bounded by the route network, not by the number of flights.
    """
    counts = grouped_count(flights, ["AIRLINE", "ORIGIN_AIRPORT", "DESTINATION_AIRPORT"])
    order = Window.partitionBy("AIRLINE").orderBy(
        F.desc("flights"), F.asc_nulls_first("ORIGIN_AIRPORT"),
        F.asc_nulls_first("DESTINATION_AIRPORT"))
    ranked = counts.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    labelled = label_with_default(ranked, "AIRLINE", airlines, "airline")
    return labelled.select("airline", F.col("ORIGIN_AIRPORT").alias("origin_airport"),
                           F.col("DESTINATION_AIRPORT").alias("destination_airport"), "flights",
                           F.col("rank").cast("int").alias("rank"))


def landing_lag_by_file(flights: DataFrame, late_after_days: int = 20) -> DataFrame:
    """Per delivered source file: records, records landing late, and the longest lag in days.

    The lag is the number of UTC calendar days from the flight date to the
    landing date (``LOADED_AT``); a record is late when the lag exceeds
    ``late_after_days``.
    """
    flown = F.unix_date(F.make_date("YEAR", "MONTH", "DAY"))
    landed = F.floor(F.unix_micros("LOADED_AT") / F.lit(86_400_000_000)).cast("int")
    lag = (landed - flown).alias("lag")
    return flights.select("SOURCE_FILE", lag).groupBy(F.col("SOURCE_FILE").alias("source_file")).agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("lag") > late_after_days).alias("late_records"),
        F.max("lag").alias("max_lag_days"))


def cancellations_by_airline_month(flights: DataFrame, airlines: Dimension) -> DataFrame:
    """Cancellations per listed airline, year and month, warehouse counting, zeros kept.

    ``cancelled`` counts any non-empty reason; the four classes count the
    exact reasons A-D.  Airlines are named by an inner join on every listed
    row, so unknown codes drop.
    """
    reason = F.col("CANCELLATION_REASON")
    counts = flights.groupBy("YEAR", "MONTH", "AIRLINE").agg(
        F.count_if(non_empty(reason)).alias("cancelled"),
        *[F.count_if(reason == F.lit(code)).alias(name) for code, name in REASON_CLASSES.items()])
    labelled = inner_join_dimension(counts, "AIRLINE", airlines, "airline")
    return labelled.select("airline", F.col("YEAR").alias("year"), F.col("MONTH").alias("month"),
                           "cancelled", *REASON_COLUMNS)


def delay_causes_share(flights: DataFrame, airports: Dimension) -> DataFrame:
    """Each delay cause's share of all cause minutes per origin airport (dashboard labels).

    ``total_minutes`` is the sum of the five cause sums (NULL when every cause
    is NULL); each share is that cause's minutes, NULL counted as 0, divided
    by the total, and NULL when the total is NULL or 0.
    """
    sums = multi_sum(flights, ["ORIGIN_AIRPORT"], CAUSE_OUTPUT)
    names = list(CAUSE_OUTPUT.values())
    any_known = F.greatest(*[F.col(n).isNotNull() for n in names])
    total = F.when(any_known, row_total(*[F.coalesce(F.col(n), F.lit(0)) for n in names]))
    shared = sums.withColumn("total_minutes", total.cast("bigint"))
    labelled = label_with_default(shared, "ORIGIN_AIRPORT", airports, "airport")
    shares = [safe_ratio(F.coalesce(F.col(n), F.lit(0)), "total_minutes")
              .alias(n.replace("_delay", "_share")) for n in names]
    return labelled.select("airport", "total_minutes", *shares)
