"""Reports that look across filters, versions, legs and routes.

Each groups the fact table first, so later windows run over groups whose size
is bounded by the calendar or by the range of delays, never by the number of
flights.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.functions.expressions import (
    late_departure_first,
    late_either,
    non_empty,
    null_default,
    safe_ratio,
)
from tarmac.operators.change_points import share_periods
from tarmac.operators.effects import adjusted_means
from tarmac.operators.incremental import utc_day_number
from tarmac.operators.lookups import Dimension, star_labels
from tarmac.schema import ALL, FLIGHT_IDENTITY
from tarmac.sources.store import VersionedTable


def dashboard_cube(flights: DataFrame, airlines: Dimension, airports: Dimension) -> DataFrame:
    """Flight counts for every setting of the year, month, airline and airport filters.

    A filter is one value or 'ALL'.  Codes that share a label merge, and a NULL label is a value of
    its own.  Flights are counted per route and month first; only those counts are cubed.
    """
    counts = flights.groupBy("YEAR", "MONTH", "AIRLINE", "ORIGIN_AIRPORT", "DESTINATION_AIRPORT").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(late_departure_first()).alias("late"),
        F.count_if(non_empty("CANCELLATION_REASON")).alias("dropped"))
    route = F.struct("ORIGIN_AIRPORT", "DESTINATION_AIRPORT").alias("route")
    labelled = star_labels(counts.withColumn("route", route),
                           [("AIRLINE", airlines, "airline"), ("ORIGIN_AIRPORT", airports, "airport")],
                           keep_unknown=True)
    filters = ["year", "month", "airline", "airport"]
    cubed = labelled.cube(*filters).agg(
        *[F.grouping(f).alias(f"all_{f}") for f in filters],
        F.sum("n").alias("flights"), F.sum("late").alias("delayed"), F.sum("dropped").alias("cancelled"),
        F.count_distinct("route").alias("unique_routes"))
    return cubed.select(
        *[F.when(F.col(f"all_{f}") == 1, F.lit(ALL)).otherwise(F.col(f).cast("string")).alias(f) for f in filters],
        "flights", "delayed", "cancelled", "unique_routes")


def delay_rate_history(flights: DataFrame) -> DataFrame:
    """Each airline code's late share as known at every month's end (UTC landing time).

    A flight counts once, in its newest version landed by then; of versions landed at the same
    instant, one late one makes it late.  Each flight gives only the months in which its state
    changed, and these changes are summed up over time per airline.
    """
    landed = F.trunc(F.date_from_unix_date(utc_day_number("LOADED_AT")), "MM")
    states = (flights.groupBy(*FLIGHT_IDENTITY, landed.alias("landed"))
              .agg(F.max(F.struct("LOADED_AT", late_either().cast("int").alias("late"))).alias("newest")))
    before = F.lag("newest.late").over(Window.partitionBy(*FLIGHT_IDENTITY).orderBy("landed"))
    changes = (states.select("AIRLINE", "landed", F.col("newest.late").alias("late"), before.alias("before"))
               .groupBy("AIRLINE", "landed")
               .agg(F.count_if(F.col("before").isNull()).alias("added"),
                    F.sum(F.col("late") - null_default("before")).alias("turned_late")))
    # One row per airline and month from here on.
    so_far = Window.partitionBy("AIRLINE").orderBy("landed")
    until = F.coalesce(F.add_months(F.lead("landed").over(so_far), -1), F.max("landed").over(Window.partitionBy()))
    return (changes.select("AIRLINE", "landed", until.alias("until"), F.sum("added").over(so_far).alias("flights"),
                           F.sum("turned_late").over(so_far).alias("delayed"))
            .withColumn("as_of", F.explode(F.sequence("landed", "until", F.expr("interval 1 month"))))
            .select(F.last_day("as_of").alias("as_of"), F.col("AIRLINE").alias("airline"), "delayed", "flights",
                    safe_ratio("delayed", "flights").alias("delay_fraction")))


def aircraft_delay_chains(flights: DataFrame) -> DataFrame:
    """Two or more late legs in a row of one aircraft on one date.

    A leg is an aircraft's scheduled departure, judged by its newest records; legs that were
    cancelled are left out.  Its delay is the greater one of departure and arrival.
    """
    day = ["TAIL_NUMBER", "YEAR", "MONTH", "DAY"]
    record = F.struct("LOADED_AT", F.coalesce(F.col("CANCELLED") == 1, F.lit(False)).alias("cancelled"),
                      F.greatest(null_default("DEPARTURE_DELAY"), null_default("ARRIVAL_DELAY")).alias("delay"))
    legs = (flights.where(F.col("TAIL_NUMBER").isNotNull()).groupBy(*day, "SCHEDULED_DEPARTURE")
            .agg(F.max(record).alias("leg")).where(~F.col("leg.cancelled"))
            .select(*day, "SCHEDULED_DEPARTURE", "leg.delay"))
    on_time_before = F.count_if(F.col("delay") <= 0).over(Window.partitionBy(*day).orderBy("SCHEDULED_DEPARTURE"))
    return (legs.withColumn("chain", on_time_before).where("delay > 0").groupBy(*day, "chain")
            .agg(F.min("SCHEDULED_DEPARTURE").alias("first_departure"),
                 F.max("SCHEDULED_DEPARTURE").alias("last_departure"),
                 F.count(F.lit(1)).alias("legs"), F.max("delay").alias("worst_delay"))
            .where("legs >= 2")
            .select(*[F.col(c).alias(c.lower()) for c in day], "first_departure", "last_departure", "legs",
                    "worst_delay"))


def route_reliability(flights: DataFrame) -> DataFrame:
    """Exact median and 90th percentile of the arrival delay per airline code and route.

    Both are delays that occur.  Flights are counted per delay first, so a busy route reaches the
    ranking as one row per minute of delay.
    """
    route = ["AIRLINE", "ORIGIN_AIRPORT", "DESTINATION_AIRPORT"]
    delays = flights.groupBy(*route, "ARRIVAL_DELAY").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("CANCELLED") == 1).alias("dropped"))
    known = F.when(F.col("ARRIVAL_DELAY").isNotNull(), F.col("n")).otherwise(0)
    whole = Window.partitionBy(*route)
    ranked = delays.withColumn("known", F.sum(known).over(whole)).withColumn(
        "so_far", F.sum(known).over(whole.orderBy("ARRIVAL_DELAY")))

    def least(percent: int):
        return F.min(F.when(100 * F.col("so_far") >= percent * F.col("known"), F.col("ARRIVAL_DELAY")))

    return (ranked.groupBy(*route)
            .agg(F.sum("n").alias("flights"), F.sum("dropped").alias("cancelled"),
                 least(50).alias("median_delay"), least(90).alias("p90_delay"))
            .select(*[F.col(c).alias(c.lower()) for c in route], "flights", "cancelled", "median_delay", "p90_delay"))


def late_share_breaks(flights: DataFrame) -> DataFrame:
    """Periods in which an airline code's late share, or its cancelled share, stayed the same.

    Late means by the departure-first rule.  An airline without a shift has one period per measure.
    """
    measures = F.array(F.struct(F.lit("late").alias("measure"), F.col("late").alias("matching")),
                       F.struct(F.lit("cancelled").alias("measure"), F.col("dropped").alias("matching")))
    daily = (flights.groupBy("AIRLINE", F.unix_date(F.make_date("YEAR", "MONTH", "DAY")).alias("day"))
             .agg(F.count("*").alias("rows"), F.count_if(late_departure_first()).alias("late"),
                  F.count_if(F.col("CANCELLED") == 1).alias("dropped"))
             .select(F.col("AIRLINE").alias("airline"), "day", "rows", F.explode(measures).alias("of"))
             .select("airline", "day", "rows", "of.*"))
    return share_periods(daily, ["airline", "measure"]).select(
        "airline", "measure", F.date_from_unix_date(F.col("first_day").cast("int")).alias("first_date"),
        F.date_from_unix_date(F.col("last_day").cast("int")).alias("last_date"), F.col("rows").alias("flights"),
        "matching", safe_ratio("matching", "rows").alias("fraction"))


def airline_delay_adjusted(flights: DataFrame) -> DataFrame:
    """Mean arrival delay per airline code, plain and with the effects of its airports and months taken out."""
    months = flights.select("AIRLINE", "ORIGIN_AIRPORT", "DESTINATION_AIRPORT", "ARRIVAL_DELAY",
                            (F.col("YEAR") * 12 + F.col("MONTH")).alias("month"))
    return (adjusted_means(months, "ARRIVAL_DELAY", "AIRLINE", ["ORIGIN_AIRPORT", "DESTINATION_AIRPORT", "month"])
            .select(F.col("AIRLINE").alias("airline"), F.col("n").alias("flights"), F.col("mean").alias("mean_delay"),
                    F.col("adjusted").alias("adjusted_delay")))


FORECAST_COLUMNS = ["YEAR", "MONTH", "DAY", "AIRLINE", "FLIGHT_NUMBER", "ORIGIN_AIRPORT", "DESTINATION_AIRPORT",
                    "SCHEDULED_DEPARTURE", "DEPARTURE_DELAY", "ARRIVAL_DELAY"]


def learn_arrival_delays(flights: DataFrame) -> DataFrame:
    """What an arrival delay adds to the departure delay: the median per airline, and over all flights.

    ``kind`` 'made_up' holds the medians of arrival minus departure delay, 'late' those of the arrival
    delay itself, for flights that don't know when they left.  ``every`` marks the row for all airlines.
    """
    known = flights.where(F.col("ARRIVAL_DELAY").isNotNull())
    cases = known.select("AIRLINE", F.explode(F.array(
        F.struct(F.lit("made_up").alias("kind"), (F.col("ARRIVAL_DELAY") - F.col("DEPARTURE_DELAY")).alias("minutes")),
        F.struct(F.lit("late").alias("kind"), F.col("ARRIVAL_DELAY").alias("minutes")))).alias("case"))
    return (cases.select("AIRLINE", "case.*").where("minutes IS NOT NULL")
            .groupingSets([["kind", "AIRLINE"], ["kind"]], "kind", "AIRLINE")
            .agg((F.grouping("AIRLINE") == 1).alias("every"), F.median("minutes").alias("minutes")))


def arrival_delay_forecast(spark: SparkSession, flights: DataFrame, root: str, year: int = 2016) -> DataFrame:
    """Forecast the arrival delay of each flight flown in ``year`` from what is known at departure.

    The model is learned from earlier years, stored under ``root`` and read back for scoring.
    Airlines it has not seen get the values for all flights, and 0 where nothing was learned.
    """
    store = VersionedTable(spark, root)
    store.commit(learn_arrival_delays(flights.where(F.col("YEAR") < year)))
    model = store.read()

    def of_kind(kind: str):
        return F.max(F.when(F.col("kind") == kind, F.col("minutes"))).alias(kind)

    every = model.where("every").agg(of_kind("made_up"), of_kind("late")).first()
    per_airline = (model.where("NOT every AND AIRLINE IS NOT NULL").groupBy(F.col("AIRLINE").alias("code"))
                   .agg(of_kind("made_up"), of_kind("late")))
    made_up = F.coalesce("made_up", F.lit(every["made_up"]), F.lit(0.0))
    late = F.coalesce("late", F.lit(every["late"]), F.lit(0.0))
    return (flights.where((F.col("YEAR") == year) & (F.col("CANCELLED") == 0)).select(*FORECAST_COLUMNS)
            .join(per_airline, F.col("AIRLINE") == F.col("code"), "left")
            .select(*[F.col(c).alias(c.lower()) for c in FORECAST_COLUMNS],
                    F.coalesce(F.col("DEPARTURE_DELAY") + made_up, late).cast("double").alias("predicted")))
