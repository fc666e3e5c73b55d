"""Questions about when flights run: crowding, operating periods, and neighbours of cancelled flights.

Each reduces the flights to what their times say before any window runs, and no
window spans more than one day or month of an airport or route, however busy.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.schema import FLIGHT_IDENTITY

DAY_MINUTES = 24 * 60


def flight_day() -> Column:
    """The scheduled date as days since 1970-01-01."""
    return F.unix_date(F.make_date("YEAR", "MONTH", "DAY"))


def _lower(columns: list[str]) -> list[Column]:
    return [F.col(c).alias(c.lower()) for c in columns]


def departure_congestion(flights: DataFrame, minutes: int = 30) -> DataFrame:
    """Each flight with the number of others due to leave its airport at most ``minutes`` earlier or later.

    A flight is one identity, however many rows it has.  Flights are counted per airport and minute, and these
    counts are summed up within each day and the minutes just before and after it.  So even the busiest airport
    gives a window of at most a day's minutes, and its flights are never paired with each other.  Flights are
    dealt out by airport and minute once, before repeats are dropped, so a task holds no more than its share.
    """
    clock = F.floor(F.col("SCHEDULED_DEPARTURE") / 100).cast("int") * 60 + F.col("SCHEDULED_DEPARTURE") % 100
    due = (flights.select(*FLIGHT_IDENTITY, (flight_day() * DAY_MINUTES + clock).alias("minute"))
           .repartition("ORIGIN_AIRPORT", "minute").distinct())
    counts = due.groupBy("ORIGIN_AIRPORT", "minute").agg(F.count("*").alias("n"))
    day = F.floor(F.col("minute") / DAY_MINUTES)
    days = F.array_distinct(F.array(*[F.floor((F.col("minute") + m) / DAY_MINUTES) for m in (-minutes, 0, minutes)]))
    around = Window.partitionBy("ORIGIN_AIRPORT", "day").orderBy("minute").rangeBetween(-minutes, minutes)
    nearby = (counts.withColumn("day", F.explode(days)).withColumn("nearby", F.sum("n").over(around))
              .where(F.col("day") == day).select("ORIGIN_AIRPORT", "minute", "nearby"))
    return (due.join(nearby, ["ORIGIN_AIRPORT", "minute"])
            .select(*_lower(FLIGHT_IDENTITY), (F.col("nearby") - 1).alias("nearby_departures")))


def schedule_periods(flights: DataFrame) -> DataFrame:
    """From when to when each flight number operated, and on which weekdays (1 = Monday).

    Dates of one weekday form a run while no week is left out.  Runs of a flight number that begin in the
    same week and end in the same week are one period, so the first date, last date and weekdays of a period
    are enough to list its dates.
    """
    number = ["AIRLINE", "FLIGHT_NUMBER"]
    day = F.col("day")
    # 1970-01-01 was a Thursday, so three days more make weeks begin on Mondays.
    dates = (flights.select(*number, flight_day().alias("day")).distinct()
             .select(*number, "day", F.floor((day + 3) / 7).alias("week"), (F.pmod(day + 3, F.lit(7)) + 1).alias("weekday")))
    run = F.col("week") - F.row_number().over(Window.partitionBy(*number, "weekday").orderBy("week"))
    runs = (dates.withColumn("run", run).groupBy(*number, "weekday", "run")
            .agg(F.min("day").alias("first"), F.max("day").alias("last"), F.min("week").alias("first_week"),
                 F.max("week").alias("last_week"), F.count("*").alias("n")))
    return (runs.groupBy(*number, "first_week", "last_week")
            .agg(F.min("first").alias("first"), F.max("last").alias("last"),
                 F.array_join(F.sort_array(F.collect_set(F.col("weekday").cast("string"))), "").alias("weekdays"),
                 F.sum("n").alias("service_dates"))
            .select(*_lower(number), F.date_from_unix_date("first").alias("first_date"),
                    F.date_from_unix_date("last").alias("last_date"), "weekdays", "service_dates"))


def last_flown_before_cancellation(flights: DataFrame) -> DataFrame:
    """Each cancelled flight with the last flight flown on its route before it, and the first one after it.

    A flight's newest records say whether it was cancelled; one that does is enough.  The times of a route are
    searched month by month.  Where a month has no flown flight on the side in question, the nearest one of
    the other months follows from one row per route and month.
    """
    route, columns = ["ORIGIN_AIRPORT", "DESTINATION_AIRPORT"], [*FLIGHT_IDENTITY, "DESTINATION_AIRPORT"]
    newest = F.max(F.struct("LOADED_AT", (F.col("CANCELLED") == 1).alias("cancelled"))).alias("newest")
    # Ordered by date, then scheduled departure, in one number.
    due = (flights.where("DESTINATION_AIRPORT IS NOT NULL").groupBy(*columns).agg(newest)
           .withColumn("at", flight_day().cast("long") * 10_000 + F.col("SCHEDULED_DEPARTURE"))
           .withColumn("flown", F.when(~F.col("newest.cancelled"), F.col("at"))))
    month = Window.partitionBy(*route, "YEAR", "MONTH")
    before, after = (month.orderBy(order).rangeBetween(Window.unboundedPreceding, -1) for order in ("at", -F.col("at")))
    cancelled = (due.withColumn("before", F.max("flown").over(before)).withColumn("after", F.min("flown").over(after))
                 .where("flown IS NULL"))
    months = Window.partitionBy(*route).orderBy("YEAR", "MONTH")
    others = due.groupBy(*route, "YEAR", "MONTH").agg(F.max("flown").alias("last"), F.min("flown").alias("first")).select(
        *route, "YEAR", "MONTH", F.max("last").over(months.rowsBetween(Window.unboundedPreceding, -1)).alias("earlier"),
        F.min("first").over(months.rowsBetween(1, Window.unboundedFollowing)).alias("later"))

    def date_and_time(at: Column, name: str) -> list[Column]:
        return [F.date_from_unix_date(F.floor(at / 10_000).cast("int")).alias(f"{name}_date"),
                (at % 10_000).cast("int").alias(f"{name}_departure")]

    return (cancelled.join(others, [*route, "YEAR", "MONTH"])
            .select(*_lower(columns), *date_and_time(F.coalesce("before", "earlier"), "last"),
                    *date_and_time(F.coalesce("after", "later"), "next")))
