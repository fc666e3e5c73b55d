"""Data-quality checks and row-level outputs over the flight star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.functions.expressions import (
    REASON_CLASSES,
    late_departure_first,
    late_either,
    non_empty,
    reason_class_exact,
)
from tarmac.operators.lookups import Dimension, label_with_default
from tarmac.operators.renamed_nodes import match_nodes
from tarmac.operators.similar_codes import nearest_codes
from tarmac.schema import DELIVERED_COLUMNS, FLIGHT_COLUMNS, FLIGHT_IDENTITY
from tarmac.sources.store import cut_lineage


def unmatched_codes(flights: DataFrame, airlines: Dimension, airports: Dimension) -> DataFrame:
    """Codes used by flights that no dimension row lists, with how many flights use each.

    Roles: 'airline' (against airlines), 'origin' and 'destination' (against
    airports).  One pass over the flights unpivots the three roles and counts
    (role, code) before the anti join, so the join sees one row per code.
    """
    used = flights.select(F.explode(F.array(
        F.struct(F.lit("airline").alias("role"), F.col("AIRLINE").alias("code")),
        F.struct(F.lit("origin").alias("role"), F.col("ORIGIN_AIRPORT").alias("code")),
        F.struct(F.lit("destination").alias("role"), F.col("DESTINATION_AIRPORT").alias("code")),
    )).alias("u")).select("u.role", "u.code").where(F.col("code").isNotNull())
    counts = used.groupBy("role", "code").agg(F.count(F.lit(1)).alias("flights"))
    airline_keys = airlines.table.select(F.lit("airline").alias("role"),
                                         F.col(airlines.key).alias("code"))
    airport_keys = airports.table.select(F.col(airports.key).alias("code"))
    airport_roles = airport_keys.select(F.explode(F.array(F.lit("origin"), F.lit("destination")))
                                        .alias("role"), "code")
    listed = airline_keys.unionByName(airport_roles).distinct()
    return counts.join(listed, ["role", "code"], "left_anti").select("role", "code", "flights")


def code_repairs(flights: DataFrame, airlines: Dimension, airports: Dimension) -> DataFrame:
    """The listed codes that each unlisted airline or airport code was most likely meant to be.

    ``distance`` counts the characters to insert, delete or replace, apart from case and outer spaces; all
    codes at the least distance are given, and nulls where no code has anything in common.
    """
    roles = [("airlines", "AIRLINE"), ("airports", "ORIGIN_AIRPORT"), ("airports", "DESTINATION_AIRPORT")]
    used = (flights.select(F.explode(F.array(*[
        F.struct(F.lit(d).alias("dimension"), F.col(c).alias("code")) for d, c in roles])).alias("u"))
        .select("u.*").where("code IS NOT NULL").distinct())
    listed = (airlines.table.select(F.lit("airlines").alias("dimension"), F.col(airlines.key).alias("code"))
              .unionByName(airports.table.select(F.lit("airports").alias("dimension"), F.col(airports.key).alias("code"))))
    return nearest_codes(used.join(listed, ["dimension", "code"], "left_anti"), listed, "dimension")


def airport_code_recovery(flights: DataFrame) -> DataFrame:
    """The usual airport code that each code made up of digits stands for, told by the distances flown.

    ``flights`` counts the rows with the digit code at either end.  ``airport`` is NULL where the flights can't
    tell.  Flights between a digit code and a usual one aren't needed and tell nothing here.
    """
    digits = r"\A[0-9]+\z"
    routes = cut_lineage(flights.groupBy(F.col("ORIGIN_AIRPORT").alias("a"), F.col("DESTINATION_AIRPORT").alias("b"),
                                         F.col("DISTANCE").alias("length")).agg(F.count("*").alias("n")))
    unknown, known = F.col("a").rlike(digits) & F.col("b").rlike(digits), ~F.col("a").rlike(digits) & ~F.col("b").rlike(digits)
    used = (routes.select(F.explode(F.array_distinct(F.array("a", "b"))).alias("code"), "n").where(F.col("code").rlike(digits))
            .groupBy("code").agg(F.sum("n").alias("flights")))
    found = match_nodes(routes.where(unknown), routes.where(known)).select(F.col("node").alias("code"), F.col("match").alias("airport"))
    return used.join(found, "code", "left").select("code", "flights", "airport")


def duplicate_dimension_keys(airlines: Dimension, airports: Dimension) -> DataFrame:
    """Codes listed more than once in either dimension, with the name dashboard labels use."""
    def dups(dim: Dimension, label: str) -> DataFrame:
        t = dim._ordered()
        return (t.groupBy(F.col(dim.key).alias("code"))
                .agg(F.count(F.lit(1)).alias("listed"),
                     F.max_by(F.col(dim.name), F.col(dim._order_col())).alias("current_name"))
                .where(F.col("listed") > 1)
                .select(F.lit(label).alias("dimension"), "code", "listed", "current_name"))
    return dups(airlines, "airlines").unionByName(dups(airports, "airports"))


def cancellation_reason_audit(flights: DataFrame) -> DataFrame:
    """Every raw cancellation reason with its row count and how each report family treats it.

    ``dashboard_class`` is 'error' for a value that would make the dashboard
    cancellation report fail.
    """
    counts = flights.groupBy(F.col("CANCELLATION_REASON").alias("reason")) \
                    .agg(F.count(F.lit(1)).alias("rows"))
    reason = F.col("reason")
    first = F.substring(reason, 1, 1)
    dash = None
    for code, name in REASON_CLASSES.items():
        dash = (F.when(first == code, F.lit(name)) if dash is None
                else dash.when(first == code, F.lit(name)))
    dash = F.when(~non_empty(reason), F.lit(None).cast("string")).otherwise(
        dash.otherwise(F.lit("error")))
    return counts.select("reason", "rows", dash.alias("dashboard_class"),
                         non_empty(reason).alias("warehouse_total"),
                         reason_class_exact(reason).alias("warehouse_class"))


def delay_columns(flights: DataFrame) -> DataFrame:
    """The departure and arrival delay of every flight record, nothing else."""
    return flights.select("DEPARTURE_DELAY", "ARRIVAL_DELAY")


def delay_flags(flights: DataFrame) -> DataFrame:
    """Every flight record's identity with its lateness under both rules."""
    return flights.select(*FLIGHT_IDENTITY, "LOADED_AT",
                          late_departure_first().alias("late_departure_first"),
                          late_either().alias("late_either"))


def flights_labelled(flights: DataFrame, airlines: Dimension, airports: Dimension) -> DataFrame:
    """Every flight record with its airline and origin airport display names attached.

    The dimensions are joined row by row (broadcast by the planner's size
    check), so the flight count never changes.
    """
    out = label_with_default(flights, "AIRLINE", airlines, "airline_name")
    out = label_with_default(out, "ORIGIN_AIRPORT", airports, "origin_name")
    return out.select(*FLIGHT_COLUMNS, "airline_name", "origin_name")


def route_list(flights: DataFrame) -> DataFrame:
    """The distinct (airline, origin, destination) code triples; NULL equals NULL."""
    return flights.select(F.col("AIRLINE").alias("airline"),
                          F.col("ORIGIN_AIRPORT").alias("origin_airport"),
                          F.col("DESTINATION_AIRPORT").alias("destination_airport")).distinct()


# Delivered columns a correction can change (everything but the identity).
CORRECTABLE = [c for c in DELIVERED_COLUMNS if c not in FLIGHT_IDENTITY]


def _with_differing_rows(flights: DataFrame, columns: list[str]) -> DataFrame:
    """The flights of every identity whose rows are not all equal in ``columns``."""
    # A hash passes over NULLs, so which columns are NULL is hashed too.
    content = F.xxhash64(*columns, *[F.col(c).isNull() for c in columns])
    keys = [f"_{c}" for c in FLIGHT_IDENTITY]
    differing = (flights.select(*[F.col(c).alias(k) for c, k in zip(FLIGHT_IDENTITY, keys, strict=True)],
                                content.alias("_content"))
                 .groupBy(*keys).agg(F.min("_content").alias("_least"), F.max("_content").alias("_most"))
                 .where("_least <> _most"))
    return flights.join(differing, [F.col(c).eqNullSafe(F.col(k)) for c, k in zip(FLIGHT_IDENTITY, keys, strict=True)],
                        "left_semi")


def correction_audit(flights: DataFrame) -> DataFrame:
    """Flights delivered in more than one distinct version, and what the newest one changed.

    A narrow aggregate first finds the identities whose rows differ, so only
    their full rows go on.  Exact repeats collapse (a distinct).  Per
    identity (NULL equal to NULL): ``versions`` = distinct rows, the newest
    version is the greatest (LOADED_AT, then the other columns) and the
    previous one the greatest of the rest; ``changed`` lists, in delivery
    order and comma-separated, the correctable columns whose values differ
    between the two (NULL compared as a value).  Only identities with at
    least two versions appear.  Everything is aggregates and joins on the
    identity, so no identity's versions are gathered into one task.
    """
    rest = [c for c in FLIGHT_COLUMNS if c not in FLIGHT_IDENTITY and c != "LOADED_AT"]
    version = F.struct(F.col("LOADED_AT"), *[F.col(c) for c in rest])
    distinct = (_with_differing_rows(flights, ["LOADED_AT", *rest])
                .select(*FLIGHT_IDENTITY, version.alias("v")).distinct())
    top = (distinct.groupBy(*FLIGHT_IDENTITY)
           .agg(F.max("v").alias("latest"), F.count(F.lit(1)).alias("versions"))
           .where(F.col("versions") >= 2))
    same = [F.col(f"d.{c}").eqNullSafe(F.col(f"t.{c}")) for c in FLIGHT_IDENTITY]
    cond = same[0]
    for c in same[1:]:
        cond = cond & c
    previous = (distinct.alias("d").join(top.alias("t"), cond, "inner")
                .where(~F.col("d.v").eqNullSafe(F.col("t.latest")))
                .groupBy(*[F.col(f"d.{c}").alias(c) for c in FLIGHT_IDENTITY])
                .agg(F.max("d.v").alias("previous")))
    both = top.alias("t").join(previous.alias("p"), [F.col(f"t.{c}").eqNullSafe(F.col(f"p.{c}"))
                                                     for c in FLIGHT_IDENTITY], "inner")
    changed = F.concat_ws(",", *[
        F.when(~F.col(f"t.latest.{c}").eqNullSafe(F.col(f"p.previous.{c}")), F.lit(c))
        for c in CORRECTABLE])
    return both.select(*[F.col(f"t.{c}").alias(c) for c in FLIGHT_IDENTITY], "t.versions",
                       F.col("p.previous.LOADED_AT").alias("previous_loaded_at"),
                       F.col("t.latest.LOADED_AT").alias("latest_loaded_at"),
                       changed.alias("changed"))
