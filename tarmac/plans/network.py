"""The route network: how central each airport is, shortest connections, and airports others depend on.

All three reduce the flights to their routes first, so later steps grow with
the network and not with the number of flights.

Importance is the share of time that a traveller spends at an airport who
takes a random flight out of each airport reached (``FOLLOW`` of the time) or
starts anew at any airport (the rest of the time, and wherever no flight
leaves).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.sources.store import new_run_dir

FOLLOW = 0.85
STEPS = 6


def _store(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def shortest_routes(flights: DataFrame, most_legs: int = 3) -> DataFrame:
    """The shortest journey of at most ``most_legs`` flights between any two airports.

    A leg is as long as its shortest flight.  Of equally long journeys, the one with the fewest legs counts.
    ``stops`` lists the airports between both ends.  Each round puts one more leg behind the best journeys
    so far and keeps the best per pair of airports, so no round holds more than those times their onward legs.
    """
    route = ["origin_airport", "destination_airport"]
    legs = _store(flights.select(F.col("ORIGIN_AIRPORT").alias(route[0]), F.col("DESTINATION_AIRPORT").alias(route[1]),
                                 "DISTANCE").where(F.col(route[0]) != F.col(route[1]))
                  .groupBy(*route).agg(F.min("DISTANCE").cast("long").alias("distance")),
                  f"{new_run_dir(flights.sparkSession, 'shortest_routes')}/legs")
    onward = legs.select(F.col(route[0]).alias("via"), F.col(route[1]).alias("next"), F.col("distance").alias("further"))
    best = legs.select(*route, F.struct("distance", F.lit(1).alias("legs"), F.array().cast("array<string>").alias("stops"))
                       .alias("way"))
    for _ in range(most_legs - 1):
        longer = (best.join(onward, (F.col(route[1]) == F.col("via")) & (F.col(route[0]) != F.col("next")))
                  .select(route[0], F.col("next").alias(route[1]), F.struct(
                      (F.col("way.distance") + F.col("further")).alias("distance"), (F.col("way.legs") + 1).alias("legs"),
                      F.array_append("way.stops", F.col("via")).alias("stops")).alias("way")))
        best = best.unionByName(longer).groupBy(*route).agg(F.min("way").alias("way"))
    return best.select(*route, "way.*")


def _settled(state: DataFrame, root: str, keys: list[str], improve: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The least ``value`` per key that repeated improvement leads to; every round stores one row per key."""
    state = _store(state.select(*keys, "value", F.lit(True).alias("new")), f"{root}-0")
    rounds = 0
    while state.where("new").limit(1).count():
        # Only what changed in the last round can improve others.
        better = improve(state.where("new")).groupBy(*keys).agg(F.min("value").alias("better"))
        rounds += 1
        lower = F.coalesce(F.col("better") < F.col("value"), F.lit(False))
        state = _store(state.join(better, keys, "left").select(
            *keys, F.when(lower, F.col("better")).otherwise(F.col("value")).alias("value"), lower.alias("new")),
            f"{root}-{rounds}")
    return state.drop("new")


def critical_airports(flights: DataFrame) -> DataFrame:
    """Airports without which the others of their network would fall apart, into how many ``parts``.

    ``cut_off`` counts the airports outside the largest part.  Links have no direction.

    Every network gets a tree of shortest ways from its first airport.  Without an airport, its tree leaves
    the branches below it and the rest above it, each still joined by the tree.  Only links that lead from one
    of these pieces to another can join them, so each link is looked at once for every airport above its ends,
    and never for all airports.
    """
    root = new_run_dir(flights.sparkSession, "critical_airports")
    ends = F.array(F.struct(F.col("ORIGIN_AIRPORT").alias("a"), F.col("DESTINATION_AIRPORT").alias("b")),
                   F.struct(F.col("DESTINATION_AIRPORT").alias("a"), F.col("ORIGIN_AIRPORT").alias("b")))
    links = _store(flights.where("ORIGIN_AIRPORT != DESTINATION_AIRPORT").select("ORIGIN_AIRPORT", "DESTINATION_AIRPORT")
                   .distinct().select(F.explode(ends).alias("link")).select("link.*").distinct(), f"{root}/links")

    # An airport's way: the first airport of its network, the number of legs from there, and the airports passed.
    start = F.struct(F.col("a").alias("first"), F.lit(0).alias("legs"), F.array().cast("array<string>").alias("above"))
    passed = F.struct("value.first", (F.col("value.legs") + 1).alias("legs"),
                      F.array_append("value.above", F.col("airport")).alias("above"))
    ways = _settled(links.select("a").distinct().select(F.col("a").alias("airport"), start.alias("value")),
                    f"{root}/ways", ["airport"],
                    lambda new: new.join(links, F.col("airport") == F.col("a")).select(F.col("b").alias("airport"),
                                                                                      passed.alias("value")))
    places = ways.select("airport", "value.first", F.array_append("value.above", F.col("airport")).alias("line"))

    # The piece that an airport belongs to without ``gone``: the branch that begins right below it, or the rest, ''.
    def piece(line: str):
        next_below = F.get(line, F.array_position(line, F.col("gone")).cast("int"))
        return F.when(F.array_contains(line, F.col("gone")), next_below).otherwise("").alias(f"of_{line}")

    below = (places.select("first", F.explode("line").alias("gone"), "line").where("gone != element_at(line, -1)")
             .groupBy("first", "gone", F.get("line", F.array_position("line", F.col("gone")).cast("int")).alias("piece"))
             .agg(F.count("*").alias("airports")))
    whole = places.groupBy("first").agg(F.count("*").alias("all"))
    above = (below.groupBy("first", "gone").agg(F.sum("airports").alias("under")).join(whole, "first")
             .select("gone", F.lit("").alias("piece"), (F.col("all") - 1 - F.col("under")).alias("airports"))
             .where("airports > 0"))
    pieces = _store(below.select("gone", "piece", "airports").unionByName(above), f"{root}/pieces")
    lines = places.select("airport", "line")
    joined = (links.join(lines.select(F.col("airport").alias("a"), F.col("line").alias("x")), "a")
              .join(lines.select(F.col("airport").alias("b"), F.col("line").alias("y")), "b")
              .withColumn("gone", F.explode(F.array_union("x", "y"))).where("gone != a AND gone != b")
              .select("gone", piece("x"), piece("y")).where("of_x != of_y").distinct())
    joined = _store(joined, f"{root}/joined")
    parts = _settled(pieces.withColumn("value", F.col("piece")), f"{root}/parts", ["gone", "piece"],
                     lambda new: new.join(joined, ["gone"]).where("piece = of_x")
                     .select("gone", F.col("of_y").alias("piece"), "value"))
    return (parts.join(pieces, ["gone", "piece"]).groupBy("gone", "value").agg(F.sum("airports").alias("airports"))
            .groupBy(F.col("gone").alias("airport"))
            .agg(F.count("*").alias("parts"), (F.sum("airports") - F.max("airports")).alias("cut_off"))
            .where("parts > 1"))


def airport_importance(flights: DataFrame, precision: float = 1e-3) -> DataFrame:
    """Per airport code: ``departures``, ``arrivals`` and ``importance``, which sums to 1.

    Flights with an unknown end don't count.  Every importance lies within
    ``precision`` times its exact value: the last step's total change bounds
    how far all later steps could still move, and no airport has less than
    ``1 - FOLLOW`` of an equal share.  Flights are counted per route first.
    From then on there is one row per airport, which holds the shares of its
    routes; ``STEPS`` steps run as one job before their result is stored.
    """
    root = new_run_dir(flights.sparkSession, "airport_importance")
    routes = (flights.where("ORIGIN_AIRPORT IS NOT NULL AND DESTINATION_AIRPORT IS NOT NULL")
              .groupBy(F.col("ORIGIN_AIRPORT").alias("origin"), F.col("DESTINATION_AIRPORT").alias("destination"))
              .agg(F.count(F.lit(1)).alias("n")))
    none = F.lit(0).cast("long")
    ends = routes.select(F.explode(F.array(
        F.struct(F.col("origin").alias("airport"), F.col("destination").alias("to"), F.col("n").alias("out"), none.alias("in")),
        F.struct(F.col("destination").alias("airport"), F.lit(None).cast("string").alias("to"), none.alias("out"),
                 F.col("n").alias("in")))).alias("end")).select("end.*")
    left_to = F.collect_list(F.when(F.col("to").isNotNull(), F.struct("to", "out")))
    airports = _store(ends.groupBy("airport").agg(F.struct(F.sum("out").alias("departures"), F.sum("in").alias("arrivals"),
                                                           left_to.alias("routes")).alias("own")), f"{root}/airports")
    count = airports.count()
    importance = F.lit(1.0) / count if count else F.lit(None).cast("double")
    ranked = airports.select("airport", "own", importance.alias("importance"), importance.alias("before"))

    def step(ranked: DataFrame) -> DataFrame:
        # Only what an airport hands on to itself carries its routes, so they are never copied per route.
        nothing = F.lit(None).cast(ranked.schema["own"].dataType).alias("own"), F.lit(None).cast("double").alias("before")
        followed = F.transform("own.routes", lambda r: F.struct(
            r["to"].alias("airport"), (FOLLOW * F.col("importance") * r["out"] / F.col("own.departures")).alias("followed"),
            *nothing))
        kept = F.struct("airport", F.lit(0.0).alias("followed"), "own", F.col("importance").alias("before"))
        moved = (ranked.select(F.explode(F.concat(followed, F.array(kept))).alias("flow")).select("flow.*")
                 .groupBy("airport").agg(F.any_value("own", F.lit(True)).alias("own"), F.max("before").alias("before"),
                                         F.sum("followed").alias("followed")))
        # What follows no flight is dealt out evenly, so importance keeps its sum of 1.
        rest = (1 - F.sum("followed").over(Window.partitionBy())) / count
        return moved.select("airport", "own", (F.col("followed") + rest).alias("importance"), "before")

    stored, change = 0, float(count > 0)
    while change * FOLLOW / (1 - FOLLOW) > precision * (1 - FOLLOW) / max(count, 1):
        for _ in range(STEPS):
            ranked = step(ranked)
        ranked, stored = _store(ranked, f"{root}/ranked-{stored}"), stored + 1
        change = ranked.agg(F.sum(F.abs(F.col("importance") - F.col("before")))).first()[0]
    return ranked.select("airport", "own.departures", "own.arrivals", "importance")
