"""The six warehouse reports, kept right night by night while flights and their corrections land.

What the reports count is stored once per month, airline and route.  A batch of
landed rows adds its newest versions to these counts and takes back the
versions that they replace.  Only the months that the batch's flights belong to
are searched for those, and no other history is read again.

The counts note the landing time up to which they are complete.  So rows
processed twice count once, and a run after a stop goes on with the first batch
not yet stored.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from operator import and_, or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.operators.incremental import landing_batches
from tarmac.operators.lookups import Dimension
from tarmac.operators.versions import current_rows
from tarmac.plans import reports
from tarmac.plans.jobs import measures
from tarmac.plans.profiles import WAREHOUSE
from tarmac.schema import FLIGHT_IDENTITY
from tarmac.sources.store import VersionedTable, store_table

ROUTE_MONTH = ["YEAR", "MONTH", "AIRLINE", "ORIGIN_AIRPORT", "DESTINATION_AIRPORT"]


def _counted(flights: DataFrame, sign: int = 1) -> DataFrame:
    """What the reports count of the flights' current rows, to be added (1) or taken back (-1)."""
    # A sum of minutes is NULL where no row knows any, which only their number can tell after taking rows back.
    known = [F.count(c).alias(f"{out}_known") for c, out in reports.CAUSE_OUTPUT.items()]
    counts = reports.route_months(current_rows(flights, FLIGHT_IDENTITY, "LOADED_AT"), WAREHOUSE, *known)
    return counts.select(*ROUTE_MONTH, *[(F.col(c) * sign).alias(c) for c in counts.columns if c not in ROUTE_MONTH])


def _replaced(flights: DataFrame, batch: DataFrame, after: int) -> DataFrame:
    """All rows landed up to ``after`` of the flights that the batch has new versions of."""
    months = batch.select("YEAR", "MONTH").distinct().collect()
    in_months = reduce(or_, [F.col("YEAR").eqNullSafe(m["YEAR"]) & F.col("MONTH").eqNullSafe(m["MONTH"]) for m in months])
    landed = flights.where(in_months & (F.col("LOADED_AT") <= F.timestamp_micros(F.lit(after))))
    new = batch.select(*[F.col(c).alias(f"new_{c}") for c in FLIGHT_IDENTITY]).distinct()
    return landed.join(new, reduce(and_, [F.col(c).eqNullSafe(F.col(f"new_{c}")) for c in FLIGHT_IDENTITY]), "left_semi")


def _with_batch(counts: DataFrame | None, flights: DataFrame, batch: DataFrame, after: int | None) -> DataFrame:
    """The stored counts with a batch's versions added and those they replace taken back."""
    parts = [_counted(batch)]
    if counts is not None:
        parts += [counts, _counted(_replaced(flights, batch, after), -1)]
    total = reduce(DataFrame.unionByName, parts)
    return (total.groupBy(*ROUTE_MONTH).agg(*[F.sum(c).alias(c) for c in total.columns if c not in ROUTE_MONTH])
            .where("flights > 0"))


def nightly_reports_job(spark: SparkSession, flights: DataFrame, airlines: Dimension, airports: Dimension, root: str,
                        database: str = "nightly_reports") -> DataFrame:
    """Bring the six stored warehouse reports up to date with all flights landed, and list every figure.

    A flight counts once, in its newest version; different rows that landed last at the same time all count.
    ``root`` is where the counts and reports lie; a later run with the same one goes on from there.
    """
    store = VersionedTable(spark, f"{root}/counts")

    def publish() -> list[DataFrame]:
        counts = store.read()
        minutes = {out: F.when(F.col(f"{out}_known") > 0, F.col(out)) for out in reports.CAUSE_OUTPUT.values()}
        built = reports.six_reports(counts.withColumns(minutes), airlines, airports, WAREHOUSE)

        def stored(name: str) -> DataFrame:
            store_table(spark, built[name], database, name, root)
            return measures(spark.table(f"{database}.{name}"), f"{name}_warehouse")

        with ThreadPoolExecutor(max_workers=len(built)) as pool:
            return list(pool.map(stored, built))

    entry = store.latest_entry()
    after = int(entry["note"]) if entry is not None else None
    listed = None
    for end, batch in landing_batches(flights, "LOADED_AT", after):
        store.commit(_with_batch(store.read(), flights, batch, after), note=str(end))
        listed, after = publish(), end
    if listed is None:
        if entry is None:
            return reduce(DataFrame.unionByName, [
                measures(r, f"{n}_warehouse") for n, r in
                reports.six_reports(_counted(flights.where("false")), airlines, airports, WAREHOUSE).items()])
        # An earlier run may have stopped between its counts and its reports.
        listed = publish()
    return reduce(DataFrame.unionByName, listed)
