"""Running report tables kept current as flight records land.

Each function turns a stream of flight records into a streaming aggregate.
``start_upsert`` runs such an aggregate in update mode: every micro-batch
carries the new totals of the keys it touched, and ``foreachBatch`` upserts
them into an ``UpsertTable`` under the batch id.  Aggregation state lives in
the query's checkpoint, and the sink ignores a batch id it has already
applied, so after a stop the query resumes from its checkpoint with no
record lost or counted twice.

No watermark is used: every record counts however late it lands.  State
and sink size follow the key domain (periods, carriers, airports, routes),
which does not grow with the number of records.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tarmac.functions.expressions import REASON_CLASSES, late_either, non_empty, safe_ratio
from tarmac.schema import CAUSE_COLUMNS
from tarmac.sources.store import UpsertTable


def monthly_counts(flights: DataFrame) -> DataFrame:
    """Rows per (year, month, airline code, origin code)."""
    return flights.groupBy(F.col("YEAR").alias("year"), F.col("MONTH").alias("month"),
                           F.col("AIRLINE").alias("airline"),
                           F.col("ORIGIN_AIRPORT").alias("origin_airport")) \
                  .agg(F.count(F.lit(1)).alias("flights"))


def delay_rate_by_code(flights: DataFrame) -> DataFrame:
    """Late (either rule), all and late share per airline code."""
    agg = flights.groupBy(F.col("AIRLINE").alias("airline")).agg(
        F.count_if(late_either()).alias("delayed"), F.count(F.lit(1)).alias("flights"))
    return agg.select("airline", "delayed", "flights",
                      safe_ratio("delayed", "flights").alias("delay_fraction"))


def cancellations_by_origin(flights: DataFrame) -> DataFrame:
    """Per origin code: any non-empty reason, and exact counts of A-D."""
    reason = F.col("CANCELLATION_REASON")
    return flights.groupBy(F.col("ORIGIN_AIRPORT").alias("origin_airport")).agg(
        F.count_if(non_empty(reason)).alias("cancelled"),
        *[F.count_if(reason == F.lit(code)).alias(name) for code, name in REASON_CLASSES.items()])


def delay_causes_by_origin(flights: DataFrame) -> DataFrame:
    """Per origin code: minutes of each delay cause; NULL while only NULLs were seen."""
    return flights.groupBy(F.col("ORIGIN_AIRPORT").alias("origin_airport")).agg(
        *[F.sum(c).cast("bigint").alias(c.lower()) for c in CAUSE_COLUMNS])


def unique_routes_by_code(flights: DataFrame) -> DataFrame:
    """Distinct directed routes seen per airline code.

    The streaming deduplication keeps every (airline, origin, destination)
    seen in its state, so a route seen again, in a repeat or a later batch,
    adds nothing.
    """
    routes = flights.select("AIRLINE", "ORIGIN_AIRPORT", "DESTINATION_AIRPORT") \
                    .dropDuplicates(["AIRLINE", "ORIGIN_AIRPORT", "DESTINATION_AIRPORT"])
    return routes.groupBy(F.col("AIRLINE").alias("airline")) \
                 .agg(F.count(F.lit(1)).alias("unique_routes"))


def start_upsert(aggregate: DataFrame, keys: list[str], sink_root: str, checkpoint: str,
                 available_now: bool = True, processing_time: str | None = None
                 ) -> StreamingQuery:
    """Run a streaming aggregate in update mode into an ``UpsertTable`` at ``sink_root``."""
    spark = aggregate.sparkSession
    table = UpsertTable(spark, sink_root, keys)

    def write(batch: DataFrame, batch_id: int) -> None:
        # The updates feed both the anti join and the union; keep one evaluation of the batch.
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            table.upsert(batch, batch_id)
        finally:
            batch.unpersist()

    w = (aggregate.writeStream.outputMode("update").foreachBatch(write)
         .option("checkpointLocation", checkpoint))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=processing_time
                                                                      or "1 minute")
    return w.start()


def read_upsert_table(spark, sink_root: str, keys: list[str]) -> DataFrame | None:
    """The current contents of a running report table."""
    return UpsertTable(spark, sink_root, keys).read()
