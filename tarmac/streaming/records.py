"""Record-level streams: CSV landing, labelling, newest-version upserts, watermarked counts.

``start_csv_landing``
    Raw delivered lines land as a stream in which each file arrives whole.
    Every micro-batch is parsed with the batch landing rules
    (``tarmac.sources.landing``) and its accepted rows and rejects are
    appended to two ``BatchLog`` tables under the batch id, so a replayed
    batch is never stored twice.

``start_labelled``
    A stream-static join against the current dimension rows (broadcast by the
    planner's size check), appended to a parquet file sink whose commit
    log makes each record land exactly once.

``start_latest``
    Each micro-batch is merged into a ``LatestTable`` by flight identity.

``monthly_counts_watermarked``
    Monthly counts per airline and origin that close.  A flight month stays
    open for ``allowance_days`` after it ends, measured on the landing time
    (``LOADED_AT``); records landing later are dropped.  Counts are kept per month and
   key in an upsert table; a month is final once any record has landed
   after its close.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tarmac.operators.lookups import Dimension, label_with_default
from tarmac.operators.versions import LatestTable
from tarmac.schema import FLIGHT_COLUMNS, FLIGHT_IDENTITY
from tarmac.sources.landing import Landing, parse_deliveries
from tarmac.streaming.running import start_upsert
from tarmac.sources.store import BatchLog


def _trigger(w, available_now: bool, processing_time: str | None):
    return w.trigger(availableNow=True) if available_now else w.trigger(
        processingTime=processing_time or "1 minute")


def start_csv_landing(lines: DataFrame, accepted_root: str, rejects_root: str, checkpoint: str,
                      available_now: bool = True, processing_time: str | None = None
                      ) -> StreamingQuery:
    """Land a stream of raw delivered lines into accepted and quarantine tables."""
    spark = lines.sparkSession
    accepted_log = BatchLog(spark, accepted_root)
    rejects_log = BatchLog(spark, rejects_root)

    def write(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_deliveries(batch).parsed.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            landing = Landing(parsed)
            accepted_log.append(landing.accepted(), batch_id)
            rejects_log.append(landing.rejects(), batch_id)
        finally:
            parsed.unpersist()

    w = lines.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return _trigger(w, available_now, processing_time).start()


def labelled(flights: DataFrame, airlines: Dimension, airports: Dimension) -> DataFrame:
    """Flight records with airline_name and origin_name attached (works on streams too)."""
    out = label_with_default(flights, "AIRLINE", airlines, "airline_name")
    out = label_with_default(out, "ORIGIN_AIRPORT", airports, "origin_name")
    return out.select(*FLIGHT_COLUMNS, "airline_name", "origin_name")


def start_labelled(flights: DataFrame, airlines: Dimension, airports: Dimension, sink: str,
                   checkpoint: str, available_now: bool = True,
                   processing_time: str | None = None) -> StreamingQuery:
    """Append labelled flight records to a parquet folder, each record exactly once."""
    w = (labelled(flights, airlines, airports).writeStream.format("parquet")
         .outputMode("append").option("path", sink).option("checkpointLocation", checkpoint))
    return _trigger(w, available_now, processing_time).start()


def latest_table(spark, root: str) -> LatestTable:
    """The current-flights table: newest LOADED_AT per identity, partitioned by period."""
    return LatestTable(spark, root, identity=FLIGHT_IDENTITY, order="LOADED_AT",
                       partition_by=["YEAR", "MONTH"])


def start_latest(flights: DataFrame, root: str, checkpoint: str, available_now: bool = True,
                 processing_time: str | None = None) -> StreamingQuery:
    """Upsert each micro-batch of flight records into the current-flights table."""
    table = latest_table(flights.sparkSession, root)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.select(*FLIGHT_COLUMNS).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            table.merge(batch, batch_id)
        finally:
            batch.unpersist()

    w = flights.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return _trigger(w, available_now, processing_time).start()


def month_close(allowance_days: int) -> "F.Column":
    """Instant a flight month closes: its end (UTC) plus the allowance."""
    next_month = F.add_months(F.make_date(F.col("YEAR"), F.col("MONTH"), F.lit(1)), 1)
    return F.timestamp_seconds((F.unix_date(next_month) + F.lit(allowance_days)).cast("long")
                               * F.lit(86_400))


MONTH_KEYS = ["year", "month", "airline", "origin_airport"]


def monthly_counts_until_close(flights: DataFrame, allowance_days: int = 30) -> DataFrame:
    """Per (year, month, airline, origin): records landed before the month closed, and the last landing."""
    closes = month_close(allowance_days)
    return flights.groupBy(F.col("YEAR").alias("year"), F.col("MONTH").alias("month"),
                           F.col("AIRLINE").alias("airline"),
                           F.col("ORIGIN_AIRPORT").alias("origin_airport")) \
                  .agg(F.count_if(F.col("LOADED_AT") <= closes).alias("flights"),
                       F.max(closes).alias("month_closes_at"), F.max("LOADED_AT").alias("last_landed"))


def closed_months(counts: DataFrame) -> DataFrame:
    """The counts of months that have closed: later records of any month have landed since."""
    latest = counts.agg(F.max("last_landed")).first()[0]
    return (counts.where((F.col("month_closes_at") < F.lit(latest)) & (F.col("flights") > 0))
            .select(*MONTH_KEYS, "flights", "month_closes_at"))


def start_watermarked(flights: DataFrame, sink: str, checkpoint: str, allowance_days: int = 30,
                      available_now: bool = True, processing_time: str | None = None
                      ) -> StreamingQuery:
    """Keep monthly counts in an upsert table at ``sink``; ``closed_months`` reads the final ones.

    Landing time decides when a month closes, so the newest months close as soon as records landed
    after their allowance arrive.  State follows the key domain, not the number of records.
    """
    return start_upsert(monthly_counts_until_close(flights, allowance_days), MONTH_KEYS, sink, checkpoint,
                        available_now, processing_time)
