"""Keeping the newest version of each record.

``latest_by_identity`` reduces any set of record versions to one row per
identity: the row with the greatest ordering value (for flights, the latest
``LOADED_AT``); exact repeats collapse and ties go to the greatest whole row,
so the choice is deterministic.  It is an aggregate, not a window, so Spark
combines versions on each partition before the shuffle and one identity
with very many copies never lands whole in one task.

A stored table's merges deal out their rows first, by period and share of the
identities.  All versions of a record then lie in one task that also writes
them: a merge moves each row once, and no task sorts more than such shares.
Large merges have more tasks and shares, so a task's memory doesn't grow with them.

``LatestTable`` merges batches into a stored current table partitioned by
period columns.  Only the partitions a batch touches are read, and each is
written once:

1. the touched partitions of the current table are unioned with the batch,
   reduced with ``latest_by_identity`` and written to a folder of their own;
2. one row in the log then makes that folder the current one of its periods.

Readers take each period from the folder that the log names last, so they
always see whole periods.  A merge stopped before its log row leaves only a
folder that nobody reads, and its replay starts afresh.

Merging is idempotent (a batch merged twice changes nothing) and an older
version never replaces a newer one.

``HistoryTable`` merges the same way but keeps every version, each with the time
at which a newer one landed.  ``as_of`` picks the versions current at a moment.
"""

from __future__ import annotations

import math
import random
import time
from dataclasses import dataclass
from functools import reduce
from operator import and_, or_

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

MERGE, SHARE = "merge_number", "share_of_period"
SHARES = 64
TASK_ROWS = 500_000


def latest_by_identity(df: DataFrame, identity: list[str], order: str) -> DataFrame:
    """One row per identity (NULL equal to NULL): the one with the greatest ``order``."""
    cols = df.columns
    rest = [c for c in cols if c not in identity and c != order]
    best = F.max(F.struct(F.col(order), *[F.col(c) for c in rest])).alias("_best")
    return df.groupBy(*identity).agg(best).select(
        *identity, *[F.col(f"_best.{c}").alias(c) for c in [order] + rest]).select(*cols)


def current_rows(versions: DataFrame, identity: list[str], order: str) -> DataFrame:
    """The distinct rows with the greatest ``order`` of their identity; different rows that tie all stay."""
    newest = F.max(order).over(Window.partitionBy(*identity))
    return versions.distinct().withColumn("_newest", newest).where(F.col(order) == F.col("_newest")).drop("_newest")


def as_of(history: DataFrame, moment: Column, order: str = "LOADED_AT", ended: str = "valid_to") -> DataFrame:
    """The versions of a history that were current at ``moment``."""
    return history.where((F.col(order) <= moment) & (F.col(ended).isNull() | (F.col(ended) > moment))).drop(ended)


@dataclass
class LatestTable:
    """A current table (one row per identity) maintained by partition-scoped merges."""

    spark: SparkSession
    root: str
    identity: list[str]
    order: str
    partition_by: list[str]

    @property
    def current_path(self) -> str:
        return f"{self.root}/current"

    @property
    def _log_path(self) -> str:
        return f"{self.root}/_merges"

    def _log(self) -> DataFrame | None:
        try:
            return self.spark.read.parquet(self._log_path)
        except AnalysisException:
            return None

    def _commit(self, batch_id: int, number: int, schema: StructType) -> None:
        """Log merge ``number`` with the periods it wrote."""
        written = (self.spark.read.schema(schema).parquet(f"{self.current_path}/{MERGE}={number}")
                   .select(*self.partition_by).distinct())
        row = written.agg(F.collect_list(F.struct(*self.partition_by)).alias("periods")).select(
            F.lit(batch_id).cast("long").alias("batch_id"), F.lit(number).cast("long").alias("merge"), "periods")
        row.coalesce(1).write.mode("append").parquet(self._log_path)

    def read(self, schema: StructType | None = None, periods: set[tuple] | None = None) -> DataFrame | None:
        """The current table (or only the given ``periods`` of it), or None while it has no rows.

        Passing the table's ``schema`` skips reading file footers to infer it, and gives an empty
        table instead of None.  Which merge holds each period is read from the log: as many values
        as the calendar has periods.
        """
        log = self._log()
        newest = [] if log is None else (log.select("merge", F.explode("periods").alias("period")).groupBy("period")
                                         .agg(F.max("merge").alias("merge")).collect())
        newest = [r for r in newest if periods is None or tuple(r["period"]) in periods]
        if not newest:
            return None if schema is None else self.spark.createDataFrame([], schema)
        reader = self.spark.read.option("basePath", self.current_path)
        reader = reader if schema is None else reader.schema(schema)
        stored = reader.parquet(*[f"{self.current_path}/{MERGE}={n}" for n in sorted({r["merge"] for r in newest})])
        current = reduce(or_, [reduce(and_, [F.col(c).eqNullSafe(F.lit(r["period"][c])) for c in self.partition_by],
                                      F.col(MERGE) == r["merge"]) for r in newest])
        return stored.where(current).drop(MERGE)

    def merge(self, batch: DataFrame, batch_id: int) -> bool:
        """Merge one batch; returns False when the batch was already merged."""
        log = self._log()
        if log is not None and log.where(F.col("batch_id") == batch_id).limit(1).count():
            return False
        old = self.touched(batch)
        versions = batch if old is None else old.unionByName(batch)
        # Later merges need greater numbers, also when this driver's clock is behind that of an earlier one.
        # A random step keeps clear of the folder that a stopped merge may have left at the next number.
        last = None if log is None else log.agg(F.max("merge")).first()[0]
        number = max(time.time_ns(), (last or 0) + random.randint(1, 1 << 20))
        (self.resolved(self._dealt(versions), [*self.identity, SHARE]).drop(SHARE)
            .write.mode("errorifexists").partitionBy(*self.partition_by)
            .parquet(f"{self.current_path}/{MERGE}={number}"))
        self._commit(batch_id, number, batch.schema)
        return True

    def _dealt(self, versions: DataFrame) -> DataFrame:
        """The rows dealt out by period and share of the identities, about ``TASK_ROWS`` to a task at most."""
        tasks = math.ceil(versions.count() / TASK_ROWS)
        # A share is never split, so very large merges cut their periods into more of them.
        share = F.pmod(F.xxhash64(*self.identity), F.lit(max(SHARES, tasks // 8)))
        usual = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        # Without a number, Spark may join small partitions.
        number = [tasks] if tasks > usual else []
        return versions.withColumn(SHARE, share).repartition(*number, *self.partition_by, SHARE)

    def resolved(self, versions: DataFrame, identity: list[str]) -> DataFrame:
        """What the table keeps of all ``versions`` of some periods."""
        return latest_by_identity(versions, identity, self.order)

    def last_batch(self) -> int | None:
        """The greatest batch id merged so far."""
        log = self._log()
        return None if log is None else log.agg(F.max("batch_id")).first()[0]

    def touched(self, batch: DataFrame) -> DataFrame | None:
        """The current rows in the periods ``batch`` touches (None before the first merge).

        The batch's periods, as few as the calendar has, become a filter on the partition
        columns, so a merge reads only their folders.
        """
        if self._log() is None:
            return None
        periods = {tuple(r) for r in batch.select(*self.partition_by).distinct().collect()}
        return self.read(batch.schema, periods).select(*batch.columns)


@dataclass
class HistoryTable(LatestTable):
    """Every distinct version of each identity; ``ended`` is when the next one landed, NULL for the newest."""

    ended: str = "valid_to"

    def resolved(self, versions: DataFrame, identity: list[str]) -> DataFrame:
        # Newest first, so that what came before a row in this order landed later.
        later = (Window.partitionBy(*identity).orderBy(-F.unix_micros(self.order))
                 .rangeBetween(Window.unboundedPreceding, -1))
        return versions.distinct().withColumn(self.ended, F.min(self.order).over(later))
