"""Where jobs write, and how they replace stored tables safely.

Shared folder
    Jobs that store intermediate or final tables write under the folder the
    cluster names in ``spark.checkpoint.dir`` (read from the session), or,
    when that is unset, under ``spark.sql.warehouse.dir``.  Nothing is
    written to a machine-local temporary folder.

Versioned tables
    ``VersionedTable`` stores each complete write in a fresh folder and then
    appends one row to a small manifest (``_versions``).  Readers take the
    newest version listed in the manifest.  A write stopped part-way never
    reaches the manifest, so readers keep seeing the previous complete
    version: a rerun replaces contents, never appends to them and never
    exposes a half-written table.

Catalog tables
    ``publish_table`` points a named catalog table at the newest version
    (create, or ``ALTER TABLE ... SET LOCATION``), so the name always
    resolves to one complete version.
"""

from __future__ import annotations

import re
import time
import uuid
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_CONF = "spark.checkpoint.dir"
SESSION_CATALOG = "spark_catalog"


def work_root(spark: SparkSession) -> str:
    """The shared folder jobs write under: ``spark.checkpoint.dir``, else the warehouse dir."""
    root = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path under the shared folder for one run of ``name``."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{work_root(spark)}/tarmac/{name}/{stamp}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame, scratch: str | None = None) -> DataFrame:
    """Materialise ``df`` reliably and return a DataFrame reading the stored copy.

    Uses ``DataFrame.checkpoint`` when the session has a checkpoint folder;
    otherwise writes a parquet copy under ``scratch`` (or a new run folder)
    and reads it back.  Either way the copy lives in shared storage, so a
    lost executor does not force a recomputation of the whole lineage.
    """
    spark = df.sparkSession
    if spark.sparkContext.getCheckpointDir():
        return df.checkpoint(eager=True)
    path = scratch or new_run_dir(spark, "lineage")
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


@dataclass
class VersionedTable:
    """A parquet table stored as complete versions plus a manifest of committed versions."""

    spark: SparkSession
    root: str

    @property
    def manifest(self) -> str:
        return f"{self.root}/_versions"

    def latest_entry(self):
        """The manifest row (version, path, note) of the newest committed version, or None."""
        try:
            m = self.spark.read.parquet(self.manifest)
        except AnalysisException:
            return None
        row = m.agg(F.max_by(F.struct("version", "path", "note"), "version").alias("e")).first()
        return None if row is None or row["e"] is None else row["e"]

    def latest(self) -> tuple[int, str] | None:
        """(version number, folder) of the newest committed version, or None."""
        e = self.latest_entry()
        return None if e is None else (int(e["version"]), e["path"])

    def read(self) -> DataFrame | None:
        """The newest committed version, or None when nothing was committed yet."""
        cur = self.latest()
        return None if cur is None else self.spark.read.parquet(cur[1])

    def commit(self, df: DataFrame, partition_by: list[str] | None = None,
               note: str = "") -> tuple[int, str]:
        """Write ``df`` as the next version and record it in the manifest."""
        cur = self.latest()
        version = 0 if cur is None else cur[0] + 1
        path = f"{self.root}/v{version:08d}-{uuid.uuid4().hex[:8]}"
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        entry = self.spark.createDataFrame(
            [(version, path, note)], "version long, path string, note string")
        entry.coalesce(1).write.mode("append").parquet(self.manifest)
        return version, path


_SAFE_NAME = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")


def _ident(name: str) -> str:
    if not _SAFE_NAME.match(name):
        raise ValueError(f"not a plain table or database name: {name!r}")
    return f"`{name}`"


def publish_table(spark: SparkSession, database: str, table: str, path: str,
                  catalog: str = SESSION_CATALOG) -> None:
    """Make table ``catalog.database.table`` read the parquet folder ``path``."""
    schema = f"{_ident(catalog)}.{_ident(database)}"
    qualified = f"{schema}.{_ident(table)}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {schema}")
    if spark.catalog.tableExists(f"{catalog}.{database}.{table}"):
        spark.sql(f"ALTER TABLE {qualified} SET LOCATION '{path}'")
        spark.sql(f"REFRESH TABLE {qualified}")
    else:
        spark.sql(f"CREATE TABLE {qualified} USING parquet LOCATION '{path}'")


def store_table(spark: SparkSession, df: DataFrame, database: str, table: str,
                root: str, partition_by: list[str] | None = None,
                catalog: str = SESSION_CATALOG) -> str:
    """Store ``df`` as a new complete version under ``root``/``table`` and publish it by name."""
    vt = VersionedTable(spark, f"{root}/{table}")
    _, path = vt.commit(df, partition_by=partition_by, note=f"{database}.{table}")
    publish_table(spark, database, table, path, catalog)
    return path


def register_external(spark: SparkSession, database: str, table: str, path: str) -> None:
    """Register an existing parquet file or folder as a catalog table without copying it."""
    publish_table(spark, database, table, path)


def _null_safe_keys(left: str, right: str, keys: list[str]):
    return reduce(and_, [F.col(f"{left}.{k}").eqNullSafe(F.col(f"{right}.{k}")) for k in keys])


@dataclass
class BatchLog:
    """An append-only table built from numbered batches, each stored at most once.

    A batch is written to a fresh folder and then recorded in the manifest
    ``_batches``; readers see exactly the recorded batches.  Appending a
    batch id that is already recorded does nothing, so replaying a batch
    after a stop never duplicates rows, and a batch stopped part-way is
    simply written again.
    """

    spark: SparkSession
    root: str

    @property
    def manifest(self) -> str:
        return f"{self.root}/_batches"

    def _entries(self) -> DataFrame | None:
        try:
            return self.spark.read.parquet(self.manifest)
        except AnalysisException:
            return None

    def has(self, batch_id: int) -> bool:
        m = self._entries()
        return m is not None and m.where(F.col("batch_id") == batch_id).limit(1).count() > 0

    def append(self, df: DataFrame, batch_id: int) -> bool:
        """Store ``df`` as batch ``batch_id`` unless it is already stored; True when written."""
        if self.has(batch_id):
            return False
        path = f"{self.root}/batch-{batch_id:010d}-{uuid.uuid4().hex[:8]}"
        df.write.mode("errorifexists").parquet(path)
        entry = self.spark.createDataFrame([(batch_id, path)], "batch_id long, path string")
        entry.coalesce(1).write.mode("append").parquet(self.manifest)
        return True

    def read(self) -> DataFrame | None:
        """All recorded batches as one DataFrame (one path per batch is collected)."""
        m = self._entries()
        if m is None:
            return None
        paths = [r["path"] for r in m.dropDuplicates(["batch_id"]).select("path").collect()]
        return self.spark.read.parquet(*paths) if paths else None


@dataclass
class UpsertTable:
    """A small keyed table replaced as a whole on every applied batch of updates.

    ``upsert`` replaces the rows whose keys (NULL equal to NULL) appear in
    the updates and inserts the others, as a new complete version noted with
    the batch id.  A batch id at or below the last applied one is ignored,
    so a replayed batch changes nothing.  Suited to report-sized tables whose
    key count does not grow with the data (carriers, airports, months).
    """

    spark: SparkSession
    root: str
    keys: list[str]

    def _versions(self) -> VersionedTable:
        return VersionedTable(self.spark, self.root)

    def last_batch(self) -> int | None:
        e = self._versions().latest_entry()
        return None if e is None else int(e["note"])

    def upsert(self, updates: DataFrame, batch_id: int) -> bool:
        last = self.last_batch()
        if last is not None and batch_id <= last:
            return False
        vt = self._versions()
        cur = vt.read()
        if cur is None:
            new = updates
        else:
            kept = cur.alias("c").join(updates.alias("u"), _null_safe_keys("c", "u", self.keys),
                                       "left_anti")
            new = kept.unionByName(updates)
        vt.commit(new, note=str(batch_id))
        return True

    def read(self) -> DataFrame | None:
        return self._versions().read()
