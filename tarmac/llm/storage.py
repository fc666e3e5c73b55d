"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tarmac.sources.store import new_run_dir

BATCH_BYTES = 4 << 20


def limit_batches(spark: SparkSession) -> None:
    """Let the session hand rows to Python tasks in batches of about 4 MB.

    Spark's own limit is 64 MB or 10,000 rows.  Each task holds a batch several times over, in Spark and in
    Python, so with whole texts that limit decides how much memory an executor takes.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as parquet under the shared folder and read it back.

    The copy cuts the lineage: an executor lost later costs a re-read, never
    a recomputation.  It also lets adaptive execution split hot keys when the
    copy is joined, since neither side then carries a partitioning.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
