"""Reading the flight star schema by column name.

The readers select the columns they are asked for by name and cast them to
the schema's types, so extra columns in the input are ignored and a missing
column fails the read.  Parquet inputs keep Spark's predicate pushdown and
column pruning: later filters and projections reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.operators.lookups import Dimension
from tarmac.schema import FLIGHTS_SCHEMA
from tarmac.sources.csv import csv_scan, write_csv

STORED_ORDER = "_stored_order"


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read a parquet file or folder."""
    return spark.read.parquet(path)


def typed_flights(df: DataFrame) -> DataFrame:
    """Select the 24 flights columns by name and cast them to their types."""
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in FLIGHTS_SCHEMA.fields])


def read_flights(spark: SparkSession, path: str) -> DataFrame:
    """The flights fact table, typed and bound by column name."""
    return typed_flights(read_parquet(spark, path))


def with_stored_order(df: DataFrame) -> DataFrame:
    """Add ``_stored_order``: (file path, row position), the order rows are stored in."""
    return df.withColumn(STORED_ORDER, F.struct(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.row_index").alias("row")))


def read_dimension(spark: SparkSession, path: str, name: str, key: str = "IATA_CODE") -> Dimension:
    """A parquet code-to-name table as a ``Dimension`` that knows its stored order."""
    t = with_stored_order(read_parquet(spark, path)).select(
        F.col(key).cast("string").alias(key), F.col(name).cast("string").alias(name), STORED_ORDER)
    return Dimension(t, key=key, name=name, order=STORED_ORDER)


def write_dimension_csv(spark: SparkSession, source: str, path: str) -> None:
    """Deliver a parquet code-to-name table as one headered CSV file, rows in stored order."""
    table = read_parquet(spark, source)
    in_order = with_stored_order(table).coalesce(1).sortWithinPartitions(STORED_ORDER)
    write_csv(in_order.select(table.columns), path, single_file=True)


def read_dimension_csv(spark: SparkSession, path: str, name: str, key: str = "IATA_CODE") -> Dimension:
    """A headered CSV code-to-name table as a ``Dimension``: text by header name, empty text is NULL.

    Rows are ordered by file, by block within it and by position within the block.
    """
    order = F.struct(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
                     F.monotonically_increasing_id().alias("row"))
    t = csv_scan(spark, path).select(F.nullif(F.col(key), F.lit("")).alias(key),
                                     F.nullif(F.col(name), F.lit("")).alias(name), order.alias(STORED_ORDER))
    return Dimension(t, key=key, name=name, order=STORED_ORDER)


def read_airlines(spark: SparkSession, path: str) -> Dimension:
    """Carrier code to display name (IATA_CODE -> AIRLINE)."""
    return read_dimension(spark, path, "AIRLINE")


def read_airports(spark: SparkSession, path: str) -> Dimension:
    """Airport code to display name (IATA_CODE -> AIRPORT)."""
    return read_dimension(spark, path, "AIRPORT")
