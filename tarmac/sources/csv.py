"""Headered CSV inputs read as text and bound by header name.

``csv_scan`` reads one or many files (a glob) with every column as text.
Schema inference stays off, and ``enforceSchema`` is off so that every
file's own header is checked against the column names: a file whose columns
are in another order fails loudly instead of being silently mislabelled.
Empty fields read as NULL.

``write_csv`` stores a DataFrame as headered CSV files; an empty string is
written quoted so it does not come back as NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tarmac.schema import FLIGHTS_SCHEMA


def csv_scan(spark: SparkSession, path: str, columns: list[str] | None = None) -> DataFrame:
    """Read headered CSV (a file, folder or glob) with every column as text, bound by name.

    With ``columns`` the reader is given that text schema and checks each
    file's header against it by name; without, the header names are used.
    """
    reader = (spark.read.option("header", True).option("inferSchema", False)
              .option("enforceSchema", False).option("mode", "FAILFAST")
              .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False))
    if columns is not None:
        reader = reader.schema(T.StructType([T.StructField(c, T.StringType(), True) for c in columns]))
    return reader.csv(path)


def cast_numeric_strings(df: DataFrame, types: dict[str, T.DataType]) -> DataFrame:
    """Cast text columns to the given types by name; empty is NULL, malformed text fails."""
    out = []
    for c in df.columns:
        if c in types:
            out.append(F.nullif(F.col(c), F.lit("")).cast(types[c]).alias(c))
        else:
            out.append(F.col(c))
    return df.select(out)


def read_flights_csv(spark: SparkSession, path: str) -> DataFrame:
    """Flight CSV files typed as the flights table (only the columns the files carry)."""
    text = csv_scan(spark, path)
    types = {f.name: f.dataType for f in FLIGHTS_SCHEMA.fields if f.name in text.columns}
    return cast_numeric_strings(text, types)


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Store ``df`` as headered CSV; NULL is an empty field, an empty string is ``""``."""
    out = df.coalesce(1) if single_file else df
    (out.write.mode("errorifexists").option("header", True)
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
        .option("emptyValue", '""').option("nullValue", "")
        .csv(path))
