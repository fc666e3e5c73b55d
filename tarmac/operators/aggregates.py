"""Aggregation operators over any DataFrame.

Each is a single ``groupBy().agg()``, so Spark runs a partial aggregate on
every input partition before the shuffle: a hot key (a carrier with a third
of all flights) reaches the exchange as one row per partition, not as one
row per flight.
"""

from __future__ import annotations

from typing import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions.expressions import col, row_total


def grouped_count(df: DataFrame, keys: Sequence[str], out: str = "flights") -> DataFrame:
    """Rows per composite key; NULL keys form their own groups."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(out))


def conditional_counts(df: DataFrame, keys: Sequence[str],
                       predicates: Mapping[str, Column], total: str | None = None) -> DataFrame:
    """Per key, one count per predicate (keys with no match keep 0) and an optional row count."""
    aggs = [F.count_if(p).alias(name) for name, p in predicates.items()]
    if total is not None:
        aggs.append(F.count(F.lit(1)).alias(total))
    return df.groupBy(*keys).agg(*aggs)


def category_counts(df: DataFrame, keys: Sequence[str], category: str | Column,
                    categories: Mapping[str, str], total: str | None = None) -> DataFrame:
    """Pivot a fixed category list into zero-filled count columns.

    ``categories`` maps a category value to its output column.  ``total``,
    when given, is the sum of those columns across the row.
    """
    c = col(category)
    out = df.groupBy(*keys).agg(*[F.count_if(c == F.lit(v)).alias(name)
                                  for v, name in categories.items()])
    if total is not None:
        out = out.withColumn(total, row_total(*categories.values()))
    return out


def multi_sum(df: DataFrame, keys: Sequence[str], measures: Mapping[str, str]) -> DataFrame:
    """Sums of several measures per key, skipping NULLs; an all-NULL group sums to NULL."""
    return df.groupBy(*keys).agg(*[F.sum(F.col(src)).cast("bigint").alias(name)
                                   for src, name in measures.items()])


def distinct_rows(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Distinct value combinations; NULL equals NULL."""
    return df.select(*cols).distinct()


def distinct_tuple_count(df: DataFrame, keys: Sequence[str], members: Sequence[str],
                         out: str) -> DataFrame:
    """Exact number of distinct tuples of ``members`` per key, tuples with NULLs included.

    The tuple is wrapped in a struct so a NULL member still counts (a plain
    multi-column distinct count would skip it).  Spark plans this as an
    aggregate on (key, tuple) followed by a count per key, so the first
    shuffle spreads one hot key over many tuples.
    """
    tup = F.struct(*[F.col(m) for m in members])
    return df.groupBy(*keys).agg(F.count_distinct(tup).alias(out))


def approx_tuple_count(df: DataFrame, keys: Sequence[str], members: Sequence[str],
                       out: str, lg_config_k: int = 14) -> DataFrame:
    """Estimated number of distinct tuples per key with a HyperLogLog sketch.

    The tuple is encoded as JSON text so NULL members stay distinct from the
    text 'null'.  ``lg_config_k`` = 14 keeps the relative standard error near
    0.8%, and the sketch stays exact in its list mode for small counts.
    """
    enc = F.to_json(F.array(*[F.col(m) for m in members]))
    sketch = F.hll_sketch_agg(enc, lg_config_k)
    return df.groupBy(*keys).agg(F.hll_sketch_estimate(sketch).alias(out))


def parameter_domain(df: DataFrame, column: str, extras: Sequence[str] = ("ALL",),
                     order_as: str | None = None) -> DataFrame:
    """Legal values of a filter: ``extras`` first, then the column's sorted distinct values.

    Returns (position int, value string), position 1-based.  Values are
    sorted by ``order_as`` (a type to cast to, such as ``int``) or by the
    column's own type; NULL sorts first.  Only the distinct values, a small
    domain, reach the final single-partition numbering.
    """
    values = df.select(F.col(column).alias("_v")).distinct()
    sort_key = F.col("_v").cast(order_as) if order_as else F.col("_v")
    numbered = values.select(
        F.col("_v").cast("string").alias("value"),
        (F.row_number().over(Window.orderBy(sort_key.asc_nulls_first())) + len(extras))
        .cast("int").alias("position"))
    spark = df.sparkSession
    head = spark.createDataFrame([(i + 1, v) for i, v in enumerate(extras)],
                                 "position int, value string")
    return head.unionByName(numbered.select("position", "value"))
