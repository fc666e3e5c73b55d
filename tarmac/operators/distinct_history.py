"""Exact distinct counts for any span of months, from what each month contributed once.

A value counts in a span if it occurs in any month of it.  Of these months, exactly
one is the value's first in the span: the one whose predecessor, the last month
before it that had the value, lies before the span.  So it is enough to know, for
each month, how many of its values were last seen when; spans then only add up counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def store_monthly_values(rows: DataFrame, value: Sequence[str], per: str, path: str) -> None:
    """Add to ``path`` the distinct ``value`` tuples that each month of ``rows`` has for each ``per``.

    ``rows`` has YEAR and MONTH; nulls are values.  Months may come in any order and in several calls, and a
    value stored twice counts once.
    """
    rows.select("YEAR", "MONTH", per, *value).distinct().write.mode("append").parquet(path)


def distinct_in_any_period(stored: DataFrame, value: Sequence[str], per: str) -> DataFrame:
    """(``per``, first, last, distinct_values) for every span of months, from what ``store_monthly_values`` stored.

    A span runs from one month that has rows to the same or a later one; ``first`` and ``last`` are structs of
    YEAR and MONTH.  Spans without any value give no row.
    """
    month = F.struct("YEAR", "MONTH")
    # As many as the calendar has, whatever the number of rows.
    every = [F.struct(F.lit(r["YEAR"]).alias("YEAR"), F.lit(r["MONTH"]).alias("MONTH"))
             for r in stored.select("YEAR", "MONTH").distinct().collect()]
    months = F.array(*every).cast("array<struct<YEAR: int, MONTH: int>>")
    true = F.lit(True)

    before = F.lag("month").over(Window.partitionBy(per, *value).orderBy("month"))
    last_seen = (stored.select(per, *value, month.alias("month")).distinct().withColumn("before", before)
                 .groupBy(per, "month", "before").agg(F.count("*").alias("n")))
    firsts = F.filter(months, lambda m: (m <= F.col("month")) & F.coalesce(m > F.col("before"), true))
    added = (last_seen.withColumn("first", F.explode(firsts)).groupBy(per, "first", "month").agg(F.sum("n").alias("n")))
    span = Window.partitionBy(per, "first").orderBy("month")
    # A month without new values leaves the count as it is until the next one that has some.
    lasts = F.filter(months, lambda m: (m >= F.col("month")) & F.coalesce(m < F.col("next"), true))
    return (added.select(per, "first", "month", F.lead("month").over(span).alias("next"),
                         F.sum("n").over(span).alias("distinct_values"))
            .select(per, "first", F.explode(lasts).alias("last"), "distinct_values"))
