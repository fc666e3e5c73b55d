"""The listed codes that are closest to codes nobody listed, by edit distance."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def plain(code: str | Column) -> Column:
    """The code without spaces at its ends and with a-z in upper case; other letters keep their case."""
    return F.translate(F.trim(code), string.ascii_lowercase, string.ascii_uppercase)


def nearest_codes(codes: DataFrame, listed: DataFrame, by: str) -> DataFrame:
    """(``by``, code, candidate, distance): the nearest of ``listed`` for each of ``codes``, all ties included.

    Both tables have the columns ``by`` and ``code``; codes are compared within equal ``by`` only, and in
    their plain form.  A listed code is a candidate if the distance is less than the length of the longer
    code.  A code without any candidate gives one row with nulls.

    Such a distance needs at least one character that both codes keep, so only codes that share a character
    are compared: each code is joined by its distinct characters, never with the whole list.
    """

    def spread(table: DataFrame, name: str) -> DataFrame:
        code = plain("code")
        return (table.where(F.col("code").isNotNull()).select(by, F.col("code").alias(name), code.alias(f"plain_{name}"))
                .distinct()
                .withColumn("character", F.explode(F.array_distinct(F.split(f"plain_{name}", "")))))

    pairs = (spread(codes, "code").join(spread(listed, "candidate"), [by, "character"])
             .drop("character").distinct()
             .withColumn("distance", F.levenshtein("plain_code", "plain_candidate"))
             .where(F.col("distance") < F.greatest(F.length("plain_code"), F.length("plain_candidate"))))
    rank = F.rank().over(Window.partitionBy(by, "code").orderBy("distance"))
    nearest = pairs.withColumn("rank", rank).where("rank = 1").select(by, "code", "candidate", "distance")
    return codes.where(F.col("code").isNotNull()).select(by, "code").distinct().join(nearest, [by, "code"], "left")
