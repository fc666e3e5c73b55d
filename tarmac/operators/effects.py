"""Comparing groups fairly: group means with the effects of other factors taken out.

Each value is explained as a base plus one effect per factor, by least squares
with a small penalty on every effect.  Spark sums up how often each pair of
levels occurs together, which is all that the equations need; their size follows
the number of levels, such as airports, and not the number of rows.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def solved(times: Callable[[np.ndarray], np.ndarray], diagonal: np.ndarray, right: np.ndarray,
           precision: float = 1e-12) -> np.ndarray:
    """Solve a symmetric positive system, given as a function that multiplies, by conjugate gradients."""
    x, rest = np.zeros(len(right)), right.astype(float)
    scaled = rest / diagonal
    way, left = scaled.copy(), rest @ scaled
    enough = left * precision**2
    while left > enough:
        along = times(way)
        step = left / (way @ along)
        x, rest = x + step * way, rest - step * along
        scaled = rest / diagonal
        before, left = left, rest @ scaled
        way = scaled + left / before * way
    return x


def adjusted_means(rows: DataFrame, value: str, of: str, others: list[str]) -> DataFrame:
    """(``of``, n, mean, adjusted) per level of the column ``of``, with the effects of ``others`` taken out.

    Nulls are levels of their own; rows with a null ``value`` are left out.  ``adjusted`` is the base plus the
    level's effect, where base and effects minimise the squared errors plus the sum of all effects squared.
    One task solves the equations: it receives one row per pair of levels that occur together.
    """
    factors = [of, *others]
    cells = (rows.where(F.col(value).isNotNull()).groupBy(*factors)
             .agg(F.count("*").alias("n"), F.sum(F.col(value).cast("double")).alias("total")))
    # The base is a level that every row has.
    levels = F.array(F.struct(F.lit(-1).alias("factor"), F.lit(None).cast("string").alias("level")), *[
        F.struct(F.lit(i).alias("factor"), F.col(f).cast("string").alias("level")) for i, f in enumerate(factors)])
    pairs = (cells.select(levels.alias("levels"), "n", "total")
             .select(F.explode("levels").alias("a"), "levels", "n", "total")
             .select("a", F.explode("levels").alias("b"), "n", "total")
             .groupBy("a", "b").agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
             .select(F.to_json("a").alias("a"), F.to_json("b").alias("b"), F.col("a.factor").alias("factor"),
                     F.col("a.level").alias("level"), "n", "total"))

    def solve(own: pd.DataFrame) -> pd.DataFrame:
        a, names = pd.factorize(own["a"])
        b = pd.Index(names).get_indexer(own["b"])
        n, same = own["n"].to_numpy(float), a == b
        diagonal, right, penalty = np.zeros(len(names)), np.zeros(len(names)), np.ones(len(names))
        diagonal[a[same]], right[a[same]] = n[same], own["total"].to_numpy()[same]
        base = a[own["factor"].to_numpy() == -1][0]
        penalty[base] = 0
        effects = solved(lambda x: np.bincount(a, n * x[b], len(names)) + penalty * x, diagonal + penalty, right)
        found = own[same & (own["factor"] == 0).to_numpy()]
        return pd.DataFrame({"level": found["level"], "n": found["n"], "mean": found["total"] / found["n"],
                             "adjusted": effects[base] + effects[a[found.index]]})

    return (pairs.groupBy().applyInPandas(solve, "level string, n long, mean double, adjusted double")
            .select(F.col("level").cast(rows.schema[of].dataType).alias(of), "n", "mean", "adjusted"))
