"""When a share shifted for good: the best way to cut a history of daily counts into periods."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _x_log_x(x: np.ndarray) -> np.ndarray:
    return x * np.log(np.maximum(x, 1))


def best_periods(totals: np.ndarray, matching: np.ndarray, penalty: float) -> list[tuple[int, int]]:
    """The periods (first day, last day), as positions in both arrays, for which the cost is least.

    A period costs ``penalty`` and minus twice the log-likelihood of its matching rows at the period's own
    share.  The best way to cut the days up to each day extends the best way to cut those before some day.
    """
    n, k = (np.concatenate([[0], np.cumsum(x, dtype=float)]) for x in (totals, matching))
    least, begins = np.zeros(len(n)), np.zeros(len(n), int)
    for end in range(1, len(n)):
        rows, hits = n[end] - n[:end], k[end] - k[:end]
        cost = least[:end] + penalty + 2 * (_x_log_x(rows) - _x_log_x(hits) - _x_log_x(rows - hits))
        begins[end] = np.argmin(cost)
        least[end] = cost[begins[end]]
    periods, end = [], len(totals)
    while end:
        periods.append((int(begins[end]), end - 1))
        end = begins[end]
    return periods[::-1]


def share_periods(daily: DataFrame, keys: list[str]) -> DataFrame:
    """The periods of a constant share per key: first_day, last_day, rows and matching.

    ``daily`` has one row per key and ``day`` (a number) with ``rows`` and ``matching`` of them.  A shift must
    gain more than the logarithm of the number of different days of all keys, so chance alone rarely makes one.
    One task holds the days of a key: as many as the calendar has, whatever the number of rows behind them.
    """
    days = daily.select("day").distinct().count()
    penalty = 2 * math.log(max(days, 1))

    def cut(own: pd.DataFrame) -> pd.DataFrame:
        own = own.sort_values("day", ignore_index=True)
        periods = best_periods(own["rows"].to_numpy(), own["matching"].to_numpy(), penalty)
        first, last = map(list, zip(*periods, strict=True))
        sums = [own[c].groupby(np.repeat(np.arange(len(first)), np.subtract(last, first) + 1)).sum().to_numpy()
                for c in ("rows", "matching")]
        return pd.DataFrame({**{c: [own[c][0]] * len(first) for c in keys}, "first_day": own["day"][first].to_numpy(),
                             "last_day": own["day"][last].to_numpy(), "rows": sums[0], "matching": sums[1]})

    kinds = ", ".join(f"{c} {daily.schema[c].dataType.simpleString()}" for c in keys)
    return (daily.select(*keys, F.col("day").cast("long"), F.col("rows").cast("long"), F.col("matching").cast("long"))
            .groupBy(*keys).applyInPandas(cut, f"{kinds}, first_day long, last_day long, rows long, matching long"))
