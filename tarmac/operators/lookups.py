"""Dimension lookups: replace a code with its display name.

Two join semantics are offered, one per report family:

* ``label_with_default`` (dashboard): a left join against the *current*
  dimension (one row per code, the row stored last wins).  Row count never
  changes; an unlisted or NULL code gets a default label, while a listed code
  with a NULL name keeps NULL.
* ``inner_join_dimension`` (warehouse): an inner join against every
  dimension row, so unlisted codes drop out and a code listed twice yields
  one row per listing.

Both are meant to run *after* the fact table has been aggregated, so the
join input is one row per code rather than one row per flight.

Broadcasting: by default the join is left to Spark's size check.  A
dimension read from files carries their size as its estimate, so the planner
broadcasts it while it is under ``spark.sql.autoBroadcastJoinThreshold`` and
plans a shuffle join beyond that; adaptive execution re-checks the real size
at run time.  No fact row is shuffled for a small dimension.  Giving
``broadcast_max_rows`` adds an explicit check instead: the dimension's rows
are counted once and the broadcast is hinted only under that bound.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.schema import INVALID_CODE_LABEL



@dataclass
class Dimension:
    """A code-to-name table.

    ``table`` holds at least ``key`` and ``name``; ``order`` names a sortable
    column giving the stored order of rows (the last stored row of a code is
    its current one).  Readers in ``tarmac.sources`` fill it in from the file
    path and row position.
    """

    table: DataFrame
    key: str
    name: str
    order: str | None = None
    broadcast_max_rows: int | None = None
    _current: DataFrame | None = field(default=None, repr=False)
    _listed: DataFrame | None = field(default=None, repr=False)
    _small: bool | None = field(default=None, repr=False)

    def _ordered(self) -> DataFrame:
        if self.order is not None:
            return self.table
        return self.table.withColumn("_stored_order", F.monotonically_increasing_id())

    def _order_col(self) -> str:
        return self.order if self.order is not None else "_stored_order"

    def current(self) -> DataFrame:
        """One row per code (``key``, ``name``): the name of the row stored last."""
        if self._current is None:
            t = self._ordered()
            self._current = t.groupBy(self.key).agg(
                F.max_by(F.col(self.name), F.col(self._order_col())).alias(self.name))
        return self._current

    def listed(self) -> DataFrame:
        """Every dimension row as (``key``, ``name``), repeats kept."""
        if self._listed is None:
            self._listed = self.table.select(self.key, self.name)
        return self._listed

    def is_small(self) -> bool:
        """Whether the dimension's row count is under ``broadcast_max_rows`` (counted once)."""
        if self.broadcast_max_rows is None:
            return False
        if self._small is None:
            n = self.table.select(self.key).limit(self.broadcast_max_rows + 1).count()
            self._small = n <= self.broadcast_max_rows
        return self._small

    def sized(self, df: DataFrame) -> DataFrame:
        """``df``, hinted for broadcast when an explicit bound is set and the dimension is within it.

        Without a bound the planner's own size check decides.
        """
        return F.broadcast(df) if self.is_small() else df


def label_with_default(df: DataFrame, code: str | Column, dim: Dimension, out: str,
                       default: str = INVALID_CODE_LABEL) -> DataFrame:
    """Add column ``out`` holding the current name of ``code``.

    Unlisted and NULL codes get ``default``; a listed code whose name is NULL
    gets NULL.  The row count of ``df`` never changes.
    """
    code_col = F.col(code) if isinstance(code, str) else code
    k, n, m, t = f"_{out}_key", f"_{out}_name", f"_{out}_hit", f"_{out}_label"
    cur = dim.sized(dim.current().select(
        F.col(dim.key).alias(k), F.col(dim.name).alias(n), F.lit(True).alias(m)))
    joined = df.join(cur, code_col == F.col(k), "left")
    labelled = joined.withColumn(t, F.when(F.col(m), F.col(n)).otherwise(F.lit(default)))
    return _replace(labelled.drop(k, n, m), t, out)


def inner_join_dimension(df: DataFrame, code: str | Column, dim: Dimension,
                         out: str) -> DataFrame:
    """Add column ``out`` by an inner join on every listed row of the dimension.

    Unlisted and NULL codes drop; a code listed twice yields two rows.
    """
    code_col = F.col(code) if isinstance(code, str) else code
    k, n = f"_{out}_key", f"_{out}_name"
    rows = dim.sized(dim.listed().select(F.col(dim.key).alias(k), F.col(dim.name).alias(n)))
    joined = df.join(rows, code_col == F.col(k), "inner")
    return _replace(joined.drop(k), n, out)


def _replace(df: DataFrame, tmp: str, out: str) -> DataFrame:
    """Rename ``tmp`` to ``out``, dropping any other column that has the name ``out``.

    Spark resolves column names case-insensitively, so a label ``airline``
    replaces the code column ``AIRLINE`` rather than sitting beside it.
    """
    clash = [c for c in df.columns if c.lower() == out.lower() and c != tmp]
    return df.drop(*clash).withColumnRenamed(tmp, out)


def star_labels(df: DataFrame, labels: list[tuple[str, Dimension, str]],
                keep_unknown: bool) -> DataFrame:
    """Label several code columns, each from its own dimension.

    ``labels`` lists (code column, dimension, output column).  With
    ``keep_unknown`` each is a defaulting left join, else an inner join.
    """
    for code, dim, out in labels:
        df = (label_with_default(df, code, dim, out) if keep_unknown
              else inner_join_dimension(df, code, dim, out))
    return df
