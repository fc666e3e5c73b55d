"""Column builders shared by the reports.

Everything here returns a ``Column`` built from ``pyspark.sql.functions`` so
it stays inside whole-stage code generation; nothing runs in Python per row.
"""

from __future__ import annotations

from functools import reduce
from operator import add, and_
from typing import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from tarmac.schema import ALL


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def non_empty(c: str | Column) -> Column:
    """True when a text value is neither NULL nor empty (never NULL itself)."""
    c = col(c)
    return c.isNotNull() & (c != F.lit(""))


def null_default(c: str | Column, default=0) -> Column:
    """The value, or ``default`` when it is NULL."""
    return F.coalesce(col(c), F.lit(default))


def case_indicator(predicate: Column) -> Column:
    """1 when the predicate holds, else 0; an unknown predicate gives 0."""
    return F.when(predicate, F.lit(1)).otherwise(F.lit(0))


def late_departure_first(dep: str | Column = "DEPARTURE_DELAY",
                         arr: str | Column = "ARRIVAL_DELAY") -> Column:
    """Dashboard lateness rule.

    Late when the departure delay is known and positive.  The arrival delay is
    consulted only when the departure delay is missing; with both missing the
    flight is not late.  Never NULL.
    """
    return F.coalesce(col(dep) > 0, col(arr) > 0, F.lit(False))


def late_either(dep: str | Column = "DEPARTURE_DELAY",
                arr: str | Column = "ARRIVAL_DELAY") -> Column:
    """Warehouse lateness rule: late when either delay is positive, NULL counting as 0."""
    return (null_default(dep) > 0) | (null_default(arr) > 0)


def left_on_time_arrived_late(dep: str | Column = "DEPARTURE_DELAY",
                              arr: str | Column = "ARRIVAL_DELAY") -> Column:
    """The only case where the two lateness rules disagree."""
    return F.coalesce((col(dep) <= 0) & (col(arr) > 0), F.lit(False))


def safe_ratio(numerator: str | Column, denominator: str | Column) -> Column:
    """Unrounded double division; NULL instead of an error for a zero denominator."""
    return F.try_divide(col(numerator).cast("double"), col(denominator).cast("double"))


# Cancellation reason codes and the class each stands for.
REASON_CLASSES = {"A": "carrier", "B": "weather", "C": "national_air_system", "D": "security"}


def reason_class_by_first_letter(reason: str | Column = "CANCELLATION_REASON") -> Column:
    """Dashboard decoding: class by the first character of a non-empty reason.

    NULL or empty gives NULL.  Any first character other than A-D raises an
    error when evaluated, so a job that decodes such a value fails instead of
    silently skipping rows.
    """
    reason = col(reason)
    first = F.substring(reason, 1, 1)
    decoded = None
    for code, name in REASON_CLASSES.items():
        decoded = (F.when(first == code, F.lit(name)) if decoded is None
                   else decoded.when(first == code, F.lit(name)))
    bad = F.raise_error(F.concat(F.lit("unknown cancellation reason: '"), reason, F.lit("'")))
    return F.when(~non_empty(reason), F.lit(None).cast("string")).otherwise(
        decoded.otherwise(bad.cast("string")))


def reason_class_exact(reason: str | Column = "CANCELLATION_REASON") -> Column:
    """Warehouse decoding: class only when the reason is exactly one of A-D, else NULL."""
    reason = col(reason)
    decoded = None
    for code, name in REASON_CLASSES.items():
        decoded = (F.when(reason == code, F.lit(name)) if decoded is None
                   else decoded.when(reason == code, F.lit(name)))
    return decoded


def row_total(*cols: str | Column) -> Column:
    """Sum of several columns across one row."""
    return reduce(add, [col(c) for c in cols])


def route_pair(origin: str | Column = "ORIGIN_AIRPORT",
               destination: str | Column = "DESTINATION_AIRPORT") -> Column:
    """A directed (origin, destination) pair; a NULL member is kept as a value."""
    return F.struct(col(origin).alias("origin"), col(destination).alias("destination"))


def parse_int_strict(text: str | Column) -> Column:
    """Parse text as a 32-bit integer: empty or NULL gives NULL, malformed text fails."""
    text = col(text)
    return F.nullif(text, F.lit("")).cast("int")


def optional_filters(params: Mapping[str | Column, object]) -> Column:
    """AND of one equality per parameter, skipping parameters set to ALL or None.

    ``params`` maps a report column to the chosen value.  Values are compared
    with the column's own type, so ``'2015'`` matches an integer year.
    """
    terms = [F.lit(True)]
    for c, value in params.items():
        if value is None or value == ALL:
            continue
        terms.append(col(c) == F.lit(value))
    return reduce(and_, terms)
