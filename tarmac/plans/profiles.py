"""The two report families and the choices in which they differ.

The same six reports exist in two flavours that answer slightly different
questions:

``DASHBOARD``  interactive reports.  Unknown codes are kept under a default
               label, a flight is late by the departure-first rule, the
               delay-rate report covers 2015, groups without a matching row
               are absent, delay counts are per display name, and a
               cancellation reason is classed by its first letter.
``WAREHOUSE``  stored tables.  Codes are named by inner joins (unknown codes
               drop, duplicated codes multiply), a flight is late when either
               delay is positive, all years count, zero rows are kept, delay
               counts are per code, and only the exact reasons A-D are
               classed; the two ranking tables are sorted.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Callable

from pyspark.sql import Column

from tarmac.functions.expressions import late_departure_first, late_either


@dataclass(frozen=True)
class Profile:
    name: str
    keep_unknown_codes: bool
    late_rule: Callable[[], Column]
    delay_rate_year: int | None
    keep_zero_rows: bool
    delay_counts_by_name: bool
    exact_reasons: bool
    sort_rankings: bool


DASHBOARD = Profile(
    name="dashboard",
    keep_unknown_codes=True,
    late_rule=late_departure_first,
    delay_rate_year=2015,
    keep_zero_rows=False,
    delay_counts_by_name=True,
    exact_reasons=False,
    sort_rankings=False,
)

WAREHOUSE = Profile(
    name="warehouse",
    keep_unknown_codes=False,
    late_rule=late_either,
    delay_rate_year=None,
    keep_zero_rows=True,
    delay_counts_by_name=False,
    exact_reasons=True,
    sort_rankings=True,
)

PROFILES = {p.name: p for p in (DASHBOARD, WAREHOUSE)}
