"""Column builders (lateness rules, reason decoding, ratios, filters)."""

from tarmac.functions.expressions import (
    REASON_CLASSES,
    case_indicator,
    late_departure_first,
    late_either,
    left_on_time_arrived_late,
    non_empty,
    null_default,
    optional_filters,
    parse_int_strict,
    reason_class_by_first_letter,
    reason_class_exact,
    route_pair,
    row_total,
    safe_ratio,
)

__all__ = [
    "REASON_CLASSES",
    "case_indicator",
    "late_departure_first",
    "late_either",
    "left_on_time_arrived_late",
    "non_empty",
    "null_default",
    "optional_filters",
    "parse_int_strict",
    "reason_class_by_first_letter",
    "reason_class_exact",
    "route_pair",
    "row_total",
    "safe_ratio",
]
