"""Filtered, sorted views over the reports, and the filter choice lists.

A view takes a report DataFrame (computed once, possibly cached by the
caller) and the user's filter choices.  Choices are text as shown in a
dropdown; ``'ALL'`` or ``None`` means no filter.  Year and month compare as
numbers, names compare exactly after labelling.

Sorting is a full ``orderBy`` (a range-partitioned sort), never a limit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.functions.expressions import optional_filters
from tarmac.operators.aggregates import parameter_domain
from tarmac.operators.lookups import Dimension
from tarmac.schema import ALL


def _num(value):
    return None if value is None or value == ALL else int(value)


def sort_by_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Ascending sort on one or more keys."""
    return df.orderBy(*[F.col(k).asc() for k in keys])


def sort_by_measure(df: DataFrame, measure: str, descending: bool = True) -> DataFrame:
    """Full ordering by one measure; ties in any order."""
    return df.orderBy(F.desc(measure) if descending else F.asc(measure))


def sort_by_hidden_column(df: DataFrame, keys: list[str], hidden: str) -> DataFrame:
    """Sort on ``keys`` (which may include ``hidden``), then drop ``hidden`` from the output."""
    return sort_by_keys(df, *keys).drop(hidden)


def monthly_flights_filtered(report: DataFrame, year=ALL, month=ALL, airline=ALL,
                             airport=ALL) -> DataFrame:
    """The monthly report under all four filters, sorted by year, month, airline, airport."""
    cond = optional_filters({"year": _num(year), "month": _num(month),
                             "airline": airline, "airport": airport})
    return sort_by_keys(report.where(cond), "year", "month", "airline", "airport")


def monthly_flights_for_airline(report: DataFrame, airline: str, year=ALL, month=ALL,
                                airport=ALL, filter_hidden: bool = True) -> DataFrame:
    """The monthly report for one chosen airline, airline column hidden.

    With ``filter_hidden=True`` the chosen airline is applied as a filter and
    rows are sorted by year, month, airport.  ``filter_hidden=False`` keeps
    the original dashboard behaviour: the column is hidden but every
    airline's rows are shown, sorted by year, month, the hidden airline label
    and airport.
    """
    cond = optional_filters({"year": _num(year), "month": _num(month), "airport": airport})
    if filter_hidden:
        cond = cond & optional_filters({"airline": airline})
        return sort_by_hidden_column(report.where(cond), ["year", "month", "airport"], "airline")
    return sort_by_hidden_column(report.where(cond), ["year", "month", "airline", "airport"],
                                 "airline")


def monthly_flights_for_airport(report: DataFrame, airport: str, year=ALL, month=ALL,
                                airline=ALL, filter_hidden: bool = True) -> DataFrame:
    """The monthly report for one chosen airport, airport column hidden.

    ``filter_hidden=False`` keeps the original dashboard behaviour (the
    choice hides the column but filters nothing).
    """
    cond = optional_filters({"year": _num(year), "month": _num(month), "airline": airline})
    if filter_hidden:
        cond = cond & optional_filters({"airport": airport})
    return sort_by_hidden_column(report.where(cond), ["year", "month", "airline"], "airport")


def delay_rate_ranked(report: DataFrame) -> DataFrame:
    """The late-share report, most punctual airline first."""
    return sort_by_measure(report, "delay_fraction", descending=False)


def delay_counts_for_airline(report: DataFrame, airline=ALL) -> DataFrame:
    """Late-flight counts of one airline name (or all), largest first."""
    return sort_by_measure(report.where(optional_filters({"airline": airline})), "delayed")


def delay_counts_ranked(report: DataFrame) -> DataFrame:
    """Late-flight counts per airline name, most delays first."""
    return sort_by_measure(report, "delayed")


def cancellations_for_airport(report: DataFrame, airport=ALL) -> DataFrame:
    """Cancellations of one airport name (or all), sorted by name."""
    return sort_by_keys(report.where(optional_filters({"airport": airport})), "airport")


def delay_causes_for_airport(report: DataFrame, airport=ALL) -> DataFrame:
    """Delay-cause minutes of one airport name (or all), sorted by name."""
    return sort_by_keys(report.where(optional_filters({"airport": airport})), "airport")


def unique_routes_ranked(report: DataFrame) -> DataFrame:
    """Distinct routes per airline, most routes first."""
    return sort_by_measure(report, "unique_routes")


# Filter choice lists: (position, value), 'ALL' first.

def year_choices(flights: DataFrame) -> DataFrame:
    """'ALL', then each year present in the flights, ascending."""
    return parameter_domain(flights, "YEAR", order_as="int")


def month_choices(flights: DataFrame) -> DataFrame:
    """'ALL', then each month present in the flights, in numeric order."""
    return parameter_domain(flights, "MONTH", order_as="int")


def airline_choices(airlines: Dimension) -> DataFrame:
    """'ALL', then each distinct carrier name of the airline list, by code point."""
    return parameter_domain(airlines.listed(), airlines.name)


def airport_choices(airports: Dimension) -> DataFrame:
    """'ALL', then each distinct airport name of the airport list, by code point."""
    return parameter_domain(airports.listed(), airports.name)
