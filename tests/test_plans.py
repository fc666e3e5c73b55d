"""Physical plans: no Python per row, dimensions broadcast, aggregation below the join, pushdown."""

from __future__ import annotations

import re

import pytest

from conftest import folder
from tarmac.operators import versions
from tarmac.operators.versions import HistoryTable, LatestTable, latest_by_identity
from tarmac.plans import network, reports, star_folder, star_operators
from tarmac.plans.profiles import WAREHOUSE
from tarmac.plans.star_folder import StarFolder
from tarmac.schema import FLIGHT_IDENTITY

REPORTS = ["monthly_flights", "delay_rate", "delay_counts", "cancellations", "delay_causes",
           "unique_routes", "monthly_flights_warehouse", "delay_rate_warehouse",
           "delay_counts_warehouse", "cancellations_warehouse", "delay_causes_warehouse",
           "unique_routes_warehouse", "flights_labelled", "unmatched_codes"]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def optimized(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


@pytest.mark.parametrize("name", REPORTS)
def test_no_python_and_broadcast_dimensions(spark, name):
    df = getattr(star_folder, name)(spark, folder("sf0.01"))
    plan = plan_text(df)
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    if name != "unmatched_codes":
        assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


@pytest.mark.parametrize("name", ["monthly_flights", "delay_rate", "cancellations",
                                  "delay_causes", "unique_routes", "delay_rate_warehouse"])
def test_aggregate_sits_below_the_join(spark, name):
    df = getattr(star_folder, name)(spark, folder("sf0.01"))
    text = optimized(df)
    join_at = text.find("Join")
    agg_at = text.find("Aggregate", join_at)
    assert join_at >= 0 and agg_at > join_at


def test_year_filter_and_columns_reach_the_scan(spark):
    df = star_folder.delay_rate(spark, folder("sf0.01"))
    plan = plan_text(df)
    assert "PushedFilters: [IsNotNull(YEAR), EqualTo(YEAR,2015)]" in plan
    scan = [line for line in plan.splitlines() if "ReadSchema" in line][0]
    read = scan.split("ReadSchema:")[1]
    assert "CANCELLATION_REASON" not in read and "LOADED_AT" not in read


def test_view_period_filter_reaches_the_scan(spark):
    df = star_folder.monthly_flights_filtered(spark, folder("sf0.01"))
    assert "EqualTo(YEAR,2015)" in plan_text(df) and "EqualTo(MONTH,3)" in plan_text(df)


def test_distinct_routes_shuffle_on_airline_and_route(spark):
    df = star_folder.unique_routes_warehouse(spark, folder("sf0.01"))
    plan = plan_text(df)
    assert "hashpartitioning(AIRLINE" in plan and "ORIGIN_AIRPORT" in plan


def test_cached_report_reuse_releases_its_cache(spark):
    path = folder("sf0.01")
    assert star_operators.cached_report_reuse(spark, path).count() > 0
    plan = plan_text(star_folder.monthly_flights_filtered(spark, path))
    assert "InMemoryTableScan" not in plan and "EqualTo(YEAR,2015)" in plan


@pytest.mark.parametrize("name", [n for n in REPORTS if n != "flights_labelled"])
def test_reports_shuffle_only_aggregated_rows(spark, name):
    df = getattr(star_folder, name)(spark, folder("sf0.01"))
    lines = plan_text(df).splitlines()
    exchanges = [i for i, line in enumerate(lines) if "Exchange hashpartitioning" in line]
    assert exchanges and any("partial_" in line for line in lines)
    for i in exchanges:
        assert "Aggregate" in lines[i + 1], lines[i:i + 2]


def test_newest_version_reduction_combines_before_the_shuffle(spark):
    flights = StarFolder(spark, folder("sf0.01")).flights()
    plan = plan_text(latest_by_identity(flights, FLIGHT_IDENTITY, "LOADED_AT"))
    assert "partial_max" in plan and "Window" not in plan


def test_importance_copies_no_routes_per_route(spark, monkeypatch):
    stored, store = [], network._store
    monkeypatch.setattr(network, "_store", lambda df, path: (stored.append(plan_text(df)), store(df, path))[1])
    star_folder.airport_importance(spark, folder("sf0.001"))
    steps = [line for plan in stored[1:] for line in plan.splitlines() if "Generate explode" in line]
    assert steps and not any("], false, [flow" in line for line in steps)


def merge_plans(monkeypatch, table, run) -> list[str]:
    plans, resolved = [], table.resolved

    def noted(self, *args):
        plans.append(plan_text(out := resolved(self, *args)))
        return out

    monkeypatch.setattr(table, "resolved", noted)
    run()
    return plans


def test_a_history_merge_moves_each_row_once(spark, monkeypatch):
    plans = merge_plans(monkeypatch, HistoryTable, lambda: star_folder.flights_history(spark, folder("sf0.001")))
    assert plans and all(plan.count("Exchange") == 1 for plan in plans)


def test_a_merge_sorts_no_whole_file(spark, monkeypatch):
    plans = merge_plans(monkeypatch, LatestTable, lambda: star_folder.flights_latest_version(spark, folder("sf0.001")))
    assert plans and all("Sort" in plan and "Sort" not in plan.split("Exchange")[-1] for plan in plans)


def test_a_large_merge_has_more_tasks(spark, monkeypatch):
    def run():
        got.append(star_folder.flights_latest_version(spark, folder("sf0.001")).count())

    got: list[int] = []
    few = merge_plans(monkeypatch, LatestTable, run)
    monkeypatch.setattr(versions, "TASK_ROWS", 100)
    many = merge_plans(monkeypatch, LatestTable, run)
    rows = spark.read.parquet(f"{folder('sf0.001')}/flights.parquet").count()
    tasks = [max(int(n) for n in re.findall(r"share_of_period#\d+L, (\d+)\)", plan)) for plan in (few[0], many[0])]
    assert tasks[0] == 8 and tasks[1] > 0.9 * rows / 100
    assert got[0] == got[1]


def test_departure_congestion_drops_repeats_in_shares_of_the_flights(spark):
    for branch in plan_text(star_folder.departure_congestion(spark, folder("sf0.01"))).split("Scan parquet")[:-1]:
        assert "Aggregate" not in branch.split("Exchange")[-1]


@pytest.mark.parametrize("bound,expected", [(100, "BroadcastHashJoin"), (5, "SortMergeJoin")])
def test_explicit_broadcast_bound(spark, bound, expected):
    s = StarFolder(spark, folder("sf0.01"))
    airlines = s.airlines()
    airlines.broadcast_max_rows = bound
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = plan_text(reports.delay_rate(s.flights(), airlines, WAREHOUSE))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert expected in plan
