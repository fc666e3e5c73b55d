"""Histories and nightly reports that grow batch by batch, and what both report families disagree on."""

from __future__ import annotations

import os
import shutil
from collections import defaultdict

import duckdb
import pytest
from pyspark.sql import functions as F

from conftest import as_multiset, folder
from tarmac.operators.versions import as_of
from tarmac.plans import nightly, star_folder
from tarmac.schema import FLIGHT_IDENTITY

REPORTS = ["monthly_flights", "delay_rate", "delay_counts", "cancellations", "delay_causes", "unique_routes"]
SUBJECTS = ["airline", "airport", "year", "month"]


def landed_until(source, target, moment=None, current_only=False):
    """A copy of a folder with the flights landed by ``moment``, or only their newest versions."""
    os.makedirs(target)
    for table in ("airlines", "airports"):
        shutil.copy(f"{source}/{table}.parquet", target)
    newest = f"rank() OVER (PARTITION BY {', '.join(FLIGHT_IDENTITY)} ORDER BY LOADED_AT DESC) = 1"
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.execute(f"""COPY (SELECT * FROM (SELECT {'DISTINCT' if current_only else ''} * FROM '{source}/flights.parquet'
                                         WHERE {f"LOADED_AT < '{moment}'" if moment else 'true'})
                          {f'QUALIFY {newest}' if current_only else ''}) TO '{target}/flights.parquet'""")
    return str(target)


def figures(spark, path, name):
    """The rows of a report as (labels..., measure, value)."""
    for row in getattr(star_folder, name)(spark, path).collect():
        labels = tuple(row[s] if s in row else None for s in SUBJECTS)
        for measure, value in row.asDict().items():
            if measure not in SUBJECTS:
                yield *labels, measure, value


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_reports_count_every_flight_once_after_each_run(spark, tmp_path, data):
    # Most rows are one first batch; each later run finds months or days that landed since.
    for i, moment in enumerate(["2016-05-03 12:00", "2016-05-05", None]):
        path = landed_until(folder(data), tmp_path / f"landed-{i}", moment)
        got = [tuple(r) for r in star_folder.nightly_reports_job(spark, path, str(tmp_path / "store")).collect()]
        current = landed_until(path, tmp_path / f"current-{i}", current_only=True)
        expected = [(f"{r}_warehouse", *f[:-1], None if f[-1] is None else float(f[-1]))
                    for r in REPORTS for f in figures(spark, current, f"{r}_warehouse")]
        assert as_multiset(got) == as_multiset(expected)
    again = star_folder.nightly_reports_job(spark, path, str(tmp_path / "store"))
    assert as_multiset(map(tuple, again.collect())) == as_multiset(expected)


def test_a_stop_between_counts_and_reports_is_made_good(spark, tmp_path, monkeypatch):
    path, store = landed_until(folder("sf0.001"), tmp_path / "landed"), str(tmp_path / "store")

    def fail(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as m:
        m.setattr(nightly, "store_table", fail)
        with pytest.raises(RuntimeError, match="stopped"):
            star_folder.nightly_reports_job(spark, path, store)
    resumed, fresh = (star_folder.nightly_reports_job(spark, path, s).collect() for s in (store, str(tmp_path / "other")))
    assert as_multiset(map(tuple, resumed)) == as_multiset(map(tuple, fresh))


def test_no_flights_give_empty_reports(spark, tmp_path):
    path = landed_until(folder("sf0.001"), tmp_path / "landed", "1990-01-01")
    assert star_folder.nightly_reports_job(spark, path).count() == 0
    assert star_folder.flights_history(spark, path).count() == 0
    assert star_folder.report_reconciliation(spark, path).count() == 0


def test_history_grows_and_can_be_read_as_of_any_day(spark, tmp_path):
    store = str(tmp_path / "store")
    for i, moment in enumerate(["2016-05-03 12:00", "2016-05-05", None]):
        path = landed_until(folder("odd"), tmp_path / f"landed-{i}", moment)
        history = star_folder.flights_history(spark, path, store)
        assert as_multiset(map(tuple, history.collect())) == as_multiset(map(tuple, star_folder.flights_history(spark, path).collect()))
    then = as_of(history, F.lit("2016-05-05").cast("timestamp") - F.expr("interval 1 microsecond"))
    current = spark.read.parquet(landed_until(str(tmp_path / "landed-1"), tmp_path / "current", current_only=True) + "/flights.parquet")
    assert then.exceptAll(current).count() == current.exceptAll(then).count() == 0 < then.count()


@pytest.mark.parametrize("data", ["sf0.001", "odd"])
def test_reconciliation_lists_exactly_the_figures_that_differ(spark, data):
    path = folder(data)
    sums = defaultdict(lambda: [None, None])
    for report in REPORTS:
        for side, name in enumerate([report, f"{report}_warehouse"]):
            for *key, value in figures(spark, path, name):
                if key[-1] != "delay_fraction" and value is not None:
                    both = sums[(report, *key)]
                    both[side] = value + (both[side] or 0)
    expected = [(*key, *both) for key, both in sums.items() if both[0] != both[1]]
    got = star_folder.report_reconciliation(spark, path)
    assert as_multiset(map(tuple, got.collect())) == as_multiset(expected)
