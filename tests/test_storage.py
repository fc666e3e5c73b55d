"""Stored tables: safe replacement, round trips, newest-version merges, incremental counts."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import functions as F

import pytest
from conftest import assert_same_rows, duck, folder
from tarmac.operators.versions import LatestTable, latest_by_identity
from tarmac.plans import jobs, reports, star_folder, star_operators
from tarmac.plans.star_folder import StarFolder
from tarmac.schema import FLIGHT_COLUMNS, FLIGHT_IDENTITY
from tarmac.sources.store import BatchLog, UpsertTable, VersionedTable


def rows(df):
    return sorted([tuple(r) for r in df.collect()], key=repr)


def test_versioned_table_serves_newest_complete_version(spark, scratch_dir):
    vt = VersionedTable(spark, f"{scratch_dir}/t")
    assert vt.read() is None
    vt.commit(spark.createDataFrame([(1,), (2,)], "x int"))
    vt.commit(spark.createDataFrame([(3,)], "x int"))
    assert rows(vt.read()) == [(3,)]
    # A write that stopped before its manifest entry is never seen.
    spark.createDataFrame([(9,)], "x int").write.parquet(f"{scratch_dir}/t/v00000002-stopped")
    assert rows(vt.read()) == [(3,)]
    assert vt.latest()[0] == 1


def test_batch_log_stores_each_batch_once(spark, scratch_dir):
    log = BatchLog(spark, f"{scratch_dir}/log")
    df = spark.createDataFrame([(1,), (2,)], "x int")
    assert log.append(df, 0) and not log.append(df, 0)
    log.append(spark.createDataFrame([(3,)], "x int"), 1)
    assert rows(log.read()) == [(1,), (2,), (3,)]


def test_upsert_table_replaces_by_key_and_ignores_replays(spark, scratch_dir):
    t = UpsertTable(spark, f"{scratch_dir}/u", ["k"])
    t.upsert(spark.createDataFrame([("a", 1), (None, 5)], "k string, v int"), 0)
    t.upsert(spark.createDataFrame([("a", 2), ("b", 1)], "k string, v int"), 1)
    t.upsert(spark.createDataFrame([("a", 99)], "k string, v int"), 1)
    t.upsert(spark.createDataFrame([(None, 6)], "k string, v int"), 2)
    assert rows(t.read()) == sorted([("a", 2), ("b", 1), (None, 6)], key=repr)


def test_warehouse_job_replaces_tables_on_rerun(spark):
    path = folder("sf0.01")
    first = {r.table_name: r.rows for r in star_folder.warehouse_job(spark, path).collect()}
    second = {r.table_name: r.rows for r in star_folder.warehouse_job(spark, path).collect()}
    assert first == second and len(first) == 6
    for name, table in jobs.WAREHOUSE_TABLES.items():
        df = getattr(star_folder, f"{name}_warehouse")(spark, path)
        stored = spark.table(f"flight_warehouse.{table}")
        assert stored.columns == df.columns
        assert rows(stored) == rows(df)


def test_dashboard_job_counts_every_output(spark):
    path = folder("sf0.001")
    out = {r.output: r.rows for r in star_folder.dashboard_job(spark, path).collect()}
    assert len(out) == 19
    assert out["monthly_flights"] == star_folder.monthly_flights(spark, path).count()
    assert out["year_choices"] == star_folder.year_choices(spark, path).count()
    assert out["unique_routes_ranked"] == out["unique_routes"]


def test_partitioned_write_round_trip(spark, scratch_dir):
    flights = StarFolder(spark, folder("odd")).flights()
    _, path = jobs.write_flights_partitioned(flights, f"{scratch_dir}/p")
    back = spark.read.parquet(path).select(*FLIGHT_COLUMNS)
    assert rows(back) == rows(flights)
    counts = jobs.partition_row_counts(spark, path)
    assert counts.agg(F.sum("rows")).first()[0] == flights.count()
    pruned = spark.read.parquet(path).where("YEAR = 2015 AND MONTH = 3")
    plan = pruned._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan


def _latest_table(spark, root):
    return LatestTable(spark, root, identity=FLIGHT_IDENTITY, order="LOADED_AT",
                       partition_by=["YEAR", "MONTH"])


def _current(table):
    return table.read().select(*FLIGHT_COLUMNS)


def test_latest_merge_in_batches_equals_one_reduction(spark, scratch_dir):
    flights = StarFolder(spark, folder("odd")).flights()
    expected = latest_by_identity(flights, FLIGHT_IDENTITY, "LOADED_AT")
    table = _latest_table(spark, f"{scratch_dir}/cur")
    # Batches deliberately out of landing order: newest landing year first.
    years = [r[0] for r in flights.select(F.year("LOADED_AT")).distinct().collect()]
    for i, y in enumerate(sorted(years, reverse=True)):
        assert table.merge(flights.where(F.year("LOADED_AT") == y), i)
    assert rows(_current(table)) == rows(expected)
    # The same rows again, as a new batch, change nothing; a replayed batch id is skipped.
    table.merge(flights, len(years))
    assert not table.merge(flights.limit(0), 0)
    assert rows(_current(table)) == rows(expected)


def test_latest_merge_never_takes_an_older_version(spark, scratch_dir):
    base = StarFolder(spark, folder("sf0.001")).flights().limit(1)
    newer = base.withColumn("LOADED_AT", F.lit(datetime(2030, 1, 1))).withColumn(
        "DEPARTURE_DELAY", F.lit(77))
    older = base.withColumn("LOADED_AT", F.lit(datetime(2000, 1, 1))).withColumn(
        "DEPARTURE_DELAY", F.lit(-77))
    table = _latest_table(spark, f"{scratch_dir}/cur")
    table.merge(newer.select(*FLIGHT_COLUMNS), 0)
    table.merge(older.select(*FLIGHT_COLUMNS), 1)
    got = _current(table).collect()
    assert len(got) == 1 and got[0].DEPARTURE_DELAY == 77


def test_latest_version_query_keeps_one_row_per_identity(spark):
    path = folder("sf0.01")
    got = star_folder.flights_latest_version(spark, path)
    expected = duck("SELECT count(DISTINCT (YEAR, MONTH, DAY, AIRLINE, FLIGHT_NUMBER, "
                    "ORIGIN_AIRPORT, SCHEDULED_DEPARTURE)) AS n FROM flights", path)
    assert got.count() == int(expected["n"][0])
    newest = duck("SELECT YEAR, MONTH, DAY, AIRLINE, FLIGHT_NUMBER, ORIGIN_AIRPORT, "
                  "SCHEDULED_DEPARTURE, max(LOADED_AT) AS LOADED_AT FROM flights GROUP BY ALL", path)
    assert_same_rows(got.select(*FLIGHT_IDENTITY, "LOADED_AT"), newest)


def test_merge_keeps_stored_rows_of_a_null_period(spark, scratch_dir):
    table = LatestTable(spark, f"{scratch_dir}/n", identity=["id"], order="v", partition_by=["year"])
    schema = "id long, v long, year int"
    table.merge(spark.createDataFrame([(1, 1, None), (2, 1, 2020)], schema), 0)
    table.merge(spark.createDataFrame([(3, 1, None)], schema), 1)
    assert sorted(r["id"] for r in table.read().collect()) == [1, 2, 3]


def test_merge_counts_although_the_clock_went_back(spark, scratch_dir, monkeypatch):
    table = LatestTable(spark, f"{scratch_dir}/n", identity=["id"], order="v", partition_by=["year"])
    for batch_id, now in enumerate([9_000, 5_000, 5_000]):
        monkeypatch.setattr("tarmac.operators.versions.time.time_ns", lambda now=now: now)
        table.merge(spark.createDataFrame([(1, batch_id, 2015)], "id int, v int, year int"), batch_id)
    assert rows(table.read()) == [(1, 2, 2015)]


def test_merge_stopped_before_its_log_row_is_replayed_whole(spark, scratch_dir, monkeypatch):
    flights = StarFolder(spark, folder("odd")).flights()
    early, late = flights.where("YEAR = 2014"), flights.where("YEAR >= 2014")
    table = _latest_table(spark, f"{scratch_dir}/cur")
    table.merge(early, 0)
    before = rows(_current(table))

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(LatestTable, "_commit", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            table.merge(late, 1)
    assert rows(_current(table)) == before
    assert table.merge(late, 1)
    assert rows(_current(table)) == rows(latest_by_identity(late, FLIGHT_IDENTITY, "LOADED_AT"))


def test_merged_counts_resume_from_a_given_folder(spark, scratch_dir):
    first = rows(star_folder.monthly_flights_merge(spark, folder("sf0.001"), f"{scratch_dir}/m"))
    assert first == rows(star_folder.monthly_flights_merge(spark, folder("sf0.001"), f"{scratch_dir}/m"))


def test_unknown_cancellation_reason_fails_even_a_count(spark, tmp_path):
    s = StarFolder(spark, folder("sf0.001"))
    bad = s.flights().withColumn("CANCELLATION_REASON", F.lit("E"))  # made up for the test
    with pytest.raises(Exception, match="unknown cancellation reason"):
        reports.cancellations(bad, s.airports()).count()


def test_ranked_and_stored_reports(spark):
    ranked = star_operators.sort_by_measure(spark, folder("sf0.001")).collect()
    assert [r[1] for r in ranked] == sorted((r[1] for r in ranked), reverse=True)
    stored = star_operators.report_table_roundtrip(spark, folder("sf0.001"))
    assert rows(stored) == rows(star_folder.monthly_flights_warehouse(spark, folder("sf0.001")))
