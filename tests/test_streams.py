"""Streams fed file by file, stopped and restarted from their checkpoints, against batch results."""

from __future__ import annotations

import os

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from conftest import assert_same_rows, duck, folder
from tarmac.plans import star_folder
from tarmac.plans.oracles import load_oracles
from tarmac.plans.star_folder import StarFolder
from tarmac.streaming.running import read_upsert_table
from tarmac.streaming import running

ORACLES = load_oracles()
CHUNKS = 6


def land_flight_chunks(src_folder, landing, chunks):
    """Copy the given chunks of the flights table into the landing folder, one file each."""
    table = pq.read_table(f"{src_folder}/flights.parquet")
    os.makedirs(landing, exist_ok=True)
    size = -(-table.num_rows // CHUNKS)
    for i in chunks:
        pq.write_table(table.slice(i * size, size), f"{landing}/chunk-{i}.parquet")


def rows(df):
    return sorted([tuple(r) for r in df.collect()], key=repr)


RUNNING = [
    ("monthly_flights_stream", running.monthly_counts, ["year", "month", "airline", "origin_airport"]),
    ("delay_rate_stream", running.delay_rate_by_code, ["airline"]),
    ("cancellations_stream", running.cancellations_by_origin, ["origin_airport"]),
    ("delay_causes_stream", running.delay_causes_by_origin, ["origin_airport"]),
    ("unique_routes_stream", running.unique_routes_by_code, ["airline"]),
]


def test_labelled_query_returns_its_records_and_resumes(spark, scratch_dir):
    src = folder("odd")
    for _ in range(2):
        assert_same_rows(star_folder.flights_labelled_stream(spark, src, scratch_dir),
                         duck(ORACLES["flights_labelled"], src))
