"""WARC archives by round trip, and exact search against brute force."""

from __future__ import annotations

import base64
import hashlib
from pathlib import Path

import numpy as np
from pyspark.sql import functions as F

from tarmac.llm import warc
from tarmac.llm.inner_product_search import SortedLists, top_k


def test_pages_survive_an_archive(spark, scratch_dir):
    html = {1: "<p>é</p>", 2: None, 3: "<p>é</p>", 4: "", 5: "x\r\n\r\nWARC/1.1\r\n" * 9, 6: "<p>é</p>"}
    pages = spark.createDataFrame([(i, f"http://a/{i}\n", h) for i, h in html.items()],
                                  "page_id long, url string, html string")
    got = {r["page_id"]: r for r in warc.archived_pages(pages).collect()}
    for i, h in html.items():
        data = (h or "").encode()
        newest = max(k for k, other in html.items() if (other or "") == (h or ""))
        assert (got[i]["payload_bytes"], got[i]["payload_digest"]) == (
            len(data), base64.b32encode(hashlib.sha1(data).digest()).decode())
        assert (got[i]["record_type"], got[i]["refers_to"]) == (
            ("response", None) if i == newest else ("revisit", newest))

    warc.archive_pages(pages, f"{scratch_dir}/w", least_bytes=100)
    kept = spark.read.format("warc").load(f"{scratch_dir}/w").where(F.col("record_id") == "urn:page:5")
    assert kept.count() == 1
    assert kept.first()["payload"].decode() == html[5]
    assert spark.read.format("warc").load(f"{scratch_dir}/w").where("record_type = 'revisit'").count() == 0


def test_every_header_column_can_be_filtered(spark, scratch_dir):
    pages = spark.createDataFrame([(i, f"http://a/{i}", f"{i % 2}" * 200) for i in range(4)],
                                  "page_id long, url string, html string")
    warc.archive_pages(pages, f"{scratch_dir}/w", least_bytes=100)
    table = spark.read.format("warc").load(f"{scratch_dir}/w")
    rows = table.collect()
    for name in warc.HEADERS:
        for value in {r[name] for r in rows}:
            assert table.where(F.col(name).eqNullSafe(value)).count() == sum(r[name] == value for r in rows), name


def test_top_k_equals_brute_force(spark):
    rng = np.random.default_rng(3)
    matrix = rng.normal(size=(300, 8)).round(1)
    rows = [(i, v.tolist()) for i, v in enumerate(matrix)]
    rows += [(900, None), (920, [None] * 8), (940, [float("nan")] * 8), (960, [0.0] * 8)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = top_k(table, F.col("vec_id") % 20 == 0, k=5, shard_rows=70).collect()
    ids = np.array([*range(300), 960])
    whole = np.floor(64 * np.vstack([matrix, np.zeros(8)])).astype(int)
    expected = []
    for i, v in zip(ids, whole, strict=True):
        if i % 20 == 0:
            scores = whole @ v
            best = [j for j in np.lexsort((ids, -scores)) if ids[j] != i][:5]
            expected += [(i, rank + 1, ids[j], scores[j]) for rank, j in enumerate(best)]
    assert sorted(tuple(r) for r in got) == sorted(expected)


def test_walk_stops_early_where_few_dimensions_carry_the_scores():
    rng = np.random.default_rng(4)
    matrix = (rng.normal(size=(4000, 8)) * [900, 300, 9, 5, 3, 2, 1, 1]).astype(np.int64)
    ids, asked = np.arange(4000), np.arange(0, 4000, 40)
    lists = SortedLists(ids, matrix)
    found = lists.search(matrix[asked], 10, asked)
    assert lists.scored < 0.5 * len(ids) * len(asked)
    for query, (near, scores) in zip(asked, found, strict=True):
        every = matrix @ matrix[query]
        best = [i for i in np.lexsort((ids, -every)) if i != query][:10]
        assert near.tolist() == best
        assert scores.tolist() == every[best].tolist()


def test_no_pages_and_no_vectors(spark):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    vectors = spark.createDataFrame([], "vec_id long, embedding array<double>")
    assert warc.archived_pages(pages).count() == top_k(vectors, F.col("vec_id") % 20 == 0).count() == 0


def test_cluster_addresses_are_understood():
    assert warc.plain_address("s3a://bucket/a b") == warc.plain_address("s3n://bucket/a b") == "s3://bucket/a b"
    assert warc.plain_address("wasbs://box@acc.blob.core.windows.net/x") == "abfss://box@acc.blob.core.windows.net/x"
    assert warc.plain_address("dbfs:/tmp/x") == "/dbfs/tmp/x"
    assert warc.plain_address("file:/tmp/x") == warc.plain_address("file:///tmp/x") == "/tmp/x"
    assert warc.plain_address("hdfs://name/x") == "hdfs://name/x"


def test_only_committed_parts_of_a_job_are_read(spark, scratch_dir):
    """A made-up leftover of a failed task lies beside the parts that count, and an archive from elsewhere."""
    pages = spark.createDataFrame([(1, "http://a/1", "x" * 50)], "page_id long, url string, html string")
    warc.archive_pages(pages, f"{scratch_dir}/w")
    part, = Path(f"{scratch_dir}/w").glob("*.warc.gz")
    job = part.name.split("-")[1]
    (part.parent / f"part-{job}-00000-leftover.warc.gz").write_bytes(part.read_bytes())
    assert spark.read.format("warc").load(f"{scratch_dir}/w").count() == 1
    (part.parent / "elsewhere.warc.gz").write_bytes(part.read_bytes())
    assert spark.read.format("warc").load(f"{scratch_dir}/w").count() == 2
