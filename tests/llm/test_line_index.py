"""Incremental line removal against counting every line anew."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tarmac.llm.line_index import CuckooFilter, LineIndex

SPACES = " \t\n\v\f\r"


def keys(text):
    lower = {c: c + 32 for c in range(65, 91)}
    return [line.strip(SPACES).translate(lower) for line in (text or "").split("\n")]


def expected(texts, known):
    documents = Counter(key for text in known for key in set(keys(text)) if key)
    out = []
    for i, text in texts:
        lines = (text or "").split("\n")
        left = [line for line, key in zip(lines, keys(text), strict=True) if documents[key] < 10]
        out.append((i, "\n".join(left), len(lines), len(lines) - len(left)))
    return sorted(out, key=repr)


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=repr)


def state(index):
    return rows_of(index.counts.select("line", "documents").withColumn("line", F.hex("line")))


@pytest.mark.parametrize("most_broadcast", [1 << 20, 0])
def test_added_and_deleted_documents(spark, most_broadcast):
    """Made-up lines, some in nearly all documents, with case, white space, nulls and repeated rows."""
    rng = random.Random(3)
    shared = ["Terms of use", "\tTERMS of use ", "É", "é", "a b", "", " ", "x\r", "ß" * 70] + [f"footer {i}" for i in range(12)]
    rows = [(i, "\n".join(rng.choices(shared, k=rng.randint(1, 4)) + [f"own {i}"])) for i in range(90)]
    rows += [(i, "footer 1\nfooter 1") for i in (200, 200, 200)] + [(201, None), (202, ""), (None, "Terms of use"), (203, "\n")]
    table = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, text string, line string").repartition(4)
    early = F.coalesce(F.col("doc_id") < 60, F.lit(False))
    some = LineIndex.empty(spark, shards=3).add(table.where(early))
    every = some.add(table.where(~early))
    got = rows_of(every.without_common_lines(table, most_broadcast=most_broadcast))
    assert got == expected(rows, [t for _, t in rows])
    assert any(r[3] for r in got)

    back = every.delete(table.where(~early))
    assert state(back) == state(some)
    first = [t for i, t in rows if i is not None and i < 60]
    assert rows_of(back.without_common_lines(table, most_broadcast=most_broadcast)) == expected(rows, first)


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    index = LineIndex.empty(spark).add(none)
    assert index.counts.count() == index.without_common_lines(none).count() == 0
    one = spark.createDataFrame([(1, "a\nb")], "doc_id long, text string")
    assert rows_of(index.without_common_lines(one)) == [(1, "a\nb", 2, 0)]


def test_filters_forget_only_what_is_deleted():
    rng = np.random.default_rng(1)
    hashes = rng.integers(0, 1 << 63, (3000, 2)).astype(np.uint64)
    table = CuckooFilter.sized(2000)
    assert table.insert(hashes[:2000])
    assert table.holds(hashes[:2000]).all()
    assert table.holds(hashes[2000:]).sum() <= 1
    table.delete(hashes[:1000])
    assert table.holds(hashes[1000:2000]).all()
    assert table.holds(hashes[:1000]).sum() <= 1
    assert not CuckooFilter.sized(4).insert(hashes)
