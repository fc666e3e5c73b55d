"""Dataset manifests against trees built level by level in plain Python."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from tarmac.llm import merkle_manifest


def h(*inputs):
    return hashlib.sha256("".join(inputs).encode()).hexdigest()


def leaf(*values):
    return h(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def grown(nodes):
    out = [nodes]
    while len(out[-1]) > 1:
        out.append([h(*out[-1][i : i + 2]) for i in range(0, len(out[-1]), 2)])
    return out


def walk(tree, i, node):
    """The siblings of leaf ``i`` and the root that ``node`` in its place gives."""
    siblings = []
    for level in tree[:-1]:
        run = level[i - i % 2 : i - i % 2 + 2]
        siblings += [n for k, n in enumerate(run) if k != i % 2]
        run[i % 2] = node
        node, i = h(*run), i // 2
    return siblings, node


def key(value):
    return (value is not None, value if value is not None else 0)


def expected(rows):
    """rows: (doc_id, source, lang, n_chars, text, received n_chars)."""
    trees = {}
    for lang in {r[2] for r in rows}:
        own = sorted((key(r[0]), leaf(*r[:5]), r) for r in rows if r[2] == lang)
        trees[lang] = ([r for *_, r in own], grown([digest for _, digest, _ in own]))
    order = sorted(trees, key=lambda x: (x is not None, (x or "").encode()))
    top = grown([trees[lang][1][-1][0] for lang in order])
    out = []
    for k, lang in enumerate(order):
        own, tree = trees[lang]
        for i, r in enumerate(own):
            near, subroot = walk(tree, i, leaf(*r[:3], r[5], r[4]))
            far, root = walk(top, k, subroot)
            out.append((r[0], lang, tree[0][i], tree[-1][0], top[-1][0], (*near, *far), root, root == top[-1][0]))
    return sorted(out, key=repr)


def made_up_rows(n):
    """Made-up documents of which every third was tampered with on its way."""
    rows = [(i, f"s{i % 3}" if i % 4 else None, [None, "de", "de", "de", "é", "z"][i * i % 6], i if i % 5 else None,
             f"text é {i}" if i % 7 else None) for i in range(n)]
    return [(*r, r[3] + 1 if r[0] % 3 == 0 and r[3] is not None else r[3]) for r in rows]


@pytest.mark.parametrize(("n", "levels"), [(90, 12), (150, 2)])
def test_proofs_and_versions(spark, n, levels):
    rows = made_up_rows(n)
    if n == 90:  # rows without an id, repeated rows, and one id with two texts
        rows += [(None, "s", "de", 1, "a", 2), (None, "s", "de", 1, "b", 1), rows[7], rows[7], (8, "s", "de", 1, "", 1)]
    docs = spark.createDataFrame(
        rows, "doc_id long, source string, lang string, n_chars long, text string, received long").repartition(4)
    got = merkle_manifest.audited(docs.withColumn("leaf", F.lit("clash")), {"n_chars": "received"}, levels=levels)
    found = [tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in got.collect()]
    assert sorted(found, key=repr) == expected(rows)


def test_empty_table_and_nothing_received(spark):
    docs = spark.createDataFrame([(1, "s", "de", 1, "a")],
                                 "doc_id long, source string, lang string, n_chars long, text string")
    assert merkle_manifest.audited(docs.where("false")).count() == 0
    row = merkle_manifest.audited(docs).first()
    assert row["verified"]
    assert row["root"] == row["leaf"] == leaf(1, "s", "de", 1, "a")


def test_versions_share_what_did_not_change():
    old = merkle_manifest.tree([str(i) for i in range(8)], 3)
    new = merkle_manifest.changed(old, 3, 5, "x")
    assert new.children[0] is old.children[0]
    assert new.children[1].children[1] is old.children[1].children[1]
    assert new.digest == merkle_manifest.tree([*"01234x67"], 3).digest
