"""Filter interactions against running every order of the filters on each document."""

from __future__ import annotations

import random
import re
from itertools import permutations

from tarmac.llm.filter_audit import filter_interactions

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def failed(rows, i):
    """The filters that row ``i`` of ``rows`` (id, text, source) fails."""
    text = rows[i][1] or ""
    words = WORD.findall(text)
    earlier = any((o[1] or "") == text and o[0] is not None and (rows[i][0] is None or o[0] < rows[i][0]) for o in rows)
    return {name for name, fails in {
        "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text), "D": bool(re.search(r"[#$%&*|]", text)),
        "E": earlier}.items() if fails}


def expected(rows, good, toxic):
    out = {}
    fails = [failed(rows, i) for i in range(len(rows))]
    for part in {r[2] or "" for r in rows}:
        own = [i for i, r in enumerate(rows) if (r[2] or "") == part]
        for order in permutations("ABCDE"):
            left = own
            for step, name in enumerate(order, 1):
                gone = [i for i in left if name in fails[i]]
                left = [i for i in left if name not in fails[i]]
                out[part, "".join(order), step] = [
                    len(left), len(gone), sum(name in fails[i] for i in own) - len(gone),
                    sum(fails[i] == {name} for i in own), sum(rows[i][0] in good for i in gone),
                    sum(rows[i][0] in toxic for i in gone)]
    for (part, order, step), counts in out.items():
        counts.append(sum(c[1] for (p, o, s), c in out.items() if p == part and o[s - 1] == order[step - 1]))
    return {k: tuple(v) for k, v in out.items()}


def made_up_rows():
    """Made-up prose with capitals, symbols, repeats and copies, in hot and small sources."""
    rng = random.Random(5)
    rows = []
    for i in range(150):
        few = rng.random() < 0.3
        words = rng.choices(["ab", "é", "日本", "Zz"] if few else [f"w{k}" for k in range(900)], k=rng.choice([20, 199, 200, 260]))
        if rng.random() < 0.2:
            words[3] = rng.choice("#$%&*|@^")
        if rng.random() < 0.2:
            words = [w.upper() for w in words]
        rows.append((i, " ".join(words), rng.choice(["hot", "hot", "hot", "b", "", None])))
    rows += [(200 + i, rows[i % 7][1], "hot" if i % 3 else "b") for i in range(60)]
    return rows + [(300, None, None), (301, "", "b"), (302, "\n ", "b"), (None, rows[1][1], "b"), (-5, rows[2][1], "late")]


def test_every_order_counts_as_if_run(spark):
    rows = made_up_rows()
    good, toxic = set(range(0, 260, 2)), set(range(0, 260, 3))
    docs = spark.createDataFrame([(*r, "clash", 1) for r in rows],
                                 "doc_id long, text string, source string, part string, mask long").repartition(5)
    labels = spark.createDataFrame(
        [(i, int(i in good), int(i in toxic)) for i in range(250)] + [(4, None, None), (None, 1, 1), (4, 1, 0), (258, 1, 1)],
        "doc_id long, quality int, toxic int")
    good, toxic = {i for i in good if i < 250} | {258}, {i for i in toxic if i < 250} | {258}
    got = filter_interactions(docs, labels).collect()
    assert {tuple(r)[:3]: tuple(r)[3:] for r in got} == expected(rows, good, toxic)
    assert len(got) == 600 * len({r[2] or "" for r in rows})


def test_of_repeated_rows_one_is_no_copy(spark):
    text = " ".join(f"w{k}" for k in range(300))
    docs = spark.createDataFrame([(1, text, "a")] * 3, "doc_id long, text string, source string")
    none = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert {r["kept"] for r in filter_interactions(docs, none).where("step = 5").collect()} == {1}
    assert filter_interactions(docs.where("false"), none).count() == 0
