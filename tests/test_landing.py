"""The CSV landing against a plain-Python reading of the same rules."""

from __future__ import annotations

import re

import pandas as pd
import pytest

from conftest import folder
from tarmac.schema import DELIVERED_COLUMNS, TEXT_COLUMNS
from tarmac.sources.landing import parse_deliveries

HEADER = ",".join(DELIVERED_COLUMNS)
INT_RE = re.compile(r"-?[0-9]+")


def reference_landing(rows):
    """Brute-force landing: (accepted rows, rejects, audit) from (file, line_no, line) rows."""
    files = {}
    for f, n, line in rows:
        files.setdefault(f, {})[n] = line[:-1] if line.endswith("\r") else line
    accepted, rejects, audit = [], [], []
    for f, lines in files.items():
        head = lines.get(1)
        names = head.split(",") if head is not None else []
        ok = (head is not None and len(set(names)) == len(names)
              and all(c in names for c in DELIVERED_COLUMNS))
        records = [(n, t) for n, t in sorted(lines.items()) if n != 1 and t != ""]
        acc = rej = 0
        if not ok:
            rejects.append((f, None, "header"))
            rej = len(records)
        else:
            for n, t in records:
                fields = t.split(",")
                fields = [v[1:-1] if len(v) >= 2 and v[0] == '"' and v[-1] == '"' else v
                          for v in fields]
                if len(fields) != len(names):
                    rejects.append((f, n, "fields"))
                    rej += 1
                    continue
                row = {}
                bad = False
                for c in DELIVERED_COLUMNS:
                    v = fields[names.index(c)]
                    if v == "":
                        row[c] = None
                    elif c in TEXT_COLUMNS:
                        row[c] = v
                    elif INT_RE.fullmatch(v) and -2**31 <= int(v) < 2**31:
                        row[c] = int(v)
                    else:
                        bad = True
                if bad:
                    rejects.append((f, n, "number"))
                    rej += 1
                else:
                    accepted.append((f, n, *[row[c] for c in DELIVERED_COLUMNS]))
                    acc += 1
        audit.append((f, len(lines), ok, len(records), acc, rej))
    return accepted, rejects, audit


def _rows(df):
    return sorted([tuple(r) for r in df.collect()], key=repr)


def _record(**over):
    base = {c: "1" for c in DELIVERED_COLUMNS}
    base.update({"AIRLINE": "X3", "TAIL_NUMBER": "N1", "ORIGIN_AIRPORT": "HSJ",
                 "DESTINATION_AIRPORT": "AAA", "CANCELLATION_REASON": ""})
    base.update(over)
    return base


def _line(rec, order=DELIVERED_COLUMNS):
    return ",".join(rec[c] for c in order)


def invented_delivery():
    """Delivered lines made up for the test, one oddity per line or file."""
    reordered = list(reversed(DELIVERED_COLUMNS))
    rows = [
        ("a.csv", 1, HEADER),
        ("a.csv", 2, _line(_record())),
        ("a.csv", 3, _line(_record(AIRLINE=" C1 ", DEPARTURE_DELAY="-5")) + "\r"),
        ("a.csv", 4, ""),
        ("a.csv", 5, "\r"),
        ("a.csv", 6, _line(_record(DEPARTURE_DELAY="1.5"))),
        ("a.csv", 7, _line(_record(ARRIVAL_DELAY="NA"))),
        ("a.csv", 8, _line(_record(ARRIVAL_DELAY=" 12 "))),
        ("a.csv", 9, _line(_record(DISTANCE="٣٤"))),
        ("a.csv", 10, _line(_record(DISTANCE="2147483648"))),
        ("a.csv", 11, _line(_record(DISTANCE="-2147483648"))),
        ("a.csv", 12, ",".join(f'"{v}"' for v in _record().values())),
        ("a.csv", 13, "2015,1,2"),
        ("a.csv", 14, _line(_record(WEATHER_DELAY="0x1F"))),
        ("a.csv", 15, _line(_record(WEATHER_DELAY="-"))),
        ("a.csv", 16, _line(_record(CANCELLATION_REASON="B "))),
        ("a.csv", 17, _line(_record(AIR_SYSTEM_DELAY="12min"))),
        ("a.csv", 18, _line(_record(TAIL_NUMBER='"'))),
        ("a.csv", 19, _line(_record()) + "\r\r"),
        ("B.CSV", 1, ",".join(reordered)),
        ("B.CSV", 2, _line(_record(YEAR="2016", MONTH="10"), reordered)),
        ("c.csv", 1, HEADER + ",TAXI_OUT"),
        ("c.csv", 2, _line(_record()) + ",7"),
        ("c.csv", 3, _line(_record())),
        ("only_header.csv", 1, HEADER + "\r"),
        ("no_header.csv", 1, _line(_record())),
        ("no_header.csv", 2, _line(_record())),
        ("dup_header.csv", 1, HEADER + ",YEAR"),
        ("dup_header.csv", 2, _line(_record()) + ",1"),
        ("missing_col.csv", 1, ",".join(DELIVERED_COLUMNS[:-1])),
        ("no_line_one.csv", 2, _line(_record())),
        ("blank_end.csv", 1, HEADER),
        ("blank_end.csv", 2, _line(_record())),
        ("blank_end.csv", 3, ""),
    ]
    return rows


@pytest.fixture()
def invented(spark):
    rows = invented_delivery()
    return rows, spark.createDataFrame(rows, "file_name string, line_no int, line string")


def test_landing_matches_reference_on_invented_lines(invented):
    rows, lines = invented
    acc, rej, aud = reference_landing(rows)
    landing = parse_deliveries(lines)
    assert _rows(landing.accepted()) == sorted(acc, key=repr)
    assert _rows(landing.rejects()) == sorted(rej, key=repr)
    assert _rows(landing.audit()) == sorted(aud, key=repr)


def test_fields_bind_by_header_name(invented):
    _, lines = invented
    got = parse_deliveries(lines).accepted().where("file_name = 'B.CSV'").collect()
    assert [(r.YEAR, r.MONTH, r.AIRLINE) for r in got] == [(2016, 10, "X3")]


def test_text_keeps_spaces_and_empty_is_null(invented):
    _, lines = invented
    got = {r.line_no: r for r in parse_deliveries(lines).accepted()
           .where("file_name = 'a.csv'").collect()}
    assert got[3].AIRLINE == " C1 " and got[3].DEPARTURE_DELAY == -5
    assert got[2].CANCELLATION_REASON is None
    assert got[16].CANCELLATION_REASON == "B "
    assert got[11].DISTANCE == -2147483648


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_landing_matches_reference_on_deliveries(spark, data):
    pdf = pd.read_parquet(f"{folder(data)}/flight_files.parquet")
    rows = list(pdf[["file_name", "line_no", "line"]].itertuples(index=False, name=None))
    acc, rej, aud = reference_landing(rows)
    lines = spark.read.parquet(f"{folder(data)}/flight_files.parquet")
    landing = parse_deliveries(lines)
    assert _rows(landing.accepted()) == sorted(acc, key=repr)
    assert _rows(landing.rejects()) == sorted(rej, key=repr)
    assert _rows(landing.audit()) == sorted(aud, key=repr)


def test_audit_law_accepted_plus_rejected_is_records(spark):
    lines = spark.read.parquet(f"{folder('sf0.01')}/flight_files.parquet")
    bad = parse_deliveries(lines).audit().where("accepted + rejected != records").count()
    assert bad == 0
