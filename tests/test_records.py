"""Validation and flattening of landing files against the plain-Python statement of the rules."""

import collections
import datetime as dt
import json
import os

import duckdb
import pytest
from pyspark.sql import functions as F

from tests import brute
from tidewater.operators.records import (
    classify_files,
    filter_valid_records,
    flatten_records,
    parse_records,
    profile_fields,
)
from tidewater.schema import LANDING_SCHEMA
from tidewater.sources.landing import landing_table, read_landing

LOAD = dt.datetime(2025, 7, 1)


def _listing(folder):
    con = duckdb.connect()
    return con.execute(
        f"SELECT file_key, content FROM '{folder}/landing_files.parquet'"
    ).fetchall()


@pytest.mark.parametrize("which", ["odd", "sf001"])
def test_verdicts_match_rules(spark, request, which):
    folder = request.getfixturevalue(which)
    rows = classify_files(landing_table(spark, f"{folder}/landing_files.parquet")).collect()
    listing = _listing(folder)
    assert len(rows) == len(listing)  # every listed file gets exactly one status
    got = {r["file_key"]: (r["status"], r["records"], r["valid"]) for r in rows}
    want = {k: brute.verdict(bytes(c)) for k, c in listing}
    assert got == want


def test_flatten_matches_rules(spark, odd):
    rows = flatten_records(landing_table(spark, f"{odd}/landing_files.parquet"), LOAD).collect()
    got = sorted((tuple(r) for r in rows), key=repr)
    want = sorted((t for k, c in _listing(odd) for t in brute.readings(k, bytes(c), LOAD)), key=repr)
    assert len(got) == len(want)
    assert got == want


def _files(spark, bodies):
    rows = [(k, len(b), dt.datetime(2025, 6, 30), b) for k, b in bodies.items()]
    return spark.createDataFrame(rows, LANDING_SCHEMA)


# Made-up landing bodies, one per edge case of the validation rules.
GOOD = b'{"source_id": "ship-01", "measurement": "gps", "timestamp": "2025-06-30T10:00:00Z", "values": {"lat": 1.5, "lon": 2.5, "speed_knots": 3.0}}'
CASES = {
    "a/array.json": b"[" + GOOD + b"," + GOOD + b"]",
    "a/lone.json": GOOD + b"\n",
    "a/ndjson.json": GOOD + b"\n" + GOOD + b"\n",
    "a/truncated.json": b"[" + GOOD + b",",
    "a/empty_array.json": b"[]",
    "a/zero.json": b"",
    "a/html.json": b"<html><body>502</body></html>",
    "a/bytes.json": bytes(range(200, 256)),
    "a/other_schema.json": b'[{"device": "buoy", "reading": 1.0}]',
    "a/all_null_source.json": b'[{"source_id": null, "measurement": "gps", "timestamp": "t", "values": {"lat": 1}}]',
    "a/no_lat.json": b'[{"source_id": "s", "measurement": "gps", "timestamp": "2025-06-30T10:00:00Z", "values": {"lon": 1}}]',
    "a/values_text.json": b'[{"source_id": "s", "measurement": "gps", "timestamp": "2025-06-30T10:00:00Z", "values": "1,2,3"}]',
    "a/mixed.json": b'[{"source_id": "s", "measurement": "GPS", "timestamp": "2025-06-29T23:30:00-05:00", "values": {"lat": "north", "lon": 4, "speed_knots": null}, "note": "\xc3\x86r\xc3\xb8"},'
    b' {"source_id": "s ", "measurement": "gps", "timestamp": "06/29/2025 12:00", "values": {"lat": 2.0, "lon": 1.0, "speed_knots": 0.5}},'
    b' {"measurement": "gps", "timestamp": "2025-06-30T10:00:00.250Z", "values": {"lat": 2.0}}]',
    "a/key with space.json": b"[" + GOOD + b"]",
    "a/two_arrays.json": b"[" + GOOD + b"]\n[" + GOOD + b"]",
    "a/trailing.json": b"[" + GOOD + b"] trailing bytes",
    "a/array_of_numbers.json": b"[1, 2, null]",
    "a/null.json": b"null",
    "a/text_of_object.json": json.dumps(GOOD.decode()).encode(),
    "a/texts_of_objects.json": json.dumps([GOOD.decode(), " " + GOOD.decode(), "null", None, "abc", [1, "x"], True, 1.5]).encode(),
    "a/escaped_text_of_object.json": b'["\\u007b\\"source_id\\": 1}"]',
    "a/name_twice.json": b'[{"source_id": 1, "source_id": 2}]',
}


def test_made_up_edge_cases(spark):
    files = _files(spark, CASES)
    got = {r["file_key"]: (r["status"], r["records"], r["valid"]) for r in classify_files(files).collect()}
    assert got == {k: brute.verdict(v) for k, v in CASES.items()}
    assert got["a/lone.json"] == ("ok", 1, 1)
    assert got["a/ndjson.json"][0] == "unreadable"
    assert got["a/zero.json"] == ("unreadable", 0, 0)
    assert got["a/empty_array.json"] == ("schema_mismatch", 0, 0)
    assert got["a/no_lat.json"][0] == "failed"
    assert got["a/values_text.json"][0] == "failed"
    assert got["a/mixed.json"] == ("ok", 3, 2)
    assert got["a/two_arrays.json"][0] == "unreadable"
    assert got["a/trailing.json"][0] == "unreadable"
    assert got["a/array_of_numbers.json"] == ("schema_mismatch", 3, 0)

    rows = {(r["source_id"], r["event_ts"]): r for r in flatten_records(files, LOAD).collect()}
    offset = rows[("s", dt.datetime(2025, 6, 30, 4, 30))]
    assert offset["date"] == dt.date(2025, 6, 29)  # the date as written, not the UTC date
    assert offset["latitude"] is None and offset["longitude"] == 4.0 and offset["speed_knots"] is None
    assert offset["measurement"] == "GPS"
    unparsed = rows[("s ", None)]
    assert unparsed["date"] is None and unparsed["latitude"] == 2.0
    spaced = [r for r in flatten_records(files, LOAD).collect() if r["file_key"] == "a/key with space.json"]
    assert len(spaced) == 1
    array_rows = [r for r in flatten_records(files, LOAD).collect() if r["file_key"] == "a/array.json"]
    assert len(array_rows) == 2  # a record repeated in one file stays twice


def test_parse_records_positions(spark):
    files = _files(spark, CASES)
    got = parse_records(files).groupBy("file_key").agg(F.count("*").alias("n"), F.max("position").alias("last"))
    got = {r["file_key"]: (r["n"], r["last"]) for r in got.collect()}
    assert got["a/array.json"] == (2, 1)
    assert got["a/lone.json"] == (1, 0)
    assert "a/ndjson.json" not in got and "a/empty_array.json" not in got and "a/zero.json" not in got


def test_parse_records_keep_every_value_and_type(spark):
    rows = parse_records(_files(spark, CASES)).collect()
    got = {(r["file_key"], r["position"]): json.loads(r["record"]) for r in rows}
    assert got == {(k, i): record for k, body in CASES.items() for i, record in enumerate(brute.records_of(body) or [])}


def plain_profile(listing):
    """(measurement, field, type) -> [records, files, first, last]; and records per measurement."""
    kinds = {dict: "object", list: "array", str: "string", bool: "boolean", int: "number", float: "number", type(None): "null"}
    found, totals = {}, collections.Counter()
    for key, body, at in listing:
        for record in brute.records_of(body) or []:
            if not isinstance(record, dict):
                continue
            name = record.get("measurement")
            name = name if isinstance(name, str) else None
            totals[name] += 1
            values = record.get("values")
            fields = {(f, kinds[type(v)]) for f, v in record.items()}
            fields |= {("values." + f, kinds[type(v)]) for f, v in values.items()} if isinstance(values, dict) else set()
            for field in fields:
                entry = found.setdefault((name, *field), [0, set(), []])
                entry[0] += 1
                entry[1].add(key)
                entry[2].append(at)
    return {k: (n, totals[k[0]], len(files), min(at), max(at)) for k, (n, files, at) in found.items()}


def test_field_profile(spark, odd):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    listing = [(k, bytes(c), t.replace(tzinfo=None)) for k, c, t in con.execute(
        f"SELECT file_key, content, modified_at FROM '{odd}/landing_files.parquet'").fetchall()]
    made_up = _files(spark, CASES)
    at = dt.datetime(2025, 6, 30)
    for files, rows in ((landing_table(spark, f"{odd}/landing_files.parquet"), listing), (made_up, [(k, b, at) for k, b in CASES.items()])):
        profile = profile_fields(files)
        assert "Python" not in profile._jdf.queryExecution().toString() and "MapInArrow" not in profile._jdf.queryExecution().toString()
        got = {tuple(r)[:3]: tuple(r)[3:] for r in profile.collect()}
        assert got == plain_profile(rows)


# Made-up damaged bodies: how many records are complete, and how many bytes follow the last.
DAMAGED = {
    b"[" + GOOD + b", " + GOOD[:50]: (1, 52),
    GOOD + b"\n" + GOOD + b"\n": (2, 1),
    GOOD + b" , \t" + GOOD: (2, 0),
    GOOD + GOOD: (1, len(GOOD)),
    GOOD + b",," + GOOD: (1, 2 + len(GOOD)),
    b"[" + GOOD + b"]\n[" + GOOD + b"]": (1, 4 + len(GOOD)),
    b" , " + GOOD: (0, 3 + len(GOOD)),
    b"": (0, 0),
    b"<html>": (0, 6),
    '{"a": "é漢"}\n{"b": 1}'.encode() + b" \xff {}": (2, 5),
    b'{"a": "\xff"}': (0, 10),
    b'{"a": 1} {"a": NaN}': (1, 11),
    b'{"a": [1, {"b": "}"}]} 5': (1, 2),
}


def test_filter_valid_counts(spark):
    files = _files(spark, CASES)
    got = {r["file_key"]: (r["kept"], r["rejected"]) for r in filter_valid_records(files).collect()}
    want = {}
    for k, v in CASES.items():
        status, n, valid = brute.verdict(v)
        if n > 0:
            want[k] = (valid, n - valid)
    assert got == want


def test_read_landing_folder_keeps_keys(spark, scratch_dir):
    root = os.path.join(scratch_dir, "landing")
    for key, body in CASES.items():
        path = os.path.join(root, key)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "wb") as fh:
            fh.write(body)
    got = {r["file_key"]: r["size"] for r in read_landing(spark, root).collect()}
    assert got == {k: len(v) for k, v in CASES.items()}
    empty = [r for r in read_landing(spark, root).collect() if not r["size"]]
    assert [(r["file_key"], bytes(r["content"])) for r in empty] == [("a/zero.json", b"")]
    for i in range(40):  # so many folders are listed by the executors
        os.makedirs(os.path.join(root, f"ship {i}"))
        for name, body in (("full.json", b"[]"), ("empty.json", b"")):
            with open(os.path.join(root, f"ship {i}", name), "wb") as fh:
                fh.write(body)
    rows = read_landing(spark, root).collect()
    assert len(rows) == len({r["file_key"] for r in rows}) == len(CASES) + 80
    assert sum(not r["size"] for r in rows) == 41
    assert abs(empty[0]["modified_at"].replace(tzinfo=dt.timezone.utc).timestamp() - os.path.getmtime(os.path.join(root, "a/zero.json"))) < 1
