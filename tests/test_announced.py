"""Messages and uploads that meet in a stream, whichever comes first, and after a stop."""

import datetime as dt
import json

import pytest

from tests import brute
from tidewater import jobs

NOON = dt.datetime(2025, 6, 1, 12)


def _hours(n):
    return NOON + dt.timedelta(hours=n)


def test_tables_match_the_rules_in_plain_python(spark, odd):
    def read(name):
        return spark.read.parquet(f"{odd}/{name}.parquet")

    registered = {r[0] for r in read("processed_files").collect()}
    published = {}
    for r in read("notifications").collect():
        try:
            body = json.loads(r.body)
        except ValueError:
            continue
        if isinstance(body, dict) and body.get("source_bucket") in (None, "telemetry"):
            published.setdefault(body.get("file_key"), []).append(r.published_at)
    want = []
    for f in read("landing_files").collect():
        near = [p for p in published.get(f.file_key, []) if abs(p - f.modified_at) <= dt.timedelta(days=1)]
        if near:
            waited = max(int(f.modified_at.timestamp()) - int(min(near).timestamp()), 0)
            status = "skipped" if f.file_key in registered else brute.verdict(bytes(f.content))[0]
            want.append((f.file_key, len(near), waited, status))
    got = jobs.ingest_announced_stream(spark, odd)
    assert want and sorted(tuple(r)[:4] for r in got.collect()) == sorted(want)
    added = {r.file_key: r.rows_added for r in got.collect()}
    batch = {r.file_key: r.rows_added for r in jobs.ingest_landing_batch(spark, odd).collect()}
    assert added == {w[0]: batch.get(w[0], 0) for w in want}
