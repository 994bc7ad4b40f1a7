"""Outages and overlapping uploads on small invented logs whose results are plain to see."""

import datetime as dt

from tidewater.plans import faults
from tidewater.schema import MEASUREMENTS_SCHEMA

START = dt.datetime(2025, 6, 1, 10, 50)


def _minutes(n):
    return START + dt.timedelta(minutes=n)


def test_a_run_of_late_messages_goes_on_over_the_hour_and_ends_with_the_next_in_time(spark):
    # made up: (minute published, minutes until acknowledged); messages 2 to 4 are late
    log = {1: (0, 5), 2: (1, 16), 3: (15, None), 4: (80, 15.1), 5: (81, 15), 6: (90, None)}
    messages = [(i, _minutes(at), '{"source_id": "s"}') for i, (at, _) in log.items()]
    messages += [(7, _minutes(0), '{"source_id": 5}'), (8, _minutes(1), '{"source_id": "s"'), (9, _minutes(500), "{}")]
    attempts = [(i, _minutes(at + wait), True) for i, (at, wait) in log.items() if wait] + [(3, _minutes(16), False)]
    attempts += attempts  # repeated log lines change nothing
    out = faults.ingest_outages(
        spark.createDataFrame(messages, "message_id long, published_at timestamp, body string"),
        spark.createDataFrame(attempts, "message_id long, attempted_at timestamp, succeeded boolean"),
        _minutes(100),
    )
    assert sorted(map(tuple, out.collect()), key=lambda r: r[1]) == [
        ("s", 2, _minutes(1), _minutes(80), 3, 2, _minutes(81)),
        ("s", 6, _minutes(90), _minutes(90), 1, 0, None),
        (None, 7, _minutes(0), _minutes(1), 2, 0, None),
    ]


def test_files_overlap_in_distinct_readings(spark):
    def row(key, minute, loaded, lat=1.0):
        return (key, "gps", "s", _minutes(minute) if minute is not None else None, None, lat, 2.0, None, _minutes(loaded))

    rows = [row("b", 1, 5), row("b", 1, 5), row("b", 2, 5), row("b", 3, 5), row("a", 1, 9), row("a", 2, 9), row("a", 2, 9, 1.5)]
    rows += [row("c", 1, 9), row("a", None, 0), row("d", None, 0), row(None, 1, 0)]
    out = faults.overlapping_uploads(spark.createDataFrame(rows, MEASUREMENTS_SCHEMA))
    assert sorted(map(tuple, out.collect())) == [("a", "c", 1, 3, 1), ("b", "a", 2, 3, 3), ("b", "c", 1, 3, 1)]
