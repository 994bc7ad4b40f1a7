"""Lifecycle helpers not covered by a report: orphan notification bodies and dead letters."""

import datetime as dt
import json

from tidewater.operators import lifecycle
from tidewater.schema import ATTEMPTS_SCHEMA


def test_orphan_messages_round_trip(spark):
    listing = spark.createDataFrame(
        [("ship-01/ship-01_gps_20250630T000000Z_0a1b2c3d.json", 123),
         ("ship-02/ship-02_sonar_20250630T000000Z_ffffffff.json", 5),
         ("ship-03/odd key with space.json", 0)],
        "file_key string, size bigint",
    )
    registry = spark.createDataFrame([("ship-03/odd key with space.json",)], "file_key string")
    bodies = {r["file_key"]: json.loads(r["body"]) for r in lifecycle.orphan_messages(
        lifecycle.reconcile_orphans(listing, registry), "2025-06-30 12:00:00").collect()}
    assert {b.pop("timestamp") for b in bodies.values()} == {"2025-06-30T12:00:00.000000Z"}
    assert bodies == {
        "ship-01/ship-01_gps_20250630T000000Z_0a1b2c3d.json": {
            "file_key": "ship-01/ship-01_gps_20250630T000000Z_0a1b2c3d.json",
            "source_id": "ship-01", "measurement": "gps", "size": 123},
        "ship-02/ship-02_sonar_20250630T000000Z_ffffffff.json": {
            "file_key": "ship-02/ship-02_sonar_20250630T000000Z_ffffffff.json",
            "source_id": "ship-02", "measurement": "gps", "size": 5},
    }


def test_dead_letters_carry_error_and_count(spark):
    t = dt.datetime(2025, 6, 30)
    # made-up attempt log: one file failing four times, the last hand-off working
    rows = [(i, 7, "k", c, False, f"boom {i}", True, t + dt.timedelta(minutes=i)) for i, c in enumerate([None, 1, 2, 3])]
    rows.append(rows[-1])  # the same log line twice
    rows.append((9, 8, "j", 3, False, "lost", False, t))  # hand-off failed: requeued, not dead
    attempts = spark.createDataFrame(rows, ATTEMPTS_SCHEMA)
    routed = lifecycle.route_attempts(attempts)
    actions = {r["attempt_id"]: (r["action"], r["next_retry_count"]) for r in routed.collect()}
    assert actions == {0: ("retry", 1), 1: ("retry", 2), 2: ("retry", 3), 3: ("dead_letter", None), 9: ("requeue", 3)}
    dead = [tuple(r) for r in lifecycle.dead_letters(routed, attempts).collect()]
    assert dead == [(3, 7, "k", "boom 3", 3)]
