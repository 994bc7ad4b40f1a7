"""Nearest ships against a comparison of all with all, on made-up fleets."""

import datetime as dt
import math
import random

import pytest

from tidewater.plans import proximity
from tidewater.schema import MEASUREMENTS_SCHEMA

HOUR = dt.datetime(2025, 6, 1, 10)


def _row(ship, lat, lon, minute=0, hour=0):
    at = HOUR + dt.timedelta(hours=hour, minutes=minute)
    return ("f", "gps", ship, at, None, lat, lon, None, at)


def _table(spark, rows):
    order = ["file_key", "measurement", "source_id", "event_ts", "date", "latitude", "longitude", "speed_knots", "recorded_at"]
    at = [order.index(f.name) for f in MEASUREMENTS_SCHEMA]
    return spark.createDataFrame([tuple(r[i] for i in at) for r in rows], MEASUREMENTS_SCHEMA)


def _chord(a, b):
    points = [(math.cos(p) * math.cos(t), math.cos(p) * math.sin(t), math.sin(p)) for p, t in (map(math.radians, x) for x in (a, b))]
    return math.dist(*points)


def test_crowded_harbours_and_lonely_ships(spark):
    choice = random.Random(4)
    places = {f"h{i:03}": (51.9 + choice.gauss(0, 0.01), 4.1 + choice.gauss(0, 0.01)) for i in range(150)}
    places |= {f"o{i:03}": (math.degrees(math.asin(choice.uniform(-1, 1))), choice.uniform(-180, 180)) for i in range(80)}
    places |= {f"d{i:03}": (choice.uniform(-1, 1), choice.choice([-1, 1]) * choice.uniform(179.5, 180)) for i in range(20)}
    places |= {f"p{i:03}": (choice.uniform(89.5, 90), choice.uniform(-180, 180)) for i in range(20)}
    got = proximity.nearest_ships(_table(spark, [_row(s, *p) for s, p in places.items()])).collect()
    assert len(got) == len(places)
    for r in got:
        nearest = min((s for s in places if s != r.ship), key=lambda s: _chord(places[s], places[r.ship]))
        assert r.nearest_ship == nearest
        chord = _chord(places[nearest], places[r.ship])
        assert r.distance_nm == pytest.approx(2 * 3440.065 * math.asin(chord / 2), rel=1e-6, abs=1e-6)


def test_names_ties_faults_and_hours(spark):
    rows = [_row(" A ", 10.0, 20.0, 1), _row("a", 11.0, 20.0, 5), _row("b", 11.0, 20.0), _row("c", 11.0, 20.0), _row("d", 12.0, 20.0)]
    rows += [_row("e", 0.0, 0.0), _row("f", 91.0, 0.0), _row("g", None, 1.0), _row("h", float("nan"), 1.0)]
    rows += [_row("alone", 1.0, 1.0, hour=1), _row("east", 5.0, 180.0, hour=2), _row("west", 5.0, -180.0, hour=2)]
    rows += [_row("n1", 90.0, 10.0, hour=3), _row("n2", 90.0, -70.0, hour=3)]
    got = {r.ship: (r.nearest_ship, r.distance_nm) for r in proximity.nearest_ships(_table(spark, rows)).collect()}
    degree = pytest.approx(2 * math.pi * 3440.065 / 360)
    assert got == {
        "a": ("b", 0.0), "b": ("a", 0.0), "c": ("a", 0.0), "d": ("a", degree), "alone": (None, None),
        "east": ("west", 0.0), "west": ("east", 0.0), "n1": ("n2", 0.0), "n2": ("n1", 0.0),
    }
    assert proximity.nearest_ships(_table(spark, [])).count() == 0


def test_only_the_last_readings_of_an_hour_are_sorted(spark, capsys):
    proximity.hourly_places(_table(spark, [_row("a", 1.0, 2.0), _row("a", 3.0, 4.0, minute=5)])).explain()
    plan = capsys.readouterr().out
    # the plan lists a step before its inputs
    assert -1 < plan.index("SortAggregate") < plan.index("LeftSemi")
