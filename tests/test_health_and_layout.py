"""Queries without a SQL statement, checked by brute force, tolerance, round trip or layout."""

import datetime as dt
import glob
import math
import os

import duckdb
import numpy as np
import pyarrow.parquet as pq

from tidewater import jobs
from tidewater.operators.quantiles import exact_quantiles, value_histogram
from tidewater.plans import audit, health, metrics
from tidewater.schema import MEASUREMENTS_SCHEMA


def _duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    con.execute(f"CREATE VIEW measurements AS SELECT * FROM '{folder}/measurements.parquet'")
    return con


def test_exact_quantiles_with_a_hot_group(spark):
    # made-up values: one group holds almost all rows
    rng = np.random.default_rng(7)
    hot = rng.integers(0, 5000, 30000)
    rows = [("hot", int(v)) for v in hot] + [("cold", int(v)) for v in rng.integers(-50, 50, 101)] + [("one", 9)]
    df = spark.createDataFrame(rows, "g string, v long")
    got = {
        r["g"]: r
        for r in exact_quantiles(value_histogram(df, "v", ["g"]), {"p50": 0.5, "p99": 0.99}, ["g"]).collect()
    }
    for g in ("hot", "cold", "one"):
        values = np.array([v for k, v in rows if k == g])
        assert got[g]["rows"] == len(values)
        assert math.isclose(got[g]["p50"], np.percentile(values, 50), rel_tol=1e-12, abs_tol=1e-9)
        assert math.isclose(got[g]["p99"], np.percentile(values, 99), rel_tol=1e-12, abs_tol=1e-9)


def test_speed_histogram_bins(spark, sf001):
    con = _duck(sf001)
    means = [r[0] for r in con.execute(
        "SELECT avg(speed_knots) FROM measurements GROUP BY source_id HAVING avg(speed_knots) IS NOT NULL"
    ).fetchall()]
    lo, hi = min(means), max(means)
    width = metrics.round_bin_width(lo, hi, 30)
    assert (hi - lo) / width <= 30
    smaller = [m * 10.0**e for e in range(-6, 6) for m in (1, 2, 5) if m * 10.0**e < width]
    assert all((hi - lo) / w > 30 for w in smaller)
    want = {}
    for x in means:
        start = math.floor(x / width) * width
        want[round(start, 9)] = want.get(round(start, 9), 0) + 1
    got = {round(r["bin_start"], 9): r["ships"] for r in jobs.speed_histogram(spark, sf001).collect()}
    assert got == want
    assert metrics.round_bin_width(3.0, 3.0) == 1.0


def test_approximate_counts_within_bounds(spark, odd):
    con = _duck(odd)
    exact = dict(con.execute(
        "SELECT date, count(DISTINCT source_id) FROM measurements WHERE date IS NOT NULL GROUP BY 1").fetchall())
    got = {r["date"]: r["approx_ships"] for r in jobs.approx_active_ships_per_day(spark, odd).collect()}
    assert got.keys() == exact.keys()
    assert all(abs(got[d] - exact[d]) <= 0.05 * exact[d] for d in exact)

    exact_files = dict(con.execute(
        "SELECT CAST(recorded_at AS DATE), count(DISTINCT file_key) FROM measurements GROUP BY 1").fetchall())
    got_files = {r["load_date"]: r["approx_files"] for r in jobs.approx_distinct_files_per_day(spark, odd).collect()}
    assert got_files.keys() == exact_files.keys()
    assert all(abs(got_files[d] - exact_files[d]) <= 0.05 * exact_files[d] for d in exact_files)


def test_approximate_lag_quantiles_rank_error(spark, odd):
    con = _duck(odd)
    lags = {}
    for ship, lag in con.execute(
        "SELECT source_id, date_diff('second', event_ts, recorded_at) FROM measurements WHERE event_ts IS NOT NULL"
    ).fetchall():
        lags.setdefault(ship, []).append(lag)
    for r in jobs.approx_lag_quantiles(spark, odd).collect():
        values = sorted(lags[r["source_id"]])
        n = len(values)
        assert r["rows"] == n
        for q, col in ((0.5, "p50_s"), (0.9, "p90_s"), (0.99, "p99_s")):
            ranks = [i for i, v in enumerate(values, start=1) if v == r[col]]
            assert ranks, (r["source_id"], col)
            target = q * n
            assert min(abs(k - target) for k in ranks) <= max(1, 0.01 * n)


def test_silence_gaps_across_day_boundaries(spark):
    # made-up readings of two ships around midnight
    t0 = dt.datetime(2025, 6, 1, 22, 0)
    times = [t0, t0 + dt.timedelta(minutes=30), t0 + dt.timedelta(hours=3),  # gap crossing midnight
             t0 + dt.timedelta(hours=3), t0 + dt.timedelta(hours=30), t0 + dt.timedelta(hours=31)]
    rows = [("f", "gps", "s1", t, None, None, None, None, t) for t in times]
    rows += [("f", "gps", "s2", t0, None, None, None, None, t0), ("f", "gps", "s2", None, None, None, None, None, t0)]
    m = spark.createDataFrame(rows, MEASUREMENTS_SCHEMA)
    got = sorted((r["source_id"], r["gap_start"], r["gap_end"], r["gap_s"]) for r in health.ship_silence_gaps(m).collect())
    assert got == [
        ("s1", t0 + dt.timedelta(minutes=30), t0 + dt.timedelta(hours=3), 9000),
        ("s1", t0 + dt.timedelta(hours=3), t0 + dt.timedelta(hours=30), 97200),
    ]


def test_clustering_merges_small_files(spark, sf001, scratch_dir):
    m = jobs.scan_measurements(spark, sf001)
    m.repartition(20).write.parquet(f"{scratch_dir}/many/measurements.parquet")
    merged = jobs.write_clustered_measurements(spark, f"{scratch_dir}/many")
    assert len(merged.inputFiles()) == 1
    assert merged.exceptAll(m).isEmpty() and m.exceptAll(merged).isEmpty()


def test_audits_pass_and_fail(spark, sf001, scratch_dir):
    empty = spark.createDataFrame([], MEASUREMENTS_SCHEMA)
    lat = audit.audit_latency(empty, "2025-06-30 12:00:00").first()
    assert (lat["recent_rows"], lat["p99_s"], lat["avg_s"], lat["passed"]) == (0, 0.0, 0.0, True)
    assert audit.audit_concurrency(empty).first()["passed"] is False
    assert audit.audit_volume(empty).first()["passed"] is False

    sizes = jobs.audit_file_sizes(spark, sf001).first()
    size = os.path.getsize(f"{sf001}/measurements.parquet")
    assert (sizes["num_files"], sizes["total_bytes"]) == (1, size)
    assert sizes["avg_kb"] == round(size / 1024, 1) and sizes["passed"]
    none = audit.audit_file_sizes(spark, scratch_dir).first()
    assert (none["num_files"], none["avg_kb"], none["passed"]) == (0, 0.0, False)

    schema = audit.audit_schema(spark, ["file_key", "measurement", "extra_col", "event_ts"]).first()
    assert schema["extra"] == ["extra_col"]
    assert schema["missing"] == sorted(["date", "latitude", "longitude", "recorded_at", "source_id", "speed_knots"])
    assert not schema["passed"]
    assert jobs.audit_schema(spark, sf001).first()["passed"]

    report = {r["check"]: r for r in jobs.audit_report(spark, sf001).collect()}
    assert set(report) == {"latency", "concurrency", "volume", "completeness", "file_sizes", "schema"}
    assert {r["n_passed"] for r in report.values()} == {sum(r["passed"] for r in report.values())}
    assert report["volume"]["passed"] == jobs.audit_volume(spark, sf001).first()["passed"]


def test_kpi_comparison_with_an_empty_previous_period(spark, sf001):
    m = jobs.scan_measurements(spark, sf001)
    out = {r["measure"]: r for r in metrics.kpi_comparison(m, as_of="2025-06-08 00:00:00", days=7).collect()}
    assert len(out) == 10
    con = _duck(sf001)
    rows, files = con.execute(
        "SELECT count(*), count(DISTINCT file_key) FROM measurements "
        "WHERE event_ts >= TIMESTAMPTZ '2025-06-01 00:00:00+00' AND event_ts < TIMESTAMPTZ '2025-06-08 00:00:00+00'"
    ).fetchone()
    assert out["total_rows"]["current"] == rows and out["distinct_files"]["current"] == files
    for name in ("total_rows", "distinct_files", "distinct_sources"):
        assert out[name]["previous"] == 0.0 and out[name]["percent_change"] is None
    assert out["avg_speed_knots"]["previous"] is None and out["avg_speed_knots"]["delta"] is None


def test_daily_distance_across_hours_and_copies(spark):
    # made-up track: one ship sailing due north 0.01 degree per minute over midnight,
    # each reading stored twice, plus a jump of 5 degrees in one minute
    t0 = dt.datetime(2025, 6, 1, 23, 50)
    track = [(t0 + dt.timedelta(minutes=i), 10.0 + 0.01 * i) for i in range(20)]
    track.append((t0 + dt.timedelta(minutes=20), 15.2))
    rows = [("f", "gps", "s", t, None, lat, 30.0, 5.0, t) for t, lat in track for _ in range(2)]
    got = {r["day"].date(): r for r in health.ship_daily_distance(spark.createDataFrame(rows, MEASUREMENTS_SCHEMA)).collect()}
    nm_per_leg = 2 * health.EARTH_RADIUS_NM * math.asin(math.sin(math.radians(0.01) / 2))
    first, second = got[dt.date(2025, 6, 1)], got[dt.date(2025, 6, 2)]
    assert (first["legs"], second["legs"]) == (9, 11)
    assert math.isclose(first["distance_nm"], round(9 * nm_per_leg, 3), abs_tol=2e-3)
    assert (first["jumps"], second["jumps"]) == (0, 1)
    assert math.isclose(first["max_implied_knots"], round(nm_per_leg * 60, 2), abs_tol=0.02)


def test_dashboard_variants(spark, sf001):
    m = jobs.scan_measurements(spark, sf001)
    volume = metrics.daily_volume(m, with_speed=False)
    assert volume.columns == ["day", "rows"]
    full = metrics.speed_histogram(m)
    capped = metrics.speed_histogram(m, limit=2).collect()
    assert [tuple(r) for r in capped] == [tuple(r) for r in full.collect()[:2]]
    assert metrics.top_sources(m, k=10, with_speed=False).columns == ["source_id", "records"]
