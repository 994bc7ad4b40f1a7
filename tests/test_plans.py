"""Plan checks: filters reach the Parquet scan, top-k stays a bounded sort, no Python runs."""

import contextlib
import io

import pytest
from pyspark.sql import functions as F

from tidewater import jobs
from tidewater.plans import metrics


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas")

REPORTS = [
    "total_records", "records_today", "records_per_hour", "records_per_day", "active_ships_today",
    "active_ships_per_day", "top_ships", "ship_positions", "latest_rows", "rows_per_ship", "lag_per_ship",
    "explore_measures", "slice_measurements", "fleet_summary", "measure_sums", "kpi_comparison",
    "kpi_sparkline", "daily_volume", "daily_speed_stats", "top_sources", "top_measurements", "top_files",
    "speed_by_measurement", "ranked_sources", "grouped_table", "fleet_health_daily",
    "duplicate_readings_report", "ship_silence_gaps", "approx_active_ships_per_day",
    "approx_distinct_files_per_day", "approx_lag_quantiles", "audit_latency", "audit_concurrency",
    "audit_volume", "audit_completeness", "classify_landing_files", "filter_valid_records",
    "flatten_records", "parse_landing_records", "parse_notifications", "reconcile_orphans",
    "route_attempts", "message_outcomes", "landing_backlog_by_ship", "reading_quality_by_ship",
    "ship_daily_distance", "speed_histogram", "plan_output_partitions", "skip_processed_files",
]


@pytest.mark.parametrize("name", REPORTS)
def test_no_python_in_plans(spark, sf0001, name):
    plan = _plan(getattr(jobs, name)(spark, sf0001))
    assert not [n for n in PYTHON_NODES if n in plan]


@pytest.mark.parametrize(
    "name, pushed",
    [
        ("records_today", "EqualTo(date,2025-06-30)"),
        ("records_per_day", "GreaterThanOrEqual(date,2025-06-10)"),
        ("top_ships", "GreaterThanOrEqual(date,2025-06-10)"),
        ("records_per_hour", "GreaterThanOrEqual(event_ts,2025-06-29 12:00:00"),
        ("audit_latency", "GreaterThanOrEqual(event_ts,2025-06-30 11:40:00"),
        ("slice_measurements", "LessThan(event_ts,2025-06-20 00:00:00"),
        ("kpi_comparison", "GreaterThanOrEqual(event_ts,2025-06-15 00:00:00"),
    ],
)
def test_filters_reach_the_scan(spark, sf0001, name, pushed):
    assert pushed in _plan(getattr(jobs, name)(spark, sf0001))


@pytest.mark.parametrize("name", ["top_ships", "top_sources", "top_files", "latest_rows", "grouped_table"])
def test_top_k_is_a_bounded_sort(spark, sf0001, name):
    assert "TakeOrderedAndProject" in _plan(getattr(jobs, name)(spark, sf0001))


def test_scans_read_only_needed_columns(spark, sf0001):
    plan = _plan(jobs.top_ships(spark, sf0001))
    assert "ReadSchema: struct<source_id:string,date:date>" in plan


def test_explore_takes_any_measure_grain_and_slice(spark, sf0001):
    m = jobs.scan_measurements(spark, sf0001)
    sliced = metrics.slice_measurements(m, dates=["2025-06-29", "2025-06-30"], measurements=["gps"])
    out = metrics.explore(
        sliced,
        ["source_id"],
        ["total_rows", "distinct_sources", ("fastest_gps", F.max("speed_knots"))],
        grain="hour",
        order_by=["source_id", "hour"],
    )
    rows = out.collect()
    assert out.columns == ["source_id", "hour", "total_rows", "distinct_sources", "fastest_gps"]
    assert all(r["distinct_sources"] == 1 for r in rows)
    assert sum(r["total_rows"] for r in rows) == sliced.count()
    assert {r["hour"].date().isoformat() for r in rows if r["hour"]} <= {"2025-06-29", "2025-06-30", "2025-06-28", "2025-07-01"}
