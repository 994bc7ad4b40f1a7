"""Fleet activity cards: counts, daily and hourly activity, leaderboards and lag per ship.

Every function takes the measurements DataFrame (``m``) and returns a lazy DataFrame.
Time windows are lower-bounded only, as on the pipeline-health and ships cards: rows
newer than ``as_of`` still count. ``today`` is the UTC date of ``as_of``, and a window of
``days`` covers ``days + 1`` dates. Filters compare bare columns with literals so they
reach the Parquet scan; leaderboards break ties by their group key.

The ``*_SQL`` constants state the same results in DuckDB SQL over tables named
``measurements`` and ``processed_files``, at the parameters the reports use by default.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions.columns import as_of_ts, lag_seconds, today

AsOf = str | dt.datetime | None


def total_records(m: DataFrame) -> DataFrame:
    """Rows in the table, identical rows and NULLs included."""
    return m.agg(F.count(F.lit(1)).alias("total_records"))


def records_today(m: DataFrame, as_of: AsOf = None) -> DataFrame:
    """Rows whose stored ``date`` is the UTC date of ``as_of``."""
    return m.filter(F.col("date") == today(as_of)).agg(F.count(F.lit(1)).alias("records_today"))


def files_processed(registry: DataFrame) -> DataFrame:
    """Registry rows, a key registered twice counting twice."""
    return registry.agg(F.count(F.lit(1)).alias("files_processed"))


def records_per_hour(m: DataFrame, as_of: AsOf = None, hours: int = 24) -> DataFrame:
    """Rows per UTC event hour since ``as_of - hours``; empty hours are absent."""
    since = as_of_ts(as_of) - F.expr(f"INTERVAL {int(hours)} HOURS")
    return (
        m.filter(F.col("event_ts") >= since)
        .groupBy(F.date_trunc("hour", "event_ts").alias("hour"))
        .agg(F.count(F.lit(1)).alias("records"))
        .orderBy("hour")
    )


def _since_days(as_of: AsOf, days: int):
    return F.col("date") >= F.date_sub(today(as_of), int(days))


def records_per_day(m: DataFrame, as_of: AsOf = None, days: int = 30) -> DataFrame:
    """Rows per stored date over the last ``days`` days (``days + 1`` dates)."""
    return (
        m.filter(_since_days(as_of, days))
        .groupBy("date")
        .agg(F.count(F.lit(1)).alias("records"))
        .orderBy("date")
    )


def active_ships_today(m: DataFrame, as_of: AsOf = None) -> DataFrame:
    """Distinct ships with rows dated today."""
    return m.filter(F.col("date") == today(as_of)).agg(
        F.count_distinct("source_id").alias("active_ships_today")
    )


def active_ships_per_day(m: DataFrame, as_of: AsOf = None, days: int = 30) -> DataFrame:
    """Distinct ships per stored date over the last ``days`` days."""
    return (
        m.filter(_since_days(as_of, days))
        .groupBy("date")
        .agg(F.count_distinct("source_id").alias("active_ships"))
        .orderBy("date")
    )


def top_ships(m: DataFrame, as_of: AsOf = None, days: int = 30, k: int = 20) -> DataFrame:
    """The ``k`` ships with most rows over the last ``days`` days, ties by ship."""
    return (
        m.filter(_since_days(as_of, days))
        .groupBy("source_id")
        .agg(F.count(F.lit(1)).alias("records"))
        .orderBy(F.desc("records"), F.asc("source_id"))
        .limit(k)
    )


def ship_positions(m: DataFrame, as_of: AsOf = None, days: int = 1) -> DataFrame:
    """Per ship active since ``today - days``: last reading time and mean position and speed.

    Titled a position, it is an average of the window's readings, newest ship first.
    """
    return (
        m.filter(_since_days(as_of, days))
        .groupBy("source_id")
        .agg(
            F.max("event_ts").alias("last_seen"),
            F.round(F.avg("latitude"), 4).alias("latitude"),
            F.round(F.avg("longitude"), 4).alias("longitude"),
            F.round(F.avg("speed_knots"), 1).alias("avg_speed_knots"),
        )
        .orderBy(F.desc_nulls_last("last_seen"), F.asc("source_id"))
    )


def latest_rows(m: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` newest rows by event time, ties by the other columns in stored order."""
    rest = [c for c in m.columns if c != "event_ts"]
    return m.orderBy(F.desc_nulls_last("event_ts"), *[F.asc_nulls_first(c) for c in rest]).limit(n)


def rows_per_ship(m: DataFrame) -> DataFrame:
    """Row count and latest reading time per ship."""
    return m.groupBy("source_id").agg(
        F.count(F.lit(1)).alias("rows"), F.max("event_ts").alias("latest")
    )


def lag_per_ship(m: DataFrame) -> DataFrame:
    """Mean and maximum ingestion lag in whole seconds per ship, to 2 places."""
    lag = lag_seconds()
    return m.groupBy("source_id").agg(
        F.round(F.avg(lag), 2).alias("avg_lag_sec"),
        F.round(F.max(lag).cast("double"), 2).alias("max_lag_sec"),
    )


TOTAL_RECORDS_SQL = "SELECT count(*) AS total_records FROM measurements"

RECORDS_TODAY_SQL = (
    "SELECT count(*) AS records_today FROM measurements WHERE date = DATE '2025-06-30'"
)

FILES_PROCESSED_SQL = "SELECT count(*) AS files_processed FROM processed_files"

RECORDS_PER_HOUR_SQL = """
SELECT date_trunc('hour', event_ts) AS hour, count(*) AS records
FROM measurements
WHERE event_ts >= TIMESTAMPTZ '2025-06-30 12:00:00+00' - INTERVAL 24 HOUR
GROUP BY 1 ORDER BY 1
"""

RECORDS_PER_DAY_SQL = """
SELECT date, count(*) AS records FROM measurements
WHERE date >= DATE '2025-07-10' - 30
GROUP BY date ORDER BY date
"""

ACTIVE_SHIPS_TODAY_SQL = """
SELECT count(DISTINCT source_id) AS active_ships_today FROM measurements
WHERE date = DATE '2025-06-30'
"""

ACTIVE_SHIPS_PER_DAY_SQL = """
SELECT date, count(DISTINCT source_id) AS active_ships FROM measurements
WHERE date >= DATE '2025-07-10' - 30
GROUP BY date ORDER BY date
"""

TOP_SHIPS_SQL = """
SELECT source_id, count(*) AS records FROM measurements
WHERE date >= DATE '2025-07-10' - 30
GROUP BY source_id ORDER BY records DESC, source_id LIMIT 20
"""

SHIP_POSITIONS_SQL = """
SELECT source_id, max(event_ts) AS last_seen,
       round(avg(latitude), 4) AS latitude, round(avg(longitude), 4) AS longitude,
       round(avg(speed_knots), 1) AS avg_speed_knots
FROM measurements WHERE date >= DATE '2025-06-30' - 1
GROUP BY source_id ORDER BY last_seen DESC NULLS LAST, source_id
"""

LATEST_ROWS_SQL = """
SELECT * FROM measurements
ORDER BY event_ts DESC NULLS LAST, file_key NULLS FIRST, measurement NULLS FIRST,
         source_id NULLS FIRST, date NULLS FIRST, latitude NULLS FIRST,
         longitude NULLS FIRST, speed_knots NULLS FIRST, recorded_at NULLS FIRST
LIMIT 10
"""

ROWS_PER_SHIP_SQL = """
SELECT source_id, count(*) AS rows, max(event_ts) AS latest FROM measurements GROUP BY source_id
"""

LAG_PER_SHIP_SQL = """
SELECT source_id,
       round(avg(date_diff('second', event_ts, recorded_at)), 2) AS avg_lag_sec,
       round(CAST(max(date_diff('second', event_ts, recorded_at)) AS DOUBLE), 2) AS max_lag_sec
FROM measurements GROUP BY source_id
"""
