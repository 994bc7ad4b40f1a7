"""Dashboard queries: the metrics view (measures by dimensions), KPIs, series and leaderboards.

A metrics view is a table, a time column, dimensions and named measures
(``tidewater.functions.measures``). ``explore`` groups any measures by any dimensions at
an optional time grain; the dashboard charts are fixed instances of it, followed by the
folding, ranking and binning the charts apply. Everything stays one Spark plan.
"""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions.columns import as_of_ts
from tidewater.functions.measures import DASHBOARD_MEASURES, is_count, measure_columns

AsOf = str | dt.datetime | None


def slice_measurements(
    m: DataFrame,
    start: AsOf = None,
    end: AsOf = None,
    sources: Sequence[str] | None = None,
    measurements: Sequence[str] | None = None,
    dates: Sequence[str | dt.date] | None = None,
    lat_range: tuple[float, float] | None = None,
) -> DataFrame:
    """Filter by ``[start, end)`` on event time, ships, types, dates and a latitude band.

    Each filter is optional; values compare exactly and a NULL in a tested column drops
    the row. All are plain column-versus-literal predicates, pushed to the Parquet scan.
    """
    cond: Column = F.lit(True)
    if start is not None:
        cond = cond & (F.col("event_ts") >= as_of_ts(start))
    if end is not None:
        cond = cond & (F.col("event_ts") < as_of_ts(end))
    if sources is not None:
        cond = cond & F.col("source_id").isin(list(sources))
    if measurements is not None:
        cond = cond & F.col("measurement").isin(list(measurements))
    if dates is not None:
        cond = cond & F.col("date").isin([F.lit(str(d)).cast("date") for d in dates])
    if lat_range is not None:
        cond = cond & F.col("latitude").between(float(lat_range[0]), float(lat_range[1]))
    return m.filter(cond)


_GRAIN_NAMES = {"minute": "minute", "hour": "hour", "day": "day", "week": "week", "month": "month"}


def explore(
    m: DataFrame,
    dimensions: Sequence[str] = (),
    measures: Sequence[str | tuple[str, Column]] = DASHBOARD_MEASURES,
    grain: str | None = None,
    time_column: str = "event_ts",
    order_by: Sequence[Column | str] | None = None,
    limit: int | None = None,
) -> DataFrame:
    """Any measures grouped by any dimensions, optionally at a time grain of ``time_column``.

    The time bucket is named after the grain (``day``, ``hour``...); NULL times form a
    NULL bucket. Custom measures are ``(name, Column)`` pairs.
    """
    keys: list[Column] = [F.col(d) for d in dimensions]
    if grain is not None:
        keys.append(F.date_trunc(grain, F.col(time_column)).alias(_GRAIN_NAMES.get(grain, grain)))
    out = m.groupBy(*keys).agg(*measure_columns(measures, grouped_by=dimensions))
    if order_by is not None:
        out = out.orderBy(*order_by)
    if limit is not None:
        out = out.limit(limit)
    return out


def fleet_summary(m: DataFrame, by: Sequence[str] = ("source_id",)) -> DataFrame:
    """Readings, mean and top speed and distinct ships, by ship (or any dimensions)."""
    unique_ships = (
        F.max(F.col("source_id").isNotNull().cast("bigint"))
        if "source_id" in by
        else F.count_distinct("source_id")
    )
    return m.groupBy(*by).agg(
        F.count(F.lit(1)).alias("total_events"),
        F.avg("speed_knots").alias("avg_speed"),
        F.max("speed_knots").alias("max_speed"),
        unique_ships.alias("unique_ships"),
    )


def measure_sums(m: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Row count and the sums of latitude, longitude and speed."""
    return m.groupBy(*by).agg(
        F.count(F.lit(1)).alias("total_records"),
        F.sum("latitude").alias("latitude_sum"),
        F.sum("longitude").alias("longitude_sum"),
        F.sum("speed_knots").alias("speed_knots_sum"),
    )


def _fold(df: DataFrame, ids: Sequence[str], names: Sequence[str], var: str, value: str) -> DataFrame:
    return df.select(*ids, *[F.col(n).cast("double").alias(n) for n in names]).unpivot(
        list(ids), list(names), var, value
    )


def kpi_comparison(
    m: DataFrame, measures: Sequence[str] = DASHBOARD_MEASURES, as_of: AsOf = None, days: int = 7
) -> DataFrame:
    """Each measure over ``[as_of - days, as_of)`` against the ``days`` before.

    One aggregate grouped by period computes every measure for both periods (distinct
    counts multiply rows once per distinct measure, not once per measure and period);
    the at most two result rows are then folded per measure. A period without rows gives
    0 for counts and NULL for means, min and max. Output per measure: current, previous,
    delta and percent_change (``delta / previous``, NULL when previous is 0 or NULL).
    """
    end = as_of_ts(as_of)
    mid = end - F.expr(f"INTERVAL {int(days)} DAYS")
    start = end - F.expr(f"INTERVAL {2 * int(days)} DAYS")
    window = m.filter((F.col("event_ts") >= start) & (F.col("event_ts") < end))
    period = F.when(F.col("event_ts") >= mid, F.lit("current")).otherwise(F.lit("previous"))
    per_period = window.groupBy(period.alias("period")).agg(*measure_columns(measures))
    folded = _fold(per_period, ["period"], list(measures), "measure", "value")
    both = folded.groupBy("measure").agg(
        F.max(F.when(F.col("period") == "current", F.col("value"))).alias("current"),
        F.max(F.when(F.col("period") == "previous", F.col("value"))).alias("previous"),
    )
    # every measure gets a row, and counts of an empty period are 0
    names = F.inline(
        F.array(*[F.struct(F.lit(n).alias("measure"), F.lit(is_count(n)).alias("_count")) for n in measures])
    )
    catalogue = m.sparkSession.range(1).select(names)
    out = catalogue.join(F.broadcast(both), "measure", "left")

    def filled(c: str):
        return F.when(F.col("_count"), F.coalesce(F.col(c), F.lit(0.0))).otherwise(F.col(c))

    current, previous = filled("current"), filled("previous")
    delta = current - previous
    return out.select(
        "measure",
        current.alias("current"),
        previous.alias("previous"),
        delta.alias("delta"),
        F.when(previous != 0, delta / previous).alias("percent_change"),
    )


def kpi_sparkline(
    m: DataFrame,
    measures: Sequence[str] = DASHBOARD_MEASURES,
    as_of: AsOf = None,
    days: int = 7,
    grain: str = "day",
) -> DataFrame:
    """Each measure per time bucket over ``[as_of - days, as_of)``; no gap filling."""
    end = as_of_ts(as_of)
    start = end - F.expr(f"INTERVAL {int(days)} DAYS")
    per_bucket = (
        m.filter((F.col("event_ts") >= start) & (F.col("event_ts") < end))
        .groupBy(F.date_trunc(grain, "event_ts").alias(grain))
        .agg(*measure_columns(measures))
    )
    return _fold(per_bucket, [grain], list(measures), "measure", "value").select(
        "measure", grain, "value"
    )


def _by_day(m: DataFrame) -> DataFrame:
    return m.filter(F.col("event_ts").isNotNull()).withColumn(
        "day", F.date_trunc("day", "event_ts")
    )


def daily_volume(m: DataFrame, limit: int = 500, with_speed: bool = True) -> DataFrame:
    """Rows (and mean speed) per UTC event day, the ``limit`` earliest days."""
    aggs = [F.count(F.lit(1)).alias("rows")]
    if with_speed:
        aggs.append(F.avg("speed_knots").alias("avg_speed"))
    return _by_day(m).groupBy("day").agg(*aggs).orderBy("day").limit(limit)


def daily_speed_stats(m: DataFrame, limit: int = 500) -> DataFrame:
    """Min, mean and max speed per event day, folded to one row per (day, stat)."""
    stats = ["min_speed_knots", "avg_speed_knots", "max_speed_knots"]
    per_day = (
        _by_day(m)
        .groupBy("day")
        .agg(*measure_columns(stats))
        .orderBy("day")
        .limit(limit)
    )
    return _fold(per_day, ["day"], stats, "stat", "speed")


def _leaderboard(m: DataFrame, key: str, k: int, with_speed: bool, nulls_last: bool = False) -> DataFrame:
    aggs = [F.count(F.lit(1)).alias("records")]
    if with_speed:
        aggs.append(F.avg("speed_knots").alias("avg_speed"))
    tie = F.asc_nulls_last(key) if nulls_last else F.asc(key)
    return m.groupBy(key).agg(*aggs).orderBy(F.desc("records"), tie).limit(k)


def top_sources(m: DataFrame, k: int = 20, with_speed: bool = True) -> DataFrame:
    """Ships with most rows, with mean speed."""
    return _leaderboard(m, "source_id", k, with_speed)


def top_measurements(m: DataFrame, k: int = 20, with_speed: bool = True) -> DataFrame:
    """Measurement types with most rows, with mean speed."""
    return _leaderboard(m, "measurement", k, with_speed)


def top_files(m: DataFrame, k: int = 10) -> DataFrame:
    """Files with most rows; rows without a key form one group."""
    return _leaderboard(m, "file_key", k, with_speed=False, nulls_last=True)


def speed_by_measurement(m: DataFrame, k: int = 25) -> DataFrame:
    """The ``k`` types with the highest mean speed, min/mean/max folded to (measurement, stat, speed)."""
    stats = ["min_speed_knots", "avg_speed_knots", "max_speed_knots"]
    top = (
        m.groupBy("measurement")
        .agg(*measure_columns(stats))
        .orderBy(F.desc_nulls_last("avg_speed_knots"), F.asc("measurement"))
        .limit(k)
    )
    return _fold(top, ["measurement"], stats, "stat", "speed")


def ranked_sources(m: DataFrame, k: int = 10) -> DataFrame:
    """Top ships by rows with distinct files and types and a 1-based rank.

    The rank is numbered after the limit, over at most ``k`` rows.
    """
    top = (
        m.groupBy("source_id")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.count_distinct("file_key").alias("distinct_files"),
            F.count_distinct("measurement").alias("distinct_measurements"),
        )
        .orderBy(F.desc("records"), F.asc("source_id"))
        .limit(k)
    )
    order = Window.orderBy(F.desc("records"), F.asc("source_id"))
    return top.withColumn("rank", F.row_number().over(order))


GROUPED_TABLE_KEYS = ("date", "recorded_at", "source_id", "measurement", "file_key")


def grouped_table(m: DataFrame, limit: int = 200) -> DataFrame:
    """Rows, distinct event times and mean speed by (date, load time, ship, type, file)."""
    return (
        m.groupBy(*GROUPED_TABLE_KEYS)
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.count_distinct("event_ts").alias("distinct_event_timestamps"),
            F.avg("speed_knots").alias("avg_speed"),
        )
        .orderBy(*[F.asc_nulls_first(c) for c in GROUPED_TABLE_KEYS])
        .limit(limit)
    )


def round_bin_width(lo: float, hi: float, max_bins: int = 30) -> float:
    """The smallest width of the form 1, 2 or 5 times a power of ten giving at most ``max_bins``
    bins over ``[lo, hi]`` (``(hi - lo) / width <= max_bins``); 1 when ``lo == hi``."""
    span = hi - lo
    if not span > 0:
        return 1.0
    exponent = math.floor(math.log10(span / max_bins)) - 1
    while True:
        for mult in (1, 2, 5):
            width = mult * 10.0**exponent
            if span / width <= max_bins:
                return width
        exponent += 1


def round_bin_width_column(lo: Column, hi: Column, max_bins: int = 30) -> Column:
    """``round_bin_width`` as a column expression over the bounds."""
    span = hi - lo
    base = F.floor(F.log10(span / F.lit(float(max_bins)))) - 1
    candidates = [
        F.lit(float(mult)) * F.pow(F.lit(10.0), base + step) for step in range(3) for mult in (1, 2, 5)
    ]
    width = F.coalesce(*[F.when(span / w <= F.lit(float(max_bins)), w) for w in candidates])
    return F.when(span > 0, width).otherwise(F.lit(1.0))


def speed_histogram(
    m: DataFrame, by: Sequence[str] = ("source_id",), max_bins: int = 30, limit: int | None = None
) -> DataFrame:
    """Histogram of mean speed per group (per ship by default) in round-width bins.

    NULL and NaN means are dropped. The bin width comes from the values' minimum and
    maximum; the one-row bounds are broadcast to every value, and the aggregation feeding
    both sides is the same exchange, so the table is scanned once. Bins are
    ``floor(x / w) * w``. ``limit`` caps the number of bins returned, lowest first.
    """
    values = (
        m.groupBy(*by)
        .agg(F.avg("speed_knots").alias("x"))
        .filter(F.col("x").isNotNull() & ~F.isnan("x"))
    )
    bounds = values.agg(
        round_bin_width_column(F.min("x"), F.max("x"), max_bins).alias("w")
    )
    # attach the single bounds row to every value
    binned = values.join(F.broadcast(bounds), how="cross")
    start = F.floor(F.col("x") / F.col("w")) * F.col("w")
    out = (
        binned.groupBy(start.alias("bin_start"), F.col("w"))
        .agg(F.count(F.lit(1)).alias("ships"))
        .select("bin_start", (F.col("bin_start") + F.col("w")).alias("bin_end"), "ships")
        .orderBy("bin_start")
    )
    return out if limit is None else out.limit(limit)


_TEN_MEASURES_SQL = """
       count(*) AS total_rows, count(DISTINCT file_key) AS distinct_files,
       count(DISTINCT measurement) AS distinct_measurements,
       count(DISTINCT source_id) AS distinct_sources,
       avg(speed_knots) AS avg_speed_knots, min(speed_knots) AS min_speed_knots,
       max(speed_knots) AS max_speed_knots, avg(latitude) AS avg_latitude,
       avg(longitude) AS avg_longitude, count(DISTINCT event_ts) AS distinct_event_timestamps"""

EXPLORE_MEASURES_SQL = f"""
SELECT source_id, measurement, date_trunc('day', event_ts) AS day,{_TEN_MEASURES_SQL}
FROM measurements GROUP BY 1, 2, 3
"""

SLICE_MEASUREMENTS_SQL = """
SELECT * FROM measurements
WHERE event_ts >= TIMESTAMPTZ '2025-06-10 00:00:00+00' AND event_ts < TIMESTAMPTZ '2025-06-20 00:00:00+00'
  AND source_id IN ('ship-00000', 'ship-00001') AND measurement IN ('gps')
  AND latitude BETWEEN -45 AND 45
"""

FLEET_SUMMARY_SQL = """
SELECT source_id, count(*) AS total_events, avg(speed_knots) AS avg_speed,
       max(speed_knots) AS max_speed, count(DISTINCT source_id) AS unique_ships
FROM measurements GROUP BY source_id
"""

MEASURE_SUMS_SQL = """
SELECT count(*) AS total_records, sum(latitude) AS latitude_sum,
       sum(longitude) AS longitude_sum, sum(speed_knots) AS speed_knots_sum
FROM measurements
"""

DAILY_VOLUME_SQL = """
SELECT date_trunc('day', event_ts) AS day, count(*) AS rows, avg(speed_knots) AS avg_speed
FROM measurements WHERE event_ts IS NOT NULL GROUP BY 1 ORDER BY 1 LIMIT 500
"""

DAILY_SPEED_STATS_SQL = """
WITH d AS (
  SELECT date_trunc('day', event_ts) AS day, min(speed_knots) AS mn, avg(speed_knots) AS av,
         max(speed_knots) AS mx
  FROM measurements WHERE event_ts IS NOT NULL GROUP BY 1 ORDER BY 1 LIMIT 500)
SELECT day, 'min_speed_knots' AS stat, mn AS speed FROM d
UNION ALL SELECT day, 'avg_speed_knots', av FROM d
UNION ALL SELECT day, 'max_speed_knots', mx FROM d
"""

TOP_SOURCES_SQL = """
SELECT source_id, count(*) AS records, avg(speed_knots) AS avg_speed FROM measurements
GROUP BY source_id ORDER BY records DESC, source_id LIMIT 20
"""

TOP_MEASUREMENTS_SQL = """
SELECT measurement, count(*) AS records, avg(speed_knots) AS avg_speed FROM measurements
GROUP BY measurement ORDER BY records DESC, measurement LIMIT 20
"""

TOP_FILES_SQL = """
SELECT file_key, count(*) AS records FROM measurements
GROUP BY file_key ORDER BY records DESC, file_key NULLS LAST LIMIT 10
"""

SPEED_BY_MEASUREMENT_SQL = """
WITH t AS (
  SELECT measurement, min(speed_knots) AS mn, avg(speed_knots) AS av, max(speed_knots) AS mx
  FROM measurements GROUP BY measurement ORDER BY av DESC NULLS LAST, measurement LIMIT 25)
SELECT measurement, 'min_speed_knots' AS stat, mn AS speed FROM t
UNION ALL SELECT measurement, 'avg_speed_knots', av FROM t
UNION ALL SELECT measurement, 'max_speed_knots', mx FROM t
"""

RANKED_SOURCES_SQL = """
SELECT source_id, records, distinct_files, distinct_measurements,
       CAST(row_number() OVER (ORDER BY records DESC, source_id) AS INTEGER) AS rank
FROM (SELECT source_id, count(*) AS records, count(DISTINCT file_key) AS distinct_files,
             count(DISTINCT measurement) AS distinct_measurements
      FROM measurements GROUP BY source_id ORDER BY records DESC, source_id LIMIT 10)
"""

GROUPED_TABLE_SQL = """
SELECT date, recorded_at, source_id, measurement, file_key, count(*) AS records,
       count(DISTINCT event_ts) AS distinct_event_timestamps, avg(speed_knots) AS avg_speed
FROM measurements GROUP BY ALL
ORDER BY date NULLS FIRST, recorded_at NULLS FIRST, source_id NULLS FIRST,
         measurement NULLS FIRST, file_key NULLS FIRST
LIMIT 200
"""

_KPI_MEASURES = [
    ("total_rows", "count(*)"),
    ("distinct_files", "count(DISTINCT file_key)"),
    ("distinct_measurements", "count(DISTINCT measurement)"),
    ("distinct_sources", "count(DISTINCT source_id)"),
    ("avg_speed_knots", "avg(speed_knots)"),
    ("min_speed_knots", "min(speed_knots)"),
    ("max_speed_knots", "max(speed_knots)"),
    ("avg_latitude", "avg(latitude)"),
    ("avg_longitude", "avg(longitude)"),
    ("distinct_event_timestamps", "count(DISTINCT event_ts)"),
]

KPI_COMPARISON_SQL = (
    "WITH w AS (SELECT *, event_ts >= TIMESTAMPTZ '2025-06-22 00:00:00+00' AS cur FROM measurements\n"
    "           WHERE event_ts >= TIMESTAMPTZ '2025-06-15 00:00:00+00'\n"
    "             AND event_ts < TIMESTAMPTZ '2025-06-29 00:00:00+00'),\n"
    "k AS (\n"
    + "\n  UNION ALL ".join(
        f"SELECT '{name}' AS measure, CAST({expr} FILTER (WHERE cur) AS DOUBLE) AS current, "
        f"CAST({expr} FILTER (WHERE NOT cur) AS DOUBLE) AS previous FROM w"
        for name, expr in _KPI_MEASURES
    )
    + ")\nSELECT measure, current, previous, current - previous AS delta,\n"
    "       CASE WHEN previous <> 0 THEN (current - previous) / previous END AS percent_change\nFROM k\n"
)

KPI_SPARKLINE_SQL = (
    "WITH w AS (SELECT *, date_trunc('day', event_ts) AS day FROM measurements\n"
    "           WHERE event_ts >= TIMESTAMPTZ '2025-06-22 00:00:00+00'\n"
    "             AND event_ts < TIMESTAMPTZ '2025-06-29 00:00:00+00')\n"
    + "\nUNION ALL ".join(
        f"SELECT '{name}' AS measure, day, CAST({expr} AS DOUBLE) AS value FROM w GROUP BY day"
        for name, expr in _KPI_MEASURES
    )
    + "\n"
)
