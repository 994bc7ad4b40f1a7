"""Pipeline and fleet health: daily load health, duplicate merge keys, silent periods,
and approximate counts and quantiles for tables too large for exact ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions.columns import lag_seconds
from tidewater.operators.quantiles import exact_quantiles, value_histogram
from tidewater.schema import MEASUREMENT_COLUMNS, MERGE_KEY

LATE_AFTER_S = 86_400


def fleet_health_daily(m: DataFrame, late_after_s: int = LATE_AFTER_S) -> DataFrame:
    """Per UTC load date: rows, ships, files, late rows and exact p50/p99 lag.

    Lags are whole seconds; the percentiles come from a per-day histogram of lag values,
    so a day holding most of the rows never has to fit in one task.
    """
    loaded = m.select(
        F.to_date("recorded_at").alias("load_date"), "source_id", "file_key", lag_seconds().alias("lag")
    )
    counts = loaded.groupBy("load_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("source_id").alias("ships"),
        F.count_distinct("file_key").alias("files"),
        F.count_if(F.col("lag") > late_after_s).alias("late_rows"),
    )
    pct = exact_quantiles(
        value_histogram(loaded, "lag", ["load_date"]), {"p50_lag_s": 0.5, "p99_lag_s": 0.99}, ["load_date"]
    ).drop("rows")
    return counts.join(pct, "load_date", "left").select(
        "load_date", "rows", "ships", "files", "late_rows", "p50_lag_s", "p99_lag_s"
    )


def file_status_daily(log: DataFrame) -> DataFrame:
    """Per UTC load date and status: files tried and rows added. Repeated log lines count once."""
    entries = log.select("file_key", "status", "records", "rejected", "rows_added", "recorded_at").distinct()
    return entries.groupBy(F.to_date("recorded_at").alias("load_date"), "status").agg(
        F.count_distinct("file_key").alias("files"), F.sum("rows_added").alias("rows_added")
    )


def ingest_lag_by_hour(listing: DataFrame, m: DataFrame) -> DataFrame:
    """Per UTC hour of upload: files, bytes, files loaded, and their delay until the first load."""
    loads = m.filter(F.col("file_key").isNotNull()).groupBy("file_key").agg(F.min("recorded_at").alias("loaded_at"))
    files = listing.join(loads, "file_key", "left").select(
        F.date_trunc("hour", "modified_at").alias("hour"), "size", lag_seconds("loaded_at", "modified_at").alias("delay")
    )
    counts = files.groupBy("hour").agg(
        F.count(F.lit(1)).alias("files"),
        F.sum("size").alias("bytes"),
        F.count("delay").alias("loaded"),
        F.avg("delay").alias("avg_delay_s"),
        F.max("delay").alias("max_delay_s"),
    )
    p99 = exact_quantiles(value_histogram(files, "delay", ["hour"]), {"p99_delay_s": 0.99}, ["hour"]).drop("rows")
    return counts.join(p99, "hour", "left").select(
        "hour", "files", "bytes", "loaded", "avg_delay_s", "p99_delay_s", "max_delay_s"
    )


def duplicate_readings_report(m: DataFrame) -> DataFrame:
    """Merge keys held by two or more rows, with how many distinct full rows they hold.

    Grouping treats NULLs as equal, as the merge does. Two grouped aggregates, both with
    map-side combining: identical rows fold into one row with a count before any shuffle,
    and each key's distinct rows fold again before the second, so neither a pile of copies
    nor a key holding many rows ever lands whole in one task.
    """
    full = m.groupBy(*MEASUREMENT_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    return (
        full.groupBy(*MERGE_KEY)
        .agg(F.sum("copies").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
        .filter(F.col("rows") > 1)
        .select(*MERGE_KEY, "rows", "distinct_rows", (F.col("distinct_rows") == 1).alias("all_identical"))
    )


def ship_silence_gaps(m: DataFrame, min_gap_s: int = 3600, bucket: str = "hour") -> DataFrame:
    """Consecutive distinct reading times of a ship more than ``min_gap_s`` apart.

    A ship can hold a large share of the rows, so readings are not ordered per ship in
    one task. Copies fold first (a distinct with map-side combining), then readings are
    ordered per (ship, ``bucket``), which finds the gaps inside each bucket; the gap across
    a bucket boundary joins the last reading of one non-empty bucket to the first of the
    next, found by ordering only the buckets' bounds per ship (one row per ship and hour).
    """
    ts = (
        m.filter(F.col("event_ts").isNotNull())
        .select("source_id", "event_ts")
        .distinct()
        .withColumn("bucket", F.date_trunc(bucket, "event_ts"))
    )
    within = Window.partitionBy("source_id", "bucket").orderBy("event_ts")
    inner = ts.select(
        "source_id", F.lag("event_ts").over(within).alias("gap_start"), F.col("event_ts").alias("gap_end")
    )
    bounds = ts.groupBy("source_id", "bucket").agg(
        F.min("event_ts").alias("first_ts"), F.max("event_ts").alias("last_ts")
    )
    across = Window.partitionBy("source_id").orderBy("bucket")
    outer = bounds.select(
        "source_id", F.lag("last_ts").over(across).alias("gap_start"), F.col("first_ts").alias("gap_end")
    )
    gaps = inner.unionByName(outer).filter(F.col("gap_start").isNotNull())
    gap_s = F.unix_seconds("gap_end") - F.unix_seconds("gap_start")
    return gaps.select("source_id", "gap_start", "gap_end", gap_s.alias("gap_s")).filter(
        F.col("gap_end").cast("double") - F.col("gap_start").cast("double") > min_gap_s
    )


def approx_active_ships_per_day(m: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct ships per stored date (HyperLogLog++, relative error ``rsd``)."""
    return (
        m.filter(F.col("date").isNotNull())
        .groupBy("date")
        .agg(F.approx_count_distinct("source_id", rsd).alias("approx_ships"))
    )


def approx_distinct_files_per_day(m: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct non-NULL file keys per UTC load date."""
    return m.groupBy(F.to_date("recorded_at").alias("load_date")).agg(
        F.approx_count_distinct("file_key", rsd).alias("approx_files")
    )


def approx_lag_quantiles(m: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per ship: exact row count and approximate p50, p90, p99 lag in seconds.

    ``percentile_approx`` keeps a bounded sketch per ship (rank error about
    ``rows / accuracy``), merged across partitions, so no ship's lags are gathered.
    """
    lag = lag_seconds()
    qs = F.percentile_approx(lag, [0.5, 0.9, 0.99], accuracy)
    return (
        m.filter(F.col("event_ts").isNotNull())
        .groupBy("source_id")
        .agg(F.count(F.lit(1)).alias("rows"), qs.alias("q"))
        .select(
            "source_id",
            "rows",
            F.col("q")[0].cast("double").alias("p50_s"),
            F.col("q")[1].cast("double").alias("p90_s"),
            F.col("q")[2].cast("double").alias("p99_s"),
        )
    )


MAX_PLAUSIBLE_KNOTS = 50.0

# Mean earth radius in nautical miles, for great-circle distances.
EARTH_RADIUS_NM = 3440.065


def great_circle_nm(lat0, lon0, lat1, lon1):
    """Haversine distance in nautical miles between two positions given in degrees."""
    phi0, phi1 = F.radians(lat0), F.radians(lat1)
    half_dphi = (phi1 - phi0) / 2
    half_dlambda = (F.radians(lon1) - F.radians(lon0)) / 2
    a = F.pow(F.sin(half_dphi), 2) + F.cos(phi0) * F.cos(phi1) * F.pow(F.sin(half_dlambda), 2)
    return F.lit(2 * EARTH_RADIUS_NM) * F.asin(F.sqrt(F.least(F.lit(1.0), a)))


def ship_daily_distance(m: DataFrame, max_knots: float = MAX_PLAUSIBLE_KNOTS, bucket: str = "hour") -> DataFrame:
    """Distance sailed per ship and UTC day, from consecutive positions.

    Positions are the mean latitude and longitude of a ship's readings at each distinct
    event time (copies fold map-side first). A leg joins two consecutive positions and
    counts on the day of its later reading: legs, distance_nm (great circle, 3 places),
    jumps (legs implying more than ``max_knots``) and max_implied_knots (2 places; legs of
    zero duration are left out of it). Positions are ordered per (ship, ``bucket``) and the
    legs across bucket boundaries come from ordering only each bucket's first and last
    position per ship, so no ship's track is ever ordered in one task.
    """
    pos = (
        m.filter(F.col("event_ts").isNotNull() & F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
        .groupBy("source_id", "event_ts")
        .agg(F.avg("latitude").alias("lat"), F.avg("longitude").alias("lon"))
        .withColumn("bucket", F.date_trunc(bucket, "event_ts"))
    )
    point = F.struct(F.col("event_ts").alias("t"), "lat", "lon")
    within = Window.partitionBy("source_id", "bucket").orderBy("event_ts")
    inner = pos.select("source_id", F.lag(point).over(within).alias("p0"), point.alias("p1"))
    ends = pos.groupBy("source_id", "bucket").agg(
        F.min_by(point, F.col("event_ts")).alias("first"), F.max_by(point, F.col("event_ts")).alias("last")
    )
    across = ends.select(
        "source_id",
        F.lag("last").over(Window.partitionBy("source_id").orderBy("bucket")).alias("p0"),
        F.col("first").alias("p1"),
    )
    legs = inner.unionByName(across).filter(F.col("p0").isNotNull())
    nm = great_circle_nm(F.col("p0.lat"), F.col("p0.lon"), F.col("p1.lat"), F.col("p1.lon"))
    hours = (F.col("p1.t").cast("double") - F.col("p0.t").cast("double")) / 3600.0
    speed = F.when(hours > 0, nm / hours)
    return (
        legs.select("source_id", F.date_trunc("day", "p1.t").alias("day"), nm.alias("nm"), speed.alias("knots"))
        .groupBy("source_id", "day")
        .agg(
            F.count(F.lit(1)).alias("legs"),
            F.round(F.sum("nm"), 3).alias("distance_nm"),
            F.count_if(F.col("knots") > max_knots).alias("jumps"),
            F.round(F.max("knots"), 2).alias("max_implied_knots"),
        )
    )


SHIP_DAILY_DISTANCE_SQL = """
WITH pos AS (
  SELECT source_id, event_ts, avg(latitude) AS lat, avg(longitude) AS lon FROM measurements
  WHERE event_ts IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
  GROUP BY source_id, event_ts),
legs AS (
  SELECT source_id, event_ts AS t1, lat AS lat1, lon AS lon1,
         lag(event_ts) OVER w AS t0, lag(lat) OVER w AS lat0, lag(lon) OVER w AS lon0
  FROM pos WINDOW w AS (PARTITION BY source_id ORDER BY event_ts)),
d AS (
  SELECT source_id, date_trunc('day', t1) AS day,
         2 * 3440.065 * asin(sqrt(least(1.0,
           pow(sin((radians(lat1) - radians(lat0)) / 2), 2)
           + cos(radians(lat0)) * cos(radians(lat1)) * pow(sin((radians(lon1) - radians(lon0)) / 2), 2)))) AS nm,
         (epoch(t1) - epoch(t0)) / 3600.0 AS hours
  FROM legs WHERE t0 IS NOT NULL)
SELECT source_id, day, count(*) AS legs, round(sum(nm), 3) AS distance_nm,
       count(*) FILTER (WHERE hours > 0 AND nm / hours > 50) AS jumps,
       round(max(CASE WHEN hours > 0 THEN nm / hours END), 2) AS max_implied_knots
FROM d GROUP BY source_id, day
"""


def reading_quality_by_ship(m: DataFrame, max_knots: float = MAX_PLAUSIBLE_KNOTS) -> DataFrame:
    """Per ship: rows and how many carry each kind of suspect value.

    null_time (unparsed timestamp), null_position (latitude or longitude missing),
    zero_position (exactly 0, 0), out_of_range (|latitude| > 90 or |longitude| > 180),
    null_speed, excessive_speed (above ``max_knots``), and loaded_before_reading
    (``recorded_at`` earlier than ``event_ts``). One grouped aggregate with map-side combining.
    """
    lat, lon, speed = F.col("latitude"), F.col("longitude"), F.col("speed_knots")
    return m.groupBy("source_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("event_ts").isNull()).alias("null_time"),
        F.count_if(lat.isNull() | lon.isNull()).alias("null_position"),
        F.count_if((lat == 0) & (lon == 0)).alias("zero_position"),
        F.count_if((F.abs(lat) > 90) | (F.abs(lon) > 180)).alias("out_of_range"),
        F.count_if(speed.isNull()).alias("null_speed"),
        F.count_if(speed > max_knots).alias("excessive_speed"),
        F.count_if(F.col("recorded_at") < F.col("event_ts")).alias("loaded_before_reading"),
    )


READING_QUALITY_BY_SHIP_SQL = """
SELECT source_id, count(*) AS rows,
       count(*) FILTER (WHERE event_ts IS NULL) AS null_time,
       count(*) FILTER (WHERE latitude IS NULL OR longitude IS NULL) AS null_position,
       count(*) FILTER (WHERE latitude = 0 AND longitude = 0) AS zero_position,
       count(*) FILTER (WHERE abs(latitude) > 90 OR abs(longitude) > 180) AS out_of_range,
       count(*) FILTER (WHERE speed_knots IS NULL) AS null_speed,
       count(*) FILTER (WHERE speed_knots > 50) AS excessive_speed,
       count(*) FILTER (WHERE recorded_at < event_ts) AS loaded_before_reading
FROM measurements GROUP BY source_id
"""

FLEET_HEALTH_DAILY_SQL = """
SELECT CAST(recorded_at AS DATE) AS load_date, count(*) AS rows,
       count(DISTINCT source_id) AS ships, count(DISTINCT file_key) AS files,
       count(*) FILTER (WHERE date_diff('second', event_ts, recorded_at) > 86400) AS late_rows,
       quantile_cont(date_diff('second', event_ts, recorded_at), 0.5) AS p50_lag_s,
       quantile_cont(date_diff('second', event_ts, recorded_at), 0.99) AS p99_lag_s
FROM measurements GROUP BY 1
"""

DUPLICATE_READINGS_REPORT_SQL = """
WITH f AS (SELECT *, count(*) AS copies FROM measurements GROUP BY ALL)
SELECT file_key, source_id, event_ts, sum(copies)::BIGINT AS rows, count(*) AS distinct_rows,
       count(*) = 1 AS all_identical
FROM f GROUP BY file_key, source_id, event_ts HAVING sum(copies) > 1
"""

SHIP_SILENCE_GAPS_SQL = """
WITH t AS (SELECT DISTINCT source_id, event_ts FROM measurements WHERE event_ts IS NOT NULL),
     p AS (SELECT source_id, lag(event_ts) OVER (PARTITION BY source_id ORDER BY event_ts) AS gap_start,
                  event_ts AS gap_end FROM t)
SELECT source_id, gap_start, gap_end, date_diff('second', gap_start, gap_end) AS gap_s
FROM p WHERE gap_start IS NOT NULL AND epoch(gap_end) - epoch(gap_start) > 3600
"""

FILE_STATUS_DAILY_SQL = """
SELECT CAST(recorded_at AS DATE) AS load_date, status, count(DISTINCT file_key) AS files, CAST(sum(rows_added) AS BIGINT) AS rows_added
FROM (SELECT DISTINCT * FROM file_status) GROUP BY ALL
"""

INGEST_LAG_BY_HOUR_SQL = """
WITH l AS (SELECT file_key, min(recorded_at) AS t FROM measurements GROUP BY 1),
     d AS (SELECT date_trunc('hour', modified_at) AS hour, size,
                  CAST(floor(epoch(t)) - floor(epoch(modified_at)) AS BIGINT) AS delay
           FROM landing_files LEFT JOIN l USING (file_key))
SELECT hour, count(*) AS files, CAST(sum(size) AS BIGINT) AS bytes, count(delay) AS loaded,
       avg(delay) AS avg_delay_s, quantile_cont(delay, 0.99) AS p99_delay_s, max(delay) AS max_delay_s
FROM d GROUP BY 1
"""
