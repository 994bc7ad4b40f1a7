"""Faults that totals hide: one ship's ingest failing silently, and files loaded under two keys."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions.columns import as_of_ts
from tidewater.schema import STRICT_JSON

# Two rows that agree in these are the same reading, whatever file brought them.
READING = ["source_id", "measurement", "event_ts", "latitude", "longitude", "speed_knots"]


def _announced_ship(body: Column) -> Column:
    """The ``source_id`` of a JSON object, if it is a text."""
    # in brackets, anything after the first value makes the body invalid
    values = F.from_json(F.concat(F.lit("["), body, F.lit("]")), "array<variant>", STRICT_JSON)
    ship = F.transform(values, lambda v: F.try_variant_get(v, "$.source_id", "variant"))
    texts = F.transform(ship, lambda v: F.when(F.schema_of_variant(v) == "STRING", F.try_variant_get(v, "$", "string")))
    return F.transform(F.array(texts), lambda t: F.when(F.size(t) == 1, F.element_at(t, 1)))[0]


def ingest_outages(
    notifications: DataFrame, attempts: DataFrame, until: str | dt.datetime, target_s: int = 900
) -> DataFrame:
    """Per ship, each unbroken run of messages not acknowledged within ``target_s`` seconds.

    Judges messages published up to ``until``, which should lie ``target_s`` before the end of
    the attempts log. Messages without a ship count as those of one, NULL.

    A run is named by the number of messages on time before it, and ends with the next of them,
    so one grouping finds all runs. One ship may hold most messages: they are counted hour by
    hour, and only the hours' totals are put in order per ship.
    """
    acked = attempts.filter("succeeded").groupBy("message_id").agg(F.min("attempted_at").alias("acked_at"))
    in_time = F.col("acked_at") <= F.col("published_at") + F.make_dt_interval(secs=F.lit(target_s))
    judged = (
        notifications.filter(F.col("published_at") <= as_of_ts(until))
        .select("message_id", "published_at", _announced_ship(F.col("body")).alias("source_id"))
        .join(acked, "message_id", "left")
        .withColumns({"on_time": F.coalesce(in_time, F.lit(False)), "hour": F.date_trunc("hour", "published_at")})
    )
    earlier = (Window.unboundedPreceding, -1)
    in_hour = Window.partitionBy("source_id", "hour").orderBy("published_at", "message_id").rowsBetween(*earlier)
    hours = judged.groupBy("source_id", "hour").agg(F.count_if("on_time").alias("n")).select(
        F.col("source_id").alias("_ship"), F.col("hour").alias("_hour"),
        F.coalesce(F.sum("n").over(Window.partitionBy("source_id").orderBy("hour").rowsBetween(*earlier)), F.lit(0)).alias("before"),
    )
    numbered = judged.withColumn("run", F.count_if("on_time").over(in_hour)).join(
        hours, F.col("source_id").eqNullSafe(F.col("_ship")) & (F.col("hour") == F.col("_hour"))
    )
    late = ~F.col("on_time")
    return (
        numbered.groupBy("source_id", (F.col("run") + F.col("before")).alias("run"))
        .agg(
            F.min(F.when(late, F.struct("published_at", "message_id"))).alias("first"),
            F.max(F.when(late, F.col("published_at"))).alias("last_at"),
            F.count_if(late).alias("messages"),
            F.count_if(late & F.col("acked_at").isNotNull()).alias("acked_late"),
            F.max(F.when(F.col("on_time"), F.col("published_at"))).alias("recovered_at"),
        )
        .filter("messages > 0")
        .select(
            "source_id", F.col("first.message_id").alias("first_message"), F.col("first.published_at").alias("started_at"),
            "last_at", "messages", "acked_late", "recovered_at",
        )
    )


def _same_reading(left: str, right: str) -> Column:
    return reduce(Column.__and__, (F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}")) for c in READING))


def overlapping_uploads(m: DataFrame) -> DataFrame:
    """Pairs of files that hold the same readings, the one loaded first as ``first_key``.

    Rows without a file or an event time don't count, repeats in a file count once. Most readings
    have one file: a grouped aggregate, combined before its shuffle, leaves only the others to be
    joined, and only the files found are counted in full.
    """
    rows = m.filter("file_key is not null and event_ts is not null").select("file_key", *READING, "recorded_at")
    shared = rows.groupBy(*READING).agg(F.min("file_key").alias("low"), F.max("file_key").alias("high")).filter("low < high")
    held = rows.alias("r").join(shared.alias("s"), _same_reading("r", "s"), "left_semi").select("file_key", *READING).distinct()
    pairs = (
        held.alias("a")
        .join(held.alias("b"), _same_reading("a", "b") & (F.col("a.file_key") < F.col("b.file_key")))
        .groupBy(F.col("a.file_key").alias("low"), F.col("b.file_key").alias("high"))
        .agg(F.count(F.lit(1)).alias("shared"))
    )
    files = (
        rows.join(held.select("file_key").distinct(), "file_key", "left_semi")
        .groupBy("file_key", *READING).agg(F.min("recorded_at").alias("loaded_at"))
        .groupBy("file_key").agg(F.min("loaded_at").alias("loaded_at"), F.count(F.lit(1)).alias("readings"))
    )
    low, high = (files.select(F.col("file_key").alias(side), F.struct("loaded_at", "file_key", "readings").alias(f"{side}_file")) for side in ("low", "high"))
    both = pairs.join(low, "low").join(high, "high")
    # files are in order of their load, then of their key
    first, second = F.least("low_file", "high_file"), F.greatest("low_file", "high_file")
    return both.select(
        first["file_key"].alias("first_key"), second["file_key"].alias("second_key"), "shared",
        first["readings"].alias("first_readings"), second["readings"].alias("second_readings"),
    )


INGEST_OUTAGES_SQL = """
WITH k AS (SELECT message_id, min(attempted_at) AS acked_at FROM attempts WHERE succeeded GROUP BY 1),
o AS (SELECT *, coalesce(json_valid(body) AND json_type(body) = 'OBJECT', false) AS obj FROM notifications
      WHERE published_at <= TIMESTAMPTZ '2025-06-30 23:45:00+00'),
n AS (SELECT message_id, published_at, acked_at,
             CASE WHEN obj AND json_type(body, '$.source_id') = 'VARCHAR' THEN body ->> 'source_id' END AS source_id,
             coalesce(acked_at <= published_at + INTERVAL 900 SECOND, false) AS on_time
      FROM o LEFT JOIN k USING (message_id)),
r AS (SELECT *, count(*) FILTER (on_time) OVER (PARTITION BY source_id ORDER BY published_at, message_id
                                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS run FROM n)
SELECT source_id, arg_min(message_id, (published_at, message_id)) FILTER (NOT on_time) AS first_message,
       min(published_at) FILTER (NOT on_time) AS started_at, max(published_at) FILTER (NOT on_time) AS last_at,
       count(*) FILTER (NOT on_time) AS messages, count(acked_at) FILTER (NOT on_time) AS acked_late,
       max(published_at) FILTER (on_time) AS recovered_at
FROM r GROUP BY source_id, run HAVING count(*) FILTER (NOT on_time) > 0
"""

OVERLAPPING_UPLOADS_SQL = """
WITH r AS (SELECT file_key, struct_pack(source_id, measurement, event_ts, latitude, longitude, speed_knots)::VARCHAR AS reading,
                  min(recorded_at) AS loaded_at
           FROM measurements WHERE file_key IS NOT NULL AND event_ts IS NOT NULL GROUP BY 1, 2),
f AS (SELECT file_key, min(loaded_at) AS loaded_at, count(*) AS readings FROM r GROUP BY 1),
p AS (SELECT a.file_key AS a, b.file_key AS b, count(*) AS shared
      FROM r a JOIN r b ON a.reading = b.reading AND a.file_key <> b.file_key GROUP BY 1, 2)
SELECT a AS first_key, b AS second_key, shared, x.readings AS first_readings, y.readings AS second_readings
FROM p JOIN f x ON x.file_key = a JOIN f y ON y.file_key = b
WHERE x.loaded_at < y.loaded_at OR (x.loaded_at = y.loaded_at AND a < b)
"""
