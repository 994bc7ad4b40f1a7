"""Landing-file lifecycle and message settlement, as joins and projections over listings.

Per-message and per-object steps of a queue worker become table operations here: the
registry lookup is an anti-join, deletion candidates a semi-join, retention a filter, and
retry routing a ``when`` chain over an attempts log.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions.columns import as_of_ts, key_measurement, key_source_id
from tidewater.schema import BYTES_PER_RECORD, ROWS_PER_PARTITION

RETRY_MAX = 3


def registered_keys(registry: DataFrame) -> DataFrame:
    """Distinct registered keys; copies of a key fold map-side before any shuffle."""
    return registry.select("file_key").distinct()


def skip_processed(files: DataFrame, registry: DataFrame | None, bounded: bool = False) -> DataFrame:
    """Files whose key is not registered (exact bytes); no registry means nothing is registered.

    The registry grows without bound. With ``bounded``, when the caller has counted the
    files, their keys are broadcast to it and only the hits return, so it is never shuffled.
    """
    if registry is None:
        return files
    if not bounded:
        return files.join(registered_keys(registry), "file_key", "left_anti")
    hits = registry.join(F.broadcast(files.select("file_key")), "file_key", "left_semi")
    return files.join(F.broadcast(registered_keys(hits).repartition(1)), "file_key", "left_anti")


def purge_committed(listing: DataFrame, registry: DataFrame) -> DataFrame:
    """Landing files that may be deleted because their key is registered; one row per file."""
    return listing.join(registered_keys(registry), "file_key", "left_semi").select("file_key", "size")


def expire_landing(listing: DataFrame, as_of: str | dt.datetime | None = None, ttl_days: int = 1) -> DataFrame:
    """Landing files whose upload is at least ``ttl_days`` old at ``as_of``."""
    cutoff = as_of_ts(as_of) - F.expr(f"INTERVAL {int(ttl_days)} DAYS")
    return listing.filter(F.col("modified_at") <= cutoff).select("file_key", "modified_at")


def parse_file_keys(listing: DataFrame) -> DataFrame:
    """Ship, measurement type and size recovered from each landing key."""
    key = F.col("file_key")
    return listing.select(
        "file_key",
        key_source_id(key).alias("source_id"),
        key_measurement(key).alias("measurement"),
        F.col("size").cast("bigint").alias("size"),
    )


def dead_lettered_keys(attempts: DataFrame, retry_max: int = RETRY_MAX) -> DataFrame:
    """Keys of files with an attempt that was handed to the dead-letter queue."""
    c = F.coalesce(F.col("retry_count"), F.lit(0))
    dead = (~F.col("succeeded")) & (c >= retry_max) & F.coalesce(F.col("handoff_ok"), F.lit(False))
    return attempts.filter(dead).select("file_key").distinct()


def reconcile_orphans(
    listing: DataFrame,
    registry: DataFrame | None,
    attempts: DataFrame | None = None,
    prefix: str | None = None,
    retry_max: int = RETRY_MAX,
) -> DataFrame:
    """Notifications to republish for landing files never ingested.

    Registered files and dead-lettered ones are left out (republishing a dead letter only
    restarts its retry loop). ``prefix`` limits the scan to keys starting with it.
    """
    files = listing if prefix is None else listing.filter(F.col("file_key").startswith(prefix))
    files = skip_processed(files, registry)
    if attempts is not None:
        files = files.join(dead_lettered_keys(attempts, retry_max), "file_key", "left_anti")
    return parse_file_keys(files)


def orphan_messages(orphans: DataFrame, published_at: str | dt.datetime | None = None) -> DataFrame:
    """Message bodies for reconciled orphans, in the producers' notification format:
    file_key, source_id, measurement, timestamp (the publish time, ISO 8601 UTC) and size."""
    stamp = F.date_format(as_of_ts(published_at), "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
    return orphans.select(
        "file_key",
        F.to_json(
            F.struct("file_key", "source_id", "measurement", stamp.alias("timestamp"), F.col("size"))
        ).alias("body"),
    )


def route_attempts(attempts: DataFrame, retry_max: int = RETRY_MAX) -> DataFrame:
    """Settle each distinct attempt: ack, retry (count + 1), dead_letter (with its error) or
    requeue (count unchanged, when publishing the retry or dead letter failed).

    A missing retry count is a first delivery (0). Repeated log rows of one attempt are
    identical and count once.
    """
    c = F.coalesce(F.col("retry_count"), F.lit(0))
    action = (
        F.when(F.col("succeeded"), F.lit("ack"))
        .when(~F.coalesce(F.col("handoff_ok"), F.lit(False)), F.lit("requeue"))
        .when(c < retry_max, F.lit("retry"))
        .otherwise(F.lit("dead_letter"))
    )
    routed = attempts.dropDuplicates(["attempt_id"]).select(
        "attempt_id", "message_id", "file_key", c.alias("_c"), "error", action.alias("action")
    )
    return routed.select(
        "attempt_id",
        "message_id",
        "file_key",
        "action",
        F.when(F.col("action") == "retry", F.col("_c") + 1)
        .when(F.col("action") == "requeue", F.col("_c"))
        .cast("int")
        .alias("next_retry_count"),
        F.when(F.col("action") == "dead_letter", F.col("error")).alias("dead_letter_error"),
    )


def dead_letters(routed: DataFrame, attempts: DataFrame) -> DataFrame:
    """Dead-letter rows to append: the attempt, its file, its error and its retry count."""
    counts = attempts.dropDuplicates(["attempt_id"]).select(
        "attempt_id", F.coalesce(F.col("retry_count"), F.lit(0)).alias("retry_count")
    )
    return (
        routed.filter(F.col("action") == "dead_letter")
        .join(counts, "attempt_id")
        .select("attempt_id", "message_id", "file_key", F.col("dead_letter_error").alias("error"), "retry_count")
    )


def dead_letter_backlog(
    listing: DataFrame, attempts: DataFrame, registry: DataFrame, retry_max: int = RETRY_MAX
) -> DataFrame:
    """Dead-lettered files that still wait in the landing zone, with the error of their last failure."""
    spent = (F.coalesce("retry_count", F.lit(0)) >= retry_max) & F.col("handoff_ok")
    failures = attempts.filter(~F.col("succeeded")).groupBy("file_key").agg(
        F.max(F.when(spent, F.col("attempted_at"))).alias("dead_lettered_at"),
        F.max(F.struct("attempted_at", "attempt_id", "error")).alias("last"),
    )
    waiting = skip_processed(listing.select("file_key", "size").distinct(), registry)
    return waiting.join(failures.filter(F.col("dead_lettered_at").isNotNull()), "file_key").select(
        key_source_id(F.col("file_key")).alias("source_id"), "file_key", "size", "dead_lettered_at",
        F.col("last.error").alias("last_error"),
    )


def message_outcomes(notifications: DataFrame, attempts: DataFrame, retry_max: int = RETRY_MAX) -> DataFrame:
    """Final state of each message: acked, dead_lettered or pending, with attempts and last error."""
    a = attempts.dropDuplicates(["attempt_id"])
    c = F.coalesce(F.col("retry_count"), F.lit(0))
    failed = ~F.col("succeeded")
    per_msg = a.groupBy("message_id").agg(
        F.bool_or("succeeded").alias("acked"),
        F.bool_or(failed & (c >= retry_max) & F.coalesce(F.col("handoff_ok"), F.lit(False))).alias("dead"),
        F.count(F.lit(1)).alias("attempts"),
        F.max(F.when(failed, F.struct("attempted_at", "attempt_id", "error"))).alias("last_failure"),
    )
    joined = notifications.select("message_id").join(per_msg, "message_id", "left")
    outcome = (
        F.when(F.coalesce(F.col("acked"), F.lit(False)), F.lit("acked"))
        .when(F.coalesce(F.col("dead"), F.lit(False)), F.lit("dead_lettered"))
        .otherwise(F.lit("pending"))
    )
    return joined.select(
        "message_id",
        outcome.alias("outcome"),
        F.coalesce(F.col("attempts"), F.lit(0)).cast("bigint").alias("attempts"),
        F.col("last_failure.error").alias("last_error"),
    )


def _settling(retry_max: int) -> tuple[Column, Column]:
    """Whether an attempt acknowledged its message, and whether it dead-lettered it."""
    spent = F.coalesce(F.col("retry_count"), F.lit(0)) >= retry_max
    return F.col("succeeded"), ~F.col("succeeded") & spent & F.coalesce(F.col("handoff_ok"), F.lit(False))


def open_messages(
    notifications: DataFrame, attempts: DataFrame, retry_queue: DataFrame | None = None,
    tries: DataFrame | None = None, retry_max: int = RETRY_MAX,
) -> DataFrame:
    """Messages neither acknowledged nor dead-lettered, with the retry count of their next try.

    The count comes from a message's latest attempt, one higher if it was handed on.
    ``retry_queue`` (message_id, retry_count) and ``tries`` (message_id, retry_count, state)
    are what earlier ingest runs left; the highest count holds.
    """
    acked, dead = _settling(retry_max)
    latest = F.max_by(
        F.coalesce("retry_count", F.lit(0)) + F.coalesce("handoff_ok", F.lit(False)).cast("int"), F.struct("attempted_at", "attempt_id")
    )
    known = attempts.groupBy("message_id").agg(F.bool_or(acked | dead).alias("settled"), latest.alias("retry_count"))
    if retry_queue is not None:
        known = known.unionByName(retry_queue.select("message_id", F.lit(False).alias("settled"), "retry_count"))
    if tries is not None:
        retried = F.col("state") == "retried"
        known = known.unionByName(tries.select("message_id", (~retried).alias("settled"), (F.col("retry_count") + 1).alias("retry_count")))
    per_message = known.groupBy("message_id").agg(F.bool_or("settled").alias("settled"), F.max("retry_count").alias("retry_count"))
    return notifications.join(per_message, "message_id", "left").filter(~F.coalesce("settled", F.lit(False))).select(
        "message_id", "published_at", "body", F.coalesce("retry_count", F.lit(0)).cast("int").alias("retry_count")
    )


def queue_depth_by_hour(notifications: DataFrame, attempts: DataFrame, retry_max: int = RETRY_MAX) -> DataFrame:
    """Per hour: messages published, acknowledged and dead-lettered, and the queue's depth at its end.

    A message is settled by the first attempt that acknowledges or dead-letters it. Hours in
    which nothing happened are listed too. Messages are reduced to counts per hour first, so
    only those are put in order.
    """
    acked, dead = _settling(retry_max)
    settled = (
        attempts.filter(acked | dead)
        .groupBy("message_id")
        .agg(F.min(F.struct("attempted_at", "attempt_id", "succeeded")).alias("by"))
        .join(notifications.select("message_id"), "message_id", "left_semi")
    )

    def hourly(rows: DataFrame, time: str, kind: Column) -> DataFrame:
        return rows.groupBy(F.date_trunc("hour", time).alias("hour"), kind.alias("kind")).count()

    counts = hourly(notifications, "published_at", F.lit("published")).unionByName(
        hourly(settled, "by.attempted_at", F.when(F.col("by.succeeded"), "acked").otherwise("dead_lettered"))
    )
    kinds = ("published", "acked", "dead_lettered")
    per_hour = counts.groupBy("hour").agg(*(F.sum(F.when(F.col("kind") == k, F.col("count")).otherwise(0)).alias(k) for k in kinds))
    hours = per_hour.agg(F.min("hour").alias("first"), F.max("hour").alias("last")).filter("first is not null").select(
        F.explode(F.expr("sequence(first, last, interval 1 hour)")).alias("hour")
    )
    so_far = Window.orderBy("hour").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    filled = hours.join(per_hour, "hour", "left").select("hour", *(F.coalesce(k, F.lit(0)).alias(k) for k in kinds))
    depth = F.sum(F.col("published") - F.col("acked") - F.col("dead_lettered")).over(so_far)
    return filled.select("hour", *kinds, depth.alias("depth"))


def trace_files(
    messages: DataFrame, attempts: DataFrame, listing: DataFrame, registry: DataFrame, measurements: DataFrame,
    retry_max: int = RETRY_MAX,
) -> DataFrame:
    """Where every file is that any table knows of, from its announcement to its rows.

    ``messages`` are decoded notifications. ``state`` is the first that applies: loaded
    (registered, with rows), unregistered (rows only), registered_only, dead_lettered or
    pending (still in the landing zone), missing. All tables are tagged, stacked and grouped
    by key once, which folds the rows of a file before they are shuffled.
    """
    _, dead = _settling(retry_max)
    one, no, never = F.lit(1), F.lit(0), F.lit(None).cast("timestamp")

    def seen(rows: DataFrame, messages=no, uploaded=never, registered=no, rows_=no, loaded=never, dead=F.lit(False)) -> DataFrame:
        return rows.filter("file_key is not null").select(
            "file_key", messages.alias("messages"), uploaded.alias("uploaded_at"), registered.alias("registered"),
            rows_.alias("rows"), loaded.alias("loaded_at"), dead.alias("dead"),
        )

    stacked = reduce(DataFrame.unionByName, [
        seen(messages, messages=one),
        seen(attempts, dead=dead),
        seen(listing, uploaded=F.col("modified_at")),
        seen(registry, registered=one),
        seen(measurements, rows_=one, loaded=F.col("recorded_at")),
    ])
    files = stacked.groupBy("file_key").agg(
        F.sum("messages").alias("messages"), F.max("uploaded_at").alias("uploaded_at"), (F.max("registered") == 1).alias("registered"),
        F.sum("rows").alias("rows"), F.min("loaded_at").alias("loaded_at"), F.bool_or("dead").alias("dead"),
    )
    landed = F.col("uploaded_at").isNotNull()
    state = (
        F.when(F.col("registered") & (F.col("rows") > 0), "loaded")
        .when(F.col("rows") > 0, "unregistered")
        .when(F.col("registered"), "registered_only")
        .when(landed & F.col("dead"), "dead_lettered")
        .when(landed, "pending")
        .otherwise("missing")
    )
    return files.select("file_key", state.alias("state"), "messages", "uploaded_at", "registered", "rows", "loaded_at")


def landing_backlog_by_ship(listing: DataFrame, registry: DataFrame | None) -> DataFrame:
    """Per ship: pending files, their bytes and the oldest upload."""
    pending = skip_processed(listing.select("file_key", "size", "modified_at"), registry)
    return pending.groupBy(key_source_id(F.col("file_key")).alias("source_id")).agg(
        F.count(F.lit(1)).alias("files"),
        F.sum("size").cast("bigint").alias("bytes"),
        F.min("modified_at").alias("oldest"),
    )


def plan_output_partitions(files: DataFrame) -> DataFrame:
    """Estimated rows (``size div 150``) and output partitions (one per 50,000 rows, at least one)."""
    est = F.expr(f"size div {BYTES_PER_RECORD}").cast("bigint")
    parts = F.greatest(F.lit(1).cast("bigint"), F.expr(f"(size div {BYTES_PER_RECORD}) div {ROWS_PER_PARTITION}"))
    return files.select(
        "file_key", est.alias("est_rows"), parts.alias("partitions"), (parts == 1).alias("single_file")
    )


SKIP_PROCESSED_FILES_SQL = """
SELECT file_key, size, modified_at FROM landing_files
WHERE file_key NOT IN (SELECT file_key FROM processed_files WHERE file_key IS NOT NULL)
"""

PURGE_COMMITTED_FILES_SQL = """
SELECT file_key, size FROM landing_files
WHERE file_key IN (SELECT file_key FROM processed_files)
"""

EXPIRE_LANDING_FILES_SQL = """
SELECT file_key, modified_at FROM landing_files
WHERE modified_at <= TIMESTAMPTZ '2025-06-30 12:00:00+00' - INTERVAL 1 DAY
"""

_KEY_PARTS_SQL = """
  SELECT file_key, size, split_part(file_key, '/', 1) AS source_id,
         CASE WHEN strpos(file_key, '/') > 0 THEN substr(file_key, strpos(file_key, '/') + 1) ELSE file_key END AS name
  FROM landing_files"""

PARSE_FILE_KEYS_SQL = f"""
WITH k AS ({_KEY_PARTS_SQL})
SELECT file_key, source_id,
       CASE WHEN split_part(CASE WHEN starts_with(name, source_id || '_') THEN substr(name, length(source_id) + 2)
                                 ELSE name END, '_', 1) IN ('gps')
            THEN split_part(CASE WHEN starts_with(name, source_id || '_') THEN substr(name, length(source_id) + 2)
                                 ELSE name END, '_', 1)
            ELSE 'gps' END AS measurement,
       size
FROM k
"""

RECONCILE_ORPHANS_SQL = f"""
WITH k AS ({_KEY_PARTS_SQL}),
dead AS (SELECT DISTINCT file_key FROM attempts
         WHERE NOT succeeded AND coalesce(retry_count, 0) >= 3 AND coalesce(handoff_ok, false))
SELECT file_key, source_id,
       CASE WHEN split_part(CASE WHEN starts_with(name, source_id || '_') THEN substr(name, length(source_id) + 2)
                                 ELSE name END, '_', 1) IN ('gps')
            THEN split_part(CASE WHEN starts_with(name, source_id || '_') THEN substr(name, length(source_id) + 2)
                                 ELSE name END, '_', 1)
            ELSE 'gps' END AS measurement,
       size
FROM k
WHERE file_key NOT IN (SELECT file_key FROM processed_files WHERE file_key IS NOT NULL)
  AND file_key NOT IN (SELECT file_key FROM dead)
"""

ROUTE_ATTEMPTS_SQL = """
WITH a AS (SELECT DISTINCT * FROM attempts),
r AS (SELECT attempt_id, message_id, file_key, coalesce(retry_count, 0) AS c, error,
             CASE WHEN succeeded THEN 'ack'
                  WHEN NOT coalesce(handoff_ok, false) THEN 'requeue'
                  WHEN coalesce(retry_count, 0) < 3 THEN 'retry'
                  ELSE 'dead_letter' END AS action
      FROM a)
SELECT attempt_id, message_id, file_key, action,
       CAST(CASE action WHEN 'retry' THEN c + 1 WHEN 'requeue' THEN c END AS INTEGER) AS next_retry_count,
       CASE WHEN action = 'dead_letter' THEN error END AS dead_letter_error
FROM r
"""

MESSAGE_OUTCOMES_SQL = """
WITH a AS (SELECT DISTINCT * FROM attempts),
m AS (SELECT message_id,
             bool_or(succeeded) AS acked,
             bool_or(NOT succeeded AND coalesce(retry_count, 0) >= 3 AND coalesce(handoff_ok, false)) AS dead,
             count(*) AS attempts,
             arg_max_null(error, (attempted_at, attempt_id)) FILTER (WHERE NOT succeeded) AS last_error
      FROM a GROUP BY message_id)
SELECT n.message_id,
       CASE WHEN coalesce(acked, false) THEN 'acked' WHEN coalesce(dead, false) THEN 'dead_lettered'
            ELSE 'pending' END AS outcome,
       coalesce(attempts, 0) AS attempts, last_error
FROM notifications n LEFT JOIN m USING (message_id)
"""

LANDING_BACKLOG_BY_SHIP_SQL = """
SELECT split_part(file_key, '/', 1) AS source_id, count(*) AS files, sum(size)::BIGINT AS bytes,
       min(modified_at) AS oldest
FROM landing_files
WHERE file_key NOT IN (SELECT file_key FROM processed_files WHERE file_key IS NOT NULL)
GROUP BY 1
"""

PLAN_OUTPUT_PARTITIONS_SQL = """
SELECT file_key, size // 150 AS est_rows, greatest(1, (size // 150) // 50000) AS partitions,
       greatest(1, (size // 150) // 50000) = 1 AS single_file
FROM landing_files
WHERE file_key NOT IN (SELECT file_key FROM processed_files WHERE file_key IS NOT NULL)
"""

DEAD_LETTER_BACKLOG_SQL = """
WITH f AS (SELECT file_key,
                  max(attempted_at) FILTER (coalesce(retry_count, 0) >= 3 AND handoff_ok) AS dead_lettered_at,
                  first(error ORDER BY attempted_at DESC, attempt_id DESC) AS last_error
           FROM attempts WHERE NOT succeeded GROUP BY 1)
SELECT split_part(file_key, '/', 1) AS source_id, file_key, size, dead_lettered_at, last_error
FROM landing_files JOIN f USING (file_key)
WHERE dead_lettered_at IS NOT NULL AND file_key NOT IN (SELECT file_key FROM processed_files)
"""

QUEUE_DEPTH_BY_HOUR_SQL = """
WITH s AS (SELECT message_id, min_by(succeeded, (attempted_at, attempt_id)) AS acked, min(attempted_at) AS settled_at
           FROM attempts JOIN notifications USING (message_id)
           WHERE succeeded OR (coalesce(retry_count, 0) >= 3 AND handoff_ok) GROUP BY 1),
e AS (SELECT date_trunc('hour', published_at) AS hour, 1 AS p, 0 AS a, 0 AS d FROM notifications
      UNION ALL SELECT date_trunc('hour', settled_at), 0, acked::INT, (NOT acked)::INT FROM s),
h AS (SELECT unnest(generate_series(min(hour), max(hour), INTERVAL 1 HOUR)) AS hour FROM e)
SELECT hour, coalesce(sum(p), 0)::BIGINT AS published, coalesce(sum(a), 0)::BIGINT AS acked,
       coalesce(sum(d), 0)::BIGINT AS dead_lettered,
       (sum(coalesce(sum(p - a - d), 0)) OVER (ORDER BY hour))::BIGINT AS depth
FROM h LEFT JOIN e USING (hour) GROUP BY 1
"""

TRACE_FILES_SQL = """
WITH n AS (SELECT body ->> 'file_key' AS file_key, count(*) AS messages FROM notifications
           WHERE json_valid(body) AND json_type(body) = 'OBJECT' GROUP BY 1),
m AS (SELECT file_key, count(*) AS rows, min(recorded_at) AS loaded_at FROM measurements GROUP BY 1),
d AS (SELECT DISTINCT file_key FROM attempts WHERE NOT succeeded AND coalesce(retry_count, 0) >= 3 AND handoff_ok),
r AS (SELECT DISTINCT file_key FROM processed_files),
k AS (SELECT file_key FROM n UNION SELECT file_key FROM attempts UNION SELECT file_key FROM landing_files
      UNION SELECT file_key FROM r UNION SELECT file_key FROM m)
SELECT file_key,
       CASE WHEN r.file_key IS NOT NULL AND rows > 0 THEN 'loaded' WHEN rows > 0 THEN 'unregistered'
            WHEN r.file_key IS NOT NULL THEN 'registered_only'
            WHEN l.file_key IS NOT NULL AND d.file_key IS NOT NULL THEN 'dead_lettered'
            WHEN l.file_key IS NOT NULL THEN 'pending' ELSE 'missing' END AS state,
       coalesce(messages, 0) AS messages, l.modified_at AS uploaded_at, r.file_key IS NOT NULL AS registered,
       coalesce(rows, 0) AS rows, loaded_at
FROM k LEFT JOIN n USING (file_key) LEFT JOIN m USING (file_key) LEFT JOIN d USING (file_key)
LEFT JOIN r USING (file_key) LEFT JOIN landing_files l USING (file_key)
WHERE k.file_key IS NOT NULL
"""
