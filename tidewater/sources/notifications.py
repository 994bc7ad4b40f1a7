"""File-ready notifications: message bodies decoded into file references."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.schema import DEFAULT_BUCKET, NOTIFICATION_BODY_DDL, STRICT_JSON


def parse_notifications(messages: DataFrame, default_bucket: str = DEFAULT_BUCKET) -> DataFrame:
    """Decode ``body`` JSON into file_key, source_id, measurement, timestamp, size, bucket, valid.

    A body that is not a JSON object yields NULL fields; ``bucket`` falls back to
    ``default_bucket`` and ``size`` to 0. ``valid`` means a JSON object with a non-null file_key.
    Extra fields are ignored and texts are kept exactly.
    """
    # in brackets, anything after the first value makes the text invalid
    wrapped = F.concat(F.lit("["), F.col("body"), F.lit("]"))
    one = F.size(F.from_json(wrapped, "array<string>", STRICT_JSON)) == 1
    is_object = F.coalesce(one & F.json_object_keys("body").isNotNull(), F.lit(False))
    body = F.when(is_object, F.from_json("body", NOTIFICATION_BODY_DDL, STRICT_JSON))
    return messages.select(
        "message_id",
        *[c for c in ("published_at",) if c in messages.columns],
        body.getField("file_key").alias("file_key"),
        body.getField("source_id").alias("source_id"),
        body.getField("measurement").alias("measurement"),
        body.getField("timestamp").alias("timestamp"),
        F.coalesce(body.getField("size"), F.lit(0).cast("bigint")).alias("size"),
        F.coalesce(body.getField("source_bucket"), F.lit(default_bucket)).alias("bucket"),
        # bucket as written, NULL when the body names none
        body.getField("source_bucket").alias("source_bucket"),
        F.coalesce(is_object & body.getField("file_key").isNotNull(), F.lit(False)).alias("valid"),
    )


PARSE_NOTIFICATIONS_SQL = """
WITH n AS (SELECT message_id, body, coalesce(json_valid(body) AND json_type(body) = 'OBJECT', false) AS obj
           FROM notifications)
SELECT message_id,
       CASE WHEN obj THEN body ->> 'file_key' END AS file_key,
       CASE WHEN obj THEN body ->> 'source_id' END AS source_id,
       CASE WHEN obj THEN body ->> 'measurement' END AS measurement,
       CASE WHEN obj THEN body ->> 'timestamp' END AS timestamp,
       coalesce(CASE WHEN obj AND json_type(body, '$.size') IN ('BIGINT', 'UBIGINT')
                     THEN CAST(body ->> 'size' AS BIGINT) END, 0) AS size,
       coalesce(CASE WHEN obj THEN body ->> 'source_bucket' END, 'telemetry') AS bucket,
       coalesce(obj AND (body ->> 'file_key') IS NOT NULL, false) AS valid
FROM n
"""
