"""Schemas and fixed vocabularies of the telemetry data model."""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The measurements fact table, one row per loaded reading, in stored order.
MEASUREMENTS_SCHEMA = StructType(
    [
        StructField("file_key", StringType()),
        StructField("measurement", StringType()),
        StructField("source_id", StringType()),
        StructField("event_ts", TimestampType()),
        StructField("date", DateType()),
        StructField("latitude", DoubleType()),
        StructField("longitude", DoubleType()),
        StructField("speed_knots", DoubleType()),
        StructField("recorded_at", TimestampType()),
    ]
)
MEASUREMENT_COLUMNS = [f.name for f in MEASUREMENTS_SCHEMA.fields]

# Merge key of the insert-only merge; event_ts may be NULL and compares null-safe.
MERGE_KEY = ("file_key", "source_id", "event_ts")

# Registry of committed file keys.
REGISTRY_SCHEMA = StructType([StructField("file_key", StringType())])

# Landing zone listing with raw object bodies.
LANDING_SCHEMA = StructType(
    [
        StructField("file_key", StringType()),
        StructField("size", LongType()),
        StructField("modified_at", TimestampType()),
        StructField("content", BinaryType()),
    ]
)

# Rows of Spark's binary file source, declared so a stream never lists the folder to infer it.
BINARY_FILE_SCHEMA = StructType(
    [
        StructField("path", StringType()),
        StructField("modificationTime", TimestampType()),
        StructField("length", LongType()),
        StructField("content", BinaryType()),
    ]
)

NOTIFICATIONS_SCHEMA = StructType(
    [
        StructField("message_id", LongType()),
        StructField("published_at", TimestampType()),
        StructField("body", StringType()),
    ]
)

ATTEMPTS_SCHEMA = StructType(
    [
        StructField("attempt_id", LongType()),
        StructField("message_id", LongType()),
        StructField("file_key", StringType()),
        StructField("retry_count", IntegerType()),
        StructField("succeeded", BooleanType()),
        StructField("error", StringType()),
        StructField("handoff_ok", BooleanType()),
        StructField("attempted_at", TimestampType()),
    ]
)

# Top-level fields a raw record must carry, all non-null, to be loaded.
REQUIRED_FIELDS = ("source_id", "measurement", "timestamp", "values")

# A raw record as parsed: nested ``values`` is kept as JSON text and parsed separately,
# so a non-object ``values`` or one bad field never voids the whole record.
RECORD_DDL = "source_id STRING, measurement STRING, timestamp STRING, values STRING"
VALUES_DDL = "lat DOUBLE, lon DOUBLE, speed_knots DOUBLE"

# Notification message body.
NOTIFICATION_BODY_DDL = (
    "file_key STRING, source_id STRING, measurement STRING, timestamp STRING, "
    "size BIGINT, source_bucket STRING"
)

# Bucket a notification refers to when it names none.
DEFAULT_BUCKET = "telemetry"

# Measurement types a producer knows how to generate; a key naming any other type
# is republished as the first of them.
KNOWN_MEASUREMENTS = ("gps",)

# Validation outcome of a landing file, in the order the rules are tested.
STATUS_UNREADABLE = "unreadable"
STATUS_SCHEMA_MISMATCH = "schema_mismatch"
STATUS_NO_VALID_RECORDS = "no_valid_records"
STATUS_FAILED = "failed"
STATUS_OK = "ok"
STATUSES = (
    STATUS_UNREADABLE,
    STATUS_SCHEMA_MISMATCH,
    STATUS_NO_VALID_RECORDS,
    STATUS_FAILED,
    STATUS_OK,
)

# Sizing rule of the writer: about 150 bytes of JSON per record, and one output
# partition per 50,000 estimated rows.
BYTES_PER_RECORD = 150
ROWS_PER_PARTITION = 50_000

# Rows of a stored file of readings: about 256 MB.
ROWS_PER_FILE = 10_000_000

# Readings that a task sorts at once, in about 250 MB.
RUN_ROWS = 1_000_000

# JSON as the standard has it: no single quotes, no NaN or Infinity.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
