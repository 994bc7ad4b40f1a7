"""From raw landing objects to validated, flattened readings.

A landing object is meant to be a UTF-8 JSON array of records (a lone object counts as
one record). Records are exploded to one row each and parsed once, inside whole-stage
codegen. Per-file verdicts are a grouped aggregate over those rows; because all records
of a file come from one input row, the map-side partial aggregate already reduces each
file to a single row, so that shuffle carries one small row per file. The only size limit,
shared by any JSON reader, is that one file fits in a task.

Status of a file, first rule that applies:

* ``unreadable``: not one JSON array or object (empty, truncated, newline-delimited, not JSON);
* ``schema_mismatch``: no records, or one of the required fields is a key in no record;
* ``no_valid_records``: no record has all required fields non-null;
* ``failed``: no record's ``values`` is an object holding ``lat`` (it cannot be mapped);
* ``ok``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.functions.columns import as_of_ts, built_once, event_ts_from_text, written_date
from tidewater.schema import (
    MEASUREMENT_COLUMNS,
    RECORD_DDL,
    REQUIRED_FIELDS,
    STATUS_FAILED,
    STATUS_NO_VALID_RECORDS,
    STATUS_OK,
    STATUS_SCHEMA_MISMATCH,
    STATUS_UNREADABLE,
    STRICT_JSON,
    VALUES_DDL,
)
from tidewater.session import work_dir
from tidewater.sources.tables import materialize

# Stands in for the record list of an unreadable body, so one generator pass marks it;
# it can never be the text of a parsed JSON record.
_UNREADABLE = "\u0000unreadable"


# A text that stands in an array, or names a field, and may begin like an object.
_TEXT_LIKE_OBJECT = r'[\[,]\s*"\s*[{\\]'


def _wrapped(content: Column) -> tuple[Column, Column]:
    """A raw body as text, and the same in brackets if it is valid UTF-8.

    The JSON parser stops after the first value and ignores what follows. In brackets, a body
    parses as a one-element array exactly when it is one JSON value: two concatenated arrays,
    newline-delimited objects or trailing bytes make it invalid.
    """
    text = content.cast("string")
    return text, F.when(F.is_valid_utf8(text), F.concat(F.lit("["), text, F.lit("]")))


def _is_object_text(text: Column) -> Column:
    return text.rlike(r"^\s*\{")


def record_values(content: Column) -> Column:
    """Each record of a raw body as a VARIANT, which knows its type; NULL when unreadable."""
    text, wrapped = _wrapped(content)
    nested = F.from_json(wrapped, "array<array<variant>>", STRICT_JSON)
    # a lambda's argument is worked out once; an expression named twice is parsed twice
    as_array = F.transform(F.array(nested), lambda body: F.when(F.size(body) == 1, F.element_at(body, 1)))[0]
    lone_object = F.when(_is_object_text(text), F.from_json(wrapped, "array<variant>", STRICT_JSON))
    single = F.transform(F.array(lone_object), lambda body: F.when(F.size(body) == 1, body))[0]
    return F.coalesce(as_array, single)


def record_texts(content: Column) -> Column:
    """The JSON text of each record of a raw body, or NULL when the body is unreadable.

    Parsed as an array of arrays of texts, an array body's records come out in one pass; a lone
    object is the one-record case. That pass drops the quotes of records that are mere texts,
    which only matters where such a text could pass for an object; those bodies are parsed by type.
    """
    text, wrapped = _wrapped(content)
    nested = F.from_json(wrapped, "array<array<string>>", STRICT_JSON)
    as_array = F.transform(F.array(nested), lambda body: F.when(F.size(body) == 1, F.element_at(body, 1)))[0]
    single = F.when(_is_object_text(text), F.from_json(wrapped, "array<string>", STRICT_JSON))
    lone_object = F.transform(
        F.array(single),
        lambda body: F.when((F.size(body) == 1) & F.json_object_keys(F.element_at(body, 1)).isNotNull(), body),
    )[0]
    by_type = F.transform(record_values(content), lambda record: F.to_json(record))
    return F.when(text.rlike(_TEXT_LIKE_OBJECT), by_type).otherwise(F.coalesce(as_array, lone_object))


def _true(c: Column) -> Column:
    return F.coalesce(c, F.lit(False))


@built_once
def _exploded() -> list[Column]:
    texts = F.coalesce(record_texts(F.col("content")), F.array(F.lit(_UNREADABLE)))
    return [F.posexplode_outer(texts).alias("position", "record")]


@built_once
def _marked() -> list[Column]:
    unreadable = _true(F.col("record") == _UNREADABLE)
    return [
        unreadable.alias("unreadable"),
        F.when(~unreadable, F.col("position")).alias("position"),
        F.when(~unreadable, F.col("record")).alias("record"),
    ]


def file_records(
    files: DataFrame,
    recorded_at: str | dt.datetime | Column | None = None,
    spread: int | None = None,
) -> DataFrame:
    """One row per record of every file, with its checks and its flattened reading.

    An unreadable file gives one row with ``unreadable`` true, an empty array one row with
    NULL ``position``. Columns: file_key, [size, modified_at], unreadable, position, record,
    has_<field> for each required field, valid, has_lat, and the nine reading columns
    (reading file_key is the file's key).

    A file's records all come out of one task. For batches holding large files, ``spread``
    deals the record texts round-robin over that many partitions before they are parsed.
    """
    stamp = recorded_at if isinstance(recorded_at, Column) else as_of_ts(recorded_at)
    keep = [c for c in ("size", "modified_at") if c in files.columns]
    exploded = files.select("file_key", *keep, *_exploded())
    if spread:
        exploded = exploded.repartition(int(spread))
    return read_records(exploded.select("file_key", *keep, *_marked()), stamp)


def read_records(records: DataFrame, stamp: Column) -> DataFrame:
    """Add the checks and the flattened reading to rows of file_key, position and record text."""
    return records.select("*", *_parsed()).select(*records.columns, *_reading(), stamp.alias("recorded_at"))


@built_once
def _parsed() -> list[Column]:
    return [F.json_object_keys("record").alias("_keys"), F.from_json("record", RECORD_DDL).alias("_p")]


@built_once
def _reading() -> list[Column]:
    p = F.col("_p")
    valid = None
    for name in REQUIRED_FIELDS:
        term = p[name].isNotNull()
        valid = term if valid is None else valid & term
    values_text = p["values"]
    # a map tells an object from a text that merely looks like one
    held = F.from_json("record", "values MAP<STRING, STRING>", STRICT_JSON)["values"]
    v = F.when(held.isNotNull(), F.from_json(values_text, VALUES_DDL, STRICT_JSON))
    return [
        *[_true(F.array_contains("_keys", name)).alias(f"has_{name}") for name in REQUIRED_FIELDS],
        _true(valid).alias("valid"),
        _true(F.map_contains_key(held, "lat")).alias("has_lat"),
        p["measurement"].alias("measurement"),
        p["source_id"].alias("source_id"),
        event_ts_from_text(p["timestamp"]).alias("event_ts"),
        written_date(p["timestamp"]).alias("date"),
        v["lat"].alias("latitude"),
        v["lon"].alias("longitude"),
        v["speed_knots"].alias("speed_knots"),
    ]


def file_verdicts(records: DataFrame) -> DataFrame:
    """Per file: status, records, valid, rejected and the earliest and latest parseable
    times of its valid records."""
    keep = [c for c in ("size", "modified_at") if c in records.columns]
    agg = records.groupBy("file_key").agg(*[F.first(c).alias(c) for c in keep], *_file_checks())
    return agg.select("file_key", *keep, *_verdict())


@built_once
def _file_checks() -> list[Column]:
    return [
        F.bool_or("unreadable").alias("_unreadable"),
        F.count_if(F.col("position").isNotNull()).alias("records"),
        F.count_if("valid").alias("valid"),
        *[F.bool_or(f"has_{name}").alias(f"_has_{name}") for name in REQUIRED_FIELDS],
        F.bool_or("has_lat").alias("_any_lat"),
        F.min(F.when(F.col("valid"), F.col("event_ts"))).alias("min_event_ts"),
        F.max(F.when(F.col("valid"), F.col("event_ts"))).alias("max_event_ts"),
    ]


@built_once
def _verdict() -> list[Column]:
    all_keys = None
    for name in REQUIRED_FIELDS:
        term = F.col(f"_has_{name}")
        all_keys = term if all_keys is None else all_keys & term
    status = (
        F.when(F.col("_unreadable"), F.lit(STATUS_UNREADABLE))
        .when((F.col("records") == 0) | ~all_keys, F.lit(STATUS_SCHEMA_MISMATCH))
        .when(F.col("valid") == 0, F.lit(STATUS_NO_VALID_RECORDS))
        .when(~F.col("_any_lat"), F.lit(STATUS_FAILED))
        .otherwise(F.lit(STATUS_OK))
    )
    return [
        status.alias("status"),
        F.col("records"),
        F.col("valid"),
        (F.col("records") - F.col("valid")).alias("rejected"),
        F.col("min_event_ts"),
        F.col("max_event_ts"),
    ]


def readings(records: DataFrame) -> DataFrame:
    """The nine-column readings of the valid records in ``records`` (no status check)."""
    return records.filter(F.col("valid")).select(*MEASUREMENT_COLUMNS)


def ok_readings(records: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Readings of the valid records of files whose verdict is ``ok``.

    A left-semi join on the file key; adaptive execution turns it into a broadcast join
    when the verdicts, one small row per file, measure under the broadcast threshold.
    """
    ok_keys = verdicts.filter(F.col("status") == STATUS_OK).select("file_key")
    return readings(records).join(ok_keys, "file_key", "left_semi").select(*MEASUREMENT_COLUMNS)


def classify_files(files: DataFrame) -> DataFrame:
    """One status per landing file with its record and valid-record counts."""
    return file_verdicts(file_records(files)).select("file_key", "status", "records", "valid")


def parse_records(files: DataFrame) -> DataFrame:
    """One row per JSON record of each readable file: file_key, 0-based position, compact record text."""
    return files.select("file_key", F.posexplode(record_values(F.col("content"))).alias("position", "value")).select(
        "file_key", "position", F.coalesce(F.to_json("value"), F.lit("null")).alias("record")
    )


def json_type(value: Column) -> Column:
    """Type of a VARIANT: object, array, string, boolean, null or number; "number" for SQL NULL, too."""
    kind = F.schema_of_variant(value)
    return (
        F.when(kind.startswith("OBJECT"), "object")
        .when(kind.startswith("ARRAY"), "array")
        .when(kind == "STRING", "string")
        .when(kind == "BOOLEAN", "boolean")
        .when(kind == "VOID", "null")
        .otherwise("number")
    )


def profile_fields(files: DataFrame) -> DataFrame:
    """Which fields, of which JSON types, the records of each measurement type really have.

    ``field`` is a name at the top of a record or, as ``values.NAME``, inside its ``values``.
    Returns records and files that have it, all records of that measurement, and the first and
    last upload. A file's records are counted in the task that parses them.
    """
    record = F.col("record")

    def fields(path: str, prefix: str) -> Column:
        held = F.map_entries(F.try_variant_get(record, path, "map<string,variant>"))
        named = F.transform(held, lambda e: F.struct(F.concat(F.lit(prefix), e["key"]).alias("field"), json_type(e["value"]).alias("json_type")))
        return F.coalesce(named, F.array().cast("array<struct<field:string,json_type:string>>"))

    measurement = F.try_variant_get(record, "$.measurement", "variant")
    every = F.array(F.struct(F.lit(None).cast("string").alias("field"), F.lit(None).cast("string").alias("json_type")))  # counts the records
    listed = (
        files.select("file_key", "modified_at", F.explode(record_values(F.col("content"))).alias("record"))
        .filter(json_type(record) == "object")
        .select(
            "file_key", "modified_at",
            F.when(json_type(measurement) == "string", F.try_variant_get(record, "$.measurement", "string")).alias("measurement"),
            F.explode(F.array_distinct(F.concat(every, fields("$", ""), fields("$.values", "values.")))).alias("f"),
        )
        .select("file_key", "modified_at", "measurement", "f.*")
    )
    per_file = listed.groupBy("measurement", "field", "json_type", "file_key").agg(F.count(F.lit(1)).alias("n"), F.min("modified_at").alias("at"))
    counts = per_file.groupBy("measurement", "field", "json_type").agg(
        F.sum("n").alias("records"), F.count(F.lit(1)).alias("files"), F.min("at").alias("first_upload"), F.max("at").alias("last_upload")
    )
    totals = counts.filter("field is null").select(F.col("measurement").alias("_m"), F.col("records").alias("of_records"))
    return counts.filter("field is not null").join(totals, F.col("measurement").eqNullSafe(F.col("_m"))).select(
        "measurement", "field", "json_type", "records", "of_records", "files", "first_upload", "last_upload"
    )


def filter_valid_records(files: DataFrame) -> DataFrame:
    """Per file with at least one record: records kept (all required fields non-null) and rejected."""
    return (
        file_records(files)
        .filter(F.col("position").isNotNull())
        .groupBy("file_key")
        .agg(F.count_if("valid").alias("kept"), F.count_if(~F.col("valid")).alias("rejected"))
    )


def flatten_records(files: DataFrame, recorded_at: str | dt.datetime | None = None) -> DataFrame:
    """The nine-column readings of the valid records of every ``ok`` file, stamped with ``recorded_at``.

    Verdicts and readings both come from the parsed records, which are stored once.
    """
    spark = files.sparkSession
    records = materialize(spark, file_records(files, recorded_at).drop("record"), work_dir(spark, "flatten"))
    return ok_readings(records, file_verdicts(records))
