"""The values of uploaded records that ``measurements`` has no column for."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.columns import event_ts_from_text
from tidewater.operators.records import json_type, record_values
from tidewater.session import work_dir
from tidewater.sources.tables import materialize, remove_path
from tidewater.sources.warehouse import Warehouse

EXTRA_FIELDS = "extra_fields"
_STORED_FIELDS = ("source_id", "measurement", "timestamp")
_STORED_VALUES = ("values.lat", "values.lon", "values.speed_knots")
_RECORD = ["file_key", "position", "source_id", "event_ts"]


def _members(value: Column) -> Column:
    """Name and value of each field of an object, or each element of an array."""
    fields = F.transform(
        F.map_entries(F.try_variant_get(value, "$", "map<string,variant>")),
        lambda e: F.struct(e["key"].alias("name"), e["value"].alias("value")),
    )
    elements = F.transform(
        F.try_variant_get(value, "$", "array<variant>"),
        lambda v, i: F.struct(i.cast("string").alias("name"), v.alias("value")),
    )
    return F.when(json_type(value) == "object", fields).otherwise(elements)


def _text_of(record: Column, field: str) -> Column:
    return F.when(json_type(F.try_variant_get(record, f"$.{field}", "variant")) == "string", F.try_variant_get(record, f"$.{field}", "string"))


def extra_fields(files: DataFrame, folder: str) -> DataFrame:
    """One row per text, number or boolean at any depth of a record, except the stored ones.

    ``field`` joins the names that lead to the value by dots. Each turn opens the objects and
    arrays of the last, which is stored under ``folder``; records are rarely deeper than three.
    """
    spark = files.sparkSession
    record = F.col("record")
    records = files.select("file_key", F.posexplode(record_values(F.col("content"))).alias("position", "record")).filter(json_type(record) == "object")
    level = records.select(
        "file_key", "position", _text_of(record, "source_id").alias("source_id"),
        event_ts_from_text(_text_of(record, "timestamp")).alias("event_ts"), F.explode(_members(record)).alias("m"),
    ).select(*_RECORD, F.col("m.name").alias("field"), F.col("m.value").alias("value")).filter(~F.col("field").isin(*_STORED_FIELDS))
    found = []
    nested = F.col("kind").isin("object", "array")
    while True:
        depth = len(found)
        level = materialize(spark, level.withColumn("kind", json_type(F.col("value"))), f"{folder}/level-{depth}")
        found.append(level.filter(F.col("kind").isin("string", "number", "boolean")))
        if level.filter(nested).isEmpty():
            break
        inner = level.filter(nested).select(*_RECORD, "field", F.explode(_members(F.col("value"))).alias("m"))
        level = inner.select(*_RECORD, F.concat_ws(".", "field", "m.name").alias("field"), F.col("m.value").alias("value"))
        if depth == 0:  # a dot in a name doesn't make a field of the record one of its values
            level = level.filter(~F.col("field").isin(*_STORED_VALUES))
    rows = found[0]
    for deeper in found[1:]:
        rows = rows.unionByName(deeper)
    is_number = F.col("kind") == "number"
    return rows.select(
        *_RECORD, "field",
        F.when(~is_number, F.try_variant_get("value", "$", "string")).alias("text"),
        F.when(is_number, F.try_variant_get("value", "$", "double")).alias("number"),
    )


def keep_extra_fields(spark: SparkSession, files: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Append the extra values of files not yet seen to the table ``extra_fields``; that table.

    A file is known by its rows there. One without any is read again and adds none.
    """
    stored = warehouse.table(spark, EXTRA_FIELDS)
    if stored is not None:
        files = files.join(stored.select("file_key").distinct(), "file_key", "left_anti")
    folder = work_dir(spark, "extra-fields")
    try:
        warehouse.append(extra_fields(files, folder), EXTRA_FIELDS)
    finally:
        remove_path(spark, folder)
    return warehouse.table(spark, EXTRA_FIELDS)
