"""Upkeep of the live fact table: merge its small files, and remove rows that replays added.

Both rewrite only the files concerned and swap them in one step (see ``sources.live_files``).
"""

from __future__ import annotations

import os
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.schema import MEASUREMENTS_SCHEMA, ROWS_PER_FILE, RUN_ROWS
from tidewater.session import work_dir
from tidewater.sources.live_files import live_files, replace_files, staging_folder
from tidewater.sources.tables import materialize, remove_path
from tidewater.sources.warehouse import Warehouse, scan_measurements, write_clustered

TARGET_BYTES = 256 << 20


def compact_measurements(spark: SparkSession, warehouse: Warehouse, target_bytes: int = TARGET_BYTES) -> int:
    """Merge stored files smaller than half of ``target_bytes``; the number of files replaced.

    At most one such file is left. With one or none to begin with, nothing is written. Rows keep
    every value and stay as often as they are; files that are large enough are not read.
    """
    table = warehouse.path("measurements")

    def small(files: dict[str, int]) -> list[str]:
        return [name for name, size in files.items() if 2 * size < target_bytes]

    files = live_files(spark, table)
    merged = small(files)
    if len(merged) < 2:
        return 0
    rows = scan_measurements(spark, *(f"{table}/{name}" for name in merged))
    parts = max(1, sum(files[name] for name in merged) // target_bytes)
    folder = work_dir(spark, "compaction")
    try:
        # a large file may hold more rows than a task can sort: they are sorted in runs, and a
        # file takes the runs of its slice of time one after another
        write_clustered(rows, folder, -(-rows.count() // RUN_ROWS))
        runs = scan_measurements(spark, folder).withColumn("_row", F.monotonically_increasing_id())
        while True:
            staged = staging_folder(table)
            runs.repartitionByRange(parts, "event_ts", "source_id", "_row").drop("_row").write.parquet(staged)
            written = live_files(spark, staged)
            if parts == 1 or len(small(written)) < 2:
                break
            # the rows take less space than expected: try fewer files
            remove_path(spark, staged)
            parts = max(1, min(parts - 1, sum(written.values()) // target_bytes))
    finally:
        remove_path(spark, folder)
    replace_files(spark, table, merged, staged)
    return len(merged)


def remove_replayed_rows(spark: SparkSession, warehouse: Warehouse) -> int:
    """Remove rows that a later load of the same file inserted again; the number of files rewritten.

    Of the rows with one (file_key, source_id, event_ts), NULLs equal, those of the earliest load
    stay, all of them, whatever their other values. Rows without a file key stay.
    """
    table = warehouse.path("measurements")
    files = live_files(spark, table)
    if not files:
        return 0
    key = ["file_key", "source_id", "event_ts"]
    stored = spark.read.schema(MEASUREMENTS_SCHEMA).parquet(*(f"{table}/{name}" for name in files))
    loads = stored.filter("file_key is not null").groupBy(*key).agg(F.min("recorded_at").alias("first"), F.max("recorded_at").alias("last"))
    folder = work_dir(spark, "replays")
    try:
        repeated = materialize(spark, loads.filter("first < last").select(*(F.col(c).alias(f"_{c}") for c in key), "first"), folder)

        def with_first_load(rows: DataFrame, how: str) -> DataFrame:
            same = [rows[c].eqNullSafe(repeated[f"_{c}"]) for c in key]
            return rows.join(repeated, same, how).withColumn("_replayed", F.coalesce(F.col("recorded_at") > F.col("first"), F.lit(False)))

        named = stored.select(*key, "recorded_at", F.col("_metadata.file_path").alias("_path"))
        paths = with_first_load(named, "inner").filter("_replayed").select("_path").distinct().collect()
        holding = {unquote(row["_path"]).rsplit(f"/{os.path.basename(table)}/", 1)[-1] for row in paths}
        affected = [name for name in files if name in holding]
        if not affected:
            return 0
        kept = with_first_load(scan_measurements(spark, *(f"{table}/{name}" for name in affected)), "left").filter("not _replayed")
        kept = kept.select(*MEASUREMENTS_SCHEMA.fieldNames())
        staged = staging_folder(table)
        count = kept.count()
        write_clustered(kept, staged, -(-count // ROWS_PER_FILE), count=count)
        replace_files(spark, table, affected, staged)
    finally:
        remove_path(spark, folder)
    return len(affected)


WITHOUT_REPLAYED_ROWS_SQL = """
SELECT file_key, measurement, source_id, event_ts, date, latitude, longitude, speed_knots, recorded_at
FROM measurements
QUALIFY file_key IS NULL OR recorded_at = min(recorded_at) OVER (PARTITION BY file_key, source_id, event_ts)
"""
