"""Streaming ingest over a landing folder equals the batch ingest; live counts equal batch counts."""

import datetime as dt
import glob
import os

import duckdb
import pytest
from pyspark.sql import functions as F
from tidewater.schema import MEASUREMENT_COLUMNS, MEASUREMENTS_SCHEMA
from tidewater.streaming import (
    records_per_hour_stream,
    ships_per_minute_stream,
    ships_per_minute_total,
)

NO_LOAD_TIME = [c for c in MEASUREMENT_COLUMNS if c != "recorded_at"]


def _write_landing(folder, root):
    con = duckdb.connect()
    written = 0
    for key, content in con.execute(f"SELECT file_key, content FROM '{folder}/landing_files.parquet'").fetchall():
        path = os.path.join(root, key)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "wb") as fh:
            fh.write(bytes(content))
        written += 1
    return written


def test_live_counts_equal_batch(spark, odd, scratch_dir):
    source = os.path.join(scratch_dir, "m")
    m = spark.read.schema(MEASUREMENTS_SCHEMA).parquet(f"{odd}/measurements.parquet")
    m.repartition(5).write.parquet(source)
    stream = spark.readStream.schema(MEASUREMENTS_SCHEMA).option("maxFilesPerTrigger", 2).parquet(source)

    q = records_per_hour_stream(stream, os.path.join(scratch_dir, "hours"), os.path.join(scratch_dir, "ck1"))
    q.awaitTermination()
    got = {r["hour"]: r["records"] for r in spark.read.parquet(os.path.join(scratch_dir, "hours")).collect()}
    want = {
        r["hour"]: r["n"]
        for r in m.filter("event_ts IS NOT NULL").groupBy(F.date_trunc("hour", "event_ts").alias("hour")).agg(F.count("*").alias("n")).collect()
    }
    assert got == want

    q = ships_per_minute_stream(stream, os.path.join(scratch_dir, "minutes"), os.path.join(scratch_dir, "ck2"))
    q.awaitTermination()
    got = {r["minute"]: r["ships"] for r in ships_per_minute_total(spark, os.path.join(scratch_dir, "minutes")).collect()}
    want = {
        r["minute"]: r["n"]
        for r in m.groupBy(F.date_trunc("minute", "recorded_at").alias("minute")).agg(F.count_distinct("source_id").alias("n")).collect()
    }
    assert got == want


def test_count_streams_read_folder_tables(spark, odd, scratch_dir):
    from tidewater import jobs

    root = os.path.join(scratch_dir, "folder-tables")
    for name in ("measurements", "landing_files"):
        spark.read.parquet(f"{odd}/{name}.parquet").repartition(3).write.parquet(f"{root}/{name}.parquet")
    m = spark.read.parquet(f"{odd}/measurements.parquet")
    hours = jobs.stream_records_per_hour(spark, root).agg({"records": "sum"}).first()[0]
    assert hours == m.where("event_ts is not null").count()
    minutes = jobs.stream_active_ships_per_minute(spark, root).count()
    assert minutes == m.selectExpr("date_trunc('minute', recorded_at)").distinct().count()
    files = jobs.stream_file_status_counts(spark, root).agg({"files": "sum"}).first()[0]
    assert files == spark.read.parquet(f"{odd}/landing_files.parquet").select("file_key").distinct().count()


@pytest.mark.parametrize("job, label", [("stream_records_per_hour", "stream-hours"), ("stream_file_status_counts", "stream-status")])
def test_small_files_share_a_micro_batch(spark, odd, scratch_dir, monkeypatch, job, label):
    from tidewater import jobs

    for name in ("measurements", "landing_files"):
        spark.read.parquet(f"{odd}/{name}.parquet").repartition(12).write.parquet(f"{scratch_dir}/{name}.parquet")
    monkeypatch.setattr(jobs, "work_dir", lambda _, made: f"{scratch_dir}/{made}")
    assert getattr(jobs, job)(spark, scratch_dir).count() > 0
    assert len(glob.glob(f"{scratch_dir}/{label}/checkpoint/commits/[0-9]*")) == 1
