"""Live counts over growing tables, kept as streaming state and written as whole results.

The hourly count keeps its running result in the state store (checkpointed), one row per
hour, and rewrites a small result table after every micro-batch. No watermark is set: a late
reading still counts in its own hour. The other streams write what each micro-batch adds,
and a reader sums it up, so they keep no state at all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidewater.operators.records import file_records, file_verdicts
from tidewater.sources.warehouse import Warehouse


def _overwrite_to(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)

    return write


def _start(result: DataFrame, path: str, checkpoint: str, mode: str, available_now: bool) -> StreamingQuery:
    writer = (
        result.writeStream.outputMode(mode)
        .foreachBatch(_overwrite_to(path))
        .option("checkpointLocation", checkpoint)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def records_per_hour_stream(
    measurements: DataFrame, path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Rows per UTC event hour as rows arrive; result (hour, records) rewritten to ``path``."""
    counts = (
        measurements.filter(F.col("event_ts").isNotNull())
        .groupBy(F.window("event_ts", "1 hour").alias("w"))
        .agg(F.count(F.lit(1)).alias("records"))
        .select(F.col("w.start").alias("hour"), "records")
    )
    return _start(counts, path, checkpoint, "complete", available_now)


def ships_per_minute_stream(
    measurements: DataFrame, path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """The ships seen in each load minute, as rows arrive; ``ships_per_minute_total`` counts them.

    Each micro-batch writes its distinct (minute, ship) pairs to its own folder
    ``batch_id=N`` under ``path``, so no set of ships grows in the stream's state. A
    replayed batch writes its folder anew.
    """

    def run_batch(batch: DataFrame, batch_id: int) -> None:
        pairs = batch.select(F.date_trunc("minute", "recorded_at").alias("minute"), "source_id").distinct()
        pairs.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")

    writer = measurements.writeStream.foreachBatch(run_batch).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def ships_per_minute_total(spark: SparkSession, path: str) -> DataFrame:
    """Distinct ships per load minute so far, from ``ships_per_minute_stream``: (minute, ships)."""
    pairs = spark.read.schema("minute timestamp, source_id string").parquet(path)
    return pairs.groupBy("minute").agg(F.count_distinct("source_id").alias("ships"))


def file_status_counts_stream(
    spark: SparkSession, landing: DataFrame, warehouse: Warehouse, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Landing files per validation status as files arrive.

    A micro-batch holds whole files, so each batch classifies its files with the batch
    rules and writes its per-status counts to its own folder ``status_counts/batch_id=N``;
    a replayed batch writes its folder anew, whatever a crash has left there. ``status_counts_total`` reads the running totals.
    """

    def run_batch(batch: DataFrame, batch_id: int) -> None:
        target = f"{warehouse.path('status_counts')}/batch_id={batch_id}"
        # the bodies of many files fit in one stored file, which a single task would read and parse
        files = batch.repartition(4 * batch.sparkSession.sparkContext.defaultParallelism, "file_key")
        counts = file_verdicts(file_records(files)).groupBy("status").agg(F.count(F.lit(1)).alias("files"))
        counts.write.mode("overwrite").parquet(target)

    writer = landing.writeStream.foreachBatch(run_batch).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def status_counts_total(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Running totals of ``file_status_counts_stream``: (status, files)."""
    counts = warehouse.table(spark, "status_counts")
    if counts is None:
        return spark.createDataFrame([], "status string, files bigint")
    return counts.groupBy("status").agg(F.sum("files").cast("bigint").alias("files"))


STREAM_RECORDS_PER_HOUR_SQL = """
SELECT date_trunc('hour', event_ts) AS hour, count(*) AS records
FROM measurements WHERE event_ts IS NOT NULL GROUP BY 1
"""

STREAM_ACTIVE_SHIPS_PER_MINUTE_SQL = """
SELECT date_trunc('minute', recorded_at) AS minute, count(DISTINCT source_id) AS ships
FROM measurements GROUP BY 1
"""
