"""Message-driven ingest as a stream, in which a message may arrive before its file or after it.

Messages and uploads are two streams, joined by file key. Spark keeps what still waits for its
counterpart in the stream's state, without the files' bodies: those are read from the landing
zone once a message and its file have met. A message whose file never comes goes to
``retry_queue`` when its time is up.

Each micro-batch first stores what it found, under its own number and with one load time, and
then ingests the files that no earlier batch had. A batch repeated after a stop finds its own
record and goes on with it, so nothing is settled twice and rows keep their load time.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidewater.plans.ingest import ingest_files
from tidewater.schema import DEFAULT_BUCKET, STATUS_OK
from tidewater.sources.notifications import parse_notifications
from tidewater.sources.tables import path_exists
from tidewater.sources.warehouse import Warehouse

MET = "announced_files"
_MET_DDL = (
    "message_id long, file_key string, published_at timestamp, modified_at timestamp, "
    "registered boolean, loaded_at timestamp, batch_id long"
)


def meet(messages: DataFrame, uploads: DataFrame, keep: str, lateness: str, bucket: str = DEFAULT_BUCKET) -> DataFrame:
    """Each message with its file's upload time, or NULL once ``keep`` has passed without one.

    A message and its file are at most ``keep`` apart, whichever came first. Both streams may be
    out of order by up to ``lateness``; state is kept for the sum of the two.
    """
    named = F.coalesce(F.col("source_bucket") == bucket, F.lit(True))
    announced = (
        parse_notifications(messages, bucket).filter(F.col("valid") & named)
        .select("message_id", "file_key", "published_at").withWatermark("published_at", lateness)
    )
    arrived = uploads.select(F.col("file_key").alias("_key"), "modified_at").withWatermark("modified_at", lateness)
    near = F.expr(f"modified_at between published_at - interval {keep} and published_at + interval {keep}")
    return announced.join(arrived, (F.col("file_key") == F.col("_key")) & near, "left_outer").drop("_key")


def announced_stream(
    spark: SparkSession,
    messages: DataFrame,
    uploads: DataFrame,
    files: DataFrame,
    warehouse: Warehouse,
    checkpoint: str,
    keep: str = "24 hours",
    lateness: str = "24 hours",
    recorded_at: dt.datetime | None = None,
    available_now: bool = True,
    after_data_append: Callable[[int], None] | None = None,
) -> StreamingQuery:
    """Start ingesting files of the landing zone ``files`` as their messages and uploads meet.

    ``messages`` (message_id, published_at, body) and ``uploads`` (file_key, modified_at) are
    streams, ``files`` is the landing zone they speak of, read as a table. ``announced_files``
    tells how far the ingest has come. See :func:`meet` for ``keep`` and ``lateness``.
    """

    def run_batch(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        folder = f"{warehouse.path(MET)}/batch_id={batch_id}"
        met = _met(session, warehouse)
        earlier = met.filter(F.col("batch_id") < batch_id).select("file_key").distinct()
        if path_exists(session, f"{folder}/_SUCCESS"):
            batch.write.format("noop").mode("overwrite").save()  # the state still has to take the batch in
        else:
            stamp = recorded_at or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
            before = warehouse.registry(session).distinct().join(earlier, "file_key", "left_anti")
            found = batch.join(before.withColumn("registered", F.lit(True)), "file_key", "left").select(
                "message_id", "file_key", "published_at", "modified_at",
                F.coalesce("registered", F.lit(False)).alias("registered"),
                F.lit(stamp.isoformat(" ")).cast("timestamp").alias("loaded_at"),
            )
            found.write.mode("overwrite").parquet(folder)
        own = _met(session, warehouse).filter(F.col("batch_id") == batch_id)
        new = own.filter("modified_at is not null and not registered").select("file_key", "loaded_at").distinct()
        new = new.join(earlier, "file_key", "left_anti")
        stamp = new.agg(F.max("loaded_at").cast("string")).first()[0]
        if stamp is not None:
            hook = None if after_data_append is None else (lambda: after_data_append(batch_id))
            ingest_files(session, files.join(new, "file_key", "left_semi"), warehouse, stamp, after_data_append=hook)
        lost = own.filter("modified_at is null").select("message_id", "file_key", F.lit(1).alias("retry_count"))
        queued = warehouse.table(session, "retry_queue")
        if queued is not None:
            lost = lost.join(queued.select("message_id").distinct(), "message_id", "left_anti")
        if not lost.isEmpty():
            warehouse.append(lost, "retry_queue")

    writer = meet(messages, uploads, keep, lateness).writeStream.foreachBatch(run_batch).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def _met(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    path = warehouse.path(MET)
    if not path_exists(spark, path):
        return spark.createDataFrame([], _MET_DDL)
    return spark.read.schema(_MET_DDL).parquet(path)


def announced_files(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Each file that met a message: its messages, how long the first waited, status and rows added.

    ``skipped`` files were registered before the stream met them.
    """
    met = _met(spark, warehouse).filter("modified_at is not null")
    waited = F.unix_seconds(F.min("modified_at")) - F.unix_seconds(F.min("published_at"))
    files = met.groupBy("file_key").agg(
        F.count(F.lit(1)).alias("messages"),
        F.greatest(waited, F.lit(0)).alias("waited_s"),
        F.bool_or("registered").alias("registered"),
        F.min_by("loaded_at", "batch_id").alias("loaded_at"),
    )
    log = warehouse.path("file_status")
    log_ddl = "file_key string, status string, recorded_at timestamp"
    statuses = spark.read.schema(log_ddl).parquet(log) if path_exists(spark, log) else spark.createDataFrame([], log_ddl)
    # counted in the table: a run that stopped after its data append no longer knows what it added
    rows = (
        warehouse.measurements(spark).join(met.select("file_key").distinct(), "file_key", "left_semi")
        .groupBy("file_key", F.col("recorded_at").alias("loaded_at")).agg(F.count(F.lit(1)).alias("rows"))
    )
    return (
        files.join(statuses.withColumnRenamed("recorded_at", "loaded_at").distinct(), ["file_key", "loaded_at"], "left")
        .join(rows, ["file_key", "loaded_at"], "left")
        .withColumn("status", F.when(F.col("registered"), "skipped").otherwise(F.col("status")))
        .select(
            "file_key", "messages", "waited_s", "status",
            F.when(F.col("status") == STATUS_OK, F.coalesce("rows", F.lit(0))).otherwise(0).cast("bigint").alias("rows_added"),
        )
    )
