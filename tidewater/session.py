"""Session settings the jobs rely on, and the shared folder they write to."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job needs: UTC for all date arithmetic, microsecond timestamps
# in Parquet (the INT96 default has no usable min/max statistics), adaptive
# execution for runtime partition coalescing, join choice and skew splitting, and
# field-level JSON error handling.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # A mistyped field in a JSON record (``"lat": "north"``) nulls that field only.
    "spark.sql.json.enablePartialResults": "true",
    # An object that repeats a name is still one record; the last value counts.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Python workers share an executor with its heap: rows with whole documents go to them in
    # small batches (the default is 10,000 rows).
    "spark.sql.execution.arrow.maxRecordsPerBatch": "1000",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings above to a session passed in by the caller."""
    for key, value in SESSION_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    Read from the session (``spark.checkpoint.dir`` or the context's checkpoint
    folder). Only when neither is set and Spark runs in one process, as on a laptop or in
    tests, a private folder is created and registered as the checkpoint folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        configured = tempfile.mkdtemp(prefix="tidewater-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir().rstrip("/")


def work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, not yet existing folder for one job run under the shared folder."""
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"
