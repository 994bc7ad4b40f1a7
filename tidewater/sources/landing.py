"""The landing zone: raw objects uploaded by ships, as ``(file_key, size, modified_at, content)``."""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.schema import BINARY_FILE_SCHEMA, LANDING_SCHEMA


def _qualified(spark: SparkSession, root: str) -> str:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(root)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return str(fs.makeQualified(hpath).toString()).rstrip("/")


def _listing(raw: DataFrame, prefix: str) -> DataFrame:
    # ``path`` keeps the key as stored (spaces are not URL-encoded, unlike _metadata).
    return raw.select(
        F.substring(F.col("path"), len(prefix) + 2, 1 << 30).alias("file_key"),
        F.col("length").alias("size"),
        F.col("modificationTime").alias("modified_at"),
        F.col("content"),
    )


def read_landing(spark: SparkSession, root: str, glob: str = "*") -> DataFrame:
    """Every object under ``root`` (nested folders included) with its key relative to ``root``.

    One row per object. Spark lists all files, on many executors if there are many folders, but
    its sources only read those that hold something; the empty ones, which must be few
    enough for one machine to ask for their times, are added from that listing.
    """
    raw = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", glob)
        .load(root)
    )
    prefix = _qualified(spark, root)
    return _listing(raw, prefix).unionByName(_empty_files(spark, raw, prefix))


def _empty_files(spark: SparkSession, raw: DataFrame, prefix: str) -> DataFrame:
    """The listed files that ``raw`` has no row for."""
    jvm = spark.sparkContext._jvm
    # listed names are URL-encoded, and how they begin differs with where they were listed
    folder = str(jvm.org.apache.hadoop.fs.Path(prefix).toUri().getPath()).rstrip("/") + "/"
    listed = spark.createDataFrame([(unquote(name).split(folder, 1)[1],) for name in raw.inputFiles()], "file_key string")
    held = _listing(raw, prefix).select("file_key")
    found = []
    for row in listed.join(held, "file_key", "left_anti").collect():
        path = jvm.org.apache.hadoop.fs.Path(prefix, row["file_key"])
        status = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(path)
        found.append((row["file_key"], status.getLen(), status.getModificationTime()))
    files = spark.createDataFrame(found, "file_key string, size long, modified long")
    return files.select("file_key", "size", F.timestamp_millis("modified").alias("modified_at"), F.lit(b"").alias("content"))


def landing_stream(
    spark: SparkSession, root: str, max_files_per_trigger: int = 100, glob: str = "*"
) -> DataFrame:
    """The landing zone as a stream of arriving objects, at most ``max_files_per_trigger`` per micro-batch.

    ``maxFileAge`` is lifted so a backfill of old uploads is still offered.
    """
    raw = (
        spark.readStream.format("binaryFile")
        .schema(BINARY_FILE_SCHEMA)
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", glob)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .option("maxFileAge", "100000d")
        .load(root)
    )
    return _listing(raw, _qualified(spark, root))


def landing_table(spark: SparkSession, path: str) -> DataFrame:
    """A landing listing kept as a table (for example a bucket inventory with bodies)."""
    return spark.read.schema(LANDING_SCHEMA).parquet(path).select(*LANDING_SCHEMA.fieldNames())


def landing_table_stream(spark: SparkSession, folder: str, max_files_per_trigger: int = 1) -> DataFrame:
    """A landing listing that grows by Parquet files in ``folder``, read as a stream."""
    return (
        spark.readStream.schema(LANDING_SCHEMA)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .option("maxFileAge", "100000d")
        .parquet(folder)
    )


READ_LANDING_FILES_SQL = "SELECT file_key, size, modified_at, content FROM landing_files"
