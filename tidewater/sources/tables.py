"""Table locations: a table named ``t`` under a root folder lives at ``{root}/t.parquet``.

That path may be a single Parquet file or a folder of them; Spark reads both alike.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def path_class(spark: SparkSession):
    """Hadoop's ``Path``, found by its full name: step by step, each package is first sought as a class."""
    return getattr(spark.sparkContext._jvm, "org.apache.hadoop.fs.Path")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on whatever file system the path names (local, HDFS, object store)."""
    hpath = path_class(spark)(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether a path names an existing folder."""
    hpath = path_class(spark)(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def read_table(spark: SparkSession, root: str, name: str, schema: StructType | None = None) -> DataFrame:
    """Read table ``name`` under ``root``; with a schema, columns absent from the files read as NULL."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(root, name))


def materialize(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet to ``path`` and read it back, cutting its lineage.

    Use a folder on shared storage (under the checkpoint folder): a lost executor then
    only re-reads files, and later steps never recompute ``df`` from changed inputs. The
    shuffle files that led to it are deleted at once: a job of many steps would fill the disks.
    """
    previous = spark.conf.get(_FREE_SHUFFLES)
    spark.conf.set(_FREE_SHUFFLES, "true")
    try:
        df.write.mode("overwrite").parquet(path)
    finally:
        spark.conf.set(_FREE_SHUFFLES, previous)
    # the schema is known: reading it back needs no footer inference
    return spark.read.schema(df.schema).parquet(path)


def remove_path(spark: SparkSession, path: str) -> None:
    """Delete a folder this process created (scratch of a finished run)."""
    hpath = path_class(spark)(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)


def move_files(spark: SparkSession, source: str, table: str) -> list[str]:
    """Move the complete data files of a folder into a table's folder; their new paths.

    Both must be on one file system. A missing ``source`` has nothing to move. One write to several
    folders repeats its file names in them, so the files get new ones.
    """
    if not path_exists(spark, source):
        return []
    make = path_class(spark)
    target = make(table)
    fs = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.mkdirs(target)
    moved, move = [], uuid.uuid4().hex[:12]
    for status in fs.listStatus(make(source)):
        name = status.getPath().getName()
        if status.isFile() and not name.startswith(("_", ".")):
            if not fs.rename(status.getPath(), make(target, f"{move}-{name}")):
                raise OSError(f"could not move {status.getPath()} to {table}")
            moved.append(f"{table}/{move}-{name}")
    return moved
