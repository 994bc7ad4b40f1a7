"""Replace files of a live Parquet table in one step.

Parquet folders have no transactions: a reader takes every file it finds. Here new files are
first written in full to a hidden folder inside the table. One small log entry, put in place by a
single rename, then says which files they replace. Until that rename readers see the old
version, from then on the new one, and a run stopped anywhere leaves one of the two.

Files that were replaced stay on the disk, since readers may still be using them;
``unused_files`` lists them for the storage's clean-up. One writer at a time may replace files.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import SparkSession

from tidewater.sources.tables import path_class

_LOG = "_live"


def _file_system(spark: SparkSession, path: str):
    hpath = path_class(spark)(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _stored_files(spark: SparkSession, table: str) -> dict[str, int]:
    """Sizes of all Parquet files under the table, hidden folders included, by relative name."""
    root, fs = _file_system(spark, table)
    prefix = len(str(fs.makeQualified(root).toString()).rstrip("/")) + 1
    found, listed = {}, fs.listFiles(root, True)
    while listed.hasNext():
        status = listed.next()
        name = str(status.getPath().toString())[prefix:]
        if name.endswith(".parquet") and not name.rsplit("/", 1)[-1].startswith(("_", ".")):
            found[name] = status.getLen()
    return found


def _latest(spark: SparkSession, table: str) -> tuple[int, dict]:
    """Number and content of the last log entry; 0 if files were never replaced."""
    folder, fs = _file_system(spark, f"{table}/{_LOG}")
    if not fs.exists(folder):
        return 0, {"replaced": [], "added": []}
    entries = [str(status.getPath().getName()) for status in fs.listStatus(folder)]
    last = max((name for name in entries if name.endswith(".json")), default=None)
    if last is None:
        return 0, {"replaced": [], "added": []}
    stream = fs.open(_file_system(spark, f"{table}/{_LOG}/{last}")[0])
    try:
        return int(last.split(".")[0]), json.loads(spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def live_files(spark: SparkSession, table: str) -> dict[str, int]:
    """The files that make up the table now, by name relative to it, with their sizes."""
    _, entry = _latest(spark, table)
    replaced, added = set(entry["replaced"]), set(entry["added"])
    return {
        name: size for name, size in _stored_files(spark, table).items()
        if name in added or (name not in replaced and not name.startswith("_"))
    }


def live_paths(spark: SparkSession, table: str) -> list[str]:
    """What to read for the table: its folder, or single files once some were replaced."""
    if not _latest(spark, table)[0]:
        return [table]
    return [f"{table}/{name}" for name in live_files(spark, table)]


def unused_files(spark: SparkSession, table: str) -> list[str]:
    """Files that are no longer read: replaced ones and what stopped runs left."""
    live = live_files(spark, table)
    return [f"{table}/{name}" for name in _stored_files(spark, table) if name not in live]


def staging_folder(table: str) -> str:
    """A fresh hidden folder inside the table, for files that are to replace others."""
    return f"{table}/_files-{uuid.uuid4().hex[:12]}"


def replace_files(spark: SparkSession, table: str, old: list[str], staged: str) -> None:
    """Let the complete files in ``staged`` take the place of the ``old`` ones (relative names)."""
    number, entry = _latest(spark, table)
    stored = _stored_files(spark, table)
    new = [name for name in stored if name.startswith(staged[len(table) + 1 :] + "/")]
    gone = set(old)
    entry = {
        "replaced": sorted((set(entry["replaced"]) | gone) & set(stored)),
        "added": sorted((set(entry["added"]) - gone) | set(new)),
    }
    draft, fs = _file_system(spark, f"{table}/{_LOG}/{uuid.uuid4().hex}.draft")
    stream = fs.create(draft, False)
    stream.write(bytearray(json.dumps(entry).encode()))
    stream.close()
    if not fs.rename(draft, _file_system(spark, f"{table}/{_LOG}/{number + 1:010d}.json")[0]):
        raise RuntimeError(f"another run is replacing files of {table}")
