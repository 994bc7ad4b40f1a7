"""Exact deduplication of documents by recipes of content-defined chunks.

Each text, with A-Z lower-cased, is cut where its own bytes say so, about every four
kilobytes, so equal texts are cut alike. Chunks are reduced to identifiers; a text's recipe
is the ordered list of them, and texts are equal when their recipes are. Only recipes are
grouped and compared: a long document is read once and never moves.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from tidewater.llm.frames import add_columns, same_row, with_row_key
from tidewater.session import work_dir
from tidewater.sources.tables import materialize

CHUNK_BYTES = 4096  # mean length of a chunk
_SPREAD = np.uint64(0x9E3779B97F4A7C15)
_CUT_BELOW = np.uint64((1 << 64) // CHUNK_BYTES)
_SLICE = 1 << 20


def chunks(data: bytes) -> Iterator[bytes]:
    """Cut after every eight bytes whose hash falls below a limit."""
    begin = 0
    for base in range(0, max(len(data) - 7, 0), _SLICE):
        count = min(_SLICE, len(data) - 7 - base)
        eights = np.ndarray((count,), "<u8", data, base, (1,))
        for end in (np.flatnonzero(eights * _SPREAD < _CUT_BELOW) + base + 8).tolist():
            yield data[begin:end]
            begin = end
    if begin < len(data):
        yield data[begin:]


def chunk_recipes(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``text_sha256`` (of the lower-cased text) and ``recipe``, and drop the text.

    ``recipe`` lists, in order, a ``digest`` (SHA-256), a ``check`` (an unrelated hash) and
    ``n_bytes`` of each chunk. Null and empty texts have an empty recipe.
    """
    kind = pa.struct([("digest", pa.binary()), ("check", pa.int64()), ("n_bytes", pa.int64())])

    def cut(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        sums, recipes = [], []
        for value in batch.column(text).cast(pa.binary()):
            data = (value.as_py() or b"").lower()  # of bytes: A-Z only
            sums.append(hashlib.sha256(data).hexdigest())
            recipes.append([
                (hashlib.sha256(c).digest(), int.from_bytes(hashlib.blake2b(c, digest_size=8).digest(), "little", signed=True), len(c))
                for c in chunks(data)
            ])
        return {"text_sha256": pa.array(sums, pa.string()), "recipe": pa.array(recipes, pa.list_(kind))}

    ddl = "text_sha256 string, recipe array<struct<digest:binary,check:bigint,n_bytes:bigint>>"
    return add_columns(docs, ddl, cut, drop=[text])


def find_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``__id, __text`` (see ``with_row_key``), ``keep_id``,
    ``group_size``, ``kept`` and ``text_sha256``.

    Of rows with equal texts, the one with the largest id stays; null counts as the empty
    text and as the smallest id. Rows that repeat id and text are one document: all of them
    are counted and ``kept`` alike. Fails if two different chunks ever share an identifier.
    """
    spark = docs.sparkSession
    run = work_dir(spark, "exact-dedup")
    keyed = with_row_key(docs.select(doc_id, text), doc_id, text).select("__id", "__text", F.col(text))
    recipes = materialize(spark, chunk_recipes(keyed, text), f"{run}/recipes")

    # the chunk store: one row per identifier, which must stand for one content
    held = recipes.select(F.inline("recipe")).groupBy("digest").agg(
        *(f(c).alias(f"{f.__name__}_{c}") for f in (F.min, F.max) for c in ("check", "n_bytes"))
    )
    if held.where("min_check != max_check or min_n_bytes != max_n_bytes").limit(1).count():
        raise ValueError("different chunks share a SHA-256 digest")

    listed = recipes.withColumn("ids", F.transform("recipe", lambda c: c["digest"])).drop("recipe")
    groups = listed.groupBy("ids").agg(F.max("__id").alias("keep_id"), F.count("*").alias("group_size"))
    kept = F.col("__id").eqNullSafe(F.col("keep_id"))
    return listed.join(groups, "ids").select("__id", "__text", "keep_id", "group_size", kept.alias("kept"), "text_sha256")


def drop_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one row of each distinct text; its columns stay as they are.

    Of rows that repeat id and text, any one stays.
    """
    found = find_copies(docs, doc_id, text)
    kept = found.where("kept").groupBy("__id", "__text").agg(F.count("*").alias("__repeats"))
    rows = with_row_key(docs, doc_id, text)
    joined = rows.join(kept, same_row(rows, kept)).select(rows["*"], "__repeats")
    single = joined.where("__repeats = 1")
    repeated = joined.where("__repeats > 1").dropDuplicates(["__id", "__text"])
    return single.unionByName(repeated).drop("__id", "__text", "__repeats")
