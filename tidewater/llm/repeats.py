"""Remove passages that an earlier document holds already: a parse into factors.

As in relative Lempel-Ziv coding, a document is read as a sequence of factors, runs of words
copied from a reference, with what is new between them. The reference is the corpus itself:
every document may copy from those with smaller ids. It is indexed by windows of 13 words,
in blocks that Spark deals out by hash.

1. Of the five-word runs within each window, the one with the smallest hash is its anchor.
   Equal windows have equal anchors. Neighbouring windows mostly share theirs and form a
   stretch of about five. Most anchors occur in a single document; their windows can't repeat
   and go no further.
2. A stretch that an earlier document holds as a whole is settled by one comparison. That
   leaves each different stretch once, in the first document that holds it.
3. The windows of these are compared one by one, since copied passages begin and end anywhere.
4. Windows found in an earlier document are joined to factors, each as long as the source
   stays the same. Those that cross from one factor to the next are looked up like all
   others, so no repeated word is missed at a border.

Copies are folded before they are shuffled. Each step is stored, so that the disk holds the
shuffle of one step at a time.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from tidewater.llm.frames import add_columns
from tidewater.llm.hashing import mix, run_hashes, segment_hashes
from tidewater.llm.shingles import word_bounds
from tidewater.session import work_dir
from tidewater.sources.tables import materialize

WINDOW_WORDS = 13
ANCHOR_WORDS = 5
_LONGS = pa.list_(pa.int64())


def _words(text: str | None) -> tuple[bytes, np.ndarray, np.ndarray, np.ndarray]:
    """A text's bytes, where its words begin and end, and their hashes."""
    data = (text or "").encode()
    starts, ends = word_bounds(data)
    return data, starts, ends, segment_hashes(data, starts, ends)


def _anchors(words: np.ndarray, window: int) -> np.ndarray:
    """The anchor of each window of a document."""
    runs = run_hashes(words, ANCHOR_WORDS)
    count = len(words) - window + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    least = runs[:count].copy()
    for i in range(1, window - ANCHOR_WORDS + 1):
        np.minimum(least, runs[i : i + count], out=least)
    return least


def _stretches(words: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """A document's windows and their anchors, where stretches of one anchor begin, and their hashes."""
    windows, anchors = run_hashes(words, window), _anchors(words, window)
    here = np.arange(len(anchors))
    new = np.append(True, anchors[1:] != anchors[:-1])[: len(anchors)]
    # no longer than a window, so that the first and the last window hold all its words
    new |= (here - np.maximum.accumulate(np.where(new, here, 0))) % window == 0
    starts = np.flatnonzero(new)
    lengths = np.diff(starts, append=len(anchors))
    ends = windows[starts + lengths - 1]
    return windows, anchors, starts, mix(mix(windows[starts] + lengths.astype(np.uint64)) ^ ends)


def _shared_anchors(docs: DataFrame, window: int) -> DataFrame:
    """``doc_id, shared``: those of its anchors that another document has too."""

    def anchors(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        found = [np.unique(_anchors(_words(t)[3], window)).view(np.int64) for t in batch.column("text").to_pylist()]
        return {"anchors": pa.array(found, _LONGS)}

    each = add_columns(docs, "anchors array<long>", anchors, drop=["text"]).select("doc_id", F.explode("anchors").alias("anchor"))
    holders = each.groupBy("anchor").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
    shared = each.join(holders.where("first < last").select("anchor"), "anchor", "left_semi")
    return shared.groupBy("doc_id").agg(F.collect_set("anchor").alias("shared"))


def _shared_stretches(docs: DataFrame, marks: DataFrame, window: int) -> DataFrame:
    """``doc_id, hash, windows`` for each different stretch of a document with a shared anchor."""

    def cut(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        hashes, contents = [], []
        for text, marked in zip(batch.column("text").to_pylist(), batch.column("shared")):
            windows, anchors, starts, stretches = _stretches(_words(text)[3], window)
            bounds = np.append(starts, len(windows)).tolist()
            at = np.flatnonzero(np.isin(anchors[starts], marked.values.to_numpy().view(np.uint64)))
            distinct, first = np.unique(stretches[at], return_index=True)
            hashes.append(distinct.view(np.int64))
            contents.append([windows[bounds[i] : bounds[i + 1]].view(np.int64) for i in at[first].tolist()])
        return {"hash": pa.array(hashes, _LONGS), "windows": pa.array(contents, pa.list_(_LONGS))}

    listed = add_columns(docs.join(marks, "doc_id"), "hash array<long>, windows array<array<long>>", cut, drop=["text", "shared"])
    return listed.select("doc_id", F.inline(F.arrays_zip("hash", "windows")))


def _first_holders(rows: DataFrame) -> DataFrame:
    """``hash, source``: the smallest id of each hash that several documents hold."""
    holders = rows.groupBy("hash").agg(F.min("doc_id").alias("source"), F.max("doc_id").alias("last"))
    return holders.where("source < last").drop("last")


def find_repeats(docs: DataFrame, window: int = WINDOW_WORDS, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Add ``factors`` to every row of ``docs``: the runs of words that earlier documents hold.

    A factor has its ``start`` (number of its first word, from 0), its ``length`` in words and
    its ``source``, the id of an earlier document that holds its words. Factors stand in order and overlap by
    less than a window. Words are what ASCII white space separates, unchanged otherwise.

    Documents are compared as given, not by what is left of them. Null and empty texts have no
    words, and texts shorter than a window no factors. Rows that share an id don't repeat one
    another; rows with a null id neither repeat nor are repeated. A given column named
    ``factors`` is replaced.
    """
    if window < ANCHOR_WORDS:
        raise ValueError(f"a window has at least {ANCHOR_WORDS} words")
    spark = docs.sparkSession
    folder = work_dir(spark, "repeats")
    source = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")).where("doc_id is not null")
    marks = materialize(spark, _shared_anchors(source, window), f"{folder}/anchors")
    stretches = materialize(spark, _shared_stretches(source, marks, window), f"{folder}/stretches")
    settled = F.coalesce(F.col("source") < F.col("doc_id"), F.lit(False))
    compared = materialize(spark, stretches.join(_first_holders(stretches), "hash", "left").select(
        "doc_id", F.when(settled, F.col("hash")).alias("hash"), "source", F.when(~settled, F.col("windows")).alias("windows")
    ), f"{folder}/compared")
    single = compared.where("hash is null").select("doc_id", F.explode("windows").alias("hash"))
    found = single.join(_first_holders(single), "hash").where("source < doc_id")
    both = compared.where("hash is not null").select("doc_id", "hash", "source").unionByName(found)
    hits = both.groupBy(F.col("doc_id").alias("__doc")).agg(F.collect_set(F.struct("hash", "source")).alias("__hits"))
    hits = materialize(spark, hits, f"{folder}/hits")
    rows = docs.join(hits, F.col(doc_id).cast("long") == F.col("__doc"), "left").drop("__doc")

    def parse(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        found = []
        for value, hit in zip(batch.column(text).to_pylist(), batch.column("__hits")):
            if hit.is_valid:
                hashes, sources = (hit.values.field(i).to_numpy() for i in (0, 1))
                found.append(_factors(_words(value)[3], hashes.view(np.uint64), sources, window))
            else:
                found.append([])
        return {"factors": pa.array(found, pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "source")])))}

    return add_columns(rows, "factors array<struct<start:long,length:long,source:long>>", parse, drop=["__hits"])


def _factors(words: np.ndarray, repeated: np.ndarray, sources: np.ndarray, window: int) -> list[tuple[int, int, int]]:
    """Join windows that stand in a row and have one source.

    ``repeated`` holds hashes of stretches and of single windows, ``sources`` where each is from.
    """
    windows, _, starts, stretches = _stretches(words, window)
    order = np.argsort(repeated)

    def places(hashes: np.ndarray) -> np.ndarray:
        """Where each hash stands in ``repeated``, or -1."""
        at = order[np.minimum(np.searchsorted(repeated, hashes, sorter=order), len(order) - 1)]
        return np.where(repeated[at] == hashes, at, -1)

    at = np.repeat(places(stretches), np.diff(starts, append=len(windows)))
    at = np.where(at < 0, places(windows), at)
    hit = np.flatnonzero(at >= 0)
    if not len(hit):  # another text under the same id
        return []
    source = sources[at[hit]]
    new = np.flatnonzero((np.diff(hit) > 1) | (np.diff(source) != 0)) + 1
    first, last = np.append(0, new), np.append(new - 1, len(hit) - 1)
    return list(zip(hit[first].tolist(), (hit[last] - hit[first] + window).tolist(), source[first].tolist()))


def kept_words(n_words: int, factors: list[dict] | None) -> np.ndarray:
    """Which of a document's words lie in none of its factors."""
    kept = np.ones(n_words, bool)
    for f in factors or ():
        kept[f["start"] : f["start"] + f["length"]] = False
    return kept


def remove_repeats(docs: DataFrame, window: int = WINDOW_WORDS, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without the words that :func:`find_repeats` finds; the columns stay as they are.

    Each word goes with the white space after it. Texts without repeats, nulls included, are
    unchanged; a text that repeats as a whole becomes empty.
    """
    original = docs.withColumn("__original", F.struct(*docs.columns))
    found = find_repeats(original, window, doc_id, text).select("__original", F.col(text).alias("text"), "factors")

    def cut(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        result = []
        for value, factors in zip(batch.column("text").to_pylist(), batch.column("factors").to_pylist()):
            if factors:
                data = value.encode()
                starts, _ = word_bounds(data)
                kept = kept_words(len(starts), factors)
                edges = np.flatnonzero(np.diff(kept)) + 1  # words where what is kept begins or ends
                bounds = [0, *starts[edges].tolist(), len(data)]
                value = b"".join(data[a:b] for a, b in list(zip(bounds[:-1], bounds[1:]))[0 if kept[0] else 1 :: 2]).decode()
            result.append(value)
        return {"text": pa.array(result, pa.string())}

    changed = add_columns(found, "text string", cut, drop=["factors"])
    return changed.select(*(F.col("text").alias(c) if c == text else F.col("__original")[c].alias(c) for c in docs.columns))
