"""Draw the documents of a corpus that look most like a target, by importance resampling.

A document's features are its runs of one to three words, hashed to buckets. A bucket's gain
is the log of how much more often the target uses it than the corpus does; a document's
weight is the sum over its features. Random luck of the right kind (Gumbel noise) added to
the weights makes drawing the highest scores a draw without replacement by weight.

The scores are put in order by regular sampling: every partition sorts its rows, rows at
regular distances in these runs give splitters, each segment between two splitters gathers
its parts of all runs and is sorted on its own, and the sizes of earlier segments turn places in a
segment into ranks. Only segments that are drawn from move.
"""

from __future__ import annotations

import hashlib
import math
import re
from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from tidewater.llm.frames import add_columns
from tidewater.session import work_dir
from tidewater.sources.tables import materialize

BUCKETS = 10_000
RUN_WORDS = 3
SAMPLES = 50_000  # rows that runs give as splitters, beside one for each run
SAMPLES_PER_SEGMENT = 16
_SLICE = 1 << 17
_IS_WORD = np.zeros(256, bool)  # digits, a to z, and bytes of characters beyond ASCII
_IS_WORD[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True
_WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_NO_WORD = re.compile(rb"[\x00-\x2F\x3A-\x60\x7B-\x7F]")
_LONGEST_STEP = 255  # bytes that a checksum is moved on by at a time


def _checksum_tables() -> tuple[np.ndarray, np.ndarray]:
    """CRC-32 of one byte more, and, per number of bytes, what that many zeros make of a checksum."""
    step = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        step = np.where(step & 1, (step >> 1) ^ np.uint32(0xEDB88320), step >> 1)
    moved = [np.arange(256, dtype=np.uint32)[None, :] << np.arange(0, 32, 8, dtype=np.uint32)[:, None]]
    for _ in range(_LONGEST_STEP):
        moved.append(step[moved[-1] & 0xFF] ^ (moved[-1] >> 8))
    return step, np.stack(moved).ravel()


_STEP, _MOVED = _checksum_tables()


def _word_checksums(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """CRC-32 of each word."""
    sums = np.full(len(starts), 0xFFFFFFFF, np.uint32)
    some, at, left = np.arange(len(starts)), starts, lengths
    while len(some):
        c = sums[some]
        sums[some] = _STEP[(c ^ data[at]) & 0xFF] ^ (c >> 8)
        more = left > 1
        some, at, left = some[more], at[more] + 1, left[more] - 1
    return ~sums


def _joined(first: np.ndarray, second: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Checksums of two byte strings in a row, from those of both and the second one's length."""
    far = np.flatnonzero(length > _LONGEST_STEP)
    if len(far):
        first, length = first.copy(), length.copy()
        while len(far):
            first[far] = _joined(first[far], np.uint32(0), np.full(len(far), _LONGEST_STEP))
            length[far] -= _LONGEST_STEP
            far = far[length[far] > _LONGEST_STEP]
    at = length * 1024
    moved = _MOVED[at + (first & 0xFF)]
    for byte in (1, 2, 3):
        moved = moved ^ _MOVED[at + 256 * byte + ((first >> np.uint32(8 * byte)) & 0xFF)]
    return moved ^ second


def _pieces(texts: list[str | None]) -> Iterator[tuple[int, bytes, int]]:
    """``(text number, bytes, words already seen)``: long texts are cut between words.

    Each further piece begins with the last words of the one before, for the runs across.
    """
    for number, text in enumerate(texts):
        data = (text or "").encode().lower()  # of bytes: A-Z only
        at, carried = 0, []
        while len(data) - at > _SLICE and (border := _NO_WORD.search(data, at + _SLICE)):
            piece = b" ".join([*carried, data[at : border.end()]])
            yield number, piece, len(carried)
            carried, at = _WORD.findall(piece)[1 - RUN_WORDS :], border.end()
        yield number, b" ".join([*carried, data[at:]]), len(carried)


def feature_buckets(texts: list[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """``(text number, bucket, words in the run)`` of every feature, for slices of the texts."""
    held, size = [], 0
    for piece in _pieces(texts):
        held.append(piece)
        size += len(piece[1])
        if size > _SLICE:
            yield _buckets(held)
            held, size = [], 0
    if held:
        yield _buckets(held)


def _buckets(pieces: list[tuple[int, bytes, int]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    numbers, parts, seen = zip(*pieces)
    data = np.frombuffer(b" ".join(parts), np.uint8)
    word = np.zeros(len(data) + 2, np.int8)
    word[1:-1] = _IS_WORD[data]
    change = np.diff(word)
    starts = np.flatnonzero(change == 1)
    lengths = np.flatnonzero(change == -1) - starts
    borders = np.cumsum([0, *(len(p) + 1 for p in parts)])
    first = np.searchsorted(starts, borders)  # number of each piece's first word
    piece = np.repeat(np.arange(len(parts)), np.diff(first))
    place = np.arange(len(starts)) - first[piece]
    owner, known = np.array(numbers)[piece], np.array(seen)[piece]
    words = _word_checksums(data, starts, lengths)
    blank = np.uint32(0x20)
    owners, buckets, runs = [], [], []
    sums = words
    for n in range(1, RUN_WORDS + 1):
        if n > 1:
            ended = ~sums[:-1]
            spaced = ~(_STEP[(ended ^ blank) & 0xFF] ^ (ended >> 8))
            sums = _joined(spaced, words[n - 1 :], lengths[n - 1 :])
        count = len(sums)
        if not count:
            break
        new = (piece[:count] == piece[n - 1 :]) & (place[:count] + n > known[:count])
        owners.append(owner[:count][new])
        buckets.append((sums[new] % BUCKETS).astype(np.int64))
        runs.append(np.full(len(buckets[-1]), n))
    if not owners:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int64)
    return np.concatenate(owners), np.concatenate(buckets), np.concatenate(runs)


def count_features(docs: DataFrame, text: str = "text") -> np.ndarray:
    """How many features of all texts fall in each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for _, buckets, _ in feature_buckets(batch.column(0).to_pylist()):
                total += np.bincount(buckets, minlength=BUCKETS)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS)), pa.array(total)], ["bucket", "n"])

    counts = np.zeros(BUCKETS, np.int64)
    for row in docs.select(text).mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[row.bucket] = row.n
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Log of how much likelier each bucket is in the target, in thousandths, rounded down."""
    s, t = corpus.astype(float), target.astype(float)
    ratio = (t + 1) * (s.sum() + BUCKETS) / ((s + 1) * (t.sum() + BUCKETS))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def _luck(doc_id: object, seed: int) -> int:
    """Gumbel noise in thousandths that depends on the seed and the id only."""
    drawn = int(hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((drawn + 0.5) / 2**32)))


def score_documents(docs: DataFrame, gains: np.ndarray, seed: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Replace each text by ``n_words``, ``n_features``, ``weight`` and ``score``."""

    def score(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        n_words, n_features, weight = (np.zeros(batch.num_rows, np.int64) for _ in range(3))
        for owner, buckets, run in feature_buckets(batch.column(text).to_pylist()):
            n_words += np.bincount(owner[run == 1], minlength=batch.num_rows)
            n_features += np.bincount(owner, minlength=batch.num_rows)
            np.add.at(weight, owner, gains[buckets])
        luck = np.array([_luck(i, seed) for i in batch.column(doc_id).to_pylist()], np.int64)
        return {"n_words": pa.array(n_words), "n_features": pa.array(n_features), "weight": pa.array(weight), "score": pa.array(weight + luck)}

    return add_columns(docs, "n_words long, n_features long, weight long, score long", score, drop=[text])


def sorted_runs(rows: DataFrame, score: str, tie: str, path: str) -> DataFrame:
    """``rows``, each partition sorted from the highest score, ties by ``tie``, and stored.

    ``at`` names a row by its run and its place there: 33 bits hold the place.
    """
    runs = rows.sortWithinPartitions(F.desc(score), F.asc_nulls_first(tie)).withColumn("at", F.monotonically_increasing_id())
    return materialize(rows.sparkSession, runs, path)


def highest(runs: DataFrame, score: str, tie: str, n_rows: int, n_highest: int) -> DataFrame:
    """``at, rank`` of the ``n_highest`` of ``n_rows`` sorted rows, ranked from 1."""
    step = max(n_rows // SAMPLES, 64)
    place = F.col("at").bitwiseAND(F.lit((1 << 33) - 1))
    order = [F.desc(score), F.asc_nulls_first(tie), F.asc("at")]
    samples = [_key(*row) for row in runs.where(place % step == 0).select(score, tie, "at").collect()]
    splitters = sorted(samples)[SAMPLES_PER_SEGMENT::SAMPLES_PER_SEGMENT]

    def locate(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        keys = zip(*(batch.column(c).to_pylist() for c in (score, tie, "at")))
        return {"segment": pa.array([bisect_right(splitters, _key(*key)) for key in keys], pa.int64())}

    placed = add_columns(runs.select(score, tie, "at"), "segment long", locate)
    sizes = {row["segment"]: row["count"] for row in placed.groupBy("segment").count().collect()}
    before, total = {}, 0
    for segment in sorted(sizes):
        if total >= n_highest:
            break
        before[segment] = total
        total += sizes[segment]
    if not before:
        return runs.select("at", F.lit(0).cast("long").alias("rank")).where("false")
    offsets = runs.sparkSession.createDataFrame([*before.items()], "segment long, before long")
    drawn = placed.where(F.col("segment") <= max(before)).withColumn("place", F.row_number().over(Window.partitionBy("segment").orderBy(*order)))
    rank = F.col("before") + F.col("place")
    return drawn.join(F.broadcast(offsets), "segment").select("at", rank.alias("rank")).where(rank <= n_highest)


def _key(score: int, tie: int | None, at: int) -> tuple:
    return -score, tie is not None, tie or 0, at


def resample(
    docs: DataFrame, target: DataFrame, percent: int = 5, min_words: int = 20, seed: int = 42,
    doc_id: str = "doc_id", text: str = "text",
) -> DataFrame:
    """Draw ``percent`` of the documents with at least ``min_words`` words, by likeness to ``target``.

    Returns every row's columns without the text, with ``n_words``, ``n_features``, ``weight``,
    ``score`` and ``rank``: 1 for the first drawn, null for those not drawn. Of equal scores
    the smaller id comes first, a null id before all others. Null and empty texts have no
    features and a weight of 0. Repeated rows are drawn each on their own. Given columns with
    the names of added ones are replaced.
    """
    gains = bucket_gains(count_features(docs, text), count_features(target, text))
    folder = work_dir(docs.sparkSession, "resample")
    names = ("n_words", "n_features", "weight", "score", "rank")
    given = docs.drop(*names)
    rows = given.select(F.col(doc_id).alias("__id"), F.col(text).alias("__text"), F.struct(*(c for c in given.columns if c != text)).alias("__row"))
    runs = sorted_runs(score_documents(rows, gains, seed, "__id", "__text"), "score", "__id", folder)
    long_enough = runs.where(F.col("n_words") >= min_words)
    n_rows = long_enough.count()
    ranks = highest(long_enough, "score", "__id", n_rows, percent * n_rows // 100)
    return runs.join(ranks, "at", "left").select("__row.*", *names)
