"""Store documents as compressed token ids in files of their own, in order of their ids.

A file is a run of segments with a marker after each. A segment holds whole documents: a
header with its sizes, an index of document ids and lengths, and the blocks of
:mod:`tidewater.llm.id_codec`. Index and blocks carry checksums.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from tidewater.llm.id_codec import decode_blocks, encode_blocks
from tidewater.llm.packing import crc32_of_ids
from tidewater.llm.pretokens import piece_table

MAGIC = b"TWIDS\x00\x02\n"
MARKER = b"\n--end of segment--\n"
_HEADER = struct.Struct("<8sQQQII")  # magic, documents, ids, blocks, index bytes, index CRC-32
SEGMENT_IDS = 1 << 22
NO_ID = -(1 << 63)  # stands for a null document id


def encode_segment(doc_ids: list[int | None], documents: list[np.ndarray]) -> bytes:
    lengths = np.fromiter(map(len, documents), np.int64, len(documents))
    blocks = encode_blocks(np.concatenate(documents))
    keys = np.array([NO_ID if d is None else d for d in doc_ids], "<i8")
    sizes = np.array([len(b) for b in blocks], "<i8")
    index = zlib.compress(keys.tobytes() + lengths.astype("<i8").tobytes() + sizes.tobytes())
    header = _HEADER.pack(MAGIC, len(keys), int(lengths.sum()), len(blocks), len(index), zlib.crc32(index))
    return b"".join([header, index, *blocks])


def read_segments(data: bytes) -> Iterator[tuple[list[int | None], list[np.ndarray]]]:
    """Document ids and token ids of every segment of a file."""
    at = 0
    while at < len(data):
        magic, n_docs, n_ids, n_blocks, n_index, crc = _HEADER.unpack_from(data, at)
        at += _HEADER.size
        index = data[at : at + n_index]
        if magic != MAGIC or zlib.crc32(index) != crc:
            raise ValueError(f"damaged segment index at byte {at}")
        at += n_index
        keys, lengths, sizes = np.split(np.frombuffer(zlib.decompress(index), "<i8"), [n_docs, 2 * n_docs])
        ends = at + np.cumsum(sizes)
        blocks = [data[e - s : e] for e, s in zip(ends.tolist(), sizes.tolist())]
        ids = decode_blocks(blocks, n_ids)
        at = int(ends[-1]) if n_blocks else at
        if data[at : at + len(MARKER)] != MARKER:
            raise ValueError(f"no end of segment at byte {at}")
        at += len(MARKER)
        yield [None if k == NO_ID else k for k in keys.tolist()], np.split(ids, np.cumsum(lengths)[:-1])


def write_token_files(
    docs: DataFrame, path: str, tokenizer: str, end_id: int, doc_id: str = "doc_id", text: str = "text"
) -> None:
    """Write the ids of every document, ``end_id`` last, in ascending order of ``doc_id``.

    A null text counts as empty; null ids come first; rows that repeat are all written.
    """
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys: list[int | None] = []
        held: list[np.ndarray] = []
        size = 0

        def segment() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([encode_segment(keys, held)])], ["segment"])

        for batch in batches:
            names = batch.column(0).to_pylist()
            for i, ids in piece_table(tokenizer).encode(batch.column(1).to_pylist()):
                keys.append(names[i])
                held.append(np.append(ids, np.int32(end_id)))
                size += len(held[-1])
                if size >= SEGMENT_IDS:
                    yield segment()
                    keys, held, size = [], [], 0
        if held:
            yield segment()

    # the text writer puts bytes out as they are, with the marker after each row
    ordered.mapInArrow(encode, "segment binary").select(F.col("segment").cast("string")).write.option(
        "encoding", "ISO-8859-1").option("lineSep", MARKER.decode("latin-1")).text(path)


def _stored_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, int, list[int | None], list[np.ndarray]]]:
    """File, number of ids before it in the file, document ids and token ids of every segment."""
    for batch in batches:
        for file, content in zip(batch.column(0).to_pylist(), batch.column(1)):
            start = 0
            for keys, documents in read_segments(content.as_py()):
                yield file, start, keys, documents
                start += sum(map(len, documents))


def _token_files(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.format("binaryFile").load(path).select("path", "content")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``file, doc_id, start_in_file, ids`` for every document of the files under ``path``."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file, start, keys, documents in _stored_documents(batches):
            ends = np.cumsum([0, *map(len, documents)])
            ids = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(documents), pa.int32()))
            yield pa.RecordBatch.from_arrays(
                [pa.array([file] * len(keys)), pa.array(keys, pa.int64()), pa.array(start + ends[:-1]), ids],
                ["file", "doc_id", "start_in_file", "ids"],
            )

    return _token_files(spark, path).mapInArrow(read, "file string, doc_id long, start_in_file long, ids array<int>")


def index_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``file, doc_id, start_in_file, n_tokens, ids_crc32`` for every document under ``path``.

    All ids are read and decoded, but only their number and checksum leave the task.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file, start, keys, documents in _stored_documents(batches):
            lengths = np.fromiter(map(len, documents), np.int64, len(documents))
            sums = [crc32_of_ids(ids) for ids in documents]
            yield pa.RecordBatch.from_arrays(
                [pa.array([file] * len(keys)), pa.array(keys, pa.int64()), pa.array(start + np.cumsum(lengths) - lengths),
                 pa.array(lengths), pa.array(sums, pa.int64())],
                ["file", "doc_id", "start_in_file", "n_tokens", "ids_crc32"],
            )

    return _token_files(spark, path).mapInArrow(
        read, "file string, doc_id long, start_in_file long, n_tokens long, ids_crc32 long"
    )
