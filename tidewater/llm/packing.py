"""Pack tokenised documents into sequences of a fixed length with next to no padding.

Whole sequences are cut from long documents; what remains of each document waits in a pool.
A sequence is then filled from the pool by minimum bin slack: the longest remainder goes in
first, and a subset-sum over bit sets (bit k: some choice of remainders has k tokens) picks
the lengths that fill the rest most closely. Slack still left is closed by cutting one more
remainder. Each task packs the documents it reads, so texts and ids never cross the network.
"""

from __future__ import annotations

import zlib
from collections import defaultdict, deque
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tidewater.llm.pretokens import piece_table

POOL_SEQUENCES = 256  # tokens kept waiting, in sequences


class Piece(NamedTuple):
    """Consecutive tokens of one document."""

    doc: object
    start: int
    ids: np.ndarray
    doc_tokens: int


def closest_fill(counts: dict[int, int], capacity: int) -> dict[int, int]:
    """How many items of each length to take so that their sum is as near ``capacity`` as
    possible without passing it. ``counts``: the items there are of each length."""
    reach, steps = 1, []
    mask = (1 << capacity + 1) - 1
    for length in sorted((n for n in counts if n <= capacity), reverse=True):
        steps.append((length, reach))
        left, block = counts[length], 1
        while left and length * block <= capacity:  # 1, 2, 4, ... copies at a time
            take = min(block, left)
            reach |= reach << length * take & mask
            left, block = left - take, block * 2
        if reach >> capacity:
            break
    total, chosen = reach.bit_length() - 1, {}
    for length, before in reversed(steps):
        while not before >> total & 1:
            total -= length
            chosen[length] = chosen.get(length, 0) + 1
    return chosen


class Packer:
    """Fills sequences from the pieces added; each is a list of pieces."""

    def __init__(self, capacity: int) -> None:
        self.capacity = capacity
        self.pool: dict[int, deque[Piece]] = defaultdict(deque)
        self.waiting = 0

    def _put(self, piece: Piece) -> None:
        self.pool[len(piece.ids)].append(piece)
        self.waiting += len(piece.ids)

    def _take(self, length: int) -> Piece:
        pieces = self.pool[length]
        piece = pieces.popleft()
        if not pieces:
            del self.pool[length]
        self.waiting -= length
        return piece

    def add(self, doc: object, ids: np.ndarray) -> Iterator[list[Piece]]:
        whole = len(ids) - len(ids) % self.capacity
        for start in range(0, whole, self.capacity):
            yield [Piece(doc, start, ids[start : start + self.capacity], len(ids))]
        if whole < len(ids):
            self._put(Piece(doc, whole, ids[whole:].copy(), len(ids)))
        while self.waiting > POOL_SEQUENCES * self.capacity:
            yield self._fill(self.capacity)

    def finish(self) -> Iterator[list[Piece]]:
        """Empty the pool. The last tokens go to sequences of falling powers of two, which
        need no padding."""
        while self.waiting >= self.capacity:
            yield self._fill(self.capacity)
        while self.waiting:
            yield self._fill(1 << self.waiting.bit_length() - 1)

    def _fill(self, capacity: int) -> list[Piece]:
        fitting = [n for n in self.pool if n <= capacity]
        filled = [self._take(max(fitting))] if fitting else []
        room = capacity - sum(len(p.ids) for p in filled)
        for length, count in closest_fill({n: len(p) for n, p in self.pool.items()}, room).items():
            filled += [self._take(length) for _ in range(count)]
            room -= length * count
        if room:  # every piece left is longer than the room
            cut = self._take(min(self.pool))
            filled.append(cut._replace(ids=cut.ids[:room]))
            self._put(cut._replace(start=cut.start + room, ids=cut.ids[room:]))
        return filled


def pack_documents(
    docs: DataFrame, tokenizer: str, end_id: int, capacity: int = 2048, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """One row per piece: ``doc_id, start, length, ids, doc_tokens, sequence_id, offset``.

    ``ids`` are the piece's tokens, ``start`` its place in the document, ``offset`` its place
    in the sequence. Each document's ids, ``end_id`` last, lie in exactly one piece each.
    Sequences have ``capacity`` tokens (a power of two), but for at most one of each smaller
    power of two per task. A null text counts as empty and has only its end token. Rows that
    repeat, or whose ``doc_id`` is null, are packed like others. Other columns are ignored.
    """
    if capacity & capacity - 1:
        raise ValueError("capacity must be a power of two")
    schema = StructType.fromDDL(
        "start long, length long, ids array<int>, doc_tokens long, sequence_id long, offset long"
    )
    source = docs.select(doc_id, text)
    schema = StructType([source.schema[0], *schema])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = Packer(capacity)
        next_id = TaskContext.get().partitionId() << 33
        rows: list[tuple] = []
        kind: pa.DataType | None = None

        def flush() -> pa.RecordBatch:
            doc, start, ids, doc_tokens, sequence, offset = zip(*rows) if rows else [()] * 6
            lengths = np.fromiter(map(len, ids), np.int64, len(ids))
            values = pa.array(np.concatenate(ids) if ids else np.empty(0, np.int32), pa.int32())
            bounds = pa.array(np.concatenate([[0], np.cumsum(lengths)]), pa.int32())
            columns = [pa.array(doc, kind), pa.array(start, pa.int64()), pa.array(lengths), pa.ListArray.from_arrays(bounds, values)]
            columns += [pa.array(c, pa.int64()) for c in (doc_tokens, sequence, offset)]
            rows.clear()
            return pa.RecordBatch.from_arrays(columns, schema.names)

        def put(sequence: list[Piece]) -> None:
            nonlocal next_id
            offset = 0
            for piece in sequence:
                rows.append((piece.doc, piece.start, piece.ids, piece.doc_tokens, next_id, offset))
                offset += len(piece.ids)
            next_id += 1

        for batch in batches:
            kind = batch.column(0).type
            keys = batch.column(0).to_pylist()
            for i, ids in piece_table(tokenizer).encode(batch.column(1).to_pylist()):
                for sequence in packer.add(keys[i], np.append(ids, np.int32(end_id))):
                    put(sequence)
                if len(rows) >= 2000:
                    yield flush()
        for sequence in packer.finish():
            put(sequence)
        if rows:
            yield flush()

    return source.mapInArrow(pack, schema)


def crc32_of_ids(ids: np.ndarray) -> int:
    """Unsigned CRC-32 of ids written as little-endian unsigned 32-bit integers."""
    return zlib.crc32(np.ascontiguousarray(ids, "<u4"))
