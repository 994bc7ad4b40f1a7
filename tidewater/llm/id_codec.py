"""Arithmetic coding of token ids with mixed order-0 to order-2 predictions.

Ids are coded in blocks that start afresh, so any block can be read alone. Within a block,
many lanes advance together, one id each, with array operations; they share one model. For
every id, the order-2 and order-1 models each name the id that last followed the same two or
one ids. The next symbol says which of them is right, or else names the id, with its order-0
frequency. Ids that are frequent in the block have symbols of their own; of others, the symbol
tells the range of ids, and plain bits the place in it. All answers share one adaptive
distribution, kept apart by how the last id was found, so a model that does well takes a
larger share of the code space.
"""

from __future__ import annotations

import zlib

import numpy as np

LANE_IDS = 512
BLOCK_IDS = LANE_IDS * 2048
MAX_ID = (1 << 18) - 1
_TABLE_BITS = 16
_TOTAL_BITS = np.uint64(14)  # the shares of a distribution add up to this power of two
_TOTAL = 1 << 14
_REFRESH = 16  # steps between updates of the distributions, after as many with one each
_LOW32 = np.uint64(0xFFFFFFFF)
_32 = np.uint64(32)
FREQUENT_IDS = 2048  # with a symbol of their own, at most
_FREQUENT = 24  # uses that outweigh the room for an id in the list of frequent ones

# Ranges of ids: eight to a power of two.
_RANGE_START = np.array([*range(16), *((8 + i) << k for k in range(1, 15) for i in range(8))], np.int64)
# Symbols 0 and 1 stand for the guesses of the order-2 and order-1 models.
_PLAIN_SYMBOLS = len(_RANGE_START) + 2
_START = np.append([0, 0], _RANGE_START)
_BITS = np.append([0, 0], np.log2(np.diff(np.append(_RANGE_START, MAX_ID + 1)))).astype(np.uint64)


class _Model:
    """What the lanes of a block have learnt, and where each of them stands."""

    def __init__(self, lanes: int, frequent: np.ndarray) -> None:
        self.symbols = _PLAIN_SYMBOLS + len(frequent)
        self.start = np.append(_START, frequent)
        self.bits = np.append(_BITS, np.zeros(len(frequent), np.uint64))
        self.step = 0
        self.after_two = np.zeros(1 << _TABLE_BITS, np.int64)
        self.after_one = np.zeros(1 << _TABLE_BITS, np.int64)
        self.last_hash = np.zeros(lanes, np.int64)
        self.slot_two = self.slot_one = self.last_hash
        self.row = np.zeros(lanes, np.int64)  # distribution in use, by how the last id was found
        self.counts = np.ones((3, self.symbols), np.int64)
        self.counts[:, :2] = 16

    def guess(self) -> tuple[np.ndarray, np.ndarray]:
        """What the order-2 and order-1 models expect next in each lane."""
        if self.step < _REFRESH or self.step % _REFRESH == 0:
            shares = 1 + self.counts * (_TOTAL - self.symbols) // self.counts.sum(axis=1, keepdims=True)
            shares[:, 0] += _TOTAL - shares.sum(axis=1)
            self.begins = (shares.cumsum(axis=1) - shares).astype(np.uint64).ravel()
            self.shares = shares.astype(np.uint64).ravel()
            self.symbol_at = None
        self.step += 1
        return self.after_two[self.slot_two], self.after_one[self.slot_one]

    def find(self, places: np.ndarray) -> np.ndarray:
        """The symbol whose share holds each place."""
        if self.symbol_at is None:
            self.symbol_at = np.repeat(np.tile(np.arange(self.symbols), 3), self.shares.astype(np.int64))
        return self.symbol_at[self.row // self.symbols * _TOTAL + places.astype(np.int64)]

    def learn(self, ids: np.ndarray, symbols: np.ndarray) -> None:
        self.counts += 24 * np.bincount(self.row + symbols, minlength=3 * self.symbols).reshape(3, self.symbols)
        self.after_two[self.slot_two] = ids  # of lanes with the same slot, the last one counts
        self.after_one[self.slot_one] = ids
        hashed = ids * 0x9E3779B1 & 0xFFFFFFFF
        self.slot_one = hashed >> 32 - _TABLE_BITS
        self.slot_two = ((hashed ^ self.last_hash) * 0x85EBCA6B & 0xFFFFFFFF) >> 32 - _TABLE_BITS
        self.last_hash = hashed >> 7
        self.row = np.minimum(symbols, 2) * self.symbols


def _put_out(low: np.ndarray, span: np.ndarray, full: np.ndarray) -> np.ndarray:
    """Move the upper words out of the lanes named by ``full``; returns ``low`` before.

    A span is cut where the upper word would change within it.
    """
    before = low[full]
    low[full] = before << _32
    span[full] = np.minimum(span[full], (~before & _LOW32) + np.uint64(1)) << _32
    return before


def _encode_block(ids: np.ndarray) -> bytes:
    lanes = -(-len(ids) // LANE_IDS)
    steps = -(-len(ids) // lanes)
    rows = np.zeros(steps * lanes, np.int64)  # filled up with zeros, which take hardly any room
    rows[: len(ids)] = ids
    rows = np.ascontiguousarray(rows.reshape(lanes, steps).T)
    uses = np.bincount(ids)
    frequent = np.argsort(-uses, kind="stable")[:FREQUENT_IDS]
    frequent = frequent[uses[frequent] >= _FREQUENT]
    symbol_of = np.searchsorted(_RANGE_START, np.arange(len(uses)), side="right") + 1
    symbol_of[frequent] = _PLAIN_SYMBOLS + np.arange(len(frequent))
    plain = symbol_of[rows]
    model = _Model(lanes, frequent)
    low = np.zeros(lanes, np.uint64)
    span = np.full(lanes, np.iinfo(np.uint64).max)
    width = steps + 2  # a step puts out one word at most
    out = np.zeros(lanes * width, "<u4")
    first = np.arange(lanes) * width
    free = first.copy()
    for x, symbols in zip(rows, plain):
        two, one = model.guess()
        symbols = np.where(x == two, 0, np.where(x == one, 1, symbols))
        at = model.row + symbols
        span >>= _TOTAL_BITS
        low += model.begins[at] * span
        span *= model.shares[at]
        span >>= model.bits[symbols]
        low += np.where(symbols > 1, x - model.start[symbols], 0).astype(np.uint64) * span
        full = np.flatnonzero(span <= _LOW32)
        out[free[full]] = _put_out(low, span, full) >> _32
        free[full] += 1
        model.learn(x, symbols)
    out[free], out[free + 1] = low >> _32, low & _LOW32
    used = free + 2 - first
    words = out.reshape(lanes, width)[np.arange(width) < used[:, None]]
    return np.append(len(frequent), frequent).astype("<u4").tobytes() + used.astype("<u2").tobytes() + words.tobytes()


def _decode_block(code: bytes, n_ids: int) -> np.ndarray:
    lanes = -(-n_ids // LANE_IDS)
    steps = -(-n_ids // lanes)
    listed = int.from_bytes(code[:4], "little")
    frequent = np.frombuffer(code, "<u4", listed, 4).astype(np.int64)
    at = 4 * (1 + listed)
    used = np.frombuffer(code, "<u2", lanes, at).astype(np.int64)
    words = np.append(np.frombuffer(code, "<u4", offset=at + 2 * lanes), 0).astype(np.uint64)
    next_word = np.cumsum(used) - used + 2
    model = _Model(lanes, frequent)
    ahead = words[next_word - 2] << _32 | words[next_word - 1]  # the code, less the lower end of the span
    low = np.zeros(lanes, np.uint64)
    span = np.full(lanes, np.iinfo(np.uint64).max)
    rows = np.empty((steps, lanes), np.int64)
    for t in range(steps):
        two, one = model.guess()
        span >>= _TOTAL_BITS
        symbols = model.find(ahead // span)
        at = model.row + symbols
        skipped = model.begins[at] * span
        span *= model.shares[at]
        span >>= model.bits[symbols]
        rest = np.where(symbols > 1, (ahead - skipped) // span, np.uint64(0))
        skipped += rest * span
        low += skipped
        ahead -= skipped
        x = np.where(symbols > 1, model.start[symbols] + rest.astype(np.int64), np.where(symbols == 0, two, one))
        rows[t] = x
        full = np.flatnonzero(span <= _LOW32)
        _put_out(low, span, full)
        ahead[full] = ahead[full] << _32 | words[next_word[full]]
        next_word[full] += 1
        model.learn(x, symbols)
    return rows.T.reshape(-1)[:n_ids]


def encode_blocks(ids: np.ndarray) -> list[bytes]:
    """One code per block of ``BLOCK_IDS`` ids (0 to ``MAX_ID``), each with its CRC-32 first."""
    if not len(ids):
        return []
    if ids.min() < 0 or ids.max() > MAX_ID:
        raise ValueError(f"ids must lie between 0 and {MAX_ID}")
    codes = [_encode_block(ids[at : at + BLOCK_IDS]) for at in range(0, len(ids), BLOCK_IDS)]
    return [zlib.crc32(c).to_bytes(4, "little") + c for c in codes]


def decode_blocks(codes: list[bytes], n_ids: int) -> np.ndarray:
    """The ids that :func:`encode_blocks` was given; fails on a block that was damaged."""
    damaged = [i for i, c in enumerate(codes) if zlib.crc32(c[4:]).to_bytes(4, "little") != c[:4]]
    if damaged or len(codes) != -(-n_ids // BLOCK_IDS):
        raise ValueError(f"damaged or missing blocks: {damaged or len(codes)}")
    parts = [_decode_block(c[4:], min(BLOCK_IDS, n_ids - i * BLOCK_IDS)) for i, c in enumerate(codes)]
    return np.concatenate(parts) if parts else np.empty(0, np.int64)
