"""64-bit hashes of many segments of one text at a time."""

from __future__ import annotations

import hashlib

import numpy as np

_SPREAD = np.uint64(0x9E3779B97F4A7C15)
_STEP = np.uint64(0xD6E8FEB86659FD93)
_LONG = 64  # bytes; longer segments, which are rare, are hashed one by one
# masks that keep the first 0 to 8 bytes of a little-endian word
_FIRST_BYTES = np.array([(1 << (8 * n)) - 1 for n in range(9)], np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def symbol_values(n: int) -> np.ndarray:
    """A fixed pseudo-random 64-bit value for each of n symbols."""
    return mix(np.arange(1, n + 1, dtype=np.uint64) * _SPREAD)


def segment_hashes(data: bytes, starts: np.ndarray, ends: np.ndarray, key: int = 0) -> np.ndarray:
    """Hash of ``data[starts[i]:ends[i]]`` for each i; equal segments hash alike.

    Eight bytes are mixed in at a time, so no simple rule makes different segments collide.
    Under a secret random ``key``, nobody can prepare such segments.
    """
    if not len(starts):
        return np.empty(0, np.uint64)
    eights = np.ndarray((len(data) + 1,), "<u8", data + bytes(8), 0, (1,))
    length = ends - starts
    hashes = mix((eights[starts] & _FIRST_BYTES[np.minimum(length, 8)]) ^ mix(np.uint64([key])))
    some = np.flatnonzero((length > 8) & (length <= _LONG))
    at, left = starts[some] + 8, length[some] - 8
    while len(some):
        hashes[some] = mix(hashes[some] ^ (eights[at] & _FIRST_BYTES[np.minimum(left, 8)]))
        more = left > 8
        some, at, left = some[more], at[more] + 8, left[more] - 8
    for i in np.flatnonzero(length > _LONG).tolist():
        digest = hashlib.blake2b(data[starts[i] : ends[i]], digest_size=8, key=key.to_bytes(8, "little")).digest()
        hashes[i] = int.from_bytes(digest, "little")
    return hashes + length.astype(np.uint64) * _SPREAD


def run_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of every n neighbouring hashes, in their order; none if there are fewer."""
    result = np.full(max(len(hashes) - n + 1, 0), np.uint64(n))
    for i in range(n):
        result = mix(result * _STEP + hashes[i : len(result) + i])
    return result
