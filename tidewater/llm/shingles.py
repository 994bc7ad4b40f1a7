"""Sets of hashed word shingles of many texts at a time."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np

from tidewater.llm.hashing import run_hashes, segment_hashes

SHINGLE_WORDS = 5
_SLICE = 1 << 18
_SPACE = re.compile(rb"[\x20\x09-\x0D]")
_IS_WORD = np.ones(256, bool)
_IS_WORD[[0x20, *range(0x09, 0x0E)]] = False


def word_bounds(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Where the words of a text, separated by ASCII white space, begin and end."""
    word = np.zeros(len(data) + 2, np.int8)
    word[1:-1] = _IS_WORD[np.frombuffer(data, np.uint8)]
    change = np.diff(word)
    return np.flatnonzero(change == 1), np.flatnonzero(change == -1)


def _word_hashes(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Where the words of a lower-cased text begin, and a hash of each."""
    starts, ends = word_bounds(data)
    return starts, segment_hashes(data, starts, ends)


def shingle_sets(texts: list[str | None]) -> Iterator[np.ndarray]:
    """For each text, the sorted distinct hashes of its five-word shingles.

    A-Z are lower-cased; words are separated by ASCII white space. A text of fewer words is
    one shingle; without words, and for null, the set is empty.
    """
    held: list[bytes] = []
    size = 0
    for text in texts:
        data = (text or "").encode().lower()  # of bytes: A-Z only
        if len(data) > _SLICE:
            yield from _sets(held)
            held, size = [], 0
            hashes, at = [], 0
            while at < len(data):
                border = _SPACE.search(data, at + _SLICE)
                end = border.end() if border else len(data)
                hashes.append(_word_hashes(data[at:end])[1])
                at = end
            yield _distinct(np.concatenate(hashes))
            continue
        held.append(data)
        size += len(data)
        if size > _SLICE:
            yield from _sets(held)
            held, size = [], 0
    yield from _sets(held)


def _distinct(words: np.ndarray) -> np.ndarray:
    return np.unique(run_hashes(words, min(SHINGLE_WORDS, len(words)))) if len(words) else words


def _sets(texts: list[bytes]) -> Iterator[np.ndarray]:
    if not texts:
        return
    starts, words = _word_hashes(b" ".join(texts))
    bounds = np.searchsorted(starts, np.cumsum([0, *(len(t) + 1 for t in texts)])).tolist()
    shingles = run_hashes(words, SHINGLE_WORDS)
    for a, b in zip(bounds[:-1], bounds[1:]):
        if b - a >= SHINGLE_WORDS:
            yield np.unique(shingles[a : b - SHINGLE_WORDS + 1])
        else:
            yield _distinct(words[a:b])
