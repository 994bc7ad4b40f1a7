"""Token ids of whole texts, worked out once per distinct pre-token.

A byte-pair tokenizer first cuts a text into pre-tokens (words, digit groups, punctuation)
and merges bytes inside each of them only. So the ids of a text are the ids of its
pre-tokens in order, and a pre-token seen before needs no merging again. The texts of a
batch are cut together with array operations; the tokenizers library then encodes only the
pre-tokens not met before. Results equal the library's own ``encode(text,
add_special_tokens=False)``, special strings inside texts included.
"""

from __future__ import annotations

import json
import re
import secrets
import unicodedata
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
from tokenizers import Regex, Tokenizer, pre_tokenizers

from tidewater.llm.hashing import segment_hashes

OTHER, LETTER, NUMBER, SPACE = range(4)

# Split pattern of the lower-casing vocabulary this module can cut: contractions, letter
# runs, single digits, and runs of anything else but white space.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

SLICE_CHARS = 1 << 17  # texts are cut in slices of about this many characters
KNOWN_MAX = 1 << 21  # pre-tokens kept before starting over
SLOT_BITS = 22  # a pre-token is found again in the slot that its hash names
_TO_SLOT = np.uint64(64 - SLOT_BITS)

# Below this code point, Python's Unicode tables and the library's agree on case and
# composition; texts with characters above it are normalised by the library itself.
_SAME_NORMAL_FORM = 0x1C80


class CharacterClasses:
    """Letter, number, white space or other, per code point, as the library's patterns see it."""

    BLOCK = 4096

    def __init__(self) -> None:
        self.table = np.zeros(0x110000, np.uint8)
        self.known = np.zeros(0x110000 // self.BLOCK, bool)

    def of(self, points: np.ndarray) -> np.ndarray:
        blocks = np.bincount(points[points >= self.BLOCK] // self.BLOCK)
        for block in (0, *np.flatnonzero(blocks).tolist()):
            if not self.known[block]:
                self._learn(block)
        return self.table[points]

    def _learn(self, block: int) -> None:
        first = block * self.BLOCK
        points = [p for p in range(first, first + self.BLOCK) if not 0xD800 <= p < 0xE000]
        text = "".join(map(chr, points))
        for kind, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (SPACE, r"\s+")):
            split = pre_tokenizers.Split(Regex(pattern), "removed", invert=True)
            for _, (start, end) in split.pre_tokenize_str(text) if text else ():
                self.table[points[start] : points[end - 1] + 1] = kind
        self.known[block] = True


def _byte_letters() -> dict[int, str]:
    """Byte-level vocabularies write each byte as one printable character: itself where
    printable, else the next free one from 256 on."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = (b for b in range(256) if b not in shown)
    return {b: chr(256 + i) for i, b in enumerate(hidden)}


def _grown(array: np.ndarray, size: int) -> np.ndarray:
    if size <= len(array):
        return array
    return np.concatenate([array, np.zeros(max(size, 2 * len(array)) - len(array), array.dtype)])


class PieceTable:
    """Ids of distinct pre-tokens of one tokenizer file, filled as texts are read."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        self.tokenizer = Tokenizer.from_file(path)
        cutter = spec["pre_tokenizer"]
        if cutter["type"] == "ByteLevel" and cutter["use_regex"] and not cutter["add_prefix_space"] and not spec["normalizer"]:
            self.words_only = False
        elif cutter["type"] == "Sequence" and cutter["pretokenizers"][0].get("pattern") == {"Regex": WORD_PATTERN}:
            self.words_only = True
        else:
            raise ValueError(f"unknown pre-tokenizer in {path}")
        added = spec["added_tokens"]
        if any(t["single_word"] or t["lstrip"] or t["rstrip"] or t["normalized"] for t in added):
            raise ValueError(f"unknown kind of added token in {path}")
        self.special = {t["content"]: t["id"] for t in added}
        longest_first = sorted(self.special, key=len, reverse=True)
        self.special_pattern = re.compile("(" + "|".join(map(re.escape, longest_first)) + ")") if added else None
        self.classes = CharacterClasses()
        self.key = secrets.randbits(63)  # so that no text can hold words prepared to share a hash
        self.letters = _byte_letters()
        self.clear()

    def clear(self) -> None:
        self.slot_key = np.zeros(1 << SLOT_BITS, np.uint64)
        self.slot_entry = np.zeros(1 << SLOT_BITS, np.int32)
        self.n_ids = np.zeros(1 << 16, np.int32)  # ids of an entry
        self.first_id = np.zeros(1 << 16, np.int64)  # where they start in the pool
        self.pool = np.zeros(1 << 18, np.int32)
        self.entries = self.pool_used = 0
        self.special_entry = dict(zip(self.special.values(), self._add(np.ones(len(self.special), np.int64), np.array([*self.special.values()], np.int32)).tolist()))

    def _add(self, counts: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """Store new entries, given how many ids each has and all their ids; their numbers."""
        new, used = self.entries + len(counts), self.pool_used + len(ids)
        self.n_ids = _grown(self.n_ids, new)
        self.first_id = _grown(self.first_id, new)
        self.pool = _grown(self.pool, used)
        self.n_ids[self.entries : new] = counts
        self.first_id[self.entries : new] = self.pool_used + np.cumsum(counts) - counts
        self.pool[self.pool_used : used] = ids
        added = np.arange(self.entries, new, dtype=np.int32)
        self.entries, self.pool_used = new, used
        return added

    def _learn(self, words: list[str]) -> np.ndarray:
        """Let the library merge the bytes of new pre-tokens."""
        ids = [[t.id for t in self.tokenizer.model.tokenize(self._spelled(w))] for w in words]
        counts = np.fromiter(map(len, ids), np.int64, len(ids))
        return self._add(counts, np.fromiter(chain.from_iterable(ids), np.int32, int(counts.sum())))

    def _spelled(self, word: str) -> str:
        if word.isascii() and word.isprintable():
            return word.replace(" ", self.letters[32])
        return word.encode().decode("latin-1").translate(self.letters)

    def slices(self, texts: list[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """``(text number, entry)`` of every pre-token in order, for slices of the texts.

        A slice holds about ``SLICE_CHARS`` characters: many short texts or part of a long one.
        Entries are valid until the next slice is taken.
        """
        owners: list[int] = []
        parts: list[str] = []
        after: list[int] = []  # id of the special string that follows a part, or -1
        size = 0
        for number, text in enumerate(texts):
            pieces = [text or ""]
            if self.special_pattern and any(s in pieces[0] for s in self.special):
                pieces = self.special_pattern.split(pieces[0])
            for i in range(0, len(pieces), 2):
                follower = self.special[pieces[i + 1]] if i + 1 < len(pieces) else -1
                rest = pieces[i] if not self.words_only else self._normal(pieces[i])
                at = 0
                while len(rest) - at > SLICE_CHARS and (cut := _BETWEEN_WORDS.search(rest, at + SLICE_CHARS)):
                    yield self._scan([*owners, number], [*parts, rest[at : cut.end()]], [*after, -1])
                    owners, parts, after, size, at = [], [], [], 0, cut.end()
                owners.append(number)
                parts.append(rest[at:])
                after.append(follower)
                size += len(rest) - at
                if size > SLICE_CHARS:
                    yield self._scan(owners, parts, after)
                    owners, parts, after, size = [], [], [], 0
        if owners:
            yield self._scan(owners, parts, after)

    def _normal(self, text: str) -> str:
        """Composed and lower-cased. White space stays as it is, since this kind drops it."""
        if not text.isascii():
            if ord(max(text)) >= _SAME_NORMAL_FORM:
                return self.tokenizer.normalizer.normalize_str(text)
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ")  # no final sigma
        return text.lower()

    def _scan(self, owners: list[int], parts: list[str], after: list[int]) -> tuple[np.ndarray, np.ndarray]:
        if self.entries > KNOWN_MAX:
            self.clear()
        text = "".join(parts)
        points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        ends = np.cumsum([len(p) for p in parts])
        starts, kinds = self._cut(points, ends)
        bounds = np.append(starts, len(points))
        if self.words_only:
            kept = np.flatnonzero(kinds[starts] != SPACE)
        else:
            kept = np.arange(len(starts))
        # hashed in one byte a character where that suffices, else in four
        width = 1 if text.isascii() else 4
        data = text.encode() if width == 1 else points.tobytes()
        hashes = segment_hashes(data, bounds[kept] * width, bounds[kept + 1] * width, self.key + width)
        slots = (hashes >> _TO_SLOT).astype(np.int64)
        entries = self.slot_entry[slots]
        unknown = np.flatnonzero(self.slot_key[slots] != hashes)
        if len(unknown):
            distinct, first, back = np.unique(hashes[unknown], return_index=True, return_inverse=True)
            at = kept[unknown[first]]
            words = [text[a:b] for a, b in zip(bounds[at].tolist(), bounds[at + 1].tolist())]
            found = self._learn(words)
            entries[unknown] = found[back]
            where = (distinct >> _TO_SLOT).astype(np.int64)
            self.slot_key[where], self.slot_entry[where] = distinct, found
        part = np.searchsorted(ends, starts[kept], side="right")
        followed = [i for i, token_id in enumerate(after) if token_id >= 0]
        if followed:
            at = np.searchsorted(part, followed, side="right")
            entries = np.insert(entries, at, [self.special_entry[after[i]] for i in followed])
            part = np.insert(part, at, followed)
        return np.asarray(owners, np.int64)[part], entries

    def _cut(self, points: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where pre-tokens start, and the class of every character."""
        n = len(points)
        kinds = self.classes.of(points)
        if not n:
            return np.empty(0, np.int64), kinds
        fresh = np.zeros(n + 1, bool)  # first character of a part
        fresh[0] = True
        fresh[ends] = True
        start = fresh[:n].copy()
        start[1:] |= kinds[1:] != kinds[:-1]
        if self.words_only:
            start |= kinds == NUMBER
        else:
            # the last of several white-space characters stands alone; a blank joins the next word
            last = np.flatnonzero((kinds[:-1] == SPACE) & (kinds[1:] != SPACE) & ~fresh[1:n])
            start[last] = True
            start[last[points[last] == 32] + 1] = False
        quotes = np.flatnonzero((points == 39) & start)
        if len(quotes):
            padded = np.append(points, np.zeros(3, np.uint32))
            limit = ends[np.searchsorted(ends, quotes, side="right")]
            one, two = padded[quotes + 1], padded[quotes + 2]
            short = np.isin(one, [ord(c) for c in "stmd"]) & (quotes + 2 <= limit)
            long = ((one == ord("r")) & (two == ord("e")) | (one == ord("v")) & (two == ord("e")) | (one == ord("l")) & (two == ord("l"))) & (quotes + 3 <= limit)
            for chosen, length in ((short, 2), (long, 3)):
                at = quotes[chosen]
                start[at + 1] = False
                after = at + length
                after = after[after < n]
                # a blank or a run of white space after it is already cut as it should be
                start[after[kinds[after] == LETTER]] = True
        return np.flatnonzero(start), kinds

    def ids(self, entries: np.ndarray) -> np.ndarray:
        """Ids of the entries, one after the other."""
        counts = self.n_ids[entries]
        total = int(counts.sum())
        shift = np.repeat((self.first_id[entries] - (np.cumsum(counts) - counts)).astype(np.int32), counts)
        return self.pool[shift + np.arange(total, dtype=np.int32)]

    def encode(self, texts: list[str | None]) -> Iterator[tuple[int, np.ndarray]]:
        """``(text number, its ids)`` for every text in order; null counts as empty."""
        held: list[np.ndarray] = []
        current = 0
        for owner, entries in self.slices(texts):
            ids = self.ids(entries)
            ends = np.cumsum(self.n_ids[entries])
            bounds = np.flatnonzero(np.diff(owner)) + 1
            for a, b in zip([0, *bounds.tolist()], [*bounds.tolist(), len(owner)]):
                if a == b:
                    continue
                while current < owner[a]:
                    yield current, np.concatenate(held) if held else np.empty(0, np.int32)
                    held, current = [], current + 1
                held.append(ids[ends[a - 1] if a else 0 : ends[b - 1]])
        while current < len(texts):
            yield current, np.concatenate(held) if held else np.empty(0, np.int32)
            held, current = [], current + 1


# A blank between two words: nothing before it changes how the rest is cut.
_BETWEEN_WORDS = re.compile(r"[^\W\d_](?= [^\W\d_])")


@lru_cache(maxsize=2)
def piece_table(path: str) -> PieceTable:
    """The table for a tokenizer file, shared by all tasks of a worker process."""
    return PieceTable(path)
