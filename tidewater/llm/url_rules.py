"""Allow and block rules over URLs, all tried at once by a bit-parallel automaton.

Every rule is a glob over the canonical form of a URL, ``.host/path``: ``*`` stands for any
characters but ``/``, ``**`` for any characters. A glob of n literal characters takes n + 1
bits of a word array; bit k is set while its first k characters match what was read. One
shift, two masks per character and one "or" advance all globs of all URLs of a batch.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tidewater.llm.frames import add_columns

_ONE = np.uint64(1)


@dataclass(frozen=True)
class UrlRule:
    """``verdict`` for a host, its subdomains, and paths that start with ``path``."""

    host: str
    path: str
    verdict: str

    @property
    def name(self) -> str:
        return self.host + self.path

    @property
    def glob(self) -> str:
        return f"*.{self.host}{self.path}**"


class GlobAutomaton:
    """Shift-And over several 64-bit words for globs with ``*`` and ``**``."""

    def __init__(self, globs: Sequence[str]) -> None:
        literals: list[tuple[int, int]] = []  # (state before it, byte)
        within: list[int] = []  # states that stay on any byte but "/"
        across: list[int] = []  # states that stay on any byte
        self.first, self.last = [], []
        state = 0
        for glob in globs:
            self.first.append(state)
            rest = glob.encode()
            while rest:
                if rest.startswith(b"**"):
                    across.append(state)
                    rest = rest.lstrip(b"*")
                elif rest.startswith(b"*"):
                    within.append(state)
                    rest = rest[1:]
                else:
                    literals.append((state, rest[0]))
                    state += 1
                    rest = rest[1:]
            self.last.append(state)
            state += 1
        self.words = -(-max(state, 1) // 64)
        self.step = np.zeros((256, self.words), np.uint64)  # bits a byte may shift into
        self.stay = np.zeros((256, self.words), np.uint64)  # bits a byte may leave as they are
        self.start = np.zeros(self.words, np.uint64)
        for before, byte in literals:
            self._set(self.step[byte], before + 1)
        for byte in range(256):
            for bit in [*across, *(within if byte != ord("/") else ())]:
                self._set(self.stay[byte], bit)
        for bit in self.first:
            self._set(self.start, bit)

    @staticmethod
    def _set(words: np.ndarray, bit: int) -> None:
        words[bit // 64] |= _ONE << np.uint64(bit % 64)

    def matches(self, texts: Sequence[bytes]) -> np.ndarray:
        """A row per text and a column per glob: whether the glob matches the whole text."""
        lengths = np.fromiter(map(len, texts), np.int64, len(texts))
        order = np.argsort(-lengths, kind="stable")
        data = np.frombuffer(b"".join(texts) + b"\0", np.uint8)
        begins = (np.cumsum(lengths) - lengths)[order]
        states = np.tile(self.start, (len(texts), 1))
        falling = -lengths[order]
        for at in range(int(lengths.max(initial=0))):
            active = int(np.searchsorted(falling, -at))  # texts longer than this position
            byte = data[begins[:active] + at]
            now = states[:active]
            shifted = now << _ONE
            shifted[:, 1:] |= now[:, :-1] >> np.uint64(63)
            states[:active] = shifted & self.step[byte] | now & self.stay[byte]
        result = np.empty((len(texts), len(self.last)), bool)
        for column, bit in enumerate(self.last):
            result[order, column] = states[:, bit // 64] >> np.uint64(bit % 64) & _ONE
        return result


def split_url(url: str | None) -> tuple[str, str]:
    """Host, with A-Z lower-cased, and path; both empty without ``://``."""
    scheme, found, rest = (url or "").partition("://")
    if not found:
        return "", ""
    end = min((i for c in "?#" if (i := rest.find(c)) >= 0), default=len(rest))
    host, slash, path = rest[:end].partition("/")
    return host.encode().lower().decode(), slash + path


def judge_urls(
    pages: DataFrame, rules: Sequence[UrlRule], default: str = "allow", url: str = "url", drop: Sequence[str] = ()
) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every row.

    The longest rule (host and path together) that fits decides; of two as long, the one
    with the longer path, then the first in the alphabet. Without any, ``rule`` is null and
    ``verdict`` is ``default``. A null or malformed URL has an empty host and path and fits
    no rule. Given columns of these names are replaced.
    """
    ranked = sorted(rules, key=lambda r: (-len(r.name), -len(r.path), r.name, r.verdict))
    if any(set("*/") & set(r.host) or "*" in r.path or not r.host for r in ranked):
        raise ValueError("a rule has a plain host name and a plain path")
    automaton = GlobAutomaton([r.glob for r in ranked])
    names = np.array([*(r.name for r in ranked), None], object)
    verdicts = np.array([*(r.verdict for r in ranked), default], object)

    def judge(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        parts = [split_url(u) for u in batch.column(url).to_pylist()]
        fits = automaton.matches([f".{host}{path}".encode() for host, path in parts])
        best = np.where(fits.any(axis=1), fits.argmax(axis=1), len(ranked)) if ranked else np.zeros(len(parts), int)
        return {
            "host": pa.array([p[0] for p in parts], pa.string()),
            "path": pa.array([p[1] for p in parts], pa.string()),
            "rule": pa.array(names[best], pa.string()),
            "verdict": pa.array(verdicts[best], pa.string()),
        }

    return add_columns(pages, "host string, path string, rule string, verdict string", judge, drop)
