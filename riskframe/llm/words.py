"""Vectorised word and word-shingle hashing of Arrow text columns.

Words are the runs `[^\\x20\\x09-\\x0D]+` of the text's UTF-8 bytes after A-Z is lower-cased. Every
word gets a 64-bit polynomial hash, read off running sums over the whole block of texts, so no
Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Odd multipliers modulo 2^64: the polynomial's base and the three steps of the bit mixer.
BASE = 0x9E3779B97F4A7C15 | 1
MIX = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
MASK = (1 << 64) - 1
#: Bytes of text hashed at once. Temporary arrays take about 30 times as much.
BLOCK_BYTES = 2_000_000

_SPACE = np.zeros(256, bool)
_SPACE[[32, *range(9, 14)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of unsigned 64-bit values over the whole word; distinct values stay distinct."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(MIX[0])
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(MIX[1])
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, np.uint64(base), np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


class WordHasher:
    """Hashes the words of blocks of texts; keeps the tables of powers between blocks.

    separators: for each byte, whether it stands between words (white space by default).
    """

    def __init__(self, separators: np.ndarray = _SPACE) -> None:
        self._up = self._down = np.ones(1, np.uint64)
        self._separators = separators

    def __call__(self, data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The hashes of all words in order, and for each text how many words it has."""
        words, starts, _ = self.spans(data, ends)
        return words, np.diff(np.searchsorted(starts, ends), prepend=0)

    def spans(self, data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Hash, start and end of every word.

        data: UTF-8 bytes of adjoining texts; ends: where each text ends.
        """
        if len(data) + 1 > len(self._up):
            self._up = _powers(BASE, len(data) + 1)
            self._down = _powers(pow(BASE, -1, 1 << 64), len(data) + 1)
        solid = ~self._separators[data]
        first = solid.copy()
        first[1:] &= ~solid[:-1]
        last = solid.copy()
        last[:-1] &= ~solid[1:]
        cuts = ends[:-1][(ends[:-1] > 0) & (ends[:-1] < len(data))]  # no word crosses into the next text
        first[cuts] = solid[cuts]
        last[cuts - 1] = solid[cuts - 1]
        starts, stops = np.flatnonzero(first), np.flatnonzero(last) + 1
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((_LOWER[data].astype(np.uint64) + np.uint64(1)) * self._up[: len(data)], out=sums[1:])
        self._sums = sums
        return self.hashes(starts, stops), starts, stops

    def hashes(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        """Hashes of other stretches of the block that `spans` read last."""
        return mixed((self._sums[stops] - self._sums[starts]) * self._down[starts])


def text_blocks(column: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Split a text column into runs of rows of at most `limit` bytes (one longer text stands alone).

    Yields the first row, the row after the last, their adjoining UTF-8 bytes and each text's end.
    Nulls count as empty texts.
    """
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    raw = column.buffers()[2] if len(column) else None
    data = np.frombuffer(raw, np.uint8) if raw is not None and raw.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, side="right")) - 1)
        yield row, stop, data[offsets[row] : offsets[stop]], offsets[row + 1 : stop + 1] - offsets[row]
        row = stop


def shingle_sets(words: np.ndarray, counts: np.ndarray, width: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text, given its words' hashes.

    A text of fewer than `width` words has one shingle, its whole word sequence; an empty one none.
    """
    step = [mixed(np.uint64([k + 1]))[0] | np.uint64(1) for k in range(width)]
    n = max(0, len(words) - width + 1)
    rolled = np.zeros(n, np.uint64)
    for k in range(width):
        rolled += words[k : k + n] * step[k]
    rolled = mixed(rolled)
    at = 0
    for count in counts.tolist():
        if count >= width:
            yield np.unique(rolled[at : at + count - width + 1])
        elif count:
            yield mixed((words[at : at + count] * np.array(step[:count], np.uint64)).sum(keepdims=True) + np.uint64(count))
        else:
            yield rolled[:0]
        at += count
