"""Word fingerprints of whole texts, computed column-wise inside tasks.

A word is a maximal run of word bytes of the UTF-8 text. Its fingerprint is a
polynomial over its bytes modulo 2**64, mixed afterwards; a sequence of words
is fingerprinted the same way over its word fingerprints. Equal sequences get
equal fingerprints on every executor; different ones agree with a chance of
about 2**-64 a pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Text bytes handled at once; longer texts are handled alone.
CHUNK_BYTES = 1 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_STEP = np.uint64(0xD1342543DE82EF95 | 1)
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64)

_WHITE = np.zeros(256, bool)
_WHITE[[0x20, *range(0x09, 0x0E)]] = True
#: Anything but the ASCII blank, tab, line feed, vertical tab, form feed, return.
NON_BLANK = ~_WHITE
#: ASCII letters and every byte of a non-ASCII character.
LETTERS = np.zeros(256, bool)
LETTERS[[*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True


def _inverse(x: int) -> int:
    return pow(x, -1, 1 << 64)


class _Powers:
    """Powers of an odd number and of its inverse, as far as asked for yet."""

    def __init__(self, base: np.uint64):
        self.base = base
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = 1 << (n - 1).bit_length()
            for name, b in (("up", self.base), ("down", np.uint64(_inverse(int(self.base))))):
                table = np.full(size, b, np.uint64)
                table[0] = 1
                setattr(self, name, np.multiply.accumulate(table))
        return self.up[:n], self.down[:n]


_BYTE_POWERS, _WORD_POWERS = _Powers(_BASE), _Powers(_STEP)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _spans(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, powers: _Powers) -> np.ndarray:
    up, down = powers.upto(len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[:-1], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' UTF-8 bytes in one array, and where each text begins and ends
    (a null text is empty)."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    return np.frombuffer(data, np.uint8)[at[0] : at[-1]] if data else np.zeros(0, np.uint8), at - at[0]


def words(data: np.ndarray, at: np.ndarray, kept: np.ndarray = NON_BLANK, fold: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of all words, and the position of each text's first word
    (one more entry closes the last text). ``fold`` reads A-Z as a-z."""
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = kept[data]
    begins = inside[:-1].copy()
    begins[1:] &= ~inside[:-2]
    first = at[:-1][at[:-1] < at[1:]]
    begins[first] = inside[first]
    closes = inside[:-1] & ~inside[1:]
    last = at[1:][at[:-1] < at[1:]] - 1
    closes[last] = inside[last]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(closes) + 1
    table = _BYTE_VALUES
    if fold:
        table = table.copy()
        table[0x41:0x5B] = table[0x61:0x7B]
    return _spans(table[data], starts, ends, _BYTE_POWERS), np.searchsorted(starts, at)


def windows(hashes: np.ndarray, at: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Fingerprints of all runs of ``size`` words within one text: the
    fingerprints, each run's first word and its text's number."""
    text = np.repeat(np.arange(len(at) - 1), np.diff(at))
    starts = np.flatnonzero(np.arange(len(hashes)) + size <= at[1:][text]) if len(hashes) else np.zeros(0, np.int64)
    return _spans(hashes, starts, starts + size, _WORD_POWERS), starts, text[starts]


def chunks(texts: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a column into runs of whole texts of about ``limit`` bytes: the
    number of the first text, the bytes and the texts' bounds."""
    data, at = text_bytes(texts)
    i, n = 0, len(at) - 1
    while i < n:
        j = max(i + 1, int(np.searchsorted(at, at[i] + limit, side="right")) - 1)
        yield i, data[at[i] : at[j]], at[i : j + 1] - at[i]
        i = j


def column(batch: pa.RecordBatch | pa.Table, name: str) -> pa.Array:
    found = batch.column(name)
    return found.combine_chunks() if isinstance(found, pa.ChunkedArray) else found
