"""Vectorised scans of Arrow text columns: words as byte ranges with 64-bit hashes.

A batch's texts lie in one byte buffer. Words are found and hashed in that buffer with numpy, in
blocks of bounded size, so no Python object is made per word. Hashes serve as filters and
feature numbers; where a result must be exact, callers compare the words themselves.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

BLOCK = 1 << 20
STEP = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def letters_table() -> np.ndarray:
    """Bytes of words made of digits, letters and all non-ASCII characters; A-Z become a-z."""
    t = np.zeros(256, np.uint8)
    for b in range(256):
        c = b + 32 if 65 <= b <= 90 else b
        if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128:
            t[b] = c
    return t


@lru_cache(4)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    ones = np.ones(n, np.uint64)
    up, down = ones.copy(), ones.copy()
    up[1:], down[1:] = STEP, INVERSE
    return np.cumprod(up), np.cumprod(down)


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts and each text's offsets in them; a null is an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    raw = column.buffers()[2]
    data = np.frombuffer(raw, np.uint8) if raw is not None and raw.size else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]] if len(offsets) else data[:0], offsets - offsets[0]


def slices(batches: Iterator[pa.RecordBatch], size: int = 2 * BLOCK) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``size`` bytes of ``text``, so that arrays made per byte or word stay
    small. A longer text has a batch of its own."""
    for batch in batches:
        ends = text_buffer(batch.column("text"))[1][1:]
        lo = 0
        while lo < batch.num_rows:
            before = int(ends[lo - 1]) if lo else 0
            hi = max(lo + 1, int(np.searchsorted(ends, before + size, "right")))
            yield batch.slice(lo, hi - lo)
            lo = hi


def mix(h: np.ndarray) -> np.ndarray:
    """Spreads each value over all 64 bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _cut(data: np.ndarray, lo: int, table: np.ndarray) -> int:
    """The end of the block from ``lo``: a place where no word goes on."""
    hi = lo + BLOCK
    while hi < len(data):
        gaps = np.flatnonzero(table[data[hi - (1 << 16):hi]] == 0)
        if len(gaps):
            return hi - (1 << 16) + int(gaps[-1]) + 1
        hi += 1 << 16
    return len(data)


def scan_words(data: np.ndarray, offsets: np.ndarray, table: np.ndarray, prefixes: tuple[int, ...] = ()):
    """Yields ``(starts, ends, hashes, heads)`` of the words of each block.

    ``table`` gives each byte's form in a word, 0 outside words. A text's end ends a word.
    ``heads`` are the hashes of the words' first bytes, an array for each number in ``prefixes``.
    """
    lo = 0
    while lo < len(data):
        hi = _cut(data, lo, table)
        part = table[data[lo:hi]]
        inside = part != 0
        edge = offsets[np.searchsorted(offsets, lo):np.searchsorted(offsets, hi)] - lo
        before = np.empty(len(part), bool)
        before[0], before[1:] = False, inside[:-1]
        before[edge] = False
        after = np.empty(len(part), bool)
        after[-1], after[:-1] = False, inside[1:]
        after[edge[edge > 0] - 1] = False
        starts, ends = np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1
        size = 1 << max(16, int(len(part)).bit_length())
        up, down = _powers(size)
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(part * up[:len(part)], out=sums[1:])
        hashes = mix((sums[ends] - sums[starts]) * down[starts])
        heads = []
        for n in prefixes:
            stops = np.minimum(starts + n, ends)
            heads.append(mix((sums[stops] - sums[starts]) * down[starts] + np.uint64(n * int(STEP) & (1 << 64) - 1)))
        yield starts + lo, ends + lo, hashes, heads
        lo = hi


def word_index(data: np.ndarray, offsets: np.ndarray, table: np.ndarray):
    """All words of a batch: ``starts, ends, hashes`` and ``first``, each text's first word's number
    (one entry more than texts)."""
    parts = [(s, e, h) for s, e, h, _ in scan_words(data, offsets, table)]
    if not parts:
        none = np.zeros(0, np.int64)
        return none, none, np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    starts, ends, hashes = (np.concatenate(x) for x in zip(*parts))
    return starts, ends, hashes, np.searchsorted(starts, offsets)


def shingle_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of ``size`` words, by its first word (runs over a text's end included)."""
    n = max(0, len(hashes) - size + 1)
    out = hashes[:n].copy()
    for i in range(1, size):
        out = mix(out * STEP + hashes[i:i + n])
    return out
