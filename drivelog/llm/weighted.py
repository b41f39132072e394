"""Text fingerprints by consistent weighted sampling.

A text's terms are its words, weighted by how often they occur. Each of the samples draws, for every
term, two gamma values and a uniform one from the term's hash, and takes the term whose draw at the
term's weight is least. Two texts take the same term at the same weight level with a probability equal
to their generalised Jaccard similarity: the sum of smaller weights over the sum of larger ones.
The share of equal samples therefore estimates that similarity, with a standard error of at most
``0.5 / sqrt(samples)``.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from drivelog.llm.textscan import STEP, mix, text_buffer, word_index

SAMPLES = 64
POOL = 1 << 20
CHUNK = 1 << 16
TOGETHER = 1 << 20


def _word_table() -> np.ndarray:
    """Words are what stands between ASCII white space, with A-Z in lower case."""
    t = np.arange(256, dtype=np.uint8)
    t[65:91] += 32
    t[[0x20, *range(0x09, 0x0E)]] = 0
    t[0] = 1
    return t


TABLE = _word_table()


@lru_cache(1)
def pools(samples: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows of ``samples`` draws of Gamma(2, 1), of another one's logarithm, and of the uniform distribution.

    A term's hash names its rows. Rows overlap, which lets a few megabytes hold a million of them.
    """
    u = (mix(np.arange(5 * POOL, dtype=np.uint64) + STEP) >> np.uint64(11)).astype(np.float64).reshape(5, POOL)
    log = np.log((u + 0.5) / (1 << 53))
    drawn = -log[0] - log[1], np.log(-log[2] - log[3]), u[4] / (1 << 53)
    return tuple(np.lib.stride_tricks.sliding_window_view(x.astype(np.float32), samples) for x in drawn)


def _draw(terms: np.ndarray, counts: np.ndarray, samples: int) -> tuple[np.ndarray, np.ndarray]:
    """For each term and sample: the value whose least one wins, and 16 bits naming term and level."""
    gamma, log_gamma, uniform = pools(samples)
    rows = np.uint64(POOL - samples)
    r = gamma[(terms % rows).astype(np.int64)]
    b = uniform[(mix(terms + STEP) % rows).astype(np.int64)]
    level = np.log(counts).astype(np.float32)[:, None] / r
    level += b
    np.floor(level, out=level)
    name = (terms >> np.uint64(48)).astype(np.uint16)[:, None] ^ (level.astype(np.int32) * 40503).astype(np.uint16)
    level -= b
    level += 1
    level *= r
    return log_gamma[(mix(terms ^ STEP) % rows).astype(np.int64)] - level, name


def signatures(texts: list[str | None], samples: int = SAMPLES) -> np.ndarray:
    """One row of 16-bit samples for each text; draws that texts have in common are made once."""
    _, _, hashes, first = word_index(*text_buffer(pa.array(texts, pa.large_string())), TABLE)
    found = [np.unique(hashes[a:b], return_counts=True) for a, b in zip(first, first[1:])]
    sizes = [len(t) for t, _ in found]
    out = np.zeros((len(texts), samples), np.uint16)
    if not sum(sizes):
        return out
    terms, counts = np.concatenate([t for t, _ in found]), np.concatenate([n for _, n in found])
    _, one, back = np.unique(mix(terms + counts.astype(np.uint64)), return_index=True, return_inverse=True)
    best = np.full((len(texts), samples), np.inf, np.float32)
    ends, each = np.cumsum(sizes), np.arange(samples)
    for lo in range(0, len(one), CHUNK):
        pick = one[lo:lo + CHUNK]
        value, name = np.empty((len(pick), samples), np.float32), np.empty((len(pick), samples), np.uint16)
        for j in range(0, len(pick), 1 << 11):  # small enough for the processor's cache
            part = pick[j:j + (1 << 11)]
            value[j:j + len(part)], name[j:j + len(part)] = _draw(terms[part], counts[part], samples)
        for i, (a, b) in enumerate(zip(ends - sizes, ends)):
            rows = back[a:b]
            if len(one) > CHUNK:
                rows = rows[(rows >= lo) & (rows < lo + CHUNK)] - lo
            if len(rows):
                at = value[rows].argmin(0)
                least = value[rows[at], each]
                less = least < best[i]
                best[i][less] = least[less]
                out[i][less] = name[rows[at], each][less]
    return out


def _signed(rows: list[list[str | None]], samples: int) -> list[list[bytes]]:
    prints = [s.tobytes() for s in signatures([t for row in rows for t in row], samples)]
    width = len(rows[0]) if rows else 1
    return [prints[i:i + width] for i in range(0, len(prints), width)]


def fingerprints(*texts: Column, samples: int = SAMPLES) -> Column:
    """The fingerprints of one row's texts, as an array of binary values of ``2 * samples`` bytes.

    Equal texts have equal fingerprints. Texts without words, null ones too, have the fingerprint zero.
    """
    def sign(*columns: pa.Array) -> pa.Array:
        out, waiting, size = [], [], 0
        for row in zip(*columns):
            waiting.append([t.as_py() for t in row])
            size += sum(len(t or "") for t in waiting[-1])
            if size >= TOGETHER:
                out, waiting, size = out + _signed(waiting, samples), [], 0
        return pa.array(out + _signed(waiting, samples), pa.list_(pa.binary()))
    return F.arrow_udf(sign, "array<binary>")(*texts)


def _likeness(a: pa.Array, b: pa.Array) -> pa.Array:
    def share(x: bytes | None, y: bytes | None) -> float | None:
        if x is None or y is None:
            return None
        return float((np.frombuffer(x, np.uint16) == np.frombuffer(y, np.uint16)).mean())
    return pa.array(map(share, a.to_pylist(), b.to_pylist()), pa.float64())


def likeness(a: Column, b: Column) -> Column:
    """The share of equal samples of two fingerprints, from 0 to 1; null if one is null."""
    return F.arrow_udf(_likeness, "double")(a, b)
