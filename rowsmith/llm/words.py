"""Words of a batch of texts as positions and 64-bit hashes, in whole-array numpy steps.

A word is a run of bytes other than space and the five control characters tab to
carriage return. The texts of a batch lie end to end in one byte buffer, as
Arrow stores them, and no word spans two texts.
"""

from __future__ import annotations

import functools

import numpy as np
import pyarrow as pa

_BASE = 0x9E3779B97F4A7C15 | 1
#: One random 64-bit value for each byte.
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64)
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[32, *range(9, 14)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


@functools.lru_cache(maxsize=4)
def _powers(base: int, size: int) -> np.ndarray:
    out = np.full(size, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def powers(base: int, size: int) -> np.ndarray:
    """base**0, base**1, ... modulo 2**64, at least ``size`` of them."""
    return _powers(base, 1 << max(16, int(size).bit_length()))


_INVERSE = pow(_BASE, -1, 2**64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts end to end, and the n + 1 offsets of the texts. Null counts as empty."""
    texts = texts.cast(pa.large_string()) if not isinstance(texts, pa.LargeStringArray) else texts
    if texts.null_count:
        texts = texts.fill_null("")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8) if offsets else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def lowered(data: np.ndarray) -> np.ndarray:
    """A to Z as a to z."""
    return _LOWER[data]


def prefix_sums(data: np.ndarray) -> np.ndarray:
    """Sums from which the hash of any span of the bytes follows in one step."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * powers(_BASE, len(data))[: len(data)], out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each span, from their ``prefix_sums``."""
    return mix((sums[ends] - sums[starts]) * powers(_INVERSE, len(sums) - 1)[starts] + (ends - starts).astype(np.uint64))


def item_hashes(items: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each run of 64-bit items, order included."""
    sums = np.zeros(len(items) + 1, np.uint64)
    np.cumsum(items * powers(_BASE, len(items))[: len(items)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * powers(_INVERSE, len(items))[starts] + (ends - starts).astype(np.uint64))


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and past-the-end byte of every word."""
    inside = np.zeros(len(data) + 1, np.int8)
    np.logical_not(_IS_SPACE[data], out=inside[:-1].view(bool))
    edges = np.empty(len(data) + 1, bool)
    edges[0] = inside[0]
    np.not_equal(inside[1:], inside[:-1], out=edges[1:])
    inner = offsets[1:-1]
    inner = np.unique(inner[(inner > 0) & (inner < len(data))])
    joined = inner[(inside[inner] == 1) & (inside[inner - 1] == 1)]  # a word ends and another starts there
    at = np.flatnonzero(edges)
    if len(joined):
        at = np.sort(np.concatenate([at, joined, joined]))
    return at[0::2], at[1::2]


def word_hashes(texts: pa.Array, lower: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all words in order, and for each text the index of its first word (n + 1 values).
    ``lower``: A to Z count as a to z."""
    data, offsets = text_bytes(texts)
    if lower:
        data = lowered(data)
    starts, ends = words(data, offsets)
    return span_hashes(prefix_sums(data), starts, ends), np.searchsorted(starts, offsets)


def unmix(x: np.ndarray) -> np.ndarray:
    """The inverse of ``mix``."""
    x = (x ^ (x >> np.uint64(31)) ^ (x >> np.uint64(62))) * np.uint64(pow(0x94D049BB133111EB, -1, 2**64))
    x = (x ^ (x >> np.uint64(27)) ^ (x >> np.uint64(54))) * np.uint64(pow(0xBF58476D1CE4E5B9, -1, 2**64))
    return x ^ (x >> np.uint64(30)) ^ (x >> np.uint64(60))
