"""Texts of an Arrow batch as flat numpy arrays.

Splitting and hashing run over all bytes of a batch at once. A span's hash is a
polynomial in the values inside it, taken from running sums, so windows of any width cost
one subtraction each. Batches are cut into slices of a megabyte (or one long text).
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
WORD_BREAKS = (9, 10, 11, 12, 13, 32)

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BREAK = np.isin(np.arange(256), WORD_BREAKS)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_powers = {_BASE: np.ones(1, np.uint64), _INVERSE: np.ones(1, np.uint64)}


class Texts(NamedTuple):
    """UTF-8 bytes of consecutive texts; text i lies at offsets[i]:offsets[i + 1]."""

    data: np.ndarray
    offsets: np.ndarray


class Words(NamedTuple):
    """Words of consecutive texts as byte spans; text i has the words first[i]:first[i + 1]."""

    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray


def slices(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[tuple[pa.RecordBatch, Texts]]:
    """Each batch in slices of about SLICE_BYTES of text; a null text counts as empty."""
    for batch in batches:
        texts = batch.column(batch.schema.get_field_index(column)).cast(pa.large_string()).fill_null("")
        if not len(texts):
            continue
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
        data = np.frombuffer(texts.buffers()[2], np.uint8) if texts.buffers()[2] else np.empty(0, np.uint8)
        at = 0
        while at < len(texts):
            to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + SLICE_BYTES, "right")) - 1)
            yield batch.slice(at, to - at), Texts(data[offsets[at] : offsets[to]], offsets[at : to + 1] - offsets[at])
            at = to


def powers(base: int, n: int) -> np.ndarray:
    if len(_powers[base]) < n:
        out = np.full(max(n, 2 * len(_powers[base])), base, np.uint64)
        out[0] = 1
        _powers[base] = np.cumprod(out)
    return _powers[base][:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all output bits."""
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xFF51AFD7ED558CCD)
    h ^= h >> np.uint64(33)
    h *= np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of values[start:end] for each span, the same wherever the span lies."""
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers(_BASE, len(values)), out=total[1:])
    return mix((total[ends] - total[starts]) * powers(_INVERSE, len(total))[starts] + (ends - starts).astype(np.uint64))


def split(texts: Texts, breaks: np.ndarray = _BREAK) -> Words:
    """Maximal runs of bytes other than the breaks; by default words between ASCII white space."""
    inside = ~breaks[texts.data]
    before, after = np.zeros_like(inside), np.zeros_like(inside)
    before[1:], after[:-1] = inside[:-1], inside[1:]
    full = texts.offsets[1:] > texts.offsets[:-1]
    before[texts.offsets[:-1][full]] = False
    after[texts.offsets[1:][full] - 1] = False
    starts = np.flatnonzero(inside & ~before)
    return Words(starts, np.flatnonzero(inside & ~after) + 1, np.searchsorted(starts, texts.offsets))


def word_hashes(texts: Texts, words: Words, lower: bool = False) -> np.ndarray:
    """A hash of each word; ``lower`` ignores the case of A-Z."""
    data = _LOWER[texts.data] if lower else texts.data
    return span_hashes(_BYTE_VALUES[data], words.starts, words.ends)


def signed(h: np.ndarray) -> np.ndarray:
    """The same 64 bits as Spark's long."""
    return np.ascontiguousarray(h).view(np.int64)
