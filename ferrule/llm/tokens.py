"""Byte-level BPE token ids for whole batches of texts.

Texts are cut where the tokenizer always starts a new piece. A worker encodes a segment when
it first meets it, and gathers the ids of later ones from what it remembers.
"""

from __future__ import annotations

import base64
import functools
import re

import numpy as np
import tiktoken

from ferrule.llm import arrays

#: How the vocabulary's training split text into pieces.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Stands for one token wherever a text holds it; its id follows those of the vocabulary.
SPECIAL = b"<|endoftext|>"
#: Segments are remembered by the first bits of their hash, until their ids fill 64 MB.
SLOT_BITS = 21
MOST_IDS = 1 << 24
#: White space that may join a line break before it.
_BLANK = re.compile(r"^\s\s|^[^\S ]|\s$")

_bytes = np.arange(256)
_LETTER = ((_bytes | 32) >= 97) & ((_bytes | 32) <= 122)
_VISIBLE = (_bytes > 32) & (_bytes < 127)
_OTHER = _VISIBLE & ~_LETTER


class Encoder:
    def __init__(self, ranks_file: str):
        with open(ranks_file, "rb") as lines:
            ranks = {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, lines)}
        self._bpe = tiktoken.Encoding("ranks", pat_str=PIECES, mergeable_ranks=ranks, special_tokens={})
        self._special = max(ranks.values()) + 1
        self._bytes = np.zeros(max(ranks.values()) + 1, np.int64)
        self._bytes[list(ranks.values())] = [len(piece) for piece in ranks]
        self._clear()

    def _segments(self, texts: arrays.Texts) -> np.ndarray:
        """Offsets where a piece surely starts: a letter before another visible ASCII
        character, and a single space between visible ones. A two-byte character led by
        0xC3 is visible too."""
        data = texts.data
        cut = np.zeros(len(data) + 1, bool)
        if len(data) > 2:
            visible = _VISIBLE[data]
            accented = np.zeros(len(data), bool)
            accented[1:] = data[:-1] == 0xC3
            cut[1:-1] = _LETTER[data[:-1]] & _OTHER[data[1:]]
            cut[1:-2] |= (data[1:-1] == 32) & (visible | accented)[:-2] & (visible | (data == 0xC3))[2:]
        for found in re.finditer(re.escape(SPECIAL), data.tobytes()):
            start, end = found.span()
            if np.searchsorted(texts.offsets, end) == np.searchsorted(texts.offsets, start, "right"):
                cut[start:end] = False
                cut[[start, end]] = True
        cut[texts.offsets] = True
        cut[-1] = False
        return np.flatnonzero(cut)

    def encode(self, texts: arrays.Texts) -> tuple[np.ndarray, np.ndarray]:
        """All ids in order as unsigned 32-bit integers, and where each text's ids begin and end."""
        if not len(texts.data):
            return np.empty(0, "<u4"), np.zeros(len(texts.offsets), np.int64)
        starts = self._segments(texts)
        ends = np.append(starts[1:], len(texts.data))
        hashes = arrays.span_hashes(arrays._BYTE_VALUES[texts.data], starts, ends)
        if len(self._pool) > MOST_IDS:
            self._clear()
        slot = (hashes >> np.uint64(64 - SLOT_BITS)).astype(np.int64)
        begin, size = self._begin[slot], self._size[slot]
        new = np.flatnonzero(self._hash[slot] != hashes)
        if len(new):
            _, first, which = np.unique(hashes[new], return_index=True, return_inverse=True)
            once = new[first]
            at, count = self._learn(texts.data, starts[once], ends[once])
            self._hash[slot[once]], self._begin[slot[once]], self._size[slot[once]] = hashes[once], at, count
            # Two hashes of one slot may replace each other there, never here.
            same = self._hash[slot[once]] == hashes[once]
            self._begin[slot[once[same]]], self._size[slot[once[same]]] = at[same], count[same]
            begin[new], size[new] = at[which], count[which]
        to = np.cumsum(size)
        ids = self._pool[np.repeat(begin - (to - size), size) + np.arange(to[-1])]
        return ids, np.concatenate(([0], to))[np.searchsorted(starts, texts.offsets)]

    def _clear(self) -> None:
        self._pool = np.empty(0, "<u4")
        self._hash = np.zeros(1 << SLOT_BITS, np.uint64)
        self._begin, self._size = np.zeros(1 << SLOT_BITS, np.int64), np.zeros(1 << SLOT_BITS, np.int64)

    def _learn(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Encode segments and add their ids to the pool: where each one's begin, and how many.
        They are encoded as one text, a line each; a line break between them is a piece by itself
        unless white space ends the segment before, so such segments are encoded alone."""
        raw = data.tobytes()
        parts = [raw[a:b] for a, b in zip(starts.tolist(), ends.tolist(), strict=True)]
        alone = np.array([part == SPECIAL or _BLANK.search(part.decode()) is not None for part in parts])
        joined = b"\n".join(part for part, own in zip(parts, alone, strict=True) if not own)
        ids = np.array(self._bpe.encode_ordinary(joined.decode()), "<u4")
        place = np.concatenate(([0], np.cumsum(self._bytes[ids])))
        length = (ends - starts)[~alone]
        first = np.cumsum(length + 1) - length - 1
        at, count = np.zeros(len(parts), np.int64), np.zeros(len(parts), np.int64)
        at[~alone] = np.searchsorted(place, first)
        count[~alone] = np.searchsorted(place, first + length) - at[~alone]
        own = [np.array([self._special] if parts[i] == SPECIAL else self._bpe.encode_ordinary(parts[i].decode()), "<u4") for i in np.flatnonzero(alone)]
        count[alone] = [len(x) for x in own]
        at[alone] = len(ids) + np.cumsum(count[alone]) - count[alone]
        at += len(self._pool)
        self._pool = np.concatenate([self._pool, ids, *own])
        return at, count


@functools.cache
def encoder(ranks_file: str) -> Encoder:
    """One encoder per worker process and vocabulary."""
    return Encoder(ranks_file)
