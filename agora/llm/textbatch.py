"""Vectorised word splitting and hashing of Arrow text batches.

Words are runs of bytes other than ASCII white space. Everything works on the
UTF-8 bytes of many documents at once, in blocks of bounded size, so a task
needs memory for one block (or for its longest document) only.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 2 << 20
_BYTE_BASE = 0x9E3779B97F4A7C15
_WORD_BASE = 0xD6E8FEB86659FD93
_SOLID = np.ones(256, dtype=bool)
_SOLID[[9, 10, 11, 12, 13, 32]] = False

# Byte table that makes ASCII punctuation a space.
PLAIN = np.arange(256, dtype=np.uint8)
PLAIN[[b for b in range(33, 127) if not chr(b).isalnum()]] = 32


def _powers(base: int, n: int) -> np.ndarray:
    """base^0 .. base^(n-1) modulo 2^64."""
    out = np.ones(1, dtype=np.uint64)
    while len(out) < n:
        out = np.concatenate([out, out * np.uint64(pow(base, len(out), 1 << 64))])
    return out[:n]


_POWERS = _powers(_BYTE_BASE, 4096)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of each 64-bit value over the whole word."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


@dataclass
class Block:
    """Some consecutive documents of a batch.

    ``first``: number of the first document in the batch. ``data``: their
    bytes. ``offsets``: where each document starts in ``data``, and the end.
    ``starts``, ``ends``: byte range of every word. ``words``: number of each
    document's first word, and the number of words.
    """

    first: int
    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    words: np.ndarray

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of every word."""
        if not len(self.starts):
            return np.zeros(0, dtype=np.uint64)
        begin = self.starts[0]
        data = self.data[begin:]
        length = np.diff(np.append(self.starts, len(self.data)))
        place = np.arange(len(data)) - np.repeat(self.starts - begin, length)
        longest = int(length.max())
        powers = _POWERS if longest <= len(_POWERS) else _powers(_BYTE_BASE, longest)
        value = (data.astype(np.uint64) + np.uint64(1)) * powers[place]
        value[~_SOLID[data]] = 0
        return mix(np.add.reduceat(value, self.starts - begin))

    def room(self) -> np.ndarray:
        """For every word, the words from it to the end of its document."""
        return np.repeat(self.words[1:], np.diff(self.words)) - np.arange(len(self.starts))


def blocks(
    texts: pa.Array, block_bytes: int = BLOCK_BYTES, table: np.ndarray | None = None
) -> Iterator[Block]:
    """Split a string array into blocks of whole documents; a null has no words.

    ``table`` replaces each byte before words are split (see ``PLAIN``).
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = texts.fill_null("")
    n = len(texts)
    if not n:
        return
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    _, places, content = texts.buffers()
    all_offsets = np.frombuffer(places, np.int64 if wide else np.int32)[texts.offset : texts.offset + n + 1]
    all_offsets = all_offsets.astype(np.int64)
    whole = np.frombuffer(content, np.uint8) if content is not None else np.zeros(0, np.uint8)
    at = 0
    while at < n:
        to = int(np.searchsorted(all_offsets, all_offsets[at] + block_bytes, "right")) - 1
        to = min(n, max(to, at + 1))
        offsets = all_offsets[at : to + 1] - all_offsets[at]
        data = whole[all_offsets[at] : all_offsets[to]]
        yield _block(at, data if table is None else table[data], offsets)
        at = to


def _block(first: int, data: np.ndarray, offsets: np.ndarray) -> Block:
    solid = _SOLID[data]
    before = np.zeros(len(data) + 1, dtype=bool)
    before[1:] = solid
    before[offsets] = False
    starts = np.flatnonzero(solid & ~before[:-1])
    after = np.zeros(len(data) + 1, dtype=bool)
    after[:-1] = solid
    after[offsets] = False
    ends = np.flatnonzero(solid & ~after[1:]) + 1
    return Block(first, data, offsets, starts, ends, np.searchsorted(starts, offsets))


def word_counts(texts: pa.Array) -> np.ndarray:
    """Number of words in each text."""
    counts = [np.diff(b.words) for b in blocks(texts)]
    return np.concatenate(counts) if counts else np.zeros(0, dtype=np.int64)


def ngram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Hash of the ``n`` words from each word on, by doubling the span."""
    many = len(words) - n + 1
    if many <= 0:
        return np.zeros(0, dtype=np.uint64)
    total, done, size, span = np.zeros(many, dtype=np.uint64), 0, 1, words
    while size <= n:
        if n & size:
            total += span[done : done + many] * np.uint64(pow(_WORD_BASE, done, 1 << 64))
            done += size
        if 2 * size <= n:
            span = span[:-size] + span[size:] * np.uint64(pow(_WORD_BASE, size, 1 << 64))
        size *= 2
    return mix(total)


def sliding(best: np.ufunc, values: np.ndarray, n: int) -> np.ndarray:
    """``np.minimum`` or ``np.maximum`` over every ``n`` consecutive values."""
    size = 1
    while 2 * size <= n:
        values = best(values[:-size], values[size:])
        size *= 2
    return best(values[: len(values) - (n - size)], values[n - size :]) if n > size else values
