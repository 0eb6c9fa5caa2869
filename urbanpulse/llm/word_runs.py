"""Unsigned crc32 of runs of words, without writing the runs out.

The checksum of two strings joined follows from the checksums of both and the
length of the second one, so every word is read once however many runs it is in.
"""

from __future__ import annotations

import zlib

import numpy as np

POLYNOMIAL = 0xEDB88320
# Words of more bytes are summed one by one, and lengths beyond it are skipped in powers of two.
SHORT = 64


def _byte_table() -> np.ndarray:
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, (table >> 1) ^ np.uint32(POLYNOMIAL), table >> 1)
    return table


BYTE = _byte_table()


def _apply(tables: np.ndarray, at: np.ndarray | int, sums: np.ndarray) -> np.ndarray:
    """Each sum through the table of each of its four bytes; ``at`` chooses the set of tables."""
    out = tables[at, 0, sums & 255]
    for k in (1, 2, 3):
        out = out ^ tables[at, k, (sums >> np.uint32(8 * k)) & 255]
    return out


def _skip_tables() -> tuple[np.ndarray, np.ndarray]:
    """What a sum becomes after 0 to ``SHORT`` - 1 more bytes, and after ``SHORT`` times 1, 2, 4, ... of them."""
    now = np.arange(256, dtype=np.uint32) << (np.arange(4, dtype=np.uint32) * np.uint32(8))[:, None]
    few = []
    for _ in range(SHORT):
        few.append(now)
        now = BYTE[now & 255] ^ (now >> np.uint32(8))
    many = [now]
    for _ in range(26):
        many.append(_apply(many[-1][None], 0, many[-1]))
    return np.array(few), np.array(many)


FEW, MANY = _skip_tables()


def joined(first: np.ndarray, second: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Checksums of two strings joined, from those of both and the length of the second."""
    out = _apply(FEW, length % SHORT, first)
    far = length // SHORT
    for power in range(int(far.max(initial=0)).bit_length()):
        some = np.flatnonzero(far >> power & 1)
        out[some] = _apply(MANY, power, out[some])
    return out ^ second


def word_sums(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Checksum of every word."""
    sizes = ends - starts
    order = np.argsort(-sizes, kind="stable")
    long = int((sizes > SHORT).sum())
    out = np.empty(len(starts), np.uint32)
    for word in order[:long].tolist():
        out[word] = zlib.crc32(data[starts[word] : ends[word]])
    order = order[long:]
    at, sizes = starts[order], sizes[order]
    sums = np.full(len(order), 0xFFFFFFFF, np.uint32)
    for place in range(int(sizes.max(initial=0))):
        live = int(np.searchsorted(-sizes, -place))
        sums[:live] = BYTE[(sums[:live] ^ data[at[:live] + place]) & 255] ^ (sums[:live] >> np.uint32(8))
    out[order] = ~sums
    return out


class WordRuns:
    """Checksums of runs of the words of one block, joined by one space."""

    def __init__(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray):
        self.sums = word_sums(data, starts, ends)
        self.sizes = ends - starts
        space = np.full(len(starts), zlib.crc32(b" "), np.uint32)
        self.spaced = joined(space, self.sums, self.sizes)

    def extend(self, sums: np.ndarray, following: np.ndarray) -> np.ndarray:
        """Checksums of runs with one more word each."""
        return joined(sums, self.spaced[following], self.sizes[following] + 1)
