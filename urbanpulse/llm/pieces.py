"""Texts cut into the pieces that the byte-level BPE files merge apart.

All code points of many texts are looked at together: a piece begins where the
kind of character changes, with one blank going to what follows it.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import chain

import numpy as np
import regex

from urbanpulse.llm.texts import prefix_sums, span_hashes

# How texts are cut before merging: the pattern that the tokenizer files were trained with.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
ENDINGS_OF_ONE, ENDINGS_OF_TWO = "stmd", ["re", "ve", "ll"]
OTHER, LETTER, NUMBER, SPACE, EDGE = range(5)
# Stands between two texts; no character has this code.
BETWEEN = 0x110000
CHUNK = 1 << 18
# Longer pieces are hashed as strings: sums over such lengths can be equal by construction.
LONG = 64


@lru_cache(maxsize=1)
def code_tables() -> tuple[np.ndarray, np.ndarray]:
    """Kind and hash value of every code point."""
    every = "".join(map(chr, range(BETWEEN)))
    kinds = np.full(BETWEEN + 1, OTHER, np.uint8)
    for kind, members in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (SPACE, r"\s+")):
        for run in regex.finditer(members, every):
            kinds[run.start() : run.end()] = kind
    kinds[BETWEEN] = EDGE
    return kinds, np.random.default_rng(20240608).integers(1, 2**63, BETWEEN + 1, dtype=np.uint64)


def piece_starts(codes: np.ndarray, kinds: np.ndarray) -> np.ndarray:
    """Where pieces begin, and where ``BETWEEN`` stands, in code points that end with it."""
    change = kinds[1:] != kinds[:-1]
    starts = np.append(True, change)
    # White space before something else gives up its last character, which begins a piece; a blank takes along what follows.
    last = np.flatnonzero(change & (kinds[:-1] == SPACE) & (kinds[1:] < SPACE))
    starts[last] = True
    starts[last[codes[last] == ord(" ")] + 1] = False
    quotes = np.flatnonzero((codes == ord("'")) & starts)
    after, second = codes[quotes + 1], codes[np.minimum(quotes + 2, len(codes) - 1)]
    one = np.isin(after, [ord(c) for c in ENDINGS_OF_ONE])
    two = np.logical_or.reduce([(after == ord(a)) & (second == ord(b)) for a, b in ENDINGS_OF_TWO])
    starts[quotes[one | two] + 1] = False
    starts[quotes[one] + 2] = starts[quotes[two] + 3] = True
    return np.flatnonzero(starts)


def sections(texts: list[str]) -> Iterator[tuple[list[str], list[int]]]:
    """Lists of texts of about ``CHUNK`` characters, with their numbers; a longer text is cut where a piece begins anyway."""
    some, numbers, size = [], [], 0
    blank = regex.compile(r"(?<=\S) (?=\S)")
    for number, text in enumerate(texts):
        at = 0
        while at is not None:
            cut = blank.search(text, at + CHUNK) if len(text) - at > 2 * CHUNK else None
            some.append(text[at : cut.start()] if cut else text[at:] if at else text)
            numbers.append(number)
            size += len(some[-1])
            at = cut.start() if cut else None
            if size >= CHUNK:
                yield some, numbers
                some, numbers, size = [], [], 0
    if some:
        yield some, numbers


def cut_pieces(texts: list[str]) -> tuple[str, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(all texts, starts, ends, hashes, pieces of each text); equal pieces have equal hashes."""
    joined = "".join(f"{text}\0" for text in texts)
    codes = np.frombuffer(joined.encode("utf-32-le"), np.uint32).copy()
    edges = np.cumsum([len(text) + 1 for text in texts]) - 1
    codes[edges] = BETWEEN
    kind_of, value_of = code_tables()
    kinds = kind_of[codes]
    starts = piece_starts(codes, kinds)
    ends = np.append(starts[1:], len(codes))
    real = kinds[starts] != EDGE
    starts, ends = starts[real], ends[real]
    hashes = span_hashes(prefix_sums(value_of[codes]), starts, ends)
    for k in np.flatnonzero(ends - starts > LONG).tolist():
        hashes[k] = hash(joined[starts[k] : ends[k]]) & (2**64 - 1)
    return joined, starts, ends, hashes, np.diff(np.searchsorted(starts, edges), prepend=0)


class PieceEncoder:
    """Encodes texts piece by piece and remembers the ids of pieces; subclasses ``learn`` new ones."""

    # Pieces remembered by each Python worker, with their ids.
    REMEMBERED = 1_000_000

    def __init__(self):
        self.forget()

    def forget(self) -> None:
        self.hashes = np.zeros(0, np.uint64)
        self.first, self.many = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.int32)

    def learn(self, pieces: list[str]) -> list[Sequence[int]]:
        """Ids of each of some different pieces."""
        raise NotImplementedError

    def remember(self, hashes: np.ndarray, ids: list[Sequence[int]]) -> None:
        many = np.array([len(one) for one in ids], np.int64)
        at = np.searchsorted(self.hashes, hashes)
        self.hashes = np.insert(self.hashes, at, hashes)
        self.first = np.insert(self.first, at, len(self.ids) + np.cumsum(many) - many)
        self.many = np.insert(self.many, at, many)
        self.ids = np.append(self.ids, np.fromiter(chain.from_iterable(ids), np.int32))

    def places(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where hashes stand among the remembered ones, and which are new."""
        if not len(self.hashes):
            return np.zeros(len(hashes), np.int64), np.ones(len(hashes), bool)
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return at, self.hashes[at] != hashes

    def encode_all(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and the number of each text's."""
        rows, sizes = [np.zeros(0, np.int32)], np.zeros(len(texts), np.int64)
        for some, numbers in sections(texts):
            joined, starts, ends, hashes, pieces = cut_pieces(some)
            at, new = self.places(hashes)
            if new.any():
                if len(self.hashes) > self.REMEMBERED:
                    self.forget()
                    new[:] = True
                unknown, where = np.unique(hashes[new], return_index=True)
                where = np.flatnonzero(new)[where]
                self.remember(unknown, self.learn([joined[a:b] for a, b in zip(starts[where].tolist(), ends[where].tolist(), strict=True)]))
                at, _ = self.places(hashes)
            many = self.many[at]
            until = np.append(0, np.cumsum(many))
            rows.append(self.ids[np.repeat(self.first[at] - until[:-1], many) + np.arange(until[-1])])
            np.add.at(sizes, numbers, np.diff(until[np.append(0, np.cumsum(pieces))]))
        return np.concatenate(rows), sizes
