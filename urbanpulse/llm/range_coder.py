"""Token ids packed by an adaptive range coder, many lanes at a time.

A block of ids is cut into lanes that are coded in step and share one model,
which starts anew with every block.  The last two ids, or the last one, predict
the next id; how often such predictions have held lately, for their joint
confidence, gives the probability of a hit.  What is left of the range is shared
by the frequencies of all ids missed so far.  The model learns from every step of all lanes, in the
decoder as in the encoder.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

LANES = 4096
IDS = 1 << 16
# Frequencies of ids add up to 2**24, and a step divides the range into 2**30 units.
SHARE_BITS = np.uint64(24)
UNIT_BITS = np.uint64(30)
WHOLE = np.uint64(1 << 30)
# A range below this gives out its settled word.
NARROW = np.uint64(1 << 32)
WORD = np.uint64(32)
PAIR_SLOTS = 1 << 18
MOST_TRUST = 3
# Steps between two updates of the id frequencies.
REFRESH = 16
HEADER = struct.Struct("<IIII")


class Predictions:
    """The id that followed each slot, with how much it is trusted in the two lowest bits."""

    def __init__(self, slots: int):
        self.table = np.zeros(slots, np.int32)

    def look(self, slot: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        self.slot, self.held = slot, self.table[slot]
        return self.held >> 2, self.held & 3

    def learn(self, ids: np.ndarray, right: np.ndarray, trust: np.ndarray) -> None:
        # A prediction that held before is given up only when its trust is used up.
        wrong = np.where(trust > 0, self.held - 1, ids << 2)
        self.table[self.slot] = np.where(right, self.held + (trust < MOST_TRUST), wrong)


class Model:
    """Predictions of order 0, 1 and 2 for all lanes of a block."""

    def __init__(self, lanes: int):
        self.last, self.before = np.zeros(lanes, np.int32), np.zeros(lanes, np.int32)
        self.one, self.two = Predictions(IDS), Predictions(PAIR_SLOTS)
        self.hits, self.tries = np.full(32, 1, np.int64), np.full(32, 4, np.int64)
        self.counts = np.zeros(IDS, np.int64)
        self.steps = 0
        self.refresh()

    def refresh(self) -> None:
        shares = 1 + self.counts * ((1 << 24) - IDS) // max(int(self.counts.sum()), 1)
        shares[0] += (1 << 24) - shares.sum()
        self.bounds = np.append(0, np.cumsum(shares)).astype(np.uint64)

    def predict(self) -> tuple[np.ndarray, np.ndarray]:
        """The likeliest id of each lane and how many units of the range it has; at least 2**24 are left."""
        pair = (self.before * 40503 + self.last * 30011 + (self.before >> 3)) & (PAIR_SLOTS - 1)
        (self.id_one, self.trust_one), (self.id_two, self.trust_two) = self.one.look(self.last), self.two.look(pair)
        self.joint = self.trust_two * 8 + self.trust_one * 2 + (self.id_one == self.id_two)
        self.guess = np.where(self.trust_two > 0, self.id_two, self.id_one)
        return self.guess, ((self.hits * 63_800 // self.tries + 200) << 14).astype(np.uint64)[self.joint]

    def learn(self, ids: np.ndarray, hit: np.ndarray) -> None:
        self.tries += np.bincount(self.joint, minlength=32)
        self.hits += np.bincount(self.joint[hit], minlength=32)
        self.one.learn(ids, self.id_one == ids, self.trust_one)
        self.two.learn(ids, self.id_two == ids, self.trust_two)
        np.add.at(self.counts, ids[~hit], 1)
        self.before, self.last = self.last, ids
        self.steps += 1
        if self.steps % REFRESH == 0 or self.steps < REFRESH:
            self.refresh()

    def shares(self, ids: np.ndarray, likely: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and size, in units, of ids that were not predicted."""
        left = WHOLE - likely
        start = self.bounds[ids] * left >> SHARE_BITS
        return likely + start, (self.bounds[ids + 1] * left >> SHARE_BITS) - start


def carry(words: np.ndarray, lanes: np.ndarray, last: np.ndarray) -> None:
    """Add one to the last word of lanes, and to the word before where that overflows."""
    while len(lanes):
        words[lanes, last] += np.uint32(1)
        over = words[lanes, last] == 0
        lanes, last = lanes[over], last[over] - 1


def encode(ids: np.ndarray) -> bytes:
    """A self-contained, checksummed block; ids are below 65,536."""
    lanes = min(LANES, len(ids) // 64 + 1)
    steps = -(-len(ids) // lanes)
    table = np.zeros((lanes, steps), np.int32)
    table.ravel()[: len(ids)] = ids
    low, width = np.zeros(lanes, np.uint64), np.full(lanes, 2**64 - 1, np.uint64)
    words, used = np.zeros((lanes, steps + 2), np.uint32), np.zeros(lanes, np.int64)
    model = Model(lanes)
    for now in np.ascontiguousarray(table.T):
        guess, size = model.predict()
        hit = guess == now
        start = np.zeros(lanes, np.uint64)
        missed = np.flatnonzero(~hit)
        start[missed], size[missed] = model.shares(now[missed], size[missed])
        unit = width >> UNIT_BITS
        start *= unit
        low += start
        over = np.flatnonzero(low < start)
        carry(words, over, used[over] - 1)
        width = size * unit
        ready = np.flatnonzero(width < NARROW)
        words[ready, used[ready]] = low[ready] >> WORD
        used[ready] += 1
        low[ready] <<= WORD
        width[ready] <<= WORD
        model.learn(now, hit)
    every = np.arange(lanes)
    words[every, used], words[every, used + 1] = low >> WORD, low & (NARROW - np.uint64(1))
    used += 2
    body = used.astype("<u4").tobytes() + words[np.arange(words.shape[1]) < used[:, None]].astype("<u4").tobytes()
    return HEADER.pack(len(ids), lanes, steps, zlib.crc32(body)) + body


def decode(block: bytes) -> np.ndarray:
    """The ids of a block; a damaged one is an error."""
    count, lanes, steps, checksum = HEADER.unpack_from(block)
    body = block[HEADER.size :]
    if zlib.crc32(body) != checksum:
        raise ValueError("a block of token ids is damaged: its checksum differs")
    used = np.frombuffer(body, "<u4", lanes).astype(np.int64)
    words = np.frombuffer(body, "<u4", offset=4 * lanes).astype(np.uint64)
    at = np.cumsum(used) - used
    # The place of the coded number above the low end of each lane's range.
    code, width = words[at] << WORD | words[at + 1], np.full(lanes, 2**64 - 1, np.uint64)
    at += 2
    out, model = np.zeros((steps, lanes), np.int32), Model(lanes)
    for step in range(steps):
        guess, size = model.predict()
        unit = width >> UNIT_BITS
        place = code // unit
        hit = place < size
        now = guess.copy()
        missed = np.flatnonzero(~hit)
        likely = size[missed]
        # The last id whose start is not above the place.
        share = ((place[missed] - likely + np.uint64(1) << SHARE_BITS) - np.uint64(1)) // (WHOLE - likely)
        now[missed] = np.searchsorted(model.bounds, share, "right") - 1
        start, size[missed] = model.shares(now[missed], likely)
        code[missed] -= start * unit[missed]
        width = size * unit
        ready = np.flatnonzero(width < NARROW)
        code[ready] = code[ready] << WORD | words[at[ready]]
        at[ready] += 1
        width[ready] <<= WORD
        out[step] = now
        model.learn(now, hit)
    return out.T.ravel()[:count]
