"""Byte-level BPE encoding and decoding with a given rank file.

A text is cut by the split pattern, and each piece is merged on its own: a
segment tree over the byte positions holds the lowest pair rank (the leftmost
of equals) at its root, so a merge is found at once and costs logarithmic
updates for the merged pair and its two living neighbours.  Short pieces are
merged many at a time, one merge of each in every step.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Sequence
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from urbanpulse.llm.pieces import PieceEncoder
from urbanpulse.llm.texts import read_table

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
# Pieces of more bytes are merged one by one.
SHORT = 64
# Rows of a batch that are encoded together, and short pieces that are merged together.
ROWS = 500
MERGED = 2048
NO_PAIR = 1 << 62


def merge_piece(piece: bytes, ranks: dict[bytes, int]) -> tuple[int, ...]:
    """Token ids of one piece."""
    if piece in ranks:
        return (ranks[piece],)
    n = len(piece)
    size = 1 << (n - 1).bit_length()
    shift = size.bit_length()
    parts: list[bytes | None] = [piece[i : i + 1] for i in range(n)]
    after, before = list(range(1, n + 1)), list(range(-1, n - 1))
    tree = [NO_PAIR] * (2 * size)
    for i in range(n - 1):
        rank = ranks.get(piece[i : i + 2])
        if rank is not None:
            tree[size + i] = rank << shift | i
    for node in range(size - 1, 0, -1):
        left, right = tree[2 * node], tree[2 * node + 1]
        tree[node] = left if left < right else right
    while tree[1] != NO_PAIR:
        here = tree[1] & (size - 1)
        gone = after[here]
        parts[here] += parts[gone]
        parts[gone] = None
        after[here] = follows = after[gone]
        if follows < n:
            before[follows] = here
        for at in (gone, here, before[here]):
            if at < 0:
                continue
            key = NO_PAIR
            if at != gone and after[at] < n:
                rank = ranks.get(parts[at] + parts[after[at]])
                if rank is not None:
                    key = rank << shift | at
            node = size + at
            tree[node] = key
            while node > 1:
                other = tree[node ^ 1]
                node >>= 1
                if other < key:
                    key = other
                if tree[node] == key:
                    break
                tree[node] = key
    return tuple(ranks[part] for part in parts if part is not None)


class PairRanks:
    """Rank of the token that two neighbouring tokens make, for arrays of token ids."""

    def __init__(self, ranks: dict[bytes, int]):
        pairs = {}
        for token, rank in ranks.items():
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
                if left is not None and right is not None:
                    pairs[left << 32 | right] = rank
        self.keys = np.array(sorted(pairs), np.int64)
        self.ranks = np.array([pairs[key] for key in self.keys.tolist()], np.int64)

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        wanted = left << 32 | right
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        return np.where(self.keys[at] == wanted, self.ranks[at], NO_PAIR)


def merge_short(pieces: list[bytes], size: int, byte_ids: np.ndarray, pair_ranks: PairRanks) -> list[tuple[int, ...]]:
    """Token ids of pieces of at most ``size`` bytes (a power of two), as ``merge_piece`` would give them."""
    rows, end, shift = len(pieces), size, size.bit_length()
    lengths = np.array([len(piece) for piece in pieces])
    columns = np.arange(size)
    inside = columns < lengths[:, None]
    # One more column stands for what lies past either end of a piece.
    ids = np.full((rows, size + 1), -1, np.int64)
    ids[:, :size][inside] = byte_ids[np.frombuffer(b"".join(pieces), np.uint8)]
    after = np.minimum(np.tile(np.arange(1, size + 2), (rows, 1)), end)
    before = np.tile(np.append(np.where(columns > 0, columns - 1, end), end), (rows, 1))

    def keys(left: np.ndarray, right: np.ndarray, at: np.ndarray) -> np.ndarray:
        rank = np.where((left >= 0) & (right >= 0), pair_ranks(left, right), NO_PAIR)
        return np.where(rank == NO_PAIR, NO_PAIR, rank << shift | at)

    tree = np.full((rows, 2 * size), NO_PAIR, np.int64)
    tree[:, size:] = keys(ids[:, :-1], ids[:, 1:], columns)
    for node in range(size - 1, 0, -1):
        tree[:, node] = np.minimum(tree[:, 2 * node], tree[:, 2 * node + 1])
    live = np.flatnonzero(tree[:, 1] != NO_PAIR)
    while len(live):
        root = tree[live, 1]
        here = root & (size - 1)
        gone = after[live, here]
        follows = after[live, gone]
        ids[live, here], ids[live, gone] = root >> shift, -1
        after[live, here], before[live, follows] = follows, here
        ahead = before[live, here]
        tree[live, size + gone] = NO_PAIR
        tree[live, size + here] = keys(ids[live, here], ids[live, follows], here)
        some = np.flatnonzero(ahead != end)
        tree[live[some], size + ahead[some]] = keys(ids[live[some], ahead[some]], ids[live[some], here[some]], ahead[some])
        nodes = np.concatenate([gone, here, ahead[some]]) + size
        trees = np.concatenate([live, live, live[some]])
        while nodes[0] > 1:
            nodes >>= 1
            tree[trees, nodes] = np.minimum(tree[trees, 2 * nodes], tree[trees, 2 * nodes + 1])
        live = live[tree[live, 1] != NO_PAIR]
    kept = ids[:, :size] >= 0
    flat, ends = ids[:, :size][kept].tolist(), np.cumsum(kept.sum(axis=1)).tolist()
    return [tuple(flat[a:b]) for a, b in zip([0, *ends], ends, strict=False)]


class BytePairs(PieceEncoder):
    """Encoder and decoder for the contents of one rank file."""

    def __init__(self, rank_file: bytes):
        super().__init__()
        lines = (line.split() for line in rank_file.splitlines() if line)
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.byte_ids = np.array([self.ranks[bytes([value])] for value in range(256)])

    @cached_property
    def pair_ranks(self) -> PairRanks:
        """Built when first needed: decoding needs none."""
        return PairRanks(self.ranks)

    def learn(self, pieces: list[str]) -> list[Sequence[int]]:
        ids: list[Sequence[int]] = [()] * len(pieces)
        by_size: dict[int, list[tuple[int, bytes]]] = {}
        for number, text in enumerate(pieces):
            piece = text.encode()
            if piece in self.ranks or len(piece) > SHORT:
                ids[number] = merge_piece(piece, self.ranks)
            else:
                by_size.setdefault(max(4, 1 << (len(piece) - 1).bit_length()), []).append((number, piece))
        for size, group in by_size.items():
            for start in range(0, len(group), MERGED):
                block = group[start : start + MERGED]
                for (number, _), found in zip(block, merge_short([p for _, p in block], size, self.byte_ids, self.pair_ranks), strict=True):
                    ids[number] = found
        return ids

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


@lru_cache(maxsize=2)
def byte_pairs(rank_file: bytes) -> BytePairs:
    """One encoder for each rank file and Python worker; the workers outlive a task."""
    return BytePairs(rank_file)


def read_ranks(folder: str | None = None, name: str = RANK_FILE) -> bytes:
    """A tokenizer's file, from ``folder`` or the one that TOKENIZER_DIR names; tasks get its contents, not its path."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def encode_texts(texts: pa.Array, pairs: BytePairs) -> pa.ListArray:
    # Few rows at a time become Python strings, which take up to four times the room.
    found = [pairs.encode_all([t or "" for t in texts.slice(at, ROWS).to_pylist()]) for at in range(0, len(texts), ROWS)]
    ids = np.concatenate([np.zeros(0, np.int32), *(ids for ids, _ in found)])
    return pa.ListArray.from_arrays(np.cumsum([0, *(size for _, sizes in found for size in sizes.tolist())], dtype=np.int32), ids)


def decode_rows(rows: pa.Array, pairs: BytePairs) -> pa.Array:
    return pa.array((None if not r.is_valid else pairs.decode(r.values.to_numpy().tolist()) for r in rows), pa.binary())


def encode_text(text: Column | str, rank_file: bytes) -> Column:
    """Token ids of a whole text, as array<int>; none for a null or empty text."""
    return F.arrow_udf(lambda texts: encode_texts(texts, byte_pairs(rank_file)), "array<int>").asNondeterministic()(text)


def decode_ids(ids: Column | str, rank_file: bytes) -> Column:
    """The bytes that token ids stand for; a null array gives null, an id outside the file is an error."""
    return F.arrow_udf(lambda rows: decode_rows(rows, byte_pairs(rank_file)), "binary").asNondeterministic()(ids)


def round_trip(text: Column | str, rank_file: bytes) -> Column:
    """Struct of a text's token ids and the bytes decoded from them.

    Both in one step: a task then needs one Python worker, with one copy of the tables.
    """

    def both(texts: pa.Array) -> pa.Array:
        pairs = byte_pairs(rank_file)
        ids = encode_texts(texts, pairs)
        return pa.StructArray.from_arrays([ids, decode_rows(ids, pairs)], ["ids", "decoded"])

    return F.arrow_udf(both, "struct<ids: array<int>, decoded: binary>").asNondeterministic()(text)


def document_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document: number of tokens, checksum of the ids and of the text decoded from them."""
    tokens = read_table(spark, source_dir, "documents").select("doc_id", round_trip("text", read_ranks()).alias("found"))
    return tokens.select(
        "doc_id", F.size("found.ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("found.ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("found.decoded", 256).alias("decoded_sha256"),
    )
