"""Whole texts of an Arrow column as byte arrays, and their words and word windows as 64-bit hashes."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

SLICE_BYTES = 2 << 20
SLICE_ROWS = 4096
WHITE_SPACE = b" \t\n\x0b\x0c\r"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def free_name(df: DataFrame, name: str) -> str:
    """``name``, made longer until no column of ``df`` starts with it."""
    while any(column.lower().startswith(name.lower()) for column in df.columns):
        name += "_"
    return name


def byte_slices(
    texts: pa.Array, max_bytes: int = SLICE_BYTES, max_rows: int = SLICE_ROWS
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, offsets) for runs of whole texts; a null text is empty.

    A run holds at most ``max_bytes`` unless one text alone is longer, so
    temporary arrays stay small however many long texts a batch has.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        end = int(np.searchsorted(offsets, offsets[row] + max_bytes, "right")) - 1
        end = min(max(end, row + 1), row + max_rows, len(texts))
        yield row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def byte_set(members: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(members)] = True
    return table


LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
IN_WORD = ~byte_set(WHITE_SPACE)


def find_words(data: np.ndarray, offsets: np.ndarray, in_word: np.ndarray = IN_WORD):
    """Start, end and text number of every maximal run of word bytes; no word crosses two texts."""
    mask = in_word[data]
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    starts = mask.copy()
    starts[1:] &= ~mask[:-1]
    starts[edges] = mask[edges]
    ends = mask.copy()
    ends[:-1] &= ~mask[1:]
    ends[edges - 1] = mask[edges - 1]
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    return starts, ends, np.searchsorted(offsets, starts, "right") - 1


# Byte values and positions are mixed by fixed random 64-bit numbers; the seed is part of every stored hash.
BYTE_VALUES = np.random.default_rng(20240607).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
BASE = 0x9E3779B97F4A7C15
BASE_INVERSE = pow(BASE, -1, 2**64)


@lru_cache(maxsize=4)
def _powers(base: int, size: int) -> np.ndarray:
    out = np.full(size, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def powers(base: int, n: int) -> np.ndarray:
    return _powers(base, 1 << max(n, 1 << 16).bit_length())[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def prefix_sums(values: np.ndarray) -> np.ndarray:
    """Polynomial prefix hashes; ``span_hashes`` reads the hash of any span off them."""
    out = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers(BASE, len(values)), out=out[1:])
    return out


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Equal spans have equal hashes wherever they stand."""
    return mix((sums[ends] - sums[starts]) * powers(BASE_INVERSE, len(sums))[starts] + (ends - starts).astype(np.uint64))


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return span_hashes(prefix_sums(BYTE_VALUES[data]), starts, ends)
