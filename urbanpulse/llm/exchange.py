"""Texts dealt into parts, and the hashes that parts have in common.

A part is a few megabytes of whole texts.  It tells each hash once, however
often its texts hold it, so a hash that a third of all rows have costs one
entry a part; what comes back to a part is which of its hashes stand more than
once in all texts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PART_BYTES = 4 << 20
# Hashes that one task compares, about.
BUCKET_HASHES = 1 << 20
HASHES = "part long, hashes binary"


def deal(docs: DataFrame) -> tuple[DataFrame, int]:
    """``docs`` (doc_id, text) with a part number, and the number of parts.

    Rows go by a hash of id and text, so a hot source or id doesn't fill a part.
    """
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = total // PART_BYTES + 1
    return docs.select("doc_id", "text", F.pmod(F.xxhash64("doc_id", "text"), F.lit(parts)).alias("part")), parts


def bucket_slices(hashes: np.ndarray, buckets: int) -> Iterator[tuple[int, slice]]:
    """Equal ranges of the hash space, as slices of a sorted array."""
    bounds = [(k << 64) // buckets for k in range(1, buckets)]
    edges = [0, *np.searchsorted(hashes, np.array(bounds, np.uint64)).tolist(), len(hashes)]
    for bucket in range(buckets):
        if edges[bucket] < edges[bucket + 1]:
            yield bucket, slice(edges[bucket], edges[bucket + 1])


def told(part: int, hashes: np.ndarray, buckets: int) -> pa.Table:
    """One row for each bucket: the part's distinct hashes, and which of them it has more than once."""
    hashes, counts = np.unique(hashes, return_counts=True)
    rows = [(bucket, hashes[at].tobytes(), np.packbits(counts[at] > 1).tobytes()) for bucket, at in bucket_slices(hashes, buckets)]
    columns = [[part] * len(rows), *([row[k] for row in rows] for k in range(3))]
    return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.binary(), pa.binary()), strict=True)], ["part", "bucket", "hashes", "again"])


def repeated_hashes(dealt: DataFrame, parts: int, hashes_of: Callable[..., np.ndarray], density: float, known: DataFrame | None = None, often: int = 0) -> DataFrame:
    """(part, hashes): the hashes of every part that stand more than once in all texts.

    ``hashes_of`` gives a part's hashes from its texts and, with ``known``, from
    the sorted hashes that an earlier round returned to the part.  ``density``
    is the number of hashes a byte of text, for the number of buckets.  With
    ``often`` there is a column ``crowded``: those told more than so many times,
    where a part that has a hash again tells it twice.
    """
    buckets = int(parts * PART_BYTES * density / BUCKET_HASHES) + 1
    kind = "part long, bucket long, hashes binary, again binary"
    if known is None:
        found = dealt.groupBy("part").applyInArrow(lambda key, rows: told(key[0].as_py(), hashes_of(rows["text"]), buckets), kind)
    else:
        found = dealt.groupBy("part").cogroup(known.groupBy("part")).applyInArrow(
            lambda key, rows, back: told(key[0].as_py(), hashes_of(rows["text"], gathered(back)), buckets), kind
        )

    def compare(rows: pa.Table) -> pa.Table:
        own = [np.frombuffer(x, np.uint64) for x in rows["hashes"].to_pylist()]
        again = [np.unpackbits(np.frombuffer(x, np.uint8), count=len(h)).astype(bool) for x, h in zip(rows["again"].to_pylist(), own, strict=True)]
        every = np.sort(np.concatenate([*own, *(h[a] for h, a in zip(own, again, strict=True))]))
        columns = {"part": rows["part"]}
        for name, times in [("hashes", 1), ("crowded", often)][: 2 if often else 1]:
            common = np.unique(every[times:][every[times:] == every[:-times]])
            columns[name] = pa.array([h[among(h, common)].tobytes() for h in own], pa.binary())
        return pa.table(columns)

    return found.groupBy("bucket").applyInArrow(compare, f"{HASHES}, crowded binary" if often else HASHES)


def gathered(rows: pa.Table, name: str = "hashes") -> np.ndarray:
    """Sorted hashes of the rows that came back to one part."""
    return np.sort(np.concatenate([np.frombuffer(x, np.uint64) for x in rows[name].to_pylist()] + [np.zeros(0, np.uint64)]))


def among(hashes: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    """Which ``hashes`` are in a sorted array."""
    if not len(ordered):
        return np.zeros(len(hashes), bool)
    return ordered[np.minimum(np.searchsorted(ordered, hashes), len(ordered) - 1)] == hashes


def covered(starts: np.ndarray, length: int, size: int) -> np.ndarray:
    """Which of ``size`` places lie in a span of ``length`` from one of ``starts``."""
    change = np.zeros(size + length + 1, np.int32)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + length, -1)
    return np.cumsum(change[:size]) > 0
