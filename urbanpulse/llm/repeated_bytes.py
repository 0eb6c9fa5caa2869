"""Byte strings of some length that stand more than once in all texts, removed everywhere.

The lowest k-gram hash of a window of 400 bytes (its minimizer) is the same
wherever the window stands, so windows can only be equal where minimizers are.
Stretches of text around shared minimizers meet in one task, which indexes the
places where windows begin: every batch gets a suffix array, is merge-scanned
against the arrays that are there, and arrays of one size are merged.

A passage that very many texts share has as many different stretches at its
edges.  Their windows meet by fingerprint instead, each range in its own task.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from urbanpulse.llm.exchange import BUCKET_HASHES, PART_BYTES, among, bucket_slices, covered, deal, gathered, repeated_hashes
from urbanpulse.llm.texts import BYTE_VALUES, byte_slices, mix, prefix_sums, read_table, span_hashes

WINDOW = 400
GRAM = 32
BATCH_BYTES = 1 << 20
# Text that one task indexes, about, when every text is a repeat.
BUCKET_BYTES = 16 << 20
# A minimizer told more often, by a part at most twice, is crowded: its windows meet by fingerprint.
CROWDED = 16
# Windows around crowded minimizers a byte of text, about, where a third of all texts share a passage.
CROWDED_DENSITY = 0.25


class SuffixIndex:
    """Suffix arrays of growing size over fingerprints of the next ``WINDOW`` bytes.

    An array holds window starts so ordered that equal strings stand side by
    side; the order among different strings is that of their fingerprints,
    which finds the same long matches as the alphabetical one.
    """

    def __init__(self):
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []

    def add(self, prints: np.ndarray, places: np.ndarray, repeated: np.ndarray) -> None:
        """Index ``places`` by their ``prints`` and mark in ``repeated`` those with an equal, new or old."""
        order = np.argsort(prints)
        prints, places = prints[order], places[order]
        same = np.flatnonzero(prints[1:] == prints[:-1])
        repeated[places[same]] = repeated[places[same + 1]] = True
        for old_prints, old_places in self.levels:
            repeated[places[among(prints, old_prints)]] = True
            repeated[old_places[among(old_prints, prints)]] = True
        while self.levels and len(self.levels[-1][0]) <= 2 * len(prints):
            old_prints, old_places = self.levels.pop()
            at = np.searchsorted(old_prints, prints)
            prints, places = np.insert(old_prints, at, prints), np.insert(old_places, at, places)
        self.levels.append((prints, places))


def lowest_in_window(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every run of ``width`` values, by doubling."""
    done = 1
    while done * 2 <= width:
        values = np.minimum(values[:-done], values[done:])
        done *= 2
    return np.minimum(values[: len(values) - (width - done)], values[width - done :]) if width > done else values


def stretches(data: np.ndarray, offsets: np.ndarray):
    """(sums, first start, end of starts, minimizer) of runs of windows in one text around the same minimizer.

    A run also ends where its minimizer leaves the window, so equal windows of
    a text that repeats itself lie in different runs.
    """
    sums = prefix_sums(BYTE_VALUES[data])
    if len(data) < WINDOW:
        return sums, *(np.zeros(0, np.int64),) * 2, np.zeros(0, np.uint64)
    at = np.arange(len(data) - GRAM + 1)
    grams = span_hashes(sums, at, at + GRAM)
    lowest = lowest_in_window(grams, WINDOW - GRAM + 1)
    inside = np.zeros(len(lowest) + 1, np.int8)
    long = np.flatnonzero(np.diff(offsets) >= WINDOW)
    inside[offsets[long]] += 1
    inside[offsets[long + 1] - WINDOW + 1] -= 1
    inside = np.cumsum(inside[:-1]) > 0
    new = np.append(True, (lowest[1:] != lowest[:-1]) | (grams[: len(lowest) - 1] == lowest[:-1]))
    new[offsets[long]] = True
    edges = np.flatnonzero(new | np.append(True, inside[1:] != inside[:-1]))
    ends = np.append(edges[1:], len(lowest))
    real = inside[edges]
    # Minimizers are low by choice; mixed again they spread over all buckets.
    return sums, edges[real], ends[real], mix(lowest[edges[real]])


def minimizers(texts: pa.Array) -> np.ndarray:
    return np.concatenate([stretches(data, offsets)[3] for _, data, offsets in byte_slices(texts)])


def numbers_in(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """All numbers of the ranges from ``starts`` to before ``ends``."""
    many = ends - starts
    return np.repeat(starts - np.cumsum(many) + many, many) + np.arange(many.sum())


STRETCH = "part long, bucket long, hash long, again boolean, text binary"


def send(part: int, texts: pa.Array, shared: np.ndarray, crowded: np.ndarray, buckets: int, ranges: int) -> pa.Table:
    """Each different stretch of a part once, with whether the part has it again.

    Of stretches around ``crowded`` minimizers only the fingerprints of their
    windows go out, without a hash, to buckets below 0; a row without ``again``
    brings the part's crowded minimizers back to it.
    """
    found: dict[int, list] = {}
    prints = [np.zeros(0, np.uint64)]
    for _, data, offsets in byte_slices(texts):
        sums, starts, ends, lowest = stretches(data, offsets)
        many = among(lowest, crowded)
        at = numbers_in(starts[many], ends[many])
        prints.append(span_hashes(sums, at, at + WINDOW))
        some = among(lowest, shared) & ~many
        starts, ends, lowest = starts[some], ends[some], lowest[some]
        hashes, first, counts = np.unique(span_hashes(sums, starts, ends + WINDOW - 1), return_index=True, return_counts=True)
        place = (lowest[first] >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)
        for key, k, many, bucket in zip(hashes.view(np.int64).tolist(), first.tolist(), counts.tolist(), place.tolist(), strict=True):
            if key in found:
                found[key][2] = True
            else:
                found[key] = [bucket, key, many > 1, data[starts[k] : ends[k] + WINDOW - 1].tobytes()]
    rows = list(found.values())
    if len(crowded):
        rows.append([-1 - part % ranges, None, None, crowded.tobytes()])
        windows, counts = np.unique(np.concatenate(prints), return_counts=True)
        for again in (False, True):
            own = windows[(counts > 1) == again]
            rows += [[-1 - bucket, None, again, own[at].tobytes()] for bucket, at in bucket_slices(own, ranges)]
    columns = (pa.array([row[k] for row in rows], kind) for k, kind in enumerate((pa.int64(), pa.int64(), pa.bool_(), pa.binary())))
    return pa.table([pa.array([part] * len(rows), pa.int64()), *columns], ["part", "bucket", "hash", "again", "text"])


def compare_windows(rows: pa.Table) -> pa.Table:
    """Which fingerprints of each row have an equal; crowded minimizers go back as they are."""
    own, again = [np.frombuffer(x, np.uint64) for x in rows["text"].to_pylist()], rows["again"].to_pylist()
    every = np.sort(np.concatenate([np.zeros(0, np.uint64), *(h for h, a in zip(own, again, strict=True) for _ in range(0 if a is None else 1 + a))]))
    common = np.unique(every[1:][every[1:] == every[:-1]])
    back = [(h if a is None else h[among(h, common)]).tobytes() for h, a in zip(own, again, strict=True)]
    return pa.table([rows["part"], rows["hash"], pa.array(back, pa.binary())], ["part", "hash", "repeated"])


def index_stretches(rows: pa.Table) -> pa.Table:
    """Which windows of each stretch have an equal, as bits."""
    if rows["bucket"][0].as_py() < 0:
        return compare_windows(rows)
    lengths = np.array([len(text) - WINDOW + 1 for text in rows["text"].to_pylist()])
    firsts = np.append(0, np.cumsum(lengths))
    repeated = np.repeat(rows["again"].to_numpy(), lengths)
    index = SuffixIndex()
    for row, data, offsets in byte_slices(rows["text"], BATCH_BYTES, 1 << 20):
        many = lengths[row : row + len(offsets) - 1]
        places = np.arange(firsts[row], firsts[row + len(many)])
        at = places - np.repeat(firsts[row : row + len(many)] - offsets[:-1], many)
        index.add(span_hashes(prefix_sums(BYTE_VALUES[data]), at, at + WINDOW), places, repeated)
    bits = [np.packbits(repeated[a:b]).tobytes() for a, b in zip(firsts[:-1], firsts[1:], strict=True)]
    return pa.table([rows["part"], rows["hash"], pa.array(bits, pa.binary())], ["part", "hash", "repeated"])


def without_repeats(rows: pa.Table, back: pa.Table) -> pa.Table:
    # The part's crowded minimizers and their repeated windows; both are 64-bit hashes.
    crowded = gathered(back.filter(pc.is_null(back["hash"])), "repeated")
    back = back.filter(pc.is_valid(back["hash"]))
    known = np.array(back["hash"].to_pylist(), np.int64).view(np.uint64)
    order = np.argsort(known)
    known, bits = known[order], back["repeated"].to_pylist()
    sizes, removed, spans, kept = [], [], [], []
    for _, data, offsets in byte_slices(rows["text"]):
        starts = []
        if len(known) or len(crowded):
            sums, first, end, lowest = stretches(data, offsets)
            many = among(lowest, crowded)
            at = numbers_in(first[many], end[many])
            starts.append(at[among(span_hashes(sums, at, at + WINDOW), crowded)])
            hashes = span_hashes(sums, first, end + WINDOW - 1)
            for k in np.flatnonzero(among(hashes, known)).tolist():
                flags = np.frombuffer(bits[order[np.searchsorted(known, hashes[k])]], np.uint8)
                starts.append(first[k] + np.flatnonzero(np.unpackbits(flags, count=end[k] - first[k])))
        gone = covered(np.concatenate([np.zeros(0, np.int64), *starts]), WINDOW, len(data))
        for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
            own = gone[a:b]
            sizes.append(b - a)
            removed.append(int(own.sum()))
            spans.append(int(own[:1].sum() + (own[1:] & ~own[:-1]).sum()))
            kept.append((data[a:b][~own] if removed[-1] else data[a:b]).tobytes())
    numbers = (pa.array(x, pa.int64()) for x in (sizes, removed, spans))
    return pa.table([rows["doc_id"], *numbers, pa.array(kept, pa.binary())], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def sent_stretches(dealt: DataFrame, parts: int) -> DataFrame:
    """What the parts tell of windows that may have an equal; each bucket is for one task."""
    buckets = parts * PART_BYTES // BUCKET_BYTES + 1
    ranges = int(parts * PART_BYTES * CROWDED_DENSITY / BUCKET_HASHES) + 1
    shared = repeated_hashes(dealt, parts, minimizers, 0.01, often=CROWDED)
    return dealt.groupBy("part").cogroup(shared.groupBy("part")).applyInArrow(
        lambda key, rows, back: send(key[0].as_py(), rows["text"], gathered(back), gathered(back, "crowded"), buckets, ranges), STRETCH
    )


def remove_repeated_strings(docs: DataFrame) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept) for every row of ``docs`` (doc_id, text).

    A byte of the UTF-8 text goes when a string of 400 bytes around it also
    starts anywhere else, in the same text included, so of repeated rows no
    copy keeps such bytes; ``kept`` is binary, as a cut may split a character.
    A null text is empty.
    """
    dealt, parts = deal(docs)
    found = sent_stretches(dealt, parts).groupBy("bucket").applyInArrow(index_stretches, "part long, hash long, repeated binary")
    kind = docs.schema["doc_id"].dataType.simpleString()
    return dealt.groupBy("part").cogroup(found.groupBy("part")).applyInArrow(without_repeats, f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept binary")


def documents_without_repeated_strings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document: its bytes, those removed as repeated, in how many runs, and the checksum of the rest."""
    kept = remove_repeated_strings(read_table(spark, source_dir, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
