"""Near-duplicate documents: groups linked by word shingles in common.

Every document's set of five-word shingles is reduced to MinHash samples.
Documents that agree on a band of samples are compared with one hub of their
bucket: the samples folded into a parity bitmap (an odd sketch) estimate the
similarity from the bits in which two sketches differ.  What is roughly alike
makes a family, and links are confirmed within families on the full sets.
Equal sets are one class from the start, so exact copies never meet in pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from urbanpulse.lake import checkpoint_root
from urbanpulse.llm.components import connected_components
from urbanpulse.llm.texts import (
    LOWER, byte_slices, find_words, mix, prefix_sums, read_table, span_hashes, word_hashes,
)

SHINGLE = 5
SIMILARITY = 0.75
# 32 bands of 4 samples miss a pair at the threshold with a chance of 5 in a million.
BANDS, BAND_SAMPLES = 32, 4
SAMPLES = BANDS * BAND_SAMPLES
SKETCH_BITS = 512
SEEDS = mix(np.arange(1, SAMPLES + 1, dtype=np.uint64)) | np.uint64(1)


def shingle_sets(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(hashes, offsets) for runs of texts: each text's sorted distinct shingles.

    A text of fewer words has one shingle, a text without words has none.
    """
    for _, data, offsets in byte_slices(texts):
        data = LOWER[data]
        starts, ends, of = find_words(data, offsets)
        sums = prefix_sums(word_hashes(data, starts, ends))
        rows = np.arange(len(offsets) - 1)
        first = np.searchsorted(of, rows)
        last = np.append(first[1:], len(of))
        at = np.arange(max(len(of) - SHINGLE + 1, 0))
        whole = at[of[at] == of[at + SHINGLE - 1]]
        short = np.flatnonzero((last > first) & (last - first < SHINGLE))
        hashes = np.concatenate([span_hashes(sums, whole, whole + SHINGLE), span_hashes(sums, first[short], last[short])])
        of = np.concatenate([of[whole], short])
        order = np.lexsort((hashes, of))
        hashes, of = hashes[order], of[order]
        new = np.ones(len(of), bool)
        new[1:] = (hashes[1:] != hashes[:-1]) | (of[1:] != of[:-1])
        yield hashes[new], np.searchsorted(of[new], np.append(rows, len(rows)))


def minhash(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Lowest value of each set under each of ``SAMPLES`` hash functions; the highest number for an empty set."""
    out = np.full((len(offsets) - 1, SAMPLES), np.iinfo(np.uint32).max, np.uint32)
    full = np.flatnonzero(np.diff(offsets))
    if len(full):
        low, high = hashes.astype(np.uint32), (hashes >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
        for k in range(SAMPLES):
            mixed = (low ^ SEED_LOW[k]) * SEED_HIGH[k]
            mixed ^= mixed >> np.uint32(15)
            mixed *= high
            mixed ^= mixed >> np.uint32(16)
            out[full, k] = np.minimum.reduceat(mixed, offsets[full])
    return out


SEED_LOW = SEEDS.astype(np.uint32)
SEED_HIGH = (SEEDS >> np.uint64(32)).astype(np.uint32) | np.uint32(1)


def odd_sketches(samples: np.ndarray) -> np.ndarray:
    """Parity bitmaps (rows of bytes): every sample flips the bit that it and its number hash to."""
    bit = mix((np.arange(SAMPLES, dtype=np.uint64) << np.uint64(32)) | samples) % np.uint64(SKETCH_BITS)
    flips = np.zeros((len(samples), SKETCH_BITS), np.uint8)
    np.add.at(flips, (np.arange(len(samples))[:, None], bit.astype(np.int64)), 1)
    return np.packbits(flips & 1, axis=1)


# A family holds what is alike to this share by the sketches: much less than a link needs, since
# linked documents need not be compared with each other there, only with the hubs of buckets they share.
FAMILY_SIMILARITY = 0.45
# Sketches of k samples that agree in a share j differ in about m/2 (1 - (1 - 2/m)^(2k(1-j))) of m bits.
MOST_DIFFERENT_BITS = int(SKETCH_BITS / 2 * (1 - (1 - 2 / SKETCH_BITS) ** (2 * SAMPLES * (1 - FAMILY_SIMILARITY))))
# Shingles in one part of a family, about; a larger family is dealt into parts, and every two parts meet in a task.
PART_SHINGLES = 1_000_000


def signatures(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, set_hash, bands, sketch) of ``docs`` (doc_id, text); no hash or bands for an empty set."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, sums, samples = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)], [np.zeros((0, SAMPLES), np.uint32)]
            for hashes, offsets in shingle_sets(batch.column("text")):
                sizes.append(np.diff(offsets))
                totals = np.append(np.uint64(0), np.cumsum(mix(hashes)))
                sums.append(mix(totals[offsets[1:]] - totals[offsets[:-1]]))
                samples.append(minhash(hashes, offsets))
            sizes, sums, samples = map(np.concatenate, (sizes, sums, samples))
            parts = samples.astype(np.uint64).reshape(-1, BANDS, BAND_SAMPLES)
            key = np.arange(BANDS, dtype=np.uint64)
            for k in range(BAND_SAMPLES):
                key = mix(key * np.uint64(0x9E3779B97F4A7C15) + parts[:, :, k])
            bands = pa.ListArray.from_arrays(np.arange(len(samples) + 1, dtype=np.int32) * BANDS, key.view(np.int64).ravel())
            yield pa.record_batch(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(sums.view(np.int64), mask=sizes == 0), bands, pa.array([s.tobytes() for s in odd_sketches(samples)], pa.binary())],
                ["doc_id", "n_shingles", "set_hash", "bands", "sketch"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(sign, f"doc_id {kind}, n_shingles long, set_hash long, bands array<long>, sketch binary")


def different_bits(a: str, b: str):
    """Bits in which two sketches (binary columns) differ."""

    def count(left: pa.Array, right: pa.Array) -> pa.Array:
        x, y = (np.frombuffer(b"".join(side.to_pylist()), np.uint64).reshape(len(side), -1) for side in (left, right))
        return pa.array(np.bitwise_count(x ^ y).sum(axis=1).astype(np.int32))

    return F.arrow_udf(count, "int")(F.col(a), F.col(b))


def families(classes: DataFrame) -> DataFrame:
    """(id, component) of the classes that are roughly alike to others.

    In every band a class is compared with the class of its bucket that is
    first in that band's own random order, so a bucket of n gives n pairs and
    not n squared, and a class meets up to ``BANDS`` different hubs.
    """
    bands = classes.select("id", F.explode("bands").alias("key"))
    order = F.struct(F.xxhash64("id", "key").alias("order"), F.col("id").alias("id"))
    hubs = bands.groupBy("key").agg(F.min(order).alias("hub"), F.count("*").alias("n")).where("n > 1").select("key", F.col("hub.id").alias("hub"))
    met = bands.join(hubs, "key").where("id <> hub").select(F.least("id", "hub").alias("a"), F.greatest("id", "hub").alias("b")).distinct()
    sketch = lambda name: classes.select(F.col("id").alias(name), F.col("sketch").alias(f"sketch_{name}"))
    pairs = met.join(sketch("a"), "a").join(sketch("b"), "b")
    return connected_components(pairs.where(different_bits("sketch_a", "sketch_b") <= MOST_DIFFERENT_BITS).select("a", "b"))


def linked(ids: list, hashes: np.ndarray, offsets: np.ndarray) -> list[tuple]:
    """(id, smallest id that it reaches) for the sets of one task that have links."""
    sizes = np.diff(offsets)
    order = np.argsort(sizes, kind="stable")
    codes = np.unique(hashes, return_inverse=True)[1]
    codes = np.concatenate([codes[offsets[k] : offsets[k + 1]] for k in order])
    sizes = sizes[order]
    offsets = np.append(0, np.cumsum(sizes))
    group = np.arange(len(order))
    seen = np.zeros(codes.max() + 1, np.int32)
    for at, size in enumerate(sizes.tolist()):
        # Sets are in order of size, and a larger one than this can't overlap enough.
        end = int(np.searchsorted(sizes, size / SIMILARITY, "right"))
        if end <= at + 1 or (group[at + 1 : end] == group[at]).all():
            continue
        own = codes[offsets[at] : offsets[at + 1]]
        seen[own] = 1
        common = np.add.reduceat(seen[codes[offsets[at + 1] : offsets[end]]], offsets[at + 1 : end] - offsets[at + 1])
        seen[own] = 0
        alike = common * 100 >= (size + sizes[at + 1 : end] - common) * int(100 * SIMILARITY)
        joined = np.unique(group[at + 1 : end][alike])
        group[np.isin(group, joined)] = group[at]
    lowest: dict[int, object] = {}
    names = [ids[k] for k in order]
    for name, one in zip(names, group.tolist(), strict=True):
        lowest[one] = min(name, lowest.get(one, name))
    return [(name, lowest[one]) for name, one in zip(names, group.tolist(), strict=True) if name != lowest[one]]


def confirmed_links(docs: DataFrame, family: DataFrame) -> DataFrame:
    """Links (a, b) that join all documents whose full sets overlap enough, family by family.

    ``family`` has (id, component, n_shingles).
    """
    kind = docs.schema["doc_id"].dataType

    def compare(rows: pa.Table) -> pa.Table:
        sets = list(shingle_sets(rows["text"]))
        sizes = np.concatenate([np.diff(offsets) for _, offsets in sets])
        # A row that repeats an id may have no words.
        full = np.flatnonzero(sizes)
        found = linked(rows["id"].take(pa.array(full)).to_pylist(), np.concatenate([hashes for hashes, _ in sets]), np.append(0, np.cumsum(sizes[full])))
        return pa.table([pa.array([pair[k] for pair in found], rows["id"].type) for k in (0, 1)], ["a", "b"])

    parts = family.groupBy("component").agg(F.ceil(F.sum("n_shingles") / PART_SHINGLES).alias("parts"))
    dealt = family.drop("n_shingles").join(parts, "component").withColumn("part", F.pmod(F.xxhash64("id"), "parts"))
    meets = F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda other: F.struct(F.least("part", other).alias("low"), F.greatest("part", other).alias("high")))
    members = docs.select(F.col("doc_id").alias("id"), "text").join(dealt, "id").select("id", "text", "component", F.explode(meets).alias("meet"))
    return members.groupBy("component", "meet").applyInArrow(compare, f"a {kind.simpleString()}, b {kind.simpleString()}")


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id) of ``docs`` (doc_id, text).

    ``component_id`` is the smallest id that can be reached over links.  A
    document without words is linked with nothing.  Ids are taken as unique;
    rows that repeat an id share its group, and a null id is its own group.
    """
    checkpoint_root(docs.sparkSession)
    signed = signatures(docs).checkpoint()
    classes = signed.where("set_hash is not null and doc_id is not null").groupBy("set_hash", "n_shingles").agg(F.min(F.struct("doc_id", "bands", "sketch")).alias("one"))
    classes = classes.select("set_hash", "n_shingles", F.col("one.doc_id").alias("id"), "one.bands", "one.sketch").checkpoint()
    sizes = classes.groupBy("id").agg(F.max("n_shingles").alias("n_shingles"))
    groups = connected_components(confirmed_links(docs, families(classes).join(sizes, "id")))
    named = classes.select("set_hash", "n_shingles", "id").join(groups, "id", "left").select("set_hash", "n_shingles", F.coalesce("component", "id").alias("component_id"))
    return signed.select("doc_id", "n_shingles", "set_hash").join(named, ["set_hash", "n_shingles"], "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group of every document, and whether it is the one to keep."""
    groups = near_duplicate_groups(read_table(spark, source_dir, "documents"))
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))
