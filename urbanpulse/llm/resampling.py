"""Draw the documents that look most like a target collection.

Runs of one to three words are hashed into buckets, and a document's weight says
how much likelier its buckets are in the target than in all documents.  Random
noise on top of the weights turns the highest scores into a weighted draw.

Many lines stand in many documents.  Of the lines in a block of texts only the
distinct ones are hashed, and what they count is multiplied by how often they
stand; runs that go over the end of a line are added apart.  A block stays in
its task: to bring equal lines of the whole table together would mean to shuffle
all text, which costs more than to hash a line once a block.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from urbanpulse.lake import checkpoint_root
from urbanpulse.llm.texts import (
    BYTE_VALUES, LOWER, byte_set, byte_slices, find_words, prefix_sums, read_table, span_hashes,
)
from urbanpulse.llm.word_runs import WordRuns

LONGEST_RUN = 3
BUCKETS = 10_000
SEED = 42
DRAWN_PERCENT = 5
LEAST_WORDS = 20
NEW_LINE = 10
# Digits, letters and everything beyond ASCII make words.
IN_WORD = byte_set(bytes([*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]))


@dataclass
class Block:
    """Buckets of the runs in one block of texts."""

    words: np.ndarray  # how many each text has
    text: np.ndarray  # text of each line
    line: np.ndarray  # number of each line among the distinct ones
    within: tuple[np.ndarray, np.ndarray]  # distinct line and bucket of each run inside a distinct line
    across: tuple[np.ndarray, np.ndarray]  # text and bucket of each run over the end of a line

    def counts(self) -> np.ndarray:
        """Number of runs in each bucket."""
        lines, buckets = self.within
        times = np.bincount(self.line)[lines]
        return np.bincount(buckets, times, BUCKETS).astype(np.int64) + np.bincount(self.across[1], minlength=BUCKETS)

    def weights(self, gains: np.ndarray) -> np.ndarray:
        """Sum of the gains of all runs of each text."""
        sums = lambda of, values, size: np.bincount(of, values, size).astype(np.int64)
        lines = sums(self.within[0], gains[self.within[1]], int(self.line.max(initial=-1)) + 1)
        texts = len(self.words)
        return sums(self.text, lines[self.line], texts) + sums(self.across[0], gains[self.across[1]], texts)


def read_block(data: np.ndarray, offsets: np.ndarray) -> Block:
    data = LOWER[data]
    breaks = np.flatnonzero(data == NEW_LINE)
    starts = np.sort(np.concatenate([offsets[:-1], breaks + 1]))
    ends = np.sort(np.concatenate([breaks, offsets[1:]]))
    text_of_line = np.repeat(np.arange(len(offsets) - 1), np.diff(np.searchsorted(breaks, offsets)) + 1)
    hashes = span_hashes(prefix_sums(BYTE_VALUES[data]), starts, ends)
    _, first, number = np.unique(hashes, return_index=True, return_inverse=True)
    is_first = np.zeros(len(starts), bool)
    is_first[first] = True

    word_starts, word_ends, text = find_words(data, offsets, IN_WORD)
    line = np.searchsorted(starts, word_starts, "right") - 1
    within, across = [], []
    used = is_first[line]
    for size in range(1, LONGEST_RUN + 1):
        at = np.arange(max(len(line) - size + 1, 0))
        last = at + size - 1
        one_line = line[at] == line[last]
        within.append(at[one_line & is_first[line[at]]])
        across.append(at[~one_line & (text[at] == text[last])])
        for k in range(size):
            used[across[-1] + k] = True

    # The words of a run stay neighbours when unused ones are left out.
    place = np.cumsum(used) - 1
    runs = WordRuns(data, word_starts[used], word_ends[used])
    sums, inside, over = runs.sums, [], []
    for size in range(1, LONGEST_RUN + 1):
        if size > 1:
            sums = runs.extend(sums[:-1], np.arange(size - 1, size - 1 + max(len(sums) - 1, 0)))
        inside.append(sums[place[within[size - 1]]] % BUCKETS)
        over.append(sums[place[across[size - 1]]] % BUCKETS)
    return Block(
        np.bincount(text, minlength=len(offsets) - 1), text_of_line, number,
        (number[line[np.concatenate(within)]], np.concatenate(inside)), (text[np.concatenate(across)], np.concatenate(over)),
    )


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """Runs of all texts in each bucket; a task sends one count a bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for _, data, offsets in byte_slices(batch.column("text")):
                total += read_block(data, offsets).counts()
        some = np.flatnonzero(total)
        yield pa.record_batch([pa.array(some), pa.array(total[some])], ["bucket", "n"])

    found = texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect()
    out = np.zeros(BUCKETS, np.int64)
    out[[row.bucket for row in found]] = [row.n for row in found]
    return out


def bucket_gains(all_counts: np.ndarray, target_counts: np.ndarray) -> np.ndarray:
    """1000 times the logarithm of how much likelier a bucket is in the target, rounded down; unseen runs count once a bucket."""
    every, target = int(all_counts.sum()) + BUCKETS, int(target_counts.sum()) + BUCKETS
    pairs = zip(all_counts.tolist(), target_counts.tolist(), strict=True)
    return np.array([math.floor(1000 * math.log((t + 1) * every / ((s + 1) * target))) for s, t in pairs])


def weigh(text: Column | str, gains: np.ndarray) -> Column:
    """Struct of a text's number of words and the sum of the gains of its runs."""

    def weights(texts: pa.Array) -> pa.Array:
        blocks = [read_block(data, offsets) for _, data, offsets in byte_slices(texts)]
        none = np.zeros(0, np.int64)
        columns = np.concatenate([none, *(b.words for b in blocks)]), np.concatenate([none, *(b.weights(gains) for b in blocks)])
        return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], ["n_words", "weight"])

    return F.arrow_udf(weights, "struct<n_words: long, weight: long>").asNondeterministic()(text)


def draw_noise(doc_id: Column | str, seed: int) -> Column:
    """Gumbel noise in thousandths, the same for an id in every run."""
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(doc_id).cast("string"), F.lit("")))
    number = F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("double")
    return F.floor(F.lit(-1000.0) * F.log(-F.log((number + 0.5) / 4294967296.0)))


def resample(docs: DataFrame, target: DataFrame, percent: int = DRAWN_PERCENT, seed: int = SEED, least_words: int = LEAST_WORDS) -> DataFrame:
    """(doc_id, n_features, weight, score, rank) of every row of ``docs`` (doc_id, text).

    Of the documents with at least ``least_words`` words, ``percent`` in a
    hundred are drawn: those of highest score, ties to the smaller id and null
    ids last.  They are ranked from 1; the rank of all others is null.  A null
    or empty text has no features and weight 0.  Rows that repeat an id are
    drawn like any others.  ``target`` (text) may be empty.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    gains = bucket_gains(bucket_counts(docs), bucket_counts(target))
    found = docs.select("doc_id", weigh("text", gains).alias("found")).select("doc_id", "found.*")
    features = sum(F.greatest(F.col("n_words") - k, F.lit(0)) for k in range(LONGEST_RUN))
    scored = found.select(
        "doc_id", features.cast("long").alias("n_features"), "weight", (F.col("weight") + draw_noise("doc_id", seed)).alias("score"),
        (F.col("n_words") >= least_words).alias("enough"),
    ).checkpoint()

    # Sorted parts follow each other, so a row's rank is its place in its part after all rows of earlier parts.
    place = F.monotonically_increasing_id()
    ordered = scored.orderBy(F.desc("enough"), F.desc("score"), F.asc_nulls_last("doc_id")).checkpoint()
    ordered = ordered.select("*", F.shiftright(place, 33).alias("part"), place.bitwiseAND(F.lit((1 << 33) - 1)).alias("place"))
    sizes = ordered.groupBy("part").agg(F.count("*").alias("rows"), F.count_if("enough").alias("enough")).orderBy("part").collect()
    drawn = sum(row.enough for row in sizes) * percent // 100
    before, total = {}, 0
    for row in sizes:
        before[row.part], total = total, total + row.rows
    starts = spark.createDataFrame(list(before.items()), "part long, before long")
    rank = F.col("before") + F.col("place") + 1
    return ordered.join(F.broadcast(starts), "part").select("doc_id", "n_features", "weight", "score", F.when(rank <= drawn, rank).alias("rank"))


def benchmark_like_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Draw one document in twenty, those most like the benchmark's texts first."""
    return resample(read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "benchmark"))
