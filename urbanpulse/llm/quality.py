"""Document quality: Gaussian-kernel ridge scores over text statistics, calibrated to probabilities.

Every whole text is reduced to a few statistics (shares of character classes,
word and line lengths, repeated symbols).  Random Fourier features approximate
a Gaussian kernel over them, ridge regression on partition-summed normal
equations learns the marks, and isotonic regression on rows kept apart turns
scores into the probability of a good document.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from urbanpulse.llm.linear import fit_ridge
from urbanpulse.llm.texts import byte_set, byte_slices, find_words, read_table, word_hashes

# Labelled rows used to fit, at most; with more labels an even share is taken by a hash of the id.
MAX_LABELLED = 100_000
FOURIER_FEATURES = 256
KEEP_FROM = 0.3

CLASSES = [
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz", b"0123456789", b" \t", b"\n\r",
    b".,;:'\"-", b"!?", b"#$%&*+=@^~", b"|<>[]{}()\\/_`", bytes(range(128, 256)), bytes(range(9)) + bytes(range(14, 32)),
]
CLASS_OF = np.zeros(256, np.uint8)
for number, members in enumerate(CLASSES):
    CLASS_OF[byte_set(members)] = number
WIDTH = len(CLASSES) + 9


def text_statistics(texts: pa.Array) -> np.ndarray:
    """One row of numbers per text; an empty or null text gives zeros."""
    n = len(CLASSES)
    out = np.zeros((len(texts), WIDTH), np.float32)
    for row, data, offsets in byte_slices(texts):
        size = np.diff(offsets)
        of = np.repeat(np.arange(len(size)), size)
        kinds = CLASS_OF[data]
        counts = np.bincount(of * n + kinds, minlength=len(size) * n).reshape(-1, n)
        pairs = np.flatnonzero(of[1:] == of[:-1]) if len(of) else np.zeros(0, np.int64)
        here, after = kinds[pairs], kinds[pairs + 1]
        per = lambda hits: np.bincount(of[pairs[hits]], minlength=len(size))
        lower_up, same = (here == 1) & (after == 0), data[pairs] == data[pairs + 1]
        most = np.maximum(size, 1)
        words = counts[:, 3] + counts[:, 4] + 1
        block = out[row : row + len(size)]
        block[:, :n] = np.sqrt(counts / most[:, None])
        block[:, n] = np.log1p(size)
        block[:, n + 1] = np.log1p(size / words)
        block[:, n + 2] = np.log1p(words / (counts[:, 4] + 1))
        block[:, n + 3] = np.sqrt(per(lower_up) / most)
        block[:, n + 4] = np.sqrt(per(same & (here >= 5) & (here <= 8)) / most)
        block[:, n + 5] = np.sqrt(per((here == 0) & (after == 0)) / most)
        block[:, n + 6] = np.sqrt(per((here == 3) & (after == 8)) / most)
        block[:, n + 7] = np.sqrt(per((here <= 1) & (after >= 6) & (after <= 8)) / most)
        starts, ends, text = find_words(data, offsets)
        hashes = word_hashes(data, starts, ends)
        again = text[1:][(hashes[1:] == hashes[:-1]) & (text[1:] == text[:-1])]
        block[:, n + 8] = np.sqrt(np.bincount(again, minlength=len(size)) / words)
        block[size == 0] = 0
    return out


def statistics_column(texts: pa.Array) -> pa.Array:
    rows = text_statistics(texts)
    return pa.ListArray.from_arrays(np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1], rows.ravel())


def matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def isotonic(scores: np.ndarray, marks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Knots of the non-decreasing fit of ``marks`` on ``scores`` (pool adjacent violators)."""
    blocks: list[list[float]] = []  # sum of scores, sum of marks, rows
    for score, mark in sorted(zip(scores.tolist(), marks.tolist(), strict=True)):
        blocks.append([score, mark, 1.0])
        while len(blocks) > 1 and blocks[-2][1] * blocks[-1][2] >= blocks[-1][1] * blocks[-2][2]:
            last = blocks.pop()
            blocks[-1] = [a + b for a, b in zip(blocks[-1], last, strict=True)]
    table = np.array(blocks)
    return table[:, 0] / table[:, 2], table[:, 1] / table[:, 2]


@dataclass
class QualityModel:
    """Learned numbers; without any labelled row every score is the ``default``."""

    mean: np.ndarray
    scale: np.ndarray
    frequencies: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    knots: tuple[np.ndarray, np.ndarray]
    default: float | None = None

    def fourier(self, stats: np.ndarray) -> np.ndarray:
        z = ((stats - self.mean) / self.scale) @ self.frequencies + self.phases
        return np.hstack([np.cos(z) * np.sqrt(2 / len(self.phases)), np.ones((len(z), 1))])

    def score(self, stats: np.ndarray) -> np.ndarray:
        if self.default is not None:
            return np.full(len(stats), self.default)
        raw = self.fourier(stats) @ self.weights[:, 0]
        # A slight slope keeps documents of one calibration step in the order of their raw scores.
        return np.clip(0.999 * np.interp(raw, *self.knots) + 0.001 / (1 + np.exp(-4 * raw)), 0, 1)


def fit_quality(docs: DataFrame, labels: DataFrame, *, penalty: float = 1e-3, seed: int = 7) -> QualityModel:
    """Learn from ``labels`` (doc_id, quality) of ``docs`` (doc_id, text).

    Labels that are null or name no document are ignored; a document labelled
    several times takes its lowest mark.
    """
    marks = labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    share = min(1.0, MAX_LABELLED / max(marks.count(), 1))
    marks = marks.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    statistics = F.arrow_udf(statistics_column, "array<float>").asNondeterministic()
    stats = docs.select("doc_id", statistics("text").alias("stats"))
    rows = stats.join(marks, "doc_id").select("stats", F.col("quality").cast("double").alias("mark"), F.pmod(F.xxhash64("doc_id", F.lit("fold")), F.lit(5)).alias("fold"))
    rows = rows.persist()
    width = WIDTH
    moments = rows.select(*(f(F.col("stats")[i]).alias(f"{k}{i}") for i in range(width) for k, f in (("m", F.avg), ("s", F.stddev_pop)))).first()
    rng = np.random.default_rng(seed)
    model = QualityModel(
        np.array([moments[f"m{i}"] or 0 for i in range(width)]), np.array([max(moments[f"s{i}"] or 0, 1e-3) for i in range(width)]),
        rng.normal(size=(width, FOURIER_FEATURES)) / np.sqrt(width), rng.uniform(0, 2 * np.pi, FOURIER_FEATURES), np.zeros((0, 1)), (np.zeros(1), np.zeros(1)),
    )

    def design(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        return model.fourier(matrix(batch.column("stats"))), batch.column("mark").to_numpy()[:, None]

    weights = fit_ridge(rows.where("fold > 0"), design, penalty)
    apart = rows.where("fold = 0").toArrow() if weights is not None else None  # a fifth of MAX_LABELLED at most
    rows.unpersist()
    if apart is None or not apart.num_rows:
        model.default = 0.5
        return model
    model.weights = weights
    raw = model.fourier(matrix(apart["stats"].combine_chunks())) @ weights[:, 0]
    model.knots = isotonic(raw, apart["mark"].to_numpy())
    return model


def quality_score(text: Column | str, model: QualityModel) -> Column:
    """Probability that a whole text is good; null and empty texts are scored by their (zero) statistics."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.score(text_statistics(texts)), pa.float64())

    return score.asNondeterministic()(text)


def label_remainder(divisor: int) -> Column:
    """Fold of a document: the checksum of its id as text, modulo ``divisor``."""
    return F.crc32(F.col("doc_id").cast("string")) % divisor


def train_on_labels(spark: SparkSession, docs: DataFrame, source_dir: str) -> QualityModel:
    labels = read_table(spark, source_dir, "labels").where(label_remainder(5) != 0)
    return fit_quality(docs.select("doc_id", "text"), labels)


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality score of every document; a fifth of the ids is never learned from."""
    docs = read_table(spark, source_dir, "documents")
    model = train_on_labels(spark, docs, source_dir)
    scored = docs.select("doc_id", F.coalesce(label_remainder(5) == 0, F.lit(False)).alias("held_out"), quality_score("text", model).alias("score"))
    return scored.select("*", (F.col("score") >= KEEP_FROM).cast("int").alias("predicted"))
