"""Language of a text by a string kernel.

Two texts are alike as far as they share byte n-grams of one to three letters,
whatever their number (a blended-spectrum presence kernel, normalised).  A few
landmark texts of every language span the kernel (Nyström), one-versus-rest
ridge regression learns the languages on them, and whole texts are scored by
products of n-gram presence matrices.
"""

from __future__ import annotations

from functools import cached_property

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from urbanpulse.llm.linear import fit_ridge
from urbanpulse.llm.quality import label_remainder
from urbanpulse.llm.texts import byte_slices, read_table

UNKNOWN = "und"
# Of every language, at most so many distinct texts are landmarks, and at most so many are learned from.
LANDMARKS = 64
LEARNED = 4000

# ASCII letters in lower case; other ASCII is one space; the rest stands as it is.
LETTERS = np.arange(256, dtype=np.uint32)
LETTERS[:128] = 32
LETTERS[97:123] = LETTERS[65:91] = np.arange(97, 123)
LETTER = regex.compile(r"\p{L}")


def ngrams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(text number, n-gram code) of all n-grams of one to three bytes; none crosses two texts."""
    of = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    one = LETTERS[data]
    two = (one[:-1] << 8) | one[1:]
    three = (two[:-1] << 8) | one[2:]
    in_two, in_three = of[:-1] == of[1:], of[:-2] == of[2:]
    return np.concatenate([of, of[:-1][in_two], of[:-2][in_three]]), np.concatenate([one, two[in_two], three[in_three]])


def distinct_ngrams(text: Column | str) -> Column:
    """Codes of all n-grams in a text, each once; a text of any length has few."""

    def codes_of(texts: pa.Array) -> pa.Array:
        found = [np.unique(ngrams(data, offsets)[1]) for _, data, offsets in byte_slices(texts, max_rows=1)]
        return pa.array(found, pa.list_(pa.int32()))

    return F.arrow_udf(codes_of, "array<int>").asNondeterministic()(text)


class Spectrum:
    """Presence of given n-grams in texts, scaled to length one."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes

    @cached_property
    def place(self) -> np.ndarray:
        table = np.zeros(1 << 24, np.int32)
        table[self.codes] = np.arange(1, len(self.codes) + 1)
        return table

    def __getstate__(self) -> dict:
        return {"codes": self.codes}

    def products(self, texts: pa.Array, weights: np.ndarray) -> np.ndarray:
        """(texts x n-grams) @ ``weights``, in blocks."""
        out = np.zeros((len(texts), weights.shape[1]), np.float32)
        for row, data, offsets in byte_slices(texts, max_rows=256):
            if len(data) < 3:
                data = np.concatenate([data, np.zeros(3, np.uint8)])
                offsets = np.append(offsets, len(data))
            of, codes = ngrams(data, offsets)
            present = np.zeros((len(offsets) - 1, len(self.codes) + 1), np.float32)
            present[of, self.place[codes]] = 1
            present = present[:, 1:]
            norm = np.sqrt(np.maximum(present.sum(axis=1, keepdims=True), 1))
            block = (present @ weights) / norm
            out[row : row + len(block)] = block[: len(out) - row]
        return out


class LanguageModel:
    """Languages and the weight of every landmark n-gram for each of them."""

    def __init__(self, languages: list[str], spectrum: Spectrum, weights: np.ndarray):
        self.languages, self.spectrum, self.weights = languages, spectrum, weights

    def predict(self, texts: pa.Array) -> tuple[list[str], list[float]]:
        if not self.languages:
            return [UNKNOWN] * len(texts), [0.0] * len(texts)
        scores = self.spectrum.products(texts, self.weights)
        best = scores.argmax(axis=1)
        sure = np.clip((scores.max(axis=1).astype(np.float64) + 1) / 2, 0, 1)
        blank = [not LETTER.search(t.as_py() or "") for t in texts]
        return (
            [UNKNOWN if b else self.languages[k] for b, k in zip(blank, best, strict=True)],
            [0.0 if b else float(s) for b, s in zip(blank, sure, strict=True)],
        )


def drawn(rows: DataFrame, most: int) -> DataFrame:
    """Distinct rows of ``rows`` (text, lang): of every language the ``most`` texts of lowest hash, or all if it has fewer."""
    place = F.xxhash64("text") / F.lit(2.0**64) + 0.5
    up_to = lambda limits: place <= F.element_at(F.create_map(*(F.lit(x) for pair in limits.items() for x in pair)), F.col("lang"))
    places = lambda some: some.select("lang", place.alias("place")).distinct()
    counts = {r.lang: r["count"] for r in places(rows).groupBy("lang").count().collect()}
    if not counts:
        return rows
    # Twice the share that is wanted holds enough texts, and few enough to find the exact limit.
    lowest = places(rows.where(up_to({lang: min(1.0, 2 * most / n) for lang, n in counts.items()}))).toPandas()
    limits = lowest.sort_values("place").groupby("lang").head(most).groupby("lang")["place"].max()
    return rows.where(up_to({lang: float(limit) for lang, limit in limits.items()})).distinct()


def fit_language(docs: DataFrame, *, penalty: float = 1e-2) -> LanguageModel:
    """Learn from ``docs`` (text, lang); rows without text or language are ignored.

    At most ``LEARNED`` distinct texts of each language are used, however many
    copies they have; without any, every text is of unknown language.
    """
    known = docs.where("text is not null and lang is not null").select("text", "lang")
    languages = sorted(r.lang for r in known.select("lang").distinct().collect())
    if not languages:
        return LanguageModel([], Spectrum(np.zeros(0, np.int64)), np.zeros((0, 0)))
    landmarks = drawn(known, LANDMARKS).select(F.xxhash64("text").alias("place"), "lang", distinct_ngrams("text").alias("codes")).toPandas()
    landmarks = landmarks.sort_values(["place", "lang"])["codes"].tolist()
    codes = np.unique(np.concatenate([np.arange(97, 123), *landmarks]))
    present = np.zeros((len(landmarks), len(codes)), np.float32)
    for row, own in zip(present, landmarks, strict=True):
        row[np.searchsorted(codes, own)] = 1 / np.sqrt(max(len(own), 1))
    spectrum = Spectrum(codes)
    values, vectors = np.linalg.eigh(present.astype(np.float64) @ present.T)
    large = values > 1e-6 * values.max(initial=1e-9)
    # n-gram weights of the orthonormal features that the landmarks span
    basis = (present.T @ (vectors[:, large] / np.sqrt(values[large]))).astype(np.float32)

    def design(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        marks = np.array([[1.0 if lang == one else -1.0 for one in languages] for lang in batch.column("lang").to_pylist()])
        return spectrum.products(batch.column("text"), basis), marks

    weights = fit_ridge(drawn(known, LEARNED), design, penalty)
    return LanguageModel(languages, spectrum, basis @ (np.zeros((basis.shape[1], len(languages))) if weights is None else weights).astype(np.float32))


def language_of(text: Column | str, model: LanguageModel) -> Column:
    """Struct of the predicted language and a score from 0 to 1; ``und`` for a text that is null or has no letter."""

    def predict(texts: pa.Array) -> pa.Array:
        lang, score = model.predict(texts)
        return pa.StructArray.from_arrays([pa.array(lang, pa.string()), pa.array(score, pa.float64())], ["lang", "score"])

    return F.arrow_udf(predict, "struct<lang: string, score: double>").asNondeterministic()(text)


def document_language(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predicted language of every document; a quarter of the ids is never learned from."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(label_remainder(4) == 2, F.lit(False))
    model = fit_language(docs.where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), language_of("text", model).alias("found")).select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")
