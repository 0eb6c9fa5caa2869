"""Passages of words that stand more than once in all texts, removed everywhere.

Two equal windows of 35 words, wherever they begin, have a place in common at
which both word numbers lie in a difference cover of period 21.  So only 5 in
21 words start an anchor of 15 words; anchors met more than once are extended
to full windows, and the words of repeated windows go.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from urbanpulse.llm.exchange import among, covered, deal, gathered, repeated_hashes
from urbanpulse.llm.texts import byte_slices, find_words, prefix_sums, read_table, span_hashes, word_hashes

WINDOW = 35
PERIOD = 21
# Any difference of two numbers modulo 21 is one of two members.
COVER = np.zeros(PERIOD, bool)
COVER[[3, 6, 7, 12, 14]] = True
ANCHOR = WINDOW - PERIOD + 1


def window_hashes(of: np.ndarray, sums: np.ndarray, length: int, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts from ``at`` whose window stays in one text, and the windows' hashes."""
    at = at[at + length <= len(of)]
    at = at[of[at] == of[at + length - 1]]
    return at, span_hashes(sums, at, at + length)


def anchors(of: np.ndarray, sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    number = np.arange(len(of)) - np.searchsorted(of, of)
    return window_hashes(of, sums, ANCHOR, np.flatnonzero(COVER[number % PERIOD]))


def words_in(texts: pa.Array):
    """(first row, rows, text number of each word, prefix hashes over the words) for runs of texts."""
    for row, data, offsets in byte_slices(texts):
        starts, ends, of = find_words(data, offsets)
        yield row, len(offsets) - 1, of, prefix_sums(word_hashes(data, starts, ends))


def anchor_hashes(texts: pa.Array) -> np.ndarray:
    return np.concatenate([anchors(of, sums)[1] for _, _, of, sums in words_in(texts)])


def extended(texts: pa.Array, shared: np.ndarray) -> np.ndarray:
    """Hashes of the full windows around the anchors in ``shared``."""
    out = []
    for _, _, of, sums in words_in(texts):
        at, hashes = anchors(of, sums)
        near = covered(np.maximum(at[among(hashes, shared)] - PERIOD + 1, 0), PERIOD, len(of))
        out.append(window_hashes(of, sums, WINDOW, np.flatnonzero(near))[1])
    return np.concatenate(out)


def without_repeats(rows: pa.Table, back: pa.Table) -> pa.Table:
    repeated = gathered(back)
    texts = rows["text"].cast(pa.large_binary()).to_pylist()
    counts, removed, kept = [], [], []
    for row, many, of, sums in words_in(rows["text"]):
        at, hashes = window_hashes(of, sums, WINDOW, np.arange(len(of)))
        gone = covered(at[among(hashes, repeated)], WINDOW, len(of))
        edges = np.searchsorted(of, np.arange(many + 1))
        lost = np.append(0, np.cumsum(gone))[edges]
        counts.append(np.diff(edges))
        removed.append(np.diff(lost))
        for k in range(many):
            words = (texts[row + k] or b"").split()
            if removed[-1][k]:
                words = compress(words, (~gone[edges[k] : edges[k + 1]]).tolist())
            kept.append(b" ".join(words).decode())
    return pa.table([rows["doc_id"], pa.array(np.concatenate(counts)), pa.array(np.concatenate(removed)), pa.array(kept, pa.string())], ["doc_id", "n_words", "n_removed", "text"])


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """(doc_id, n_words, n_removed, text) for every row of ``docs`` (doc_id, text).

    Words are split at ASCII white space and joined by one space.  A word goes
    when a window of 35 words around it also starts anywhere else, in the same
    text included, so of repeated rows no copy keeps such words.  A null text
    has no words.
    """
    dealt, parts = deal(docs)
    shared = repeated_hashes(dealt, parts, anchor_hashes, 0.05)
    repeated = repeated_hashes(dealt, parts, extended, 0.05, shared)
    kind = docs.schema["doc_id"].dataType.simpleString()
    return dealt.groupBy("part").cogroup(repeated.groupBy("part")).applyInArrow(without_repeats, f"doc_id {kind}, n_words long, n_removed long, text string")


def documents_without_repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document: its words, those removed as repeated, and the checksum of what is kept."""
    kept = remove_repeated_passages(read_table(spark, source_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
