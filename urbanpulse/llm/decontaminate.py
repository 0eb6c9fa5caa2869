"""Benchmark passages inside documents, found by Wu-Manber search over words.

Each benchmark text is cut into windows of ten consecutive words.  A document
is read from the end of a window position: when its last two words stand at the
end of no window, a shift table says how many positions can be skipped; else
the windows that end and begin with the same two words are compared in full.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from urbanpulse.llm.texts import read_table

WINDOW = 10
# Benchmark text searched in one pass over the documents; a larger benchmark takes several passes.
PASS_BYTES = 1 << 20
WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text: bytes) -> list[bytes]:
    """ASCII letters in lower case, digits and everything beyond ASCII make words."""
    return WORD.findall(text.lower())


class WindowSearch:
    """All windows of one length: shift table, and buckets by last and first block."""

    def __init__(self, length: int):
        self.length = length
        self.block = min(2, length)
        self.shift: dict[tuple[bytes, ...], int] = {}
        self.buckets: dict[tuple, dict[tuple, dict[tuple[bytes, ...], set[str]]]] = {}

    def add(self, window: tuple[bytes, ...], item: str) -> None:
        block = self.block
        last = self.length - block
        for at in range(last + 1):
            key = window[at : at + block]
            self.shift[key] = min(self.shift.get(key, last + 1), last - at)
        bucket = self.buckets.setdefault(window[last:], {}).setdefault(window[:block], {})
        bucket.setdefault(window, set()).add(item)

    def find(self, words: list[bytes]) -> Iterator[tuple[int, set[str]]]:
        """(first word, items) of every occurrence."""
        length, block, shift = self.length, self.block, self.shift
        furthest = length - block + 1
        end, size = length, len(words)
        while end <= size:
            key = tuple(words[end - block : end])
            skip = shift.get(key, furthest)
            if skip:
                end += skip
                continue
            start = end - length
            bucket = self.buckets[key].get(tuple(words[start : start + block]))
            if bucket:
                items = bucket.get(tuple(words[start:end]))
                if items:
                    yield start, items
            end += 1


def build_searches(items: list[tuple[str, bytes]], shortest: int = 1) -> list[WindowSearch]:
    """One search for full windows and one for each length of shorter items, from ``shortest`` words on."""
    searches: dict[int, WindowSearch] = {}
    for item, text in items:
        words = words_of(text)
        length = min(WINDOW, len(words))
        if length >= shortest:
            search = searches.setdefault(length, WindowSearch(length))
            for at in range(len(words) - length + 1):
                search.add(tuple(words[at : at + length]), item)
    return list(searches.values())


HITS = "struct<n_words: bigint, spans: array<struct<start: int, end: int>>, items: array<string>>"


def find_passages(text, searches: list[WindowSearch]):
    """Column with a text's number of words, maximal hit word ranges and the items found in it."""

    def search(texts: pa.Array) -> pa.Array:
        rows = []
        for text in texts.cast(pa.large_binary()):
            words = words_of(text.as_py() or b"")
            spans, items = [], set()
            for one in searches:
                for start, found in one.find(words):
                    spans.append((start, start + one.length))
                    items |= found
            rows.append({"n_words": len(words), "spans": merged(spans), "items": sorted(items)})
        kind = pa.struct([("n_words", pa.int64()), ("spans", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))), ("items", pa.list_(pa.string()))])
        return pa.array(rows, kind)

    return F.arrow_udf(search, HITS).asNondeterministic()(text)


def merged(spans: list[tuple[int, int]]) -> list[dict[str, int]]:
    out: list[dict[str, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1]["end"]:
            out[-1]["end"] = max(end, out[-1]["end"])
        else:
            out.append({"start": start, "end": end})
    return out


def benchmark_passes(benchmark: DataFrame, shortest: int = 1) -> Iterator[list[WindowSearch]]:
    """Searches over ``benchmark`` (item_id, text), each built from about ``PASS_BYTES`` of text."""
    items = benchmark.where("text is not null").select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"), "text")
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = -(-total // PASS_BYTES) or 1
    part = F.pmod(F.xxhash64("item", "text"), F.lit(passes))
    for number in range(passes):
        yield build_searches([(r.item, r.text.encode()) for r in items.where(part == number).collect()], shortest)


def mark_passages(docs: DataFrame, benchmark: DataFrame, column: str = "found", shortest: int = 1) -> DataFrame:
    """``docs`` with a column of hits (see ``find_passages``) against the whole benchmark.

    A null text has no words.  An item without words is never found; one of
    fewer than ten words is searched as a whole, if it has at least ``shortest``.
    Repeated items count once.
    """
    parts: dict[str, list] = defaultdict(list)
    for number, searches in enumerate(benchmark_passes(benchmark, shortest)):
        name = f"{column}_{number}"
        docs = docs.withColumn(name, find_passages(F.col("text"), searches))
        for field in ("spans", "items"):
            parts[field].append(F.col(name)[field])
        parts["names"].append(name)
    if len(parts["names"]) == 1:
        return docs.withColumnRenamed(parts["names"][0], column)
    both = F.struct(
        F.col(parts["names"][0])["n_words"].alias("n_words"),
        F.arrow_udf(lambda spans: pa.array([merged([(s["start"], s["end"]) for s in row]) for row in spans.to_pylist()], spans.type), "array<struct<start: int, end: int>>")(F.concat(*parts["spans"])).alias("spans"),
        F.array_sort(F.array_distinct(F.concat(*parts["items"]))).alias("items"),
    )
    return docs.withColumn(column, both).drop(*parts["names"])


def benchmark_contamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document: its words, those inside benchmark passages, and the benchmark items it holds."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    found = mark_passages(docs, read_table(spark, source_dir, "benchmark"))
    hit = F.aggregate("found.spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select(
        "doc_id", "found.n_words", hit.alias("n_hit"), F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("found.items", ","), 256).alias("items_sha256"), (F.size("found.spans") > 0).alias("contaminated"),
    )


