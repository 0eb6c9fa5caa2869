"""Resampling on small rows made up for the tests, odd ones included, against plain counting."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from urbanpulse.llm import resampling, texts, word_runs


def made_up_texts() -> list[str | None]:
    pick = random.Random(4)
    words = [f"{a}{b}" for a in ("ka", "Lo", "mí", "7", "ÉR") for b in ("den", "fir", "s", "tum", "9")]
    lines = [pick.choice(["", " ", "- "]) + pick.choice([" ", ", "]).join(pick.choices(words, k=pick.choice([0, 1, 2, 9]))) for _ in range(40)]
    some = ["\n".join(pick.choices(lines, k=pick.choice([1, 2, 5, 12]))) for _ in range(120)]
    return [None, "", "\n", "one", "\n\none\n\ntwo\nthree\n", "x" * 5000 + " " + "é" * 70 + "\nend", "word " * 30_000, *some, *some[:20]]


def features_of(text: str | None) -> list[str]:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    return [" ".join(words[at : at + size]) for size in (1, 2, 3) for at in range(len(words) - size + 1)]


def drawn_plainly(rows: list[tuple], target: list[str | None], percent: int) -> Counter:
    bucket = lambda feature: zlib.crc32(feature.encode()) % 10_000
    every, wanted = (Counter(bucket(f) for text in some for f in features_of(text)) for some in ([row[1] for row in rows], target))
    sums = every.total() + 10_000, wanted.total() + 10_000
    gain = lambda b: math.floor(1000 * math.log((wanted[b] + 1) * sums[0] / ((every[b] + 1) * sums[1])))
    scored = []
    for name, text in rows:
        features = features_of(text)
        weight = sum(gain(bucket(f)) for f in features)
        noise = int(hashlib.sha256(f"42:{'' if name is None else name}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((noise + 0.5) / 4294967296)))
        scored.append((name, len(features), weight, score, sum(" " not in f for f in features) >= 20))
    order = sorted((row for row in scored if row[4]), key=lambda row: (-row[3], row[0] is None, row[0]))
    drawn = order[: percent * len(order) // 100]
    return Counter((*row[:4], rank) for rank, row in enumerate(drawn, 1)) + (Counter((*row[:4], None) for row in scored) - Counter((*row[:4], None) for row in drawn))


@pytest.mark.parametrize("percent", [5, 100])
def test_draw_equals_plain_counting(spark, monkeypatch, percent):
    rows = [*enumerate(made_up_texts()), (None, "no id " * 12), (3, "one"), (20, made_up_texts()[20])]
    target = [*made_up_texts()[40:50], None, "kaden LOfir\nkaden"]
    docs = spark.createDataFrame([(*row, 1, "x") for row in rows], "doc_id long, text string, weight int, rank string").repartition(5)
    found = resampling.resample(docs, spark.createDataFrame([(text,) for text in target], "text string"), percent)
    assert Counter(map(tuple, found.collect())) == drawn_plainly(rows, target, percent)


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    some = spark.createDataFrame([(1, "a b " * 20)], "doc_id long, text string")
    assert resampling.resample(none, some).collect() == []
    assert [(row.n_features, row.rank) for row in resampling.resample(some, none, percent=100).collect()] == [(117, 1)]


def test_run_checksums_are_those_of_the_written_runs():
    pick = random.Random(1)
    words = [bytes(pick.choices(b"abcxyz09", k=size)) for size in [1, 2, 3, 63, 64, 65, 66, 128, 5000, 1, 70_000, *range(1, 40)]]
    data = np.frombuffer(b" ".join(words), np.uint8)
    starts, ends, _ = texts.find_words(data, np.array([0, len(data)]))
    runs = word_runs.WordRuns(data, starts, ends)
    assert runs.sums.tolist() == [zlib.crc32(word) for word in words]
    two = runs.extend(runs.sums[:-1], np.arange(1, len(words)))
    assert two.tolist() == [zlib.crc32(b" ".join(words[at : at + 2])) for at in range(len(words) - 1)]
