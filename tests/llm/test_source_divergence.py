"""Source divergence on small rows made up for the tests, odd ones included, against plain counting."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from urbanpulse.llm import source_divergence

DOCS = "lang string, source string, text string, value long, rank int, documents string"


def made_up_rows() -> list[tuple]:
    """Three languages with common and rare words, a hot source, a source without terms and rows without language, source or text."""
    pick = random.Random(8)
    words = [f"{a}{b}" for a in ("ka", "Lo", "mí", "nu", "ÉR") for b in ("den", "fir", "s", "tum")]
    rows = []
    for number in range(240):
        lang, source = pick.choice(["x", "x", "y", None]), pick.choice(["a", "a", "a", "b", "c", None, "é"])
        size = pick.choice([0, 3, 12, 40])
        rows.append((lang, source, "1 ".join(pick.choices(words[: 6 + 2 * (number % 8)], k=size)), 1, 2, "x"))
    return rows + rows[:30] + [("x", "empty", None, 1, 2, "x"), ("rare", "a", "one", 1, 2, "x"), ("rare", "b", "two", 1, 2, "x"), ("x", "long", "Kaden, " * 200_000, 1, 2, "x")]


def counted_plainly(rows: list[tuple], least: int, top: int) -> set[tuple]:
    counts, documents = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text, *_ in rows:
        lang, source = lang or "", source or ""
        terms = [re.sub("[A-Z]", lambda m: m[0].lower(), term) for term in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        counts[lang, source].update(terms)
        documents[lang].update(set(terms))
    out = set()
    for lang in documents:
        kept = [term for term, n in documents[lang].items() if n >= least]
        every = sum((found for (own, _), found in counts.items() if own == lang), Counter())

        def shares(found: Counter) -> dict[str, int]:
            total = sum(found[term] for term in kept)
            return {term: 1 + 10**9 * (found[term] + 2) // (total + 2 * len(kept)) for term in kept}

        own = {source: shares(found) for (name, source), found in counts.items() if name == lang}
        whole = shares(every)
        distance = lambda p, q: (p - q) ** 2 // (p + q)
        for source, p in own.items():
            pairs = [(other, sum(distance(p[term], q[term]) for term in kept)) for other, q in own.items() if other != source]
            terms = [(term, distance(p[term], whole[term])) for term in kept if counts[lang, source][term] and p[term] > whole[term]]
            for part, found, most in (("pair", pairs, None), ("term", terms, top)):
                order = sorted(found, key=lambda one: (-one[1], one[0].encode()))[:most]
                out |= {(lang, source, part, item, value, rank) for rank, (item, value) in enumerate(order, 1)}
    return out


@pytest.mark.parametrize("small", [False, True])
def test_divergence_equals_plain_counting(spark, monkeypatch, small):
    if small:  # many runs, and sums that are put out before they are complete
        monkeypatch.setattr(source_divergence, "BLOCK_POSTINGS", 15)
        monkeypatch.setattr(source_divergence, "DENSE", 9)
    rows = made_up_rows()
    got = source_divergence.source_divergence(spark.createDataFrame(rows, DOCS).repartition(5), least=8, top=4).collect()
    assert len(got) == len(set(got))
    assert {tuple(row) for row in got} == counted_plainly(rows, 8, 4)


def test_no_documents_give_no_report(spark):
    assert source_divergence.source_divergence(spark.createDataFrame([], DOCS)).collect() == []


def test_shares_are_exact_beyond_64_bits():
    for count, total, terms in ((5, 5, 1), (0, 0, 7), (4 * 10**12, 9 * 10**12, 10**6), (123_456_789_012, 987_654_321_098, 3)):
        assert source_divergence.scaled_share(count, total, terms) == 1 + 10**9 * (count + 2) // (total + 2 * terms)
        assert source_divergence.scaled_share(np.array([count]), total, terms).tolist() == [1 + 10**9 * (count + 2) // (total + 2 * terms)]
