"""Secrets in texts: known forms by pattern, unknown ones by entropy.

Passwords and keys that are assigned, access keys and long hex strings are
found by pattern.  Other candidate strings are scanned with a sliding window
whose Shannon entropy is kept up to date by character counts; each character
class has its own threshold, and strings on an allow list are passed over.
"""

from __future__ import annotations

import re
from math import log2

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from urbanpulse.llm.texts import read_table

KEYWORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
ASSIGNED = re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")
KINDS = ("assign", "access", "hex", "entropy")

CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
WINDOW = 20
# Character classes, narrowest first, with the bits a character that a window must reach.
CLASSES = (
    (re.compile(r"[0-9]+"), None),
    (re.compile(r"[0-9a-fA-F]+"), 3.1),
    (re.compile(r"[A-Za-z0-9]+"), 3.8),
    (re.compile(r"[A-Za-z0-9+/_=-]+"), 3.9),
)
# Random-looking strings that are no secrets: words without a digit, ids in dashed groups, paths and rulers.
ALLOWED = re.compile(
    r"[^0-9]*|[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}|[A-Za-z/_=-]*[0-9]{0,4}|.*(EXAMPLE|example|sha256|sha512|integrity).*"
)
XLOGX = [0.0] + [n * log2(n) for n in range(1, WINDOW + 1)]


def highest_entropy(text: str) -> float:
    """The highest Shannon entropy, in bits a character, of any window of ``text``."""
    counts: dict[str, int] = {}
    total, best = 0.0, 0.0  # the sum of n log n over the window's character counts
    for at, char in enumerate(text):
        if at >= WINDOW:
            gone = text[at - WINDOW]
            n = counts[gone]
            counts[gone] = n - 1
            total += XLOGX[n - 1] - XLOGX[n]
        n = counts.get(char, 0)
        counts[char] = n + 1
        total += XLOGX[n + 1] - XLOGX[n]
        if at >= WINDOW - 1:
            best = max(best, log2(WINDOW) - total / WINDOW)
    return best


def is_random(text: str) -> bool:
    if ALLOWED.fullmatch(text):
        return False
    least = next(least for members, least in CLASSES if members.fullmatch(text))
    return least is not None and highest_entropy(text) >= least


def find_secrets(text: str | None) -> list[tuple[int, int, int]]:
    """(start, end, number of its kind) of every secret, in code points; null holds none.

    Entropy finds only add what no pattern has covered; of a candidate that a
    pattern covers in part, the rest is scanned.
    """
    if not text:
        return []
    found: list[tuple[int, int, int]] = []
    lower = text.lower()
    if any(word in lower for word in KEYWORDS):
        found += [(m.start(), m.end(), 0) for m in ASSIGNED.finditer(text) if m.end(1) - m.start(1) >= 8]
    if "AKIA" in text:
        found += [(m.start(), m.end(), 1) for m in ACCESS.finditer(text)]
    known = [*found, *((m.start(), m.end(), 2) for m in HEX.finditer(text))]
    covered = sorted(known)
    extra, at = [], 0
    for m in CANDIDATE.finditer(text):
        while at < len(covered) and covered[at][1] <= m.start():
            at += 1
        start, end, k = m.start(), m.end(), at
        while start < end:
            cut = min(covered[k][0], end) if k < len(covered) else end
            if cut - start >= WINDOW and is_random(text[start:cut]):
                extra.append((start, cut, 3))
            start = max(start, covered[k][1]) if cut < end else end
            k += 1
    return sorted(known + extra)


def secret_spans(text: Column | str) -> Column:
    """Array of (kind, start, end) in order of start, then kind as in ``KINDS``."""
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    def scan(texts: pa.Array) -> pa.Array:
        return pa.array([[{"kind": KINDS[k], "start": a, "end": b} for a, b, k in find_secrets(t.as_py())] for t in texts], kind)

    return F.arrow_udf(scan, "array<struct<kind: string, start: int, end: int>>").asNondeterministic()(text)


def mask_secrets(text: Column | str, mask: str = "[secret]") -> Column:
    """The text with every secret replaced by ``mask``; null stays null."""

    def replace(value: str | None) -> str | None:
        out, at = [], 0
        for start, end, _ in find_secrets(value):
            if end > at:
                out += [value[at:start], mask] if start >= at else []
                at = end
        return "".join([*out, value[at:]]) if out else value

    return F.arrow_udf(lambda texts: pa.array([replace(t.as_py()) for t in texts], pa.string()), "string").asNondeterministic()(text)


def document_secrets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document: secrets counted by kind, and where all of them stand."""
    spans = read_table(spark, source_dir, "documents").select("doc_id", secret_spans("text").alias("found"))
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return spans.select(
        "doc_id", count("assign"), count("access"), count("hex"),
        F.sha2(listed(F.filter("found", lambda s: s["kind"] != "entropy")), 256).alias("base_sha256"), listed("found").alias("spans"), count("entropy"),
    )
