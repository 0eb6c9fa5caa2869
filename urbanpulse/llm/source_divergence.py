"""How far the sources of a language differ in their words, and by which words.

Documents are indexed in a single pass: a task counts the terms of its texts in
memory until a block is full, and puts the block out as a run sorted by term.
Spark's sorter merges the runs of a shard of terms through a heap, on disk if it
must, and equal postings are added up as they stream by.  Most terms are missing
from most sources, so the distance of two sources starts from what it would be
if they shared no term, and each term then corrects it for the sources it is in.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from urbanpulse.lake import checkpoint_root
from urbanpulse.llm.texts import read_table

# A term counts if so many documents of its language have it.
LEAST_DOCUMENTS = 10
TOP_TERMS = 10
# Distinct terms by source that a task holds before it puts out a run: about 150 MB.
BLOCK_POSTINGS = 500_000
# Numbers in one dense block of terms by sources, and in the sums that a task holds.
DENSE = 1 << 20
SECTION_BYTES = 1 << 20

TERM = re.compile(rb"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
GAP = re.compile(rb"[\x00-\x40\x5B-\x60\x7B-\x7F]")
RUN = pa.schema([("lang", pa.string()), ("term", pa.string()), ("source", pa.string()), ("occurrences", pa.int64()), ("documents", pa.int64())])
FREQUENCIES = pa.schema([("lang", pa.string()), ("term", pa.string()), ("sources", pa.list_(pa.string())), ("counts", pa.list_(pa.int64()))])


def terms_of(text: bytes) -> Iterator[list[bytes]]:
    """Terms of a text, a megabyte at a time; only A-Z change to lower case."""
    start = 0
    while start < len(text):
        gap = GAP.search(text, start + SECTION_BYTES)
        end = gap.start() if gap else len(text)
        yield TERM.findall(text[start:end].lower())
        start = end


def sorted_run(block: dict[tuple[str, str], tuple[Counter, Counter]]) -> list[pa.RecordBatch]:
    parts = []
    for (lang, source), (occurrences, documents) in block.items():
        terms = pa.array(list(occurrences), pa.binary()).cast(pa.string())
        same = lambda value, size=len(terms): pa.repeat(pa.scalar(value, pa.string()), size)
        found = np.fromiter(occurrences.values(), np.int64), np.fromiter(map(documents.__getitem__, occurrences), np.int64)
        parts.append(pa.table([same(lang), terms, same(source), *map(pa.array, found)], schema=RUN))
    return pa.concat_tables(parts).sort_by([(name, "ascending") for name in ("lang", "term", "source")]).to_batches(max_chunksize=50_000)


def index_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted runs of (lang, term, source, occurrences, documents) from rows of (lang, source, text)."""
    block, postings = {}, 0
    for batch in batches:
        names = zip(batch.column("lang").to_pylist(), batch.column("source").to_pylist(), strict=True)
        for key, text in zip(names, batch.column("text").cast(pa.large_binary()), strict=True):
            occurrences, documents = block.setdefault(key, (Counter(), Counter()))
            before, own = len(occurrences), set()
            for terms in terms_of(text.as_py()):
                occurrences.update(terms)
                own.update(terms)
            documents.update(own)
            postings += len(occurrences) - before
            if postings >= BLOCK_POSTINGS:
                yield from sorted_run(block)
                block, postings = {}, 0
    if postings:
        yield from sorted_run(block)


def starts(table: pa.Table, *names: str) -> np.ndarray:
    """Where a row of a sorted table differs from the one before it in any of the columns."""
    new = np.ones(len(table), bool)
    new[1:] = False
    for name in names:
        column = table[name].combine_chunks()
        new[1:] |= pc.not_equal(column[1:], column[:-1]).to_numpy(zero_copy_only=False)
    return np.flatnonzero(new)


def summed(table: pa.Table) -> pa.Table:
    """Sorted postings with equal ones added up."""
    at = starts(table, "lang", "term", "source")
    sums = [pa.array(np.add.reduceat(table[name].to_numpy(), at)) for name in ("occurrences", "documents")]
    return pa.table([*(table[name].take(at) for name in ("lang", "term", "source")), *sums], schema=RUN)


def frequencies(table: pa.Table, least: int) -> pa.RecordBatch:
    """One row for each term that enough documents have, from all of its postings."""
    table = summed(table)
    at = starts(table, "lang", "term")
    offsets = pa.array(np.append(at, len(table)), pa.int32())
    lists = [pa.ListArray.from_arrays(offsets, table[name].combine_chunks()) for name in ("source", "occurrences")]
    rows = pa.record_batch([*(table[name].combine_chunks().take(pa.array(at)) for name in ("lang", "term")), *lists], schema=FREQUENCIES)
    return rows.filter(pa.array(np.add.reduceat(table["documents"].to_numpy(), at) >= least))


def merge_runs(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    """Frequencies from postings in order; of the last term seen, however common, only the sums are held."""
    held = RUN.empty_table()
    for batch in batches:
        table = pa.concat_tables([held, pa.Table.from_batches([batch]).cast(RUN)])
        if len(table):
            last = int(starts(table, "lang", "term")[-1])
            if last:
                yield frequencies(table.slice(0, last), least)
            held = summed(table.slice(last))
    if len(held):
        yield frequencies(held, least)


def term_frequencies(docs: DataFrame, least: int = LEAST_DOCUMENTS) -> DataFrame:
    """(lang, term, sources, counts) of the terms that at least ``least`` documents of their language have.

    ``docs`` has (lang, source, text) without nulls.
    """
    runs = docs.select("lang", "source", "text").mapInArrow(index_blocks, "lang string, term string, source string, occurrences long, documents long")
    shards = runs.repartition("lang", "term").sortWithinPartitions("lang", "term", "source")
    return shards.mapInArrow(lambda batches: merge_runs(batches, least), "lang string, term string, sources array<string>, counts array<long>")


def scaled_share(count, total, terms):
    """1 + floor(10^9 (count + 2) / (total + 2 terms)) for whole numbers, three digits at a time so that nothing overflows."""
    whole, rest, share = total + 2 * terms, count + 2, 0
    for _ in range(3):
        rest = rest * 1000
        share, rest = share * 1000 + rest // whole, rest % whole
    return share + 1


def gap(p, q):
    return (p - q) ** 2 // (p + q)


@dataclass
class Language:
    """Sources of one language in order, their numbers of occurrences of counted terms, and how many such terms there are."""

    sources: pa.Array
    totals: np.ndarray
    terms: int

    def base(self) -> np.ndarray:
        """Share of a term that a source does not have, for each source."""
        return scaled_share(np.zeros(len(self.totals), np.int64), self.totals, self.terms)


def languages(docs: DataFrame, terms: DataFrame) -> dict[str, Language]:
    """Every language with all of its sources, also those without terms.

    This list is held by the driver and every task.  The report has a row for
    each two sources of a language, so it is always far longer than the list.
    """
    counts = terms.select("lang", F.explode(F.arrays_zip("sources", "counts")).alias("one")).groupBy("lang", F.col("one.sources").alias("source")).agg(F.sum("one.counts").alias("total"))
    groups = docs.select("lang", "source").distinct().join(counts, ["lang", "source"], "left").toPandas().sort_values("source")
    kept = {r.lang: r["count"] for r in terms.groupBy("lang").count().collect()}
    return {
        lang: Language(pa.array(rows["source"], pa.string()), rows["total"].fillna(0).to_numpy(np.int64), kept.get(lang, 0))
        for lang, rows in groups.groupby("lang")
    }


def by_language(batches: Iterator[pa.RecordBatch], known: dict[str, Language]) -> Iterator[tuple[str, Language, pa.Array, np.ndarray, np.ndarray, np.ndarray]]:
    """(name, language, terms, row, source number, count) for runs of rows of one language, small enough to be made dense."""
    for batch in batches:
        names = batch.column("lang")
        for name in names.unique().to_pylist():
            lang = known[name]
            rows = batch.filter(pc.equal(names, name))
            step = max(1, DENSE // len(lang.sources))
            for start in range(0, rows.num_rows, step):
                some = rows.slice(start, step)
                sources, counts = some.column("sources"), some.column("counts")
                sizes = pc.list_value_length(sources).to_numpy()
                number = pc.index_in(sources.flatten(), value_set=lang.sources).to_numpy()
                yield name, lang, some.column("term"), np.repeat(np.arange(some.num_rows), sizes), number, counts.flatten().to_numpy()


PAIRS = "lang string, source string, item string, value long"


def pair_rows(name: str, lang: Language, source: int, values: np.ndarray, others: np.ndarray) -> pa.RecordBatch:
    same = [pa.repeat(pa.scalar(text, pa.string()), len(others)) for text in (name, lang.sources[source].as_py())]
    return pa.record_batch([*same, lang.sources.take(pa.array(others)), pa.array(values[others])], ["lang", "source", "item", "value"])


def pair_corrections(terms: DataFrame, known: dict[str, Language]) -> DataFrame:
    """What the terms change in the distance of two sources; a pair may have several rows, in either direction."""

    def correct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[tuple[str, int], np.ndarray] = {}
        held = 0

        def put_out() -> Iterator[pa.RecordBatch]:
            for (name, source), values in sums.items():
                yield pair_rows(name, known[name], source, values, np.flatnonzero(values))

        for name, lang, _, row, number, counts in by_language(batches, known):
            base = lang.base()
            shares = np.tile(base, (int(row.max(initial=-1)) + 1, 1))
            present = np.zeros(shares.shape, bool)
            shares[row, number] = scaled_share(counts, lang.totals[number], lang.terms)
            present[row, number] = True
            for source in np.unique(number).tolist():
                rows = np.flatnonzero(present[:, source])
                change = gap(shares[rows, source, None], shares[rows]) - gap(base[source], base)
                # A term in both sources is counted from the first one.
                change[:, :source][present[rows, :source]] = 0
                change[:, source] = 0
                if (name, source) not in sums:
                    if held > DENSE:
                        yield from put_out()
                        sums, held = {}, 0
                    sums[name, source] = np.zeros(len(base), np.int64)
                    held += len(base)
                sums[name, source] += change.sum(axis=0)
        yield from put_out()

    return terms.mapInArrow(correct, PAIRS)


def uncorrected_pairs(docs: DataFrame, known: dict[str, Language]) -> DataFrame:
    """Every two sources of a language once, with their distance if they had no term in common or of their own."""

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, source in zip(batch.column("lang").to_pylist(), batch.column("source").to_pylist(), strict=True):
                lang = known[name]
                number = lang.sources.index(source).as_py()
                base = lang.base() if lang.terms else np.ones(len(lang.sources), np.int64)
                yield pair_rows(name, lang, number, lang.terms * gap(base[number], base), np.arange(number + 1, len(base)))

    return docs.select("lang", "source").distinct().mapInArrow(spread, PAIRS)


def telling_terms(terms: DataFrame, known: dict[str, Language]) -> DataFrame:
    """Terms that have a larger share in a source than in its language, with the distance of the two shares."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name, lang, words, row, number, counts in by_language(batches, known):
            own = scaled_share(counts, lang.totals[number], lang.terms)
            every = np.zeros(len(words), np.int64)
            np.add.at(every, row, counts)
            every = scaled_share(every, int(lang.totals.sum()), lang.terms)[row]
            more = np.flatnonzero(own > every)
            columns = [lang.sources.take(pa.array(number[more])), words.take(pa.array(row[more])), pa.array(gap(own, every)[more])]
            yield pa.record_batch([pa.repeat(pa.scalar(name, pa.string()), len(more)), *columns], ["lang", "source", "item", "value"])

    return terms.mapInArrow(compare, PAIRS)


def source_divergence(docs: DataFrame, least: int = LEAST_DOCUMENTS, top: int = TOP_TERMS) -> DataFrame:
    """(lang, source, part, item, value, rank) for the sources of every language in ``docs`` (lang, source, text).

    Rows of part ``pair`` give the distance to each other source of the
    language; rows of part ``term`` the ``top`` terms that the source has more
    of than its language.  Each share counts every term twice more than it
    occurs, and all arithmetic is on whole numbers.  A null text, language or
    source is an empty one.  A source without terms has pairs and no terms; a
    language without counted terms has distances of 0.  Repeated rows count as
    often as they stand.
    """
    checkpoint_root(docs.sparkSession)
    docs = docs.select(*(F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name) for name in ("lang", "source", "text")))
    terms = term_frequencies(docs, least).checkpoint()
    known = languages(docs, terms)
    once = uncorrected_pairs(docs, known).union(pair_corrections(terms, known))
    once = once.groupBy("lang", F.least("source", "item").alias("source"), F.greatest("source", "item").alias("item")).agg(F.sum("value").alias("value"))
    pairs = once.union(once.select("lang", F.col("item").alias("source"), F.col("source").alias("item"), "value"))
    place = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    ranked = lambda rows, part: rows.select("lang", "source", F.lit(part).alias("part"), "item", "value", place.alias("rank"))
    return ranked(pairs, "pair").union(ranked(telling_terms(terms, known), "term").where(F.col("rank") <= top))


def document_source_divergence(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which sources of the documents table write unlike the others of their language, and by which words."""
    return source_divergence(read_table(spark, source_dir, "documents"))
