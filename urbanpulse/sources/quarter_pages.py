"""Paged quarterly extracts: which pages count, their rows, and what is missing.

A paging run (an extract) requests inclusive 1-based row ranges of 1,000.  A
page contributes when the fetch succeeded, its body is a JSON object with no
failing top-level ``RESULT`` and it holds ``VwsmTrdarSelngQq.row``.  A range
fetched twice counts once (the lowest page id).  Failed pages are skipped and
reported; the rows of the others are concatenated in extract, range and
position order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from urbanpulse.lake import checkpoint_root
from urbanpulse.operators.joins import broadcast_if_small
from urbanpulse.operators.keyed import materialize
from urbanpulse.sources.responses import SUCCESS_CODE, is_json_object

SERVICE = "VwsmTrdarSelngQq"
PAGE_SIZE = 1000
# Pages that a task parses; each is about a megabyte of text.
PAGES_PER_TASK = 8
PAGE = f"RESULT struct<CODE: string>, {SERVICE} struct<list_total_count: string, row: string>"


def last_values(record: Column) -> Column:
    """A map read from JSON with only the last value of each repeated key."""
    from_end = F.reverse(F.map_keys(record))
    is_last = lambda entry, at: at == F.size(record) - F.array_position(from_end, entry["key"])
    return F.map_from_entries(F.filter(F.map_entries(record), is_last))


def without_repeated_keys(body: Column) -> Column:
    """A page's text in which every key stands once, with its last value; numbers in rows become text."""
    page = F.from_json(body, PAGE)
    rows = page[SERVICE]["row"]
    rows = F.from_json(F.when(F.ltrim(rows).startswith("{"), F.concat(F.lit("["), rows, F.lit("]"))).otherwise(rows), "array<map<string, string>>")
    service = F.struct(page[SERVICE]["list_total_count"].alias("list_total_count"), F.transform(rows, last_values).alias("row"))
    return F.to_json(F.struct(page["RESULT"].alias("RESULT"), service.alias(SERVICE)))


def parsed_body(body: Column) -> Column:
    """The body as Variant, which by itself rejects objects that repeat a key."""
    return F.coalesce(F.try_parse_json(body), F.when(is_json_object(body), F.try_parse_json(without_repeated_keys(body))))


def parsed_pages(pages: DataFrame) -> DataFrame:
    """Pages with their body parsed once, as Variant, and the reason a page is skipped.

    Variant keeps JSON numbers as exact decimals, so large amounts keep every
    digit when they are later read as text.
    """
    doc = parsed_body(F.col("body"))
    is_object = is_json_object(F.col("body"))
    code = F.try_variant_get(F.col("doc"), "$.RESULT.CODE", "string")
    has_result = F.try_variant_get(F.col("doc"), "$.RESULT", "variant").isNotNull()
    rows = F.try_variant_get(F.col("doc"), f"$.{SERVICE}.row", "variant")
    reason = (
        F.when(F.col("http_status") != 200, "http_error")
        .when(~F.col("_object"), "invalid_json")
        .when(has_result & (code.isNull() | (code != SUCCESS_CODE)), "api_error")
        .when(rows.isNull() | F.is_variant_null(rows), "no_rows")
    )
    return (
        pages.withColumn("doc", doc)
        .withColumn("_object", F.coalesce(is_object, F.lit(False)))
        .withColumn("reason", reason)
        .drop("_object")
    )


def page_log(pages: DataFrame) -> DataFrame:
    """Every page with the reason it was skipped (NULL when it contributes)."""
    return parsed_pages(pages).select(
        "page_id", "extract_id", "start_index", "end_index", "fetched_at", "reason"
    )


def dealt_pages(pages: DataFrame) -> DataFrame:
    """``pages`` dealt by id, about ``PAGES_PER_TASK`` to a task, however few files hold them."""
    direct = int(pages.sparkSession.conf.get("spark.shuffle.sort.bypassMergeThreshold", "200"))
    return pages.repartition(min(pages.count() // PAGES_PER_TASK + 1, direct), "page_id")


def judged_pages(pages: DataFrame) -> DataFrame:
    """The log of all pages, stored: a filter on its reasons would otherwise parse every page again, several times."""
    checkpoint_root(pages.sparkSession)
    return materialize(page_log(dealt_pages(pages)))


def contributing_pages(pages: DataFrame, judged: DataFrame | None = None) -> DataFrame:
    """Good pages with their body parsed, one per (extract, range start): the lowest page id.

    The choice is made on ids alone.  ``judged`` is the result of
    ``judged_pages``, for callers that have it already.
    """
    judged = judged_pages(pages) if judged is None else judged
    good = judged.where(F.col("reason").isNull())
    kept = good.groupBy("extract_id", "start_index").agg(F.min("page_id").alias("page_id")).select("page_id")
    chosen = dealt_pages(pages).join(broadcast_if_small(kept), "page_id", "left_semi").select(*pages.columns)
    return chosen.withColumn("doc", parsed_body(F.col("body")))


def total_count(doc: Column) -> Column:
    return F.try_variant_get(doc, f"$.{SERVICE}.list_total_count", "decimal(38,0)").cast("long")


def missing_ranges(pages: DataFrame) -> DataFrame:
    """Expected ranges no contributing page delivered, per extract.

    The expected ranges come from the total of the extract's first
    contributing page; an extract with no contributing page gives one row of
    NULL bounds.
    """
    good = contributing_pages(pages)
    totals = (
        good.groupBy("extract_id")
        .agg(F.min_by(total_count(F.col("doc")), F.col("page_id")).alias("total"))
    )
    expected = totals.where("total > 0").select(
        "extract_id",
        "total",
        F.explode(F.sequence(F.lit(1).cast("long"), F.col("total"), F.lit(PAGE_SIZE).cast("long"))).alias("start"),
    ).select(
        "extract_id",
        F.col("start").cast("int").alias("start_index"),
        F.least(F.col("start") + (PAGE_SIZE - 1), F.col("total")).cast("int").alias("end_index"),
    )
    delivered = good.select("extract_id", "start_index")
    gaps = expected.join(delivered, ["extract_id", "start_index"], "left_anti")
    empty = (
        pages.select("extract_id").distinct()
        .join(good.select("extract_id"), "extract_id", "left_anti")
        .select("extract_id", F.lit(None).cast("int").alias("start_index"), F.lit(None).cast("int").alias("end_index"))
    )
    return gaps.unionByName(empty)
