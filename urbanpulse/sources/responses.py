"""Validation of fetched API responses and triage of city snapshot documents.

A response is rejected for the first rule it breaks: an HTTP status other than
200, a body that is not JSON, or a top-level ``RESULT`` whose ``CODE`` is not
the success code.  A ``RESULT`` nested under another key is not examined.

City snapshots have their own triage: the body must be a JSON object with a
non-empty ``CITYDATA`` object.  A load run (all documents fetched together)
is appended whole or not at all.

Everything here is a column expression over the body text, evaluated inside
the scan's code-generated stage; only the run gate shuffles, on the run time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from urbanpulse.operators.joins import broadcast_if_small

SUCCESS_CODE = "INFO-000"
EVIDENCE_CHARS = 200


def top_level_keys(body: Column) -> Column:
    """Keys of a JSON object in document order; NULL when the text is not an object."""
    return F.json_object_keys(body)


def is_json(body: Column) -> Column:
    """The whole text is one JSON value; objects with repeated keys are accepted.

    Put into an array it must be the only element, and put into an object the
    only member, so text after the value or a second value shows.
    """
    alone = F.json_array_length(F.concat(F.lit("["), body, F.lit("]"))) == 1
    one_member = F.size(F.json_object_keys(F.concat(F.lit('{"x":'), body, F.lit("}")))) == 1
    return F.coalesce(alone & one_member, F.lit(False))


def is_json_object(body: Column) -> Column:
    return is_json(body) & top_level_keys(body).isNotNull()


def result_code(body: Column) -> Column:
    return F.get_json_object(body, "$.RESULT.CODE")


def response_reason(http_status: Column, body: Column) -> Column:
    has_result = F.coalesce(F.array_contains(top_level_keys(body), "RESULT"), F.lit(False))
    code = result_code(body)
    return (
        F.when(http_status != 200, "http_error")
        .when(~is_json(body), "invalid_json")
        .when(has_result & (code.isNull() | (code != SUCCESS_CODE)), "api_error")
    )


def validate_responses(city_docs: DataFrame, quarter_pages: DataFrame) -> DataFrame:
    """Accept or reject every fetched response of both feeds, with the first reason."""

    def judged(df: DataFrame, source: str, id_col: str) -> DataFrame:
        reason = response_reason(F.col("http_status"), F.col("body"))
        return df.select(
            F.lit(source).alias("source"),
            F.col(id_col).alias("response_id"),
            F.when(reason.isNull(), "accepted").otherwise("rejected").alias("status"),
            reason.alias("reason"),
            F.when(is_json_object(F.col("body")), result_code(F.col("body"))).alias("result_code"),
        )

    return judged(city_docs, "city", "doc_id").unionByName(judged(quarter_pages, "quarter", "page_id"))


def citydata_keys(body: Column) -> Column:
    return F.json_object_keys(F.get_json_object(body, "$.CITYDATA"))


def snapshot_reason(http_status: Column, body: Column) -> Column:
    return (
        F.when(http_status != 200, "http_error")
        .when(~is_json_object(body), "invalid_json")
        .when(F.coalesce(F.size(citydata_keys(body)), F.lit(0)) <= 0, "no_citydata")
    )


def triage_city_docs(docs: DataFrame) -> DataFrame:
    """One row per document: its first failure (or NULL) and short evidence."""
    reason = snapshot_reason(F.col("http_status"), F.col("body"))
    evidence = (
        F.when(reason.isin("http_error", "invalid_json"), F.substring("body", 1, EVIDENCE_CHARS))
        .when(reason == "no_citydata", F.array_join(top_level_keys(F.col("body")), ", "))
    )
    return docs.select(
        "doc_id", "area_name", "fetched_at", reason.alias("reason"), evidence.alias("evidence")
    )


def run_gate(docs: DataFrame) -> DataFrame:
    """One row per load run: documents, failures, blocked flag and failed areas."""
    triaged = triage_city_docs(docs)
    failed = F.col("reason").isNotNull()
    return triaged.groupBy("fetched_at").agg(
        F.count(F.lit(1)).alias("doc_count"),
        F.count_if(failed).alias("failed_count"),
        (F.count_if(failed) > 0).alias("blocked"),
        F.sort_array(F.collect_set(F.when(failed, F.col("area_name")))).alias("failed_areas"),
    )


def blocked_runs(triaged: DataFrame) -> DataFrame:
    """Load times of runs with a failed document.

    One row per run at most; runs follow the load schedule (one every half
    hour), so the list grows with elapsed time, not with data volume.
    """
    return triaged.where(F.col("_reason").isNotNull()).select("fetched_at").distinct()


def without_blocked_runs(docs: DataFrame, triaged: DataFrame) -> DataFrame:
    """``triaged`` without the documents of blocked runs.

    The blocked list is broadcast, so documents are never shuffled to drop
    them, when the distinct load times of ``docs`` (one narrow column, no
    JSON parsing) are few enough; otherwise it is a shuffle anti join.
    """
    runs = docs.select("fetched_at").distinct()
    return triaged.join(broadcast_if_small(blocked_runs(triaged), runs), "fetched_at", "left_anti")


def accepted_snapshots(docs: DataFrame) -> DataFrame:
    """Documents of runs in which every document passed triage, as snapshot rows.

    Repeated documents are kept; the output is the append-only snapshot log.
    """
    triaged = docs.withColumn("_reason", snapshot_reason(F.col("http_status"), F.col("body")))
    good = without_blocked_runs(docs, triaged)
    return good.select(
        "area_name", F.col("body").alias("data"), F.col("fetched_at").alias("created_at")
    )


def accepted_documents(docs: DataFrame) -> DataFrame:
    """Documents of unblocked runs with their ids, for jobs that need ``doc_id``."""
    triaged = docs.withColumn("_reason", snapshot_reason(F.col("http_status"), F.col("body")))
    return without_blocked_runs(docs, triaged).drop("_reason")


def passing_documents(docs: DataFrame) -> DataFrame:
    """Documents that pass triage themselves, whether or not their run is blocked."""
    return docs.where(snapshot_reason(F.col("http_status"), F.col("body")).isNull())
