"""Live city snapshots: response checks, the append-only snapshot log and the area board.

Each load run requests every active area.  A run whose documents all pass
triage is appended to the snapshot log whole; a run with any failure is held
back whole, and its failures are kept as a side output so they can be retried.
The models of the other city modules read the accepted snapshots.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from urbanpulse.functions.parsing import ntz_literal, nullif_empty
from urbanpulse.lake import Lake
from urbanpulse.operators.joins import broadcast_if_small
from urbanpulse.operators.ranking import top_per_group
from urbanpulse.schemas import BOARD_SECTION, SNAPSHOT_LOG, SNAPSHOT_LOG_STORED
from urbanpulse.sources import landing, responses
from urbanpulse.sources.raw import read_landed

SNAPSHOT_TABLE = "realtime_city_data"
REJECT_TABLE = "realtime_city_data_rejects"
REJECTS = "doc_id long, area_name string, fetched_at timestamp_ntz, reason string, evidence string"


def new_runs(lake: Lake, docs: DataFrame) -> DataFrame:
    """Load times of ``docs`` that were never loaded: neither in the snapshot log nor held back with a failure.

    Reads one narrow column of each table.  There is one load time for each run
    of the polling schedule, so the lists grow with time and not with the data.
    """
    runs = docs.select("fetched_at").distinct()
    rejects = lake.read("raw", REJECT_TABLE, REJECTS)
    for done in (stored_log(lake).select(F.col("created_at").alias("fetched_at")), rejects):
        if done is not None:
            runs = runs.join(done.select("fetched_at").distinct(), "fetched_at", "left_anti")
    return runs


def append_snapshots(lake: Lake, docs: DataFrame) -> DataFrame:
    """Append the accepted runs of ``docs`` to the persisted snapshot log; returns the whole log.

    Each run is triaged once: runs loaded before are left out, so a rerun
    appends nothing twice.  A run with a failed document is held back, and its
    failed documents go to a side table with their reason.  Every run ends up in
    one of the two tables, whichever step a stopped load got to.
    """
    fresh = new_runs(lake, docs).checkpoint()
    if fresh.isEmpty():
        return snapshot_log(lake)
    documents = docs.join(broadcast_if_small(fresh), "fetched_at", "left_semi").select(*docs.columns)
    rejects = responses.triage_city_docs(documents).where(F.col("reason").isNotNull()).checkpoint()
    rejects.write.mode("append").parquet(lake.path("raw", REJECT_TABLE))
    accepted = documents.join(broadcast_if_small(rejects.select("fetched_at").distinct()), "fetched_at", "left_anti").select(
        "area_name", F.col("body").alias("data"), F.col("fetched_at").alias("created_at"), F.to_date("fetched_at").alias("load_date")
    )
    accepted.select(*SNAPSHOT_LOG_STORED.fieldNames()).hint("rebalance", "load_date").write.mode("append").partitionBy(
        "load_date"
    ).parquet(lake.path("raw", SNAPSHOT_TABLE))
    return snapshot_log(lake)


def stored_log(lake: Lake) -> DataFrame:
    """The persisted snapshot log with its partition column, the load day."""
    log = lake.read("raw", SNAPSHOT_TABLE, SNAPSHOT_LOG_STORED)
    return lake.spark.createDataFrame([], SNAPSHOT_LOG_STORED) if log is None else log


def snapshot_log(lake: Lake) -> DataFrame:
    return stored_log(lake).select(*SNAPSHOT_LOG.fieldNames())


def logged_runs(lake: Lake, docs: DataFrame) -> DataFrame:
    """Snapshots of the log that belong to the runs of ``docs``."""
    first, last = docs.agg(F.min("fetched_at"), F.max("fetched_at")).first()
    if first is None:
        return snapshot_log(lake).limit(0)
    runs = docs.select(F.col("fetched_at").alias("created_at")).distinct()
    return log_between(stored_log(lake), first, last).join(broadcast_if_small(runs), "created_at", "left_semi").select(*SNAPSHOT_LOG.fieldNames())


def log_between(log: DataFrame, since: dt.datetime, until: dt.datetime) -> DataFrame:
    """Snapshots of a stored log loaded from ``since`` to ``until``; only those load days are read."""
    return log.where(
        F.col("load_date").between(since.date(), until.date())
        & F.col("created_at").between(ntz_literal(since), ntz_literal(until))
    ).select(*SNAPSHOT_LOG.fieldNames())


# -------------------------------------------------------------- area board

def status_board(docs: DataFrame, areas: DataFrame) -> DataFrame:
    """One row per active area from its latest accepted document."""
    accepted = responses.accepted_documents(docs)
    latest = top_per_group(
        accepted, ["area_name"], [F.col("fetched_at").desc(), F.col("doc_id").desc()]
    )
    parsed = latest.select(
        "area_name", "fetched_at", F.from_json("body", BOARD_SECTION).alias("j")
    )
    first_weather = F.try_element_at(F.col("j.CITYDATA.WEATHER_STTS"), F.lit(1))
    links = F.col("j.CITYDATA.ROAD_TRAFFIC_STTS.ROAD_TRAFFIC_STTS")
    with_speed = F.filter(links, lambda x: nullif_empty(x["SPD"]).isNotNull())
    congested = F.filter(with_speed, lambda x: x["SPD"].cast("decimal(18,6)") < 20)
    board = parsed.select(
        "area_name",
        F.col("fetched_at").alias("snapshot_at"),
        first_weather["WEATHER_TIME"].alias("weather_time"),
        first_weather["TEMP"].cast("decimal(18,6)").alias("temp"),
        F.coalesce(F.size(with_speed), F.lit(0)).cast("int").alias("road_links"),
        F.coalesce(F.size(congested), F.lit(0)).cast("int").alias("congested_links"),
        F.coalesce(F.size("j.CITYDATA.PRK_STTS"), F.lit(0)).cast("int").alias("parking_lots"),
        F.col("j.CITYDATA.LIVE_CMRCL_STTS.AREA_CMRCL_LVL").alias("commerce_lvl"),
    )
    active = areas.where(F.col("is_active")).select("area_name")
    return active.join(board, "area_name", "left")


# --------------------------------------------------------------------- jobs

def _docs(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_landed(spark, source_dir, "city_docs")


def snapshots(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accepted snapshots of every run: new runs are loaded first, then the stored log is read."""
    return append_snapshots(Lake.for_source(spark, source_dir), _docs(spark, source_dir))


def load_city_snapshots(spark: SparkSession, source_dir: str) -> DataFrame:
    return snapshots(spark, source_dir)


def triage_city_docs(spark: SparkSession, source_dir: str) -> DataFrame:
    return responses.triage_city_docs(_docs(spark, source_dir))


def city_run_gate(spark: SparkSession, source_dir: str) -> DataFrame:
    return responses.run_gate(_docs(spark, source_dir))


def validate_responses(spark: SparkSession, source_dir: str) -> DataFrame:
    return responses.validate_responses(
        _docs(spark, source_dir), read_landed(spark, source_dir, "quarter_pages")
    )


def area_status_board(spark: SparkSession, source_dir: str) -> DataFrame:
    return status_board(_docs(spark, source_dir), read_landed(spark, source_dir, "city_areas"))


def landing_root(spark: SparkSession, source_dir: str, feed: str = "city") -> str:
    """The landing archive of one kind of feed: ``city``, ``sensors`` or ``quarters``."""
    return Lake.for_source(spark, source_dir).path("landing", feed)


def archive_landing_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Archive every document that passes triage (blocked runs included) as a raw JSON file."""
    entries = landing.archive_entries(responses.passing_documents(_docs(spark, source_dir)))
    landing.archive(entries, landing_root(spark, source_dir))
    return entries


def read_landing_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Archive the documents, then read the landing folder back."""
    archive_landing_files(spark, source_dir)
    return landing.read_landing(spark, landing_root(spark, source_dir))
