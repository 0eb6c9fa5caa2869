"""Continuous jobs over landed city snapshot documents.

Documents arrive as Parquet files; a load run is never split across files,
so each micro-batch holds whole runs and can be triaged on its own.  Every
job keeps its state in a persisted table and merges each micro-batch into it:

* the snapshot log and the two commerce facts append only runs they do not
  hold yet, so a replayed batch appends nothing twice;
* the road congestion fact merges per-road partial aggregates, and the
  newest-reading weather table keeps the better of stored and new rows per
  area; each batch starts from the table the batch before it left, so a
  replayed batch counts nothing twice;
* the published weather refresh makes the same half-hourly runs as the batch
  job, as far as a batch's loads call for them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from urbanpulse.functions.bands import flow_status
from urbanpulse.functions.parsing import PADDED_MINUTE_PATTERN, ntz_literal, parse_minute
from urbanpulse.lake import Lake, StepTable
from urbanpulse.operators.ranking import top_per_group
from urbanpulse.plans import commerce, traffic, weather
from urbanpulse.plans.city import append_snapshots, logged_runs
from urbanpulse.schemas import CITY_DOCS
from urbanpulse.sources.responses import accepted_snapshots
from urbanpulse.streaming.sensors import _start

ROAD_FACT = "fact_traffic_road_congestion"
WEATHER_LATEST = "city_weather_latest"
PEOPLE_FACT = "fact_market_ppl"
STORE_FACT = "fact_market_store"


def _doc_stream(spark: SparkSession, landing: str, max_files: int | None) -> DataFrame:
    reader = spark.readStream.schema(CITY_DOCS)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(landing)


def _append_unseen_runs(lake: Lake, rows: DataFrame, table: str) -> None:
    """Append rows whose load time the table does not hold yet."""
    first, last = rows.agg(F.min("loaded_at"), F.max("loaded_at")).first()
    if first is None:
        return
    existing = lake.read("marts", table)
    if existing is not None:
        # one column of the row groups that can hold the batch's load times
        present = existing.where(F.col("loaded_at").between(ntz_literal(first), ntz_literal(last)))
        rows = rows.join(present.select("loaded_at").distinct(), "loaded_at", "left_anti").select(*rows.columns)
    rows.write.mode("append").parquet(lake.path("marts", table))


def apply_snapshot_batch(lake: Lake, docs: DataFrame) -> None:
    """Append the batch's accepted runs to the snapshot log, and from there to the commerce facts."""
    append_snapshots(lake, docs)
    snaps = logged_runs(lake, docs)
    _append_unseen_runs(lake, commerce.market_people(snaps), PEOPLE_FACT)
    _append_unseen_runs(lake, commerce.market_store(snaps), STORE_FACT)


def snapshot_stream(spark: SparkSession, landing: str, lake: Lake, checkpoint: str,
                    max_files_per_trigger: int | None = None, available_now: bool = True,
                    processing_time: str | None = None) -> StreamingQuery:
    def apply(batch: DataFrame, batch_id: int) -> None:
        apply_snapshot_batch(lake, batch)

    return _start(_doc_stream(spark, landing, max_files_per_trigger), apply, checkpoint, available_now, processing_time)


def road_partials(snaps: DataFrame) -> DataFrame:
    """Per-road partial aggregates of a set of snapshots (mergeable)."""
    links = traffic.graded(traffic.typed_links(traffic.road_links(snaps)))
    return links.groupBy("road_name").agg(
        F.max("congestion_score").alias("congestion_score"),
        F.min("speed_kmh").alias("min_speed_kmh"),
        F.count_if(F.col("congestion_score") == 3).alias("congested_link_cnt"),
        F.count(F.lit(1)).alias("total_link_cnt"),
    )


def merge_road_partials(stored: DataFrame | None, batch: DataFrame) -> DataFrame:
    parts = batch if stored is None else batch.unionByName(stored.drop("traffic_flow_status"))
    merged = parts.groupBy("road_name").agg(
        F.max("congestion_score").alias("congestion_score"),
        F.min("min_speed_kmh").alias("min_speed_kmh"),
        F.sum("congested_link_cnt").cast("bigint").alias("congested_link_cnt"),
        F.sum("total_link_cnt").cast("bigint").alias("total_link_cnt"),
    )
    return merged.select(
        "road_name", "congestion_score", "min_speed_kmh",
        flow_status(F.col("congestion_score")).alias("traffic_flow_status"),
        "congested_link_cnt", "total_link_cnt",
    )


def apply_road_batch(lake: Lake, docs: DataFrame, batch_id: int, owner: str) -> None:
    table = StepTable(lake, ROAD_FACT, owner)
    table.write(merge_road_partials(table.read(before=batch_id), road_partials(accepted_snapshots(docs))), batch_id)


def road_fact(lake: Lake, owner: str) -> DataFrame | None:
    """The road fact that the stream with checkpoint folder ``owner`` keeps."""
    return StepTable(lake, ROAD_FACT, owner).read()


def road_congestion_stream(spark: SparkSession, landing: str, lake: Lake, checkpoint: str,
                           max_files_per_trigger: int | None = None, available_now: bool = True,
                           processing_time: str | None = None) -> StreamingQuery:
    def apply(batch: DataFrame, batch_id: int) -> None:
        apply_road_batch(lake, batch, batch_id, checkpoint)

    return _start(_doc_stream(spark, landing, max_files_per_trigger), apply, checkpoint, available_now, processing_time)


def apply_weather_latest_batch(lake: Lake, docs: DataFrame, batch_id: int, owner: str) -> None:
    """Keep the newest reading per area over the stored rows and the batch."""
    table = StepTable(lake, WEATHER_LATEST, owner, weather.schema_ddl(weather.INT_COLUMNS))
    fresh = weather.weather_latest_corrected(accepted_snapshots(docs))
    stored = table.read(before=batch_id)
    rows = fresh if stored is None else fresh.unionByName(stored)
    parsed = rows.withColumn("_wt", parse_minute("weather_time", PADDED_MINUTE_PATTERN))
    order = [F.col("_wt").desc(), F.col("created_at").desc()] + [
        F.col(c).desc_nulls_last() for c in weather.TIE_BREAK
    ]
    table.write(top_per_group(parsed, ["area_name"], order).select(*weather.INT_COLUMNS), batch_id)


def latest_weather(lake: Lake, owner: str) -> DataFrame | None:
    return StepTable(lake, WEATHER_LATEST, owner, weather.schema_ddl(weather.INT_COLUMNS)).read()


def weather_latest_stream(spark: SparkSession, landing: str, lake: Lake, checkpoint: str,
                          max_files_per_trigger: int | None = None, available_now: bool = True,
                          processing_time: str | None = None) -> StreamingQuery:
    def apply(batch: DataFrame, batch_id: int) -> None:
        apply_weather_latest_batch(lake, batch, batch_id, checkpoint)

    return _start(_doc_stream(spark, landing, max_files_per_trigger), apply, checkpoint, available_now, processing_time)


def apply_weather_refresh_batch(lake: Lake, docs: DataFrame, owner: str) -> None:
    """Append the batch to the snapshot log, then make each half-hourly refresh its loads call for."""
    append_snapshots(lake, docs)
    first, last = logged_runs(lake, docs).agg(F.min("created_at"), F.max("created_at")).first()
    if first is not None:
        weather.run_refreshes(lake, owner, first, last)


def weather_fact(lake: Lake, owner: str) -> DataFrame | None:
    return weather.RefreshedWeather(lake, owner).fact()


def weather_refresh_stream(spark: SparkSession, landing: str, lake: Lake, checkpoint: str,
                           max_files_per_trigger: int | None = None, available_now: bool = True,
                           processing_time: str | None = None) -> StreamingQuery:
    def apply(batch: DataFrame, batch_id: int) -> None:
        apply_weather_refresh_batch(lake, batch, checkpoint)

    return _start(_doc_stream(spark, landing, max_files_per_trigger), apply, checkpoint, available_now, processing_time)
