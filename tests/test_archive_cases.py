"""Archives, scheduled runs and trade-area segments on small made-up rows and on the landed test tables."""

from __future__ import annotations

import datetime as dt
import json

import numpy as np
from pyspark.sql import functions as F

from conftest import data_dir
from urbanpulse.lake import Lake
from urbanpulse.plans import archives, city, rain, runs, segments
from urbanpulse.schemas import QUARTER_PAGES, RAIN_READINGS
from urbanpulse.sources import landing

NOON = dt.datetime(2026, 7, 1, 12, 0)


def minutes(*counts: int) -> list[dt.datetime]:
    return [NOON + dt.timedelta(minutes=n) for n in counts]


def test_sensor_archive_keeps_the_last_response_of_a_key(spark):
    rows = [
        (1, 1, NOON, "9", "강남", None, None, "0", "x"),
        (2, 2, NOON, "8", None, None, None, "1", "y"), (2, 2, NOON, "8", None, None, None, "1", "y"), (2, 1, NOON, "", "강남", None, None, "", ""),
    ]
    entry, = archives.sensor_entries(spark.createDataFrame(rows, RAIN_READINGS), archives.RAIN_SERVICE).collect()
    assert entry.object_key == "2026-07-01/weather/202607011200-202607011200-ListRainfallService.json"
    found = json.loads(entry.content)["ListRainfallService"]["row"]
    assert entry.row_count == 2 and [r["RF_CD"] for r in found] == ["", "8"]
    assert found[1]["RF_NM"] is None and "강남" in entry.content
    day = spark.range(1).select(archives.day_before(F.lit("2026-07-01 10:00:00").cast("timestamp_ntz"))).first()[0]
    assert day == "202606300000"


def test_rows_of_a_response_are_dealt_once(spark):
    """Rows without a load time or id belong to no response and are left out."""
    rows = [
        (1, 2, NOON, "9", None, None, None, "0", "x"), (1, 1, NOON, "8", None, None, None, "1", "y"),
        (None, 1, NOON, "7", None, None, None, "1", "y"), (1, 1, None, "7", None, None, None, "1", "y"),
    ]
    landed = "load_id int, line_no int, loaded_at timestamp_ntz, " + ", ".join(f"{name} string" for name in RAIN_READINGS.fieldNames()[3:])
    entries = archives.sensor_entries(spark.createDataFrame(rows, landed), archives.RAIN_SERVICE)
    assert [(e.object_key.split("/")[0], e.row_count) for e in entries.collect()] == [("2026-07-01", 2)]
    plan = entries.select("*")._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan.split("Join ")[0], plan


def page(page_id: int, extract: int, start: int, records: list, at: dt.datetime = NOON) -> tuple:
    body = json.dumps({"VwsmTrdarSelngQq": {"list_total_count": 9, "row": records}}, ensure_ascii=False)
    return page_id, extract, start, start + 999, 200, body, at


def test_quarter_archive_joins_pages_in_order(spark):
    later = NOON + dt.timedelta(hours=1)
    pages = spark.createDataFrame([
        page(1, 1, 1, [{"STDR_YYQU_CD": "20253", "A": 1.5}]),
        page(3, 2, 1001, [{"STDR_YYQU_CD": "20253", "A": 12345678901.0}, {"STDR_YYQU_CD": "20254", "B": "가"}], later),
        page(2, 2, 1, [{"STDR_YYQU_CD": "20253", "A": 2.0}]),
        page(4, 3, 1, [{"STDR_YYQU_CD": "2025", "A": 2.0}]), page(5, 4, 1, []),
    ], QUARTER_PAGES)
    entry, = archives.extract_entries(pages).collect()
    assert (entry.object_key, entry.extract_id, entry.record_count) == ("one-off/market/2025_3Q_VwsmTrdarSelngQq.json", 2, 3)
    assert [r.get("A", r.get("B")) for r in json.loads(entry.content)] == [2.0, 12345678901.0, "가"]


def test_archives_are_written_under_their_keys(spark):
    source = data_dir("sf0.001")
    entries = archives.archive_sensor_responses(spark, source).unionByName(
        archives.archive_quarter_extracts(spark, source), allowMissingColumns=True
    )
    roots = [city.landing_root(spark, source, feed) for feed in ("sensors", "quarters")]
    back = {r.object_key: r.document for root in roots for r in landing.read_landing(spark, root).collect()}
    sent = {r.object_key: r.content for r in entries.collect()}
    assert sent and all(json.loads(back[key]) == json.loads(text) for key, text in sent.items())
    # The city archive holds city files alone, whatever else was archived.
    assert {r.object_key for r in city.read_landing_files(spark, source).collect()} == {r.object_key for r in city.archive_landing_files(spark, source).collect()}


def test_missed_rain_runs_skip_the_daily_pause(spark):
    at = [dt.datetime(2026, 7, 1, 20, 45), dt.datetime(2026, 7, 1, 21, 30), dt.datetime(2026, 7, 1, 22, 10), dt.datetime(2026, 7, 1, 22, 20)]
    loads = spark.createDataFrame([(t,) for t in at], "loaded_at timestamp_ntz")
    gap, = runs.missed_runs(loads, "rain", runs.SCHEDULES["rain"]).collect()
    assert (gap.first_run, gap.last_run, gap.missed_runs) == (dt.datetime(2026, 7, 1, 20, 50), dt.datetime(2026, 7, 1, 22, 0), 2)


def test_missed_air_runs(spark):
    at = [dt.datetime(2026, 7, 1, 10, 5), dt.datetime(2026, 7, 4, 9, 59), dt.datetime(2026, 7, 5, 10, 0)]
    loads = spark.createDataFrame([(t,) for t in at], "loaded_at timestamp_ntz")
    gaps = runs.missed_runs(loads, "air", runs.SCHEDULES["air"]).orderBy("first_run").collect()
    assert [(g.first_run.day, g.last_run.day, g.missed_runs) for g in gaps] == [(2, 2, 1), (4, 4, 1)]


def test_rain_events_span_midnight_and_end_after_a_longer_gap(spark):
    at = minutes(0, 360, 721, 1080, 1440)
    rows = [(1, t, amount) for t, amount in zip(at, (1, 3, 2, 2, 0))]
    table = spark.createDataFrame(rows, "rf_cd int, data_clct_tm timestamp_ntz, n int").withColumn("rn_10m", F.col("n").cast("decimal(6,2)"))
    found = rain.rain_events(table).orderBy("started_at").collect()
    assert [(e.started_at, e.ended_at, e.wet_readings, int(e.total_mm), e.peak_at) for e in found] == [
        (at[0], at[1], 2, 4, at[1]), (at[2], at[3], 2, 4, at[2]),
    ]


def test_every_area_is_nearest_to_its_own_segment(spark):
    source = data_dir("sf0.01")
    placed = segments.trade_area_segments(spark, source)
    assert placed.columns == ["trdar_cd", "segment", "sales_amt"]
    lake = Lake.for_source(spark, source)
    rows = lake.read("marts", "trade_area_segments").collect()
    profiles, own = np.array([r.profile for r in rows]), np.array([r.segment for r in rows])
    assert sorted(set(own)) == list(range(segments.SEGMENTS))
    means = np.array([profiles[own == s].mean(axis=0) for s in range(segments.SEGMENTS)])
    distance = np.linalg.norm(profiles[:, None] - means[None], axis=2)
    assert (distance[np.arange(len(own)), own] > distance.min(axis=1) + 1e-9).mean() <= 0.01
    stored = {r.segment: r for r in lake.read("marts", "trade_area_segment_profiles").collect()}
    assert all(stored[s].areas == (own == s).sum() and np.allclose(stored[s].mean_profile, means[s]) for s in stored)


def test_few_profiles_are_a_segment_each(spark):
    profiles = spark.createDataFrame([([0.5, 0.5], 2), ([1.0, 0.0], 1)], "profile array<double>, areas long")
    assert sorted(r.segment for r in segments.profile_segments(profiles, 5).collect()) == [0, 1]
