"""Refresh runs, stream batches and publishing: the refresh against a literal run-by-run simulation, landing round trip, and plan shapes."""

from __future__ import annotations

import datetime as dt
import json
import os
import random
from decimal import Decimal

from conftest import _norm, data_dir, duck
from pyspark.sql import functions as F
from urbanpulse.lake import Lake, StepTable
from urbanpulse.operators import keyed
from urbanpulse.plans import publish, rain, weather, weather_sql
from urbanpulse.plans.city_sql import ACCEPTED_SNAPSHOTS_SQL
from urbanpulse.schemas import CITY_DOCS, RAIN_READINGS
from urbanpulse.sources import landing, responses
from urbanpulse.sources.raw import read_landed
from urbanpulse.streaming import city as city_streams
from urbanpulse.streaming import sensors


def simulate_refresh(rows, runs):
    """Apply every half-hourly run literally: lookback, both marks, replace by area."""
    int_rows = fact_rows = None
    for t in runs:
        batch = [r for r in rows if t - dt.timedelta(hours=2) <= r["created_at"] <= t and r["weather_time"] is not None]
        if int_rows is not None:
            mark = max((r["created_at"] for r in int_rows.values()), default=None)
            batch = [r for r in batch if mark is not None and r["created_at"] > mark]
        nxt = dict(int_rows or {})
        for area in {r["area_name"] for r in batch}:
            nxt[area] = max((r for r in batch if r["area_name"] == area),
                            key=lambda r: (r["weather_time"], r["created_at"]))
        int_rows = nxt
        if fact_rows is None:
            candidates = list(int_rows.values())
        else:
            mark = max((r["weather_time"] for r in fact_rows.values()), default=None)
            candidates = [r for r in int_rows.values() if mark is not None and r["weather_time"] > mark]
        fact_rows = dict(fact_rows or {})
        for r in candidates:
            fact_rows[r["area_name"]] = {**r, "snapshot_at": t}
    return fact_rows


def test_refresh_matches_run_by_run_simulation(spark):
    source = data_dir("sf0.01")
    con = duck(source)
    rel = con.sql(f"SELECT *, {weather_sql.PRECIPITATION_MM_SQL} AS precipitation_mm FROM ({weather_sql.WEATHER_ELEMENTS_SQL})")
    rows = [dict(zip(rel.columns, r)) for r in rel.fetchall()]
    lo, hi = con.sql(f"SELECT min(created_at), max(created_at) FROM ({ACCEPTED_SNAPSHOTS_SQL})").fetchall()[0]
    expected = simulate_refresh(rows, weather.run_times(lo, hi))
    got = {r.area_name: r for r in weather.refresh_city_weather(spark, source).collect()}
    assert set(got) == set(expected)
    for area, row in expected.items():
        assert got[area].weather_time == row["weather_time"]
        assert got[area].snapshot_at == row["snapshot_at"]
        assert _norm(got[area].temp) == _norm(row["temp"])


def test_landing_round_trip(spark, scratch_dir):
    docs = read_landed(spark, data_dir("sf0.001"), "city_docs")
    entries = landing.archive_entries(responses.passing_documents(docs))
    written = landing.archive(entries, scratch_dir)
    again = landing.archive(entries, scratch_dir)
    back = {r.object_key: r.document for r in landing.read_landing(spark, scratch_dir).collect()}
    sent = {r.object_key: r.content for r in entries.collect()}
    assert written == again == len(sent) == len(back)
    assert all(json.loads(back[k]) == json.loads(v) for k, v in sent.items())
    assert any("·" in k or " " in k for k in back)


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_top_row_per_group_limits_before_the_shuffle(spark):
    stg = rain.staged_rainfall(spark, data_dir("sf0.001"))
    plan = plan_of(rain.int_rainfall(stg))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_persisted_table_prunes_partitions(spark, scratch_dir):
    lake = Lake(spark, scratch_dir)
    table = rain.upsert_rain(lake, read_landed(spark, data_dir("sf0.001"), "rain_readings"))
    stored = lake.read("raw", "list_rainfall_service")
    pruned = stored.where(stored.day == dt.date(2026, 6, 1)).select("rf_cd")
    text = pruned._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(day" in text
    assert table.count() == stored.count()


def test_landing_keys_and_missing_folder(spark, scratch_dir):
    df = spark.createDataFrame([(dt.datetime(2026, 7, 7, 9, 30, 25), None), (dt.datetime(2026, 7, 7, 9, 30), "20260706")],
                               "loaded_at timestamp_ntz, target string")
    keys = [r[0] for r in df.select(landing.feed_object_key(df.loaded_at, "rain", "gauges", df.target)).collect()]
    assert keys == ["2026-07-07/rain/202607070930-202607070930-gauges.json",
                    "2026-07-07/rain/202607070930-20260706-gauges.json"]
    assert landing.read_landing(spark, scratch_dir + "/not-there").count() == 0


def test_results_do_not_depend_on_the_session_time_zone(spark):
    source = data_dir("sf0.001")
    jobs = [weather.weather_fact, weather.city_weather_corrected, rain.staged_rainfall]
    before = [sorted(map(str, job(spark, source).collect())) for job in jobs]
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        after = [sorted(map(str, job(spark, source).collect())) for job in jobs]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert before == after


def made_up_docs(spark, loads):
    """Snapshot documents of (load time, {area: weather time}), made up for the test."""
    rows = []
    for created, areas in loads:
        for area, weather_time in areas.items():
            body = {"CITYDATA": {"WEATHER_STTS": [{"WEATHER_TIME": weather_time, "TEMP": str(len(rows))}]}}
            rows.append((len(rows), area, 200, json.dumps(body), created))
    return spark.createDataFrame(rows, CITY_DOCS)


def test_refresh_stream_with_dense_loads_matches_the_simulation(spark, scratch_dir):
    base = dt.datetime(2026, 7, 1, 9, 50)
    # Several loads between two runs, one exactly on a run, and weather times that go back.
    loads = [
        (base, {"a": "2026-07-01 09:00", "b": "2026-07-01 09:30"}),
        (base + dt.timedelta(minutes=5), {"a": "2026-07-01 08:00"}),
        (base + dt.timedelta(minutes=25), {"a": "2026-07-01 10:00", "b": "2026-07-01 09:40"}),
        (base + dt.timedelta(minutes=30), {"b": "2026-07-01 11:00"}),
        (base + dt.timedelta(minutes=140), {"a": "2026-07-01 10:30", "c": "2026-07-01 12:00"}),
    ]
    lake = Lake(spark, scratch_dir)
    docs = made_up_docs(spark, loads)
    for batch in (docs.where(docs.fetched_at <= loads[2][0]), docs.where(docs.fetched_at > loads[2][0])):
        city_streams.apply_weather_refresh_batch(lake, batch, "test")
    rows = [{"area_name": a, "created_at": created, "weather_time": t} for created, areas in loads for a, t in areas.items()]
    expected = simulate_refresh(rows, weather.run_times(loads[0][0], loads[-1][0]))
    got = {r.area_name: (r.weather_time, r.snapshot_at) for r in city_streams.weather_fact(lake, "test").collect()}
    assert got == {area: (r["weather_time"], r["snapshot_at"]) for area, r in expected.items()}


def test_refresh_makes_any_number_of_runs_in_a_few_jobs(spark, scratch_dir):
    # Made-up loads a few minutes apart over two days; weather times lag, repeat and go back.
    rng = random.Random(5)
    at, loads = dt.datetime(2026, 7, 1, 0, 3), []
    while at < dt.datetime(2026, 7, 3):
        areas = rng.sample("abcdef", rng.randint(1, 6))
        loads.append((at, {a: f"{at - dt.timedelta(minutes=rng.choice((5, 20, 90, 240))):%Y-%m-%d %H}:00" for a in areas}))
        at += dt.timedelta(minutes=rng.randint(1, 29))
    docs, lake = made_up_docs(spark, loads).persist(), Lake(spark, scratch_dir)
    cuts = [loads[0][0], loads[60][0], loads[61][0], dt.datetime(2026, 7, 4)]
    for since, until in zip(cuts, cuts[1:]):
        spark.sparkContext.setJobGroup(f"refresh {since}", "")
        city_streams.apply_weather_refresh_batch(lake, docs.where((docs.fetched_at >= since) & (docs.fetched_at < until)), "test")
        assert len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"refresh {since}")) < 60
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    rows = [{"area_name": a, "created_at": created, "weather_time": t} for created, areas in loads for a, t in areas.items()]
    expected = simulate_refresh(rows, weather.run_times(loads[0][0], loads[-1][0]))
    got = {r.area_name: (r.weather_time, r.snapshot_at) for r in city_streams.weather_fact(lake, "test").collect()}
    assert got == {area: (r["weather_time"], r["snapshot_at"]) for area, r in expected.items()}


def test_road_batches_count_once_and_checkpoints_stay_apart(spark, scratch_dir):
    links = {"ROAD_TRAFFIC_STTS": {"ROAD_TRAFFIC_STTS": [{"ROAD_NM": "R", "LINK_ID": "1", "SPD": "10"}]}}
    docs = spark.createDataFrame([(1, "a", 200, json.dumps({"CITYDATA": links}), dt.datetime(2026, 7, 1))], CITY_DOCS)
    lake = Lake(spark, scratch_dir)
    for batch_id in (0, 1, 1):
        city_streams.apply_road_batch(lake, docs, batch_id, "first")
    city_streams.apply_road_batch(lake, docs, 0, "second")
    assert [r.total_link_cnt for r in city_streams.road_fact(lake, "first").collect()] == [2]
    assert [r.total_link_cnt for r in city_streams.road_fact(lake, "second").collect()] == [1]


def test_unfinished_step_is_not_read(spark, scratch_dir):
    table = StepTable(Lake(spark, scratch_dir), "numbers", "test")
    assert table.read() is None
    table.write(spark.range(1), 0)
    table.write(spark.range(2), 1)
    os.remove(f"{table.root}/1/_SUCCESS")
    assert table.read().count() == 1


def test_rain_pick_is_recomputed_when_rows_move_to_another_district(spark, scratch_dir):
    # Made-up readings: gauge 1 has three days in district 7; a correction moves its newest day to district 8.
    def reading(load, day, district):
        return (load, 1, dt.datetime(2026, 7, 10, load), "1", "gauge", str(district), "d", "1.0", f"2026-07-{day:02d} 10:00")

    lake = Lake(spark, scratch_dir)
    first = [reading(1, 1, 7), reading(2, 3, 7), reading(3, 9, 7)]
    for batch in (first, [reading(4, 9, 8), reading(5, 1, 7)]):
        days = rain.merge_rain_batch(lake, spark.createDataFrame(batch, RAIN_READINGS))
        sensors.publish_rain_marts(lake, days)
    picks = {r.gu_cd: r.data_clct_tm.day for r in lake.read("marts", "fact_rainfall").collect()}
    assert picks == {7: 3, 8: 9}


def test_refreshed_weather_shows_in_the_catalog_and_replaced_steps_go(spark, scratch_dir):
    base = dt.datetime(2026, 7, 1, 9, 50)
    lake = Lake(spark, scratch_dir)
    shown = lambda: {r.area_name: r.weather_time for r in spark.table("analytics.fact_city_weather").collect()}
    for hours, weather_time in ((0, "2026-07-01 09:00"), (1, "2026-07-01 10:00"), (5, "2026-07-01 14:00")):
        city_streams.apply_weather_refresh_batch(lake, made_up_docs(spark, [(base + dt.timedelta(hours=hours, minutes=m), {"a": weather_time}) for m in (0, 40)]), "test")
        assert shown() == {"a": weather_time} and spark.table("intermediate.int_city_weather").count() == 1
    assert len(weather.RefreshedWeather(lake, "test").table.complete_steps()) == 3  # the last one of each batch
    assert weather.refresh_published(lake) and shown() == {"a": "2026-07-01 14:00"}


def test_keyed_rain_is_sorted_in_shares_that_do_not_grow(spark, monkeypatch):
    raw = read_landed(spark, data_dir("sf0.001"), "rain_readings")
    monkeypatch.setattr(keyed, "ROWS_PER_TASK", raw.count() // 20)
    table = rain.keyed_rain(raw)
    # Rows are dealt by key before the first sort, so no task sorts a whole input file.
    plan = plan_of(table)
    assert plan.count("Exchange hashpartitioning") == 1 and plan.rindex("Sort [") < plan.index("Exchange hashpartitioning")
    assert table.rdd.getNumPartitions() > 20


def test_a_very_large_table_is_dealt_without_holding_rows_in_memory(spark):
    rows = spark.range(100).withColumnRenamed("id", "key")
    dealt = keyed.dealt_by_key(rows, ["key"], 400_000_000)
    # Above 200 parts Spark's shuffle collects all rows of a task before it writes them.
    assert dealt.rdd.getNumPartitions() == 200
    assert sorted(r.key for r in dealt.collect()) == list(range(100))


def test_few_readings_of_a_district_compete_at_any_poll(spark):
    start = dt.datetime(2026, 7, 1, 9, 0)
    # Made-up polls: each repeats the same minute of 20 gauges, whose amounts never change.
    rows = [(poll, gauge, start + dt.timedelta(minutes=poll), gauge, None, 11, None, Decimal(gauge), start) for poll in range(1, 11) for gauge in range(1, 21)]
    typed = spark.createDataFrame(
        rows, "load_id long, line_no int, loaded_at timestamp_ntz, rf_cd int, rf_nm string, gu_cd int, gu_nm string, rn_10m decimal(6,2), data_clct_tm timestamp_ntz"
    )
    left = rain.possible_picks(typed, F.lit(start + dt.timedelta(hours=1)).cast("timestamp_ntz")).collect()
    assert [(r.rf_cd, r.valid_from) for r in left] == [(20, start + dt.timedelta(minutes=1))]
