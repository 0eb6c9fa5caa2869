"""Hand-computed cases for responses, snapshots and the city models.

Every document here is made up for the tests; none is a real API response.
"""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

import pytest

from urbanpulse.lake import Lake
from urbanpulse.plans import  quarter, weather
from urbanpulse.schemas import CITY_DOCS, QUARTER_KEYS, QUARTER_PAGES
from urbanpulse.sources import quarter_pages, responses

RUN1 = dt.datetime(2026, 7, 1, 10, 0)
RUN2 = dt.datetime(2026, 7, 1, 10, 30)


def doc(citydata: dict) -> str:
    body = {"CITYDATA": {"AREA_NM": "test area", **citydata}, "RESULT": {"CODE": "INFO-000"}}
    return json.dumps(body, ensure_ascii=False)


def docs_df(spark, rows):
    """(doc_id, area, status, body, fetched_at)."""
    return spark.createDataFrame(rows, CITY_DOCS)


def snapshots_of(spark, bodies, created=RUN1):
    rows = [(i, f"area {i % 3}", 200, b, created) for i, b in enumerate(bodies)]
    return responses.accepted_snapshots(docs_df(spark, rows))


def test_validation_and_triage(spark):
    pages = spark.createDataFrame([], QUARTER_PAGES)
    docs = docs_df(spark, [
        (1, "a", 200, '{"x": 1}', RUN1),
        (2, "a", 200, '{"RESULT": {"CODE": "INFO-000"}, "CITYDATA": {"A": 1}}', RUN1),
        (3, "a", 200, '{"RESULT": {"CODE": "ERROR-500"}}', RUN1),
        (4, "a", 200, "<xml/>", RUN1),
        (5, "a", 500, "<html>down</html>", RUN2),
        (6, "a", 200, '{"CITYDATA": {"A": ', RUN2),
        (7, "a", 200, '{"CITYDATA": {}, "B": 2}', RUN2),
        (8, "a", 200, '{"N": {"RESULT": {"CODE": "X"}}}', RUN2),
    ])
    judged = {r.response_id: (r.status, r.reason, r.result_code)
              for r in responses.validate_responses(docs, pages).collect()}
    assert judged[1] == ("accepted", None, None)
    assert judged[2] == ("accepted", None, "INFO-000")
    assert judged[3] == ("rejected", "api_error", "ERROR-500")
    assert judged[4] == ("rejected", "invalid_json", None)
    assert judged[5][1] == "http_error"
    assert judged[8] == ("accepted", None, None)
    triage = {r.doc_id: (r.reason, r.evidence) for r in responses.triage_city_docs(docs).collect()}
    assert triage[5] == ("http_error", "<html>down</html>")
    assert triage[6][0] == "invalid_json"
    assert triage[7] == ("no_citydata", "CITYDATA, B")
    assert triage[2] == (None, None)
    gate = {r.fetched_at: r for r in responses.run_gate(docs).collect()}
    assert gate[RUN2].blocked and gate[RUN2].failed_count == 4 and gate[RUN2].failed_areas == ["a"]
    assert gate[RUN1].failed_count == 3
    assert responses.accepted_snapshots(docs).count() == 0


def road(links):
    return doc({"ROAD_TRAFFIC_STTS": {"ROAD_TRAFFIC_STTS": links}})


def park(cap, cnt="1"):
    return {"PRK_NM": "P", "PRK_CD": "1", "CPCTY": str(cap), "CUR_PRK_CNT": cnt, "CUR_PRK_TIME": "",
            "LAT": "37.5", "LNG": "127.0", "PAY_YN": "Y", "CUR_PRK_YN": "Y"}


def sales_row(code, amount):
    return {"STDR_YYQU_CD": "20253", "TRDAR_CD": code, "THSMON_SELNG_AMT": amount}


def weather_doc(time, precipitation="-", temp="20"):
    return doc({"WEATHER_STTS": [{"WEATHER_TIME": time, "TEMP": temp, "PRECIPITATION": precipitation}]})


def test_weather_lookback_precipitation_and_marks(spark):
    as_of = dt.datetime(2026, 7, 1, 12, 0)
    rows = [
        (1, "A", 200, weather_doc("2026-07-01 09:50", "1~4mm"), as_of - dt.timedelta(hours=2)),
        (2, "B", 200, weather_doc("2026-07-01 09:40", "1.5mm"), as_of - dt.timedelta(hours=2, seconds=1)),
        (3, "C", 200, weather_doc("2026-07-01 11:40", "-"), as_of),
    ]
    snaps = responses.accepted_snapshots(docs_df(spark, rows))
    stg = weather.stg_city_weather(snaps, as_of)
    assert sorted(r.area_name for r in stg.collect()) == ["A", "C"]
    current = {r.area_name: r.precipitation_mm for r in weather.int_city_weather(stg).collect()}
    assert current == {"A": Decimal("14.000000"), "C": None}

    cols = weather.FACT_COLUMNS
    base = {c: None for c in cols}
    stored = spark.createDataFrame(
        [tuple({**base, "area_name": "A", "weather_time": "2026-07-01 10:30", "snapshot_at": as_of}[c] for c in cols),
         tuple({**base, "area_name": "B", "weather_time": "2026-07-01 10:00", "snapshot_at": as_of}[c] for c in cols)],
        weather.schema_ddl(cols),
    )
    int_cols = weather.INT_COLUMNS
    int_base = {c: None for c in int_cols}
    new_int = spark.createDataFrame(
        [tuple({**int_base, "area_name": "B", "weather_time": "2026-07-01 10:20", "created_at": as_of}[c] for c in int_cols)],
        weather.schema_ddl(int_cols),
    )
    fact = {r.area_name: r.weather_time for r in weather.fact_city_weather(new_int, as_of, stored).collect()}
    assert fact == {"A": "2026-07-01 10:30", "B": "2026-07-01 10:00"}
    empty = stored.limit(0)
    assert weather.fact_city_weather(new_int, as_of, empty).count() == 0


def test_run_times():
    runs = weather.run_times(dt.datetime(2026, 6, 1, 0, 0), dt.datetime(2026, 6, 1, 1, 30))
    assert runs[0] == dt.datetime(2026, 6, 1, 0, 15) and runs[-1] == dt.datetime(2026, 6, 1, 1, 45)
    assert len(runs) == 4


def page(extract, start, end, rows, total, status=200, page_id=None):
    body = json.dumps({"VwsmTrdarSelngQq": {"list_total_count": total, "RESULT": {"CODE": "INFO-000"}, "row": rows}})
    return (page_id or start, extract, start, end, status, body, RUN1)


def test_quarter_pages_ranges_and_rounding(spark):
    pages = spark.createDataFrame([
        page(1, 1, 1000, [sales_row("1", 12.0)] * 1000, 2500, page_id=1),
        page(1, 1001, 2000, [], 2500, status=500, page_id=2),
        page(1, 2001, 2500, [sales_row("2", 2.5)] * 250 + [sales_row("3", -2.5), sales_row("4", "1.2E3")], 2500, page_id=3),
        page(1, 2001, 2500, [sales_row("9", 9.0)], 2500, page_id=4),
        (5, 2, 1, 1000, 200, '{"RESULT": {"CODE": "ERROR-336"}}', RUN1),
    ], QUARTER_PAGES)
    gaps = sorted((r.extract_id, r.start_index, r.end_index) for r in quarter_pages.missing_ranges(pages).collect())
    assert gaps == [(1, 1001, 2000), (2, None, None)]
    text = quarter.assemble(pages)
    assert text.columns == ["STDR_YYQU_CD", "TRDAR_CD", "THSMON_SELNG_AMT"]
    assert text.count() == 1252
    stg = {r.trdar_cd: r.thsmon_selng_amt for r in quarter.stg_market_quarter(text).distinct().collect()}
    assert stg == {1: 12, 2: 3, 3: -3, 4: 1200}


def test_quarter_fact_layout(spark):
    cols = {f"{p}_SELNG_{k}": "1" for p in ["THSMON", "MDWK", "WKEND"] for k in ("AMT", "CO")}
    cols.update({"THSMON_SELNG_AMT": "100", "MDWK_SELNG_AMT": "70", "WKEND_SELNG_AMT": "30"})
    full = {k: cols.get(k, "0") for k in QUARTER_KEYS}
    full.update({"STDR_YYQU_CD": "20253", "TRDAR_CD": "7"})
    text = spark.createDataFrame([tuple(full[k] for k in QUARTER_KEYS)], ", ".join(f"{k} string" for k in QUARTER_KEYS))
    int_df = quarter.int_market_quarter(quarter.stg_market_quarter(text))
    fact = quarter.fact_market_quarter(int_df)
    assert len(fact.columns) == 48 and "thsmon_selng_amt" not in fact.columns
    assert (fact.first().mdwk_selng_amt, fact.first().wkend_selng_amt) == (100, 30)
    fixed = quarter.fact_market_quarter(int_df, corrected=True)
    assert len(fixed.columns) == 49 and (fixed.first().thsmon_selng_amt, fixed.first().mdwk_selng_amt) == (100, 70)
    assert len(int_df.columns) == 53 and len(quarter.dim_market_quarter(int_df).columns) == 7


def test_blocked_runs_dropped_with_and_without_broadcast(spark):
    from urbanpulse.operators.joins import broadcast_if_small

    run3 = dt.datetime(2026, 7, 1, 11, 0)
    good = doc({"A": 1})
    docs = docs_df(spark, [
        (1, "a", 200, good, RUN1),
        (2, "b", 200, good, RUN1),
        (3, "a", 200, good, RUN2),
        (4, "b", 503, "busy", RUN2),
        (5, "a", 200, good, run3),
        (6, "a", 200, good, run3),
    ])
    triaged = docs.withColumn("_reason", responses.snapshot_reason(docs["http_status"], docs["body"]))
    blocked = responses.blocked_runs(triaged)
    runs = docs.select("fetched_at").distinct()
    assert broadcast_if_small(blocked, runs, max_rows=2) is blocked
    assert broadcast_if_small(blocked, runs, max_rows=3) is not blocked
    kept = {r.doc_id for r in responses.without_blocked_runs(docs, triaged).collect()}
    shuffled = {r.doc_id for r in triaged.join(blocked, "fetched_at", "left_anti").collect()}
    assert kept == shuffled == {1, 2, 5, 6}


def test_quarterly_load_keeps_the_row_order(spark, scratch_dir):
    pages = spark.createDataFrame([
        page(2, 1, 1000, [sales_row("5", 5)], 1, page_id=1),
        page(1, 1001, 2000, [sales_row("3", 3), sales_row("4", 4)], 1002, page_id=2),
        page(1, 1, 1000, [sales_row("1", 1), sales_row("2", 2)], 1002, page_id=3),
    ], QUARTER_PAGES)
    pages.repartition(3).write.parquet(f"{scratch_dir}/quarter_pages.parquet")
    loaded = quarter.load_market_quarter(spark, scratch_dir)
    assert loaded.columns == ["STDR_YYQU_CD", "TRDAR_CD", "THSMON_SELNG_AMT"]
    assert [r.TRDAR_CD for r in loaded.collect()] == ["1", "2", "3", "4", "5"]


def test_quarterly_load_without_a_good_page_keeps_the_old_table(spark, scratch_dir):
    path = f"{scratch_dir}/quarter_pages.parquet"
    spark.createDataFrame([page(1, 1, 1000, [sales_row("1", 1)], 1)], QUARTER_PAGES).write.parquet(path)
    quarter.load_market_quarter(spark, scratch_dir)
    spark.createDataFrame([page(1, 1, 1000, [], 1, status=500)], QUARTER_PAGES).write.mode("overwrite").parquet(path)
    with pytest.raises(quarter.NothingToLoad):
        quarter.load_market_quarter(spark, scratch_dir)
    assert Lake.for_source(spark, scratch_dir).read("raw", "market_quarter_info").count() == 1
