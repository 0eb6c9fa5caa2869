"""Hand-computed cases for the rain and air feeds: validation, upserts, picks and bands.

All rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import functools
import os
from decimal import Decimal

import pytest

from urbanpulse.lake import Lake
from urbanpulse.plans import air, audit, gauges, rain
from urbanpulse.schemas import AIR_READINGS, RAIN_READINGS
from urbanpulse.streaming import alerts, sensors

T0 = dt.datetime(2026, 7, 1, 10, 0)


def rain_rows(spark, rows):
    """(load_id, line_no, minutes after T0, rf_cd, gu_cd, rn_10m, data_clct_tm) tuples."""
    full = [
        (lid, line, T0 + dt.timedelta(minutes=m), cd, f"gauge {cd}", gu, f"district {gu}", amt, tm)
        for lid, line, m, cd, gu, amt, tm in rows
    ]
    return spark.createDataFrame(full, RAIN_READINGS)


def air_rows(spark, rows):
    """(load_id, line_no, minutes after T0, msrmt_dt, msrstn_nm, pm, fpm) tuples."""
    full = [
        (lid, line, T0 + dt.timedelta(minutes=m), day, stn, "0.0100", "0.0200", "0.30", pm, fpm, "0.0030")
        for lid, line, m, day, stn, pm, fpm in rows
    ]
    return spark.createDataFrame(full, AIR_READINGS)


def test_rain_validation_and_parsing(spark):
    raw = rain_rows(spark, [
        (1, 1, 0, "10", "3000", "-", "2025-01-05 03:00"),
        (1, 2, 0, "11", "3000", "1.5", "2025-1-5 3:07"),
        (1, 3, 0, "12", "3000", "1.5", "2025-01-05 03:07:09"),
        (1, 4, 0, "", "3000", "1.5", "2025-01-05 03:07"),
        (1, 5, 0, None, "3000", "1.5", "2025-01-05 03:07"),
        (1, 6, 0, "13", "", "0.125", "2025-02-30 03:07"),
        (1, 7, 0, "14", "", "-0.125", "2025-01-05 3:7"),
        (1, 8, 0, "15", None, "NaN", None),
    ])
    table = {r.rf_cd: r for r in rain.keyed_rain(raw).collect()}
    assert set(table) == {10, 11, 14}
    assert table[10].rn_10m is None
    assert table[11].data_clct_tm == dt.datetime(2025, 1, 5, 3, 7)
    assert table[14].rn_10m == Decimal("-0.13") and table[14].gu_cd is None
    reasons = {r.line_no: r.reason for r in audit.rejected_rows(air_rows(spark, []), raw).collect()}
    assert reasons == {3: "bad_time", 4: "empty_gauge", 5: "empty_gauge", 6: "bad_time", 8: "bad_time"}


def test_upsert_last_row_wins_and_keeps_first_load(spark, scratch_dir):
    lake = Lake(spark, scratch_dir)
    first = rain_rows(spark, [(1, 1, 0, "10", "3000", "1", "2025-01-05 03:00")])
    rain.upsert_rain(lake, first)
    later = rain_rows(spark, [
        (2, 1, 10, "10", "3000", "2", "2025-01-05 03:00"),
        (3, 1, 20, "10", "3010", None, "2025-01-05 03:00"),
    ])
    row = rain.upsert_rain(lake, later).collect()
    assert len(row) == 1
    assert row[0].rn_10m is None and row[0].gu_cd == 3010
    assert row[0].created_at == T0 and row[0].updated_at == T0 + dt.timedelta(minutes=20)
    # an empty batch changes nothing, and replaying a batch changes nothing
    rain.upsert_rain(lake, later.limit(0))
    again = rain.upsert_rain(lake, later).collect()
    assert again == row


def test_upsert_is_independent_of_batch_order(spark, scratch_dir):
    rows = [
        (load, line, load * 10, str(cd), "3000", str(load + cd), "2025-01-05 03:00")
        for load in range(1, 5)
        for line, cd in enumerate([10, 11, 12], start=1)
    ]
    whole = sorted(map(tuple, rain.keyed_rain(rain_rows(spark, rows)).collect()))
    lake = Lake(spark, scratch_dir)
    for load in (4, 2, 3, 1, 2):
        rain.upsert_rain(lake, rain_rows(spark, [r for r in rows if r[0] == load]))
    assert sorted(map(tuple, rain.rain_table(lake).collect())) == whole


def test_district_pick_and_levels(spark):
    raw = rain_rows(spark, [
        (1, 1, 0, "20", "3000", "7", "2025-01-05 03:00"),
        (1, 2, 0, "21", "3000", "", "2025-01-05 03:00"),
        (1, 3, 0, "22", "3000", "9", "2025-01-05 02:50"),
        (1, 4, 0, "30", "3010", "1", "2025-01-05 03:00"),
        (1, 5, 0, "31", "3010", "1", "2025-01-05 03:00"),
        (1, 6, 0, "40", "", "8", "2025-01-05 04:00"),
    ])
    stg = rain.stg_rainfall(rain.keyed_rain(raw))
    picked = {r.gu_cd: r for r in rain.int_rainfall(stg).collect()}
    assert set(picked) == {3000, 3010}
    assert picked[3000].rf_cd == 21 and picked[3000].rn_10m is None
    assert picked[3010].rf_cd == 30
    fixed = {r.gu_cd: r for r in rain.int_rainfall(stg, corrected=True).collect()}
    assert fixed[3000].rf_cd == 20
    fact = {r.gu_cd: r for r in rain.fact_rainfall(rain.int_rainfall(stg)).collect()}
    assert (fact[3000].rainfall_level, fact[3000].rainfall_level_kr) == ("none", "강우없음")


@pytest.mark.parametrize(
    "amount, level",
    [(None, "none"), ("0", "none"), ("1", "light"), ("1.01", "moderate"), ("5", "moderate"),
     ("5.01", "heavy"), ("-1", None), ("0.01", "light")],
)
def test_rain_levels(spark, amount, level):
    df = spark.createDataFrame([(amount,)], "a string").selectExpr("cast(a as decimal(6,2)) as rn_10m")
    assert rain.with_rain_levels(df).first().rainfall_level == level


def test_air_change_against_second_newest_day(spark):
    raw = air_rows(spark, [
        (1, 1, 0, "20260601", "A", "10", "5"),
        (1, 2, 0, "20260601", "B", "11", "5"),
        (2, 1, 0, "20260603", "A", "20", "6"),
        (2, 2, 0, "20260603", "C", "12", "7"),
        (3, 1, 0, "20260607", "A", "50", ""),
        (3, 2, 0, "20260607", "B", "13", "8"),
        (3, 3, 0, "", "D", "13", "8"),
    ])
    stg = air.stg_daily_air_quality(air.keyed_air(raw))
    rows = {r.msrstn_nm: r for r in air.int_air_quality(stg).collect()}
    assert set(rows) == {"A", "B"}
    assert rows["A"].pm10_diff == Decimal("30.00") and rows["A"].prev_measure_date == dt.date(2026, 6, 3)
    assert rows["A"].pm25_diff is None
    assert rows["B"].prev_measure_date is None and rows["B"].pm10_diff is None
    change = {(r.msrstn_nm, r.msrmt_date): r for r in air.daily_change(stg).collect()}
    assert change[("B", dt.date(2026, 6, 7))].prev_measure_date == dt.date(2026, 6, 1)
    latest = {r.msrstn_nm: r.msrmt_date for r in air.station_latest(air.daily_change(stg)).collect()}
    assert latest["C"] == dt.date(2026, 6, 3)


@pytest.mark.parametrize(
    "pm10, grade, fixed",
    [("30", "GOOD", "GOOD"), ("30.01", "NORMAL", "NORMAL"), ("80", "NORMAL", "NORMAL"),
     ("80.01", "BAD", "BAD"), ("150", "BAD", "BAD"), ("150.01", "VERY_BAD", "VERY_BAD"),
     (None, "VERY_BAD", None)],
)
def test_air_grades(spark, pm10, grade, fixed):
    df = spark.createDataFrame([(pm10, "15")], "pm10 string, pm25 string").selectExpr(
        "cast(pm10 as decimal(10,2)) as pm10", "cast(pm25 as decimal(10,2)) as pm25"
    )
    assert df.select(*air.grades(corrected=False)).first().pm10_grade == grade
    assert df.select(*air.grades(corrected=True)).first().pm10_grade == fixed


def test_declared_limits(spark):
    long_name = "관" * 51
    air_raw = air_rows(spark, [(1, 1, 0, "202606011", long_name, "123456789.5", "1")])
    rain_raw = rain_rows(spark, [(1, 1, 0, "99999999999", "3000", "12345.5", "2025-01-05 03:00")])
    found = {(r.feed, r.column_name) for r in audit.declared_limit_violations(air_raw, rain_raw).collect()}
    assert found == {("air", "msrmt_dt"), ("air", "msrstn_nm"), ("air", "pm"), ("rain", "rf_cd"), ("rain", "rn_10m")}


def test_corrections_audit(spark):
    raw = rain_rows(spark, [
        (1, 1, 0, "10", "3000", "1", "2025-01-05 03:00"),
        (2, 1, 10, "10", "3000", "", "2025-01-05 03:00"),
        (3, 1, 20, "10", "3000", "2", "2025-01-05 03:00"),
        (1, 2, 0, "11", "3000", "1", "2025-01-05 03:00"),
        (2, 2, 10, "11", "3000", "1.0", "2025-01-05 03:00"),
    ])
    rows = rain.corrections(raw).collect()
    assert len(rows) == 1
    assert (rows[0].rf_cd, rows[0].first_rn_10m, rows[0].final_rn_10m, rows[0].loads) == (10, Decimal("1.00"), Decimal("2.00"), 3)


def test_pruned_district_pick_equals_full_recompute(spark, scratch_dir):
    from urbanpulse.streaming.sensors import publish_rain_marts

    batches = [
        [(1, 1, 0, "10", "3000", "1", "2025-01-05 03:00"), (1, 2, 0, "11", "3010", "2", "2025-01-04 03:00"),
         (1, 3, 0, "12", "3000", "5", "2025-01-01 03:00")],
        # gauge 10's reading moves to district 3010; district 3000 keeps only an old day
        [(2, 1, 10, "10", "3010", "1", "2025-01-05 03:00")],
        # a late reading for a new district, on an old day
        [(3, 1, 20, "13", "3020", "4", "2024-12-30 03:00")],
    ]
    lake = Lake(spark, scratch_dir)
    seen = []
    for rows in batches:
        seen.extend(rows)
        days = rain.merge_rain_batch(lake, rain_rows(spark, rows))
        publish_rain_marts(lake, days)
        got = sorted(map(tuple, spark.read.parquet(lake.path("intermediate", "int_rainfall")).collect()))
        want = sorted(map(tuple, rain.int_rainfall(rain.stg_rainfall(rain.keyed_rain(rain_rows(spark, seen)))).collect()))
        assert got == want


def test_air_readings_with_unreadable_days_share_a_partition(spark, scratch_dir):
    lake = Lake(spark, scratch_dir)
    air.upsert_air(lake, air_rows(spark, [(1, n, 0, f"day {n}", "A", "10", "5") for n in range(50)]))
    table = air.upsert_air(lake, air_rows(spark, [
        (2, 1, 5, "day 7", "A", "11", "5"), (2, 2, 5, "20260601", "A", "12", "5"), (2, 3, 5, "20260230", "A", "13", "5"),
    ]))
    assert table.count() == 52
    assert table.where("msrmt_dt = 'day 7'").first().pm == Decimal("11.00")
    folders = [name for name in os.listdir(lake.path("raw", "daily_average_air_quality")) if name.startswith("day=")]
    assert len(folders) == 2
    stg, days = air.newest_air(lake)
    assert days == [dt.date(2026, 6, 1)] and stg.count() == 1


def test_gauges_against_their_neighbours(spark):
    hours = [("1", "0", "2", "4"), ("2", "0", "0", "0"), ("3", "6", "0", "0")]
    rows = [
        (int(hour), line, 0, gauge, "3000", amount, f"2025-01-05 0{hour}:10")
        for hour, *amounts in hours for line, (gauge, amount) in enumerate(zip(("10", "11", "12"), amounts), 1)
    ]
    rows += [(9, 1, 0, "20", "4000", "5", "2025-01-05 01:10"), (9, 2, 0, "10", "3000", "-1", "2025-01-05 01:20")]
    found = {r.rf_cd: r for r in gauges.fault_signs(rain.keyed_rain(rain_rows(spark, rows))).collect()}
    assert set(found) == {10, 11, 12}
    assert (found[10].hours, found[10].dry_alone, found[10].wet_alone) == (3, 1, 1)
    assert found[10].catch_ratio == pytest.approx(6 / 3) and found[11].catch_ratio == pytest.approx(2 / (2 + 3))


def alert_polls(spark) -> list:
    """Polls of one gauge: 14 mm in an hour, a late reading that lifts it to 16, then a correction back to dry."""
    return [
        rain_rows(spark, [(1, 1, 0, "10", "3000", "6", "2025-01-05 23:30"), (1, 2, 0, "10", "3000", "8", "2025-01-06 00:20"),
                          (1, 3, 0, "10", "3000", "0", "2025-01-06 00:29"), (1, 4, 0, "10", "3000", "-", "2025-01-06 00:30")]),
        rain_rows(spark, [(2, 1, 10, "10", "3000", "2", "2025-01-05 23:50"), (2, 1, 10, "10", "3000", "2", "2025-01-05 23:50")]),
        rain_rows(spark, [(3, 1, 20, "10", "3000", "0", "2025-01-06 00:20")]),
        rain_rows(spark, [(4, 1, 30, "10", "3000", "9", "2025-01-06 00:20")]),
    ]


@pytest.mark.parametrize("batches", [[[0], [1], [2], [3]], [[0, 1, 2, 3]], [[0], [1], [1], [2, 3]]])
def test_rain_alerts_stay_as_first_raised(spark, scratch_dir, batches):
    """The same alerts whichever polls share a batch, also when a batch is repeated after a stop."""
    lake, polls = Lake(spark, scratch_dir), alert_polls(spark)
    numbers = {tuple(b): n for n, b in enumerate(batches)}
    for batch in batches:
        rows = functools.reduce(lambda a, b: a.unionByName(b), [polls[n] for n in batch])
        alerts.apply_polls(lake, "made-up checkpoint", rows, numbers[tuple(batch)], 15)
    found = {(r.data_clct_tm, r.alerted_at, r.total_mm) for r in alerts.rain_alerts(lake, "made-up checkpoint").collect()}
    second = T0 + dt.timedelta(minutes=10)
    assert found == {
        (dt.datetime(2025, 1, 6, 0, 20), second, Decimal("16.00")), (dt.datetime(2025, 1, 6, 0, 29), second, Decimal("16.00")),
    }


def test_merged_rain_rows_are_counted_with_their_days(spark, scratch_dir, monkeypatch):
    """One scan gives the days of a batch and its rows; rejected rows count nowhere, repeated ones as often as they come."""
    dealt, deal = [], rain.dealt_by_key
    monkeypatch.setattr(rain, "dealt_by_key", lambda rows, keys, count: dealt.append(count) or deal(rows, keys, count))
    lake = Lake(spark, scratch_dir)
    first = rain_rows(spark, [(1, 1, 0, "10", "3000", "1", "2025-01-05 03:00"), (1, 1, 0, "10", "3000", "1", "2025-01-05 03:00"),
                              (1, 2, 0, "10", "3000", "2", "2025-01-06 03:00"), (1, 3, 0, None, "3000", "2", "2025-01-07 03:00"),
                              (1, 4, 0, "10", "3000", "2", None)])
    second = rain_rows(spark, [(2, 1, 10, "11", None, "-", "2025-01-06 03:00")])
    days = [sorted(rain.merge_rain_batch(lake, batch)) for batch in (first, second, first.where("line_no > 2"))]
    assert days == [[dt.date(2025, 1, 5), dt.date(2025, 1, 6)], [dt.date(2025, 1, 6)], []]
    assert dealt == [3, 2]
    assert {(r.rf_cd, r.data_clct_tm.day, r.rn_10m) for r in rain.rain_table(lake).collect()} == {
        (10, 5, Decimal("1.00")), (10, 6, Decimal("2.00")), (11, 6, None)}


def test_only_hours_with_enough_rain_are_searched_for_alerts(spark, scratch_dir, monkeypatch):
    """Dry hours are left out before readings are sorted and joined; the hour before a heavy one stays."""
    first = rain_rows(spark, [(1, 1, 0, "10", "3000", "8", "2025-01-05 09:50"), (1, 2, 0, "10", "3000", "1", "2025-01-05 07:10"),
                              (1, 3, 0, "11", "3000", "14", "2025-01-05 10:10"), (1, 4, 0, "12", "3000", None, "2025-01-05 10:10")])
    second = rain_rows(spark, [(2, 1, 10, "10", "3000", "7", "2025-01-05 10:40"), (2, 2, 10, "10", "3000", "-9", "2025-01-05 10:45"),
                               (2, 3, 10, "11", "3000", "0", "2025-01-05 10:20"), (2, 4, 10, "10", "3000", "0", "2025-01-05 12:00")])
    searched, changes = [], alerts.amount_changes

    def watched(typed, state):
        searched.append({(r.rf_cd, r.data_clct_tm.strftime("%H:%M")) for r in typed.select("rf_cd", "data_clct_tm").unionByName(
            state.select("rf_cd", "data_clct_tm")).collect()})
        return changes(typed, state)

    monkeypatch.setattr(alerts, "amount_changes", watched)
    lake = Lake(spark, scratch_dir)
    for number, batch in enumerate([first, second]):
        alerts.apply_polls(lake, "made-up checkpoint", batch, number, 15)
    assert searched == [set(), {(10, "09:50"), (10, "10:40"), (10, "10:45")}]
    found = {(r.rf_cd, r.data_clct_tm, r.total_mm) for r in alerts.rain_alerts(lake, "made-up checkpoint").collect()}
    assert found == {(10, dt.datetime(2025, 1, 5, 10, 40), Decimal("15.00")), (10, dt.datetime(2025, 1, 5, 10, 45), Decimal("15.00"))}


def test_streamed_rain_is_merged_from_its_files_without_keeping_the_batch(spark, scratch_dir, monkeypatch):
    rain_rows(spark, [(1, 1, 0, "7", "1", "0.5", "2026-07-01 10:00"), (2, 1, 10, "7", "1", "1.5", "2026-07-01 10:00")]).write.parquet(f"{scratch_dir}/in")
    kept, merge = [], rain.merge_rain_batch

    def watched(lake, batch):
        kept.append(batch.storageLevel.useMemory or batch.storageLevel.useDisk)
        return merge(lake, batch)

    monkeypatch.setattr(rain, "merge_rain_batch", watched)
    lake = Lake(spark, f"{scratch_dir}/lake")
    sensors.rain_upsert_stream(spark, f"{scratch_dir}/in", lake, f"{scratch_dir}/checkpoint").awaitTermination()
    assert kept == [False]
    assert [(r.rf_cd, r.rn_10m) for r in rain.rain_table(lake).collect()] == [(7, Decimal("1.50"))]
