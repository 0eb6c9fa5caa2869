"""Landed tables that grow, and response texts that only look like JSON.

All rows and responses here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import tracemalloc

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from urbanpulse.lake import source_namespace
from urbanpulse.plans import air, audit, city, quarter
from urbanpulse.schemas import CITY_AREAS, CITY_DOCS, QUARTER_PAGES
from urbanpulse.sources import landing, quarter_pages, responses
from urbanpulse.sources.raw import read_landed

NOON = dt.datetime(2026, 7, 1, 12, 0)


def test_a_grown_landing_folder_is_read_in_full(spark, scratch_dir):
    rows = spark.createDataFrame([(1, "a", 200, "{}", NOON)], CITY_DOCS)
    table = os.path.join(scratch_dir, "city_docs.parquet")
    rows.write.parquet(table)
    assert read_landed(spark, scratch_dir, "city_docs").count() == 1
    pq.write_table(rows.toArrow(), os.path.join(table, "later.parquet"))
    assert read_landed(spark, scratch_dir, "city_docs").count() == 2


@pytest.mark.parametrize("body, is_json, is_object", [
    ('{"a": 1}', True, True), ('\n {"a": 1} ', True, True), ('{"a": 1, "a": 2}', True, True), ("[1, 2]", True, False), ("3", True, False),
    ('{"a": 1} trailing', False, False), ('{"a": 1}{"b": 2}', False, False), ('{"a": 1},{"b": 2}', False, False), ('{"a": ', False, False),
    ("<xml/>", False, False), ("", False, False), ('1, "y": 2', False, False),
])
def test_one_json_value(spark, body, is_json, is_object):
    text = F.col("body")
    row = spark.createDataFrame([(body,)], "body string").select(responses.is_json(text), responses.is_json_object(text)).first()
    assert tuple(row) == (is_json, is_object)


def test_page_that_starts_with_a_newline_counts_and_an_empty_extract_lacks_nothing(spark):
    row = '\n{"VwsmTrdarSelngQq": {"list_total_count": 0, "row": []}}'
    pages = spark.createDataFrame([(1, 1, 1, 1000, 200, row, NOON)], QUARTER_PAGES)
    assert quarter_pages.page_log(pages).first().reason is None
    assert quarter_pages.missing_ranges(pages).count() == 0


def test_board_of_an_area_without_weather(spark):
    body = '{"CITYDATA": {"AREA_NM": "a", "WEATHER_STTS": []}}'
    docs = spark.createDataFrame([(1, "a", 200, body, NOON)], CITY_DOCS)
    areas = spark.createDataFrame([(1, "a", "A", None, None, "park", True, NOON)], CITY_AREAS)
    row = city.status_board(docs, areas).first()
    assert (row.area_name, row.weather_time, row.temp) == ("a", None, None)


def test_archive_keys_keep_the_local_hour(spark):
    at = dt.datetime(2026, 3, 8, 2, 30)  # an hour that New York skips that day
    docs = spark.createDataFrame([(1, "a", 200, "{}", at)], CITY_DOCS)
    key = landing.archive_entries(docs).first().object_key
    assert key == "2026-03-08/city_data/202603080230-citydata-a.json"


def test_unreadable_days_are_no_previous_day(spark):
    rows = [("20260701", "s", 10), ("2026-x", "s", 99), ("20260702", "s", 13)]
    stg = spark.createDataFrame(rows, "msrmt_dt string, msrstn_nm string, pm10 int").select(
        "*", F.expr("try_to_date(msrmt_dt, 'yyyyMMdd')").alias("msrmt_date"), F.col("pm10").alias("pm25")
    )
    found = {r.msrmt_date.day: (r.prev_measure_date and r.prev_measure_date.day, r.pm10_diff) for r in air.daily_change(stg).collect()}
    assert found == {1: (None, None), 2: (1, 3)}


def test_numbers_wider_than_any_decimal_overflow(spark):
    values = spark.createDataFrame([("12345678901234567890123456",), ("12.5",), ("-",), ("NaN",), ("10000",)], "c string")
    assert [r[0] for r in values.select(audit.overflows_decimal(F.col("c"), 6, 2)).collect()] == [True, False, False, False, True]


def test_source_names_do_not_depend_on_the_working_directory(scratch_dir, monkeypatch):
    before = source_namespace("s3a://bucket/landing")
    monkeypatch.chdir(scratch_dir)
    assert source_namespace("s3a://bucket/landing") == before


def test_landing_files_that_repeat_a_key_are_read_and_others_fail(spark, scratch_dir):
    texts = {"a b.json": '{"a": 1,\n "a": 2.50, "b": [ {"c": 1, "c": null} ]}', "long.json": '[12345678901234567890.123456789, "é"]', "one.json": ' "text" '}
    entries = spark.createDataFrame(list(texts.items()), "object_key string, content string")
    landing.archive(entries, f"{scratch_dir}/good")
    back = {r.object_key: r.document for r in landing.read_landing(spark, f"{scratch_dir}/good").collect()}
    assert {key: json.loads(text) for key, text in back.items()} == {key: json.loads(text) for key, text in texts.items()}
    assert "12345678901234567890.123456789" in back["long.json"] and "\n" not in "".join(back.values())
    for number, text in enumerate(['{"a": 1, "a": 2} x', "<xml/>", '{"a": ']):
        landing.archive(spark.createDataFrame([("x.json", text)], entries.schema), f"{scratch_dir}/bad{number}")
        with pytest.raises(Exception, match="not JSON"):
            landing.read_landing(spark, f"{scratch_dir}/bad{number}").collect()


def test_archives_are_written_where_spark_reads(spark):
    assert landing.full_address(spark, "/some folder/x") == "file:/some folder/x"
    assert landing.full_address(spark, "file:///x") == "file:/x"


def test_quarterly_pages_that_repeat_a_key_contribute(spark):
    service = "VwsmTrdarSelngQq"
    bodies = [
        f'{{"{service}": {{"list_total_count": 4, "row": [{{"B": "x", "A": 1.0, "B": "last"}}, {{"A": null, "B": "b"}}]}}}}',
        f'{{"{service}": {{}}, "{service}": {{"row": {{"A": 2.5, "B": "lone"}}}}}}',
        f'{{"RESULT": {{"CODE": "INFO-000"}}, "RESULT": {{"CODE": "ERROR-500"}}, "{service}": {{"row": [{{"A": 9, "B": "no"}}]}}}}',
        f'{{"{service}": {{"row": [{{"A": 3, "B": "plain"}}]}}}}',
    ]
    pages = spark.createDataFrame([(k, 1, 1 + 1000 * k, 1000 * (k + 1), 200, body, NOON) for k, body in enumerate(bodies)], QUARTER_PAGES)
    assert {r.page_id: r.reason for r in quarter_pages.page_log(pages).collect()} == {0: None, 1: None, 2: "api_error", 3: None}
    rows = quarter.assemble(pages)
    assert rows.columns == ["B", "A"]
    assert [(r.B, r.A and float(r.A)) for r in rows.collect()] == [("last", 1.0), ("b", None), ("lone", 2.5), ("plain", 3.0)]
    assert {r.start_index for r in quarter_pages.missing_ranges(pages).collect()} == set()


def test_pages_of_one_file_are_parsed_in_several_tasks(spark, scratch_dir):
    body = '{"VwsmTrdarSelngQq": {"list_total_count": 40, "row": [{"STDR_YYQU_CD": "20261"}]}}'
    rows = [(n, 1, n * 1000 + 1, n * 1000 + 1000, 200, body, dt.datetime(2026, 7, 1)) for n in range(40)]
    path = f"{scratch_dir}/one-file-of-pages"
    spark.createDataFrame(rows, QUARTER_PAGES).coalesce(1).write.parquet(path)
    good = quarter_pages.contributing_pages(spark.read.parquet(path))
    assert good.count() == 40
    assert good.select(F.spark_partition_id()).distinct().count() > 1


def test_archiving_holds_one_response_at_a_time(scratch_dir):
    size, count = 1_000_000, 40
    batch = pa.record_batch({"object_key": [f"{n}.json" for n in range(count)], "content": ["x" * size] * count})
    tracemalloc.start()
    written = list(landing.write_files(scratch_dir, iter([batch])))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert [row["bytes"] for out in written for row in out.to_pylist()] == [size] * count
    assert peak < 5 * size
