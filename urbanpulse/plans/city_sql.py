"""Expected results in SQL for the city-snapshot queries (DuckDB dialect, over ``city_docs``)."""

SNAPSHOT_REASON_SQL = """
CASE WHEN http_status <> 200 THEN 'http_error'
     WHEN NOT coalesce(try(json_valid(body)), false) OR try(json_type(body)) <> 'OBJECT' THEN 'invalid_json'
     WHEN coalesce(try(json_type(body, '$.CITYDATA')), '') <> 'OBJECT'
          OR len(json_keys(body, '$.CITYDATA')) = 0 THEN 'no_citydata' END"""

TRIAGE_CITY_DOCS_SQL = f"""
SELECT doc_id, area_name, fetched_at, reason,
       CASE WHEN reason IN ('http_error', 'invalid_json') THEN substr(body, 1, 200)
            WHEN reason = 'no_citydata' THEN array_to_string(json_keys(body), ', ') END AS evidence
FROM (SELECT *, {SNAPSHOT_REASON_SQL} AS reason FROM city_docs)
"""

CITY_RUN_GATE_SQL = f"""
SELECT fetched_at, count(*) AS doc_count, count(reason) AS failed_count, count(reason) > 0 AS blocked,
       coalesce(list_sort(list_distinct(list(area_name) FILTER (WHERE reason IS NOT NULL))), []) AS failed_areas
FROM ({TRIAGE_CITY_DOCS_SQL})
GROUP BY fetched_at
"""


def _validated(table: str, source: str, id_col: str) -> str:
    code = "json_extract_string(body, '$.RESULT.CODE')"
    is_object = "coalesce(try(json_type(body)) = 'OBJECT', false)"
    return f"""
SELECT '{source}' AS source, {id_col} AS response_id,
       CASE WHEN reason IS NULL THEN 'accepted' ELSE 'rejected' END AS status, reason,
       CASE WHEN {is_object} THEN {code} END AS result_code
FROM (
  SELECT *, CASE WHEN http_status <> 200 THEN 'http_error'
                 WHEN NOT coalesce(try(json_valid(body)), false) THEN 'invalid_json'
                 WHEN {is_object} AND list_contains(json_keys(body), 'RESULT')
                      AND ({code} IS NULL OR {code} <> 'INFO-000') THEN 'api_error' END AS reason
  FROM {table}
)"""


VALIDATE_RESPONSES_SQL = (
    _validated("city_docs", "city", "doc_id")
    + "\nUNION ALL\n"
    + _validated("quarter_pages", "quarter", "page_id")
)

ACCEPTED_SNAPSHOTS_SQL = f"""
SELECT area_name, body AS data, fetched_at AS created_at FROM city_docs
WHERE fetched_at NOT IN (
  SELECT fetched_at FROM ({TRIAGE_CITY_DOCS_SQL}) WHERE reason IS NOT NULL
)
"""


def _elements(path: str) -> str:
    return f"""
SELECT s.*, unnest(from_json(json_extract(s.data, '{path}'), '["json"]')) AS e
FROM ({ACCEPTED_SNAPSHOTS_SQL}) s
"""


ROAD_LINKS_SQL = f"""
SELECT created_at,
       e->>'LINK_ID' AS link_id, e->>'ROAD_NM' AS road_name,
       e->>'START_ND_CD' AS start_nd_cd, e->>'START_ND_NM' AS start_nd_name,
       e->>'END_ND_CD' AS end_nd_cd, e->>'END_ND_NM' AS end_nd_name,
       CAST(NULLIF(e->>'DIST', '') AS DECIMAL(18,6)) AS distance_m,
       CAST(NULLIF(e->>'SPD', '') AS DECIMAL(18,6)) AS speed_kmh,
       e->>'IDX' AS congestion_status, e->>'XYLIST' AS xylist_raw
FROM ({_elements('$.CITYDATA.ROAD_TRAFFIC_STTS.ROAD_TRAFFIC_STTS')})
"""

STAGED_ROADS_SQL = f"""
SELECT link_id, road_name, start_nd_cd, start_nd_name, end_nd_cd, end_nd_name,
       distance_m, speed_kmh, congestion_status, xylist_raw
FROM ({ROAD_LINKS_SQL})
"""

GRADED_ROADS_SQL = f"""
SELECT link_id, road_name, start_nd_cd, start_nd_name, end_nd_cd, end_nd_name,
       distance_m, speed_kmh, congestion_status,
       CASE WHEN speed_kmh >= 40 THEN 'SMOOTH' WHEN speed_kmh >= 20 THEN 'NORMAL' ELSE 'CONGESTED' END
         AS traffic_flow_status,
       CASE WHEN speed_kmh >= 40 THEN 1 WHEN speed_kmh >= 20 THEN 2 ELSE 3 END AS congestion_score,
       xylist_raw
FROM ({ROAD_LINKS_SQL}) WHERE speed_kmh IS NOT NULL
"""


def _congestion(group: str, source: str) -> str:
    return f"""
SELECT {group}, max(score) AS congestion_score, min(speed_kmh) AS min_speed_kmh,
       CASE max(score) WHEN 3 THEN 'CONGESTED' WHEN 2 THEN 'NORMAL' WHEN 1 THEN 'SMOOTH' END
         AS traffic_flow_status,
       count(*) FILTER (WHERE score = 3) AS congested_link_cnt, count(*) AS total_link_cnt
FROM (
  SELECT *, CASE WHEN speed_kmh >= 40 THEN 1 WHEN speed_kmh >= 20 THEN 2 ELSE 3 END AS score
  FROM ({source}) WHERE speed_kmh IS NOT NULL
)
GROUP BY {group}
"""


ROAD_CONGESTION_SQL = _congestion("road_name", ROAD_LINKS_SQL)
ROAD_CONGESTION_DAILY_SQL = _congestion(
    "day, road_name", f"SELECT *, CAST(created_at AS DATE) AS day FROM ({ROAD_LINKS_SQL})"
)
ROAD_CONGESTION_HOURLY_SQL = _congestion(
    "hour, road_name", f"SELECT *, hour(created_at) AS hour FROM ({ROAD_LINKS_SQL})"
)

DISTINCT_LINKS_EXACT_SQL = f"""
SELECT road_name, CAST(count(DISTINCT link_id) AS DOUBLE) AS distinct_links, count(*) AS observations
FROM ({STAGED_ROADS_SQL}) WHERE link_id IS NOT NULL GROUP BY road_name
"""

PARKING_OBSERVATIONS_SQL = f"""
SELECT created_at,
       e->>'PRK_NM' AS parking_name, e->>'PRK_CD' AS parking_code,
       CAST(NULLIF(e->>'CUR_PRK_CNT', '') AS INTEGER) AS available_spaces,
       CAST(e->>'CPCTY' AS INTEGER) AS total_capacity,
       CAST(e->>'LAT' AS DECIMAL(18,12)) AS lat, CAST(e->>'LNG' AS DECIMAL(18,12)) AS lng,
       strptime(NULLIF(e->>'CUR_PRK_TIME', ''), '%Y-%m-%d %H:%M:%S') AS observed_at,
       e->>'CUR_PRK_YN' AS real_time_available, e->>'PAY_YN' AS pay_yn
FROM ({_elements('$.CITYDATA.PRK_STTS')})
"""

STAGED_PARKING_SQL = f"""
SELECT parking_name, parking_code, available_spaces, total_capacity, lat, lng, observed_at,
       real_time_available, pay_yn
FROM ({PARKING_OBSERVATIONS_SQL})
"""

SIZE_SQL = "CASE WHEN {c} >= 300 THEN 'XL' WHEN {c} >= 150 THEN 'L' WHEN {c} >= 50 THEN 'M' ELSE 'S' END"
MARKER_SQL = "CASE WHEN {c} >= 300 THEN 30 WHEN {c} >= 150 THEN 24 WHEN {c} >= 50 THEN 16 ELSE 10 END"

MAPPABLE_PARKING_SQL = f"""
SELECT parking_name, parking_code, total_capacity, lat, lng, pay_yn, real_time_available, observed_at,
       {SIZE_SQL.format(c='total_capacity')} AS capacity_size,
       {MARKER_SQL.format(c='total_capacity')} AS marker_size
FROM ({STAGED_PARKING_SQL})
WHERE total_capacity > 0 AND lat IS NOT NULL AND lng IS NOT NULL
"""

PARKING_MAP_SQL = f"""
SELECT parking_name, parking_code, max(total_capacity) AS total_capacity, max(lat) AS lat, max(lng) AS lng,
       max(pay_yn) AS pay_yn, max(real_time_available) AS real_time_available,
       max(observed_at) AS observed_at, max(capacity_size) AS capacity_size, max(marker_size) AS marker_size
FROM ({MAPPABLE_PARKING_SQL})
GROUP BY parking_name, parking_code
"""

PARKING_MAP_CORRECTED_SQL = f"""
SELECT parking_name, parking_code, total_capacity, lat, lng, pay_yn, real_time_available, observed_at,
       {SIZE_SQL.format(c='total_capacity')} AS capacity_size,
       {MARKER_SQL.format(c='total_capacity')} AS marker_size
FROM (
  SELECT parking_name, parking_code, max(total_capacity) AS total_capacity, max(lat) AS lat, max(lng) AS lng,
         max(pay_yn) AS pay_yn, max(real_time_available) AS real_time_available,
         max(observed_at) AS observed_at
  FROM ({MAPPABLE_PARKING_SQL})
  GROUP BY parking_name, parking_code
)
"""

PARKING_LATEST_READING_SQL = f"""
SELECT parking_name, parking_code, available_spaces, total_capacity, observed_at, loaded_at FROM (
  SELECT *, created_at AS loaded_at,
         row_number() OVER (PARTITION BY parking_name, parking_code
                            ORDER BY observed_at DESC, created_at DESC, available_spaces DESC) AS pos
  FROM ({PARKING_OBSERVATIONS_SQL})
  WHERE observed_at IS NOT NULL AND available_spaces IS NOT NULL
) WHERE pos = 1
"""


def _people(corrected: bool) -> str:
    def f(key: str) -> str:
        return f"json_extract_string(data, '$.CITYDATA.LIVE_CMRCL_STTS.{key}')"

    female, male = ("CMRCL_FEMALE_RATE", "CMRCL_MALE_RATE") if corrected else ("CMRCL_MALE_RATE", "CMRCL_FEMALE_RATE")
    corporate = f"CAST({f('CMRCL_CORPORATION_RATE')} AS DOUBLE)" if corrected else f("CMRCL_CORPORATION_RATE")
    ages = ", ".join(f"CAST({f(f'CMRCL_{b}_RATE')} AS DOUBLE) AS age_{b}_rate" for b in (10, 20, 30, 40, 50, 60))
    return f"""
SELECT area_name, {f('AREA_CMRCL_LVL')} AS commerce_lvl,
       CAST({f(female)} AS DOUBLE) AS female_rate, CAST({f(male)} AS DOUBLE) AS male_rate,
       {ages},
       CAST({f('CMRCL_PERSONAL_RATE')} AS DOUBLE) AS personal_rate,
       {corporate} AS corporation_rate,
       strptime({f('CMRCL_TIME')}, '%Y%m%d %H%M') AS commerce_time,
       created_at AS loaded_at
FROM ({ACCEPTED_SNAPSHOTS_SQL})
"""


MARKET_PEOPLE_SQL = _people(False)
MARKET_PEOPLE_CORRECTED_SQL = _people(True)

COMMERCE_LEVEL_HOURLY_SQL = f"""
SELECT area_name, hour(commerce_time) AS hour, commerce_lvl, count(*) AS readings
FROM (
  SELECT *, row_number() OVER (PARTITION BY area_name, commerce_time
                               ORDER BY loaded_at DESC, commerce_lvl DESC) AS pos
  FROM ({MARKET_PEOPLE_SQL})
  WHERE commerce_time IS NOT NULL AND commerce_lvl IS NOT NULL
) WHERE pos = 1
GROUP BY 1, 2, 3
"""

MARKET_STORE_SQL = f"""
SELECT area_name, e->>'RSB_LRG_CTGR' AS major_category, e->>'RSB_MID_CTGR' AS medium_category,
       e->>'RSB_PAYMENT_LVL' AS busyness,
       CAST(e->>'RSB_SH_PAYMENT_CNT' AS INTEGER) AS payment_count,
       CAST(e->>'RSB_SH_PAYMENT_AMT_MIN' AS INTEGER) AS payment_min,
       CAST(e->>'RSB_SH_PAYMENT_AMT_MAX' AS INTEGER) AS payment_max,
       CAST(e->>'RSB_MCT_CNT' AS INTEGER) AS merchant_count,
       created_at AS loaded_at
FROM ({_elements('$.CITYDATA.LIVE_CMRCL_STTS.CMRCL_RSB')})
"""

STORE_CATEGORY_LATEST_SQL = f"""
SELECT area_name, major_category, medium_category, busyness, payment_count, payment_min, payment_max,
       merchant_count, loaded_at
FROM (
  SELECT *, row_number() OVER (PARTITION BY area_name, major_category, medium_category
                               ORDER BY loaded_at DESC, payment_count DESC, payment_max DESC) AS pos
  FROM ({MARKET_STORE_SQL})
  WHERE major_category IS NOT NULL AND medium_category IS NOT NULL
) WHERE pos = 1
"""

AREA_STATUS_BOARD_SQL = f"""
WITH accepted AS (
  SELECT * FROM city_docs
  WHERE fetched_at NOT IN (SELECT fetched_at FROM ({TRIAGE_CITY_DOCS_SQL}) WHERE reason IS NOT NULL)
),
latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY area_name ORDER BY fetched_at DESC, doc_id DESC) AS pos
    FROM accepted
  ) WHERE pos = 1
),
links AS (
  SELECT doc_id,
         count(*) FILTER (WHERE NULLIF(e->>'SPD', '') IS NOT NULL) AS road_links,
         count(*) FILTER (WHERE NULLIF(e->>'SPD', '') IS NOT NULL
                          AND TRY_CAST(e->>'SPD' AS DECIMAL(18,6)) < 20) AS congested_links
  FROM (SELECT doc_id, unnest(from_json(json_extract(body, '$.CITYDATA.ROAD_TRAFFIC_STTS.ROAD_TRAFFIC_STTS'), '["json"]')) AS e FROM latest)
  GROUP BY doc_id
),
board AS (
  SELECT l.area_name, l.fetched_at AS snapshot_at,
         json_extract_string(l.body, '$.CITYDATA.WEATHER_STTS[0].WEATHER_TIME') AS weather_time,
         CAST(json_extract_string(l.body, '$.CITYDATA.WEATHER_STTS[0].TEMP') AS DECIMAL(18,6)) AS temp,
         CAST(coalesce(k.road_links, 0) AS INTEGER) AS road_links,
         CAST(coalesce(k.congested_links, 0) AS INTEGER) AS congested_links,
         CAST(coalesce(json_array_length(l.body, '$.CITYDATA.PRK_STTS'), 0) AS INTEGER) AS parking_lots,
         json_extract_string(l.body, '$.CITYDATA.LIVE_CMRCL_STTS.AREA_CMRCL_LVL') AS commerce_lvl
  FROM latest l LEFT JOIN links k ON k.doc_id = l.doc_id
)
SELECT a.area_name, b.snapshot_at, b.weather_time, b.temp, b.road_links, b.congested_links,
       b.parking_lots, b.commerce_lvl
FROM city_areas a LEFT JOIN board b ON b.area_name = a.area_name
WHERE a.is_active
"""

PARKING_OCCUPANCY_DAILY_SQL = f"""
SELECT parking_name, parking_code, CAST(created_at AS DATE) AS day, count(*) AS readings,
       max(total_capacity) AS capacity, min(available_spaces) AS min_available,
       max(available_spaces) AS max_available,
       max(total_capacity) - min(available_spaces) AS peak_occupied
FROM ({PARKING_OBSERVATIONS_SQL})
WHERE available_spaces IS NOT NULL
GROUP BY parking_name, parking_code, CAST(created_at AS DATE)
"""

ROAD_LINK_DELAY_SQL = f"""
WITH kept AS (SELECT * FROM ({ROAD_LINKS_SQL}) WHERE link_id IS NOT NULL AND speed_kmh > 0),
observed AS (SELECT link_id, created_at, min(speed_kmh) AS speed FROM kept GROUP BY ALL),
links AS (
  SELECT link_id, min(road_name) AS road_name, max(distance_m) AS length_m FROM kept GROUP BY link_id
),
free AS (
  SELECT link_id, count(*) AS observations, list_sort(list(speed))[CAST((85 * count(*) + 99) // 100 AS INTEGER)] AS free_flow_kmh
  FROM observed GROUP BY link_id
)
SELECT link_id, road_name, length_m, observations, free_flow_kmh,
       avg(CASE WHEN length_m IS NULL THEN NULL WHEN speed > free_flow_kmh THEN 0
                ELSE 3.6 * CAST(length_m AS DOUBLE) * (1 / CAST(speed AS DOUBLE) - 1 / CAST(free_flow_kmh AS DOUBLE)) END) AS mean_delay_s
FROM observed JOIN links USING (link_id) JOIN free USING (link_id)
GROUP BY ALL
"""

STORE_PAYMENTS_IN_RAIN_SQL = f"""
WITH newest AS (
  SELECT area_name, body, json_extract(body, '$.CITYDATA.WEATHER_STTS[0]') AS w FROM (
    SELECT *, row_number() OVER (PARTITION BY area_name, fetched_at ORDER BY doc_id DESC) AS pos FROM city_docs
    WHERE fetched_at NOT IN (SELECT fetched_at FROM ({TRIAGE_CITY_DOCS_SQL}) WHERE reason IS NOT NULL)
  ) WHERE pos = 1
),
rated AS (
  SELECT area_name, body,
         coalesce(TRY_CAST(NULLIF(regexp_replace(w->>'PRECIPITATION', '[^0-9.]', '', 'g'), '') AS DECIMAL(18,6)) > 0, false) AS wet
  FROM newest WHERE json_type(w) = 'OBJECT'
),
readings AS (
  SELECT area_name, wet, e->>'RSB_LRG_CTGR' AS major_category, e->>'RSB_MID_CTGR' AS medium_category,
         CAST(e->>'RSB_SH_PAYMENT_CNT' AS INTEGER) AS payment_count
  FROM (SELECT *, unnest(from_json(json_extract(body, '$.CITYDATA.LIVE_CMRCL_STTS.CMRCL_RSB'), '["json"]')) AS e FROM rated)
),
means AS (
  SELECT area_name, major_category, medium_category,
         count(*) FILTER (WHERE wet) AS wet_readings, count(*) FILTER (WHERE NOT wet) AS dry_readings,
         avg(payment_count) FILTER (WHERE wet) AS wet_mean, avg(payment_count) FILTER (WHERE NOT wet) AS dry_mean
  FROM readings
  WHERE major_category IS NOT NULL AND medium_category IS NOT NULL AND payment_count IS NOT NULL
  GROUP BY ALL
)
SELECT *, 100 * (wet_mean - dry_mean) / NULLIF(dry_mean, 0) AS change_pct FROM means
"""

PARKING_LOT_HISTORY_SQL = f"""
WITH states AS (
  SELECT parking_name, parking_code, created_at, total_capacity, lat, lng, pay_yn FROM (
    SELECT *, row_number() OVER (
             PARTITION BY parking_name, parking_code, created_at
             ORDER BY total_capacity DESC NULLS LAST, lat DESC NULLS LAST, lng DESC NULLS LAST, pay_yn DESC NULLS LAST) AS pos
    FROM ({PARKING_OBSERVATIONS_SQL}) WHERE parking_name IS NOT NULL AND parking_code IS NOT NULL
  ) WHERE pos = 1
),
runs AS (
  SELECT *, row_number() OVER (PARTITION BY parking_name, parking_code ORDER BY created_at)
          - row_number() OVER (PARTITION BY parking_name, parking_code, total_capacity, lat, lng, pay_yn ORDER BY created_at) AS run
  FROM states
)
SELECT parking_name, parking_code, min(created_at) AS valid_from,
       lead(min(created_at)) OVER (PARTITION BY parking_name, parking_code ORDER BY min(created_at)) AS valid_to,
       total_capacity, lat, lng, pay_yn, count(*) AS snapshots
FROM runs
GROUP BY parking_name, parking_code, total_capacity, lat, lng, pay_yn, run
"""
