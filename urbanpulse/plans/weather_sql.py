"""Expected results in SQL for the weather queries (DuckDB dialect, over ``city_docs``)."""

from urbanpulse.plans.city_sql import ACCEPTED_SNAPSHOTS_SQL

NUMERIC = ["temp", "sensible_temp", "max_temp", "min_temp", "humidity", "wind_spd",
           "uv_index_lvl", "pm25", "pm10", "air_idx_mvl"]
ELEMENT_COLUMNS = [
    "weather_time", "temp", "sensible_temp", "max_temp", "min_temp", "humidity", "wind_dirct",
    "wind_spd", "precipitation", "precpt_type", "uv_index_lvl", "uv_index", "pm25_index", "pm25",
    "pm10_index", "pm10", "air_idx", "air_idx_mvl",
]


def _leaf(c: str) -> str:
    text = f"e->>'{c.upper()}'"
    return f"CAST({text} AS DECIMAL(18,6)) AS {c}" if c in NUMERIC else f"{text} AS {c}"


WEATHER_ELEMENTS_SQL = f"""
SELECT area_name, created_at, {', '.join(_leaf(c) for c in ELEMENT_COLUMNS)}
FROM (
  SELECT s.*, unnest(from_json(json_extract(s.data, '$.CITYDATA.WEATHER_STTS'), '["json"]')) AS e
  FROM ({ACCEPTED_SNAPSHOTS_SQL}) s
)
"""

STAGED_WEATHER_SQL = f"""
SELECT * FROM ({WEATHER_ELEMENTS_SQL})
WHERE created_at >= (SELECT max(created_at) FROM ({ACCEPTED_SNAPSHOTS_SQL})) - INTERVAL 2 HOUR
"""

PRECIPITATION_MM_SQL = (
    "TRY_CAST(NULLIF(regexp_replace(precipitation, '[^0-9.]', '', 'g'), '') AS DECIMAL(18,6))"
)
INT_COLUMNS = (
    ["area_name", "created_at"] + ELEMENT_COLUMNS[:9] + ["precipitation_mm"] + ELEMENT_COLUMNS[9:]
)
TIE_BREAK = [c for c in INT_COLUMNS if c not in ("area_name", "created_at", "weather_time")]
TIE_ORDER = ", ".join(f"{c} DESC NULLS LAST" for c in TIE_BREAK)


def _with_mm(source: str) -> str:
    return f"SELECT *, {PRECIPITATION_MM_SQL} AS precipitation_mm FROM ({source}) WHERE weather_time IS NOT NULL"


CURRENT_WEATHER_SQL = f"""
SELECT {', '.join(INT_COLUMNS)} FROM (
  SELECT *, row_number() OVER (PARTITION BY area_name
                               ORDER BY weather_time DESC, created_at DESC, {TIE_ORDER}) AS pos
  FROM ({_with_mm(STAGED_WEATHER_SQL)})
) WHERE pos = 1
"""

FACT_COLUMNS = [c for c in INT_COLUMNS if c != "created_at"]

WEATHER_FACT_SQL = f"""
SELECT {', '.join(FACT_COLUMNS)},
       (SELECT max(created_at) FROM ({ACCEPTED_SNAPSHOTS_SQL})) AS snapshot_at
FROM ({CURRENT_WEATHER_SQL})
"""

CITY_WEATHER_CORRECTED_SQL = f"""
SELECT {', '.join(INT_COLUMNS)} FROM (
  SELECT *, row_number() OVER (PARTITION BY area_name
                               ORDER BY try_strptime(weather_time, '%Y-%m-%d %H:%M') DESC, created_at DESC,
                                        {TIE_ORDER}) AS pos
  FROM ({_with_mm(WEATHER_ELEMENTS_SQL)})
  WHERE try_strptime(weather_time, '%Y-%m-%d %H:%M') IS NOT NULL
) WHERE pos = 1
"""

WEATHER_HISTORY_SQL = f"""
SELECT area_name, weather_time, created_at, temp, humidity, wind_dirct, wind_spd, precipitation,
       precipitation_mm, pm10, pm25
FROM (
  SELECT *, row_number() OVER (PARTITION BY area_name, weather_time ORDER BY created_at DESC, {TIE_ORDER}) AS pos
  FROM ({_with_mm(WEATHER_ELEMENTS_SQL)})
) WHERE pos = 1
"""

AREA_WEATHER_DAILY_SQL = f"""
SELECT area_name, CAST(try_strptime(weather_time, '%Y-%m-%d %H:%M') AS DATE) AS day,
       count(*) AS readings, min(temp) AS temp_min, max(temp) AS temp_max,
       max(humidity) AS humidity_max, max(precipitation_mm) AS precipitation_mm_max,
       count(*) FILTER (WHERE precipitation_mm > 0) AS wet_readings,
       max(pm10) AS pm10_max, max(pm25) AS pm25_max
FROM ({WEATHER_HISTORY_SQL})
WHERE try_strptime(weather_time, '%Y-%m-%d %H:%M') IS NOT NULL
GROUP BY 1, 2
"""

WEATHER_AREA_WIND_SQL = f"""
SELECT f.area_name, a.area_key, a.area_display_name, a.latitude, a.longitude, f.weather_time, f.temp,
       f.humidity, f.wind_dirct, w.wind_dirct_kr, w.wind_degree, f.wind_spd, f.precipitation_mm,
       f.snapshot_at
FROM ({WEATHER_FACT_SQL}) f
LEFT JOIN city_areas a ON a.area_name = f.area_name
LEFT JOIN wind_directions w ON w.wind_dirct = f.wind_dirct
"""
