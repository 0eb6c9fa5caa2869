"""Expected result in SQL for the hourly panel (DuckDB dialect, over the landed tables)."""

from urbanpulse.plans.city_sql import TRIAGE_CITY_DOCS_SQL
from urbanpulse.plans.rain_sql import KEYED_RAIN_TABLE_SQL


def _elements(path: str) -> str:
    return f"""
SELECT area_name, hour, fetched_at, unnest(from_json(json_extract(body, '$.CITYDATA.{path}'), '["json"]')) AS e FROM docs"""


AREA_HOURLY_PANEL_SQL = f"""
WITH docs AS (
  SELECT area_name, body, fetched_at, date_trunc('hour', fetched_at) AS hour FROM (
    SELECT *, row_number() OVER (PARTITION BY area_name, fetched_at ORDER BY doc_id DESC) AS pos FROM city_docs
    WHERE fetched_at NOT IN (SELECT fetched_at FROM ({TRIAGE_CITY_DOCS_SQL}) WHERE reason IS NOT NULL)
  ) WHERE pos = 1
),
hours AS (SELECT area_name, hour, count(*) AS documents FROM docs GROUP BY ALL),
roads AS (
  SELECT area_name, hour, avg(CAST(NULLIF(e->>'SPD', '') AS DOUBLE)) AS mean_speed_kmh
  FROM ({_elements("ROAD_TRAFFIC_STTS.ROAD_TRAFFIC_STTS")}) GROUP BY ALL
),
lots AS (
  SELECT area_name, hour, sum(CAST(e->>'CUR_PRK_CNT' AS INTEGER)) / sum(CAST(e->>'CPCTY' AS INTEGER)) AS free_share
  FROM ({_elements("PRK_STTS")}) WHERE e->>'CUR_PRK_CNT' <> '' AND CAST(e->>'CPCTY' AS INTEGER) > 0 GROUP BY ALL
),
stores AS (
  SELECT area_name, hour, sum(n) / count(DISTINCT fetched_at) AS payments
  FROM (SELECT *, CAST(e->>'RSB_SH_PAYMENT_CNT' AS INTEGER) AS n FROM ({_elements("LIVE_CMRCL_STTS.CMRCL_RSB")}))
  WHERE n IS NOT NULL GROUP BY ALL
),
distances AS (
  SELECT area_name, gu_nm,
         pow(sin(radians(lat - latitude) / 2), 2)
         + cos(radians(latitude)) * cos(radians(lat)) * pow(sin(radians(lng - longitude) / 2), 2) AS apart
  FROM (SELECT * FROM city_areas QUALIFY row_number() OVER (PARTITION BY area_name ORDER BY area_key) = 1), district_locations
),
nearest AS (
  SELECT area_name, gu_nm FROM distances QUALIFY row_number() OVER (PARTITION BY area_name ORDER BY apart, gu_nm) = 1
),
rain AS (
  SELECT gu_nm, date_trunc('hour', data_clct_tm) AS hour, 6 * avg(CAST(rn_10m AS DOUBLE)) AS rain_mm
  FROM ({KEYED_RAIN_TABLE_SQL}) WHERE rn_10m >= 0 GROUP BY ALL
)
SELECT area_name, hour, documents, mean_speed_kmh, free_share, payments, gu_nm, rain_mm
FROM hours LEFT JOIN roads USING (area_name, hour) LEFT JOIN lots USING (area_name, hour)
LEFT JOIN stores USING (area_name, hour) LEFT JOIN nearest USING (area_name) LEFT JOIN rain USING (gu_nm, hour)
"""
