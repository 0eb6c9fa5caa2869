"""Expected results in SQL for the air-quality queries (DuckDB dialect, over ``air_readings``)."""

KEYED_AIR_TABLE_SQL = """
SELECT msrmt_dt, msrstn_nm, ntdx, ozon, cbmx, pm, fpm, spdx, created_at, updated_at FROM (
  SELECT msrmt_dt, msrstn_nm,
         TRY_CAST(ntdx AS DECIMAL(10,4)) AS ntdx, TRY_CAST(ozon AS DECIMAL(10,4)) AS ozon,
         TRY_CAST(cbmx AS DECIMAL(10,2)) AS cbmx, TRY_CAST(pm AS DECIMAL(10,2)) AS pm,
         TRY_CAST(fpm AS DECIMAL(10,2)) AS fpm, TRY_CAST(spdx AS DECIMAL(10,4)) AS spdx,
         min(loaded_at) OVER (PARTITION BY msrmt_dt, msrstn_nm) AS created_at,
         loaded_at AS updated_at,
         row_number() OVER (PARTITION BY msrmt_dt, msrstn_nm
                            ORDER BY loaded_at DESC, load_id DESC, line_no DESC) AS pos
  FROM air_readings
  WHERE msrmt_dt IS NOT NULL AND msrmt_dt <> '' AND msrstn_nm IS NOT NULL AND msrstn_nm <> ''
) WHERE pos = 1
"""

STAGED_AIR_QUALITY_SQL = f"""
SELECT msrmt_dt, CAST(try_strptime(msrmt_dt, '%Y%m%d') AS DATE) AS msrmt_date, msrstn_nm,
       ntdx AS no2_ppm, ozon AS ozone_ppm, cbmx AS co_ppm, spdx AS so2_ppm, pm AS pm10, fpm AS pm25
FROM ({KEYED_AIR_TABLE_SQL})
WHERE msrmt_dt IS NOT NULL AND msrstn_nm IS NOT NULL
"""

AIR_QUALITY_CHANGE_SQL = f"""
WITH stg AS ({STAGED_AIR_QUALITY_SQL}),
days AS (SELECT DISTINCT msrmt_date FROM stg WHERE msrmt_date IS NOT NULL ORDER BY msrmt_date DESC LIMIT 2),
d1 AS (SELECT max(msrmt_date) AS d FROM days),
d0 AS (SELECT min(msrmt_date) AS d FROM days WHERE msrmt_date < (SELECT d FROM d1))
SELECT c.msrmt_date, c.msrstn_nm, c.no2_ppm, c.ozone_ppm, c.co_ppm, c.so2_ppm, c.pm10, c.pm25,
       p.msrmt_date AS prev_measure_date, p.pm10 AS prev_pm10, p.pm25 AS prev_pm25,
       CAST(c.pm10 - p.pm10 AS DECIMAL(11,2)) AS pm10_diff, CAST(c.pm25 - p.pm25 AS DECIMAL(11,2)) AS pm25_diff
FROM stg c
LEFT JOIN stg p ON p.msrstn_nm = c.msrstn_nm AND p.msrmt_date = (SELECT d FROM d0)
WHERE c.msrmt_date = (SELECT d FROM d1)
"""


def _grade(col: str, good: int, normal: int, bad: int, missing: str) -> str:
    return (
        f"CASE WHEN {col} IS NULL THEN {missing} WHEN {col} <= {good} THEN 'GOOD' "
        f"WHEN {col} <= {normal} THEN 'NORMAL' WHEN {col} <= {bad} THEN 'BAD' ELSE 'VERY_BAD' END"
    )


def _fact(missing: str) -> str:
    return f"""
SELECT msrmt_date, msrstn_nm, no2_ppm, ozone_ppm, co_ppm, so2_ppm, pm10, pm25,
       prev_measure_date, pm10_diff, pm25_diff,
       {_grade('pm10', 30, 80, 150, missing)} AS pm10_grade,
       {_grade('pm25', 15, 35, 75, missing)} AS pm25_grade
FROM ({AIR_QUALITY_CHANGE_SQL})
"""


AIR_QUALITY_FACT_SQL = _fact("'VERY_BAD'")
AIR_QUALITY_FACT_CORRECTED_SQL = _fact("NULL")

AIR_QUALITY_DAILY_CHANGE_SQL = f"""
SELECT msrstn_nm, msrmt_date, pm10, pm25,
       lag(msrmt_date) OVER w AS prev_measure_date,
       CAST(pm10 - lag(pm10) OVER w AS DECIMAL(11,2)) AS pm10_diff,
       CAST(pm25 - lag(pm25) OVER w AS DECIMAL(11,2)) AS pm25_diff,
       {_grade('pm10', 30, 80, 150, 'NULL')} AS pm10_grade,
       {_grade('pm25', 15, 35, 75, 'NULL')} AS pm25_grade
FROM ({STAGED_AIR_QUALITY_SQL})
WINDOW w AS (PARTITION BY msrstn_nm ORDER BY msrmt_date)
"""

AIR_STATION_LATEST_SQL = f"""
SELECT msrstn_nm, msrmt_date, pm10, pm25, prev_measure_date, pm10_diff, pm25_diff, pm10_grade, pm25_grade
FROM (
  SELECT *, row_number() OVER (PARTITION BY msrstn_nm ORDER BY msrmt_date DESC) AS pos
  FROM ({AIR_QUALITY_DAILY_CHANGE_SQL})
) WHERE pos = 1
"""


def _half_up_mean(col: str) -> str:
    cents = f"CAST(sum({col}) * 100 AS HUGEINT)"
    return f"CAST(floor((2 * {cents} + count({col})) / (2 * count({col}))) / 100 AS DECIMAL(10,2))"


STATION_POLLUTION_MONTHLY_SQL = f"""
SELECT msrstn_nm, CAST(date_trunc('month', msrmt_date) AS DATE) AS month, count(*) AS days,
       {_half_up_mean('pm10')} AS pm10_mean, max(pm10) AS pm10_max,
       {_half_up_mean('pm25')} AS pm25_mean, max(pm25) AS pm25_max,
       count(*) FILTER (WHERE pm10 > 80) AS pm10_high_days,
       count(*) FILTER (WHERE pm25 > 35) AS pm25_high_days
FROM ({STAGED_AIR_QUALITY_SQL}) WHERE msrmt_date IS NOT NULL
GROUP BY msrstn_nm, CAST(date_trunc('month', msrmt_date) AS DATE)
"""
