"""Expected results in SQL for the audit, seed and archive queries (DuckDB dialect)."""

from urbanpulse.plans.city_sql import ACCEPTED_SNAPSHOTS_SQL, SNAPSHOT_REASON_SQL
from urbanpulse.plans.rain_sql import MINUTE_RE, _part

RAIN_BAD_TIME_SQL = f"""(NOT regexp_matches(coalesce(data_clct_tm, ''), '{MINUTE_RE}')
  OR try_strptime(printf('%04d-%02d-%02d %02d:%02d', {_part(1)}, {_part(2)}, {_part(3)}, {_part(4)}, {_part(5)}),
                  '%Y-%m-%d %H:%M') IS NULL)"""

AIR_REASON_SQL = """CASE WHEN msrmt_dt IS NULL OR msrmt_dt = '' THEN 'empty_day'
     WHEN msrstn_nm IS NULL OR msrstn_nm = '' THEN 'empty_station' END"""
RAIN_REASON_SQL = f"""CASE WHEN rf_cd IS NULL OR rf_cd = '' THEN 'empty_gauge'
     WHEN {RAIN_BAD_TIME_SQL} THEN 'bad_time' END"""

REJECTED_FEED_ROWS_SQL = f"""
SELECT DISTINCT * FROM (
  SELECT 'air' AS feed, load_id, line_no, {AIR_REASON_SQL} AS reason,
         coalesce(msrmt_dt, '') || '|' || coalesce(msrstn_nm, '') AS raw_key
  FROM air_readings
  UNION ALL
  SELECT 'rain' AS feed, load_id, line_no, {RAIN_REASON_SQL} AS reason,
         coalesce(rf_cd, '') || '|' || coalesce(data_clct_tm, '') AS raw_key
  FROM rain_readings
) WHERE reason IS NOT NULL
"""


def _overflow(col: str, precision: int, scale: int) -> str:
    return (f"(TRY_CAST({col} AS DECIMAL(38,18)) IS NOT NULL "
            f"AND TRY_CAST(TRY_CAST({col} AS DECIMAL(38,18)) AS DECIMAL({precision},{scale})) IS NULL)")


def _int32(col: str) -> str:
    whole = f"TRY_CAST({col} AS DECIMAL(38,0))"
    return (f"({col} IS NOT NULL AND {col} <> '' AND ({whole} IS NULL OR {whole} > 2147483647 "
            f"OR {whole} < -2147483648))")


_AIR_CHECKS = {
    "msrmt_dt": "length(msrmt_dt) > 8",
    "msrstn_nm": "length(msrstn_nm) > 50",
    "ntdx": _overflow("ntdx", 10, 4), "ozon": _overflow("ozon", 10, 4), "cbmx": _overflow("cbmx", 10, 2),
    "pm": _overflow("pm", 10, 2), "fpm": _overflow("fpm", 10, 2), "spdx": _overflow("spdx", 10, 4),
}
_RAIN_CHECKS = {
    "rf_nm": "length(rf_nm) > 50", "gu_nm": "length(gu_nm) > 20",
    "rn_10m": _overflow("rn_10m", 6, 2), "rf_cd": _int32("rf_cd"), "gu_cd": _int32("gu_cd"),
}

CHECK_DECLARED_LIMITS_SQL = "SELECT DISTINCT * FROM (\n" + "\nUNION ALL\n".join(
    [f"SELECT 'air' AS feed, load_id, line_no, '{c}' AS column_name, {c} AS value FROM air_readings "
     f"WHERE ({AIR_REASON_SQL}) IS NULL AND coalesce({cond}, false)" for c, cond in _AIR_CHECKS.items()]
    + [f"SELECT 'rain' AS feed, load_id, line_no, '{c}' AS column_name, {c} AS value FROM rain_readings "
       f"WHERE ({RAIN_REASON_SQL}) IS NULL AND coalesce({cond}, false)" for c, cond in _RAIN_CHECKS.items()]
) + "\n)"

SEED_CITY_AREAS_SQL = """
SELECT area_key, area_name, area_display_name, latitude, longitude, area_type, is_active, created_at FROM (
  SELECT *, row_number() OVER (PARTITION BY area_name ORDER BY area_key) AS pos FROM city_areas
) WHERE pos = 1
"""

ARCHIVE_LANDING_FILES_SQL = f"""
SELECT strftime(fetched_at, '%Y-%m-%d') || '/city_data/' || strftime(fetched_at, '%Y%m%d%H%M')
       || '-citydata-' || area_name || '.json' AS object_key,
       arg_max(body, doc_id) AS content
FROM (SELECT *, {SNAPSHOT_REASON_SQL} AS reason FROM city_docs)
WHERE reason IS NULL
GROUP BY 1
"""


def _missed(feed: str, loads: str, first: str, step: str, width: str, paused: str = "false") -> str:
    """Stretches of scheduled runs without a load, from a full calendar of runs."""
    return f"""
SELECT '{feed}' AS feed, min(run) AS first_run, max(run) AS last_run, count(*) AS missed_runs FROM (
  SELECT run, pos - row_number() OVER (ORDER BY run) AS stretch FROM (
    SELECT run, row_number() OVER (ORDER BY run) AS pos, delivered,
           min(CASE WHEN delivered THEN run END) OVER () AS first_ok, max(CASE WHEN delivered THEN run END) OVER () AS last_ok
    FROM (
      SELECT run, run IN (SELECT time_bucket(INTERVAL '{width}', loaded_at, TIMESTAMP '{first}') FROM ({loads})) AS delivered
      FROM range(TIMESTAMP '{first}', TIMESTAMP '2026-12-01', INTERVAL '{step}') r(run)
      WHERE NOT ({paused})
    )
  ) WHERE NOT delivered AND run BETWEEN first_ok AND last_ok
) GROUP BY stretch"""


MISSED_FEED_RUNS_SQL = "\nUNION ALL\n".join([
    _missed("rain", "SELECT loaded_at FROM rain_readings", "2026-01-01 00:00:00", "10 minutes", "10 minutes", "hour(run) = 21"),
    _missed("air", "SELECT loaded_at FROM air_readings", "2026-01-01 10:00:00", "1 day", "1 day"),
    _missed("city", f"SELECT created_at AS loaded_at FROM ({ACCEPTED_SNAPSHOTS_SQL})", "2026-01-01 00:00:00", "30 minutes", "30 minutes"),
])
