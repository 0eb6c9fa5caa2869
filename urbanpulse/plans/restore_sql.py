"""Expected report of the restored sensor tables in SQL (DuckDB dialect, over the landed tables)."""

from urbanpulse.plans.air_sql import KEYED_AIR_TABLE_SQL
from urbanpulse.plans.rain_sql import KEYED_RAIN_TABLE_SQL


def _archived(table: str) -> str:
    """Rows of the last response of each minute, which replaced the others' files."""
    return f"""(SELECT * FROM {table} WHERE (loaded_at, load_id) IN (
      SELECT (max(loaded_at), arg_max(load_id, (loaded_at, load_id))) FROM {table} GROUP BY date_trunc('minute', loaded_at)))"""


def _report(feed: str, live: str, table: str, keys: str, day: str, values: list[str]) -> str:
    differs = " OR ".join(f"a.{name} IS DISTINCT FROM b.{name}" for name in values)
    return f"""
SELECT '{feed}' AS feed, {day} AS day, count(*) AS live_keys, count(b.updated_at) AS restored_keys,
       count(*) - count(b.updated_at) AS missing_keys,
       count(*) FILTER (WHERE b.updated_at IS NOT NULL AND ({differs})) AS changed_keys
FROM ({live}) a LEFT JOIN ({live.replace(f"FROM {table}", f"FROM {_archived(table)}")}) b USING ({keys})
GROUP BY ALL"""


RESTORED_SENSOR_TABLES_SQL = (
    _report("rain", KEYED_RAIN_TABLE_SQL, "rain_readings", "rf_cd, data_clct_tm", "strftime(data_clct_tm, '%Y%m%d')",
            ["rf_nm", "gu_cd", "gu_nm", "rn_10m"])
    + "\nUNION ALL\n"
    + _report("air", KEYED_AIR_TABLE_SQL, "air_readings", "msrmt_dt, msrstn_nm", "msrmt_dt",
              ["ntdx", "ozon", "cbmx", "pm", "fpm", "spdx"])
)
