"""Expected results in SQL for the rain queries, for checking the Spark plans.

Plain SQL over the landed table ``rain_readings`` (DuckDB dialect).  Each
constant is written straight from the rules the query follows, without the
Spark plan's shortcuts: the replay, for instance, rebuilds the keyed table
for every poll time by brute force.
"""

MINUTE_RE = r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2}) ([0-9]{1,2}):([0-9]{1,2})$"


def _part(i: int) -> str:
    return f"TRY_CAST(regexp_extract(data_clct_tm, '{MINUTE_RE}', {i}) AS INTEGER)"


VALID_RAIN_ROWS_SQL = f"""
SELECT load_id, line_no, loaded_at,
       CAST(rf_cd AS INTEGER) AS rf_cd, rf_nm,
       CAST(NULLIF(gu_cd, '') AS INTEGER) AS gu_cd, gu_nm,
       TRY_CAST(rn_10m AS DECIMAL(6,2)) AS rn_10m,
       minute AS data_clct_tm
FROM (
  SELECT *, try_strptime(printf('%04d-%02d-%02d %02d:%02d',
              {_part(1)}, {_part(2)}, {_part(3)}, {_part(4)}, {_part(5)}), '%Y-%m-%d %H:%M') AS minute
  FROM rain_readings
  WHERE rf_cd IS NOT NULL AND rf_cd <> '' AND regexp_matches(coalesce(data_clct_tm, ''), '{MINUTE_RE}')
)
WHERE minute IS NOT NULL
"""

KEYED_RAIN_TABLE_SQL = f"""
SELECT rf_cd, rf_nm, gu_cd, gu_nm, rn_10m, data_clct_tm, created_at, updated_at FROM (
  SELECT *, loaded_at AS updated_at,
         min(loaded_at) OVER (PARTITION BY rf_cd, data_clct_tm) AS created_at,
         row_number() OVER (PARTITION BY rf_cd, data_clct_tm
                            ORDER BY loaded_at DESC, load_id DESC, line_no DESC) AS pos
  FROM ({VALID_RAIN_ROWS_SQL})
) WHERE pos = 1
"""

STAGED_RAINFALL_SQL = f"""
SELECT * FROM ({KEYED_RAIN_TABLE_SQL}) WHERE rf_cd IS NOT NULL AND data_clct_tm IS NOT NULL
"""


def _district_pick(nulls: str) -> str:
    return f"""
SELECT rf_cd, rf_nm, gu_cd, gu_nm, rn_10m, data_clct_tm, updated_at FROM (
  SELECT *, row_number() OVER (PARTITION BY gu_cd
                               ORDER BY data_clct_tm DESC, rn_10m DESC NULLS {nulls}, rf_cd ASC) AS pick
  FROM ({STAGED_RAINFALL_SQL}) WHERE gu_cd IS NOT NULL
) WHERE pick = 1
"""


DISTRICT_RAINFALL_SQL = _district_pick("FIRST")

RAIN_LEVEL_SQL = """
CASE WHEN rn_10m IS NULL OR rn_10m = 0 THEN 'none'
     WHEN rn_10m > 0 AND rn_10m <= 1 THEN 'light'
     WHEN rn_10m > 1 AND rn_10m <= 5 THEN 'moderate'
     WHEN rn_10m > 5 THEN 'heavy' END"""
RAIN_LEVEL_KR_SQL = """
CASE WHEN rn_10m IS NULL OR rn_10m = 0 THEN '강우없음'
     WHEN rn_10m > 0 AND rn_10m <= 1 THEN '약한비'
     WHEN rn_10m > 1 AND rn_10m <= 5 THEN '보통비'
     WHEN rn_10m > 5 THEN '강한비' END"""

RAINFALL_FACT_SQL = f"""
SELECT rf_cd, gu_cd, rn_10m, data_clct_tm,
       {RAIN_LEVEL_SQL} AS rainfall_level, {RAIN_LEVEL_KR_SQL} AS rainfall_level_kr
FROM ({DISTRICT_RAINFALL_SQL})
"""

RAINFALL_FACT_CORRECTED_SQL = f"""
SELECT rf_cd, gu_cd, rn_10m, data_clct_tm,
       {RAIN_LEVEL_SQL} AS rainfall_level, {RAIN_LEVEL_KR_SQL} AS rainfall_level_kr
FROM ({_district_pick("LAST")})
"""

WINNING_GAUGES_SQL = f"""
SELECT DISTINCT rf_cd, rf_nm, gu_cd, gu_nm FROM ({DISTRICT_RAINFALL_SQL})
"""

RAINFALL_DISTRICT_MAP_SQL = f"""
SELECT w.rf_cd, w.rf_nm, w.gu_cd, w.gu_nm, w.rn_10m, w.data_clct_tm,
       {RAIN_LEVEL_SQL.replace('rn_10m', 'w.rn_10m')} AS rainfall_level, d.lat, d.lng
FROM ({DISTRICT_RAINFALL_SQL}) w LEFT JOIN district_locations d ON d.gu_nm = w.gu_nm
"""

GAUGE_LATEST_READING_SQL = f"""
SELECT rf_cd, rf_nm, gu_cd, gu_nm, rn_10m, data_clct_tm, updated_at FROM (
  SELECT *, row_number() OVER (PARTITION BY rf_cd ORDER BY data_clct_tm DESC) AS pos
  FROM ({KEYED_RAIN_TABLE_SQL})
) WHERE pos = 1
"""

RAIN_DISTRICT_DAILY_SQL = f"""
SELECT gu_cd, CAST(data_clct_tm AS DATE) AS day,
       count(*) AS readings, count(*) FILTER (WHERE rn_10m > 0) AS wet_readings,
       max(rn_10m) AS max_rn_10m, count(DISTINCT rf_cd) AS gauges
FROM ({STAGED_RAINFALL_SQL}) WHERE gu_cd IS NOT NULL
GROUP BY gu_cd, CAST(data_clct_tm AS DATE)
"""

RAIN_CORRECTIONS_SQL = f"""
WITH v AS ({VALID_RAIN_ROWS_SQL}),
ordered AS (
  SELECT *, row_number() OVER (PARTITION BY rf_cd, data_clct_tm ORDER BY loaded_at, load_id, line_no) AS first_pos,
            row_number() OVER (PARTITION BY rf_cd, data_clct_tm ORDER BY loaded_at DESC, load_id DESC, line_no DESC) AS last_pos
  FROM v
),
per_key AS (
  SELECT rf_cd, data_clct_tm,
         count(DISTINCT coalesce(CAST(rn_10m AS VARCHAR), '<null>')) AS n_values,
         count(DISTINCT load_id) AS loads,
         min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
  FROM v GROUP BY rf_cd, data_clct_tm
)
SELECT p.rf_cd, p.data_clct_tm, f.rn_10m AS first_rn_10m, l.rn_10m AS final_rn_10m,
       p.loads, p.first_loaded_at, p.last_loaded_at
FROM per_key p
JOIN ordered f ON f.rf_cd = p.rf_cd AND f.data_clct_tm = p.data_clct_tm AND f.first_pos = 1
JOIN ordered l ON l.rf_cd = p.rf_cd AND l.data_clct_tm = p.data_clct_tm AND l.last_pos = 1
WHERE p.n_values >= 2
"""

RAINFALL_LEVEL_REPLAY_SQL = f"""
WITH v AS ({VALID_RAIN_ROWS_SQL}),
polls AS (SELECT DISTINCT loaded_at AS as_of FROM rain_readings),
seen AS (SELECT p.as_of, v.* FROM polls p JOIN v ON v.loaded_at <= p.as_of),
keyed AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY as_of, rf_cd, data_clct_tm
                                 ORDER BY loaded_at DESC, load_id DESC, line_no DESC) AS pos
    FROM seen
  ) WHERE pos = 1 AND gu_cd IS NOT NULL
),
picked AS (
  SELECT *, row_number() OVER (PARTITION BY as_of, gu_cd
                               ORDER BY data_clct_tm DESC, rn_10m DESC NULLS FIRST, rf_cd ASC) AS pick
  FROM keyed
)
SELECT as_of, gu_cd, rf_cd, rn_10m, data_clct_tm,
       {RAIN_LEVEL_SQL} AS rainfall_level, {RAIN_LEVEL_KR_SQL} AS rainfall_level_kr
FROM picked WHERE pick = 1
"""

GAUGE_RAIN_DAILY_SQL = f"""
SELECT rf_cd, CAST(data_clct_tm AS DATE) AS day, count(*) AS readings,
       count(*) FILTER (WHERE rn_10m > 0) AS wet_readings,
       coalesce(sum(rn_10m) FILTER (WHERE rn_10m > 0), 0) AS total_rn_10m,
       max(rn_10m) AS max_rn_10m
FROM ({STAGED_RAINFALL_SQL})
GROUP BY rf_cd, CAST(data_clct_tm AS DATE)
"""

GAUGE_RAIN_EVENTS_SQL = f"""
WITH wet AS (SELECT rf_cd, data_clct_tm AS t, rn_10m FROM ({KEYED_RAIN_TABLE_SQL}) WHERE rn_10m > 0),
marked AS (
  SELECT *, CASE WHEN t <= lag(t) OVER (PARTITION BY rf_cd ORDER BY t) + INTERVAL 6 HOUR THEN 0 ELSE 1 END AS starts
  FROM wet
),
numbered AS (SELECT *, sum(starts) OVER (PARTITION BY rf_cd ORDER BY t) AS event FROM marked)
SELECT rf_cd, min(t) AS started_at, max(t) AS ended_at, count(*) AS wet_readings, sum(rn_10m) AS total_mm,
       max(rn_10m) AS max_rn_10m, first(t ORDER BY rn_10m DESC, t) AS peak_at
FROM numbered GROUP BY rf_cd, event
"""

GAUGE_FAULT_CHECK_SQL = f"""
WITH hourly AS (
  SELECT rf_cd, gu_cd, date_trunc('hour', data_clct_tm) AS hour, avg(CAST(rn_10m AS DOUBLE)) AS amount
  FROM ({KEYED_RAIN_TABLE_SQL}) WHERE gu_cd IS NOT NULL AND rn_10m >= 0
  GROUP BY ALL
),
compared AS (
  SELECT g.rf_cd, g.gu_cd, g.hour, any_value(g.amount) AS amount,
         min(o.amount) AS driest, max(o.amount) AS wettest, avg(o.amount) AS neighbours
  FROM hourly g JOIN hourly o ON o.gu_cd = g.gu_cd AND o.hour = g.hour AND o.rf_cd <> g.rf_cd
  GROUP BY g.rf_cd, g.gu_cd, g.hour
)
SELECT rf_cd, gu_cd, count(*) AS hours,
       count(*) FILTER (WHERE amount = 0 AND driest > 0) AS dry_alone,
       count(*) FILTER (WHERE amount > 0 AND wettest = 0) AS wet_alone,
       sum(amount) / NULLIF(sum(neighbours), 0) AS catch_ratio
FROM compared
GROUP BY rf_cd, gu_cd
"""

RAIN_ALERTS_SQL = f"""
WITH delivered AS (
  SELECT rf_cd, data_clct_tm, loaded_at AS since, rn_10m FROM ({VALID_RAIN_ROWS_SQL})
  QUALIFY row_number() OVER (PARTITION BY rf_cd, data_clct_tm, loaded_at ORDER BY load_id DESC, line_no DESC) = 1
),
versions AS (
  SELECT *, lead(since) OVER (PARTITION BY rf_cd, data_clct_tm ORDER BY since) AS until FROM delivered
),
readings AS (SELECT rf_cd, data_clct_tm, min(since) AS first_at FROM versions GROUP BY ALL),
times AS (
  SELECT DISTINCT r.rf_cd, r.data_clct_tm, v.since AS poll
  FROM readings r JOIN versions v ON v.rf_cd = r.rf_cd AND v.data_clct_tm <= r.data_clct_tm
       AND v.data_clct_tm > r.data_clct_tm - INTERVAL 60 MINUTE AND v.since >= r.first_at
),
totals AS (
  SELECT t.rf_cd, t.data_clct_tm, t.poll, sum(v.rn_10m) FILTER (WHERE v.rn_10m > 0) AS total
  FROM times t JOIN versions v ON v.rf_cd = t.rf_cd AND v.data_clct_tm <= t.data_clct_tm
       AND v.data_clct_tm > t.data_clct_tm - INTERVAL 60 MINUTE AND v.since <= t.poll AND (v.until IS NULL OR v.until > t.poll)
  GROUP BY ALL
)
SELECT rf_cd, data_clct_tm, min(poll) AS alerted_at, CAST(arg_min(total, poll) AS DECIMAL(16,2)) AS total_mm
FROM totals WHERE total >= 15
GROUP BY ALL
"""
