"""Expected results in SQL for the quarterly sales queries (DuckDB dialect, over ``quarter_pages``)."""

from urbanpulse.schemas import QUARTER_KEYS, QUARTER_PREFIXES

CONTRIBUTING_PAGES_SQL = """
SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY extract_id, start_index ORDER BY page_id) AS pick
  FROM quarter_pages
  WHERE http_status = 200
    AND coalesce(try(json_type(body)) = 'OBJECT', false)
    AND NOT (list_contains(json_keys(body), 'RESULT')
             AND coalesce(json_extract_string(body, '$.RESULT.CODE'), '') <> 'INFO-000')
    AND json_extract(body, '$.VwsmTrdarSelngQq.row') IS NOT NULL
) WHERE pick = 1
"""

PAGE_ROWS_SQL = f"""
SELECT extract_id, start_index,
       unnest(CASE WHEN json_type(json_extract(body, '$.VwsmTrdarSelngQq.row')) = 'ARRAY'
                   THEN from_json(json_extract(body, '$.VwsmTrdarSelngQq.row'), '["json"]')
                   ELSE [json_extract(body, '$.VwsmTrdarSelngQq.row')] END) AS r
FROM ({CONTRIBUTING_PAGES_SQL})
"""

QUARTERLY_TEXT_SQL = f"""
SELECT {', '.join(f"json_extract_string(r, '$.{k}') AS {k}" for k in QUARTER_KEYS)}
FROM ({PAGE_ROWS_SQL})
"""


def _typed(key: str) -> str:
    low = key.lower()
    whole = f"round(TRY_CAST({key} AS DECIMAL(38,18)), 0)"
    if low in ("stdr_yyqu_cd", "trdar_cd") or low.endswith("_selng_co"):
        return f"CAST({whole} AS INTEGER) AS {low}"
    if low.endswith("_selng_amt"):
        return f"CAST({whole} AS BIGINT) AS {low}"
    return f"{key} AS {low}"


STAGED_MARKET_QUARTER_SQL = f"""
SELECT {', '.join(_typed(k) for k in QUARTER_KEYS)} FROM ({QUARTERLY_TEXT_SQL})
"""

INTERMEDIATE_MARKET_QUARTER_SQL = f"""
SELECT * EXCLUDE (trdar_se_cd, svc_induty_cd) FROM ({STAGED_MARKET_QUARTER_SQL})
"""

MARKET_QUARTER_DIMENSION_SQL = f"""
SELECT stdr_yyqu_cd, trdar_se_cd_nm, trdar_cd, trdar_cd_nm, svc_induty_cd_nm, thsmon_selng_co, thsmon_selng_amt
FROM ({INTERMEDIATE_MARKET_QUARTER_SQL})
"""

_AMOUNTS = ", ".join(f"{p.lower()}_selng_amt" for p in QUARTER_PREFIXES[2:])
_COUNTS = ", ".join(f"{p.lower()}_selng_co" for p in QUARTER_PREFIXES[1:])

MARKET_QUARTER_FACT_SQL = f"""
SELECT trdar_cd, thsmon_selng_co, thsmon_selng_amt AS mdwk_selng_amt, {_AMOUNTS}, {_COUNTS}
FROM ({INTERMEDIATE_MARKET_QUARTER_SQL})
"""

MARKET_QUARTER_FACT_CORRECTED_SQL = f"""
SELECT trdar_cd, thsmon_selng_co, thsmon_selng_amt, mdwk_selng_amt, {_AMOUNTS}, {_COUNTS}
FROM ({INTERMEDIATE_MARKET_QUARTER_SQL})
"""

QUARTER_TOP_AREAS_SQL = f"""
SELECT stdr_yyqu_cd, svc_induty_cd, CAST(rank_no AS INTEGER) AS rank_no, trdar_cd, total_amt FROM (
  SELECT *, row_number() OVER (PARTITION BY stdr_yyqu_cd, svc_induty_cd
                               ORDER BY total_amt DESC, trdar_cd ASC) AS rank_no
  FROM (
    SELECT stdr_yyqu_cd, svc_induty_cd, trdar_cd, CAST(sum(thsmon_selng_amt) AS BIGINT) AS total_amt
    FROM ({STAGED_MARKET_QUARTER_SQL}) GROUP BY stdr_yyqu_cd, svc_induty_cd, trdar_cd
  )
) WHERE rank_no <= 10
"""

QUARTER_CHANGE_SQL = f"""
WITH t AS (
  SELECT trdar_cd, svc_induty_cd, stdr_yyqu_cd,
         CAST(sum(thsmon_selng_amt) AS BIGINT) AS total_amt, CAST(sum(thsmon_selng_co) AS BIGINT) AS total_cnt
  FROM ({STAGED_MARKET_QUARTER_SQL}) GROUP BY trdar_cd, svc_induty_cd, stdr_yyqu_cd
)
SELECT c.trdar_cd, c.svc_induty_cd, c.stdr_yyqu_cd, c.total_amt, c.total_cnt, p.total_amt AS prev_amt,
       c.total_amt - p.total_amt AS amt_change
FROM t c LEFT JOIN t p
  ON p.trdar_cd = c.trdar_cd AND p.svc_induty_cd IS NOT DISTINCT FROM c.svc_induty_cd
 AND p.stdr_yyqu_cd = CASE WHEN c.stdr_yyqu_cd % 10 = 1 THEN (c.stdr_yyqu_cd // 10 - 1) * 10 + 4
                           ELSE c.stdr_yyqu_cd - 1 END
"""

QUARTER_MISSING_RANGES_SQL = f"""
WITH good AS ({CONTRIBUTING_PAGES_SQL}),
totals AS (
  SELECT extract_id, CAST(json_extract_string(arg_min(body, page_id), '$.VwsmTrdarSelngQq.list_total_count') AS DOUBLE)::BIGINT AS total
  FROM good GROUP BY extract_id
),
expected AS (
  SELECT extract_id, CAST(s AS INTEGER) AS start_index, CAST(least(s + 999, total) AS INTEGER) AS end_index
  FROM totals, range(1, total + 1, 1000) r(s)
)
SELECT e.extract_id, e.start_index, e.end_index FROM expected e
WHERE NOT EXISTS (SELECT 1 FROM good g WHERE g.extract_id = e.extract_id AND g.start_index = e.start_index)
UNION ALL
SELECT DISTINCT extract_id, CAST(NULL AS INTEGER), CAST(NULL AS INTEGER) FROM quarter_pages
WHERE extract_id NOT IN (SELECT extract_id FROM good)
"""

_BUCKETS = [
    (breakdown, bucket)
    for breakdown, buckets in [
        ("weekday", "mon tues wed thur fri sat sun"),
        ("hour", "tmzon_00_06 tmzon_06_11 tmzon_11_14 tmzon_14_17 tmzon_17_21 tmzon_21_24"),
        ("sex", "ml fml"),
        ("age", "agrde_10 agrde_20 agrde_30 agrde_40 agrde_50 agrde_60_above"),
    ]
    for bucket in buckets.split()
]
_BUCKET_ROWS = " UNION ALL ".join(
    f"SELECT stdr_yyqu_cd, svc_induty_cd, '{breakdown}' AS breakdown, '{b}' AS bucket, "
    f"CAST(coalesce(sum({b}_selng_amt), 0) AS BIGINT) AS sales_amt, CAST(coalesce(sum({b}_selng_co), 0) AS BIGINT) AS sales_cnt "
    f"FROM staged GROUP BY ALL"
    for breakdown, b in _BUCKETS
)

QUARTER_SALES_PROFILE_SQL = f"""
WITH staged AS MATERIALIZED ({STAGED_MARKET_QUARTER_SQL})
SELECT *, sales_amt / NULLIF(sum(sales_amt) OVER (PARTITION BY stdr_yyqu_cd, svc_induty_cd, breakdown), 0) AS amt_share
FROM ({_BUCKET_ROWS})
"""
