"""Quarterly trade-area sales: the all-text extract table and its marts.

Flow: paged extracts -> all-text table whose columns are the first row's keys
(replaced as a whole, staged first) -> typed staging with lower-case names
and whole-number measures -> intermediate without the two code columns ->
dimension and fact tables.

The published fact keeps the column layout where the weekday amount column
holds the quarter's total and the total has no column of its own;
``corrected=True`` publishes both.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from urbanpulse.functions.parsing import round_to_integral
from urbanpulse.lake import Lake
from urbanpulse.operators.keyed import replace_table
from urbanpulse.operators.ranking import top_per_group
from urbanpulse.schemas import QUARTER_PREFIXES
from urbanpulse.sources import quarter_pages
from urbanpulse.sources.raw import read_landed
from urbanpulse.sources.records import json_records

INTEGER_CODES = {"stdr_yyqu_cd", "trdar_cd"}
DROPPED_CODES = ["trdar_se_cd", "svc_induty_cd"]
TOP_AREAS = 10
# Where a row stands in its extract; stored beside the text columns, since files keep no order.
ROW_PLACE = ["extract_id", "start_index", "pos"]


class NothingToLoad(RuntimeError):
    """No page of any extract contributed; the published table is left as it was."""


# ---------------------------------------------------------------- ingestion

def assemble(pages: DataFrame, ordered: bool = True, keep: Sequence[str] = (), judged: DataFrame | None = None) -> DataFrame:
    """The all-text quarterly table from the contributing pages.

    Columns are the first row's keys in its order, all text.  ``ordered``
    sorts rows by extract, range and position, the table's published order;
    models that do not depend on order skip the sort.  ``keep`` adds columns
    of ``ROW_PLACE`` in front; ``judged`` is the stored page log, if there is one.
    """
    good = quarter_pages.contributing_pages(pages, judged)
    table = json_records(
        good, "body", f"{quarter_pages.SERVICE}.row", ["extract_id", "start_index"],
        parsed="doc", ordered=ordered, keep=keep,
    )
    if table is None:
        raise NothingToLoad("no quarterly page contributed any row")
    return table


# ------------------------------------------------------------------- models

def stg_market_quarter(text: DataFrame) -> DataFrame:
    """Lower-case names; integer codes; amounts bigint and counts int, rounded half away from zero."""
    cols = []
    for name in text.columns:
        low = name.lower()
        if low in INTEGER_CODES:
            cols.append(round_to_integral(name, "int").alias(low))
        elif low.endswith("_selng_amt"):
            cols.append(round_to_integral(name, "bigint").alias(low))
        elif low.endswith("_selng_co"):
            cols.append(round_to_integral(name, "int").alias(low))
        else:
            cols.append(F.col(name).alias(low))
    return text.select(*cols)


def int_market_quarter(stg: DataFrame) -> DataFrame:
    return stg.drop(*DROPPED_CODES)


def dim_market_quarter(int_df: DataFrame) -> DataFrame:
    return int_df.select(
        "stdr_yyqu_cd", "trdar_se_cd_nm", "trdar_cd", "trdar_cd_nm", "svc_induty_cd_nm",
        "thsmon_selng_co", "thsmon_selng_amt",
    )


def fact_market_quarter(int_df: DataFrame, corrected: bool = False) -> DataFrame:
    """Sales by week part, weekday, hour band, sex and age band per trade-area row."""
    amount_prefixes = [p.lower() for p in QUARTER_PREFIXES[2:]]
    count_prefixes = [p.lower() for p in QUARTER_PREFIXES[1:]]
    if corrected:
        head = [F.col("thsmon_selng_amt"), F.col("mdwk_selng_amt")]
    else:
        head = [F.col("thsmon_selng_amt").alias("mdwk_selng_amt")]
    return int_df.select(
        "trdar_cd",
        "thsmon_selng_co",
        *head,
        *[f"{p}_selng_amt" for p in amount_prefixes],
        *[f"{p}_selng_co" for p in count_prefixes],
    )


def top_areas(stg: DataFrame, n: int = TOP_AREAS) -> DataFrame:
    """The ``n`` trade areas with the most sales per quarter and industry."""
    totals = stg.groupBy("stdr_yyqu_cd", "svc_induty_cd", "trdar_cd").agg(
        F.sum("thsmon_selng_amt").cast("bigint").alias("total_amt")
    )
    ranked = top_per_group(
        totals,
        ["stdr_yyqu_cd", "svc_induty_cd"],
        [F.col("total_amt").desc(), F.col("trdar_cd").asc()],
        n=n,
        rank_col="rank_no",
    )
    return ranked.select("stdr_yyqu_cd", "svc_induty_cd", "rank_no", "trdar_cd", "total_amt")


def preceding_quarter(code: F.Column) -> F.Column:
    """YYYYQ of the calendar-preceding quarter: Q-1, or the year before's Q4."""
    year, q = F.floor(code / 10), code % 10
    return F.when(q == 1, (year - 1) * 10 + 4).otherwise(code - 1).cast("int")


def quarter_over_quarter(stg: DataFrame) -> DataFrame:
    """Sales per area, industry and quarter against the preceding quarter."""
    keys = ["trdar_cd", "svc_induty_cd"]
    totals = stg.groupBy(*keys, "stdr_yyqu_cd").agg(
        F.sum("thsmon_selng_amt").cast("bigint").alias("total_amt"),
        F.sum("thsmon_selng_co").cast("bigint").alias("total_cnt"),
    )
    prev = totals.select(
        *keys,
        F.col("stdr_yyqu_cd").alias("_prev_code"),
        F.col("total_amt").alias("prev_amt"),
    )
    joined = totals.withColumn("_prev_code", preceding_quarter(F.col("stdr_yyqu_cd"))).join(
        prev, [*keys, "_prev_code"], "left"
    )
    return joined.select(
        *keys, "stdr_yyqu_cd", "total_amt", "total_cnt", "prev_amt",
        (F.col("total_amt") - F.col("prev_amt")).alias("amt_change"),
    )


# --------------------------------------------------------------------- jobs

def _pages(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_landed(spark, source_dir, "quarter_pages")


def replace_quarterly_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replace the stored quarterly table, staged first; returns it with ``ROW_PLACE``, in no order.

    Skipped pages are logged to a side table; with no contributing page the
    job fails before anything is replaced.
    """
    lake = Lake.for_source(spark, source_dir)
    pages = _pages(spark, source_dir)
    judged = quarter_pages.judged_pages(pages)
    judged.where(F.col("reason").isNotNull()).write.mode("overwrite").parquet(
        lake.path("raw", "market_quarter_skipped_pages")
    )
    table = assemble(pages, ordered=False, keep=ROW_PLACE, judged=judged)
    return replace_table(
        spark, table, lake.path("raw", "market_quarter_info"), lake.path("staging", "market_quarter_info_next")
    )


def load_market_quarter(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replace the all-text quarterly table and return its rows by extract, range and position."""
    return replace_quarterly_table(spark, source_dir).orderBy(*ROW_PLACE).drop(*ROW_PLACE)


def quarterly_text(spark: SparkSession, source_dir: str) -> DataFrame:
    return assemble(_pages(spark, source_dir))


def staged_market_quarter(spark: SparkSession, source_dir: str) -> DataFrame:
    return stg_market_quarter(assemble(_pages(spark, source_dir), ordered=False))


def intermediate_market_quarter(spark: SparkSession, source_dir: str) -> DataFrame:
    return int_market_quarter(staged_market_quarter(spark, source_dir))


def market_quarter_marts(spark: SparkSession, source_dir: str, corrected: bool = False) -> DataFrame:
    """Load, then publish dim_market_quarter and fact_market_quarter as tables."""
    lake = Lake.for_source(spark, source_dir)
    text = replace_quarterly_table(spark, source_dir).drop(*ROW_PLACE)
    int_df = int_market_quarter(stg_market_quarter(text))
    dim_market_quarter(int_df).write.mode("overwrite").parquet(lake.path("marts", "dim_market_quarter"))
    name = "fact_market_quarter_corrected" if corrected else "fact_market_quarter"
    fact_market_quarter(int_df, corrected).write.mode("overwrite").parquet(lake.path("marts", name))
    return spark.read.parquet(lake.path("marts", name))


def market_quarter_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    return dim_market_quarter(intermediate_market_quarter(spark, source_dir))


def market_quarter_fact_corrected(spark: SparkSession, source_dir: str) -> DataFrame:
    return fact_market_quarter(intermediate_market_quarter(spark, source_dir), corrected=True)


def quarter_top_areas(spark: SparkSession, source_dir: str) -> DataFrame:
    return top_areas(staged_market_quarter(spark, source_dir))


def quarter_change(spark: SparkSession, source_dir: str) -> DataFrame:
    return quarter_over_quarter(staged_market_quarter(spark, source_dir))


def quarter_missing_ranges(spark: SparkSession, source_dir: str) -> DataFrame:
    return quarter_pages.missing_ranges(_pages(spark, source_dir))


BREAKDOWNS = {
    "weekday": ["mon", "tues", "wed", "thur", "fri", "sat", "sun"],
    "hour": ["tmzon_00_06", "tmzon_06_11", "tmzon_11_14", "tmzon_14_17", "tmzon_17_21", "tmzon_21_24"],
    "sex": ["ml", "fml"],
    "age": ["agrde_10", "agrde_20", "agrde_30", "agrde_40", "agrde_50", "agrde_60_above"],
}


def sales_profile(stg: DataFrame) -> DataFrame:
    """Sales and share of every weekday, hour band, sex and age band per quarter and industry."""
    keys = ["stdr_yyqu_cd", "svc_induty_cd"]
    measures = [f"{b}_selng_{m}" for buckets in BREAKDOWNS.values() for b in buckets for m in ("amt", "co")]
    sums = stg.groupBy(*keys).agg(*[F.coalesce(F.sum(m), F.lit(0)).cast("long").alias(m) for m in measures])
    rows = []
    for breakdown, buckets in BREAKDOWNS.items():
        total = sum((F.col(f"{b}_selng_amt") for b in buckets), F.lit(0))
        for b in buckets:
            amount = F.col(f"{b}_selng_amt")
            rows.append(F.struct(
                F.lit(breakdown).alias("breakdown"), F.lit(b).alias("bucket"), amount.alias("sales_amt"),
                F.col(f"{b}_selng_co").alias("sales_cnt"), F.try_divide(amount, total).alias("amt_share"),
            ))
    return sums.select(*keys, F.inline(F.array(*rows)))


def quarter_sales_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales_profile(staged_market_quarter(spark, source_dir))
