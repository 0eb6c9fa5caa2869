"""Declared schemas of the landed tables, the keyed tables and the JSON sections.

Landed rows are read with these schemas rather than inferred ones, so a file
with a drifted layout fails loudly instead of silently changing types.  JSON
sections are parsed with narrow schemas whose leaves are all text; each model
casts the leaves it needs.
"""

from __future__ import annotations

import re

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_SIMPLE_TYPES: dict[str, DataType] = {
    "string": StringType(),
    "int": IntegerType(),
    "bigint": LongType(),
    "smallint": ShortType(),
    "boolean": BooleanType(),
    "date": DateType(),
    "timestamp_ntz": TimestampNTZType(),
}


def parse_type(name: str) -> DataType:
    """A flat SQL type name such as ``decimal(9,6)`` or ``bigint``."""
    m = re.fullmatch(r"decimal\((\d+),(\d+)\)", name)
    if m:
        return DecimalType(int(m.group(1)), int(m.group(2)))
    return _SIMPLE_TYPES[name]


def _struct(spec: str) -> StructType:
    """A flat schema from ``name type, name type`` text, without a session."""
    fields = []
    for part in re.split(r",\s*(?![^()]*\))", spec.strip()):
        name, type_name = part.strip().split(None, 1)
        fields.append(StructField(name, parse_type(type_name.strip())))
    return StructType(fields)


RAIN_READINGS = _struct(
    "load_id bigint, line_no int, loaded_at timestamp_ntz, rf_cd string, rf_nm string, "
    "gu_cd string, gu_nm string, rn_10m string, data_clct_tm string"
)

AIR_READINGS = _struct(
    "load_id bigint, line_no int, loaded_at timestamp_ntz, msrmt_dt string, msrstn_nm string, "
    "ntdx string, ozon string, cbmx string, pm string, fpm string, spdx string"
)

CITY_DOCS = _struct(
    "doc_id bigint, area_name string, http_status int, body string, fetched_at timestamp_ntz"
)

QUARTER_PAGES = _struct(
    "page_id bigint, extract_id bigint, start_index int, end_index int, http_status int, "
    "body string, fetched_at timestamp_ntz"
)

DISTRICT_LOCATIONS = _struct("gu_nm string, lat decimal(9,6), lng decimal(9,6)")

CITY_AREAS = _struct(
    "area_key int, area_name string, area_display_name string, latitude decimal(9,6), "
    "longitude decimal(9,6), area_type string, is_active boolean, created_at timestamp_ntz"
)

WIND_DIRECTIONS = _struct(
    "wind_dirct string, wind_dirct_kr string, wind_degree decimal(5,1), sort_order smallint"
)

LANDED_TABLES = {
    "rain_readings": RAIN_READINGS,
    "air_readings": AIR_READINGS,
    "city_docs": CITY_DOCS,
    "quarter_pages": QUARTER_PAGES,
    "district_locations": DISTRICT_LOCATIONS,
    "city_areas": CITY_AREAS,
    "wind_directions": WIND_DIRECTIONS,
}

# Keyed tables kept by the load jobs.  The trailing underscore columns record
# the position of the row that last wrote each key, so merges stay
# order-aware whatever order batches arrive in.
RAIN_TABLE = _struct(
    "rf_cd int, rf_nm string, gu_cd int, gu_nm string, rn_10m decimal(6,2), "
    "data_clct_tm timestamp_ntz, created_at timestamp_ntz, updated_at timestamp_ntz"
)
RAIN_TABLE_STORED = StructType(
    RAIN_TABLE.fields
    + [
        StructField("_load_id", LongType()),
        StructField("_line_no", IntegerType()),
        StructField("day", DateType()),
    ]
)

AIR_TABLE = _struct(
    "msrmt_dt string, msrstn_nm string, ntdx decimal(10,4), ozon decimal(10,4), "
    "cbmx decimal(10,2), pm decimal(10,2), fpm decimal(10,2), spdx decimal(10,4), "
    "created_at timestamp_ntz, updated_at timestamp_ntz"
)
# Stored partitioned by the day that the text names; texts that name none share the NULL partition.
AIR_TABLE_STORED = StructType(
    AIR_TABLE.fields
    + [
        StructField("_load_id", LongType()),
        StructField("_line_no", IntegerType()),
        StructField("day", DateType()),
    ]
)

SNAPSHOT_LOG = _struct("area_name string, data string, created_at timestamp_ntz")
SNAPSHOT_LOG_STORED = StructType(SNAPSHOT_LOG.fields + [StructField("load_date", DateType())])

# JSON sections of a city snapshot, leaves as text.
WEATHER_KEYS = [
    "WEATHER_TIME", "TEMP", "SENSIBLE_TEMP", "MAX_TEMP", "MIN_TEMP", "HUMIDITY",
    "WIND_DIRCT", "WIND_SPD", "PRECIPITATION", "PRECPT_TYPE", "UV_INDEX_LVL", "UV_INDEX",
    "PM25_INDEX", "PM25", "PM10_INDEX", "PM10", "AIR_IDX", "AIR_IDX_MVL",
]
ROAD_KEYS = [
    "LINK_ID", "ROAD_NM", "START_ND_CD", "START_ND_NM", "END_ND_CD", "END_ND_NM",
    "DIST", "SPD", "IDX", "XYLIST",
]
PARKING_KEYS = [
    "PRK_NM", "PRK_CD", "CPCTY", "CUR_PRK_CNT", "CUR_PRK_TIME", "CUR_PRK_YN", "PAY_YN",
    "LAT", "LNG",
]
COMMERCE_KEYS = [
    "AREA_CMRCL_LVL", "CMRCL_MALE_RATE", "CMRCL_FEMALE_RATE", "CMRCL_10_RATE",
    "CMRCL_20_RATE", "CMRCL_30_RATE", "CMRCL_40_RATE", "CMRCL_50_RATE", "CMRCL_60_RATE",
    "CMRCL_PERSONAL_RATE", "CMRCL_CORPORATION_RATE", "CMRCL_TIME",
]
STORE_KEYS = [
    "RSB_LRG_CTGR", "RSB_MID_CTGR", "RSB_PAYMENT_LVL", "RSB_SH_PAYMENT_CNT",
    "RSB_SH_PAYMENT_AMT_MIN", "RSB_SH_PAYMENT_AMT_MAX", "RSB_MCT_CNT",
]


def text_struct(keys: list[str]) -> StructType:
    return StructType([StructField(k, StringType()) for k in keys])


def text_array(keys: list[str]) -> ArrayType:
    return ArrayType(text_struct(keys))


WEATHER_SECTION = StructType(
    [StructField("CITYDATA", StructType([StructField("WEATHER_STTS", text_array(WEATHER_KEYS))]))]
)
ROAD_SECTION = StructType(
    [
        StructField(
            "CITYDATA",
            StructType(
                [
                    StructField(
                        "ROAD_TRAFFIC_STTS",
                        StructType([StructField("ROAD_TRAFFIC_STTS", text_array(ROAD_KEYS))]),
                    )
                ]
            ),
        )
    ]
)
PARKING_SECTION = StructType(
    [StructField("CITYDATA", StructType([StructField("PRK_STTS", text_array(PARKING_KEYS))]))]
)
COMMERCE_SECTION = StructType(
    [
        StructField(
            "CITYDATA",
            StructType([StructField("LIVE_CMRCL_STTS", text_struct(COMMERCE_KEYS))]),
        )
    ]
)
STORE_SECTION = StructType(
    [
        StructField(
            "CITYDATA",
            StructType(
                [
                    StructField(
                        "LIVE_CMRCL_STTS",
                        StructType([StructField("CMRCL_RSB", text_array(STORE_KEYS))]),
                    )
                ]
            ),
        )
    ]
)

# The 24 measure prefixes of a quarterly sales row, in the feed's order:
# total, weekday, weekend, Monday to Sunday, six hour bands, male, female and
# six age bands.
QUARTER_PREFIXES = [
    "THSMON", "MDWK", "WKEND", "MON", "TUES", "WED", "THUR", "FRI", "SAT", "SUN",
    "TMZON_00_06", "TMZON_06_11", "TMZON_11_14", "TMZON_14_17", "TMZON_17_21", "TMZON_21_24",
    "ML", "FML", "AGRDE_10", "AGRDE_20", "AGRDE_30", "AGRDE_40", "AGRDE_50", "AGRDE_60_ABOVE",
]
QUARTER_TEXT_KEYS = [
    "STDR_YYQU_CD", "TRDAR_SE_CD", "TRDAR_SE_CD_NM", "TRDAR_CD", "TRDAR_CD_NM",
    "SVC_INDUTY_CD", "SVC_INDUTY_CD_NM",
]
QUARTER_KEYS = QUARTER_TEXT_KEYS + [
    f"{p}_SELNG_{kind}" for p in QUARTER_PREFIXES for kind in ("AMT", "CO")
]


def nested(tree: dict) -> StructType:
    """A struct schema from a dict tree whose leaves are data types."""
    return StructType(
        [StructField(k, nested(v) if isinstance(v, dict) else v) for k, v in tree.items()]
    )


# The few fields the area status board reads from a snapshot.
BOARD_SECTION = nested(
    {
        "CITYDATA": {
            "WEATHER_STTS": text_array(["WEATHER_TIME", "TEMP"]),
            "ROAD_TRAFFIC_STTS": {"ROAD_TRAFFIC_STTS": text_array(["SPD"])},
            "PRK_STTS": text_array(["PRK_CD"]),
            "LIVE_CMRCL_STTS": text_struct(["AREA_CMRCL_LVL"]),
        }
    }
)
# What the hourly panel reads of a snapshot.
PANEL_SECTION = (
    "CITYDATA struct<"
    "ROAD_TRAFFIC_STTS: struct<ROAD_TRAFFIC_STTS: array<struct<SPD: string>>>, "
    "PRK_STTS: array<struct<CPCTY: string, CUR_PRK_CNT: string>>, "
    "LIVE_CMRCL_STTS: struct<CMRCL_RSB: array<struct<RSB_SH_PAYMENT_CNT: string>>>>"
)
