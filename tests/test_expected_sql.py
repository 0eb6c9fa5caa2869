"""Every job against the SQL statement of its expected result (DuckDB) on the landed test tables."""

from __future__ import annotations

import os
from decimal import Decimal

import pytest

from conftest import data_dir, duck
from urbanpulse.plans import (
     quarter, quarter_sql,
    
)


def scales() -> list[str]:
    found = ["sf0.001", "sf0.01"]
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    return found + (["odd"] if os.path.isdir(odd) else [])


def test_quarterly_text_keeps_values(spark):
    source = data_dir("sf0.01")
    got = quarter.quarterly_text(spark, source)
    con = duck(source)
    expected = con.sql(quarter_sql.QUARTERLY_TEXT_SQL).fetchall()
    assert got.columns == con.sql(quarter_sql.QUARTERLY_TEXT_SQL).columns

    def values(row):
        return tuple(Decimal(v) if v is not None and k.endswith(("_AMT", "_CO")) else v
                     for k, v in zip(got.columns, row))

    assert sorted(map(values, got.collect())) == sorted(map(values, expected))
