"""Properties of the keyed merge: it equals a plain last-writer-wins fold, keys stay unique,
and neither replays nor the split into partitions change the result.

Rows are generated for the test.
"""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from urbanpulse.operators.keyed import upsert_state

ROW = st.tuples(
    st.integers(0, 3),                          # key
    st.integers(0, 5),                          # order: load time
    st.integers(0, 3),                          # order: load id
    st.integers(0, 3),                          # order: line
    st.one_of(st.none(), st.integers(-5, 5)),   # value, NULL included
)
SCHEMA = "k int, t int, l int, n int, v int"


def fold(rows):
    """Last writer wins per key in (t, l, n) order; the first t is kept."""
    out = {}
    for k, t, l, n, v in sorted(rows, key=lambda r: (r[1], r[2], r[3])):
        first = out[k][5] if k in out else t
        out[k] = (k, t, l, n, v, first)
    return out


def merged(spark, rows, partitions):
    df = spark.createDataFrame(rows, SCHEMA).withColumn("c", F.col("t"))
    df = df.repartition(partitions)
    state = upsert_state(df, ["k"], ["t", "l", "n"], ["v"], first_seen="c")
    return {r.k: (r.k, r.t, r.l, r.n, r.v, r.c) for r in state.collect()}


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(ROW, min_size=1, max_size=25, unique_by=lambda r: (r[0], r[1], r[2], r[3])),
       partitions=st.integers(1, 5))
def test_merge_matches_fold_and_ignores_partitioning(spark, rows, partitions):
    expected = fold(rows)
    assert merged(spark, rows, partitions) == expected
    # replaying every row again changes nothing
    assert merged(spark, rows + rows, partitions) == expected


def test_insert_only_and_delete_insert(spark):
    from urbanpulse.operators.keyed import delete_insert, insert_only

    target = spark.createDataFrame([("a", 1), ("b", 1)], "k string, v int")
    batch = spark.createDataFrame([("b", 2), ("c", 2)], "k string, v int")
    kept = sorted(map(tuple, insert_only(target, batch, ["k"], [F.col("v").asc()]).collect()))
    replaced = sorted(map(tuple, delete_insert(target, batch, ["k"]).collect()))
    assert kept == [("a", 1), ("b", 1), ("c", 2)]
    assert replaced == [("a", 1), ("b", 2), ("c", 2)]
