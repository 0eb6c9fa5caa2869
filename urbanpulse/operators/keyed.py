"""Keyed write modes: upsert, insert-only, delete-insert and full refresh.

Parquet tables cannot be updated in place, so each mode computes the next
state of the touched part of a table as a DataFrame and then replaces only
that part.  The state a key ends in depends on the rows, never on the order
batches arrive in:

* **upsert** keeps, per key, the values of the row that comes last in the
  feed's own order (a last-writer-wins register) and the first load time.
  Replaying a batch, or splitting the input differently, gives the same table.
* **insert-only** keeps existing keys and adds unseen ones.
* **delete-insert** replaces every key present in the batch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from urbanpulse.operators.ranking import top_per_group


# Rows that a task sorts at once when keyed rows are merged.
ROWS_PER_TASK = 250_000


def dealt_by_key(rows: DataFrame, keys: Sequence[str], count: int) -> DataFrame:
    """``rows``, about ``count`` of them, dealt by key over as many tasks as they need.

    Aggregates and windows on the key then need no other shuffle.  There are
    two tasks at least, so that a later pick per group is still made in parts,
    and at most as many as Spark writes to directly: with more, each task would
    first hold all rows of its part of the files in memory, and well compressed
    files hold tens of millions of rows a part.
    """
    direct = int(rows.sparkSession.conf.get("spark.shuffle.sort.bypassMergeThreshold", "200"))
    return rows.repartition(max(2, min(count // ROWS_PER_TASK + 2, direct)), *keys)


def upsert_state(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    values: Sequence[str],
    first_seen: str = "created_at",
) -> DataFrame:
    """Collapse keyed rows to one per key, last writer winning.

    ``rows`` carry ``keys``, the ``order`` columns (non-NULL, compared left to
    right), the ``values`` and ``first_seen``.  Existing table rows and new
    batch rows may be mixed freely: the result is the same.  One aggregation,
    so one shuffle on the key, with partial aggregation before it.
    """
    packed = F.max(F.struct(*[F.col(c) for c in order], *[F.col(c) for c in values])).alias("_last")
    return rows.groupBy(*keys).agg(packed, F.min(first_seen).alias(first_seen)).select(
        *keys, *[F.col(f"_last.{c}").alias(c) for c in (*order, *values)], first_seen
    )


def unseen_rows(target: DataFrame | None, batch: DataFrame, keys: Sequence[str], order: Sequence) -> DataFrame:
    """The batch rows an insert-only load appends: the first row of each key not in ``target``."""
    first = top_per_group(batch, keys, order)
    if target is None:
        return first
    return first.join(target.select(*keys), list(keys), "left_anti")


def insert_only(target: DataFrame | None, batch: DataFrame, keys: Sequence[str], order: Sequence) -> DataFrame:
    """Existing rows win; each unseen key enters with its first batch row under ``order``."""
    fresh = unseen_rows(target, batch, keys, order)
    return fresh if target is None else target.unionByName(fresh)


def delete_insert(target: DataFrame | None, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``target`` whose key is in ``batch`` are replaced by the batch rows."""
    if target is None:
        return batch
    kept = target.join(batch.select(*keys).distinct(), list(keys), "left_anti")
    return kept.unionByName(batch, allowMissingColumns=False)


def materialize(df: DataFrame) -> DataFrame:
    """Cut lineage before a whole table is overwritten with data derived from itself.

    Uses a reliable checkpoint in the session's shared checkpoint folder, so a
    lost executor cannot force a re-read of files that are being replaced.
    """
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    cut = kept.checkpoint(eager=True)
    kept.unpersist()
    return cut


def overwrite_partitions(df: DataFrame, path: str, partition_col: str) -> None:
    """Replace only the partitions present in ``df``; other partitions stay.

    ``df`` may read the very partitions it replaces: new files go to a staging
    folder and the old partitions are swapped out only at job commit, after
    every task (retries included) has read them.

    The rows are rebalanced on the partition column first, so each partition
    is written by a few tasks sized by adaptive execution instead of by every
    task of the merge (which would leave tasks x partitions small files).
    """
    (
        df.hint("rebalance", partition_col)
        .sortWithinPartitions(partition_col)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_col)
        .parquet(path)
    )


def replace_table(spark: SparkSession, df: DataFrame, path: str, staging_path: str, schema: StructType | None = None) -> DataFrame:
    """Full refresh: write to a staging folder first, then replace the table from it.

    A failure while computing ``df`` leaves the published table untouched.
    """
    df.write.mode("overwrite").parquet(staging_path)
    staged = spark.read.schema(schema or df.schema).parquet(staging_path)
    staged.write.mode("overwrite").parquet(path)
    return spark.read.schema(schema or df.schema).parquet(path)


def touched_values(batch: DataFrame, col: str) -> dict:
    """Distinct partition values of a batch, used for pruning, with the rows of each: small metadata from one scan."""
    return {value: rows for value, rows in batch.groupBy(col).count().collect()}
