"""Where persisted tables live.

A :class:`Lake` is a folder of Parquet tables arranged by layer
(``raw``, ``staging``, ``intermediate``, ``marts``).  Its root comes from the
session: ``spark.urbanpulse.lake`` when set, otherwise a folder inside
``spark.checkpoint.dir``, the shared folder a cluster names for lineage cuts.
Each landing source gets its own namespace so that tables built from different
inputs never mix.
"""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

LAKE_CONF = "spark.urbanpulse.lake"
# Bumped whenever a stored table's layout changes, so old layouts are never read.
LAYOUT_VERSION = 3


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session; also arms ``DataFrame.checkpoint``.

    On a cluster ``spark.checkpoint.dir`` must name a folder every executor
    reaches; only a local-mode session without one gets a scratch folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if not conf_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder all executors share"
            )
        # Local mode: every executor runs on this machine, so a scratch folder here is shared.
        conf_dir = tempfile.mkdtemp(prefix="urbanpulse-checkpoints-")
    sc.setCheckpointDir(conf_dir)
    return sc.getCheckpointDir() or conf_dir


def lake_root(spark: SparkSession) -> str:
    """The folder of all lakes, the same one in every application with the same settings."""
    root = spark.conf.get(LAKE_CONF, None)
    if root:
        return root.rstrip("/")
    # The context's own checkpoint folder is a new one for each application.
    shared = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_root(spark)
    return shared.rstrip("/") + "/urbanpulse-lake"


def source_namespace(source_dir: str) -> str:
    """A stable folder name for the tables derived from one landing folder."""
    norm = source_dir.rstrip("/")
    tag = os.path.basename(norm) or "root"
    place = norm if "://" in norm else os.path.abspath(norm)
    digest = hashlib.sha1(place.encode("utf-8")).hexdigest()[:12]
    safe = "".join(ch if ch.isalnum() or ch in "._-" else "_" for ch in tag)
    return f"{safe}-{digest}-v{LAYOUT_VERSION}"


class Lake:
    """Persisted tables for one landing source."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        checkpoint_root(spark)

    @classmethod
    def for_source(cls, spark: SparkSession, source_dir: str) -> "Lake":
        return cls(spark, f"{lake_root(spark)}/{source_namespace(source_dir)}")

    def path(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}"

    def read(self, layer: str, name: str, schema: StructType | None = None) -> DataFrame | None:
        """The table, or None when it was never written."""
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        try:
            df = reader.parquet(self.path(layer, name))
            if schema is None:
                df.schema  # resolves the file listing
            return df
        except AnalysisException as exc:
            if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
                return None
            raise

    def exists(self, layer: str, name: str) -> bool:
        return self.read(layer, name) is not None


class StepTable:
    """A table that every step of a job replaces as a whole.

    Each step writes a folder of its own, from the newest complete one of an
    earlier step.  A step that stops half-way loses nothing, and a repeated
    step gives the same table.  ``owner`` (a stream's checkpoint folder, or
    one replay) keeps the steps of different jobs apart.
    """

    def __init__(self, lake: Lake, name: str, owner: str, schema: StructType | str | None = None):
        self.spark, self.schema = lake.spark, schema
        self.root = lake.path("steps", f"{name}/{hashlib.sha1(owner.encode()).hexdigest()[:12]}")

    def complete_steps(self) -> list[int]:
        done = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/*/_SUCCESS")
        files = done.getFileSystem(self.spark._jsc.hadoopConfiguration())
        return [int(status.getPath().getParent().getName()) for status in files.globStatus(done) or []]

    def read(self, before: int | None = None) -> DataFrame | None:
        """The table after the newest step, or the newest one below ``before``; None when there is none."""
        steps = [step for step in self.complete_steps() if before is None or step < before]
        return self._table(max(steps)) if steps else None

    def read_all(self) -> DataFrame:
        """The rows of all complete steps together, for jobs whose steps add rows; needs a schema."""
        paths = [f"{self.root}/{step}" for step in self.complete_steps()]
        return self.spark.read.schema(self.schema).parquet(*paths) if paths else self.spark.createDataFrame([], self.schema)

    def write(self, df: DataFrame, step: int) -> DataFrame:
        df.write.mode("overwrite").parquet(f"{self.root}/{step}")
        return self._table(step)

    def _table(self, step: int) -> DataFrame:
        reader = self.spark.read if self.schema is None else self.spark.read.schema(self.schema)
        return reader.parquet(f"{self.root}/{step}")
