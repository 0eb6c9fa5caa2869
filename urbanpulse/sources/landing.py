"""The landing archive: raw responses as one JSON file per object key, and reading them back.

Keys look like ``2026-07-07/city_data/202607070930-citydata-<area>.json``: the
load day, the feed folder, the load minute and the area, exactly as given
(spaces, parentheses and non-ASCII letters kept).  Writing an equal key again
replaces the file.

Spark's own writers choose file names themselves, so the archive is written
by the executors: each task writes the files of its rows through Arrow's
file-system layer (local paths, HDFS or object stores), first under a hidden
name and then moved into place.  Reading back is a plain recursive whole-file
text scan.
"""

from __future__ import annotations

import os
import sys
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from urbanpulse.sources.responses import is_json

CITY_FOLDER = "city_data"
CITY_API = "citydata"


def load_day(at: Column) -> Column:
    return F.substring(at.cast("string"), 1, 10)


def load_stamp(at: Column) -> Column:
    """``yyyyMMddHHmm`` from the timestamp's own text, which no time zone shifts."""
    return F.regexp_replace(F.substring(at.cast("string"), 1, 16), "[-: ]", "")


def city_object_key(fetched_at: Column, area_name: Column) -> Column:
    return F.concat(
        load_day(fetched_at),
        F.lit(f"/{CITY_FOLDER}/"),
        load_stamp(fetched_at),
        F.lit(f"-{CITY_API}-"),
        area_name,
        F.lit(".json"),
    )


def feed_object_key(loaded_at: Column, folder: str, api: str, target: Column | None = None) -> Column:
    """Key of a polled feed response: ``yyyy-MM-dd/<folder>/<load>-<target>-<api>.json``.

    Load and target are ``yyyyMMddHHmm`` stamps; the target (the period the
    response covers, as text) defaults to the load stamp.
    """
    stamp = load_stamp(loaded_at)
    return F.concat(
        load_day(loaded_at),
        F.lit(f"/{folder}/"),
        stamp,
        F.lit("-"),
        stamp if target is None else F.coalesce(target, stamp),
        F.lit(f"-{api}.json"),
    )


def archive_entries(docs: DataFrame) -> DataFrame:
    """One (object_key, content) per key; the highest doc id wins a shared key."""
    keyed = docs.select(
        city_object_key(F.col("fetched_at"), F.col("area_name")).alias("object_key"),
        "doc_id",
        F.col("body").alias("content"),
    )
    return keyed.groupBy("object_key").agg(
        F.max_by("content", "doc_id").alias("content")
    )


def full_address(spark: SparkSession, root: str) -> str:
    """``root`` with the scheme and host that Spark's own readers add to it, so that tasks write where Spark reads."""
    path = spark._jvm.org.apache.hadoop.fs.Path(root)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(path).toString()


def compact_json(text: Column) -> Column:
    """A text that holds one JSON value, without white space; any other text is an error.

    Variant keeps every digit of a number but rejects objects that repeat a key.
    Those are copied as they are, repeated keys included.
    """
    copied = F.when(is_json(text) & F.ltrim(F.translate(text, "\t\r\n", "   ")).rlike(r"^[{\[]"), F.get_json_object(text, "$"))
    return F.coalesce(F.to_json(F.try_parse_json(text)), copied, F.raise_error(F.lit("A file of the landing archive is not JSON")))


def _filesystem(root: str):
    """Arrow file system and base path for a folder given as a path or a URI."""
    if "://" in root and not root.startswith("file:"):
        return fs.FileSystem.from_uri(root)
    local = root.split("file:", 1)[-1] if root.startswith("file:") else root
    while local.startswith("//"):
        local = local[1:]
    return fs.LocalFileSystem(), os.path.abspath(local)


def write_files(root: str, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Write each (object_key, content) row to ``root/object_key``; yields bytes written.

    One content at a time becomes a Python text: a batch holds thousands of
    responses, and each grows with the rows of its poll.
    """
    filesystem, base = _filesystem(root)
    for batch in batches:
        sizes = []
        for key, content in zip(batch["object_key"].to_pylist(), batch["content"]):
            target = f"{base}/{key}"
            parent, name = target.rsplit("/", 1)
            filesystem.create_dir(parent, recursive=True)
            data = content.as_py().encode("utf-8")
            hidden = f"{parent}/.{name}.{uuid.uuid4().hex}.inprogress"
            with filesystem.open_output_stream(hidden) as out:
                out.write(data)
            filesystem.move(hidden, target)
            sizes.append(len(data))
        yield pa.record_batch({"object_key": batch["object_key"], "bytes": pa.array(sizes, pa.int64())})


def archive(entries: DataFrame, root: str) -> int:
    """Write the entries under ``root``; returns the number of files written."""
    root = full_address(entries.sparkSession, root)
    cloudpickle.register_pickle_by_value(sys.modules[__name__])

    def writer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return write_files(root, batches)

    written = entries.mapInArrow(writer, "object_key string, bytes long")
    return written.agg(F.count(F.lit(1))).first()[0]


def read_landing(spark: SparkSession, root: str) -> DataFrame:
    """Every file under ``root`` as (object_key, compact JSON document).

    A file that is not JSON fails the read; a folder that does not exist yet
    gives no rows.
    """
    try:
        spark.read.format("binaryFile").load(root).select("path").limit(0).collect()
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc):
            return spark.createDataFrame([], "object_key string, document string")
        raise
    # The option goes to text() itself, whose own default would undo one set on the reader.
    files = spark.read.text(root, wholetext=True, recursiveFileLookup=True).select(F.col("_metadata.file_path").alias("path"), "value")
    marker = root.split("://", 1)[-1].split("file:", 1)[-1].lstrip("/").rstrip("/") + "/"
    decoded = F.url_decode(F.replace(F.col("path"), F.lit("+"), F.lit("%2B")))
    key = F.substring_index(decoded, marker, -1)
    return files.select(
        key.alias("object_key"),
        compact_json(F.col("value")).alias("document"),
    )
