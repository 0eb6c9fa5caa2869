"""Tokenised documents in compact files.

Documents are ordered by id, encoded by the tokenizers library, ended by one
more id each, and written as Parquet rows that hold a packed block of ids with
the documents in it.  A block can be read alone.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from tokenizers import Tokenizer

from urbanpulse.lake import checkpoint_root
from urbanpulse.llm.bpe import read_ranks
from urbanpulse.llm.pieces import PieceEncoder
from urbanpulse.llm.range_coder import decode, encode
from urbanpulse.llm.texts import read_table

TOKENIZER_FILE = "byte_bpe_50k.json"
END = 0
BLOCK_IDS = 1 << 20


class LibraryPieces(PieceEncoder):
    """The tokenizers library on pieces of text; each different piece is encoded once."""

    def __init__(self, tokenizer_file: bytes):
        super().__init__()
        self.tokenizer = Tokenizer.from_str(tokenizer_file.decode())
        self.tokenizer.encode_special_tokens = True

    def learn(self, pieces: list[str]) -> list[list[int]]:
        return [one.ids for one in self.tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]


@lru_cache(maxsize=2)
def library_pieces(tokenizer_file: bytes) -> LibraryPieces:
    return LibraryPieces(tokenizer_file)


def write_token_files(docs: DataFrame, path: str, tokenizer_file: bytes) -> None:
    """Write ``docs`` (doc_id, text) to ``path``, a folder that must not exist yet.

    A null text is empty; every document ends with id ``END``.  Rows of one
    ``doc_id`` stand side by side, and null ids come first.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, number, names, rows, size = library_pieces(tokenizer_file), 0, [], [], 0

        def block() -> pa.RecordBatch:
            values = [[part], [number], [size], [names], [[len(row) for row in rows]], [encode(np.concatenate(rows))]]
            return pa.record_batch([pa.array(v, kind) for v, kind in zip(values, kinds, strict=True)], ["part", "block", "n_ids", "doc_ids", "lengths", "ids"])

        kinds = [pa.int32(), pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.binary()]
        part = 0
        for batch in batches:
            part = batch.column("part")[0].as_py() if batch.num_rows else part
            texts = [text or "" for text in batch.column("text").to_pylist()]
            ids, sizes = encoder.encode_all(texts)
            ends = np.cumsum(sizes)
            ended = np.insert(ids.astype(np.uint16), ends, END)
            for name, one in zip(batch.column("doc_id").to_pylist(), np.split(ended, ends[:-1] + np.arange(1, len(ends))), strict=True):
                names.append(name)
                rows.append(one)
                size += len(one)
                if size >= BLOCK_IDS:
                    yield block()
                    number, names, rows, size = number + 1, [], [], 0
        if rows:
            yield block()

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text").withColumn("part", F.spark_partition_id())
    ordered.mapInArrow(pack, "part int, block int, n_ids long, doc_ids array<long>, lengths array<int>, ids binary").write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids): every document's ids as little-endian 32-bit numbers, and how many stand before it."""
    blocks = spark.read.parquet(path)

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = decode(row["ids"]).astype("<u4")
                ends = np.cumsum(row["lengths"])
                starts = ends - row["lengths"]
                columns = [row["doc_ids"], starts + row["first"], row["lengths"], [ids[a:b].tobytes() for a, b in zip(starts, ends, strict=True)]]
                kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary()]
                yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["doc_id", "start", "n_tokens", "ids"])

    before = lambda order: F.coalesce(F.sum("n_ids").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = blocks.groupBy("part").agg(F.sum("n_ids").alias("n_ids")).select("part", before(Window.orderBy("part")).alias("part_start"))
    within = blocks.select("part", "block", before(Window.partitionBy("part").orderBy("block")).alias("block_start"))
    starts = within.join(parts, "part").select("part", "block", (F.col("part_start") + F.col("block_start")).alias("first"))
    # Packed blocks are joined, not the ids that come out of them.
    return blocks.join(starts, ["part", "block"]).mapInArrow(unpack, "doc_id long, start long, n_tokens long, ids binary")


def document_token_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write all documents as token files, read them back, and say per document where its ids are and their checksum."""
    path = f"{checkpoint_root(spark)}/tokens-{uuid.uuid4().hex}"
    write_token_files(read_table(spark, source_dir, "documents"), path, read_ranks(name=TOKENIZER_FILE))
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
