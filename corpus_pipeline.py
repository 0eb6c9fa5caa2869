"""From raw documents to training tokens.

The stages run in order, each on all that the one before it kept: poor
documents go, one document of each group of near copies stays, documents with
benchmark passages go, secrets are masked, and what is left is tokenised.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from urbanpulse.lake import checkpoint_root
from urbanpulse.llm import bpe, decontaminate, near_duplicates, quality, secret_scan
from urbanpulse.llm.texts import free_name, read_table
from urbanpulse.operators.joins import broadcast_if_small


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose quality score is below the threshold; the labels table of ``sf_dir`` is learned from."""
    model = quality.train_on_labels(spark, docs, sf_dir)
    return docs.where(quality.quality_score("text", model) >= quality.KEEP_FROM)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document of lowest id of each group of near copies.

    Of rows that repeat an id and its text one stays; a row without an id stays.
    """
    groups = near_duplicates.near_duplicate_groups(docs).where("doc_id is not null")
    ids = groups.groupBy("doc_id").agg(F.max(F.col("doc_id") != F.col("component_id")).alias("copy"), (F.count("*") > 1).alias("repeated")).where("copy or repeated").checkpoint()
    once = docs.join(ids, "doc_id", "left_anti")
    repeated = docs.join(broadcast_if_small(ids.where("not copy").select("doc_id")), "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return once.select(docs.columns).union(repeated.select(docs.columns))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold ten words in a row of a text in the benchmark table of ``sf_dir``.

    Shorter benchmark texts, such as a name, also stand in clean documents.
    """
    found = free_name(docs, "found")
    marked = decontaminate.mark_passages(docs, read_table(spark, sf_dir, "benchmark"), found, decontaminate.WINDOW)
    return marked.where(F.size(f"{found}.spans") == 0).select(docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace every secret in the texts by a mask; no document is dropped."""
    masked = docs.withColumn("text", secret_scan.mask_secrets("text"))
    return masked.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else masked


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every text, with the document's id, language and source."""
    tokens = docs.select("doc_id", "lang", "source", bpe.encode_text("text", bpe.read_ranks()).alias("token_ids"))
    return tokens.withColumn("n_tokens", F.size("token_ids").cast("long"))


STAGES = [
    ("quality", keep_good),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark passages", drop_contaminated),
    ("secrets", mask_secrets),
    ("tokens", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tokens of the documents that all stages keep; every stage's result is written before the next one reads it."""
    folder = f"{checkpoint_root(spark)}/corpus-{uuid.uuid4().hex}"
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
