"""Prepares a corpus for training: filters, de-duplicates, cleans and encodes documents.

Each stage takes (spark, docs, base) and works on all that the stage before
it kept. All but the last return the columns of their input.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadra.llm import bpe, decontaminate, jaccard_forest, queries, secret_scan, weak_quality
from cuadra.session import ensure_checkpoint_dir


def free_name(docs: DataFrame, name: str) -> str:
    """``name``, with underscores until no column has it."""
    while name.lower() in map(str.lower, docs.columns):
        name += "_"
    return name


def drop_junk(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keeps documents that are more likely fine than junk; texts without words stay."""
    chance = free_name(docs, "junk_chance")
    return weak_quality.quality(docs, out=chance).where(F.col(chance) < 0.5).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keeps the document of the smallest id in each class of alike documents.

    Different texts under one id are different documents. A document without
    an id is kept if no document with one is alike; rows without id and text
    all stay.
    """
    key = free_name(docs, "document_key")
    nameless = docs.where("doc_id is null and text is not null").dropDuplicates(["text"])
    keyed = docs.where("doc_id is not null").union(nameless).withColumn(key, F.xxhash64("doc_id", "text"))
    classes = jaccard_forest.similar_documents(keyed.select(F.col(key).alias("doc_id"), "text"))
    classes = classes.select(F.col("doc_id").alias(key), "class_id").distinct()
    order = F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", key)
    first = keyed.select("doc_id", key).join(classes, key).groupBy("class_id").agg(F.min(order).alias("first")).select(F.col("first")[key].alias(key))
    kept = keyed.join(first, key, "left_semi").dropDuplicates([key])
    return kept.select(docs.columns).union(docs.where("doc_id is null and text is null"))


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drops documents of which a twentieth or more are benchmark passages."""
    found = free_name(docs, "benchmark")
    hits = decontaminate.benchmark_hits(docs, queries.read(spark, base, "benchmark"), out=found)
    return hits.where(~decontaminate.is_contaminated(F.col(found))).select(docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Replaces every secret by a mark; n_chars follows the new text."""
    clean = free_name(docs, "masked")
    found = docs.withColumn(clean, secret_scan.mask_secrets(F.col("text")))
    if "n_chars" in docs.columns:
        found = found.withColumn("n_chars", F.when(F.col(clean) != F.col("text"), F.length(clean).cast("bigint")).otherwise(F.col("n_chars")))
    return found.withColumn("text", F.col(clean)).select(docs.columns)


def encode_texts(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Token ids of every document, packed as little-endian unsigned 32-bit integers, and their number."""
    ids = docs.select("doc_id", "lang", "source", bpe.encode(spark, F.col("text"), queries.rank_file(None)).alias("token_ids"))
    return ids.withColumn("n_tokens", (F.octet_length("token_ids") / 4).cast("bigint"))


STAGES = [
    ("quality", drop_junk),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_passages),
    ("secrets", mask_secrets),
    ("encoding", encode_texts),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """Applies the stages to the documents; each stage's result is written to the shared folder and read again."""
    folder = f"{ensure_checkpoint_dir(spark)}/corpus-{uuid.uuid4()}"
    docs = queries.read(spark, base, "documents")
    for name, stage in STAGES:
        stage(spark, docs, base).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
