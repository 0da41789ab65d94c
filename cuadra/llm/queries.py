"""The text operators applied to a folder of tables.

Each function takes the session and the folder, which holds one Parquet
dataset a table: ``documents`` (doc_id, text, lang, source), ``benchmark``
(item_id, text), ``pages`` (page_id, url, html) and ``embeddings`` (vec_id,
embedding). Where an operator returns texts, spans or files, its query keeps
digests of them, which are easy to compare between runs.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadra.llm import bpe, collocations, decontaminate, jaccard_forest, language_mix, license_scan, multi_index, secret_scan, shards, toxicity, warc, weak_quality
from cuadra.session import ensure_checkpoint_dir
from cuadra.sources.tables import table_path
from cuadra.streaming.sources import run_folder


def read(spark: SparkSession, base: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(base, table))


def rank_file(path: str | None) -> str:
    """The vocabulary's file; by default the English one in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def byte_pair_round_trip(spark: SparkSession, base: str, ranks: str | None = None) -> DataFrame:
    """Encodes every document and decodes its ids again: number of tokens, digests of ids and decoded bytes."""
    docs = read(spark, base, "documents").select("doc_id", "text")
    docs = docs.select("doc_id", bpe.encode(spark, F.col("text"), rank_file(ranks)).alias("ids"))
    docs = docs.withColumn("decoded", bpe.decode(spark, F.col("ids"), rank_file(ranks)))
    return docs.select(
        "doc_id", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def joined_spans(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secrets(spark: SparkSession, base: str) -> DataFrame:
    """Secrets of every document: counts of the known formats, a digest of their spans, and all spans."""
    docs = read(spark, base, "documents").select("doc_id", secret_scan.secret_spans(F.col("text")).alias("found"))
    of = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    known = F.filter("found", lambda s: s["kind"].isin(*secret_scan.FORMATS))
    return docs.select("doc_id", *map(of, secret_scan.FORMATS), F.sha2(joined_spans(known), 256).alias("base_sha256"), joined_spans(F.col("found")).alias("spans"))


def benchmark_overlap(spark: SparkSession, base: str) -> DataFrame:
    """Words of every document that lie in benchmark passages, and the items they come from."""
    docs = decontaminate.benchmark_hits(read(spark, base, "documents").select("doc_id", "text"), read(spark, base, "benchmark"), out="found")
    found = F.col("found")
    return docs.select(
        "doc_id", found["n_words"].alias("n_words"), decontaminate.n_hit(found["hits"]).alias("n_hit"),
        F.size(found["items"]).cast("bigint").alias("n_items"), F.sha2(F.array_join(found["items"], ","), 256).alias("items_sha256"),
        decontaminate.is_contaminated(found).alias("contaminated"))


def junk_documents(spark: SparkSession, base: str) -> DataFrame:
    """Every document's chance of being junk, and whether it is rejected."""
    docs = weak_quality.quality(read(spark, base, "documents").select("doc_id", "text"))
    return docs.select("doc_id", "junk_chance", (F.col("junk_chance") >= 0.5).alias("rejected"))


def languages(spark: SparkSession, base: str) -> DataFrame:
    """Main language and language shares of every document.

    Learns from two thirds of the documents by a checksum of their id; the
    others are held out.
    """
    docs = read(spark, base, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = language_mix.language_model(docs.where(~held_out))
    docs = docs.select("doc_id", held_out.alias("held_out"), language_mix.language_shares(docs, F.col("text"), model).alias("languages"))
    first = F.try_element_at("languages", F.lit(1))
    return docs.select("doc_id", "held_out", F.coalesce(first["lang"], F.lit("und")).alias("lang_pred"), F.coalesce(first["share"], F.lit(0.0)).alias("score"), "languages")


def toxic_documents(spark: SparkSession, base: str) -> DataFrame:
    """Toxicity of every document; learns from the labels of four fifths of them, by a checksum of their id."""
    docs = read(spark, base, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = toxicity.toxicity_model(docs, read(spark, base, "labels").where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity.toxicity(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def phrases(spark: SparkSession, base: str) -> DataFrame:
    """The 2000 best collocations of each language."""
    return collocations.collocations(read(spark, base, "documents"))


def near_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Class of alike documents and number of links for every document."""
    return jaccard_forest.similar_documents(read(spark, base, "documents").select("doc_id", "text"))


def archived_pages(spark: SparkSession, base: str) -> DataFrame:
    """Writes all pages into web archives in the shared folder and reads the records back."""
    folder = f"{ensure_checkpoint_dir(spark)}/archives-{uuid.uuid4()}"
    warc.write_archives(read(spark, base, "pages"), folder)
    return warc.read_archives(spark, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def nearest_vectors(spark: SparkSession, base: str) -> DataFrame:
    """The five nearest vectors by cosine for every fiftieth id."""
    return multi_index.nearest(read(spark, base, "embeddings"))


def licenses(spark: SparkSession, base: str) -> DataFrame:
    """Licence texts found in the documents."""
    return license_scan.find_licenses(read(spark, base, "documents").select("doc_id", "text"))


def sharded_documents(spark: SparkSession, base: str) -> DataFrame:
    """Puts every document into one of 24 shards of near equal bytes; a record takes 8 bytes beside its text."""
    docs = read(spark, base, "documents")
    checksum = F.crc32(F.coalesce("text", F.lit("")))
    records = docs.select("doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("bigint").alias("size"), checksum.alias("text_crc32"))
    records = records.withColumn("virtual_slot", shards.virtual_slot("doc_id", "text_crc32"))
    placed = shards.shard_records(records, run_folder(spark, "slot-map", base), order=["doc_id", "text_crc32"])
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")
