"""Named corpus queries, each a function of (spark, data_dir) over whole tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from derrick.llm import (decontamination, hard_negatives as negatives, licenses, mixing, near_duplicates, quality, rule_votes, sharding, token_counts,
                         token_store, vector_search, warc, whitening)
from derrick.llm.common import load, new_folder

N_SHARDS = 16
END_ID = 1
#: Powers that present token shares are raised to for their targets.
TEMPER = 0.95


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near duplicates that each document is in, named after its smallest doc_id."""
    return near_duplicates.duplicate_classes(load(spark, data_dir, "documents")).select("doc_id", "class_id")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes all pages to web archives and reads the records back: size, digest, and what each revisit refers to."""
    path = new_folder(spark, "archives")
    warc.write_archives(load(spark, data_dir, "pages"), path)
    number = lambda column: F.regexp_extract(column, r"<urn:page:(-?\d+)>", 1).try_cast("long")
    return warc.read_archives(spark, path).select(
        number("record_id").alias("page_id"), F.col("http_length").alias("payload_bytes"), F.col("payload_sha1").alias("payload_digest"),
        "record_type", number("refers_to").alias("refers_to"), "target_uri", "problem")


def mixed(docs: DataFrame) -> DataFrame:
    """Draws documents so that large sources, languages and topics give way a little to small ones; adds what decided it."""
    docs = docs.withColumns({"topic": mixing.topic(F.col("text")), "n_tokens": mixing.estimated_tokens(F.col("text"))})
    known = mixing.with_probabilities(docs, dict.fromkeys(("source", "lang", "topic"), mixing.tempered(TEMPER)), F.col("n_tokens"))
    return known.withColumn("drawn", mixing.is_drawn(0, "doc_id", "text"))


def document_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document: its source, language, topic and tokens, the probability that reaches the targets, and whether it is drawn."""
    return mixed(load(spark, data_dir, "documents").select("doc_id", "text", "source", "lang")).drop("text")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores every document with a classifier fitted on the labels that aren't held out."""
    docs = load(spark, data_dir, "documents").select("doc_id", "text")
    model = quality.train(docs, load(spark, data_dir, "labels"))
    return quality.score(docs, model, keep_text=False).withColumn("held_out", quality.held_out())


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest other vectors found for every hundredth vector."""
    return vector_search.nearest(load(spark, data_dir, "embeddings"), "vec_id % 100 = 0")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffles all documents into shards of even row counts."""
    text = F.coalesce("text", F.lit(""))
    docs = load(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return sharding.shuffle_to_shards(docs, N_SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def license_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence phrases and detections of every document."""
    return licenses.scan_licenses(load(spark, data_dir, "documents").select("doc_id", "text")).drop("text")


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document benchmark passages cover, and from which items they are."""
    marked = decontamination.mark_passages(
        load(spark, data_dir, "documents").select("doc_id", "text"), load(spark, data_dir, "benchmark"), keep_text=False)
    return marked.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), decontamination.is_contaminated().alias("contaminated"))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The number of tokens of every document under a unigram vocabulary."""
    return token_counts.count_tokens(load(spark, data_dir, "documents"), tokenizer_file("piece_bpe_32k.model"))


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the token ids of all documents as Parquet list columns, then reads their places and checksums back."""
    path = new_folder(spark, "tokens")
    token_store.write_tokens(load(spark, data_dir, "documents").select("doc_id", "text"), path, tokenizer_file("word_bpe_49k.json"), END_ID)
    return token_store.with_checksum(token_store.read_tokens(spark, path)).select("doc_id", "start", "n_tokens", "ids_crc32")


def judged_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """What rules count in every document, and whether their votes keep it."""
    return rule_votes.judge(load(spark, data_dir, "documents").select("doc_id", "text"))


def hard_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives of every hundredth vector; every seventh counts under the next label, so that labels cut across groups."""
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return negatives.mine(load(spark, data_dir, "embeddings").withColumn("label", label), "vec_id % 100 = 0")


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The coordinates of every vector along the leading components of all distinct ones."""
    return whitening.whiten(load(spark, data_dir, "embeddings"))
