"""The corpus operators applied to the tables of a data folder; each job takes (spark, data folder)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import (
    byte_pairs, html_extract, language_id, lm_scoring, merkle, mixing, near_dedup, packing, quality_rules, resampling, secret_scan,
    sharding, topk_search)
from ledgerline.llm.text import words
from ledgerline.session import shared_dir

SHARDS = 8


def _read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    shared_dir(spark)  # checkpoints go to the folder that the cluster shares
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def rate_document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule measures and the verdict for every document."""
    docs = _read(spark, data_dir, "documents").select("doc_id", "source", "text")
    measured = quality_rules.measure_rules(docs).drop("text").checkpoint()
    return quality_rules.judge_documents(measured).select(
        "doc_id", *quality_rules.MEASURES, "base_failed", "kept", "source", "host_faults")


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's shard and its place there; the shards' row counts differ by one at most."""
    text = F.coalesce("text", F.lit(""))
    docs = _read(spark, data_dir, "documents").select(
        "doc_id", "source", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    dealt = sharding.interleaved_shards(docs.checkpoint(), SHARDS)
    return dealt.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                        F.lit(None).cast("int").alias("grown_shard"), "source")


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the training mix takes from every document."""
    docs = _read(spark, data_dir, "documents").select(
        "doc_id", "source", F.size(words(F.col("text"))).cast("long").alias("size"))
    return mixing.mix_sources(docs.checkpoint()).select("doc_id", "size", "source_size", "target", "taken", "source")


def link_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's group of near copies and the one document of it that is kept."""
    return near_dedup.near_duplicates(_read(spark, data_dir, "documents").select("doc_id", "text"))


def scan_document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in every document: counts by pattern, and all spans with those of learned formats."""
    docs = _read(spark, data_dir, "documents").select("doc_id", "text")
    scanned = secret_scan.scan_texts(docs).drop("text").checkpoint()
    found = secret_scan.find_secrets(scanned)
    base = F.filter("secrets", lambda s: ~s.startswith("format:"))

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s.startswith(f"{kind}:"))).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *[count(kind) for kind in secret_scan.KINDS[:3]],
                        F.sha2(F.array_join(base, ","), 256).alias("base_sha256"),
                        F.array_join("secrets", ",").alias("spans"), count("format"))


def pack_training_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents packed into sequences of 2,048 words, copies apart, with their texts."""
    return packing.pack_documents(_read(spark, data_dir, "documents").select("doc_id", "source", "text"), with_text=True)


def search_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest neighbours, by integer inner product, of every fiftieth vector."""
    vectors = _read(spark, data_dir, "embeddings").select(
        F.col("vec_id").alias("id"), topk_search.quantized("embedding").alias("vector"))
    found = topk_search.top_k(vectors, vectors.where("id % 50 = 0"))
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's probability under the language model; one in seven is held out of training."""
    remainder = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 7
    docs = _read(spark, data_dir, "documents").select("doc_id", "text", (remainder == 2).alias("held_out"))
    return lm_scoring.score_texts(docs)


def extract_page_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    return html_extract.extract_main_text(_read(spark, data_dir, "pages"))


def identify_page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every web page, with texts of known language as the model's examples."""
    labelled = _read(spark, data_dir, "documents").select("doc_id", "text", "lang")
    return language_id.identify_languages(_read(spark, data_dir, "pages"), labelled)


def encode_documents(spark: SparkSession, data_dir: str, ranks_file: str | None = None) -> DataFrame:
    """Token counts of every document, with digests of its token ids and of the text decoded from them.

    ``ranks_file`` defaults to a vocabulary for many languages in the folder that the environment
    variable TOKENIZER_DIR names.
    """
    vocabulary = byte_pairs.Vocabulary.read(ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    encoded = byte_pairs.encode_texts(_read(spark, data_dir, "documents").select("doc_id", "text"), vocabulary)
    counted = encoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"), "ids")
    return byte_pairs.decode_ids(counted, vocabulary).withColumn("decoded_sha256", F.sha2("decoded", 256)).drop("decoded")


def resample_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A draw of one document in twenty, those most like the benchmark's texts first."""
    return resampling.resample(_read(spark, data_dir, "documents"), _read(spark, data_dir, "benchmark"))


def prove_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The manifest of all documents, with a trial of its proofs.

    In one document of three, capitals are made small before the proof is checked; the proof
    holds only where that changes nothing.
    """
    small = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    chosen = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 3 == 0
    found = F.when(chosen, merkle.leaf_digest(text=small)).otherwise(merkle.leaf_digest())
    manifest = merkle.build_manifest(_read(spark, data_dir, "documents"), carried={"found": found})
    beside = F.array_join(F.transform("steps", lambda step: merkle.as_text(F.concat(step["left"], step["right"]))), "")
    return (manifest.withColumn("folded_root", merkle.fold(F.col("found"), F.col("steps")))
            .select("doc_id", "leaf", "subroot", "root", F.sha2(beside, 256).alias("proof_sha256"), "folded_root",
                    (F.col("folded_root") == F.col("root")).alias("verified")))
