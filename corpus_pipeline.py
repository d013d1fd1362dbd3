"""Turns a table of documents into packed training sequences.

Each stage takes (spark, docs, data folder), works on all that the stage before it kept, and
returns the columns of ``documents``; the last returns the packed sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import mixing, near_dedup, packing, quality_rules, secret_scan
from ledgerline.llm.text import words
from ledgerline.session import shared_dir, stored


def _apart(docs: DataFrame, used: list[str]) -> DataFrame:
    """The documents with all columns but ``used`` renamed, so that none clashes with what an operator adds."""
    return docs.select(*used, *[F.col(f"`{c}`").alias(f"__of_{c}") for c in docs.columns if c not in used])


def _restored(rows: DataFrame, columns: list[str], used: list[str]) -> DataFrame:
    """The columns as they were before ``_apart``."""
    return rows.select(*[c if c in used else F.col(f"`__of_{c}`").alias(c) for c in columns])


def quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops the documents that the quality rules reject."""
    used = ["source", "text"]
    measured = stored(quality_rules.measure_rules(_apart(docs, used)), "measured")
    return _restored(quality_rules.judge_documents(measured).where("kept"), docs.columns, used)


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each group of near copies.

    Rows are told apart by id and text together: ids may be missing or used for several texts, and
    of rows that share both one stays.
    """
    shared_dir(spark)
    used = ["doc_id", "text"]
    rows = _apart(docs, used).withColumn("__row", F.xxhash64("doc_id", "text"))
    groups = near_dedup.near_duplicates(rows.select(F.col("__row").alias("doc_id"), "text"))
    kept = rows.join(groups.where("not kept").select(F.col("doc_id").alias("__row")), "__row", "left_anti")
    return _restored(kept.dropDuplicates(["__row"]), docs.columns, used)


def secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replaces every credential by a placeholder."""
    used = ["text"]
    clean = secret_scan.redact_secrets(stored(secret_scan.scan_texts(_apart(docs, used)), "scanned"))
    return _restored(clean, docs.columns, used).withColumn("n_chars", F.length("text").cast("long"))


def mixture(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Takes each source's documents up to its budget of words, once or more.

    The document on which a budget ends is taken whole.
    """
    shared_dir(spark)
    used = ["doc_id", "source", "text"]
    sized = _apart(docs, used).withColumn("size", F.size(words(F.col("text"))).cast("long")).withColumn("print", F.xxhash64("text"))
    # The rows go through the mix whole, since ids may be null or repeated.
    taken = mixing.mix_sources(sized, identity=["doc_id", "print"]).where("taken > 0")
    times = F.ceil(F.col("taken") / F.col("size")).cast("int")
    return _restored(taken.withColumn("__time", F.explode(F.sequence(F.lit(1), times))), docs.columns, used)


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Packs the documents into sequences of 2,048 words, copies apart."""
    return packing.pack_documents(docs, with_text=True)


STAGES = [
    ("quality rules", quality),
    ("near duplicates", near_duplicates),
    ("secrets", secrets),
    ("source mixture", mixture),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the folder's ``documents``, each written and read again by the next."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, data_dir)
