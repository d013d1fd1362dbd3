"""The language of web pages, from all evidence on a page and its host.

The text votes with the likelihood of its character sequences.  The language that the
markup declares, and the suffix of the address, count as much as they have proved to agree
with the texts of all pages.  The prior is the host's own mixture of languages, smoothed
towards that of its domain, and the domain's towards that of all pages.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.markup import text_blocks
from ledgerline.llm.shingles import mixed

SPACE = 1 << 14
_DECLARED = re.compile(r"""<html\b[^>]*?\blang\s*=\s*["']?([a-zA-Z]{2,3})""", re.IGNORECASE)


def sequence_counts(text: str) -> np.ndarray:
    """Hashed three-byte sequences of a text, A-Z as a-z, counted."""
    data = np.frombuffer(f" {text} ".lower().encode("utf-8", "replace"), dtype=np.uint8).astype(np.uint64)
    keys = (data[:-2] << np.uint64(16)) | (data[1:-1] << np.uint64(8)) | data[2:]
    return np.bincount((mixed(keys) % np.uint64(SPACE)).astype(np.int64), minlength=SPACE)


def learn_languages(labelled: DataFrame, sample: int = 300) -> tuple[list[str], np.ndarray]:
    """Languages and their log probabilities of character sequences.

    ``labelled`` holds ``doc_id``, ``text`` and ``lang``.  Of each language, the ``sample`` texts with the
    smallest hashes are read; more would not change the table much.
    """
    by_hash = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = (labelled.where("lang is not null and doc_id is not null").select("doc_id", "lang")
              .withColumn("rank", F.row_number().over(by_hash)).where(F.col("rank") <= sample).select("doc_id"))
    counts: dict[str, np.ndarray] = {}
    for lang, text in labelled.where("lang is not null").join(chosen, "doc_id", "left_semi").select("lang", "text").toLocalIterator():
        counts[lang] = counts.get(lang, 0) + sequence_counts(text or "")
    names = sorted(counts) or ["und"]
    table = np.stack([counts.get(n, np.zeros(SPACE)) + 0.5 for n in names])
    return names, np.log(table / table.sum(axis=1, keepdims=True))


def _read_pages(names: list[str], table: np.ndarray, weight: float):
    def read(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            declared, votes = [], []
            for page in part.column("html"):
                page = page.as_py() or ""
                found = _DECLARED.search(page)
                declared.append(found[1].lower() if found else None)
                seen = sequence_counts(" ".join(b.text for b in text_blocks(page)))
                # Neighbouring sequences repeat each other's evidence, so long texts count by the root of their length.
                logs = table @ seen * (weight / max(1.0, float(seen.sum()) ** 0.5))
                votes.append(logs - logs.max())
            yield pa.RecordBatch.from_arrays(
                [part.column("page_id"), part.column("url"), pa.array(declared, pa.string()),
                 pa.array([v.tolist() for v in votes], pa.list_(pa.float64()))], names=["page_id", "url", "declared", "votes"])
    return read


def _shares(rows: DataFrame, keys: list[str], names: list[str], prefix: str) -> DataFrame:
    """Pages by language of their text, in total and per language, for each value of ``keys``."""
    return rows.groupBy(*keys).agg(*[F.sum((F.col("text_language") == n).cast("double")).alias(f"{prefix}{i}") for i, n in enumerate(names)])


def _joined(rows: DataFrame, shares: DataFrame, key: str) -> DataFrame:
    return rows.join(shares.withColumnRenamed(key, "__key"), F.col(key).eqNullSafe(F.col("__key")), "left").drop("__key")


def identify_languages(pages: DataFrame, labelled: DataFrame, strength: float = 10.0, weight: float = 1.0) -> DataFrame:
    """``page_id``, ``url``, ``language``, ``confidence``, ``text_language`` and ``declared`` of every page.

    ``strength`` is the number of pages that a wider level's mixture counts for.  Without text, the
    other evidence decides; a page with none gets the commonest language.
    """
    names, table = learn_languages(labelled)
    read = (pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), "html")
            .mapInArrow(_read_pages(names, table, weight), "page_id long, url string, declared string, votes array<double>"))
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1))
    languages = F.array(*[F.lit(n) for n in names])
    rows = (read.withColumn("host", host)
            .withColumn("domain", F.regexp_extract("host", r"([^.]*\.[^.]*)$", 1))
            .withColumn("suffix", F.substring_index("host", ".", -1))
            .withColumn("text_language", F.when(F.array_min("votes") < 0, F.element_at(languages, F.array_position("votes", F.array_max("votes")).cast("int"))))
            ).checkpoint()
    overall = _shares(rows, [], names, "all").first()
    overall = np.array([x or 0.0 for x in overall]) + 1.0
    overall = overall / overall.sum()
    for key, prefix in (("host", "h"), ("domain", "d"), ("suffix", "s"), ("declared", "m")):
        rows = _joined(rows, _shares(rows, [key], names, prefix), key)

    def total(prefix: str) -> Column:
        return sum((F.coalesce(f"{prefix}{i}", F.lit(0.0)) for i in range(len(names))), F.lit(0.0))

    def smoothed(prefix: str, i: int, wider: Column) -> Column:
        return (F.coalesce(f"{prefix}{i}", F.lit(0.0)) + strength * wider) / (total(prefix) + strength)

    def evidence(i: int) -> Column:
        base = F.lit(float(overall[i]))
        prior = smoothed("h", i, smoothed("d", i, base))
        clues = F.log(smoothed("s", i, base) / base) + F.when(F.col("declared").isNotNull(), F.log(smoothed("m", i, base) / base)).otherwise(0.0)
        return F.get("votes", F.lit(i)) + F.log(prior) + clues

    scored = rows.withColumn("scores", F.array(*[evidence(i) for i in range(len(names))])).withColumn("best", F.array_max("scores"))
    return scored.select(
        "page_id", "url", F.element_at(languages, F.array_position("scores", F.col("best")).cast("int")).alias("language"),
        (1 / F.aggregate("scores", F.lit(0.0), lambda t, x: t + F.exp(x - F.col("best")))).alias("confidence"), "text_language", "declared")
