"""Importance resampling: draws the documents that look most like a target collection.

Texts are described by runs of one to three words, hashed into buckets.  A bucket's gain says
how much more common its runs are in the target texts than in the corpus, and a document's
weight is the sum of the gains of its runs.  Seeded Gumbel noise on top of the weights turns
the highest scores into a draw without replacement.

Runs are counted for a whole batch of texts at once.  The texts are joined by a separator,
one pass of a regular expression finds all words, and the texts' offsets tell which runs
reach over the end of a text and don't count.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from itertools import starmap
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.ranking import numbered

BUCKETS, LONGEST_RUN = 10_000, 3
#: Bytes of text joined at a time.
BATCH_BYTES = 4_000_000
_WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
_LOWER = bytes.maketrans(bytes(range(0x41, 0x5B)), bytes(range(0x61, 0x7B)))


def _batches(texts: pa.Array) -> Iterator[list[bytes]]:
    held, size = [], 0
    for text in texts:
        held.append((text.as_py() or "").encode())
        size += len(held[-1])
        if size >= BATCH_BYTES:
            yield held
            held, size = [], 0
    if held:
        yield held


def _features(texts: list[bytes], buckets: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For every length of run: the text in which each run lies, and the run's bucket."""
    starts = np.cumsum([0] + [len(t) + 1 for t in texts[:-1]])
    joined = b"\0".join(texts).translate(_LOWER)
    found = [(m[0], m.start()) for m in _WORD.finditer(joined)]
    owner = np.searchsorted(starts, np.fromiter((at for _, at in found), dtype=np.int64, count=len(found)), side="right") - 1
    spaced = [b" " + word for word, _ in found]
    checksum = [crc32(word) for word, _ in found]
    for longer in range(LONGEST_RUN):
        if longer:  # a checksum goes on from that of the run without its last word
            checksum = list(starmap(crc32, zip(spaced[longer:], checksum)))
        first, last = owner[:len(checksum)], owner[longer:]
        whole = first == last
        yield first[whole], np.array(checksum, dtype=np.int64)[whole] % buckets


def bucket_counts(texts: DataFrame, text: str = "text", buckets: int = BUCKETS) -> DataFrame:
    """``bucket`` and ``n``, the number of runs of one to three words that fall into it, over all texts."""
    def counted(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, dtype=np.int64)
        for part in parts:
            for batch in _batches(part.column(0)):
                for _, bucket in _features(batch, buckets):
                    total += np.bincount(bucket, minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["bucket", "n"])

    return texts.select(text).mapInArrow(counted, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))


def bucket_gains(corpus: DataFrame, target: DataFrame, buckets: int = BUCKETS) -> list[int]:
    """Thousandths of the log ratio of each bucket's share in the target to that in the corpus, rounded down.

    Takes two results of ``bucket_counts``; every bucket counts once more than it was seen.
    """
    def counts(rows: DataFrame) -> list[int]:
        seen = dict(rows.select("bucket", "n").collect())  # one row a bucket
        return [seen.get(bucket, 0) for bucket in range(buckets)]

    s, t = counts(corpus), counts(target)
    s_total, t_total = float(sum(s) + buckets), float(sum(t) + buckets)
    return [math.floor(1000 * math.log((t[b] + 1) * s_total / ((s[b] + 1) * t_total))) for b in range(buckets)]


def weigh_texts(docs: DataFrame, gains: list[int]) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features`` (runs) and ``weight``, the sum of the runs' gains, for each row."""
    gain = np.array(gains, dtype=np.int64)

    def weighed(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            rows = []
            for batch in _batches(part.column(1)):
                n, weight, words = (np.zeros(len(batch), dtype=np.int64) for _ in range(3))
                for longer, (owner, bucket) in enumerate(_features(batch, len(gain))):
                    runs = np.bincount(owner, minlength=len(batch))
                    n += runs
                    words += 0 if longer else runs
                    np.add.at(weight, owner, gain[bucket])
                rows.append((words, n, weight))
            columns = [np.concatenate(c) for c in zip(*rows)] or [np.zeros(0, dtype=np.int64)] * 3
            yield pa.RecordBatch.from_arrays([part.column(0), *map(pa.array, columns)],
                                             names=["doc_id", "n_words", "n_features", "weight"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        weighed, "doc_id long, n_words long, n_features long, weight long")


def resample(docs: DataFrame, target: DataFrame, percent: int = 5, min_words: int = 20, seed: int = 42) -> DataFrame:
    """Every row's weight and score, and the ``rank`` of those that are drawn.

    ``docs`` needs ``doc_id`` and ``text``, ``target`` needs ``text``.  Of the rows with
    ``min_words`` or more words, ``percent`` in a hundred are drawn, those with the highest
    scores; ties go to the smaller id, and repeated rows may both be drawn.  The noise depends on
    ``seed`` and ``doc_id`` alone, so reruns agree.  A null text has no runs and weight 0.
    """
    gains = bucket_gains(bucket_counts(docs), bucket_counts(target))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    share = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / F.lit(2.0**32)
    scored = (weigh_texts(docs, gains)
              .withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(share))).cast("long"))
              .withColumn("short", F.col("n_words") < min_words))
    placed = numbered(scored, ["short", F.desc("score"), "doc_id"], name="place")
    drawn = placed.where("not short").count() * percent // 100
    return placed.select("doc_id", "n_features", "weight", "score",
                         F.when(F.col("place") < drawn, F.col("place") + 1).alias("rank"), "n_words")
