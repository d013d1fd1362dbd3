"""Exact top-k search by inner product, reading sorted lists without random access.

Every component of the candidate vectors is a list sorted by value.  A query reads the
lists from their favourable ends, all to the same depth.  What has been read of a
candidate, plus the worst and the best that each unread component can still be, gives its
score a lower and an upper bound.  A candidate whose upper bound stays below the k-th best lower
bound is an outsider.  A query reads on until all but a few candidates are outsiders; only the
scores of those few are then completed.  Where the bounds exclude too little, as on vectors without
structure, a query reads its lists to the end.

Both tables are cut into blocks.  Blocks of candidates are dealt to as many parts as there are,
and every part gets all blocks of queries, one at a time, so memory stays bounded at any size.  Each meeting returns its k best,
and a window picks the k best of all.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK = 4096
#: Parts of each list after which a query checks its bounds; it may then read to the end.
DEPTHS = (1 / 16, 1 / 8, 1 / 4, 1 / 2)
#: Candidates for each place among the best at which a query stops reading.
FEW = 4
_BLOCKS = "width int, ids binary, vectors binary"


def quantized(vector: str = "embedding"):
    """The vector with each component x as floor(256 * x); null if it, or a component, is missing or not finite."""
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * 256).cast("double"))
    sound = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(sound & (F.size(vector) > 0), whole)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of up to ``BLOCK`` vectors of one length, as bytes."""
    held: dict[int, list] = {}

    def packed(width: int, rows: list) -> pa.RecordBatch:
        ids = np.array([r[0] for r in rows], dtype=np.int64)
        return pa.RecordBatch.from_pydict({"width": pa.array([width], pa.int32()), "ids": [ids.tobytes()],
                                           "vectors": [np.concatenate([r[1] for r in rows]).tobytes()]})

    for batch in batches:
        for i, vector in zip(batch.column("id").to_pylist(), batch.column("vector")):
            values = vector.values.to_numpy()
            rows = held.setdefault(len(values), [])
            rows.append((i, values))
            if len(rows) == BLOCK:
                yield packed(len(values), held.pop(len(values)))
    for width, rows in held.items():
        yield packed(width, rows)


def read_lists(queries: np.ndarray, vectors: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Which candidates (rows) may be among each query's (columns) best, and the part of the lists it has read."""
    lists = np.sort(vectors, axis=0)
    last = len(vectors) - 1
    alive, read = np.ones((len(vectors), len(queries)), dtype=bool), np.ones(len(queries))
    reading = np.arange(len(queries))
    for depth in DEPTHS if len(vectors) > FEW * (k + 1) else ():
        up, down = np.maximum(queries[reading], 0).T, np.minimum(queries[reading], 0).T
        top, bottom = lists[last - int(last * depth)], lists[int(last * depth)]
        # Read values count as they are; unread ones lie between the list's far end and the reading point.
        lower = np.where(vectors >= top, vectors, lists[0]) @ up + np.where(vectors <= bottom, vectors, lists[last]) @ down
        upper = np.maximum(vectors, top) @ up + np.minimum(vectors, bottom) @ down
        # One place more than asked for, since the query itself may be a candidate.
        alive[:, reading] &= upper >= np.partition(lower, last - k, axis=0)[last - k]
        few = alive[:, reading].sum(axis=0) <= FEW * (k + 1)
        read[reading[few]] = depth
        reading = reading[~few]
        if not len(reading):
            break
    return alive, read


def best_in_block(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray,
                  k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each query, the ids and scores of its k best candidates, ties to smaller ids."""
    alive, _ = read_lists(queries, vectors, k)
    for j, query in enumerate(queries):
        left = np.flatnonzero(alive[:, j])
        scores, names = vectors[left] @ query, ids[left]
        other = names != query_ids[j]
        scores, names = scores[other], names[other]
        if len(scores) > k:
            enough = scores >= np.partition(scores, len(scores) - k)[len(scores) - k]
            scores, names = scores[enough], names[enough]
        order = np.lexsort((names, -scores))[:k]
        yield int(query_ids[j]), names[order], scores[order]


def _meet(k: int):
    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                side = {s: np.frombuffer(row[f"vectors_{s}"]).reshape(-1, row["width"]) for s in "qc"}
                ids = {s: np.frombuffer(row[f"ids_{s}"], dtype=np.int64) for s in "qc"}
                found = list(best_in_block(side["q"], ids["q"], side["c"], ids["c"], k))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat([q for q, _, _ in found], [len(n) for _, n, _ in found]).astype(np.int64)),
                     pa.array(np.concatenate([n for _, n, _ in found])),
                     pa.array(np.concatenate([s for _, _, s in found]).astype(np.int64))], names=["query_id", "id", "score"])
    return meet


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """``query_id``, ``rank`` from 1, ``id`` and ``score`` of each query's k best candidates.

    Both tables hold ``id`` and ``vector``, an array of whole numbers as doubles; scores are exact up
    to 2**53.  Rows with a null id or vector take no part, a candidate with the query's own id
    is left out, and vectors of another length than the query's do not match it.
    """
    parts = max(1, -(-vectors.count() // BLOCK))
    every = F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))
    side = {}
    for name, table in (("c", vectors), ("q", queries)):
        rows = table.select(F.col("id").cast("long"), "vector").where("id is not null and vector is not null")
        blocks = rows.mapInArrow(_blocks, _BLOCKS).toDF("width", f"ids_{name}", f"vectors_{name}")
        part = every if name == "q" else F.pmod(F.xxhash64("ids_c"), F.lit(parts)).cast("int")
        # A fixed number of parts keeps Spark from joining these few but costly rows in one task.
        side[name] = blocks.withColumn("part", part).repartition(parts, "width", "part")
    found = side["c"].join(side["q"], ["width", "part"]).mapInArrow(_meet(k), "query_id long, id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", "id", "score")
