"""Groups of near-duplicate documents, found with HyperMinHash sketches.

A document is its set of five-word shingles.  Hashes are dealt to 256 buckets; a
bucket's register keeps the smallest hash in floating form: its count of leading
zeros and ten mantissa bits.  Two documents agree in a register about as often as
their sets overlap, so documents that agree in any band of four registers become
candidates.  The share of equal registers, corrected for chance collisions,
estimates the overlap and drops hopeless candidates; the rest are confirmed on full
sets.

Large groups never turn into all pairs.  Documents with equal sets are one class
from the start.  Of the classes that share a band, each is first compared with the
likelier of the smallest and the largest only.  Groups that share a band, but no chain of
confirmed links yet, then meet inside a task, in blocks if they are many.  The task tests
their promising pairs on full sets, the likeliest first and none between groups that it
has joined, and only the links that join groups leave it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.shingles import mixed, shingle_hashes
from ledgerline.operators.components import connected_components

BUCKETS, BAND, MANTISSA = 256, 4, 10
#: Registers packed to longs, and how many of these longs serve as bands.
LONGS, BANDS = BUCKETS // BAND, 32
#: Classes of one band that a task compares at once.
BLOCK = 1000
#: Shingles of one band's classes that a task compares at once.
BLOCK_SHINGLES = 4_000_000
#: Pairs that a task confirms at once.
PAIRS = 2000
_BITS = 8
#: For each bucket, the order in which an empty one borrows from others.
_LENDERS = np.argsort(mixed(np.arange(BUCKETS * BUCKETS, dtype=np.uint64)).reshape(BUCKETS, BUCKETS), axis=1)


def registers(shingles: np.ndarray) -> np.ndarray:
    """The registers of a sorted, non-empty set of hashes."""
    bucket = (shingles >> np.uint64(64 - _BITS)).astype(np.int64)
    first = np.flatnonzero(np.diff(bucket, prepend=-1))
    least = (shingles[first] << np.uint64(_BITS)).astype(np.float64)
    mantissa, exponent = np.frexp(least)
    zeros = np.where(least > 0, 64 - exponent, 63)
    compressed = (zeros << MANTISSA) | (np.maximum(0, mantissa * 2 - 1) * (1 << MANTISSA)).astype(np.int64)
    out = np.zeros(BUCKETS, dtype=np.uint16)
    filled = np.zeros(BUCKETS, dtype=bool)
    out[bucket[first]], filled[bucket[first]] = compressed, True
    empty = np.flatnonzero(~filled)
    if len(empty):
        order = _LENDERS[empty]
        out[empty] = out[order[np.arange(len(empty)), filled[order].argmax(axis=1)]]
    return out


def estimated_overlap(a: np.ndarray, b: np.ndarray, n: np.ndarray, m: np.ndarray) -> np.ndarray:
    """Jaccard similarity from rows of registers and the set sizes, less the collisions expected by chance."""
    ratio = np.maximum(n, m) / np.maximum(1, np.minimum(n, m))
    chance = 0.1699 * 4 * ratio / (1 + ratio) ** 2 / (1 << MANTISSA)
    return ((a == b).mean(axis=1) - chance) / (1 - chance)


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, size, prints, bands = batch.column("doc_id"), [], [], []
        for text in batch.column("text"):
            shingles = shingle_hashes(text.as_py())
            size.append(len(shingles))
            prints.append((np.add.reduce(mixed(shingles)).item(), np.bitwise_xor.reduce(shingles).item()))
            bands.append(registers(shingles).view(np.int64) if len(shingles) else np.zeros(LONGS, dtype=np.int64))
        prints = np.array(prints, dtype=np.uint64).reshape(-1, 2).view(np.int64)
        flat = pa.array(np.concatenate([*bands, np.zeros(0, dtype=np.int64)]))
        lists = pa.ListArray.from_arrays(pa.array(np.arange(0, len(flat) + 1, LONGS, dtype=np.int32)), flat)
        yield pa.RecordBatch.from_arrays([ids, pa.array(size, pa.int64()), pa.array(prints[:, 0]), pa.array(prints[:, 1]),
                                          lists], names=["doc_id", "n_shingles", "print_a", "print_b", "bands"])


def sketches(docs: DataFrame) -> DataFrame:
    """Per document: set size, a 128-bit print of the set, and the registers, four to a long."""
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        _sketch, "doc_id long, n_shingles long, print_a long, print_b long, bands array<long>")


def _estimate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        x, y = (batch.column(c).flatten().to_numpy().view(np.uint16).reshape(-1, BUCKETS) for c in ("bands_a", "bands_b"))
        overlap = estimated_overlap(x, y, *(batch.column(c).to_numpy() for c in ("n_a", "n_b")))
        yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b"), batch.column("n_b"), pa.array(overlap)],
                                         names=["a", "b", "n_b", "overlap"])


def _promising(rows: pa.Table, least: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Positions and estimated overlap of the pairs with a chance of a link between two groups.

    Both share a band and lie in the same place.  Of all the bands that a pair shares, only the
    first one has it.
    """
    place, part, group, band, n = (rows.column(c).to_numpy() for c in ("place", "part", "component", "band", "n_shingles"))
    within = rows.column("within").to_numpy()
    longs = rows.column("bands").combine_chunks().flatten().to_numpy().reshape(-1, LONGS)
    marks = longs.view(np.uint16)
    found = [np.zeros((0, 3))]
    for lag in range(1, len(place)):
        together = place[lag:] == place[:-lag]
        if not together.any():
            break
        x = np.flatnonzero(together & (group[lag:] != group[:-lag]) & (within[lag:] | (part[lag:] != part[:-lag])))
        overlap = estimated_overlap(marks[x], marks[x + lag], n[x], n[x + lag])
        x, overlap = x[overlap >= least], overlap[overlap >= least]
        first = (longs[x, :BANDS] == longs[x + lag, :BANDS]).argmax(axis=1) == band[x]
        found.append(np.stack([x[first], x[first] + lag, overlap[first]], axis=1))
    x, y, overlap = np.concatenate(found).T
    return x.astype(np.int64), y.astype(np.int64), overlap


def _with_partners(least: float):
    """The rows that have a promising partner."""
    def chosen(rows: pa.Table) -> pa.Table:
        x, y, _ = _promising(rows, least)
        return rows.take(pa.array(np.union1d(x, y)))
    return chosen


def _links(least: float, percent: int):
    """Links, decided on the full sets, that join the groups; likeliest pairs come first, joined groups need no more."""
    def links(rows: pa.Table) -> pa.Table:
        x, y, overlap = _promising(rows, least)
        ids, group = rows.column("id").to_pylist(), rows.column("component").to_pylist()
        texts, sets, joined, found = rows.column("text"), {}, {}, []

        def leader(g: int) -> int:
            while g in joined:
                g = joined[g]
            return g

        def shingles(i: int) -> np.ndarray:
            if ids[i] not in sets:
                sets[ids[i]] = shingle_hashes(texts[i].as_py())
            return sets[ids[i]]

        for i in np.argsort(-overlap, kind="stable"):
            a, b = int(x[i]), int(y[i])
            one, other = leader(group[a]), leader(group[b])
            if one != other and _linked(shingles(a), shingles(b), percent):
                joined[max(one, other)] = min(one, other)
                found.append((ids[a], ids[b]))
        return pa.table({"a": pa.array([f[0] for f in found], pa.int64()), "b": pa.array([f[1] for f in found], pa.int64())})
    return links


def _by_place(work):
    """Applies ``work`` to rows sorted by ``place``, never cutting a place."""
    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            held = pa.concat_tables([held, rows]) if held else rows
            place = held.column("place").to_numpy()
            whole = int(np.searchsorted(place, place[-1])) if len(place) else 0  # the last place may go on in the next batch
            if whole:
                yield from work(held.slice(0, whole)).to_batches()
                held = held.slice(whole)
        if held:
            yield from work(held).to_batches()
    return apply


def _crossing_links(shared: DataFrame, classes: DataFrame, texts: DataFrame, groups: DataFrame, least: float,
                    percent: int) -> DataFrame:
    """Links (``a``, ``b``) that join groups whose members share a band.

    Who shares a band is compared inside a task, in blocks if they are many.  A first pass finds the
    rows with a promising partner, and only those are given their texts for the second.
    """
    group = groups.select(F.col("node").alias("id"), "component")
    placed = shared.select("id", "band", "value", "n", "total").join(group, "id", "left").withColumn(
        "component", F.coalesce("component", "id"))
    split = (placed.groupBy("band", "value").agg(F.min("component").alias("x"), F.max("component").alias("y"))
             .where("x < y").select("band", "value"))
    parts = F.greatest(F.ceil(F.col("n") / BLOCK), F.ceil(F.col("total") / BLOCK_SHINGLES)).cast("int")
    other = F.explode(F.sequence(F.lit(0), parts - 1))
    blocks = (placed.join(split, ["band", "value"]).join(classes, "id")
              .withColumn("part", F.pmod(F.xxhash64("id"), parts).cast("int")).withColumn("other", other)
              .withColumn("within", F.col("part") == F.col("other"))
              .withColumn("place", F.xxhash64("band", "value", F.least("part", "other"), F.greatest("part", "other")))
              .select("place", "part", "within", "id", "component", "band", "n_shingles", "bands"))
    chosen = blocks.repartition("place").sortWithinPartitions("place").mapInArrow(
        _by_place(_with_partners(least)), blocks.schema)
    return (chosen.join(texts, "id").repartition("place").sortWithinPartitions("place")
            .mapInArrow(_by_place(_links(least, percent)), "a long, b long"))


def _linked(x: np.ndarray, y: np.ndarray, percent: int) -> bool:
    both = len(np.intersect1d(x, y, assume_unique=True))
    return 100 * both >= percent * (len(x) + len(y) - both)


def _confirm(percent: int):
    def confirm(pairs: pa.Table, texts: pa.Table) -> pa.Table:
        sets = {i: shingle_hashes(t.as_py()) for i, t in zip(texts.column("id").to_pylist(), texts.column("text"))}
        linked = [_linked(sets[a], sets[b], percent) for a, b in zip(pairs.column("a").to_pylist(), pairs.column("b").to_pylist())]
        return pairs.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))
    return confirm


def _estimated(pairs: DataFrame, classes: DataFrame, least: float) -> DataFrame:
    """Distinct pairs whose sketches leave a chance of a link, with the estimate and the set size of ``b``."""
    side = {s: classes.select(F.col("id").alias(s), F.col("n_shingles").alias(f"n_{s}"), F.col("bands").alias(f"bands_{s}"))
            for s in "ab"}
    return (pairs.distinct().join(side["a"], "a").join(side["b"], "b")
            .mapInArrow(_estimate, "a long, b long, n_b long, overlap double").where(F.col("overlap") >= least))


def _confirmed(pairs: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """The pairs that are linked, decided on the full shingle sets.

    ``pairs`` holds ``a``, ``b`` and the set size ``n_b``.  Pairs with the same ``a`` are decided
    together, so that its text travels once for all of them.  If they are many or long, they are cut
    into parts of bounded size, which go to different groups.
    """
    pairs = pairs.select("a", "b", "n_b").checkpoint()

    def parts() -> Column:
        return F.greatest(F.ceil(F.count("*") / PAIRS), F.ceil(F.sum("n_b") / BLOCK_SHINGLES), F.lit(1)).cast("int")

    groups = pairs.agg(parts()).first()[0]
    # At most one ``a`` in ``PAIRS`` pairs or ``BLOCK_SHINGLES`` shingles has several parts.
    cut = pairs.groupBy("a").agg(parts().alias("parts")).where("parts > 1")
    part = F.pmod(F.xxhash64("b"), F.coalesce("parts", F.lit(1)))
    dealt = pairs.join(F.broadcast(cut), "a", "left").select(
        F.pmod(F.pmod(F.xxhash64("a"), F.lit(groups)) + part, F.lit(groups)).alias("group"), "a", "b")
    needed = reduce(DataFrame.union, [dealt.select(F.col("group").alias("at"), F.col(side).alias("id")).distinct() for side in "ab"])
    needed = needed.distinct().join(texts, "id")
    return dealt.groupBy("group").cogroup(needed.groupBy("at")).applyInArrow(_confirm(percent), "a long, b long")


def near_duplicates(docs: DataFrame, percent: int = 75) -> DataFrame:
    """Per document: ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    Documents are linked when ``100 * intersection >= percent * union``.  The component is the
    smallest ``doc_id`` that links reach, and that document alone is kept.  A text without
    words links to nothing.  Rows with a null ``doc_id`` stay by themselves: null component,
    kept.  Two documents at 75 % are missed with a probability of about 1 in 100,000, closer
    ones more rarely.
    """
    least = percent / 100 - 4 * (percent / 100 * (1 - percent / 100) / BUCKETS) ** 0.5
    sketched = sketches(docs).checkpoint()
    usable = sketched.where("n_shingles > 0 and doc_id is not null")
    sets = usable.groupBy("print_a", "print_b").agg(F.min("doc_id").alias("id"))
    classes = usable.withColumnRenamed("doc_id", "id").join(sets, ["id", "print_a", "print_b"]).select(
        "id", "n_shingles", "bands").dropDuplicates(["id"]).checkpoint()

    entries = classes.select("id", "n_shingles", F.posexplode(F.slice("bands", 1, BANDS)).alias("band", "value")).repartition("band", "value")
    ends = entries.groupBy("band", "value").agg(F.min("id").alias("low"), F.max("id").alias("high"),
                                                F.count("*").alias("n"), F.sum("n_shingles").alias("total")).where("low < high")
    shared = entries.drop("n_shingles").join(ends, ["band", "value"]).checkpoint()
    sharing = shared.select("id").distinct()
    classes = classes.join(sharing, "id", "left_semi").checkpoint()
    to_ends = shared.select("id", F.explode(F.array_distinct(F.array("low", "high"))).alias("end")).where("id <> end")
    first = _estimated(to_ends.select(F.least("id", "end").alias("a"), F.greatest("id", "end").alias("b")), classes, least)
    nearest = Window.partitionBy("b").orderBy(F.desc("overlap"), "a")
    best = first.withColumn("rank", F.row_number().over(nearest)).where("rank = 1")
    texts = (docs.select(F.col("doc_id").cast("long").alias("id"), "text")
             .join(sharing, "id", "left_semi").dropDuplicates(["id"]).checkpoint())
    links = _confirmed(best, texts, percent).checkpoint()
    joined = connected_components(links)
    crossing = _crossing_links(shared, classes, texts, joined, least, percent)
    # Groups found so far stand for their links, so only what crosses between them is left to follow.
    groups = connected_components(joined.select(F.col("node").alias("a"), F.col("component").alias("b")).unionByName(crossing))

    member = sets.join(groups.withColumnRenamed("node", "id"), "id", "left").select(
        "print_a", "print_b", F.coalesce("component", "id").alias("class_component"))
    component = F.when(F.col("n_shingles") > 0, F.coalesce("class_component", "doc_id")).otherwise(F.col("doc_id"))
    return (sketched.select("doc_id", "n_shingles", "print_a", "print_b").join(member, ["print_a", "print_b"], "left")
            .withColumn("component_id", F.when(F.col("doc_id").isNotNull(), component))
            .select("doc_id", "n_shingles", "component_id",
                    F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept")))
