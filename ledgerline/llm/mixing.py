"""Mixing sources to target weights, measured in words.

Every source gets a budget of words.  Its documents are put in hash-random order,
a distributed running total says how many words come before each of them, and the
order is cut where the budget ends.  A budget above the source's size reads the
source again from the start, as a further epoch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.ranking import ranges_for, running_total, unit

WEIGHTS = (5.0, 2.0, 1.0)


def source_targets(totals: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = 1.5,
                   epochs: float = 2.0) -> DataFrame:
    """Adds ``target`` to one row per source (``source``, ``source_size``).

    Sources in code point order, null last, take ``weights`` in turn.  ``share``
    times all words are dealt by weight; no source gets more than ``epochs`` times
    its size, and what it leaves goes to the others by weight.  The fair level of
    words per weight is found in one pass over the sources, ordered by the level at
    which each is full.  Sources are few here: each has a weight of its own.
    """
    everything = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights))) + 1
    limit = F.col("source_size") * F.lit(float(epochs))
    full_at = Window.orderBy("__full", F.col("source").asc_nulls_last())
    capped_before = F.coalesce(F.sum("__limit").over(full_at.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    weight_left = F.sum("__weight").over(full_at.rowsBetween(0, Window.unboundedFollowing))
    level = (F.col("__words") - F.col("__capped")) / F.col("__left")
    open_level = F.when(F.col("__level") <= F.col("__full"), F.struct("__full", "__level"))
    return (totals
            .withColumn("__weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn))
            .withColumn("__limit", limit)
            .withColumn("__full", F.col("__limit") / F.col("__weight"))
            .withColumn("__words", F.sum("source_size").over(everything) * F.lit(float(share)))
            .withColumn("__capped", capped_before)
            .withColumn("__left", weight_left)
            .withColumn("__level", level)
            .withColumn("__fair", F.min(open_level).over(everything)["__level"])
            .withColumn("target", F.coalesce(F.least(F.col("__limit"), F.col("__fair") * F.col("__weight")),
                                             F.col("__limit")))
            .select("source", "source_size", "target"))


def mix_sources(docs: DataFrame, size: str = "size", identity: list[str] | None = None,
                weights: tuple[float, ...] = WEIGHTS, share: float = 1.5, epochs: float = 2.0,
                seed: int = 42) -> DataFrame:
    """``docs`` with ``source_size``, ``target`` and ``taken``, the words that the mix takes of each row.

    ``docs`` needs ``source`` and the whole-number column ``size``.  Each source's
    ``taken`` adds up to its target, rounded; only the document on the cut is taken
    in part.  ``identity`` names the columns that tell rows apart (default:
    ``doc_id``); the order depends on them and ``seed`` alone, so reruns agree.
    Rows of size 0 take nothing, and existing columns with the new names are
    replaced.  ``docs`` is read several times, so pass a stored table.
    """
    docs = docs.drop("source_size", "target", "taken")
    names = identity or ["doc_id"]
    keyed = docs.withColumn("__key", F.xxhash64(F.lit(seed), *[F.col(c) for c in names], F.col(size)))
    order = [F.col("__key"), *[F.col(c) for c in names], F.col(size)]
    placed = running_total(keyed, F.col(size), ["source"], unit(F.col("__key")), order, ranges_for(docs.count()),
                           "__before")
    totals = docs.groupBy("source").agg(F.sum(size).alias("source_size"))
    targets = source_targets(totals, weights, share, epochs).withColumnRenamed("source", "__source")
    return (placed.join(targets, F.col("source").eqNullSafe(F.col("__source")))
            .withColumn("taken", _taken(F.col(size)))
            .drop("__key", "__before", "__source"))


def _taken(size: Column) -> Column:
    whole = F.greatest(F.col("source_size"), F.lit(1))
    budget = F.round("target").cast("long")
    rounds = F.floor(budget / whole).cast("long")
    rest = budget - rounds * whole
    return rounds * size + F.greatest(F.lit(0).cast("long"), F.least(size, rest - F.col("__before")))
