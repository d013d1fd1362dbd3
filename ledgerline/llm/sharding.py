"""Shards that all hold the same mixture of sources.

Within each source, rows are ranked in a seeded shuffle; the rank divided by the
source's size spreads the source evenly over (0, 1).  Sorting all rows by that
fraction interleaves the sources in proportion, and cutting the sorted rows into
equal runs gives shards whose sizes differ by one row at most and whose mixtures
agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.ranking import ranges_for, running_total, unit


def interleaved_shards(rows: DataFrame, shards: int, source: str = "source", identity: list[str] | None = None,
                       seed: int = 42) -> DataFrame:
    """``rows`` with ``shard`` (from 0) and ``slot`` (the row's place in its shard, from 0).

    ``identity`` names the columns that tell rows apart and drive the shuffle
    (default: all but ``source``); rows equal in them are interchangeable.  Null
    sources form a source of their own; an empty table gives an empty result.
    Existing columns named ``shard`` or ``slot`` are replaced.  ``rows`` is read
    several times, so pass a stored table.
    """
    rows = rows.drop("shard", "slot")
    identity = identity or [c for c in rows.columns if c != source]
    total = rows.count()
    ranges = ranges_for(total)
    shuffle = F.xxhash64(F.lit(seed), *[F.col(c) for c in identity])
    keyed = rows.withColumn("__key", shuffle)
    ties = [F.col(c) for c in identity]
    ranked = running_total(keyed, F.lit(1), [source], unit(F.col("__key")), [F.col("__key"), *ties], ranges, "__rank")
    sizes = rows.groupBy(F.col(source).alias("__source")).agg(F.count("*").alias("__size"))
    spread = (ranked.join(sizes, F.col(source).eqNullSafe(F.col("__source")))
              .withColumn("__place", (F.col("__rank") + 0.5) / F.col("__size")))
    placed = running_total(spread, F.lit(1), [], F.col("__place"), [F.col("__place"), F.col("__key"), F.col(source), *ties],
                           ranges, "__at")
    shard = F.floor(F.col("__at") * shards / F.lit(max(1, total)))
    return placed.withColumn("shard", _whole(shard)).withColumn(
        "slot", F.col("__at") - _first(F.col("shard"), total, shards)).drop(
        "__key", "__rank", "__source", "__size", "__place", "__at")


def _whole(x: Column) -> Column:
    return x.cast("int")


def _first(shard: Column, total: int, shards: int) -> Column:
    """Place of a shard's first row: the least one whose share of the rows reaches the shard."""
    return F.ceil(shard.cast("long") * F.lit(total) / F.lit(shards)).cast("long")
