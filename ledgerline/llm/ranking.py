"""Running totals over groups of any size.

A plain window would bring a whole group to one task.  Here a group is cut into
ranges of its order; the ranges' sums give each range its offset, and a window
works only inside a range.  With about sqrt(rows) ranges, neither step sees more
than about sqrt(rows) rows of a group at once.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RANGE, _OFFSET = "__range", "__offset"


def ranges_for(rows: int) -> int:
    """Ranges that balance the rows in a range against the ranges in a group."""
    return max(1, math.isqrt(max(0, rows)))


def unit(key: Column) -> Column:
    """A signed 64-bit hash as a position in [0, 1), in the same order."""
    return key.cast("double") / F.lit(2.0**64) + F.lit(0.5)


def hashed_share(key: Column, wanted: int, rows: int) -> Column:
    """Whether a row is among about twice ``wanted`` of ``rows`` rows, chosen by a 64-bit hash.

    Filtering by it before an ordered limit keeps what each task hands on small.
    """
    return unit(key) <= F.lit(min(1.0, (2 * wanted + 20) / max(1, rows)))


def running_total(df: DataFrame, value: Column, groups: list[str], position: Column, order: list[Column],
                  ranges: int, name: str) -> DataFrame:
    """``df`` with ``name``: the sum of ``value`` over the earlier rows of the same group.

    ``position`` places a row in [0, 1) and rises with ``order``; it should spread
    evenly.  ``order`` settles ties, so list columns until equal rows are alike.
    Null group values form a group.  ``df`` is read twice: store it first if it is
    costly to compute.
    """
    cut = df.withColumn(_RANGE, F.least(F.floor(position * ranges), F.lit(ranges - 1)).cast("int"))
    sums = cut.groupBy(*groups, _RANGE).agg(F.sum(value).alias(_OFFSET))
    earlier = Window.partitionBy(*groups).orderBy(_RANGE).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select(*[F.col(g).alias(f"__g{i}") for i, g in enumerate(groups)], F.col(_RANGE).alias("__r"),
                          F.coalesce(F.sum(_OFFSET).over(earlier), F.lit(0)).alias(_OFFSET))
    same = F.col(_RANGE) == F.col("__r")
    for i, g in enumerate(groups):
        same = same & F.col(g).eqNullSafe(F.col(f"__g{i}"))
    within = (Window.partitionBy(*groups, _RANGE).orderBy(*order)
              .rowsBetween(Window.unboundedPreceding, -1))
    total = F.col(_OFFSET) + F.coalesce(F.sum(value).over(within), F.lit(0))
    return (cut.join(offsets, same).withColumn(name, total)
            .drop(_RANGE, "__r", _OFFSET, *[f"__g{i}" for i in range(len(groups))]))


def numbered(rows: DataFrame, order: list[str | Column], groups: list[str] | None = None, name: str = "number") -> DataFrame:
    """``rows`` with ``name``: each row's place, from 0, in its group by ``order``.

    Rows are dealt to ranges of the order and stored, so that a hot group lies in many ranges;
    a window numbers the rows of one range, and the sizes of earlier ranges are added.  They are
    stored before, too, as dealing by range reads them twice.
    """
    groups = groups or []
    ranges = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = rows.checkpoint().repartitionByRange(ranges, *groups, *order).withColumn("__part", F.spark_partition_id()).checkpoint()
    return running_total(dealt, F.lit(1), groups, (F.col("__part") + 0.5) / ranges, order, ranges, name).drop("__part")
