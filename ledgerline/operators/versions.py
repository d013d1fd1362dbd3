"""Version-log resolution: copies, newest versions, tombstones and validity.

Every landed row is a record's full state at ``updated_at``; repeated
downloads land identical copies and some versions land late.  Resolution is
done with aggregations rather than windows wherever possible: a ``groupBy``
combines copies map-side, so one hot key or a pile of copies cannot funnel
into a single task.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Newest first: the update instant, then the resource version; among copies the
# latest landing wins.
VERSION_ORDER = ["updated_epoch", "resource_version", "landed_at"]


def _struct(cols: Sequence[str]) -> Column:
    return F.struct(*[F.col(c) for c in cols])


def newest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str] = VERSION_ORDER,
                   deleted: str | None = None) -> DataFrame:
    """One row per key: the row with the greatest ``order`` tuple.

    With ``deleted`` set, keys having any row where that column is true are
    dropped in the same aggregation (null does not count).  Uses one shuffle
    with map-side partial aggregation.
    """
    order = [c for c in order if c in df.columns]
    payload = [c for c in df.columns if c not in keys]
    aggs = [F.max_by(_struct(payload), _struct(order)).alias("_row")]
    if deleted:
        aggs.append(F.max(F.coalesce(F.col(deleted), F.lit(False))).alias("_purged"))
    out = df.groupBy(*keys).agg(*aggs)
    if deleted:
        out = out.where(~F.col("_purged"))
    return out.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in payload]).select(*df.columns)


def deleted_keys(df: DataFrame, keys: Sequence[str], deleted: str = "deleted") -> DataFrame:
    """Keys that have at least one tombstone (``deleted = true``)."""
    return df.where(F.col(deleted) == F.lit(True)).select(*keys).distinct()


def purge_deleted(df: DataFrame, keys: Sequence[str], deleted: str = "deleted") -> DataFrame:
    """Remove every row of a key that was deleted in any version (anti join)."""
    return df.join(deleted_keys(df, keys, deleted), list(keys), "left_anti")


def distinct_versions(df: DataFrame, keys: Sequence[str] = ("entity", "id", "resource_version")) -> DataFrame:
    """One row per version; of its copies the most recently landed one is kept."""
    return newest_per_key(df, keys, order=["landed_at"])


# Width of the time buckets that split one record's versions across tasks (30 days).
BUCKET_SECONDS = 30 * 86400


def validity(versions: DataFrame, keys: Sequence[str] = ("entity", "id"),
             order: Sequence[str] = ("updated_epoch", "resource_version")) -> DataFrame:
    """Adds ``next_epoch``: the next version's ``updated_epoch`` (null for the newest).

    ``versions`` must hold one row per version.  Versions are split into
    30-day buckets of their update time: a window inside each (key, bucket)
    finds the next version there, and the first version of the key's next
    non-empty bucket, found on a per-bucket summary whose size is bounded by
    the number of buckets, covers the last version of each bucket.  No task
    holds all versions of a busy key.
    """
    keys, order = list(keys), list(order)
    bucket = F.floor(F.col("updated_epoch") / BUCKET_SECONDS).cast("bigint")
    v = versions.withColumn("_bucket", bucket)
    inside = Window.partitionBy(*keys, "_bucket").orderBy(*[F.col(c) for c in order])
    v = v.withColumn("_next_inside", F.lead("updated_epoch").over(inside))
    firsts = (v.groupBy(*keys, "_bucket")
              .agg(F.min(_struct(order)).getField("updated_epoch").alias("_first_epoch")))
    following = Window.partitionBy(*keys).orderBy("_bucket")
    firsts = firsts.withColumn("_next_bucket_first", F.lead("_first_epoch").over(following)).drop("_first_epoch")
    out = v.join(firsts, keys + ["_bucket"], "left")
    out = out.withColumn("next_epoch", F.coalesce(F.col("_next_inside"), F.col("_next_bucket_first")))
    return out.drop("_bucket", "_next_inside", "_next_bucket_first")


def earliest_later(versions: DataFrame, value: str, out: str, keys: Sequence[str] = ("entity", "id"),
                   order: Sequence[str] = ("updated_epoch", "resource_version")) -> DataFrame:
    """Adds ``out``: the minimum of ``value`` over the key's newer versions (null for the newest).

    Split by 30-day update buckets like :func:`validity`: a running minimum
    inside each (key, bucket), combined with the minimum over the key's later
    buckets from a per-bucket summary.
    """
    keys, order = list(keys), list(order)
    bucket = F.floor(F.col("updated_epoch") / BUCKET_SECONDS).cast("bigint")
    v = versions.withColumn("_bucket", bucket)
    newer_inside = (Window.partitionBy(*keys, "_bucket").orderBy(*[F.desc(c) for c in order])
                    .rowsBetween(Window.unboundedPreceding, -1))
    v = v.withColumn("_min_inside", F.min(value).over(newer_inside))
    per_bucket = v.groupBy(*keys, "_bucket").agg(F.min(value).alias("_bucket_min"))
    later = (Window.partitionBy(*keys).orderBy(F.desc("_bucket"))
             .rowsBetween(Window.unboundedPreceding, -1))
    per_bucket = per_bucket.withColumn("_min_later", F.min("_bucket_min").over(later)).drop("_bucket_min")
    joined = v.join(per_bucket, keys + ["_bucket"], "left")
    joined = joined.withColumn(out, F.least(F.col("_min_inside"), F.col("_min_later")))
    return joined.drop("_bucket", "_min_inside", "_min_later")


def as_of(events: DataFrame, versions: DataFrame, keys: Sequence[str], at: str, columns: Sequence[str]) -> DataFrame:
    """``events`` with ``columns`` of the newest version of the same keys updated at or before the instant ``at``.

    ``versions`` needs ``updated_epoch`` and ``resource_version``; copies may repeat.  Events without
    a key, an instant or such a version get nulls.  Events and versions meet in 30-day buckets of
    time, and a summary with one row per bucket carries the newest earlier version on, so no task
    holds all versions of a busy key.
    """
    keys, names = list(keys), events.columns
    sound = reduce(and_, [F.col(c).isNotNull() for c in [*keys, at]])
    version = F.struct("updated_epoch", "resource_version", *[F.col(c).alias(f"_of_{c}") for c in columns])
    known = versions.select(*keys, F.col("updated_epoch").alias("_at"), version.alias("_version"))
    asked = events.where(sound).select(*keys, F.col(at).alias("_at"), F.struct(*names).alias("_event"))
    rows = known.unionByName(asked, allowMissingColumns=True).withColumn("_bucket", F.floor(F.col("_at") / BUCKET_SECONDS))
    until_now = Window.partitionBy(*keys, "_bucket").orderBy("_at")  # a range: versions of the same second count
    inside = rows.withColumn("_inside", F.max("_version").over(until_now)).where("_event is not null")
    earlier = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = (rows.groupBy(*keys, "_bucket").agg(F.max("_version").alias("_newest"))
               .select(*keys, "_bucket", F.max("_newest").over(earlier).alias("_earlier")))
    found = F.coalesce("_inside", "_earlier")
    matched = inside.join(carried, [*keys, "_bucket"]).select("_event.*", *[found[f"_of_{c}"].alias(c) for c in columns])
    return matched.unionByName(events.where(~sound), allowMissingColumns=True)


def merge_spans(spans: DataFrame, keys: Sequence[str], start: str = "start", end: str = "end") -> DataFrame:
    """The longest unbroken stretches that the half-open spans of each key cover; touching spans are one."""
    earlier = Window.partitionBy(*keys).orderBy(start, end).rowsBetween(Window.unboundedPreceding, -1)
    so_far = Window.partitionBy(*keys).orderBy(start, end).rowsBetween(Window.unboundedPreceding, 0)
    gap = F.coalesce(F.col(start) > F.max(end).over(earlier), F.lit(True)).cast("int")
    return (spans.withColumn("_gap", gap).withColumn("_stretch", F.sum("_gap").over(so_far))
            .groupBy(*keys, "_stretch").agg(F.min(start).alias(start), F.max(end).alias(end)).drop("_stretch"))
