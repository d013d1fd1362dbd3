"""Keep the latest-subscriptions table current by merging landed batches into it.

The stored table is Parquet partitioned by a hash bucket of the key
(entity, id).  Merging a batch rewrites only the buckets its keys fall in:
stored rows of those buckets and the batch's rows are reduced to the newest
version per key in one aggregation, the result is checkpointed (cutting the
lineage to the files about to be replaced) and written back with dynamic
partition overwrite.  Keys that ever received a tombstone stay in the table
as tombstone rows so that an older version landing later cannot revive them;
readers filter them out.  A log of merged batch ids makes a rerun a no-op.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline import schemas as S
from ledgerline.operators import normalize as N
from ledgerline.plans import history as H
from ledgerline.sources.sinks import append_raw, read_back
from ledgerline.sources.warehouse import Warehouse, path_exists

KEY = ["entity", "id"]
ORDER = ["updated_epoch", "resource_version", "landed_at"]
BUCKETS = 64
BUCKET_COL = "key_bucket"
TOMBSTONE_COL = "is_tombstone"
RAW_COLUMNS = [c for c, _ in S.RAW_SUBSCRIPTION_COLUMNS]
DEFAULT_BOUNDARIES = ("2021-01-01", "2022-01-01")


def _bucket(buckets: int):
    return F.pmod(F.xxhash64(*[F.col(k) for k in KEY]), F.lit(buckets)).cast("int")


def merged_batches(spark: SparkSession, log_path: str) -> set[str]:
    """Ids of the batches already merged (a small log, one row per batch)."""
    if not path_exists(spark, log_path):
        return set()
    return {r[0] for r in read_back(spark, log_path).select("batch").collect()}


def merge_batch(spark: SparkSession, batch: DataFrame, table_path: str, log_path: str, batch_name: str,
                buckets: int = BUCKETS, already_merged: set[str] | None = None) -> bool:
    """Merge raw subscription rows of one batch into the stored table; False when already merged.

    ``already_merged`` is the merged-batch log as read by the caller; without
    it the log is read here.
    """
    merged = already_merged if already_merged is not None else merged_batches(spark, log_path)
    if batch_name in merged:
        return False
    incoming = (batch.select(*RAW_COLUMNS)
                .withColumn(TOMBSTONE_COL, F.coalesce(F.col("deleted"), F.lit(False)))
                .withColumn(BUCKET_COL, _bucket(buckets)))
    if path_exists(spark, table_path):
        # Touched buckets are at most ``buckets`` values, so the semi join side is bounded.
        touched = incoming.select(BUCKET_COL).distinct()
        stored = (spark.read.schema(incoming.schema).parquet(table_path)
                  .join(F.broadcast(touched), BUCKET_COL, "left_semi"))
        incoming = incoming.unionByName(stored)
    payload = [c for c in incoming.columns if c not in KEY + [BUCKET_COL, TOMBSTONE_COL]]
    merged = (incoming.groupBy(*KEY, BUCKET_COL)
              .agg(F.max_by(F.struct(*payload), F.struct(*ORDER)).alias("_row"),
                   F.max(TOMBSTONE_COL).alias(TOMBSTONE_COL)))
    result = merged.select(*KEY, "_row.*", TOMBSTONE_COL, BUCKET_COL).checkpoint(eager=True)
    (result.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(BUCKET_COL).parquet(table_path))
    append_raw(spark.createDataFrame([(batch_name,)], "batch string"), log_path, partition_by=())
    return True


def live_rows(spark: SparkSession, table_path: str) -> DataFrame:
    """The merged table as readers see it: live keys only, raw columns in order."""
    return read_back(spark, table_path).where(~F.col(TOMBSTONE_COL)).select(*RAW_COLUMNS)


def batch_windows(boundaries: Sequence[str]) -> list[tuple[str, _dt.datetime | None, _dt.datetime | None]]:
    """Half-open landed_at windows split at the boundaries, from the beginning to the end of time."""
    cuts = [_dt.datetime.fromisoformat(b).replace(tzinfo=_dt.timezone.utc) for b in boundaries]
    edges = [None] + cuts + [None]
    out = []
    for lo, hi in zip(edges[:-1], edges[1:]):
        name = f"{lo.isoformat() if lo else '-inf'}..{hi.isoformat() if hi else '+inf'}"
        out.append((name, lo, hi))
    return out


def upsert_latest_subscriptions(spark: SparkSession, base_dir: str,
                                boundaries: Sequence[str] = DEFAULT_BOUNDARIES,
                                warehouse: Warehouse | None = None) -> DataFrame:
    """Merge the landed feed batch by batch (split on landed_at) into the latest-subscriptions table."""
    wh = warehouse or Warehouse.fresh(spark, "upsert")
    table_path, log_path = wh.path("latest_subscriptions"), wh.path("_merged_batches")
    raw = N.raw_subscriptions(H.localized_subscriptions(spark, base_dir))
    merged = merged_batches(spark, log_path)
    for name, lo, hi in batch_windows(boundaries):
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col("landed_at") >= F.lit(lo))
        if hi is not None:
            cond = cond & (F.col("landed_at") < F.lit(hi))
        if merge_batch(spark, raw.where(cond), table_path, log_path, name, already_merged=merged):
            merged.add(name)
    return live_rows(spark, table_path)
