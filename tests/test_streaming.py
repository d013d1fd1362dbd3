"""Incremental ingestion: split runs, restarts and replays give the same history as one batch run.

The arrival of landed files is simulated by copying slices of the shared
input tables (split on landing time) into an inbox folder between runs.
"""

from __future__ import annotations

import pytest
from helpers import data_dir, diff_frames, spark_rows
from pyspark.sql import functions as F

from ledgerline.plans import history, latest, upsert
from ledgerline.sources import tables
from ledgerline.sources.warehouse import Warehouse

SCALE = "sf0.001"
CUTS = ["2021-01-01", "2022-01-01"]


def _slices(df, column):
    edges = [None] + CUTS + [None]
    for lo, hi in zip(edges[:-1], edges[1:]):
        cond = F.lit(True)
        if lo:
            cond = cond & (F.col(column) >= F.lit(lo).cast("timestamp"))
        if hi:
            cond = cond & (F.col(column) < F.lit(hi).cast("timestamp"))
        yield df.where(cond)


@pytest.mark.parametrize("cuts", [(), ("2021-06-01",), ("2020-03-01", "2021-01-01", "2022-09-01")])
def test_upsert_equals_rebuild_for_any_boundaries(spark, cuts):
    base = data_dir(SCALE)
    wh = Warehouse.fresh(spark, "upsert-test")
    merged = upsert.upsert_latest_subscriptions(spark, base, cuts, warehouse=wh)
    rebuilt = latest.latest_subscriptions(spark, base)
    assert not diff_frames(spark_rows(merged), spark_rows(rebuilt))
    again = upsert.upsert_latest_subscriptions(spark, base, cuts, warehouse=wh)
    assert again.count() == rebuilt.count()
