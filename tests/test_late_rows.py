"""Late rows: refreshed snapshots, restated months and what a report day sees."""

from __future__ import annotations

import datetime as dt

from helpers import data_dir, diff_frames, spark_rows
from pyspark.sql import functions as F

from ledgerline.operators.snapshot import SNAPSHOT_COLUMNS, monthly_state
from ledgerline.plans import monthly, restatement
from ledgerline.sources.warehouse import Warehouse


def test_refreshed_months_equal_a_backfill_and_a_rerun_changes_nothing(spark, tmp_path):
    wh = Warehouse.at(spark, str(tmp_path), "refresh_twice")
    base, months = data_dir("sf0.001"), ("2022-06", "2022-12")
    first = restatement.refresh_snapshots(spark, base, *months, warehouse=wh).collect()
    assert first and all(r.rows_after == r.rows_before + r.added - r.removed for r in first)
    stored = spark_rows(spark.table(wh.table("monthly_snapshot")).select(*SNAPSHOT_COLUMNS))
    assert not diff_frames(stored, spark_rows(monthly.snapshot_frame(spark, base, *months)))
    assert restatement.refresh_snapshots(spark, base, *months, warehouse=wh).collect() == []


def test_first_report_that_sees_a_row(spark):
    landed = [dt.datetime(2021, 3, 1, 23, 59, tzinfo=dt.timezone.utc), dt.datetime(2021, 3, 2, tzinfo=dt.timezone.utc)]
    rows = spark.createDataFrame([(t,) for t in landed], "landed_at timestamp")
    seen = rows.select(restatement.first_report_with("landed_at", 2).alias("o")).collect()
    assert [r.o for r in seen] == [2021 * 12 + 1, 2021 * 12 + 2]  # the reports of February and March


def test_a_version_seen_after_a_newer_one_never_counts(spark):
    rows = spark.createDataFrame(
        [("a", "old", dt.datetime(2021, 1, 5), 1, 1, 2021 * 12 + 2), ("a", "new", dt.datetime(2021, 2, 5), 2, 1, 2021 * 12 + 1)],
        "id string, name string, updated_at timestamp_ntz, updated_epoch long, resource_version long, seen long")
    state = monthly_state(rows, ["id"], 2021 * 12, 2021 * 12 + 3, seen="seen")
    found = {(r.month_ord - 2021 * 12, r.name) for r in state.select(F.col("month_ord"), "name").collect()}
    assert found == {(1, "new"), (2, "new"), (3, "new")}
