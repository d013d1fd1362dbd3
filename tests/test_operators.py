"""Unit tests of the building blocks on small in-memory frames (all values made up for the tests)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.functions.casts import to_flag, to_whole_int
from ledgerline.functions.pricing import distinct_line_amount, sum_field
from ledgerline.functions.time import epoch_to_local
from ledgerline.operators.evolve import conform
from ledgerline.operators.normalize import extract_child
from ledgerline.operators.snapshot import order_snapshot
from ledgerline.operators.versions import newest_per_key


def test_extract_child_lists_and_objects(spark):
    df = spark.createDataFrame(
        [("p1", [("x", 1), ("y", 2)], ("o", 9)), ("p2", [], None), ("p3", None, ("q", 3))],
        "id string, items array<struct<id:string,n:int>>, obj struct<id:string,n:int>")
    items = extract_child(df, "items", {"parent_id": "id"}, ["id", "n"])
    assert sorted(tuple(r) for r in items.collect()) == [("p1", "x", 1), ("p1", "y", 2)]
    objs = extract_child(df, "obj", {"parent_id": "id", "id": "id"}, ["id", "n"])
    assert sorted(tuple(r) for r in objs.collect()) == [("p1", "p1", 9), ("p3", "p3", 3)]


def test_conform_adds_casts_and_passes_through(spark):
    df = spark.createDataFrame([("a", "2.0", 7)], "id string, billing_period string, cf_region int")
    schema = T.StructType.fromDDL("id string, billing_period int, deleted boolean")
    out = conform(df, schema)
    assert out.dtypes == [("id", "string"), ("billing_period", "int"), ("deleted", "boolean"),
                          ("cf_region", "string")]
    assert tuple(out.first()) == ("a", 2, None, "7")


def test_casts_and_line_sums(spark):
    df = spark.createDataFrame(
        [("1.0", [(1, 10), (1, 10), (None, None)]), ("0.0", []), ("x", None)],
        "flag string, lines array<struct<quantity:bigint,amount:bigint>>")
    out = df.select(to_flag("flag").alias("f"), to_whole_int(F.lit("1609459200.0")).alias("i"),
                    sum_field("lines", "amount").alias("s"), distinct_line_amount("lines").alias("d")).collect()
    assert [(r["f"], r["i"], r["s"], r["d"]) for r in out] == [(True, 1609459200, 20, 10.0),
                                                              (False, 1609459200, None, None),
                                                              (None, 1609459200, None, None)]


def test_epoch_to_local_limits(spark):
    df = spark.createDataFrame([(1614567600.0,), (9.9e12,), (None,), (float("nan"),)], "e double")
    out = [r[0] for r in df.select(epoch_to_local("e", F.lit("America/New_York"))).collect()]
    assert out == [dt.datetime(2021, 2, 28, 22, 0), None, None, None]


def test_newest_per_key_purges_tombstoned_keys(spark):
    df = spark.createDataFrame(
        [("a", 1, 10, False), ("a", 2, 20, None), ("b", 1, 10, None), ("b", 2, 20, True), ("c", 5, 1, False)],
        "id string, updated_epoch bigint, resource_version bigint, deleted boolean")
    rows = newest_per_key(df, ["id"], ["updated_epoch", "resource_version"], deleted="deleted").collect()
    assert sorted((r["id"], r["updated_epoch"]) for r in rows) == [("a", 2), ("c", 5)]


def test_order_snapshot(spark):
    df = spark.createDataFrame([("2021-03", "eu", "s1"), ("2021-03", "eu", "s9"), ("2021-03", "us", "s5")],
                               "month string, entity string, id string")
    assert [r["id"] for r in order_snapshot(df).collect()] == ["s9", "s5", "s1"]


def test_bucketed_next_and_earliest_later_match_brute_force(spark):
    import random

    from ledgerline.operators.versions import earliest_later, validity

    rng = random.Random(7)
    rows = []
    for key in ["a", "b", "c"]:
        for rv in range(60):
            epoch = 1_600_000_000 + rng.choice([0, 1, 3600, 86400 * 29, 86400 * 31]) * rng.randint(0, 12)
            rows.append((key, rv, epoch, 1_700_000_000 + rng.randint(0, 10_000)))
    df = spark.createDataFrame(rows, "id string, resource_version bigint, updated_epoch bigint, landed bigint")
    got_next = {(r["id"], r["resource_version"]): r["next_epoch"]
                for r in validity(df, keys=["id"]).collect()}
    got_min = {(r["id"], r["resource_version"]): r["newer_min"]
               for r in earliest_later(df, "landed", "newer_min", keys=["id"]).collect()}
    for key in ["a", "b", "c"]:
        ordered = sorted((r for r in rows if r[0] == key), key=lambda r: (r[2], r[1]))
        for i, r in enumerate(ordered):
            later = ordered[i + 1:]
            assert got_next[(key, r[1])] == (later[0][2] if later else None)
            assert got_min[(key, r[1])] == (min(x[3] for x in later) if later else None)
