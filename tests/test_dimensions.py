"""Reference lists from multi-line JSON documents or Parquet."""

import json

from cellflow.operators.joins import bounded_broadcast, with_towers
from cellflow.sources.dimensions import read_dimension


def test_multiline_json_and_parquet_give_the_same_list(spark, data_root, scratch):
    towers = spark.read.parquet(f"{data_root}/odd/towers.parquet")
    rows = [r.asDict() for r in towers.collect()]
    path = f"{scratch}/towers.json"
    with open(path, "w", encoding="utf-8") as out:
        json.dump(rows, out, indent=2, ensure_ascii=False)
    from_json = read_dimension(spark, path, schema=towers.schema)
    from_parquet = read_dimension(spark, f"{data_root}/odd/towers.parquet")
    assert from_json.exceptAll(from_parquet).count() == 0 and from_parquet.exceptAll(from_json).count() == 0


def test_broadcast_only_when_proven_small(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        small = spark.range(10)
        big = spark.range(1000)
        hinted = bounded_broadcast(small, max_rows=10)
        assert "broadcast" in hinted._jdf.queryExecution().logical().toString().lower()
        assert bounded_broadcast(big, max_rows=10) is big
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_tiny_lists_are_left_to_the_planner(spark, data_root):
    towers = spark.read.parquet(f"{data_root}/sf0.001/towers.parquet")
    assert bounded_broadcast(towers) is towers
    cdrs = spark.createDataFrame([("T1",)], "towerId string")
    plan = with_towers(cdrs, towers)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan


def test_duplicate_tower_rows_multiply(spark):
    cdrs = spark.createDataFrame([("T1", 1), ("T2", 2), (None, 3)], "towerId string, n int")
    towers = spark.createDataFrame(
        [("T1", "a", None, None, None, None), ("T1", "b", None, None, None, None)],
        "towerId string, Name string, Address string, City string, Longitude double, Latitude double",
    )
    got = sorted((r.n, r.Name) for r in with_towers(cdrs, towers).collect())
    assert got == [(1, "a"), (1, "b"), (2, None), (3, None)]
