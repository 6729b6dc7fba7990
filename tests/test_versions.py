"""Versioned publishing of a small table."""

import os

from cellflow.sinks.versions import VersionedTable, read_current


def test_publish_keeps_only_the_current_version_of_a_run(spark, scratch):
    table = VersionedTable(f"{scratch}/t")
    for version in range(3):
        table.publish(spark.createDataFrame([(version,)], "n int"), version)
    assert read_current(spark, f"{scratch}/t").collect()[0].n == 2
    assert [p.split("-")[0] for p in os.listdir(f"{scratch}/t") if p.startswith("v=")] == ["v=000000000002"]


def test_a_replayed_version_becomes_current(spark, scratch):
    table = VersionedTable(f"{scratch}/t")
    table.publish(spark.createDataFrame([(1,)], "n int"), 5)
    table.publish(spark.createDataFrame([(2,), (3,)], "n int"), 5)
    assert sorted(r.n for r in read_current(spark, f"{scratch}/t").collect()) == [2, 3]


def test_a_new_run_leaves_earlier_versions(spark, scratch):
    VersionedTable(f"{scratch}/t").publish(spark.createDataFrame([(1,)], "n int"), 1)
    VersionedTable(f"{scratch}/t").publish(spark.createDataFrame([(2,)], "n int"), 2)
    assert read_current(spark, f"{scratch}/t").collect()[0].n == 2
    assert len([p for p in os.listdir(f"{scratch}/t") if p.startswith("v=")]) == 2
