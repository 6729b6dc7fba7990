"""The command line runs reports and the hourly job."""

import os

from cellflow.__main__ import main


def test_list_names_reports(capsys):
    assert main(["list"]) == 0
    assert "subscriber_summary" in capsys.readouterr().out


def test_report_and_hourly(spark, data_root, scratch):
    data = f"{data_root}/sf0.001"
    assert main(["report", "tower_traffic", "--data", data, "--out", f"{scratch}/tt"]) == 0
    assert spark.read.parquet(f"{scratch}/tt").count() > 0
    first = spark.read.parquet(f"{data}/cdr_feed.parquet").agg({"enqueued_time": "min"}).first()[0]
    assert main(["hourly", "--data", data, "--instant", first.isoformat() + "Z", "--out", f"{scratch}/h"]) == 0
    assert [f for f in os.listdir(f"{scratch}/h") if f.endswith("_consolidated.parquet")]


def test_stream_decode(spark, data_root, scratch):
    data = f"{data_root}/sf0.001"
    args = ["stream", "decode", "--data", data, "--feed", f"{data}/cdr_feed.parquet", "--out", f"{scratch}/o",
            "--checkpoint", f"{scratch}/c"]
    assert main(args) == 0
    assert spark.read.parquet(f"{scratch}/o").count() == spark.read.parquet(f"{data}/cdr_feed.parquet").count()


def test_report_over_decoded_table(spark, data_root, scratch):
    from cellflow.plans import batch, cold
    from cellflow.plans.tables import Tables

    data = f"{data_root}/sf0.001"
    cold.persist_cdrs_by_hour(Tables(spark, data).feed(), f"{scratch}/cdrs")
    assert main(["report", "city_traffic", "--data", data, "--decoded", f"{scratch}/cdrs", "--out", f"{scratch}/c"]) == 0
    got = spark.read.parquet(f"{scratch}/c")
    want = batch.city_traffic(spark, data)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
