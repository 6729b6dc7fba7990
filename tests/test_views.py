"""SQL views give the same results as the DataFrame operators."""

from cellflow.functions.decode import decode_cdrs
from cellflow.operators import summaries
from cellflow.plans.views import register_summary_views
from sqlcheck import normalise


def test_views_match_operators(spark, data_root):
    d = f"{data_root}/odd"
    cdrs = decode_cdrs(spark.read.parquet(f"{d}/cdr_feed.parquet"))
    subs = spark.read.parquet(f"{d}/subscribers.parquet")
    specials = spark.read.parquet(f"{d}/dataspecials.parquet")
    names = register_summary_views(spark, cdrs, subs, specials)
    assert "subscriber_summary" in names
    via_sql = spark.sql("SELECT * FROM subscriber_summary WHERE BillingType = 'call'").collect()
    direct = summaries.subscriber_summary(cdrs, subs, specials).where("BillingType = 'call'").collect()
    assert normalise(via_sql) == normalise(direct)
    assert spark.sql("SELECT count(*) FROM cdrs").first()[0] == cdrs.count()


def test_of_billing_type_is_exact(spark):
    df = spark.createDataFrame([("call",), ("CALL",), ("call ",), (None,)], "billingType string")
    assert summaries.of_billing_type(df, "call").count() == 1
