"""Properties: results ignore input partitioning and shuffle width; random bodies decode by the rules."""

import datetime as dt
import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from cellflow.functions.decode import decode_cdrs
from cellflow.operators import summaries, windows
from sqlcheck import normalise
from test_decode import brute_decode


def test_summary_ignores_partitioning(spark, data_root):
    d = f"{data_root}/odd"
    feed = spark.read.parquet(f"{d}/cdr_feed.parquet")
    subs = spark.read.parquet(f"{d}/subscribers.parquet")
    specials = spark.read.parquet(f"{d}/dataspecials.parquet")
    base = normalise(summaries.subscriber_summary(decode_cdrs(feed), subs, specials).collect())
    spark.conf.set("spark.sql.shuffle.partitions", "13")
    try:
        spread = feed.repartition(7, "body")
        again = normalise(summaries.subscriber_summary(decode_cdrs(spread), subs.repartition(3), specials).collect())
        keyed = normalise(windows.windowed_call_summary_keyed(decode_cdrs(spread), subs).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "4")
    assert again == base
    assert keyed == normalise(windows.windowed_call_summary_keyed(decode_cdrs(feed), subs).collect())


FIELDS = ["towerId", "eventDate", "imei", "fromNumber", "toNumber", "billingType",
          "duration", "bytes", "protocol", "port", "uri", "cost", "TowerId", "extra"]
VALUES = st.one_of(
    st.none(),
    st.booleans(),
    st.integers(min_value=-(2**40), max_value=2**40),
    st.floats(allow_nan=False, allow_infinity=False, width=32),
    st.text(max_size=12),
    st.sampled_from(["2026-03-02T10:11:12.123Z", "2026-03-02 10:11:12", "2026-03-02T10:11:12+05:30",
                     "2026-03-02T10:11:12.1234567Z", "02/03/2026 10:11:12", "N/A", "2026-03-02", "2026-03-02T10:11Z",
                     "call", "sms", "data", "0700000001", "37", "12.5"]),
)
RECORDS = st.dictionaries(st.sampled_from(FIELDS), VALUES, max_size=10)


def _body(obj, shape):
    text = json.dumps(obj)
    return {"object": text, "array": f"[{text}]", "trailing": f"{text} x", "spaced": f"  {text}\n"}[shape].encode()


@settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.tuples(RECORDS, st.sampled_from(["object", "object", "array", "trailing", "spaced"])),
                min_size=1, max_size=150))
def test_random_bodies_decode_by_the_rules(spark, records):
    bodies = [_body(obj, shape) for obj, shape in records]
    feed = spark.createDataFrame(
        [(i, 0, dt.datetime(2026, 3, 2), b) for i, b in enumerate(bodies)],
        "sequence_number long, partition_id int, enqueued_time timestamp, body binary",
    )
    got = {r["sequence_number"]: list(r)[3:] for r in decode_cdrs(feed).collect()}
    for i, body in enumerate(bodies):
        want = brute_decode(body)
        have = got[i]
        # floats travel through JSON text; compare them at double precision of the text
        assert [round(v, 6) if isinstance(v, float) else v for v in have] == \
            [round(v, 6) if isinstance(v, float) else v for v in want], body
