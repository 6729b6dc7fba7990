"""One spelling per number, tower code, billing type and website."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellflow.functions.decode import decode_cdrs, is_undecodable
from cellflow.schemas import CDR_COLUMNS

COUNTRY_CODE, TRUNK_PREFIX = "+999", "0"


def once_per_body(feed: DataFrame) -> DataFrame:
    """Decoded CDRs with each message body taken once, however often it was delivered.

    Copies are found by the body's SHA-256, so bodies themselves aren't shuffled.
    """
    keyed = feed.select(F.sha2("body", 256).alias("_digest"), "body")
    return decode_cdrs(keyed, keep=["_digest"]).dropDuplicates(["_digest"]).select(*CDR_COLUMNS)


def conform_number(number: Column) -> Column:
    """A telephone number in national form: no spaces, leading country code as 0, nine digits led by 0."""
    bare = F.replace(number, F.lit(" "), F.lit(""))
    national = F.when(
        bare.startswith(COUNTRY_CODE), F.concat(F.lit(TRUNK_PREFIX), F.substr(bare, F.lit(len(COUNTRY_CODE) + 1)))
    ).otherwise(bare)
    return F.when(national.rlike(r"\A[0-9]{9}\z"), F.concat(F.lit(TRUNK_PREFIX), national)).otherwise(national)


def _composed(texts: pd.Series) -> pd.Series:
    return texts.map(lambda text: unicodedata.normalize("NFC", text), na_action="ignore")


def conform_uri(uri: Column) -> Column:
    """The host of a website address: no scheme or path, lower case, accents composed (Unicode NFC).

    Only hosts with other than ASCII letters are sent to Python to be composed.
    """
    host = F.lower(F.regexp_extract(F.regexp_replace(uri, r"\A(?i)https?://", ""), r"\A[^/?#]*", 0))
    compose = F.pandas_udf(_composed, T.StringType())
    return F.coalesce(compose(F.when(host.rlike(r"[^\x00-\x7F]"), host)), host)


def conform_cdrs(cdrs: DataFrame) -> DataFrame:
    """CDRs with their keys in one spelling; records without any field are left out, NULLs stay NULL."""
    spelt = {
        "towerId": F.upper(F.trim("towerId")),
        "billingType": F.lower(F.trim("billingType")),
        "fromNumber": conform_number(F.col("fromNumber")),
        "toNumber": conform_number(F.col("toNumber")),
        "uri": conform_uri(F.col("uri")),
    }
    return cdrs.where(~is_undecodable()).select(*[spelt.get(c, F.col(c)).alias(c) for c in CDR_COLUMNS])
