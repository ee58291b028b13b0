"""Declared schemas of the input and layer tables.

Reads never infer types: a declared schema keeps types stable across layers
and makes a reordered or retyped input fail loudly instead of binding columns
by position.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The five activity measures of the feed, in feed order.
MEASURES = ("smsin", "smsout", "callin", "callout", "internet")

# The columns a delivered CSV file carries, in order.
FEED_COLUMNS = ("GridID", "TimeInterval", "countrycode") + MEASURES

# Column of the tourist key, '<GridID>_<countrycode>'.
KEY = "GridID_countrycode"

FEED_SCHEMA = T.StructType(
    [
        T.StructField("GridID", T.IntegerType()),
        T.StructField("TimeInterval", T.LongType()),
        T.StructField("countrycode", T.IntegerType()),
    ]
    + [T.StructField(m, T.DoubleType()) for m in MEASURES]
)

ACTIVITY_SCHEMA = T.StructType(
    FEED_SCHEMA.fields
    + [
        T.StructField("file_name", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

ACTIVITY_COLUMNS = tuple(f.name for f in ACTIVITY_SCHEMA.fields)

CALLING_CODES_SCHEMA = T.StructType(
    [
        T.StructField("calling_code", T.IntegerType()),
        T.StructField("region", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("main_region", T.BooleanType()),
    ]
)

NAME_POOL_SCHEMA = T.StructType(
    [
        T.StructField("name_id", T.LongType()),
        T.StructField("kind", T.StringType()),
        T.StructField("name", T.StringType()),
    ]
)

DOCUMENTS_SCHEMA = T.StructType(
    [
        T.StructField("doc_id", T.LongType()),
        T.StructField("text", T.StringType()),
        T.StructField("lang", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("n_chars", T.LongType()),
    ]
)

TABLE_SCHEMAS = {
    "activity": ACTIVITY_SCHEMA,
    "calling_codes": CALLING_CODES_SCHEMA,
    "name_pool": NAME_POOL_SCHEMA,
    "documents": DOCUMENTS_SCHEMA,
}
