"""Declared schemas of the shop's tables and of the shapes the jobs write.

Every source is read with one of these, never with an inferred schema, so a
drifting file fails loudly instead of silently changing types.
"""

from __future__ import annotations

from pyspark.sql import types as T

STRING = T.StringType()
LONG = T.LongType()
INT = T.IntegerType()
DOUBLE = T.DoubleType()
FLOAT = T.FloatType()
BOOL = T.BooleanType()
TS_NTZ = T.TimestampNTZType()
TS = T.TimestampType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# One historical rating, denormalized with its product.
CATALOG_RATINGS = _struct(
    ("row_seq", LONG), ("id", STRING), ("name", STRING), ("categories", STRING),
    ("image", STRING), ("brand", STRING), ("user_id", LONG),
    ("encoded_product_id", LONG), ("interaction", DOUBLE))

# Click, search and purchase events as posted, before validation.
INTERACTION_EVENTS = _struct(
    ("seq", LONG), ("ts", TS_NTZ), ("user_id", STRING), ("interaction_type", STRING),
    ("product_id", STRING), ("search_query", STRING), ("score", DOUBLE))

ACCOUNTS = _struct(("user_id", LONG), ("username", STRING), ("email", STRING))

REGISTRATIONS = _struct(
    ("seq", LONG), ("ts", TS_NTZ), ("username", STRING), ("email", STRING),
    ("has_password", BOOL))

PRODUCT_NAMES = _struct(("item_id_numeric", LONG), ("name", STRING))

IMAGE_ASSETS = _struct(("seq", LONG), ("filename", STRING))

# The trigger topic as a Kafka-style source delivers it.
TRIGGER_MESSAGES = _struct(
    ("key", T.BinaryType()), ("value", T.BinaryType()), ("topic", STRING),
    ("partition", INT), ("offset", LONG), ("timestamp", TS), ("timestampType", INT))

PROFILE_ENTRY = _struct(
    ("interaction_type", STRING), ("score", LONG), ("timestamp", TS_NTZ),
    ("product_id", STRING), ("search_query", STRING))

INTERACTION_PROFILES = _struct(
    ("user_id", STRING), ("interactions", T.ArrayType(PROFILE_ENTRY, True)),
    ("action_count", INT))

RECOMMENDATION = _struct(("item_id_numeric", LONG), ("name", STRING))
RECOMMENDATION_LIST = T.ArrayType(RECOMMENDATION, True)

RECOMMENDATION_STORE = _struct(
    ("user_id", LONG), ("recommendations", RECOMMENDATION_LIST), ("updated_at", TS_NTZ))

# Every list written to the store, by store version.
RECOMMENDATION_WRITES = _struct(
    ("version", LONG), ("user_id", LONG), ("recommendations", RECOMMENDATION_LIST),
    ("written_at", TS_NTZ))

PRODUCT_SCORES = T.MapType(STRING, LONG, True)

# The JSON value of a trigger message.  user_id is read as text so that a
# JSON number is accepted too; scores are read as text and checked after.
TRIGGER_VALUE = _struct(("user_id", STRING), ("product_scores", T.MapType(STRING, STRING, True)))

# Per-key interaction ledger.
LEDGER = _struct(
    ("user_id", STRING), ("interaction_type", STRING), ("product_id", STRING),
    ("search_query", STRING), ("score", LONG), ("last_ts", TS_NTZ), ("first_seq", LONG),
    ("events", LONG))

# Rating rows in the shape the matrix-factorization model consumes.
RATINGS = _struct(("user_id", INT), ("product_id", INT), ("score", FLOAT))

FACTORS = _struct(("id", INT), ("features", T.ArrayType(FLOAT, True)))

TABLE_SCHEMAS: dict[str, T.StructType] = {
    "catalog_ratings": CATALOG_RATINGS,
    "interaction_events": INTERACTION_EVENTS,
    "accounts": ACCOUNTS,
    "registrations": REGISTRATIONS,
    "product_names": PRODUCT_NAMES,
    "image_assets": IMAGE_ASSETS,
    "trigger_messages": TRIGGER_MESSAGES,
    "interaction_profiles": INTERACTION_PROFILES,
    "recommendation_store": RECOMMENDATION_STORE,
    "recommendation_writes": RECOMMENDATION_WRITES,
}
