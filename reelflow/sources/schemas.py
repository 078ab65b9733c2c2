"""Declared schemas of the three input tables."""

from __future__ import annotations

from pyspark.sql import types as T

INTERACTIONS = T.StructType(
    [
        T.StructField("row_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("item_id", T.LongType()),
        T.StructField("timestamp", T.LongType()),
        T.StructField("playing_time", T.DoubleType()),
        T.StructField("duration_ms", T.DoubleType()),
        T.StructField("like", T.IntegerType()),
        T.StructField("follow", T.IntegerType()),
        T.StructField("forward", T.IntegerType()),
    ]
)

USER_FEATURES = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("onehot_feat1", T.IntegerType()),
        T.StructField("onehot_feat2", T.StringType()),
        T.StructField("search_active_level", T.IntegerType()),
        T.StructField("reco_active_level", T.IntegerType()),
        T.StructField("register_days", T.IntegerType()),
        T.StructField("device_tier", T.StringType()),
    ]
)

REC_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("k", T.IntegerType()),
    ]
)

# columns a source must carry; the rest of the declared columns may be absent and read as null
REQUIRED = {
    "interactions": [f.name for f in INTERACTIONS.fields],
    "user_features": [
        "user_id",
        "onehot_feat1",
        "onehot_feat2",
        "search_active_level",
        "reco_active_level",
    ],
    "rec_requests": ["request_id", "user_id", "requested_at"],
}

# floating columns where NaN means "unknown" and becomes null on read
NAN_AS_NULL = {"interactions": ["playing_time", "duration_ms"]}

# tokens that mean null in text sources
TEXT_NULL_TOKENS = ["NA", "NaN", "null"]

PROFILE_COLUMNS = [f.name for f in USER_FEATURES.fields if f.name != "user_id"]
