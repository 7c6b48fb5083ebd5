"""Declared schemas of the rating job's inputs and outputs.

Nothing is inferred: every reader passes one of these schemas, so a changed
file is caught at the scan and Catalyst can prune columns from the start.
"""

from __future__ import annotations

from pyspark.sql import types as T

_S = T.StringType()
_D = T.DoubleType()
_L = T.LongType()

# The eleven compliment counters of a user profile, in profile-file order.
COMPLIMENT_FIELDS = [
    "compliment_hot",
    "compliment_more",
    "compliment_profile",
    "compliment_cute",
    "compliment_list",
    "compliment_note",
    "compliment_plain",
    "compliment_cool",
    "compliment_funny",
    "compliment_writer",
    "compliment_photos",
]

TRAIN_RATINGS = T.StructType(
    [
        T.StructField("line_no", _L),
        T.StructField("user_id", _S),
        T.StructField("business_id", _S),
        T.StructField("stars", _D),
    ]
)

SCORE_PAIRS = T.StructType(
    [
        T.StructField("user_id", _S),
        T.StructField("business_id", _S),
        T.StructField("stars", _D),
    ]
)

USER_PROFILES = T.StructType(
    [
        T.StructField("line_no", _L),
        T.StructField("user_id", _S),
        T.StructField("name", _S),
        T.StructField("review_count", _L),
        T.StructField("member_since", T.TimestampType()),
        T.StructField("useful", _L),
        T.StructField("funny", _L),
        T.StructField("cool", _L),
        T.StructField("fans", _L),
        T.StructField("elite", _S),
        T.StructField("friends", T.ArrayType(_S)),
        T.StructField("average_stars", _D),
    ]
    + [T.StructField(name, _L) for name in COMPLIMENT_FIELDS]
)

BUSINESS_PROFILES = T.StructType(
    [
        T.StructField("line_no", _L),
        T.StructField("business_id", _S),
        T.StructField("name", _S),
        T.StructField("city", _S),
        T.StructField("state", _S),
        T.StructField("latitude", _D),
        T.StructField("longitude", _D),
        T.StructField("stars", _D),
        T.StructField("review_count", _L),
        T.StructField("is_open", _L),
        T.StructField("attributes", T.MapType(_S, _S)),
        T.StructField("categories", _S),
    ]
)

REVIEW_RECORDS = T.StructType(
    [
        T.StructField("line_no", _L),
        T.StructField("review_id", _S),
        T.StructField("user_id", _S),
        T.StructField("business_id", _S),
        T.StructField("stars", _D),
        T.StructField("useful", _L),
        T.StructField("funny", _L),
        T.StructField("cool", _L),
        T.StructField("text", _S),
        T.StructField("date", T.TimestampType()),
    ]
)

RATING_FILE_LINES = T.StructType(
    [
        T.StructField("line_no", _L),
        T.StructField("file_name", _S),
        T.StructField("value", _S),
    ]
)

PREDICTIONS = T.StructType(
    [
        T.StructField("user_id", _S),
        T.StructField("business_id", _S),
        T.StructField("prediction", _D),
    ]
)

SIMILAR_PAIRS = T.StructType(
    [
        T.StructField("business_id_1", _S),
        T.StructField("business_id_2", _S),
        T.StructField("similarity", _D),
    ]
)

# Headered rating CSV as the command-line job receives it: user, business and
# an optional rating, read by position.
RATINGS_CSV = SCORE_PAIRS

TABLE_SCHEMAS = {
    "train_ratings": TRAIN_RATINGS,
    "score_pairs": SCORE_PAIRS,
    "user_profiles": USER_PROFILES,
    "business_profiles": BUSINESS_PROFILES,
    "review_records": REVIEW_RECORDS,
    "rating_file_lines": RATING_FILE_LINES,
    "prior_predictions": PREDICTIONS,
}
