"""Loading the rating job's inputs into typed, keyed tables.

* training ratings are validated; invalid rows go to a quarantine table with
  a reason, valid rows to the ratings table (both replace earlier output);
* profiles keep the newest record per id (largest ``line_no``);
* reviews keep every row and the file order as the ``line_no`` column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlit.operators.ratings import rejected_ratings, training_ratings


def latest_per_key(df: DataFrame, key: str | list[str], order: str = "line_no") -> DataFrame:
    """The row with the largest ``order`` per ``key``, all columns unchanged.

    One partial aggregate of ``max_by(struct(*), order)``: the last record is
    picked on each map task before the shuffle, so a key holding a large
    share of the rows does not gather them in one task.
    """
    keys = [key] if isinstance(key, str) else list(key)
    others = [c for c in df.columns if c not in keys]
    picked = df.groupBy(*keys).agg(F.max_by(F.struct(*others), F.col(order)).alias("_last"))
    return picked.select(*keys, *[F.col(f"_last.{c}").alias(c) for c in others]).select(*df.columns)


def load_train_ratings(ratings: DataFrame, table_path: str, quarantine_path: str) -> DataFrame:
    """Write valid ratings to ``table_path`` and invalid ones (with a reason)
    to ``quarantine_path``, replacing earlier output; return the valid table
    as read back."""
    cols = ["line_no", "user_id", "business_id", "stars"]
    rejected_ratings(ratings.select(*cols)).write.mode("overwrite").parquet(quarantine_path)
    training_ratings(ratings.select(*cols)).write.mode("overwrite").parquet(table_path)
    return ratings.sparkSession.read.parquet(table_path)


def load_profiles(profiles: DataFrame, key: str, table_path: str) -> DataFrame:
    """Write the newest record per ``key`` as a table, replacing earlier output."""
    latest_per_key(profiles, key).write.mode("overwrite").parquet(table_path)
    return profiles.sparkSession.read.parquet(table_path)


REVIEW_COLUMNS = [
    "line_no",
    "review_id",
    "user_id",
    "business_id",
    "stars",
    "useful",
    "funny",
    "cool",
]


def load_reviews(reviews: DataFrame) -> DataFrame:
    """Every review row with its file position; text and date are pruned at the scan."""
    return reviews.select(*REVIEW_COLUMNS)


USER_PROFILE_OUTPUT = [
    "user_id",
    "review_count",
    "average_stars",
    "useful",
    "funny",
    "cool",
    "fans",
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
    "line_no",
    "name",
    "member_since",
    "elite",
    "friends",
]

LOAD_TRAIN_RATINGS_SQL = """
SELECT line_no, user_id, business_id, stars FROM train_ratings
WHERE stars IS NOT NULL AND NOT isnan(stars) AND stars BETWEEN 1 AND 5
"""

LOAD_USER_PROFILES_SQL = f"""
SELECT {", ".join(USER_PROFILE_OUTPUT)} FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY line_no DESC) AS rn FROM user_profiles
) WHERE rn = 1
"""

LOAD_BUSINESS_PROFILES_SQL = """
SELECT line_no, business_id, name, city, state, latitude, longitude, stars, review_count, is_open,
       attributes, categories FROM (
  SELECT *, row_number() OVER (PARTITION BY business_id ORDER BY line_no DESC) AS rn FROM business_profiles
) WHERE rn = 1
"""

LOAD_REVIEWS_SQL = f"SELECT {', '.join(REVIEW_COLUMNS)} FROM review_records"
