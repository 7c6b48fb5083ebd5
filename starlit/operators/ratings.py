"""Rating tables: validation, last-wins deduplication, means and lists.

A training rating is usable when its stars are present, not NaN and on the
five-star scale.  Means count every usable row (repeated pairs included);
everything that needs one rating per (user, business) takes the row with the
largest ``line_no``, i.e. the last one in file order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlit.functions.columns import valid_stars

USER = "user_id"
ITEM = "business_id"


def training_ratings(ratings: DataFrame, low: float = 1.0, high: float = 5.0) -> DataFrame:
    """The usable rows of a rating table, all columns unchanged."""
    return ratings.where(valid_stars("stars", low, high))


def rejected_ratings(ratings: DataFrame, low: float = 1.0, high: float = 5.0) -> DataFrame:
    """Rows that fail validation, with ``reason`` 'missing_stars' (null or
    NaN) or 'out_of_range'.  Together with ``training_ratings`` this holds
    every input row exactly once."""
    s = F.col("stars")
    missing = s.isNull() | F.isnan(s)
    return ratings.where(~F.coalesce(valid_stars("stars", low, high), F.lit(False))).withColumn(
        "reason",
        F.when(missing, F.lit("missing_stars")).otherwise(F.lit("out_of_range")),
    )


def latest_ratings(train: DataFrame) -> DataFrame:
    """One row per (user, business): stars and line_no of its last row.

    ``max_by`` is a partial aggregate, so repeats are reduced before the
    shuffle on the pair key.
    """
    return train.groupBy(USER, ITEM).agg(
        F.max_by("stars", "line_no").alias("stars"),
        F.max("line_no").alias("line_no"),
    )


def item_mean_rating(train: DataFrame) -> DataFrame:
    """``business_id, n_ratings, mean_stars`` over all usable rows."""
    return train.groupBy(ITEM).agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.avg("stars").alias("mean_stars"),
    )


def user_mean_rating(train: DataFrame) -> DataFrame:
    """``user_id, n_ratings, mean_stars`` over all usable rows."""
    return train.groupBy(USER).agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.avg("stars").alias("mean_stars"),
    )


def mean_or_default(train: DataFrame, businesses: DataFrame, default: float = 3.5) -> DataFrame:
    """For each distinct business of ``businesses``, its mean rating or
    ``default`` when it has no usable rating (``is_default`` tells which)."""
    means = train.groupBy(ITEM).agg(F.avg("stars").alias("mean"))
    return (
        businesses.select(ITEM)
        .distinct()
        .join(means, ITEM, "left")
        .select(
            ITEM,
            F.coalesce(F.col("mean"), F.lit(default)).alias("mean_stars"),
            F.col("mean").isNull().alias("is_default"),
        )
    )


def _rating_lists(train: DataFrame, key: str, other: str, count_name: str) -> DataFrame:
    latest = latest_ratings(train)
    return (
        latest.groupBy(key)
        .agg(F.sort_array(F.collect_list(F.struct(F.col(other), F.col("stars")))).alias("ratings"))
        .select(key, F.size("ratings").cast("bigint").alias(count_name), "ratings")
    )


def item_rating_lists(train: DataFrame) -> DataFrame:
    """Per business, its raters with their last rating, sorted by user_id.

    The list of one business is its whole rater set, so this table is for
    export and inspection; the CF operators work on the long table instead.
    """
    return _rating_lists(train, ITEM, USER, "n_users")


def user_rating_lists(train: DataFrame) -> DataFrame:
    """Per user, the businesses they rated with their last rating, sorted by business_id."""
    return _rating_lists(train, USER, ITEM, "n_businesses")


LATEST_RATINGS_SQL = """
SELECT user_id, business_id, arg_max(stars, line_no) AS stars, max(line_no) AS line_no
FROM train_ratings
WHERE stars IS NOT NULL AND NOT isnan(stars) AND stars BETWEEN 1 AND 5
GROUP BY user_id, business_id
"""

ITEM_MEAN_RATING_SQL = """
SELECT business_id, count(*) AS n_ratings, avg(stars) AS mean_stars
FROM train_ratings
WHERE stars IS NOT NULL AND NOT isnan(stars) AND stars BETWEEN 1 AND 5
GROUP BY business_id
"""

USER_MEAN_RATING_SQL = """
SELECT user_id, count(*) AS n_ratings, avg(stars) AS mean_stars
FROM train_ratings
WHERE stars IS NOT NULL AND NOT isnan(stars) AND stars BETWEEN 1 AND 5
GROUP BY user_id
"""

MEAN_OR_DEFAULT_SQL = """
WITH m AS (
  SELECT business_id, avg(stars) AS mean FROM train_ratings
  WHERE stars IS NOT NULL AND NOT isnan(stars) AND stars BETWEEN 1 AND 5
  GROUP BY business_id
)
SELECT p.business_id, coalesce(m.mean, 3.5) AS mean_stars, m.mean IS NULL AS is_default
FROM (SELECT DISTINCT business_id FROM score_pairs) p LEFT JOIN m USING (business_id)
"""

VALID_TRAIN_RATINGS_SQL = """
SELECT line_no, user_id, business_id, stars FROM train_ratings
WHERE stars IS NOT NULL AND NOT isnan(stars) AND stars BETWEEN 1 AND 5
"""

REJECTED_TRAIN_RATINGS_SQL = """
SELECT line_no, user_id, business_id, stars,
       CASE WHEN stars IS NULL OR isnan(stars) THEN 'missing_stars' ELSE 'out_of_range' END AS reason
FROM train_ratings
WHERE NOT coalesce(NOT isnan(stars) AND stars BETWEEN 1 AND 5, false)
"""
