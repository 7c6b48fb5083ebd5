"""The rating model's error on later reviews, learned from earlier ones only.

A user's review features come from their latest earlier training review, so no
example sees its own label or anything later.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starlit.operators.boosting import BoostParams
from starlit.operators.features import REVIEW_FEATURE_FIELDS, item_features, user_features
from starlit.operators.model import PUBLISHED_PARAMS, train_rating_model
from starlit.operators.ratings import USER
from starlit.session import run_dir
from starlit.sources.loaders import latest_per_key

CUT = datetime(2022, 1, 1, tzinfo=timezone.utc)


def dated_examples(reviews: DataFrame, cut: datetime = CUT) -> DataFrame:
    """The newest record of each usable review: ``is_train`` if dated before ``cut``, its ``label``, and the
    ``r_`` features of the user's latest earlier training review (ties: the larger ``line_no``)."""
    newest = latest_per_key(reviews.select("review_id", "line_no", USER, "business_id", "date", *REVIEW_FEATURE_FIELDS), "review_id")
    usable = newest.where(F.col("stars").between(1, 5)).withColumn("is_train", F.col("date") < F.lit(cut))
    before = Window.partitionBy(USER).orderBy(F.unix_micros("date")).rangeBetween(Window.unboundedPreceding, -1)
    earlier = F.max(F.when(F.col("is_train"), F.struct("date", "line_no", *REVIEW_FEATURE_FIELDS))).over(before)
    return usable.withColumn("_last", earlier).select(
        "review_id", USER, "business_id", "is_train", F.col("stars").cast("double").alias("label"), *[F.col(f"_last.{c}").alias(f"r_{c}") for c in REVIEW_FEATURE_FIELDS]
    )


def time_split_evaluation(
    reviews: DataFrame, users: DataFrame, businesses: DataFrame, cut: datetime = CUT, params: BoostParams = PUBLISHED_PARAMS
) -> DataFrame:
    """One row ``n_train, n_test, rmse_mean, rmse_model``; the errors are null if either set is empty."""
    spark = reviews.sparkSession
    path = run_dir(spark, "time_split")
    examples = dated_examples(reviews, cut).join(user_features(users), USER, "left").join(item_features(businesses), "business_id", "left")
    examples.write.parquet(path)
    rows = spark.read.parquet(path)
    train, test = rows.where("is_train"), rows.where("not is_train")
    sizes = rows.agg(F.count_if("is_train").alias("train"), F.count_if(~F.col("is_train")).alias("test"), F.avg(F.when(F.col("is_train"), F.col("label"))).alias("mean")).first()
    kinds = "n_train bigint, n_test bigint, rmse_mean double, rmse_model double"
    if not sizes.train or not sizes.test:
        return spark.createDataFrame([(sizes.train, sizes.test, None, None)], kinds)
    scored = train_rating_model(train, params, key="review_id").score(test)

    def rmse(guess):
        return F.sqrt(F.avg((F.col("label") - guess) ** 2))

    return scored.agg(rmse(F.lit(sizes.mean)).alias("rmse_mean"), rmse(F.col("prediction")).alias("rmse_model")).select(
        F.lit(sizes.train).cast("long").alias("n_train"), F.lit(sizes.test).cast("long").alias("n_test"), "rmse_mean", "rmse_model"
    )
