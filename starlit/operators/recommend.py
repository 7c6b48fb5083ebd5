"""Top-k recommendations among all businesses that a user has not rated.

The predicted rating is the user's mean plus the business's effect: how far its
ratings lie from the overall mean, drawn towards 0 when there are few.  The
effect alone ranks the businesses, in the same order for every user.  A user
with ``c`` rated businesses therefore finds the best ``k`` others among the
first ``k + c`` of one ranking, and no user is paired with all businesses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starlit.operators.ratings import ITEM, USER

#: Ratings at the overall mean that each business is given beforehand.
PRIOR_RATINGS = 10


def ranked_businesses(ratings: DataFrame) -> DataFrame:
    """``business_id, effect, place``: one row per business, the best at place 1."""
    mean = ratings.agg(F.avg("stars").alias("mean"))
    sums = ratings.groupBy(ITEM).agg(F.sum("stars").alias("s"), F.count("*").alias("n"))
    effect = (F.col("s") - F.col("n") * F.col("mean")) / (F.col("n") + PRIOR_RATINGS)
    scored = sums.crossJoin(F.broadcast(mean)).select(ITEM, F.round(effect, 9).alias("effect"))
    return scored.withColumn("place", F.row_number().over(Window.orderBy(F.desc("effect"), ITEM)))


def recommend_top_k(ratings: DataFrame, k: int = 10) -> DataFrame:
    """``user_id, rank, business_id, prediction``: the ``k`` best unrated businesses of each user, or all there are."""
    rated = ratings.select(USER, ITEM).distinct()
    users = ratings.groupBy(USER).agg(F.avg("stars").alias("user_mean"), F.count_distinct(ITEM).alias("c"))
    places = users.select(USER, "user_mean", F.explode(F.sequence(F.lit(1), (F.col("c") + k).cast("int"))).alias("place"))
    unrated = places.join(ranked_businesses(ratings), "place").join(rated, [USER, ITEM], "left_anti")
    return (
        unrated.withColumn("rank", F.row_number().over(Window.partitionBy(USER).orderBy("place")))
        .where(F.col("rank") <= k)
        .select(USER, "rank", ITEM, (F.col("user_mean") + F.col("effect")).alias("prediction"))
    )
