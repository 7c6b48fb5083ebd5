"""Similar businesses of asked ones, from a stored index instead of all pairs.

The index holds, for each user, the businesses they rated, with the size of each
business's rater set.  A lookup reads the asked business's raters and, through
them, only businesses of a fitting size that share a rater with it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlit.operators.pairs import pair_join
from starlit.operators.ratings import ITEM, USER


def build_rater_index(ratings: DataFrame, path: str) -> DataFrame:
    """Write ``user_id, business_id, n_raters`` to ``path``, one row for each user and business rated, and read it back."""
    raters = ratings.select(USER, ITEM).distinct()
    sizes = raters.groupBy(ITEM).agg(F.count(USER).alias("n_raters"))
    raters.join(sizes, ITEM).write.mode("overwrite").parquet(path)
    return ratings.sparkSession.read.parquet(path)


def similar_businesses(index: DataFrame, lookups: DataFrame, threshold: float = 0.5) -> DataFrame:
    """``lookup_id, business_id, similar_business_id, similarity`` for each lookup's businesses at ``threshold`` or more.

    A business asked for many times is worked out once.  Null and unknown ids
    find nothing.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be in (0, 1]")
    asked = lookups.select(ITEM).where(F.col(ITEM).isNotNull()).distinct()
    mine = index.join(asked, ITEM, "left_semi").select(USER, F.col(ITEM).alias("asked"), F.col("n_raters").alias("n"))
    others = index.select(USER, F.col(ITEM).alias("similar_business_id"), F.col("n_raters").alias("m"))
    common = F.count(F.lit(1))
    fits = F.least("n", "m") >= threshold * F.greatest("n", "m") - 1e-9
    shared = pair_join(mine, others, USER, "asked").where((F.col("asked") != F.col("similar_business_id")) & fits)
    similarity = common / (F.col("n") + F.col("m") - common)
    found = shared.groupBy("asked", "similar_business_id", "n", "m").agg(similarity.alias("similarity")).where(F.col("similarity") >= threshold)
    return lookups.join(found, F.col(ITEM) == F.col("asked")).select("lookup_id", ITEM, "similar_business_id", "similarity")
