"""Id universe and dense integer ids.

Dense ids (0..n-1 per kind) make joins and hashing cheaper than 22-character
strings.  They are assigned without a global sort and without a one-partition
window: the distinct ids are materialized once (so that recomputation cannot
renumber them), each partition numbers its own rows, and a small table of
per-partition counts (one row per partition and kind) gives the offsets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starlit.operators.ratings import ITEM, USER
from starlit.session import shared_dir


def id_universe(*tables: DataFrame) -> DataFrame:
    """Distinct ``kind, id`` over the ``user_id`` and ``business_id`` columns
    of every table given ('user' and 'business')."""
    parts = []
    for t in tables:
        parts.append(t.select(F.lit("user").alias("kind"), F.col(USER).alias("id")))
        parts.append(t.select(F.lit("business").alias("kind"), F.col(ITEM).alias("id")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.where(F.col("id").isNotNull()).distinct()


def _number_within(ids: DataFrame) -> DataFrame:
    """``id, idx`` numbering the rows of ``ids`` 0..n-1 without a shuffle of
    the ids: partition-local positions plus per-partition offsets."""
    local = ids.select(
        "id",
        F.spark_partition_id().alias("pid"),
        (F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("bigint"), 33)).alias(
            "pos"
        ),
    )
    counts = local.groupBy("pid").agg(F.count(F.lit(1)).alias("n"))
    # One row per partition: the running sum is over a table bounded by the
    # partition count, so it is safe to evaluate in one task and broadcast.
    offsets = counts.select(
        "pid",
        F.coalesce(
            F.sum("n").over(Window.orderBy("pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("offset"),
    )
    return local.join(F.broadcast(offsets), "pid").select(
        "id", (F.col("offset") + F.col("pos")).cast("bigint").alias("idx")
    )


def dense_id_index(universe: DataFrame, materialize: bool = True) -> DataFrame:
    """``kind, id, idx``: within each kind, idx runs over 0..n-1 exactly once.

    ``materialize`` checkpoints the distinct ids to the session's shared
    checkpoint folder first; the numbering then stays the same however often
    the result is recomputed or reused in one run.
    """
    ids = universe.select("kind", "id")
    if materialize:
        shared_dir(universe.sparkSession)
        ids = ids.checkpoint(eager=True)
    parts = [
        _number_within(ids.where(F.col("kind") == kind)).select(F.lit(kind).alias("kind"), "id", "idx")
        for kind in ("user", "business")
    ]
    return parts[0].unionByName(parts[1])


def encode_ratings(ratings: DataFrame, index: DataFrame) -> DataFrame:
    """``line_no, user_idx, business_idx, stars``: the string ids replaced by
    their dense numbers from ``index``."""
    users = index.where(F.col("kind") == "user").select(F.col("id").alias(USER), F.col("idx").alias("user_idx"))
    items = index.where(F.col("kind") == "business").select(
        F.col("id").alias(ITEM), F.col("idx").alias("business_idx")
    )
    return ratings.join(users, USER).join(items, ITEM).select("line_no", "user_idx", "business_idx", "stars")


def decode_ratings(encoded: DataFrame, index: DataFrame) -> DataFrame:
    """The inverse of ``encode_ratings`` with the same ``index``."""
    users = index.where(F.col("kind") == "user").select(F.col("idx").alias("user_idx"), F.col("id").alias(USER))
    items = index.where(F.col("kind") == "business").select(
        F.col("idx").alias("business_idx"), F.col("id").alias(ITEM)
    )
    return encoded.join(users, "user_idx").join(items, "business_idx").select("line_no", USER, ITEM, "stars")


ID_UNIVERSE_SQL = """
SELECT DISTINCT 'user' AS kind, user_id AS id FROM (SELECT user_id FROM train_ratings UNION ALL SELECT user_id FROM score_pairs)
UNION
SELECT DISTINCT 'business', business_id FROM (SELECT business_id FROM train_ratings UNION ALL SELECT business_id FROM score_pairs)
"""

DECODE_RATINGS_SQL = """
SELECT line_no, user_id, business_id, stars FROM train_ratings
WHERE stars IS NOT NULL AND NOT isnan(stars) AND stars BETWEEN 1 AND 5
"""
