"""Joins that pair the rows of each key with each other, split for hot keys.

Neighbour candidates join a user's pairs to score with the same user's ratings:
a user with p pairs and d ratings yields p * d rows.  Hash-partitioning by user alone
would give a user who holds a large share of the ratings, and every pair of
that user, to one task.  Such hot keys are salted: a key with more than
``threshold`` rows on the right is spread over ``ceil(rows / threshold)``
buckets; its left rows each go to one bucket (by a hash of a spread column)
and its right rows are copied to every bucket.  Other keys keep one bucket
and are not copied.

The threshold is the same at every size of the data.  The hot-key table is
joined like any other, so AQE broadcasts it only when it is small.

The join uses a fixed partition count (``spark.sql.shuffle.partitions``)
because its output is much larger than its input, which is what AQE would
size it by.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Rows per key above which a key is spread over several tasks.
HOT_ROWS = 5000


def join_partitions(df: DataFrame) -> int:
    """Partition count for joins whose output is much larger than their input."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def hot_keys(counts: DataFrame, key: str | list[str], count_col: str = "n", hot_rows: int = HOT_ROWS) -> DataFrame:
    """``key, _buckets`` for keys with more than ``hot_rows`` rows."""
    keys = [key] if isinstance(key, str) else list(key)
    return counts.where(F.col(count_col) > hot_rows).select(*keys, F.ceil(F.col(count_col) / hot_rows).cast("int").alias("_buckets"))


def key_counts(df: DataFrame, key: str | list[str]) -> DataFrame:
    """Rows per key of ``df`` as ``key, n`` (a partial aggregate)."""
    keys = [key] if isinstance(key, str) else list(key)
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))


def pair_join(
    left: DataFrame,
    right: DataFrame,
    key: str | list[str],
    spread: str | Column,
    hot: DataFrame | None = None,
) -> DataFrame:
    """Inner join of ``left`` and ``right`` on ``key``, hot keys salted.

    ``hot`` is a table from ``hot_keys`` (computed from the right side's
    counts when omitted).  ``spread`` is a column of ``left`` that
    distributes a hot key's left rows over its buckets.  The result has the
    columns of both sides, ``key`` once, and no helper columns.
    """
    keys = [key] if isinstance(key, str) else list(key)
    if hot is None:
        hot = hot_keys(key_counts(right, keys), keys)
    n = join_partitions(left)
    spread_col = F.col(spread) if isinstance(spread, str) else spread
    salted_left = left.join(hot, keys, "left").withColumn(
        "_salt",
        F.when(F.col("_buckets").isNull(), F.lit(0)).otherwise(
            F.pmod(F.xxhash64(spread_col), F.col("_buckets")).cast("int")
        ),
    ).drop("_buckets")
    copies = F.when(F.col("_buckets").isNull(), F.array(F.lit(0))).otherwise(
        F.sequence(F.lit(0), F.col("_buckets") - 1)
    )
    salted_right = right.join(hot, keys, "left").withColumn("_salt", F.explode(copies)).drop("_buckets")
    return (
        salted_left.repartition(n, *keys, "_salt")
        .join(salted_right.repartition(n, *keys, "_salt"), [*keys, "_salt"])
        .drop("_salt")
    )
