"""Cutting a corpus into contiguous shards of nearly equal byte size.

Rows stand in one fixed pseudo-random order, the order of a hash of their
key.  The order is dealt into hash ranges; every range is summed by itself,
and the running totals of the ranges say how many bytes stand before each row.
A row belongs to the shard in whose equal share of all bytes its middle lies.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starlit.llm.rows import packed, unpacked


def _positions(rows: DataFrame, shards: int) -> DataFrame:
    """``shard`` and the global row number ``place`` for rows with ``at`` (order) and ``size``."""
    partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bits = max(4, math.ceil(math.log2(8 * partitions)))
    ranged = rows.withColumn("range", F.shiftrightunsigned(F.col("at"), 64 - bits))
    before = Window.orderBy(F.col("range") + F.lit(0)).rowsBetween(Window.unboundedPreceding, -1)
    # One row per range, at most 2 ** bits, whatever the number of input rows.
    totals = (
        ranged.groupBy("range")
        .agg(F.sum("size").alias("bytes"), F.count("*").alias("n"))
        .select(
            F.col("range").alias("of_range"),
            F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("bytes_before"),
            F.coalesce(F.sum("n").over(before), F.lit(0)).alias("rows_before"),
            F.sum("bytes").over(Window.orderBy("range").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("total"),
        )
    )
    within = Window.partitionBy("range").orderBy(F.col("at") + F.lit(0), "size").rowsBetween(Window.unboundedPreceding, 0)
    summed = ranged.withColumns({"bytes_to": F.sum("size").over(within), "nth": F.count(F.lit(1)).over(within)})
    middle = 2 * (F.col("bytes_before") + F.col("bytes_to")) - F.col("size")
    shard = F.when(F.col("total") > 0, F.floor(middle * shards / (2 * F.col("total")))).otherwise(0)
    return summed.join(F.broadcast(totals), F.col("range") == F.col("of_range")).withColumns(
        {"shard": F.least(shard, F.lit(shards - 1)).cast("int"), "place": F.col("rows_before") + F.col("nth") - 1}
    )


def shard_by_bytes(rows: DataFrame, size: Column, key: list[str], shards: int = 24) -> DataFrame:
    """Add ``shard`` (from 0) and ``slot`` (gapless from 0 in each shard).

    ``size`` is a row's size in bytes, null counting as 0.  ``key`` names the
    columns whose hash orders the rows; nulls hash like any value.  Rows of
    equal key stand side by side, the smaller first, and may lie on both sides
    of a cut.  Every row is placed once, repeated rows too; an empty input
    gives an empty result.  Existing columns ``shard`` and ``slot`` are
    replaced.  ``rows`` must return the same rows each time it is read.
    """
    size = F.coalesce(size.cast("long"), F.lit(0))
    at = F.xxhash64(*[F.col(f"`{k}`") for k in key])
    starts = (
        _positions(rows.select(at.alias("at"), size.alias("size")), shards)
        .groupBy(F.col("shard").alias("of_shard"))
        .agg(F.min("place").alias("first"))
    )
    placed = _positions(packed(rows, at=at, size=size), shards)
    return unpacked(
        placed.join(F.broadcast(starts), F.col("shard") == F.col("of_shard")).withColumn("slot", F.col("place") - F.col("first")),
        "shard",
        "slot",
    )
