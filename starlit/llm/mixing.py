"""Mixing the sources of a corpus to target weights by Poisson replication.

A source that holds ``n`` rows and should hold ``m`` has the rate ``m / n``.
Each row draws its number of copies from the Poisson distribution with its
source's rate, by inverting the distribution at a number hashed from the row's
key: the draw needs no state and comes out the same when a task runs again.
The copies are then dealt over all partitions in an order fixed by a hash.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlit.llm.rows import packed, told_apart, uniform, unpacked
from starlit.session import run_dir


def poisson_steps(rate: float) -> tuple[int, list[float]]:
    """The smallest count of any weight, and P(count <= k) from it on.

    Both ends are cut where less than 1e-20 of the distribution is left.
    """
    if not rate > 0:
        return 0, []
    spread = 12 * math.sqrt(rate) + 30
    low, total, steps = max(0, math.floor(rate - spread)), 0.0, []
    for k in range(low, math.ceil(rate + spread)):
        total += math.exp(k * math.log(rate) - rate - math.lgamma(k + 1))
        steps.append(min(total, 1.0))
    return low, steps


def tempered_targets(rows: DataFrame, source: str = "source", exponent: float = 0.7) -> DataFrame:
    """``source, weight``: each source's row count to a power under 1, which lifts small sources."""
    return rows.groupBy(F.col(f"`{source}`").alias("source")).agg(F.pow(F.count("*"), F.lit(exponent)).alias("weight"))


def mix_sources(
    rows: DataFrame,
    targets: DataFrame,
    source: str = "source",
    key: str = "doc_id",
    size: float = 1.0,
    seed: int = 42,
) -> DataFrame:
    """Repeat rows so that each source gets its share, in a globally shuffled order.

    ``targets`` has one row per source: ``source`` and a ``weight``, which need
    not sum to 1.  The result has about ``size`` times as many rows as the
    input.  A source without a positive weight drops out; a null source is a
    source of its own.  Adds ``copy``, from 1 on for each row, in place of a
    column of that name.  Rows that share a key, or have none, draw each for
    themselves.  An empty input gives an empty result.

    The rates are stored, one row per source, so that Spark knows their size and
    sends them to the documents where that is small.
    """

    @F.pandas_udf("low long, steps array<double>")
    def steps_of(rate: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([poisson_steps(r) for r in rate], columns=["low", "steps"])

    named = targets.select(F.col("source").alias("target"), F.greatest(F.col("weight").cast("double"), F.lit(0.0)).alias("weight"))
    counts = rows.groupBy(F.col(f"`{source}`").alias("source")).agg(F.count("*").alias("n"))
    held = counts.join(named.where("weight > 0"), F.col("source").eqNullSafe(F.col("target")))
    whole = counts.agg(F.sum("n").alias("all_rows")).crossJoin(held.agg(F.sum("weight").alias("all_weight")))
    rates = held.crossJoin(F.broadcast(whole)).select(
        "target", steps_of(size * F.col("all_rows") * F.col("weight") / F.col("all_weight") / F.col("n")).alias("poisson")
    )
    path = run_dir(rows.sparkSession, "rates")
    rates.write.parquet(path)
    drawn = (
        told_apart(packed(rows, source=F.col(f"`{source}`"), key=F.col(f"`{key}`")), "key")
        .withColumn("u", uniform(seed, F.col("key"), F.col("nth")))
        .join(rows.sparkSession.read.parquet(path), F.col("source").eqNullSafe(F.col("target")))
    )
    copies = F.col("poisson.low") + F.size(F.filter("poisson.steps", lambda p: p <= F.col("u")))
    copied = drawn.select("row", "key", "nth", copies.alias("copies")).where("copies > 0")
    place = F.xxhash64(F.lit(seed + 1), "key", "nth", "copy")
    shuffled = (
        copied.select("row", "key", "nth", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"))
        .withColumn("place", place)
        .repartition("place")
        .sortWithinPartitions("place")
    )
    return unpacked(shuffled, "copy")
