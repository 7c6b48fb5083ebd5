"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlit.session import shared_dir


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of the links ``a, b``; a component is named by its smallest node.

    Each round points the nodes that hang on a node to its smallest neighbour,
    first from above, then from below, until the links are stars.  Only sums
    over the links reach the driver.  Every round is cut off by a checkpoint in
    the shared folder, so a lost executor costs one round at most.  Links of a
    node to itself and links with a null are ignored.
    """
    shared_dir(links.sparkSession)
    edges = (
        links.where("a <> b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct().checkpoint()
    )
    before = None
    while True:
        lowest = edges.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("lowest"))
        raised = edges.join(lowest, F.col("low") == F.col("node"), "left").select("high", F.coalesce("lowest", "low").alias("low")).distinct()
        lowest = raised.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("lowest"))
        edges = (
            raised.join(lowest, F.col("high") == F.col("node"))
            .select(F.explode(F.array(F.struct("high", "lowest"), F.struct(F.col("low").alias("high"), "lowest"))).alias("e"))
            .select("e.high", F.col("e.lowest").alias("low"))
            .where("high <> low")
            .distinct()
            .checkpoint()
        )
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = edges.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component")).union(roots)
