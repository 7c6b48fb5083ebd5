"""Merging rating batches into a table keyed by (user_id, business_id).

The table keeps, per pair, the usable row with the largest ``line_no``.  That
rule is a maximum, so merging is order-free and idempotent: merging batches
in any split and order gives the same table, and merging a batch again
changes nothing.

Storage is a folder of numbered snapshots, ``v000001``, ``v000002``, ...  A
merge reads the newest committed snapshot, takes the per-pair maximum with
the batch and writes the next snapshot; Spark's commit protocol writes
``_SUCCESS`` only when the snapshot is complete.  A merge stopped half-way
leaves an uncommitted folder that readers skip and the next merge replaces,
so a restarted job simply merges the batch again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starlit.operators.ratings import ITEM, USER, latest_ratings, training_ratings
from starlit.session import _fs_path, path_exists

KEYED_COLUMNS = [USER, ITEM, "stars", "line_no"]


def _versions(spark: SparkSession, table_path: str) -> list[tuple[int, bool]]:
    if not path_exists(spark, table_path):
        return []
    fs, root = _fs_path(spark, table_path)
    out = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("v") and name[1:].isdigit():
            done = path_exists(spark, f"{table_path}/{name}/_SUCCESS")
            out.append((int(name[1:]), done))
    return sorted(out)


def _version_path(table_path: str, version: int) -> str:
    return f"{table_path}/v{version:06d}"


def read_keyed_table(spark: SparkSession, table_path: str) -> DataFrame | None:
    """The newest committed snapshot, or None when nothing was merged yet."""
    committed = [v for v, done in _versions(spark, table_path) if done]
    if not committed:
        return None
    return spark.read.parquet(_version_path(table_path, committed[-1])).select(*KEYED_COLUMNS)


def merge_ratings(table_path: str, batch: DataFrame) -> DataFrame:
    """Merge the usable rows of ``batch`` into the keyed table at ``table_path``.

    Returns the new snapshot as read back.
    """
    spark = batch.sparkSession
    versions = _versions(spark, table_path)
    current = read_keyed_table(spark, table_path)
    rows = training_ratings(batch.select("line_no", USER, ITEM, "stars"))
    if current is not None:
        rows = rows.unionByName(current.select("line_no", USER, ITEM, "stars"))
    merged = latest_ratings(rows).select(*KEYED_COLUMNS)
    next_version = (versions[-1][0] + 1) if versions else 1
    committed = [v for v, done in versions if done]
    if versions and not versions[-1][1]:
        # An earlier merge stopped before committing: replace its folder.
        next_version = versions[-1][0]
    elif committed:
        next_version = committed[-1] + 1
    target = _version_path(table_path, next_version)
    merged.repartition(USER, ITEM).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target).select(*KEYED_COLUMNS)


RATINGS_UPSERT_SQL = """
SELECT user_id, business_id, arg_max(stars, line_no) AS stars, max(line_no) AS line_no
FROM train_ratings
WHERE stars IS NOT NULL AND NOT isnan(stars) AND stars BETWEEN 1 AND 5
GROUP BY user_id, business_id
"""
