"""The scoring stream across a restart, and the keyed upsert."""

import os

from pyspark.sql import functions as F
from starlit.operators.upsert import merge_ratings, read_keyed_table
from starlit.operators.ratings import latest_ratings, training_ratings
from starlit.sources.readers import Tables


def _part(df, n, i):
    return df.where(F.pmod(F.xxhash64("user_id", "business_id"), F.lit(n)) == i)


def test_upsert_any_order_and_rerun(spark, data_root, scratch):
    rows = Tables(spark, f"{data_root}/odd").train_ratings()
    expected = sorted(tuple(r) for r in latest_ratings(training_ratings(rows)).select("user_id", "business_id", "stars", "line_no").collect())
    table = f"{scratch}/keyed"
    for i in (2, 0, 1, 0):
        merge_ratings(table, rows.where(F.pmod("line_no", F.lit(3)) == i))
    got = sorted(tuple(r) for r in read_keyed_table(spark, table).collect())
    assert got == expected


def test_upsert_replaces_unfinished_snapshot(spark, scratch):
    table = f"{scratch}/keyed"
    first = spark.createDataFrame([(1, "u", "b", 2.0)], "line_no bigint, user_id string, business_id string, stars double")
    merge_ratings(table, first)
    # A merge that stopped before committing leaves a folder without _SUCCESS.
    stopped = spark.createDataFrame([(9, "u", "b", 1.0)], "line_no bigint, user_id string, business_id string, stars double")
    stopped.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{table}/v000002")
    assert not os.path.exists(f"{table}/v000002/_SUCCESS")
    assert read_keyed_table(spark, table).first().stars == 2.0
    later = spark.createDataFrame([(5, "u", "b", 4.0)], "line_no bigint, user_id string, business_id string, stars double")
    merge_ratings(table, later)
    assert [tuple(r) for r in read_keyed_table(spark, table).collect()] == [("u", "b", 4.0, 5)]
