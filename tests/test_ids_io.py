"""Dense ids, encoding round trips, loads with quarantine, CSV round trips."""

import math

from pyspark.sql import functions as F

from starlit.operators.ids import decode_ratings, dense_id_index, encode_ratings, id_universe
from starlit.operators.ratings import rejected_ratings, training_ratings
from starlit.plans import jobs
from starlit.sources.loaders import load_train_ratings
from starlit.sources.readers import Tables


def test_dense_index_is_dense_per_kind(spark, data_root):
    index = jobs.dense_id_index(spark, f"{data_root}/odd").cache()
    per_kind = index.groupBy("kind").agg(
        F.count("*").alias("n"), F.min("idx").alias("lo"), F.max("idx").alias("hi"), F.countDistinct("idx").alias("d")
    )
    for r in per_kind.collect():
        assert (r.lo, r.hi, r.d) == (0, r.n - 1, r.n)
    assert index.count() == index.select("kind", "id").distinct().count()


def test_encode_then_decode_is_identity(spark, data_root):
    t = Tables(spark, f"{data_root}/odd")
    train = training_ratings(t.train_ratings())
    index = dense_id_index(id_universe(t.train_ratings(), t.score_pairs()))
    back = decode_ratings(encode_ratings(train, index), index)
    assert back.exceptAll(train).count() == 0 and train.exceptAll(back).count() == 0


def test_load_and_quarantine_partition_the_input(spark, data_root, scratch):
    ratings = Tables(spark, f"{data_root}/odd").train_ratings()
    valid = load_train_ratings(ratings, f"{scratch}/ratings", f"{scratch}/quarantine")
    bad = spark.read.parquet(f"{scratch}/quarantine")
    n_valid = valid.count()
    assert n_valid + bad.count() == ratings.count()
    assert set(r.reason for r in bad.select("reason").distinct().collect()) <= {"missing_stars", "out_of_range"}
    assert valid.union(bad.drop("reason")).select("line_no").distinct().count() == ratings.count()
    again = load_train_ratings(ratings, f"{scratch}/ratings", f"{scratch}/quarantine")
    assert again.count() == n_valid


def test_nan_is_missing(spark):
    df = spark.createDataFrame(
        [(1, "u", "b", float("nan")), (2, "u", "b", None), (3, "u", "b", 5.5), (4, "u", "b", 1.0)],
        "line_no bigint, user_id string, business_id string, stars double",
    )
    reasons = {r.line_no: r.reason for r in rejected_ratings(df).collect()}
    assert reasons == {1: "missing_stars", 2: "missing_stars", 3: "out_of_range"}
    assert [r.line_no for r in training_ratings(df).collect()] == [4]
