"""Salted pairing joins give exactly the plain inner join."""

from starlit.operators.pairs import hot_keys, key_counts, pair_join


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_salted_join_equals_inner_join(spark):
    # Made-up rows: key "h" is hot on both sides, None keys never match,
    # "x" has a left row only and "z" a right row only.
    left = [("h", i) for i in range(40)] + [("a", 1), ("a", 2), (None, 3), ("x", 4)]
    right = [("h", f"r{i}") for i in range(25)] + [("a", "s"), (None, "t"), ("z", "u")]
    l_df = spark.createDataFrame(left, "k string, lv int")
    r_df = spark.createDataFrame(right, "k string, rv string")
    plain = l_df.join(r_df, "k").select("k", "lv", "rv")
    hot = hot_keys(key_counts(r_df, "k"), "k", hot_rows=4)
    assert {r.k for r in hot.collect()} == {"h"}
    salted = pair_join(l_df, r_df, "k", "lv", hot).select("k", "lv", "rv")
    assert _rows(salted) == _rows(plain)
    assert len(_rows(salted)) == 40 * 25 + 2


def test_multi_column_keys_and_default_hot_table(spark):
    left = [("p", 1, i) for i in range(12)] + [("p", 2, 0), ("q", 1, 5)]
    right = [("p", 1, f"v{i}") for i in range(9)] + [("p", 2, "w"), ("q", 2, "y")]
    l_df = spark.createDataFrame(left, "a string, b int, lv int")
    r_df = spark.createDataFrame(right, "a string, b int, rv string")
    plain = l_df.join(r_df, ["a", "b"]).select("a", "b", "lv", "rv")
    salted = pair_join(l_df, r_df, ["a", "b"], "lv").select("a", "b", "lv", "rv")
    assert _rows(salted) == _rows(plain)
    assert "_salt" not in salted.columns


def test_hot_keys_do_not_depend_on_the_other_keys(spark):
    # One key over the threshold stays hot among any number of others.
    for others in (5, 5000):
        counts = spark.range(others).selectExpr("concat('k', id) AS k", "10L AS n").union(spark.createDataFrame([("h", 41)], "k string, n long"))
        assert [tuple(r) for r in hot_keys(counts, "k", hot_rows=10).collect()] == [("h", 5)]
