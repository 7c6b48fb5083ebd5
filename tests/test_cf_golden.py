"""Collaborative filtering on a 19-rating matrix that reaches every branch.

Items T, P, N, Z, S, D; users u1-u7.  Against T, P has Pearson weight
0.852803 (a co-rater-mean Pearson would give 1.0), N has -1, Z has zero
variance (weight 0), S has one co-rater (mean gap 0.7) and D none (0.6).
"""

import pytest

from starlit.operators import cf

MATRIX = {
    "T": {"u1": 5, "u2": 3, "u3": 1},
    "P": {"u1": 4, "u2": 3, "u3": 2, "u4": 5},
    "N": {"u1": 1, "u2": 3, "u3": 5, "u4": 3, "u5": 3},
    "Z": {"u1": 4, "u2": 4, "u3": 4, "u6": 4},
    "S": {"u1": 2, "u4": 1},
    "D": {"u7": 5},
}

PAIRS = [
    ("u4", "T", 2.0, 0.769356),
    ("u5", "T", 3.0, -3.0),
    ("u6", "T", 4.0, 3.5),
    ("u7", "T", 2.0, 5.0),
    ("u2", "T", 3.0, 0.896805),
    ("u9", "S", 2.0, 1.5),
    ("u1", "X", 4.0, 3.2),
    ("u9", "X", 5.0, 3.75),
]


@pytest.fixture(scope="module")
def ratings(spark):
    rows = []
    line = 0
    for item, by_user in MATRIX.items():
        for user, stars in by_user.items():
            line += 1
            rows.append((line, user, item, float(stars)))
    return spark.createDataFrame(rows, "line_no bigint, user_id string, business_id string, stars double")


@pytest.fixture(scope="module")
def pairs(spark):
    return spark.createDataFrame(
        [(u, i, t) for u, i, t, _ in PAIRS], "user_id string, business_id string, stars double"
    )


def _predictions(ratings, pairs, params=cf.CFParams()):
    inputs = cf.CFInputs.from_ratings(ratings)
    rows = cf.cf_predict(inputs, pairs, params).collect()
    return {(r.user_id, r.business_id): r.prediction for r in rows}


def test_every_branch(ratings, pairs):
    got = _predictions(ratings, pairs)
    for user, item, _, expected in PAIRS:
        assert got[(user, item)] == pytest.approx(expected, abs=1e-6), (user, item)


def test_weights_against_t(ratings, pairs):
    inputs = cf.CFInputs.from_ratings(ratings)
    weights = {
        r.neighbor_id: r.weight
        for r in cf.item_similarity(inputs, pairs).where("business_id = 'T'").collect()
    }
    assert weights["P"] == pytest.approx(0.852803, abs=1e-6)
    assert weights["N"] == pytest.approx(-1.0)
    assert weights["Z"] == pytest.approx(0.0)
    assert weights["S"] == pytest.approx(0.7)
    assert weights["D"] == pytest.approx(0.6)
    assert weights["T"] == pytest.approx(1.0)


def test_ranking_uses_signed_weight(ratings, pairs):
    got = _predictions(ratings, pairs, cf.CFParams(k=2))
    assert got[("u4", "T")] == pytest.approx(3.196809, abs=1e-6)


def test_repeated_rows_keep_one_prediction_each(spark, ratings):
    repeated = spark.createDataFrame(
        [("u4", "T"), ("u4", "T"), ("u9", "X")], "user_id string, business_id string"
    )
    rows = cf.cf_predict(cf.CFInputs.from_ratings(ratings), repeated).collect()
    assert len(rows) == 3
    assert sorted(round(r.prediction, 6) for r in rows) == [0.769356, 0.769356, 3.75]


def test_invalid_training_rows_are_ignored(spark, ratings, pairs):
    # Made-up dirty rows: a null, a NaN and out-of-range ratings.
    dirty = spark.createDataFrame(
        [(100, "u4", "T", None), (101, "u4", "T", float("nan")), (102, "u5", "T", 0.0), (103, "u6", "T", 45.0)],
        "line_no bigint, user_id string, business_id string, stars double",
    )
    got = _predictions(ratings.unionByName(dirty), pairs)
    for user, item, _, expected in PAIRS:
        assert got[(user, item)] == pytest.approx(expected, abs=1e-6)


def test_last_rating_wins_for_pearson_but_means_count_all(spark):
    rows = [
        (1, "a", "I", 1.0), (2, "b", "I", 2.0), (3, "c", "I", 3.0),
        (4, "a", "J", 3.0), (5, "b", "J", 2.0), (6, "c", "J", 1.0),
        (7, "a", "J", 5.0),
    ]
    ratings = spark.createDataFrame(rows, "line_no bigint, user_id string, business_id string, stars double")
    inputs = cf.CFInputs.from_ratings(ratings)
    means = {r.business_id: r.item_mean for r in inputs.item_means.collect()}
    assert means["J"] == pytest.approx(11 / 4)
    latest = {(r.user_id, r.business_id): r.stars for r in inputs.latest.collect()}
    assert latest[("a", "J")] == 5.0
