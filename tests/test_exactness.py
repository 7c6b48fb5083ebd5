"""Results at the edge of float precision. The ratings are made up."""

from starlit.operators import cf


def test_weights_that_cancel_give_the_neutral_rating(spark):
    i, j = [3, 1, 1, 4, 4, 1], [3, 1, 4, 2, 1, 3]
    own = lambda b, stars, users: [(u, b, float(s)) for u, s in zip(users, stars, strict=True)]
    rows = [(n, *r) for n, r in enumerate(own("I", i, "abcdef") + own("J", j, "abcxyz"))]
    ratings = spark.createDataFrame(rows, "line_no long, user_id string, business_id string, stars double")
    asked = spark.createDataFrame([("z", "I")], "user_id string, business_id string")
    assert cf.cf_predict(cf.CFInputs.from_ratings(ratings), asked).first().prediction == 3.5
