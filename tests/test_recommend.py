"""Recommendations against a ranking of every unrated business."""

from starlit.operators.recommend import recommend_top_k

# Made-up ratings: user -> stars by business.
RATED = {"a": {"P": 5, "Q": 1}, "b": {"P": 4, "Q": 2, "R": 5}, "c": {"R": 4, "S": 3}, "d": {"T": 1}}


def test_top_two_match_brute_force(spark):
    rows = [(u, b, float(s)) for u, own in RATED.items() for b, s in own.items()]
    mean = sum(s for *_, s in rows) / len(rows)
    of = {b: [s for _, x, s in rows if x == b] for _, b, _ in rows}
    effect = {b: (sum(s) - len(s) * mean) / (len(s) + 10) for b, s in of.items()}
    expected = {(u, n + 1, b) for u, own in RATED.items() for n, b in enumerate(sorted(of.keys() - own.keys(), key=lambda b: (-effect[b], b))[:2])}
    got = recommend_top_k(spark.createDataFrame(rows, "user_id string, business_id string, stars double"), 2)
    assert {(r.user_id, r.rank, r.business_id) for r in got.collect()} == expected
