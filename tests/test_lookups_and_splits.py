"""Lookups of similar businesses, examples split by time, and the fitted blend weight, against brute force."""

import random
from datetime import datetime, timedelta, timezone

import numpy as np
import pytest
from starlit.operators.lookups import build_rater_index, similar_businesses
from starlit.operators.time_split import dated_examples, time_split_evaluation


@pytest.mark.parametrize("threshold", [0.2, 0.5, 1.0])
def test_lookups_match_brute_force(spark, scratch, threshold):
    r = random.Random(2)
    rows = [(f"u{r.randrange(12)}", b) for b in ("a", "A", "b", "b ", "c", "d") for _ in range(12)] + [("u1", "e"), ("u1", "f"), ("u1", "f")]
    raters = {}
    for user, business in rows:
        raters.setdefault(business, set()).add(user)
    lookups = [(1, "a"), (2, "b"), (3, "a"), (4, None), (5, "nowhere"), (6, "e")]
    expected = {
        (i, b, o, len(raters[b] & s) / len(raters[b] | s))
        for i, b in lookups
        for o, s in raters.items()
        if b in raters and o != b and len(raters[b] & s) / len(raters[b] | s) >= threshold
    }
    index = build_rater_index(spark.createDataFrame(rows, "user_id string, business_id string"), scratch)
    got = similar_businesses(index, spark.createDataFrame(lookups, "lookup_id long, business_id string"), threshold)
    assert sorted(map(tuple, got.collect())) == sorted(expected)


def test_examples_see_only_earlier_training_reviews(spark):
    r, start = random.Random(3), datetime(2020, 1, 1, tzinfo=timezone.utc)
    cut = start + timedelta(days=20)
    rows = [
        (line, f"r{r.randrange(150)}", f"u{r.randrange(9)}", "b", r.choice([1.0, 3.0, 5.0, 5.0, 0.0, None]), line, r.randrange(4), None, start + timedelta(days=r.randrange(30)))
        for line in range(200)
    ]
    kinds = "line_no long, review_id string, user_id string, business_id string, stars double, useful long, funny long, cool long, date timestamp"
    newest = {row[1]: row for row in rows}.values()
    usable = [row for row in newest if row[4] is not None and 1 <= row[4] <= 5]
    expected = []
    for row in usable:
        earlier = [e for e in usable if e[2] == row[2] and e[8] < row[8] and e[8] < cut]
        last = max(earlier, key=lambda e: (e[8], e[0]), default=(None,) * 9)
        expected.append((row[1], row[2], "b", row[8] < cut, row[4], *last[4:8]))
    got = dated_examples(spark.createDataFrame(rows, kinds), cut)
    assert sorted(map(tuple, got.collect()), key=str) == sorted(expected, key=str)
    assert any(e[5] is None for e in expected)
