"""The shared search over settings against one prediction run for each."""

import pytest

from starlit.operators import cf
from starlit.sources.readers import Tables


def test_shared_search_equals_single_runs(spark, data_root):
    tables = Tables(spark, f"{data_root}/odd")
    inputs, pairs = cf.CFInputs.from_ratings(tables.train_ratings()).persist(), tables.score_pairs()
    got = {(r.neighbors, r.min_common): (r.n_pairs, r.rmse) for r in cf.tune_cf(inputs, pairs, (2, 10), (1, 3)).collect()}
    assert len(got) == 4
    for k, least in got:
        scored = cf.cf_predict(inputs, pairs.where("stars IS NOT NULL"), cf.CFParams(k=k, min_common=least))
        one = scored.selectExpr("count(*) AS n", "sqrt(avg(power(stars - prediction, 2))) AS rmse").first()
        assert got[k, least] == (one.n, pytest.approx(one.rmse, abs=1e-9))
    empty = cf.tune_cf(inputs, pairs.limit(0)).collect()
    assert len(empty) == 16 and all((r.n_pairs, r.rmse) == (0, None) for r in empty)
