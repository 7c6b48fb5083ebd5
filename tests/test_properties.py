"""Properties of the CF weights and predictions on random small matrices."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from starlit.operators import cf

RATING = st.sampled_from([1.0, 1.5, 2.0, 3.0, 4.0, 4.5, 5.0])
MATRICES = st.lists(
    st.tuples(st.sampled_from(["a", "b", "c", "d", "e", "f"]), st.sampled_from(["I", "J", "K", "L"]), RATING),
    min_size=3,
    max_size=30,
)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(MATRICES)
def test_pearson_symmetric_and_bounded(spark, rows):
    df = spark.createDataFrame(
        [(n, u, i, s) for n, (u, i, s) in enumerate(rows)],
        "line_no bigint, user_id string, business_id string, stars double",
    )
    inputs = cf.CFInputs.from_ratings(df)
    pearson = cf.pearson_similarity(inputs, min_common=1).collect()
    for r in pearson:
        assert r.business_id_1 < r.business_id_2
        assert -1 - 1e-9 <= r.pearson <= 1 + 1e-9
    pairs = df.select("user_id", "business_id").union(df.select("user_id", "business_id"))
    weights = {(r.business_id, r.neighbor_id): r.weight for r in cf.item_similarity(inputs, pairs).collect()}
    for (i, j), w in weights.items():
        if (j, i) in weights:
            assert abs(weights[(j, i)] - w) < 1e-9
    scored = cf.cf_predict(inputs, pairs)
    assert scored.count() == pairs.count()


def test_independent_of_partitioning(spark, data_root):
    from starlit.sources.readers import Tables

    t = Tables(spark, f"{data_root}/odd")
    pairs = t.score_pairs().select("user_id", "business_id")
    base = cf.cf_scores(cf.CFInputs.from_ratings(t.train_ratings()), pairs)
    spread = cf.cf_scores(cf.CFInputs.from_ratings(t.train_ratings().repartition(7)), pairs.repartition(3))
    a = {(r.user_id, r.business_id): round(r.prediction, 9) for r in base.collect()}
    b = {(r.user_id, r.business_id): round(r.prediction, 9) for r in spread.collect()}
    assert a == b
