"""Physical-plan checks: no Python in the hot path, no Cartesian products,
filters and column pruning reach the Parquet scans, top-k is a grouped limit."""

from starlit.plans import jobs


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString() + df._jdf.queryExecution().optimizedPlan().toString()


def test_cf_plan(spark, data_root):
    plan = _plan(jobs.cf_predict(spark, f"{data_root}/sf0.001"))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan
    assert "PushedFilters: [IsNotNull(stars), GreaterThanOrEqual(stars,1.0), LessThanOrEqual(stars,5.0)" in plan
    assert "ReadSchema: struct<user_id:string,business_id:string>" in plan
    assert "WindowGroupLimit" in plan


def test_similar_items_plan(spark, data_root):
    df = jobs.lsh_candidates(spark, f"{data_root}/sf0.001")
    plan = _plan(df)
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan
    assert "ReadSchema: struct<user_id:string,business_id:string>" in plan
