"""The physical plans the design relies on: pruned scans, partial top-k, bounded broadcasts."""


def _plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_log_counts_read_one_column(spark, small):
    from tunesift.plans import charts

    df = charts.song_popularity(spark, small)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<song_mid:string>" in plan
    assert "IsNotNull(song_mid)" in plan


def test_catalog_dedupe_limits_before_the_shuffle(spark, small):
    from tunesift.operators.catalog import catalog
    from tunesift.sources.tables import read_table

    plan = catalog(read_table(spark, small, "songs"))._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_popularity_chart_broadcasts_only_the_top_ids(spark, small):
    from tunesift.plans import charts

    plan = _plan(charts.popularity_chart(spark, small))
    assert "BroadcastHashJoin" in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_recommendations_have_no_cross_join(spark, small):
    from tunesift.plans.recommend import ServiceContext

    ctx = ServiceContext(spark, small)
    df = ctx.recommend(ctx.answering())
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
