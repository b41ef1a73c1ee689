"""Checks on physical plans: pruning, pushdown, partial aggregation and bounded top-k."""

from adflow.plans import preferences, store_state


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_ratings_stay_native_and_prune_columns(spark, sf001):
    plan = plan_text(preferences.category_ratings(spark, sf001))
    assert "Python" not in plan and "ArrowEval" not in plan
    assert "ReadSchema: struct<user_id:bigint,btag:string,cate_id:bigint>" in plan
    assert "partial_count" in plan


def test_windowed_top_k_is_bounded_before_the_shuffle(spark, sf001):
    plan = plan_text(preferences.top_rated_categories(spark, sf001))
    assert "WindowGroupLimit" in plan and "Partial" in plan and "Final" in plan


def test_store_resolution_pushes_store_names(spark, sf001):
    plan = plan_text(store_state.cache_current_values(spark, sf001))
    assert "PushedFilters: [In(store_name" in plan
