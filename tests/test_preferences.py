import pytest
from pyspark.sql import functions as F

from adflow.functions.ratings import rating
from adflow.plans import oracles, preferences
from tests.oracle import assert_same


def test_rating_hand_cases(spark):
    cases = [
        (None, None, None, None, 0.0),
        (1, None, None, None, 0.2),
        (3, 1, 2, 1, 3.2),
        (20, 0, 0, 0, 4.0),
        (21, 0, 0, 0, 4.0),
        (0, 0, 0, 25, 20.0),
        (99, 99, 99, 99, 44.0),
    ]
    df = spark.createDataFrame([c[:4] for c in cases], "pv long, fav long, cart long, buy long")
    got = [r.rating for r in df.select(rating()).collect()]
    assert got == [c[4] for c in cases]


def test_rating_custom_weights(spark):
    df = spark.createDataFrame([(1, 2, 3, 4)], "pv long, fav long, cart long, buy long")
    got = df.select(rating(weights=(1 / 3, 0.0, 0.0, 0.0), cap=2)).first().rating
    assert abs(got - 1 / 3) < 1e-12


def test_odd_tags_count_nowhere(spark):
    # made-up log rows for the test: odd tags, null ids and repeats
    log = spark.createDataFrame(
        [
            (1, 0, "pv", 10, 5),
            (1, 0, "pv", 10, 5),
            (1, 0, "PV", 10, 5),
            (1, 0, " cart", 11, None),
            (None, 0, "buy", 10, 5),
            (2, 0, None, None, 7),
        ],
        "user_id long, time_stamp long, btag string, cate_id long, brand_id long",
    )
    counts = {(r.item_kind, r.user_id, r.item_id): (r.pv, r.fav, r.cart, r.buy) for r in preferences.all_action_counts(log).collect()}
    assert counts[("category", 1, 10)] == (2, 0, 0, 0)
    assert counts[("category", 1, 11)] == (0, 0, 0, 0)
    assert counts[("category", None, 10)] == (0, 0, 0, 1)
    assert counts[("category", 2, None)] == (0, 0, 0, 0)
    assert counts[("brand", 1, None)] == (0, 0, 0, 0)
    assert counts[("brand", 1, 5)] == (2, 0, 0, 0)
    assert len(counts) == 8


def test_top_rated_busy_user_keeps_five(spark, sf001):
    top = preferences.top_rated_categories(spark, sf001)
    sizes = top.groupBy("user_id").agg(F.count("*").alias("n"), F.max("rank").alias("m")).collect()
    assert all(r.n == r.m and r.n <= 5 for r in sizes)


def test_build_action_counts_saves_and_refuses_overwrite(spark, sf001, scratch_dir):
    out = scratch_dir + "/counts"
    df = preferences.build_action_counts(spark, sf001, out)
    assert_same(df, oracles.load_sql("build_action_counts"), sf001)
    with pytest.raises(Exception):
        preferences.build_action_counts(spark, sf001, out)


def test_large_logs_are_counted_in_small_parts(spark, sf001):
    from adflow.config import ITEM_COLUMNS
    from adflow.operators.counts import action_counts_by_kind

    log = preferences.behavior_actions(spark, sf001)
    whole, parts = action_counts_by_kind(log, ITEM_COLUMNS), action_counts_by_kind(log, ITEM_COLUMNS, 500)
    assert "REPARTITION_BY_NUM" in parts._jdf.queryExecution().executedPlan().toString()
    assert whole.exceptAll(parts).isEmpty() and parts.exceptAll(whole).isEmpty() and not parts.isEmpty()


def test_one_kind_is_counted_where_its_rows_were_dealt(spark, sf001):
    from adflow.operators.counts import action_counts_by_kind

    log = preferences.behavior_actions(spark, sf001)
    kind = {"category": "cate_id"}
    whole, parts = action_counts_by_kind(log, kind), action_counts_by_kind(log, kind, 500)
    assert parts._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    assert whole.exceptAll(parts).isEmpty() and parts.exceptAll(whole).isEmpty() and not parts.isEmpty()
