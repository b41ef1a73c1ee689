import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from adflow.operators import topk
from adflow.plans import factors, preferences


def _factors(spark, ids, dims, seed):
    rng = np.random.default_rng(seed)
    # made-up factors for the test; rounding to quarters creates ties
    rows = [(int(i), [float(v) for v in np.round(rng.normal(size=dims) * 4) / 4]) for i in ids]
    return spark.createDataFrame(rows, "id bigint, features array<double>"), dict(rows)


def _brute_top(users, items, k):
    out = {}
    for u, uf in users.items():
        scored = sorted(((-float(np.dot(uf, f)), i) for i, f in items.items()))
        out[u] = [(i, -s) for s, i in scored[:k]]
    return out


@pytest.mark.parametrize("slice_bytes", [None, 320])
def test_top_k_by_dot_matches_brute_force(spark, monkeypatch, slice_bytes):
    if slice_bytes:
        monkeypatch.setattr(topk, "MAX_BROADCAST_FACTOR_BYTES", slice_bytes)
    users_df, users = _factors(spark, range(1, 60), 4, 1)
    items_df, items = _factors(spark, [3, 5, 8, 13, 21, 34, 55, 89, 144, 233, 377, 610], 4, 2)
    got = {}
    for r in topk.top_k_by_dot(users_df, items_df, 5).collect():
        got.setdefault(r.user_id, []).append((r.rank, r.item_id, r.score))
    want = _brute_top(users, items, 5)
    assert set(got) == set(want)
    for u, rows in got.items():
        rows.sort()
        assert [r[0] for r in rows] == list(range(1, 6))
        assert [(i, s) for _, i, s in rows] == want[u]


def test_top_k_with_fewer_items_than_k(spark):
    users_df, _ = _factors(spark, [1, 2], 3, 3)
    items_df, _ = _factors(spark, [7, 9], 3, 4)
    rows = topk.top_k_by_dot(users_df, items_df, 5).collect()
    assert sorted((r.user_id, r.rank) for r in rows) == [(1, 1), (1, 2), (2, 1), (2, 2)]


def test_als_invariants_and_determinism(spark, sf001):
    ratings = factors.training_ratings(preferences.category_ratings(spark, sf001), "cate_id")
    model = factors.fit_als(ratings, "cate_id", seed=7)
    table = factors.factor_table(model)
    users = {r.id for r in table.where("side = 'user'").collect()}
    items = {r.id for r in table.where("side = 'item'").collect()}
    assert users == {r.user_id for r in ratings.select("user_id").distinct().collect()}
    assert items == {r.cate_id for r in ratings.select("cate_id").distinct().collect()}
    assert all(len(r.features) == 10 and all(math.isfinite(v) for v in r.features) for r in table.collect())
    fit = factors.rating_fit(ratings, model.userFactors, model.itemFactors, "cate_id").first()
    assert fit.model_rmse < fit.baseline_rmse
    again = factors.factor_table(factors.fit_als(ratings, "cate_id", seed=7))
    first = {(r.side, r.id): r.features for r in table.collect()}
    second = {(r.side, r.id): r.features for r in again.collect()}
    assert first == second


def test_ratings_for_als_drop_null_and_wide_ids(spark):
    df = spark.createDataFrame([(1, 2, 1.0), (None, 2, 1.0), (1, None, 1.0), (2**40, 2, 1.0)], "user_id bigint, cate_id bigint, rating double")
    assert [(r.user_id, r.cate_id) for r in factors.training_ratings(df, "cate_id").collect()] == [(1, 2)]


def test_top_k_block_ranks_nan_last_and_breaks_ties_by_id():
    item_ids = np.array([2, 5, 9, 11])
    items = np.array([[1.0], [1.0], [np.nan], [0.5]])
    users = np.array([[1.0], [-1.0]])
    uidx, ranks, iidx, scores = topk._top_k_block(np.array([7, 8]), users, item_ids, items, 3)
    got = [(int(u), int(r), int(item_ids[i])) for u, r, i in zip(uidx, ranks, iidx)]
    assert got == [(0, 1, 2), (0, 2, 5), (0, 3, 11), (1, 1, 11), (1, 2, 2), (1, 3, 5)]


def test_top_k_with_float_factors_in_slices(spark, monkeypatch):
    monkeypatch.setattr(topk, "MAX_BROADCAST_FACTOR_BYTES", 3 * 4 * 5)
    rng = np.random.default_rng(9)
    # made-up float factors for the test, stored as array<float> like ALS factors
    users = {int(i): rng.normal(size=3).astype(np.float32) for i in range(1, 30)}
    items = {int(i): rng.normal(size=3).astype(np.float32) for i in range(100, 123)}
    users_df = spark.createDataFrame([(k, [float(x) for x in v]) for k, v in users.items()], "id bigint, features array<float>")
    items_df = spark.createDataFrame([(k, [float(x) for x in v]) for k, v in items.items()], "id bigint, features array<float>")
    got = {}
    for r in topk.top_k_by_dot(users_df, items_df, 4).collect():
        got.setdefault(r.user_id, []).append((r.rank, r.item_id))
    for u, uf in users.items():
        scored = sorted(items, key=lambda i: (-float(np.dot(uf.astype(np.float64), items[i].astype(np.float64))), i))
        assert [i for _, i in sorted(got[u])] == scored[:4]


def test_top_k_leaves_items_that_cannot_reach_a_list(monkeypatch):
    rng = np.random.default_rng(3)
    # made-up factors for the test; few items have long vectors, as in fitted models
    users, items = rng.normal(size=(400, 10)), rng.normal(size=(20_000, 10)) / np.arange(1, 20_001)[:, None] ** 0.5
    scored = []
    exact = topk._scores
    monkeypatch.setattr(topk, "_scores", lambda left, right: scored.append(len(left)) or exact(left, right))
    user, _, item, _ = topk._top_k_block(np.arange(400), users, np.arange(20_000), items, 10)
    assert sum(scored) < 400 * 200
    want = np.argsort(-(users @ items.T), axis=1, kind="stable")[:, :10]
    assert np.array_equal(item.reshape(400, 10), want) and np.array_equal(user, np.repeat(np.arange(400), 10))


def test_many_items_with_equal_factors_go_by_id(spark):
    users = spark.createDataFrame([(1, [1.0, 0.5]), (2, [-1.0, 0.0])], "id bigint, features array<double>")
    items = spark.range(5000).select("id", F.array(F.when(F.col("id") % 2 == 0, 1.0).otherwise(-1.0), F.lit(0.25)).alias("features"))
    rows = topk.top_k_by_dot(users, items, 3).orderBy("user_id", "rank").collect()
    assert [r.item_id for r in rows] == [0, 2, 4, 1, 3, 5]


def test_more_ratings_hardly_spread_the_items():
    users, items = factors.als_blocks(90_000_000)
    # Each further item block gets its own copy of the users' factors in every iteration.
    assert factors.als_blocks(1000) == (8, 8) and items == 8 and users > 8
    assert factors.als_blocks(540_000_000)[1] <= 16
