"""Cells, keys and stores that an earlier writer left in an awkward state."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from adflow.functions.text import canonical_key_id, decimal_key_id
from adflow.operators.topk import _top_k_block
from adflow.plans.store_state import parse_features
from adflow.sources import csv, store


def test_key_with_line_break_is_no_id(spark):
    keys = spark.createDataFrame([("42",), ("42\n",), ("042",)], "key string")
    rows = keys.select(decimal_key_id(F.col("key")), canonical_key_id(F.col("key"))).collect()
    assert [tuple(row) for row in rows] == [(42, 42), (None, None), (None, None)]


@pytest.mark.parametrize(
    ("payload", "valid"),
    [
        ('{"price": 1.5}', True),
        ("{}", True),
        ('{"price": 1.5} x', False),
        ('{"price": 1.5}}', False),
        ("{'price': 1.5}", False),
        ('{"price": 1.5}, {}', False),
        ("[1]", False),
        ("", False),
        (None, False),
    ],
)
def test_only_whole_json_objects_are_valid(spark, payload, valid):
    current = spark.createDataFrame(
        [("ad_features", "1", payload)], "store_name string, entry_key string, payload string"
    )
    assert parse_features(current).first()["valid"] is valid


def test_csv_quotes_and_backslashes(spark, scratch_dir):
    path = f"{scratch_dir}/log.csv"
    with open(path, "w") as out:
        out.write('user,time,btag,cate,brand\n1,2,"a""b",3,4\n5,6,"c\\",7,8\n')
    rows = [tuple(row) for row in csv.scan_behavior_log(spark, path).collect()]
    assert rows == [(1, 2, 'a"b', 3, 4), (5, 6, "c\\", 7, 8)]
    assert [row["btag"] for row in csv.read_text_csv(spark, path).collect()] == ['a"b', "c\\"]


def test_store_recovers_from_interrupted_writes(spark, scratch_dir):
    root = f"{scratch_dir}/store"
    one = spark.createDataFrame([("1", "a")], "entry_key string, payload string")
    store.commit(spark, root, one)
    # What a job leaves that stops while it writes a version or its commit row.
    one.write.parquet(f"{root}/v00000002-stopped")
    one.write.parquet(f"{root}/_commits/_temporary/0/part")
    store.commit(spark, root, one.withColumn("payload", F.lit("b")))
    assert store.committed_versions(spark, root) == [1, 2]
    assert store.read_current(spark, root).first()["payload"] == "b"


@pytest.mark.parametrize("users", [1, 3, 64])
def test_equal_items_rank_by_id(users):
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(20, 10)).astype(np.float32)
    items = vectors[np.arange(1000) % 20]
    matrix = rng.normal(size=(users, 10)).astype(np.float32)
    user, _, item, score = _top_k_block(np.arange(users), matrix, np.arange(1000), items, 7)
    for one in range(users):
        mine = list(zip(-score[user == one], item[user == one]))
        assert mine == sorted(mine)
        assert [place for _, place in mine] == [mine[0][1] % 20 + 20 * step for step in range(7)]
