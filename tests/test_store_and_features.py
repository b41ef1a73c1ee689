import pytest
from pyspark.sql import functions as F

from adflow.plans import store_state


def test_latest_write_rules(spark):
    # made-up store writes for the test
    rows = [
        ("recall_cate", "1", "[1]", "2017-01-01 00:00:00"),
        ("recall_cate", "1", None, "2017-01-02 00:00:00"),
        ("recall_cate", " 1", "[9]", "2017-01-03 00:00:00"),
        ("recall_cate", "2", "[2]", "2017-01-01 00:00:00"),
        ("recall_cate", "2", "[3]", "2017-01-01 00:00:00"),
        ("recall_cate", "2", None, "2017-01-01 00:00:00"),
        ("recall_ads", "1", "5", "2017-01-01 00:00:00"),
    ]
    df = spark.createDataFrame(rows, "store_name string, entry_key string, payload string, written_at string").withColumn(
        "written_at", F.to_timestamp("written_at")
    )
    got = {(r.entry_key, r.payload, r.writes) for r in store_state.current_values(df).collect()}
    assert got == {("1", None, 2), (" 1", "[9]", 1), ("2", "[3]", 3)}


def test_candidate_keys_must_be_canonical(spark):
    # made-up candidate-set writes for the test
    rows = [
        ("recall_ads", "7", " 11 ", "2017-01-02 00:00:00"),
        ("recall_ads", "7", "11", "2017-01-01 00:00:00"),
        ("recall_ads", "07", "12", "2017-01-01 00:00:00"),
        ("recall_ads", " 7", "13", "2017-01-01 00:00:00"),
        ("recall_ads", "7", "x", "2017-01-01 00:00:00"),
        ("recall_ads", "7", None, "2017-01-01 00:00:00"),
    ]
    df = spark.createDataFrame(rows, "store_name string, entry_key string, payload string, written_at string").withColumn(
        "written_at", F.to_timestamp("written_at")
    )
    got = [(r.user_id, r.adgroup_id, str(r.first_added)) for r in store_state.candidate_sets(df).collect()]
    assert got == [(7, 11, "2017-01-01 00:00:00")]


def test_missing_ids_opt_in(spark, tmp_path):
    from adflow.sources import csv

    path = tmp_path / "ads.csv"
    # made-up ad rows for the test
    path.write_text("adgroup_id,cate_id,campaign_id,customer,brand,price\n1,2,3,4,NULL,9.9\n2,2,3,4,7,NULL\n")
    kept = {r.adgroup_id: (r.brand_id, r.price) for r in csv.scan_ad_feature(spark, str(path)).collect()}
    assert kept == {1: (None, 9.9), 2: (7, None)}
    filled = {r.adgroup_id: (r.brand_id, r.price) for r in csv.scan_ad_feature(spark, str(path), fill_missing_ids=True).collect()}
    assert filled == {1: (-1, 9.9), 2: (7, None)}


def test_decimal_key_matches_printed_ids_only(spark):
    from adflow.functions.text import decimal_key_id

    keys = ["42", " 42", "042", "-5", "-0", "+5", "0", "99999999999999999999", "4 2", None]
    got = [r.id for r in spark.createDataFrame([(k,) for k in keys], "k string").select(decimal_key_id(F.col("k")).alias("id")).collect()]
    assert got == [42, None, None, -5, None, None, 0, None, None, None]
    for key, value in zip(keys, got):
        if value is not None:
            assert str(value) == key
