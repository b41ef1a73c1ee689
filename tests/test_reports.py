"""Reports over the raw tables against their SQL, and the laws of the interest features."""

import pytest
from pyspark.sql import functions as F

from adflow.plans import campaigns, validation
from adflow.sources import tables


def test_broken_rows_are_saved_with_all_their_rules(spark, odd, scratch_dir):
    report = {r.rule: r.violations for r in validation.validate_source_tables(spark, odd, scratch_dir).collect()}
    saved = spark.read.parquet(f"{scratch_dir}/raw_sample")
    assert saved.drop("broken_rules").columns == tables.raw_sample(spark, odd).columns
    counts = {r.rule: r["count"] for r in saved.select(F.explode("broken_rules").alias("rule")).groupBy("rule").count().collect()}
    assert counts == {rule: n for rule, n in report.items() if n and rule in validation.rules()["raw_sample"]}


def test_purchases_follow_the_latest_click(spark):
    # Clicks and purchases made up for the test.
    clicks = [(1, 7, 10, 100), (1, 7, 10, 90), (1, 7, 20, 200), (1, 8, 15, 300), (None, 7, 1, 400), (2, None, 1, 500)]
    bought = [(1, 7, 9), (1, 7, 10), (1, 7, 19), (1, 7, 20), (1, 7, 99), (1, 7, 99), (1, 9, 99), (None, 7, 9), (2, None, 9)]
    columns = "user_id bigint, cate_id bigint, time_stamp bigint"
    credited = campaigns.credited_purchases(
        spark.createDataFrame(clicks, columns + ", adgroup_id bigint"), spark.createDataFrame(bought, columns)
    )
    assert sorted(r.adgroup_id for r in credited.collect()) == [90, 90, 200, 200, 200]
