"""The run from raw tables to answers, and the audit of stored features."""

import pytest
from pyspark.sql import functions as F

from adflow.plans import  store_state
from adflow.sources import tables


# Payloads made up for the test, some of them deliberately broken.
BROKEN = ["", "[]", '[{"a":1}]', "1", "null", '{"a":1} x', '{"a":1}{"a":2}', '{"a":1},"end":1}', "{'a':1}", '{"a":NaN}', '{"a":1']
BROKEN += ['{"a":01}', "{a:1}", '{"a":1}]', '{"a" 1}', '{"a":1,}', '{"a":1}}', '"{}"', None, '{"a":1}//x', '{"b":[1,2}']
WHOLE = ["{}", ' {"a":1}\n', '{"price":1,"price":2}', '{"a":{"b":[1,{"c":null}]}}', '{"price":"x"}', '{"n":' + "1" * 2000 + "}"]
WHOLE += ['{"note":"' + "y" * 21_000_000 + '","price":3.5}', '{"a":' + "[" * 1500 + "]" * 1500 + "}", '{"end":5}']


def test_json_objects_of_any_size(spark):
    rows = [(text, False) for text in BROKEN] + [(text, True) for text in WHOLE]
    table = spark.createDataFrame(rows, "payload string, whole boolean")
    judged = table.select(F.substring("payload", 1, 40), "whole", store_state.is_json_object(F.col("payload")).alias("got"))
    assert [row for row in judged.collect() if row["whole"] != row["got"]] == []
    stored = table.where("whole").select(F.lit("ad_features").alias("store_name"), F.lit("1").alias("entry_key"), "payload")
    assert {r.price for r in store_state.parse_features(stored).collect()} == {None, 2.0, 3.5}
