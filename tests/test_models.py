"""Saved models: interrupted saves, changed tables, and the jobs that follow from them."""

import os

import numpy as np
from pyspark.ml.feature import SQLTransformer
from adflow.sources import models, store, tables


def test_interrupted_save_is_not_loaded(spark, scratch_dir):
    root = f"{scratch_dir}/model"
    fitted = []

    def fit():
        fitted.append(1)
        return SQLTransformer(statement="SELECT 1 AS one FROM __THIS__")

    def interrupted(folder):
        fit().write().save(folder)
        raise RuntimeError("stopped before the model was listed")

    try:
        store.commit_folder(spark, root, interrupted)
    except RuntimeError:
        pass
    assert store.current_folder(spark, root) is None
    models.load_or_fit(spark, root, SQLTransformer.load, fit)
    assert len(fitted) == 2
    models.load_or_fit(spark, root, SQLTransformer.load, fit)
    assert len(fitted) == 2


def test_changed_table_gives_a_new_state(spark, scratch_dir):
    path = f"{scratch_dir}/t.parquet"
    spark.range(10).write.parquet(path)
    first = models.source_state(spark.read.parquet(path))
    assert first == models.source_state(spark.read.parquet(path))
    spark.range(1).write.mode("append").parquet(path)
    assert first != models.source_state(spark.read.parquet(path))
    other = spark.read.parquet(path)
    assert models.source_state(other) != models.source_state(other, other)


def test_files_of_a_table_are_found_without_grouping_its_rows(spark, scratch_dir):
    path = f"{scratch_dir}/t.parquet"
    spark.range(0, 1000, 1, 3).write.parquet(path)
    files = models.source_files(spark.read.parquet(path))
    assert sorted(r.file_path.split("/")[-1] for r in files.collect()) == sorted(n for n in os.listdir(path) if n.endswith(".parquet"))
    assert "Aggregate" not in files._jdf.queryExecution().toString()


def copied_tables(spark, source, target, *names):
    for name in names:
        tables.read_table(spark, source, name).write.parquet(f"{target}/{name}.parquet")
