import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from adflow.plans import preferences
from adflow.sources import tables
from adflow.sources.csv import BEHAVIOR_LOG_SCHEMA
from adflow.streaming import action_counts


def _split_into_files(df, folder, parts, order):
    """Write ``df`` as ``parts`` Parquet files in order, each a separate arrival."""
    numbered = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(*order)))
    paths = []
    for i in range(1, parts + 1):
        path = os.path.join(folder, f"part{i:03d}")
        numbered.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _rows(df, columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=lambda r: tuple((v is None, v if v is not None else 0) for v in r))


def test_stream_counts_equal_batch_across_restart(spark, sf001, scratch_dir):
    log = tables.behavior_log(spark, sf001)
    staged = _split_into_files(log, os.path.join(scratch_dir, "staged"), 4, ["time_stamp", "user_id"])
    source = os.path.join(scratch_dir, "source")
    os.makedirs(source)
    output, checkpoint = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ckpt")

    def arrive(path, i):
        for f in os.listdir(path):
            if f.endswith(".parquet"):
                os.link(os.path.join(path, f), os.path.join(source, f"{i:03d}-{f}"))

    for i, path in enumerate(staged[:2]):
        arrive(path, i)
    stream = spark.readStream.schema(BEHAVIOR_LOG_SCHEMA).option("maxFilesPerTrigger", 1).parquet(source)
    action_counts.start_action_counts(stream, output, checkpoint).awaitTermination()
    for i, path in enumerate(staged[2:], start=2):
        arrive(path, i)
    stream = spark.readStream.schema(BEHAVIOR_LOG_SCHEMA).option("maxFilesPerTrigger", 1).parquet(source)
    action_counts.start_action_counts(stream, output, checkpoint).awaitTermination()
    got = action_counts.current_counts(spark, output)
    want = preferences.all_action_counts(log)
    cols = ["item_kind", "user_id", "item_id", "pv", "fav", "cart", "buy"]
    assert _rows(got, cols) == _rows(want, cols)


def test_compacted_counts_equal_batch(spark, sf001, scratch_dir):
    log = tables.behavior_log(spark, sf001)
    staged = _split_into_files(log, os.path.join(scratch_dir, "staged"), 5, ["time_stamp", "user_id"])
    source = os.path.join(scratch_dir, "source")
    os.makedirs(source)
    for i, path in enumerate(staged):
        for f in os.listdir(path):
            if f.endswith(".parquet"):
                os.link(os.path.join(path, f), os.path.join(source, f"{i:03d}-{f}"))
    output, checkpoint = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ckpt")
    stream = spark.readStream.schema(BEHAVIOR_LOG_SCHEMA).option("maxFilesPerTrigger", 1).parquet(source)
    action_counts.start_action_counts(stream, output, checkpoint, compact_every=2).awaitTermination()
    from adflow.sources import store

    assert store.committed_versions(spark, os.path.join(output, "_compacted")) == [1, 2]
    cols = ["item_kind", "user_id", "item_id", "pv", "fav", "cart", "buy"]
    assert _rows(action_counts.current_counts(spark, output), cols) == _rows(preferences.all_action_counts(log), cols)


def test_stored_counts_are_summed_after_one_shuffle(spark, scratch_dir, monkeypatch):
    # Made-up counts of two batches with the same keys.
    keys = [F.lit("brand").alias("item_kind"), F.col("id").alias("user_id"), (F.col("id") % 7).alias("item_id")]
    rows = spark.range(1000).select(*keys, *[F.lit(n).cast("bigint").alias(a) for n, a in enumerate(("pv", "fav", "cart", "buy"))])
    for batch in (0, 1):
        rows.write.parquet(f"{scratch_dir}/batch_id={batch}")
    monkeypatch.setattr(action_counts, "ROWS_PER_COUNT_TASK", 100)
    current = action_counts.current_counts(spark, scratch_dir)
    plan = current._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange ") == 1 and "REPARTITION_BY_NUM" in plan
    assert {(r.pv, r.fav, r.cart, r.buy) for r in current.collect()} == {(0, 2, 4, 6)} and current.count() == 1000
