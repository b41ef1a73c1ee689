def _kv(spark, rows):
    return spark.createDataFrame(rows, "entry_key string, payload string")


def test_versioned_store_commits_and_reads_latest(spark, scratch_dir):
    from adflow.sources import store

    root = scratch_dir + "/kv"
    assert store.read_current(spark, root) is None
    store.commit(spark, root, _kv(spark, [("1", "a")]))
    store.commit(spark, root, _kv(spark, [("1", "b"), ("2", "c")]))
    assert store.committed_versions(spark, root) == [1, 2]
    assert sorted(map(tuple, store.read_current(spark, root).collect())) == [("1", "b"), ("2", "c")]
