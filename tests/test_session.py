import os

from adflow.session import checkpoint_root, compute_partitions, dataset_tag, fresh_path, ship_package, work_path


def test_work_folder_sits_below_the_checkpoint_folder(spark):
    root = checkpoint_root(spark)
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir")
    assert root == configured.rstrip("/")
    assert work_path(spark, "models", "x").startswith(root + "/adflow/models/")
    first, second = fresh_path(spark, "job"), fresh_path(spark, "job")
    assert first != second and first.startswith(root + "/adflow/runs/job-")


def test_dataset_tag_is_stable_and_path_sensitive(tmp_path):
    assert dataset_tag(str(tmp_path)) == dataset_tag(str(tmp_path) + "/")
    assert dataset_tag(str(tmp_path / "a")) != dataset_tag(str(tmp_path / "b"))
    assert dataset_tag("hdfs://cluster/data") == dataset_tag("hdfs://cluster/data/")


def test_package_ships_once_and_partitions_cover_the_cores(spark):
    ship_package(spark)
    ship_package(spark)
    assert getattr(spark.sparkContext, "_adflow_shipped", False)
    assert compute_partitions(spark) >= spark.sparkContext.defaultParallelism
    assert os.environ.get("TEST_DATA_DIR")
