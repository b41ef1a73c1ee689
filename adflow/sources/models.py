"""Fitted models on shared storage.

A model is written to a folder of its own and counts once that folder is
listed as complete, so a save that was interrupted leaves nothing that later
jobs would load.  Folders are named after the state of the tables a model was
fitted on; when those change, no saved model is found and the job fits anew.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adflow.sources import store


def source_files(source: DataFrame) -> DataFrame:
    """Name, size and time of change of every file with rows, taken from its first row."""
    return source.where("_metadata.row_index = 0").select(
        "_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time"
    )


def source_state(*sources: DataFrame) -> str:
    """A digest of the files behind tables read from storage: their names, sizes and times of change.

    Reads no column of the tables.
    """
    digest = 0
    for place, source in enumerate(sources):
        files = source_files(source)
        state = files.agg(F.count("*"), F.bit_xor(F.xxhash64(F.lit(place), *files.columns))).first()
        digest ^= (state[1] or 0) + state[0]
    return f"{digest % (1 << 64):016x}"


def save_model(spark: SparkSession, root: str, model) -> str:
    """Save a fitted model as the newest below ``root``; returns its folder."""
    return store.commit_folder(spark, root, lambda folder: model.write().save(folder))


def load_or_fit(spark: SparkSession, root: str, load: Callable, fit: Callable):
    """The newest complete model below ``root``; without one, the model that ``fit`` returns, saved."""
    folder = store.current_folder(spark, root)
    if folder:
        return load(folder)
    model = fit()
    save_model(spark, root, model)
    return model
