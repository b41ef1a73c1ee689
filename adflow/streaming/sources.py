"""File stream sources for the tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_stream(spark: SparkSession, data_dir: str, name: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of a table in arrival (file) order.

    The path is given as a glob that matches exactly ``<name>.parquet``; the
    file source expands a glob whether it names one file or a folder of
    files, so a table stored either way can be streamed.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(f"{data_dir.rstrip('/')}/{name}.parque[t]")
