"""The project's tables, one Parquet dataset per table below a data folder.

``data_dir/<name>.parquet`` holds each table.  Readers return the raw columns;
callers select what they need so that Parquet scans read only those columns
and receive pushed-down filters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

BEHAVIOR_LOG = "behavior_log"
RAW_SAMPLE = "raw_sample"
AD_FEATURE = "ad_feature"
USER_PROFILE = "user_profile"
AD_REQUESTS = "ad_requests"
CACHE_ENTRIES = "cache_entries"

TABLES = (BEHAVIOR_LOG, RAW_SAMPLE, AD_FEATURE, USER_PROFILE, AD_REQUESTS, CACHE_ENTRIES)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def behavior_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """One shopping action: user_id, time_stamp, btag, cate_id, brand_id."""
    return read_table(spark, data_dir, BEHAVIOR_LOG)


def raw_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """One ad impression: user_id, time_stamp, adgroup_id, pid, nonclk, clk."""
    return read_table(spark, data_dir, RAW_SAMPLE)


def ad_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    """One ad: adgroup_id, cate_id, campaign_id, customer_id, brand_id, price."""
    return read_table(spark, data_dir, AD_FEATURE)


def user_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """One user: user_id and eight attributes."""
    return read_table(spark, data_dir, USER_PROFILE)


def ad_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """One ranking request: request_id, user_id, pid, n, requested_at."""
    return read_table(spark, data_dir, AD_REQUESTS)


def cache_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes made to the serving store: store_name, entry_key, payload, written_at."""
    return read_table(spark, data_dir, CACHE_ENTRIES)
