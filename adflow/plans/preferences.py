"""Behaviour preferences: action counts, ratings and top-rated items.

The behaviour log is turned into per-user counts of views, favourites, carts
and buys for every category and brand, and the counts into ratings that feed
the factor models.  The top-rated lists are the model-free preference used to
seed the recall_cate store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adflow.config import ACTIONS, ITEM_COLUMNS
from adflow.functions.ratings import rating
from adflow.operators.counts import action_counts, action_counts_by_kind
from adflow.operators.topk import top_k_per_group
from adflow.sources import tables
from adflow.sources.csv import BEHAVIOR_LOG_SCHEMA

BEHAVIOR_COLUMNS = ("user_id", "btag", "cate_id", "brand_id")


def behavior_actions(spark: SparkSession, data_dir: str, until: int | None = None) -> DataFrame:
    """The log, or its rows up to and including the second ``until``.

    It is read with its fixed five-column schema; the scan reads only the
    counted columns.
    """
    path = tables.table_path(data_dir, tables.BEHAVIOR_LOG)
    log = spark.read.schema(BEHAVIOR_LOG_SCHEMA).parquet(path)
    if until is not None:
        log = log.where(F.col("time_stamp") <= F.lit(int(until)))
    return log.select(*BEHAVIOR_COLUMNS)


def ratings_from_counts(counts: DataFrame, item_column: str) -> DataFrame:
    """(user_id, item, rating) from a count table; null counts rate as zero."""
    return counts.select("user_id", item_column, rating(ACTIONS))


def item_ratings(log: DataFrame, item_column: str) -> DataFrame:
    """Ratings of every (user_id, item) pair of the log, null ids kept."""
    return ratings_from_counts(action_counts(log, item_column), item_column)


def top_rated(ratings: DataFrame, item_column: str, k: int) -> DataFrame:
    """Each user's k best-rated items, ties by smaller id, null ids excluded."""
    rated = ratings.where(F.col("user_id").isNotNull() & F.col(item_column).isNotNull())
    ranked = top_k_per_group(rated, "user_id", [F.col("rating").desc(), F.col(item_column).asc()], k)
    return ranked.select("user_id", F.col("rank").cast("int"), item_column, "rating")


def category_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating of each (user_id, cate_id) pair of the behaviour log."""
    return item_ratings(behavior_actions(spark, data_dir), "cate_id")


def brand_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating of each (user_id, brand_id) pair; log rows without a brand form the null-brand pair."""
    return item_ratings(behavior_actions(spark, data_dir), "brand_id")


def top_rated_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's five best-rated categories, without any model."""
    return top_rated(category_ratings(spark, data_dir), "cate_id", 5)


def top_rated_brands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's three best-rated brands, without any model."""
    return top_rated(brand_ratings(spark, data_dir), "brand_id", 3)


def all_action_counts(log: DataFrame) -> DataFrame:
    """Category and brand counts from one scan: (item_kind, user_id, item_id, pv, fav, cart, buy)."""
    return action_counts_by_kind(log, ITEM_COLUMNS)


def save_action_counts(counts: DataFrame, output_dir: str, fmt: str = "parquet") -> dict[str, str]:
    """Save the category and the brand counts as two tables; fail if either exists.

    The counts are computed once and persisted so that both writes read the
    same shuffle output instead of scanning the log twice.
    """
    paths = {}
    counts = counts.persist()
    try:
        for kind, column in ITEM_COLUMNS.items():
            path = f"{output_dir.rstrip('/')}/{kind}_action_counts"
            part = counts.where(F.col("item_kind") == F.lit(kind)).select(
                "user_id", F.col("item_id").alias(column), *ACTIONS
            )
            writer = part.write.mode("errorifexists")
            if fmt == "csv":
                writer.option("header", True).csv(path)
            else:
                writer.parquet(path)
            paths[kind] = path
    finally:
        counts.unpersist()
    return paths


def read_saved_action_counts(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """Reload both saved count tables as one (item_kind, user_id, item_id, ...) table."""
    parts = []
    for kind, path in paths.items():
        column = ITEM_COLUMNS[kind]
        parts.append(
            spark.read.parquet(path).select(F.lit(kind).alias("item_kind"), "user_id", F.col(column).alias("item_id"), *ACTIONS)
        )
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def build_action_counts(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Count actions per user for every category and brand, save both tables, return them.

    The output folder must not exist yet; by default it is a new folder below
    the shared work folder.
    """
    from adflow.session import fresh_path

    target = output_dir or fresh_path(spark, "action_counts")
    paths = save_action_counts(all_action_counts(behavior_actions(spark, data_dir)), target)
    return read_saved_action_counts(spark, paths)


def preview_ratings(ratings: DataFrame, item_column: str, rows: int = 10) -> DataFrame:
    """The first ``rows`` ratings in (user_id, item) order, nulls first: a quick look at a rating table."""
    return ratings.orderBy(F.col("user_id").asc_nulls_first(), F.col(item_column).asc_nulls_first()).limit(int(rows))


def preview_brand_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first ten brand ratings in key order, the inspection step after rating brands."""
    return preview_ratings(brand_ratings(spark, data_dir), "brand_id")
