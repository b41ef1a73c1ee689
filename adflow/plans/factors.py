"""Latent-factor preference models: fit, save, score and publish.

Category and brand ratings are factorised with MLlib's alternating least
squares.  Scoring works on factor tables ``(id, features)`` so that a fitted
model and any other factor source (for example fixed test factors) take the
same path.  Top-k over all items never materialises the user-by-item product
as rows: users stay distributed and each task multiplies a block of users with
the bounded, broadcast item matrix.
"""

from __future__ import annotations

from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adflow.config import ALS_CHECKPOINT_INTERVAL, ALS_MAX_ITER, ALS_RANK, ALS_REG_PARAM, ALS_SEED
from adflow.functions.text import id_list_text
from adflow.functions.vectors import dot
from adflow.operators.topk import top_k_by_dot

INT32_MIN, INT32_MAX = -(2**31), 2**31 - 1


def training_ratings(ratings: DataFrame, item_column: str) -> DataFrame:
    """Ratings ALS can take: non-null ids inside the 32-bit signed range."""
    def in_range(name: str):
        return F.col(name).isNotNull() & F.col(name).between(INT32_MIN, INT32_MAX)

    return ratings.where(in_range("user_id") & in_range(item_column)).select(
        F.col("user_id").cast("int").alias("user_id"), F.col(item_column).cast("int").alias(item_column), "rating"
    )


# ALS splits users and items into this many blocks, and one more for each so many ratings.
# Every iteration sends a user's factors to each block with items that the user rated, so
# items, which are rated by many users, stay in few blocks.
MIN_ALS_BLOCKS = 8
RATINGS_PER_USER_BLOCK = 10_000_000
RATINGS_PER_ITEM_BLOCK = 100_000_000


def als_blocks(ratings: int) -> tuple[int, int]:
    """Blocks of users and of items for so many ratings."""
    return MIN_ALS_BLOCKS + ratings // RATINGS_PER_USER_BLOCK, MIN_ALS_BLOCKS + ratings // RATINGS_PER_ITEM_BLOCK


def fit_als(
    ratings: DataFrame,
    item_column: str,
    seed: int = ALS_SEED,
    rank: int = ALS_RANK,
    max_iter: int = ALS_MAX_ITER,
    reg_param: float = ALS_REG_PARAM,
    num_blocks: int | None = None,
) -> ALSModel:
    """Explicit-feedback ALS on (user_id, item, rating), checkpointed every 5 iterations.

    The checkpoint folder comes from the session (``spark.checkpoint.dir``),
    so the growing iteration lineage is cut on shared storage.  The number of
    blocks follows the number of ratings and never the cluster, because it
    decides the starting factors: the same data and seed give the same model
    on any number of cores.
    """
    from adflow.session import checkpoint_root, fresh_path

    spark = ratings.sparkSession
    checkpoint_root(spark)
    path = fresh_path(spark, f"{item_column}-ratings")
    training_ratings(ratings, item_column).write.parquet(path)
    rows = spark.read.parquet(path)
    user_blocks, item_blocks = (num_blocks, num_blocks) if num_blocks else als_blocks(rows.count())
    als = ALS(
        rank=rank,
        maxIter=max_iter,
        regParam=reg_param,
        implicitPrefs=False,
        nonnegative=False,
        userCol="user_id",
        itemCol=item_column,
        ratingCol="rating",
        seed=seed,
        checkpointInterval=ALS_CHECKPOINT_INTERVAL,
        numUserBlocks=user_blocks,
        numItemBlocks=item_blocks,
        coldStartStrategy="drop",
    )
    return als.fit(rows)


def factor_table(model: ALSModel) -> DataFrame:
    """(side, id, features) rows of a fitted model: 'user' and 'item' factors."""
    users = model.userFactors.select(F.lit("user").alias("side"), F.col("id").cast("bigint").alias("id"), "features")
    items = model.itemFactors.select(F.lit("item").alias("side"), F.col("id").cast("bigint").alias("id"), "features")
    return users.unionByName(items)


def score_pairs(pairs: DataFrame, user_factors: DataFrame, item_factors: DataFrame, item_column: str) -> DataFrame:
    """Add ``score``, the factor dot product, to (user_id, item) pairs with factors on both sides."""
    uf = user_factors.select(F.col("id").alias("user_id"), F.col("features").alias("_uf"))
    itf = item_factors.select(F.col("id").alias(item_column), F.col("features").alias("_if"))
    joined = pairs.join(uf, "user_id").join(itf, item_column)
    return joined.withColumn("score", dot("_uf", "_if")).drop("_uf", "_if")


def top_items(user_factors: DataFrame, item_factors: DataFrame, item_column: str, k: int) -> DataFrame:
    """(user_id, rank, item, score): each user's k best items, ties by smaller id."""
    ranked = top_k_by_dot(user_factors, item_factors, k, user_col="user_id", item_col=item_column)
    return ranked.select("user_id", "rank", item_column, "score")


def top_item_lists(user_factors: DataFrame, item_factors: DataFrame, item_column: str, k: int) -> DataFrame:
    """(user_id, items, payload): best-first id lists and their store text."""
    ranked = top_items(user_factors, item_factors, item_column, k)
    lists = ranked.groupBy("user_id").agg(F.array_sort(F.collect_list(F.struct("rank", item_column))).alias("_ranked"))
    items = F.transform(F.col("_ranked"), lambda x: x[item_column].cast("bigint"))
    return lists.select("user_id", items.alias("items")).withColumn("payload", id_list_text(F.col("items")))


def rating_fit(ratings: DataFrame, user_factors: DataFrame, item_factors: DataFrame, item_column: str) -> DataFrame:
    """One row: ratings, mean_rating, baseline_rmse and model_rmse on the rated pairs.

    Two aggregations, each a distributed pass; only their scalars reach the
    driver.
    """
    spark = ratings.sparkSession
    rated = ratings.where(F.col("user_id").isNotNull() & F.col(item_column).isNotNull())
    # The error of predicting the mean is the standard deviation.
    stats = rated.agg(
        F.count("*").alias("n"), F.avg("rating").alias("mean"), F.stddev_pop("rating").alias("baseline")
    ).first()
    n, mean, baseline = int(stats["n"]), stats["mean"], stats["baseline"]
    model_rmse = None
    if n:
        scored = score_pairs(rated, user_factors, item_factors, item_column)
        model_rmse = scored.agg(F.sqrt(F.avg(F.pow(F.col("rating") - F.col("score"), 2)))).first()[0]
    return spark.createDataFrame(
        [(n, mean, baseline, model_rmse)], "ratings bigint, mean_rating double, baseline_rmse double, model_rmse double"
    )
