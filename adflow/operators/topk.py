"""Top-k per group, by window rank or by factor dot product."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adflow.session import compute_partitions, ship_package


def top_k_per_group(df: DataFrame, group: str | Sequence[str], order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """Keep the first k rows of each group under a total order, with their rank.

    ``k`` must be a literal so that Spark plans a WindowGroupLimit, which trims
    each group to k rows before the shuffle as well as after it.
    """
    groups = [group] if isinstance(group, str) else list(group)
    window = Window.partitionBy(*groups).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(window)).where(F.col(rank_col) <= F.lit(int(k)))


# Item factors are broadcast to the scoring tasks only up to this many bytes
# (items x rank x value size); a larger catalogue is divided into slices of
# this size that meet the users on the executors.  Factors are kept in their
# own precision (float32 for ALS).
MAX_BROADCAST_FACTOR_BYTES = 32 * 1024 * 1024
# Users that meet one slice in one task.
SLICE_USERS = 100_000
# Users whose lists are made and returned together.
SCORED_USERS = 10_000
# Scores formed together in one matrix product, which bounds the memory of a task.
SCORE_BLOCK_VALUES = 1_000_000
# Items that every user meets first, and the most that are met in one later step.
FIRST_ITEMS = 256
STEP_ITEMS = 4096


def _scores(users: np.ndarray, items: np.ndarray) -> np.ndarray:
    """Dot products of rows, pair by pair; a NaN score (from NaN factors) ranks below every real score.

    Products are added one dimension at a time, in this order, so that items with
    equal factors always score the same and ties go by id.
    """
    scores = np.zeros(len(users), np.result_type(users, items))
    for place in range(items.shape[1]):
        scores += users[:, place] * items[:, place]
    return np.nan_to_num(scores, copy=False, nan=-np.inf)


def _top_k_block(user_ids: np.ndarray, user_matrix: np.ndarray, item_ids: np.ndarray, item_matrix: np.ndarray, k: int):
    """Top-k items per user by dot product, ties by smaller item id.

    ``item_ids`` must be sorted ascending.  Returns (user_idx, rank, item_idx,
    score) flat arrays.

    A score is at most the product of the lengths of both vectors.  Users
    therefore meet the items from the longest vector to the shortest and leave
    once no later item can reach their k-th best score so far.
    """
    n_users, n_items = len(user_ids), len(item_ids)
    kk = min(k, n_items)
    lengths = np.nan_to_num(np.linalg.norm(item_matrix, axis=1), nan=np.inf)
    by_length = np.argsort(-lengths, kind="stable")
    lengths, columns = lengths[by_length], np.ascontiguousarray(item_matrix[by_length].T)
    parts = []
    rows = max(1, SCORE_BLOCK_VALUES // STEP_ITEMS)
    for start in range(0, n_users, rows):
        block = np.arange(start, min(start + rows, n_users))
        with np.errstate(invalid="ignore", over="ignore"):
            parts.append(_walk_by_length(block, user_matrix, item_matrix, by_length, lengths, columns, kk))
    users, items, scores = (np.concatenate(column) for column in zip(*parts))
    return users, np.tile(np.arange(1, kk + 1, dtype=np.int32), n_users), items, scores


def _walk_by_length(
    block: np.ndarray,
    user_matrix: np.ndarray,
    item_matrix: np.ndarray,
    by_length: np.ndarray,
    lengths: np.ndarray,
    columns: np.ndarray,
    k: int,
):
    """(user_idx, item_idx, score) of the k best items of each user in ``block``, best first."""
    user_lengths = np.linalg.norm(user_matrix[block], axis=1)
    # Matrix products round otherwise than the scores; this is far more than the difference.
    rounding = 4096 * np.finfo(np.result_type(user_matrix, columns)).eps
    margin = np.nan_to_num(rounding * user_lengths * lengths[0], nan=np.inf)
    least = np.full(len(block), -np.inf)
    users, items, scores = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
    active, at, step = np.arange(len(block)), 0, max(FIRST_ITEMS, k)
    while at < len(lengths) and len(active):
        near = user_matrix[block[active]] @ columns[:, at : at + step]
        if at == 0:
            known = np.nan_to_num(near, nan=-np.inf)
            least = np.partition(known, known.shape[1] - k, axis=1)[:, known.shape[1] - k] - margin
        # Written so that NaN stays in and gets its place by its score.
        row, place = np.divmod(np.flatnonzero(~(near < (least[active] - margin[active])[:, None])), near.shape[1])
        if len(row):
            found = by_length[at + place]
            users, items = np.concatenate([users, active[row]]), np.concatenate([items, found])
            scores = np.concatenate([scores, _scores(user_matrix[block[active[row]]], item_matrix[found])])
            order = np.lexsort((items, -scores, users))
            first = np.searchsorted(users[order], np.arange(len(block)))
            order = order[np.arange(len(order)) - first[users[order]] < k]
            users, items, scores = users[order], items[order], scores[order]
            least = scores[k - 1 :: k]
        at += step
        step = min(at, STEP_ITEMS)
        if at < len(lengths):
            active = active[~(user_lengths[active] * lengths[at] < least[active] - margin[active])]
    return block[users], items, scores


def _element_dtype(factors: DataFrame):
    element = factors.schema["features"].dataType.elementType
    return np.float32 if isinstance(element, T.FloatType) else np.float64


def _factor_frame(factors: DataFrame, dtype) -> tuple[np.ndarray, np.ndarray]:
    """Collect a bounded item-factor table as (sorted ids, matrix of ``dtype``)."""
    pdf = factors.select(F.col("id").cast("long").alias("id"), F.col("features")).toPandas()
    pdf = pdf.sort_values("id", kind="stable")
    ids = pdf["id"].to_numpy(dtype=np.int64)
    matrix = np.array([np.asarray(v, dtype=dtype) for v in pdf["features"]], dtype=dtype).reshape(len(ids), -1)
    return ids, matrix


def top_k_by_dot(
    user_factors: DataFrame,
    item_factors: DataFrame,
    k: int,
    user_col: str = "user_id",
    item_col: str = "item_id",
) -> DataFrame:
    """Each user's k best items by factor dot product, ties by smaller item id.

    Both inputs have columns ``id`` and ``features`` (array of floats or
    doubles of one length).  Users stay distributed: every task multiplies a
    block of its users with the longest item vectors in NumPy, goes on to shorter
    ones only for users whose lists they can still change, and keeps k items per
    user, so the user-by-item product is never materialised as rows.  The item
    matrix is broadcast after checking its size.  A catalogue above the limit
    is divided by a hash of the id, as are the users; each block of users meets
    each slice of items in a task of its own, and the lists of the slices are
    merged by a window rank.  Returns (user_col, rank, item_col, score).
    """
    spark = user_factors.sparkSession
    schema = T.StructType(
        [
            T.StructField(user_col, T.LongType()),
            T.StructField("rank", T.IntegerType()),
            T.StructField(item_col, T.LongType()),
            T.StructField("score", T.DoubleType()),
        ]
    )
    # Items with equal factors tie for every user, so only the k smallest ids among them can be listed.
    items = item_factors.select(F.col("id").cast("long").alias("id"), "features")
    items = top_k_per_group(items, "features", [F.col("id").asc()], k).select("id", "features").persist()
    size = items.agg(F.count("*").alias("n"), F.max(F.size("features")).alias("rank")).first()
    n_items, rank = int(size["n"]), int(size["rank"] or 1)
    if n_items == 0:
        items.unpersist()
        return spark.createDataFrame([], schema)
    # Scoring is CPU-bound: spread users over an explicit number of partitions,
    # which adaptive execution keeps instead of merging them by size.
    partitions = compute_partitions(spark)
    users = user_factors.select(F.col("id").cast("long").alias("id"), "features").repartition(partitions, "id")
    value_bytes = np.dtype(_element_dtype(items)).itemsize
    slice_items = max(1, MAX_BROADCAST_FACTOR_BYTES // (rank * value_bytes))
    if n_items <= slice_items:
        scored = _score_slice(users, items, k, schema, user_col, item_col)
        items.unpersist()
        return scored
    items.unpersist()
    scored = _score_slices(users, items, k, -(-n_items // slice_items), schema, user_col, item_col)
    return top_k_per_group(scored.drop("rank"), user_col, [F.col("score").desc(), F.col(item_col).asc()], k)


def _scored_blocks(users: pd.DataFrame, item_ids: np.ndarray, matrix: np.ndarray, k: int, user_col: str, item_col: str):
    """Top-k lists of users (columns id and features) among some items, a bounded block at a time."""
    for start in range(0, len(users), SCORED_USERS):
        part = users.iloc[start : start + SCORED_USERS]
        uids = part["id"].to_numpy(dtype=np.int64)
        umat = np.array([np.asarray(v, dtype=np.float64) for v in part["features"]]).reshape(len(uids), -1)
        uidx, ranks, iidx, scores = _top_k_block(uids, umat, item_ids, matrix, k)
        yield pd.DataFrame({user_col: uids[uidx], "rank": ranks, item_col: item_ids[iidx], "score": scores})


def _score_slice(users: DataFrame, items: DataFrame, k: int, schema: T.StructType, user_col: str, item_col: str) -> DataFrame:
    """Score all items from one broadcast matrix."""
    spark = users.sparkSession
    ship_package(spark)
    item_ids, item_matrix = _factor_frame(items, _element_dtype(items))
    shared = spark.sparkContext.broadcast((item_ids, item_matrix))

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids_sorted, stored = shared.value
        matrix = stored.astype(np.float64)
        for batch in batches:
            if not batch.empty:
                yield from _scored_blocks(batch, ids_sorted, matrix, k, user_col, item_col)

    return users.mapInPandas(score, schema)


def _score_slices(
    users: DataFrame, items: DataFrame, k: int, slices: int, schema: T.StructType, user_col: str, item_col: str
) -> DataFrame:
    """Top-k lists of every user within every slice of the items."""
    ship_package(users.sparkSession)
    blocks = max(1, -(-users.count() // SLICE_USERS))

    def dealt(side: DataFrame, own: str, own_count: int, other: str, other_count: int) -> DataFrame:
        """Rows with a part of their own side by hash, once for each part of the other side."""
        return side.select(
            "id",
            "features",
            F.pmod(F.xxhash64("id"), F.lit(own_count)).cast("int").alias(own),
            F.explode(F.sequence(F.lit(0), F.lit(other_count - 1))).alias(other),
        )

    def score(user_part: pd.DataFrame, item_part: pd.DataFrame) -> pd.DataFrame:
        if user_part.empty or item_part.empty:
            return pd.DataFrame({user_col: [], "rank": [], item_col: [], "score": []})
        item_part = item_part.sort_values("id")
        matrix = np.array([np.asarray(v, dtype=np.float64) for v in item_part["features"]])
        return pd.concat(_scored_blocks(user_part, item_part["id"].to_numpy(np.int64), matrix, k, user_col, item_col))

    left = dealt(users, "block", blocks, "slice", slices).groupBy("block", "slice")
    right = dealt(items, "slice", slices, "block", blocks).groupBy("block", "slice")
    return left.cogroup(right).applyInPandas(score, schema)
