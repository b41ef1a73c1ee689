"""Per-user action counts over the behaviour log."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adflow.config import ACTIONS
from adflow.operators.dealing import deal_by_number


def action_counts(log: DataFrame, item_column: str) -> DataFrame:
    """Count each exact action tag per (user_id, item).

    One row per distinct (user_id, item) pair of the log, null ids forming
    their own group.  Tags are compared exactly, so 'PV' or ' cart' count
    nowhere, yet a pair seen only with such tags still gets four zeros.
    Spark aggregates partially before the shuffle, so a user with a large
    share of the log sends one partial row per item and task.
    """
    return log.groupBy("user_id", item_column).agg(
        *[F.count_if(F.col("btag") == F.lit(tag)).alias(tag) for tag in ACTIONS]
    )


# Log rows that one task counts at a time, each in one group for every item kind.
ROWS_PER_COUNT_TASK = 1_000_000


def action_counts_by_kind(
    log: DataFrame, item_columns: Mapping[str, str], rows_per_task: int = ROWS_PER_COUNT_TASK
) -> DataFrame:
    """Counts for several item kinds in one aggregation.

    Each log row is expanded once per kind into (item_kind, user_id, item_id),
    so a single aggregation serves all kinds.  A file of the log can hold more
    pairs than a task can keep in memory, so the rows of a large log are dealt
    out first, those of one user by their items.  With a single kind, the tasks
    they are dealt to also finish the counts.
    """
    log = deal_by_number(log.select("user_id", "btag", *item_columns.values()), rows_per_task, "user_id", *item_columns.values())
    if len(item_columns) == 1:
        ((kind, column),) = item_columns.items()
        return action_counts(log, column).select(
            F.lit(kind).alias("item_kind"), "user_id", F.col(column).alias("item_id"), *ACTIONS
        )
    kinds = F.array(
        *[F.struct(F.lit(kind).alias("item_kind"), F.col(col).alias("item_id")) for kind, col in item_columns.items()]
    )
    expanded = log.select("user_id", "btag", F.inline(kinds))
    return expanded.groupBy("item_kind", "user_id", "item_id").agg(
        *[F.count_if(F.col("btag") == F.lit(tag)).alias(tag) for tag in ACTIONS]
    )
