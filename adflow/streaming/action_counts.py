"""Running per-user action counts over a behaviour-log stream.

Every micro-batch counts its own rows by (item_kind, user_id, item_id) and
writes these partial counts to ``<output>/batch_id=N``, replacing that folder
if the batch is replayed.  The current counts are the sums over all batches.
No state is kept between batches, so memory does not grow with the number of
keys, no row comes too late, and a stop at any point loses nothing.

Every ``compact_every`` batches the sums are also committed as a compacted
table (``<output>/_compacted``, a versioned table that records the last batch
it covers).  Readers take the newest compacted table plus only the later
batches, which partition pruning on ``batch_id`` selects, so reading stays
proportional to the number of keys and the recent changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from adflow.config import ACTIONS, ITEM_COLUMNS
from adflow.operators.counts import ROWS_PER_COUNT_TASK, action_counts_by_kind
from adflow.operators.dealing import deal_by_number
from adflow.session import fresh_path
from adflow.sources import store
from adflow.sources.csv import BEHAVIOR_LOG_SCHEMA
from adflow.streaming.sources import table_stream

KEYS = ("item_kind", "user_id", "item_id")


COMPACT_EVERY = 20


def start_action_counts(
    log_stream: DataFrame,
    output_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    processing_time: str | None = None,
    compact_every: int = COMPACT_EVERY,
) -> StreamingQuery:
    """Start the counting query; returns the running query."""
    rows = log_stream.select("user_id", "btag", *ITEM_COLUMNS.values())

    def write_counts(batch: DataFrame, batch_id: int) -> None:
        counts = action_counts_by_kind(batch, ITEM_COLUMNS)
        counts.write.mode("overwrite").parquet(f"{output_dir.rstrip('/')}/batch_id={batch_id}")
        if compact_every and batch_id > 0 and batch_id % compact_every == 0:
            compact(batch.sparkSession, output_dir, batch_id)

    writer = rows.writeStream.foreachBatch(write_counts).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time or "10 seconds")
    return writer.start()


def _compacted_root(output_dir: str) -> str:
    return f"{output_dir.rstrip('/')}/_compacted"


def current_counts(spark: SparkSession, output_dir: str) -> DataFrame:
    """The current counts: the newest compacted table plus the counts of every later batch."""
    compacted = store.read_current(spark, _compacted_root(output_dir))
    parts = spark.read.parquet(output_dir)
    if compacted is not None:
        upto = compacted.agg(F.max("upto_batch")).first()[0]
        if upto is not None:
            parts = parts.where(F.col("batch_id") > F.lit(int(upto)))
        parts = parts.select(*KEYS, *ACTIONS).unionByName(compacted.select(*KEYS, *ACTIONS))
    # A batch holds a key once, so the rows of a key are few and can be summed by one task.
    parts = deal_by_number(parts.select(*KEYS, *ACTIONS), ROWS_PER_COUNT_TASK, *KEYS)
    return parts.groupBy(*KEYS).agg(*[F.sum(action).cast("bigint").alias(action) for action in ACTIONS])


def compact(spark: SparkSession, output_dir: str, upto_batch: int) -> DataFrame:
    """Commit the current counts as of ``upto_batch`` as the newest compacted table."""
    current = current_counts(spark, output_dir).withColumn("upto_batch", F.lit(int(upto_batch)))
    return store.commit(spark, _compacted_root(output_dir), current)


def stream_action_counts(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Count the behaviour log as a stream until every file is processed; return the counts."""
    output_dir = fresh_path(spark, "stream_action_counts")
    checkpoint_dir = fresh_path(spark, "stream_action_counts_checkpoint")
    stream = table_stream(spark, data_dir, "behavior_log", BEHAVIOR_LOG_SCHEMA, max_files_per_trigger)
    start_action_counts(stream, output_dir, checkpoint_dir).awaitTermination()
    return current_counts(spark, output_dir)
