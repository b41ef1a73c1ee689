"""Answering ranking requests as they arrive.

Each micro-batch of requests is answered by the batch ranking job against a
store snapshot and click model loaded once per start.  Answers depend on no
other request, so no state is kept and nothing waits for late rows.  A batch
writes its answers to ``<output>/batch_id=N``, replacing the folder when the
batch is replayed after a failure, and the checkpoint records progress so a
restart resumes after the last committed batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from adflow.plans.click_model import LinearClickModel
from adflow.plans.serving import ServingSnapshot, recommend, snapshot_from_tables
from adflow.session import fresh_path
from adflow.streaming.sources import table_stream

REQUEST_SCHEMA = "request_id bigint, user_id bigint, pid string, n int, requested_at timestamp"
ANSWER_COLUMNS = ("request_id", "user_id", "status", "rank", "adgroup_id", "click_probability")


def start_recommendations(
    requests: DataFrame,
    snapshot: ServingSnapshot,
    model: LinearClickModel,
    output_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start answering a request stream; returns the running query.

    The snapshot is written once below the output folder and read back, so
    every micro-batch reads the same files.  A restart with an unchanged store
    uses the files of the earlier start.
    """
    snapshot = snapshot.materialize(f"{output_dir.rstrip('/')}/_snapshot")

    def answer(batch: DataFrame, batch_id: int) -> None:
        recommend(batch, snapshot, model).write.mode("overwrite").parquet(f"{output_dir.rstrip('/')}/batch_id={batch_id}")

    writer = requests.writeStream.foreachBatch(answer).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time or "1 second")
    return writer.start()


def read_answers(spark: SparkSession, output_dir: str) -> DataFrame:
    """All answers written so far (the batch_id=N folders below ``output_dir``)."""
    return spark.read.parquet(f"{output_dir.rstrip('/')}/batch_id=*").select(*ANSWER_COLUMNS)


def recommend_ads_stream(
    spark: SparkSession, data_dir: str, model: LinearClickModel | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Answer the request table as a stream until every file is processed; return all answers."""
    if model is None:
        from adflow.plans.click_model import serving_model

        model = serving_model(spark, data_dir)
    output_dir = fresh_path(spark, "recommend_stream")
    checkpoint_dir = fresh_path(spark, "recommend_stream_checkpoint")
    requests = table_stream(spark, data_dir, "ad_requests", REQUEST_SCHEMA, max_files_per_trigger)
    start_recommendations(requests, snapshot_from_tables(spark, data_dir), model, output_dir, checkpoint_dir).awaitTermination()
    return read_answers(spark, output_dir)
