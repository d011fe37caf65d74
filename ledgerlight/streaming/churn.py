"""Continuous churn scoring of incoming requests.

Requests stream in file order, and nothing is dropped for lateness.  A replayed request_id gives no second row, however
late it comes, though the stream's state stays small: the state remembers the ids of the last
day, and each micro-batch drops those that the scores already written hold.  Scoring is that of the batch
job with a saved model that stays fixed while the stream runs, so the final
output equals the batch request scores.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlight.operators import churn as ch
from ledgerlight.plans.churn import load_or_train
from ledgerlight.session import new_work_path
from ledgerlight.streaming.common import read_output, read_stream, run_batches, use_rocksdb_state

SCORES_SCHEMA = (
    "request_id string, customer_id string, churn_probability double, churn_probability_pct string, risk_level string, "
    "risk_color string, top_factors array<struct<feature: string, importance: double>>"
)


def new_requests(spark: SparkSession, source: str, max_files_per_trigger: int | None, remembered: str) -> DataFrame:
    """Requests as they arrive, without ids that came within the last ``remembered`` time.

    The time is that of reading, not the request's own, so no request is ever too late.
    """
    use_rocksdb_state(spark)
    stream = read_stream(spark, source, "churn_requests", max_files_per_trigger).withColumn("read_at", F.current_timestamp())
    return stream.withWatermark("read_at", remembered).dropDuplicatesWithinWatermark(["request_id"]).drop("read_at")


def churn_score_stream(
    spark: SparkSession,
    data_dir: str,
    source: str | None = None,
    output: str | None = None,
    checkpoint: str | None = None,
    model_dir: str | None = None,
    max_files_per_trigger: int | None = None,
    remembered: str = "1 day",
) -> DataFrame:
    """Score churn requests as they arrive; returns the output table after all available input.

    ``data_dir`` holds the subscribers the model is trained on (or loaded
    for); ``source`` is where requests arrive (default: the same folder).
    """
    model = load_or_train(spark, data_dir, model_dir)
    base = new_work_path(spark, "churn_score_stream")
    output = output or f"{base}/scores"

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        # A batch that comes again after a failure must not take its own rows for replays.
        earlier = read_output(spark, output, SCORES_SCHEMA + ", batch long").where(F.col("batch") != batch_id)
        fresh = batch.join(earlier.select("request_id"), "request_id", "left_anti")
        ch.score_requests(model, ch.fill_defaults(fresh)).write.mode("overwrite").parquet(f"{output}/batch={batch_id}")

    run_batches(new_requests(spark, source or data_dir, max_files_per_trigger, remembered), write_batch, checkpoint or f"{base}/checkpoint")
    return read_output(spark, output, SCORES_SCHEMA)
