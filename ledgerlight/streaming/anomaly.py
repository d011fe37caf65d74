"""Continuous anomaly scoring with a forest and threshold fitted beforehand.

Transactions stream in file order; redelivered transaction_ids are dropped by
a stateful deduplication with no watermark (late rows are scored like any
other).  Each micro-batch is scored with the saved dictionaries, forest and
threshold and written twice: all scores, and the flagged rows as alerts.
Both land in a folder named by the micro-batch id and are overwritten when a
batch is replayed after a failure, so the tables hold every row exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlight.operators import anomaly as an
from ledgerlight.plans.anomaly import load_or_fit
from ledgerlight.session import new_work_path
from ledgerlight.streaming.common import read_output, read_stream, run_batches, use_rocksdb_state

KEEP = ["customer_id", "created_at"]


def scored_transaction_stream(spark: SparkSession, source: str, model: an.AnomalyModel, max_files_per_trigger: int | None = None) -> DataFrame:
    use_rocksdb_state(spark)
    stream = read_stream(spark, source, "transactions", max_files_per_trigger).dropDuplicates(["transaction_id"])
    return an.score_with_model(model, stream, keep=KEEP)


def anomaly_stream_scores(
    spark: SparkSession,
    data_dir: str,
    source: str | None = None,
    output: str | None = None,
    checkpoint: str | None = None,
    model_dir: str | None = None,
    contamination: float = an.DEFAULT_CONTAMINATION,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Score transactions as they arrive with the saved model; returns the scores after all available input.

    ``data_dir`` holds the feed the model was (or is first) fitted on;
    ``source`` is where new transactions arrive (default: the same folder).
    """
    model = load_or_fit(spark, data_dir, contamination, model_dir)
    scored = scored_transaction_stream(spark, source or data_dir, model, max_files_per_trigger)
    base = new_work_path(spark, "anomaly_stream")
    output = output or f"{base}/out"
    checkpoint = checkpoint or f"{base}/checkpoint"

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.select("transaction_id", *KEEP, "raw_score", "anomaly_score", "is_anomaly").persist()
        batch.write.mode("overwrite").parquet(f"{output}/scores/batch={batch_id}")
        batch.where("is_anomaly").write.mode("overwrite").parquet(f"{output}/alerts/batch={batch_id}")
        batch.unpersist()

    run_batches(scored, write_batch, checkpoint)
    return read_output(spark, f"{output}/scores", "transaction_id long, anomaly_score double, is_anomaly boolean")
