"""Monthly revenue kept current while transactions stream in.

The stream drops redelivered transaction_ids with stateful deduplication (no
watermark: a late row, however late, still counts in its own month).  Each
micro-batch is reduced to per (month, customer) deltas of exact cents and
transaction counts, written under ``deltas/ym=<month>/batch=<id>``.  The
months the batch touched are then recomputed from their delta partitions and
upserted into the monthly table by dynamic partition overwrite.  Replaying a
batch after a failure rewrites the same delta and month partitions, so the
table never double-counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlight.functions.numeric import cents, large_amount, round_dp, safe_div
from ledgerlight.session import new_work_path
from ledgerlight.streaming.common import read_output, read_stream, run_batches, use_rocksdb_state


def _deltas(batch: DataFrame, batch_id: int) -> DataFrame:
    ym = F.date_format("created_at", "yyyy-MM")
    return batch.groupBy(ym.alias("ym"), "customer_id").agg(
        F.sum(cents("amount")).alias("cents"),
        F.sum(large_amount("amount")).alias("large"),
        F.count(F.lit(1)).alias("transactions"),
    ).withColumn("batch", F.lit(batch_id))


def monthly_from_deltas(deltas: DataFrame) -> DataFrame:
    """Monthly revenue, distinct paying customers and revenue per customer from the per-customer deltas."""
    agg = deltas.groupBy("ym").agg(
        (F.coalesce(F.sum("cents"), F.lit(0)).cast("double") + F.coalesce(F.sum("large"), F.lit(0.0))).alias("_rev"),
        F.count_distinct("customer_id").alias("customers"),
    )
    return agg.select(
        F.substring("ym", 1, 4).cast("int").alias("year"),
        F.substring("ym", 6, 2).cast("int").alias("month"),
        round_dp("_rev", 2).alias("revenue"),
        F.col("customers").cast("long").alias("customers"),
        round_dp(safe_div(F.col("_rev"), F.col("customers").cast("double")), 2).alias("avg_revenue_per_customer"),
        "ym",
    )


def monthly_revenue_stream(
    spark: SparkSession,
    data_dir: str,
    source: str | None = None,
    output: str | None = None,
    checkpoint: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Run the rollup stream over all available input; returns the monthly table."""
    use_rocksdb_state(spark)
    base = new_work_path(spark, "monthly_revenue_stream")
    output = output or f"{base}/out"
    checkpoint = checkpoint or f"{base}/checkpoint"
    stream = read_stream(spark, source or data_dir, "transactions", max_files_per_trigger).dropDuplicates(["transaction_id"])
    stream = stream.select("transaction_id", "customer_id", "amount", "created_at")

    def upsert(batch: DataFrame, batch_id: int) -> None:
        deltas = _deltas(batch, batch_id).cache()
        months = [r.ym for r in deltas.select("ym").distinct().collect()]
        if months:
            deltas.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("ym", "batch").parquet(
                f"{output}/deltas"
            )
            touched = spark.read.parquet(f"{output}/deltas").where(F.col("ym").isin(months))
            monthly_from_deltas(touched).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("ym").parquet(
                f"{output}/monthly"
            )
        deltas.unpersist()

    run_batches(stream, upsert, checkpoint)
    return read_output(spark, f"{output}/monthly", "year int, month int, revenue double, customers long, avg_revenue_per_customer double")
