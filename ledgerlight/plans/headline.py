"""All four analyses at once, reduced to their headline figures.

The churn summary, the transaction revenue trend and forecast, the RFM
segmentation and the anomaly screening are independent Spark jobs, so they
are submitted from separate driver threads and share the cluster.  Each one
trains or loads its model and writes its own result tables.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlight.operators import forecast as fc
from ledgerlight.plans import anomaly, churn, revenue, segment
from ledgerlight.plans._io import persist_result


def _churn(spark, data_dir):
    churn.churn_batch_scores(spark, data_dir)  # loads the saved model and writes every subscriber's score
    s = churn.churn_summary(spark, data_dir).first()
    return [("churn", "total_customers", s.total_customers), ("churn", "churn_rate_pct", s.churn_rate_pct),
            ("churn", "high_risk_estimate", s.high_risk_estimate)]


def _revenue(spark, data_dir):
    fit = revenue.rollup_fit(revenue.monthly_revenue_rollup(spark, data_dir)).checkpoint()
    t = fc.revenue_trend(fit, by=["_series"]).collect()
    forecast = persist_result(spark, fc.revenue_forecast(fit, by=["_series"]).drop("_series"), "transaction_forecast")
    f = forecast.where(F.col("step") == 1).collect()
    if not t:
        return []
    return [("revenue", "history_periods", t[0].history_periods), ("revenue", "r_squared", t[0].r_squared),
            ("revenue", "monthly_growth_trend_pct", t[0].monthly_growth_trend_pct),
            ("revenue", "next_forecast", f[0].forecast if f else None)]


def _segments(spark, data_dir):
    members = segment.segment_customers(spark, data_dir, k=4)
    row = members.agg(F.count(F.lit(1)).alias("n"), F.count_distinct("segment").alias("k")).first()
    return [("segmentation", "total_customers", row.n), ("segmentation", "segments", row.k)]


def _anomalies(spark, data_dir):
    scored = anomaly.detect_anomalies(spark, data_dir, 0.05)
    row = scored.agg(F.count(F.lit(1)).alias("n"), F.count(F.when(F.col("is_anomaly"), 1)).alias("f")).first()
    return [("anomaly", "total_transactions", row.n), ("anomaly", "anomalies_found", row.f)]


def run_all_analyses(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per analysis and headline metric."""
    jobs = [_churn, _revenue, _segments, _anomalies]
    with ThreadPoolExecutor(max_workers=len(jobs)) as pool:
        parts = list(pool.map(lambda job: job(spark, data_dir), jobs))
    rows = [(a, m, None if v is None else float(v)) for part in parts for a, m, v in part]
    return spark.createDataFrame(rows, "analysis string, metric string, value double")
