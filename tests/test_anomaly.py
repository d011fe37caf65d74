"""Isolation forest and screening: laws on the feed, planted outliers, per-request fits."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from ledgerlight.operators import anomaly as an


def test_planted_outliers_rank_first(spark):
    rng = np.random.default_rng(1)
    n = 2000
    rows = [(i, float(rng.uniform(5, 500)), int(rng.integers(8, 23)), int(rng.integers(0, 7)), "retail", "US") for i in range(n)]
    rows += [(n + i, float(rng.uniform(8000, 20000)), 3, int(rng.integers(0, 7)), "retail", "XX") for i in range(20)]
    df = spark.createDataFrame(rows, "transaction_id long, amount double, hour_of_day long, day_of_week long, merchant_category string, country string")
    scored = an.fit_and_score(df, contamination=0.01)[0]
    worst = {r.transaction_id for r in scored.orderBy("raw_score").limit(20).collect()}
    assert len({i for i in worst if i >= n}) >= 18


def test_threshold_ties_flag_nothing(spark):
    df = spark.createDataFrame([(i, 0.25) for i in range(50)], "transaction_id long, raw_score double")
    flagged, q = an.apply_threshold(df, 0.05)
    assert q == 0.25 and flagged.where("is_anomaly").count() == 0
    s = an.anomaly_summary(flagged.withColumn("amount", F.lit(1.0))).first()
    assert s.anomalies_found == 0 and s.avg_anomaly_amount == 0.0
