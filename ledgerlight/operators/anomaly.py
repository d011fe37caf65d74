"""Transaction anomaly screening: features, isolation-forest scores, threshold and reports.

Features of a transaction: ``amount``, ``hour_of_day`` and ``day_of_week``
with null or NaN replaced by 0 (amounts unscaled), plus the ordinal codes of
``merchant_category`` and ``country``.  The forest scores the rows it was
fitted on; the threshold is the contamination quantile of the raw scores
(linear interpolation) and a row is flagged when its score falls strictly
below it, so ties at the threshold are not flagged.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlight.functions.numeric import round_dp, safe_div
from ledgerlight.functions.quantiles import exact_quantile
from ledgerlight.operators import isolation_forest as iso
from ledgerlight.operators import profile as pf
from ledgerlight.operators.encoding import NULL_TOKEN, build_dictionary, encode
from ledgerlight.session import stored

CATEGORY_COLUMNS = ["merchant_category", "country"]
FEATURES = ["amount", "hour_of_day", "day_of_week", "cat_code", "country_code"]
DEFAULT_CONTAMINATION = 0.05
NORMAL_BINS, FLAGGED_BINS = 30, 10


# ---------------------------------------------------------------- features

def category_dictionaries(tx: DataFrame) -> DataFrame:
    """Code-point-sorted dictionaries of merchant_category and country (null as 'nan')."""
    return build_dictionary(tx, CATEGORY_COLUMNS)


def unseen_codes(dictionaries: DataFrame) -> dict[str, int]:
    """Code per column for strings absent from its dictionary: that of 'nan' if present, else 0."""
    missing = dictionaries.where(F.col("value") == NULL_TOKEN).collect()
    return dict.fromkeys(CATEGORY_COLUMNS, 0) | {r.column_name: r.code for r in missing}


DETAIL_COLUMNS = ["customer_id", "amount", "hour_of_day", "day_of_week", "merchant_category", "country"]
RAW_PREFIX = "raw_"


def features(tx: DataFrame, dictionaries: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """The five-number feature row of every transaction, plus the ``keep`` columns as stored.

    Kept columns whose names clash with a feature are carried as ``raw_<name>``.
    """
    keep = keep or []
    clash = set(FEATURES)
    tx = tx.select("*", *[F.col(c).alias(RAW_PREFIX + c) for c in keep if c in clash])
    keep = [RAW_PREFIX + c if c in clash else c for c in keep]
    unseen = unseen_codes(dictionaries)
    out = encode(tx, "merchant_category", dictionaries, "cat_code", unseen["merchant_category"])
    out = encode(out, "country", dictionaries, "country_code", unseen["country"])
    amount = F.col("amount").cast("double")
    return out.select(
        "transaction_id",
        *keep,
        F.when(amount.isNull() | F.isnan(amount), F.lit(0.0)).otherwise(amount).alias("amount"),
        F.coalesce(F.col("hour_of_day").cast("long"), F.lit(0).cast("long")).alias("hour_of_day"),
        F.coalesce(F.col("day_of_week").cast("long"), F.lit(0).cast("long")).alias("day_of_week"),
        "cat_code",
        "country_code",
    )


# ---------------------------------------------------------------- model

@dataclass
class AnomalyModel:
    forest: iso.Forest
    dictionaries: DataFrame
    threshold: float
    contamination: float

    def save(self, spark: SparkSession, path: str) -> None:
        self.forest.save(spark, f"{path}/forest")
        self.dictionaries.write.mode("overwrite").parquet(f"{path}/dictionaries")
        spark.createDataFrame([(self.threshold, self.contamination)], "threshold double, contamination double").write.mode(
            "overwrite"
        ).parquet(f"{path}/threshold")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "AnomalyModel":
        forest = iso.Forest.load(spark, f"{path}/forest")
        t = spark.read.parquet(f"{path}/threshold").first()
        return cls(forest, spark.read.parquet(f"{path}/dictionaries"), t.threshold, t.contamination)


def quantile_threshold(scores: DataFrame, column: str, contamination: float, approx: bool = False, accuracy: int = 10_000) -> float | None:
    """The contamination quantile of a score column: exact by selection, or ``percentile_approx``."""
    if not 0 < contamination <= 0.5:
        raise ValueError("contamination must lie in (0, 0.5]")
    if approx:
        return scores.agg(F.percentile_approx(column, contamination, accuracy).alias("q")).first()["q"]
    return exact_quantile(scores, column, contamination)


def flag(scores: DataFrame, threshold: float | None, raw: str = "raw_score") -> DataFrame:
    """``anomaly_score = raw - threshold`` and ``is_anomaly = anomaly_score < 0``."""
    s = F.col(raw) - F.lit(threshold).cast("double")
    return scores.withColumn("anomaly_score", s).withColumn("is_anomaly", F.coalesce(s < 0, F.lit(False)))


def apply_threshold(scores: DataFrame, contamination: float = DEFAULT_CONTAMINATION, raw: str = "raw_score", approx: bool = False) -> tuple[DataFrame, float | None]:
    """Flag the rows scoring below the contamination quantile; returns the flagged table and the threshold."""
    q = quantile_threshold(scores, raw, contamination, approx)
    return flag(scores, q, raw), q


def fit_and_score(
    tx: DataFrame,
    contamination: float = DEFAULT_CONTAMINATION,
    trees: int = 100,
    max_samples: int = 256,
    seed: int = 42,
    keep: list[str] | None = None,
) -> tuple[DataFrame, AnomalyModel]:
    """Fit dictionaries, forest and threshold on one-row-per-transaction data and score it.

    ``keep`` columns ride along as stored (see :func:`features`), so reports
    need no join back to the input.  The deduplicated input and the scores are
    each materialised once, since several passes read them.
    """
    needed = ["transaction_id", "amount", "hour_of_day", "day_of_week", *CATEGORY_COLUMNS]
    tx = stored(tx.select(*dict.fromkeys(needed + list(keep or []))), "transactions")
    dicts = category_dictionaries(tx)
    # Features are a projection and broadcast lookups over the materialised rows, cheaper to recompute than to store.
    feats = features(tx, dicts, keep)
    forest = iso.fit(feats, FEATURES, "transaction_id", trees, max_samples, seed)
    scored = stored(iso.score(forest, feats, "transaction_id"), "scored")
    flagged, q = apply_threshold(scored, contamination)
    return flagged, AnomalyModel(forest, dicts, q, contamination)


def details(scored: DataFrame) -> DataFrame:
    """The transaction columns as stored plus score and flag, from a table scored with ``keep=DETAIL_COLUMNS``."""
    cols = [F.col(RAW_PREFIX + c).alias(c) if c in FEATURES else F.col(c) for c in DETAIL_COLUMNS]
    return scored.select("transaction_id", *cols, "anomaly_score", "is_anomaly")


def score_with_model(model: AnomalyModel, tx: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Score transactions with a saved model: saved dictionaries, forest and threshold."""
    feats = features(tx, model.dictionaries, keep)
    scored = iso.score(model.forest, feats, "transaction_id")
    return flag(scored, model.threshold)


# ---------------------------------------------------------------- reports

def _class_mean(amount, flagged):
    a = F.col(amount).cast("double")
    ok = a.isNotNull() & ~F.isnan(a)
    return F.avg(F.when(flagged & ok, a))


def anomaly_summary(flagged_tx: DataFrame, by: list[str] | None = None, amount: str = "amount") -> DataFrame:
    """Totals, flagged and normal counts, rate % (1 dp) and mean amount of each class (2 dp).

    A class without rows has a mean of 0; a class with rows but no amount has null.
    """
    by = by or []
    f = F.col("is_anomaly")
    agg = flagged_tx.groupBy(*by).agg(
        F.count(F.lit(1)).alias("total_transactions"),
        F.count(F.when(f, 1)).alias("anomalies_found"),
        _class_mean(amount, f).alias("_am"),
        _class_mean(amount, ~f).alias("_nm"),
    )
    normal = F.col("total_transactions") - F.col("anomalies_found")
    return agg.select(
        *by,
        "total_transactions",
        "anomalies_found",
        normal.alias("normal_transactions"),
        round_dp(safe_div(F.col("anomalies_found") * 100.0, F.col("total_transactions")), 1).alias("anomaly_rate_pct"),
        F.when(F.col("anomalies_found") == 0, F.lit(0.0)).otherwise(round_dp("_am", 2)).alias("avg_anomaly_amount"),
        F.when(normal == 0, F.lit(0.0)).otherwise(round_dp("_nm", 2)).alias("avg_normal_amount"),
    )


def top_anomalies(flagged_tx: DataFrame, limit: int = 20) -> DataFrame:
    """The ``limit`` flagged rows with the lowest 4-decimal score (ties by id), ranked from 1."""
    s4 = round_dp("anomaly_score", 4)
    top = flagged_tx.where("is_anomaly").withColumn("_s4", s4).orderBy("_s4", "transaction_id").limit(limit)
    w = Window.orderBy("_s4", "transaction_id")
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"),
        "transaction_id",
        "customer_id",
        round_dp("amount", 2).alias("amount"),
        "hour_of_day",
        "day_of_week",
        "merchant_category",
        "country",
        F.col("_s4").alias("anomaly_score"),
    )


def split_by_anomaly(tx: DataFrame, flagged_ids: DataFrame) -> DataFrame:
    """Every transaction with ``is_anomaly`` true exactly when its id is in the flagged set."""
    ids = flagged_ids.select("transaction_id").distinct().withColumn("_in", F.lit(True))
    return tx.join(ids, "transaction_id", "left").select(
        "transaction_id", "hour_of_day", "amount", F.coalesce("_in", F.lit(False)).alias("is_anomaly")
    )


def amount_histograms(flagged_tx: DataFrame, normal_bins: int = NORMAL_BINS, flagged_bins: int = FLAGGED_BINS) -> DataFrame:
    """Amount histograms per class, each over its own range: 30 bins for normal rows, 10 for flagged."""
    parts = []
    for flag_value, bins in ((False, normal_bins), (True, flagged_bins)):
        h = pf.histogram(flagged_tx.where(F.col("is_anomaly") == F.lit(flag_value)).select("amount"), "amount", bins)
        parts.append(h.select(F.lit(flag_value).alias("is_anomaly"), "bin", "bin_start", "bin_end", F.col("count").alias("transactions")))
    return parts[0].unionByName(parts[1])


WORST_TYPE = "array<struct<amount:double,hour_of_day:bigint>>"


def anomaly_digest(summary: DataFrame, top: DataFrame, worst: int = 3) -> DataFrame:
    """One row: the summary figures and amount and hour of the ``worst`` top-ranked rows.

    The ``worst`` rows are a bounded top-k, so they are read on the driver and
    attached as a literal.
    """
    rows = top.where(F.col("rank") <= worst).orderBy("rank").select("amount", "hour_of_day").collect()
    items = [
        F.struct(F.lit(r.amount).cast("double").alias("amount"), F.lit(r.hour_of_day).cast("long").alias("hour_of_day"))
        for r in rows
    ]
    worst_col = F.array(*items) if items else F.array().cast(WORST_TYPE)
    return summary.select(
        "total_transactions",
        "anomalies_found",
        "anomaly_rate_pct",
        "avg_anomaly_amount",
        "avg_normal_amount",
        worst_col.cast(WORST_TYPE).alias("worst"),
    )


def screening_quality(flags: DataFrame, reviews: DataFrame) -> DataFrame:
    """One row: how the flags agree with the fraud desk's verdicts.

    A transaction's latest verdict counts (ties: the larger review_id); reviews
    without a verdict or of unknown transactions do not, nor do unreviewed
    transactions.  A ratio without a divisor is null.
    """
    latest = F.max_by("verdict", F.struct("reviewed_at", "review_id")).alias("verdict")
    judged = reviews.where("verdict is not null").groupBy("transaction_id").agg(latest)
    fraud, flagged = F.col("verdict") == "fraud", F.col("is_anomaly")
    counts = judged.join(flags.select("transaction_id", "is_anomaly"), "transaction_id").agg(
        F.count(F.lit(1)).alias("reviewed_transactions"),
        F.count_if(fraud).alias("confirmed_fraud"),
        F.count_if(flagged).alias("flagged_reviewed"),
        F.count_if(fraud & flagged).alias("flagged_fraud"),
    )
    return counts.select(
        "*",
        F.try_divide("flagged_fraud", "flagged_reviewed").alias("precision"),
        F.try_divide("flagged_fraud", "confirmed_fraud").alias("recall"),
    )


# ---------------------------------------------------------------- one forest per request

PER_BATCH_SCHEMA = "batch_id string, record_index int, transaction_id long, anomaly_score double, is_anomaly boolean, amount double"


def detect_in_group(pdf: pd.DataFrame, contamination: float = DEFAULT_CONTAMINATION, trees: int = 100, max_samples: int = 256, seed: int = 42) -> pd.DataFrame:
    """Fit and score one request's records alone (codes, forest and threshold from that request only)."""
    pdf = pdf.sort_values("record_index").reset_index(drop=True)
    cols = {}
    for c in CATEGORY_COLUMNS:
        values = [str(v) if known else NULL_TOKEN for v, known in zip(pdf[c].tolist(), pdf[c].notna().tolist(), strict=True)]
        codes = {v: i for i, v in enumerate(sorted(set(values)))}
        cols[c] = np.array([codes[v] for v in values], dtype=float)
    x = np.column_stack(
        [
            pd.to_numeric(pdf["amount"], errors="coerce").fillna(0.0).to_numpy(dtype=float),
            pd.to_numeric(pdf["hour_of_day"], errors="coerce").fillna(0).to_numpy(dtype=float),
            pd.to_numeric(pdf["day_of_week"], errors="coerce").fillna(0).to_numpy(dtype=float),
            cols["merchant_category"],
            cols["country"],
        ]
    )
    x = np.nan_to_num(x, nan=0.0)
    n = len(x)
    psi = min(max_samples, n)
    nodes = iso.grow_forest_local(x, trees, psi, seed)
    forest = iso.Forest(nodes, psi, trees, seed, FEATURES)
    raw = iso.path_scores(x, forest.arrays())
    q = float(np.quantile(raw, contamination)) if n else 0.0
    score = raw - q
    return pd.DataFrame(
        {
            "batch_id": pdf["batch_id"],
            "record_index": pdf["record_index"].astype("int32"),
            "transaction_id": pd.to_numeric(pdf["transaction_id"], errors="coerce").astype("Int64"),
            "anomaly_score": score,
            "is_anomaly": score < 0,
            "amount": pd.to_numeric(pdf["amount"], errors="coerce"),
        }
    )


def detect_per_batch(records: DataFrame, contamination: float = DEFAULT_CONTAMINATION) -> DataFrame:
    """One forest per request: ``groupBy(batch_id).applyInPandas`` over the request's records."""
    cols = ["batch_id", "record_index", "transaction_id", "amount", "hour_of_day", "day_of_week", "merchant_category", "country"]
    return records.select(*cols).groupBy("batch_id").applyInPandas(lambda pdf: detect_in_group(pdf, contamination), PER_BATCH_SCHEMA)
