"""Churn jobs: ingest, dictionary, split, training, batch and request scoring, summaries.

The model is trained once per state of the subscriber table and saved below the shared
folder (or ``model_dir``) as a new version; every scoring job loads the current
version, and the first one after the table has changed trains the next.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlight.functions.numeric import round_dp
from ledgerlight.operators import churn as ch
from ledgerlight.plans._io import persist_result, saved_dictionary
from ledgerlight.session import shared_dir
from ledgerlight.sources.tables import clean_subscribers, read_raw
from ledgerlight.sources.versions import current_or_new, fingerprint


def subscribers(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per subscriber (exact copies removed, NaN usage as null)."""
    return clean_subscribers(read_raw(spark, data_dir, "subscribers"))


def requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw(spark, data_dir, "churn_requests")


def default_model_dir(spark: SparkSession, data_dir: str, max_depth: int = 10) -> str:
    key = hashlib.sha1(f"{os.path.abspath(data_dir)}|depth={max_depth}".encode()).hexdigest()[:16]
    return f"{shared_dir(spark)}/ledgerlight/models/churn-{key}"


def load_or_train(spark: SparkSession, data_dir: str, model_dir: str | None = None, max_depth: int = 10, renew: bool = False) -> ch.ChurnModel:
    """The saved churn model of the subscribers as they are now, trained and saved first if there is none."""
    def train(folder: str) -> None:
        subs = subscribers(spark, data_dir).cache()
        ch.train(subs, max_depth=max_depth).save(folder)
        subs.unpersist()

    made_from = f"{fingerprint(read_raw(spark, data_dir, 'subscribers'))}|depth={max_depth}"
    root = model_dir or default_model_dir(spark, data_dir, max_depth)
    return ch.ChurnModel.load(spark, current_or_new(spark, root, made_from, train, renew))


def load_subscribers(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Ingest the subscriber snapshot with its declared schema and write the clean table."""
    return persist_result(spark, subscribers(spark, data_dir), "subscribers_clean", output)


def plan_label_encode(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """The plan dictionary of the subscribers, saved where the scoring jobs load it (and to ``output``)."""
    plans = saved_dictionary(spark, data_dir, "subscribers", ["plan_type"]).select(F.col("value").alias("plan_type"), "code")
    return persist_result(spark, plans, "plan_dictionary", output) if output else plans


def plan_label_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each request's plan (default 'standard') encoded with the subscribers' dictionary; unseen plans get 1."""
    plans = saved_dictionary(spark, data_dir, "subscribers", ["plan_type"])
    req = requests(spark, data_dir).dropDuplicates(["request_id"])
    req = req.select("request_id", F.coalesce("plan_type", F.lit(ch.REQUEST_DEFAULTS["plan_type"])).alias("plan_type"))
    return ch.encode(req, "plan_type", plans, "plan_code").select("request_id", "plan_type", "plan_code")


def train_test_split(spark: SparkSession, data_dir: str, seed: int = 42, share: float = 0.8) -> DataFrame:
    """Each subscriber's side of the seeded, repeatable 80/20 split."""
    ids = read_raw(spark, data_dir, "subscribers").select("customer_id").distinct()
    return ids.select("customer_id", ch.split_flag(F.col("customer_id"), seed, share).alias("in_train"))


def conform_churn_requests(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Churn requests with absent fields set to the service defaults; writes the conformed table."""
    return persist_result(spark, ch.conform_requests(requests(spark, data_dir)), "churn_requests_conformed", output)


def churn_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dataset statistics of the churn table."""
    return ch.churn_summary(read_raw(spark, data_dir, "subscribers").dropDuplicates())


def churn_summary_by_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The churn statistics per plan_type value as stored."""
    return ch.churn_summary(read_raw(spark, data_dir, "subscribers").dropDuplicates(), by=["plan_type"])


def churn_train_model(spark: SparkSession, data_dir: str, model_dir: str | None = None, max_depth: int = 10) -> DataFrame:
    """Fit the churn model and save it where the scoring jobs load it; one row per feature."""
    model = load_or_train(spark, data_dir, model_dir, max_depth, renew=True)
    rows = [(f, imp, r) for r, f, imp in model.factors()]
    return spark.createDataFrame(rows, "feature string, importance double, rank int")


def churn_top_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three most important churn features of the saved model."""
    model = load_or_train(spark, data_dir)
    rows = model.factors()[:3]
    df = spark.createDataFrame(rows, "rank int, feature string, importance double")
    return df.select("rank", "feature", round_dp("importance", 3).alias("importance"))


def churn_batch_scores(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Score every subscriber with the saved model and band with the batch rule; writes the scores table."""
    model = load_or_train(spark, data_dir)
    scores = ch.score_customers(model, subscribers(spark, data_dir))
    return persist_result(spark, scores, "churn_scores", output)


def churn_request_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each churn request with defaults for absent fields."""
    model = load_or_train(spark, data_dir)
    return ch.score_requests(model, ch.conform_requests(requests(spark, data_dir)))


def churn_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row churn briefing: customers, churn %, high-risk count and the top three factor names."""
    model = load_or_train(spark, data_dir)
    names = ", ".join(f for _, f, _ in model.factors()[:3])
    s = ch.churn_summary(read_raw(spark, data_dir, "subscribers").dropDuplicates())
    return s.select("total_customers", "churn_rate_pct", "high_risk_estimate", F.lit(names).alias("top_factors"))


def churn_holdout_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of the saved model on the held-out 20%: customers, churners, AUC and accuracy at 0.5."""
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    model = load_or_train(spark, data_dir)
    held = subscribers(spark, data_dir).where(~ch.split_flag(F.col("customer_id")))
    scored = ch.probability(model, held).select(F.col("_p").alias("p"), F.col("churned").cast("double").alias("y"))
    auc = BinaryClassificationEvaluator(rawPredictionCol="p", labelCol="y").evaluate(scored)
    agg = scored.agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("y").cast("long").alias("churners"),
        F.avg(((F.col("p") >= 0.5).cast("double") == F.col("y")).cast("double")).alias("_acc"),
    )
    return agg.select("customers", "churners", F.lit(auc).alias("auc"), round_dp("_acc", 4).alias("accuracy"))


def churn_scores_by_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per plan_type as stored: subscribers, mean churn probability (4 dp) and batch-band counts."""
    model = load_or_train(spark, data_dir)
    scored = ch.probability(model, subscribers(spark, data_dir)).withColumn("_band", ch.risk_level_batch(F.col("_p")))
    return scored.groupBy("plan_type").agg(
        F.count(F.lit(1)).alias("customers"),
        round_dp(F.avg("_p"), 4).alias("avg_churn_probability"),
        F.count(F.when(F.col("_band") == "High", 1)).alias("high"),
        F.count(F.when(F.col("_band") == "Medium", 1)).alias("medium"),
        F.count(F.when(F.col("_band") == "Low", 1)).alias("low"),
    )
