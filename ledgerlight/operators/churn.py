"""Churn prediction: plan dictionary, seeded split, random forest, scoring, bands and summaries.

Features in order: ``age, tenure_months, monthly_usage_gb, support_tickets``
and the plan code; label ``churned``.  The plan code is the 0-based rank of
the plan string among the distinct training strings in code-point order
(exact strings; null is taken as the string ``'nan'``).  An unseen plan gets
code 1 when scoring.

The forest is MLlib's ``RandomForestClassifier`` (100 trees, two features tried
per split, seed 42, depth a parameter).  Scoring is a shuffle-free map: a
broadcast dictionary lookup, a vector assembly and the forest's JVM-side
prediction, so it runs the same on a table or a stream.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlight.functions.numeric import nan_to_null, percent_text, round_dp, safe_div
from ledgerlight.operators.encoding import build_dictionary, encode

NUMERIC_FEATURES = ["age", "tenure_months", "monthly_usage_gb", "support_tickets"]
FEATURE_NAMES = NUMERIC_FEATURES + ["plan_type"]
# Values a request gets for fields it leaves out, as the scoring service defines them.
REQUEST_DEFAULTS = {"age": 35, "tenure_months": 12, "monthly_usage_gb": 15.0, "support_tickets": 3, "plan_type": "standard"}
UNSEEN_PLAN_CODE = 1
HIGH_TICKETS = 6
# Point rule (single-request scoring): at least 0.65 High/red, at least 0.35 Medium/orange, else Low/green.
POINT_BANDS = [(0.65, "High", "red"), (0.35, "Medium", "orange")]
LOW_BAND = ("Low", "green")
# Colours of the risk chart per batch band.
BAND_CHART_COLORS = {"Low": "#22c55e", "Medium": "#f97316", "High": "#ef4444"}


# ---------------------------------------------------------------- split

def split_flag(customer_id: Column, seed: int = 42, share: float = 0.8) -> Column:
    """True on the training side: a hash of (seed, id) mapped to [0, 1) and compared with ``share``.

    A function of the id and seed alone, so row order, copies and partitioning
    never move a customer to the other side.
    """
    u = F.pmod(F.xxhash64(F.lit(seed), customer_id), F.lit(1_000_000)) / F.lit(1_000_000.0)
    return u < F.lit(share)


# ---------------------------------------------------------------- model

@dataclass
class ChurnModel:
    pipeline: PipelineModel
    plans: DataFrame
    importances: list[float]

    def save(self, path: str) -> None:
        """Write the model to a new folder."""
        self.pipeline.write().save(f"{path}/pipeline")
        self.plans.write.parquet(f"{path}/plan_dictionary")
        meta = self.plans.sparkSession.createDataFrame([(json.dumps({"importances": self.importances}),)], "meta string")
        meta.coalesce(1).write.text(f"{path}/meta")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ChurnModel":
        meta = json.loads(spark.read.text(f"{path}/meta").first()[0])
        return cls(PipelineModel.load(f"{path}/pipeline"), spark.read.parquet(f"{path}/plan_dictionary"), meta["importances"])

    def factors(self) -> list[tuple[int, str, float]]:
        """``(rank, feature, importance)`` for all features, largest first, ties by feature order."""
        order = sorted(range(len(FEATURE_NAMES)), key=lambda i: (-self.importances[i], i))
        return [(r + 1, FEATURE_NAMES[i], self.importances[i]) for r, i in enumerate(order)]


def features(df: DataFrame, plans: DataFrame) -> DataFrame:
    """Encode the plan and fill absent numeric features with the request defaults."""
    out = encode(df, "plan_type", plans, "plan_code")
    for c in NUMERIC_FEATURES:
        out = out.withColumn(f"_f_{c}", F.coalesce(nan_to_null(F.col(c).cast("double")), F.lit(float(REQUEST_DEFAULTS[c]))))
    return out.withColumn("_f_plan", F.col("plan_code").cast("double"))


def _assembler() -> VectorAssembler:
    return VectorAssembler(inputCols=[f"_f_{c}" for c in NUMERIC_FEATURES] + ["_f_plan"], outputCol="_features")


def train(subscribers: DataFrame, max_depth: int = 10, num_trees: int = 100, seed: int = 42, share: float = 0.8) -> ChurnModel:
    """Fit the forest on the seeded training side of one-row-per-customer subscribers."""
    plans = build_dictionary(subscribers, ["plan_type"])
    data = features(subscribers, plans).where(split_flag(F.col("customer_id"), seed, share))
    data = data.withColumn("_label", F.col("churned").cast("double"))
    rf = RandomForestClassifier(
        featuresCol="_features",
        labelCol="_label",
        numTrees=num_trees,
        maxDepth=max_depth,
        featureSubsetStrategy="2",
        seed=seed,
        probabilityCol="_probability",
        rawPredictionCol="_raw",
        predictionCol="_prediction",
        maxMemoryInMB=1024,
        # Cached node ids are a new table of rows times trees for every level, written to disk where memory is short.
        cacheNodeIds=False,
    )
    assembler = _assembler()
    # For every level of the trees each partition sends the statistics of all nodes, so there are no more than keep the cores busy.
    # Bootstrap samples follow the rows' places, so those must not depend on where Spark holds the table.
    partitions = 2 * subscribers.sparkSession.sparkContext.defaultParallelism
    if subscribers.rdd.getNumPartitions() > partitions:
        data = data.repartition(partitions, "customer_id").sortWithinPartitions("customer_id")
    forest = rf.fit(assembler.transform(data).select("_features", "_label"))
    pipeline = PipelineModel(stages=[assembler, forest])
    return ChurnModel(pipeline, plans, [float(x) for x in forest.featureImportances.toArray()])


def probability(model: ChurnModel, df: DataFrame) -> DataFrame:
    """Append ``_p``, the unrounded probability of churn, to every row."""
    scored = model.pipeline.transform(features(df, model.plans))
    p = vector_to_array(F.col("_probability")).getItem(1)
    drop = [c for c in scored.columns if c.startswith("_f_") or c in ("_features", "_raw", "_probability", "_prediction", "plan_code")]
    return scored.withColumn("_p", p).drop(*drop)


# ---------------------------------------------------------------- bands

def risk_level_point(p: Column) -> Column:
    out = F.lit(LOW_BAND[0])
    for edge, name, _ in reversed(POINT_BANDS):
        out = F.when(p >= F.lit(edge), F.lit(name)).otherwise(out)
    return out


def risk_color_point(p: Column) -> Column:
    out = F.lit(LOW_BAND[1])
    for edge, _, color in reversed(POINT_BANDS):
        out = F.when(p >= F.lit(edge), F.lit(color)).otherwise(out)
    return out


def risk_level_batch(p: Column) -> Column:
    """Right-closed bins (0, .35] Low, (.35, .65] Medium, (.65, 1] High; 0 or outside [0, 1] is null."""
    return (
        F.when((p > 0) & (p <= 0.35), F.lit("Low"))
        .when((p > 0.35) & (p <= 0.65), F.lit("Medium"))
        .when((p > 0.65) & (p <= 1.0), F.lit("High"))
    )


def risk_band(df: DataFrame, prob: str = "churn_probability") -> DataFrame:
    return df.withColumn("risk_level", risk_level_point(F.col(prob))).withColumn("risk_color", risk_color_point(F.col(prob)))


def risk_band_batch(df: DataFrame, prob: str = "churn_probability") -> DataFrame:
    return df.withColumn("risk_level", risk_level_batch(F.col(prob)))


def risk_distribution(banded: DataFrame) -> DataFrame:
    """Count and share % (1 decimal) of each non-null batch band, with the chart colour."""
    counts = banded.where(F.col("risk_level").isNotNull()).groupBy("risk_level").agg(F.count(F.lit(1)).alias("customers"))
    total = counts.agg(F.sum("customers").alias("t")).first()["t"] or 0
    color = F.create_map(*[F.lit(x) for kv in BAND_CHART_COLORS.items() for x in kv])
    return counts.select(
        "risk_level",
        "customers",
        round_dp(safe_div(F.col("customers") * 100.0, F.lit(float(total))), 1).alias("share_pct"),
        color[F.col("risk_level")].alias("color"),
    )


# ---------------------------------------------------------------- requests

def conform_requests(requests: DataFrame) -> DataFrame:
    """One row per request_id with absent fields set to the service defaults; present values unchanged."""
    return fill_defaults(requests.dropDuplicates(["request_id"]))


def fill_defaults(requests: DataFrame) -> DataFrame:
    """Requests with absent fields set to the service defaults."""
    out = requests
    for c, v in REQUEST_DEFAULTS.items():
        out = out.withColumn(c, F.coalesce(F.col(c), F.lit(v).cast(out.schema[c].dataType)))
    return out.select("request_id", "received_at", "customer_id", *NUMERIC_FEATURES, "plan_type")


def factors_column(model: ChurnModel, k: int = 3) -> Column:
    """The model's top ``k`` factors as an array literal of (feature, 3-decimal importance)."""
    top = model.factors()[:k]
    return F.array(
        *[F.struct(F.lit(f).alias("feature"), round_dp(F.lit(imp), 3).alias("importance")) for _, f, imp in top]
    )


def score_requests(model: ChurnModel, conformed: DataFrame) -> DataFrame:
    """Probability (4 decimals), percent text, point-rule band and colour, and the top three factors."""
    p = F.col("_p")
    return probability(model, conformed).select(
        "request_id",
        "customer_id",
        round_dp(p, 4).alias("churn_probability"),
        percent_text(p, 1).alias("churn_probability_pct"),
        risk_level_point(p).alias("risk_level"),
        risk_color_point(p).alias("risk_color"),
        factors_column(model).alias("top_factors"),
    )


def score_customers(model: ChurnModel, subscribers: DataFrame) -> DataFrame:
    """Unrounded churn probability and batch-rule band for every subscriber."""
    p = F.col("_p")
    return probability(model, subscribers).select(
        "customer_id", p.alias("churn_probability"), risk_level_batch(p).alias("risk_level")
    )


# ---------------------------------------------------------------- summaries

def churn_summary(subscribers: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Totals, churn %, mean tenure and tickets (1 decimal) and the ticket-based high-risk count."""
    by = by or []
    agg = subscribers.groupBy(*by).agg(
        F.count(F.lit(1)).alias("total_customers"),
        F.coalesce(F.sum("churned"), F.lit(0)).cast("long").alias("churned"),
        F.avg("tenure_months").alias("_tenure"),
        F.avg("support_tickets").alias("_tickets"),
        F.count(F.when(F.col("support_tickets") >= HIGH_TICKETS, 1)).alias("high_risk_estimate"),
    )
    return agg.select(
        *by,
        "total_customers",
        "churned",
        (F.col("total_customers") - F.col("churned")).alias("retained"),
        round_dp(safe_div(F.col("churned") * 100.0, F.col("total_customers")), 1).alias("churn_rate_pct"),
        round_dp("_tenure", 1).alias("avg_tenure_months"),
        round_dp("_tickets", 1).alias("avg_support_tickets"),
        "high_risk_estimate",
    )
