"""Churn jobs: exact parts against reference SQL, model properties on the data and on planted labels."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from ledgerlight.operators import churn as ch
from ledgerlight.plans import churn, churn_sql
from tests.conftest import assert_same_rows, duck_rows, sf_dir

CASES = [
    (churn.churn_summary, churn_sql.CHURN_SUMMARY_SQL),
    (churn.churn_summary_by_plan, churn_sql.CHURN_SUMMARY_BY_PLAN_SQL),
    (churn.plan_label_encode, churn_sql.PLAN_LABEL_ENCODE_SQL),
    (churn.plan_label_apply, churn_sql.PLAN_LABEL_APPLY_SQL),
    (churn.conform_churn_requests, churn_sql.CONFORM_CHURN_REQUESTS_SQL),
    (churn.load_subscribers, churn_sql.LOAD_SUBSCRIBERS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, job, sql, folder):
    d = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same_rows(job(spark, d).collect(), duck_rows(sql, d), tol=1e-9)


def test_point_and_batch_band_edges(spark):
    df = spark.createDataFrame([(0.0,), (0.35,), (0.65,), (1.0,)], "churn_probability double")
    point = [r.risk_level for r in ch.risk_band(df).collect()]
    batch = [r.risk_level for r in ch.risk_band_batch(df).collect()]
    assert point == ["Low", "Medium", "High", "High"]
    assert batch == [None, "Low", "Medium", "High"]


def test_unseen_plan_gets_code_one(spark):
    df = spark.createDataFrame([("gold",), ("basic",), (None,)], "plan_type string")
    plans = ch.build_dictionary(spark.createDataFrame([("basic",), ("standard",), ("premium",)], "plan_type string"), ["plan_type"])
    codes = [r.c for r in ch.encode(df, "plan_type", plans, "c").collect()]
    assert sorted(codes) == [0, 1, 1]


def test_split_is_stable_and_near_the_share(spark, data_dir):
    a = {r.customer_id: r.in_train for r in churn.train_test_split(spark, data_dir).collect()}
    b = {r.customer_id: r.in_train for r in churn.train_test_split(spark, data_dir).repartition(3).collect()}
    assert a == b
    share = sum(a.values()) / len(a)
    assert abs(share - 0.8) <= 3 / len(a) ** 0.5
    c = {r.customer_id: r.in_train for r in churn.train_test_split(spark, data_dir, seed=7).collect()}
    assert c != a


@pytest.fixture(scope="module")
def big_model(spark, tmp_path_factory):
    d = sf_dir("0.1")
    return d, churn.load_or_train(spark, d, model_dir=str(tmp_path_factory.mktemp("m") / "churn"))


def test_model_learns_the_churn_signal(spark, big_model):
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    d, model = big_model
    subs = churn.subscribers(spark, d)
    held = subs.where(~ch.split_flag(F.col("customer_id")))
    scored = ch.probability(model, held).select(F.col("_p").alias("p"), F.col("churned").cast("double").alias("y"))
    auc = BinaryClassificationEvaluator(rawPredictionCol="p", labelCol="y").evaluate(scored)
    assert auc >= 0.70
    ranks = {f: r for r, f, _ in model.factors()}
    assert ranks["support_tickets"] in (1, 2)
    assert abs(sum(model.importances) - 1.0) < 1e-6


def test_request_scores_follow_their_rules(spark, data_dir):
    rows = churn.churn_request_scores(spark, data_dir).collect()
    n = duck_rows("SELECT count(DISTINCT request_id) FROM churn_requests", data_dir)[0][0]
    assert len(rows) == n
    for r in rows:
        assert 0.0 <= r.churn_probability <= 1.0
        assert r.churn_probability_pct.endswith("%")
        assert len(r.top_factors) == 3 and r.top_factors == rows[0].top_factors


def test_batch_scores_do_not_depend_on_partitioning(spark, data_dir):
    model = churn.load_or_train(spark, data_dir)
    subs = churn.subscribers(spark, data_dir)
    a = {r.customer_id: r.churn_probability for r in ch.score_customers(model, subs).collect()}
    b = {r.customer_id: r.churn_probability for r in ch.score_customers(model, subs.repartition(5)).collect()}
    assert a == b
    rows = churn.churn_batch_scores(spark, data_dir).collect()
    for r in rows:
        p = r.churn_probability
        want = None if p == 0 else "Low" if p <= 0.35 else "Medium" if p <= 0.65 else "High"
        assert r.risk_level == want


def test_digest_matches_summary(spark, data_dir):
    d = churn.churn_digest(spark, data_dir).first()
    s = churn.churn_summary(spark, data_dir).first()
    assert (d.total_customers, d.churn_rate_pct, d.high_risk_estimate) == (s.total_customers, s.churn_rate_pct, s.high_risk_estimate)
    assert len(d.top_factors.split(", ")) == 3


def test_scores_by_plan_cover_every_subscriber(spark, data_dir):
    rows = churn.churn_scores_by_plan(spark, data_dir).collect()
    total = churn.subscribers(spark, data_dir).count()
    assert sum(r.customers for r in rows) == total
    assert all(r.high + r.medium + r.low <= r.customers for r in rows)


def test_a_changed_table_gets_a_new_model(spark, small_dir, tmp_path, monkeypatch):
    subs = spark.read.parquet(f"{small_dir}/subscribers.parquet")
    subs.write.parquet(str(tmp_path / "subscribers.parquet"))
    d, root, fits = str(tmp_path), str(tmp_path / "model"), []
    train = ch.train
    monkeypatch.setattr(ch, "train", lambda *a, **k: fits.append(1) or train(*a, **k))
    first = churn.load_or_train(spark, d, root, max_depth=2)
    assert churn.load_or_train(spark, d, root, max_depth=2).importances == first.importances and len(fits) == 1
    subs.withColumn("churned", 1 - F.col("churned")).limit(50).write.mode("append").parquet(str(tmp_path / "subscribers.parquet"))

    def fails(self, path):
        self.plans.write.parquet(f"{path}/plan_dictionary")
        raise ValueError("stopped for the test")

    with monkeypatch.context() as broken:
        broken.setattr(ch.ChurnModel, "save", fails)
        with pytest.raises(ValueError):
            churn.load_or_train(spark, d, root, max_depth=2)
    changed = churn.load_or_train(spark, d, root, max_depth=2)
    assert len(fits) == 3 and changed.importances != first.importances


def test_top_factors_are_the_largest_importances(spark, data_dir):
    rows = churn.churn_top_factors(spark, data_dir).collect()
    factors = churn.load_or_train(spark, data_dir).factors()
    assert [(r["rank"], r.feature, r.importance) for r in rows] == [(i, f, round(x, 3)) for i, f, x in factors[:3]]
    assert [x for _, _, x in factors] == sorted((x for _, _, x in factors), reverse=True)
    quality = churn.churn_holdout_quality(spark, data_dir).first()
    assert quality.customers > quality.churners > 0 and quality.auc > 0.6 and 0.5 < quality.accuracy <= 1


def test_training_partitions_do_not_grow_with_the_table(spark, monkeypatch):
    class Seen(Exception):
        pass

    def fit(self, data):
        raise Seen(data.rdd.getNumPartitions())

    monkeypatch.setattr(ch.RandomForestClassifier, "fit", fit)
    rows = spark.range(500).selectExpr("id customer_id", "30L age", "id tenure_months", "1.5D monthly_usage_gb", "2L support_tickets", "'basic' plan_type", "id % 2 churned")
    with pytest.raises(Seen) as seen:
        ch.train(rows.repartition(90))
    assert seen.value.args[0] <= 2 * spark.sparkContext.defaultParallelism


def test_training_keeps_no_table_per_level_of_the_trees(spark, monkeypatch):
    kept = []
    fit = ch.RandomForestClassifier.fit
    monkeypatch.setattr(ch.RandomForestClassifier, "fit", lambda self, data: kept.append(self.getCacheNodeIds()) or fit(self, data))
    rows = spark.range(400).selectExpr("id customer_id", "20 + id % 50 age", "id % 70 tenure_months", "1.5D * (id % 9) monthly_usage_gb", "id % 8 support_tickets", "'basic' plan_type", "int(id % 8 > 5) churned")
    model = ch.train(rows, max_depth=3, num_trees=20)
    assert kept == [False] and model.factors()[0][1] == "support_tickets"
