"""Profiling jobs against their reference SQL, and the profile's edge cases on small built tables."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest

from ledgerlight.functions.quantiles import exact_quantiles, order_statistics
from ledgerlight.operators import profile as pf
from ledgerlight.plans import profile, profile_sql
from tests.conftest import assert_same_rows, duck_rows

CASES = [
    (profile.column_kinds, profile_sql.COLUMN_KINDS_SQL),
    (profile.table_overview, profile_sql.TABLE_OVERVIEW_SQL),
    (profile.missing_report, profile_sql.MISSING_REPORT_SQL),
    (profile.quality_grade, profile_sql.QUALITY_GRADE_SQL),
    (profile.numeric_profile, profile_sql.NUMERIC_PROFILE_SQL),
    (profile.skewed_columns, profile_sql.SKEWED_COLUMNS_SQL),
    (profile.categorical_profile, profile_sql.CATEGORICAL_PROFILE_SQL),
    (profile.top_values, profile_sql.TOP_VALUES_SQL),
    (profile.value_counts, profile_sql.VALUE_COUNTS_SQL),
    (profile.correlation_matrix, profile_sql.CORRELATION_MATRIX_SQL),
    (profile.top_correlations, profile_sql.TOP_CORRELATIONS_SQL),
    (profile.strong_correlations, profile_sql.STRONG_CORRELATIONS_SQL),
    (profile.histogram, profile_sql.HISTOGRAM_SQL),
    (profile.profile_digest, profile_sql.PROFILE_DIGEST_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, data_dir, job, sql):
    assert_same_rows(job(spark, data_dir).collect(), duck_rows(sql, data_dir), rel=1e-9, tol=1e-9)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert_same_rows(job(spark, odd_dir).collect(), duck_rows(sql, odd_dir), rel=1e-9, tol=1e-9)


def test_quartiles_and_pairwise_correlation(spark):
    df = spark.createDataFrame(
        [(1.0, 2.0), (2.0, None), (3.0, 7.0), (None, 1.0), (9.0, 8.0)], "x double, y double"
    )
    prof = {r.column_name: r for r in pf.numeric_profile(df).collect()}
    assert (prof["x"].q25, prof["x"].median, prof["x"].q75) == (1.75, 2.5, 4.5)
    r = [x.correlation for x in pf.correlation_matrix(df).collect() if (x.col_a, x.col_b) == ("x", "y")][0]
    assert round(r, 4) == 0.7970


def test_constant_and_single_values_give_nulls(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (3.0, 5.0)], "x double, c double")
    m = {(r.col_a, r.col_b): r.correlation for r in pf.correlation_matrix(df).collect()}
    assert m[("x", "c")] is None and m[("c", "c")] is None and m[("x", "x")] == 1.0
    one = spark.createDataFrame([(4.0,)], "x double")
    assert pf.numeric_profile(one).first().std is None


def test_grade_thresholds(spark):
    def table(missing_rows):
        rows = [tuple([None if (c == 0 and i < missing_rows) else 1.0 for c in range(10)]) for i in range(100)]
        return spark.createDataFrame(rows, ", ".join(f"c{i} double" for i in range(10)))

    assert pf.quality_grade(table(20)).first().grade == "Excellent"
    assert pf.quality_grade(table(21)).first().grade == "Good"


def test_histogram_of_a_constant_column(spark):
    df = spark.createDataFrame([(5.0,), (5.0,)], "x double")
    h = pf.histogram(df, "x").orderBy("bin").collect()
    assert len(h) == 20 and h[0].bin_start == 4.5 and math.isclose(h[-1].bin_end, 5.5)
    assert [r.bin for r in h if r["count"]] == [10] and h[10]["count"] == 2


def test_histogram_places_edge_values_like_numpy(spark):
    values = [i / 100 for i in range(101)]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r["count"] for r in pf.histogram(df, "x").orderBy("bin").collect()]
    want, _ = np.histogram(values, bins=20)
    assert got == list(want)


def test_exact_quantiles_match_numpy(spark):
    rng = np.random.default_rng(7)
    normal = np.concatenate([rng.normal(size=5000), np.full(300, 1.5), [np.nan] * 10])
    table = {
        "v": normal, "tiny": normal * 1e-310, "wide": normal * 10.0 ** rng.integers(-300, 300, len(normal)),
        "zeros": np.where(normal > 0, 0.0, -0.0), "ids": 4e12 + np.arange(len(normal)), "none": np.full(len(normal), np.nan),
    }
    df = spark.createDataFrame(pd.DataFrame(table)).repartition(3)
    fractions = [0.0, 0.05, 0.25, 0.5, 0.99, 1.0]
    got = exact_quantiles(df, list(table), fractions)
    for name, values in table.items():
        clean = values[~np.isnan(values)]
        for f in fractions:
            want = float(np.quantile(clean, f)) if len(clean) else None
            assert got[name, f] == want or math.isclose(got[name, f], want, rel_tol=1e-12), (name, f)


def test_order_statistics_of_infinite_and_equal_values(spark):
    values = [-math.inf, -2.0, -2.0, 5e-324, math.inf, None]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = order_statistics(df, ["v"], {"v": set(range(5))})
    assert [got["v", r] for r in range(5)] == values[:5]


def test_top_values_limit_is_applied_before_the_shuffle(spark, data_dir):
    plan = profile.top_values(spark, data_dir)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_profile_transactions_stores_one_analysis(spark, small_dir, tmp_path):
    out = profile.profile_transactions(spark, small_dir, store_root=str(tmp_path / "store"))
    assert out.count() == 9
    from ledgerlight.sources.analysis_store import AnalysisStore

    store = AnalysisStore(spark, str(tmp_path / "store"))
    a = store.current().collect()
    assert len(a) == 1 and a[0].status == "complete" and a[0].started_at <= a[0].completed_at
    assert store.read("histograms").select("column_name").distinct().count() == 3


def test_approximate_profiles_stay_within_their_bounds(spark, data_dir):
    exact = {r.column_name: r for r in profile.categorical_profile(spark, data_dir).collect()}
    approx = {r.column_name: r for r in profile.categorical_profile_approx(spark, data_dir).collect()}
    for c, e in exact.items():
        a = approx[c]
        assert (a["count"], a.missing) == (e["count"], e.missing)
        assert a.unique == e.unique if e.unique <= 100 else abs(a.unique - e.unique) <= 0.05 * e.unique
    ex = {r.column_name: r for r in profile.numeric_profile(spark, data_dir).collect()}
    ap = {r.column_name: r for r in profile.numeric_profile_approx(spark, data_dir).collect()}
    values = duck_rows("SELECT transaction_id::DOUBLE, customer_id::DOUBLE, CASE WHEN isnan(amount) THEN NULL ELSE amount END, "
                       "hour_of_day::DOUBLE, day_of_week::DOUBLE FROM transactions", data_dir)
    for i, c in enumerate(["transaction_id", "customer_id", "amount", "hour_of_day", "day_of_week"]):
        col = sorted(v[i] for v in values if v[i] is not None)
        n = len(col)
        for field, f in (("q25", 0.25), ("median", 0.5), ("q75", 0.75)):
            got = ap[c][field]
            lo = next(k for k, v in enumerate(col) if round(v, 4) >= got)
            hi = max(k for k, v in enumerate(col) if round(v, 4) <= got)
            target = f * (n - 1)
            assert lo - 0.001 * n <= target <= hi + 0.001 * n
        for field in ("count", "missing", "mean", "std", "min", "max"):
            assert ap[c][field] == ex[c][field]


def test_mean_is_exact_for_large_integers(spark):
    from fractions import Fraction

    ids = [4_000_000_000_000 + 7 * i + (i % 3) for i in range(20_000)]
    df = spark.createDataFrame([(v,) for v in ids], "x long")
    got = pf.numeric_profile(df).first().mean
    assert got == round(float(Fraction(sum(ids), len(ids))), 4)


def plain_correlation(x: np.ndarray, y: np.ndarray) -> float:
    """r over the rows where both are present, centred twice so that large means leave no error."""
    both = ~np.isnan(x) & ~np.isnan(y)
    x, y = x[both], y[both]
    if len(x) < 2 or x.min() == x.max() or y.min() == y.max():
        return np.nan
    for _ in range(2):
        x, y = x - x.mean(), y - y.mean()
    return (x @ y) / np.sqrt((x @ x) * (y @ y))


def test_correlations_of_many_columns(spark):
    rng = np.random.default_rng(11)
    base = rng.normal(size=(800, 10))
    wide = base @ rng.normal(size=(10, 120)) + rng.normal(size=(800, 120))
    wide = np.where(rng.random(wide.shape) < 0.2, np.nan, wide * 10.0 ** rng.integers(-3, 7, 120) + 10.0 ** rng.integers(0, 8, 120))
    table = pd.DataFrame(wide, columns=[f"c{i}" for i in range(120)])
    table["constant"], table["none"] = 0.1, np.nan
    # Constant, or far from its mean, only where another column is present.
    table["half"] = np.where(np.arange(800) < 400, 0.3, rng.normal(size=800))
    table["far"] = np.where(np.arange(800) < 400, 1e9 + base[:, 0], -1e9)
    table["first"] = np.where(np.arange(800) < 400, base[:, 0], np.nan)
    got = pf.correlation_matrix(spark.createDataFrame(table).repartition(4)).toPandas().pivot(index="col_a", columns="col_b", values="correlation")
    got = got.loc[table.columns, table.columns].to_numpy(dtype=float)
    want = np.array([[plain_correlation(table[a].to_numpy(), table[b].to_numpy()) for b in table] for a in table])
    assert np.isnan(want[table.columns.get_loc("half"), table.columns.get_loc("first")])
    assert np.allclose(got, want, rtol=0, atol=1e-9, equal_nan=True), np.argwhere(~np.isclose(got, want, rtol=0, atol=1e-9, equal_nan=True))[:5]


def test_recommendations_keep_their_order_and_figures():
    found = pf.recommendations({"x": 40.0, "y": 21.5}, {"a": 0.7, "b": 0.61, "c": 2.0}, [("a", "c", -0.9), ("a", "b", 0.6)])
    assert [f[:4] for f in found] == [(1, "high_missing", "x, y", None), (2, "skewed", "a, b", None), (3, "correlation", "a, c", -0.9)]
    assert [f[4].split(": ")[1] for f in found] == ["x 40.0%, y 21.5%", "a 0.7, b 0.61", "-0.9"]
    assert [f[:4] for f in pf.recommendations({}, {}, [])] == [(1, "clean", "", None)]
