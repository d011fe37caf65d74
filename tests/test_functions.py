"""Shared helpers: printf-style rounding, percent text, binning, global ranks and quantile selection."""

from __future__ import annotations

import math
import random

import numpy as np
import pandas as pd
from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerlight.functions.binning import bin_edges, equal_width_bin
from ledgerlight.functions.numeric import money_sum, percent_text, round_dp
from ledgerlight.functions.quantiles import exact_quantiles
from ledgerlight.functions.ranking import global_row_number


def test_rounding_follows_the_exact_binary_value(spark):
    df = spark.createDataFrame([(0.125, 2.675, 6.25, -0.0001, None, float("inf"))], "a double, b double, c double, d double, e double, f double")
    r = df.select(round_dp("a", 2), round_dp("b", 2), round_dp("c", 1), round_dp("d", 2), round_dp("e", 2), round_dp("f", 2)).first()
    assert tuple(r) == (0.12, 2.67, 6.2, 0.0, None, None)
    assert math.copysign(1.0, r[3]) == 1.0


def test_rounding_agrees_with_python_on_many_ties(spark):
    rng = random.Random(5)
    vals = [rng.randint(-10**6, 10**6) / 1000 + 0.0005 * rng.choice([0, 1]) for _ in range(3000)]
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    got = [r[0] for r in df.select(round_dp("x", 3)).collect()]
    assert got == [float(f"{v:.3f}") + 0.0 for v in vals]


def test_percent_text_and_money_sum(spark):
    df = spark.createDataFrame([(0.375, 0.1), (0.0, 0.2), (1.0, 0.3)], "p double, m double")
    assert [r[0] for r in df.select(percent_text("p")).collect()] == ["37.5%", "0.0%", "100.0%"]
    assert df.agg(money_sum("m")).first()[0] == 0.6


def test_bins_match_numpy_on_edges_and_extremes(spark):
    rng = np.random.default_rng(3)
    for values in [rng.normal(size=500), np.arange(0, 1.01, 0.01), np.array([1e-9, 2e-9, 3e-9, 1.0])]:
        df = spark.createDataFrame(pd.DataFrame({"x": values.astype(float)}))
        lo, hi = bin_edges(F.min("x"), F.max("x"))
        r = df.agg(lo.alias("lo"), hi.alias("hi")).first()
        got = df.select(equal_width_bin(F.col("x"), F.lit(r.lo), F.lit(r.hi), 20).alias("b")).groupBy("b").count().collect()
        counts = [0] * 20
        for g in got:
            counts[g.b] = g["count"]
        assert counts == list(np.histogram(values, bins=20)[0])


def test_global_row_number_matches_a_window(spark):
    rows = [(f"v{i % 37}", i % 11) for i in range(500)]
    df = spark.createDataFrame(rows, "v string, c int").groupBy("v").agg(F.sum("c").alias("c")).repartition(7)
    got = {r.v: r["rank"] for r in global_row_number(df, [F.col("c").desc(), F.col("v")]).collect()}
    want = {r.v: r.rk for r in df.withColumn("rk", F.row_number().over(Window.orderBy(F.col("c").desc(), "v"))).collect()}
    assert got == want


def test_quantile_selection_with_heavy_ties_and_several_rounds(spark):
    rng = np.random.default_rng(11)
    vals = np.concatenate([rng.integers(0, 7, size=20000).astype(float), rng.normal(size=3000), [np.nan] * 50])
    df = spark.createDataFrame(pd.DataFrame({"v": vals, "w": rng.normal(size=len(vals))}))
    fr = [0.0, 0.05, 0.25, 0.5, 0.75, 0.999, 1.0]
    got = exact_quantiles(df, ["v", "w"], fr)
    for col in ["v", "w"]:
        clean = df.select(col).toPandas()[col].dropna().to_numpy()
        for f in fr:
            assert math.isclose(got[(col, f)], float(np.quantile(clean, f)), rel_tol=1e-12, abs_tol=1e-12)


def test_global_row_number_of_an_empty_table(spark):
    df = spark.createDataFrame([], "v string, c long")
    out = global_row_number(df, [F.col("c").desc(), F.col("v")])
    assert out.count() == 0 and "rank" in out.columns
