"""Values beyond former limits, constant columns, empty inputs and odd request bodies."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from ledgerlight.functions.numeric import money_sum
from ledgerlight.operators import profile
from ledgerlight.operators.encoding import build_dictionary, encode
from ledgerlight.plans import  uploads
from ledgerlight.sources.csv_upload import tokenize


def test_money_sums_keep_large_amounts(spark):
    rows = spark.createDataFrame([("a", 2e15), ("a", 1.0), ("a", float("nan")), ("b", 0.1), ("b", 0.2), ("c", None)], "k string, x double")
    got = {r.k: r.s for r in rows.groupBy("k").agg(money_sum("x").alias("s")).collect()}
    assert got == {"a": 2e15 + 1, "b": 0.3, "c": None}


def test_mean_counts_values_that_no_decimal_holds(spark):
    rows = spark.createDataFrame([(1e30,), (1.0,)], "x double")
    assert profile.numeric_profile(rows).first()["mean"] == 5e29


def test_constant_columns_have_no_correlation(spark):
    rows = spark.createDataFrame([(0.1, 0.7, float(i), 0.3 if i else None) for i in range(11)] + [(0.5, None, None, None)], "a double, b double, c double, d double")
    got = {(r.col_a, r.col_b): r.correlation for r in profile.correlation_matrix(rows).collect()}
    assert got[("a", "b")] is None and got[("a", "c")] is None and got[("c", "d")] is None and got[("c", "c")] == 1.0


def test_histogram_without_values_has_no_rows(spark):
    assert profile.histogram(spark.createDataFrame([(None,), (float("nan"),)], "x double"), "x").count() == 0


def test_csv_fields_may_be_long():
    assert tokenize("a,b\n1," + "x" * 200_000)[0] == "complete"


def test_upload_details_cover_complete_uploads(spark, data_dir):
    types = uploads.upload_column_types(spark, data_dir).select("upload_id").distinct()
    found = uploads.upload_findings(spark, data_dir)
    assert found.where("seq = 1").count() == types.count()
    top = uploads.upload_top_correlations(spark, data_dir)
    strong = top.where((F.col("rank") == 1) & (F.abs("correlation") > 0.5)).count()
    assert found.where("kind = 'correlation'").count() == strong
    assert uploads.upload_top_values(spark, data_dir).agg(F.max("rank")).first()[0] == 5


def test_dictionaries_have_no_largest_size(spark):
    n = 1_200_000
    rows = spark.range(n).select(F.format_string("%07d", "id").alias("a"), F.when(F.col("id") > 1, F.lit("b")).alias("b"))
    codes = build_dictionary(rows, ["a", "b"])
    assert codes.where("column_name = 'a' and code = cast(value as long)").count() == n
    assert {r.value: r.code for r in codes.where("column_name = 'b'").collect()} == {"b": 0, "nan": 1}
    odd = spark.createDataFrame([("0000007",), ("x",), (None,)], "a string")
    assert [r.code for r in encode(odd, "a", codes, "code", unseen=-1).orderBy("a").collect()] == [-1, 7, -1]
