"""Profiling of many uploaded CSV files at once.

Starts from the tokenised uploads of :mod:`ledgerlight.sources.csv_upload`
and works per ``(upload_id, position)`` with grouped aggregates, so thousands
of files are profiled in the same few jobs; column-pair correlations are
computed per file inside ``applyInPandas``.  A file holds at most a few
thousand rows, which bounds every group, including the exact grouped
``percentile`` of the numeric profiles.

Kinds over a column's non-missing fields: ``numeric`` if every one is a
decimal number (or there are none), ``boolean`` if every one is True or
False and none is missing, else ``categorical`` (dates included).
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlight.functions.binning import bin_edges, equal_width_bin
from ledgerlight.functions.numeric import round_dp, safe_div
from ledgerlight.operators.profile import CLEAN_MESSAGE, HIGH_MISSING_OPENING, SKEWED_OPENING
from ledgerlight.sources.csv_upload import BOOLEAN_VALUES, DECIMAL_NUMBER, MISSING_TOKENS

KEY = ["upload_id", "position"]


def files(parsed: DataFrame) -> DataFrame:
    """One row per upload: filename, status, error, data rows and header width."""
    head = parsed.where(F.col("row") == -1).select("upload_id", "filename", "status", "error", F.col("fields").alias("header"))
    counts = parsed.where(F.col("row") >= 0).groupBy("upload_id").agg(F.count(F.lit(1)).alias("rows"))
    return head.join(counts, "upload_id", "left").select(
        "upload_id",
        "filename",
        "status",
        "error",
        F.when(F.col("status") == "complete", F.coalesce("rows", F.lit(0))).cast("long").alias("rows"),
        F.when(F.col("status") == "complete", F.size("header")).cast("int").alias("columns"),
        "header",
    )


def cells(parsed: DataFrame) -> DataFrame:
    """One row per data field of the parsed files: upload, row, 1-based position, raw text and missing flag."""
    ok = parsed.where((F.col("row") >= 0) & (F.col("status") == "complete"))
    out = ok.select("upload_id", "row", F.posexplode("fields").alias("pos0", "text"))
    missing = F.col("text").isNull() | F.col("text").isin(MISSING_TOKENS)
    return out.select("upload_id", "row", (F.col("pos0") + 1).cast("int").alias("position"), "text", missing.alias("missing"))


def column_types(parsed: DataFrame, cell: DataFrame | None = None) -> DataFrame:
    """Per upload and column: position, name, kind and missing count."""
    cell = cell if cell is not None else cells(parsed)
    v = F.col("text")
    agg = cell.groupBy(*KEY).agg(
        F.count(F.when(F.col("missing"), 1)).alias("missing"),
        F.count(F.when(~F.col("missing"), 1)).alias("_present"),
        F.count(F.when(~F.col("missing") & v.rlike(DECIMAL_NUMBER), 1)).alias("_numeric"),
        F.count(F.when(~F.col("missing") & F.lower(v).isin(BOOLEAN_VALUES), 1)).alias("_bool"),
    )
    kind = (
        F.when(F.col("_numeric") == F.col("_present"), F.lit("numeric"))
        .when((F.col("_bool") == F.col("_present")) & (F.col("missing") == 0), F.lit("boolean"))
        .otherwise(F.lit("categorical"))
    )
    names = parsed.where((F.col("row") == -1) & (F.col("status") == "complete")).select(
        "upload_id", F.posexplode("fields").alias("pos0", "column_name")
    )
    names = names.select("upload_id", (F.col("pos0") + 1).cast("int").alias("position"), "column_name")
    return names.join(agg, KEY, "left").select(
        "upload_id", "position", "column_name", kind.alias("kind"), F.col("missing").cast("long").alias("missing")
    )


def numeric_values(cell: DataFrame, types: DataFrame) -> DataFrame:
    """Numeric columns' fields as doubles (null when missing), with the column name."""
    num = types.where(F.col("kind") == "numeric").select(*KEY, "column_name")
    return cell.join(num, KEY).select(
        *KEY, "column_name", "row", F.when(~F.col("missing"), F.col("text").try_cast("double")).alias("x")
    )


def numeric_profiles(values: DataFrame) -> DataFrame:
    """Per upload and numeric column: count, missing, mean, median, sample std, min, max, quartiles (4 dp)."""
    agg = values.groupBy("upload_id", "column_name", "position").agg(
        F.count("x").alias("count"),
        F.count(F.when(F.col("x").isNull(), 1)).alias("missing"),
        F.avg("x").alias("mean"),
        F.percentile("x", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias("_q"),
        F.stddev_samp("x").alias("std"),
        F.min("x").alias("min"),
        F.max("x").alias("max"),
    )
    return agg.select(
        "upload_id",
        "column_name",
        "count",
        "missing",
        round_dp("mean", 4).alias("mean"),
        round_dp(F.col("_q")[1], 4).alias("median"),
        round_dp(F.when(F.col("count") >= 2, F.col("std")), 4).alias("std"),
        round_dp("min", 4).alias("min"),
        round_dp("max", 4).alias("max"),
        round_dp(F.col("_q")[0], 4).alias("q25"),
        round_dp(F.col("_q")[2], 4).alias("q75"),
        "position",
    )


def histograms(values: DataFrame, types: DataFrame, first: int = 3, bins: int = 20) -> DataFrame:
    """20-bin histograms of each file's first three numeric columns, each over its own range."""
    w = Window.partitionBy("upload_id").orderBy("position")
    firsts = types.where(F.col("kind") == "numeric").withColumn("_k", F.row_number().over(w)).where(F.col("_k") <= first)
    vals = values.join(firsts.select(*KEY), KEY).where(F.col("x").isNotNull()).select("upload_id", "column_name", "x")
    by = ["upload_id", "column_name"]
    rng = vals.groupBy(*by).agg(F.min("x").alias("lo0"), F.max("x").alias("hi0"))
    lo, hi = bin_edges(F.col("lo0"), F.col("hi0"))
    rng = rng.select(*by, lo.alias("lo"), hi.alias("hi"))
    binned = vals.join(rng, by).select(*by, equal_width_bin(F.col("x"), F.col("lo"), F.col("hi"), bins).alias("bin"))
    counted = binned.groupBy(*by, "bin").agg(F.count(F.lit(1)).alias("count"))
    grid = rng.select(*by, "lo", "hi", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    width = (F.col("hi") - F.col("lo")) / F.lit(bins)
    return grid.join(counted, [*by, "bin"], "left").select(
        *by,
        F.col("bin").cast("int").alias("bin"),
        (F.col("lo") + F.col("bin") * width).alias("bin_start"),
        (F.col("lo") + (F.col("bin") + 1) * width).alias("bin_end"),
        F.coalesce("count", F.lit(0)).cast("long").alias("count"),
    )


def top_values(cell: DataFrame, types: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` most frequent non-missing values of each categorical column of each file."""
    cat = types.where(F.col("kind") == "categorical").select(*KEY, "column_name")
    counted = cell.where(~F.col("missing")).join(cat, KEY).groupBy(*KEY, "column_name", F.col("text").alias("value")).agg(
        F.count(F.lit(1)).alias("count")
    )
    w = Window.partitionBy(*KEY).orderBy(F.col("count").desc(), F.col("value"))
    return counted.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)




def _file_correlations():
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        wide = pdf.pivot_table(index="row", columns="position", values="x", aggfunc="first", dropna=False)
        names = pdf.drop_duplicates("position").set_index("position")["column_name"]
        cols = sorted(wide.columns)
        x = wide.reindex(columns=cols).to_numpy(dtype=float)
        pairs = []
        for ia in range(len(cols)):
            for ib in range(ia + 1, len(cols)):
                both = ~np.isnan(x[:, ia]) & ~np.isnan(x[:, ib])
                r = None
                if both.sum() >= 2:
                    u, v = x[both, ia], x[both, ib]
                    du, dv = u - u.mean(), v - v.mean()
                    sxx, syy = float((du * du).sum()), float((dv * dv).sum())
                    if u.min() < u.max() and v.min() < v.max() and sxx > 0 and syy > 0:
                        r = max(-1.0, min(1.0, float((du * dv).sum()) / (sxx * syy) ** 0.5))
                pairs.append((cols[ia], cols[ib], r))
        out = pd.DataFrame(pairs, columns=["pa", "pb", "r"])
        out["upload_id"] = pdf["upload_id"].iloc[0]
        out["col_a"] = out["pa"].map(names)
        out["col_b"] = out["pb"].map(names)
        return out[["upload_id", "pa", "pb", "col_a", "col_b", "r"]]

    return run


def correlations(values: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` column pairs by |r| (4 dp) per file, on pairwise-complete rows.

    Each file's numeric fields are grouped by upload and the pairs computed
    with NumPy inside the group (a file is bounded by its size); the ranking
    and rounding stay in Spark.
    """
    schema = "upload_id string, pa int, pb int, col_a string, col_b string, r double"
    per_file = values.select("upload_id", "row", "position", "column_name", "x").groupBy("upload_id").applyInPandas(
        _file_correlations(), schema
    )
    scored = per_file.withColumn("correlation", round_dp("r", 4))
    w = Window.partitionBy("upload_id").orderBy(F.abs("correlation").desc_nulls_last(), "pa", "pb")
    return scored.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k).select(
        "upload_id", "rank", "col_a", "col_b", "correlation"
    )


def grades(file_rows: DataFrame, types: DataFrame) -> DataFrame:
    """Per complete file: mean rounded missing % over all columns, high-missing count and grade."""
    t = types.join(file_rows.select("upload_id", "rows"), "upload_id")
    pct = round_dp(safe_div(F.col("missing") * 100.0, F.col("rows")), 1)
    per = t.withColumn("pct", F.when(F.col("missing") > 0, pct).otherwise(F.lit(0.0)))
    agg = per.groupBy("upload_id").agg(
        (F.sum("pct") / F.count(F.lit(1))).alias("avg_missing_pct"),
        F.count(F.when(F.col("pct") > 20, 1)).alias("high"),
        F.count(F.when(F.col("kind") == "numeric", 1)).cast("int").alias("numeric_columns"),
        F.count(F.when(F.col("kind") == "categorical", 1)).cast("int").alias("categorical_columns"),
    )
    m = F.col("avg_missing_pct")
    grade = (
        F.when((m < 5) & (F.col("high") == 0), "Excellent").when(m < 15, "Good").when(m < 30, "Fair").otherwise("Poor")
    )
    return agg.select("upload_id", "avg_missing_pct", "numeric_columns", "categorical_columns", grade.alias("grade"))


def findings(types: DataFrame, file_rows: DataFrame, profiles: DataFrame, top_corr: DataFrame) -> DataFrame:
    """Per file, ordered findings with their figures: high-missing columns, first two skewed columns, strongest correlation, or clean."""

    def listed(rows: DataFrame, figure: Column, order: int, kind: str, opening: str, unit: str = "", most: int | None = None) -> DataFrame:
        """One finding per file that names its columns in header order, each with its figure in the message."""
        found = F.sort_array(F.collect_list(F.struct("position", "column_name", figure.cast("string").alias("figure"))))
        found = rows.groupBy("upload_id").agg((found if most is None else F.slice(found, 1, most)).alias("found"))
        names = F.array_join(F.transform("found", lambda c: c["column_name"]), ", ")
        figures = F.array_join(F.transform("found", lambda c: F.concat(c["column_name"], F.lit(" "), c["figure"], F.lit(unit))), ", ")
        return found.select("upload_id", F.lit(order).alias("order"), F.lit(kind).alias("kind"), names.alias("columns"), none, F.concat(F.lit(opening), figures).alias("message"))

    none = F.lit(None).cast("double").alias("correlation")
    missing = round_dp(safe_div(F.col("missing") * 100.0, F.col("rows")), 1)
    high = listed(types.join(file_rows.select("upload_id", "rows"), "upload_id").where(missing > 20), missing, 1, "high_missing", HIGH_MISSING_OPENING, "%")
    apart = F.abs(F.col("mean") - F.col("median")) / F.col("std")
    skewed = listed(profiles.where((F.col("std") > 0) & (apart > 0.5)), round_dp(apart, 2), 2, "skewed", SKEWED_OPENING, most=2)
    strong = top_corr.where(F.abs("correlation") > 0.5).groupBy("upload_id").agg(F.min_by(F.struct("col_a", "col_b", "correlation"), F.col("rank")).alias("pair"))
    strong = strong.select("upload_id", "pair.*").select(
        "upload_id", F.lit(3).alias("order"), F.lit("correlation").alias("kind"), F.concat_ws(", ", "col_a", "col_b").alias("columns"), "correlation",
        F.concat(F.lit("Correlation of "), "col_a", F.lit(" and "), "col_b", F.lit(": "), F.col("correlation").cast("string")).alias("message"),
    )
    found = high.union(skewed).union(strong)
    clean = file_rows.where(F.col("status") == "complete").join(found.select("upload_id").distinct(), "upload_id", "left_anti")
    found = found.union(clean.select("upload_id", F.lit(4), F.lit("clean"), F.lit(""), none, F.lit(CLEAN_MESSAGE)))
    seq = F.row_number().over(Window.partitionBy("upload_id").orderBy("order")).cast("int").alias("seq")
    return found.select("upload_id", seq, "kind", "columns", "correlation", "message")


def typed_cells(cell: DataFrame, types: DataFrame) -> DataFrame:
    """The parsed files as a typed long table: text (null when missing) and, for numeric columns, the number."""
    t = types.select(*KEY, "column_name", "kind")
    out = cell.join(t, KEY)
    text = F.when(~F.col("missing"), F.col("text"))
    number = F.when((F.col("kind") == "numeric") & ~F.col("missing"), F.col("text").try_cast("double"))
    flag = F.when((F.col("kind") == "boolean") & ~F.col("missing"), F.lower("text") == F.lit("true"))
    return out.select("upload_id", "row", "position", "column_name", "kind", text.alias("text"), number.alias("number"), flag.alias("flag"))
