"""Table profiling and data-quality grading.

Profiles any DataFrame "as stored": repeated rows count, missing means null
or NaN in a floating column.  The work is a handful of distributed passes:

* one wide aggregate for row count, missing counts, moments and extremes;
* the exact-quantile selection of :mod:`ledgerlight.functions.quantiles`;
* one unpivot + grouped count of (column, value) for the categorical columns,
  which feeds distinct counts, top values and frequency tables;
* one pass of matrix products over Arrow batches for the correlation matrix.

Everything downstream (findings, grade, recommendations) works on those
schema-sized results.
"""

from __future__ import annotations

import decimal
import math

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlight.functions.binning import bin_edges, equal_width_bin
from ledgerlight.functions.numeric import round_dp, safe_div
from ledgerlight.functions.products import pair_sums
from ledgerlight.functions.quantiles import exact_quantiles
from ledgerlight.functions.ranking import global_row_number

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)
CATEGORICAL_TYPES = (T.StringType, T.DateType, T.TimestampType, T.TimestampNTZType, T.CharType, T.VarcharType)
QUARTILES = [0.25, 0.5, 0.75]
HIGH_MISSING_PCT = 20.0
SKEW_LIMIT = 0.5
STRONG_CORRELATION = 0.5
#: Pairs of columns whose correlation one aggregate recomputes.
RECHECKED_PAIRS = 20


def kind_of(dtype: T.DataType) -> str:
    if isinstance(dtype, NUMERIC_TYPES):
        return "numeric"
    if isinstance(dtype, CATEGORICAL_TYPES):
        return "categorical"
    return "other"


def kinds(df: DataFrame) -> list[tuple[str, int, str]]:
    """``(column_name, position, kind)`` in schema order."""
    return [(f.name, i + 1, kind_of(f.dataType)) for i, f in enumerate(df.schema.fields)]


def numeric_columns(df: DataFrame) -> list[str]:
    return [n for n, _, k in kinds(df) if k == "numeric"]


def categorical_columns(df: DataFrame) -> list[str]:
    return [n for n, _, k in kinds(df) if k == "categorical"]


def column_kinds(df: DataFrame) -> DataFrame:
    """One row per column: name, 1-based position and kind (numeric, categorical or other)."""
    return df.sparkSession.createDataFrame(kinds(df), "column_name string, position int, kind string")


def _q(name: str) -> Column:
    return F.col(f"`{name}`")


def missing_expr(df: DataFrame, name: str) -> Column:
    """Null, or NaN in a floating column."""
    c = _q(name)
    dtype = df.schema[name].dataType
    if isinstance(dtype, (T.FloatType, T.DoubleType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def _value(df: DataFrame, name: str) -> Column:
    """A numeric column as double with NaN turned into null."""
    c = _q(name).cast("double")
    return F.when(~F.isnan(c), c)


def overview_counts(df: DataFrame) -> dict:
    """Row count and missing count of every column, in one pass."""
    cols = df.columns
    row = df.agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count(F.when(missing_expr(df, c), 1)).alias(f"m{i}") for i, c in enumerate(cols)],
    ).first()
    return {"rows": int(row["rows"]), "missing": {c: int(row[f"m{i}"]) for i, c in enumerate(cols)}}


def table_overview(df: DataFrame, counts: dict | None = None) -> DataFrame:
    """One row per column: name, position, rows, columns and missing values."""
    counts = counts or overview_counts(df)
    rows = [(c, i + 1, counts["rows"], len(df.columns), counts["missing"][c]) for i, c in enumerate(df.columns)]
    return df.sparkSession.createDataFrame(rows, "column_name string, position int, rows long, columns int, missing long")


def missing_report(df: DataFrame, counts: dict | None = None) -> DataFrame:
    """Columns with missing values: count, share % (1 decimal) and whether the share exceeds 20%."""
    ov = table_overview(df, counts)
    pct = round_dp(safe_div(F.col("missing") * 100.0, F.col("rows")), 1)
    return (
        ov.where(F.col("missing") > 0)
        .select("column_name", "missing", pct.alias("missing_pct"), "position")
        .withColumn("high", F.col("missing_pct") > HIGH_MISSING_PCT)
        .orderBy("position")
        .drop("position")
    )


def quality_grade(df: DataFrame, counts: dict | None = None) -> DataFrame:
    """Grade completeness from the mean rounded missing share over all columns."""
    rep = missing_report(df, counts)
    ncols = len(df.columns)
    agg = rep.agg(
        F.coalesce(F.sum("missing_pct"), F.lit(0.0)).alias("_sum"),
        F.count(F.when(F.col("high"), 1)).cast("int").alias("high_missing_columns"),
    )
    m = F.col("_sum") / F.lit(float(ncols))
    grade = (
        F.when((m < 5) & (F.col("high_missing_columns") == 0), "Excellent")
        .when(m < 15, "Good")
        .when(m < 30, "Fair")
        .otherwise("Poor")
    )
    return agg.select(m.alias("avg_missing_pct"), "high_missing_columns", grade.alias("grade"))


def _exact_sum(df: DataFrame, name: str) -> Column:
    """Sum of a numeric column in decimal arithmetic, for an exactly rounded mean; null if a value or the sum does not fit."""
    dtype = df.schema[name].dataType
    scale = 0 if isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)) else 12
    value = _value(df, name)
    exact = value.try_cast(T.DecimalType(38, scale))
    return F.when(F.count(exact) == F.count(value), F.try_sum(exact))


def _exact_mean(total, n: int, fallback: float | None) -> float | None:
    if n == 0:
        return None
    if total is None:
        return fallback
    with decimal.localcontext() as ctx:
        ctx.prec = 60
        return float(decimal.Decimal(total) / decimal.Decimal(n))


def _moments(df: DataFrame, cols: list[str], approx_quantiles: bool = False, accuracy: int = 10_000, with_counts: bool = False):
    """Moments of the numeric columns in one pass; with ``with_counts`` also the overview counts."""
    aggs = [F.count(F.lit(1)).alias("rows")]
    if with_counts:
        aggs += [F.count(F.when(missing_expr(df, c), 1)).alias(f"miss{i}") for i, c in enumerate(df.columns)]
    for i, c in enumerate(cols):
        v = _value(df, c)
        aggs += [
            F.count(v).alias(f"n{i}"),
            F.avg(v).alias(f"mean{i}"),
            _exact_sum(df, c).alias(f"sum{i}"),
            F.stddev_samp(v).alias(f"std{i}"),
            F.min(v).alias(f"min{i}"),
            F.max(v).alias(f"max{i}"),
        ]
        if approx_quantiles:
            aggs.append(F.percentile_approx(v, QUARTILES, accuracy).alias(f"pq{i}"))
    row = df.agg(*aggs).first()
    out = {}
    for i, c in enumerate(cols):
        n = int(row[f"n{i}"])
        stats = {
            "count": n,
            "missing": int(row["rows"]) - n,
            "mean": _exact_mean(row[f"sum{i}"], n, row[f"mean{i}"]),
            "std": row[f"std{i}"] if n >= 2 else None,
            "min": row[f"min{i}"],
            "max": row[f"max{i}"],
        }
        if approx_quantiles:
            q = row[f"pq{i}"] or [None, None, None]
            stats.update(q25=q[0], median=q[1], q75=q[2])
        out[c] = stats
    if with_counts:
        counts = {"rows": int(row["rows"]), "missing": {c: int(row[f"miss{i}"]) for i, c in enumerate(df.columns)}}
        return out, counts
    return out


def first_pass(df: DataFrame, approx_quantiles: bool = False) -> tuple[dict, dict]:
    """Overview counts and numeric moments of a table from a single scan: ``(counts, moments)``."""
    moments, counts = _moments(df, numeric_columns(df), approx_quantiles, with_counts=True)
    return counts, moments


def numeric_stats(df: DataFrame, approx_quantiles: bool = False, moments: dict | None = None) -> dict:
    """Unrounded count, missing, mean, sample std, min, max and quartiles of every numeric column.

    ``moments`` may pass the result of :func:`first_pass` to skip that scan.
    """
    cols = numeric_columns(df)
    stats = {c: dict(v) for c, v in moments.items()} if moments is not None else _moments(df, cols, approx_quantiles)
    if not approx_quantiles and cols:
        # Internal names keep dots or spaces in column names from reading as field access.
        safe = [f"_x{i}" for i in range(len(cols))]
        values = df.select(*[_value(df, c).alias(k) for c, k in zip(cols, safe)])
        qs = exact_quantiles(values, safe, QUARTILES, counts={k: stats[c]["count"] for c, k in zip(cols, safe)})
        for c, k in zip(cols, safe):
            stats[c].update(q25=qs[(k, 0.25)], median=qs[(k, 0.5)], q75=qs[(k, 0.75)])
    return stats


PROFILE_FIELDS = ["mean", "median", "std", "min", "max", "q25", "q75"]


def numeric_profile(df: DataFrame, stats: dict | None = None, approx_quantiles: bool = False) -> DataFrame:
    """One row per numeric column: count, missing and 4-decimal mean, median, std, min, max, q25, q75."""
    stats = stats if stats is not None else numeric_stats(df, approx_quantiles)
    rows = [(c, s["count"], s["missing"], *[s.get(k) for k in PROFILE_FIELDS]) for c, s in stats.items()]
    schema = "column_name string, count long, missing long, " + ", ".join(f"{k} double" for k in PROFILE_FIELDS)
    raw = df.sparkSession.createDataFrame(rows, schema)
    return raw.select("column_name", "count", "missing", *[round_dp(k, 4).alias(k) for k in PROFILE_FIELDS])


def skewed_columns(df: DataFrame, profile: DataFrame | None = None) -> DataFrame:
    """Numeric columns whose 4-decimal mean and median differ by more than half a std, in schema order."""
    profile = profile if profile is not None else numeric_profile(df)
    pos = column_kinds(df).select("column_name", "position")
    ratio = F.abs(F.col("mean") - F.col("median")) / F.col("std")
    return (
        profile.where((F.col("std") > 0) & (ratio > SKEW_LIMIT))
        .join(pos, "column_name")
        .select("column_name", "position", round_dp(ratio, 2).alias("skew_ratio"))
        .orderBy("position")
    )


def value_counts_long(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """``(column_name, value, count)`` for every non-null value of the categorical columns.

    Values are grouped in their own type (a timestamp shuffles as 8 bytes, not
    as text) and written as text afterwards, timestamps as
    ``yyyy-MM-dd HH:mm:ss.SSSSSS``.  Partial aggregation collapses repeated
    values before the shuffle.
    """
    cols = cols if cols is not None else categorical_columns(df)
    if not cols:
        return df.sparkSession.createDataFrame([], "column_name string, value string, count long")

    def is_ts(c: str) -> bool:
        return isinstance(df.schema[c].dataType, (T.TimestampType, T.TimestampNTZType))

    def entry(c: str) -> Column:
        text = F.lit(None).cast("string") if is_ts(c) else _q(c).cast("string")
        moment = _q(c).cast("timestamp_ntz") if is_ts(c) else F.lit(None).cast("timestamp_ntz")
        return F.struct(F.lit(c).alias("column_name"), text.alias("s"), moment.alias("ts"))

    pairs = df.select(F.explode(F.array(*[entry(c) for c in cols])).alias("p")).select("p.*")
    counted = (
        pairs.where(F.col("s").isNotNull() | F.col("ts").isNotNull())
        .groupBy("column_name", "s", "ts")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    value = F.coalesce(F.col("s"), F.date_format("ts", "yyyy-MM-dd HH:mm:ss.SSSSSS"))
    return counted.select("column_name", value.alias("value"), "count")


def categorical_profile(df: DataFrame, counted: DataFrame | None = None, counts: dict | None = None) -> DataFrame:
    """One row per categorical column: non-null count, missing and exact distinct count."""
    cols = categorical_columns(df)
    counts = counts or overview_counts(df)
    counted = counted if counted is not None else value_counts_long(df, cols)
    per = counted.groupBy("column_name").agg(F.count(F.lit(1)).alias("unique"))
    base = df.sparkSession.createDataFrame(
        [(c, counts["rows"] - counts["missing"][c], counts["missing"][c], i) for i, c in enumerate(cols)],
        "column_name string, count long, missing long, _pos int",
    )
    return (
        base.join(per, "column_name", "left")
        .select("column_name", "count", "missing", F.coalesce("unique", F.lit(0)).cast("long").alias("unique"), "_pos")
        .orderBy("_pos")
        .drop("_pos")
    )


def categorical_profile_approx(df: DataFrame, rsd: float = 0.01, exact_below: int = 1_000) -> DataFrame:
    """As :func:`categorical_profile` with a HyperLogLog++ distinct count.

    Columns whose estimate is small get an exact count in a second pass, which
    is cheap because partial aggregation reduces them to a few values per task.
    """
    cols = categorical_columns(df)
    spark = df.sparkSession
    row = df.agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count(_q(c)).alias(f"n{i}") for i, c in enumerate(cols)],
        *[F.approx_count_distinct(_q(c), rsd).alias(f"u{i}") for i, c in enumerate(cols)],
    ).first()
    est = {c: int(row[f"u{i}"]) for i, c in enumerate(cols)}
    small = [c for c in cols if est[c] <= exact_below]
    if small:
        exact = df.agg(*[F.count_distinct(_q(c)).alias(f"e{i}") for i, c in enumerate(small)]).first()
        for i, c in enumerate(small):
            est[c] = int(exact[f"e{i}"])
    rows = [(c, int(row[f"n{i}"]), int(row["rows"]) - int(row[f"n{i}"]), est[c]) for i, c in enumerate(cols)]
    return spark.createDataFrame(rows, "column_name string, count long, missing long, unique long")


def top_values(df: DataFrame, counted: DataFrame | None = None, k: int = 5) -> DataFrame:
    """The ``k`` most frequent values of every categorical column; ties by value in code-point order.

    ``row_number() <= k`` per column plans as a partial WindowGroupLimit before
    the shuffle, so each task sends at most ``k`` rows per column.
    """
    counted = counted if counted is not None else value_counts_long(df)
    w = Window.partitionBy("column_name").orderBy(F.col("count").desc(), F.col("value").asc())
    return (
        counted.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= k)
        .select("column_name", "rank", "value", "count")
    )


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """Full frequency table of one column, most frequent first (ties by value), with a global rank."""
    counted = (
        df.select(_q(column).cast("string").alias("value"))
        .where(F.col("value").isNotNull())
        .groupBy("value")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    ranked = global_row_number(counted, [F.col("count").desc(), F.col("value").asc()])
    return ranked.select("value", "count", "rank")


def correlation_matrix(df: DataFrame, pivots: dict[str, float | None] | None = None) -> DataFrame:
    """Pearson r of every ordered pair of numeric columns on pairwise-complete rows.

    One pass of matrix products (:mod:`ledgerlight.functions.products`) gives the sums of all pairs.  Values are
    shifted by about their column's mean first (``pivots``, computed here if the caller has none), which keeps large values such as ids from cancelling.
    r = Sxy / sqrt(Sxx Syy); a constant column or fewer than two complete rows give null.
    """
    cols = numeric_columns(df)
    spark = df.sparkSession
    if len(cols) < 2:
        return spark.createDataFrame([], "col_a string, col_b string, correlation double")
    raw = df.select(*[_value(df, c).alias(f"v{i}") for i, c in enumerate(cols)])
    if pivots is None:
        means = raw.agg(*[F.avg(c).alias(c) for c in raw.columns]).first()
        pivots = dict(zip(cols, means))
    centres = [p if p is not None and math.isfinite(p) else 0.0 for p in (pivots.get(c) for c in cols)]
    sums = pair_sums(raw, centres)
    with np.errstate(all="ignore"):
        # Row i, column j: sums over rows where both are present; spread[i, j] is that of column i.
        spread = sums.squares - sums.values**2 / sums.rows
        joint = sums.products - sums.values * sums.values.T / sums.rows
        r = np.clip(joint / np.sqrt(spread * spread.T), -1.0, 1.0)
        # Little is left of the squares where a pair's rows lie far from the column's mean or hold one value.
        unsure = (sums.rows >= 2) & ~(spread > 1e-7 * sums.squares)
    r[sums.rows < 2] = np.nan
    again = [(i, j) for i, j in zip(*np.nonzero(unsure | unsure.T)) if i <= j]
    for start in range(0, len(again), RECHECKED_PAIRS):
        for (i, j), value in _centred_correlations(raw, again[start : start + RECHECKED_PAIRS]).items():
            r[i, j] = r[j, i] = value
    r[np.diag_indices(len(cols))] = np.where(np.isnan(np.diag(r)), np.nan, 1.0)
    rows = [(a, b, None if math.isnan(r[i, j]) else float(r[i, j])) for i, a in enumerate(cols) for j, b in enumerate(cols)]
    return spark.createDataFrame(rows, "col_a string, col_b string, correlation double")


def _centred_correlations(values: DataFrame, pairs: list[tuple[int, int]]) -> dict[tuple[int, int], float]:
    """r of single pairs, centred on the means of their own complete rows; NaN where a column holds one value there."""

    def over(name: str, make) -> list[Column]:
        """An aggregate of each pair's columns x and y over the rows where both are present."""
        out = []
        for p, (i, j) in enumerate(pairs):
            x, y = F.col(f"v{i}"), F.col(f"v{j}")
            out.append(make(p, F.when(y.isNotNull(), x), F.when(x.isNotNull(), y)).alias(f"{name}{p}"))
        return out

    first = values.agg(
        *over("mx", lambda p, x, y: F.avg(x)), *over("my", lambda p, x, y: F.avg(y)),
        *over("cx", lambda p, x, y: F.min(x) == F.max(x)), *over("cy", lambda p, x, y: F.min(y) == F.max(y)),
    ).first()
    centred = values.agg(
        *over("xy", lambda p, x, y: F.sum((x - F.lit(first[f"mx{p}"])) * (y - F.lit(first[f"my{p}"])))),
        *over("xx", lambda p, x, y: F.sum((x - F.lit(first[f"mx{p}"])) ** 2)), *over("yy", lambda p, x, y: F.sum((y - F.lit(first[f"my{p}"])) ** 2)),
    ).first()
    found = {}
    for p, pair in enumerate(pairs):
        xy, xx, yy = (centred[f"{s}{p}"] for s in ("xy", "xx", "yy"))
        constant = first[f"cx{p}"] or first[f"cy{p}"] or not (xx > 0 and yy > 0)
        found[pair] = math.nan if constant else max(-1.0, min(1.0, xy / (math.sqrt(xx) * math.sqrt(yy))))
    return found


def top_correlations(df: DataFrame, matrix: DataFrame | None = None, k: int = 10) -> DataFrame:
    """The ``k`` upper-triangle pairs with the largest absolute 4-decimal r (null last, ties by position)."""
    matrix = matrix if matrix is not None else correlation_matrix(df)
    pos = {c: i for i, c in enumerate(df.columns)}
    spark = df.sparkSession
    positions = spark.createDataFrame(list(pos.items()), "column_name string, position int")
    pa = positions.select(F.col("column_name").alias("col_a"), F.col("position").alias("pa"))
    pb = positions.select(F.col("column_name").alias("col_b"), F.col("position").alias("pb"))
    pairs = (
        matrix.join(pa, "col_a")
        .join(pb, "col_b")
        .where(F.col("pa") < F.col("pb"))
        .withColumn("correlation", round_dp("correlation", 4))
    )
    top = pairs.orderBy(F.abs("correlation").desc_nulls_last(), "pa", "pb").limit(k)
    w = Window.orderBy(F.abs("correlation").desc_nulls_last(), "pa", "pb")
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "col_a", "col_b", "correlation")


def strong_correlations(top: DataFrame) -> DataFrame:
    """Those of the top pairs whose absolute r exceeds 0.5."""
    return top.where(F.abs("correlation") > STRONG_CORRELATION).select("rank", "col_a", "col_b", "correlation")


#: How the messages of findings begin; the columns and their figures follow.
HIGH_MISSING_OPENING = "Share of rows without a value: "
SKEWED_OPENING = "Standard deviations between mean and median: "
CLEAN_MESSAGE = "Missing values, skew and correlations are all within their limits"


def recommendations(missing: dict[str, float], skewed: dict[str, float], strong: list[tuple]) -> list[tuple]:
    """Ordered findings ``(seq, kind, columns, correlation, message)``.

    Given are the missing share (%) of each high-missing column, the skew ratio of each skewed column, and the strong
    pairs ``(col_a, col_b, correlation)``, strongest first.
    """
    found = []
    if missing:
        found.append(("high_missing", ", ".join(missing), None, HIGH_MISSING_OPENING + ", ".join(f"{c} {share}%" for c, share in missing.items())))
    if skewed:
        first = dict(list(skewed.items())[:2])
        found.append(("skewed", ", ".join(first), None, SKEWED_OPENING + ", ".join(f"{c} {ratio}" for c, ratio in first.items())))
    for a, b, r in strong[:1]:
        found.append(("correlation", f"{a}, {b}", r, f"Correlation of {a} and {b}: {r}"))
    return [(i + 1, *f) for i, f in enumerate(found or [("clean", "", None, CLEAN_MESSAGE)])]


RECOMMENDATION_SCHEMA = "seq int, kind string, columns string, correlation double, message string"


def histogram(df: DataFrame, column: str, bins: int = 20, by: list[str] | None = None) -> DataFrame:
    """Equal-width histogram over the observed range of non-null, non-NaN values; empty bins kept.

    With ``by`` keys each group gets its own range.  No values gives no rows.
    """
    by = by or []
    v = _value(df, column)
    vals = df.select(*by, v.alias("x")).where(F.col("x").isNotNull())
    rng = vals.groupBy(*by).agg(F.min("x").alias("lo0"), F.max("x").alias("hi0"))
    lo, hi = bin_edges(F.col("lo0"), F.col("hi0"))
    rng = rng.select(*by, lo.alias("lo"), hi.alias("hi"))
    if by:
        # One range row per group; AQE broadcasts it when its measured size is small.
        counted = vals.join(rng, by)
    else:
        r = rng.first()
        if r is None or r["lo"] is None:
            return df.sparkSession.createDataFrame([], "bin int, bin_start double, bin_end double, count long")
        counted = vals.withColumn("lo", F.lit(r["lo"])).withColumn("hi", F.lit(r["hi"]))
        rng = rng.select(F.lit(r["lo"]).alias("lo"), F.lit(r["hi"]).alias("hi"))
    binned = counted.select(*by, equal_width_bin(F.col("x"), F.col("lo"), F.col("hi"), bins).alias("bin"))
    agg = binned.groupBy(*by, "bin").agg(F.count(F.lit(1)).alias("count"))
    grid = rng.select(*by, "lo", "hi", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    w = (F.col("hi") - F.col("lo")) / F.lit(bins)
    return grid.join(agg, [*by, "bin"], "left").select(
        *by,
        F.col("bin").cast("int").alias("bin"),
        (F.col("lo") + F.col("bin") * w).alias("bin_start"),
        (F.col("lo") + (F.col("bin") + 1) * w).alias("bin_end"),
        F.coalesce("count", F.lit(0)).cast("long").alias("count"),
    )
