"""Profiling jobs over the transaction feed, as stored (repeated rows count).

:class:`TableProfile` computes the shared aggregates of a table once (counts,
numeric statistics, categorical value counts, correlations); each job below
reads the part it needs.  ``profile_transactions`` runs the whole profile and
stores it as one analysis.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlight.functions.numeric import round_dp
from ledgerlight.operators import profile as pf
from ledgerlight.sources.analysis_store import AnalysisStore
from ledgerlight.sources.csv_files import read_csv
from ledgerlight.sources.tables import read_raw


class TableProfile:
    """Lazily computed, shared pieces of one table's profile."""

    def __init__(self, df: DataFrame, approx: bool = False):
        self.df = df
        self.approx = approx

    @cached_property
    def _first(self) -> tuple[dict, dict]:
        return pf.first_pass(self.df, approx_quantiles=self.approx)

    @cached_property
    def counts(self) -> dict:
        return self._first[0]

    @cached_property
    def stats(self) -> dict:
        return pf.numeric_stats(self.df, approx_quantiles=self.approx, moments=self._first[1])

    @cached_property
    def numeric(self) -> DataFrame:
        return pf.numeric_profile(self.df, self.stats)

    @cached_property
    def counted(self) -> DataFrame:
        # Value counts feed several results; materialised once as a reliable checkpoint.
        return pf.value_counts_long(self.df).checkpoint(eager=True)

    @cached_property
    def matrix(self) -> DataFrame:
        pivots = {c: s["mean"] for c, s in self._first[1].items()}
        return pf.correlation_matrix(self.df, pivots)

    @cached_property
    def top_correlations(self) -> DataFrame:
        return pf.top_correlations(self.df, self.matrix)

    def overview(self) -> DataFrame:
        return pf.table_overview(self.df, self.counts)

    def missing(self) -> DataFrame:
        return pf.missing_report(self.df, self.counts)

    def grade(self) -> DataFrame:
        return pf.quality_grade(self.df, self.counts)

    def categorical(self) -> DataFrame:
        return pf.categorical_profile(self.df, self.counted, self.counts)

    def top_values(self) -> DataFrame:
        return pf.top_values(self.df, self.counted)

    def skewed(self) -> DataFrame:
        return pf.skewed_columns(self.df, self.numeric)

    def strong(self) -> DataFrame:
        return pf.strong_correlations(self.top_correlations)

    def findings(self) -> DataFrame:
        shares = {r.column_name: r.missing_pct for r in self.missing().where("high").collect()}
        high = {c: shares[c] for c in self.df.columns if c in shares}
        ratios = {r.column_name: r.skew_ratio for r in self.skewed().collect()}
        skewed = {c: ratios[c] for c in self.df.columns if c in ratios}
        strong = [(r.col_a, r.col_b, r.correlation) for r in self.strong().orderBy("rank").limit(1).collect()]
        rows = pf.recommendations(high, skewed, strong)
        return self.df.sparkSession.createDataFrame(rows, pf.RECOMMENDATION_SCHEMA)

    def digest(self) -> DataFrame:
        g = self.grade().first()
        kinds = [r.kind for r in self.findings().orderBy("seq").limit(2).collect()]
        s = self.strong().orderBy("rank").limit(1).collect()
        a, b, r = (s[0].col_a, s[0].col_b, s[0].correlation) if s else (None, None, None)
        row = (self.counts["rows"], len(self.df.columns), g.grade, kinds, a, b, r)
        return self.df.sparkSession.createDataFrame(
            [row],
            "rows long, columns int, grade string, findings array<string>, col_a string, col_b string, correlation double",
        )

    def column_profile(self) -> DataFrame:
        """One row per column: kind, counts, missing %, numeric statistics, skew ratio, distinct count."""
        spark = self.df.sparkSession
        kinds = pf.column_kinds(self.df)
        ov = self.overview().select("column_name", "rows", "missing")
        num = self.numeric.drop("count", "missing")
        skew = self.skewed().select("column_name", "skew_ratio")
        uniq = self.categorical().select("column_name", "unique")
        pct = round_dp(F.try_divide(F.col("missing") * 100.0, F.col("rows")), 1)
        out = (
            kinds.join(ov, "column_name")
            .join(num, "column_name", "left")
            .join(skew, "column_name", "left")
            .join(uniq, "column_name", "left")
            .select(
                "column_name",
                "position",
                "kind",
                (F.col("rows") - F.col("missing")).alias("count"),
                "missing",
                pct.alias("missing_pct"),
                F.col("unique").cast("long").alias("unique"),
                *pf.PROFILE_FIELDS,
                "skew_ratio",
            )
            .orderBy("position")
        )
        return spark.createDataFrame(out.collect(), out.schema)

    def histograms(self, first: int = 3, bins: int = 20) -> DataFrame:
        parts = [
            pf.histogram(self.df, c, bins).select(F.lit(c).alias("column_name"), "*")
            for c in pf.numeric_columns(self.df)[:first]
        ]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out


def _transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw(spark, data_dir, "transactions")


def _profile(spark: SparkSession, data_dir: str, approx: bool = False) -> TableProfile:
    return TableProfile(_transactions(spark, data_dir), approx)


def column_kinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kind of every column of the transaction feed, in schema order."""
    return pf.column_kinds(spark.read.parquet(f"{data_dir.rstrip('/')}/transactions.parquet"))


def table_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count, column count and missing count of every column."""
    return _profile(spark, data_dir).overview()


def numeric_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact numeric profile of every numeric column."""
    return _profile(spark, data_dir).numeric


def numeric_profile_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric profile with approximate quartiles (rank error at most 1/10,000 of the count)."""
    return _profile(spark, data_dir, approx=True).numeric


def categorical_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-null, missing and exact distinct counts of every categorical column."""
    return _profile(spark, data_dir).categorical()


def categorical_profile_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categorical profile with a HyperLogLog++ distinct count."""
    return pf.categorical_profile_approx(_transactions(spark, data_dir))


def top_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five most frequent values of every categorical column."""
    return _profile(spark, data_dir).top_values()


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson r of every ordered pair of numeric columns."""
    return _profile(spark, data_dir).matrix


def top_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten pairs with the largest absolute correlation."""
    return _profile(spark, data_dir).top_correlations


def strong_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top pairs with |r| > 0.5."""
    return _profile(spark, data_dir).strong()


def missing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing share of every column that has missing values."""
    return _profile(spark, data_dir).missing()


def skewed_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric columns whose mean and median differ by more than half a std."""
    return _profile(spark, data_dir).skewed()


def quality_grade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completeness grade of the table."""
    return _profile(spark, data_dir).grade()


def recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordered data-quality findings."""
    return _profile(spark, data_dir).findings()


def profile_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row profile briefing."""
    return _profile(spark, data_dir).digest()


def histogram(spark: SparkSession, data_dir: str, column: str = "amount", bins: int = 20) -> DataFrame:
    """Equal-width histogram of one numeric column."""
    return pf.histogram(_transactions(spark, data_dir), column, bins)


def value_counts(spark: SparkSession, data_dir: str, column: str = "merchant_category") -> DataFrame:
    """Full frequency table of one categorical column."""
    return pf.value_counts(_transactions(spark, data_dir), column)


def store_profile(spark: SparkSession, df: DataFrame, source_id: str, filename: str, store: AnalysisStore) -> DataFrame:
    """Profile ``df`` and store it as one analysis with its parts; returns the per-column profile."""
    started = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
    prof = TableProfile(df)
    columns = prof.column_profile()
    analysis_id = str(uuid.uuid4())
    tag = [F.lit(analysis_id).alias("analysis_id"), F.lit(source_id).alias("upload_id")]
    grade = prof.grade().first().grade
    kinds = pf.kinds(prof.df)
    numeric = pf.numeric_columns(prof.df)
    parts = {
        "column_stats": columns.select(*tag, "*"),
        "top_values": prof.top_values().select(*tag, "*"),
        "correlations": prof.top_correlations.select(*tag, "*"),
        "findings": prof.findings().select(*tag, "*"),
    }
    if numeric:
        parts["histograms"] = prof.histograms().select(*tag, "*")
    completed = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
    head = spark.createDataFrame(
        [
            (
                analysis_id,
                source_id,
                filename,
                "complete",
                None,
                prof.counts["rows"],
                len(prof.df.columns),
                sum(k == "numeric" for _, _, k in kinds),
                sum(k == "categorical" for _, _, k in kinds),
                grade,
                started,
                completed,
            )
        ],
        "analysis_id string, upload_id string, filename string, status string, error string, rows long, columns int, "
        "numeric_columns int, categorical_columns int, grade string, started_at timestamp_ntz, completed_at timestamp_ntz",
    )
    parts["analyses"] = head.select(
        *[F.col(c) for c in head.columns if c not in ("started_at", "completed_at")],
        F.col("started_at").cast("timestamp"),
        F.col("completed_at").cast("timestamp"),
    )
    store.save_one(parts, source_id)
    return columns


def profile_transactions(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """Profile the whole transaction feed and store it as one analysis; returns the per-column profile."""
    return store_profile(spark, _transactions(spark, data_dir), "transactions", "transactions", AnalysisStore(spark, store_root))


def analyze_csv(spark: SparkSession, path: str, store_root: str | None = None) -> DataFrame:
    """Profile a CSV file of any size from storage and store the analysis; returns one row per column.

    An empty or unparseable file raises ``ValueError``.  Kinds and missing fields
    follow the rules for uploads, so a column of True and False is ``boolean``.
    """
    name = path.rstrip("/").rsplit("/", 1)[-1]
    columns = store_profile(spark, read_csv(spark, path), name, name, AnalysisStore(spark, store_root))
    kind = F.when(F.col("kind") == "other", "boolean").otherwise(F.col("kind")).alias("kind")
    return columns.select("column_name", "position", kind, "count", "missing", "unique", *pf.PROFILE_FIELDS)
