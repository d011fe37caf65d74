"""Upload jobs: parse and profile every uploaded CSV file and keep one current analysis per upload.

``analyze_uploads`` stores, per upload, the analysis head (status, shape,
grade, start and end times), per-column statistics, top values, top
correlations, findings and histograms of the first three numeric columns.
Parse errors are recorded as analyses with status ``error``.  Uploads that
already have an analysis are skipped, and large sets are stored in groups, so a
stopped run resumes after its last finished group; ``analysis_store_upsert``
re-analyses instead and the newer analysis replaces the earlier one.
"""

from __future__ import annotations

import datetime as _dt
import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlight.operators import uploads as up
from ledgerlight.session import shared_dir
from ledgerlight.sources.analysis_store import AnalysisStore, group_of, new_run_id
from ledgerlight.sources.csv_upload import parse_uploads
from ledgerlight.sources.tables import read_raw

#: Text (about) of the uploads that are analysed and stored together.
GROUP_BYTES = 64 << 30
RESULT_COLUMNS = ["upload_id", "filename", "status", "error", "rows", "columns", "numeric_columns", "categorical_columns", "grade"]


def _uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw(spark, data_dir, "csv_uploads")


def parsed_uploads(spark: SparkSession, data_dir: str, uploads: DataFrame | None = None) -> DataFrame:
    """Tokenised uploads, checkpointed once so the profile jobs do not parse twice."""
    return parse_uploads(uploads if uploads is not None else _uploads(spark, data_dir)).checkpoint(eager=True)


def upload_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Name, kind and missing count of every column of every parsed upload."""
    return up.column_types(parsed_uploads(spark, data_dir))


def read_csv_upload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every parsed upload as a typed long table (one row per field)."""
    parsed = parsed_uploads(spark, data_dir)
    cell = up.cells(parsed)
    return up.typed_cells(cell, up.column_types(parsed, cell))


def _numeric(parsed: DataFrame):
    cell = up.cells(parsed)
    types = up.column_types(parsed, cell).checkpoint(eager=True)
    return up.numeric_values(cell, types), types, cell


def upload_numeric_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric profile of every numeric column of every upload."""
    values, _, _ = _numeric(parsed_uploads(spark, data_dir))
    return up.numeric_profiles(values).drop("position")


def upload_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """20-bin histograms of each upload's first three numeric columns."""
    values, types, _ = _numeric(parsed_uploads(spark, data_dir))
    return up.histograms(values, types)


def upload_top_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five most frequent values of every categorical column of every upload."""
    parsed = parsed_uploads(spark, data_dir)
    cell = up.cells(parsed)
    return up.top_values(cell, up.column_types(parsed, cell)).select("upload_id", "column_name", "rank", "value", "count")


def upload_top_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten column pairs of every upload with the largest absolute correlation."""
    values, _, _ = _numeric(parsed_uploads(spark, data_dir))
    return up.correlations(values)


def upload_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordered data-quality findings of every upload."""
    parsed = parsed_uploads(spark, data_dir)
    values, types, _ = _numeric(parsed)
    values = values.checkpoint()
    return up.findings(types, up.files(parsed), up.numeric_profiles(values), up.correlations(values))


def default_store_root(spark: SparkSession, data_dir: str) -> str:
    key = hashlib.sha1(os.path.abspath(data_dir).encode()).hexdigest()[:16]
    return f"{shared_dir(spark)}/ledgerlight/analysis_store-{key}"


def _now() -> _dt.datetime:
    return _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)


def analyze(spark: SparkSession, uploads: DataFrame, store: AnalysisStore, resume: bool = True, group_bytes: int = GROUP_BYTES) -> None:
    """Analyse uploads into ``store``, group by group of about ``group_bytes`` of text; each finished group is kept if the run stops."""
    if resume:
        uploads = uploads.join(store.current().select("upload_id"), "upload_id", "left_anti")
    size = uploads.agg(F.sum(F.length("content").cast("long"))).first()[0]
    if size is None:
        return
    groups = store.groups(-(-size // group_bytes))
    for group in range(groups):
        own = uploads.where(group_of("upload_id", groups) == group)
        if groups == 1 or not own.isEmpty():
            store.save(_analyses(own), own.select("upload_id").distinct(), group, groups)


def _analyses(uploads: DataFrame) -> dict[str, DataFrame]:
    """The store's tables for these uploads."""
    run_id = new_run_id()
    started = _now()
    parsed = parse_uploads(uploads).checkpoint(eager=True)
    file_rows = up.files(parsed).checkpoint()
    cell = up.cells(parsed)
    types = up.column_types(parsed, cell).checkpoint(eager=True)
    values = up.numeric_values(cell, types).checkpoint(eager=True)
    profiles = up.numeric_profiles(values).checkpoint()
    top_corr = up.correlations(values).checkpoint()
    grades = up.grades(file_rows, types)
    aid = F.sha2(F.concat_ws("|", F.lit(run_id), F.col("upload_id")), 256).substr(1, 32).alias("analysis_id")
    stats = types.join(profiles.drop("column_name", "missing"), ["upload_id", "position"], "left")
    shape = ["upload_id", "filename", "status", "error", "rows", "columns", "numeric_columns", "categorical_columns", "grade"]
    times = [F.lit(t).cast("timestamp").alias(name) for t, name in ((started, "started_at"), (_now(), "completed_at"))]
    return {
        "analyses": file_rows.join(grades, "upload_id", "left").select(aid, *shape, *times),
        "column_stats": stats.select(aid, "*"),
        "top_values": up.top_values(cell, types).select(aid, "*"),
        "correlations": top_corr.select(aid, "*"),
        "findings": up.findings(types, file_rows, profiles, top_corr).select(aid, "*"),
        "histograms": up.histograms(values, types).select(aid, "*"),
    }


def analyze_uploads(spark: SparkSession, data_dir: str, store_root: str | None = None, resume: bool = True) -> DataFrame:
    """Profile every upload end to end into the analysis store; one row per distinct upload_id."""
    store = AnalysisStore(spark, store_root or default_store_root(spark, data_dir))
    uploads = _uploads(spark, data_dir)
    analyze(spark, uploads, store, resume)
    ids = uploads.select("upload_id").distinct()
    return store.current().join(ids, "upload_id", "left_semi").select(*RESULT_COLUMNS)


def analysis_store_upsert(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """Re-analyse every upload; each upload keeps exactly one current analysis."""
    store = AnalysisStore(spark, store_root or default_store_root(spark, data_dir))
    analyze(spark, _uploads(spark, data_dir), store, resume=False)
    return store.current().select("upload_id", "filename", "status", "rows", "columns", "grade")


def fetch_analysis(spark: SparkSession, data_dir: str, analysis_id: str | None = None, store_root: str | None = None) -> DataFrame:
    """The stored analysis with ``analysis_id`` (by default that of the first upload id), one row or none."""
    store = AnalysisStore(spark, store_root or default_store_root(spark, data_dir))
    analyze(spark, _uploads(spark, data_dir), store, resume=True)
    if analysis_id is None:
        first = store.current().orderBy("upload_id").select("analysis_id").limit(1).collect()
        analysis_id = first[0].analysis_id if first else ""
    cols = ["analysis_id", "upload_id", "filename", "status", "rows", "columns", "grade", "started_at", "completed_at"]
    return store.fetch(analysis_id).select(*cols)
