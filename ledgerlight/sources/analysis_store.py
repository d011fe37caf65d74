"""The analysis store: saved profiles, kept as Parquet tables below one root folder.

Each source (an upload, a file or a table) has at most one analysis, in these
sub-tables, which all carry ``analysis_id`` and ``upload_id``:

* ``analyses``       one row per analysis: source id, filename, status, error,
                      shape, grade, start and end times
* ``column_stats``   per-column statistics
* ``top_values``     most frequent values per categorical column
* ``correlations``   top correlated pairs
* ``findings``       ordered data-quality findings
* ``histograms``     histograms of the first three numeric columns

Sources are dealt into groups by a hash of their id, and a group's analyses lie in one
folder.  Saving writes a group's new analyses, and those of its other
sources, to a new folder and then publishes a version (see
:mod:`ledgerlight.sources.versions`) that names it.  So a run that stops keeps the groups that it
has finished, a replaced analysis is gone for readers, and they never see half a group.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlight.session import shared_dir
from ledgerlight.sources.versions import Versions

TABLES = ["analyses", "column_stats", "top_values", "correlations", "findings", "histograms"]

ANALYSES_SCHEMA = (
    "analysis_id string, upload_id string, filename string, status string, error string, rows long, columns int, "
    "numeric_columns int, categorical_columns int, grade string, started_at timestamp, completed_at timestamp"
)


def new_run_id() -> str:
    """Sortable run id: UTC time then a random suffix."""
    return _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]


def group_of(source: str | Column, groups: int) -> Column:
    """The group of a source id; with twice as many groups each one splits in two."""
    return F.pmod(F.xxhash64(source), F.lit(groups))


class AnalysisStore:
    """Analyses below ``root``, one per source."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (root or f"{shared_dir(spark)}/ledgerlight/analysis_store").rstrip("/")
        self.versions = Versions(spark, self.root)

    def groups(self, wanted: int = 1) -> int:
        """Groups that a run should deal its sources into: at least ``wanted`` and as many as the store has."""
        groups = len(self.versions.latest()[1].get("folders", [None]))
        while groups < wanted:
            groups *= 2
        return groups

    def save(self, tables: dict[str, DataFrame], sources: DataFrame, group: int, groups: int) -> None:
        """Replace the analyses of ``sources`` (``upload_id``), which all belong to one group of ``groups``."""
        if unknown := set(tables) - set(TABLES):
            raise ValueError(f"unknown store tables {sorted(unknown)}")
        number, contents = self.versions.latest()
        folders, held = contents.get("folders", [None]), contents.get("tables", {})
        folders = folders * (groups // len(folders))
        folder = f"data/{new_run_id()}"
        names = set(tables) | set(held.get(folders[group], []))
        for name in names:
            rows = tables.get(name)
            if name in held.get(folders[group], []):
                saved = self.spark.read.parquet(f"{self.root}/{folders[group]}/{name}").drop("folder")
                others = saved.where(group_of("upload_id", groups) == group).join(sources, "upload_id", "left_anti")
                rows = others if rows is None else rows.unionByName(others)
            rows.withColumn("folder", F.lit(folder)).write.parquet(f"{self.root}/{folder}/{name}")
        folders[group] = folder
        self.versions.commit(number, {"folders": folders, "tables": {f: t for f, t in held.items() if f in folders} | {folder: sorted(names)}})

    def save_one(self, tables: dict[str, DataFrame], source: str) -> None:
        """Replace the analysis of one source."""
        sources, groups = self.spark.createDataFrame([(source,)], "upload_id string"), self.groups()
        self.save(tables, sources, sources.select(group_of("upload_id", groups)).first()[0], groups)

    def read(self, table: str) -> DataFrame:
        """One table of all current analyses."""
        contents = self.versions.latest()[1]
        paths = [f"{self.root}/{folder}/{table}" for folder, tables in contents.get("tables", {}).items() if table in tables]
        if paths:
            folders = contents["folders"]
            # A folder from before its group split also holds sources that have moved on to another folder.
            own = F.element_at(F.array(*map(F.lit, folders)), (group_of("upload_id", len(folders)) + 1).cast("int"))
            return self.spark.read.parquet(*paths).where(F.col("folder") == own).drop("folder")
        if table == "analyses":
            return self.spark.createDataFrame([], ANALYSES_SCHEMA)
        raise FileNotFoundError(f"{self.root}: no {table} yet")

    def current(self) -> DataFrame:
        """One row per source: its analysis."""
        return self.read("analyses")

    def fetch(self, analysis_id: str) -> DataFrame:
        """The stored analysis with this id: one row, or none for an unknown or replaced one."""
        return self.current().where(F.col("analysis_id") == F.lit(analysis_id))
