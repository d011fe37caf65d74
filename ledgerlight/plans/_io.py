"""Small helpers the jobs share: writing a result table and reading it back."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession

from ledgerlight.operators.encoding import build_dictionary
from ledgerlight.session import new_work_path, shared_dir
from ledgerlight.sources.tables import read_raw
from ledgerlight.sources.versions import current_or_new, fingerprint


def write_table(df: DataFrame, path: str, mode: str = "overwrite", partition_by: list[str] | None = None) -> None:
    w = df.write.mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def persist_result(spark: SparkSession, df: DataFrame, name: str, output: str | None = None) -> DataFrame:
    """Write a job's result table and return it read back from storage.

    Reading the written table back cuts the lineage, so consumers of the
    result never recompute the job.  Without ``output`` the table goes to a
    fresh folder below the shared checkpoint folder.
    """
    path = output or new_work_path(spark, name)
    write_table(df, path)
    return spark.read.parquet(path)


def saved_dictionary(spark: SparkSession, data_dir: str, table: str, columns: list[str]) -> DataFrame:
    """The saved dictionary of a table's columns, built and saved as the next version if their values have changed.

    Dictionaries lie below ``dictionaries/`` in the shared folder, one root per data folder and table.
    """
    rows = read_raw(spark, data_dir, table).select(*columns)
    key = hashlib.sha1(f"{os.path.abspath(data_dir)}|{table}|{columns}".encode()).hexdigest()[:16]
    root = f"{shared_dir(spark)}/ledgerlight/dictionaries/{table}-{key}"
    return spark.read.parquet(current_or_new(spark, root, fingerprint(rows), lambda folder: build_dictionary(rows, columns).write.parquet(folder)))
