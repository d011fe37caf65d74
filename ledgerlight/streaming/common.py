"""Shared pieces of the streaming jobs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from ledgerlight.sources.tables import SCHEMAS, table_path

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
DEFAULT_PROVIDER = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB unless the session already chose a provider.

    Deduplication state holds every key ever seen; RocksDB keeps it on local
    disk with changelog checkpoints instead of executor heap.
    """
    key = "spark.sql.streaming.stateStore.providerClass"
    if spark.conf.get(key, DEFAULT_PROVIDER) == DEFAULT_PROVIDER:
        spark.conf.set(key, ROCKSDB)


def read_stream(spark: SparkSession, source: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream a table's files in arrival (file) order with its declared schema.

    ``source`` is a data folder holding ``<name>.parquet`` or a folder of
    Parquet files that arrive over time.
    """
    path = source if source.endswith("/") else table_path(source, name)
    r = spark.readStream.schema(SCHEMAS[name]).option("latestFirst", "false")
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        # A table stored as one file: stream its folder, restricted to that file name.
        return r.option("pathGlobFilter", p.getName()).parquet(p.getParent().toString())
    return r.parquet(path)


def run_batches(stream: DataFrame, write_batch: Callable[[DataFrame, int], None], checkpoint: str) -> StreamingQuery:
    """Hand everything available to ``write_batch``, one micro-batch at a time, and stop; failures are raised.

    Progress and state live in ``checkpoint``.  A batch that was not finished comes
    again with the same number and rows, so it should write to a place named by its number.
    """
    query = stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception():
        raise query.exception()
    return query


def read_output(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The rows that a stream has written to ``path`` so far; none before its first batch."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    if not place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(place):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path).select(StructType.fromDDL(schema).names)
