"""Declared schemas and readers of the service's raw inputs.

Every reader applies the declared schema (no inference) and, where the feed
delivers rows at least once, keeps one row per key.  Copies of a key are
exact copies, so ``dropDuplicates`` on the key alone is enough; it shuffles on
the key hash, which spreads evenly whatever the skew of other columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from ledgerlight.functions.numeric import nan_to_null


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, StructType] = {
    "transactions": _schema(
        ("transaction_id", LongType()),
        ("customer_id", LongType()),
        ("amount", DoubleType()),
        ("hour_of_day", LongType()),
        ("day_of_week", LongType()),
        ("merchant_category", StringType()),
        ("country", StringType()),
        ("created_at", TimestampNTZType()),
        ("memo", StringType()),
    ),
    "fraud_reviews": _schema(
        ("review_id", LongType()),
        ("transaction_id", LongType()),
        ("reviewed_at", TimestampNTZType()),
        ("verdict", StringType()),
    ),
    "subscribers": _schema(
        ("customer_id", LongType()),
        ("age", LongType()),
        ("tenure_months", LongType()),
        ("monthly_usage_gb", DoubleType()),
        ("support_tickets", LongType()),
        ("plan_type", StringType()),
        ("churned", LongType()),
    ),
    "churn_requests": _schema(
        ("request_id", StringType()),
        ("received_at", TimestampNTZType()),
        ("customer_id", StringType()),
        ("age", LongType()),
        ("tenure_months", LongType()),
        ("monthly_usage_gb", DoubleType()),
        ("support_tickets", LongType()),
        ("plan_type", StringType()),
    ),
    "revenue_monthly": _schema(
        ("series_id", StringType()),
        ("year", LongType()),
        ("month", LongType()),
        ("revenue", DoubleType()),
        ("customers", LongType()),
        ("avg_revenue_per_customer", DoubleType()),
        ("reported_at", TimestampNTZType()),
    ),
    "rfm_records": _schema(
        ("customer_id", LongType()),
        ("recency", LongType()),
        ("frequency", LongType()),
        ("monetary", DoubleType()),
    ),
    "csv_uploads": _schema(
        ("upload_id", StringType()),
        ("filename", StringType()),
        ("uploaded_at", TimestampNTZType()),
        ("content", StringType()),
    ),
    "request_batches": _schema(
        ("batch_id", StringType()),
        ("endpoint", StringType()),
        ("received_at", TimestampNTZType()),
        ("payload", StringType()),
    ),
}

# Key whose copies are exact redeliveries of one row; None means whole-row copies.
KEYS: dict[str, list[str] | None] = {
    "transactions": ["transaction_id"],
    "fraud_reviews": ["review_id"],
    "subscribers": None,
    "churn_requests": ["request_id"],
    "revenue_monthly": None,
    "rfm_records": None,
    "csv_uploads": ["upload_id"],
    "request_batches": ["batch_id"],
}

#: Rows (about) that a task gets when a table is dealt by id.
TASK_ROWS = 500_000


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The table as stored, read with its declared schema; repeats kept."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def distinct_rows(df: DataFrame, name: str) -> DataFrame:
    """One row per key (or per whole row for tables whose copies are whole-row copies)."""
    keys = KEYS[name]
    return df.dropDuplicates(keys) if keys else df.dropDuplicates()


def read_distinct(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The table with redelivered copies removed."""
    return distinct_rows(read_raw(spark, data_dir, name), name)


def deal_by_id(table: DataFrame, id_col: str) -> DataFrame:
    """``table`` dealt by id to tasks of about ``TASK_ROWS`` rows, so removing copies and joining take no more memory as it grows.

    The rows are counted first, so ``table`` should be a stored one.
    """
    tasks = max(table.sparkSession.sparkContext.defaultParallelism, -(-table.count() // TASK_ROWS))
    return table.repartition(tasks, id_col)


def clean_transactions(raw: DataFrame) -> DataFrame:
    """One row per transaction_id with a NaN amount turned into null; nothing else changes."""
    return raw.dropDuplicates(["transaction_id"]).withColumn("amount", nan_to_null("amount"))


def clean_subscribers(raw: DataFrame) -> DataFrame:
    """One row per subscriber with a NaN usage turned into null; nothing else changes."""
    return raw.dropDuplicates().withColumn("monthly_usage_gb", nan_to_null("monthly_usage_gb"))


def write_transactions_by_month(clean: DataFrame, path: str) -> None:
    """Write clean transactions partitioned by month of ``created_at``.

    Partitions are replaced dynamically, so re-running over the same feed
    rewrites the same months instead of appending copies.
    """
    out = clean.withColumn("month", F.date_format("created_at", "yyyy-MM"))
    (
        out.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("month")
        .parquet(path)
    )


def read_transactions_by_month(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).drop("month").select(*[f.name for f in SCHEMAS["transactions"].fields])
