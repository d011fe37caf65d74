"""Ordinal dictionaries: each distinct string gets its 0-based rank in code-point order.

Null is taken as the string ``'nan'`` before encoding, so it gets a code like
any other value.  Dictionaries are tables in the shared folder, of any size:
Spark ranks the values, and broadcasts a dictionary only where its files are small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlight.functions.ranking import global_row_number
from ledgerlight.session import new_work_path

NULL_TOKEN = "nan"


def build_dictionary(df: DataFrame, columns: list[str], null_token: str = NULL_TOKEN) -> DataFrame:
    """``column_name``, ``value`` and ``code`` of the distinct strings of ``columns``, from one pass over ``df``."""
    spark = df.sparkSession
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.coalesce(F.col(c).cast("string"), F.lit(null_token)).alias("value")) for c in columns]))
    values = df.select(pairs.alias("_pair")).select("_pair.*").distinct()
    placed = global_row_number(values, [F.col("column_name"), F.col("value")], "_place")
    first = placed.groupBy("column_name").agg(F.min("_place").alias("_first"))  # one row per column
    coded = placed.join(F.broadcast(first), "column_name").select("column_name", "value", (F.col("_place") - F.col("_first")).cast("long").alias("code"))
    path = new_work_path(spark, "dictionary")
    coded.write.parquet(path)
    return spark.read.parquet(path)


def encode(df: DataFrame, column: str, dictionary: DataFrame, out: str, unseen: int | None = 1, null_token: str = NULL_TOKEN) -> DataFrame:
    """Add the dictionary code of ``column`` as ``out``; unseen strings get ``unseen``."""
    own = dictionary.where(F.col("column_name") == column).select(F.col("value").alias("_dict_value"), F.col("code").alias("_dict_code"))
    key = F.coalesce(F.col(column).cast("string"), F.lit(null_token))
    joined = df.withColumn("_dict_key", key).join(own, F.col("_dict_key") == F.col("_dict_value"), "left")
    code = F.col("_dict_code") if unseen is None else F.coalesce(F.col("_dict_code"), F.lit(unseen).cast("long"))
    return joined.withColumn(out, code).drop("_dict_key", "_dict_value", "_dict_code")
