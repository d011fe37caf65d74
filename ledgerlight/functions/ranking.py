"""Global ranks over tables of any size.

``row_number()`` over an unpartitioned window moves every row into one task.
:func:`global_row_number` instead range-sorts the table across partitions,
counts the rows of each sorted partition (one small row per partition reaches
the driver) and adds each partition's offset to the row's position inside its
partition.  The sorted table is checkpointed to the shared folder once, so
the offsets and the positions come from the same materialised order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def global_row_number(df: DataFrame, order: list[Column], name: str = "rank") -> DataFrame:
    """Add a 1-based position ``name`` following ``order`` (which must be a total order)."""
    spark = df.sparkSession
    staged = (
        df.orderBy(*order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    parts = staged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_m0")).collect()
    offsets, running = [], 0
    for r in sorted(parts, key=lambda r: r["_pid"]):
        offsets.append((r["_pid"], running, r["_m0"]))
        running += r["_n"]
    if not offsets:
        return df.withColumn(name, F.lit(None).cast("int")).where(F.lit(False))
    table = spark.createDataFrame(offsets, "_pid int, _off long, _m0 long")
    ranked = staged.join(F.broadcast(table), "_pid")
    pos = F.col("_off") + F.col("_mid") - F.col("_m0") + 1
    return ranked.withColumn(name, pos.cast("int")).drop("_pid", "_mid", "_off", "_m0")
