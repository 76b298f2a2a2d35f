"""Ranks over a whole table without one task that sorts it all."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskframe.sources.storage import checkpoint


def global_rank(df: DataFrame, order: list[str], out: str = "rank") -> DataFrame:
    """Number all rows from 1 in the order of ``order``, ascending.

    Rows are dealt out by range, numbered inside each partition, and moved on by the rows of the
    partitions before it.
    """
    # Written once, so that both uses below see the same partitions.
    ranges = checkpoint(df.repartitionByRange(*order)).withColumn("__part", F.spark_partition_id())
    before = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)  # over one row per partition
    offsets = ranges.groupBy("__part").count().select("__part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("__before"))
    place = F.row_number().over(Window.partitionBy("__part").orderBy(*order))
    return ranges.withColumn(out, place).join(F.broadcast(offsets), "__part").withColumn(out, F.col(out) + F.col("__before")).drop("__part", "__before")
