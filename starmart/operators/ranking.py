"""Ranks over all rows of a table of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..sources.sink import stored


def rank_over_all(df: DataFrame, measure: str, rank_name: str = "rank") -> DataFrame:
    """Add the rank of each row by ``measure``, largest first and NULL last;
    ties share a rank and leave a gap after it.

    A window without a partition would sort all rows in one task.  Here rows
    are counted per value, so that ties are one row however many there are;
    the values are dealt to tasks by range, and each range starts where the
    ranges before it end.  The ranges are stored before they are counted:
    dealt again, they could differ.  ``df`` is read twice.
    """
    high_first = F.col(measure).desc_nulls_last()
    ranges = stored(df.groupBy(measure).agg(F.count(F.lit(1)).alias("__ties")).repartitionByRange(high_first)
                    .withColumn("__range", F.spark_partition_id()), "rank-ranges")
    # One row per range, which are as many as there are shuffle partitions.
    before = Window.orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranges.groupBy("__range").agg(F.sum("__ties").alias("__rows")).select(
        "__range", F.coalesce(F.sum("__rows").over(before), F.lit(0)).alias("__start"))
    above = Window.partitionBy("__range").orderBy(high_first).rowsBetween(Window.unboundedPreceding, -1)
    ranks = ranges.join(starts, "__range").select(
        F.col(measure).alias("__value"),
        (F.col("__start") + F.coalesce(F.sum("__ties").over(above), F.lit(0)) + 1).alias(rank_name))
    return df.join(ranks, F.col(measure).eqNullSafe(F.col("__value"))).drop("__value")
