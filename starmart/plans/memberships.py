"""How many members each membership type has over time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .warehouse import Warehouse


def _month(date: Column | str) -> Column:
    """Months since year 0."""
    return F.year(date) * 12 + F.month(date) - 1


def membership_movements(membership_scd: DataFrame) -> DataFrame:
    """Members per type at the end of every month, and who joined or left since
    the month before.

    A record counts in the months whose last day it covers.  Records of one
    passenger and type that overlap or follow each other month by month make
    one period, so a renewal without a gap is no movement, and only the ends of
    periods are counted.  Members are the running sum of those movements.
    Months without any are included, from the first join date's to the last's."""
    records = membership_scd.select(
        F.regexp_replace("membershiptypeid", "_[0-9]+$", "").alias("membershiptypeid"), "membershipname", "passid",
        "joindate", "enddate")
    held = (records.where("passid is not null and joindate <= enddate")
            .groupBy("membershiptypeid", "passid", _month("joindate").alias("since"))
            .agg((_month(F.date_add(F.max("enddate"), 1)) - 1).alias("until")).where("since <= until"))
    # At most one row per month: bounded by the calendar.
    months = Window.partitionBy("membershiptypeid", "passid").orderBy("since")
    before = F.max("until").over(months.rowsBetween(Window.unboundedPreceding, -1))
    periods = (held.withColumn("opens", F.coalesce(F.col("since") > before + 1, F.lit(True)).cast("int"))
               .withColumn("period", F.sum("opens").over(months))
               .groupBy("membershiptypeid", "passid", "period")
               .agg(F.min("since").alias("since"), (F.max("until") + 1).alias("gone")))
    moves = (periods.select("membershiptypeid", F.inline(F.array(
        F.struct(F.col("since").alias("at"), F.lit(1).alias("came"), F.lit(0).alias("went")),
        F.struct(F.col("gone").alias("at"), F.lit(0).alias("came"), F.lit(1).alias("went")))))
        .groupBy(F.col("membershiptypeid").alias("moved_type"), "at").agg(F.sum("came").alias("came"), F.sum("went").alias("went")))
    joined = records.select(_month("joindate").alias("month"))
    first, last = joined.agg(F.min("month")).scalar(), joined.agg(F.max("month")).scalar()
    calendar = (records.groupBy("membershiptypeid").agg(F.min("membershipname").alias("membershipname"))
                .withColumn("month", F.explode(F.sequence(first, last))))
    counted = calendar.join(moves, (F.col("membershiptypeid") == F.col("moved_type")) & (F.col("month") == F.col("at")), "left")
    came, went = (F.coalesce(name, F.lit(0)) for name in ("came", "went"))
    so_far = Window.partitionBy("membershiptypeid").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return counted.select(
        "membershiptypeid", "membershipname",
        F.make_date(F.floor(F.col("month") / 12).cast("int"), F.col("month") % 12 + 1, F.lit(1)).alias("month"),
        F.sum(came - went).over(so_far).alias("members"), came.cast("bigint").alias("joined_members"),
        went.cast("bigint").alias("left_members"))


def membership_movements_run(spark: SparkSession, source_dir: str) -> DataFrame:
    return membership_movements(Warehouse(spark, source_dir).membership_scd)
