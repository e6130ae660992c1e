"""Merging new join records into the stored versioned membership dimension.

The stored dimension is partitioned by the record's base membership type and
join month, and keeps, per row, the id of the batch that brought it.  Versions
are numbered within a type by join date (oldest first, NULL last), so a join
date that is new to its type moves only the versions from that date on.  A
merge rewrites the months from there, and otherwise just the months that its
records fall in.  The numbers come from the distinct join dates of the stored
rows, which is one column of the table.  A merge that was stopped while it
replaced folders is finished before the next one starts.

Idempotence: a type that already holds rows of the batch being merged has seen
it, so a batch merged again adds nothing to that type.  After all batches the
stored table equals a full rebuild.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..plans.cleaning import clean_join_records
from ..plans.dimensions import CURRENT_YEAR, membership_records, membership_versions
from .upsert import PARTITION, apply_pending, date_partition, read_partitions, replace_partitions

BASE_TYPE = "base_type"
BATCH = "merge_batch"
SCD_COLUMNS = ["membershiptypeid", "membershipname", "passid", "joindate", "enddate",
               "promotion", "fee", "current_flag"]


def _stored_form(records: DataFrame, batch_id: str, grain: str) -> DataFrame:
    """Version-free rows as stored: base type, record values, fee, flag, the
    batch they came with and their partition."""
    return records.select(
        F.col("membershiptypeid").alias(BASE_TYPE), "membershipname", "passid", "joindate",
        "enddate", "promotion", F.col("fee").cast(T.DecimalType(18, 4)).alias("fee"),
        F.when(F.year("enddate") == CURRENT_YEAR, F.lit("Y")).otherwise(F.lit("N"))
        .alias("current_flag"), F.lit(batch_id).alias(BATCH),
        F.concat_ws("-", "membershiptypeid", date_partition("joindate", grain)).alias(PARTITION))


def _numbered(rows: DataFrame, dates: DataFrame) -> DataFrame:
    """Give each row its versioned key; ``dates`` has all join dates of its type."""
    versions = membership_versions(dates.select(
        F.col(BASE_TYPE).alias("membershiptypeid"), "joindate")).select(
        F.col("membershiptypeid").alias("v_type"), F.col("joindate").alias("v_date"), "version")
    keyed = rows.join(versions, (F.col(BASE_TYPE) == F.col("v_type")) &
                      F.col("joindate").eqNullSafe(F.col("v_date")))
    return keyed.select(
        F.concat(F.col(BASE_TYPE), F.lit("_"), F.col("version").cast("string"))
        .alias("membershiptypeid"),
        "membershipname", "passid", "joindate", "enddate", "promotion", "fee", "current_flag",
        BATCH, BASE_TYPE, PARTITION)


def _partitions_to_rewrite(stored_dates: DataFrame, new_dates: DataFrame) -> list[str]:
    """Partitions that get rows or whose versions move: those of the new rows,
    and for each type all from its first join date that was not stored yet.
    Bounded by the types and the calendar."""
    known = stored_dates.select(F.col(BASE_TYPE).alias("k_type"), F.col("joindate").alias("k_date"))
    first = (new_dates.join(known, (F.col(BASE_TYPE) == F.col("k_type")) &
                            F.col("joindate").eqNullSafe(F.col("k_date")), "left_anti")
             .groupBy(F.col(BASE_TYPE).alias("f_type")).agg(F.min(PARTITION).alias("first_moved")))
    moved = stored_dates.join(first, (F.col(BASE_TYPE) == F.col("f_type")) &
                              (F.col(PARTITION) >= F.col("first_moved")))
    return [r[0] for r in new_dates.select(PARTITION).union(moved.select(PARTITION)).distinct().collect()]


def merge_membership_batch(spark: SparkSession, batch: DataFrame, batch_id: str,
                           membershiptype: DataFrame, promotion_2: DataFrame,
                           path: str, grain: str = "month") -> None:
    """Merge raw join records ``batch`` (identified by ``batch_id``) into the
    dimension stored at ``path``.  All merges into a table use one ``grain``."""
    new = _stored_form(membership_records(clean_join_records(batch), membershiptype, promotion_2),
                       batch_id, grain).persist()
    try:
        schema = _numbered(new, new).schema
        apply_pending(spark, path, schema, PARTITION)
        stored = read_partitions(spark, path, schema)
        # Types already holding this batch; bounded by the membership types.
        seen = [r[0] for r in stored.where(F.col(BATCH) == batch_id).select(BASE_TYPE).distinct().collect()]
        added = new.where(~F.col(BASE_TYPE).isin(seen)) if seen else new
        stored_dates, new_dates = (rows.select(BASE_TYPE, "joindate", PARTITION).distinct()
                                   for rows in (stored, added))
        touched = _partitions_to_rewrite(stored_dates, new_dates)
        if touched:
            old = stored.where(F.col(PARTITION).isin(touched)).select(*new.columns)
            replace_partitions(spark, _numbered(old.unionByName(added), stored_dates.union(new_dates)),
                               path, PARTITION)
    finally:
        new.unpersist()


def read_membership_scd(spark: SparkSession, path: str) -> DataFrame:
    """The stored dimension with its published columns."""
    return spark.read.parquet(path).select(*SCD_COLUMNS)


def backfill_membership_scd(spark: SparkSession, records: DataFrame, membershiptype: DataFrame,
                            promotion_2: DataFrame, path: str, batches: int,
                            run_id: str = "backfill", grain: str = "year") -> DataFrame:
    """Merge a large history of join records in ``batches`` hash-split
    batches, one after the other, and return the stored dimension.  Each
    batch mixes old and new join dates, so later batches renumber versions
    stored by earlier ones; folders by year keep their number small."""
    split = F.pmod(F.xxhash64(*records.columns), F.lit(batches))
    for index in range(batches):
        merge_membership_batch(spark, records.where(split == index), f"{run_id}-{index}",
                               membershiptype, promotion_2, path, grain)
    rows = _stored_form(membership_records(clean_join_records(records), membershiptype, promotion_2),
                        run_id, grain)
    return read_partitions(spark, path, _numbered(rows, rows).schema).select(*SCD_COLUMNS)
