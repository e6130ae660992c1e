"""Order documents for training so that sources follow weight schedules.

A source's weight moves over the training run from a start to an end value.
Its integral is the source's share of all words; its running integral is the
demand for the source's words up to each moment.  Inverting that demand turns
the place of a document in its source into a moment of the run, and sorting
all documents by moment gives the training order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from .store import stored

#: How often a document may be repeated at most.
MAX_PASSES = 3
#: Parts of each source that are summed on their own before running totals.
BUCKETS = 4096

WORD = r"[^\x20\x09-\x0D]++"


def word_count(text: Column) -> Column:
    """Words separated by ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def _row_key() -> Column:
    """Tells rows apart that share a doc_id or have none."""
    return F.xxhash64(F.col("doc_id").cast("long"), "source", "text")


def _numbered(rows: DataFrame) -> DataFrame:
    """Add ``nth``, which tells rows with the same row_key apart."""
    return rows.withColumn("nth", F.row_number().over(W.partitionBy("row_key").orderBy("row_key")))


def allot(sources: DataFrame, max_passes: int = MAX_PASSES) -> DataFrame:
    """Add ``target``, the words that each source gives to the mix.

    ``sources`` has one row per source with source_size, start_weight and
    end_weight.  The mix is as large as all sources together and is shared by
    mean weight.  No target exceeds ``max_passes`` times its source's size;
    what a capped source leaves is shared among the others by weight again.
    """
    weight, cap = F.col("start_weight") + F.col("end_weight"), F.col("source_size") * max_passes
    ranked = W.orderBy(cap / weight, F.col("source").asc_nulls_last())
    before = ranked.rowsBetween(W.unboundedPreceding, -1)
    onward = ranked.rowsBetween(0, W.unboundedFollowing)
    everything = W.partitionBy()
    # Words per unit of weight if all sources before this one are capped.  It
    # rises while sources are rightly capped and falls after, so the largest
    # value is the final one.
    level = ((F.sum("source_size").over(everything) - F.coalesce(F.sum(cap).over(before), F.lit(0)))
             / F.sum(weight).over(onward))
    return (sources.withColumn("level", level).withColumn("level", F.max("level").over(everything))
            .withColumn("target", F.least(cap.cast("double"), F.col("level") * weight)).drop("level"))


def moment(share: Column) -> Column:
    """When a source whose weight moves from start_weight to end_weight has
    given ``share`` of its words, from 0 to 1."""
    start, end = F.col("start_weight"), F.col("end_weight")
    total = share * (start + end)
    return F.when(total == 0, 0.0).otherwise(total / (start + F.sqrt(start * start + (end - start) * total)))


def plan_mix(docs: DataFrame, schedules: DataFrame, max_passes: int = MAX_PASSES) -> DataFrame:
    """Decide how often and when each document is trained on.

    ``docs`` has doc_id, source and text; ``schedules`` has source,
    start_weight and end_weight (each 0 or more, one of them positive) for
    every source, null among them.  Returns one row per document: doc_id,
    source, size (words), source_size, target, taken (words given to the mix,
    repeats counted), moments, an ascending array with an entry from 0 to 1 for
    each time the document is used, and row_key, by which
    ``in_training_order`` finds the row again.

    Whole passes over a source come first; the rest of its target is filled
    with documents in the order of a hash of their id, so reruns agree.
    Documents without words are used in every whole pass and take nothing.
    Rows that repeat a doc_id or have none are planned one by one.  No rows
    give no rows.
    """
    sizes = stored(docs.select(F.col("doc_id").cast("long"), "source", word_count(F.col("text")).alias("size"),
                               _row_key().alias("row_key"))
                   .withColumn("ticket", F.when(F.col("doc_id").isNull(), F.col("row_key"))
                               .otherwise(F.xxhash64("doc_id")))
                   .withColumn("bucket", F.pmod("ticket", F.lit(BUCKETS)).cast("int")), "sizes")
    buckets = sizes.groupBy("source", "bucket").agg(F.sum("size").alias("bucket_size"))
    totals = allot(buckets.groupBy("source").agg(F.sum("bucket_size").alias("source_size"))
                   .join(schedules.select(F.col("source").alias("named"), "start_weight", "end_weight"),
                         F.col("source").eqNullSafe(F.col("named"))).drop("named"), max_passes)
    earlier = W.partitionBy("source").orderBy("bucket").rowsBetween(W.unboundedPreceding, -1)
    begins = (buckets.withColumn("begin", F.coalesce(F.sum("bucket_size").over(earlier), F.lit(0)))
              .alias("b").join(totals.withColumnRenamed("source", "named"),
                               F.col("b.source").eqNullSafe(F.col("named")))
              .select(F.col("b.source").alias("of_source"), F.col("bucket").alias("of_bucket"), "begin",
                      "source_size", "target", "start_weight", "end_weight"))
    here = W.partitionBy("source", "bucket").orderBy("ticket", "doc_id", "size").rowsBetween(W.unboundedPreceding, 0)
    placed = (sizes.withColumn("within", F.sum("size").over(here))
              .join(begins, F.col("source").eqNullSafe(F.col("of_source")) & (F.col("bucket") == F.col("of_bucket")))
              .withColumn("middle", F.col("begin") + F.col("within") - F.col("size") / 2))
    passes = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    whole = F.floor(passes + 1e-9)
    used = (whole + (F.col("middle") < (passes - whole) * F.col("source_size")).cast("int")).cast("int")
    share = lambda nth: F.least(((nth - 1) * F.col("source_size") + F.col("middle")) / F.col("target"), F.lit(1.0))
    return (placed.withColumn("used", used)
            .select("doc_id", "source", "size", "source_size", "target", (F.col("used") * F.col("size")).alias("taken"),
                    F.when(F.col("used") > 0, F.transform(F.sequence(F.lit(1), F.greatest("used", F.lit(1))),
                                                          lambda nth: moment(share(nth))))
                    .otherwise(F.array().cast("array<double>")).alias("moments"), "row_key"))


def in_training_order(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """``docs`` range-sorted by the moments of ``plan``, repeats included,
    with the moment as last column ``position``, which replaces an input column of
    that name.  Each row gets the moments planned for one row of its doc_id,
    source and text."""
    times = _numbered(plan.select("row_key", "moments"))
    docs = docs.drop("position")
    # Kept together, the input's columns can have any names.
    rows = _numbered(docs.select(_row_key().alias("row_key"), F.struct("*").alias("row")))
    return (rows.join(times, ["row_key", "nth"]).select("row", F.explode("moments").alias("position"))
            .orderBy("position", "row.doc_id").select("row.*", "position"))


def cyclic_schedules(docs: DataFrame, cycle: list[tuple[float, float]]) -> DataFrame:
    """Schedules for the sources of ``docs`` in alphabetical order, null last,
    that repeat the (start, end) weights of ``cycle``."""
    place = (F.row_number().over(W.orderBy(F.col("source").asc_nulls_last())) - 1) % len(cycle)
    pick = lambda side: F.element_at(F.array(*[F.lit(float(pair[side])) for pair in cycle]), place + 1)
    return docs.select("source").distinct().select("source", pick(0).alias("start_weight"), pick(1).alias("end_weight"))
