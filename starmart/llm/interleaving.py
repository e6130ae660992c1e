"""Deal documents to shards that all hold the same mixture of sources.

Each source is shuffled by a seed and its documents are ranked.  The rank as a
fraction of the source's size says where in the whole order a document stands,
so that sources are interleaved in proportion at every point of it.  The order
is then cut into shards of equal size.

Ranks over all rows are computed in parts: rows are counted in buckets of
nearly equal size, and each bucket begins where those before it end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from .store import stored

#: Buckets that a source, and the whole order, are ranked in.
BUCKETS = 4096


def _bucket_begins(rows: DataFrame, group: list[str]) -> DataFrame:
    """(group, bucket, begin, group_rows): the rows in earlier buckets of the
    group, and in all of them."""
    counts = rows.groupBy(*group, "bucket").agg(F.count("*").alias("n"))
    everything = W.partitionBy(*group)
    return counts.select(*group, "bucket", (F.sum("n").over(everything.orderBy("bucket")) - F.col("n")).alias("begin"),
                         F.sum("n").over(everything).alias("group_rows"))


def interleave(docs: DataFrame, shards: int, source: str = "source", key: tuple[str, ...] = ("doc_id",),
               seed: int = 42) -> DataFrame:
    """Add ``shard``, from 0 to ``shards`` - 1, and ``slot``, the place in the
    shard, to every row of ``docs``.

    Shards differ by at most one row, and so do their shares of each source,
    give or take one.  ``key`` names the columns that tell rows apart; rows
    that agree in all of them must be interchangeable.  A null source is a source
    of its own; null keys are values like any other.  Columns of ``docs``
    that are called shard or slot are replaced.  No rows give no rows.
    """
    row = F.struct(*[F.col(name) for name in docs.columns if name not in ("shard", "slot")])
    rows = docs.select(row.alias("row"), F.col(source).isNull().alias("unnamed"),
                       F.coalesce(F.col(source).cast("string"), F.lit("")).alias("of_source"),
                       F.xxhash64(F.lit(seed), *key).alias("ticket"), F.struct(*key).alias("tie"))
    rows = rows.withColumn("bucket", F.shiftrightunsigned("ticket", 64 - BUCKETS.bit_length() + 1).cast("int"))
    group = ["unnamed", "of_source"]
    in_source = W.partitionBy(*group, "bucket").orderBy("ticket", "tie")
    rank = F.col("begin") + F.row_number().over(in_source)
    ranked = stored(
        rows.join(_bucket_begins(rows, group), [*group, "bucket"])
        .withColumn("fraction", (rank - 0.5) / F.col("group_rows"))
        .select("row", *group, "ticket", "tie", "fraction", F.floor(F.col("fraction") * BUCKETS).cast("int").alias("bucket")),
        "ranked-documents")
    begins = _bucket_begins(ranked, [])
    place = F.col("begin") + F.row_number().over(
        W.partitionBy("bucket").orderBy("fraction", *group, "ticket", "tie")) - 1
    placed = ranked.join(begins, "bucket").select("row", "group_rows", place.alias("place"))
    shard = F.floor(F.col("place") * shards / F.col("group_rows"))
    return placed.select("row.*", shard.cast("int").alias("shard"), (F.col("place") - _first(shard, shards)).alias("slot"))


def _first(shard: Column, shards: int) -> Column:
    """The place of a shard's first row."""
    return F.ceil(shard * F.col("group_rows") / shards)
