"""Tickets and flights stored so that joining them moves no rows.

Both tables are cut into equally many buckets by the flight and sorted in
them.  Spark then joins bucket with bucket, however often the tables are joined
and however large both are.

A join without a shuffle cannot be rebalanced while it runs, so flights with very
many tickets are cut into slices when they are stored.  Each slice lies in a
bucket of its own choice and finds a copy of its flight there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import fare_class_label
from ..session import join_path, new_run_dir
from ..sources.sink import stored
from .facts import dealt_by
from .warehouse import Warehouse

#: A flight with more different tickets than this is stored in several slices.
SLICE_ROWS = 1_000_000
#: Different tickets that a bucket holds on average in a large table.
BUCKET_ROWS = 4_000_000
KEYS = ["flightid", "slice"]


def _write(df: DataFrame, table: str, path: str, buckets: int) -> None:
    """Dealing the rows by the bucket keys first gives every bucket one file."""
    (df.repartition(buckets, *KEYS).write.bucketBy(buckets, *KEYS).sortBy(*KEYS)
     .option("path", path).saveAsTable(table))


def store_for_joins(tickets: DataFrame, flights: DataFrame, root: str, name: str,
                    slice_rows: int = SLICE_ROWS, bucket_rows: int = BUCKET_ROWS, count: int | None = None) -> None:
    """Store ``tickets`` (flightid, passid, totalpaid) and ``flights``, one row
    per flightid, under ``root`` as the catalog's tables ``<name>_tickets``
    and ``<name>_flights``, which must not exist.

    Equal tickets become one row with their number in ``tickets``.  Spark takes the
    buckets from the catalog; a reader that knows only the files gets the same
    rows, but shuffles them.  ``count`` is about how many tickets there are, for callers
    who know it; else they are counted."""
    ticket = ["flightid", "passid", "totalpaid"]
    dealt = dealt_by(tickets.select(*ticket), tickets.count() if count is None else count, *ticket)
    sales = stored(dealt.groupBy(*ticket).agg(F.count(F.lit(1)).alias("tickets")), "sales")
    slices = F.ceil(F.count(F.lit(1)) / slice_rows).cast("int")
    crowded = stored(sales.groupBy("flightid").agg(slices.alias("slices")).where("slices > 1"), "crowded-flights")
    buckets = max(tickets.sparkSession.sparkContext.defaultParallelism, -(-sales.count() // bucket_rows))
    count = F.coalesce("slices", F.lit(1))
    place = F.pmod(F.xxhash64("passid", "totalpaid"), count).cast("int")
    _write(sales.join(crowded, "flightid", "left").withColumn("slice", place).drop("slices"),
           f"{name}_tickets", join_path(root, "tickets"), buckets)
    copies = F.explode(F.sequence(F.lit(0), count - 1))
    _write(flights.join(crowded, "flightid", "left").withColumn("slice", copies).drop("slices"),
           f"{name}_flights", join_path(root, "flights"), buckets)


def joined_tickets(spark: SparkSession, name: str) -> DataFrame:
    """The tables of :func:`store_for_joins` joined, without tickets of other flights.

    Asking for a merge join keeps Spark from broadcasting the flights, which are
    in place already."""
    return spark.table(f"{name}_tickets").join(spark.table(f"{name}_flights").hint("merge"), KEYS).drop("slice")


def fare_classes_by_month(sales: DataFrame) -> DataFrame:
    """Tickets, payments and agent profit per month of flight and fare class.

    Each ticket is classed by what was paid for it against the fare of its
    flight.  Undated flights have the month NULL, and tickets without a payment or
    fare the class NULL; both are kept.  Amounts ignore unknown payments and are
    NULL where none is known."""
    paid = F.col("totalpaid") * F.col("tickets")
    profit = (F.col("totalpaid") - F.col("fare")) * F.col("tickets")
    return (sales.groupBy(F.trunc("flightdate", "month").alias("month"),
                          fare_class_label("totalpaid", "fare").alias("flight_class"))
            .agg(F.sum("tickets").alias("tickets"), F.sum(paid).cast(T.DecimalType(32, 2)).alias("total_paid"),
                 F.sum(profit).cast(T.DecimalType(32, 2)).alias("agent_profit")))


def fare_classes_by_month_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the cleaned tickets and flights of a folder and report on them."""
    root, wh = new_run_dir(spark, "bucketed"), Warehouse(spark, source_dir)
    name = root.rpartition("/")[2].replace("-", "_")
    store_for_joins(wh.tickets_2, wh.flights_2.select("flightid", "flightdate", "fare"), root, name,
                    count=wh.raw("tickets").count())
    return fare_classes_by_month(joined_tickets(spark, name))
