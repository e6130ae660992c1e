"""The agent-profit cube kept up to date from new ticket sales alone.

Each batch of tickets is reduced to sums per finest cell of the cube, which are
stored under the batch's id.  The cube is stored in one folder per flight year
and made from these sums, so a batch changes only the years it has tickets for,
and earlier tickets are never read again.

A batch that is merged again replaces its own sums, which leaves the cube as if
it had been merged once.  A merge that was stopped must be repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..plans.facts import ticket_rows
from ..plans.reports import profit_cube_from_sums, profit_sums, ticket_profit_rows
from ..plans.warehouse import Warehouse
from ..session import join_path, new_run_dir
from .upsert import PARTITION, apply_pending, read_partitions, replace_partitions

#: Batches of the run over a whole ticket table.
RUN_BATCHES = 3
SUMS = ("flight_year int, flight_type string, flight_class string, source_country string, "
        "destination_country string, tickets bigint, profit decimal(38,2)")
CUBE = ("flight_year int, flight_type string, flight_class string, source_country string, "
        "destination_country string, number_of_transactions bigint, average_agent_profit double")
YEAR_FOLDER = f"{PARTITION} string"


def _by_year(rows: DataFrame) -> DataFrame:
    return rows.withColumn(PARTITION, F.concat(F.lit("y"), F.coalesce(F.col("flight_year").cast("string"), F.lit("none"))))


def read_sums(spark: SparkSession, path: str) -> DataFrame:
    """The sums of all batches of the cube at ``path``."""
    return spark.read.schema(f"{SUMS}, batch string").parquet(join_path(path, "sums"))


def merge_ticket_batch(tickets: DataFrame, batch_id: str, flights: DataFrame, passengers_2: DataFrame, path: str) -> None:
    """Merge newly arrived tickets, identified by ``batch_id``, into the cube
    stored at ``path``.  ``flights`` is :func:`starmart.plans.facts.flight_context`.
    Tickets may be late or repeat earlier ones; each counts."""
    spark = flights.sparkSession
    sums = profit_sums(ticket_profit_rows(ticket_rows(tickets, flights, passengers_2)))
    sums.write.mode("overwrite").parquet(join_path(path, "sums", f"batch={batch_id}"))
    whole = _by_year(read_sums(spark, path))
    # One value per flight year of the batch.
    years = [row[0] for row in whole.where(F.col("batch") == batch_id).select(PARTITION).distinct().collect()]
    cube = join_path(path, "cube")
    apply_pending(spark, cube, spark.createDataFrame([], f"{CUBE}, {YEAR_FOLDER}").schema, PARTITION)
    if years:
        replace_partitions(spark, _by_year(profit_cube_from_sums(whole.where(F.col(PARTITION).isin(years)))), cube, PARTITION)


def read_profit_cube(spark: SparkSession, path: str) -> DataFrame:
    """The stored cube, most tickets first; without merged tickets it is empty."""
    schema = spark.createDataFrame([], f"{CUBE}, {YEAR_FOLDER}").schema
    return (read_partitions(spark, join_path(path, "cube"), schema).drop(PARTITION)
            .orderBy(F.col("number_of_transactions").desc_nulls_last()))


def merge_profit_cube_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the cube from the folder's tickets in several batches, each of
    which has tickets of all years."""
    path, wh = new_run_dir(spark, "profit-cube"), Warehouse(spark, source_dir)
    tickets = wh.raw("tickets")
    batch = F.pmod(F.xxhash64("flightid", "passid"), F.lit(RUN_BATCHES))
    for index in range(RUN_BATCHES):
        merge_ticket_batch(tickets.where(batch == index), f"part-{index}", wh.flight_context, wh.passengers_2, path)
    return read_profit_cube(spark, path)
