"""Ticket sales over all passengers and over the whole history of every route."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import date_from_key
from ..operators import Measure, aggregate_grouping_sets, cube_sets, grouping_flag, label, ratio
from ..operators.ranking import rank_over_all
from ..sources.sink import stored
from .facts import dealt_by, join_passengers
from .reports import ALL_AIRLINES, ANY_COUNTRY
from .warehouse import Warehouse

TOTAL = T.DecimalType(32, 2)
#: Rows of a route that a moving average covers.
MOVING_ROWS = 3
ANY_YEAR = "Any Year"


def spend_rank(fact_l0: DataFrame) -> DataFrame:
    """Passengers ranked by the money they spent on tickets, most first.

    One row per passenger of the detail fact: tickets, total_paid (NULL when
    no payment is known; such passengers share the last rank) and spend_rank."""
    totals = fact_l0.groupBy("passid").agg(F.sum("total_passengers").cast("bigint").alias("tickets"),
                                           F.sum("total_paid_ticket").cast(TOTAL).alias("total_paid"))
    return rank_over_all(stored(totals, "passenger-totals"), "total_paid", "spend_rank")


def daily_route_sales(tickets: DataFrame, flights: DataFrame, passengers_2: DataFrame) -> DataFrame:
    """Tickets and payments per route and flight date, from tickets of known
    passengers.  ``flights`` is :func:`.facts.flight_context`; undated flights
    are left out.  Tickets are summed per flight before they meet it.

    The guest account's tickets are on nearly as many flights, so they are dealt
    out before they are summed; a crowded flight is spread over its passengers."""
    sold = join_passengers(tickets.select("flightid", "passid", "totalpaid"), passengers_2)
    per_flight = (dealt_by(sold, tickets.count(), "flightid", "passid").groupBy("flightid")
                  .agg(F.count(F.lit(1)).alias("tickets"), F.sum("totalpaid").alias("paid")))
    dated = flights.where("flightdate is not null").select("flightid", "routeid", F.col("flightdate").alias("dateid"))
    return per_flight.join(dated, "flightid").groupBy("routeid", "dateid").agg(
        F.sum("tickets").cast("bigint").alias("tickets"), F.sum("paid").cast(TOTAL).alias("total_paid"))


def route_sales_trend(daily: DataFrame) -> DataFrame:
    """Running total and moving average of each route's daily sales.

    Days without sales are skipped, not zero.  Both leave out unknown payments
    and are NULL while none is known.  A window holds one route's days, so it
    is bounded by the calendar, not by the tickets."""
    days = Window.partitionBy("routeid").orderBy("dateid")
    so_far, recent = days.rowsBetween(Window.unboundedPreceding, 0), days.rowsBetween(1 - MOVING_ROWS, 0)
    return daily.select(
        "*", F.sum("total_paid").over(so_far).cast(T.DecimalType(38, 2)).alias("cumulative_paid"),
        ratio(F.sum("total_paid").over(recent), F.count("total_paid").over(recent)).alias("moving_avg_paid"))


def passenger_reach_cube(fact_l0: DataFrame) -> DataFrame:
    """How many different passengers flew, for every combination of flight
    year, airline, departure and arrival country and all their totals.

    Passengers of a total are not the sum of those of its parts, so each cell
    keeps a sketch of its passengers, and totals merge the sketches of their
    parts.  The estimate is off by about 1% (one standard error).  ``rolled_up``
    adds 8 for the year, 4 for the airline, 2 for the departure and 1 for the
    arrival country where they are totalled."""
    dims = ["flight_year", "airlineid", "source_country", "dest_country"]
    rows = fact_l0.withColumn("flight_year", F.year("dateid"))
    cube = aggregate_grouping_sets(rows, cube_sets([], dims), [
        Measure("tickets", "sum", "total_passengers"), Measure("sketch", "distinct", "passid")])
    rolled_up = sum(F.col(grouping_flag(name)) * weight for name, weight in zip(dims, (8, 4, 2, 1)))
    return cube.select(
        label("flight_year", ANY_YEAR).alias("flight_year"), label("airlineid", ALL_AIRLINES).alias("airlineid"),
        label("source_country", ANY_COUNTRY).alias("source_country"),
        label("dest_country", ANY_COUNTRY).alias("dest_country"), rolled_up.cast("int").alias("rolled_up"),
        F.col("tickets").cast("bigint").alias("tickets"), F.hll_sketch_estimate("sketch").alias("passengers"))


def passenger_retention(fact_l0: DataFrame) -> DataFrame:
    """How many of the passengers who first flew in one year flew again in each
    later one, and what they paid.

    One row per first year and flight year in which any of them flew:
    passengers, returning_share (of all who first flew in that year), tickets and
    total_paid.  Undated flights are left out.  Tickets are summed per passenger
    and year first, so a window holds one passenger's years."""
    yearly = fact_l0.where("dateid is not null").groupBy("passid", F.year("dateid").alias("flight_year")).agg(
        F.sum("total_passengers").alias("tickets"), F.sum("total_paid_ticket").alias("paid"))
    first = F.min("flight_year").over(Window.partitionBy("passid"))
    cells = yearly.withColumn("first_year", first).groupBy("first_year", "flight_year").agg(
        F.count(F.lit(1)).alias("passengers"), F.sum("tickets").cast("bigint").alias("tickets"),
        F.sum("paid").cast(TOTAL).alias("total_paid"))
    # The first year has all passengers of its row group, the largest number there.
    share = ratio(F.col("passengers"), F.max("passengers").over(Window.partitionBy("first_year")))
    return cells.select("first_year", "flight_year", "passengers", share.alias("returning_share"), "tickets",
                        "total_paid").orderBy("first_year", "flight_year")


def sales_by_weekday(fact_l2: DataFrame) -> DataFrame:
    """Ticket sales per day of the week (1 is Monday) and year of the flight.

    ``days`` counts the dates with sales, which makes years and weekdays
    comparable: tickets_per_day.  Undated flights are left out.  The fact is summed
    per date key before any key is read as a date."""
    daily = fact_l2.where("dateid is not null").groupBy("dateid").agg(
        F.sum("total_passengers").alias("tickets"), F.sum("total_paid_ticket").alias("paid"))
    date = date_from_key("dateid")
    return (daily.groupBy(F.year(date).alias("flight_year"), (F.weekday(date) + 1).alias("weekday"))
            .agg(F.count(F.lit(1)).alias("days"), F.sum("tickets").cast("bigint").alias("tickets"),
                 F.sum("paid").cast(TOTAL).alias("total_paid"))
            .withColumn("tickets_per_day", ratio("tickets", "days")).orderBy("flight_year", "weekday"))


# --- queries over a source folder --------------------------------------------

def passenger_spend_rank_run(spark: SparkSession, source_dir: str) -> DataFrame:
    return spend_rank(Warehouse(spark, source_dir).transaction_fact_l0)


def route_sales_trend_run(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = Warehouse(spark, source_dir)
    return route_sales_trend(daily_route_sales(wh.fact_tickets(), wh.flight_context, wh.passengers_2))


def passenger_reach_cube_run(spark: SparkSession, source_dir: str) -> DataFrame:
    return passenger_reach_cube(Warehouse(spark, source_dir).transaction_fact_l0)


def passenger_retention_run(spark: SparkSession, source_dir: str) -> DataFrame:
    return passenger_retention(Warehouse(spark, source_dir).transaction_fact_l0)


def sales_by_weekday_run(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales_by_weekday(Warehouse(spark, source_dir).transaction_fact_l2)
