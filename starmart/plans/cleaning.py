"""Cleaning rules: each source table becomes ``<table>_2`` with the same columns.

No rule removes a row because a value is NULL, and no table is
deduplicated.  Tickets are checked against the *cleaned* flights, so removing
a flight removes its tickets.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import append_rows, delete_where, literal_table, semi_join
from ..sources.schemas import SOURCE_SCHEMAS

# Wake turbulence categories a clean aircraft type may carry.
WAKE_CATEGORIES = ["L", "M", "H"]
# Values of a clean airline's active flag.
ACTIVE_FLAGS = ["Y", "N"]
# The "no promotion" member that replaces a missing promotion: id, discount,
# start date and end date.
NO_PROMOTION_ID = "P6"
NO_PROMOTION = (NO_PROMOTION_ID, Decimal("0.00"), dt.date(2005, 1, 1), dt.date(2014, 12, 31))

# Cleaned table names in the order they are produced; tickets follow flights.
CLEANED_TABLES = {
    "airports": "airports_2",
    "airlines": "airlines_2",
    "routes": "routes_2",
    "aircrafts": "aircrafts_2",
    "flights": "flights_2",
    "passengers": "passengers_2",
    "tickets": "tickets_2",
    "airline_services": "airline_services_2",
    "provides": "provides_2",
    "promotion": "promotion_2",
    "membershiptype": "membershiptype_2",
    "membershipjoinrecords": "membershipjoinrecords_2",
}


def clean_airports(airports: DataFrame) -> DataFrame:
    """Drop airport rows with a negative id."""
    return delete_where(airports, F.col("airportid") < 0)


def clean_airlines(airlines: DataFrame) -> DataFrame:
    """Drop negative ids and active flags other than exactly Y or N (NULL stays)."""
    kept = delete_where(airlines, F.col("airlineid") < 0)
    return delete_where(kept, ~F.col("active").isin(ACTIVE_FLAGS))


def clean_routes(routes: DataFrame) -> DataFrame:
    """Drop routes with a negative id; negative distances stay."""
    return delete_where(routes, F.col("routeid") < 0)


def clean_aircrafts(aircrafts: DataFrame) -> DataFrame:
    """Drop wake categories other than exactly L, M or H (NULL stays)."""
    return delete_where(aircrafts, ~F.col("wakecategory").isin(WAKE_CATEGORIES))


def clean_flights(flights: DataFrame) -> DataFrame:
    """Drop flights with a negative fare."""
    return delete_where(flights, F.col("fare") < 0)


def clean_passengers(passengers: DataFrame) -> DataFrame:
    """Drop passengers with a negative age."""
    return delete_where(passengers, F.col("age") < 0)


def clean_tickets(tickets: DataFrame, flights_2: DataFrame) -> DataFrame:
    """Keep the tickets whose flight survives flight cleaning; repeats stay.

    Asked to hash the flights, of which there are far fewer, Spark does not sort the
    tickets, so a task's memory does not grow with them."""
    return semi_join(tickets, "flightid", flights_2.hint("shuffle_hash"), "flightid")


def clean_promotions(spark: SparkSession, promotion: DataFrame) -> DataFrame:
    """Append the no-promotion member, even if one already exists."""
    row = literal_table(spark, [NO_PROMOTION], SOURCE_SCHEMAS["promotion"])
    return append_rows(promotion, row)


def clean_join_records(records: DataFrame) -> DataFrame:
    """A missing promotion becomes the no-promotion member; nothing is removed."""
    return records.withColumn("promotion", F.coalesce(F.col("promotion"), F.lit(NO_PROMOTION_ID)))


def clean_all(spark: SparkSession, raw: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """All twelve cleaned tables keyed by cleaned name (``airports_2`` ...)."""
    flights_2 = clean_flights(raw["flights"])
    return {
        "airports_2": clean_airports(raw["airports"]),
        "airlines_2": clean_airlines(raw["airlines"]),
        "routes_2": clean_routes(raw["routes"]),
        "aircrafts_2": clean_aircrafts(raw["aircrafts"]),
        "flights_2": flights_2,
        "passengers_2": clean_passengers(raw["passengers"]),
        "tickets_2": clean_tickets(raw["tickets"], flights_2),
        "airline_services_2": raw["airline_services"],
        "provides_2": raw["provides"],
        "promotion_2": clean_promotions(spark, raw["promotion"]),
        "membershiptype_2": raw["membershiptype"],
        "membershipjoinrecords_2": clean_join_records(raw["membershipjoinrecords"]),
    }
