"""Runnable queries of the airline warehouse.

Each function takes a session and the folder holding the twelve source
tables (``<folder>/<table>.parquet``) and returns the query's result as a
lazy DataFrame over the whole tables.  Cleaned tables, dimensions and facts
are built on the way; nothing is stored.  Jobs that publish tables live in
:mod:`starmart.plans.jobs`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..functions import age_category, fare_class, flight_type
from ..operators import quality
from . import dimensions, facts, reports
from .cleaning import WAKE_CATEGORIES
from .warehouse import Warehouse

# Placeholder country of an airline with no known country.
UNKNOWN_COUNTRY = "Unknown"
# Airport name whose rows are shown for manual inspection.
SUSPECT_AIRPORT_NAME = "Goroka"
# Columns of the two duplicate-airport checks.
AIRPORT_PLACE_COLUMNS = ["name", "longitude", "latitude", "city", "country"]
AIRLINE_CODE_COLUMNS = ["iatacode", "icao", "callsign"]
AIRPORT_CODE_COLUMNS = ["iata_faacode", "icao"]


def _wh(spark: SparkSession, source_dir: str) -> Warehouse:
    return Warehouse(spark, source_dir)


# --- audits of the raw tables ----------------------------------------------

def audit_wake_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aircraft types whose wake category is known and not exactly L, M or H."""
    aircrafts = _wh(spark, source_dir).raw("aircrafts")
    return quality.outside_domain(aircrafts, "wakecategory", WAKE_CATEGORIES).select(
        "iatacode", "wakecategory")


def audit_missing_aircraft_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aircraft types with no model name."""
    return quality.missing(_wh(spark, source_dir).raw("aircrafts"), "model")


def audit_missing_airline_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Airlines missing an IATA code, ICAO code or callsign, once per missing column."""
    return quality.missing_per_column(_wh(spark, source_dir).raw("airlines"), AIRLINE_CODE_COLUMNS)


def audit_missing_airport_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Airports missing an IATA/FAA or ICAO code, once per missing column."""
    return quality.missing_per_column(_wh(spark, source_dir).raw("airports"), AIRPORT_CODE_COLUMNS)


def audit_negative_fares(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.negative(_wh(spark, source_dir).raw("flights"), "fare")


def audit_negative_ages(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.negative(_wh(spark, source_dir).raw("passengers"), "age")


def audit_negative_distances(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.negative(_wh(spark, source_dir).raw("routes"), "distance")


def audit_negative_airline_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.negative(_wh(spark, source_dir).raw("airlines"), "airlineid")


def audit_orphan_flight_aircraft(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flights naming an aircraft type that the aircraft table lacks."""
    wh = _wh(spark, source_dir)
    return quality.orphans(wh.raw("flights"), "aircraftid", wh.raw("aircrafts"), "iatacode")


def audit_orphan_ticket_flights(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ticket rows whose flight is missing from the raw flights; repeats stay."""
    wh = _wh(spark, source_dir)
    return quality.orphans(wh.raw("tickets"), "flightid", wh.raw("flights"), "flightid")


def audit_unknown_airline_country(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.equal_to(_wh(spark, source_dir).raw("airlines"), "country", UNKNOWN_COUNTRY)


def audit_duplicate_airports(spark: SparkSession, source_dir: str) -> DataFrame:
    """Airport places (name, coordinates, city, country) with more than one
    non-NULL ICAO code."""
    return quality.repeated_groups(_wh(spark, source_dir).raw("airports"),
                                   AIRPORT_PLACE_COLUMNS, "icao", "icao_count")


def audit_airport_by_name(spark: SparkSession, source_dir: str,
                          name: str = SUSPECT_AIRPORT_NAME) -> DataFrame:
    return quality.equal_to(_wh(spark, source_dir).raw("airports"), "name", name)


# --- cleaned tables ----------------------------------------------------------

def clean_airports(spark: SparkSession, source_dir: str) -> DataFrame:
    return _wh(spark, source_dir).airports_2


def clean_airlines(spark: SparkSession, source_dir: str) -> DataFrame:
    return _wh(spark, source_dir).airlines_2


def clean_routes(spark: SparkSession, source_dir: str) -> DataFrame:
    return _wh(spark, source_dir).routes_2


def clean_aircrafts(spark: SparkSession, source_dir: str) -> DataFrame:
    return _wh(spark, source_dir).aircrafts_2


def clean_flights(spark: SparkSession, source_dir: str) -> DataFrame:
    return _wh(spark, source_dir).flights_2


def clean_passengers(spark: SparkSession, source_dir: str) -> DataFrame:
    return _wh(spark, source_dir).passengers_2


def clean_tickets(spark: SparkSession, source_dir: str) -> DataFrame:
    return _wh(spark, source_dir).tickets_2


def clean_promotions(spark: SparkSession, source_dir: str) -> DataFrame:
    return _wh(spark, source_dir).promotion_2


def clean_join_records(spark: SparkSession, source_dir: str) -> DataFrame:
    return _wh(spark, source_dir).membershipjoinrecords_2


# --- dimensions --------------------------------------------------------------

def dim_source_airport(spark: SparkSession, source_dir: str) -> DataFrame:
    return _wh(spark, source_dir).source_airports


def dim_dest_airport(spark: SparkSession, source_dir: str) -> DataFrame:
    return _wh(spark, source_dir).dest_airports


def dim_airport(spark: SparkSession, source_dir: str) -> DataFrame:
    return dimensions.airport_dim(_wh(spark, source_dir).airports_2)


def dim_any_airport(spark: SparkSession, source_dir: str) -> DataFrame:
    return _wh(spark, source_dir).any_airports


def bridge_airline_service(spark: SparkSession, source_dir: str) -> DataFrame:
    return _wh(spark, source_dir).provides_2


def dim_service(spark: SparkSession, source_dir: str) -> DataFrame:
    """The services the bridge points at, as cleaned (copied unchanged)."""
    return _wh(spark, source_dir).airline_services_2


def dim_airline(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _wh(spark, source_dir)
    return dimensions.airline_dim(wh.airlines_2, wh.provides_2)


def dim_membership_scd(spark: SparkSession, source_dir: str) -> DataFrame:
    return _wh(spark, source_dir).membership_scd


def dim_membership_type(spark: SparkSession, source_dir: str) -> DataFrame:
    return _wh(spark, source_dir).membershipjoinrecords_2


def dim_nationality(spark: SparkSession, source_dir: str) -> DataFrame:
    return dimensions.nationality_dim(_wh(spark, source_dir).passengers_2)


def dim_flight(spark: SparkSession, source_dir: str) -> DataFrame:
    return dimensions.flight_dim(_wh(spark, source_dir).flights_2)


def dim_flight_date_l2(spark: SparkSession, source_dir: str) -> DataFrame:
    return dimensions.flight_date_dim_l2(_wh(spark, source_dir).flights_2)


def dim_flight_date_l0(spark: SparkSession, source_dir: str) -> DataFrame:
    return dimensions.flight_date_dim_l0(_wh(spark, source_dir).flights_2)


def dim_route(spark: SparkSession, source_dir: str) -> DataFrame:
    return dimensions.route_dim(_wh(spark, source_dir).routes_2)


def dim_passenger(spark: SparkSession, source_dir: str) -> DataFrame:
    return _wh(spark, source_dir).passengers_2


def dim_source_country(spark: SparkSession, source_dir: str) -> DataFrame:
    return dimensions.source_country_dim(_wh(spark, source_dir).source_airports)


def dim_dest_country(spark: SparkSession, source_dir: str) -> DataFrame:
    return dimensions.dest_country_dim(_wh(spark, source_dir).dest_airports)


def route_countries(spark: SparkSession, source_dir: str) -> DataFrame:
    return _wh(spark, source_dir).route_countries


# --- classifications ---------------------------------------------------------

def band_age(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each cleaned passenger with its age category."""
    passengers = _wh(spark, source_dir).passengers_2
    return passengers.select("passid", "age", age_category("age").alias("categoryid"))


def band_flight_type(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each route with both endpoint countries, as domestic or international."""
    countries = _wh(spark, source_dir).route_countries
    return countries.select("routeid",
                            flight_type("source_country", "dest_country").alias("flighttypeid"))


def band_fare_class(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each cleaned ticket with its flight's fare and its own fare class."""
    wh = _wh(spark, source_dir)
    fares = wh.flights_2.select("flightid", "fare")
    return (wh.tickets_2.join(fares, "flightid")
            .select("flightid", "passid", "totalpaid", "fare",
                    fare_class("totalpaid", "fare").alias("classid")))


# --- facts -------------------------------------------------------------------

def fact_route_l2(spark: SparkSession, source_dir: str) -> DataFrame:
    return _wh(spark, source_dir).route_fact_l2


def fact_route_l0(spark: SparkSession, source_dir: str) -> DataFrame:
    return _wh(spark, source_dir).route_fact_l0


def fact_membership_l2(spark: SparkSession, source_dir: str) -> DataFrame:
    return _wh(spark, source_dir).membership_fact_l2


def fact_membership_l0(spark: SparkSession, source_dir: str) -> DataFrame:
    return _wh(spark, source_dir).membership_fact_l0


def fact_membership_versioned(spark: SparkSession, source_dir: str) -> DataFrame:
    """The detail membership fact with the keys of the versioned dimension."""
    wh = _wh(spark, source_dir)
    records = dimensions.membership_records(wh.membershipjoinrecords_2, wh.membershiptype_2, wh.promotion_2)
    return facts.membership_fact_versioned(wh.membership_fact_l0, dimensions.membership_versions(records))


def fact_transaction_l2(spark: SparkSession, source_dir: str) -> DataFrame:
    return _wh(spark, source_dir).transaction_fact_l2


def fact_transaction_l0(spark: SparkSession, source_dir: str) -> DataFrame:
    return _wh(spark, source_dir).transaction_fact_l0


# --- reports -----------------------------------------------------------------

def top_airports_by_age_l2(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _wh(spark, source_dir)
    return reports.top_airports_by_age_l2(wh.transaction_fact_l2, wh.source_airports)


def top_airports_by_age_l0(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _wh(spark, source_dir)
    return reports.top_airports_by_age_l0(wh.transaction_fact_l0, wh.source_airports)


def top_airports_by_age_corrected(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _wh(spark, source_dir)
    return reports.top_airports_by_age_corrected(wh.ticket_rows, wh.source_airports)


def new_members_by_month_l2(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.new_members_by_month_l2(_wh(spark, source_dir).membership_fact_l2)


def new_members_by_month_l0(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.new_members_by_month_l0(_wh(spark, source_dir).membership_fact_l0)


def agent_profit_cube_l2(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _wh(spark, source_dir)
    return reports.agent_profit_cube_l2(wh.transaction_fact_l2, wh.source_airports,
                                        wh.dest_airports)


def agent_profit_cube_l0(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.agent_profit_cube_l0(_wh(spark, source_dir).transaction_fact_l0)


def agent_profit_cube_corrected(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.agent_profit_cube_corrected(_wh(spark, source_dir).ticket_rows)


def airport_airline_profit_l2(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _wh(spark, source_dir)
    return reports.airport_airline_profit(wh.transaction_fact_l2, wh.any_airports)


def airport_airline_profit_l0(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _wh(spark, source_dir)
    return reports.airport_airline_profit(wh.transaction_fact_l0, wh.any_airports)


def membership_sales_trend_l2(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.membership_sales_trend_l2(_wh(spark, source_dir).membership_fact_l2)


def membership_sales_trend_l0(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.membership_sales_trend_l0(_wh(spark, source_dir).membership_fact_l0)


def city_route_rank_l2(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _wh(spark, source_dir)
    return reports.city_route_rank(wh.route_fact_l2, wh.dest_airports)


def city_route_rank_l0(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _wh(spark, source_dir)
    return reports.city_route_rank(wh.route_fact_l0, wh.dest_airports)


def route_cube_l2(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _wh(spark, source_dir)
    return reports.route_cube(wh.route_fact_l2, wh.source_airports, wh.dest_airports)


def route_cube_l0(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _wh(spark, source_dir)
    return reports.route_cube(wh.route_fact_l0, wh.source_airports, wh.dest_airports)


def route_cube_corrected(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _wh(spark, source_dir)
    return reports.route_cube(wh.route_fact_l0, wh.source_airports, wh.dest_airports,
                              true_arrival_country=True)


def passenger_age_rollup_l2(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _wh(spark, source_dir)
    return reports.passenger_age_rollup_l2(wh.transaction_fact_l2, wh.source_airports,
                                           wh.dest_airports)


def passenger_age_rollup_l0(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _wh(spark, source_dir)
    return reports.passenger_age_rollup_l0(wh.transaction_fact_l0, wh.source_airports,
                                           wh.dest_airports)


def passenger_age_rollup_corrected(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _wh(spark, source_dir)
    return reports.passenger_age_rollup_corrected(wh.ticket_rows, wh.source_airports,
                                                  wh.dest_airports)


def service_route_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Routes allocated to services through the airline-service bridge."""
    wh = _wh(spark, source_dir)
    return reports.service_route_share(
        wh.route_fact_l2, dimensions.airline_dim(wh.airlines_2, wh.provides_2), wh.provides_2,
        wh.airline_services_2)


def route_fact_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Route usage per airline, airport pair and flight month."""
    wh = _wh(spark, source_dir)
    return facts.route_month_fact(wh.airlines_2, wh.routes_2, wh.flights_2, wh.fact_tickets())


def current_members_by_type(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current members per membership type from the versioned dimension."""
    return reports.current_members_by_type(_wh(spark, source_dir).membership_scd)


def ticket_sales_by_membership(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ticket sales by the membership held on the day of the flight."""
    wh = _wh(spark, source_dir)
    return reports.ticket_sales_by_membership(wh.transaction_fact_l0, wh.membership_scd)
