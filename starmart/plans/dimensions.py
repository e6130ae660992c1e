"""Dimension builders of both warehouse levels.

Inputs are cleaned tables.  Airports, airlines and the other reference tables
keep their size as the data grows, so joins against them are broadcast by
Spark's size-checked planner; routes, flights, passengers, tickets and join
records grow, and are only ever reduced (distinct ids, grouped keys) before
they meet a reference table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import AGE_CATEGORIES, FLIGHT_CLASSES, FLIGHT_TYPES
from ..functions.formats import DAY_PATTERN, MONTH_PATTERN, YEAR_PATTERN, date_key
from ..operators import literal_table, union_by_key

# Year whose membership end date marks the current version.
CURRENT_YEAR = 2014


def role_airports(routes_2: DataFrame, airports_2: DataFrame, role: str) -> DataFrame:
    """Airports that serve as ``role`` (``sourceairportid`` or
    ``destairportid``) of at least one route, as ``(role, name, city,
    country)``.  Airport ids are unique, so the rows are too.  A NULL or
    unknown endpoint adds nothing."""
    used = routes_2.select(F.col(role).alias("airportid")).distinct()
    return (airports_2.join(used, "airportid", "left_semi")
            .select(F.col("airportid").alias(role), "name", "city", "country"))


def source_airports(routes_2: DataFrame, airports_2: DataFrame) -> DataFrame:
    return role_airports(routes_2, airports_2, "sourceairportid")


def dest_airports(routes_2: DataFrame, airports_2: DataFrame) -> DataFrame:
    return role_airports(routes_2, airports_2, "destairportid")


def any_airports(source_dim: DataFrame, dest_dim: DataFrame) -> DataFrame:
    """Airports used in either role, each once, keyed ``airportid``."""
    return union_by_key(source_dim, dest_dim, "sourceairportid", "destairportid", "airportid")


def airport_dim(airports_2: DataFrame) -> DataFrame:
    """Every cleaned airport, used or not."""
    return airports_2.select("airportid", "name", "city", "country", "dst").distinct()


def airline_dim(airlines_2: DataFrame, provides: DataFrame) -> DataFrame:
    """Airlines with at least one bridge row: a weight of one over the number
    of bridge rows, and the services joined with ``_`` in numeric order
    (NULL services skipped, repeats kept)."""
    per_airline = provides.groupBy("airlineid").agg(
        F.count("airlineid").alias("bridge_rows"),
        F.expr("listagg(serviceid, '_') within group (order by serviceid)").alias("serviceslist"))
    return (airlines_2.select("airlineid", "name")
            .join(per_airline, "airlineid")
            .select("airlineid", "name",
                    (F.lit(1.0) / F.col("bridge_rows")).alias("weight_factor"),
                    "serviceslist"))


def membership_records(records_2: DataFrame, membershiptype: DataFrame,
                       promotion_2: DataFrame) -> DataFrame:
    """Join records with their type and promotion (inner joins) and the
    discounted fee ``fee - fee * discount``, exact in decimals."""
    types = membershiptype.select("membershiptypeid", "membershipname", "membershipfee")
    promos = promotion_2.select(F.col("promotionid").alias("promotion"), "discount")
    joined = records_2.join(types, "membershiptypeid").join(promos, "promotion")
    fee = F.col("membershipfee") - F.col("membershipfee") * F.col("discount")
    return joined.withColumn("fee", fee)


def membership_versions(records: DataFrame) -> DataFrame:
    """Version number of each distinct ``(type, join date)``: dense rank of the
    date within its type, oldest first and NULL last.  Only distinct pairs are
    ranked, so the window sorts dates, not records."""
    pairs = records.select("membershiptypeid", "joindate").distinct()
    window = Window.partitionBy("membershiptypeid").orderBy(F.col("joindate").asc_nulls_last())
    return pairs.withColumn("version", F.dense_rank().over(window))


def version_key(membershiptype: str, version: str) -> Column:
    """The key of a dimension version: its type, ``_`` and its number."""
    return F.concat(F.col(membershiptype), F.lit("_"), F.col(version).cast("string"))


def membership_scd(records_2: DataFrame, membershiptype: DataFrame,
                   promotion_2: DataFrame) -> DataFrame:
    """Versioned membership dimension: one row per joined record.

    The key is ``type_version``; the flag is ``Y`` when the end date falls in
    the current year, else ``N``.
    """
    records = membership_records(records_2, membershiptype, promotion_2)
    versions = membership_versions(records).select(
        F.col("membershiptypeid").alias("v_type"), F.col("joindate").alias("v_date"), "version")
    keyed = records.join(
        versions,
        (F.col("membershiptypeid") == F.col("v_type")) &
        F.col("joindate").eqNullSafe(F.col("v_date")))
    return keyed.select(
        version_key("membershiptypeid", "version").alias("membershiptypeid"),
        "membershipname", "passid", "joindate", "enddate", "promotion",
        F.col("fee").cast(T.DecimalType(18, 4)).alias("fee"),
        F.when(F.year("enddate") == CURRENT_YEAR, F.lit("Y")).otherwise(F.lit("N"))
        .alias("current_flag"))


def age_category_dim(spark: SparkSession) -> DataFrame:
    return literal_table(spark, AGE_CATEGORIES, "categoryid int, category_name string")


def flight_type_dim(spark: SparkSession) -> DataFrame:
    return literal_table(spark, FLIGHT_TYPES, "flighttypeid int, name string")


def flight_class_dim(spark: SparkSession) -> DataFrame:
    return literal_table(spark, FLIGHT_CLASSES, "classid int, name string")


def nationality_dim(passengers_2: DataFrame) -> DataFrame:
    """Distinct nationalities, compared exactly; NULL is one row."""
    return passengers_2.select("nationality").distinct()


def flight_dim(flights_2: DataFrame) -> DataFrame:
    return flights_2.select("flightid", "flightdate", "fare")


def flight_date_dim_l2(flights_2: DataFrame) -> DataFrame:
    """Dates that have a flight, as a ``DDMMYYYY`` key with zero-padded day,
    month and year text.  Dates are made distinct before they are formatted."""
    dates = flights_2.select("flightdate").distinct()
    d = F.col("flightdate")
    return dates.select(date_key(d).alias("dateid"),
                        F.date_format(d, DAY_PATTERN).alias("day"),
                        F.date_format(d, MONTH_PATTERN).alias("month"),
                        F.date_format(d, YEAR_PATTERN).alias("year"))


def flight_date_dim_l0(flights_2: DataFrame) -> DataFrame:
    return flights_2.select("flightdate").distinct()


def route_dim(routes_2: DataFrame) -> DataFrame:
    return routes_2.select("routeid", "distance", "servicecost")


def source_country_dim(source_dim: DataFrame) -> DataFrame:
    return source_dim.select(F.col("country").alias("source_country")).distinct()


def dest_country_dim(dest_dim: DataFrame) -> DataFrame:
    return dest_dim.select(F.col("country").alias("dest_country")).distinct()


def route_countries(routes_2: DataFrame, airports_2: DataFrame,
                    keep: list[str] | None = None) -> DataFrame:
    """Both endpoint countries of each route whose two airports exist, with
    any ``keep`` route columns carried along."""
    keep = keep or []
    countries = airports_2.select("airportid", "country")
    src = countries.select(F.col("airportid").alias("__src"),
                           F.col("country").alias("source_country"))
    dst = countries.select(F.col("airportid").alias("__dst"),
                           F.col("country").alias("dest_country"))
    return (routes_2.select("routeid", *keep,
                            F.col("sourceairportid").alias("__src_id"),
                            F.col("destairportid").alias("__dst_id"))
            .join(src, F.col("__src_id") == F.col("__src"))
            .join(dst, F.col("__dst_id") == F.col("__dst"))
            .select("routeid", *keep, "source_country", "dest_country"))
