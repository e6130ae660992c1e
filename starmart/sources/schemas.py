"""Declared schemas of the twelve operational source tables.

No keys or constraints are declared; every column is nullable.  Money and
distance are ``decimal(12,2)`` so that class boundaries such as 1.5 times the
fare compare exactly; a discount is a fraction of the fee.
"""

from __future__ import annotations

from pyspark.sql import types as T

_MONEY = T.DecimalType(12, 2)

SOURCE_SCHEMAS: dict[str, T.StructType] = {
    "airports": T.StructType([
        T.StructField("airportid", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("iata_faacode", T.StringType()),
        T.StructField("icao", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("dst", T.StringType()),
    ]),
    "airlines": T.StructType([
        T.StructField("airlineid", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("iatacode", T.StringType()),
        T.StructField("icao", T.StringType()),
        T.StructField("callsign", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("active", T.StringType()),
    ]),
    "aircrafts": T.StructType([
        T.StructField("iatacode", T.StringType()),
        T.StructField("model", T.StringType()),
        T.StructField("wakecategory", T.StringType()),
    ]),
    "airline_services": T.StructType([
        T.StructField("serviceid", T.LongType()),
        T.StructField("name", T.StringType()),
    ]),
    "provides": T.StructType([
        T.StructField("airlineid", T.LongType()),
        T.StructField("serviceid", T.LongType()),
    ]),
    "membershiptype": T.StructType([
        T.StructField("membershiptypeid", T.StringType()),
        T.StructField("membershipname", T.StringType()),
        T.StructField("membershipfee", _MONEY),
    ]),
    "promotion": T.StructType([
        T.StructField("promotionid", T.StringType()),
        T.StructField("discount", T.DecimalType(4, 2)),
        T.StructField("startdate", T.DateType()),
        T.StructField("enddate", T.DateType()),
    ]),
    "routes": T.StructType([
        T.StructField("routeid", T.LongType()),
        T.StructField("airlineid", T.LongType()),
        T.StructField("sourceairportid", T.LongType()),
        T.StructField("destairportid", T.LongType()),
        T.StructField("distance", _MONEY),
        T.StructField("servicecost", _MONEY),
    ]),
    "flights": T.StructType([
        T.StructField("flightid", T.LongType()),
        T.StructField("routeid", T.LongType()),
        T.StructField("aircraftid", T.StringType()),
        T.StructField("flightdate", T.DateType()),
        T.StructField("fare", _MONEY),
    ]),
    "passengers": T.StructType([
        T.StructField("passid", T.LongType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("nationality", T.StringType()),
    ]),
    "tickets": T.StructType([
        T.StructField("flightid", T.LongType()),
        T.StructField("passid", T.LongType()),
        T.StructField("totalpaid", _MONEY),
    ]),
    "membershipjoinrecords": T.StructType([
        T.StructField("passid", T.LongType()),
        T.StructField("membershiptypeid", T.StringType()),
        T.StructField("joindate", T.DateType()),
        T.StructField("enddate", T.DateType()),
        T.StructField("promotion", T.StringType()),
    ]),
}

SOURCE_TABLES: tuple[str, ...] = tuple(SOURCE_SCHEMAS)

# Reference tables keep their size as the data grows; the others grow with it.
REFERENCE_TABLES = frozenset({
    "airports", "airlines", "aircrafts", "airline_services", "provides",
    "membershiptype", "promotion",
})
