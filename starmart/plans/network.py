"""The route network: how countries are connected, and airports that were
probably recorded more than once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.graph import connected_components, fewest_steps
from ..sources.sink import stored
from .warehouse import Warehouse

EARTH_KM = 6371.0
#: Airports with names this similar and this close to each other match.
NAME_EDITS = 2
NEAR_KM = 1.0


def country_connections(routes_2: DataFrame, airports_2: DataFrame) -> DataFrame:
    """Fewest changes of plane from each country to each country it can reach.

    Routes are followed only in their own direction and from the very airport
    where the last one arrived.  Airports of no known country can be passed
    through, but no journey starts or ends there."""
    ids = airports_2.select("airportid")
    legs = (routes_2.select(F.col("sourceairportid").alias("a"), F.col("destairportid").alias("b"))
            .join(ids, F.col("a") == F.col("airportid"), "left_semi")
            .join(ids, F.col("b") == F.col("airportid"), "left_semi"))
    places = airports_2.where("country is not null").select("airportid", "country")
    steps = fewest_steps(places.select(F.col("country").alias("origin"), F.col("airportid").alias("node")), legs)
    return (steps.join(places, F.col("node") == F.col("airportid"))
            .groupBy(F.col("origin").alias("source_country"), F.col("country").alias("dest_country"))
            .agg((F.min("steps") - 1).cast("int").alias("fewest_changes")))


def distance_km(a: str, b: str) -> Column:
    """Great-circle distance between the places of two aliased tables; NULL if
    one of them is unknown."""
    angle = lambda side, name: F.radians(F.col(f"{side}.{name}"))
    half = lambda name: F.pow(F.sin((angle(a, name) - angle(b, name)) / 2), 2)
    chord = half("latitude") + F.cos(angle(a, "latitude")) * F.cos(angle(b, "latitude")) * half("longitude")
    return F.asin(F.when(chord > 1, 1.0).otherwise(F.sqrt(chord))) * (2 * EARTH_KM)


def _cell() -> Column:
    """The cube of space, a little over ``NEAR_KM`` wide, that a place lies in.
    In space, unlike in degrees, places near a pole or on both sides of the
    180th meridian are neighbours like any others."""
    lat, lon = F.radians("latitude"), F.radians("longitude")
    axes = (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))
    return F.array(*[F.floor(axis * (EARTH_KM / NEAR_KM / 1.001)) for axis in axes])


def matching_places(places: DataFrame) -> DataFrame:
    """Pairs (a, b) of places (site, name, latitude, longitude) that match.

    Places are compared with those in their own and the 26 cubes around."""
    near = F.array(*[F.lit(step) for step in (-1, 0, 1)])
    around = F.flatten(F.flatten(F.transform(near, lambda x: F.transform(near, lambda y: F.transform(near, lambda z: F.array(
        F.col("cell")[0] + x, F.col("cell")[1] + y, F.col("cell")[2] + z))))))
    placed = places.withColumn("cell", _cell())
    probes = placed.withColumn("cell", F.explode(around)).alias("p")
    return (probes.join(placed.alias("q"), (F.col("p.cell") == F.col("q.cell")) & (F.col("p.site") < F.col("q.site")))
            .where((distance_km("p", "q") <= NEAR_KM) & (F.levenshtein("p.name", "q.name", NAME_EDITS) >= 0))
            .select(F.col("p.site").alias("a"), F.col("q.site").alias("b")))


def airport_groups(airports: DataFrame) -> DataFrame:
    """(airportid, group_id) of every airport with a known name and place;
    airports of one group match, directly or through others.

    Airports match when they lie at most a kilometre apart and their names
    differ by at most two edits, not counting case and blanks around them.
    Equal names at one place are compared as one.  A group is named by its
    smallest airportid."""
    where = ["name", "latitude", "longitude"]
    known = airports.select("airportid", F.lower(F.trim("name")).alias("name"), "latitude", "longitude").dropna()
    sites = stored(known.groupBy(*where).agg(F.min("airportid").alias("site")), "airport-sites")
    groups = connected_components(matching_places(sites))
    return known.join(sites, where).join(groups, F.col("site") == F.col("node"), "left").select(
        "airportid", F.coalesce("component", "site").alias("group_id"))


def group_duplicate_airports(airports_2: DataFrame, routes_2: DataFrame) -> DataFrame:
    """Airports that match another one, with their group and the routes that
    start or end there."""
    member = airport_groups(airports_2)
    shared = member.groupBy("group_id").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("group_id")
    ends = (routes_2.select(F.explode(F.array_distinct(F.array("sourceairportid", "destairportid"))).alias("end"))
            .groupBy("end").agg(F.count(F.lit(1)).alias("routes")))
    return (member.join(shared, "group_id").join(airports_2.select("airportid", "name"), "airportid")
            .join(ends, F.col("airportid") == F.col("end"), "left")
            .select("airportid", "group_id", "name", F.coalesce("routes", F.lit(0)).cast("bigint").alias("routes")))


# --- queries over a source folder --------------------------------------------

def country_connections_run(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = Warehouse(spark, source_dir)
    return country_connections(wh.routes_2, wh.airports_2)


def group_duplicate_airports_run(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = Warehouse(spark, source_dir)
    return group_duplicate_airports(wh.airports_2, wh.routes_2)
