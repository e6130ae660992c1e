"""Corrected rows for flaws that the cleaning rules leave in, or that cost
facts their rows: routes to a second record of an airport, impossible
distances, and fares far outside of what a route costs.

Stored tables are never changed; each function returns what should stand there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import update_where
from ..sources.sink import stored
from .network import airport_groups, distance_km
from .warehouse import Warehouse

#: How far a distance may fall short of the great circle: a share of it, and kilometres.
SHORT_SHARE, SHORT_KM = 0.02, 5.0
#: Priced flights a route needs before its usual fares are known.
LEAST_FLIGHTS = 10
#: A fare is unusual this many interquartile ranges outside of the middle half.
UNUSUAL_SPREAD = 3.0
#: The least interquartile range, as a share of the median: small steps from a fixed fare are usual.
LEAST_SPREAD = 0.05
#: Quartiles are exact for routes with up to this many different fares.
QUARTILE_ACCURACY = 10_000


def merged_airports(airports: DataFrame) -> DataFrame:
    """(airportid, kept_id, latitude, longitude): the airport to use for each id.

    Of airports that match (:func:`.network.airport_groups`) the one with the
    smallest id from zero on is kept.  Where there is none, and for airports of
    unknown name or place, an id stands for itself.  An id recorded several
    times has one row, with the first known place in order."""
    groups = airport_groups(airports)
    kept = groups.where("airportid >= 0").groupBy("group_id").agg(F.min("airportid").alias("kept_id"))
    moved = groups.join(kept, "group_id").groupBy("airportid").agg(F.min("kept_id").alias("kept_id"))
    located = F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    places = airports.groupBy("airportid").agg(
        F.min(F.when(located, F.struct("latitude", "longitude"))).alias("place"))
    return places.join(moved, "airportid", "left").select(
        "airportid", F.coalesce("kept_id", "airportid").alias("kept_id"), "place.latitude", "place.longitude")


def repaired_routes(routes: DataFrame, merged: DataFrame) -> DataFrame:
    """``routes`` with the airports that are kept and possible distances.

    ``merged`` is :func:`merged_airports`.  A negative distance loses its sign.
    One that is missing, or too short for the places of the two airports, becomes
    the great-circle distance; longer ones are detours and stay.  Where a place is
    unknown only the sign is repaired.  The columns ``stored_source``,
    ``stored_dest`` and ``stored_distance`` keep the values found."""
    ends = (routes.alias("r").join(merged.alias("a"), F.col("r.sourceairportid") == F.col("a.airportid"), "left")
            .join(merged.alias("b"), F.col("r.destairportid") == F.col("b.airportid"), "left")
            .select("r.*", F.col("a.kept_id").alias("kept_source"), F.col("b.kept_id").alias("kept_dest"),
                    distance_km("a", "b").alias("km"), F.col("r.sourceairportid").alias("stored_source"),
                    F.col("r.destairportid").alias("stored_dest"), F.col("r.distance").alias("stored_distance")))
    distance = F.abs("stored_distance")
    too_short = distance.cast("double") < F.col("km") * (1 - SHORT_SHARE) - SHORT_KM
    for column, kept in (("sourceairportid", "kept_source"), ("destairportid", "kept_dest")):
        ends = update_where(ends, column, [(F.col(kept).isNotNull(), F.col(kept))])
    return update_where(ends, "distance", [
        (F.col("stored_distance") < 0, distance),
        (F.col("km").isNotNull() & (F.col("stored_distance").isNull() | too_short), F.col("km")),
    ]).drop("kept_source", "kept_dest", "km")


def route_repairs(routes_2: DataFrame, airports: DataFrame) -> DataFrame:
    """The routes that :func:`repaired_routes` changes, before and after.

    ``airports`` are all airports as recorded: routes often name the very copy
    that cleaning removes."""
    # Written first, so that its size is known when the routes meet it.
    repaired = repaired_routes(routes_2, stored(merged_airports(airports), "merged-airports"))
    pairs = {"sourceairportid": "stored_source", "destairportid": "stored_dest", "distance": "stored_distance"}
    same = [F.col(new).eqNullSafe(F.col(old)) for new, old in pairs.items()]
    return repaired.where(~(same[0] & same[1] & same[2])).select(
        "routeid", *[column for new, old in pairs.items() for column in (old, new)])


def unusual_fares(flights_2: DataFrame) -> DataFrame:
    """Flights whose fare lies far outside of what their route usually costs.

    Usual is the middle half of a route's fares; a fare is unusual more than
    three times that range below or above it.  Routes with few priced flights have
    no usual fare, and flights without route or fare are left out."""
    priced = flights_2.where("routeid is not null and fare is not null").select("flightid", "routeid", "flightdate", "fare")
    quartiles = F.percentile_approx("fare", [0.25, 0.5, 0.75], QUARTILE_ACCURACY)
    usual = (priced.groupBy("routeid").agg(quartiles.alias("q"), F.count(F.lit(1)).alias("n"))
             .where(F.col("n") >= LEAST_FLIGHTS)
             .select("routeid", *[F.col("q")[i].alias(name) for i, name in enumerate(("low_fare", "median_fare", "high_fare"))]))
    number = lambda name: F.col(name).cast("double")
    spread = F.greatest(number("high_fare") - number("low_fare"), number("median_fare") * LEAST_SPREAD) * UNUSUAL_SPREAD
    outside: Column = (number("fare") > number("high_fare") + spread) | (number("fare") < number("low_fare") - spread)
    # Written first: joined in the same stage, a route with very many flights could not be split.
    return priced.join(stored(usual, "usual-fares"), "routeid").where(outside).select(
        "flightid", "routeid", "flightdate", "fare", "low_fare", "median_fare", "high_fare")


# --- queries over a source folder --------------------------------------------

def route_repairs_run(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = Warehouse(spark, source_dir)
    return route_repairs(wh.routes_2, wh.raw("airports"))


def unusual_fares_run(spark: SparkSession, source_dir: str) -> DataFrame:
    return unusual_fares(Warehouse(spark, source_dir).flights_2)
