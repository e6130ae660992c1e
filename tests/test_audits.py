"""Every audit of the raw tables against the same rule in plain Python."""

from __future__ import annotations

from collections import Counter

import pyarrow.parquet as pq
import pytest
from minidata import DAY, D, write_sources

from starmart.plans import jobs, queries

PLACE = ("name", "longitude", "latitude", "city", "country")


def load(source, name):
    return pq.read_table(f"{source}/{name}.parquet").to_pylist()


def bag(rows):
    return sorted(map(tuple, rows), key=repr)


def missing(rows, columns):
    return [(column, *row.values()) for row in rows for column in columns if row[column] is None]


@pytest.fixture(scope="module", params=["sf0001", "odd"])
def tables(request):
    source = request.getfixturevalue(request.param)
    return source, {name: load(source, name) for name in ("airports", "airlines", "aircrafts", "routes", "flights",
                                                          "passengers", "tickets")}


RULES = {
    "audit_wake_category": lambda t: [(a["iatacode"], a["wakecategory"]) for a in t["aircrafts"]
                                      if a["wakecategory"] not in ("L", "M", "H", None)],
    "audit_missing_aircraft_model": lambda t: [a.values() for a in t["aircrafts"] if a["model"] is None],
    "audit_missing_airline_codes": lambda t: missing(t["airlines"], ("iatacode", "icao", "callsign")),
    "audit_missing_airport_codes": lambda t: missing(t["airports"], ("iata_faacode", "icao")),
    "audit_negative_fares": lambda t: [f.values() for f in t["flights"] if (f["fare"] or 0) < 0],
    "audit_negative_ages": lambda t: [p.values() for p in t["passengers"] if (p["age"] or 0) < 0],
    "audit_negative_distances": lambda t: [r.values() for r in t["routes"] if (r["distance"] or 0) < 0],
    "audit_negative_airline_ids": lambda t: [a.values() for a in t["airlines"] if (a["airlineid"] or 0) < 0],
    "audit_unknown_airline_country": lambda t: [a.values() for a in t["airlines"] if a["country"] == "Unknown"],
    "audit_orphan_flight_aircraft": lambda t: [
        f.values() for f in t["flights"]
        if f["aircraftid"] is not None and f["aircraftid"] not in {a["iatacode"] for a in t["aircrafts"]}],
    "audit_airport_by_name": lambda t: [a.values() for a in t["airports"] if a["name"] == "Goroka"],
}


@pytest.mark.parametrize("name", RULES)
def test_audit_equals_its_rule(spark, tables, name):
    source, content = tables
    assert bag(getattr(queries, name)(spark, source).collect()) == bag(RULES[name](content))


def test_tickets_without_a_flight(spark, tables):
    source, content = tables
    flights = {f["flightid"] for f in content["flights"]}
    got = queries.audit_orphan_ticket_flights(spark, source)
    assert Counter(r.flightid for r in got.collect()) == Counter(
        t["flightid"] for t in content["tickets"] if t["flightid"] is not None and t["flightid"] not in flights)


def test_airports_recorded_twice(spark, tables):
    source, content = tables
    codes = Counter(tuple(a[c] for c in PLACE) for a in content["airports"] if a["icao"] is not None)
    got = queries.audit_duplicate_airports(spark, source).collect()
    assert bag(tuple(r[c] for c in PLACE) for r in got) == bag(place for place, n in codes.items() if n > 1)


def test_flights_without_any_aircraft_table_rows(spark):
    flights = [(1, 1, "T1", DAY(2010, 1, 1), D("5.00")), (2, 1, None, DAY(2010, 1, 1), D("5.00")),
               (3, 1, "T9", DAY(2010, 1, 1), D("5.00"))]
    ids = lambda source: sorted(r.flightid for r in queries.audit_orphan_flight_aircraft(spark, source).collect())
    assert ids(write_sources(spark, {"flights": flights})) == [3]
    none = write_sources(spark, {"flights": flights, "aircrafts": []})
    assert ids(none) == [1, 2, 3]
    assert jobs.audit_tables(spark, none)["aircraft_orphan"]().count() == 3
