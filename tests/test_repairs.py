"""Repaired routes and unusual fares, against plain Python and made-up rows."""

from __future__ import annotations

from collections import defaultdict
from decimal import ROUND_HALF_UP

from minidata import DAY, D, write_sources
from test_network import kilometres, plain_groups

from starmart.plans import queries, repairs
from starmart.sources import read_source


def test_routes_of_the_tables(spark, sf001):
    airports = read_source(spark, sf001, "airports").collect()
    by_id = {a.airportid: a for a in airports}
    groups = plain_groups(airports)
    members = defaultdict(list)
    for airport, group in groups.items():
        members[group].append(airport)
    kept = {a: min((m for m in members[g] if m >= 0), default=a) for a, g in groups.items()}
    want = set()
    for r in queries.clean_routes(spark, sf001).collect():
        ends = [by_id.get(r.sourceairportid), by_id.get(r.destairportid)]
        distance = None if r.distance is None else abs(r.distance)
        if all(a and None not in (a.latitude, a.longitude) for a in ends):
            km = kilometres(*ends)
            if distance is None or float(distance) < km * 0.98 - 5:
                distance = D(km).quantize(D("0.01"), ROUND_HALF_UP)
        row = (r.sourceairportid, kept.get(r.sourceairportid, r.sourceairportid),
               r.destairportid, kept.get(r.destairportid, r.destairportid), r.distance, distance)
        if row[0::2] != row[1::2]:
            want.add((r.routeid, *row))
    got = {tuple(r) for r in repairs.route_repairs_run(spark, sf001).collect()}
    assert got == want
    assert any(r[1] != r[2] or r[3] != r[4] for r in got) and any(r[5] != r[6] for r in got)


def test_copies_signs_and_distances(spark):
    places = [(-7, "Alpha Field", 0.0, 0.0), (7, "Alpha Field", 0.0, 0.0), (5, " alpha field", 0.0, 0.001),
              (8, "Beta Field", 0.0, 1.0), (-9, "Gone", 3.0, 3.0), (10, None, 0.0, 2.0), (11, "Nowhere", None, 2.0)]
    routes = [  # one degree of the equator is 111.19 km
        (1, -7, 8, "111.00"), (2, 7, 8, "111.00"), (3, 5, 8, "111.00"), (4, 8, 5, "-111.00"), (5, 5, 8, "-3.00"),
        (6, 5, 8, None), (7, 5, 8, "400.00"), (8, 5, 10, "1.00"), (9, 5, 11, "-2.00"), (10, 99, 8, "1.00"),
        (11, None, None, None), (12, -9, 5, "500.00"), (13, 5, 5, "0.00")]
    source = write_sources(spark, {
        "airports": [(i, name, "c", "x", None, None, lat, lon, "E") for i, name, lat, lon in places],
        "routes": [(i, 10, a, b, km and D(km), D("1.00")) for i, a, b, km in routes]})
    got = {r.routeid: (r.sourceairportid, r.destairportid, r.distance) for r in repairs.route_repairs_run(spark, source).collect()}
    km = D("111.08")  # from airport 5 itself
    assert got == {1: (5, 8, D("111.00")), 2: (5, 8, D("111.00")), 4: (8, 5, D("111.00")), 5: (5, 8, km), 6: (5, 8, km),
                   8: (5, 10, D("222.28")), 9: (5, 11, D("2.00"))}


def test_fares_far_from_the_usual(spark, sf001):
    fares = defaultdict(list)
    flights = [f for f in queries.clean_flights(spark, sf001).collect() if None not in (f.routeid, f.fare)]
    for f in flights:
        fares[f.routeid].append(f.fare)
    want = {}
    for f in flights:
        known = sorted(fares[f.routeid])
        if len(known) >= 10:
            low, middle, high = (known[-(-len(known) * part // 4) - 1] for part in (1, 2, 3))
            spread = 3 * max(high - low, middle * D("0.05"))
            if f.fare > high + spread or f.fare < low - spread:
                want[f.flightid] = (f.fare, low, middle, high)
    rows = repairs.unusual_fares_run(spark, sf001).collect()
    assert {r.flightid: (r.fare, r.low_fare, r.median_fare, r.high_fare) for r in rows} == want != {}


def test_few_flights_fixed_fares_and_unknowns(spark):
    def flights(start, route, fares):
        return [(start + i, route, "T1", DAY(2010, 1, 1), fare and D(fare)) for i, fare in enumerate(fares)]

    source = write_sources(spark, {"flights": [
        *flights(100, 1, ["50.00"] * 12 + ["57.00", "58.00", "42.00", None]),  # usual: 42.50 to 57.50
        *flights(200, 2, ["50.00"] * 8 + ["900.00"]), *flights(300, None, ["50.00"] * 12 + ["900.00"])]})
    assert {r.flightid for r in repairs.unusual_fares_run(spark, source).collect()} == {113, 114}
    assert repairs.unusual_fares_run(spark, write_sources(spark, {})).collect() == []
    assert repairs.route_repairs_run(spark, write_sources(spark, {}, base=False)).collect() == []
