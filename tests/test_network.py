"""Connections, duplicate airports and membership movements, against plain
Python over the same tables."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from math import asin, cos, radians, sin, sqrt

import pytest
from minidata import DAY, D, write_sources

from starmart.plans import memberships, network, queries


@pytest.fixture(params=["sf0001", "odd"])
def source(request):
    return request.getfixturevalue(request.param)


def test_fewest_changes_equal_a_breadth_first_search(spark, source):
    country, airports = defaultdict(set), set()
    for a in queries.clean_airports(spark, source).collect():
        airports.add(a.airportid)
        if a.country is not None:
            country[a.airportid].add(a.country)
    legs = defaultdict(set)
    for r in queries.clean_routes(spark, source).collect():
        if r.sourceairportid in airports and r.destairportid in airports:
            legs[r.sourceairportid].add(r.destairportid)
    want = {}
    for origin in set().union(*country.values()):
        front, seen, changes = {a for a in country if origin in country[a]}, set(), 0
        while front := {b for a in front for b in legs[a]} - seen:
            for airport in front:
                for name in country.get(airport, ()):
                    want.setdefault((origin, name), changes)
            seen |= front
            changes += 1
    rows = network.country_connections_run(spark, source).collect()
    assert {(r.source_country, r.dest_country): r.fewest_changes for r in rows} == want and len(rows) == len(want)


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def kilometres(a, b) -> float:
    lat1, lon1, lat2, lon2 = map(radians, (a.latitude, a.longitude, b.latitude, b.longitude))
    return 12742 * asin(min(1, sqrt(sin((lat1 - lat2) / 2) ** 2 + cos(lat1) * cos(lat2) * sin((lon1 - lon2) / 2) ** 2)))


def plain_groups(airports) -> dict[int, int]:
    known = [a for a in airports if None not in (a.name, a.latitude, a.longitude)]
    group = {a.airportid: a.airportid for a in known}
    key = lambda a: a.name.strip(" ").lower()
    by_latitude = sorted(known, key=lambda a: a.latitude)
    links = []
    for i, a in enumerate(by_latitude):
        for b in by_latitude[i + 1:]:
            if b.latitude - a.latitude > 0.01:
                break
            if kilometres(a, b) <= 1 and abs(len(key(a)) - len(key(b))) <= 2 and edits(key(a), key(b)) <= 2:
                links.append((a.airportid, b.airportid))
    while any(group[a] != group[b] for a, b in links):
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    sizes = defaultdict(int)
    for a in known:
        sizes[group[a.airportid]] += 1
    return {a.airportid: group[a.airportid] for a in known if sizes[group[a.airportid]] > 1}


def test_duplicate_airports_of_the_tables(spark, sf0001):
    rows = network.group_duplicate_airports_run(spark, sf0001).collect()
    assert {r.airportid: r.group_id for r in rows} == plain_groups(queries.clean_airports(spark, sf0001).collect()) != {}
    used = defaultdict(int)
    for r in queries.clean_routes(spark, sf0001).collect():
        for end in {r.sourceairportid, r.destairportid}:
            used[end] += 1
    assert all(r.routes == used[r.airportid] for r in rows)


def test_near_copies_across_cells_the_meridian_and_a_pole(spark):
    places = [(1, "Long Strip", 10.0, 180.0), (2, "long strip ", 10.0, -180.0), (3, "Long Stripe", 10.0, 179.996),
              (4, "Polar Base", 89.9999, 0.0), (5, "Polar Bases", 89.9999, 179.0),
              (6, "Chain", 0.0, 0.0), (7, "Chain", 0.0, 0.008), (8, "Chain", 0.0, 0.016), (9, "Chain", 0.0, 0.03),
              (10, "Twin", 5.0, 5.0), (11, "Twins of", 5.0, 5.0), (12, None, 5.0, 5.0), (13, "Twin", None, 5.0),
              (14, "Same", 7.0, 7.0), (15, "SAME", 7.0, 7.0)]
    source = write_sources(spark, {"airports": [(i, name, "c", "x", None, None, lat, lon, "E") for i, name, lat, lon in places],
                                   "routes": [(1, 10, 1, 1, D("1.00"), D("1.00")), (2, 10, 1, 2, D("1.00"), D("1.00"))]})
    got = {r.airportid: (r.group_id, r.routes) for r in network.group_duplicate_airports_run(spark, source).collect()}
    assert got == {1: (1, 2), 2: (1, 1), 3: (1, 0), 4: (4, 0), 5: (4, 0), 6: (6, 0), 7: (6, 0), 8: (6, 0), 14: (14, 0), 15: (14, 0)}


def month_ends(first: dt.date, last: dt.date):
    year, month = first.year, first.month
    while (year, month) <= (last.year, last.month):
        after = dt.date(year + month // 12, month % 12 + 1, 1)
        yield dt.date(year, month, 1), after - dt.timedelta(1)
        year, month = after.year, after.month


def plain_movements(records) -> set[tuple]:
    dates = [r.joindate for r in records if r.joindate]
    rows = set()
    for kind, name in {(r.membershiptypeid.rpartition("_")[0], r.membershipname) for r in records}:
        own = [r for r in records if r.membershiptypeid.rpartition("_")[0] == kind
               and None not in (r.passid, r.joindate, r.enddate)]
        before = set()
        for month, day in month_ends(min(dates), max(dates)):
            now = {r.passid for r in own if r.joindate <= day <= r.enddate}
            rows.add((kind, name, month, len(now), len(now - before), len(before - now)))
            before = now
    return rows


def test_membership_movements(spark, source):
    records = queries.dim_membership_scd(spark, source).collect()
    rows = memberships.membership_movements_run(spark, source).collect()
    assert {tuple(r) for r in rows} == plain_movements(records) and len(rows) == len(set(rows))


def test_renewals_and_gaps(spark):
    record = lambda passid, since, until: ("M3_1", "Gold", passid, since, until)
    rows = [record(1, DAY(2010, 1, 5), DAY(2010, 2, 27)), record(1, DAY(2010, 2, 28), DAY(2010, 3, 31)),
            record(1, DAY(2010, 5, 31), DAY(2010, 6, 1)), record(2, DAY(2010, 2, 1), DAY(2010, 2, 27)),
            record(3, DAY(2010, 1, 1), None), record(None, DAY(2010, 1, 1), DAY(2011, 1, 1)),
            record(4, DAY(2010, 3, 1), DAY(2010, 1, 1))]
    scd = spark.createDataFrame(rows, "membershiptypeid string, membershipname string, passid long, joindate date, enddate date")
    got = {r.month.month: tuple(r[3:]) for r in memberships.membership_movements(scd).collect()}
    assert got == {1: (1, 1, 0), 2: (1, 0, 0), 3: (1, 0, 0), 4: (0, 0, 1), 5: (1, 1, 0)}
    assert memberships.membership_movements(scd.limit(0)).collect() == []
