"""Sales over all passengers, routes and cube cells, against plain Python over
the stored facts' rows."""

from __future__ import annotations

import random
from collections import defaultdict
from itertools import product

import pytest
from minidata import DAY, D, write_sources

from starmart.operators.ranking import rank_over_all
from starmart.plans import facts, queries, reports, sales
from starmart.plans.warehouse import Warehouse
from starmart.streaming import cube


@pytest.fixture(params=["sf0001", "odd"])
def source(request):
    return request.getfixturevalue(request.param)


def total(values):
    known = [v for v in values if v is not None]
    return sum(known) if known else None


def bag(rows):
    return sorted(map(tuple, rows), key=repr)


def test_rank_has_ties_across_ranges_and_nulls_last(spark):
    pick = random.Random(5)
    values = [pick.choice((None, 7, 7, 7, pick.randrange(300))) for _ in range(2000)]
    rows = rank_over_all(spark.createDataFrame(list(enumerate(values)), "id int, value int"), "value").collect()
    assert sorted(r.id for r in rows) == list(range(2000))
    known = [v for v in values if v is not None]
    for row in rows:
        assert row["rank"] == 1 + (len(known) if row.value is None else sum(v > row.value for v in known))
    empty = spark.createDataFrame([], "id int, value int")
    assert rank_over_all(empty, "value").collect() == []


def test_passengers_by_money_spent(spark, source):
    spent, tickets = defaultdict(list), defaultdict(int)
    for r in queries.fact_transaction_l0(spark, source).collect():
        spent[r.passid].append(r.total_paid_ticket)
        tickets[r.passid] += r.total_passengers
    totals = {passid: total(paid) for passid, paid in spent.items()}
    order = sorted((v for v in totals.values() if v is not None), reverse=True)
    want = [(p, tickets[p], v, 1 + (len(order) if v is None else order.index(v))) for p, v in totals.items()]
    ranked = sales.passenger_spend_rank_run(spark, source)
    assert bag(ranked.collect()) == bag(want)
    plan = ranked._jdf.queryExecution().optimizedPlan().toString()
    assert "windowspecdefinition(passid" not in plan and "windowspecdefinition(total_paid" not in plan


def test_daily_sales_of_every_route(spark, source):
    routes = {}
    for r in queries.clean_flights(spark, source).collect():
        routes.setdefault((r.flightid, r.flightdate, r.fare), r.routeid)
    days = defaultdict(lambda: defaultdict(list))
    for r in queries.fact_transaction_l0(spark, source).collect():
        if r.dateid is not None:
            days[routes[r.flightid, r.dateid, r.fare]][r.dateid].append(r)
    want = []
    for route, by_day in days.items():
        paid = []
        for day in sorted(by_day):
            paid.append(total(r.total_paid_ticket for r in by_day[day]))
            recent = [v for v in paid[-3:] if v is not None]
            want.append((route, day, sum(r.total_passengers for r in by_day[day]), paid[-1], total(paid),
                         round(float(sum(recent)) / len(recent), 6) if recent else None))
    got = [(*row[:5], row[5] if row[5] is None else round(row[5], 6))
           for row in sales.route_sales_trend_run(spark, source).collect()]
    assert bag(got) == bag(want)


def test_trend_starts_anew_for_each_route(spark):
    rows = [(route, DAY(2010, 1, day), 1, D(paid) if paid else None)
            for route in (1, 2) for day, paid in ((1, None), (3, 100), (4, 200), (9, 600), (10, None))]
    trend = sales.route_sales_trend(spark.createDataFrame(rows, "routeid long, dateid date, tickets long, total_paid decimal(32,2)"))
    for route in (1, 2):
        got = [(r.cumulative_paid, r.moving_avg_paid) for r in trend.where(f"routeid = {route}").orderBy("dateid").collect()]
        assert got == [(None, None), (100, 100.0), (300, 150.0), (900, 300.0), (900, 400.0)]


def test_reach_stays_within_its_error(spark, source):
    people, tickets = defaultdict(set), defaultdict(int)
    for r in queries.fact_transaction_l0(spark, source).collect():
        cell = (r.dateid and str(r.dateid.year), str(r.airlineid), r.source_country, r.dest_country)
        for totalled in product((False, True), repeat=4):
            names = ("Any Year", "All Airlines", "Any Country", "Any Country")
            key = (*(n if t else v for n, t, v in zip(names, totalled, cell)),
                   sum(w for w, t in zip((8, 4, 2, 1), totalled) if t))
            people[key].add(r.passid)
            tickets[key] += r.total_passengers
    rows = sales.passenger_reach_cube_run(spark, source).collect()
    assert len(rows) == len(people)
    errors = []
    for row in rows:
        exact = len(people[tuple(row[:5])])
        assert row.tickets == tickets[tuple(row[:5])]
        assert abs(row.passengers - exact) <= max(1, exact * 0.1)
        errors.append(abs(row.passengers - exact) <= max(1, exact * 0.05))
    assert sum(errors) >= 0.95 * len(errors)


def test_versioned_membership_fact_finds_its_dimension_rows(spark, source):
    plain = queries.fact_membership_l0(spark, source).collect()
    keyed = queries.fact_membership_versioned(spark, source).collect()
    assert bag((r.membershiptypeid.rpartition("_")[0], *r[1:]) for r in keyed) == bag(plain)
    dates = {r.membershiptypeid: r.joindate for r in queries.dim_membership_scd(spark, source).collect()}
    assert keyed and all(dates[r.membershiptypeid] == r.joindate for r in keyed)


# --- the merged profit cube ---------------------------------------------------

def rounded(rows):
    return bag((*r[:6], r[6] if r[6] is None else round(r[6], 6)) for r in rows)


def test_merged_cube_equals_a_full_build(spark, source):
    merged = cube.merge_profit_cube_run(spark, source).collect()
    assert rounded(merged) == rounded(queries.agent_profit_cube_corrected(spark, source).collect())
    counts = [r.number_of_transactions for r in merged]
    assert counts == sorted(counts, reverse=True)


def test_merging_again_late_and_empty_batches(spark, scratch):
    flights = [(1, 1, "T1", DAY(2010, 5, 1), D("50.00")), (2, 2, "T1", DAY(2011, 5, 1), D("60.00")),
               (3, 1, "T1", None, D("70.00"))]
    source = write_sources(spark, {
        "routes": [(1, 10, 1, 2, D("9.00"), D("1.00")), (2, 10, 2, 3, D("9.00"), D("1.00"))],
        "flights": flights, "passengers": [(5, 30, "N")]})
    wh = Warehouse(spark, source)
    schema = wh.raw("tickets").schema
    batches = {"a": [(1, 5, D("80.00")), (3, 5, D("90.00"))], "b": [(2, 5, D("70.00"))],
               "late": [(1, 5, D("80.00")), (1, 5, None)], "unknown": [(99, 5, D("1.00")), (1, 6, D("1.00"))], "none": []}

    def merge(name):
        rows = spark.createDataFrame(batches[name], schema)
        cube.merge_ticket_batch(rows, name, wh.flight_context, wh.passengers_2, scratch)

    assert cube.read_profit_cube(spark, scratch).collect() == []
    done = []
    for name in ("none", "a", "b", "late", "late", "unknown", "a"):
        before = {r for r in cube.read_profit_cube(spark, scratch).collect()}
        merge(name)
        if name in done or name in ("none", "unknown"):
            assert {r for r in cube.read_profit_cube(spark, scratch).collect()} == before
        done.append(name)
        tickets = spark.createDataFrame([t for n in dict.fromkeys(done) for t in batches[n]], schema)
        full = reports.agent_profit_cube_corrected(facts.ticket_rows(tickets, wh.flight_context, wh.passengers_2))
        assert rounded(cube.read_profit_cube(spark, scratch).collect()) == rounded(full.collect())


def test_passengers_who_fly_again(spark, source):
    years = defaultdict(lambda: defaultdict(list))
    for r in queries.fact_transaction_l0(spark, source).collect():
        if r.dateid is not None:
            years[r.passid][r.dateid.year].append(r)
    cells, started = defaultdict(list), defaultdict(int)
    for by_year in years.values():
        started[min(by_year)] += 1
        for year, rows in by_year.items():
            cells[min(by_year), year].append(rows)
    want = [(first, year, len(flew), len(flew) / started[first], sum(r.total_passengers for rows in flew for r in rows),
             total(r.total_paid_ticket for rows in flew for r in rows)) for (first, year), flew in sorted(cells.items())]
    assert list(map(tuple, sales.passenger_retention_run(spark, source).collect())) == want


def test_sales_by_weekday(spark, source):
    dates = defaultdict(lambda: defaultdict(list))
    for r in queries.fact_transaction_l0(spark, source).collect():
        if r.dateid is not None:
            dates[r.dateid.year, r.dateid.isoweekday()][r.dateid].append(r)
    want = []
    for (year, day), by_date in sorted(dates.items()):
        rows = [r for found in by_date.values() for r in found]
        tickets = sum(r.total_passengers for r in rows)
        want.append((year, day, len(by_date), tickets, total(r.total_paid_ticket for r in rows), tickets / len(by_date)))
    assert list(map(tuple, sales.sales_by_weekday_run(spark, source).collect())) == want
