"""Stored tickets and flights join in place and lose no ticket."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from decimal import Decimal

from minidata import DAY, D
from pyspark.sql import functions as F

from starmart.plans import bucketed

TICKETS = "flightid long, passid long, totalpaid decimal(10,2)"
FLIGHTS = "flightid long, flightdate date, fare decimal(10,2)"


def plain_classes(tickets, flights):
    known, found = {f[0]: f[1:] for f in flights}, defaultdict(lambda: [0, None, None])
    for flightid, _, paid in tickets:
        if flightid not in known:
            continue
        day, fare = known[flightid]
        name = None
        if paid is not None and fare is not None:
            name = "First Class" if paid >= 2 * fare else (
                "Business Class" if paid >= fare * Decimal("1.5") else "Economy Class")
        cell = found[day and day.replace(day=1), name]
        cell[0] += 1
        for place, amount in ((1, paid), (2, None if paid is None or fare is None else paid - fare)):
            if amount is not None:
                cell[place] = (cell[place] or 0) + amount
    return {(*key, *cell) for key, cell in found.items()}


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_join_in_place_with_a_crowded_flight(spark, scratch):
    flights = [(n, DAY(2010, 1 + n % 3, 5), D("100.00")) for n in range(1, 40)] + [(40, None, D("10.00")), (41, DAY(2010, 1, 1), None)]
    crowd = [(1, n % 300, D(80 + n % 150)) for n in range(900)]
    others = [(n % 43, n, D(90 + n)) for n in range(200)] + [(2, None, None)] * 3
    bucketed.store_for_joins(spark.createDataFrame(crowd + others, TICKETS), spark.createDataFrame(flights, FLIGHTS),
                             scratch, "crowd", slice_rows=100, bucket_rows=50)
    joined = bucketed.joined_tickets(spark, "crowd")
    assert "SortMergeJoin" in plan_of(joined) and "Exchange" not in plan_of(joined)
    assert {tuple(row) for row in bucketed.fare_classes_by_month(joined).collect()} == plain_classes(crowd + others, flights)
    # The flight has 305 different tickets, so four slices.
    held = spark.table("crowd_tickets").where("flightid = 1").groupBy("slice").count().agg(F.count("*"), F.max("count")).first()
    assert held[0] == 4 and held[1] < 150


def test_no_tickets(spark, scratch):
    bucketed.store_for_joins(spark.createDataFrame([], TICKETS), spark.createDataFrame([(1, dt.date(2010, 1, 1), D("1.00"))], FLIGHTS),
                             scratch, "unsold")
    assert bucketed.fare_classes_by_month(bucketed.joined_tickets(spark, "unsold")).count() == 0


def test_run_over_odd_tables(spark, odd):
    read = lambda name, *columns: [tuple(r) for r in spark.read.parquet(f"{odd}/{name}.parquet").select(*columns).collect()]
    flights = {f for f in read("flights", "flightid", "flightdate", "fare") if f[2] is None or f[2] >= 0}
    got = {tuple(row) for row in bucketed.fare_classes_by_month_run(spark, odd).collect()}
    assert got == plain_classes(read("tickets", "flightid", "passid", "totalpaid"), flights)


def test_tickets_are_dealt_out_before_equal_ones_are_counted(spark, sf0001, monkeypatch):
    from starmart.plans import bucketed, facts

    plans, store = {}, bucketed.stored

    def seen(df, label):
        plans[label] = df._jdf.queryExecution().executedPlan().toString()
        return store(df, label)

    monkeypatch.setattr(bucketed, "stored", seen)
    monkeypatch.setattr(facts, "GROUPED_ROWS", 1000)
    bucketed.fare_classes_by_month_run(spark, sf0001)
    tasks = -(-spark.read.parquet(f"{sf0001}/tickets.parquet").count() // 1000)
    assert f", {tasks}), REPARTITION_BY_NUM" in plans["sales"]
