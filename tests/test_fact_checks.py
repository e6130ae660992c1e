"""Checks of stored facts, yearly storage and sales by membership, against
plain Python over the same tables."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from minidata import DAY, D, write_sources

from starmart.operators import not_in, quality
from starmart.plans import jobs, queries
from starmart.plans.warehouse import Warehouse
from starmart.sources import is_published, read_table, write_table


@pytest.fixture(params=["sf0001", "odd"])
def source(request):
    return request.getfixturevalue(request.param)


def rows(source, name):
    return pq.read_table(f"{source}/{name}.parquet").to_pylist()


def bag(items):
    return sorted(map(tuple, items), key=repr)


def total(values):
    known = [v for v in values if v is not None]
    return sum(known) if known else None


def test_sales_by_membership(spark, source):
    held = defaultdict(list)
    for r in queries.dim_membership_scd(spark, source).collect():
        if r.joindate and r.enddate:
            held[r.passid].append((r.membershiptypeid.rpartition("_")[0], r.membershipname, r.joindate, r.enddate))
    groups = defaultdict(list)
    for r in queries.fact_transaction_l0(spark, source).collect():
        types = {(k, n) for k, n, since, until in held[r.passid] if r.dateid and since <= r.dateid <= until}
        for kind in types or {(None, None)}:
            groups[kind].append(r)
    want = [(*kind, len({r.passid for r in g}), sum(r.total_passengers for r in g),
             total(r.total_paid_ticket for r in g), total(r.total_agent_profit for r in g))
            for kind, g in groups.items()]
    assert len(want) > 1
    assert bag(queries.ticket_sales_by_membership(spark, source).collect()) == bag(want)


def test_star_keys_and_stored_facts(spark, source, scratch):
    jobs.publish_levels(spark, source, scratch)
    stored = lambda name: read_table(spark, f"{scratch}/warehouse/{name}")
    found = {(r.fact, r.key_column): r for r in jobs.audit_star_keys(spark, scratch).collect()}
    assert len(found) == 29
    for (fact, column), r in found.items():
        dimension = stored(r.dimension)
        key = column if column in dimension.columns else "flightdate"
        known = {row[0] for row in dimension.select(key).collect()} - {None}
        values = [row[0] for row in stored(fact).select(column).collect()]
        assert (r.fact_rows, r.null_keys, r.unmatched_rows) == (
            len(values), values.count(None), sum(v is not None and v not in known for v in values)), (fact, column)

    assert all(r.agree and r.stored_rows == r.expected_rows
               for r in jobs.reconcile_published(spark, source, scratch).collect())
    fact = stored("route_fact").collect()
    damaged = spark.createDataFrame([fact[0], fact[0], *fact[2:]], stored("route_fact").schema)
    write_table(damaged, f"{scratch}/warehouse/route_fact")
    changed = [tuple(r) for r in jobs.reconcile_published(spark, source, scratch).collect() if not r.agree]
    assert changed == [("route_fact", len(fact), len(fact), 1, 1, False)]


def test_empty_facts_still_report_every_key(spark, scratch):
    source = write_sources(spark, {}, base=False)
    jobs.publish_levels(spark, source, scratch)
    found = jobs.audit_star_keys(spark, scratch).collect()
    assert len(found) == 29 and all(tuple(r)[3:] == (0, 0, 0) for r in found)
    assert all(tuple(r)[1:] == (0, 0, 0, 0, True) for r in jobs.reconcile_published(spark, source, scratch).collect())


def test_overlapping_memberships_count_once(spark):
    source = write_sources(spark, {
        "routes": [(1, 10, 1, 2, D("100.00"), D("10.00"))],
        "flights": [(1, 1, "T1", DAY(2010, 6, 1), D("50.00")), (2, 1, "T1", DAY(2012, 6, 1), D("50.00"))],
        "passengers": [(1, 30, "N1")], "tickets": [(1, 1, D("60.00")), (2, 1, None)],
        "membershipjoinrecords": [],
    })
    records = spark.createDataFrame(
        [("M1_1", "Blue", 1, DAY(2010, 1, 1), DAY(2010, 12, 31)), ("M1_2", "Blue", 1, DAY(2010, 5, 1), DAY(2010, 7, 1)),
         ("M3_1", "Gold", 1, DAY(2010, 6, 1), DAY(2010, 6, 1)), ("M3_2", "Gold", 1, None, DAY(2013, 1, 1))],
        "membershiptypeid string, membershipname string, passid long, joindate date, enddate date")
    from starmart.plans.reports import ticket_sales_by_membership

    got = ticket_sales_by_membership(queries.fact_transaction_l0(spark, source), records)
    assert bag(got.collect()) == bag([("M1", "Blue", 1, 1, D("60.00"), D("10.00")),
                                      ("M3", "Gold", 1, 1, D("60.00"), D("10.00")), (None, None, 1, 1, None, None)])


def test_the_old_version_stays_until_the_new_one_is_complete(spark, scratch):
    path = f"{scratch}/table"
    write_table(spark.range(3), path)
    with pytest.raises(Exception, match="stopped"):
        write_table(spark.range(5).selectExpr("if(id < 4, id, raise_error('stopped')) as id"), path)
    assert read_table(spark, path).count() == 3
    write_table(spark.range(7), path)
    assert read_table(spark, path).count() == 7 and is_published(spark, path)
    assert [p.name for p in Path(scratch).iterdir()] == ["table"]


def test_published_tables_are_stored_small(spark, scratch):
    path = f"{scratch}/table"
    for _ in range(2):  # written for the first time, then replaced
        write_table(spark.range(5), path)
        files = [p.name for p in Path(path).glob("*.parquet")]
        assert files and all(name.endswith(".zstd.parquet") for name in files)


def test_building_orphan_audits_starts_no_job(spark, sf0001):
    wh = Warehouse(spark, sf0001)
    tickets, flights = wh.raw("tickets"), wh.raw("flights")  # reading a schema starts a job
    spark.sparkContext.setJobGroup("orphans", "build only")
    quality.orphans(tickets, "flightid", flights, "flightid")
    not_in(tickets, "flightid", flights, "flightid")
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("orphans")) == 0
