"""Results stay whole and exact when one key holds a large share of the rows
and adaptive execution splits the skewed join partitions."""

from __future__ import annotations

import random
from collections import Counter

from minidata import DAY, D, write_sources
from pyspark.sql import functions as F

from starmart.plans import queries
from starmart.sources import SOURCE_SCHEMAS

SKEW_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def _skewed_sources(spark) -> str:
    """Made-up tickets: passenger 1 (a shared guest account) holds a third of
    them, flight 1 (a shuttle) another third, plus repeats and a NULL payment."""
    rnd = random.Random(7)
    flights = [(f, 1 + f % 3, "T1", DAY(2010, 1 + f % 12, 1 + f % 28), D(f"{50 + f}.00"))
               for f in range(1, 41)]
    passengers = [(p, 5 + p % 70, f"N{p % 4}") for p in range(1, 301)]
    tickets = []
    for i in range(600):
        tickets.append((rnd.randint(1, 40), 1, D(f"{rnd.randint(10, 400)}.00")))
    for i in range(700):
        tickets.append((1, rnd.randint(2, 300), D(f"{rnd.randint(10, 400)}.00")))
    for i in range(700):
        tickets.append((rnd.randint(1, 40), rnd.randint(2, 300), D(f"{rnd.randint(10, 400)}.00")))
    tickets.append((1, 1, None))
    source = write_sources(spark, {
        "routes": [(1, 10, 1, 2, D("100.00"), D("10.00")), (2, 10, 2, 3, D("200.00"), D("20.00")),
                   (3, 10, 3, 1, D("300.00"), D("30.00"))],
        "flights": flights, "passengers": passengers,
    })
    # Several files: a partition is split by the tasks that wrote it.
    (spark.createDataFrame(tickets, SOURCE_SCHEMAS["tickets"]).repartition(8)
     .write.mode("overwrite").parquet(f"{source}/tickets.parquet"))
    return source


def test_facts_exact_under_skew_splitting(spark):
    src = _skewed_sources(spark)
    names = ("fact_transaction_l0", "fact_transaction_l2", "passenger_age_rollup_corrected")
    rows = lambda name: sorted(map(repr, getattr(queries, name)(spark, src).collect()))
    plain = {name: rows(name) for name in names}
    before = {k: spark.conf.get(k, None) for k in SKEW_CONF}
    for k, v in SKEW_CONF.items():
        spark.conf.set(k, v)
    try:
        for name in names[:2]:
            fact = getattr(queries, name)(spark, src)
            fact.collect()
            plan = fact._jdf.queryExecution().executedPlan().toString().partition("== Initial Plan ==")[0]
            split = [line for line in plan.splitlines() if "Join(skew=true)" in line]
            # Tickets are not sorted to meet the passengers: the guest account's would fill one task's memory.
            want = {("passid", "ShuffledHashJoin")}
            # They are dealt out to meet the flights, so that a task sorts no more of them in a larger table.
            dealt = "hashpartitioning(flightid" if name == "fact_transaction_l2" else "slice"
            assert [line for line in plan.splitlines() if "SortMergeJoin [flightid" in line]
            assert [line for line in plan.splitlines() if "hashpartitioning(flightid" in line and dealt in line
                    and "nationality" not in line and "BY_NUM" in line]
            assert len(split) == len(want) and want == {
                (key, join) for key in ("passid", "flightid") for join in ("ShuffledHashJoin", "SortMergeJoin")
                for line in split if key in line.partition("]")[0] and join in line}
        for name in names:
            assert rows(name) == plain[name]
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def test_detail_fact_cuts_a_crowded_flight_into_slices(spark, monkeypatch):
    from starmart.plans import facts

    src = _skewed_sources(spark)
    want = sorted(map(repr, queries.fact_transaction_l0(spark, src).collect()))
    monkeypatch.setattr(facts, "GROUPED_ROWS", 100)
    before = {k: spark.conf.get(k, None) for k in SKEW_CONF}
    for k in list(SKEW_CONF)[:2]:
        spark.conf.set(k, "-1")
    try:
        fact = queries.fact_transaction_l0(spark, src)
        tasks = Counter((row.flightid, row.task) for row in fact.withColumn("task", F.spark_partition_id()).collect())
        crowded = [rows for (flight, _), rows in tasks.items() if flight == 1]
        # Flight 1 has a third of all rows; no task gets more than a few slices of it.
        assert len(crowded) >= 4 and max(crowded) < sum(crowded) / 2
        assert len({task for _, task in tasks}) > 8
        assert sorted(map(repr, fact.collect())) == want
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def test_join_records_are_dealt_out_once_before_they_are_summed(spark, monkeypatch, sf0001):
    from starmart.plans import facts

    want = sorted(map(repr, queries.fact_membership_l0(spark, sf0001).collect()))
    monkeypatch.setattr(facts, "GROUPED_ROWS", 10)
    fact = queries.fact_membership_l0(spark, sf0001)
    plan = fact._jdf.queryExecution().executedPlan().toString()
    dealt = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line and "joindate" in line]
    assert not dealt and [line for line in plan.splitlines()
                          if "hashpartitioning(passid" in line and "REPARTITION_BY_NUM" in line]
    assert sorted(map(repr, fact.collect())) == want


def test_summary_fact_deals_tickets_out_before_grouping_them(spark, monkeypatch):
    from starmart.plans import facts

    src = _skewed_sources(spark)
    want = sorted(map(repr, queries.fact_transaction_l2(spark, src).collect()))
    monkeypatch.setattr(facts, "GROUPED_ROWS", 100)
    fact = queries.fact_transaction_l2(spark, src)
    plan = fact._jdf.queryExecution().executedPlan().toString()
    assert [line for line in plan.splitlines() if ", 21), REPARTITION_BY_NUM" in line and "nationality" in line]
    assert sorted(map(repr, fact.collect())) == want


def test_summary_fact_deals_groups_out_before_flights_meet_them(spark, monkeypatch):
    from starmart.plans import facts

    src = _skewed_sources(spark)
    want = sorted(map(repr, queries.fact_transaction_l2(spark, src).collect()))
    monkeypatch.setattr(facts, "GROUPED_ROWS", 100)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        fact = queries.fact_transaction_l2(spark, src)
        plan = fact._jdf.queryExecution().executedPlan().toString()
        dealt = [line for line in plan.splitlines() if "hashpartitioning(flightid" in line and ", 21)" in line
                 and "nationality" not in line]
        assert len(dealt) == 2  # the groups and the flights: the more tickets, the more tasks
        assert sorted(map(repr, fact.collect())) == want
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_guest_tickets_meet_passengers_before_wide_flight_columns(spark):
    from starmart.plans.warehouse import Warehouse

    plan = Warehouse(spark, _skewed_sources(spark)).ticket_rows._jdf.queryExecution().optimizedPlan().toString()
    joins = [line for line in plan.splitlines() if "Join Inner" in line]
    assert "flightid" in joins[0] and "passid" in joins[1]


def test_route_sales_deal_tickets_out_before_summing_them(spark, monkeypatch):
    from starmart.plans import facts, sales

    src = _skewed_sources(spark)
    want = sorted(map(repr, sales.route_sales_trend_run(spark, src).collect()))
    monkeypatch.setattr(facts, "GROUPED_ROWS", 100)
    trend = sales.route_sales_trend_run(spark, src)
    plan = trend._jdf.queryExecution().executedPlan().toString()
    assert [line for line in plan.splitlines() if ", 21), REPARTITION_BY_NUM" in line and "passid" in line]
    assert sorted(map(repr, trend.collect())) == want


def test_tickets_are_not_sorted_to_be_cleaned(spark):
    src = _skewed_sources(spark)
    want = sorted(map(repr, queries.clean_tickets(spark, src).collect()))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        kept = queries.clean_tickets(spark, src)
        plan = kept._jdf.queryExecution().executedPlan().toString()
        assert "ShuffledHashJoin" in plan and "SortMergeJoin" not in plan
        assert sorted(map(repr, kept.collect())) == want and len(want) == 2001
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_sales_meet_memberships_without_sums_per_day(spark):
    """Sales are shuffled once by passenger, and the guest account's can be split."""
    from starmart.plans.reports import ticket_sales_by_membership

    src = _skewed_sources(spark)
    records = spark.createDataFrame(
        [("M1_1", "Blue", p, DAY(2010, 1, 1), DAY(2010, 6, 30)) for p in range(1, 200)],
        "membershiptypeid string, membershipname string, passid long, joindate date, enddate date")
    report = lambda: ticket_sales_by_membership(queries.fact_transaction_l0(spark, src), records)
    want = sorted(map(repr, report().collect()))
    assert len(want) == 2
    before = {k: spark.conf.get(k, None) for k in SKEW_CONF}
    for k, v in SKEW_CONF.items():
        spark.conf.set(k, v)
    try:
        sales = report()
        assert sorted(map(repr, sales.collect())) == want
        plan = sales._jdf.queryExecution().executedPlan().toString().partition("== Initial Plan ==")[0]
        assert [line for line in plan.splitlines() if "ShuffledHashJoin(skew=true)" in line and "holder" in line]
        assert not [line for line in plan.splitlines() if "hashpartitioning(passid" in line and "dateid" in line]
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
