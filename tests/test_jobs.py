"""Publishing jobs: schema checks, idempotent cleaning, resumable refresh and
level reconciliation."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import types as T

from minidata import write_sources

from starmart.plans import jobs, queries
from starmart.sources import SOURCE_SCHEMAS, SourceSchemaError


def _bag(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_load_sources_rejects_a_lossy_type_before_writing(spark, scratch):
    src = write_sources(spark, {})
    bad = T.StructType([T.StructField(f.name, T.DoubleType() if f.name == "distance"
                                      else f.dataType) for f in SOURCE_SCHEMAS["routes"]])
    spark.createDataFrame([(1, 10, 1, 2, 1.5, None)], bad).write.mode("overwrite").parquet(
        f"{src}/routes.parquet")
    root = f"{scratch}/run"
    with pytest.raises(SourceSchemaError):
        jobs.load_sources(spark, src, root)
    assert not Path(root).exists()


def test_load_sources_keeps_every_row(spark, sf0001, scratch):
    counts = dict(tuple(r) for r in jobs.load_sources(spark, sf0001, scratch).collect())
    assert counts["tickets"] == spark.read.parquet(f"{sf0001}/tickets.parquet").count()
    assert len(counts) == 12


def test_clean_sources_is_repeatable(spark, sf0001, scratch):
    first = _bag(jobs.clean_sources(spark, sf0001, scratch))
    stored = _bag(spark.read.parquet(f"{scratch}/clean/tickets_2"))
    second = _bag(jobs.clean_sources(spark, sf0001, scratch))
    assert first == second
    assert stored == _bag(spark.read.parquet(f"{scratch}/clean/tickets_2"))
    counts = {r[0]: (r[1], r[2]) for r in first}
    assert counts["promotion_2"][1] == counts["promotion_2"][0] + 1
    assert all(out <= rows_in for name, (rows_in, out) in counts.items() if name != "promotion_2")


def test_audit_sources_counts_each_check(spark, sf0001, scratch):
    counts = dict(tuple(r) for r in jobs.audit_sources(spark, sf0001, scratch).collect())
    assert len(counts) == 16
    assert counts["flight_orphan"] == queries.audit_orphan_ticket_flights(spark, sf0001).count()
    assert counts["airport_duplicates"] == spark.read.parquet(
        f"{scratch}/audit/airport_duplicates").count()


def test_refresh_resumes_after_a_stop(spark, sf0001, scratch):
    root = f"{scratch}/refresh"
    complete = _bag(jobs.refresh_warehouse(spark, sf0001, root))
    names = {r[0] for r in complete}
    assert len(names) == 12 + 17 + 16 + 16
    # A stop during these writes leaves them without their commit marker.
    for table in ("reports/passenger_age_rollup_l0", "warehouse/transaction_fact",
                  "clean/tickets_2"):
        (Path(root) / table / "_SUCCESS").unlink()
    resumed = _bag(jobs.refresh_warehouse(spark, sf0001, root, resume=True))
    assert resumed == complete
    stored = spark.read.parquet(f"{root}/reports/city_route_rank_l2")
    assert _bag(stored) == _bag(queries.city_route_rank_l2(spark, sf0001))
    months = [r.month for r in spark.read.parquet(f"{root}/reports/new_members_by_month_l2")
              .collect()]
    assert months == sorted(months)


def test_levels_reconcile(spark, sf001):
    rows = jobs.reconcile_levels_run(spark, sf001).collect()
    assert [r.measure for r in rows] == [m[0] for m in jobs.RECONCILED_MEASURES]
    assert all(r.agree for r in rows)


def test_refresh_follows_changed_sources_and_keeps_row_order(spark, sf0001, scratch):
    import shutil

    source, root = f"{scratch}/source", f"{scratch}/run"
    shutil.copytree(sf0001, source)
    jobs.refresh_warehouse(spark, source, root)
    passengers = spark.read.parquet(f"{source}/passengers.parquet")
    grown = passengers.union(passengers.withColumn("passid", passengers.passid + 10_000_000)).toPandas()
    Path(f"{source}/passengers.parquet").chmod(0o644)
    grown.astype({"age": "Int32"}).to_parquet(f"{source}/passengers.parquet", index=False)
    counts = dict(tuple(r) for r in jobs.refresh_warehouse(spark, source, root).collect())
    assert counts["passengers_2"] == queries.clean_passengers(spark, source).count()
    assert spark.read.parquet(f"{root}/clean/passengers_2").count() == counts["passengers_2"]
    for name in ("passenger_age_rollup_l2", "agent_profit_cube_l2", "city_route_rank_l0"):
        report = spark.read.parquet(f"{root}/reports/{name}")
        assert len(report.inputFiles()) == 1
    stored = [tuple(r) for r in spark.read.parquet(f"{root}/reports/airport_airline_profit_l2").collect()]
    assert stored == [tuple(r) for r in queries.airport_airline_profit_l2(spark, source).collect()]
