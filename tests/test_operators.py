"""Generic operators on rows built by the tests, checked against brute force."""

from __future__ import annotations

import itertools
import random
from decimal import Decimal

from pyspark.sql import functions as F

from starmart.functions import age_category, fare_class, format_amount
from starmart.operators import (Measure, aggregate_grouping_sets, cube_sets, delete_where,
                                grouping_flag, join_either_endpoint, moving_average, not_in,
                                rollup_sets, running_total, top_k_with_ties, union_by_key,
                                update_where)


def test_delete_keeps_rows_where_predicate_is_null(spark):
    df = spark.createDataFrame([("Y",), ("N",), ("n",), (None,)], "active string")
    kept = delete_where(df, ~F.col("active").isin("Y", "N"))
    assert sorted(r[0] or "" for r in kept.collect()) == ["", "N", "Y"]


def test_update_series_last_match_wins(spark):
    df = spark.createDataFrame([(v, None) for v in [250, 200, 150, 100, None]], "paid int, c int")
    p = F.col("paid")
    out = update_where(df, "c", [(p >= 200, 1), (p.between(150, 200), 2), (p < 150, 3)])
    assert [r.c for r in out.orderBy(F.col("paid").desc_nulls_last()).collect()] == [1, 2, 2, 3, None]


def test_not_in_null_rules(spark):
    child = spark.createDataFrame([(1,), (2,), (None,)], "k long")
    parent = spark.createDataFrame([(1,)], "k long")
    assert [r.k for r in not_in(child, "k", parent, "k").collect()] == [2]
    with_null = spark.createDataFrame([(1,), (None,)], "k long")
    assert not_in(child, "k", with_null, "k").count() == 0
    empty = spark.createDataFrame([], "k long")
    assert not_in(child, "k", empty, "k").count() == 3


def test_either_endpoint_counts_a_loop_once(spark):
    fact = spark.createDataFrame([("A", "B", 10), ("A", "A", 5)], "src string, dst string, p int")
    dim = spark.createDataFrame([("A",), ("B",)], "id string")
    paired = join_either_endpoint(fact, "src", "dst", dim, "id")
    totals = {r.id: r.p for r in paired.groupBy("id").agg(F.sum("p").alias("p")).collect()}
    assert totals == {"A": 15, "B": 10}
    assert paired.count() == 3


def test_union_by_key_adds_only_new_keys(spark):
    a = spark.createDataFrame([(1, "x"), (2, "y")], "sid long, name string")
    b = spark.createDataFrame([(2, "other"), (3, "z")], "did long, name string")
    out = union_by_key(a, b, "sid", "did", "airportid")
    assert out.columns == ["airportid", "name"]
    assert sorted(tuple(r) for r in out.collect()) == [(1, "x"), (2, "y"), (3, "z")]


def _brute_grouping_sets(rows, sets, all_cols):
    out = []
    for s in sets:
        groups = {}
        for r in rows:
            key = tuple(r[c] if c in s else None for c in all_cols)
            groups.setdefault(key, []).append(r)
        for key, members in groups.items():
            flags = tuple(0 if c in s else 1 for c in all_cols)
            out.append(key + (sum(m["m"] for m in members), len(members)) + flags)
    return sorted(out, key=repr)


def test_pre_aggregated_cube_and_rollup_match_brute_force(spark):
    rng = random.Random(7)
    values = ["a", "b", None]
    rows = [{"k": rng.choice([1, 2]), "x": rng.choice(values), "y": rng.choice(values),
             "z": rng.choice(values), "m": rng.randint(-5, 5)} for _ in range(300)]
    df = spark.createDataFrame([(r["k"], r["x"], r["y"], r["z"], r["m"]) for r in rows],
                               "k int, x string, y string, z string, m int")
    measures = [Measure("m", "sum", "m"), Measure("n", "count", "m")]
    cols = ["k", "x", "y", "z"]
    for sets in (cube_sets(["k"], ["x", "y", "z"]), rollup_sets(["k"], ["x", "y", "z"])):
        got = aggregate_grouping_sets(df, sets, measures).select(
            *cols, "m", "n", *[grouping_flag(c) for c in cols])
        actual = sorted((tuple(r) for r in got.collect()), key=repr)
        assert actual == _brute_grouping_sets(rows, sets, cols)
    assert len(cube_sets([], ["a", "b", "c", "d"])) == 16


def test_top_k_keeps_ties(spark):
    df = spark.createDataFrame([(n, float(v)) for n, v in
                                zip("abcde", [50, 40, 30, 30, 20])], "name string, v double")
    top = top_k_with_ties(df, "v", 3, "r")
    assert sorted((r.name, r.r) for r in top.collect()) == [("a", 1), ("b", 2), ("c", 3), ("d", 3)]


def test_running_total_and_moving_average_skip_absent_months(spark):
    df = spark.createDataFrame([(1, 100), (2, 200), (5, 600)], "month int, s int")
    out = (df.withColumn("run", running_total("s", "month"))
           .withColumn("mv2", moving_average("s", "month", 2))
           .withColumn("mv3", moving_average("s", "month", 3)).orderBy("month").collect())
    assert [r.run for r in out] == [100, 300, 900]
    assert [r.mv2 for r in out] == [100, 150, 400]
    assert [r.mv3 for r in out] == [100, 150, 300]


def test_format_amount(spark):
    cases = [(Decimal("123456.5"), "       123,457"), (Decimal("-123456.5"), "      -123,457"),
             (Decimal("0.4"), "             0"), (Decimal("9999999999.4"), " 9,999,999,999"),
             (Decimal("9999999999.5"), "#" * 14), (Decimal("-10000000000"), "#" * 14),
             (None, None)]
    df = spark.createDataFrame([(c[0],) for c in cases], "x decimal(20,4)")
    got = [r[0] for r in df.select(format_amount("x")).collect()]
    assert got == [c[1] for c in cases]


def test_bands(spark):
    ages = spark.createDataFrame([(a,) for a in [10, 11, 17, 18, 60, 61, None]], "age int")
    assert [r[0] for r in ages.select(age_category("age")).collect()] == [1, 2, 2, 3, 3, 4, None]
    paid = spark.createDataFrame(
        [(Decimal(p), Decimal("100.00")) for p in ["149.99", "150.00", "200.00", "200.01"]] +
        [(None, Decimal("100.00"))], "p decimal(12,2), f decimal(12,2)")
    assert [r[0] for r in paid.select(fare_class("p", "f")).collect()] == [3, 2, 2, 1, None]


def test_cube_sets_are_all_subsets():
    sets = cube_sets(["y"], ["a", "b"])
    assert sorted(map(tuple, sets)) == sorted(
        tuple(["y"] + list(c)) for n in range(3) for c in itertools.combinations(["a", "b"], n))


def test_table_changes_and_literal_tables(spark):
    from pyspark.sql import types as T

    from starmart.operators import add_column, append_rows, literal_table, rename_column

    codes = literal_table(spark, [(1, "Child"), (2, "Teenager")], "id int, name string")
    assert [tuple(r) for r in codes.collect()] == [(1, "Child"), (2, "Teenager")]
    assert literal_table(spark, [], "id int").count() == 0
    grown = append_rows(codes, spark.createDataFrame([(3, "Adult")], "a long, b string"))
    assert grown.schema.simpleString() == codes.schema.simpleString() and grown.count() == 3
    added = add_column(codes, "extra", T.DecimalType(4, 2))
    assert added.schema["extra"].dataType == T.DecimalType(4, 2)
    assert all(r.extra is None for r in added.collect())
    assert rename_column(codes, "id", "categoryid").columns == ["categoryid", "name"]


def test_semi_join_and_role_projection(spark):
    from starmart.operators import role_playing, semi_join

    child = spark.createDataFrame([(1,), (1,), (2,), (None,)], "k long")
    parent = spark.createDataFrame([(1,), (1,), (None,)], "k long")
    assert [r.k for r in semi_join(child, "k", parent, "k").collect()] == [1, 1]
    dim = spark.createDataFrame([(7, "X", "Y")], "id long, city string, country string")
    assert role_playing(dim, "id", "s_", ["city", "country"]).columns == [
        "s_key", "s_city", "s_country"]


def test_ratio_and_dense_rank(spark):
    from starmart.operators import rank_desc, ratio

    df = spark.createDataFrame([("a", "x", 5, 2), ("a", "y", 5, 0), ("a", "z", 3, 1),
                                ("b", "w", 1, 1)], "p string, c string, n int, d int")
    out = {r.c: (r.q, r.r) for r in df.select(
        "c", ratio("n", "d").alias("q"), rank_desc("n", ["p"], dense=True).alias("r")).collect()}
    assert out == {"x": (2.5, 1), "y": (None, 1), "z": (3.0, 2), "w": (1.0, 1)}


def test_labels_and_date_keys(spark):
    import datetime as dt

    from starmart.functions import (code_label, date_from_key, date_key, in_year,
                                     year_from_key)
    from starmart.operators import label

    df = spark.createDataFrame([(1,), (2,), (None,)], "c int")
    names = [r[0] for r in df.select(code_label("c", [(1, "One")], "Other")).collect()]
    assert names == ["One", "Other", "Other"]
    cube = aggregate_grouping_sets(df, cube_sets([], ["c"]), [Measure("n", "count", "c")])
    labels = sorted((r[0] or "") for r in cube.select(label("c", "Any")).collect())
    assert labels == ["", "1", "2", "Any"]
    dates = spark.createDataFrame([(dt.date(2011, 3, 5),)], "d date")
    key = dates.select(date_key("d").alias("k")).first().k
    assert key == "05032011"
    back = dates.select(date_from_key(date_key("d")).alias("d")).first().d
    assert back == dt.date(2011, 3, 5)
    days = spark.createDataFrame([(dt.date(1999, 12, 31),), (dt.date(2011, 1, 1),), (None,)],
                                 "d date")
    years = [tuple(r) for r in days.select(year_from_key(date_key("d")),
                                           F.year(date_from_key(date_key("d")))).collect()]
    assert years == [(1999, 1999), (2011, 2011), (None, None)]
    edges = spark.createDataFrame([(dt.date(2010, 12, 31),), (dt.date(2011, 1, 1),),
                                   (dt.date(2011, 12, 31),), (dt.date(2012, 1, 1),), (None,)],
                                  "d date")
    flags = [r[0] for r in edges.select(in_year("d", 2011)).collect()]
    assert flags == [False, True, True, False, None]
