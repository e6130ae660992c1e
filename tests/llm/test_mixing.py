"""The mix against a plain computation of its targets and order."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from starmart.llm.mixing import cyclic_schedules, in_training_order, plan_mix


def plain_targets(sizes, weights, most=3):
    total, capped = sum(sizes.values()), {}
    while True:
        rest = total - sum(capped.values())
        free = sum(weights[s] for s in sizes if s not in capped)
        over = {s: most * sizes[s] for s in sizes if s not in capped and rest * weights[s] / free > most * sizes[s]}
        if not over:
            return {s: capped.get(s, rest * weights[s] / free) for s in sizes}
        capped |= over


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(4)
    rows = [(i, " ".join(["w"] * rng.randint(0, 60)) + "\n", rng.choice(["a", "b", "b", "b", "c", "d", None]))
            for i in range(900)]
    rows += [(1000, None, "a"), (1001, "", None), (1002, "one two", "Z"), (1003, "one\ttwo  three", "é")]
    return spark.createDataFrame(rows, "doc_id long, text string, source string").cache()


def test_targets_and_takings(docs):
    plan = plan_mix(docs, cyclic_schedules(docs, [(6.0, 4.0), (1.0, 3.0), (0.5, 1.5)])).collect()
    words = {r.doc_id: len(re.findall(r"[^\x20\x09-\x0D]+", r.text or "")) for r in docs.collect()}
    sizes, taken, target = {}, {}, {}
    for r in plan:
        assert r.size == words[r.doc_id] and r.taken in (0, r.size, 2 * r.size, 3 * r.size)
        assert list(r.moments) == sorted(r.moments) and all(0 <= m <= 1 for m in r.moments)
        sizes[r.source] = sizes.get(r.source, 0) + r.size
        taken[r.source] = taken.get(r.source, 0) + r.taken
        target[r.source] = r.target
    order = sorted((s for s in sizes if s is not None)) + [None]
    want = plain_targets(sizes, {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)})
    for source in sizes:
        assert target[source] == pytest.approx(want[source])
        assert abs(taken[source] - want[source]) <= 30
    assert len(plan) == docs.count()


def test_weights_change_over_time(docs):
    plain = docs.where("source in ('a', 'b')")
    schedules = plain.select("source").distinct().select(
        "source", F.when(F.col("source") == "a", 2.0).otherwise(0.0).alias("start_weight"),
        F.when(F.col("source") == "a", 0.0).otherwise(2.0).alias("end_weight"))
    plan = plan_mix(plain, schedules)
    mixed = in_training_order(plain, plan).collect()
    assert [r.position for r in mixed] == sorted(r.position for r in mixed)
    early = [r.source for r in mixed if r.position < 0.25]
    late = [r.source for r in mixed if r.position > 0.75]
    assert early.count("a") > 3 * early.count("b") and late.count("b") > 3 * late.count("a")


def test_each_row_is_used_as_often_as_planned(spark):
    rows = [(None, f"text {i % 7}", "a") for i in range(20)] + [(1, "same", "a")] * 3 + [(1, "other text", "b"), (2, "x", "b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    plan = plan_mix(docs, cyclic_schedules(docs, [(1.0, 1.0), (4.0, 4.0)]))
    mixed = in_training_order(docs, plan)
    assert mixed.columns == ["doc_id", "text", "source", "position"]
    want = sorted((r.doc_id or 0, r.source, r.size, m) for r in plan.collect() for m in r.moments)
    assert sorted((r.doc_id or 0, r.source, len(r.text.split()), r.position) for r in mixed.collect()) == want
    assert any(i == 0 for i, *_ in want)


def test_empty_table(docs):
    none = docs.limit(0)
    assert plan_mix(none, cyclic_schedules(none, [(1.0, 1.0)])).count() == 0


def test_a_source_that_starts_at_weight_zero_and_columns_of_any_name(spark):
    rows = [(1, None, "late", 7, "k", 1, "m"), (2, "", "late", 7, "k", 1, "m")]
    rows += [(i, "some words here", source, 7, "k", 1, "m") for i, source in enumerate(["late", "early"] * 20, 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, position int, row_key string, "
                                       "nth int, moments string")
    schedules = spark.createDataFrame([("late", 0.0, 2.0), ("early", 2.0, 0.0)],
                                      "source string, start_weight double, end_weight double")
    ordered = in_training_order(docs, plan_mix(docs, schedules))
    assert ordered.columns == ["doc_id", "text", "source", "row_key", "nth", "moments", "position"]
    got = ordered.collect()
    assert sorted(r.doc_id for r in got) == list(range(1, 43)) and {(r.row_key, r.nth, r.moments) for r in got} == {("k", 1, "m")}
    assert [r.position for r in got] == sorted(r.position for r in got)
    mean = lambda source: sum(r.position for r in got if r.source == source)
    assert mean("early") < mean("late")
