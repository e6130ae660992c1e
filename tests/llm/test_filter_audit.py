"""The audit of filter orders, compared with applying the filters one by one."""

import random
import re
from collections import Counter
from itertools import permutations

from starmart.llm.filter_audit import audit_orders, failure_sets

LABELS = "doc_id long, quality int, toxic int"


def plain_failures(docs) -> list[set[str]]:
    failures = []
    for doc_id, _, text in docs:
        text = text or ""
        words = [word for word in re.split(r"[ \t\n\x0b\f\r]+", text) if word]
        fails = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
                 "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text), "D": bool(re.search(r"[#$%&*|]", text)),
                 "E": any(other is not None and doc_id is not None and other < doc_id and (own or "") == text
                          for other, _, own in docs)}
        failures.append({name for name, fail in fails.items() if fail})
    return failures


def plain_audit(docs, labels) -> dict:
    marks, result, by_filter = {row[0]: row[1:] for row in labels}, Counter(), Counter()
    orders = ["".join(order) for order in permutations("ABCDE")]
    for (doc_id, source, _), fails in zip(docs, plain_failures(docs)):
        good, toxic = marks.get(doc_id, (0, 0))
        for order in orders:
            gone = False
            for step, name in enumerate(order, 1):
                key = (source or "", order, step)
                result[key, "removed"] += not gone and name in fails
                result[key, "good_lost"] += not gone and name in fails and good == 1
                result[key, "toxic_lost"] += not gone and name in fails and toxic == 1
                result[key, "redundant"] += gone and name in fails
                result[key, "unique_fails"] += fails == {name}
                by_filter[source or "", name] += not gone and name in fails
                gone = gone or name in fails
                result[key, "kept"] += not gone
    for source in {source or "" for _, source, _ in docs}:
        for order in orders:
            for step, name in enumerate(order, 1):
                result[(source, order, step), "shapley"] = by_filter[source, name]
    return result


def test_equals_applying_every_order(spark):
    pick = random.Random(3)
    words = [f"w{i}" for i in range(400)] + ["GOOD", "A$", "é"]
    texts = [" ".join(pick.choices(words[:pick.choice((40, 403))], k=pick.choice((5, 199, 200, 260)))) for _ in range(40)]
    texts += [None, "", " \n", "a" + " b" * 250, "Ab" + "c" * 98, "ABb" + "c" * 97]
    docs = [(i, pick.choice(("x", "y", None, "")), pick.choice(texts)) for i in pick.sample(range(10**6), 150)]
    docs += [docs[0], (docs[1][0], "x", docs[2][2]), (None, "x", docs[3][2])]
    labels = [(doc[0], pick.choice((0, 1, None)), pick.choice((0, 1))) for doc in docs[:80]]
    rows = audit_orders(failure_sets(spark.createDataFrame(docs, "doc_id long, source string, text string"),
                                     spark.createDataFrame(labels[1:], LABELS))).collect()
    wanted = plain_audit(docs, labels[1:])
    assert len(rows) == 600 * len({source or "" for _, source, _ in docs})
    for row in rows:
        for name in ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"):
            assert row[name] == wanted[(row.part, row.filter_order, row.step), name], (row, name)


def test_empty_tables_and_clashing_columns(spark):
    docs = spark.createDataFrame([(1, "s", "a", 1), (2, "s", "a", 2)],
                                 "doc_id long, source string, text string, failures int")
    labels = spark.createDataFrame([], LABELS)
    rows = {(row.filter_order, row.step): row for row in audit_orders(failure_sets(docs, labels)).collect()}
    assert len(rows) == 600 and rows["ABCDE", 1].removed == 2 and rows["EABCD", 1].removed == 1
    assert audit_orders(failure_sets(docs.limit(0), labels)).collect() == []
