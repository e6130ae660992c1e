"""Repeated passages against a dictionary of all windows."""

from __future__ import annotations

import hashlib
import random

import pytest

from starmart.llm.passages import remove_repeated_passages


def brute_force(docs, n):
    words = {i: (t or "").encode().split() for i, t in docs}
    first = {}
    for i in sorted(words):
        for k in range(len(words[i]) - n + 1):
            first.setdefault(tuple(words[i][k:k + n]), i)
    out = {}
    for i, own in words.items():
        gone = set()
        for k in range(len(own) - n + 1):
            if first[tuple(own[k:k + n])] < i:
                gone.update(range(k, k + n))
        kept = b" ".join(w for k, w in enumerate(own) if k not in gone)
        out[i] = (len(own), len(gone), hashlib.sha256(kept).hexdigest())
    return out


@pytest.mark.parametrize("window", [5, 20, 50])
def test_equals_brute_force(spark, window):
    rng = random.Random(window)
    fresh = lambda n: [rng.choice("abcdefghij") + str(rng.randrange(400)) for _ in range(n)]
    shared = [fresh(rng.randint(window - 3, 4 * window)) for _ in range(12)]
    docs = []
    for i in range(150):
        text = []
        for _ in range(rng.randint(0, 4)):
            part = rng.choice(shared)
            cut = rng.randrange(len(part)) if rng.random() < 0.4 else 0
            text += fresh(rng.randint(0, 80)) + part[cut:]
            if rng.random() < 0.3 and text:
                text[rng.randrange(len(text))] = "changed"
        docs.append((i, rng.choice([" ", "\n", " \t"]).join(text)))
    docs += [(200 + i, docs[i][1]) for i in range(0, 60, 3)]
    docs += [(300, None), (301, ""), (302, "same " * 300), (303, "same " * 200), (304, "é x " * 90), (305, "é x " * 90)]
    rng.shuffle(docs)
    got = remove_repeated_passages(spark.createDataFrame(docs, "doc_id long, text string"), window).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in got} == brute_force(docs, window)
    assert len(got) == len(docs)


def test_empty_table(spark):
    assert remove_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_rows_that_share_an_id(spark):
    rng = random.Random(8)
    fresh = lambda n: " ".join(str(rng.randrange(10**6)) for _ in range(n))
    early, long, short = fresh(90), fresh(400), fresh(70)
    cut = " ".join(early.split()[20:])  # differs from the first document around its edges
    rows = [(1, early), (2, f"{long} {cut} {short}"), (2, f"{short} {early}"), (2, short), (2, short),
            (3, f"{cut} {fresh(5)}"), (None, early), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted(((r.doc_id or 0, r.n_words, r.n_removed) for r in remove_repeated_passages(docs).collect()))
    assert got == [(0, 0, 0), (0, 90, 0), (1, 90, 0), (2, 70, 0), (2, 70, 0), (2, 160, 90), (2, 540, 70), (3, 75, 70)]
