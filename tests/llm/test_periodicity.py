"""Runs of repeated words, compared with a search over all periods."""

import random

from starmart.llm.periodicity import collapse_runs
from starmart.llm.queries import run_summaries


def plain_runs(words: list[str], least: int = 12) -> list[tuple[int, int, int]]:
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        for i in range(len(words) - period + 1):
            if i == len(words) - period or words[i] != words[i + period]:
                if i + period - start >= max(least, 2 * period):
                    found.setdefault((start, i + period), period)
                start = i + 1
    return sorted((start, stop - start, period) for (start, stop), period in found.items())


def plain_collapse(words: list[str], runs: list[tuple[int, int, int]]) -> str:
    gone = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(word for i, word in enumerate(words) if i not in gone)


def test_runs_equal_a_search_over_all_periods(spark):
    pick = random.Random(7)
    texts = []
    for _ in range(400):
        words = [pick.choice("abcdefgh"[:pick.choice((1, 2, 3, 8))]) for _ in range(pick.choice((0, 3, 15, 60)))]
        start, period = pick.randrange(len(words) + 1), pick.randint(1, 9)
        texts.append(" ".join(words[:start] + [words[start + i % min(period, len(words) - start)]
                                               for i in range(len(words) - start)]))
    texts += ["  a  b\ta b\na b a b a b a b ", "é é é é é é é é é é é é", "A a " * 10, "x " * 40_000]
    rows = collapse_runs(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert len(rows) == len(texts)
    for row in rows:
        words = texts[row.doc_id].split()
        wanted = [(0, 40_000, 1)] if len(words) == 40_000 else plain_runs(words)
        assert [tuple(run) for run in row.runs] == wanted
        assert row.collapsed == plain_collapse(words, wanted)


def test_null_empty_and_repeated_rows(spark):
    rows = [(1, None, "s"), (2, "", "s"), (3, " \t\n ", "s"), (None, "b " * 12, "s"), (4, "b " * 12, None), (4, "b " * 12, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    found = sorted(((r.doc_id, [tuple(run) for run in r.runs], r.collapsed) for r in collapse_runs(docs).collect()), key=str)
    run = [(0, 12, 1)]
    assert found == sorted([(1, [], ""), (2, [], ""), (3, [], ""), (None, run, "b"), (4, run, "b"), (4, run, "b")], key=str)
    assert collapse_runs(docs.limit(0)).collect() == []


def test_summary_names_the_longest_run_and_of_equals_the_first(spark):
    text = "a b " * 6 + "x " + "c d e " * 4 + "y"
    row, none = sorted(run_summaries(spark.createDataFrame([(1, text), (2, "short")], "doc_id long, text string")).collect())
    assert (row.n_runs, row.start, row.length, row.period, row.exponent_milli) == (2, 0, 12, 2, 6000)
    assert (none.n_runs, none.start, none.length, none.period, none.exponent_milli) == (0, None, None, None, None)
