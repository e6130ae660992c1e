"""How quality filters interact: what each removes in every order of applying them.

Five filters look at a text: too few words (A), too few different words (B),
too many capitals (C), a symbol that prose does not need (D), and a text that
an earlier document has (E).  Which of them gets the credit for a document that
several would remove depends on their order.  Documents are counted by the set
of filters they fail, and all orders are worked out from these few counts.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .mixing import WORD
from .store import stored

FILTERS = "ABCDE"
LEAST_WORDS = 200
#: Per hundred words, and per hundred characters.
LEAST_DISTINCT, MOST_CAPITALS = 50, 2
SYMBOLS = "[#$%&*|]"
#: Slots of the table that sorts out most texts without a copy, 64 to a row.
COPY_SLOTS = 1 << 24

_SPACE = r"[\x20\x09-\x0D]++"


def _bit(name: str) -> int:
    return 1 << FILTERS.index(name)


def text_failures(text: Column) -> Column:
    """The filters among A to D that a text fails, as a sum of bits."""
    words = F.regexp_count(text, F.lit(WORD))
    # Blanks at either end give an empty entry, which is not a word.
    distinct = F.size(F.array_remove(F.array_distinct(F.split(text, _SPACE)), ""))
    capitals = F.length(text) - F.length(F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", ""))
    fails = {"A": words < LEAST_WORDS, "B": distinct * 100 < words * LEAST_DISTINCT,
             "C": capitals * 100 > F.length(text) * MOST_CAPITALS, "D": text.rlike(SYMBOLS)}
    return sum((F.when(fail, _bit(name)).otherwise(0) for name, fail in fails.items()), F.lit(0))


def later_copies(docs: DataFrame, hashes: DataFrame) -> DataFrame:
    """The rows of ``docs`` (doc_id, text, text_hash and others) whose text a
    smaller doc_id has.  ``hashes`` has doc_id and text_hash of all rows.

    Only texts whose hash repeats are compared.  They are found with a table of
    bits, one for each of ``COPY_SLOTS`` slots that a repeated hash falls into;
    it never has more than ``COPY_SLOTS`` / 64 rows, so every task can hold it.
    A slot shared by chance only means that a text is compared in vain.
    """
    slot, bit = F.pmod(F.shiftright("text_hash", 6), F.lit(COPY_SLOTS // 64)), F.col("text_hash").bitwiseAND(63)
    repeated = hashes.groupBy("text_hash").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"))
    slots = repeated.where("low < high").groupBy(slot.alias("slot")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(text_hash & 63 as int))")).alias("bits"))
    likely = (docs.withColumns({"slot": slot, "bit": bit.cast("int")}).join(F.broadcast(stored(slots, "copy-slots")), "slot")
              .where(F.expr("getbit(bits, bit) = 1")).drop("slot", "bit", "bits"))
    # Stored, so that a text with very many copies can be split in the join.
    first = stored(likely.groupBy("text_hash", "text").agg(F.min("doc_id").alias("first_id")), "first-texts").alias("f")
    here = likely.alias("d")
    return here.join(first, (F.col("d.text_hash") == F.col("f.text_hash")) & (F.col("d.text") == F.col("f.text"))
                     & (F.col("f.first_id") < F.col("d.doc_id")), "left_semi")


def failure_sets(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents counted by the set of filters they fail: part (the source, an
    empty string for null), failures (bits, A the lowest), good, toxic and n.

    ``docs`` has doc_id, source and text, ``labels`` has doc_id, quality and
    toxic; good and toxic tell whether these are 1.  A null text is an empty
    one.  Rows without a doc_id are no copies and have none.  Rows that repeat a
    doc_id are counted each, and are not copies of each other.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.coalesce("source", F.lit("")).alias("part"),
                       F.coalesce("text", F.lit("")).alias("text")).withColumn("text_hash", F.xxhash64("text"))
    judged = stored(docs.select("doc_id", "part", "text_hash", text_failures(F.col("text")).alias("failures")), "failures")
    copies = later_copies(docs, judged)
    key = ["doc_id", "part", "text_hash"]
    by_row = (judged.select(*key, "failures", F.lit(1).alias("rows"))
              .union(copies.select(*key, F.lit(_bit("E")), F.lit(0)))
              .groupBy(*key).agg(F.bit_or("failures").alias("failures"), F.sum("rows").alias("rows")))
    marks = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    false = F.lit(False)
    return (by_row.join(marks, "doc_id", "left")
            .groupBy("part", "failures", F.coalesce("good", false).alias("good"), F.coalesce("toxic", false).alias("toxic"))
            .agg(F.sum("rows").alias("n")))


def audit_orders(sets: DataFrame) -> DataFrame:
    """What each filter does at each step of every order, from failure sets.

    Returns per part, filter_order (such as ``CABED``) and step (from 1): kept,
    removed, redundant (fail here but were removed before), unique_fails (fail
    this filter alone), good_lost, toxic_lost, and shapley, what the filter
    removes summed over all orders.  No documents give no rows.
    """
    steps = [(order, i + 1, sum(map(_bit, order[:i])), _bit(order[i]))
             for order in map("".join, permutations(FILTERS)) for i in range(len(order))]
    names = ("filter_order", "step", "earlier", "own")
    plan = F.from_json(F.lit("[" + ",".join(
        '{"filter_order":"%s","step":%d,"earlier":%d,"own":%d}' % step for step in steps) + "]"),
        "array<struct<filter_order:string,step:int,earlier:int,own:int>>")
    rows = sets.select("*", F.explode(plan).alias("plan")).select("part", "failures", "good", "toxic", "n",
                                                                   *[F.col(f"plan.{name}") for name in names])
    fails = F.col("failures").bitwiseAND(F.col("own")) != 0
    before = F.col("failures").bitwiseAND(F.col("earlier")) != 0
    count = lambda condition: F.sum(F.when(condition, F.col("n")).otherwise(0)).cast("long")
    # Of the filters that a document fails, each comes first in an equal share of the orders.
    share = F.when(fails, F.col("n") * (len(steps) // len(FILTERS)) / F.bit_count("failures")).otherwise(0)
    return rows.groupBy("part", "filter_order", "step").agg(
        count(~fails & ~before).alias("kept"), count(fails & ~before).alias("removed"),
        count(fails & before).alias("redundant"), count(F.col("failures") == F.col("own")).alias("unique_fails"),
        count(fails & ~before & F.col("good")).alias("good_lost"),
        count(fails & ~before & F.col("toxic")).alias("toxic_lost"), F.sum(share).cast("long").alias("shapley"))
