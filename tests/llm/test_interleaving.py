"""Shards with the same mixture of sources."""

from collections import Counter

from starmart.llm.interleaving import interleave


def check_shards(rows, shards: int, source: str = "source") -> None:
    sizes = Counter(row.shard for row in rows)
    assert max(sizes.values()) - min(sizes.get(shard, 0) for shard in range(shards)) <= 1
    for shard, size in sizes.items():
        assert sorted(row.slot for row in rows if row.shard == shard) == list(range(size))
    for name, total in Counter(row[source] for row in rows).items():
        for shard in range(shards):
            assert abs(sum(row[source] == name and row.shard == shard for row in rows) - total / shards) < 2


def test_every_shard_holds_the_mixture(spark):
    # One source has over half of all rows, others a few or one.
    names = ["big"] * 6000 + ["mid"] * 2500 + [None] * 900 + ["small"] * 37 + [""] * 5 + ["one"]
    docs = spark.createDataFrame(list(enumerate(names)), "doc_id long, source string")
    rows = interleave(docs, 8).collect()
    assert sorted(row.doc_id for row in rows) == list(range(len(names)))
    check_shards(rows, 8)
    again = interleave(docs.repartition(5), 8).collect()
    assert sorted(map(str, rows)) == sorted(map(str, again))
    other = interleave(docs, 8, seed=1).collect()
    assert sorted(map(str, rows)) != sorted(map(str, other))
    # A shard is shuffled, not in the order of the ids.
    first = [row.doc_id for row in sorted(rows, key=lambda r: r.slot) if row.shard == 0 and row.source == "big"]
    assert first != sorted(first)


def test_few_repeated_and_null_rows(spark):
    rows = [(1, "a", "x", 5)] * 3 + [(None, None, "y", 6), (2, "a", None, 7)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, bucket string, shard int")
    dealt = interleave(docs, 8, key=("doc_id", "bucket")).collect()
    assert sorted((str(r.doc_id), str(r.source), str(r.bucket)) for r in dealt) == sorted(
        (str(a), str(b), str(c)) for a, b, c, _ in rows)
    assert len({row.shard for row in dealt}) == 5 and {row.slot for row in dealt} == {0}
    assert interleave(docs.limit(0), 8).collect() == []
