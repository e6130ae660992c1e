"""Streamed facts and the merged membership dimension equal their batch
builds, whatever the batches, across restarts and replays."""

from __future__ import annotations

import random

import pyarrow as pa
import pyarrow.parquet as pq

from starmart.plans import queries
from starmart.plans.cleaning import clean_join_records
from starmart.plans.dimensions import membership_scd
from starmart.plans.warehouse import Warehouse
from starmart.sources import SOURCE_SCHEMAS
from starmart.streaming.scd import merge_membership_batch, read_membership_scd


def _bag(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def _write_parts(source_dir, name, folder, parts, seed):
    """Split a source table into ``parts`` files in a shuffled row order, so
    later files also carry older rows."""
    table = pq.read_table(f"{source_dir}/{name}.parquet")
    order = list(range(table.num_rows))
    random.Random(seed).shuffle(order)
    chunks = [order[i::parts] for i in range(parts)]
    for index, chunk in enumerate(chunks):
        pq.write_table(table.take(pa.array(sorted(chunk))), f"{folder}/{name}-{index}.parquet")
    return len(chunks)


def _stream(spark, folder, name):
    return (spark.readStream.schema(SOURCE_SCHEMAS[name]).option("maxFilesPerTrigger", 1)
            .parquet(folder))


def test_scd_merge_equals_rebuild_with_late_and_repeated_batches(spark, sf0001, tmp_path):
    parts = tmp_path / "parts"
    parts.mkdir()
    _write_parts(sf0001, "membershipjoinrecords", str(parts), 4, seed=3)
    wh = Warehouse(spark, sf0001)
    path = str(tmp_path / "dim")
    schema = SOURCE_SCHEMAS["membershipjoinrecords"]
    batches = {f.stem: spark.read.schema(schema).parquet(str(f)) for f in sorted(parts.iterdir())}
    order = ["membershipjoinrecords-2", "membershipjoinrecords-0", "membershipjoinrecords-3",
             "membershipjoinrecords-0", "membershipjoinrecords-1"]
    for batch_id in order:
        merge_membership_batch(spark, batches[batch_id], batch_id, wh.membershiptype_2,
                               wh.promotion_2, path, grain="year")
    assert _bag(read_membership_scd(spark, path)) == _bag(queries.dim_membership_scd(spark, sf0001))


def test_scd_merge_rewrites_only_versions_that_move(spark, sf0001, tmp_path):
    wh = Warehouse(spark, sf0001)
    path = tmp_path / "dim"
    source = wh.raw("membershipjoinrecords").where("joindate >= '2013-01-01' and membershiptypeid is not null")
    kind, day = source.groupBy("membershiptypeid", "joindate").count().where(
        "month(joindate) = 6").orderBy("joindate", "membershiptypeid").first()[:2]
    one = (source.membershiptypeid == kind) & (source.joindate == day)
    files = lambda: {p.relative_to(path) for p in path.rglob("*.parquet")}

    def merge(batch, name):
        before = files()
        merge_membership_batch(spark, batch, name, wh.membershiptype_2, wh.promotion_2, str(path))
        return {p.parts[0] for p in before - files()}

    merge(source.where(~one), "most")
    folders = {p.parts[0] for p in files()}
    own, month = f"part={kind}-d", f"part={kind}-d{day:%Y%m}"
    # A new date moves the later versions of its type.
    assert merge(source.where(one), "late") == {f for f in folders if f.startswith(own) and f >= month}
    # A known date moves none.
    assert merge(source.where(one), "more") == {month}
    assert merge(source.where(one), "more") == set()
    whole = source.union(source.where(one))
    want = membership_scd(clean_join_records(whole), wh.membershiptype_2, wh.promotion_2)
    assert _bag(read_membership_scd(spark, str(path))) == _bag(want)
