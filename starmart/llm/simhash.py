"""Near-duplicate detection with SimHash fingerprints and ball hashing.

Two fingerprints within ``2 * half`` differing bits have a common variant
within ``half`` bits of each.  Every fingerprint therefore emits all variants
within ``half`` bits, and fingerprints that meet on a variant are near
duplicates.

A variant is shuffled by its leading bits only.  All variants of a fingerprint
that share those bits travel as one row, and the task that receives them
writes out the trailing bits.  That is the same set of variants with a small
fraction of the shuffled rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.graph import connected_components
from .store import stored

#: Variants compared at a time inside a task.
BLOCK_VARIANTS = 1 << 21
_TALLY_ROWS = 1 << 14


def simhash(text: str | None, shingle_words: int = 4, seed: int = 42) -> int:
    """The 64-bit SimHash of a text's word shingles, repeats included.

    Words are separated by ASCII white space and A-Z are lower-cased.  A text
    with fewer words is one shingle; a text without words, or null, gives 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(word) + 1 for word in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = max(len(words) - shingle_words + 1, 1)
    ends = ends[-last:]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(line[a:b], seed) for a, b in zip(starts[:last].tolist(), ends.tolist())],
                      np.uint64)
    tally = np.zeros(64, np.int64)
    for at in range(0, last, _TALLY_ROWS):
        octets = hashes[at:at + _TALLY_ROWS].view(np.uint8).reshape(-1, 8)
        tally += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * tally > last, bitorder="little").view(np.uint64)[0])


def simhash_fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """(doc_id, fingerprint as a signed long) of every document."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([simhash(text.as_py(), shingle_words) for text in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))],
                                             names=["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, fingerprint long")


def flips(bits: int, most: int) -> np.ndarray:
    """All masks over ``bits`` bits with at most ``most`` bits set."""
    return np.array([sum(1 << bit for bit in chosen) for size in range(most + 1)
                     for chosen in combinations(range(bits), size)], np.uint64)


def _meet(prints: np.ndarray, left: np.ndarray, bits: int, masks: dict) -> Iterator[np.ndarray]:
    """Pairs of indexes into ``prints`` that share a variant of the trailing
    ``bits`` bits; ``left`` is how many of them each fingerprint may still flip.

    Large inputs are split on the leading bit, a fingerprint going to the far
    side for one flip, until the variants of a part fit one block and their
    bits and the index fit one 64-bit word.
    """
    def parts(members: np.ndarray, left: np.ndarray, bits: int) -> Iterator[np.ndarray]:
        if len(members) < 2:
            return
        sizes = np.array([sum(math.comb(bits, k) for k in range(most + 1)) for most in range(3)])
        if len(members) >= 1 << (64 - bits) or bits and sizes[left].sum() > BLOCK_VARIANTS:
            side = prints[members] >> np.uint64(bits - 1) & np.uint64(1)
            for value in (0, 1):
                spent = (side != value).astype(left.dtype)
                keep = left >= spent
                yield from parts(members[keep], (left - spent)[keep], bits - 1)
            return
        tail = np.uint64((1 << bits) - 1)
        packed = []
        for most in range(3):
            own = np.flatnonzero(left == most)
            if len(own):
                if (bits, most) not in masks:
                    masks[bits, most] = flips(bits, most)
                variants = (prints[members[own]] & tail)[:, None] ^ masks[bits, most][None, :]
                packed.append((variants << np.uint64(64 - bits) | own.astype(np.uint64)[:, None]).ravel()
                              if bits else own.astype(np.uint64))
        packed = np.sort(np.concatenate(packed))
        variant = packed >> np.uint64(64 - bits) if bits else np.zeros(len(packed), np.uint64)
        same = np.flatnonzero(variant[1:] == variant[:-1])
        if len(same):
            index = np.uint64((1 << (64 - bits)) - 1) if bits else np.uint64(2**64 - 1)
            pair = np.stack([packed[same] & index, packed[same + 1] & index], axis=1).astype(np.int64)
            pair = np.unique(pair[:, 0] * len(members) + pair[:, 1])
            yield members[np.stack(np.divmod(pair, len(members)), axis=1)]

    yield from parts(np.arange(len(prints)), left, bits)


def _stars(prints: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """The pairs' components as (smallest member, other member) rows."""
    nodes, ends = np.unique(pairs, return_inverse=True)
    one, two = ends.reshape(-1, 2).T
    label = np.arange(len(nodes))
    while True:
        low = np.minimum(label[one], label[two])
        after = label.copy()
        np.minimum.at(after, one, low)
        np.minimum.at(after, two, low)
        after = after[after]
        if (after == label).all():
            break
        label = after
    member = np.flatnonzero(label != np.arange(len(nodes)))
    return np.stack([prints[nodes[label[member]]], prints[nodes[member]]], axis=1)


def near_fingerprints(prints: DataFrame, max_bits: int = 4) -> DataFrame:
    """Links between the distinct values of ``prints.fingerprint`` that differ
    in ``max_bits`` (an even number up to 4) bits or fewer.

    Returns pairs (a, b) that connect exactly the fingerprints connected by
    such links; a group of many near copies gives a tree, not all its pairs.
    """
    half = max_bits // 2
    if max_bits not in (0, 2, 4):
        raise ValueError("max_bits must be 0, 2 or 4")
    lead = min(24, max(8, math.ceil(math.log2(prints.count() + 1)) - 6))
    tail = 64 - lead

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        masks: dict = {}

        def links(prefix: int, values: np.ndarray) -> Iterator[pa.RecordBatch]:
            values = np.sort(values)
            spent = np.bitwise_count(values >> np.uint64(tail) ^ np.uint64(prefix)).astype(np.int8)
            for pairs in _meet(values, half - spent, tail, masks):
                close = np.bitwise_count(values[pairs[:, 0]] ^ values[pairs[:, 1]]) <= max_bits
                stars = _stars(values, pairs[close])
                if len(stars):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(column.copy().view(np.int64)) for column in stars.T], names=["a", "b"])

        held, current = [], None
        for batch in batches:
            prefixes = batch.column(0).to_numpy()
            values = batch.column(1).to_numpy().view(np.uint64)
            cuts = np.concatenate(([0], np.flatnonzero(np.diff(prefixes)) + 1, [len(prefixes)]))
            for start, stop in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
                if start == stop:
                    continue
                if current != int(prefixes[start]):
                    if held:
                        yield from links(current, np.concatenate(held))
                    held, current = [], int(prefixes[start])
                held.append(values[start:stop].copy())
        if held:
            yield from links(current, np.concatenate(held))

    masks = F.array(*[F.lit(int(mask)) for mask in flips(lead, half)])
    variants = (prints.select("fingerprint", F.explode(masks).alias("mask"))
                .select(F.shiftrightunsigned("fingerprint", tail).bitwiseXOR(F.col("mask")).alias("lead"),
                        "fingerprint"))
    return (variants.repartition("lead").sortWithinPartitions("lead")
            .mapInArrow(run, "a long, b long").distinct())


def simhash_components(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """Group documents whose SimHash fingerprints are linked.

    Two documents are linked when their fingerprints differ in ``max_bits``
    bits or fewer; groups are the connected components.  Returns one row per
    document: doc_id, fingerprint (16 hex digits) and component_id, the
    smallest doc_id of its group, itself included.  Null and empty texts have
    fingerprint 0 and link like any other; an empty table gives no rows.
    Exact copies share a fingerprint, so only distinct fingerprints are
    compared.
    """
    prints = stored(simhash_fingerprints(docs, shingle_words), "fingerprints")
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct")
    labels = connected_components(near_fingerprints(distinct, max_bits))
    grouped = (distinct.join(labels, distinct.fingerprint == labels.node, "left")
               .select("fingerprint", "first_id",
                       F.coalesce("component", "fingerprint").alias("component")))
    smallest = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    ids = grouped.join(smallest, "component").select("fingerprint", "component_id")
    return (prints.join(ids, "fingerprint")
            .select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
                    "component_id"))


def drop_near_copies(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """Keep one document, the one with the smallest doc_id, of each group of
    :func:`simhash_components`; all columns stay as they are.

    Of rows with equal doc_id and text one stays.  A doc_id with several texts
    goes only if all of them are copies of earlier documents.  Rows without a
    doc_id stay.
    """
    ids = stored(simhash_components(docs, shingle_words, max_bits).where("doc_id is not null").groupBy("doc_id").agg(
        F.every(F.col("doc_id") != F.col("component_id")).alias("is_copy"), F.count("*").alias("n_rows"))
        .where("is_copy or n_rows > 1").withColumnRenamed("doc_id", "known_id"), "copies")
    same_id = docs.doc_id == ids.known_id
    repeated = ids.where("not is_copy")
    if repeated.isEmpty():
        return docs.join(ids, same_id, "left_anti")
    return docs.join(ids, same_id, "left_anti").union(
        docs.join(repeated, same_id, "left_semi").dropDuplicates(["doc_id", "text"]))
