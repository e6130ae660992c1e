"""Remove passages that a document repeats from an earlier one.

Every window of consecutive words has an anchor: the smallest hash among its
short word sequences.  The anchor depends on the window's words only, so equal
windows share it.  Neighbouring windows mostly share one too and form a run,
which is what is shuffled, one row for dozens of windows.

If all runs of an anchor hold the same words, the whole run is settled at
once.  Only around the edges of a repeated passage, where runs of one anchor
differ, are single windows compared.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .store import stored
from .words import word_groups, word_hashes

#: Words of the sequences that anchor a window.
ANCHOR_WORDS = 12

_BASE = 0xD1342543DE82EF95
_RESULT = "doc_id long, n_words long, n_removed long, kept_sha256 string"


def _powers(size: int, base: int) -> np.ndarray:
    steps = np.full(size, base, np.uint64)
    steps[0] = 1
    return np.cumprod(steps, dtype=np.uint64)


class _Hasher:
    """Hashes of word ranges of one sequence of word hashes."""

    def __init__(self, words: np.ndarray):
        self.total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(words * _powers(len(words), _BASE),
                                                                       dtype=np.uint64)))
        self.inverse = _powers(len(words) + 1, pow(_BASE, -1, 1 << 64))

    def ranges(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        value = (self.total[stop] - self.total[start]) * self.inverse[start]
        value ^= value >> np.uint64(32)
        value *= np.uint64(0xD6E8FEB86659FD93)
        return value ^ value >> np.uint64(32)


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    done = 1
    while done < width:
        step = min(done, width - done)
        values = np.minimum(values[:-step], values[step:])
        done += step
    return values


def runs_of_windows(words: np.ndarray, first: np.ndarray, window: int) -> tuple[np.ndarray, ...]:
    """(row, start within the row, windows, anchor, context) of every run;
    the context is a hash of all words that the run's windows cover."""
    short = min(ANCHOR_WORDS, window)
    if len(words) < window:
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    hasher = _Hasher(words)
    place = np.arange(len(words) - short + 1)
    anchors = _sliding_min(hasher.ranges(place, place + short), window - short + 1)
    row = np.searchsorted(first, np.arange(len(anchors)), "right") - 1
    valid = np.arange(len(anchors)) + window <= first[row + 1]
    begins = valid.copy()
    begins[1:] &= (anchors[1:] != anchors[:-1]) | (row[1:] != row[:-1]) | ~valid[:-1]
    start = np.flatnonzero(begins)
    count = np.add.reduceat(valid, start, dtype=np.int64) if len(start) else np.zeros(0, np.int64)
    context = hasher.ranges(start, start + count + window - 1)
    return row[start], start - first[row[start]], count, anchors[start].view(np.int64), context.view(np.int64)


def _places(runs: np.ndarray) -> np.ndarray:
    """Where each window of the runs begins."""
    start, count = runs >> 32, runs & 0xFFFFFFFF
    return np.repeat(start - np.cumsum(count) + count, count) + np.arange(count.sum())


def _digest(text: str | None, removed: np.ndarray) -> str:
    words = (text or "").encode().split()
    kept = words if not removed.any() else [words[i] for i in np.flatnonzero(~removed)]
    return hashlib.sha256(b" ".join(kept)).hexdigest()


def _covered(size: int, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    edges = np.bincount(starts, minlength=size + 1) - np.bincount(starts + lengths, minlength=size + 1)
    return np.cumsum(edges[:size]) > 0


def remove_repeated_passages(docs: DataFrame, window: int = 50) -> DataFrame:
    """Remove every word that lies in a window of ``window`` consecutive words
    which also occurs in a document with a smaller doc_id.

    Words are separated by ASCII white space and compared as they are.
    Windows are judged on the input, not on what is left of it.  Returns one
    row per document: doc_id, n_words, n_removed and kept_sha256, the digest
    of the kept words joined by one space.  Null and empty texts, texts shorter
    than a window and rows without a doc_id lose nothing.  Rows that share a
    doc_id, whether their texts are equal or not, are not copies of each other;
    each is compared with the documents before it.  Windows are compared by
    64-bit hashes.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")

    def find_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, first = word_hashes(batch.column(1), exact=True)
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for one, two in word_groups(first):
                row, start, count, anchor, context = runs_of_windows(
                    words[first[one]:first[two]], first[one:two + 1] - first[one], window)
                if len(row):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(column) for column in (ids[one + row], start << 32 | count, anchor, context)],
                        names=["doc_id", "run", "anchor", "context"])

    runs = stored(docs.where("doc_id is not null").mapInArrow(
        find_runs, "doc_id long, run long, anchor long, context long"), "passage-runs")
    # Stored, so that the joins below have sides of their own, whose hot keys
    # adaptive execution can split.
    shared = stored(runs.groupBy("anchor").agg(
        F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"),
        (F.min("context") != F.max("context")).alias("differs")).where("first_id < last_id"), "shared-anchors")
    run = F.struct("run", "context")
    found = (runs.join(shared, "anchor").where("differs or doc_id > first_id").groupBy("doc_id").agg(
        F.collect_list(F.when(~F.col("differs"), run)).alias("settled"),
        F.collect_list(F.when(F.col("differs"), run)).alias("open")))

    def own_runs(found: pa.ListScalar, hasher: _Hasher) -> np.ndarray:
        """The found runs that are of this text, not of another one with the
        same doc_id."""
        if not found.is_valid or not len(found):
            return np.zeros(0, np.int64)
        run, context = (found.values.field(name).to_numpy() for name in ("run", "context"))
        start, stop = run >> 32, (run >> 32) + (run & 0xFFFFFFFF) + window - 1
        fits = stop < len(hasher.total)
        fits[fits] = hasher.ranges(start[fits], stop[fits]).view(np.int64) == context[fits]
        return np.unique(run[fits])

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, first = word_hashes(batch.column(1), exact=True)
            rows = []
            for i, (doc_id, text, settled, unclear) in enumerate(zip(*(column for column in batch.columns))):
                own, text = words[first[i]:first[i + 1]], text.as_py()
                hasher = _Hasher(own) if settled.is_valid else None
                spans, unclear = own_runs(settled, hasher), own_runs(unclear, hasher)
                if len(unclear):
                    places = _places(unclear)
                    hashes = hasher.ranges(places, places + window).view(np.int64)
                    rows.append((doc_id.as_py(), len(own), None, None, text, spans, unclear, hashes))
                else:
                    gone = _covered(len(own), spans >> 32, (spans & 0xFFFFFFFF) + window - 1)
                    rows.append((doc_id.as_py(), len(own), int(gone.sum()), _digest(text, gone), None, None, None, None))
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)] if rows
                else [pa.array([], kind) for kind in kinds], names=names)

    longs = pa.list_(pa.int64())
    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string(), longs, longs, longs]
    names = ["doc_id", "n_words", "n_removed", "kept_sha256", "text", "settled", "open", "hashes"]
    judged = stored(docs.join(found, "doc_id", "left").mapInArrow(
        settle, f"{_RESULT}, text string, settled array<long>, open array<long>, hashes array<long>"), "passages")

    windows = judged.where("hashes is not null").select("doc_id", F.explode("hashes").alias("hash"))
    earliest = stored(windows.groupBy("hash").agg(F.min("doc_id").alias("first_id")), "first-windows")
    repeats = (windows.join(earliest, "hash").where("first_id < doc_id")
               .groupBy("doc_id").agg(F.collect_list("hash").alias("repeated")))

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, size, text, settled, unclear, hashes, repeated in zip(*(column for column in batch.columns)):
                size, text, spans = size.as_py(), text.as_py(), settled.values.to_numpy()
                places = _places(unclear.values.to_numpy())
                places = places[np.isin(hashes.values.to_numpy(), repeated.values.to_numpy())
                                if repeated.is_valid else np.zeros(len(places), bool)]
                gone = _covered(size, np.concatenate((spans >> 32, places)),
                                np.concatenate(((spans & 0xFFFFFFFF) + window - 1, np.full(len(places), window))))
                rows.append((doc_id.as_py(), size, int(gone.sum()), _digest(text, gone)))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)],
                                                 names=names[:4])

    unclear = (judged.where("hashes is not null")
               .select("doc_id", "n_words", "text", "settled", "open", "hashes")
               .join(repeats, "doc_id", "left").mapInArrow(finish, _RESULT))
    return judged.where("hashes is null").select("doc_id", "n_words", "n_removed", "kept_sha256").union(unclear)
