"""Find stretches of a text that repeat with a fixed period, and collapse them.

The words of many texts are sorted together as one suffix array.  A repeat of
a period p ends in a square, two equal halves of p words, that the next word
breaks.  Its halves then begin with exactly p common words, so they lie on
both sides of a place of the suffix array whose common prefix is p words long.
For each such place the smaller side is searched: does the suffix p words
before or after lie on the other side?  Every square found is rotated to the
left as far as the period holds, which gives the whole run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .words import word_groups, word_hashes

#: Runs of fewer words are left alone.
LEAST_WORDS = 12
#: Suffixes looked up at a time.
LOOKUPS = 1 << 20


def _with_ends(words: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number the words from 0, put an end that occurs nowhere else after each
    text, and return this sequence with the start of each text in it."""
    texts = len(first) - 1
    text_of = np.repeat(np.arange(texts), np.diff(first))
    # Words of different texts need not be compared; telling them apart keeps
    # copies of one text from being sorted to their full length.
    own = words ^ (text_of.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    symbols = np.empty(len(words) + texts, np.int64)
    symbols[np.arange(len(words)) + text_of] = np.unique(own, return_inverse=True)[1]
    symbols[first[1:] + np.arange(texts)] = len(words) + np.arange(texts)
    return symbols, first + np.arange(texts + 1)


def _places(ordered: np.ndarray, slots: np.ndarray) -> np.ndarray:
    """For keys in order, the slot of the first equal key."""
    return slots[np.maximum.accumulate(np.where(np.diff(ordered, prepend=ordered[0] - 1) != 0,
                                                np.arange(len(ordered)), 0))]


def suffix_order(symbols: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """The suffix array, and the ranks of all suffixes by their first 1, 2, 4
    and so on symbols; the last of them is the inverse suffix array.  The last
    symbol must occur nowhere else."""
    size = len(symbols)
    order = np.argsort(symbols, kind="stable")
    rank = np.empty(size, np.int64)
    rank[order] = _places(symbols[order], np.arange(size))
    ranks, length = [rank.astype(np.int32)], 1
    while True:
        begins = np.diff(rank[order], prepend=-1, append=size) != 0
        slots = np.flatnonzero(~(begins[:-1] & begins[1:]))
        if not len(slots):
            return order, ranks
        open_ = order[slots]
        keys = rank[open_] * size + rank[open_ + length]
        turn = np.argsort(keys)
        order[slots] = open_[turn]
        rank = rank.copy()
        rank[open_[turn]] = _places(keys[turn], slots)
        ranks.append(rank.astype(np.int32))
        length *= 2


def _common(ranks: list[np.ndarray], one: np.ndarray, two: np.ndarray, back: bool = False) -> np.ndarray:
    """How many symbols agree from ``one`` and ``two`` on, or before them."""
    size = np.zeros(len(one), np.int64)
    for level in range(len(ranks) - 1, -1, -1):
        step = 1 << level
        a, b = (one - size - step, two - size - step) if back else (one + size, two + size)
        agree = ranks[level][np.maximum(a, 0)] == ranks[level][np.maximum(b, 0)]
        size += step * (agree & (a >= 0) & (b >= 0))
    return size


def _sides(prefix: np.ndarray, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each of ``nodes``, the nearest place before it with a common prefix
    no longer than its own, and the nearest one after it with a shorter one."""
    low = [prefix]
    while 1 << len(low) < len(prefix):
        half = 1 << (len(low) - 1)
        low.append(np.minimum(low[-1][:-half], low[-1][half:]))
    own, before, after = prefix[nodes], nodes - 1, nodes + 1
    for level in range(len(low) - 1, -1, -1):
        step, known = 1 << level, low[level]
        start = before - step + 1
        before = np.where((start >= 0) & (known[np.maximum(start, 0)] > own), before - step, before)
        fits = after < len(known)
        after = np.where(fits & (known[np.minimum(after, len(known) - 1)] >= own), after + step, after)
    return before, after


def _squares(order: np.ndarray, place: np.ndarray, prefix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and period of every square whose next word breaks the period."""
    nodes = np.flatnonzero(prefix > 0)
    left, right = _sides(prefix, nodes)
    small_left = nodes - left <= right - nodes
    begin, count = np.where(small_left, left, nodes), np.where(small_left, nodes - left, right - nodes)
    other, other_end = np.where(small_left, nodes, left), np.where(small_left, right, nodes)
    total = np.concatenate(([0], np.cumsum(count)))
    starts, periods, done = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], 0
    while done < len(nodes):
        stop = max(done + 1, int(np.searchsorted(total, total[done] + LOOKUPS, "right")) - 1)
        part = np.repeat(np.arange(done, stop), count[done:stop])
        suffix = order[begin[part] + np.arange(len(part)) - (total[part] - total[done])]
        period = prefix[nodes[part]]
        for partner, start in ((suffix + period, suffix), (suffix - period, suffix - period)):
            at = place[np.maximum(partner, 0)]
            hit = (partner >= 0) & (at >= other[part]) & (at < other_end[part])
            starts.append(start[hit])
            periods.append(period[hit])
        done = stop
    return np.concatenate(starts), np.concatenate(periods)


def find_runs(words: np.ndarray, first: np.ndarray, least: int = LEAST_WORDS) -> tuple[np.ndarray, ...]:
    """(text, start, length, period) of every run in texts given by their word
    hashes and the index of each text's first word, ordered by text, start and
    period."""
    if not len(words):
        return tuple(np.zeros(0, np.int64) for _ in range(4))
    symbols, begins = _with_ends(words, first)
    order, ranks = suffix_order(symbols)
    prefix = np.full(len(order) + 1, -1, np.int64)
    prefix[1:-1] = 0
    same = np.flatnonzero(ranks[0][order[1:]] == ranks[0][order[:-1]])
    prefix[same + 1] = _common(ranks, order[same], order[same + 1])
    start, period = _squares(order, ranks[-1], prefix)
    stop = start + 2 * period
    start = start - _common(ranks, start, start + period, back=True)
    long_enough = stop - start >= least
    start, stop, period = start[long_enough], stop[long_enough], period[long_enough]
    # A multiple of a run's period gives the same run once more.
    by_run = np.lexsort((period, stop, start))
    start, stop, period = start[by_run], stop[by_run], period[by_run]
    new = (np.diff(start, prepend=-1) != 0) | (np.diff(stop, prepend=-1) != 0)
    start, stop, period = start[new], stop[new], period[new]
    by_period = np.lexsort((period, start))
    start, stop, period = start[by_period], stop[by_period], period[by_period]
    text = np.searchsorted(begins, start, "right") - 1
    return text, start - begins[text], stop - start, period


def _without_repeats(text: str | None, start: np.ndarray, length: np.ndarray, period: np.ndarray) -> str:
    words = (text or "").encode().split()
    if len(start):
        edges = np.zeros(len(words) + 1, np.int64)
        np.add.at(edges, start + period, 1)
        np.add.at(edges, start + length, -1)
        words = [words[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0)]
    return b" ".join(words).decode()


def collapse_runs(docs: DataFrame, least: int = LEAST_WORDS) -> DataFrame:
    """Find all runs of ``docs`` (doc_id, text) and keep one period of each.

    A run is a stretch of words in which each word equals the one a period
    before it.  It is at least two periods and ``least`` words long, and no
    neighbouring word continues it.  Words are separated by ASCII white space
    and compared as they are, by 64-bit hashes.

    Returns one row per row of ``docs``: doc_id, runs, an array of (start,
    length, period) in words, ordered by start and period, and collapsed, the
    text without the words that follow the first period of a run, joined by
    one blank.  Null and empty texts have no runs and an empty result.
    Repeated rows are treated one by one; other columns are ignored.
    """
    run_type = pa.struct([(name, pa.int64()) for name in ("start", "length", "period")])

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, first = word_hashes(batch.column(1), exact=True)
            for one, two in word_groups(first):
                text, *run = find_runs(words[first[one]:first[two]], first[one:two + 1] - first[one], least)
                bounds = np.searchsorted(text, np.arange(two - one + 1))
                collapsed = [_without_repeats(batch.column(1)[one + i].as_py(), *(part[a:b] for part in run))
                             for i, (a, b) in enumerate(zip(bounds[:-1], bounds[1:]))]
                runs = pa.StructArray.from_arrays([pa.array(part) for part in run], fields=list(run_type))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(one, two - one), pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), runs),
                     pa.array(collapsed, pa.string())], names=["doc_id", "runs", "collapsed"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        work, "doc_id long, runs array<struct<start:long,length:long,period:long>>, collapsed string")
