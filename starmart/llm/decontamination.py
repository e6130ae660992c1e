"""Find training documents that contain items of a benchmark.

The benchmark is indexed, not the corpus: an inverted BM25 index of the items,
with the largest impact of each word per block of items.  Every passage of
every document queries the index.  As in block-max WAND, a passage is scored
against a block only if the block's largest impacts could lift one of its
items over the threshold, and the most frequent words, which together cannot
do that alone, never start a candidate.  Items that pass are verified by the
overlap of their question and answer with the passage.  Items of fewer words
than a shingle must recur word for word.

Passages are as long as the items they are compared with: items of similar
length share an index with a passage length of its own.  A short item can thus
not be pieced together from words that are far apart, however long other items
are.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from itertools import batched, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .store import stored
from .words import hash_text, word_hashes

#: Share of an item's own BM25 score that a passage must reach.
THRESHOLD = 0.5
#: Share of the question's shingles, and of the answer's words, that must recur.
OVERLAP = 0.8
SHINGLE_WORDS = 5
#: Shorter items are found by chance in ordinary texts; they are reported, but
#: no document is dropped for them.
TELLING_WORDS = 8
#: The least words that a passage advances by.
SHORT_WINDOW = 8
BLOCK_ITEMS = 4
#: Parts of a large benchmark that are searched while documents are read once.
PARTS_PER_READ = 4
_BLOOM_BITS = 20
_SENTENCE_END = re.compile(r"(?<=[.!?])\s+|\n+")


def split_item(text: str) -> tuple[str, str]:
    """Question and answer of an item: its last sentence answers the rest.
    A single sentence is both."""
    parts = [part for part in _SENTENCE_END.split(text.strip()) if part]
    return (" ".join(parts[:-1]), parts[-1]) if len(parts) > 1 else (text, text)


def _shingles(words: list[int]) -> set[tuple[int, ...]]:
    size = min(SHINGLE_WORDS, len(words))
    return set(zip(*(words[i:] for i in range(size)))) if size else set()


@dataclass
class _Item:
    item_id: int
    words: int
    impacts: dict[int, float]
    question: set[tuple[int, ...]]
    answer: set[int]


@dataclass
class Statistics:
    """What the scores of items depend on besides the items themselves."""

    items: int
    mean_words: float
    #: In how many items each word occurs.
    seen_in: dict[int, int]


@dataclass
class BenchmarkIndex:
    """An inverted index of one bounded set of benchmark items, of which none
    has more than ``window`` words."""

    blocks: list[list[_Item]] = field(default_factory=list)
    window: int = 1
    #: Words that can start a candidate, sorted, and where their postings begin.
    terms: np.ndarray = field(default_factory=lambda: np.zeros(0, np.uint64))
    starts: np.ndarray = field(default_factory=lambda: np.zeros(1, np.int64))
    posting_block: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))
    posting_impact: np.ndarray = field(default_factory=lambda: np.zeros(0))
    #: The most that all other words can add, per block.
    rest: np.ndarray = field(default_factory=lambda: np.zeros(0))
    bloom: np.ndarray = field(default_factory=lambda: np.zeros(1 << _BLOOM_BITS, bool))

    @classmethod
    def build(cls, texts: list[tuple[int, str, list[int]]], window: int, whole: Statistics, k1: float = 1.2,
              b: float = 0.75) -> BenchmarkIndex:
        """Index items (item_id, text, word hashes), shortest first."""
        index = cls(window=window)
        items = []
        for item_id, text, words in texts:
            impacts = {word: np.log1p((whole.items - whole.seen_in[word] + 0.5) / (whole.seen_in[word] + 0.5))
                       * n * (k1 + 1) / (n + k1 * (1 - b + b * len(words) / whole.mean_words))
                       for word, n in Counter(words).items()}
            total = sum(impacts.values())
            question, answer = ((hash_text(part, True).tolist() for part in split_item(text))
                                if len(words) >= SHINGLE_WORDS else (words, words))
            items.append(_Item(item_id, len(words), {word: float(v / total) for word, v in impacts.items()},
                               _shingles(question or answer), set(answer or question)))
        index.blocks = [items[i:i + BLOCK_ITEMS] for i in range(0, len(items), BLOCK_ITEMS)]
        postings: dict[int, dict[int, float]] = defaultdict(dict)
        index.rest = np.zeros(len(index.blocks))
        for number, block in enumerate(index.blocks):
            for item in block:
                common = 0.0
                for word, impact in sorted(item.impacts.items(), key=lambda pair: (pair[1], pair[0])):
                    if common + impact <= THRESHOLD / 2:
                        common += impact
                    else:
                        postings[word][number] = max(impact, postings[word].get(number, 0.0))
                index.rest[number] = max(index.rest[number], common)
        index.terms = np.array(sorted(postings), np.uint64)
        lists = [postings[int(word)] for word in index.terms]
        index.starts = np.cumsum([0, *map(len, lists)])
        index.posting_block = np.array([number for one in lists for number in one], np.int64)
        index.posting_impact = np.array([impact for one in lists for impact in one.values()])
        index.bloom[index.terms & np.uint64((1 << _BLOOM_BITS) - 1)] = True
        return index

    def _candidates(self, words: np.ndarray, first: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """(row, passage start, block) wherever the bound reaches the threshold.

        Passages are two strides long and start at every stride, so any item
        lies whole in one of them.
        """
        at = np.flatnonzero(self.bloom[words & np.uint64((1 << _BLOOM_BITS) - 1)])
        place = np.searchsorted(self.terms, words[at])
        known = self.terms[np.minimum(place, len(self.terms) - 1)] == words[at]
        at, place = at[known], place[known]
        if not len(at):
            return
        row = np.searchsorted(first, at, "right") - 1
        offset = np.cumsum(np.concatenate(([0], np.diff(first) // self.window + 2)))
        stride = offset[row] + 1 + (at - first[row]) // self.window
        counts = self.starts[place + 1] - self.starts[place]
        posting = np.repeat(self.starts[place] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        keys = np.repeat(stride, counts) * len(self.blocks) + self.posting_block[posting]
        impacts = self.posting_impact[posting]
        keys, group = np.unique(np.concatenate((keys, keys - len(self.blocks))), return_inverse=True)
        bound = np.bincount(group, np.concatenate((impacts, impacts)))
        passage, block = np.divmod(keys, len(self.blocks))
        good = bound + self.rest[block] >= THRESHOLD - 1e-9
        passage, block = passage[good], block[good]
        row = np.searchsorted(offset, passage, "right") - 1
        start = first[row] + np.maximum(passage - offset[row] - 1, 0) * self.window
        yield from zip(row.tolist(), start.tolist(), block.tolist())

    def matches(self, words: np.ndarray, first: np.ndarray) -> dict[tuple[int, int], tuple[float, float, float, int, int]]:
        """Verified items by (row, item_id): score, question and answer
        overlap, the first word of the best passage, and the item's words."""
        found: dict = {}
        passage, at = [], None
        for row, start, block in self._candidates(words, first):
            if at != (row, start):
                passage = words[start:min(start + 2 * self.window, int(first[row + 1]))].tolist()
                at, held, shingles = (row, start), set(passage), None
            for item in self.blocks[block]:
                score = sum(impact for word, impact in item.impacts.items() if word in held)
                if score < THRESHOLD:
                    continue
                shingles = shingles or set(zip(*(passage[i:] for i in range(SHINGLE_WORDS))))
                if len(next(iter(item.question))) < SHINGLE_WORDS:
                    size = len(next(iter(item.question)))
                    question = len(item.question & set(zip(*(passage[i:] for i in range(size))))) / len(item.question)
                else:
                    question = len(item.question & shingles) / len(item.question)
                answer = len(item.answer & held) / len(item.answer)
                if min(question, answer) >= OVERLAP:
                    best = (score, question, answer, start - int(first[row]), item.words)
                    old = found.get((row, item.item_id))
                    if old is None or best[:3] > old[:3]:
                        found[row, item.item_id] = best
        return found


def build_indexes(rows: list[tuple[int, str | None]], whole: Statistics | None = None,
                  least_words: int = 1) -> list[BenchmarkIndex]:
    """Indexes of (item_id, text) rows, one for each range of lengths between
    two powers of two; the first takes all items of up to ``SHORT_WINDOW``
    words.  Items of fewer than ``least_words`` words are left out, null texts
    among them.  ``whole`` describes the benchmark that the rows are a part of;
    without it they are all of it."""
    texts = [(item_id, text, hash_text(text, True).tolist()) for item_id, text in rows if text and item_id is not None]
    texts = sorted((t for t in texts if t[2]), key=lambda t: (len(t[2]), t[0], t[1]))
    whole = whole or Statistics(len(texts), sum(len(words) for *_, words in texts) / max(len(texts), 1),
                                Counter(word for *_, words in texts for word in set(words)))
    window = lambda text: max(SHORT_WINDOW, 1 << (len(text[2]) - 1).bit_length())
    return [BenchmarkIndex.build(list(group), words, whole)
            for words, group in groupby((t for t in texts if len(t[2]) >= least_words), window)]


def find_items(indexes: list[BenchmarkIndex], texts: pa.Array) -> dict[tuple[int, int], tuple[float, float, float, int, int]]:
    """What :meth:`BenchmarkIndex.matches` finds in ``texts`` with any index."""
    found: dict = {}
    if indexes and len(texts):
        words, first = word_hashes(texts, characters=True)
        for index in indexes:
            for key, match in index.matches(words, first).items():
                found[key] = max(match, found.get(key, match))
    return found


def _item_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(part, text) to (part, length in words, distinct words)."""
    for batch in batches:
        words, first = word_hashes(batch.column(1), characters=True)
        own = [np.unique(words[a:b]).view(np.int64) for a, b in zip(first[:-1], first[1:])]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.diff(first), pa.int64()),
                                          pa.array(own, pa.list_(pa.int64()))], names=["part", "length", "words"])


def benchmark_indexes(items: DataFrame, least_words: int = 1, items_per_part: int = 4096) -> Iterator[list[BenchmarkIndex]]:
    """Indexes of the benchmark in parts of at most about ``items_per_part``
    items (item_id, text), so that each part is small enough to broadcast
    however large the benchmark.  Scores do not depend on how the items are
    dealt to the parts."""
    items = items.select(F.col("item_id").cast("long"), "text")
    parts = max(1, -(-items.count() // items_per_part))
    if parts == 1:
        yield build_indexes([tuple(row) for row in items.collect()], None, least_words)
        return
    items = items.withColumn("part", F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)))
    counted = stored(items.where("item_id is not null").select("part", "text").mapInArrow(
        _item_words, "part long, length long, words array<long>").where("length > 0"), "item-words")
    count, mean = counted.agg(F.count("*"), F.avg("length")).first()
    words = counted.select("part", F.explode("words").alias("word"))
    seen_in = stored(words.distinct().join(words.groupBy("word").agg(F.count("*").alias("seen_in")), "word"),
                     "item-word-counts")
    for part in range(parts):
        seen = {row.word % (1 << 64): row.seen_in for row in seen_in.where(F.col("part") == part).collect()}
        own = items.where(F.col("part") == part).select("item_id", "text").collect()
        yield build_indexes([tuple(row) for row in own], Statistics(count, mean, seen) if count else None, least_words)


def _searches(docs: DataFrame, items: DataFrame, least_words: int = 1) -> Iterator[Callable[[pa.Array], dict]]:
    """Searches that together cover all items, each for one reading of ``docs``."""
    broadcast = docs.sparkSession.sparkContext.broadcast
    for parts in batched(map(broadcast, benchmark_indexes(items, least_words)), PARTS_PER_READ):
        yield lambda texts, parts=parts: find_items([index for part in parts for index in part.value], texts)


def find_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Every benchmark item found in a document, once per document and item.

    Returns doc_id, item_id, score (BM25 as a share of the item's own score),
    question_overlap, answer_overlap, first_word, where the best passage
    begins, and item_words, the length of the item: an item of few words may
    be found by chance.  Null and empty texts match nothing; an empty benchmark
    or corpus gives no rows; repeated rows are reported as often as they occur.
    """
    schema = ("doc_id long, item_id long, score double, question_overlap double, answer_overlap double, "
              "first_word long, item_words long")
    result = None
    for search in _searches(docs, items):
        def run(batches: Iterator[pa.RecordBatch], search=search) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                ids = batch.column(0).to_pylist()
                rows = [(ids[row], item, *match) for (row, item), match in search(batch.column(1)).items()]
                if rows:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(column, kind) for column, kind in
                         zip(zip(*rows), [pa.int64()] * 2 + [pa.float64()] * 3 + [pa.int64()] * 2)],
                        names=["doc_id", "item_id", "score", "question_overlap", "answer_overlap", "first_word",
                               "item_words"])

        part = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, schema)
        result = part if result is None else result.union(part)
    return result


def drop_contaminated(docs: DataFrame, items: DataFrame, telling_words: int = TELLING_WORDS) -> DataFrame:
    """The documents without any benchmark item of ``telling_words`` words or
    more, with all their columns.  Null and empty texts contain no item and stay."""
    place = docs.columns.index("text")
    for search in _searches(docs, items, telling_words):
        def run(batches: Iterator[pa.RecordBatch], search=search) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                keep = np.ones(batch.num_rows, bool)
                keep[[row for row, _ in search(batch.column(place))]] = False
                yield batch.filter(pa.array(keep))

        docs = docs.mapInArrow(run, docs.schema)
    return docs
