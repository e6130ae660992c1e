"""Document fingerprints by one-permutation MinHash.

Every word shingle is hashed once.  The leading bits choose a bin, and each
bin keeps its smallest hash.  An empty bin borrows from a bin that is not
empty, chosen by a hash of both bins; so any two texts that leave it empty
look in the same order, which is what optimal densification asks for.  Of each
bin only a few low-order bits are stored, and the estimate of likeness is
corrected for bits that agree by chance.  All of it is column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .mixing import WORD
from .pseudonyms import bind

#: Bins are 2**BIN_BITS; one byte of each is stored.
BIN_BITS = 7
BINS = 1 << BIN_BITS
SHINGLE_WORDS = 5


def _bin(value: Column) -> Column:
    return F.shiftrightunsigned(value, 64 - BIN_BITS)


def shingle_hashes(text: Column) -> Column:
    """Sorted hashes of all word shingles; a shorter text is one shingle."""
    words = F.transform(F.regexp_extract_all(text, F.lit(WORD), 0), lambda word: F.xxhash64(word))
    return bind(words, lambda words: F.array_sort(F.transform(
        F.sequence(F.lit(0), F.greatest(F.size(words) - SHINGLE_WORDS, F.lit(0))),
        lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(SHINGLE_WORDS)]))))


def fingerprint(text: Column) -> Column:
    """The packed fingerprint as hex digits, two for each bin.

    Null counts as the empty text, whose fingerprint is that of no words.
    Equal texts have equal fingerprints.
    """
    smallest = bind(shingle_hashes(F.coalesce(text, F.lit(""))), lambda hashes: F.filter(
        hashes, lambda value, i: (i == 0) | (_bin(value) != _bin(F.get(hashes, F.greatest(i - 1, F.lit(0)))))))

    def lender(empty: Column, full: Column) -> Column:
        ranks = F.transform(full, lambda value, i: F.xxhash64(empty, _bin(value)).bitwiseAND(F.lit(-256))
                            .bitwiseOR(i.cast("long")))
        return F.get(full, F.array_min(ranks).bitwiseAND(F.lit(255)).cast("int"))

    def stored_bits(number: Column, value: Column) -> Column:
        return number * 256 + F.xxhash64(value, number).bitwiseAND(F.lit(255))

    def pack(full: Column) -> Column:
        own = F.transform(full, lambda value: stored_bits(_bin(value), value))
        every = F.sequence(F.lit(0).cast("long"), F.lit(BINS - 1).cast("long"))
        lent = F.transform(F.array_except(every, F.transform(full, _bin)),
                           lambda empty: stored_bits(empty, lender(empty, full)))
        return F.array_join(F.transform(F.array_sort(F.concat(own, lent)),
                                        lambda value: F.right(F.hex(value + (1 << 20)), F.lit(2))), "")

    return F.lower(bind(smallest, pack))


def likeness(one: Column, two: Column) -> Column:
    """Estimated Jaccard likeness of two fingerprinted texts, 0 to 1."""
    def share(pair: Column) -> Column:
        agree = F.size(F.filter(F.sequence(F.lit(0), F.lit(BINS - 1)), lambda i: pair["a"].substr(
            i * 2 + 1, F.lit(2)) == pair["b"].substr(i * 2 + 1, F.lit(2)))) / BINS
        chance = 1 / 256
        return F.greatest((agree - chance) / (1 - chance), F.lit(0.0))

    return bind(F.struct(one.alias("a"), two.alias("b")), share)
