"""Word hashes of Arrow string columns, computed on whole buffers with numpy.

A word is a run of letters and digits, folded to lower case (ASCII and the
Latin-1 letters); bytes of other scripts count as letters.  On request, each
character of a script without blanks is a word.  Exact words are runs of
anything but ASCII white space, taken as they are.  A word's 64-bit
hash depends on nothing but the word, so hashes agree across batches, tasks
and runs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Text bytes hashed at a time; longer texts are cut between words.
CHUNK_BYTES = 1 << 20
#: Words of several texts handled at a time, unless one text is longer.
GROUP_WORDS = 1 << 17

_BASE = 0x9E3779B97F4A7C15 | 1
_MASK = (1 << 64) - 1


def _fold_table() -> np.ndarray:
    table = np.zeros(256, np.uint8)
    for byte in range(256):
        char = chr(byte)
        if byte >= 0x80 or char.isalnum():
            table[byte] = ord(char.lower()) if byte < 0x80 else byte
    return table


_FOLD = _fold_table()
_EXACT = np.array([0 if byte in b" \t\n\x0b\x0c\r" else byte + 1 for byte in range(256)], np.uint16)
_powers = (np.ones(1, np.uint64), np.ones(1, np.uint64))


def _power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64."""
    global _powers
    if len(_powers[0]) < size:
        both = []
        for base in (_BASE, pow(_BASE, -1, 1 << 64)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            both.append(np.cumprod(steps, dtype=np.uint64))
        _powers = tuple(both)
    return _powers


def string_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and its row offsets; null is empty."""
    if column.null_count:
        column = column.fill_null("")
    if not pa.types.is_string(column.type):
        column = column.cast(pa.string())
    offsets = np.frombuffer(column.buffers()[1], np.int32)
    offsets = offsets[column.offset:column.offset + len(column) + 1].astype(np.int64)
    data = column.buffers()[2]
    return np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8), offsets


def _cut(table: np.ndarray, data: np.ndarray, start: int, stop: int, end: int) -> int:
    """The last place at or before ``stop`` where no word is split, or the
    first one after it when a single word fills the whole chunk."""
    gaps = np.flatnonzero(table[data[start:stop]] == 0)
    if len(gaps):
        return start + int(gaps[-1]) + 1
    while stop < end and table[data[stop]]:
        stop += 1
    return stop


def _split_characters(part: np.ndarray, folded: np.ndarray) -> np.ndarray:
    """Where words begin or end because a character is a word of its own:
    Chinese, Japanese, Thai, Lao, Burmese and Khmer.  Their punctuation is
    taken out of ``folded``."""
    lead = np.flatnonzero((part[:-2] >= 0xE0) & (part[:-2] <= 0xF0)) if len(part) > 2 else np.zeros(0, np.int64)
    one, two, three = (part[lead + i].astype(np.int64) for i in range(3))
    code = (one & 15) << 12 | (two & 63) << 6 | three & 63
    mark = (one < 0xF0) & ((code >= 0x3000) & (code <= 0x3004) | (code >= 0x3008) & (code <= 0x3020)
                           | (code >= 0xFF01) & (code <= 0xFF0F) | (code >= 0xFF1A) & (code <= 0xFF20))
    for i in range(3):
        folded[lead[mark] + i] = 0
    wide = (one == 0xF0) & (two >= 0xA0) & (two <= 0xB3)
    own = wide | (one < 0xF0) & ((code >= 0x3005) & (code <= 0x9FFF) & ~((code >= 0x3130) & (code <= 0x318F))
                                 | (code >= 0x0E00) & (code <= 0x0EFF) | (code >= 0x1000) & (code <= 0x109F)
                                 | (code >= 0x1780) & (code <= 0x17FF) | (code >= 0xF900) & (code <= 0xFAFF)) & ~mark
    edges = np.zeros(len(part) + 4, bool)
    edges[lead[own]] = True
    edges[lead[own] + np.where(wide[own], 4, 3)] = True
    return edges[:len(part)]


def word_hashes(column: pa.Array, prefix: int | None = None, exact: bool = False,
                characters: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of ``column`` in order, and the index of each row's
    first word (with the total at the end).  With ``prefix``, only the first
    so many bytes of each word count.  With ``characters``, scripts without
    blanks are split into characters."""
    data, offsets = string_buffer(column)
    table = _EXACT if exact else _FOLD
    hashes, places = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    start, end = int(offsets[0]), int(offsets[-1])
    while start < end:
        stop = min(start + CHUNK_BYTES, end)
        if stop < end:
            stop = _cut(table, data, start, stop, end)
        part = data[start:stop]
        folded = table[part]
        if not exact:
            accented = (part[:-1] == 0xC3) & (part[1:] >= 0x80) & (part[1:] <= 0x9E)
            folded[1:][accented] += 0x20
        edges = _split_characters(part, folded) if characters and (part >= 0xE0).any() else None
        begins = folded != 0
        begins[1:] &= folded[:-1] == 0
        if edges is not None:
            begins |= edges & (folded != 0)
        rows = offsets[np.searchsorted(offsets, start):np.searchsorted(offsets, stop)] - start
        begins[rows] = folded[rows] != 0
        at = np.flatnonzero(begins)
        if len(at):
            power, inverse = _power_tables(max(len(part), CHUNK_BYTES))
            if prefix:
                since = np.arange(at[0], len(part)) - np.repeat(at, np.diff(at, append=len(part)))
                folded[at[0]:][since >= prefix] = 0
            value = np.add.reduceat(folded * power[:len(part)], at) * inverse[at]
            value ^= value >> np.uint64(32)
            value *= np.uint64(0xD6E8FEB86659FD93)
            value ^= value >> np.uint64(32)
            hashes.append(value)
            places.append(at + start)
        start = stop
    places = np.concatenate(places)
    return np.concatenate(hashes), np.searchsorted(places, offsets)


def word_groups(first: np.ndarray) -> Iterator[tuple[int, int]]:
    """Ranges of rows with about ``GROUP_WORDS`` words each, given the index of
    each row's first word."""
    row = 0
    while row < len(first) - 1:
        end = max(row + 1, int(np.searchsorted(first, first[row] + GROUP_WORDS, "right")) - 1)
        yield row, end
        row = end


def hash_text(text: str, characters: bool = False) -> np.ndarray:
    """Word hashes of one text."""
    return word_hashes(pa.array([text], pa.string()), characters=characters)[0]
