"""Vectorised words and word hashes of text columns.

Jobs that compare passages across a corpus need every word of every text as
a number.  The functions here work on the UTF-8 buffer of an Arrow column, so
a batch of texts is cut into words and hashed with a few NumPy passes and no
Python object per word.

A word hash is a polynomial over the word's bytes; a window hash is a
polynomial over consecutive word hashes.  Both are taken from running sums,
which makes the hash of every window cost the same whatever its length.  All
hashes are 64-bit; equal sequences always hash equally, on every machine.

Such polynomials are safe for short sequences only: two orders of the same
letters can cancel out once they are about a thousand letters long.  Long words
are therefore hashed by xxHash, and windows should stay below a few hundred
words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Words of more bytes than this are hashed one by one.
LONG_WORD = 128
# Bytes hashed at a time; bounds the working memory, not the text length.
PIECE_BYTES = 1 << 19
# Text bytes handed on at a time; one longer text makes a slice of its own.
SLICE_BYTES = 2 << 20

BYTE_STEP = 0x9E3779B97F4A7C15
_WORD_STEP = 0xD6E8FEB86659FD93

ASCII_SPACE = b" \t\n\x0b\x0c\r"


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit result."""
    values = values.astype(np.uint64, copy=True)
    values ^= values >> np.uint64(30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


@lru_cache(maxsize=8)
def _powers(step: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """``step ** i`` and its inverse modulo 2**64 for ``i < size``."""
    inverse = pow(step, -1, 1 << 64)
    forward = np.full(size, step, np.uint64)
    backward = np.full(size, inverse, np.uint64)
    forward[0] = backward[0] = 1
    return np.multiply.accumulate(forward), np.multiply.accumulate(backward)


def _powers_for(step: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    return _powers(step, 1 << max(10, (size - 1).bit_length()))


def range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, step: int) -> np.ndarray:
    """Polynomial hash of ``values[start:end]`` for each pair of bounds."""
    if len(starts) == 0:
        return np.zeros(0, np.uint64)
    forward, backward = _powers_for(step, len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * forward[: len(values)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * backward[starts] + (ends - starts).astype(np.uint64))


@dataclass(frozen=True)
class WordClass:
    """Which bytes belong to words, and how they are folded before hashing."""

    is_word: np.ndarray
    value: np.ndarray
    folded: np.ndarray

    @staticmethod
    def of(word_bytes: bytes, lower: bool) -> WordClass:
        is_word = np.zeros(256, bool)
        is_word[list(word_bytes)] = True
        folded = np.arange(256, dtype=np.uint64)
        if lower:
            folded[65:91] += 32
        return WordClass(is_word, mix(folded + np.uint64(1)), folded.astype(np.uint8))


_NON_SPACE = bytes(b for b in range(256) if b not in ASCII_SPACE)
#: Runs of anything but ASCII white space, as written.
PLAIN = WordClass.of(_NON_SPACE, lower=False)
#: The same words with A-Z lower-cased.
FOLDED = WordClass.of(_NON_SPACE, lower=True)
#: Runs of ASCII letters, digits and any non-ASCII character, lower-cased.
ALPHANUMERIC = WordClass.of(bytes(b for b in range(256) if b >= 128 or chr(b).isalnum()), lower=True)


@dataclass
class Words:
    """The words of several texts, one after another."""

    data: np.ndarray  # UTF-8 bytes of all texts
    starts: np.ndarray  # first byte of each word
    ends: np.ndarray  # byte after each word
    first: np.ndarray  # index of each text's first word; one more entry than texts
    hashes: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and hash of every window of ``size`` words inside one text."""
        lengths = np.maximum(self.counts() - size + 1, 0)
        begins = np.repeat(self.first[:-1], lengths) + ramp(lengths)
        return begins, range_hashes(self.hashes, begins, begins + size, _WORD_STEP)

    def sequence_hashes(self, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash of the words ``begin`` up to ``end`` for each pair."""
        return range_hashes(self.hashes, begins, ends, _WORD_STEP)


def ramp(lengths: np.ndarray) -> np.ndarray:
    """``0, 1, ..`` restarted for each length."""
    total = int(lengths.sum())
    offsets = np.cumsum(lengths) - lengths
    return np.arange(total, dtype=np.int64) - np.repeat(offsets, lengths)


def utf8_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Offsets and bytes of a string column; a null counts as an empty text."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    column = column.cast(pa.large_string()).fill_null("")
    if len(column) == 0:
        return np.zeros(1, np.int64), np.zeros(0, np.uint8)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    low, high = int(offsets[0]), int(offsets[-1])
    data = np.frombuffer(data, np.uint8)[low:high] if data is not None and high > low else np.zeros(0, np.uint8)
    return offsets - low, data


def find_words(offsets: np.ndarray, data: np.ndarray, kind: WordClass = PLAIN) -> Words:
    """Cut texts into words and hash them, one bounded piece of bytes at a time."""
    inside = kind.is_word[data]
    before = np.empty(len(data) + 1, bool)
    before[0] = False
    before[1:] = inside
    after = np.empty(len(data) + 1, bool)
    after[:-1] = inside
    after[-1] = False
    before[offsets] = False  # no word crosses from one text into the next
    after[offsets] = False
    starts = np.flatnonzero(inside & ~before[:-1])
    ends = np.flatnonzero(inside & ~after[1:]) + 1
    del inside, before, after
    hashes = np.empty(len(starts), np.uint64)
    done = 0
    while done < len(starts):
        low = int(starts[done])
        upto = max(done + 1, int(np.searchsorted(ends, low + PIECE_BYTES, "right")))
        values = kind.value[data[low : int(ends[upto - 1])]]
        hashes[done:upto] = range_hashes(values, starts[done:upto] - low, ends[done:upto] - low, BYTE_STEP)
        done = upto
    for word in np.flatnonzero(ends - starts > LONG_WORD).tolist():
        hashes[word] = xxhash.xxh3_64_intdigest(kind.folded[data[starts[word] : ends[word]]].tobytes())
    return Words(data, starts, ends, np.searchsorted(starts, offsets), hashes)


def text_slices(
    batches: Iterator[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Re-slice Arrow batches so that each slice holds a bounded amount of text."""
    for batch in batches:
        lengths = pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False)
        total = np.cumsum(lengths.astype(np.int64))
        done = 0
        while done < batch.num_rows:
            base = int(total[done - 1]) if done else 0
            upto = max(done + 1, int(np.searchsorted(total, base + limit, "right")))
            yield batch.slice(done, upto - done)
            done = upto
