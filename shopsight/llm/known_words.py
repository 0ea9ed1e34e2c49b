"""Words of whole texts as numbers of a given vocabulary.

A word is a run of ASCII letters, digits and characters beyond ASCII, and only A-Z are
lower-cased.  Texts are read in pieces, so a very long one needs little more memory than itself.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shopsight.llm.arrow import text_bytes
from shopsight.llm.spans import spans

IN_WORD = np.array([i >= 128 or chr(i).isalnum() for i in range(256)])
LOWER = np.array([i + 32 if 65 <= i <= 90 else i for i in range(256)], np.uint8)
PIECE = 4 << 20


def _pieces(values: np.ndarray, offsets: np.ndarray, size: int) -> Iterator[tuple[int, int]]:
    """Cut the bytes of many texts into ranges of about ``size``, never inside a word."""
    start = 0
    while start < len(values):
        end = min(start + size, len(values))
        border = int(offsets[np.searchsorted(offsets, end)])
        while end < border and IN_WORD[values[end]]:
            gap = np.flatnonzero(~IN_WORD[values[end : min(end + 4096, border)]])
            end = end + int(gap[0]) if len(gap) else min(end + 4096, border)
        yield start, end
        start = end


def _words(values: np.ndarray, offsets: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """All words, and the text each lies in."""
    starts, ends, owner = spans(values, offsets, IN_WORD)
    joined = LOWER[values[IN_WORD[values]]]
    borders = np.concatenate((np.zeros(1, np.int64), np.cumsum(ends - starts)))
    return pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(borders), pa.py_buffer(joined)]), owner


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words of few texts in their order, and how many each text has."""
    words, owner = _words(*text_bytes(texts))
    return words, np.bincount(owner, minlength=len(texts))


def word_numbers(texts: pa.Array, vocabulary: pa.Array, size: int = PIECE) -> tuple[np.ndarray, np.ndarray]:
    """The number of every word, in order, and how many words each text has.

    Words of ``vocabulary`` count from 1, all others are 0.  Null texts have no words.
    """
    values, offsets = text_bytes(texts)
    numbers, counts = [np.zeros(0, np.int32)], np.zeros(len(texts), np.int64)
    for start, end in _pieces(values, offsets, size):
        first, last = np.searchsorted(offsets, start, side="right") - 1, np.searchsorted(offsets, end)
        words, owner = _words(values[start:end], np.clip(offsets[first : last + 1], start, end) - start)
        counts[first:last] += np.bincount(owner, minlength=last - first)
        numbers.append(pc.index_in(words, vocabulary).fill_null(-1).to_numpy(zero_copy_only=False).astype(np.int32) + np.int32(1))
    return np.concatenate(numbers), counts
