"""Words of whole texts as arrays.

A word is a maximal run of characters other than ASCII white space (space and
the control characters tab to carriage return). Helpers work on one Arrow
batch: every word is a code into the batch's dictionary of distinct words, so
per-word work is done once per distinct word and then gathered.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc


@dataclass
class Words:
    """Words of a batch of texts: text ``i`` owns ``codes[starts[i]:starts[i + 1]]``."""

    codes: np.ndarray
    starts: np.ndarray
    dictionary: pa.Array

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.starts)

    @property
    def text_of(self) -> np.ndarray:
        """Position of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.starts) - 1), self.counts)


def one_array(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


SLICE_BYTES = 4 << 20


def slices(batches: Iterable[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``SLICE_BYTES`` of text, since word arrays
    take many times the memory of the text. A longer text is a batch of its own."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        group = np.cumsum(sizes.astype(np.int64)) // SLICE_BYTES
        starts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist()]
        for start, end in zip(starts, [*starts[1:], len(batch)]):
            yield batch.slice(start, end - start)


def by_slices(compute: Callable[[pa.Array], pa.Array], texts: pa.Array) -> pa.Array:
    """``compute(texts)`` for an element-wise ``compute``, in slices."""
    parts = [compute(b.column(0)) for b in slices([pa.RecordBatch.from_arrays([one_array(texts)], ["text"])])]
    return parts[0] if len(parts) == 1 else pa.concat_arrays(parts)


def pieces(lists: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Codes, owner of each code and dictionary of a list-of-text array."""
    encoded = one_array(lists.flatten()).dictionary_encode()
    lengths = pc.list_value_length(lists).to_numpy(zero_copy_only=False)
    return encoded.indices.to_numpy(), np.repeat(np.arange(len(lists)), lengths), encoded.dictionary


def split_words(texts: pa.Array) -> Words:
    """Words of every text; a NULL text has none."""
    texts = pc.fill_null(one_array(texts), "").cast(pa.large_string())
    codes, owner, dictionary = pieces(pc.ascii_split_whitespace(texts))
    blank = pc.equal(dictionary, "").to_numpy(zero_copy_only=False)
    if blank.any():
        kept = ~blank[codes]
        codes, owner = codes[kept], owner[kept]
    starts = np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=len(texts)))]).astype(np.int64)
    return Words(codes, starts, dictionary)


def hash_words(dictionary: pa.Array) -> np.ndarray:
    """A 64-bit hash of each distinct word, the same in every process."""
    if len(dictionary) == 0:
        return np.empty(0, np.uint64)
    return pd.util.hash_array(dictionary.to_numpy(zero_copy_only=False), categorize=False)


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that sums of them behave like random numbers."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def hash_windows(values: np.ndarray, width: int) -> np.ndarray:
    """Hash of ``width`` successive values starting at each position; positions
    with fewer values after them are left out."""
    n = len(values) - width + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for i in range(width):
        total += mix(values[i : i + n] + np.uint64((i + 1) * 0x9E3779B97F4A7C15 % 2**64))
    return mix(total)


def shingle_sets(texts: pa.Array, width: int = 5) -> list[np.ndarray]:
    """Sorted hashes of the distinct ``width``-word shingles of each text, with
    A-Z lower-cased. A text of fewer words has its whole word sequence as its
    one shingle; a text without words has none."""
    words = split_words(pc.ascii_lower(pc.fill_null(one_array(texts), "")))
    values = hash_words(words.dictionary)[words.codes]
    windows = hash_windows(values, width)
    sets = []
    for start, end in zip(words.starts[:-1], words.starts[1:]):
        n = end - start
        if n >= width:
            sets.append(np.unique(windows[start : end - width + 1]))
        elif n:
            sets.append(hash_windows(values[start:end], int(n)))
        else:
            sets.append(np.empty(0, np.uint64))
    return sets
