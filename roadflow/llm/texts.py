"""Vectorised word splitting and n-gram hashing over Arrow text columns.

Used inside Arrow batches on executors. A word's hash depends only on its
bytes, so equal words hash alike in every task. Hashes have 64 bits; two
different n-grams share one with a probability of about 5e-20.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

#: Text bytes that a task works on at a time; a longer single text is taken whole.
SLICE_BYTES = 4 << 20

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass
class Words:
    """The words of a column of texts: ``starts[i]:starts[i + 1]`` are those of text i."""
    starts: np.ndarray
    values: pa.Array

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.starts)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of every word."""
        if not len(self.values):
            return np.zeros(0, np.uint64)
        coded = self.values.dictionary_encode()
        distinct = coded.dictionary.to_numpy(zero_copy_only=False).astype(object)
        return pd.util.hash_array(distinct, categorize=False)[coded.indices.to_numpy()]


def slices(batch: pa.RecordBatch, column: str,
           max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose texts hold about ``max_bytes`` bytes.

    Memory that a run no longer needs goes back before the next one starts.
    """
    if not batch.num_rows:
        return
    size = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    run = np.cumsum(size, dtype=np.int64) // max_bytes
    cuts = np.flatnonzero(np.diff(run)) + 1
    for a, b in zip([0, *cuts], [*cuts, batch.num_rows], strict=True):
        yield batch.slice(int(a), int(b - a))
        pa.default_memory_pool().release_unused()


def release_memory() -> None:
    """Give memory that this process no longer uses back to the system.

    A worker waits for its next task while other steps need the memory of its executor.
    """
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only the GNU library has it
    if trim:
        trim(0)


def split_words(texts: pa.Array, fold_case: bool = False) -> Words:
    """Words are runs of characters other than ASCII white space; null has none.

    ``fold_case`` lower-cases A-Z and leaves every other letter as it is.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.string()), "")
    if fold_case:
        texts = pc.ascii_lower(texts)
    parts = pc.ascii_split_whitespace(texts)
    offsets = parts.offsets.to_numpy().astype(np.int64)
    values = parts.flatten()
    offsets = offsets - offsets[0]
    full = pc.greater(pc.binary_length(values), 0)
    kept = np.concatenate([[0], np.cumsum(full.to_numpy(zero_copy_only=False))])
    return Words(kept[offsets], values.filter(full))


#: Byte by byte: A-Z in lower case, other ASCII than letters and digits as a space.
_ALPHANUMERIC = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())


def split_alphanumeric(texts: pa.Array) -> Words:
    """Words are runs of a-z, 0-9 and all non-ASCII characters, after lower-casing A-Z."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.string()), "")
    validity, offsets, data = texts.buffers()
    plain = pa.py_buffer((data.to_pybytes() if data else b"").translate(_ALPHANUMERIC))
    return split_words(pa.StringArray.from_buffers(
        len(texts), offsets, plain, validity, texts.null_count, texts.offset))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that their order and low bits look random."""
    with np.errstate(over="ignore"):
        values = (values ^ (values >> np.uint64(32))) * _MULTIPLIER
        values = (values ^ (values >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(32))


def ngrams(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of the n consecutive words from each position on; n - 1 fewer than words.

    Runs over the end of a text are for the caller to leave out.
    """
    if len(hashes) < n:
        return np.zeros(0, np.uint64)
    total, width = None, 0
    power, power_width = hashes, 1
    with np.errstate(over="ignore"):
        rest = n
        while rest:
            if rest & 1:
                if total is None:
                    total = power
                else:
                    head = total[:len(hashes) - width - power_width + 1]
                    total = head * _raised(power_width) + power[width:width + len(head)]
                width += power_width
            rest >>= 1
            if rest:
                size = len(hashes) - 2 * power_width + 1
                power = power[:size] * _raised(power_width) + power[power_width:power_width + size]
                power_width *= 2
    return mix(total[:len(hashes) - n + 1])


def _raised(exponent: int) -> np.uint64:
    return np.uint64(pow(int(_MULTIPLIER), exponent, 1 << 64))


def window_mask(starts: np.ndarray, n: int) -> np.ndarray:
    """For each position of ``ngrams``, whether its n words are all of one text."""
    size = int(starts[-1]) - n + 1
    if size <= 0:
        return np.zeros(0, bool)
    inside = np.zeros(size + 1, np.int32)
    first, last = starts[:-1], starts[1:] - n + 1
    real = last > first
    np.add.at(inside, first[real], 1)
    np.add.at(inside, last[real], -1)
    return np.cumsum(inside[:-1]) > 0


def rows_of(starts: np.ndarray) -> np.ndarray:
    """For each word, the index of its text."""
    return np.repeat(np.arange(len(starts) - 1), np.diff(starts))


def with_repeats(batches: Iterator[pa.RecordBatch],
                 column: str) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Of batches in order of an integer column: which rows share their value with another row.

    Holds a batch and one row at a time, however often a value occurs.
    """
    last: pa.RecordBatch | None = None
    last_same = False
    for batch in batches:
        if not batch.num_rows:
            continue
        if last is not None:
            batch = pa.Table.from_batches([last, batch]).combine_chunks().to_batches()[0]
        value = batch.column(column).to_numpy()
        same = np.concatenate([[last_same], value[1:] == value[:-1]])
        shared = same.copy()
        shared[:-1] |= same[1:]
        yield batch.slice(0, len(value) - 1), shared[:-1]
        last, last_same = batch.slice(len(value) - 1), bool(same[-1])
    if last is not None:
        yield last, np.array([last_same])
