"""Helpers for Python code that runs inside Spark tasks."""

from collections.abc import Callable
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession


def cache_per_worker[T](
    spark: SparkSession, factory: Callable[[], T]
) -> Callable[[], T]:
    """Return a getter for use in tasks that calls `factory` once per Python worker and caches the result."""
    cache = spark.sparkContext.broadcast([])

    def get_or_create():
        if not cache.value:
            cache.value.append(factory())
        return cache.value[0]

    return get_or_create


def apply_in_slices(
    func: Callable[[pa.Array], pa.Array],
    rows: pa.Array,
    sizes: pa.Array,
    target_size: int,
) -> pa.Array:
    """Apply `func` to contiguous slices of rows whose `sizes` sum to about `target_size`, to bound memory usage."""
    slice_ids = np.cumsum(sizes.to_numpy(), dtype=np.int64) // target_size
    boundaries = [0, *(np.flatnonzero(np.diff(slice_ids)) + 1), len(rows)]
    return pa.concat_arrays(
        [func(rows[start:end]) for start, end in pairwise(boundaries)]
    )


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `lengths`."""
    return np.arange(lengths.sum()) + np.repeat(
        starts - (np.cumsum(lengths) - lengths), lengths
    )


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Split texts on ASCII whitespace and return the distinct words, their dictionary codes and per-text offsets.

    Most words in a batch are repeats, so dictionary encoding lets expensive operations run once per distinct word.
    """
    word_lists = pc.ascii_split_whitespace(texts)
    encoded = word_lists.flatten().dictionary_encode()
    return drop_empty_words(
        encoded.dictionary, encoded.indices.to_numpy(), word_lists.offsets.to_numpy()
    )


def drop_empty_words(
    words: pa.Array, codes: np.ndarray, offsets: np.ndarray
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Remove empty words from `codes` and adjust `offsets` to match."""
    is_empty = (pc.binary_length(words).to_numpy() == 0).take(codes)
    return (
        words,
        codes[~is_empty],
        offsets - np.searchsorted(np.flatnonzero(is_empty), offsets),
    )


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum `values` along the first axis for each segment between consecutive offsets."""
    non_empty = np.diff(offsets) > 0
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), values.dtype)
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty])
    return sums
