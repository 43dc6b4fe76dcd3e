"""Apply vectorised Arrow functions to texts in size-bounded chunks."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from tremorbook.llm.documents import text

ArrayFunction = Callable[[pa.Array], pa.Array]

# Vectorised code uses tens of bytes per byte of text, so the chunk size bounds worker memory.
CHUNK_BYTES = 2 << 20


def iter_chunks(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[pa.Array]:
    """Yield consecutive slices of about ``chunk_bytes`` bytes, never splitting a single text."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64) + 1
    starts = np.flatnonzero(
        np.diff((sizes.cumsum() - sizes) // chunk_bytes, prepend=-1)
    )
    for start, end in zip(starts, [*starts[1:], len(texts)], strict=False):
        yield texts[start:end].cast(pa.string())


def map_texts(
    func_factory: Callable[[], ArrayFunction],
    result_type: str,
    chunk_bytes: int = CHUNK_BYTES,
    column: Column | None = None,
) -> Column:
    """Map each text to one value, using a function that ``func_factory`` creates once per task."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        func = func_factory()
        for batch in batches:
            yield from map(func, iter_chunks(batch, chunk_bytes))

    return arrow_udf(apply, result_type)(
        make_valid_utf8(text() if column is None else column)
    )


def summarise_chunks(
    documents_df: DataFrame,
    summarise: Callable[[pa.Array], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Apply ``summarise`` to each chunk of texts and return the partial aggregates."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from map(summarise, iter_chunks(batch.column(0)))

    return documents_df.select(make_valid_utf8(text())).mapInArrow(apply, schema)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split on ASCII whitespace and return the non-empty words with each word's text index."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    is_non_empty = pc.not_equal(words, "")
    return (
        words.filter(is_non_empty),
        pc.list_parent_indices(word_lists).filter(is_non_empty).to_numpy(),
    )


def to_list_array(values: pa.Array | np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    """Group flat values into consecutive lists of the given sizes."""
    offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)


class MemoizedFunction:
    """Evaluates an expensive element-wise function once per distinct value.

    Results are cached across calls in compact Arrow arrays, until the cache reaches ``capacity``
    keys or its keys and results take ``max_bytes``. There is no eviction: frequent values tend to
    appear early, and uncached values are recomputed.
    """

    def __init__(
        self, func: ArrayFunction, capacity: int = 1_000_000, max_bytes: int = 96 << 20
    ):
        self._function = func
        self._capacity = capacity
        self._max_bytes = max_bytes
        self._keys: pa.Array | None = None
        self._results: pa.Array | None = None

    def __call__(self, values: pa.Array) -> pa.Array:
        if self._keys is None:
            self._keys, self._results = values[:0], self._function(values[:0])
        encoded = values.dictionary_encode()
        distinct = encoded.dictionary
        # Probe with the cached keys so that the hash table is built on the smaller side.
        matches = pc.index_in(self._keys, value_set=distinct)
        result_indices = np.full(len(distinct), -1)
        result_indices[matches.drop_null().to_numpy()] = pc.indices_nonzero(
            matches.is_valid()
        ).to_numpy()
        is_miss = result_indices < 0
        result_indices[is_miss] = len(self._keys) + np.arange(is_miss.sum())
        new_keys = distinct.filter(is_miss)
        results = pa.concat_arrays([self._results, self._function(new_keys)])
        fits_in_cache = (
            self._keys.nbytes + new_keys.nbytes + results.nbytes <= self._max_bytes
        )
        if fits_in_cache and len(self._keys) < self._capacity:
            self._keys, self._results = (
                pa.concat_arrays([self._keys, new_keys]),
                results,
            )
        return results.take(result_indices).take(encoded.indices)
