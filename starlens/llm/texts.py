"""Vectorized text utilities that use flat arrays to avoid per-word Python loops."""

import ctypes
import sys
from collections.abc import Callable, Iterator
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Approximate bytes of text a task processes at a time, regardless of row size in the Arrow batch.
SLICE_BYTES = 1 << 20

# Each Arrow batch is held twice: off-heap by Spark and again by the Python worker. By default, a
# batch of texts can reach 64 MB.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 8 << 20


def make_text_udf(
    func: Callable[..., pa.Array], return_type: str, slice_bytes: int = SLICE_BYTES
) -> Callable[..., Column]:
    """Create a UDF from a function on Arrow arrays, the first of which contains texts.

    `func` always receives whole texts. Nulls become empty strings and invalid UTF-8 becomes U+FFFD.
    """
    _limit_arrow_batch_size(SparkSession.active())

    @F.arrow_udf(return_type)
    def text_udf(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch if isinstance(batch, tuple) else (batch,)
            for row_slice in iter_slices(columns[0], slice_bytes):
                yield func(*(column[row_slice] for column in columns))
            release_memory()

    return lambda text, *other_cols: text_udf(_sanitize_text(text), *other_cols)


def map_slices(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Iterator[pa.RecordBatch]],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Like `make_text_udf`, but map rows with a `text` column to new rows using `mapInArrow`."""
    _limit_arrow_batch_size(df.sparkSession)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_slices(batch["text"], slice_bytes):
                yield from func(batch[row_slice])
            release_memory()

    return df.withColumn("text", _sanitize_text("text")).mapInArrow(
        process_batches, schema
    )


def iter_slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield slices of whole texts, each exceeding `slice_bytes` by at most one text."""
    _, offsets = utf8_bytes(texts)
    boundaries = np.flatnonzero(np.diff(offsets[:-1] // slice_bytes)) + 1
    for start, end in pairwise([0, *boundaries.tolist(), len(texts)]):
        yield slice(start, end)


def release_memory() -> None:
    """Return freed memory to the OS. Workers outlive tasks, and their allocators would retain it."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(0)


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)


def _sanitize_text(text: Column | str) -> Column:
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts and the offsets of the text boundaries."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Like `utf8_bytes`, but with data and offsets in Unicode code points."""
    decoded = texts.to_pylist()
    points = np.frombuffer("".join(decoded).encode("utf-32-le"), "<u4")
    return points, lengths_to_offsets([len(text) for text in decoded])


def lengths_to_offsets(lengths) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def strings_from_offsets(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy string array from UTF-8 bytes and offsets."""
    buffers = pa.py_buffer(offsets.astype(np.int64, copy=False)), pa.py_buffer(data)
    return pa.LargeStringArray.from_buffers(len(offsets) - 1, *buffers)


def concat_lists(lists: pa.ListArray, offsets: np.ndarray) -> pa.ListArray:
    """Concatenate the lists between consecutive offsets."""
    return pa.ListArray.from_arrays(lists.offsets.take(offsets), lists.values)


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    n_rows, n_cols = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(n_rows + 1, dtype=np.int32) * n_cols, matrix.ravel()
    )


def is_ascii_space(data: np.ndarray) -> np.ndarray:
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


class Words:
    """A batch of texts tokenized on ASCII whitespace, with word order preserved.

    Attributes:
        vocabulary: The distinct words. Most computations run once per vocabulary entry.
        index: The vocabulary index of each word.
        text: The index of the text containing each word.
        start: The byte offset of each word within its text.
        counts: The number of words in each text.
    """

    def __init__(self, texts: pa.Array):
        data, offsets = utf8_bytes(texts)
        in_word = ~is_ascii_space(data)
        after_boundary = np.concatenate([[True], ~in_word])
        after_boundary[offsets] = True
        is_start = in_word & after_boundary[:-1]
        starts = np.flatnonzero(is_start)
        word_bytes = data[in_word]
        words = strings_from_offsets(
            word_bytes, np.append(np.flatnonzero(is_start[in_word]), len(word_bytes))
        )
        encoded = words.dictionary_encode()
        self.vocabulary = encoded.dictionary
        self.index = encoded.indices.to_numpy()
        self.counts = np.diff(np.searchsorted(starts, offsets))
        self.text = np.repeat(np.arange(len(texts)), self.counts)
        self.start = starts - offsets[self.text]

    def total(self, values: np.ndarray) -> np.ndarray:
        """Sum per-word values for each text."""
        return np.bincount(self.text, values, len(self.counts))

    def rate(self, values: np.ndarray) -> np.ndarray:
        """Average per-word values for each text, returning 0 for texts with no words."""
        return self.total(values) / np.maximum(self.counts, 1)

    def each(self, vocab_values: pa.Array | np.ndarray) -> np.ndarray:
        """Expand one value per vocabulary entry to one value per word."""
        return np.asarray(vocab_values)[self.index]

    @cached_property
    def distinct(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The text index, vocabulary index and frequency of each distinct (text, word) pair."""
        pairs, frequencies = np.unique(self.text << 32 | self.index, return_counts=True)
        return pairs >> 32, pairs & 0xFFFFFFFF, frequencies
