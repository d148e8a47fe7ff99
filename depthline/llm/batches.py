"""Helpers for processing Arrow text batches on executors in size-bounded slices."""

import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

SLICE_BYTES = 2**20

# Spark defaults to 10,000 documents per batch, and the JVM and the worker each hold two copies.
_BATCH_LIMIT = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 2 * SLICE_BYTES


class WordBatch(NamedTuple):
    """Flattened words for a batch of texts. Text i maps to `values[bounds[i]:bounds[i + 1]]`."""

    values: pa.Array
    bounds: np.ndarray


def make_text_udf(
    make_processor: Callable[[], Callable[..., pa.Array]], return_type: pa.DataType
) -> Callable[..., Column]:
    """Create an Arrow UDF whose first argument must be a non-null text column.

    `make_processor` runs once per task and returns a function that produces one value per row.
    That function receives the input columns in slices of about `SLICE_BYTES` of text. A single
    text is never split, even if it exceeds that size.

    Sets the session's Arrow batch byte limit if none is configured. The setting is not restored,
    because Spark reads it only at query execution time.
    """
    conf = SparkSession.active().conf
    if conf.get(_BATCH_LIMIT, None) is None:
        conf.set(_BATCH_LIMIT, _BATCH_BYTES)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        processor = None
        for batch in batches:
            processor = processor or make_processor()
            for batch_slice in _iter_slices(batch):
                yield processor(*batch_slice.flatten()).cast(return_type)
        # Python workers are reused, so avoid carrying this task's peak memory into the next one.
        pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()

    # Spark would inline a deterministic UDF into each filter on its result and evaluate it twice.
    udf = F.arrow_udf(apply, from_arrow_type(return_type)).asNondeterministic()
    return lambda *columns: udf(
        F.struct(*(c.alias(f"_{i}") for i, c in enumerate(columns)))
    )


def split_words(texts: pa.Array, word_pattern: str, lower: bool = True) -> WordBatch:
    """Tokenize `texts` into matches of `word_pattern`, lowercasing A-Z if `lower` is set.

    The pattern must be a repeated character class that excludes only ASCII characters.
    """
    texts = texts.cast(pa.large_binary())
    offsets = np.frombuffer(
        texts.buffers()[1], np.int64, len(texts) + 1, texts.offset * 8
    )
    raw = bytes(memoryview(texts.buffers()[2] or b"")[offsets[0] : offsets[-1]])
    offsets = offsets - offsets[0]

    is_word_byte = bytes(
        bool(re.fullmatch(word_pattern, chr(code))) for code in range(256)
    )
    in_word = np.frombuffer(raw.translate(is_word_byte), np.bool_)
    continues_word = np.zeros(len(raw) + 1, np.bool_)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1

    separators = bytes(code for code in range(256) if not is_word_byte[code])
    word_data = (raw.lower() if lower else raw).translate(None, separators)
    buffers = [
        None,
        pa.py_buffer(lengths_to_offsets(ends - starts)),
        pa.py_buffer(word_data),
    ]
    values = pa.Array.from_buffers(pa.large_string(), len(starts), buffers)
    return WordBatch(values, np.searchsorted(starts, offsets))


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the given ranges."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def _iter_slices(batch: pa.StructArray) -> Iterator[pa.StructArray]:
    byte_offsets = lengths_to_offsets(pc.binary_length(batch.field(0)).to_numpy())[:-1]
    starts = np.flatnonzero(np.diff(byte_offsets // SLICE_BYTES, prepend=-1)).tolist()
    for start, end in zip(starts, [*starts[1:], len(batch)]):
        yield batch[start:end]
