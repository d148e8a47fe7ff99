"""Sets of word shingles, represented as sorted 64-bit hashes."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column

from depthline.llm.batches import lengths_to_offsets, split_words, make_text_udf
from depthline.llm.expressions import WHITESPACE_WORD_PATTERN

_SHINGLE_SET_TYPE = pa.struct(
    {"set_key": pa.binary(), "size": pa.int64(), "shingles": pa.list_(pa.int64())}
)
_HASH_MULTIPLIER = np.uint64(0xD6E8FEB86659FD93)


def shingle_set(text: Column, ngram_size: int, sample_fraction: float = 1.0) -> Column:
    """Return a text's distinct shingles of `ngram_size` words. Fewer words form a single shingle.

    Words are split on ASCII whitespace, with A-Z lowercased. The struct contains a 128-bit
    `set_key` and the `size` of the full set, plus the `shingles` that fall in the lowest
    `sample_fraction` of the hash range.
    """
    max_hash = np.uint64(min(int(sample_fraction * 2**64), 2**64 - 1))

    def build_shingle_sets(texts: pa.Array) -> pa.StructArray:
        hash_sets = list(_hash_sets(texts, ngram_size))
        sampled = [
            hashes[: hashes.searchsorted(max_hash, "right")] for hashes in hash_sets
        ]
        offsets = lengths_to_offsets([len(hashes) for hashes in sampled]).astype(
            np.int32
        )
        columns = [
            pa.array(
                [xxhash.xxh3_128_digest(hashes.tobytes()) for hashes in hash_sets]
            ),
            pa.array([len(hashes) for hashes in hash_sets]),
            pa.ListArray.from_arrays(offsets, np.concatenate(sampled).view(np.int64)),
        ]
        return pa.StructArray.from_arrays(columns, _SHINGLE_SET_TYPE.names)

    return make_text_udf(lambda: build_shingle_sets, _SHINGLE_SET_TYPE)(text)


def _hash_sets(texts: pa.Array, ngram_size: int) -> Iterator[np.ndarray]:
    words = split_words(texts, WHITESPACE_WORD_PATTERN)
    dict_encoded = words.values.cast(pa.large_binary()).dictionary_encode()
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, dict_encoded.dictionary.to_pylist()), np.uint64
    )

    # Zero-pad each text to complete a short text's only shingle and stop shingles spanning texts.
    padded = np.insert(
        word_hashes[dict_encoded.indices.to_numpy()],
        np.repeat(words.bounds[1:], ngram_size),
        0,
    )
    hashes = np.zeros(len(padded) - ngram_size + 1, np.uint64)
    for offset in range(ngram_size):
        hashes += padded[offset : offset + len(hashes)]
        hashes *= _HASH_MULTIPLIER
        hashes ^= hashes >> np.uint64(32)

    for row, (start, end) in enumerate(pairwise(words.bounds.tolist())):
        n_shingles = max(end - start - ngram_size + 1, min(end - start, 1))
        sorted_hashes = np.sort(hashes[start + row * ngram_size :][:n_shingles])
        is_first_occurrence = np.ones(n_shingles, np.bool_)
        is_first_occurrence[1:] = sorted_hashes[1:] != sorted_hashes[:-1]
        yield sorted_hashes[is_first_occurrence]
