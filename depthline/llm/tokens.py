"""Tokenize texts into ids, stored as little-endian unsigned 32-bit integers in a binary column."""

import re
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, SparkSession
from tokenizers import Tokenizer

from depthline.llm.batches import (
    lengths_to_offsets,
    expand_ranges,
    split_words,
    make_text_udf,
)
from depthline.llm.expressions import WHITESPACE_WORD_PATTERN

ID_TYPE = np.dtype("<u4")

# Per-worker direct-mapped cache: half of a word's hash selects the slot, the other half is the tag.
_MEMO_SLOTS, _MEMO_IDS = 2**20, 11

# Latin letters followed by punctuation: both groups can be passed directly to the tokenizer model.
_PLAIN_WORD_PATTERN = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]*)([!#$%&*,.:;?]*)")


def token_ids(
    spark: SparkSession,
    text: Column,
    tokenizer_path: str,
    end_id: int,
    by_word: bool = False,
) -> Column:
    """Return the token ids of `text` without added special tokens, followed by `end_id`.

    `tokenizer_path` is a `tokenizers` JSON file on the driver. Set `by_word` if the tokenizer
    discards whitespace, never uses context across it, and splits runs of letters from runs of
    punctuation. Only words missing from the worker's cache are then encoded, which produces the
    same ids several times faster.
    """
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    broadcast = spark.sparkContext.broadcast({"definition": definition})

    def get_encode_fn() -> Callable[[pa.Array], pa.Array]:
        # Workers reuse their copy of a broadcast value across tasks, so cache the encoder in it.
        if "encoder" not in broadcast.value:
            broadcast.value["encoder"] = Encoder(broadcast.value["definition"], end_id)
        encoder = broadcast.value["encoder"]
        return encoder.word_by_word if by_word else encoder.whole

    return make_text_udf(get_encode_fn, pa.binary())(text)


class Encoder:
    """A tokenizer loaded from JSON, with a fixed-size cache of token ids per word."""

    def __init__(self, definition: str, end_id: int) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._end_id = end_id
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        id_type = np.min_scalar_type(max(self._tokenizer.get_vocab().values()))
        slot_dtype = [("tag", "u8"), ("n", "u2"), ("ids", id_type, _MEMO_IDS)]
        self._memo = np.zeros(_MEMO_SLOTS, slot_dtype)
        plain_chars = filter(_PLAIN_WORD_PATTERN.fullmatch, map(chr, range(256)))
        self._spelling = {
            ord(character): self._spell(character) for character in plain_chars
        }

    def whole(self, texts: pa.Array) -> pa.Array:
        """Encode each text in a single tokenizer call."""
        encodings = (
            self._tokenizer.encode(t, add_special_tokens=False)
            for t in texts.to_pylist()
        )
        return pa.array(
            [np.array([*e.ids, self._end_id], ID_TYPE).tobytes() for e in encodings]
        )

    def word_by_word(self, texts: pa.Array) -> pa.Array:
        """Encode each text by concatenating the token ids of its words."""
        words = split_words(texts, WHITESPACE_WORD_PATTERN, lower=False)
        dict_encoded = words.values.dictionary_encode()
        id_buffer, starts, counts = self._look_up(
            dict_encoded.dictionary.to_numpy(zero_copy_only=False)
        )
        codes = dict_encoded.indices.to_numpy()
        token_offsets = lengths_to_offsets(counts[codes])[words.bounds]
        ids = np.insert(
            id_buffer[expand_ranges(starts[codes], counts[codes])],
            token_offsets[1:],
            self._end_id,
        )
        byte_offsets = (
            token_offsets + np.arange(len(token_offsets))
        ) * ID_TYPE.itemsize
        buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(ids)]
        return pa.Array.from_buffers(pa.large_binary(), len(texts), buffers)

    def _look_up(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a token id buffer and each word's offset and count in it, encoding cache misses."""
        digests = np.frombuffer(
            b"".join(map(xxhash.xxh3_128_digest, map(str.encode, words))), "u8"
        )
        slot_indices = (digests[::2] % _MEMO_SLOTS).astype(np.int64)
        tags = digests[1::2]
        slots = self._memo.take(slot_indices)
        is_miss = slots["tag"] != tags
        counts = slots["n"].astype(np.int64)
        new_ids, counts[is_miss] = self._encode(words[is_miss].tolist())

        id_buffer = np.concatenate([slots["ids"].ravel(), new_ids])
        starts = np.arange(len(words)) * _MEMO_IDS
        starts[is_miss] = slots["ids"].size + lengths_to_offsets(counts[is_miss])[:-1]

        should_cache = is_miss & (counts <= _MEMO_IDS)
        id_rows = id_buffer.take(
            starts[should_cache, None] + np.arange(_MEMO_IDS), mode="clip"
        )
        entries = np.rec.fromarrays(
            [tags[should_cache], counts[should_cache], id_rows], self._memo.dtype
        )
        self._memo[slot_indices[should_cache]] = entries
        return id_buffer, starts, counts

    def _encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of `words` and the token count of each word."""
        ids = []
        offsets = [0]
        tokenize = self._tokenizer.model.tokenize
        for word in words:
            if match := _PLAIN_WORD_PATTERN.fullmatch(word):
                for piece in filter(None, match.groups()):
                    ids += [
                        token.id for token in tokenize(piece.translate(self._spelling))
                    ]
            else:
                ids += self._tokenizer.encode(word, add_special_tokens=False).ids
            offsets.append(len(ids))
        return np.array(ids, ID_TYPE), np.diff(offsets)

    def _spell(self, character: str) -> str:
        """Apply the tokenizer's normalizer and pre-tokenizer to a character."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        normalized = normalizer.normalize_str(character) if normalizer else character
        return (
            pre_tokenizer.pre_tokenize_str(normalized)[0][0]
            if pre_tokenizer
            else normalized
        )
