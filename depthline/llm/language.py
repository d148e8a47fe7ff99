"""Compression-based language identification.

Words sampled from each language form a raw-content zstandard dictionary. A text is assigned the
language whose dictionary compresses it to the fewest bytes.
"""

import math
from collections import Counter, defaultdict
from collections.abc import Mapping

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depthline.llm.batches import make_text_udf
from depthline.llm.expressions import null_to_empty, expand_struct

UNDETERMINED = "und"

# Compress blocks independently, or a long text's own back-references would outweigh the dictionary.
BLOCK_BYTES = 4096

# The fast strategy leaves unmatched bytes uncompressed, so sizes reflect only dictionary matches.
_FAST_ZSTD_PARAMS = {"strategy": zstandard.STRATEGY_FAST, "target_length": 1}
_THOROUGH_ZSTD_PARAMS = {
    "strategy": zstandard.STRATEGY_LAZY2,
    "chain_log": 17,
    "search_log": 5,
}
_EARLY_EXIT_SCORE = 0.8
# Incompressible blocks are stored raw, at the same size for every language. Padding prevents that.
_PADDING = b" " * 48

_PREDICTION_TYPE = pa.struct(
    {
        "lang_pred": pa.string(),
        "score": pa.float64(),
        "margin": pa.float64(),
        "rejected": pa.bool_(),
    }
)
_NON_LETTERS_TO_SPACE = bytes(
    c if c > 127 or chr(c).isalpha() else 32 for c in range(256)
)


def fit_dictionaries(
    labelled: DataFrame,
    excerpts: int = 128,
    excerpt_chars: int = 2048,
    max_languages: int = 256,
) -> dict[str, bytes]:
    """Build a dictionary per `lang` from up to `excerpts` `text` samples of length `excerpt_chars`.

    Texts are hashed into `excerpts` buckets and one is kept per bucket, so duplicates count once,
    the sample is independent of partitioning and a dominant language is reduced before the shuffle.
    Rows with a null language or no letters are skipped. Empty input returns no dictionaries.

    `max_languages` limits how much data is collected and later broadcast. Exceeding it, for example
    when `lang` holds free text, raises `ValueError` rather than silently dropping languages.
    """
    text = null_to_empty("text")
    excerpt_start = (
        F.greatest(((F.length(text) - excerpt_chars) / 2).cast("int"), F.lit(0)) + 1
    )
    candidates = labelled.filter(
        F.col("lang").isNotNull() & text.rlike(r"\p{L}")
    ).select(
        F.col("lang").cast("string"),
        F.xxhash64(text).alias("draw"),
        F.substring(text, excerpt_start, excerpt_chars).alias("excerpt"),
    )
    sampled = candidates.groupBy("lang", F.pmod("draw", F.lit(excerpts))).agg(
        F.min_by("excerpt", "draw")
    )
    vocabularies = defaultdict(Counter)
    for lang, _, excerpt in sampled.take(max_languages * excerpts + 1):
        vocabularies[lang].update(set(_normalize_text(excerpt).split()))
    if len(vocabularies) > max_languages:
        raise ValueError(
            f"`lang` has more than {max_languages} values; raise max_languages"
        )
    # Put the most frequent words last, where back-references to them are shortest.
    return {
        lang: b" ".join(
            [b"", *sorted(counts, key=lambda word: (counts[word], word)), b""]
        )
        for lang, counts in vocabularies.items()
    }


def identify_languages(
    docs: DataFrame, dictionaries: Mapping[str, bytes], min_margin: float = 0.02
) -> DataFrame:
    """Predict the language of each row's full `text`, without a shuffle.

    Adds these columns to `docs`, replacing any with the same name:

    - `lang_pred`: the language with the smallest compressed size, with ties broken by name.
    - `margin`: the fraction of bytes saved relative to the runner-up; 1 with only one language.
    - `score`: confidence from 0 (a tie) to 1, increasing with the number of bytes saved.
    - `rejected`: whether the margin is below `min_margin`.

    If a text is null or has no letters, or there are no dictionaries, it is labelled `und`, scored
    0 and rejected. Rows are classified independently, so duplicate rows and null ids are preserved.
    """
    broadcast_dicts = docs.sparkSession.sparkContext.broadcast(dict(dictionaries))
    predict_udf = make_text_udf(
        lambda: _Classifier(broadcast_dicts.value, min_margin).judge_all,
        _PREDICTION_TYPE,
    )
    return expand_struct(docs, predict_udf(null_to_empty("text")))


def _normalize_text(text: str) -> bytes:
    """Return lowercase, single-spaced words, dropping uninformative digits and punctuation."""
    return b" ".join(text.lower().encode().translate(_NON_LETTERS_TO_SPACE).split())


class _Classifier:
    """Classifies text with a fast compression pass, then a thorough one if confidence is low."""

    def __init__(self, dictionaries: Mapping[str, bytes], min_margin: float) -> None:
        self._min_margin = min_margin
        self._passes = [
            {
                lang: _build_compressor(content, **params)
                for lang, content in dictionaries.items()
            }
            for params in (_FAST_ZSTD_PARAMS, _THOROUGH_ZSTD_PARAMS)
        ]

    def judge_all(self, texts: pa.Array) -> pa.Array:
        return pa.array(map(self._judge, texts.to_pylist()), _PREDICTION_TYPE)

    def _judge(self, text: str) -> tuple[str, float, float, bool]:
        languages = list(self._passes[0])
        if not languages or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0, 0.0, True
        if len(languages) == 1:
            return languages[0], 1.0, 1.0, False

        normalized = _normalize_text(text)
        starts = range(0, len(normalized), BLOCK_BYTES)
        blocks = [
            b" " + normalized[start : start + BLOCK_BYTES] + _PADDING
            for start in starts
        ]
        for compressors in self._passes:
            (best_size, lang), (runner_up_size, _), *_ = sorted(
                (sum(len(compressor.compress(block)) for block in blocks), name)
                for name, compressor in compressors.items()
            )
            margin = 1 - best_size / runner_up_size
            # Random variation in compressed size grows roughly with the square root of the size.
            score = math.tanh((runner_up_size - best_size) / math.sqrt(runner_up_size))
            if score >= _EARLY_EXIT_SCORE and margin >= self._min_margin:
                break
        return lang, score, margin, margin < self._min_margin


def _build_compressor(
    content: bytes, **strategy_params: int
) -> zstandard.ZstdCompressor:
    """Build a compressor with parameters independent of dictionary size, for comparable output."""
    params = zstandard.ZstdCompressionParameters(
        window_log=20, hash_log=17, min_match=4, **strategy_params
    )
    dictionary = zstandard.ZstdCompressionDict(
        content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=params)
