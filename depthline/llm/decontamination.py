"""Benchmark contamination detection using Wu-Manber search over word n-grams."""

import math
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from depthline.llm import wu_manber
from depthline.llm.batches import expand_ranges, split_words, make_text_udf
from depthline.llm.expressions import (
    ALPHANUMERIC_WORD_PATTERN,
    null_to_empty,
    expand_struct,
)
from depthline.operators.joins import join_lookup
from depthline.sources.workspace import stage

_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
_SEARCH_RESULT_TYPE = pa.struct(
    {"n_words": pa.int64(), "hit_spans": _SPANS_TYPE, "item_ids": pa.list_(pa.string())}
)


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, pass_bytes: int = 4 * 2**20
) -> DataFrame:
    """Annotate `docs` with the n-grams their `text` shares with `benchmark` (`item_id`, `text`).

    Words are runs of letters, digits and non-ASCII characters, with A-Z lowercased. An n-gram is
    `window` consecutive words of an item, or the whole item if it is shorter. Adds or replaces
    these columns:

    - `n_words`: the document's word count.
    - `hit_spans`: the maximal spans of matched words, as `start` and exclusive `end`.
    - `item_ids`: the distinct IDs of the matched items, as sorted strings.

    The benchmark is split by size into shards of about `pass_bytes`, and each shard is broadcast
    for one pass over the documents. Only hits are staged between passes. The documents are
    shuffled at most once, and only if those hits are too large to broadcast.

    Null text is treated as empty in both inputs, and an empty benchmark matches nothing. An item
    with a null ID contributes to `hit_spans` but not to `item_ids`. Each result depends only on the
    row's text, so duplicate rows and rows with null IDs are preserved.
    """
    if window < 1:
        raise ValueError(f"window must be at least 1, not {window}")
    items = benchmark.select(
        F.col("item_id").cast("string"), null_to_empty("text").alias("text")
    )
    items = items.distinct()
    n_bytes = items.agg(F.sum(F.octet_length("text") + 16)).first()[0] or 1
    n_passes = math.ceil(n_bytes / pass_bytes)
    shard_id = F.pmod(F.xxhash64("item_id", "text"), F.lit(n_passes))

    *prior_shards, last_shard = (
        items.where(shard_id == shard) for shard in range(n_passes)
    )
    prior_hits = _empty_hit_columns().values()
    if prior_shards:
        docs = _with_hits(docs, prior_shards, window)
        prior_hits = map(F.col, _empty_hit_columns())
    return expand_struct(
        docs, _make_search_udf(last_shard, window)(null_to_empty("text"), *prior_hits)
    )


def _empty_hit_columns() -> dict[str, Column]:
    return {
        "hit_spans": F.array().cast(from_arrow_type(_SPANS_TYPE)),
        "item_ids": F.array().cast("array<string>"),
    }


def _with_hits(docs: DataFrame, shards: list[DataFrame], window: int) -> DataFrame:
    """Add the `hit_spans` and `item_ids` from all `shards` to `docs`, unsorted and unmerged."""
    text = null_to_empty("text")
    defaults = _empty_hit_columns()
    text_key = F.unhex(F.sha2(text, 256)).alias("text_key")

    def search_shard(items: DataFrame) -> DataFrame:
        result = _make_search_udf(items, window)(text, *defaults.values())
        matched_docs = expand_struct(docs.select("text"), result).where(
            F.size("hit_spans") > 0
        )
        return stage(
            matched_docs.select(text_key, *defaults).distinct(), "share-hits"
        ).rows

    by_text = reduce(lambda a, b: a.union(b), map(search_shard, shards)).groupBy(
        "text_key"
    )
    combined = by_text.agg(
        *(F.flatten(F.collect_list(name)).alias(name) for name in defaults)
    )
    avg_bytes = F.avg(F.octet_length(F.to_json(F.struct(*defaults))))
    hits = stage(combined, "pooled-hits", metrics={"bytes": avg_bytes})

    partition_id = F.spark_partition_id().alias("task")
    keyed = docs.drop(*defaults).select(
        F.struct("*").alias("row"), text_key, partition_id
    )
    row_bytes = 128 + 2 * int(hits.metrics["bytes"] or 0)
    joined = join_lookup(keyed, hits, ["text_key"], "task", "left", row_bytes)
    return joined.select(
        "row.*", *(F.coalesce(name, defaults[name]).alias(name) for name in defaults)
    )


def _make_search_udf(items: DataFrame, window: int) -> Callable[..., Column]:
    broadcast_items = items.sparkSession.sparkContext.broadcast(
        [tuple(row) for row in items.collect()]
    )
    return make_text_udf(
        lambda: _NgramMatcher(broadcast_items.value, window).search, _SEARCH_RESULT_TYPE
    )


class _NgramMatcher:
    """Matcher for the n-grams of benchmark items.

    Each n-gram length has its own tables, so short items do not slow the search for longer ones.
    """

    def __init__(self, items: list[tuple[str | None, str]], window: int) -> None:
        words = split_words(
            pa.array([text for _, text in items], pa.string()),
            ALPHANUMERIC_WORD_PATTERN,
        )
        self._ids = [item_id for item_id, _ in items]
        self._vocabulary = words.values.unique()
        self._by_length = []

        token_ids = self._symbols(words.values)
        n_words = np.diff(words.bounds)
        lengths = np.minimum(n_words, window)
        for length in np.unique(lengths[lengths > 0]):
            item_indices = np.flatnonzero(lengths == length)
            ngram_counts = n_words[item_indices] - length + 1
            starts = expand_ranges(words.bounds[item_indices], ngram_counts)
            ngrams = np.lib.stride_tricks.sliding_window_view(token_ids, length)[starts]
            tables, pattern_ids = wu_manber.build_tables(ngrams)
            order = np.argsort(pattern_ids)
            self._by_length.append(
                (
                    tables,
                    pattern_ids[order],
                    np.repeat(item_indices, ngram_counts)[order],
                )
            )

    def search(
        self, texts: pa.Array, prior_spans: pa.ListArray, prior_ids: pa.ListArray
    ) -> pa.StructArray:
        """Search `texts` and merge the matches with the spans and item IDs from earlier passes."""
        words = split_words(texts, ALPHANUMERIC_WORD_PATTERN)
        # A sentinel token after each text prevents matches and spans from crossing text boundaries.
        token_ids = np.insert(self._symbols(words.values), words.bounds[1:], -1)
        text_offsets = words.bounds + np.arange(len(words.bounds))

        hit_mask = np.zeros(len(token_ids), np.int8)
        span_starts, span_ends = (
            field.to_numpy() for field in prior_spans.flatten().flatten()
        )
        base_offsets = np.repeat(
            text_offsets[:-1], prior_spans.value_lengths().to_numpy()
        )
        hit_mask[expand_ranges(base_offsets + span_starts, span_ends - span_starts)] = 1
        ids_by_row = [set(ids) for ids in prior_ids.to_pylist()]
        for tables, pattern_ids, item_indices in self._by_length:
            starts, matched_patterns = wu_manber.search(tables, token_ids)
            for offset in range(tables.patterns.shape[1]):
                hit_mask[starts + offset] = 1
            rows = np.searchsorted(text_offsets, starts, "right") - 1
            for row, item_index in _matched_items_by_row(
                rows, matched_patterns, pattern_ids, item_indices
            ):
                ids_by_row[row].add(self._ids[item_index])

        item_ids = pa.array(
            [sorted(row - {None}) for row in ids_by_row], pa.list_(pa.string())
        )
        columns = [
            pa.array(np.diff(words.bounds)),
            _hits_to_spans(hit_mask, text_offsets),
            item_ids,
        ]
        return pa.StructArray.from_arrays(columns, _SEARCH_RESULT_TYPE.names)

    def _symbols(self, words: pa.Array) -> np.ndarray:
        """Return each word's vocabulary index, or -1 if it is out of vocabulary."""
        return pc.index_in(words, self._vocabulary).fill_null(-1).to_numpy()


def _matched_items_by_row(
    rows: np.ndarray,
    matched_patterns: np.ndarray,
    pattern_ids: np.ndarray,
    item_indices: np.ndarray,
) -> Iterator[list[int]]:
    """Yield the distinct (row index, item index) pairs that share a matched n-gram."""
    rows, matched_patterns = np.unique([rows, matched_patterns], axis=1)
    starts = np.searchsorted(pattern_ids, matched_patterns)
    counts = np.searchsorted(pattern_ids, matched_patterns, "right") - starts
    pairs = [np.repeat(rows, counts), item_indices[expand_ranges(starts, counts)]]
    yield from np.unique(pairs, axis=1).T.tolist()


def _hits_to_spans(hit_mask: np.ndarray, text_offsets: np.ndarray) -> pa.ListArray:
    """Convert the hit mask to word spans relative to the start of each text."""
    boundaries = np.flatnonzero(np.diff(hit_mask, prepend=0))
    starts, ends = boundaries[::2], boundaries[1::2]
    base_offsets = text_offsets[np.searchsorted(text_offsets, starts, "right") - 1]
    spans = pa.StructArray.from_arrays(
        [starts - base_offsets, ends - base_offsets], ["start", "end"]
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(starts, text_offsets).astype(np.int32), spans
    )
