"""License scanning by diagonal voting, in Spark SQL.

Each document n-gram that also occurs in a template votes for a diagonal: its position in the
document minus its position in the template. An exact copy puts all its votes on one diagonal;
insertions and deletions shift subsequent votes to a nearby diagonal.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from depthline.llm.expressions import (
    ALPHANUMERIC_WORD_PATTERN,
    ascii_lower,
    find_all,
    literal_table,
    null_to_empty,
)
from depthline.llm.license_templates import TEMPLATES, Template

# Include the text hash so rows with the same id but different text are aggregated separately.
_DOCUMENT_KEY = ("doc_id", "text_hash")


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    gram_words: int = 3,
    max_drift: int = 4,
    min_similarity: float = 0.75,
) -> DataFrame:
    """Return `doc_id`, `n_words` and the license `matches` in the full `text` of each row.

    Words are runs of letters, digits and non-ASCII characters, with A-Z lowercased. A match has
    `start` and exclusive `end` word offsets, the `template` index and `label`, and a `similarity`:
    the number of matched template words divided by the template or span length, whichever is
    greater. Exact templates must match word for word. Others must reach `min_similarity` and allow
    up to `max_drift` inserted or deleted words at a time. Matches are sorted and may overlap.

    Only votes are shuffled, never full texts, and only the given templates are broadcast. A null or
    empty text has no words and no matches. Duplicate rows each get a result, a null `doc_id` is
    preserved, other columns are ignored, and empty input returns an empty result.
    """
    lengths = {
        len(re.findall(ALPHANUMERIC_WORD_PATTERN, template.text))
        for template in templates
    }
    gram_sizes = sorted({min(length, gram_words) for length in lengths})
    if not gram_sizes or gram_sizes[0] < 1:
        raise ValueError(
            "A scan needs templates, each with a word, and grams of at least one word"
        )

    texts = docs.select("doc_id", null_to_empty("text").alias("text"))
    texts = texts.withColumn("text_hash", F.xxhash64("text"))
    template_table = _build_template_table(
        docs.sparkSession, templates, gram_words, max_drift, min_similarity
    )
    spans = _verify(
        _merge_diagonals(_count_diagonal_votes(texts, template_table, gram_sizes)),
        template_table,
    )

    match = F.struct("start", "end", "template", "label", "similarity")
    doc_key = F.struct(*_DOCUMENT_KEY).alias("document")
    doc_matches = spans.groupBy(*_DOCUMENT_KEY).agg(
        F.sort_array(F.collect_list(match)).alias("matches")
    )
    n_words = F.regexp_count("text", F.lit(ALPHANUMERIC_WORD_PATTERN)).cast("long")
    return (
        texts.select(doc_key, "doc_id", n_words.alias("n_words"))
        .join(doc_matches.select(doc_key, "matches"), "document", "left")
        .select("doc_id", "n_words", F.coalesce("matches", F.array()).alias("matches"))
    )


def _tokenize(text: Column) -> Column:
    return find_all(ascii_lower(text), ALPHANUMERIC_WORD_PATTERN)


def _build_template_table(
    spark: SparkSession,
    templates: Sequence[Template],
    gram_words: int,
    max_drift: int,
    min_similarity: float,
) -> DataFrame:
    rows = [
        {"template": index, **template._asdict()}
        for index, template in enumerate(templates)
    ]
    table = literal_table(
        spark, rows, "template: int, label: string, text: string, exact: boolean"
    )
    exact, n_words = F.col("exact"), F.size("words")
    # Cap drift well below the template length so consecutive occurrences are not merged.
    drift = F.least(F.lit(max_drift), (n_words / 4).cast("int"))
    return table.withColumn("words", _tokenize(F.col("text"))).select(
        "template",
        "label",
        "words",
        F.least(n_words, F.lit(gram_words)).alias("gram_size"),
        F.when(exact, 0).otherwise(drift).alias("drift"),
        F.when(exact, 1.0).otherwise(min_similarity).alias("needed"),
    )


def _explode_ngrams(tokenized: DataFrame, sizes: Sequence[int]) -> DataFrame:
    """Return one row per word and n-gram size, with `position`, `size` and the hash `gram`."""

    def hash_ngram(size: int) -> Column:
        words = [F.get("words", F.col("position") + offset) for offset in range(size)]
        return F.xxhash64(F.lit(size), *words)

    # A non-outer explode would make Spark tokenize each text twice to filter out empty arrays.
    exploded = tokenized.select(
        "*", F.posexplode_outer("words").alias("position", "word")
    )
    hashed = exploded.select(
        "*", F.posexplode(F.array(*map(hash_ngram, sizes))).alias("size", "gram")
    )
    ngrams = hashed.withColumn("size", F.lit(list(sizes))[F.col("size")])
    return ngrams.filter(F.col("position") + F.col("size") <= F.size("words"))


def _count_diagonal_votes(
    texts: DataFrame, template_table: DataFrame, gram_sizes: Sequence[int]
) -> DataFrame:
    """Collect votes by document, template and diagonal, with at most one per template position."""
    template_ngrams = _explode_ngrams(template_table, gram_sizes).filter(
        F.col("size") == F.col("gram_size")
    )
    template_ngrams = template_ngrams.select(
        "gram", "template", "drift", F.col("position").alias("offset")
    )
    tokenized = texts.select(*_DOCUMENT_KEY, _tokenize(F.col("text")).alias("words"))
    ngram_tokens = F.slice("words", F.col("position") + 1, F.col("size"))
    hits = (
        _explode_ngrams(tokenized, gram_sizes)
        .join(F.broadcast(template_ngrams), "gram")
        .withColumn("diagonal", F.col("position") - F.col("offset"))
        .withColumn("vote", F.struct("position", "offset", ngram_tokens.alias("seen")))
    )
    by_diagonal = hits.groupBy(*_DOCUMENT_KEY, "template", "drift", "diagonal")
    return by_diagonal.agg(F.collect_set("vote").alias("votes"))


def _merge_diagonals(votes: DataFrame) -> DataFrame:
    """Merge the votes of consecutive diagonals whose gap is within the template's allowed drift."""
    diagonal_window = Window.partitionBy(*_DOCUMENT_KEY, "template").orderBy("diagonal")
    within_drift = F.col("diagonal") - F.lag("diagonal").over(diagonal_window) <= F.col(
        "drift"
    )
    return (
        votes.withColumn("opens_band", F.when(within_drift, 0).otherwise(1))
        .withColumn("band", F.sum("opens_band").over(diagonal_window))
        .groupBy(*_DOCUMENT_KEY, "template", "band")
        .agg(F.flatten(F.collect_list("votes")).alias("votes"))
    )


def _verify(bands: DataFrame, template_table: DataFrame) -> DataFrame:
    """Check each vote's words against the template and keep spans that meet its threshold."""
    size = F.col("gram_size")
    verified_votes = F.filter(
        "votes", lambda v: v.seen == F.slice("words", v.offset + 1, size)
    )
    offsets = F.transform(
        "votes", lambda vote: F.sequence(vote.offset, vote.offset + size - 1)
    )
    n_matched = F.size(F.array_distinct(F.flatten(offsets)))
    start = F.array_min("votes.position")
    end = F.array_max("votes.position") + size
    similarity = n_matched / F.greatest(F.size("words"), end - start)
    span_columns = {
        "start": start.cast("long"),
        "end": end.cast("long"),
        "similarity": similarity,
    }
    return (
        bands.join(F.broadcast(template_table), "template")
        .withColumn("votes", verified_votes)
        .withColumns(span_columns)
        .filter(F.col("similarity") >= F.col("needed"))
    )
