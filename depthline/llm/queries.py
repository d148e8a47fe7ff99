"""Predefined queries that take `(spark, data_dir)` and apply a text operator to a whole table.

They return compact summaries; the operators themselves return the texts, spans and token ids.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from depthline.llm.decontamination import find_contamination
from depthline.llm.html_extraction import extract_main_text
from depthline.llm.jaccard import cluster_near_duplicates
from depthline.llm.language import fit_dictionaries, identify_languages
from depthline.llm.license_templates import TEMPLATES
from depthline.llm.licenses import scan_licenses
from depthline.llm.packing import pack_documents
from depthline.llm.pii import find_pii, fit_pii
from depthline.llm.pii_candidates import KINDS
from depthline.llm.pii_examples import generate_examples
from depthline.llm.quality import evaluate_quality
from depthline.llm.toxicity import fit_toxicity, score_toxicity
from depthline.llm.urls import ALLOW, BLOCK, Rule, filter_urls
from depthline.sources.tables import read_table

TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT = 2
SEQUENCE_LENGTH = 4096

# Licenses for which every mention by name is counted and located.
TRACKED_LICENSES = ("mit", "apache", "gpl")

TOXICITY_THRESHOLD = 0.7

URL_RULES = (
    Rule(ALLOW, "org", "/"),
    Rule(BLOCK, "example.org", "/es/"),
    Rule(BLOCK, "example.org", "/en/1"),
    Rule(ALLOW, "com", "/fr/"),
    Rule(BLOCK, "com", "/de/"),
)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of them from dictionary fitting."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", _in_fold(2, of=4)
    )
    predictions_df = identify_languages(
        docs, fit_dictionaries(docs.filter(~F.col("held_out")))
    )
    return predictions_df.select(
        "doc_id", "held_out", "lang_pred", "score", "margin", "rejected"
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's position in the packed sequences and its token id checksum."""
    return pack_for_training(read_table(spark, data_dir, "documents")).drop("ids")


def pack_for_training(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Run `pack_documents` with the word tokenizer in `tokenizer_dir` (default: `$TOKENIZER_DIR`).

    Adds `ids_crc32` and each chunk's `offset` in its sequence, which is always 0 because each
    sequence holds a single chunk.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return pack_documents(
        docs, path, END_OF_DOCUMENT, SEQUENCE_LENGTH, by_word=True
    ).select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        F.lit(0).cast("long").alias("offset"),
        "ids",
    )


def license_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license labels and where it mentions a tracked license by name."""
    tracked_ids = [
        i for i, t in enumerate(TEMPLATES) if t.exact and t.label in TRACKED_LICENSES
    ]
    matches = F.col("matches")
    tracked_matches = F.filter(matches, lambda match: match.template.isin(tracked_ids))

    def format_labels(license_matches: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(license_matches.label)), ",")

    return scan_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        F.size(tracked_matches).cast("long").alias("n_base"),
        F.array_min(tracked_matches.start).alias("first_word"),
        F.array_max(tracked_matches.start).alias("last_word"),
        format_labels(tracked_matches).alias("base_labels"),
        format_labels(matches).alias("labels"),
        F.coalesce(F.array_max(matches.similarity), F.lit(0.0)).alias("score"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each page's URL is allowed by `URL_RULES` or the models trained on them."""
    return filter_urls(read_table(spark, data_dir, "pages"), URL_RULES).drop("url")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability, holding out a third of the labels."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    held_out = _in_fold(1, of=3)
    return score_toxicity(docs, fit_toxicity(docs, labels.filter(~held_out))).select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, removing site templates and boilerplate."""
    extracted_df = extract_main_text(read_table(spark, data_dir, "pages"))
    return extracted_df.withColumn("n_chars", F.length("text").cast("long"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality counts and whether it and its source pass the rules."""
    base_rules = F.lit(["too_short", "repeated_words"])
    return evaluate_quality(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        F.arrays_overlap("failed_rules", base_rules).alias("base_failed"),
        "kept",
        "host_failure_rate",
    )


def duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at 85% Jaccard similarity over four-word shingles."""
    docs = read_table(spark, data_dir, "documents")
    return cluster_near_duplicates(docs, shingle_words=4, min_percent=85).drop(
        "class_key"
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and summarize the matched items."""
    docs, items = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    n_hit = F.aggregate(
        "hit_spans", F.lit(0).cast("long"), lambda acc, s: acc + s.end - s.start
    )
    return find_contamination(docs.select("doc_id", "text"), items, window=10).select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )


def pii_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a hash of those flagged `certain`."""
    pii_df = find_pii(
        read_table(spark, data_dir, "documents"), fit_pii(generate_examples(spark))
    )
    certain_spans = F.filter("pii_spans", lambda span: span.certain)

    def count_spans(kind: str) -> Column:
        return F.size(F.filter(certain_spans, lambda span: span.kind == kind)).cast(
            "long"
        )

    def to_sortable_entry(span: Column) -> Column:
        sort_key = F.array(
            F.array_position(F.lit(list(KINDS)), span.kind), span.start, span.end
        )
        formatted = F.concat_ws(
            ":", span.kind, span.start.cast("string"), span.end.cast("string")
        )
        return F.struct(sort_key.alias("order"), formatted.alias("shown"))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.sort_array(F.transform(spans, to_sortable_entry)).shown, ","
        )

    return pii_df.select(
        "doc_id",
        *(
            count_spans(kind).alias(f"n_{kind}")
            for kind in ("email", "ip", "card", "phone")
        ),
        F.sha2(format_spans(certain_spans), 256).alias("base_sha256"),
        format_spans(F.col("pii_spans")).alias("spans"),
    )


def _in_fold(fold: int, of: int) -> Column:
    """Return whether the CRC32 of `doc_id` modulo `of` equals `fold`. A null id is in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)
