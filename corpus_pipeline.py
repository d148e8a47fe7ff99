"""Pipeline that converts raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the input table directory, and processes
the full output of the previous stage. All stages but the last preserve the input columns, passing
extra columns through unchanged regardless of name. Empty input produces empty output at every stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depthline.llm.decontamination import find_contamination
from depthline.llm.jaccard import drop_near_duplicates
from depthline.llm.language import fit_dictionaries, identify_languages
from depthline.llm.pii import find_pii, fit_pii, redact
from depthline.llm.pii_examples import generate_examples
from depthline.llm.queries import pack_for_training
from depthline.sources.tables import read_table, write_table
from depthline.sources.workspace import scratch_path, scratch_scope


def keep_clear_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents confidently identified as one of the languages in the `lang` column.

    Null texts, texts without letters and ties between languages are dropped. If no row has a
    `lang`, all rows are dropped. A document with a null `lang` is classified like any other, and
    duplicate rows get the same result.
    """
    classified_df = identify_languages(
        _wrap_row_in_struct(docs), fit_dictionaries(docs)
    )
    return classified_df.filter(~F.col("rejected")).select("row.*")


def keep_one_of_each_copy(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the smallest `doc_id` in each near-duplicate cluster.

    Documents are linked at 80% Jaccard similarity of their five-word shingles. Duplicate rows are
    kept once, and null IDs rank last. Texts without words are always kept.
    """
    return drop_near_duplicates(docs, shingle_words=5, min_percent=80)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows that share a word 10-gram with a benchmark item or contain a shorter item in full.

    Null and empty texts never match and are kept.
    """
    annotated_df = find_contamination(
        _wrap_row_in_struct(docs), read_table(spark, sf_dir, "benchmark")
    )
    return annotated_df.filter(F.size("hit_spans") == 0).select("row.*")


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute `n_chars` for the redacted texts.

    No rows are dropped. Rows with no PII or a null text are unchanged.
    """
    spans = F.col("pii_spans")
    annotated_df = find_pii(
        _wrap_row_in_struct(docs), fit_pii(generate_examples(spark))
    )
    redacted_df = annotated_df.withColumn("text", redact(F.col("text"), spans))
    n_chars = F.when(F.size(spans) > 0, F.length("text")).otherwise(
        F.col("row.n_chars")
    )
    row = F.col("row").withField("text", F.col("text")).withField("n_chars", n_chars)
    return redacted_df.select(row.alias("row")).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split each document into token ID sequences whose lengths are powers of two.

    A null or empty text yields a single end-of-document token. Only `doc_id` and `text` are read.
    """
    return pack_for_training(docs)


STAGES = [
    ("language_id", keep_clear_languages),
    ("near_duplicates", keep_one_of_each_copy),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on `documents`, materializing each result as Parquet for the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    for stage_name, stage_fn in STAGES:
        result_path = scratch_path(spark, stage_name)
        with scratch_scope(spark):
            docs = write_table(stage_fn(spark, docs, sf_dir), result_path).rows
    return docs


def _wrap_row_in_struct(docs: DataFrame) -> DataFrame:
    """Select `text` and a `row` struct of all columns, so operators cannot overwrite them."""
    return docs.select(F.struct("*").alias("row"), "text")
