"""Sequence packing by power-of-two decomposition.

Each document is split into chunks following the binary representation of its length, and chunks
are bucketed by length. Each chunk is a separate training sequence, so sequences need no padding and
never cross document boundaries. See Pouransari et al., "Dataset Decomposition" (2024).
"""

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from depthline.llm.expressions import null_to_empty
from depthline.llm.tokens import ID_TYPE, token_ids
from depthline.operators.joins import join_lookup
from depthline.sources.workspace import stage


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    max_length: int = 4096,
    by_word: bool = False,
) -> DataFrame:
    """Return `doc_id`, `start`, `length`, `ids`, `doc_tokens` and `sequence_id` for each sequence.

    `ids` holds `length` of the document's `doc_tokens` token ids from offset `start`, in the
    `token_ids` encoding. A document is split into as many `max_length` chunks as fit, followed by
    decreasing powers of two. `sequence_id` is contiguous from 0 and ordered by bucket, longest
    first, so an id range within a bucket is a batch of equal-length sequences. Order within a
    bucket depends on the input layout.

    Texts are tokenized once and written partitioned by bucket. Token ids are not shuffled afterwards
    unless the file list is too large to broadcast. A null or empty text yields only `end_id`. Every
    row is packed, even with a duplicate or null `doc_id`. Other columns are ignored, and empty
    input returns an empty result.
    """
    if max_length < 1 or max_length.bit_count() != 1:
        raise ValueError(f"max_length must be a power of two, not {max_length}")
    lengths = [max_length >> shift for shift in range(max_length.bit_length())]

    ids = token_ids(
        docs.sparkSession, null_to_empty("text"), tokenizer_path, end_id, by_word
    )
    id_bytes = ID_TYPE.itemsize
    chunks = (
        docs.select("doc_id", ids.alias("ids"))
        .withColumn("doc_tokens", (F.length("ids") / id_bytes).cast("long"))
        .select("*", F.inline(_chunk_ranges(F.col("doc_tokens"), lengths)))
        .withColumn(
            "ids",
            F.substring(
                "ids", F.col("start") * id_bytes + 1, F.col("length") * id_bytes
            ),
        )
    )
    sequences = _assign_sequence_ids(chunks, lengths)
    return sequences.select(
        "doc_id", "start", "length", "ids", "doc_tokens", "sequence_id"
    )


def _chunk_ranges(n_tokens: Column, lengths: list[int]) -> Column:
    """Return the `start` and `length` of each chunk of a document."""
    max_length, *shorter_lengths = lengths

    def make_range(start: Column, length: int) -> Column:
        return F.struct(
            start.alias("start"), F.lit(length).cast("long").alias("length")
        )

    starts = F.sequence(F.lit(0).cast("long"), n_tokens, F.lit(max_length))
    full_chunks = F.transform(starts, lambda start: make_range(start, max_length))
    tail_chunks = [
        F.array(make_range(n_tokens - n_tokens % (2 * length), length))
        for length in shorter_lengths
    ]
    return F.filter(
        F.concat(full_chunks, *tail_chunks),
        lambda chunk: chunk.start + chunk.length <= n_tokens,
    )


def _assign_sequence_ids(chunks: DataFrame, lengths: list[int]) -> DataFrame:
    """Stage chunks by bucket and derive each `sequence_id` from its bucket, file and row index."""
    bucket_counts = {
        str(length): F.count_if(F.col("length") == length) for length in lengths
    }
    buckets = stage(chunks, "sequence-buckets", ("length",), bucket_counts)
    offsets = accumulate((buckets.metrics[name] for name in bucket_counts), initial=0)
    bucket_offsets = F.create_map(
        *(F.lit(n).cast("long") for pair in zip(lengths, offsets) for n in pair)
    )

    staged = buckets.rows.select("*", "_metadata.file_name", "_metadata.row_index")
    running_count = F.sum("count").over(
        Window.partitionBy("length").orderBy("file_name")
    )
    file_offset = bucket_offsets[F.col("length")] + running_count - F.col("count")
    files = (
        staged.groupBy("length", "file_name")
        .count()
        .withColumn("file_first", file_offset)
    )
    with_offsets = join_lookup(
        staged, stage(files, "bucket-files"), ["length", "file_name"], "row_index"
    )
    return with_offsets.withColumn(
        "sequence_id", F.col("file_first") + F.col("row_index")
    )
