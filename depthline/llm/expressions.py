"""Column helpers shared by the text operators. None of them runs Python on the executors."""

import json
import string
import uuid
from collections.abc import Callable, Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# One or more characters other than ASCII whitespace.
WHITESPACE_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# One or more ASCII letters, ASCII digits or non-ASCII characters.
ALPHANUMERIC_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

_SCAN_BLOCK_SIZE = 64


def null_to_empty(name: str) -> Column:
    """Cast a column to string and replace nulls with the empty string."""
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z in `text`, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def find_all(text: Column, pattern: str) -> Column:
    """Return all non-overlapping matches of `pattern`, scanning left to right."""
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once even if `body` uses it per array element."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute a prefix scan over an array of longs: 0, then the accumulator after each element.

    Appending to an array copies it, so the scan runs in blocks to stay efficient on long arrays.
    `combine` must be associative with 0 as its identity.
    """
    zero = F.lit(0).cast("long")

    def scan(items: Column, initial: Column) -> Column:
        return F.aggregate(
            items,
            F.array(initial),
            lambda acc, item: F.concat(
                acc, F.array(combine(F.element_at(acc, -1), item))
            ),
        )

    def split_into_blocks(items: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(items) + 1, F.lit(_SCAN_BLOCK_SIZE))
        return F.transform(
            starts, lambda start: F.slice(items, start, _SCAN_BLOCK_SIZE)
        )

    def scan_blocks(blocks: Column) -> Column:
        totals = F.transform(blocks, lambda block: F.aggregate(block, zero, combine))
        initial_states = F.slice(scan(totals, zero), 1, F.size(blocks))
        scans = F.zip_with(blocks, initial_states, scan)
        return F.flatten(
            F.transform(scans, lambda states: F.slice(states, 1, _SCAN_BLOCK_SIZE))
        )

    return let(let(values, split_into_blocks), scan_blocks)


def typed_literal(value: Any, data_type: str) -> Column:
    """Create a nested literal, such as an array of structs from a list of dictionaries."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def literal_table(
    spark: SparkSession, rows: Sequence[Mapping], schema: str
) -> DataFrame:
    """Create a DataFrame of literals that, unlike `createDataFrame`, needs no Python worker."""
    return spark.range(0, 1, 1, 1).select(
        F.inline(typed_literal(rows, f"array<struct<{schema}>>"))
    )


def expand_struct(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of `struct_col` to `df` as a column, replacing any with the same name."""
    temp_name = f"_{uuid.uuid4().hex}"
    with_struct = df.withColumn(temp_name, struct_col)
    names = with_struct.schema[temp_name].dataType.names
    return with_struct.withColumns(
        {name: F.col(temp_name)[name] for name in names}
    ).drop(temp_name)
