"""DataFrame builders and pure-Python helpers for the text operator tests."""

import random
import re
import string
from collections.abc import Iterable

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.support import data_dir

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def table(spark: SparkSession, rows: Iterable[tuple], schema_ddl: str) -> DataFrame:
    """Create a DataFrame with three partitions from tuples and a DDL schema."""
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))
    arrow_table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], schema
    )
    return spark.createDataFrame(arrow_table).repartition(3)


def make_documents(
    spark: SparkSession, rows: Iterable[tuple], *extra_columns: str
) -> DataFrame:
    """Create documents from tuples of `doc_id`, `text` and optionally `lang` and `source`.

    `extra_columns` are added as constant columns to test for name collisions.
    """
    docs_df = table(spark, rows, "doc_id long, text string, lang string, source string")
    return docs_df.select("*", *(F.lit("extra").alias(name) for name in extra_columns))


def read_shared_table(scale_factor: str, name: str) -> pd.DataFrame:
    """Read a table from the shared dataset into pandas."""
    return pd.read_parquet(f"{data_dir(scale_factor)}/{name}.parquet")


def random_text(seed: int, n_words: int, alphabet: str = string.ascii_lowercase) -> str:
    """Generate random words that are unlikely to overlap with those of other seeds."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(4, 8))) for _ in range(n_words)
    )


def spaced_words(text: str | None) -> list[str]:
    """Lowercase A-Z and tokenize on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER))


def alphanumeric_words(text: str | None) -> list[str]:
    """Lowercase A-Z and tokenize on non-alphanumeric ASCII characters."""
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(_LOWER)
    )


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns as tuples, sorted with `sort_rows`."""
    return sort_rows(tuple(row) for row in df.select(*columns).collect())


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows by a null-safe key for order-independent comparison."""
    return sorted(rows, key=repr)


def physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
