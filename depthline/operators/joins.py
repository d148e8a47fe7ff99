"""Skew-tolerant joins of per-instrument results back onto their source rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from depthline.sources.tables import Written
from depthline.sources.workspace import stage

BROADCAST_BYTES = 64 * 2**20

# No key outside the 1,000 most frequent holds over 0.1% of the rows, nor does any salt bucket.
HOT_KEYS = SALTS = 1000


def join_lookup(
    rows: DataFrame,
    lookup: Written,
    join_keys: Sequence[str],
    spread_by: str,
    how: str = "inner",
    row_bytes: int = 128,
) -> DataFrame:
    """Join a lookup table onto `rows`, whose join keys may be arbitrarily skewed.

    If the lookup's estimated size (row count times `row_bytes`) fits in `BROADCAST_BYTES`, it is
    broadcast to avoid shuffling `rows`. Otherwise both sides are shuffled for a sort-merge join,
    and hot keys are salted with a hash of the `spread_by` column.
    """
    join_keys = list(join_keys)
    if lookup.n_rows * row_bytes <= BROADCAST_BYTES:
        return rows.join(F.broadcast(lookup.rows), join_keys, how)

    top_key_counts = (
        rows.groupBy(*join_keys).count().orderBy(F.desc("count")).limit(HOT_KEYS)
    )
    hot_keys = stage(
        top_key_counts.select(*join_keys, F.lit(SALTS).alias("_salt")), "hot-keys"
    ).rows
    n_salts = F.coalesce("_salt", F.lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        return df.join(F.broadcast(hot_keys), join_keys, "left").withColumn(
            "_salt", salt
        )

    salted_rows = add_salt(rows, F.pmod(F.hash(spread_by), n_salts))
    replicated_lookup = add_salt(
        lookup.rows, F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return salted_rows.join(
        replicated_lookup.hint("merge"), [*join_keys, "_salt"], how
    ).drop("_salt")
