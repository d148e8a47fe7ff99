"""Detect feature drift between live model inputs and the training baseline."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from depthline.operators.joins import join_lookup
from depthline.operators.quantiles import compute_exact_quantiles
from depthline.operators.series import with_day
from depthline.schema import DAY, TIME
from depthline.sources.workspace import stage

N_BINS = 10

# By the usual rule of thumb, a population stability index (PSI) above this is a major shift.
PSI_THRESHOLD = 0.25


def compute_input_drift(
    baseline: DataFrame, live: DataFrame, input_cols: Sequence[str]
) -> DataFrame:
    """Compute the population stability index of each input for each UTC day in `live`.

    Bin edges are the exact deciles of `baseline`, which is scanned several times and should be
    materialized. A pseudocount of 0.5 is added to every bin to keep the PSI finite for empty bins.
    """

    def unpivot_inputs(df: DataFrame) -> DataFrame:
        return df.unpivot(TIME, list(input_cols), "feature", "value").dropna()

    probs = [Fraction(k, N_BINS) for k in range(1, N_BINS)]
    bin_edges = stage(
        compute_exact_quantiles(unpivot_inputs(baseline), ["feature"], "value", probs),
        "deciles",
    )
    bin_index = sum(
        (F.col("quantiles")[k] < F.col("value")).cast("int") for k in range(len(probs))
    )

    def build_histograms(df: DataFrame, output_col: str, *keys: str) -> DataFrame:
        def smoothed_share(k: int) -> Column:
            return (F.count_if(F.col("bin") == k) + 0.5) / (F.count("*") + 0.5 * N_BINS)

        binned = join_lookup(df, bin_edges, ["feature"], spread_by=TIME).withColumn(
            "bin", bin_index
        )
        return binned.groupBy(*keys, "feature").agg(
            F.count("*").alias("n_bars"),
            F.array(*map(smoothed_share, range(N_BINS))).alias(output_col),
        )

    expected = stage(
        build_histograms(unpivot_inputs(baseline), "expected").drop("n_bars"),
        "expected",
    )
    actual = build_histograms(with_day(unpivot_inputs(live)), "actual", DAY)
    psi_terms = F.zip_with("actual", "expected", lambda a, e: (a - e) * F.log(a / e))
    psi = F.aggregate(psi_terms, F.lit(0.0), lambda acc, term: acc + term)
    return (
        join_lookup(actual, expected, ["feature"], spread_by=DAY)
        .select(DAY, "feature", "n_bars", psi.alias("stability_index"))
        .withColumn("has_drifted", F.col("stability_index") > PSI_THRESHOLD)
    )
