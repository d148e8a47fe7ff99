"""Analysis jobs over a stored feature table."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from depthline.functions.clock import is_after_day
from depthline.operators.cleaning import normalize_bars
from depthline.operators.regimes import SPREAD_CAP_QUANTILE, build_regime_panels
from depthline.operators.series import cumulative_frame, with_day
from depthline.operators.studies import compute_return_study
from depthline.schema import DAY, SYMBOL, TIME
from depthline.sources import storage
from depthline.sources.snapshots import load_bars
from depthline.sources.tables import PartitionedTable, write_table

# At this size a KLL sketch has a rank error below 0.04%, regardless of the number of merges.
SKETCH_SIZE = 8192


def analyze_imbalance(spark: SparkSession, features_path: str) -> DataFrame:
    """Compute imbalance/forward-return correlations and mean return by quintile, per instrument."""
    return compute_return_study(load_bars(spark, features_path))


def export_panels(
    spark: SparkSession, features_path: str, output_path: str
) -> DataFrame:
    """Write the source table for the four market-regime charts and read it back."""
    storage.require_disjoint_paths(spark, [features_path], output_path)
    return write_table(
        build_regime_panels(load_bars(spark, features_path)), output_path
    ).rows


class IncrementalSpreadCaps:
    """Cumulative spread caps per instrument and day, updated without rescanning old bars.

    Each increment is written to a `through=<last day>` partition. It contains that increment's
    daily caps and one mergeable sketch per instrument, from which the next increment resumes.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark, self.path = spark, str(path)
        self._table = PartitionedTable(spark, self.path, ("through",))
        self._schema = StructType.fromDDL(
            f"{SYMBOL} string, {DAY} date, n_bars long, spread_p99 double, sketch binary"
        )

    def read(self) -> DataFrame:
        """Return the cumulative spread count and estimated spread cap per instrument and day."""
        stored_df = self._table.read(
            self._schema, [(day,) for day in self._extensions()]
        )
        return stored_df.filter(F.col(DAY).isNotNull()).select(
            SYMBOL, DAY, "n_bars", "spread_p99"
        )

    def extend(self, bars: DataFrame) -> None:
        """Append caps for the days in `bars` after the last processed day. Expects complete days."""
        latest_partition = self._extensions()[-1:]
        is_new = (
            is_after_day(TIME, date.fromisoformat(latest_partition[0]))
            if latest_partition
            else F.lit(True)
        )
        new_bars = with_day(normalize_bars(bars)).filter(
            is_new & F.col("spread").isNotNull()
        )
        last_day = new_bars.agg(F.max(DAY)).first()[0]
        if last_day is None:
            return

        daily_sketches = new_bars.groupBy(SYMBOL, DAY).agg(
            F.kll_sketch_agg_double("spread", SKETCH_SIZE).alias("sketch")
        )
        previous_sketches = self._table.read(
            self._schema, [(day,) for day in latest_partition]
        )
        previous_sketches = previous_sketches.filter(
            F.col("sketch").isNotNull()
        ).select(SYMBOL, "sketch")
        # The previous increment's sketch has a null day, so it sorts first.
        symbol_window = Window.partitionBy(SYMBOL).orderBy(DAY)
        window_columns = {
            "sketch": F.kll_merge_agg_double("sketch", SKETCH_SIZE).over(
                cumulative_frame(symbol_window)
            ),
            "is_last": F.lead(SYMBOL).over(symbol_window).isNull(),
        }
        increment_df = (
            daily_sketches.unionByName(previous_sketches, allowMissingColumns=True)
            .withColumns(window_columns)
            .select(
                SYMBOL,
                DAY,
                F.kll_sketch_get_n_double("sketch").alias("n_bars"),
                F.kll_sketch_get_quantile_double(
                    "sketch", F.lit(float(SPREAD_CAP_QUANTILE))
                ).alias("spread_p99"),
                F.when(F.col("is_last"), F.col("sketch")).alias("sketch"),
            )
        )
        write_table(increment_df, f"{self.path}/through={last_day}")
        storage.write_text(self.spark, f"{self.path}/_complete/{last_day}", "")

    def _extensions(self) -> list[str]:
        return storage.list_child_names(self.spark, f"{self.path}/_complete")
