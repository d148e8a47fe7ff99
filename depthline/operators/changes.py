"""Change data capture for bars affected by a late delivery of corrections and new snapshots."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from depthline.config import FeatureConfig
from depthline.functions.book import best_quotes, is_valid_book
from depthline.functions.clock import HOUR_MICROS, period_index
from depthline.functions.numeric import exact_col, floor_div, nullify_non_finite, quoted
from depthline.operators.checks import require_columns
from depthline.operators.features import get_valid_quotes
from depthline.operators.joins import join_lookup
from depthline.operators.resampling import (
    Grid,
    fill_chunks,
    split_into_grid_chunks,
    resample_snapshots,
    require_whole_bars_per_day,
)
from depthline.operators.series import CHUNK
from depthline.schema import BAR_KEY, QUOTE_COLUMNS, REQUIRED_COLUMNS, SEQ, SYMBOL, TIME
from depthline.sources.tables import Written
from depthline.sources.workspace import stage

INSERT, UPDATE, DELETE = CHANGE_TYPES = ("insert", "update", "delete")
SHORT_QUOTE_NAMES = dict(zip(QUOTE_COLUMNS, ("bid", "ask", "bq", "aq")))


def union_with_delivery(history: DataFrame, delivery: DataFrame) -> DataFrame:
    """Union both inputs, extending `seq` so that delivery rows take precedence on ties."""

    def with_late_flag(df: DataFrame, is_late: bool) -> DataFrame:
        return df.withColumn(SEQ, F.struct(SEQ, F.lit(is_late).alias("is_late")))

    return with_late_flag(history, False).unionByName(
        with_late_flag(delivery, True), allowMissingColumns=True
    )


@dataclass(frozen=True)
class Reach:
    """The grid `chunks` (`symbol`, `CHUNK`) whose bars may be affected by a delivery.

    `snapshots` holds the rows from `union_with_delivery` needed to compute the bars in these
    chunks, both before and after the delivery.
    """

    grid: Grid
    chunks: Written
    snapshots: DataFrame

    @classmethod
    def of(
        cls, history: DataFrame, delivery: DataFrame, grid: Grid, precision: str
    ) -> "Reach":
        """Find affected chunks from hourly per-symbol aggregates, without shuffling snapshots."""
        symbols = stage(delivery.select(SYMBOL).distinct(), "touched")
        combined = union_with_delivery(
            join_lookup(history, symbols, [SYMBOL], SEQ, "left_semi"), delivery
        )
        hourly = combined.dropna(subset=TIME).withColumn(
            "_hour", period_index(TIME, HOUR_MICROS)
        )
        hour_chunks = stage(
            _find_affected_chunks(hourly, grid, precision), "hours"
        ).rows
        chunks = stage(
            hour_chunks.filter("is_touched").select(SYMBOL, CHUNK).distinct(), "reached"
        )
        required_hours = (
            hour_chunks.join(chunks.rows, [SYMBOL, CHUNK])
            .select(SYMBOL, "_hour")
            .distinct()
        )
        snapshots = join_lookup(
            hourly, stage(required_hours, "needed"), [SYMBOL, "_hour"], SEQ, "left_semi"
        )
        return cls(grid, chunks, snapshots.drop("_hour"))

    def chunks_of(self, observed: DataFrame) -> DataFrame:
        """Split the observed bars of `snapshots` into grid chunks and keep the affected ones."""
        all_chunks = split_into_grid_chunks(observed, self.grid)
        return join_lookup(all_chunks, self.chunks, [SYMBOL, CHUNK], TIME, "left_semi")


def _find_affected_chunks(
    snapshots: DataFrame, grid: Grid, precision: str
) -> DataFrame:
    """Map each instrument and `_hour` to the chunks whose bars its snapshots may affect.

    In an hour with no late rows, the last row to arrive is always retained if its book is valid, so
    it serves as an anchor. Backwards, an hour can only move the end of the series, and no further
    than an anchor row. Forwards, each of its values is forward-filled until an anchor row has a
    value for that column, and then remains in the rolling window for the warm-up period.
    """
    df = nullify_non_finite(require_columns(snapshots)).withColumns(
        best_quotes(precision)
    )
    value_cols = [name for name in df.columns if name not in (*BAR_KEY, SEQ, "_hour")]
    non_null = [exact_col(name).isNotNull() for name in value_cols]
    micros = F.unix_micros(TIME)
    valid_times = [
        F.when(is_valid_book() & has_value, micros) for has_value in non_null
    ]
    hourly_stats = df.groupBy(SYMBOL, "_hour").agg(
        F.max(F.col(SEQ).is_late).alias("is_touched"),
        F.min(micros).alias("first"),
        F.max(micros).alias("last"),
        F.array(*map(F.max, non_null)).alias("filled"),
        F.array(*(F.max_by(time, F.col(SEQ)[SEQ]) for time in valid_times)).alias(
            "sure"
        ),
    )
    asc_window, desc_window = (
        Window.partitionBy(SYMBOL).orderBy(order("_hour")) for order in (F.asc, F.desc)
    )
    before, after = (
        w.rowsBetween(Window.unboundedPreceding, -1) for w in (asc_window, desc_window)
    )
    anchors = F.when(~F.col("is_touched"), F.col("sure"))
    start = F.coalesce(
        F.max(F.array_max(anchors)).over(before), F.min("first").over(asc_window)
    )
    series_end = F.max("last").over(desc_window)
    fill_ends = (
        F.when(
            F.col("filled")[i], F.coalesce(F.min(anchors[i]).over(after), series_end)
        )
        for i in range(len(value_cols))
    )
    spans = hourly_stats.withColumns(
        {"start": start, "end": F.greatest("last", *fill_ends)}
    )
    first_chunk = floor_div(F.col("start") - grid.step, grid.span)
    last_chunk = floor_div(F.col("end") + grid.warm_up * grid.step, grid.span)
    chunks = F.explode(F.sequence(first_chunk, last_chunk)).alias(CHUNK)
    return spans.select(SYMBOL, "_hour", "is_touched", chunks)


def diff_bars(
    old_df: DataFrame, new_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return the bars that differ in `columns`, with `change_type` and `old` and `new` structs."""
    values = F.struct(*map(quoted, columns))
    before = F.col("old")
    after = F.col("new")
    change_type = (
        F.when(before.isNull(), INSERT).when(after.isNull(), DELETE).otherwise(UPDATE)
    )
    map_cols = {name for name, dtype in old_df.dtypes if dtype.startswith("map")}

    def to_comparable(row: Column) -> Column:
        fields = (
            F.map_entries(row[name]) if name in map_cols else row[name]
            for name in columns
        )
        return F.struct(*(field.alias(name) for field, name in zip(fields, columns)))

    return (
        old_df.select(*BAR_KEY, values.alias("old"))
        .join(new_df.select(*BAR_KEY, values.alias("new")), list(BAR_KEY), "full")
        .filter(
            before.isNull()
            | after.isNull()
            | (to_comparable(before) != to_comparable(after))
        )
        .withColumn("change_type", change_type)
    )


def compute_quote_changes(
    history: DataFrame, delivery: DataFrame, config: FeatureConfig
) -> DataFrame:
    """Return the bars a delivery inserts, updates or deletes, with their old and new best quotes.

    Only the hours in the delivery's `Reach` are recomputed.
    """
    require_whole_bars_per_day(config.step)
    grid = Grid(config.step, config.step * math.ceil(HOUR_MICROS / config.step))
    inputs = (
        require_columns(df).select(SEQ, SYMBOL, *REQUIRED_COLUMNS)
        for df in (history, delivery)
    )
    affected = Reach.of(*inputs, grid, config.precision)
    staged = stage(affected.snapshots, "needed-snapshots").rows

    def build_bars(snapshots: DataFrame) -> DataFrame:
        observed = resample_snapshots(
            get_valid_quotes(snapshots, config.precision), config.step
        )
        return fill_chunks(affected.chunks_of(observed), grid).filter(grid.owns())

    quote_cols = [
        F.col(side)[name].alias(f"{side}_{short_name}")
        for side in ("old", "new")
        for name, short_name in SHORT_QUOTE_NAMES.items()
    ]
    changes = diff_bars(
        build_bars(staged.filter(~F.col(SEQ).is_late)),
        build_bars(staged),
        QUOTE_COLUMNS,
    )
    return changes.select(*BAR_KEY, "change_type", *quote_cols)
