"""Resample irregular snapshots onto a gap-free time grid.

The grid is built in time chunks that can be forward-filled independently. Each chunk receives its
observed bars, the last known values at its start, and an end marker if the series continues past
it. Only observed bars are shuffled; filled bars are generated in the task that consumes them.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from depthline.functions.clock import (
    DAY_MICROS,
    HOUR_MICROS,
    MINUTE_MICROS,
    SECOND_MICROS,
    period_index,
    period_start,
)
from depthline.functions.numeric import floor_div, quoted
from depthline.operators.joins import join_lookup
from depthline.operators.series import CHUNK, cumulative_frame
from depthline.schema import BAR_KEY, SEQ, SYMBOL, TIME
from depthline.sources.workspace import stage

# Spark buffers window partitions of up to 4,096 rows in a plain array, which is its fastest path.
CHUNK_BARS = 4000
MAX_DAILY_CHUNK_BARS = 100_000


@dataclass(frozen=True)
class Grid:
    """A time grid with bars of `step` microseconds, split into chunks of `span` microseconds.

    Each chunk also includes `warm_up` bars before its start, as lookback for downstream windows.
    """

    step: int
    span: int
    warm_up: int = 0

    @classmethod
    def of(cls, step: int, warm_up: int = 0) -> "Grid":
        """Create a grid with chunks long enough to limit warm-up overhead to one eighth."""
        return cls(step, step * max(CHUNK_BARS - warm_up, 8 * warm_up), warm_up)

    @classmethod
    def within_days(cls, step: int, warm_up: int) -> "Grid":
        """Create a grid whose bars and chunks never cross UTC midnight."""
        require_whole_bars_per_day(step)
        spans = (DAY_MICROS, HOUR_MICROS, MINUTE_MICROS)
        valid_spans = (span for span in spans if span <= MAX_DAILY_CHUNK_BARS * step)
        return cls(step, next(valid_spans, SECOND_MICROS), warm_up)

    def owns(self) -> Column:
        """Return a predicate for rows inside their chunk, excluding warm-up and end markers."""
        return period_index(TIME, self.span) == F.col(CHUNK)


def require_whole_bars_per_day(step: int) -> None:
    """Raise unless `step` divides a day, as the grid would then depend on the first snapshot."""
    if DAY_MICROS % step:
        raise ValueError(
            "Bars that are built piece by piece need an interval that divides the day"
        )


def resample_snapshots(
    snapshots: DataFrame, step: int, **aggregates: Column
) -> DataFrame:
    """Aggregate snapshots into one bar per instrument and non-empty period, labelled by its start.

    Each column takes its own latest non-null value, so a bar can mix snapshots. Periods are aligned
    to UTC midnight of the instrument's first day. `aggregates` adds custom aggregate columns.
    """
    value_cols = [name for name in snapshots.columns if name not in (*BAR_KEY, SEQ)]
    origin = "0"
    if DAY_MICROS % step:
        snapshots, origin = _with_grid_origin(snapshots), "_origin"
    return (
        snapshots.groupBy(SYMBOL, period_start(TIME, step, origin).alias("_start"))
        .agg(
            *_latest_values(value_cols),
            *(expr.alias(name) for name, expr in aggregates.items()),
        )
        .withColumnRenamed("_start", TIME)
    )


def fill_grid(observed: DataFrame, step: int) -> DataFrame:
    """Generate every bar from an instrument's first to its last, forward-filling each column."""
    grid = Grid.of(step)
    return (
        fill_chunks(split_into_grid_chunks(observed, grid), grid)
        .filter(grid.owns())
        .drop(CHUNK)
    )


def split_into_grid_chunks(observed: DataFrame, grid: Grid) -> DataFrame:
    """Split observed bars into self-contained chunks, including chunks that lie inside a gap."""
    bars = observed.withColumn(
        CHUNK,
        F.explode(F.sequence(period_index(TIME, grid.span), _last_chunk_reached(grid))),
    )
    return bars.unionByName(_build_chunk_boundaries(observed, grid))


def fill_chunks(chunks: DataFrame, grid: Grid) -> DataFrame:
    """Forward-fill `split_into_grid_chunks` output. Filter on `Grid.owns` to drop warm-up bars."""
    value_cols = [name for name in chunks.columns if name not in (*BAR_KEY, CHUNK)]
    chunk_window = Window.partitionBy(SYMBOL, CHUNK).orderBy(TIME)
    micros = F.unix_micros(TIME)
    fill_until = F.coalesce(
        F.unix_micros(F.lead(TIME).over(chunk_window)) - grid.step, micros
    )
    return (
        chunks.withColumns(
            {**_forward_fill_columns(value_cols, chunk_window), "_until": fill_until}
        )
        .withColumn(
            "_micros", F.explode(F.sequence(micros, "_until", F.lit(grid.step)))
        )
        .withColumn(TIME, F.timestamp_micros("_micros"))
        .drop("_until", "_micros")
    )


def _build_chunk_boundaries(observed: DataFrame, grid: Grid) -> DataFrame:
    """Build the boundary marker rows from a summary with one row per chunk.

    A start marker sits just before a chunk's warm-up and holds the last known values at that time.
    An end marker sits just after a chunk if the series continues, so the chunk fills to its end.
    """
    value_cols = [name for name in observed.columns if name not in BAR_KEY]
    summary_window = Window.partitionBy(SYMBOL).orderBy("_reach")
    summary = (
        observed.groupBy(SYMBOL, _last_chunk_reached(grid).alias("_reach"))
        .agg(
            F.min(TIME).alias("_first"),
            F.max(TIME).alias("_last"),
            *_latest_values(value_cols),
        )
        .withColumns(
            {
                **_forward_fill_columns(value_cols, summary_window),
                "_next_reach": F.lead("_reach").over(summary_window),
                "_goes_on_to": F.coalesce(
                    F.lead("_first").over(summary_window), "_last"
                ),
            }
        )
    )

    def build_markers(first: Column, last: Column, offset: int) -> Column:
        """Mark chunks `first` to `last` at the first grid time >= chunk start + `offset`."""

        def build_marker(chunk: Column) -> Column:
            micros = chunk * grid.span + offset
            aligned_micros = micros + F.pmod(
                F.unix_micros("_first") - micros, F.lit(grid.step)
            )
            return F.struct(
                chunk.alias(CHUNK), F.timestamp_micros(aligned_micros).alias(TIME)
            )

        chunk_ids = F.when(first <= last, F.sequence(first, last)).otherwise(F.array())
        return F.transform(chunk_ids, build_marker)

    start_markers = build_markers(
        F.col("_reach") + 1, F.col("_next_reach"), -(grid.warm_up + 1) * grid.step
    )
    end_markers = build_markers(
        period_index("_first", grid.span),
        period_index("_goes_on_to", grid.span) - 1,
        grid.span,
    )
    return summary.select(
        SYMBOL, *map(quoted, value_cols), F.inline(F.concat(start_markers, end_markers))
    )


def _last_chunk_reached(grid: Grid) -> Column:
    """Return the index of the last chunk that contains a bar or uses it for warm-up."""
    return floor_div(F.unix_micros(TIME) + grid.warm_up * grid.step, grid.span)


def _latest_values(columns: list[str]) -> list[Column]:
    return [
        F.expr(f"max_by({name}, if({name} is null, null, {TIME})) as {name}")
        for name in map(quoted, columns)
    ]


def _forward_fill_columns(columns: list[str], window: WindowSpec) -> dict[str, Column]:
    frame = cumulative_frame(window)
    return {
        name: F.last(quoted(name), ignorenulls=True).over(frame) for name in columns
    }


def _with_grid_origin(snapshots: DataFrame) -> DataFrame:
    snapshots = stage(snapshots, "snapshots").rows
    midnight = F.unix_micros(period_start(f"min({TIME})", DAY_MICROS)).alias("_origin")
    origins = stage(snapshots.groupBy(SYMBOL).agg(midnight), "origins")
    return join_lookup(snapshots, origins, [SYMBOL], spread_by=TIME)
