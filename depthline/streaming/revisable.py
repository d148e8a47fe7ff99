"""Streaming tables with unbounded lateness: any input row can insert, update or delete a result.

This requires a version of every row ever received, so history is kept in a table rather than a
state store. Each micro-batch is written to a log partitioned by period, and the affected periods
are recomputed from it. Results are independent of arrival order, and batch replays are idempotent.
"""

from abc import abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from depthline.config import (
    MINUTE_FEATURES,
    FeatureConfig,
    Interval,
    interval_to_micros,
)
from depthline.functions.book import microstructure_features
from depthline.functions.clock import (
    DAY_MICROS,
    HOUR_MICROS,
    period_index,
    period_start,
    utc_day,
)
from depthline.operators.cleaning import (
    deduplicate_by_key,
    get_latest_versions,
    extract_quote_versions,
    get_valid_versions,
)
from depthline.operators.evaluation import confusion_cells, directional_precision
from depthline.operators.joins import join_lookup
from depthline.operators.resampling import resample_snapshots
from depthline.operators.series import with_day
from depthline.operators.signals import (
    MODEL,
    join_predictions_to_outcomes,
    get_latest_scores,
)
from depthline.schema import DAY, QUOTE_COLUMNS, SYMBOL, TIME
from depthline.sources.tables import Partition, PartitionedTable
from depthline.sources.workspace import scratch_scope, stage
from depthline.streaming.job import LiveJob

PERIOD, SLOT, SHARD = "period", "slot", "shard"

# Batches are assigned to a period's log slots round-robin. If the slot is occupied, the period is
# compacted first: its latest versions move to one extra slot, and the other slots are cleared.
LOG_BUCKETS = 8


class RevisableTable(LiveJob):
    """A materialized result in which each row depends on the input rows of a single period.

    Each batch recomputes every period it affects, so `period` should be close to the time range of
    a typical batch. `result_time` names the result's timestamp column.
    """

    def __init__(
        self,
        source_df: DataFrame,
        folder: str,
        period: Interval,
        result_time: str = TIME,
    ) -> None:
        super().__init__(source_df.filter(F.col(TIME).isNotNull()), folder)
        self.period = interval_to_micros(period)
        self._result_time = result_time
        self._log = PartitionedTable(self.spark, f"{self.folder}/log", (PERIOD, SLOT))
        self._table = PartitionedTable(self.spark, f"{self.folder}/periods", (PERIOD,))

    @abstractmethod
    def derive(self, versions_df: DataFrame, periods: list[int]) -> DataFrame:
        """Compute the result for `periods` from all input rows received for them."""

    def newest(self, versions_df: DataFrame) -> DataFrame:
        """Return the latest version of each row. Applied to each batch before it is logged."""
        return get_latest_versions(versions_df)

    def writers(self) -> dict[str, DataStreamWriter]:
        return {"output": self.source.writeStream.foreachBatch(self.revise)}

    def result(self) -> DataFrame:
        schema = self.derive(self._versions([]), []).schema
        return self._table.read(schema).drop(PERIOD)

    def revise(self, batch_df: DataFrame, batch_id: int) -> list[Partition]:
        """Log a micro-batch, recompute the affected periods, and return their partitions."""
        self._log.recover()
        partitions = self._table.partitions_of(self._in_slot(batch_df, 0))
        if partitions:
            slot = batch_id % LOG_BUCKETS
            self._free([(period, str(slot)) for (period,) in partitions])
            self._log.replace(self._in_slot(self.newest(batch_df), slot))
            result_df = self.derive(
                self._versions(partitions), [int(period) for (period,) in partitions]
            )
            output_df = result_df.withColumn(
                PERIOD, period_index(self._result_time, self.period)
            )
            self._table.replace(output_df, partitions)
        return partitions

    def _free(self, slots: list[Partition]) -> None:
        """Compact every period in which one of the given log slots is occupied."""
        partitions = self._table.partitions_of(self._in_slot(self._versions(slots), 0))
        all_slots = [
            (period, str(slot))
            for (period,) in partitions
            for slot in range(LOG_BUCKETS + 1)
        ]
        self._log.rewrite(
            self._in_slot(self.newest(self._versions(partitions)), LOG_BUCKETS),
            all_slots,
        )

    def _versions(self, partitions: list[Partition]) -> DataFrame:
        return self._log.read(self.source.schema, partitions).drop(PERIOD, SLOT)

    def _in_slot(self, versions_df: DataFrame, slot: int) -> DataFrame:
        return versions_df.withColumns(
            {PERIOD: period_index(TIME, self.period), SLOT: F.lit(slot)}
        )

    def _require_whole(self, unit_micros: int, unit_name: str) -> None:
        if self.period % unit_micros or DAY_MICROS % unit_micros:
            raise ValueError(
                f"Both the period and the day must be a whole number of {unit_name}"
            )


class RevisableBars(RevisableTable):
    """Microstructure features for every bar with a valid snapshot. Gaps are not filled."""

    def __init__(
        self,
        snapshots_df: DataFrame,
        folder: str,
        config: FeatureConfig = MINUTE_FEATURES,
        period: Interval = "1h",
    ) -> None:
        super().__init__(
            extract_quote_versions(snapshots_df, config.precision), folder, period
        )
        self._require_whole(config.step, "bars")
        self.config = config

    def derive(self, versions_df: DataFrame, periods: list[int]) -> DataFrame:
        bars_df = resample_snapshots(
            get_valid_versions(versions_df), self.config.step, n_snapshots=F.count("*")
        )
        return bars_df.withColumns(microstructure_features()).drop(*QUOTE_COLUMNS)


class LatestBooks(RevisableTable):
    """Stores the latest valid snapshot of each instrument, with its microstructure features.

    Each batch is merged with the current order books of the instruments it contains. The latest
    book per period is also stored, but earlier periods are read only when a correction leaves an
    instrument without a valid snapshot in or after the period of its current book.
    """

    def __init__(
        self,
        snapshots_df: DataFrame,
        folder: str,
        precision: str = "float",
        period: Interval = "1h",
        n_shards: int = 16,
    ) -> None:
        super().__init__(
            extract_quote_versions(snapshots_df, precision), folder, period
        )
        self._books = PartitionedTable(self.spark, f"{self.folder}/books", (SHARD,))
        self._shard = F.pmod(F.hash(SYMBOL), F.lit(n_shards))

    def derive(self, versions_df: DataFrame, periods: list[int]) -> DataFrame:
        valid_df = get_valid_versions(versions_df).withColumn(
            PERIOD, period_index(TIME, self.period)
        )
        return deduplicate_by_key(valid_df, [SYMBOL, PERIOD], F.desc(TIME))

    def result(self) -> DataFrame:
        return self._books.read(
            self.source.withColumns(microstructure_features()).schema
        ).drop(SHARD)

    def revise(self, batch_df: DataFrame, batch_id: int) -> list[Partition]:
        partitions = super().revise(batch_df, batch_id)
        self._books.recover()
        with scratch_scope(self.spark):
            batch_symbols = batch_df.select(SYMBOL, self._shard.alias(SHARD)).distinct()
            batch_symbols = stage(batch_symbols, "active-instruments")
            current_df = self._books.read(
                self.source.schema, self._books.partitions_of(batch_symbols.rows)
            )
            revised_df = self._table.read(self.source.schema, partitions)
            filtered_dfs = (
                join_lookup(df, batch_symbols, [SYMBOL], TIME, "left_semi")
                for df in (current_df, revised_df)
            )
            books_df = self._newest_books(
                *filtered_dfs, [int(period) for (period,) in partitions]
            )
            books_df = books_df.withColumns(
                {**microstructure_features(), SHARD: self._shard}
            )
            self._books.upsert(books_df, batch_symbols.rows)
        return partitions

    def _newest_books(
        self, current_df: DataFrame, revised_df: DataFrame, periods: list[int]
    ) -> DataFrame:
        """Return the latest valid book for each instrument.

        A current book in a revised period is outdated. If it still ranks first, it has no
        replacement, so the instrument falls back to its latest book from an earlier period.
        """
        columns = self.source.columns
        period = period_index(TIME, self.period)
        candidates_df = current_df.select(
            *columns, period.isin(periods).alias("outdated")
        ).union(revised_df.select(*columns, F.lit(False)))
        latest_books = deduplicate_by_key(
            candidates_df, [SYMBOL], period.desc(), F.asc("outdated")
        )
        metrics = {"latest_loss": F.max(F.when(F.col("outdated"), period))}
        latest_books = stage(latest_books, "newest-books", metrics=metrics)
        books_df = latest_books.rows.filter(~F.col("outdated")).select(columns)
        if latest_books.metrics["latest_loss"] is None:
            return books_df
        history_df = self._table.read(self._in_slot(books_df, 0).drop(SLOT).schema)
        history_df = history_df.filter(
            F.col(PERIOD) < latest_books.metrics["latest_loss"]
        )
        fallback_df = history_df.join(
            latest_books.rows.filter("outdated"), SYMBOL, "left_semi"
        )
        return books_df.union(
            deduplicate_by_key(fallback_df, [SYMBOL], F.desc(TIME)).select(columns)
        )


class PrecisionMonitor(RevisableTable):
    """Tracks hourly Bearish and Bullish precision per model. Newer scores replace older ones.

    `outcomes_df` is a static table, as returned by `operators.signals.outcomes`. Each batch reads
    only the affected days, so store it sorted or partitioned by `utc_day`.
    """

    def __init__(
        self,
        scores: DataFrame,
        folder: str,
        outcomes_df: DataFrame,
        period: Interval = "1h",
    ) -> None:
        super().__init__(scores, folder, period, result_time="hour_start")
        self._require_whole(HOUR_MICROS, "hours")
        self.outcomes = with_day(outcomes_df)

    def newest(self, versions_df: DataFrame) -> DataFrame:
        return get_latest_scores(versions_df)

    def derive(self, versions_df: DataFrame, periods: list[int]) -> DataFrame:
        period_bounds = min(periods, default=0), max(periods, default=0) + 1
        day_bounds = [
            utc_day(f"timestamp_micros({period * self.period})")
            for period in period_bounds
        ]
        in_periods = F.col(DAY).between(*day_bounds) & period_index(
            TIME, self.period
        ).isin(periods)
        joined_df = join_predictions_to_outcomes(
            versions_df, self.outcomes.filter(in_periods)
        )
        hourly_df = joined_df.withColumn("hour_start", period_start(TIME, HOUR_MICROS))
        return directional_precision(confusion_cells(hourly_df, [MODEL, "hour_start"]))
