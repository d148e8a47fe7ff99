"""A feature table partitioned by day and updated incrementally."""

import json
import logging
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from depthline.config import FeatureConfig
from depthline.functions.clock import is_after_day, utc_midnight, period_index, utc_day
from depthline.jobs.etl import stage_observed
from depthline.operators.changes import CHANGE_TYPES, Reach, diff_bars
from depthline.operators.cleaning import clean_snapshots
from depthline.operators.features import (
    RESUMED_AT,
    build_features_from_chunks,
    build_features_from_observed,
    is_new_bar,
    prepend_warmup_bars,
)
from depthline.operators.joins import join_lookup
from depthline.operators.pruning import prune_snapshots
from depthline.operators.resampling import (
    Grid,
    split_into_grid_chunks,
    resample_snapshots,
)
from depthline.operators.series import CHUNK, get_latest_bars
from depthline.schema import BAR_KEY, DAY, SYMBOL, TIME
from depthline.sources import storage
from depthline.sources.tables import PartitionedTable, write_table
from depthline.sources.workspace import scratch_scope, stage

log = logging.getLogger(__name__)

SHARD = "shard"
DEFAULT_SHARDS = 16


class DailyFeatureTable:
    """Feature bars partitioned as `utc_day=<date>/shard=<n>` and sharded by instrument.

    Any sequence of updates produces the same bars as a full build from the same snapshots.
    Each bar also includes the `quote_time` of its prices. With more shards, late-arriving data
    rewrites a smaller fraction of each day.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        config: FeatureConfig,
        n_shards: int = DEFAULT_SHARDS,
    ) -> None:
        self.spark = spark
        self.path = str(path)
        self.config = config
        self.n_shards = n_shards
        self._table = PartitionedTable(
            spark, self.path, (DAY, SHARD), config.output_compression
        )
        self._grid = Grid.within_days(config.step, warm_up=config.rolling_window - 1)
        self._settings = {
            "step": config.step,
            "rolling_window": config.rolling_window,
            "precision": config.precision,
            "n_shards": n_shards,
        }

    def read(self) -> DataFrame:
        """Read all stored bars."""
        return self._table.read(self._stored_schema())

    def complete_days(self) -> list[date]:
        """Return the days that `extend` has marked complete."""
        markers = storage.list_child_names(self.spark, f"{self.path}/_complete")
        return [date.fromisoformat(day) for day in markers]

    def build(self, snapshots: DataFrame) -> None:
        """Build the full table, overwriting any existing one."""
        with scratch_scope(self.spark):
            observed = stage_observed(snapshots, self._observed(snapshots)).rows
            bars = self._placed(build_features_from_observed(observed, self.config))
            rebalanced = bars.hint("rebalance", DAY, SHARD)
            write_table(
                rebalanced, self.path, (DAY, SHARD), self.config.output_compression
            )
            self._describe(bars.schema)

    def backfill(self, snapshots: DataFrame, day: date) -> None:
        """Rebuild one day using only the snapshots, leaving other days unchanged.

        Snapshots from other days are cleaned only if they are needed to warm up forward fills and
        rolling windows, or to show that a series continues.
        """
        self._table.recover()
        self._note_tails(None)
        start = utc_midnight(day) - timedelta(
            microseconds=self._grid.warm_up * self._grid.step
        )
        end = utc_midnight(day + timedelta(1))
        with scratch_scope(self.spark):
            pruned = prune_snapshots(snapshots, start, end, self.config.precision)
            self._write_day(self._chunks(self._observed(pruned)), day)

    def extend(self, snapshots: DataFrame, through: date | None = None) -> list[date]:
        """Write each day after the last complete one, up to `through`, and return those days.

        Only snapshots after the last complete day are read; use `merge` for earlier ones. Days are
        written in order and marked complete afterwards, so a partially written day is retried.
        When an instrument resumes, the gap since its last observation is also forward-filled.
        """
        self._table.recover()
        watermark = max(self.complete_days(), default=None)
        with scratch_scope(self.spark):
            pending = self._chunks(self._observed_after(watermark, snapshots))
            # A chunk containing only warm-up bars is past the end of its series.
            day_with_bars = F.when(utc_day(TIME) >= F.col(DAY), F.col(DAY))
            day_bounds = {"first": F.min(day_with_bars), "last": F.max(day_with_bars)}
            chunks = stage(
                pending.filter(F.col(DAY) <= (through or date.max)),
                "chunks",
                (DAY,),
                day_bounds,
            )
            if not chunks.n_rows:
                return []
            if watermark:
                self._add_missing(
                    self._bars(chunks.rows.filter(F.col(DAY) <= watermark)).filter(
                        is_new_bar()
                    )
                )
            first_day = (
                watermark + timedelta(1) if watermark else chunks.metrics["first"]
            )
            days = [
                first_day + timedelta(n)
                for n in range((chunks.metrics["last"] - first_day).days + 1)
            ]
            for day in days:
                self._write_day(chunks.rows.drop(RESUMED_AT), day)
                storage.write_text(self.spark, f"{self.path}/_complete/{day}", "")
                log.info("Day %s of %s is complete", day, self.path)
        return days

    def merge(self, history: DataFrame, late_snapshots: DataFrame) -> dict[str, int]:
        """Merge late-arriving snapshots and return counts of inserted, updated and deleted bars.

        `history` contains all previously delivered snapshots. Only the affected days of each
        instrument (see `Reach`) are recomputed and read, and only partitions with changed bars are
        rewritten. The merge is idempotent: repeating it writes nothing, and it is safe to retry.
        """
        self._table.recover()
        self._note_tails(None)
        with scratch_scope(self.spark):
            counts = {
                kind: F.count_if(F.col("change_type") == kind) for kind in CHANGE_TYPES
            }
            changes = stage(
                self._changes(history, late_snapshots), "changes", metrics=counts
            )
            keys = self._placed(changes.rows.select(*BAR_KEY))
            upserts = changes.rows.filter(F.col("new").isNotNull()).select(
                *BAR_KEY, "new.*"
            )
            self._table.upsert(self._placed(upserts), keys)
        log.info("Merged into %s: %s", self.path, changes.metrics)
        return changes.metrics

    def _changes(self, history: DataFrame, late_snapshots: DataFrame) -> DataFrame:
        schema, grid = self._stored_schema(), self._grid
        affected = Reach.of(history, late_snapshots, grid, self.config.precision)
        new_bars = build_features_from_chunks(
            affected.chunks_of(self._observed(affected.snapshots)), grid
        )

        chunk_starts = affected.chunks.rows.withColumn(
            TIME, F.timestamp_micros(F.col(CHUNK) * grid.span)
        )
        stored = self._table.read(
            schema, self._table.partitions_of(self._placed(chunk_starts))
        )
        chunked = stored.withColumn(CHUNK, period_index(TIME, grid.span))
        old_bars = join_lookup(
            chunked, affected.chunks, [SYMBOL, CHUNK], TIME, "left_semi"
        )
        return diff_bars(old_bars, new_bars, stored.drop(*BAR_KEY, DAY, SHARD).columns)

    def _observed(self, snapshots: DataFrame) -> DataFrame:
        valid = clean_snapshots(snapshots, self.config.precision)
        return resample_snapshots(valid, self.config.step, quote_time=F.max(TIME))

    def _observed_after(self, day: date | None, snapshots: DataFrame) -> DataFrame:
        """Return observed bars after `day`, preceded by their instruments' stored warm-up bars."""
        if day is None:
            return stage_observed(snapshots, self._observed(snapshots)).rows
        new_bars = stage(
            self._observed(snapshots.filter(is_after_day(TIME, day))), "observed-bars"
        ).rows
        active_symbols = new_bars.select(SYMBOL).distinct()
        return prepend_warmup_bars(
            self._tails(day).join(active_symbols, SYMBOL, "left_semi"), new_bars
        )

    def _add_missing(self, bars: DataFrame) -> None:
        """Insert the bars that are not already in the table."""
        bars = stage(bars.drop(RESUMED_AT), "filled").rows
        keys = [*BAR_KEY, DAY, SHARD]
        stored = self._table.read(bars.schema, self._table.partitions_of(bars))
        missing = bars.join(stored, keys, "left_anti")
        self._table.upsert(missing, missing.select(keys))

    def _last_observed(self, bars: DataFrame) -> DataFrame:
        """Return enough of each instrument's latest observed bars to resume fills and windows."""
        observed = bars.filter(F.col("quote_time") >= F.col(TIME))
        return get_latest_bars(observed, self.config.rolling_window).drop("age")

    def _tails(self, day: date) -> DataFrame:
        """Return `_last_observed` as of `day`, checkpointed so later calls scan only newer days."""
        checkpoint_day = storage.read_text(self.spark, f"{self.path}/_tails/day")
        if checkpoint_day != str(day):
            bars = self.read().filter(F.col(DAY) <= day)
            if checkpoint_day:
                checkpoint = self.spark.read.parquet(f"{self.path}/_tails/bars")
                bars = bars.filter(
                    F.col(DAY) > date.fromisoformat(checkpoint_day)
                ).unionByName(checkpoint)
            latest_bars = stage(self._last_observed(bars), "tails").rows
            self._note_tails(None)
            write_table(latest_bars, f"{self.path}/_tails/bars")
            self._note_tails(day)
        return self.spark.read.parquet(f"{self.path}/_tails/bars")

    def _note_tails(self, day: date | None) -> None:
        storage.write_text(self.spark, f"{self.path}/_tails/day", str(day or ""))

    def _chunks(self, observed: DataFrame) -> DataFrame:
        chunk_start = f"timestamp_micros({CHUNK} * {self._grid.span})"
        return split_into_grid_chunks(observed, self._grid).withColumn(
            DAY, utc_day(chunk_start)
        )

    def _bars(self, chunks: DataFrame) -> DataFrame:
        return self._placed(build_features_from_chunks(chunks.drop(DAY), self._grid))

    def _placed(self, bars: DataFrame) -> DataFrame:
        shard = F.pmod(F.hash(SYMBOL), F.lit(self.n_shards))
        return bars.withColumns({DAY: utc_day(TIME), SHARD: shard})

    def _write_day(self, chunks: DataFrame, day: date) -> None:
        bars = self._bars(chunks.filter(F.col(DAY) == day))
        self._describe(bars.schema)
        self._table.replace(
            bars, [(str(day), str(shard)) for shard in range(self.n_shards)]
        )

    def _describe(self, schema: StructType) -> None:
        """Write the table metadata, or validate the settings and column names if it exists."""
        if not storage.read_text(self.spark, f"{self.path}/_table.json"):
            metadata_json = json.dumps(
                {"settings": self._settings, "schema": schema.jsonValue()}
            )
            storage.write_text(self.spark, f"{self.path}/_table.json", metadata_json)
        elif set(self._stored_schema().names) != set(schema.names):
            raise ValueError(
                f"The snapshots have other columns than the table at {self.path}"
            )

    def _stored_schema(self) -> StructType:
        metadata_json = storage.read_text(self.spark, f"{self.path}/_table.json")
        if not metadata_json:
            raise FileNotFoundError(f"No daily feature table at {self.path}")
        metadata = json.loads(metadata_json)
        if metadata["settings"] != self._settings:
            raise ValueError(
                f"The table at {self.path} is built with {metadata['settings']}"
            )
        return StructType.fromJson(metadata["schema"])
