"""Streaming jobs that maintain hourly and daily aggregates and the latest-reading snapshot."""

from abc import abstractmethod
from dataclasses import replace
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from gaugehouse.functions.measures import arrived_within, rounded_mean
from gaugehouse.functions.times import DAY, HOUR, utc_date
from gaugehouse.streaming.job import (
    StreamJob,
    to_event_time,
    format_interval,
    from_event_time,
)
from gaugehouse.tables import AGG_DAILY, AGG_HOURLY, FACT_LATEST, SERIES_KEY, Table


class _Summaries(StreamJob):
    """Tumbling-window aggregates over readings that arrive in ``ingested_at`` order.

    Misdated and overly late readings are filtered out first so that they cannot advance the
    watermark past valid ones. Finalized windows are appended to the output and evicted from state;
    the current values of open windows are published after each trigger.
    """

    table: Table
    width: timedelta

    @abstractmethod
    def _lateness(self) -> timedelta:
        """Return the allowed lateness for a reading to be included."""

    def _clock(self) -> Column:
        """Return the timestamp to window on; boundaries fall on multiples of ``width``."""
        return F.col("observed_at")

    def _label(self, window_start: Column) -> Column:
        return window_start

    def _as_summaries(self, windowed_df: DataFrame) -> DataFrame:
        return windowed_df.select(
            *SERIES_KEY,
            self._label(from_event_time("window.start")).alias(self.table.time_column),
            rounded_mean(F.col("sum"), F.col("count")).alias("avg_value"),
            F.col("min").alias("min_value"),
            F.col("max").alias("max_value"),
            F.col("count").cast("int").alias("sample_count"),
        )

    def writer(self, source_df: DataFrame) -> DataStreamWriter:
        # The extra hour covers local time moving back, as at the end of daylight saving time.
        watermark_delay = self._lateness() + HOUR
        # The state store names each aggregate after its function, so use the same output names.
        agg_exprs = (
            F.expr(f"{name}(value) AS {name}")
            for name in ("sum", "count", "min", "max")
        )
        windowed_df = (
            source_df.filter(arrived_within(self._lateness()))
            .select(*SERIES_KEY, "value", to_event_time(self._clock()).alias("time"))
            .withWatermark("time", format_interval(watermark_delay))
            .groupBy(*SERIES_KEY, F.window("time", format_interval(self.width)))
            .agg(*agg_exprs)
        )
        return self._append(self._as_summaries(windowed_df))

    def publish(self) -> None:
        state_table = replace(self.table, period="day")
        self._publish_state(
            state_table, lambda df: self._as_summaries(df["key.*", "value.*"])
        )

    def read(self) -> DataFrame:
        """Return the latest aggregates for all open and closed windows."""
        closed_df = self._appended(self.table.schema)
        window_start = F.col(self.table.time_column)
        # Windows close in time order, which identifies those closed since the last publish.
        is_closed = F.coalesce(
            window_start <= closed_df.agg(F.max(window_start)).scalar(), F.lit(False)
        )
        return closed_df.unionByName(
            self._published().read(self.table).filter(~is_closed)
        )


class HourlySummaries(_Summaries):
    """Statistics per series and UTC hour, accepting late data within the raw retention period."""

    table, width = AGG_HOURLY, HOUR

    def _lateness(self) -> timedelta:
        return self.policy.raw_retention


class DailySummaries(_Summaries):
    """Statistics per series and local day, accepting late data within the daily lookback."""

    table, width = AGG_DAILY, DAY

    def _lateness(self) -> timedelta:
        return self.policy.daily_lookback

    def _clock(self) -> Column:
        return F.from_utc_timestamp("observed_at", self.policy.zone)

    def _label(self, window_start: Column) -> Column:
        return utc_date(window_start)


class LatestReadings(StreamJob):
    """Maintains the latest reading for each series, regardless of arrival order.

    Snapshot rows are never final, so the stream appends nothing. Its state, one row per series,
    is published as the table after each trigger.
    """

    def writer(self, source_df: DataFrame) -> DataStreamWriter:
        latest_df = source_df.groupBy(SERIES_KEY).agg(
            F.max(F.struct("observed_at", "value", "unit", "ingested_at"))
        )
        return latest_df.writeStream.outputMode("update").format("noop")

    def publish(self) -> None:
        snapshot_table = replace(FACT_LATEST, period="month")
        self._publish_state(
            snapshot_table, lambda df: df.select("key.*", "value.max.*")
        )

    def read(self) -> DataFrame:
        """Return the most recently published snapshot."""
        return self._published().read(FACT_LATEST)
