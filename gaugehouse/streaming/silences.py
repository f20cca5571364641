"""Alerts for stations that have not reported within the staleness threshold."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from gaugehouse.functions.times import add_duration
from gaugehouse.plans.upkeep import purge
from gaugehouse.streaming.job import (
    READABLE_VERSIONS,
    StreamJob,
    to_event_time,
    format_interval,
    from_event_time,
)
from gaugehouse.tables import Table

_CONTACTS = Table(
    "contacts",
    "site_id bigint, first_heard_at timestamp, last_heard_at timestamp, alert_at timestamp",
)


class SilenceAlerts(StreamJob):
    """Detects inactive stations from readings that arrive in ``ingested_at`` order.

    Each period of continuous reporting is a session window. When the maximum ``ingested_at`` seen
    passes a session's end, the session is appended to the output as an alert, without waiting for
    the station to report again. The start of the station's next session resolves the alert.
    """

    def _as_contacts(self, sessions_df: DataFrame) -> DataFrame:
        session_end = from_event_time("session_window.end")
        return sessions_df.select(
            "site_id",
            from_event_time("session_window.start").alias("first_heard_at"),
            add_duration(session_end, -self.policy.stale_after).alias("last_heard_at"),
            session_end.alias("alert_at"),
        )

    def writer(self, source_df: DataFrame) -> DataStreamWriter:
        # The 1 ms watermark delay keeps a session open when the gap exactly equals the threshold.
        sessions_df = (
            source_df.select(
                "site_id", to_event_time("ingested_at").alias("ingested_at")
            )
            .withWatermark("ingested_at", "1 millisecond")
            .groupBy(
                "site_id",
                F.session_window(
                    "ingested_at", format_interval(self.policy.stale_after)
                ),
            )
            .count()
        )
        return self._append(self._as_contacts(sessions_df))

    def publish(self) -> None:
        if self._committed_batches():
            open_df = self._as_contacts(self._state().select("value.*"))
            store = self._published().replace({_CONTACTS: open_df})
            purge(self.spark, store.root, READABLE_VERSIONS)

    def read(self) -> DataFrame:
        """Return all alerts so far; ``resumed_at`` is null until the station reports again."""
        closed_df = self._appended(_CONTACTS.schema).withColumn("ended", F.lit(True))
        open_df = self._published().read(_CONTACTS)
        # Watermarks have millisecond precision, so a session still in state may have expired.
        is_expired = F.col("alert_at") < open_df.agg(F.max("last_heard_at")).scalar()
        site_window = Window.partitionBy("site_id").orderBy(
            "first_heard_at", "alert_at", "ended"
        )
        return (
            closed_df.unionByName(open_df.withColumn("ended", is_expired))
            .withColumn("resumed_at", F.lead("first_heard_at").over(site_window))
            .filter(F.coalesce(F.col("resumed_at") > F.col("alert_at"), "ended"))
            .select("site_id", "last_heard_at", "alert_at", "resumed_at")
        )
