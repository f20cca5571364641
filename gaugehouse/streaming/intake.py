"""Stateless streaming jobs that classify and route incoming rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from gaugehouse.functions.measures import lateness_tier
from gaugehouse.functions.times import SECOND, micros_between, floor_div_duration
from gaugehouse.operators.responses import parse_responses
from gaugehouse.plans.ingest import REJECTED_INPUT
from gaugehouse.streaming.job import StreamJob
from gaugehouse.tables import VALUE_TYPE


class ResponseIngestion(StreamJob):
    """Parses landed responses into clean readings and rejected records with a rejection reason.

    There is no batch-level validation or deduplication: every accepted response is included. Clean
    and rejected rows share one sink partitioned by outcome, so each body is parsed once and both
    are committed atomically.
    """

    folders_by = ("outcome",)

    def writer(self, source_df: DataFrame) -> DataStreamWriter:
        return self._append(parse_responses(source_df, self.policy))

    def read(self) -> DataFrame:
        """Return the clean readings so far; ``ingested_at`` is the response's fetch time."""
        df = self._appended(
            "response_id bigint, pos int, site_id bigint, site_name string, latitude double, "
            "longitude double, parameter string, observed_at timestamp, value double, "
            "unit string, fetched_at timestamp, outcome string"
        )
        clean_df = df.filter(F.col("outcome") == "clean").drop("outcome")
        return clean_df.withColumnRenamed("fetched_at", "ingested_at")

    def rejected(self) -> DataFrame:
        """Return the responses and records rejected so far."""
        return self._appended(REJECTED_INPUT.schema).filter(
            ~F.col("outcome").isin("clean", "empty")
        )


class LatenessRouter(StreamJob):
    """Partitions readings by ``lateness_tier`` so that late data is never silently dropped."""

    folders_by = ("tier",)

    def writer(self, source_df: DataFrame) -> DataStreamWriter:
        late_seconds = floor_div_duration(
            micros_between("observed_at", "ingested_at"), SECOND
        )
        routed_df = source_df.withColumns(
            {"late_seconds": late_seconds, "tier": lateness_tier(self.policy)}
        )
        return self._append(routed_df)

    def read(self) -> DataFrame:
        """Return the readings routed so far, with their tier and lateness."""
        df = self._appended(
            "reading_id bigint, site_id bigint, parameter string, observed_at timestamp, "
            f"value {VALUE_TYPE}, late_seconds bigint, tier string"
        )
        return df.select(*df.columns[:-2], "tier", "late_seconds")
