"""Time windows and flags that configure loading, serving and retention."""

from dataclasses import dataclass
from datetime import timedelta


@dataclass(frozen=True)
class Policy:
    """Load, serving and retention settings for a warehouse.

    Attributes:
        zone: Time zone of the stations' local timestamps and of the daily aggregates.
        stale_after: Age after which a reading is considered stale.
        snapshot_lookback: How recently a reading must have been loaded to enter the snapshot.
        raw_retention: Retention period for readings, and thus the hourly recomputation window.
        daily_lookback: Maximum age of a reading included in the daily aggregation.
        hourly_retention: Retention period for hourly aggregates.
        daily_retention: Retention period for daily aggregates, in whole days.
        storage_budget: Size in bytes above which the health report warns.
        seal_summaries: Never overwrite a stored aggregate whose readings have begun to expire.
        monotonic_snapshot: Never let a late-arriving reading replace a newer one in the snapshot.
        report_retention: Minimum retention period for quarantined rows and batch reports.
    """

    zone: str = "Asia/Manila"
    stale_after: timedelta = timedelta(minutes=90)
    snapshot_lookback: timedelta = timedelta(hours=2)
    raw_retention: timedelta = timedelta(hours=48)
    daily_lookback: timedelta = timedelta(days=40)
    hourly_retention: timedelta = timedelta(days=30)
    daily_retention: timedelta = timedelta(days=365)
    storage_budget: int = 400 * 2**20
    seal_summaries: bool = False
    monotonic_snapshot: bool = False
    report_retention: timedelta = timedelta(days=30)

    def __post_init__(self) -> None:
        if self.hourly_retention < self.raw_retention + timedelta(hours=1):
            raise ValueError(
                "Hourly summaries must outlive the readings they are computed from"
            )
        if self.daily_retention < self.daily_lookback + timedelta(days=2):
            raise ValueError(
                "Daily summaries must outlive the readings they are computed from"
            )
        if self.daily_retention % timedelta(days=1):
            raise ValueError("Daily summaries are kept for a whole number of days")


DEFAULT_POLICY = Policy()
