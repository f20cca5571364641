"""Tests for streaming jobs across multiple batches, including restarts and crash recovery."""

import os
import shutil
import time
from datetime import timedelta
from pathlib import Path
from threading import Event, Thread

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from gaugehouse.queries import streams
from gaugehouse.streaming.intake import LatenessRouter, ResponseIngestion
from gaugehouse.streaming.job import MAX_OPEN_FILES, StreamJob, read_parquet_stream
from gaugehouse.streaming.polls import (
    LATE_POLL_REASON,
    ReadingDeduplicator,
    WarehouseLoader,
)
from gaugehouse.streaming.silences import SilenceAlerts
from gaugehouse.streaming.summaries import (
    DailySummaries,
    HourlySummaries,
    LatestReadings,
)
from gaugehouse.tables import (
    AGG_HOURLY,
    ETL_RUN,
    FACT_TELEMETRY,
    FEED_RESPONSES,
    STAGED_READINGS,
    Table,
)
from tests.support import (
    NOW,
    ago,
    build_response_body,
    build_df,
    record,
    collect_sorted_rows,
    build_default_catalog,
)


def split_into_batches(data_dir: str, table: Table) -> list:
    """Split the table into three batches in arrival order.

    Only staged readings are split on poll boundaries.
    """
    sort_col = "fetched_at" if table is FEED_RESPONSES else "ingested_at"
    rows = pq.read_table(f"{data_dir}/{table.name}.parquet").sort_by(sort_col)
    splits = [len(rows) * tenths // 10 for tenths in (5, 9)]
    if table is STAGED_READINGS:
        splits = [
            pc.index(rows[sort_col], rows[sort_col][split]).as_py() for split in splits
        ]
    return [
        rows[start:stop]
        for start, stop in zip([0, *splits], [*splits, len(rows)], strict=True)
    ]


def delete_last_commit(job_dir: Path) -> None:
    """Delete the last checkpoint commit to simulate a crash just after the sink write."""
    commits_dir = job_dir / "checkpoint" / "commits"
    last_batch_id = max(
        int(file.name) for file in commits_dir.iterdir() if file.name.isdigit()
    )
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink()


def deliver(job: StreamJob, table: Table, *rows: dict) -> None:
    input_dir = f"{job.folder}/inbox"
    build_df(job.spark, table, *rows).write.mode("append").parquet(input_dir)
    job.run_once(read_parquet_stream(job.spark, input_dir, table))


def count_state_rows(job: StreamJob) -> int:
    return job.spark.read.format("statestore").load(job.checkpoint).count()


@pytest.mark.parametrize(("kind", "days"), [(HourlySummaries, 2), (DailySummaries, 40)])
def test_window_is_updated_within_allowed_lateness_then_evicted(
    spark, tmp_path, kind, days
):
    def build_reading(days_ahead: float) -> dict:
        return {
            "site_id": 2,
            "observed_at": ago(days=-days_ahead),
            "ingested_at": ago(days=-days_ahead),
        }

    def collect_first_window() -> list:
        return collect_sorted_rows(
            job.read().filter("site_id = 1"), "avg_value", "sample_count"
        )

    job = kind(spark, str(tmp_path))
    deliver(
        job,
        FACT_TELEMETRY,
        {"value": 10},
        {"observed_at": ago(days=-365)},
        build_reading(days),
    )
    assert collect_first_window() == [(10, 1)]
    cutoff_row = {"value": 20, "ingested_at": ago(days=-days)}
    deliver(
        job, FACT_TELEMETRY, cutoff_row, cutoff_row | {"observed_at": ago(seconds=1)}
    )
    assert collect_first_window() == [(15, 2)]
    deliver(job, FACT_TELEMETRY, build_reading(3 * days))
    assert collect_first_window() == [(15, 2)]
    assert count_state_rows(job) == 1


def test_deduplicator_emits_each_key_once_and_evicts_expired_state(spark, tmp_path):
    job = ReadingDeduplicator(spark, str(tmp_path), build_default_catalog(spark))
    cutoff_row = {"batch_id": 3, "ingested_at": ago(hours=-48)}
    duplicates = [{"batch_id": 2}] * 30_000 + [{"value": 1.0}, {"value": None}]
    deliver(
        job, STAGED_READINGS, *duplicates, cutoff_row | {"observed_at": ago(hours=-48)}
    )
    deliver(job, STAGED_READINGS, cutoff_row, cutoff_row | {"site_id": 2})
    deduped_df = job.read().filter(f"observed_at = '{NOW}'")
    assert collect_sorted_rows(deduped_df, "site_id", "batch_id", "value") == [
        (1, 1, None),
        (2, 3, 20),
    ]
    deliver(
        job, STAGED_READINGS, {"observed_at": ago(days=-9), "ingested_at": ago(days=-9)}
    )
    assert count_state_rows(job) == 1


def test_alert_is_written_before_station_resumes_reporting(spark, tmp_path):
    job = SilenceAlerts(spark, str(tmp_path))
    expected_alert = (1, NOW, ago(minutes=-90))
    deliver(job, FACT_TELEMETRY, {}, {"site_id": 2, "ingested_at": ago(minutes=-90)})
    assert collect_sorted_rows(job.read()) == []
    deliver(
        job,
        FACT_TELEMETRY,
        {"site_id": 2, "ingested_at": ago(minutes=-90, microseconds=-1)},
    )
    assert collect_sorted_rows(job.read()) == [(*expected_alert, None)]
    deliver(job, FACT_TELEMETRY, {"site_id": 2, "ingested_at": ago(minutes=-91)})
    output_df = spark.read.parquet(job.output)
    assert collect_sorted_rows(output_df, "site_id", "last_heard_at", "alert_at") == [
        expected_alert
    ]
    deliver(job, FACT_TELEMETRY, {"ingested_at": ago(minutes=-91)})
    assert collect_sorted_rows(job.read()) == [(*expected_alert, ago(minutes=-91))]


def test_invalid_input_is_stored_with_rejection_reason(spark, tmp_path):
    job = ResponseIngestion(spark, str(tmp_path))
    # The error page and malformed records are synthetic.
    bodies = [
        b"<html>",
        build_response_body(),
        build_response_body(record(), 17, record(observed_at="noon")),
    ]
    deliver(job, FEED_RESPONSES, *({"body": body} for body in bodies))
    assert collect_sorted_rows(job.read(), "response_id", "pos") == [(2, 0)]
    raw_text_by_reason = dict(collect_sorted_rows(job.rejected(), "reason", "raw_text"))
    assert "noon" in raw_text_by_reason.pop("observed_at")
    assert raw_text_by_reason == {"not_json": "<html>", "not_object": "17"}


def test_output_is_partitioned_by_lateness_tier(spark, tmp_path):
    job = LatenessRouter(spark, str(tmp_path))
    deliver(
        job,
        FACT_TELEMETRY,
        *({"observed_at": ago(days=age)} for age in (-1, 2, 40, 41)),
    )
    assert len(list(Path(job.output).glob("tier=*"))) == 4


@pytest.mark.parametrize("following", [False, True])
@pytest.mark.parametrize("column", ["tier", "outcome", "storable"])
def test_partitioned_writes_do_not_sort_micro_batches(
    spark, tmp_path, events, monkeypatch, column, following
):
    job_dir = str(tmp_path)
    input_dir = str(tmp_path / "inbox")
    stop_event = Event()
    # The error page and malformed records are synthetic.
    bodies = [
        b"<html>",
        build_response_body(),
        build_response_body(17),
        build_response_body(record(observed_at="noon")),
        build_response_body(record()),
    ]
    job, table, one_row_per_partition = {
        "tier": (
            LatenessRouter(spark, job_dir),
            FACT_TELEMETRY,
            [{"observed_at": ago(days=age)} for age in (-1, 2, 40, 41)],
        ),
        "outcome": (
            ResponseIngestion(spark, job_dir),
            FEED_RESPONSES,
            [{"body": body} for body in bodies],
        ),
        "storable": (
            WarehouseLoader(spark, job_dir, f"{job_dir}/warehouse"),
            STAGED_READINGS,
            [{}, {"parameter": "soil"}],
        ),
    }[column]
    for _ in range(2):
        build_df(spark, table, *one_row_per_partition * 3).coalesce(1).write.mode(
            "append"
        ).parquet(input_dir)
    source_df = read_parquet_stream(spark, input_dir, table, maxFilesPerTrigger="1")
    monkeypatch.setattr(
        job, "publish", lambda: job._committed_batches() == [0, 1] and stop_event.set()
    )
    original_conf = spark.conf.getAll
    events.skip()
    if following:
        job.follow(source_df, stop_event, timedelta(milliseconds=100))
    else:
        job.run_once(source_df)
    *_, first_batch_operators, second_batch_operators = events.writing_stages()
    assert "Sort" not in first_batch_operators | second_batch_operators
    partition_counts_df = spark.read.parquet(job.output).groupBy(column).count()
    assert collect_sorted_rows(partition_counts_df, "count") == [(6,)] * len(
        one_row_per_partition
    )
    # At the open-file limit, the sink falls back to an internal sort that no stage reports.
    assert len(one_row_per_partition) < MAX_OPEN_FILES
    assert spark.conf.getAll == original_conf


def test_each_poll_gets_one_audit_row_and_invalid_rows_are_quarantined(spark, tmp_path):
    job = WarehouseLoader(spark, str(tmp_path), str(tmp_path / "warehouse"))
    deliver(
        job,
        STAGED_READINGS,
        {"ingested_at": ago(minutes=15)},
        {},
        {"parameter": "soil"},
    )
    job.publish()
    assert collect_sorted_rows(job.warehouse().read(ETL_RUN), "started_at") == [
        (ago(minutes=15),),
        (NOW,),
    ]
    assert collect_sorted_rows(job.quarantined(), "reasons") == [
        ("parameter:unknown_code",)
    ]


def test_late_rows_from_split_poll_are_quarantined(spark, tmp_path):
    job = WarehouseLoader(spark, str(tmp_path), str(tmp_path / "warehouse"))
    deliver(job, STAGED_READINGS, {"site_id": 1})
    deliver(
        job,
        STAGED_READINGS,
        {"site_id": 2},
        {"site_id": 3, "ingested_at": ago(minutes=-15)},
    )
    assert collect_sorted_rows(job.warehouse().read(FACT_TELEMETRY), "site_id") == [
        (1,),
        (3,),
    ]
    assert collect_sorted_rows(job.quarantined(), "site_id", "reasons") == [
        (2, LATE_POLL_REASON)
    ]


def test_reads_backfilled_file_with_old_modification_time(spark, tmp_path):
    job = LatenessRouter(spark, str(tmp_path))
    input_dir = tmp_path / "inbox"
    deliver(job, FACT_TELEMETRY, {"site_id": 1})
    pq.write_table(
        build_df(spark, FACT_TELEMETRY, {"site_id": 2}).toArrow(),
        input_dir / "old.parquet",
    )
    os.utime(input_dir / "old.parquet", (time.time() - 31 * 86_400,) * 2)
    job.run_once(read_parquet_stream(spark, str(input_dir), FACT_TELEMETRY))
    assert collect_sorted_rows(job.read(), "site_id") == [(1,), (2,)]


def test_watermarks_do_not_drop_pre_epoch_timestamps(spark, tmp_path):
    first_ts = ago(days=40_000, minutes=20)
    second_ts = ago(days=39_999, minutes=20)
    readings = [{"observed_at": ts, "ingested_at": ts} for ts in (first_ts, second_ts)]
    hourly_job = HourlySummaries(spark, f"{tmp_path}/a")
    alert_job = SilenceAlerts(spark, f"{tmp_path}/b")
    dedup_job = ReadingDeduplicator(
        spark, f"{tmp_path}/c", build_default_catalog(spark)
    )
    for job, table in (
        (hourly_job, FACT_TELEMETRY),
        (alert_job, FACT_TELEMETRY),
        (dedup_job, STAGED_READINGS),
    ):
        deliver(job, table, *readings)
    assert collect_sorted_rows(hourly_job.read(), "hour_start") == [
        (first_ts,),
        (second_ts,),
    ]
    assert collect_sorted_rows(dedup_job.read(), "observed_at") == [
        (first_ts,),
        (second_ts,),
    ]
    assert collect_sorted_rows(alert_job.read(), "last_heard_at", "resumed_at") == [
        (first_ts, second_ts)
    ]


def test_single_row_batch_rewrites_only_affected_partition(spark, tmp_path):
    job = HourlySummaries(spark, str(tmp_path))
    deliver(
        job, FACT_TELEMETRY, *({"observed_at": ago(hours=age)} for age in (0, 20, 40))
    )
    parts_before = set(job._published().parts(AGG_HOURLY))
    deliver(job, FACT_TELEMETRY, {"observed_at": ago(hours=20, minutes=1)})
    [rewritten_part] = set(job._published().parts(AGG_HOURLY)) - parts_before
    assert rewritten_part.first_day == rewritten_part.last_day == ago(hours=20).date()
    assert [
        count
        for _, count in collect_sorted_rows(job.read(), "hour_start", "sample_count")
    ] == [1, 2, 1]


def test_long_running_job_publishes_as_files_arrive(spark, tmp_path):
    job = LatestReadings(spark, str(tmp_path / "job"))
    input_dir = tmp_path / "inbox"
    stop_event = Event()
    input_dir.mkdir()
    source_df = read_parquet_stream(spark, str(input_dir), FACT_TELEMETRY)
    job_thread = Thread(
        target=job.follow, args=(source_df, stop_event, timedelta(seconds=1))
    )
    job_thread.start()
    try:
        for value in (1, 2):
            reading_df = build_df(
                spark, FACT_TELEMETRY, {"value": value, "observed_at": ago(days=-value)}
            )
            reading_df.write.mode("append").parquet(str(input_dir))
            deadline = time.monotonic() + 60
            while collect_sorted_rows(job.read(), "value") != [(value,)]:
                assert time.monotonic() < deadline
                time.sleep(0.3)
    finally:
        stop_event.set()
        job_thread.join()
    assert spark.streams.active == []
