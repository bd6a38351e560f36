"""Test that streaming jobs match batch results regardless of input order, batching or restarts."""

from __future__ import annotations

import os
import time
from collections.abc import Callable
from datetime import date, datetime
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession

from gapwatch.jobs.outputs import document_quarantine_table, line_quarantine_table
from gapwatch.operators import deliveries
from gapwatch.operators.checks import CHECK_COLUMNS
from gapwatch.operators.documents import decode_documents
from gapwatch.plans import sql
from gapwatch.plans.defaults import END_OF_RUN_DAY
from gapwatch.sources import feeds
from gapwatch.sources.change_tables import ChangeTable
from gapwatch.sources.datasets import (
    CHECK_LOG,
    CHECK_LOG_LINES,
    RESULT_DOCUMENTS,
    WATCH_LIST,
    Dataset,
)
from gapwatch.streaming import alerts, monitoring
from gapwatch.streaming.ingest import live_checks
from gapwatch.streaming.notifications import live_notifications
from gapwatch.streaming.running import LiveJob, as_feed, build_foreach_batch_writer
from tests import awkward, brute_force
from tests.builders import (
    make_check,
    list_data_files,
    delivered,
    find_rewritten_partitions,
    watch_list,
)
from tests.comparing import assert_matches_sql, assert_same_rows


class LiveJobHarness:
    """Manage one dataset's landing directory and restart the streaming job on each run."""

    def __init__(
        self,
        spark: SparkSession,
        root: Path,
        dataset: Dataset,
        job: Callable[..., LiveJob],
    ) -> None:
        self.spark = spark
        self.root = root
        self.dataset = dataset
        self.job = job
        self.folder = str(root / "out")
        self.files = 0

    def land(self, rows: list[tuple]) -> LiveJobHarness:
        """Write rows to a new Parquet file with an mtime 30 days before the previous file's."""
        self.files += 1
        path = Path(self.dataset.path(str(self.root)), f"{self.files}.parquet")
        staging_path = path.with_name(f"_{path.name}")
        awkward.write_parquet(staging_path, self.dataset.schema, rows)
        os.utime(staging_path, (0, time.time() - self.files * 30 * 86400))
        staging_path.rename(path)
        return self

    def run(self) -> DataFrame:
        stream = self.dataset.read_stream(self.spark, str(self.root), files_per_batch=1)
        return self.job(stream, folder=self.folder).catch_up()

    def forget_last_commit(self) -> None:
        """Simulate a crash between writing a micro-batch and committing it to the checkpoint."""
        for path in Path(self.folder).glob(f"*_progress/commits/*{self.files - 1}*"):
            path.unlink()

    def run_with_interruptions(self, data_dir: str) -> DataFrame:
        """Split the dataset round-robin into three micro-batches and replay the second."""
        rows = brute_force.read_rows(data_dir, self.dataset.name)
        self.land(rows[2::3]).land(rows[0::3]).run()
        self.forget_last_commit()
        return self.land(rows[1::3]).run()


@pytest.mark.parametrize(
    ("name", "job"),
    [
        ("stream_table_status", monitoring.live_status_board),
        ("stream_day_results", alerts.live_day_results),
        ("stream_recovery_notices", alerts.live_recovery_notices),
        (
            "stream_silent_tables",
            partial(monitoring.live_silences, horizon=END_OF_RUN_DAY),
        ),
    ],
)
def test_log_and_watch_list_jobs_match_reference_sql(
    spark, awkward_dir, tmp_path, name, job
):
    job = partial(job, watch_list=WATCH_LIST.read(spark, awkward_dir))
    result_df = LiveJobHarness(spark, tmp_path, CHECK_LOG, job).run_with_interruptions(
        awkward_dir
    )
    assert_matches_sql(result_df, sql.load_statement(name), awkward_dir)


def test_hourly_counts_are_idempotent_on_batch_replay(spark, awkward_dir, tmp_path):
    harness = LiveJobHarness(spark, tmp_path, CHECK_LOG, monitoring.live_hourly_counts)
    counts_df = harness.run_with_interruptions(awkward_dir).drop("check_day")
    assert_matches_sql(
        counts_df, sql.load_statement("stream_hourly_status_counts"), awkward_dir
    )


def test_status_board_retains_checks_received_while_no_table_is_watched(
    spark, tmp_path
):
    harness = LiveJobHarness(spark, tmp_path, CHECK_LOG, monitoring.live_status_board)
    for watched_table, status, hour in ((None, "NO_DATA", 9), ("A", "HAS_DATA", 7)):
        watch_list_df = watch_list(spark, (watched_table, None))
        harness.job = partial(monitoring.live_status_board, watch_list=watch_list_df)
        status_df = harness.land(
            [make_check("A", status, f"2024-03-25 0{hour}:00:00")]
        ).run()
    assert_same_rows(status_df.select("tbl_name", "state"), [("A", "failing")])


def test_micro_batches_run_with_adaptive_query_execution(spark, tmp_path):
    aqe_settings = []

    def record_aqe_setting(batch_df: DataFrame, _batch_id: int) -> None:
        aqe_settings.append(
            batch_df.sparkSession.conf.get("spark.sql.adaptive.enabled")
        )

    def build_job(log_df: DataFrame, folder: str) -> LiveJob:
        return LiveJob(
            build_foreach_batch_writer(as_feed(log_df), record_aqe_setting, folder),
            read=lambda: log_df,
        )

    rows = [make_check("A", "NO_DATA", None)]
    LiveJobHarness(spark, tmp_path, CHECK_LOG, build_job).land(rows).land(rows).run()
    assert aqe_settings == ["true", "true"]


def test_unexpected_failures_raise_one_alert_per_table_and_day(
    spark, awkward_dir, tmp_path
):
    job = partial(
        alerts.live_first_alerts, watch_list=WATCH_LIST.read(spark, awkward_dir)
    )
    alert_rows = (
        LiveJobHarness(spark, tmp_path, CHECK_LOG, job)
        .run_with_interruptions(awkward_dir)
        .collect()
    )
    unexpected_failures = brute_force.find_unexpected_failures(awkward_dir)
    triggers = {(c.name, c.day, c.time, c.status) for c in unexpected_failures}
    assert set(map(tuple, alert_rows)) <= triggers
    assert_same_rows(
        [alert[:2] for alert in alert_rows], {trigger[:2] for trigger in triggers}
    )


def test_checks_and_rejected_lines_are_stored_exactly_once(
    spark, awkward_dir, tmp_path
):
    harness = LiveJobHarness(spark, tmp_path, CHECK_LOG_LINES, live_checks)
    stored_df = harness.run_with_interruptions(awkward_dir)
    lines_df = CHECK_LOG_LINES.read(spark, awkward_dir)
    assert_same_rows(
        stored_df,
        deliveries.parse_delivered_checks(lines_df).select(*CHECK_COLUMNS).distinct(),
    )
    rejected_df = deliveries.get_rejected_lines(deliveries.parse_log_records(lines_df))
    assert_same_rows(
        line_quarantine_table(spark, harness.folder, "live_checks").read(), rejected_df
    )


def test_notifications_reflect_latest_run(spark, awkward_dir, tmp_path):
    harness = LiveJobHarness(spark, tmp_path, RESULT_DOCUMENTS, live_notifications)
    pending_df = harness.run_with_interruptions(awkward_dir).drop("due", "written_at")
    assert_matches_sql(
        pending_df, sql.load_statement("stream_result_notifications"), awkward_dir
    )
    documents_df = RESULT_DOCUMENTS.read(spark, awkward_dir)
    malformed_df = (
        decode_documents(documents_df)
        .filter("NOT readable")
        .select(*documents_df.columns)
    )
    quarantine = document_quarantine_table(
        spark, harness.folder, "pending_notifications"
    )
    assert_same_rows(quarantine.read().drop("written_on"), malformed_df)


def test_late_failure_retracts_notice_and_rewrites_only_its_partition(spark, tmp_path):
    job = partial(
        alerts.live_recovery_notices, watch_list=watch_list(spark, ("A", None))
    )
    harness = LiveJobHarness(spark, tmp_path, CHECK_LOG, job)
    rows = [
        make_check("A", status, f"2024-03-{day} {time_of_day}")
        for day in (24, 25)
        for status, time_of_day in (("NO_DATA", "07:00:00"), ("HAS_DATA", "08:00:00"))
    ]
    assert harness.land(rows).run().count() == 2
    notices_path = Path(harness.folder, "recovery_notices")
    files_before = list_data_files(notices_path)
    assert (
        harness.land([make_check("A", "NO_DATA", "2024-03-24 09:00:00")]).run().count()
        == 1
    )
    assert find_rewritten_partitions(files_before, notices_path) == ["2024-03-24"]


def test_csv_files_are_ingested_incrementally(spark, tmp_path, folder):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    content = f"{awkward.LOG_HEADER}\r\nA,NO_DATA,2024-03-25 07:00:00,,* * * * 0,1\r\n"
    for name in ("2024-03-25.csv", "2024-03-26 [sent again] 100%.csv"):
        (landing_dir / name).write_bytes(content.encode())
        feed = feeds.stream_delivered_lines(spark, str(landing_dir))
        stored_df = live_checks(feed, folder).catch_up()
        assert_same_rows(
            stored_df.select("tbl_name", "data_non_exists_time"), [("A", "* * * * 0,1")]
        )


def test_large_streamed_file_is_read_in_splits(spark, tmp_path, folder):
    lines = [f"T{n},NO_DATA,2024-03-25 07:00:00,," for n in range(300)]
    (tmp_path / "landing").mkdir()
    (tmp_path / "landing" / "log.csv").write_text(
        "\n".join([awkward.LOG_HEADER, *lines, '"'])
    )
    small_split_session = spark.newSession()
    small_split_session.conf.set("spark.sql.files.maxPartitionBytes", 1000)
    feed = feeds.stream_delivered_lines(small_split_session, str(tmp_path / "landing"))
    assert feed.stream.columns == ["path", "modified_at"]
    assert live_checks(feed, folder).catch_up().count() == 300
    assert (
        line_quarantine_table(spark, folder, "live_checks").read().first().line_no
        == 302
    )


def test_no_data_loss_when_log_is_overwritten_during_downtime(
    spark, tmp_path, folder, monkeypatch
):
    log_path = tmp_path / "log.csv"
    original_update = ChangeTable.update

    def overwrite_log_and_run(**hours: tuple[int, ...]) -> DataFrame:
        lines = [
            f"A,{status},2024-03-25 {h:02}:00:00,,"
            for status in hours
            for h in hours[status]
        ]
        log_path.write_text("\n".join([awkward.LOG_HEADER, *lines]))
        feed = feeds.stream_csv(
            spark, str(log_path), CHECK_LOG, record=f"{folder}/seen"
        )
        return alerts.live_recovery_notices(
            feed, watch_list(spark, ("A", None)), folder
        ).catch_up()

    def fail_before_commit(change_table: ChangeTable, *args: object) -> None:
        original_update(change_table, *args)
        if change_table.table.path.endswith("recovery_notices"):
            raise RuntimeError("stopped")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(ChangeTable, "update", fail_before_commit)
        overwrite_log_and_run(NO_DATA=(7,))
    notice = overwrite_log_and_run(NO_DATA=(6, 7), HAS_DATA=(9,)).first()
    assert (notice.first_failed_at.hour, notice.recovered_at.hour) == (6, 9)


def test_hourly_counts_add_only_new_rows_from_overwritten_log(
    spark, tmp_path, folder, monkeypatch
):
    log_path = tmp_path / "log.csv"
    original_update = ChangeTable.update

    def overwrite_log_and_run(*hours: int) -> dict[int, int]:
        lines = [f"S.A,NO_DATA,2024-03-25 {hour:02}:00:00,," for hour in hours]
        log_path.write_text("\n".join([awkward.LOG_HEADER, *lines]))
        feed = feeds.stream_csv(
            spark, str(log_path), CHECK_LOG, record=f"{folder}/seen"
        )
        counts_df = monitoring.live_hourly_counts(feed, folder).catch_up()
        return {row.hour_start.hour: row.no_data for row in counts_df.collect()}

    def fail_before_counts_update(change_table: ChangeTable, *args: object) -> None:
        if change_table.table.path.endswith("hourly_counts"):
            raise RuntimeError("stopped")
        original_update(change_table, *args)

    assert overwrite_log_and_run(7, 7, 8) == {7: 2, 8: 1}
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(ChangeTable, "update", fail_before_counts_update)
        overwrite_log_and_run(7, 7, 8, 8, 9)
    assert overwrite_log_and_run(7, 7, 8, 8, 9) == {7: 2, 8: 2, 9: 1}
    assert overwrite_log_and_run(8, 10) == {7: 2, 8: 2, 9: 1, 10: 1}


def test_overwritten_result_file_is_reprocessed(spark, tmp_path, folder):
    result_path = tmp_path / "sites" / "north" / "result.json"
    result_path.parent.mkdir(parents=True)

    def run_and_get_pending_sites() -> list[str]:
        feed = feeds.stream_result_files(spark, str(tmp_path / "sites"), folder)
        return [
            row.site for row in live_notifications(feed, folder).catch_up().collect()
        ]

    result_path.write_text('{"message": "2024-03-25"}')
    assert run_and_get_pending_sites() == []
    result_path.write_text('{"message": "2024-03-25", "no_data_tables": ["A"]}')
    assert run_and_get_pending_sites() == ["north"]
    outbox_path = Path(folder, "pending_notifications")
    files_before = list_data_files(outbox_path)
    assert (
        run_and_get_pending_sites() == ["north"]
        and find_rewritten_partitions(files_before, outbox_path) == []
    )


@pytest.mark.parametrize(
    "job",
    [
        monitoring.live_status_board,
        monitoring.live_silences,
        alerts.live_recovery_notices,
    ],
)
def test_single_table_batch_appends_one_row_without_rewriting_files(
    spark, tmp_path, job
):
    names = [f"S.T{n}" for n in range(200)]
    watch_list_df = watch_list(spark, *((name, None) for name in names))
    harness = LiveJobHarness(
        spark, tmp_path, CHECK_LOG, partial(job, watch_list=watch_list_df)
    )
    harness.land(
        [make_check(name, "NO_DATA", "2024-03-25 07:00:00") for name in names]
    ).run()
    files_before = set(Path(harness.folder).rglob("part-*"))
    harness.land([make_check("S.T7", "HAS_DATA", "2024-03-25 08:00:00")]).run()
    (new_file,) = files_before ^ set(Path(harness.folder).rglob("part-*"))
    assert_same_rows(spark.read.parquet(str(new_file)).select("tbl_name"), [("S.T7",)])


def test_newly_watched_table_alerts_from_next_batch(spark, tmp_path):
    watch_lists = iter([watch_list(spark, ("B", None)), watch_list(spark, ("A", None))])
    job = partial(alerts.live_first_alerts, watch_list=lambda: next(watch_lists))
    rows = [make_check("A", "NO_DATA", "2024-03-25 07:00:00")]
    assert (
        LiveJobHarness(spark, tmp_path, CHECK_LOG, job)
        .land(rows)
        .land(rows)
        .run()
        .count()
        == 1
    )


def test_running_job_uses_watch_list_snapshot_as_of_each_delivery(spark, tmp_path):
    snapshots = {"2024-03-20/list.csv": ["A,"]}
    harness = LiveJobHarness(
        spark, tmp_path, CHECK_LOG_LINES, alerts.live_delivery_alerts
    )

    def write_delivery(file_name: str, hour: int) -> None:
        lines = [f"{table},NO_DATA,2024-03-19 0{hour}:00:00,," for table in "AB"] + [
            '"'
        ]
        harness.land(delivered(spark, {file_name: lines}).collect())

    write_delivery("2024-03-19/early.csv", 1)
    write_delivery("2024-03-21/a.csv", 7)
    stream = CHECK_LOG_LINES.read_stream(spark, str(tmp_path))
    job = harness.job(stream, lambda: delivered(spark, snapshots), harness.folder)
    query = job.start("100 milliseconds")
    try:
        query.processAllAvailable()
        snapshots["2024-03-22/list.csv"] = ["B,"]
        write_delivery("2024-03-21/b.csv", 6)
        write_delivery("2024-03-22/a.csv", 5)
        query.processAllAvailable()
    finally:
        query.stop()
    expected = [
        ("A", date(2024, 3, 21), date(2024, 3, 20), datetime(2024, 3, 19, 6)),
        ("B", date(2024, 3, 22), date(2024, 3, 22), datetime(2024, 3, 19, 5)),
    ]
    assert_same_rows(job.catch_up().drop("check_day", "trigger_status"), expected)
    assert spark.read.parquet(f"{harness.folder}/delivery_alert_outbox").count() == 2
    assert (
        line_quarantine_table(spark, harness.folder, "delivery_alerts").read().count()
        == 4
    )
