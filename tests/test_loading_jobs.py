"""Tests for load job output, quarantining and idempotency. All malformed input is synthetic."""

from __future__ import annotations

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from gapwatch.functions.csv_fields import Reading
from gapwatch.jobs import (
    archive,
    csv_results,
    ingest,
    late_deliveries,
    notifications,
    watch_list_upkeep,
)
from gapwatch.jobs.outputs import document_quarantine_table, line_quarantine_table
from gapwatch.operators import verdicts
from gapwatch.operators.checks import CHECK_COLUMNS, parse_checks
from gapwatch.operators.deliveries import parse_delivered_checks, get_delivery_dates
from gapwatch.period import Period
from gapwatch.plans import sql
from gapwatch.plans.defaults import HISTORY
from gapwatch.sources.datasets import (
    CHECK_LOG,
    CHECK_LOG_LINES,
    RESULT_DOCUMENTS,
    WATCH_LIST,
    WATCH_LIST_LINES,
)
from gapwatch.sources.tables import Table
from tests.builders import (
    ENVELOPE,
    make_check,
    list_data_files,
    delivered,
    make_df,
    log,
    find_rewritten_partitions,
    watch_list,
)
from tests.comparing import assert_matches_sql, assert_same_rows

MONDAY = date(2024, 3, 25)
TUESDAY = date(2024, 3, 26)
FILES = {
    "2024-03-25/a.csv": [
        "A,NO_DATA,2024-03-25 07:00:00,,* * * * 0,1",
        'B,NO_DATA,2024-03-25 07:00:00,"unclosed,',
        "",
        "C,NO_DATA,never,,",
    ],
    "2024-03-26/a.csv": ["A,HAS_DATA,2024-03-26 07:00:00,,", "D,NO_DATA"],
}
DOCUMENTS = [
    (1, "north", datetime(2024, 3, 25, 8), '{"no_data_tables": ["A"]}'),
    (2, "north", datetime(2024, 3, 25, 9), '{"no_data_tables": ["A"'),
    (3, "south", datetime(2024, 3, 26, 8), "{}"),
]


def read_quarantined_lines(spark, folder, name):
    return (
        line_quarantine_table(spark, folder, name)
        .read()
        .select("file_date", "line_no", "reason")
    )


def test_csv_load_quarantines_malformed_lines_and_can_truncate_extra_fields(
    spark, folder
):
    lines_df = delivered(spark, FILES)
    for mode, schedule in ((Reading.FULL, "* * * * 0,1"), (Reading.CUT, "* * * * 0")):
        loaded_df = ingest.load_log_lines(lines_df, folder, mode)
        assert loaded_df.count() == 4
        assert_same_rows(
            loaded_df.filter("repaired").select("data_non_exists_time"), [(schedule,)]
        )
        assert_same_rows(
            read_quarantined_lines(spark, folder, "log_rows"), [(MONDAY, 3, "broken")]
        )


def test_corrected_delivery_clears_its_quarantined_lines(spark, folder):
    ingest.load_list_lines(delivered(spark, {"2024-03-25/a.csv": ['A,"* * *']}), folder)
    assert_same_rows(
        read_quarantined_lines(spark, folder, "list_rows"), [(MONDAY, 2, "broken")]
    )
    loaded_df = ingest.load_list_lines(
        delivered(spark, {"2024-03-25/a.csv": ["A,1,2"]}), folder
    )
    assert_same_rows(
        loaded_df.select("data_non_exists_time", "cut_schedule"), [("1,2", "1")]
    )
    assert read_quarantined_lines(spark, folder, "list_rows").isEmpty()


def test_strict_load_accepts_or_rejects_each_data_line_exactly_once(spark, folder):
    for _ in range(2):
        rejected_df = ingest.validate_log_lines(delivered(spark, FILES), folder)
    expected = [
        ("too_many_fields", 6),
        ("broken", None),
        ("bad_time", 5),
        ("too_few_fields", 2),
    ]
    assert_same_rows(rejected_df.select("reason", "field_count"), expected)
    accepted_df = ingest.log_row_table(spark, folder, "strict_log_rows").read()
    assert_same_rows(accepted_df.select("file_date", "line_no"), [(TUESDAY, 2)])


def test_export_rows_with_invalid_name_or_timestamp_are_quarantined_unchanged(
    spark, folder
):
    timestamp = "25-MAR-24 07.50.55.436823 AM"
    export_df = log(
        spark,
        make_check("A ", "NO_DATA", timestamp),
        make_check(" ", None, timestamp),
        make_check("B ", "X", "?"),
    )
    loaded_df = ingest.load_export(export_df, watch_list(spark, ("A", None)), folder)
    flags_df = loaded_df.select("check_day", "tbl_name", "watched", "watched_untrimmed")
    assert_same_rows(flags_df, [(MONDAY, "A", True, False)])
    quarantine_df = ingest.row_quarantine_table(spark, folder, "exported_checks").read()
    expected = [(" ", "no_name"), ("B ", "bad_time")]
    assert_same_rows(quarantine_df.select("tbl_name", "reason"), expected)


def test_day_store_reconciles_row_counts_and_rewrites_single_partition(
    spark, awkward_dir, folder
):
    full_log_df = CHECK_LOG.read(spark, awkward_dir)
    (loaded_count,) = ingest.load_log(full_log_df, folder).agg(F.sum("copies")).first()
    rejected_count = ingest.row_quarantine_table(spark, folder, "checks").read().count()
    assert loaded_count + rejected_count == full_log_df.count()

    path = ingest.day_store(spark, folder).path
    files_before = list_data_files(path)
    new_log_df = log(
        spark,
        *(make_check("A", "NO_DATA", f"2024-03-{day} 07:00:00") for day in (24, 25)),
    )
    assert ingest.load_log(new_log_df, folder, Period.of_day(MONDAY)).count() == 1
    assert find_rewritten_partitions(files_before, path) == [str(MONDAY)]


def test_malformed_documents_are_retained_and_reruns_are_idempotent(spark, folder):
    documents_df = make_df(spark, RESULT_DOCUMENTS.schema, DOCUMENTS)
    for batch_df in (documents_df.filter("run_id < 3"), documents_df):
        loaded_df = ingest.load_documents(batch_df, folder)
        outbox_df = notifications.run_notifications(batch_df, folder, ENVELOPE)
    assert_same_rows(
        loaded_df.select("run_id", "readable"), [(1, True), (2, False), (3, True)]
    )
    assert_same_rows(
        outbox_df.filter("due").select("run_id", "recipient"), [(1, ENVELOPE.recipient)]
    )
    for name in ("documents", "notification_outbox"):
        quarantine_df = document_quarantine_table(spark, folder, name).read()
        assert_same_rows(quarantine_df, [(*DOCUMENTS[1], MONDAY)])


def test_delivery_results_support_single_day_rerun_and_quarantine_malformed_lines(
    spark, folder
):
    list_lines_df = delivered(spark, {"2024-03-01/list.csv": ["A,* * * * 6", 'B,"']})
    period = Period(MONDAY, date(2024, 3, 27))
    results_df = csv_results.run_delivery_results(
        delivered(spark, FILES), list_lines_df, period, folder
    )
    expected = [("evaluated", "NO_DATA"), ("no_failures", "OK"), ("no_file", "OK")]
    assert_same_rows(results_df.select("outcome", "status"), expected)
    assert_same_rows(
        read_quarantined_lines(spark, folder, "delivery_results_log"),
        [(MONDAY, 3, "broken")],
    )
    assert read_quarantined_lines(spark, folder, "delivery_results_list").count() == 1

    path = csv_results.delivery_result_table(spark, folder).path
    files_before = list_data_files(path)
    header_only_df = delivered(spark, {"2024-03-25/a.csv": []})
    rerun_df = csv_results.run_delivery_results(
        header_only_df, list_lines_df, Period.of_day(MONDAY), folder
    )
    assert (
        rerun_df.first().outcome,
        find_rewritten_partitions(files_before, path),
    ) == ("no_checks", [str(MONDAY)])


def test_merge_is_idempotent_and_rewrites_only_affected_partitions(spark, folder):
    seed_rows = [
        make_check("A", "NO_DATA", f"2024-03-{day} 07:00:00", "old") for day in (24, 25)
    ]
    late_deliveries.seed_merged_log(log(spark, *seed_rows), folder)
    path = late_deliveries.merged_log_table(spark, folder).path
    files_before = list_data_files(path)
    for _ in range(2):
        merged_df = late_deliveries.merge_into_log(delivered(spark, FILES), folder)
    assert find_rewritten_partitions(files_before, path) == [str(MONDAY), str(TUESDAY)]
    expected = [("old", "stored"), (None, "both"), (None, "delivered")]
    assert_same_rows(merged_df.select("note", "origin"), expected)
    expected_rejects = [
        (MONDAY, 3, "broken"),
        (MONDAY, 5, "bad_time"),
        (TUESDAY, 3, "bad_time"),
    ]
    assert_same_rows(
        read_quarantined_lines(spark, folder, "merged_log"), expected_rejects
    )


def test_status_upsert_resumes_from_first_unprocessed_delivery(
    spark, awkward_dir, folder, monkeypatch
):
    late_deliveries.seed_table_status(CHECK_LOG.read(spark, awkward_dir), folder)
    lines_df = CHECK_LOG_LINES.read(spark, awkward_dir)
    original_merge = Table.merge
    merge_calls = []

    def fail_on_second_merge(table, *args):
        if table.path.endswith("table_status"):
            merge_calls.append(args)
            if len(merge_calls) == 2:
                raise InterruptedError
        return original_merge(table, *args)

    monkeypatch.setattr(Table, "merge", fail_on_second_merge)
    with pytest.raises(InterruptedError):
        late_deliveries.upsert_table_status(lines_df, folder, deliveries_per_step=3)
    for _ in range(2):
        status_df = late_deliveries.upsert_table_status(
            lines_df, folder, deliveries_per_step=3
        )
    assert (len(get_delivery_dates(lines_df)), len(merge_calls)) == (6, 3)
    assert_matches_sql(
        status_df, sql.load_statement("table_status_upsert"), awkward_dir
    )


def test_restated_days_match_full_recomputation(spark, awkward_dir, folder):
    full_log_df, lines_df, watch_list_df = (
        dataset.read(spark, awkward_dir)
        for dataset in (CHECK_LOG, CHECK_LOG_LINES, WATCH_LIST)
    )
    late_deliveries.seed_judged_days(full_log_df, watch_list_df, HISTORY, folder)
    table = late_deliveries.evaluated_day_table(spark, folder)
    files_before = list_data_files(table.path)
    for _ in range(2):
        report_df = late_deliveries.restate_alerts(
            lines_df, watch_list_df, HISTORY, folder
        )
    statement = sql.load_statement("late_check_restatement")
    assert_matches_sql(report_df.drop("delivered_by"), statement, awkward_dir)

    in_period = HISTORY.contains(F.col("check_day"))
    late_checks_df = (
        parse_delivered_checks(lines_df).select(*CHECK_COLUMNS).filter(in_period)
    )
    affected_partitions = set(table.partitions_of(late_checks_df))
    assert (
        set(files_before) - affected_partitions
        and set(find_rewritten_partitions(files_before, table.path))
        <= affected_partitions
    )
    all_checks_df = parse_checks(full_log_df, HISTORY).unionByName(late_checks_df)
    recomputed_df = verdicts.evaluate_checks(
        verdicts.get_deciding_checks(all_checks_df), watch_list_df
    )
    assert_same_rows(table.read(), recomputed_df.select(*table.read().columns))


def test_watch_list_sync_applies_latest_snapshot_and_is_idempotent(
    spark, folder, caplog
):
    watch_list_upkeep.seed_watch_list(
        watch_list(spark, ("A", "1"), ("GONE", None)), folder
    )
    snapshots = {
        "2024-03-01/a.csv": ["OLD,"],
        "2024-03-25/a.csv": ["A,3", "A,2", "NEW,", '"'],
    }
    expected_actions = [
        [("A", "update"), ("GONE", "delete"), ("NEW", "insert")],
        [("A", "keep"), ("NEW", "keep")],
    ]
    for expected in expected_actions:
        actions_df = watch_list_upkeep.sync_watch_list(
            delivered(spark, snapshots), folder
        )
        assert_same_rows(actions_df.select("tbl_name", "action"), expected)
        stored_df = watch_list_upkeep.watch_list_table(spark, folder).read()
        assert_same_rows(
            stored_df.select("tbl_name", "schedule"), [("A", "2"), ("NEW", None)]
        )
    assert_same_rows(
        watch_list_upkeep.get_conflicting_names(spark, folder), [("A", "2")]
    )
    assert "Names with several schedules: 1" in caplog.text
    assert_same_rows(
        read_quarantined_lines(spark, folder, "watch_list"), [(MONDAY, 5, "broken")]
    )


def test_history_matches_reference_sql_after_incremental_load_and_replay(
    spark, awkward_dir, folder
):
    lines_df = WATCH_LIST_LINES.read(spark, awkward_dir)
    for day in get_delivery_dates(lines_df):
        watch_list_upkeep.record_history(
            lines_df.filter(F.col("file_date") == day), folder
        )
    history_df = watch_list_upkeep.record_history(lines_df, folder)
    assert_matches_sql(
        history_df, sql.load_statement("watch_list_history"), awkward_dir
    )


def test_history_matches_rebuild_after_split_late_and_corrected_snapshots(
    spark, folder
):
    batches = [
        {"2024-03-01/a.csv": ["A,1", "B,1"], "2024-03-10/a.csv": ["A,1"]},
        {"2024-03-10/b.csv": ["B,1"]},
        {"2024-03-05/a.csv": []},
        {"2024-03-05/a.csv": ["A,2", "B,1"]},
    ]
    all_files = {}
    for batch_id, files in enumerate(batches):
        all_files |= files
        history_df = watch_list_upkeep.record_history(delivered(spark, files), folder)
        rebuilt_df = watch_list_upkeep.record_history(
            delivered(spark, all_files), f"{folder}{batch_id}"
        )
        assert_same_rows(history_df, rebuilt_df)
    assert_same_rows(
        history_df.filter("tbl_name = 'B'"), [("B", date(2024, 3, 1), None, "1")]
    )


def test_empty_landing_directory_leaves_watch_list_unchanged(spark, folder, caplog):
    watch_list_upkeep.seed_watch_list(watch_list(spark, ("A", "1")), folder)
    actions_df = watch_list_upkeep.sync_watch_list(delivered(spark, {}), folder)
    assert_same_rows(actions_df, [("A", "keep", "1", "1")])
    assert watch_list_upkeep.watch_list_table(spark, folder).read().count() == 1
    assert "No snapshot" in caplog.text


def make_lines_at_fixed_path(spark, day: date, *lines: str):
    return delivered(spark, {f"{day}/log.csv": lines}).withColumn(
        "file_name", F.lit("in/log.csv")
    )


def test_reused_file_name_is_treated_as_new_delivery(spark, folder):
    deliveries = [(MONDAY, "NO_DATA"), (TUESDAY, "HAS_DATA"), (TUESDAY, "ERROR_DATA")]
    for hour, (day, status) in enumerate(deliveries):
        lines_df = make_lines_at_fixed_path(
            spark, day, f"A,{status},{day} 0{hour}:00:00,,"
        )
        assert (
            late_deliveries.upsert_table_status(lines_df, folder).first().status
            == status
        )


@pytest.mark.parametrize("name", ["exported_checks", "checks"])
def test_reload_with_late_data_does_not_drop_or_duplicate_rows(spark, folder, name):
    early_row, late_row = (
        make_check(table, "NO_DATA", "2023-11-30 07:00:00") for table in "AB"
    )
    first_df = log(spark, early_row, early_row, make_check("C", "X", "never"))
    second_df = log(spark, early_row, late_row, make_check("D", "X", "never"))
    for batch_df in (first_df, second_df, second_df):
        if name == "checks":
            stored_df = ingest.load_log(batch_df, folder).select("tbl_name", "copies")
        else:
            stored_df = (
                ingest.load_export(batch_df, watch_list(spark), folder)
                .groupBy("tbl_name")
                .count()
            )
    assert_same_rows(stored_df, [("A", 2), ("B", 1)])
    rejected_df = ingest.row_quarantine_table(spark, folder, name).read()
    assert_same_rows(rejected_df.select("tbl_name"), [("C",), ("D",)])


def test_archive_stores_each_version_exactly_once_after_interruption(
    spark, folder, monkeypatch
):
    line_a, line_b, late_line = (
        f"{name},NO_DATA,2024-03-25 07:00:00,," for name in "ABC"
    )
    archive.archive_versions(
        make_lines_at_fixed_path(spark, MONDAY, line_a, line_b, '"'), folder
    )
    second_df = make_lines_at_fixed_path(
        spark, TUESDAY, line_b, late_line, late_line, '"'
    )
    original_append = Table.append

    def fail_before_version_log_append(table, df):
        if table.path.endswith("log_versions"):
            raise InterruptedError
        original_append(table, df)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "append", fail_before_version_log_append)
        archive.archive_versions(second_df, folder)
    for lines_df in (second_df, second_df, make_lines_at_fixed_path(spark, TUESDAY)):
        versions_df = archive.archive_versions(lines_df, folder)
    expected = [
        (MONDAY, 1, 2, 2, 0, 2, 1),
        (TUESDAY, 2, 2, 1, 1, 3, 1),
        (TUESDAY, 3, 0, 0, 2, 3, 0),
    ]
    assert_same_rows(versions_df.drop("path"), expected)
    archived_df = archive.archive_table(spark, folder).read()
    assert_same_rows(
        archived_df.select("tbl_name", "version"), [("A", 1), ("B", 1), ("C", 2)]
    )
    assert read_quarantined_lines(spark, folder, "log_archive").count() == 2
