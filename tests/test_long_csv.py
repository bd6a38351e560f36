"""Tests for large CSV files with multiline records. All edge-case and malformed data is synthetic."""

from __future__ import annotations

import gzip
import random
from datetime import date

import pytest
from pyspark.sql import functions as F
from gapwatch.jobs import daily
from gapwatch.jobs.inputs import AlertInputs
from gapwatch.jobs.outputs import Envelope, audit_table
from gapwatch.sources import long_csv
from gapwatch.sources.datasets import CHECK_LOG
from tests.awkward import LOG_HEADER
from tests.comparing import assert_same_rows

DAY = date(2024, 3, 25)
MULTILINE_OPTIONS = {"multiLine": "true"}
NUM_RECORDS = 140_000
TABLES = [f"S.T{number:04}" for number in range(1000)]


@pytest.fixture(scope="module")
def long_inputs(tmp_path_factory) -> AlertInputs:
    """A single-file log whose notes embed a check record. Every other table has an expected gap."""
    input_dir = tmp_path_factory.mktemp("long")
    note = f'"x, ""y""\nS.QUOTED,NO_DATA,{DAY} 08:00:00,,\nz"'
    with (input_dir / "log.csv").open("w") as log_file:
        log_file.write(f"{LOG_HEADER}\n")
        for i in range(NUM_RECORDS):
            schedule = "* * * * 1" if i % 2 else "* * * * 3"
            log_file.write(
                f"{TABLES[i % 1000]},NO_DATA,{DAY} 07:00:00,{note},{schedule}\n"
            )
    watch_list_csv = "".join(f"{name},\n" for name in (*TABLES, "S.QUOTED"))
    (input_dir / "list.csv").write_text(
        f"FULL_TBL_SCHEMA_NAME,DATA_NON_EXISTS_TIME\n{watch_list_csv}"
    )
    return AlertInputs(
        str(input_dir / "log.csv"),
        str(input_dir / "list.csv"),
        csv_options=MULTILINE_OPTIONS,
    )


@pytest.fixture
def eager_spark(spark):
    """A session with the large-file threshold lowered to 100 bytes."""
    session = spark.newSession()
    session.conf.set("spark.gapwatch.csv.longFileBytes", 100)
    return session


@pytest.fixture
def splitting(eager_spark, monkeypatch):
    """A factory that gives `eager_spark` tiny splits and blocks, so many records span boundaries."""

    def configure_session(lines_per_block: int = 3):
        monkeypatch.setattr(
            "gapwatch.sources.long_csv.LINES_PER_BLOCK", lines_per_block
        )
        eager_spark.conf.set("spark.sql.files.maxPartitionBytes", 3000)
        return eager_spark

    return configure_session


def generate_edge_case_log(
    seed: int, line_ending: str = "\n", num_records: int = 600
) -> bytes:
    rng = random.Random(seed)

    def generate_field() -> str:
        tokens = [
            "a",
            "ế",
            " ",
            ",",
            '"',
            "\\",
            "\n",
            "\r",
            line_ending,
            f"\n{LOG_HEADER}\n",
        ]
        text = "".join(rng.choices(tokens, k=rng.choice([0, 1, 2, 5, 20])))
        quoted = '"' + text.replace('"', '""') + '"'
        return rng.choice(
            [quoted, quoted, f"{quoted}x,y", "", "b", "NULL", '5" disk', ' "c']
        )

    lines = [
        ",".join(generate_field() for _ in range(rng.choice([0, 2, 5, 5, 7])))
        for _ in range(num_records)
    ]
    multi_split_record = (
        f'A,X,t,"{f"one of many lines{line_ending}" * 500}",* * * * 0,1'
    )
    return line_ending.join(
        [f"\ufeff{LOG_HEADER}", *lines, multi_split_record, "B,X,t,,"]
    ).encode()


def test_large_file_is_split_across_partitions(eager_spark, long_inputs):
    partition_counts_df = (
        long_inputs.read_log(eager_spark).groupBy(F.spark_partition_id()).count()
    )
    total_rows, max_partition_rows = partition_counts_df.agg(
        F.sum("count"), F.max("count")
    ).first()
    assert total_rows == NUM_RECORDS
    assert max_partition_rows < NUM_RECORDS / 2


def test_check_stage_processes_large_file(eager_spark, long_inputs, folder):
    result = daily.run_check_stage(eager_spark, DAY, long_inputs, folder).first()
    assert (result.status, result.no_data_tables) == ("NO_DATA", TABLES[::2])


def test_text_alert_processes_large_file_in_multiple_partitions(
    eager_spark, long_inputs, folder, monkeypatch
):
    original_read_log = AlertInputs.read_log
    partitions_per_read = []

    def read_log_spy(inputs, session):
        log_df = original_read_log(inputs, session)
        partitions_per_read.append(log_df.rdd.getNumPartitions())
        return log_df

    monkeypatch.setattr(AlertInputs, "read_log", read_log_spy)
    envelope = Envelope("from@example.com", "to@example.com")
    mail = daily.run_text_alert(eager_spark, DAY, long_inputs, folder, envelope).first()
    assert [line for line in mail.body.split("\n") if line.startswith("S.")] == TABLES[
        ::2
    ]
    verdict_counts_df = (
        audit_table(eager_spark, folder).read().groupBy("verdict").count()
    )
    assert_same_rows(verdict_counts_df, [("MATCH", 500), ("UNMATCH", 500)])
    assert min(partitions_per_read) > 1


def test_text_alert_splits_file_larger_than_max_partition_bytes(
    spark, tmp_path, folder
):
    note = f'"{"x" * 35_000}\nS.QUOTED,NO_DATA,{DAY} 08:00:00,,\nz"'
    records = (f"{name},NO_DATA,{DAY} 07:00:00,{note},\n" for name in TABLES)
    (log_path := tmp_path / "log.csv").write_text(f"{LOG_HEADER}\n{''.join(records)}")
    session = spark.newSession()
    inputs = AlertInputs(str(log_path), csv_options=MULTILINE_OPTIONS)

    def get_max_partition_rows() -> int:
        partition_counts_df = (
            inputs.read_log(session).groupBy(F.spark_partition_id()).count()
        )
        return partition_counts_df.agg(F.max("count")).first()[0]

    assert get_max_partition_rows() == len(TABLES)
    session.conf.set("spark.sql.files.maxPartitionBytes", "512k")
    assert get_max_partition_rows() < 0.6 * len(TABLES)

    envelope = Envelope("from@example.com", "to@example.com")
    mail = daily.run_text_alert(session, DAY, inputs, folder, envelope).first()
    assert [line for line in mail.body.split("\n") if line.startswith("S.")] == TABLES
    verdicts_df = audit_table(session, folder).read().select("tbl_name", "verdict")
    assert_same_rows(verdicts_df, [(name, "UNMATCH") for name in TABLES])


@pytest.mark.parametrize(
    ("settings", "expected"),
    [
        ({}, 128 << 20),
        ({"spark.sql.files.maxPartitionBytes": "50000000"}, 50_000_000),
        ({"spark.sql.files.maxPartitionBytes": "64MB"}, 64 << 20),
        ({"spark.sql.files.maxPartitionBytes": "1g"}, 1 << 30),
        ({"spark.sql.files.maxPartitionBytes": "1k"}, 32 << 20),
        ({"spark.gapwatch.csv.longFileBytes": "536870912"}, 512 << 20),
    ],
)
def test_large_file_threshold_follows_session_config(spark, settings, expected):
    session = spark.newSession()
    for key, value in settings.items():
        session.conf.set(key, value)
    assert long_csv.get_large_file_threshold(session) == expected
