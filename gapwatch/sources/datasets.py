"""Input datasets and their declared schemas, each stored as `<data_dir>/<name>.parquet`."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.streaming import DataStreamReader

FILES_PER_BATCH = 1000
# By default, a file stream silently skips new files modified over a week before the latest file.
_UNLIMITED_FILE_AGE = "36500d"


@dataclass(frozen=True)
class Dataset:
    """An input dataset that supports both batch and streaming reads.

    `spread_by` lists the repartition keys. Set it when parsing a row costs far more than
    shuffling it; see `ensure_parallelism`.
    """

    name: str
    schema: str
    spread_by: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return [field.split()[0] for field in self.schema.split(",")]

    def path(self, data_dir: str) -> str:
        return parquet_path(data_dir, self.name)

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        df = spark.read.schema(self.schema).parquet(self.path(data_dir))
        return ensure_parallelism(df, self.spread_by) if self.spread_by else df

    def read_stream(
        self, spark: SparkSession, data_dir: str, files_per_batch: int = FILES_PER_BATCH
    ) -> DataFrame:
        """Stream the dataset's files as they arrive, oldest first."""
        # A file stream rejects a path to a single file, but accepts a glob pattern matching one.
        pattern = f"{data_dir}/{{{self.name}.parquet}}"
        return (
            file_reader(spark, True, files_per_batch)
            .schema(self.schema)
            .parquet(pattern)
        )


def file_reader(
    spark: SparkSession, live: bool = False, files_per_batch: int = FILES_PER_BATCH
) -> DataFrameReader | DataStreamReader:
    """Return a streaming file reader if `live` is set, otherwise a batch reader."""
    if not live:
        return spark.read
    return spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge=_UNLIMITED_FILE_AGE
    )


def parquet_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def ensure_parallelism(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition a scan across all cores if it would otherwise leave most of them idle.

    Input splits are sized by compressed bytes, so highly compressible text yields a few expensive
    partitions. Large inputs already have enough splits and are returned unchanged.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores, *keys) if 2 * df.rdd.getNumPartitions() < cores else df


def empty_dataframe(spark: SparkSession, schema: str) -> DataFrame:
    """Return an empty DataFrame that the optimizer recognizes as empty."""
    return spark.createDataFrame([], schema).limit(0)


_LOG_SCHEMA = "tbl_name string, status string, check_date string, note string, data_non_exists_time string"
_FILE_LINES_SCHEMA = "file_name string, file_date date, line_no bigint, line string"

CHECK_LOG = Dataset("check_log", _LOG_SCHEMA)
"""One row per logged check, all strings. The last column is the checker's copy of the schedule."""

CHECK_EXPORT = Dataset("check_export", _LOG_SCHEMA, ("tbl_name", "check_date"))
"""The warehouse database's export of the log, with padded names and 12-hour timestamps."""

WATCH_LIST = Dataset(
    "watched_tables", "full_tbl_schema_name string, data_non_exists_time string"
)
"""The watched tables, each with its expected-gap schedule."""

CHECK_LOG_LINES = Dataset(
    "check_log_lines", _FILE_LINES_SCHEMA, ("file_name", "line_no")
)
"""Raw check log CSV files as delivered, one row per line."""

WATCH_LIST_LINES = Dataset(
    "watch_list_lines", _FILE_LINES_SCHEMA, ("file_name", "line_no")
)
"""Raw watch list CSV files. Files with the same `file_date` form a full snapshot of the list."""

RESULT_DOCUMENTS = Dataset(
    "result_documents",
    "run_id bigint, site string, written_at timestamp_ntz, body string",
    ("run_id",),
)
"""JSON results written by other sites' alert jobs for the notifier to consume."""
