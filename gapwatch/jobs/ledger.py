"""Track which delivered files a job has processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gapwatch.operators.deliveries import FILE_KEY, file_fingerprint
from gapwatch.sources.tables import HashBucketedTable
from gapwatch.workspace import checkpoint_eagerly


class FileLedger:
    """Ledger of processed files, identified by name, date and content fingerprint.

    A reused name with a different date or content counts as a new file.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        schema = "file_name string, file_date date, content string"
        self._table = HashBucketedTable(spark, path, schema, "file_name", buckets=1)

    def pending(self, lines: DataFrame) -> DataFrame:
        """Return the files in `lines` that are not yet recorded with their current fingerprint."""
        self._table.recover()
        files = lines.groupBy(*FILE_KEY).agg(file_fingerprint().alias("content"))
        return checkpoint_eagerly(
            files.join(self._table.read(), files.columns, "left_anti")
        )

    def record(self, files: DataFrame) -> None:
        """Mark files as processed.

        Call this only after their rows are written, so they are retried if a run is interrupted.
        """
        self._table.upsert(files, FILE_KEY)
