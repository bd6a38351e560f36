"""Partitioned output tables that support job reruns without duplicating or losing rows.

A table is plain partitioned Parquet or JSON, written with Spark's dynamic partition overwrite, so
any other tool can read it.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gapwatch.sources.datasets import empty_dataframe
from gapwatch.sources.folders import Folder
from gapwatch.workspace import cached, session_setting, use_small_splits

logger = logging.getLogger(__name__)

NUM_BUCKETS = 8

_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"

Partitions = Iterable[object] | DataFrame
"""Partition values, or a DataFrame from which to derive them."""


class Table:
    """A directory of Parquet or JSON files with one subdirectory per value of `partition_by`.

    A write only affects its target partitions. Partition values must be dates, numbers or simple
    strings, with cardinality low enough to list. Concurrent writers are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: str = "check_day",
        file_format: str = "parquet",
    ) -> None:
        self.spark = spark
        self.path = path
        self.partition_by = partition_by
        self.file_format = file_format
        self._empty = empty_dataframe(spark, schema)
        self._folder = Folder.at(spark, path)
        # Readers skip directories whose names start with an underscore.
        self._staging = self._folder.child("_staging")

    def partitions(self) -> list[str]:
        """Return the existing partition values as strings."""
        prefix = f"{self.partition_by}="
        names = self._folder.names()
        return sorted(
            name.removeprefix(prefix) for name in names if name.startswith(prefix)
        )

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Return the distinct partition values of `df` as strings."""
        values = df.select(self._partition_value().cast("string")).distinct().collect()
        return sorted(value for (value,) in values)

    def stored_among(self, partitions: Partitions) -> list[str]:
        """Return the given partition values that exist in the table, as strings."""
        if not (existing := self.partitions()):
            return []
        values = (
            self.partitions_of(partitions)
            if isinstance(partitions, DataFrame)
            else partitions
        )
        return sorted(set(map(str, values)).intersection(existing))

    def folder_of(self, partition: str) -> Folder:
        return self._folder.child(f"{self.partition_by}={partition}")

    def read(self, partitions: Partitions | None = None) -> DataFrame:
        """Read the given partitions (all by default) without listing files in the others."""
        selected = (
            self.partitions() if partitions is None else self.stored_among(partitions)
        )
        if not selected:
            return self._empty
        partition_paths = [
            f"{self.path}/{self.partition_by}={value}" for value in selected
        ]
        # By default, Spark's parallel file listing launches one task per directory.
        parallelism = str(self.spark.sparkContext.defaultParallelism)
        with session_setting(self.spark, _LISTING_PARALLELISM_KEY, parallelism):
            df = self.spark.read.load(
                self.path if partitions is None else partition_paths,
                self.file_format,
                self._empty.schema,
                basePath=self.path,
            )
        return self._own_columns(df)

    def replace(self, df: DataFrame, partitions: Partitions = ()) -> None:
        """Overwrite the partitions present in `df` and truncate any others in `partitions`."""
        self.recover()
        self._overwrite(df, self.stored_among(partitions))

    def rewrite(self, df: DataFrame, partitions: Partitions) -> None:
        """Like `replace`, but safe when `df` is derived from the partitions being overwritten.

        The existing rows may be the only copy, and Spark swaps partitions one by one. The new rows
        are therefore fully staged first, so that `recover` can complete an interrupted swap.
        """
        stale_partitions = self.stored_among(partitions)
        if not stale_partitions:
            self.replace(df)
            return
        with self._staging.child(uuid.uuid4().hex).until_success() as staging_dir:
            self._own_columns(df).write.parquet(staging_dir.child("rows").path)
            with staging_dir.child("swapping").until_success():
                self._overwrite(self._staged_rows(staging_dir), stale_partitions)

    def supersede(
        self, df: DataFrame, replace_where: Column, partitions: Partitions
    ) -> None:
        """Replace only the rows matching `replace_where` in the given partitions with `df`."""
        self.recover()
        affected_partitions = self.stored_among(partitions)
        retained_df = self.read(affected_partitions).filter(~replace_where)
        self.rewrite(
            retained_df.unionByName(self._own_columns(df)), affected_partitions
        )

    def recover(self) -> None:
        """Complete a `rewrite` that was interrupted during its partition swap."""
        for run_dir in map(self._staging.child, self._staging.names()):
            if (
                run_dir.child("swapping").exists()
                and not run_dir.child("recovered").exists()
            ):
                self._write(self._staged_rows(run_dir), "overwrite")
                run_dir.child("recovered").create()

    def merge(
        self,
        updates_df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> list[str]:
        """Rewrite the partitions present in `updates_df` as `merge_fn(existing_df, updates_df)`.

        If `merge_fn` is idempotent, a merge can be interrupted at any point and rerun.
        Returns the affected partitions.
        """
        self.recover()
        if not self.partitions():
            self.replace(merge_fn(self._empty, updates_df))
            return self.partitions()
        with cached(updates_df):
            if partitions := self.partitions_of(updates_df):
                self.rewrite(merge_fn(self.read(partitions), updates_df), partitions)
        return partitions

    def upsert(self, df: DataFrame, keys: Sequence[str]) -> list[str]:
        """Insert `df`, replacing existing rows with the same non-null keys in each partition."""

        def apply_updates(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
            return existing_df.join(updates_df, list(keys), "left_anti").unionByName(
                updates_df
            )

        return self.merge(self._own_columns(df), apply_updates)

    def append(self, df: DataFrame) -> None:
        """Append `df` as is. A rerun appends it again, so readers must tolerate duplicates."""
        self._write(df, "append")

    def add_missing(
        self,
        df: DataFrame,
        keys: Sequence[str],
        partitions: Partitions | None = None,
        scan_filter: Column | None = None,
    ) -> None:
        """Append rows whose keys are not yet stored, using null-safe equality and no rewrites.

        Keys must be unique in `df`. Passing its `partitions`, if known, avoids an extra pass over
        it. `scan_filter` prunes the scan of existing rows and must hold for every row in `df`.
        """
        self.recover()
        existing_df, new_df = self.read(
            df if partitions is None else partitions
        ), self._own_columns(df)
        if scan_filter is not None:
            existing_df = existing_df.filter(scan_filter)
        join_conditions = [new_df[key].eqNullSafe(existing_df[key]) for key in keys]
        self.append(new_df.join(existing_df, join_conditions, "left_anti"))

    def top_up(self, df: DataFrame) -> None:
        """Append the multiset difference (EXCEPT ALL) between `df` and the existing rows."""
        self.recover()
        self.append(self._own_columns(df).exceptAll(self.read(df)))

    def _partition_value(self) -> Column:
        return F.col(self.partition_by)

    def _distributed(self, df: DataFrame) -> DataFrame:
        """Rebalance so that small partitions get one file and large ones are split across tasks."""
        return df.hint("rebalance", self.partition_by)

    def _own_columns(self, df: DataFrame) -> DataFrame:
        return df.select(*self._empty.columns)

    def _staged_rows(self, staging_dir: Folder) -> DataFrame:
        return self.spark.read.schema(self._empty.schema).parquet(
            staging_dir.child("rows").path
        )

    def _overwrite(self, df: DataFrame, stale_partitions: Sequence[str]) -> None:
        """Write `df`, then overwrite each stale partition that got no rows with an empty file.

        Dynamic overwrite leaves such partitions unchanged, so a leftover old file identifies them.
        """
        folders = list(map(self.folder_of, stale_partitions))
        old_files = [
            next((n for n in f.names() if n.startswith("part-")), None) for f in folders
        ]
        self._write(df, "overwrite")
        empty_df = self._empty.drop(self.partition_by)
        for folder, old_file in zip(folders, old_files, strict=True):
            if old_file and folder.child(old_file).exists():
                empty_df.write.save(folder.path, self.file_format, "overwrite")

    def _write(self, df: DataFrame, mode: str) -> None:
        output_df = self._own_columns(df).withColumn(
            self.partition_by, self._partition_value()
        )
        # Hadoop commits the output of all finished tasks that share the job's attempt ID. With the
        # default ID, that includes tasks from an interrupted write, which would duplicate rows.
        attempt_id = uuid.uuid4().int % (1 << 31)
        (
            self._distributed(output_df)
            .write.options(partitionOverwriteMode="dynamic", ignoreNullFields=True)
            .option("mapreduce.job.application.attempt.id", attempt_id)
            .save(self.path, self.file_format, mode, self.partition_by)
        )
        logger.info("Updated %s.", self.path)


class SmallDailyTable(Table):
    """A table with few rows per `check_day`, where file creation dominates the write cost."""

    def _distributed(self, df: DataFrame) -> DataFrame:
        # With the raw date as key, Spark would reuse an aggregation's shuffle and coalesce it into
        # one task.
        epoch_day = F.unix_date(self.partition_by)
        return df.repartition(self.spark.sparkContext.defaultParallelism, epoch_day)


class RangePartitionedTable(Table):
    """A large table written without a shuffle from input range-partitioned by `check_day` first."""

    def _distributed(self, df: DataFrame) -> DataFrame:
        return df

    def _write(self, df: DataFrame, mode: str) -> None:
        with use_small_splits(self.spark):
            super()._write(df, mode)


class HashBucketedTable(Table):
    """A table with no suitable date column, partitioned into buckets by a hash of `key`.

    The bucket count controls how much data a small update reads or rewrites, not write parallelism.
    It is persisted on the first write and overrides the `buckets` argument from then on.
    """

    _SETTING = "_buckets-"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: str = "tbl_name",
        buckets: int = NUM_BUCKETS,
    ) -> None:
        super().__init__(spark, path, schema, partition_by="bucket")
        markers = (
            name for name in self._folder.names() if name.startswith(self._SETTING)
        )
        marker = next(markers, f"{self._SETTING}{buckets}")
        self._setting = self._folder.child(marker)
        self._bucket = F.pmod(
            F.xxhash64(key), F.lit(int(marker.removeprefix(self._SETTING)))
        )

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the entire table with `df`."""
        self.replace(df, self.partitions())

    def _partition_value(self) -> Column:
        return self._bucket

    def _write(self, df: DataFrame, mode: str) -> None:
        if not self._setting.exists():
            self._setting.create()
        super()._write(df, mode)
