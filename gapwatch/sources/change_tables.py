"""Merge-on-read tables for streaming upserts, where each micro-batch appends only changed rows."""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gapwatch.operators.relational import reduce_by, flatten_struct
from gapwatch.sources.tables import Table
from gapwatch.workspace import cached

BATCH_COLUMN = "batch bigint"

_WRITE_ID = re.compile(r"part-\d+-([0-9a-f-]{36})")


@dataclass(frozen=True)
class ChangeTable:
    """A view of `table` deduplicated by `keys`, keeping the row with the latest `batch`.

    A partition that has been appended to `compact_after` times is compacted on its next update,
    dropping superseded rows. Keys must be non-null and must determine the partition.
    """

    table: Table
    keys: Sequence[str]
    compact_after: int = 32

    def read(self, only: Column | None = None) -> DataFrame:
        """Return the latest row per key, applying the optional `only` filter before deduplicating."""
        df = self.table.read()
        return self._current(df if only is None else df.filter(only)).drop("batch")

    def update(
        self,
        changes: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        batch_id: int,
    ) -> None:
        """Upsert `merge_fn(existing, changes)`, passing only existing rows with keys in `changes`.

        Rows written by an earlier attempt at the same batch are ignored, so replays are
        idempotent even if `merge_fn` accumulates totals.
        """
        self.table.recover()
        with cached(changes):
            affected_partitions = self.table.stored_among(changes)
            if fragmented := [
                partition
                for partition in affected_partitions
                if self._is_scattered(partition)
            ]:
                compacted = self._current(
                    _filter_before_batch(self.table.read(fragmented), batch_id)
                )
                self.table.rewrite(compacted, fragmented)
            existing = _filter_before_batch(
                self.table.read(affected_partitions), batch_id
            )
            matched = self._current(
                existing.join(changes, list(self.keys), "left_semi")
            )
            merged = merge_fn(matched.drop("batch"), changes)
            self.table.append(
                merged.withColumn("batch", F.lit(batch_id).cast("bigint"))
            )

    def _current(self, df: DataFrame) -> DataFrame:
        value_columns = df.drop("batch", *self.keys).columns
        latest = F.max(F.struct("batch", *value_columns)).alias("_latest")
        return flatten_struct(reduce_by(df, self.keys, latest), "_latest").select(
            *df.columns
        )

    def _is_scattered(self, partition: str) -> bool:
        matches = map(_WRITE_ID.match, self.table.folder_of(partition).names())
        return len({match[1] for match in matches if match}) >= self.compact_after


def _filter_before_batch(df: DataFrame, batch_id: int) -> DataFrame:
    return df.filter(F.col("batch") < batch_id)
