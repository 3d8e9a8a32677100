"""Parquet sink tables with exactly-once streaming writes and support for concurrent reads.

Each micro-batch writes only to its ``batch=<id>`` partition. A batch replayed after a restart
overwrites its own partition, and readers see only committed partitions.

Batch IDs are contiguous, so a batch checks only the adjacent partitions. The full table is listed
for reads, for snapshots, and when the previous batch is missing, as it is for the first batch.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagepanel.errors import LostCheckpointError
from wagepanel.operators.frames import latest_per_key, create_local_df
from wagepanel.storage import (
    join_path,
    list_complete_subfolders,
    is_complete,
    write_table,
)

_BATCH_COLUMN = "batch"


@dataclass(frozen=True)
class AppendTable:
    """An append-only table partitioned by batch ID."""

    spark: SparkSession
    path: str
    schema: str
    partition_by: Sequence[str] = ()

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write a micro-batch. ``batch_id`` must not be lower than the latest committed ID."""
        if self._is_ahead_of(batch_id):
            raise LostCheckpointError(
                f"{self.path} is ahead of its stream's checkpoint; start again in a new folder"
            )
        write_table(df, self._folder(batch_id), self.partition_by)

    def read(self) -> DataFrame:
        """Read all committed batches."""
        return self.read_batches(self.batches()).drop(_BATCH_COLUMN)

    def last(self, before: float = math.inf) -> DataFrame:
        """Read the latest committed batch with an ID less than ``before``."""
        has_previous_batch = math.isfinite(before) and self._has(before - 1)
        batch_ids = [before - 1] if has_previous_batch else self.batches(before)[-1:]
        return self.read_batches(batch_ids).drop(_BATCH_COLUMN)

    def batches(self, before: float = math.inf) -> list[int]:
        """Return the committed batch IDs less than ``before``, in ascending order."""
        batch_dirs = list_complete_subfolders(self.spark, self.path)
        batch_ids = (int(name.removeprefix(f"{_BATCH_COLUMN}=")) for name in batch_dirs)
        return sorted(batch_id for batch_id in batch_ids if batch_id < before)

    def read_batches(self, batch_ids: Sequence[int]) -> DataFrame:
        """Read the given batches, including the ``batch`` partition column."""
        schema = f"{self.schema}, {_BATCH_COLUMN} bigint"
        empty_df = create_local_df(self.spark, [], schema)
        if not batch_ids:
            return empty_df
        batch_paths = map(self._folder, batch_ids)
        df = (
            self.spark.read.schema(schema)
            .option("basePath", self.path)
            .parquet(*batch_paths)
        )
        return df.select(empty_df.columns)

    def _folder(self, batch_id: int) -> str:
        return join_path(self.path, f"{_BATCH_COLUMN}={batch_id}")

    def _has(self, batch_id: int) -> bool:
        return is_complete(self.spark, self._folder(batch_id))

    def _is_ahead_of(self, batch_id: int) -> bool:
        if self._has(batch_id - 1):
            return self._has(batch_id + 1)
        return any(committed_id > batch_id for committed_id in self.batches())


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table that keeps the latest row per key, by ``recency`` and then batch ID.

    Each batch writes only the changed keys, so its cost is independent of table size. Every
    ``snapshot_every``-th batch writes a full snapshot instead, limiting how many batches a read
    must merge. Partitions older than the latest snapshot are never read again and can be deleted.
    """

    log: AppendTable
    key: Sequence[str]
    recency: Sequence[str] = ()
    snapshot_every: int = 32

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Upsert a micro-batch. Keys must be unique within the batch unless ``recency`` is set."""
        if self._is_snapshot(batch_id) and (
            prior_ids := self.log.batches(before=batch_id)
        ):
            updates_df = df.withColumn(_BATCH_COLUMN, F.lit(batch_id))
            df = self._merge(
                self.log.read_batches(self._live(prior_ids)).unionByName(updates_df)
            )
        elif self.recency:
            df = latest_per_key(df, self.key, self.recency)
        self.log.write(df, batch_id)

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        active_batch_ids = self._live(self.log.batches())
        df = self.log.read_batches(active_batch_ids)
        return self._merge(df) if len(active_batch_ids) > 1 else df.drop(_BATCH_COLUMN)

    def _is_snapshot(self, batch_id: int) -> bool:
        return batch_id % self.snapshot_every == 0

    def _live(self, batch_ids: Sequence[int]) -> list[int]:
        latest_snapshot_id = max(filter(self._is_snapshot, batch_ids), default=0)
        return [batch_id for batch_id in batch_ids if batch_id >= latest_snapshot_id]

    def _merge(self, df: DataFrame) -> DataFrame:
        return latest_per_key(df, self.key, [*self.recency, _BATCH_COLUMN]).drop(
            _BATCH_COLUMN
        )
