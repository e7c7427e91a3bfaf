"""Parquet tables with exactly-once writes of named batches.

Each write goes to a new directory, ``step=N/batch=NAME``, and is committed only once Spark writes
its ``_SUCCESS`` marker. Replayed batches are skipped, partial writes are ignored and redone on
retry, and nothing is ever overwritten. Each table supports only one writer at a time.

To limit small files, every sixteen batches are compacted into a commit named ``@1``, sixteen of
those into ``@2``, and so on. Readers use a compacted commit in place of the commits it supersedes.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, lit, row_number
from pyspark.sql.types import BooleanType, StructField, StructType

from repeatscan.storage.files import exists, find, create_empty_df

_STEPS_PER_MERGE = 16


class TableCommit(NamedTuple):
    """A single write to a table."""

    number: int
    batch: str

    @property
    def level(self) -> int:
        """The compaction level: 0 for a batch, 1 for compacted batches, and so on."""
        return int(self.batch[1:]) if self.batch.startswith("@") else 0


class CommitLog:
    """A table's commit history, stored as sequentially numbered directories."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = folder
        self._known: list[TableCommit] = []

    def finished(self) -> list[TableCommit]:
        """Return completed commits. After the first listing, only newer directories are checked."""
        # Copy the cache because a running stream and a reader may call this concurrently.
        commits = list(self._known)
        for number in self._numbers_after(commits) if commits else ["*"]:
            markers = find(self._spark, self._folder, f"step={number}/batch=*/_SUCCESS")
            matches = (
                re.fullmatch(r"step=(\d+)/batch=(.+)/_SUCCESS", marker)
                for marker in markers
            )
            commits += sorted(TableCommit(int(match[1]), match[2]) for match in matches)
        self._known = commits
        return commits

    def live(self) -> list[TableCommit]:
        """Return the completed commits that have not been superseded by compaction."""
        live_commits: list[TableCommit] = []
        for commit in self.finished():
            while live_commits and live_commits[-1].level < commit.level:
                live_commits.pop()
            live_commits.append(commit)
        return live_commits

    def superseded_folders(self) -> list[str]:
        """Return the directories superseded by compaction.

        Their data files may be expired, but their ``_SUCCESS`` markers must be kept.
        """
        commits = self.finished()
        live_commits = set(self.live())
        return [self.path(commit) for commit in commits if commit not in live_commits]

    def path(self, commit: TableCommit) -> str:
        """Return the directory of a commit."""
        return f"{self._folder}/step={commit.number}/batch={commit.batch}"

    def next_path(self, batch_id: str) -> str:
        """Return the next unused commit directory, skipping any incomplete writes."""
        return self.path(
            TableCommit(self._numbers_after(self.finished()).stop, batch_id)
        )

    def write(self, batch_id: str, rows: DataFrame) -> None:
        """Write the rows as the next commit."""
        writer = rows.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        )
        writer.parquet(self.next_path(batch_id))

    def _numbers_after(self, steps: list[TableCommit]) -> range:
        start = stop = steps[-1].number + 1 if steps else 1
        while exists(self._spark, f"{self._folder}/step={stop}"):
            stop += 1
        return range(start, stop)


class BatchTable:
    """An append-only table written in atomic batches.

    Args:
        cluster_by: Columns to sort each file by, so that filters on them can skip row groups.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType,
        cluster_by: Sequence[str],
    ) -> None:
        self._spark = spark
        self._folder = folder
        self._schema = schema
        self._cluster_by = list(cluster_by)
        self._steps = CommitLog(spark, folder)

    def batches(self) -> list[str]:
        """Return the ids of all committed batches, in commit order."""
        return [commit.batch for commit in self._steps.finished() if commit.level == 0]

    def has(self, batch_id: str) -> bool:
        """Return whether the batch has been committed."""
        return batch_id in self.batches()

    def append(self, batch_id: str, rows: DataFrame) -> None:
        """Append the rows, unless a batch with this id has already been committed."""
        if not re.fullmatch(r"[\w.-]+", batch_id, re.ASCII):
            raise ValueError(
                f"a batch name takes letters, digits and '_.-' only, not {batch_id!r}"
            )
        if not self.has(batch_id):
            self._write(batch_id, rows)
            self._merge_small_steps()

    def read_batch(self, batch_id: str) -> DataFrame:
        """Read the rows written by one batch."""
        commits = [
            commit for commit in self._steps.finished() if commit.batch == batch_id
        ]
        return self._scan(commits).drop("step")

    def read(self) -> DataFrame:
        """Read all committed rows."""
        return self._combine(self._steps.live())

    def _combine(self, steps: list[TableCommit]) -> DataFrame:
        return self._scan(steps).drop("step")

    def _merge_small_steps(self) -> None:
        live_commits = self._steps.live()
        level = live_commits[-1].level
        level_commits = [commit for commit in live_commits if commit.level == level]
        if len(level_commits) >= _STEPS_PER_MERGE:
            self._write(
                f"@{level + 1}",
                self._combine(level_commits).repartitionByRange(*self._cluster_by),
            )
            self._merge_small_steps()

    def _scan(self, steps: list[TableCommit]) -> DataFrame:
        if not steps:
            return create_empty_df(self._spark, self._schema).withColumn("step", lit(0))
        reader = self._spark.read.schema(self._schema).option("basePath", self._folder)
        return reader.parquet(*map(self._steps.path, steps)).select(
            *self._schema.names, "step"
        )

    def _write(self, batch_id: str, rows: DataFrame) -> None:
        clustered_df = rows.select(*self._schema.names).sortWithinPartitions(
            *self._cluster_by
        )
        self._steps.write(batch_id, clustered_df)


class KeyedTable(BatchTable):
    """A merge-on-read table with one row per key, updated by batches of upserts and deletes.

    Each batch stores only its changes, so its write cost is independent of table size. Reads
    return the latest row for each key.

    Args:
        version: The column whose highest value identifies the latest row. Defaults to commit order.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType,
        key: Sequence[str],
        version: str = "step",
    ) -> None:
        storage_schema = StructType([*schema, StructField("is_deleted", BooleanType())])
        super().__init__(spark, folder, storage_schema, cluster_by=key)
        self._newest_first = Window.partitionBy(*key).orderBy(desc(version))

    def upsert(
        self, batch_id: str, rows: DataFrame, delete_where: Column | None = None
    ) -> None:
        """Upsert one row per key, writing tombstones for rows that match ``delete_where``."""
        is_deleted = (
            lit(False) if delete_where is None else delete_where.eqNullSafe(True)
        )
        self.append(batch_id, rows.withColumn("is_deleted", is_deleted))

    def read(self) -> DataFrame:
        """Read the current rows. Filters and semi joins on key columns are pushed down."""
        return super().read().filter(~col("is_deleted")).drop("is_deleted")

    def _combine(self, steps: list[TableCommit]) -> DataFrame:
        df = self._scan(steps)
        if len(steps) > 1:
            # Repartition first, or Spark sorts each scan task's input to drop older rows before
            # the shuffle. Keys are unique within a commit, so that would drop almost nothing.
            df = df.repartition(*self._cluster_by)
            df = df.withColumn("age", row_number().over(self._newest_first)).filter(
                "age = 1"
            )
        return df.drop("step", "age")
