"""Keyed result tables stored as Parquet commits.

A keyed table (last write per key wins) lives in a folder of commits. The first
commit holds the whole table; each merge adds one with only the rows it
changed, so its cost follows the batch and not the table. Reading takes the
newest row per key. ``compact`` folds all commits into a new whole table, and
readers then start from that one.

Spark's file commit protocol writes ``_SUCCESS`` only after every task's output
is in place, and readers only see commits carrying it, so a merge is one atomic
step. Commits are numbered after the newest one and never deleted or replaced,
so readers keep what they scan and writers can't undo each other's rows.

A merge may name its writer and batch. If that batch is already committed, the
merge does nothing, which makes a stream's replays harmless.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

WHOLE, CHANGES = "table", "changes"
MergeFn = Callable[[DataFrame, DataFrame], DataFrame]


class Commit(NamedTuple):
    """A committed folder: its number, kind, and the writer's batch it came from."""

    number: int
    kind: str
    source: str
    folder: str


class KeyedTable:
    """A keyed table at ``path`` with key columns ``keys``."""

    def __init__(self, spark: SparkSession, path: str, keys: tuple[str, ...] | list[str]):
        self.spark = spark
        self.path = path.rstrip("/")
        self.keys = tuple(keys)

    def _found(self) -> list[Commit]:
        """All commits, complete or not, oldest first; a whole table comes after changes of its number."""
        root = self._jvm_path(self.path)
        fs = self._files(root)
        names = [status.getPath().getName() for status in fs.listStatus(root)] if fs.exists(root) else []
        parts = [(name, *name.split("-")) for name in names if name.split("-")[0].isdigit()]
        return sorted(Commit(int(number), kind, source, f"{self.path}/{name}") for name, number, kind, source, _ in parts)

    def _jvm_path(self, *parts: str):
        return self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(*parts)

    def _files(self, path):
        return path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def _is_complete(self, commit: Commit) -> bool:
        done = self._jvm_path(commit.folder, "_SUCCESS")
        return self._files(done).exists(done)

    def commits(self) -> list[Commit]:
        """Commits whose write has completed, oldest first."""
        return [commit for commit in self._found() if self._is_complete(commit)]

    def live_commits(self) -> list[Commit]:
        """The commits that a read needs: the newest whole table and all changes after it."""
        live = []
        for commit in reversed(self._found()):
            if self._is_complete(commit):
                live.insert(0, commit)
                if commit.kind == WHOLE:
                    return live
        raise FileNotFoundError(f"keyed table {self.path} has no whole table")

    def exists(self) -> bool:
        return bool(self.commits())

    def read(self) -> DataFrame:
        """The table as of the newest commit."""
        return self._newest(self.live_commits())

    def _newest(self, commits: list[Commit]) -> DataFrame:
        whole = self.spark.read.parquet(commits[0].folder)
        if len(commits) == 1:
            return whole
        parts = [
            self.spark.read.schema(whole.schema).parquet(commit.folder).withColumn("_commit", F.lit(place))
            for place, commit in enumerate(commits)
        ]
        rows = parts[0]
        for part in parts[1:]:
            rows = rows.unionByName(part)
        # The keys stay columns of their own, so that a filter or semi join on them reaches the scans.
        rest = [column for column in whole.columns if column not in self.keys]
        newest = rows.groupBy(*self.keys).agg(F.max_by(F.struct(F.lit(0).alias("_"), *rest), "_commit").alias("_row"))
        return newest.select(*(column if column in self.keys else f"_row.{column}" for column in whole.columns))

    def _write(self, rows: DataFrame, kind: str, source: str = "", number: int | None = None) -> int:
        if number is None:
            number = max((commit.number for commit in self._found()), default=-1) + 1
        # A name of its own keeps this commit apart from failed attempts and from other writers.
        rows.write.parquet(f"{self.path}/{number:012d}-{kind}-{source}-{uuid.uuid4().hex[:8]}")
        return number

    def create(self, rows: DataFrame) -> KeyedTable:
        """Commit ``rows`` as the whole table."""
        self._write(rows, WHOLE)
        return self

    def create_empty(self, schema: T.StructType | str) -> KeyedTable:
        return self.create(self.spark.createDataFrame([], schema))

    def compact(self) -> int:
        """Commit the current rows as a new whole table, so that reads no longer merge.

        It takes the number of the newest commit in it, so changes committed
        meanwhile stay above it.
        """
        live = self.live_commits()
        return self._write(self._newest(live), WHOLE, number=live[-1].number)

    def merge(self, batch: DataFrame, merge: MergeFn, writer: str | None = None, batch_id: int = 0) -> int:
        """Commit what ``merge(current, batch)`` gives for the keys of ``batch``.

        ``merge`` sees only the stored rows that share a key with the batch.
        With a ``writer``, a ``batch_id`` already committed is skipped. Returns
        the commit's number.
        """
        source = f"{writer.replace('-', '')}.{batch_id}" if writer else ""
        done = [commit.number for commit in self._found() if source and commit.source == source and self._is_complete(commit)]
        if done:
            return done[0]
        current = self.read()
        touched = current.join(batch.select(*self.keys), list(self.keys), "left_semi")
        changed = merge(touched, batch).select(*(F.col(f.name).cast(f.dataType) for f in current.schema))
        return self._write(changed, CHANGES, source)
