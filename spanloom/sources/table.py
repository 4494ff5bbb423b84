"""File-based tables with atomic, idempotent writes.

A plain append exposes partial output if the job fails, and duplicates it on retry. Here Spark writes to a
staging directory, which is atomically renamed to ``commit=<number>.<kind>.<write id>``. A write whose id is
already committed is skipped, which gives ``foreachBatch`` exactly-once output to any number of tables.

A rewrite is a new commit that hides superseded rows from new readers, so running queries keep their files until
``delete_superseded`` is called. Like a streaming checkpoint, this requires a file system with atomic rename.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta, timezone
from itertools import groupby

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spanloom.sources.dataset import Pace
from spanloom.sources.folder import Folder

COMMIT_COLUMN = "commit"

# Default retention period for files superseded by a rewrite.
SUPERSEDED_RETENTION = timedelta(hours=1)

_APPEND, _REWRITE = "append", "rewrite"
_REPLACES_FILE = "_replaces.json"

# A gap in the numbering within this many commits of the latest may be an in-flight write.
_RECENT_COMMITS = 100

_written_by_this_process: set[str] = set()


@dataclass(frozen=True)
class Commit:
    """A completed write. ``tag`` is free-form metadata that a table can use for data skipping."""

    number: int
    kind: str
    write_id: str
    tag: str = ""

    @classmethod
    def parse(cls, folder_name: str) -> Commit:
        """Parse a commit from its directory name."""
        number, *rest = folder_name.removeprefix(f"{COMMIT_COLUMN}=").split(".")
        return cls(int(number), *rest)

    @property
    def name(self) -> str:
        """The ``commit`` column value for this commit's rows. Names sort in commit order."""
        return f"{self.number:010d}.{self.kind}.{self.write_id}.{self.tag}".rstrip(".")


@dataclass(frozen=True)
class Snapshot:
    """A table's active commits at a point in time, with predicates matching their superseded partitions."""

    commits: Sequence[Commit]
    hidden: Sequence[Column] = ()

    def hides(self) -> Column:
        """Return a predicate matching rows in these commits that a rewrite has superseded."""
        return _any_of(self.hidden)


def fingerprint(rows: DataFrame, *keys: Column | str) -> tuple[str, int]:
    """Return an order-independent hash and the row count for a set of distinct rows.

    Using the hash as a write id makes reruns on the same rows idempotent.
    """
    digest, count = rows.agg(F.bit_xor(F.xxhash64(*keys)), F.count("*")).first()
    return f"{(digest or 0) % 2**64:016x}", count


class Table:
    """A directory of commits that share a schema. Concurrent appends are safe; rewrites require a single writer.

    ``compression`` overrides the session's codec for new files. Existing files are readable regardless of codec.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: Sequence[str] = (),
        file_format: str = "parquet",
        compression: str | None = None,
    ):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.schema = schema
        self.partition_by = list(partition_by)
        self.file_format = file_format
        self._options = {"compression": compression} if compression else {}
        self._types = {
            field.name: field.dataType.simpleString()
            for field in StructType.fromDDL(schema)
        }
        self._known: list[Commit] = []

    @property
    def columns(self) -> list[str]:
        """The column names, in schema order."""
        return list(self._types)

    def history(self) -> list[Commit]:
        """Return all commits, oldest first. The listing is cached until another writer claims a commit number."""
        ranges = _contiguous_ranges(
            [-1, *(commit.number for commit in self._known[-_RECENT_COMMITS:])][
                -_RECENT_COMMITS:
            ]
        )
        if not self._known or len(ranges) > 1 or self._claim(ranges[0][1] + 1).exists():
            self._known = [
                Commit.parse(name)
                for name in self.folder.names()
                if name.startswith(f"{COMMIT_COLUMN}=")
            ]
        return list(self._known)

    def find(self, write_id: str | None) -> Commit | None:
        """Return the commit for ``write_id``, or None if it has not been committed."""
        return next(
            (
                commit
                for commit in reversed(self.history())
                if commit.write_id == write_id
            ),
            None,
        )

    def snapshot(self, history: Sequence[Commit] | None = None) -> Snapshot:
        """Return the current snapshot, or the snapshot as of the given commit history."""
        active_commits, superseded_predicates, replaced_ranges = [], [], []
        for commit in reversed(self.history() if history is None else history):
            if any(first <= commit.number <= last for first, last in replaced_ranges):
                continue
            active_commits.append(commit)
            if commit.kind == _REWRITE:
                ranges, where = json.loads(
                    self.folder_of(commit).read_text(_REPLACES_FILE)
                )
                if where is None:
                    replaced_ranges += ranges
                else:
                    superseded_predicates.append(_is_in_ranges(ranges) & F.expr(where))
        return Snapshot(active_commits[::-1], superseded_predicates)

    def read(self, snapshot: Snapshot | None = None) -> DataFrame:
        """Read the table at the given snapshot, defaulting to the current one."""
        return self.scan(snapshot or self.snapshot()).drop(COMMIT_COLUMN)

    def scan(self, snapshot: Snapshot) -> DataFrame:
        """Read the snapshot, including the ``commit`` column. Partition pruning skips superseded files."""
        schema = f"{self.schema}, {COMMIT_COLUMN} string"
        if not snapshot.commits:
            return self.spark.createDataFrame([], schema).limit(0)
        reader = (
            self.spark.read.format(self.file_format)
            .schema(schema)
            .option("basePath", self.folder.path)
        )
        df = reader.load([self._path_of(commit) for commit in snapshot.commits])
        return df.filter(~snapshot.hides()).select(*self.columns, COMMIT_COLUMN)

    def stream(self, first_commits: int, batch_limit: Pace = Pace()) -> DataFrame:
        """Stream an initial snapshot of the first ``first_commits`` commits, then all later appends.

        Later rewrites are skipped because they would duplicate rows. Pass the same ``first_commits`` on restart.
        """
        history = self.history()[:first_commits]
        snapshot = self.snapshot(history)
        data_fields = [
            f"`{name}` {dtype}"
            for name, dtype in self._types.items()
            if name not in self.partition_by
        ]
        schema = ", ".join([*data_fields, self._folder_schema()])
        df = self.spark.readStream.load(
            self.folder.path, self.file_format, schema, **batch_limit.options()
        )
        is_new_append = ~_is_in_commits(history) & F.col(COMMIT_COLUMN).rlike(
            rf"^\d+\.{_APPEND}\."
        )
        return df.filter(
            is_new_append | (_is_in_commits(snapshot.commits) & ~snapshot.hides())
        ).select(*self.columns)

    def append(
        self,
        rows: DataFrame,
        write_id: str | None = None,
        options: Mapping[str, object] | None = None,
        tag: str = "",
    ) -> Commit:
        """Append the rows, unless ``write_id`` is already committed."""
        return self.find(write_id) or self.commit(
            self.stage(rows, options), write_id, tag
        )

    def replace(
        self,
        snapshot: Snapshot,
        rows: DataFrame,
        where: str | None = None,
        write_id: str | None = None,
        options: Mapping[str, object] | None = None,
    ) -> Commit:
        """Atomically replace the snapshot's rows with ``rows``, preserving any later appends.

        ``where`` is a SQL predicate on partition columns that limits the overwrite to matching partitions.
        """
        if not snapshot.commits or self.find(write_id):
            return self.append(rows, write_id, options)
        history = self.history()
        superseded_commits = set(history) - set(self.snapshot(history).commits)
        staging_dir = self.stage(rows, options)
        replaced_ranges = _contiguous_ranges(
            commit.number for commit in superseded_commits.union(snapshot.commits)
        )
        staging_dir.write_text(_REPLACES_FILE, json.dumps([replaced_ranges, where]))
        return self.commit(staging_dir, write_id, kind=_REWRITE)

    def stage(
        self, rows: DataFrame, options: Mapping[str, object] | None = None
    ) -> Folder:
        """Write the rows to a staging directory, invisible to readers until ``commit`` is called."""
        staging_dir = self.folder / f"_staging/{uuid.uuid4().hex}"
        typed_df = rows.selectExpr(
            *(
                f"CAST(`{name}` AS {dtype}) AS `{name}`"
                for name, dtype in self._types.items()
            )
        )
        writer = typed_df.write.format(self.file_format).options(
            **{**self._options, **(options or {})}
        )
        writer.save(staging_dir.path, partitionBy=self.partition_by or None)
        return staging_dir

    def read_staged(self, staging_dir: Folder) -> DataFrame:
        """Read uncommitted rows from a staging directory."""
        return (
            self.spark.read.format(self.file_format)
            .schema(self.schema)
            .load(staging_dir.path)
        )

    def commit(
        self,
        staging_dir: Folder,
        write_id: str | None,
        tag: str = "",
        kind: str = _APPEND,
    ) -> Commit:
        """Commit a staged write, making its rows visible to readers."""
        write_id = write_id or uuid.uuid4().hex
        if not re.fullmatch(r"[A-Za-z0-9_-]+", write_id):
            raise ValueError(
                f"a write id may hold only letters, digits, '_' and '-': {write_id!r}"
            )
        history = self.history()
        number = history[-1].number + 1 if history else 0
        while not self._claim(number).create_file():
            number += 1
        commit = Commit(number, kind, write_id, tag)
        staging_dir.rename(self.folder_of(commit))
        self._known = [*history, commit]
        _written_by_this_process.add(self._path_of(commit))
        return commit

    def superseded_files(
        self, retention: timedelta = SUPERSEDED_RETENTION
    ) -> DataFrame:
        """Return the ``path`` and ``commit`` of each data file superseded more than ``retention`` ago."""
        old_commits = self._older_than(retention)
        return self._files_hidden(old_commits, self.snapshot(old_commits))

    def delete_superseded(self, retention: timedelta = SUPERSEDED_RETENTION) -> None:
        """Delete the ``superseded_files`` written by this process. The caller is responsible for any others."""
        old_commits = self._older_than(retention)
        owned_commits = {
            commit
            for commit in old_commits
            if self._path_of(commit) in _written_by_this_process
        }
        if not owned_commits or not any(
            commit.kind == _REWRITE for commit in old_commits
        ):
            return
        snapshot = self.snapshot(old_commits)
        for file in self._files_hidden(owned_commits, snapshot).toLocalIterator():
            Folder(self.spark, file.path).remove_file()
        _written_by_this_process.difference_update(
            map(self._path_of, owned_commits.difference(snapshot.commits))
        )

    def folder_of(self, commit: Commit) -> Folder:
        """Return the directory containing a commit's files."""
        return Folder(self.spark, self._path_of(commit))

    def _path_of(self, commit: Commit) -> str:
        return f"{self.folder.path}/{COMMIT_COLUMN}={commit.name}"

    def _older_than(self, age: timedelta) -> list[Commit]:
        history = self.history()
        cutoff = datetime.now(timezone.utc) - age
        while history and self.folder_of(history[-1]).modified() > cutoff:
            history.pop()
        return history

    def _files_hidden(self, commits: Iterable[Commit], snapshot: Snapshot) -> DataFrame:
        """List superseded files with Spark, filtering on partition values without reading file contents."""
        paths = [
            self._path_of(commit)
            for commit in set(commits)
            - set(() if snapshot.hidden else snapshot.commits)
        ]
        if not paths:
            return self.spark.createDataFrame(
                [], f"path string, {COMMIT_COLUMN} string"
            ).limit(0)
        schema = f"path string, modificationTime timestamp, length bigint, content binary, {self._folder_schema()}"
        files = self.spark.read.load(
            paths, "binaryFile", schema, basePath=self.folder.path
        )
        return files.filter(
            ~_is_in_commits(snapshot.commits) | snapshot.hides()
        ).select("path", COMMIT_COLUMN)

    def _claim(self, number: int) -> Folder:
        """Return the path of the empty marker file that a writer creates to claim a commit number."""
        return self.folder / f"_numbers/{number}"

    def _folder_schema(self) -> str:
        return ", ".join(
            [
                f"{COMMIT_COLUMN} string",
                *(f"`{name}` {self._types[name]}" for name in self.partition_by),
            ]
        )


def _contiguous_ranges(numbers: Iterable[int]) -> list[tuple[int, int]]:
    """Group consecutive numbers into inclusive ``(first, last)`` ranges."""
    groups = (
        list(group)
        for _, group in groupby(
            enumerate(sorted(numbers)), lambda pair: pair[1] - pair[0]
        )
    )
    return [(group[0][1], group[-1][1]) for group in groups]


def _any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR. The result is never null, and the expression tree stays flat."""
    return F.array_max(F.array(F.lit(False), *conditions))


def _is_in_ranges(ranges: Iterable[Sequence[int]]) -> Column:
    commit_number = F.substring_index(COMMIT_COLUMN, ".", 1).cast("bigint")
    return _any_of(commit_number.between(*bounds) for bounds in ranges)


def _is_in_commits(commits: Iterable[Commit]) -> Column:
    return _is_in_ranges(_contiguous_ranges(commit.number for commit in commits))
