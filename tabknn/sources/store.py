"""Parquet tables with atomic, idempotent writes, so an interrupted job can resume without losing or duplicating rows.

Every write goes to a new subfolder, which becomes visible only once its commit marker exists. Nothing is overwritten,
so readers always see a consistent table, and an interrupted write leaves only an ignored folder. Every eighth load
compacts the previous seven, every 64th the previous 63, and so on, which keeps the folder count low. A table supports
one writer at a time.
"""

from __future__ import annotations

import math
import re
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import cache
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tabknn.functions.sqltext import quote
from tabknn.operators.joins import LookupTable
from tabknn.runtime import Limits, create_local_dataframe
from tabknn.sources import files

COMMIT_MARKER = "_COMMITTED"
# Commit kinds: a full snapshot, appended rows, or a delta to merge on read.
WHOLE, MORE, CHANGES = "whole", "more", "changes"

_COMMIT_FOLDER_PATTERN = re.compile(
    rf"(\d{{10}})\.({WHOLE}|{MORE}|{CHANGES})(?:-since-(\d+))?\.([\w-]+)\.[0-9a-f]+"
)
_FANOUT = 8


class Commit(NamedTuple):
    """A commit folder, which supersedes the commits numbered from ``since`` up to its own ``number``."""

    number: int
    since: int
    kind: str
    load: str
    folder: str


class CommitLog:
    """The committed subfolders of a table path. Commit markers are checked lazily, only when a lookup needs them."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark, self._path = spark, path
        self._listed = [
            self._parsed(name)
            for name in files.children(spark, path)
            if _COMMIT_FOLDER_PATTERN.fullmatch(name)
        ]
        self._is_complete = cache(
            lambda commit: files.exists(spark, f"{commit.folder}/{COMMIT_MARKER}")
        )
        self._own: list[Commit] = []

    @property
    def history(self) -> list[Commit]:
        """All completed commits, in write order."""
        return list(filter(self._is_complete, self._listed))

    @property
    def current(self) -> list[Commit]:
        """The active commits, which no later commit supersedes."""
        return self._as_of(math.inf)

    def has(self, load: str) -> bool:
        """Return whether a completed commit exists for this load name."""
        return any(
            commit.load == load and self._is_complete(commit) for commit in self._listed
        )

    def due_for_compaction(self) -> list[Commit]:
        """Return the most recent active commits that the next commit should compact, excluding full snapshots."""
        current, span = self.current, 1
        next_number = current[-1].number + 1 if current else 0
        while (next_number + 1) % (span * _FANOUT) == 0:
            span *= _FANOUT
        return [
            commit
            for commit in current
            if commit.number > next_number - span and commit.kind != WHOLE
        ]

    @contextmanager
    def writing(
        self, kind: str, load: str, superseded: Sequence[Commit] = ()
    ) -> Iterator[str]:
        """Yield a new folder path and commit it if the block exits without an error."""
        number = max((commit.number + 1 for commit in self.current), default=0)
        since_suffix = f"-since-{superseded[0].since}" if superseded else ""
        name = f"{number:010d}.{kind}{since_suffix}.{load}.{uuid.uuid4().hex[:12]}"
        if not _COMMIT_FOLDER_PATTERN.fullmatch(name):
            raise ValueError(
                f"a load's name may hold only letters, digits, hyphens and underscores, not {load!r}"
            )
        commit = self._parsed(name)
        yield commit.folder
        files.touch(self._spark, f"{commit.folder}/{COMMIT_MARKER}")
        self._listed.append(commit)
        self._own.append(commit)

    def trim(self, n_versions: int) -> None:
        """Delete the commits written by this instance that none of its latest ``n_versions`` versions references."""
        retained = {
            commit
            for version in self._own[-max(n_versions, 1) :]
            for commit in self._as_of(version.number)
        }
        for commit in [commit for commit in self._own if commit not in retained]:
            files.remove(self._spark, commit.folder)
            self._own.remove(commit)
            self._listed.remove(commit)

    def _as_of(self, max_number: float) -> list[Commit]:
        active = []
        for commit in reversed(self._listed):
            if commit.number <= max_number and self._is_complete(commit):
                active.insert(0, commit)
                max_number = commit.since - 1
        return active

    def _parsed(self, name: str) -> Commit:
        number, kind, since, load = _COMMIT_FOLDER_PATTERN.fullmatch(name).groups()
        return Commit(
            int(number),
            0 if kind == WHOLE else int(since or number),
            kind,
            load,
            f"{self._path}/{name}",
        )


class StoredTable:
    """A table with idempotent appends: each load is named, and an already committed load is skipped.

    With ``trims`` enabled, commits written by this instance are deleted once they exceed the ``kept_versions`` limit,
    and their load names are no longer tracked. This is safe for a stream, which only ever retries its latest batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | StructType,
        trims: bool = False,
    ) -> None:
        self._spark, self._trims = spark, trims
        self._schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._commits = CommitLog(spark, path)

    @property
    def is_new(self) -> bool:
        """Whether the table has no commits yet."""
        return not self._commits.current

    def has(self, load: str) -> bool:
        """Return whether a load with this name has been committed."""
        return self._commits.has(load)

    def read(self) -> DataFrame:
        """Read the current version of the table."""
        return self._read(self._commits.current)

    def add(self, load: str, rows: DataFrame) -> None:
        """Write a load, unless it has already been committed."""
        if not self.has(load):
            self._write(MORE, load, rows, self._commits.due_for_compaction())

    def replace(self, load: str, rows: DataFrame) -> None:
        """Replace the table's contents with ``rows``, unless this load is already the current snapshot."""
        if [(commit.kind, commit.load) for commit in self._commits.current] != [
            (WHOLE, load)
        ]:
            self._write(WHOLE, load, rows)

    def _read(self, commits: Sequence[Commit]) -> DataFrame:
        if not commits:
            return create_local_dataframe(self._spark, [], self._schema)
        return self._spark.read.schema(self._schema).parquet(
            *(commit.folder for commit in commits)
        )

    def _write(
        self, kind: str, load: str, rows: DataFrame, superseded: Sequence[Commit] = ()
    ) -> None:
        """Write ``rows`` and the rows of the ``superseded`` commits as one new commit that replaces them."""
        rows = (
            self._read(superseded).union(self._conformed(rows))
            if superseded
            else self._conformed(rows)
        )
        with self._commits.writing(kind, load, superseded) as folder:
            self._conformed(self._arranged(rows)).write.parquet(folder)
        if self._trims:
            self._commits.trim(Limits.of(self._spark).kept_versions)

    def _arranged(self, rows: DataFrame) -> DataFrame:
        return rows

    def _conformed(self, rows: DataFrame) -> DataFrame:
        return rows.selectExpr(*map(quote, self._schema.names))


class UpsertTable(StoredTable):
    """A table that upserts named loads on non-null ``keys``.

    ``merge_fn`` reduces each key's rows to those to retain, and must give the same result applied once or
    incrementally. A small table is rewritten on every load. A large one writes only deltas, which are merged on read
    until their total size reaches that of the snapshot. This bounds write amplification, however small the loads are.
    Files are sorted by the first key to enable data skipping.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | StructType,
        keys: Sequence[str],
        merge_fn: Callable[[DataFrame], DataFrame],
        trims: bool = False,
    ) -> None:
        super().__init__(spark, path, schema, trims)
        self._keys, self._combine = keys, merge_fn

    def read(self) -> DataFrame:
        snapshot = self._commits.current[:1]
        deltas = self._commits.current[1:]
        snapshot_df = self._read(snapshot)
        if not deltas:
            return snapshot_df
        changed_keys = LookupTable(
            self._read(deltas).select(*self._keys).distinct(), self._keys
        )
        if not changed_keys.fits_broadcast:
            return self._conformed(self._combine(self.read_unmerged()))
        merged_df = self._combine(
            changed_keys.join(snapshot_df, "left_semi").union(self._read(deltas))
        )
        return changed_keys.join(snapshot_df, "left_anti").union(
            self._conformed(merged_df)
        )

    def read_unmerged(self) -> DataFrame:
        """Read the union of the snapshot and its deltas, for callers that apply their own merge logic."""
        return super().read()

    def add(self, load: str, rows: DataFrame) -> None:
        if self.has(load):
            return
        snapshot_bytes, *delta_bytes = [
            files.size(self._spark, commit.folder) for commit in self._commits.current
        ] or [0]
        if snapshot_bytes <= max(
            sum(delta_bytes), Limits.of(self._spark).rewrite_bytes
        ):
            self._write(WHOLE, load, rows, self._commits.current)
        else:
            self._write(CHANGES, load, rows, self._commits.due_for_compaction())

    def _arranged(self, rows: DataFrame) -> DataFrame:
        return self._combine(rows).sortWithinPartitions(self._keys[0])


def write_stored(rows: DataFrame, path: str, load: str | None = None) -> DataFrame:
    """Replace the table at ``path`` with ``rows`` and read it back. See ``StoredTable.replace`` for ``load``."""
    table = StoredTable(rows.sparkSession, path, rows.schema)
    table.replace(load or uuid.uuid4().hex, rows)
    return table.read()


def read_stored_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the committed table at ``path``, which must have no unmerged deltas."""
    commits = CommitLog(spark, path).current
    if not commits:
        raise FileNotFoundError(f"no completely written table at {path}")
    if commits[-1].kind == CHANGES:
        raise ValueError(
            f"the table at {path} has changes to merge in; read it through the job that keeps it"
        )
    return spark.read.parquet(*(commit.folder for commit in commits))
