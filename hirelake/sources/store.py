"""Parquet tables with atomic, idempotent writes.

Every write goes to a new subfolder and is committed only once its schema file is written next to the data.
Partial writes are therefore never visible, and files never disappear during a read. A write's label is its
idempotency key: a write with an already committed label is skipped, so replaying a batch is safe. Nothing is ever
deleted: ``superseded`` lists the folders a retention job may remove. A table supports one writer at a time.
"""

import json
import logging
from collections.abc import Sequence
from dataclasses import dataclass
from urllib.parse import quote, unquote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc_nulls_last, lit, struct, when
from pyspark.sql.types import StructType

from hirelake.operators.joins import lookup_join, prefilter_by_keys
from hirelake.operators.ranking import first_per_key
from hirelake.sources.files import Folder
from hirelake.sources.lease import check_lease

logger = logging.getLogger(__name__)

SCHEMA_FILE = "_schema.json"

# Tombstone column: marks the rows of a merge that delete their key.
IS_DELETED = "_is_deleted"

_FULL, _PART = "full", "part"
_VERSION = "_version"

# Write folders are named <commit number>-<kind>-<random id>-<label>.
_WRITE_FOLDERS = f"[0-9]*-{{{_FULL},{_PART}}}-*"


@dataclass(frozen=True)
class Commit:
    """A completed write. A full commit supersedes all earlier commits."""

    number: int
    is_full: bool
    label: str
    path: str


class Table:
    """A table that supports appends and full overwrites."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._folder = Folder(spark, path)

    def commits(self) -> list[Commit]:
        commits = []
        for schema_file in self._folder.find(f"{_WRITE_FOLDERS}/{SCHEMA_FILE}"):
            name = schema_file.split("/")[0]
            number, kind, _attempt, label = name.split("-", 3)
            commits.append(
                Commit(
                    int(number),
                    kind == _FULL,
                    unquote(label),
                    f"{self._folder.path}/{name}",
                )
            )
        return commits

    def exists(self) -> bool:
        return bool(self.commits())

    def schema(self) -> StructType | None:
        """Return the latest commit's schema. Older rows are read with it, with nulls for missing columns."""
        commits = self.commits()
        return self._schema_of(commits[-1]) if commits else None

    def read(self) -> DataFrame:
        return self.read_commits(self._current())

    def read_commits(self, commits: Sequence[Commit]) -> DataFrame:
        """Read the raw rows of the given commits."""
        reader = self.spark.read.schema(self._schema_of(commits[-1]))
        return reader.parquet(*(commit.path for commit in commits))

    def glob(self, commits: Sequence[Commit] = ()) -> str:
        """Return a glob for the given commits, or all current ones, so readers never see uncommitted writes."""
        names = ",".join(
            commit.path.rsplit("/", 1)[1] for commit in commits or self._current()
        )
        return f"{self._folder.path}/{{{names}}}"

    def append(self, df: DataFrame, label: str = "") -> Commit:
        return self._commit(df, df.schema, _PART, label)

    def replace(self, df: DataFrame, label: str = "") -> Commit:
        return self._commit(df, df.schema, _FULL, label)

    def set_schema(self, schema: StructType) -> None:
        """Create an empty table, or add columns to an existing one, without rewriting any data."""
        self._commit(None, schema, _PART, "")

    def superseded(self) -> list[str]:
        """List the folders the current version does not reference, excluding any write that may be in progress."""
        current = self._current()
        names = [
            name
            for name in self._folder.find(_WRITE_FOLDERS)
            if int(name.split("-")[0]) <= current[-1].number
        ]
        return sorted(
            {f"{self._folder.path}/{name}" for name in names}
            - {commit.path for commit in current}
        )

    def _current(self) -> list[Commit]:
        commits = self.commits()
        if not commits:
            raise FileNotFoundError(f"No table has been written at {self._folder.path}")
        return _commits_since_last_full(commits)

    def _commit(
        self, df: DataFrame | None, schema: StructType, kind: str, label: str
    ) -> Commit:
        commits = self.commits()
        if existing_commit := _find_commit_by_label(commits, label):
            return existing_commit
        number = _next_commit_number(commits)
        path = f"{self._folder.path}/{number:010d}-{kind}-{uuid4().hex}-{quote(label, safe='')}"
        if df is not None:
            df.write.parquet(path)
        check_lease(path)
        Folder(self.spark, path).write_text(SCHEMA_FILE, schema.json())
        logger.info("Wrote %s", path)
        return Commit(number, kind == _FULL, label, path)

    def _schema_of(self, commit: Commit) -> StructType:
        return StructType.fromJson(
            json.loads(Folder(self.spark, commit.path).read_text(SCHEMA_FILE))
        )


class KeyedTable(Table):
    """A merge-on-read table with one row per key, where a merge writes only the changed rows.

    Reads apply those deltas to the last full commit. Compaction runs once ``compact_after`` merges have accumulated
    and total a tenth of that commit's rows, so its cost is proportional to theirs. Null is a valid key value.
    """

    compact_after = 24

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str]):
        super().__init__(spark, path)
        self.keys = keys

    def merge(self, changes: DataFrame, label: str = "") -> Commit:
        """Upsert one row per key, or delete the key if the optional ``IS_DELETED`` column is true."""
        commits = self.commits()
        if existing_commit := _find_commit_by_label(commits, label):
            return existing_commit
        current = _commits_since_last_full(commits)
        if len(current) > self.compact_after and 10 * self._count(
            current[1:]
        ) >= self._count(current[:1]):
            commits.append(self.replace(self.read()))
        if IS_DELETED not in changes.columns:
            changes = changes.withColumn(IS_DELETED, lit(False))
        return self.append(
            changes.withColumn(_VERSION, lit(_next_commit_number(commits))), label
        )

    def read(self) -> DataFrame:
        base_commit, *delta_commits = self._current()
        base_df = self._latest(self.read_commits([base_commit]), [base_commit])
        if not delta_commits:
            return base_df
        changes = self.read_commits(delta_commits)
        unchanged = lookup_join(
            base_df, changes.select(*self.keys), self.keys, "left_anti"
        )
        return unchanged.unionByName(self._latest(changes, delta_commits))

    def read_matching(self, keys_df: DataFrame) -> DataFrame:
        """Read the rows that match ``keys_df``, which contains some or all of the key columns."""
        return self._select(self._current(), keys_df)

    def read_versions(self) -> DataFrame:
        """Read the current rows and their earlier versions since the last full commit, without a shuffle."""
        return self.read_commits(self._current()).drop(IS_DELETED, _VERSION)

    def changes(self, commit: Commit, *columns: str) -> DataFrame:
        """Return a merge's change feed: ``columns`` per key ``before`` and ``after``, null if the row is absent."""
        written = self.read_commits([commit])
        row = struct(*columns)
        prior_commits = _commits_since_last_full(
            [other for other in self.commits() if other.number < commit.number]
        )
        before = (
            self._select(prior_commits, written.select(*self.keys))
            if prior_commits
            else written.limit(0)
        )
        after = written.select(*self.keys, when(~col(IS_DELETED), row).alias("after"))
        return lookup_join(
            after, before.select(*self.keys, row.alias("before")), self.keys
        )

    def _select(self, commits: Sequence[Commit], keys_df: DataFrame) -> DataFrame:
        candidates = prefilter_by_keys(
            self.read_commits(commits), keys_df, keys_df.columns
        )
        return self._latest(
            lookup_join(candidates, keys_df, keys_df.columns, "left_semi"), commits
        )

    def _count(self, commits: Sequence[Commit]) -> int:
        return self.read_commits(commits).count()

    def _latest(self, df: DataFrame, commits: Sequence[Commit]) -> DataFrame:
        """Keep each key's latest version in ``commits``, unless deleted. Full commits have no metadata columns."""
        if len(commits) > 1:
            df = first_per_key(df, self.keys, [desc_nulls_last(_VERSION)])
        if IS_DELETED in df.columns:
            df = df.filter(f"{IS_DELETED} IS NOT TRUE")
        return df.drop(IS_DELETED, _VERSION)


def _find_commit_by_label(commits: Sequence[Commit], label: str) -> Commit | None:
    return next((commit for commit in commits if label and commit.label == label), None)


def _next_commit_number(commits: Sequence[Commit]) -> int:
    return commits[-1].number + 1 if commits else 1


def _commits_since_last_full(commits: list[Commit]) -> list[Commit]:
    start = max(
        (index for index, commit in enumerate(commits) if commit.is_full), default=0
    )
    return commits[start:]
