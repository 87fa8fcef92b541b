"""Parquet tables with atomic, idempotent writes.

Every write goes to a new ``commit=...`` directory and becomes visible only once Spark writes its
``_SUCCESS`` marker. A failed write therefore leaves the table unchanged, and a job may read the
table it is writing to. A write whose label is already committed is skipped, which makes reruns
and replayed micro-batches idempotent.

A table supports one writer at a time. Nothing is ever deleted: superseded commits are no longer
read, and :meth:`Table.superseded` lists them for a retention policy.
"""

import math
import re
import uuid
from collections.abc import Callable, Collection, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedlens.session import configure_session, get_shuffle_partitions
from feedlens.sources import files

_LOAD = "load"
_SNAPSHOT = "snapshot"
_CHANGE = "change"
_MERGE = "merge"
_LABEL_PATTERN = re.compile(r"[A-Za-z0-9._-]+")
_MAX_BUCKETS = 1 << 16
_BUCKET_BYTES = 32 << 20


class _Commit(NamedTuple):
    """Metadata for a write, which supersedes all earlier commits numbered ``since`` or higher."""

    number: int
    since: int
    buckets: int
    kind: str
    attempt: str
    label: str

    @classmethod
    def parse(cls, dir_name: str) -> "_Commit":
        parts = dir_name.removeprefix("commit=").split("_", 5)
        return cls(*map(int, parts[:3]), *parts[3:])

    def __str__(self) -> str:
        return "_".join([f"commit={self.number:010d}", *map(str, self[1:])])


def _build_later_commits_glob(commit_number: int) -> str:
    """Build a glob that matches the prefix of any higher commit number."""
    digits = f"{commit_number:010d}"
    prefixes = (
        f"{digits[:i]}[{int(d) + 1}-9]" for i, d in enumerate(digits) if d != "9"
    )
    return f"{{{','.join(prefixes)}}}"


class Table:
    """A table that supports overwrites and appends.

    Filters on ``partition_by`` prune partitions, and filters on ``sort_by`` skip row groups. Every
    ``merge_after`` appends are compacted into one commit, so readers open few directories.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: str | None = None,
        sort_by: str | None = None,
        merge_after: int = 16,
    ):
        self.spark = configure_session(spark)
        self.path = path.rstrip("/")
        self._schema = schema
        self._partition_by = partition_by
        self._sort_by = sort_by
        self._merge_after = merge_after
        self._known_commits: list[_Commit] | None = None

    def read(self) -> DataFrame:
        """Return the current rows, or an empty DataFrame if nothing has been written."""
        return self._current(self._live())

    def written_by(self, label: str) -> DataFrame:
        """Return the rows written by the commit with this label."""
        return self._scan([c for c in self._since_load() if c.label == label]).drop(
            "commit"
        )

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return bool(self._commits())

    def has(self, label: str) -> bool:
        """Return whether a write with this label has been committed since the last load."""
        return any(commit.label == label for commit in self._since_load())

    def load_label(self) -> str | None:
        """Return the label of the last load, which derived tables use to detect staleness."""
        return next((c.label for c in self._since_load() if c.kind == _LOAD), None)

    def load(self, df: DataFrame, label: str | None = None) -> None:
        """Fully reload the table from ``df``. The labels of earlier writes can then be reused."""
        self._commit(df, _LOAD, label, 0, get_shuffle_partitions(self.spark))

    def replace(self, df: DataFrame, label: str | None = None) -> None:
        """Overwrite the table with ``df``. The labels of earlier writes remain committed."""
        self._commit(df, _SNAPSHOT, label, 0, get_shuffle_partitions(self.spark))

    def append(self, df: DataFrame, label: str) -> None:
        """Append ``df``, leaving existing rows unchanged."""
        self._commit(df, _CHANGE, label, None, 1)
        if sum(commit.kind == _CHANGE for commit in self._live()) >= self._merge_after:
            self._merge_newest()

    def compact(self) -> None:
        """Rewrite the table as one snapshot, so that readers open fewer files."""
        self.replace(self.read())

    def superseded(self) -> list[str]:
        """Return the directories of superseded commits.

        A retention policy may delete their data, or remove them once their label can't recur.
        """
        live_commits = set(self._live())
        return [
            self._folder(commit)
            for commit in self._commits()
            if commit not in live_commits
        ]

    def refresh(self) -> None:
        """Discover commits from other writers without rechecking the known ones."""
        known_commits = self._commits()
        pattern = (
            f"{_build_later_commits_glob(known_commits[-1].number)}*"
            if known_commits
            else "*"
        )
        self._known_commits = known_commits + self._completed(pattern)

    def _commits(self) -> list[_Commit]:
        commits = self._known_commits
        if commits is None:
            commits = self._known_commits = self._completed("*")
        return commits

    def _completed(self, pattern: str) -> list[_Commit]:
        markers = files.matching(self.spark, f"{self.path}/commit={pattern}/_SUCCESS")
        return [_Commit.parse(marker.split("/")[-2]) for marker in markers]

    def _since_load(self) -> list[_Commit]:
        commits = self._commits()
        return commits[
            max((i for i, c in enumerate(commits) if c.kind == _LOAD), default=0) :
        ]

    def _live(self) -> list[_Commit]:
        live_commits: list[_Commit] = []
        for commit in reversed(self._commits()):
            if not live_commits or commit.number < live_commits[0].since:
                live_commits.insert(0, commit)
        return live_commits

    def _merge_newest(self) -> None:
        """Compact the appends, plus each older commit no larger than all newer ones combined.

        This limits write amplification: regardless of table size, a row is rewritten only when
        its commit at least doubles in size.
        """
        commits_to_merge, total_bytes = [], 0
        for commit in reversed(self._live()):
            commit_bytes = files.get_directory_size(self.spark, self._folder(commit))
            if commit.kind != _CHANGE and commit_bytes > total_bytes:
                break
            commits_to_merge.insert(0, commit)
            total_bytes += commit_bytes
        num_buckets = max(math.ceil(total_bytes / _BUCKET_BYTES), 1)
        self._commit(
            self._current(commits_to_merge),
            _MERGE,
            None,
            commits_to_merge[0].since,
            num_buckets,
        )

    def _folder(self, commit: _Commit) -> str:
        return f"{self.path}/{commit}"

    def _current(self, commits: list[_Commit]) -> DataFrame:
        return self._scan(commits).drop("commit")

    def _scan(self, commits: list[_Commit]) -> DataFrame:
        return self._scan_folders(list(map(self._folder, commits)))

    def _scan_folders(self, paths: list[str]) -> DataFrame:
        schema = StructType.fromDDL(f"{self._schema}, commit STRING")
        if not paths:
            null_cols = [
                F.lit(None).cast(field.dataType).alias(field.name) for field in schema
            ]
            return self.spark.range(0).select(null_cols).limit(0)
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*paths).select(schema.names)

    def _partitioned(self, df: DataFrame, num_buckets: int) -> DataFrame:
        # Rebalance to avoid small files while still writing large partitions with many tasks.
        return df.hint("rebalance", self._partition_by) if self._partition_by else df

    def _commit(
        self,
        df: DataFrame,
        kind: str,
        label: str | None,
        since: int | None,
        num_buckets: int,
    ) -> None:
        label = uuid.uuid4().hex if label is None else label
        if not _LABEL_PATTERN.fullmatch(label):
            raise ValueError(
                f"a label may hold letters, digits, '.', '_' and '-', not {label!r}"
            )
        if self.has(label):
            return
        commits = self._commits()
        commit_number = commits[-1].number + 1 if commits else 0
        since = commit_number if since is None else since
        commit = _Commit(
            commit_number, since, num_buckets, kind, uuid.uuid4().hex[:8], label
        )
        df = self._partitioned(df.to(StructType.fromDDL(self._schema)), num_buckets)
        if self._sort_by:
            df = df.sortWithinPartitions(
                *filter(None, [self._partition_by, self._sort_by])
            )
        # Invalidate the cache: if the write fails, only storage can show whether it committed.
        self._known_commits = None
        df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        ).parquet(self._folder(commit), partitionBy=self._partition_by)
        self._known_commits = [*commits, commit]


class KeyedTable(Table):
    """A table in which the rows written for a key replace all earlier rows of that key.

    Upserts are merge-on-read: only the changed rows are written. Snapshots and compacted commits
    are partitioned by a hash of ``bucket_by``, which defaults to the first key column, so a lookup
    reads only the buckets of its keys. Key columns must not be null, a key should have few rows,
    and its ``bucket_by`` value must never change.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        bucket_by: str | None = None,
        merge_after: int = 16,
    ):
        super().__init__(
            spark, path, schema, partition_by="bucket", merge_after=merge_after
        )
        self._key = list(key)
        self._bucket_by = bucket_by or key[0]

    def matching(
        self, keys_df: DataFrame, condition: Column | str = "true"
    ) -> DataFrame:
        """Return the current rows that match ``keys_df``, whose columns must include ``bucket_by``.

        ``condition`` is pushed down to the scan, so it may reference only columns whose values
        never change for a key.
        """
        live_commits, hashes = self._live(), [0]
        if any(commit.buckets > 1 for commit in live_commits):
            hashes = [
                row[0]
                for row in keys_df.select(self._short_hash()).distinct().collect()
            ]

        def scan_matching(commits: list[_Commit]) -> DataFrame:
            paths = [
                path for commit in commits for path in self._buckets(commit, hashes)
            ]
            df = self._scan_folders(paths).filter(condition)
            return df.join(keys_df.distinct(), keys_df.columns, "left_semi").select(
                df.columns
            )

        return self._current(live_commits, scan_matching)

    def upsert(self, df: DataFrame, label: str) -> None:
        """Insert or replace the rows of every key in ``df``."""
        self.append(df, label)

    def _short_hash(self) -> Column:
        """Return a bounded hash, so a batch's distinct values can be collected to the driver."""
        return F.pmod(F.xxhash64(self._bucket_by), F.lit(_MAX_BUCKETS))

    def _buckets(self, commit: _Commit, hashes: Collection[int]) -> list[str]:
        bucket_ids = ",".join({str(key_hash % commit.buckets) for key_hash in hashes})
        return files.matching(
            self.spark, f"{self._folder(commit)}/bucket={{{bucket_ids}}}"
        )

    def _partitioned(self, df: DataFrame, num_buckets: int) -> DataFrame:
        if num_buckets == 1:
            return df.withColumn("bucket", F.lit(0))
        bucketed_df = df.withColumn("bucket", self._short_hash() % num_buckets)
        return super()._partitioned(bucketed_df, num_buckets)

    def _current(
        self,
        commits: list[_Commit],
        scan: Callable[[list[_Commit]], DataFrame] | None = None,
    ) -> DataFrame:
        scan = scan or self._scan
        base_df = scan(commits[:1])
        delta_commits = commits[1:]
        if not delta_commits:
            return base_df.drop("commit")
        latest_df = delta_df = scan(delta_commits)
        if len(delta_commits) > 1:
            commit_rank = F.rank().over(
                Window.partitionBy(self._key).orderBy(F.desc("commit"))
            )
            latest_df = (
                delta_df.withColumn("_age", commit_rank).filter("_age = 1").drop("_age")
            )
        unchanged_df = base_df.join(delta_df.select(self._key), self._key, "left_anti")
        return latest_df.unionByName(unchanged_df).drop("commit")
