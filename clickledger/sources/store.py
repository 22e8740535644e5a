"""A job's output store: Parquet tables with atomic multi-table commits.

Spark's overwrite mode clears a directory before rewriting it, so a job that fails midway leaves
a corrupt table. Here every write goes to a new directory, and a small commit file, written last,
records each table's directories and the job's progress:

    <root>/<table>/write=<commit>-<random>/part-*.parquet
    <root>/_commits/<commit>.json

A table may be bucketed by a `section` expression (see `sections`), with one subdirectory per bucket.
A lookup by key then lists and reads only the buckets containing those keys.

Nothing is ever deleted; `Store.unused_folders` tells a retention job what it may remove. A store
supports one writer at a time and any number of readers.
"""

import json
import logging
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from datetime import date
from functools import partial
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clickledger.concurrency import run_in_parallel
from clickledger.operators.frames import union_by_name
from clickledger.operators.keyed import semi_join, lookup_join, bloom_filter_by_keys
from clickledger.sources.paths import SharedPath
from clickledger.sources.scratch import new_scratch_path
from clickledger.sources.sections import has_few_buckets

log = logging.getLogger(__name__)

# Appends and upserts write only their own rows. Their directories are compacted after this many writes.
WRITES_BEFORE_MERGE = 16

_LAYER = "_layer"
_NEWEST_LAYER = "_newest_layer"
_REMOVED = "_removed"
_SECTION = "_section"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass
class _TableMetadata:
    schema: dict
    folders: list[str] = field(default_factory=list)
    partition_by: str | None = None
    appends: int = 0
    keys: list[str] = field(default_factory=list)
    upserts: list[str] = field(default_factory=list)
    section: str | None = None

    def columns(self) -> StructType:
        return StructType.fromJson(self.schema)


class Snapshot:
    """The tables of a store, and the job's progress and reports, as of one commit."""

    def __init__(self, root: SharedPath, commit: int):
        self.root, self.commit = root, commit
        manifest = (
            json.loads(_get_commit_path(root, commit).read_text()) if commit else {}
        )
        self.progress: dict = manifest.get("progress", {})
        self.reports: dict = manifest.get("reports", {})
        self._tables = {
            name: _TableMetadata(**table)
            for name, table in manifest.get("tables", {}).items()
        }

    def has(self, name: str) -> bool:
        return name in self._tables

    def table_names(self) -> list[str]:
        return sorted(self._tables)

    def folders(self, name: str) -> list[str]:
        """Return a table's data directories. A table written only by `replace` is a single plain directory."""
        table = self._tables[name]
        return [
            (self.root / name / folder).uri for folder in table.folders + table.upserts
        ]

    def read(
        self,
        name: str,
        only: Callable[[DataFrame], DataFrame] = lambda rows: rows,
        near: DataFrame | None = None,
    ) -> DataFrame:
        """Read a table, applying the `only` filter before merging any upserts.

        If `near` is given, prune the scan to the buckets that its rows map to.
        """
        if not self.has(name):
            raise KeyError(f"No table {name} has been committed at {self.root.uri}")
        table, buckets = self._tables[name], None
        if table.section and near is not None:
            buckets = [
                bucket
                for (bucket,) in near.selectExpr(table.section).distinct().collect()
            ]
        base_rows = self._scan(name, table.folders, buckets)
        if not table.upserts:
            return only(base_rows)
        upserts = self._layered(name, table.upserts, buckets)
        rows = only(union_by_name(base_rows, upserts))
        return _drop_tombstones(_newest_layer(rows, upserts, table.keys)).select(
            *table.columns().names
        )

    def read_matching(
        self, name: str, rows: DataFrame, keys: Sequence[str]
    ) -> DataFrame:
        """Read the stored rows whose keys occur in `rows`. Nearly all others are filtered out before any shuffle."""

        def filter_by_keys(stored_rows: DataFrame) -> DataFrame:
            return semi_join(
                bloom_filter_by_keys(stored_rows, rows, keys),
                rows,
                keys,
                match_nulls=True,
            )

        return self.read(name, only=filter_by_keys, near=rows)

    def with_stored(self, name: str, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Union `rows` with any stored rows that have the same keys, for the caller to merge."""
        return (
            rows.unionByName(self.read_matching(name, rows, keys))
            if self.has(name)
            else rows
        )

    def _scan(
        self,
        name: str,
        folders: Sequence[str],
        buckets: Sequence[int] | None = None,
        with_markers: bool = False,
    ) -> DataFrame:
        table_path = self.root / name
        schema = self._tables[name].columns()
        if with_markers:
            schema.add(_REMOVED, "boolean")
        if buckets is not None:
            pattern = f"{_SECTION}={{{','.join(map(str, buckets))}}}"
            folders = [
                f"{folder}/{child}"
                for folder in folders
                for child in (table_path / folder).names(pattern)
            ]
        if not folders:
            return self.root.spark.createDataFrame([], schema).limit(0)
        reader = self.root.spark.read.schema(schema).option("basePath", table_path.uri)
        return reader.parquet(
            *((table_path / folder).uri for folder in folders)
        ).select(*schema.names)

    def _layered(
        self,
        name: str,
        upsert_folders: Sequence[str],
        buckets: Sequence[int] | None = None,
    ) -> DataFrame:
        layers = (
            self._scan(name, [folder], buckets, with_markers=True)
            for folder in upsert_folders
        )
        return union_by_name(
            *(
                rows.withColumn(_LAYER, F.lit(index))
                for index, rows in enumerate(layers)
            )
        )


class Transaction(Snapshot):
    """Changes staged for the next commit. Reads within a transaction see its uncommitted writes."""

    def replace(
        self,
        name: str,
        rows: DataFrame,
        partition_by: str | None = None,
        section: str | None = None,
    ) -> DataFrame:
        """Overwrite the table with `rows` and return a scan of the written rows."""
        folder = self._write(name, rows, partition_by, section)
        self._tables[name] = _TableMetadata(
            rows.schema.jsonValue(), [folder], partition_by, section=section
        )
        return self.read(name)

    def replace_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Overwrite several independent tables in parallel."""
        writes = (partial(self.replace, name, rows) for name, rows in tables.items())
        return dict(zip(tables, run_in_parallel(self.root.spark, *writes)))

    def append(
        self,
        name: str,
        rows: DataFrame,
        partition_by: str | None = None,
        section: str | None = None,
    ) -> DataFrame:
        """Add `rows` to an append-only table and return a scan of the written rows."""
        table = self._tables.get(name) or _TableMetadata(
            rows.schema.jsonValue(), partition_by=partition_by, section=section
        )
        folder = self._write(name, rows, partition_by, table.section)
        self._tables[name] = table
        table.folders.append(folder)
        table.appends += 1
        # Tiered compaction: merge each full tier of directories into one directory in the next tier.
        count = table.appends
        while count % WRITES_BEFORE_MERGE == 0:
            rows_to_compact = self._scan(name, table.folders[-WRITES_BEFORE_MERGE:])
            table.folders[-WRITES_BEFORE_MERGE:] = [
                self._write(name, rows_to_compact, partition_by, table.section)
            ]
            count //= WRITES_BEFORE_MERGE
        return self._scan(name, [folder])

    def replace_range(
        self, name: str, rows: DataFrame, column: str, first: date, last: date
    ) -> None:
        """Overwrite the partitions from `first` to `last` inclusive with `rows`; other partitions keep their files."""
        table = self._tables.setdefault(
            name, _TableMetadata(rows.schema.jsonValue(), partition_by=column)
        )
        if table.partition_by != column:
            self.replace(name, self.read(name), column)
            table = self._tables[name]
        partitions = (
            partition
            for folder in table.folders
            for partition in self._partitions(name, folder, column)
        )
        retained_partitions = [
            partition
            for partition in partitions
            if not _is_partition_in_range(partition, first, last)
        ]
        table.folders = [*retained_partitions, self._write(name, rows, column)]

    def upsert(
        self,
        name: str,
        rows: DataFrame,
        keys: Sequence[str],
        removed: DataFrame | None = None,
        section: str | None = None,
    ) -> DataFrame:
        """Upsert `rows`, replacing all stored rows with the same keys, and return a scan of the written rows.

        Keys that are in `removed` but not in `rows` are deleted. Key matching is null-safe.
        A new table is bucketed by the `section` expression, which must depend only on the keys.
        """
        if not self.has(name):
            return self.replace(name, rows, section=section)
        changes = rows
        if removed is not None:
            tombstones = removed.select(*keys, F.lit(True).alias(_REMOVED))
            changes = rows.unionByName(tombstones, allowMissingColumns=True)
        table = self._tables[name]
        folder = self._write(name, changes, section=table.section)
        table.keys = list(keys)
        table.upserts.append(folder)
        if len(table.upserts) >= WRITES_BEFORE_MERGE:
            self._merge_upserts(name)
        return _drop_tombstones(self._scan(name, [folder], with_markers=True))

    def report(self, name: str, metrics: dict, needs_attention: bool = False) -> None:
        """Log metrics for this run and record them in the commit."""
        log.log(
            logging.WARNING if needs_attention else logging.INFO,
            "%s: %s",
            name,
            metrics,
        )
        self.reports[name] = metrics

    def _merge_upserts(self, name: str) -> None:
        """Compact the upserts into one layer, or rewrite the table once they reach a quarter of its base size."""
        table = self._tables[name]
        table_path = self.root / name
        upsert_size, base_size = (
            sum((table_path / folder).size() for folder in folders)
            for folders in (table.upserts, table.folders)
        )
        if 4 * upsert_size >= base_size:
            self.replace(name, self.read(name), table.partition_by, table.section)
        else:
            upserts = self._layered(name, table.upserts)
            table.upserts = [
                self._write(
                    name,
                    _newest_layer(upserts, upserts, table.keys),
                    section=table.section,
                )
            ]

    def _write(
        self,
        name: str,
        rows: DataFrame,
        partition_by: str | None = None,
        section: str | None = None,
    ) -> str:
        folder = f"write={self.commit + 1:08d}-{uuid.uuid4().hex[:12]}"
        if section:
            rows = rows.withColumn(_SECTION, F.expr(section))
            partition_by = _SECTION
        if partition_by and not (section and has_few_buckets(section)):
            # Rebalance to avoid small files while still splitting partitions too large for one task.
            rows = rows.hint("rebalance", partition_by)
        rows.write.parquet((self.root / name / folder).uri, partitionBy=partition_by)
        return folder

    def _partitions(self, name: str, folder: str, column: str) -> list[str]:
        if "/" in folder:
            return [folder]
        return [
            f"{folder}/{child}"
            for child in (self.root / name / folder).names(f"{column}=*")
        ]

    def _publish(self) -> None:
        tables = {name: asdict(table) for name, table in self._tables.items()}
        manifest = {
            "tables": tables,
            "progress": self.progress,
            "reports": self.reports,
        }
        _get_commit_path(self.root, self.commit + 1).create_text(json.dumps(manifest))


class Store:
    """The output store at `root`, which defaults to a new path in the shared scratch directory."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.root = SharedPath(
            spark, str(root) if root else new_scratch_path(spark, "output")
        )

    def snapshot(self, commit: int | None = None) -> Snapshot:
        """Return the snapshot at `commit`, defaulting to the latest. Commits are numbered from 1."""
        return Snapshot(self.root, commit or self._newest_commit())

    def read(self, name: str) -> DataFrame:
        """Read a table as of the latest commit."""
        return self.snapshot().read(name)

    def holds(self, rows: DataFrame) -> bool:
        """Return whether `rows` is a scan of one of this store's tables."""
        table_paths = [self.root / name for name in self.snapshot().table_names()]
        return bool(table_paths) and any(
            path.contains(file)
            for file in rows.inputFiles()[:1]
            for path in table_paths
        )

    @contextmanager
    def commit(self) -> Iterator[Transaction]:
        """Open a transaction and commit it atomically on exit, unless the block raises."""
        txn = Transaction(self.root, self._newest_commit())
        yield txn
        txn._publish()
        log.info("Commit %d written at %s", txn.commit + 1, self.root.uri)

    def unused_folders(self) -> list[str]:
        """List the directories not referenced by the latest commit: superseded data and aborted writes."""
        snapshot, unused = self.snapshot(), []
        for name in snapshot.table_names():
            table_path = self.root / name
            referenced = {
                folder.removeprefix(f"{table_path.uri}/").split("/")[0]
                for folder in snapshot.folders(name)
            }
            past_writes = (
                write
                for write in table_path.names("write=*")
                if write < f"write={snapshot.commit + 1:08d}"
            )
            unused += [
                (table_path / write).uri
                for write in past_writes
                if write not in referenced
            ]
        return unused

    def _newest_commit(self) -> int:
        latest_file = (self.root / "_commits").last_name("*.json")
        return int(latest_file.removesuffix(".json")) if latest_file else 0


def _get_commit_path(root: SharedPath, commit: int) -> SharedPath:
    return root / "_commits" / f"{commit:08d}.json"


def _newest_layer(
    rows: DataFrame, upserts: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows not superseded by a later upsert. Base rows have a null layer."""
    latest_layers = upserts.groupBy(*keys).agg(F.max(_LAYER).alias(_NEWEST_LAYER))
    joined = lookup_join(rows, latest_layers, keys, match_nulls=True)
    return joined.where(F.equal_null(_LAYER, _NEWEST_LAYER)).drop(_LAYER, _NEWEST_LAYER)


def _drop_tombstones(rows: DataFrame) -> DataFrame:
    return rows.where(F.isnull(_REMOVED)).drop(_REMOVED)


def _is_partition_in_range(partition: str, first: date, last: date) -> bool:
    value = unquote(partition.rpartition("=")[2])
    return (
        value != _NULL_PARTITION and first <= type(first).fromisoformat(value) <= last
    )
