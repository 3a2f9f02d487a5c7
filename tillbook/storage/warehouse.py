"""Named Parquet tables under one root, with atomic multi-table commits.

Overwriting a Parquet folder deletes the old table before the new one exists. Every write therefore goes to a new
folder, ``<root>/<table>/<write id>``, and becomes visible when the next manifest lists it. The manifest fully defines a
table: its rows are the result of ``spark.read.parquet`` on the listed folders.

A warehouse supports one writing application at a time and any number of readers.
"""

from __future__ import annotations

import re
import threading
import uuid
from collections.abc import Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import replace
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.session import (
    map_concurrently,
    tune_partitioning,
    estimate_input_bytes,
    set_defaults,
)
from tillbook.storage import catalog, files
from tillbook.storage.manifest import (
    Manifest,
    TableEntry,
    read_latest_manifest,
    write_manifest,
)
from tillbook.storage.retention import OWNED_FOLDERS
from tillbook.storage.scratch import create_scratch_folder

GRACE_PERIOD = timedelta(hours=6)
"""How long a superseded folder is retained for in-flight reads."""

GATHERED_BYTES = 32 * 2**20
"""Inputs below this size are rebalanced by partition before a write, as the shuffle costs less than many tiny files."""

FOLDER_COLUMN = "_folder"

_PARTITION = "partition"
_WRITE_ID_PATTERN = "[0-9a-f]{32}"

# One open writer per partition lets a task skip sorting. Spark falls back to sorting for partitions beyond this limit.
_WRITE_DEFAULTS = {"spark.sql.maxConcurrentOutputFileWriters": "40"}

# Product descriptions exceed Parquet's default 1 MB dictionary page. Order and customer ids don't benefit from
# dictionary encoding: within a file they mostly repeat in adjacent rows, which compression already handles.
_FILE_OPTIONS = {
    "parquet.dictionary.page.size": str(32 * 2**20),
    "parquet.enable.dictionary#transaction_id": "false",
    "parquet.enable.dictionary#customer_id": "false",
}


class Snapshot:
    """The warehouse state as of one commit. ``snapshot[name]`` reads a table."""

    def __init__(self, spark: SparkSession, root: str, manifest: Manifest):
        self.spark = spark
        self.root = root
        self.tables = dict(manifest.tables)
        self.marks = dict(manifest.marks)

    def __contains__(self, name: str) -> bool:
        return name in self.tables

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self:
            raise KeyError(f"no table {name} in {self.root}")
        return self.read(name, self.tables[name].folders)

    def read(self, name: str, folders: Collection[str]) -> DataFrame:
        """Read the given folders of a table."""
        reader = self.spark.read.schema(self.tables[name].columns)
        return tune_partitioning(
            reader.parquet(*(f"{self.root}/{folder}" for folder in folders))
        )

    def located(self, name: str) -> DataFrame:
        """Read a table, adding each row's source folder as ``FOLDER_COLUMN``."""
        folder = F.regexp_extract(
            "_metadata.file_path",
            f"/({_WRITE_ID_PATTERN}(?:/{_PARTITION}=[^/]*)?)/[^/]*$",
            1,
        )
        return self[name].select(
            "*", F.concat(F.lit(f"{name}/"), folder).alias(FOLDER_COLUMN)
        )


class Transaction(Snapshot):
    """A writable snapshot. It reads its own writes, which are invisible to other readers until the commit.

    ``before`` is the snapshot at the start of the transaction. Different tables may be written from different threads.
    """

    def __init__(self, spark: SparkSession, root: str, manifest: Manifest):
        super().__init__(spark, root, manifest)
        self.before = Snapshot(spark, root, manifest)
        self.written: list[str] = []

    def replace(
        self, name: str, rows: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Overwrite a table, optionally partitioned by a SQL expression, and return it as stored.

        Auxiliary tables, named ``<name>.<suffix>``, describe the old rows and are dropped with them.
        """
        folders = self._write(
            name, _prepare_for_write(rows, partition_by), bool(partition_by)
        )
        self._define(name, TableEntry(rows.schema.jsonValue(), folders, partition_by))
        return self[name]

    def replace_all(
        self,
        tables: Mapping[str, DataFrame],
        partition_by: Mapping[str, str] | None = None,
    ) -> None:
        """Overwrite several tables concurrently."""
        map_concurrently(
            self.spark,
            lambda name: self.replace(
                name, tables[name], (partition_by or {}).get(name)
            ),
            tables,
        )

    def replace_split(
        self,
        rows: DataFrame,
        destination: Column,
        table_columns: Mapping[str, Sequence[str]],
    ) -> None:
        """Overwrite several tables in one pass, routing each row to the table named by ``destination``.

        Each table exposes only its columns from ``table_columns``.
        """
        folders = self._write(
            next(iter(table_columns)), rows.withColumn(_PARTITION, destination), True
        )
        for name, columns in table_columns.items():
            table_folders = [
                folder for folder in folders if folder.endswith(f"/{_PARTITION}={name}")
            ]
            self._define(
                name,
                TableEntry(rows.select(*columns).schema.jsonValue(), table_folders),
            )

    def append(
        self, name: str, rows: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Append rows to a table, creating it with ``partition_by`` if needed, and return the new rows as stored."""
        table = self.tables.get(name) or TableEntry(
            rows.schema.jsonValue(), partition_by=partition_by
        )
        folders = self._write(
            name, _prepare_for_write(rows, table.partition_by), bool(table.partition_by)
        )
        self.tables[name] = replace(table, folders=table.folders + folders)
        return self.read(name, folders)

    def rewrite(
        self,
        name: str,
        folders: Collection[str],
        retained: DataFrame,
        added: DataFrame | None = None,
    ) -> None:
        """Rewrite the given folders with their ``retained`` rows, which are not shuffled, plus any ``added`` rows."""
        table = self.tables[name]
        rows = _with_partition_column(retained, table.partition_by)
        if added is not None:
            rows = rows.unionByName(
                _rebalance_by_partition(added, table.partition_by),
                allowMissingColumns=True,
            )
        written = self._write(name, rows, bool(table.partition_by))
        unchanged = [folder for folder in table.folders if folder not in folders]
        self.tables[name] = replace(
            table,
            schema=rows.drop(_PARTITION).schema.jsonValue(),
            folders=unchanged + written,
        )

    def expose(
        self, name: str, view_name: str, columns: Sequence[str] | None = None
    ) -> None:
        """Expose a table, or a subset of its columns, as a SQL view kept current by this and all later commits."""
        table = self.tables[name]
        self.tables[name] = replace(
            table,
            sql_names=table.sql_names
            | {view_name: list(columns or table.columns.names)},
        )

    def _define(self, name: str, table: TableEntry) -> None:
        self.tables[name] = (
            replace(table, sql_names=self.tables[name].sql_names)
            if name in self
            else table
        )
        for other_name in list(self.tables):
            if other_name.startswith(f"{name}."):
                del self.tables[other_name]

    def _write(self, name: str, rows: DataFrame, is_partitioned: bool) -> list[str]:
        write_dir = f"{name}/{uuid.uuid4().hex}"
        location = f"{self.root}/{write_dir}"
        set_defaults(rows.sparkSession, _WRITE_DEFAULTS)
        codec = self.spark.conf.get("spark.sql.parquet.compression.codec", "zstd")
        writer = rows.write.options(**_FILE_OPTIONS)
        writer.parquet(
            location,
            partitionBy=_PARTITION if is_partitioned else None,
            compression=codec,
        )
        folders = (
            [
                f"{write_dir}/{partition}"
                for partition in files.list_subfolders(self.spark, location)
            ]
            if is_partitioned
            else [write_dir]
        )
        self.written += folders or [write_dir]
        OWNED_FOLDERS.note(
            location, [f"{self.root}/{folder}" for folder in folders or [write_dir]]
        )
        return folders


def _prepare_for_write(rows: DataFrame, partition_by: str | None) -> DataFrame:
    is_small = partition_by and estimate_input_bytes(rows) < GATHERED_BYTES
    return (_rebalance_by_partition if is_small else _with_partition_column)(
        rows, partition_by
    )


def _with_partition_column(rows: DataFrame, partition_by: str | None) -> DataFrame:
    """Add the partition column without a shuffle, so each task writes one file per partition value it holds."""
    return rows.withColumn(_PARTITION, F.expr(partition_by)) if partition_by else rows


def _rebalance_by_partition(rows: DataFrame, partition_by: str | None) -> DataFrame:
    """Rebalance by partition value to limit the file count while still splitting large partitions across tasks."""
    return (
        _with_partition_column(rows, partition_by).hint("rebalance", _PARTITION)
        if partition_by
        else rows
    )


class ConcurrentWriteError(RuntimeError):
    """Raised when another transaction changed one of the same tables first. Nothing is committed."""


class Warehouse:
    """The tables stored under ``root``. ``warehouse[name]`` reads a table's latest committed state.

    Folders written by this application are deleted once they have been unreferenced for the ``grace`` period.
    """

    def __init__(self, spark: SparkSession, root: str, grace: timedelta = GRACE_PERIOD):
        self.spark = spark
        self.root = files.qualify_path(spark, str(root))
        self.grace = grace
        self._manifest = Manifest()
        self._lock = threading.RLock()

    @classmethod
    def temporary(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in the shared checkpoint folder. It is deleted on application exit."""
        return cls(spark, create_scratch_folder(spark, "warehouse"))

    def __contains__(self, name: str) -> bool:
        return name in self.snapshot()

    def __getitem__(self, name: str) -> DataFrame:
        return self.snapshot()[name]

    def snapshot(self) -> Snapshot:
        """Return a snapshot of the latest commit. Use one snapshot for consistent reads across tables."""
        return Snapshot(self.spark, self.root, self._latest())

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Open a transaction that commits atomically if the block exits without an exception."""
        base_manifest = self._latest()
        txn = Transaction(self.spark, self.root, base_manifest)
        try:
            yield txn
            self._commit(txn)
        finally:
            unused = {*base_manifest.folders, *txn.written} - self._latest().folders
            OWNED_FOLDERS.release(f"{self.root}/{folder}" for folder in unused)
        OWNED_FOLDERS.remove_due(self.spark, self.root, self.grace)

    def store(self, name: str, rows: DataFrame) -> DataFrame:
        """Overwrite a single table and return it as stored."""
        with self.transaction() as txn:
            return txn.replace(name, rows)

    def unused_folders(self) -> list[str]:
        """List superseded and orphaned folders, including those of dropped tables. Call only when no job is writing."""
        used, unused = self._latest().folders, []
        for name in files.list_subfolders(self.spark, self.root):
            for write_id in filter(
                re.compile(_WRITE_ID_PATTERN).fullmatch,
                files.list_subfolders(self.spark, f"{self.root}/{name}"),
            ):
                write_dir = f"{name}/{write_id}"
                partitions = {
                    f"{write_dir}/{partition}"
                    for partition in files.list_subfolders(
                        self.spark, f"{self.root}/{write_dir}"
                    )
                }
                unused += (
                    sorted(partitions - used)
                    if used & {write_dir, *partitions}
                    else [write_dir]
                )
        return [f"{self.root}/{folder}" for folder in unused]

    def _latest(self) -> Manifest:
        with self._lock:
            self._manifest = read_latest_manifest(self.spark, self.root, self._manifest)
            return self._manifest

    def _commit(self, txn: Transaction) -> None:
        before = txn.before
        changed = {
            name
            for name in before.tables | txn.tables
            if before.tables.get(name) is not txn.tables.get(name)
        }
        markers = {
            name: value
            for name, value in txn.marks.items()
            if before.marks.get(name) != value
        }
        with self._lock:
            latest = self._latest()
            if conflicts := sorted(
                name
                for name in changed
                if latest.tables.get(name) != before.tables.get(name)
            ):
                raise ConcurrentWriteError(
                    f"changed by another writer: {', '.join(conflicts)}"
                )
            unchanged = {
                name: table
                for name, table in latest.tables.items()
                if name not in changed
            }
            updated = {name: txn.tables[name] for name in changed if name in txn}
            write_manifest(
                self.spark,
                self.root,
                Manifest(
                    latest.number + 1, unchanged | updated, latest.marks | markers
                ),
            )
            for table in updated.values():
                catalog.register_table_names(self.spark, self.root, table)
