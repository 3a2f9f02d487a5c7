"""Versioned JSON manifests that map tables to their Parquet folders. The highest version is the current one."""

from __future__ import annotations

import json
from bisect import bisect_left
from dataclasses import asdict, dataclass, field
from typing import Any

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from tillbook.storage import files


@dataclass(frozen=True)
class TableEntry:
    """A table's schema and data folders. All folders are relative to the warehouse root."""

    schema: dict[str, Any]
    folders: list[str] = field(default_factory=list)

    partition_by: str | None = None
    """Optional SQL partition expression. If set, each of the ``folders`` holds a single partition value."""

    sql_names: dict[str, list[str]] = field(default_factory=dict)
    """The table's SQL view names, mapped to the columns that each view exposes."""

    @property
    def columns(self) -> StructType:
        """The ``schema`` as a Spark ``StructType``."""
        return StructType.fromJson(self.schema)


@dataclass(frozen=True)
class Manifest:
    """All tables in a warehouse, plus the progress markers that jobs record in ``marks``."""

    number: int = 0
    tables: dict[str, TableEntry] = field(default_factory=dict)
    marks: dict[str, Any] = field(default_factory=dict)

    @property
    def folders(self) -> set[str]:
        """The folders referenced by any table."""
        return {folder for table in self.tables.values() for folder in table.folders}


def _manifest_path(root: str, version: int) -> str:
    return f"{root}/_manifests/{version:010d}.json"


def write_manifest(spark: SparkSession, root: str, manifest: Manifest) -> None:
    """Write the manifest atomically. Its version number must not already exist."""
    files.create(
        spark,
        _manifest_path(root, manifest.number),
        json.dumps(asdict(manifest)).encode(),
    )


def read_latest_manifest(spark: SparkSession, root: str, cached: Manifest) -> Manifest:
    """Return the latest manifest, searching forward from ``cached``.

    Versions are contiguous, so an exponential search finds it without a directory listing.
    """

    def is_missing(offset: int) -> bool:
        return not files.exists(spark, _manifest_path(root, cached.number + offset))

    upper_bound = 1
    while not is_missing(upper_bound):
        upper_bound *= 2
    version = cached.number + bisect_left(range(1, upper_bound), True, key=is_missing)
    if version == cached.number:
        return cached
    data = json.loads(files.read_text(spark, _manifest_path(root, version)))
    return Manifest(
        version,
        {name: TableEntry(**entry) for name, entry in data["tables"].items()},
        data["marks"],
    )
