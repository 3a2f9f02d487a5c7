"""Cleanup of superseded table folders written by this application.

Only folders registered here at write time can be deleted. A manifest, argument or directory listing can never register
one, so folders left by earlier applications are subject to the owner's retention policy.
"""

from __future__ import annotations

import threading
import time
from collections.abc import Collection, Iterable
from datetime import timedelta

from pyspark.sql import SparkSession

from tillbook.storage import files


class OwnedFolderRegistry:
    """Tracks the folders written by this application and when each became unreferenced."""

    def __init__(self) -> None:
        self._write_of: dict[str, str] = {}
        self._parts_left: dict[str, int] = {}
        self._released_at: dict[str, float] = {}
        self._lock = threading.Lock()

    def note(self, write_dir: str, folders: Collection[str]) -> None:
        """Register a new output directory and its data folders: its partitions, or itself if unpartitioned."""
        with self._lock:
            self._write_of |= dict.fromkeys(folders, write_dir)
            self._parts_left[write_dir] = len(folders)

    def release(self, folders: Iterable[str]) -> None:
        """Start the grace period for the given folders, ignoring any that this application did not write."""
        with self._lock:
            self._released_at |= dict.fromkeys(
                self._write_of.keys() & folders, time.monotonic()
            )

    def remove_due(self, spark: SparkSession, root: str, grace: timedelta) -> None:
        """Delete the released folders under ``root`` whose grace period has expired."""
        with self._lock:
            cutoff = time.monotonic() - grace.total_seconds()
            expired = [
                folder
                for folder, ts in self._released_at.items()
                if ts <= cutoff and folder.startswith(f"{root}/")
            ]
            for folder in expired:
                del self._released_at[folder]
                write_dir = self._write_of.pop(folder)
                if remaining := self._parts_left.pop(write_dir) - 1:
                    self._parts_left[write_dir] = remaining
                fs, path = files.resolve_filesystem(
                    spark, folder if remaining else write_dir
                )
                fs.delete(path, True)


OWNED_FOLDERS = OwnedFolderRegistry()
