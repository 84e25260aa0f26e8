"""File and directory operations on any file system that Spark is configured to use."""

from __future__ import annotations

import posixpath
import re
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from datetime import datetime, timezone
from urllib.parse import unquote

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


class Storage:
    """Hadoop FileSystem wrapper for marker, config and directory operations Spark's writers lack."""

    def __init__(self, spark: SparkSession) -> None:
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._conf = spark._jsc.hadoopConfiguration()

    def _locate(self, path: str):
        hadoop_path = self._path(path)
        return hadoop_path.getFileSystem(self._conf), hadoop_path

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, which resolves the same way on every node."""
        fs, hadoop_path = self._locate(path)
        return fs.makeQualified(hadoop_path).toString()

    def parent(self, path: str) -> str:
        return posixpath.dirname(self.qualified(path))

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def is_file(self, path: str) -> bool:
        fs, hadoop_path = self._locate(path)
        return fs.isFile(hadoop_path)

    def is_committed(self, table_path: str) -> bool:
        """Return whether the table has the ``_SUCCESS`` marker of a completed Spark write."""
        return self.exists(f"{table_path}/_SUCCESS")

    def find(self, folder: str, pattern: str, folders_only: bool = False) -> list[str]:
        """Return the sorted paths, relative to ``folder``, that match a glob ``pattern``."""
        fs, hadoop_path = self._locate(f"{glob_escape(folder)}/{pattern}")
        depth = pattern.count("/") + 1
        return sorted(
            "/".join(status.getPath().toString().split("/")[-depth:])
            for status in fs.globStatus(hadoop_path) or ()
            if not folders_only or status.isDirectory()
        )

    def partitions(self, table_path: str, column: str) -> dict[str, str]:
        """Map each value of a table's partition ``column`` to its directory."""
        names = self.find(table_path, f"{column}=*")
        return {
            unquote(name.partition("=")[2]): f"{table_path}/{name}" for name in names
        }

    def read_text(self, path: str) -> str | None:
        """Return the contents of a small file, or ``None`` if there is no such file."""
        fs, hadoop_path = self._locate(path)
        if not fs.isFile(hadoop_path):
            return None
        with closing(fs.open(hadoop_path)) as stream:
            return bytes(stream.readAllBytes()).decode(errors="replace")

    def write_text(self, path: str, text: str) -> None:
        """Create a small text file atomically."""
        temp_path = posixpath.join(
            posixpath.dirname(path), f".{uuid.uuid4().hex}.draft"
        )
        fs, hadoop_path = self._locate(temp_path)
        if fs.getScheme() == "file":
            # Skip the checksum sidecar file, which would make reads fail after a manual edit.
            fs = fs.getRawFileSystem()
        with closing(fs.create(hadoop_path)) as stream:
            stream.write(text.encode())
        self.move(temp_path, path)

    def make_folder(self, path: str) -> None:
        fs, hadoop_path = self._locate(path)
        fs.mkdirs(hadoop_path)

    def move(self, source: str, target: str) -> None:
        """Rename a file or directory to ``target``, which must not already exist."""
        fs, hadoop_path = self._locate(target)
        if fs.exists(hadoop_path):
            raise FileExistsError(target)
        fs.mkdirs(hadoop_path.getParent())
        if not fs.rename(self._path(source), hadoop_path):
            raise OSError(f"Could not move {source} to {target}")

    def add_parts(self, source: str, table_path: str) -> None:
        """Move the part files in ``source`` to ``table_path``, creating the table if needed."""
        if not self.exists(table_path):
            self.move(source, table_path)
            return
        for name in self.find(source, "part-*"):
            self.move(f"{source}/{name}", f"{table_path}/{name}")

    def set_aside(self, path: str) -> str | None:
        """Move ``path``, if present, to a sibling ``_replaced`` directory; return the backup path."""
        if not self.exists(path):
            return None
        parent, name = posixpath.split(self.qualified(path))
        backup_path = (
            f"{parent}/_replaced/{datetime.now(timezone.utc):%Y%m%d_%H%M%S_%f}_{name}"
        )
        self.move(path, backup_path)
        return backup_path

    def latest(self, path: str) -> str | None:
        """Return ``path`` if it exists, else its latest backup (e.g. after an interrupted swap)."""
        if self.exists(path):
            return path
        parent, name = posixpath.split(path)
        backups = self.find(parent, f"_replaced/*[0-9]_{glob_escape(name)}")
        return f"{parent}/{backups[-1]}" if backups else None

    def replace(self, source: str, target: str) -> None:
        """Move ``source`` to ``target``, backing up existing data and rolling back on failure."""
        backup_path = self.set_aside(target)
        try:
            self.move(source, target)
        except BaseException:
            if backup_path and not self.exists(target):
                self.move(backup_path, target)
            raise

    @contextmanager
    def replacing(self, target: str) -> Iterator[str]:
        """Yield an unused output path for creating or replacing the table at ``target``.

        An existing table stays in place until the new one is complete.
        """
        if not self.exists(target):
            yield target
            return
        with self.staging(self.parent(target)) as staging:
            yield f"{staging}/table"
            self.replace(f"{staging}/table", target)

    @contextmanager
    def staging(self, parent: str) -> Iterator[str]:
        """Yield a new hidden staging directory under ``parent`` and delete it on exit."""
        folder = f"{parent}/_staging-{uuid.uuid4().hex}"
        fs, hadoop_path = self._locate(folder)
        fs.mkdirs(hadoop_path)
        try:
            yield folder
        finally:
            fs.delete(hadoop_path, True)


def glob_escape(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return re.sub(r"([*?\[\]{}\\])", r"\\\1", path)


def decoded(path: Column) -> Column:
    """Percent-decode a segment of ``_metadata.file_path``, preserving plus signs."""
    return F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))
