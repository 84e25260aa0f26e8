"""Writing, reading and listing files from inside tasks."""

from __future__ import annotations

import logging
import os
import posixpath
import time
import uuid
from collections import defaultdict
from collections.abc import Iterable, Iterator
from contextlib import suppress
from itertools import groupby
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs, parquet

from emberline.kernels.arrays import group_sizes, group_offsets

# The table, in a folder of images, to which tasks add the name and size of each that they write.
MANIFEST_NAME = "_manifest"

# Most bytes that a name may have on common file systems.
_MAX_NAME_BYTES = 255

# Seconds to wait before each attempt at writing a file that may fail.
_RETRY_DELAYS = (0, 0.05, 0.25)


class SharedFolder:
    """A folder on storage that all executors reach, given as a fully qualified Hadoop path."""

    def __init__(self, path: str) -> None:
        scheme, _, location = path.partition(":")
        scheme = {"s3a": "s3"}.get(scheme, scheme)
        self.storage, self.root = fs.FileSystem.from_uri(
            f"{scheme}:{quote(location, safe='/:@')}"
        )
        self._created: set[str] = set()

    def write(self, name: str, chunks: Iterable[bytes]) -> None:
        """Write a file whole or not at all, so that a retried task may safely write it again."""
        if {"", ".", ".."} & set(name.split("/")):
            raise ValueError(f"{name!r} does not name a file inside {self.root}")
        target = f"{self.root}/{name}"
        parent = posixpath.dirname(target)
        self._make_folder(parent)
        draft = f"{parent}/.{uuid.uuid4().hex}.draft"
        try:
            with self.storage.open_output_stream(draft, compression=None) as stream:
                stream.writelines(chunks)
            self.storage.move(draft, target)
        except (OSError, ValueError):
            with suppress(OSError):
                self.storage.delete_file(draft)
            raise

    def try_write(self, name: str, content: bytes) -> bool:
        """Write a file and tell if that worked. Only a folder that takes no file at all raises."""
        for pause in _RETRY_DELAYS:
            time.sleep(pause)
            try:
                self.write(name, [content])
                return True
            except (OSError, ValueError) as error:
                logging.getLogger("emberline").warning(
                    "Could not write %s: %s", name, error
                )
        trial = f".{uuid.uuid4().hex}.trial"
        self.write(trial, [content])
        self.storage.delete_file(f"{self.root}/{trial}")
        return False

    def describe(self, name: str) -> tuple[int, int] | None:
        """The size and modification time in microseconds of a file, if there is one."""
        parts = name.split("/")
        if (
            "\0" in name
            or ".." in parts
            or any(len(p.encode()) > _MAX_NAME_BYTES for p in parts)
        ):
            return None
        info = self.storage.get_file_info(f"{self.root}/{name}")
        return (info.size, info.mtime_ns // 1000) if info.is_file else None

    def read(self, name: str) -> bytes | None:
        """The content of a file, if there is one."""
        if self.describe(name) is None:
            return None
        with self.storage.open_input_stream(
            f"{self.root}/{name}", compression=None
        ) as stream:
            return stream.read()

    def set_aside(self, name: str, into: str) -> bool:
        """Move a file to the subfolder ``into``, unless it is gone or was put there before."""
        if self.describe(f"{into}/{name}") or not self.describe(name):
            return False
        kept = f"{self.root}/{into}/{name}"
        self._make_folder(posixpath.dirname(kept))
        self.storage.move(f"{self.root}/{name}", kept)
        return True

    def _make_folder(self, path: str) -> None:
        if path not in self._created:
            self.storage.create_dir(path)
            self._created.add(path)

    def files(self) -> Iterator[tuple[str, int, int]]:
        """The name, size and modification time in microseconds of each file directly inside."""
        if isinstance(self.storage, fs.LocalFileSystem):
            # Unlike PyArrow, this streams the listing of a very large folder.
            with os.scandir(self.root) as entries:
                for entry in filter(os.DirEntry.is_file, entries):
                    yield entry.name, entry.stat().st_size, entry.stat().st_mtime_ns // 1000
        else:
            for info in self.storage.get_file_info(fs.FileSelector(self.root)):
                if info.is_file:
                    yield info.base_name, info.size, info.mtime_ns // 1000


class ImageFolder(SharedFolder):
    """A folder that records the images written to it, each in the manifest that lies beside it.

    A task that dies before it has done so is run again, and then records the same names.
    """

    def __init__(self, path: str) -> None:
        super().__init__(path)
        self._unrecorded: dict[str, list[dict]] = defaultdict(list)

    def try_write(self, name: str, content: bytes) -> bool:
        if written := super().try_write(name, content):
            parent, file_name = posixpath.split(name)
            self._unrecorded[parent].append(
                {"file_name": file_name, "size_bytes": len(content)}
            )
        return written

    def record(self) -> None:
        """Add a part to each manifest for the images written since the last call."""
        while self._unrecorded:
            (parent, files), part = self._unrecorded.popitem(), pa.BufferOutputStream()
            parquet.write_table(pa.Table.from_pylist(files), part)
            name = posixpath.join(
                parent, MANIFEST_NAME, f"part-{uuid.uuid4().hex}.parquet"
            )
            self.write(name, [part.getvalue()])


def write_text_files(
    batches: Iterable[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    """From rows sorted by ``path``, write each file as its ``head`` and then each ``line``."""
    target = SharedFolder(folder)
    for path, pieces in groupby(_iter_text_chunks(batches), key=lambda piece: piece[0]):
        target.write(path, (text.encode() for _, text in pieces))
        yield pa.record_batch({"path": [path]})


def _iter_text_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[str, str]]:
    current = None
    for batch in filter(len, batches):
        sizes = group_sizes(batch, ["path"])
        for start, size in zip(group_offsets(sizes), sizes):
            path = batch["path"][start].as_py()
            if path != current:
                current = path
                yield path, batch["head"][start].as_py()
            yield path, "".join(batch["line"].slice(start, size).to_pylist())
