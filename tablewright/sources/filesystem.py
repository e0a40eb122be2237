"""File operations missing from the DataFrame API, for any file system that Spark supports."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import closing
from typing import NamedTuple

from pyspark.sql import SparkSession

# Metadata files written alongside the data: commit markers, summaries and checksums.
_MARKER_FILE_PATTERN = re.compile(
    r"_SUCCESS|_(common_)?metadata|_(started|committed)_\d+|\..*\.crc|\.DS_Store"
)


def literal_path(path: str) -> str:
    """Escape glob characters so that Spark's readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def is_hidden(name: str) -> bool:
    """Return whether Spark's readers ignore a file or folder with this name."""
    return name.startswith(".") or (name.startswith("_") and "=" not in name)


class SkippedFile(NamedTuple):
    """A file that Spark's readers skip because it is ``empty`` or its path is hidden."""

    uri: str
    modified_millis: int
    empty: bool


class Folder:
    """A folder on local disk, HDFS or an object store. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._to_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._to_path(path)
        self._files = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path: str = self._files.makeQualified(hadoop_path).toString()

    def path_of(self, name: str) -> str:
        return f"{self.path}/{name}"

    def exists(self) -> bool:
        return self._files.exists(self._to_path(self.path))

    def has(self, name: str) -> bool:
        return self._files.exists(self._entry(name))

    def names(self) -> list[str]:
        statuses = (
            self._files.listStatus(self._to_path(self.path)) if self.exists() else []
        )
        return sorted(status.getPath().getName() for status in statuses)

    def size(self) -> int:
        """Return the total size in bytes of all files, including those in subfolders."""
        return self._files.getContentSummary(self._to_path(self.path)).getLength()

    def skipped_files(
        self, num_visible: int, empty_content: bytes = b""
    ) -> Iterator[SkippedFile]:
        """Recursively yield non-marker files skipped by a reader that found ``num_visible`` files.

        A file whose bytes equal ``empty_content`` is treated as empty.
        """
        hadoop_path = self._to_path(self.path)
        num_files = self._files.getContentSummary(hadoop_path).getFileCount()
        if num_files > num_visible and num_files > num_visible + self.has("_SUCCESS"):
            yield from self._skipped_below(hadoop_path, empty_content, hidden=False)

    def move_to(self, target: Folder) -> None:
        """Move this folder to ``target``, which must not exist."""
        target_path = self._to_path(target.path)
        self._files.mkdirs(target_path.getParent())
        if target.exists() or not self._files.rename(
            self._to_path(self.path), target_path
        ):
            raise OSError(f"Could not move {self.path} to {target.path}.")

    def read_text(self, name: str) -> str:
        return self._read(self._entry(name)).decode()

    def create_text(self, name: str, text: str) -> bool:
        """Create a text file atomically. Return False if it already exists."""
        temp_path = self._entry(f".{uuid.uuid4().hex}.draft")
        with closing(self._files.create(temp_path, False)) as stream:
            stream.write(text.encode())
        created = not self.has(name) and self._files.rename(
            temp_path, self._entry(name)
        )
        if not created:
            self._files.delete(temp_path, False)
        return created

    def _entry(self, name: str):
        return self._to_path(self.path_of(name))

    def _skipped_below(
        self, root, empty_content: bytes, hidden: bool
    ) -> Iterator[SkippedFile]:
        for status in self._files.listStatus(root):
            path = status.getPath()
            if _MARKER_FILE_PATTERN.fullmatch(name := path.getName()):
                continue
            if status.isDirectory():
                yield from self._skipped_below(
                    path, empty_content, hidden or is_hidden(name)
                )
                continue
            size = status.getLen()
            empty = size == 0 or (
                size == len(empty_content) and self._read(path) == empty_content
            )
            if empty or hidden or is_hidden(name):
                uri = self._to_path(path.toString()).toUri().toString()
                yield SkippedFile(uri, status.getModificationTime(), empty)

    def _read(self, path) -> bytes:
        with closing(self._files.open(path)) as stream:
            return bytes(stream.readAllBytes())


class UniqueFolder(Folder):
    """A folder with a unique random name. The library only ever deletes folders of this type."""

    def __init__(self, spark: SparkSession, parent: str, label: str) -> None:
        prefix = re.sub("[^A-Za-z0-9]+", "_", label).strip("_")[:60] or "data"
        super().__init__(spark, f"{parent}/{prefix}-{uuid.uuid4().hex}")

    def rename_entry(self, name: str, new_name: str) -> None:
        if not self._files.rename(self._entry(name), self._entry(new_name)):
            raise OSError(f"Could not rename {self.path_of(name)} to {new_name}.")

    def remove_entry(self, name: str) -> None:
        self._files.delete(self._entry(name), True)

    def remove(self) -> None:
        self._files.delete(self._to_path(self.path), True)

    def remove_at_exit(self) -> None:
        self._files.deleteOnExit(self._to_path(self.path))
