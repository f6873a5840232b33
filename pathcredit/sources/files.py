"""Manage small metadata files on any Hadoop-compatible file system."""

from __future__ import annotations

import bisect
import json
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from typing import Any

from pyspark.sql import SparkSession


class Folder:
    """A folder on a Hadoop file system: local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._new_path(str(path))
        self._fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path: str = self._fs.makeQualified(hadoop_path).toString()

    def child(self, name: str) -> str:
        return f"{self.path.rstrip('/')}/{name}"

    def has(self, name: str) -> bool:
        return self._fs.exists(self._locate(name))

    def entries(self) -> list[str]:
        """List the names of the files and subfolders."""
        return [
            e.getPath().getName()
            for e in self._fs.listStatus(self._new_path(self.path))
        ]

    def files(self) -> dict[str, int]:
        """Return the name and size in bytes of each file directly in the folder."""
        entries = self._fs.listStatus(self._new_path(self.path))
        return {
            entry.getPath().getName(): entry.getLen()
            for entry in entries
            if entry.isFile()
        }

    def size(self) -> int:
        """Return the total size in bytes of the folder, including subfolders."""
        return self._fs.getContentSummary(self._new_path(self.path)).getLength()

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file or subfolder. Fails if the destination already exists."""
        if self.has(new_name) or not self._fs.rename(
            self._locate(name), self._locate(new_name)
        ):
            raise FileExistsError(self.child(new_name))

    def read_json(self, name: str) -> Any:
        with closing(self._fs.open(self._locate(name))) as stream:
            return json.loads(bytes(stream.readAllBytes()))

    def create_json(self, name: str, content: Any) -> None:
        """Create a JSON file atomically. An existing file is never overwritten."""
        temp_name = f".{uuid.uuid4().hex}.draft"
        with closing(self._fs.create(self._locate(temp_name), False)) as stream:
            stream.write(bytearray(json.dumps(content).encode()))
        self.rename(temp_name, name)

    @contextmanager
    def temporary_subfolder(self) -> Iterator[str]:
        """Create a uniquely named subfolder, and delete only that subfolder on exit."""
        name = f"temporary-{uuid.uuid4().hex}"
        temp_path = self._locate(name)
        self._fs.mkdirs(temp_path)
        try:
            yield self.child(name)
        finally:
            self._fs.delete(temp_path, True)

    def _locate(self, name: str) -> Any:
        return self._new_path(self.child(name))


class VersionedFolder:
    """A folder with atomic, versioned commits.

    Data is written to a new subfolder and becomes visible once a numbered manifest references it.
    An interrupted write leaves the latest version intact, and nothing is ever deleted.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._manifests = Folder(spark, f"{path}/_versions")
        self.path = self._manifests.path.rpartition("/")[0]

    def latest(self) -> tuple[int, dict[str, Any] | None]:
        """Return the latest version and its manifest, or ``(0, None)`` before the first commit."""
        bound = 1
        while not self._is_free(bound):
            bound *= 2
        version = (
            bisect.bisect_left(range(bound), True, lo=bound // 2 + 1, key=self._is_free)
            - 1
        )
        return version, self.manifest(version) if version else None

    def manifest(self, version: int) -> dict[str, Any]:
        return self._manifests.read_json(_manifest_name(version))

    def publish(self, version: int, manifest: dict[str, Any]) -> None:
        """Commit ``manifest`` as ``version``. Fails if another writer committed that version."""
        self._manifests.create_json(_manifest_name(version), manifest)

    def new_folder(self, prefix: str) -> str:
        """Generate a unique subfolder name."""
        return f"{prefix}-{uuid.uuid4().hex}"

    def resolve(self, folder: str) -> str:
        """Return the full path of a subfolder."""
        return f"{self.path}/{folder}"

    def _is_free(self, version: int) -> bool:
        return not self._manifests.has(_manifest_name(version))


def _manifest_name(version: int) -> str:
    return f"{version:010d}.json"
