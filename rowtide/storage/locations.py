"""Paths on any file system that Spark can access: local disk, HDFS or an object store."""

from __future__ import annotations

from collections.abc import Mapping
from contextlib import closing
from copy import copy
from urllib.parse import quote, unquote
from uuid import uuid4

from pyspark.sql import SparkSession

_EMPTY_NAME = "%"


def gcs_service_account_settings(key_file: str) -> dict[str, str]:
    """Return the Hadoop settings for accessing ``gs://`` paths with a service account JSON key file."""
    # These settings follow the key file documentation of the Cloud Storage connector for Hadoop.
    return {
        "fs.gs.impl": "com.google.cloud.hadoop.fs.gcs.GoogleHadoopFileSystem",
        "fs.AbstractFileSystem.gs.impl": "com.google.cloud.hadoop.fs.gcs.GoogleHadoopFS",
        "fs.gs.auth.type": "SERVICE_ACCOUNT_JSON_KEYFILE",
        "fs.gs.auth.service.account.json.keyfile": key_file,
    }


def configure_storage(spark: SparkSession, settings: Mapping[str, str]) -> None:
    """Apply Hadoop file system settings to all subsequent reads and writes in the session."""
    for key, value in settings.items():
        spark.conf.set(key, value)


def folder_name(topic: str) -> str:
    """Encode a topic as a directory name.

    Topics come from the data, so they are escaped to prevent path traversal and hidden directories.
    """
    name = quote(topic, safe="") or _EMPTY_NAME
    return f"%{ord(name[0]):02X}{name[1:]}" if name[0] in "._" else name


def topic_location(spark: SparkSession, root: str | Location, topic: str) -> Location:
    """Return the directory of a topic's table."""
    return Location(spark, root) / folder_name(topic)


def list_topics(spark: SparkSession, root: str | Location) -> list[str]:
    """List the topics that have a :func:`topic_location` under the root."""
    return [
        "" if name == _EMPTY_NAME else unquote(name)
        for name in Location(spark, root).names()
    ]


class Location:
    """A file or directory path that may not exist yet. ``is_own`` is true if this run created it."""

    def __init__(self, spark: SparkSession, path: str | Location):
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        unqualified = self._hadoop_path(str(path))
        self._files = unqualified.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.path = self._files.makeQualified(unqualified).toString()
        self.is_own = isinstance(path, Location) and path.is_own

    def __str__(self) -> str:
        return self.path

    def __truediv__(self, name: str) -> Location:
        return self._at(f"{self.path}/{name}")

    def _at(self, path: str) -> Location:
        location = copy(self)
        location.path, location.is_own = path, self.is_own and ".." not in path.split(
            "/"
        )
        return location

    @property
    def _handle(self):
        return self._hadoop_path(self.path)

    @property
    def name(self) -> str:
        """The final path component."""
        return self.path.rsplit("/", 1)[-1]

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._files.exists(self._handle)

    def is_file(self) -> bool:
        """Return whether this path is an existing file."""
        return self._files.isFile(self._handle)

    def holds(self, other: Location) -> bool:
        """Return whether ``other`` is this location or one of its descendants."""
        return f"{other.path}/".startswith(f"{self.path}/")

    def size(self) -> int:
        """Return the total size in bytes of this file or directory tree."""
        return self._files.getContentSummary(self._handle).getLength()

    def names(self) -> list[str]:
        """List the sorted entry names, excluding dotfiles. A missing directory gives an empty list."""
        statuses = self._files.listStatus(self._handle) if self.exists() else ()
        names = (status.getPath().getName() for status in statuses)
        return sorted(name for name in names if not name.startswith("."))

    def glob(self, pattern: str) -> list[Location]:
        """Return the locations under this directory that match a Hadoop glob pattern."""
        matches = self._files.globStatus((self / pattern)._handle) or ()
        return [self._at(status.getPath().toString()) for status in matches]

    def touch(self) -> None:
        """Create an empty file, failing if it already exists."""
        self._files.create(self._handle, False).close()

    def write_text(self, text: str) -> None:
        """Write a small text file, failing if it already exists."""
        with closing(self._files.create(self._handle, False)) as stream:
            stream.write(text.encode())

    def read_text(self) -> str:
        """Read the contents of a small text file."""
        with closing(self._files.open(self._handle)) as stream:
            return stream.readAllBytes().decode()

    def move_to(self, target: Location) -> None:
        """Rename this file, creating the target's parent directories."""
        self._files.mkdirs(target._handle.getParent())
        if not self._files.rename(self._handle, target._handle):
            raise OSError(f"cannot move {self.path} to {target.path}")

    def new_child(self, prefix: str) -> Location:
        """Return a unique child location owned by this run. Only owned locations can be deleted."""
        child = self / f"{prefix}-{uuid4().hex}"
        child.is_own = True
        return child

    def discard(self) -> None:
        """Recursively delete a location created by :meth:`new_child`, or one of its descendants."""
        if not self.is_own:
            raise PermissionError(f"{self.path} was not made by this run")
        self._files.delete(self._handle, True)
