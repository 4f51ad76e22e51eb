"""Versioned output folders that are published atomically once complete.

Spark's ``overwrite`` mode deletes the old files before it writes new ones, and a failed
``append`` can leave partial output. Here every write goes to its own folder, such as
``00000003-append``, and is published with a marker file. Nothing is renamed or deleted, so this is
as safe on an object store as on HDFS. Each location supports only one writer at a time.
"""

from dataclasses import dataclass

from pyspark.sql import SparkSession

from tapehouse.errors import ConcurrentWriteError
from tapehouse.sources import filesystem

_PUBLISHED_MARKER = "_PUBLISHED"
_VERSION_DIGITS = 8
_FOLDER_PATTERN = "[0-9]" * _VERSION_DIGITS + "-*"


@dataclass(frozen=True)
class Version:
    """The output folder of a single write."""

    path: str

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    @property
    def number(self) -> int:
        return int(self.name[:_VERSION_DIGITS])

    @property
    def kind(self) -> str:
        return self.name[_VERSION_DIGITS + 1 :]


@dataclass(frozen=True)
class VersionedFolder:
    """The version history of one location, ordered oldest first."""

    spark: SparkSession
    path: str

    def started(self) -> list[Version]:
        """Return all versions, including unpublished ones."""
        version_paths = filesystem.glob(self.spark, f"{self.path}/{_FOLDER_PATTERN}")
        return [Version(path) for path in version_paths]

    def published(self) -> list[Version]:
        """Return the published versions."""
        marker_paths = filesystem.glob(
            self.spark, f"{self.path}/{_FOLDER_PATTERN}/{_PUBLISHED_MARKER}"
        )
        return [
            Version(path.removesuffix(f"/{_PUBLISHED_MARKER}")) for path in marker_paths
        ]

    def interrupted(self) -> Version | None:
        """Return the latest version if it is unpublished, otherwise None."""
        versions = self.started()
        return (
            versions[-1] if versions and versions[-1] not in self.published() else None
        )

    def next_version(self, kind: str) -> Version:
        """Return the version to use for the next write."""
        number = 1 + max((version.number for version in self.started()), default=0)
        return Version(f"{self.path}/{number:0{_VERSION_DIGITS}d}-{kind}")

    def publish(self, version: Version) -> None:
        """Make a completed version visible to readers, raising if a concurrent write has started."""
        if any(
            other.number >= version.number and other.name != version.name
            for other in self.started()
        ):
            raise ConcurrentWriteError(f"another job is writing to {self.path}")
        filesystem.create_marker(self.spark, f"{version.path}/{_PUBLISHED_MARKER}")
