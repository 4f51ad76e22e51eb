"""Path utilities built on the Hadoop FileSystem API, so they work on any file system Spark can read."""

import re
import uuid
from collections.abc import Iterable
from contextlib import closing

from pyspark.sql import SparkSession

_IN_PROGRESS_SUFFIX = ".writing"


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a regular file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.isFile(hadoop_path)


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match ``pattern``, in ascending order."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
    )


def without_wildcards(path: str) -> str:
    """Escape the glob metacharacters in ``path`` so that it matches literally."""
    return re.sub(r"([\\*?{}\[\]])", r"\\\1", path)


def qualified_uri(spark: SparkSession, path: str) -> str:
    """Return ``path`` as an absolute, percent-encoded URI without its scheme and host."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().getRawPath()


def get_local_path(spark: SparkSession, path: str) -> str | None:
    """Return the OS path for ``path``, or None if it is not on the local file system."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    uri = fs.makeQualified(hadoop_path).toUri()
    return uri.getPath() if uri.getScheme() == "file" else None


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file, failing if it already exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.create(hadoop_path, False).close()


def create_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def concatenate(
    spark: SparkSession, header: bytes, part_paths: Iterable[str], path: str
) -> None:
    """Write ``header`` followed by the files in ``part_paths`` to ``path``, overwriting it.

    A marker file exists during the write so that ``is_partially_written`` can detect an interruption.
    """
    cached_fs, hadoop_path = _get_fs_and_path(spark, path)
    hadoop = getattr(spark._jvm, "org.apache.hadoop")
    hadoop_conf = spark._jsc.hadoopConfiguration()
    with closing(
        hadoop.fs.FileSystem.newInstance(cached_fs.getUri(), hadoop_conf)
    ) as fs:
        # A checksum file would make the file unreadable after a manual edit.
        fs.setWriteChecksum(False)
        fs.create(hadoop_path.suffix(_IN_PROGRESS_SUFFIX)).close()
        with closing(fs.create(hadoop_path)) as output_stream:
            output_stream.write(header)
            for source_fs, source_path in (
                _get_fs_and_path(spark, part_path) for part_path in part_paths
            ):
                with closing(source_fs.open(source_path)) as input_stream:
                    hadoop.io.IOUtils.copyBytes(
                        input_stream, output_stream, hadoop_conf, False
                    )
        fs.delete(hadoop_path.suffix(_IN_PROGRESS_SUFFIX), False)


def is_partially_written(spark: SparkSession, path: str) -> bool:
    """Return whether ``concatenate`` started writing this file but did not finish."""
    return exists(spark, path + _IN_PROGRESS_SUFFIX)


class TemporaryFolder:
    """A uniquely named folder under ``parent``, deleted on ``remove`` or when Spark exits."""

    def __init__(self, spark: SparkSession, parent: str):
        self.path = f"{parent.rstrip('/')}/tapehouse-{uuid.uuid4().hex}"
        self._filesystem, self._located = _get_fs_and_path(spark, self.path)
        self._filesystem.mkdirs(self._located)
        self._filesystem.deleteOnExit(self._located)

    def remove(self) -> None:
        """Delete the folder immediately."""
        self._filesystem.delete(self._located, True)
        self._filesystem.cancelDeleteOnExit(self._located)
