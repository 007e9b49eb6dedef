"""File system helpers that work on any Hadoop file system configured for the Spark session."""

from __future__ import annotations

import uuid
from contextlib import closing

from pyspark.sql import SparkSession


def _hadoop_fs_class(spark: SparkSession, name: str):
    return getattr(spark._jvm, f"org.apache.hadoop.fs.{name}")


def _hadoop_conf(spark: SparkSession):
    return spark._jsparkSession.sessionState().newHadoopConf()


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = _hadoop_fs_class(spark, "Path")(path)
    return hadoop_path.getFileSystem(_hadoop_conf(spark)), hadoop_path


def get_storage_settings(spark: SparkSession, prefix: str) -> dict[str, str]:
    """Return the session's Hadoop configuration entries whose keys start with ``prefix``."""
    return {
        prefix + key: value
        for key, value in _hadoop_conf(spark).getPropsWithPrefix(prefix).items()
    }


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` fully qualified with its scheme, so it resolves the same way on every node."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def resolved(spark: SparkSession, path: str) -> tuple[str, str, str]:
    """Resolve an existing file or directory through any mount table and return its scheme, authority and path."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if not fs.exists(hadoop_path):
        raise FileNotFoundError(f"{path} does not exist")
    uri = fs.resolvePath(hadoop_path).toUri()
    return uri.getScheme(), uri.getAuthority() or "", uri.getPath()


def glob_to_segment_regexes(spark: SparkSession, pattern: str) -> list[list[str]]:
    """Expand a relative Hadoop glob and return, for each alternative, one regex per path segment."""
    alternatives = (
        filter(None, glob.split("/"))
        for glob in _hadoop_fs_class(spark, "GlobExpander").expand(pattern)
    )
    return [
        [
            _hadoop_fs_class(spark, "GlobPattern").compile(segment).pattern()
            for segment in segments
        ]
        for segments in alternatives
    ]


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    if not fs.exists(hadoop_path) or not (
        paths := _hadoop_fs_class(spark, "FileUtil").stat2Paths(
            fs.listStatus(hadoop_path)
        )
    ):
        return []
    # Fetch all paths as one string, because a Py4J call per entry would take longer than the listing itself.
    joined_paths = getattr(spark._jvm, "org.apache.commons.lang3.ArrayUtils").toString(
        paths
    )[1:-1]
    return sorted(f",{joined_paths}".split(f",{paths[0].getParent().toString()}/")[1:])


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, failing if it exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(text.encode())


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty file, failing if it exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.create(hadoop_path, False).close()


def publish(spark: SparkSession, draft: str, path: str) -> None:
    """Rename the staging directory ``draft`` to ``path``, failing if the destination exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(f"{path} already exists")
    if not fs.rename(_get_filesystem_and_path(spark, draft)[1], hadoop_path):
        raise OSError(f"could not rename {draft} to {path}")


class TemporaryFolder:
    """A temporary directory under ``parent``, deleted by :meth:`remove` or on application exit. ``parent`` is kept."""

    def __init__(self, spark: SparkSession, parent: str):
        self.path = f"{parent}/clickdex-temporary-{uuid.uuid4().hex}"
        self._system, self._location = _get_filesystem_and_path(spark, self.path)
        self._system.mkdirs(self._location)
        self._system.deleteOnExit(self._location)

    def remove(self) -> None:
        self._system.delete(self._location, True)
        self._system.cancelDeleteOnExit(self._location)
