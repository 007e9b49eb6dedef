"""Direct filesystem access from Python tasks via Arrow, for operations Spark's sources and sinks do not support."""

from __future__ import annotations

from dataclasses import dataclass
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

from clickdex.sources import filesystem

# Maps Hadoop ``fs.s3a.*`` settings to Arrow ``S3FileSystem`` arguments.
_S3_SETTINGS = {
    "access.key": "access_key",
    "secret.key": "secret_key",
    "session.token": "session_token",
    "endpoint": "endpoint_override",
    "endpoint.region": "region",
}


@dataclass(frozen=True)
class DirectFolder:
    """Maps a Spark ``path`` to its ``location`` on the Arrow filesystem ``system``."""

    system: fs.FileSystem
    path: str
    location: str

    def location_of(self, path: str) -> str:
        return self.location + path.removeprefix(self.path)

    def path_of(self, location: str) -> str:
        return self.path + location.removeprefix(self.location)


def direct_folder(spark: SparkSession, path: str) -> DirectFolder | None:
    """Resolve a file or directory for Arrow access, applying any mount table and the session's storage settings.

    Return None if Arrow cannot find or access the path, such as when only Hadoop has the connector or
    credentials. Callers must then proceed without direct access.
    """
    scheme, authority, uri_path = filesystem.resolved(spark, path)
    try:
        arrow_fs, location = _open_filesystem(spark, scheme, authority, uri_path)
        if arrow_fs.get_file_info(location).type == fs.FileType.NotFound:
            return None
    except (OSError, ImportError, pa.ArrowException):
        return None
    return DirectFolder(arrow_fs, filesystem.qualify_path(spark, path), location)


def _open_filesystem(
    spark: SparkSession, scheme: str, authority: str, uri_path: str
) -> tuple[fs.FileSystem, str]:
    if scheme == "hdfs":
        settings = filesystem.get_storage_settings(spark, "dfs.")
        return (
            fs.HadoopFileSystem(f"hdfs://{authority}", 0, extra_conf=settings),
            uri_path,
        )
    if scheme in ("s3", "s3a"):
        settings = filesystem.get_storage_settings(spark, "fs.s3a.")
        prefixes = "fs.s3a.", f"fs.s3a.bucket.{authority}."
        s3_options = (
            (name, settings.get(prefix + key))
            for prefix in prefixes
            for key, name in _S3_SETTINGS.items()
        )
        return (
            fs.S3FileSystem(**{name: value for name, value in s3_options if value}),
            authority + uri_path,
        )
    return fs.FileSystem.from_uri(f"{scheme}://{authority}{quote(uri_path)}")
