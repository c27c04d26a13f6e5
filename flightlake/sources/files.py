"""Small-file I/O through the Hadoop API, which works on every file system Spark supports."""

from __future__ import annotations

from contextlib import closing
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamReader


def create_file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Create a stream reader that ingests every new file regardless of its modification time.

    By default Spark ignores files more than a week older than the newest one, such as backfill
    files copied with their timestamps preserved.
    """
    return spark.readStream.option("maxFileAge", "36500d")


def read_file_prefix(
    spark: SparkSession, uri: str, max_bytes: int
) -> tuple[str, bytes]:
    """Return the path and up to ``max_bytes`` leading bytes of a file from ``inputFiles()``.

    Both match a Spark scan: the path equals ``_metadata.file_path`` and the bytes are decompressed.
    """
    path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
    codec_streams = getattr(
        spark._jvm, "org.apache.spark.sql.execution.datasources.CodecStreams"
    )
    path = path_class(unquote(uri))
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    with closing(codec_streams.createInputStream(hadoop_conf, path)) as stream:
        return path_class(path.toString()).toUri().toString(), bytes(
            stream.readNBytes(max_bytes)
        )


class SharedPath:
    """A file or directory on the Hadoop file system resolved from its URI."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._path_class(path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def uri(self) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._fs.makeQualified(self._path).toString()

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._fs.exists(self._path)

    def is_file(self) -> bool:
        """Return whether the path is a regular file."""
        return self._fs.isFile(self._path)

    def names(self) -> list[str]:
        """Return the directory's sorted entry names, or an empty list if it doesn't exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )

    def move_to(self, path: str) -> None:
        """Move the file or directory within its file system. ``path`` must not exist yet."""
        target = self._path_class(path)
        self._fs.mkdirs(target.getParent())
        if self._fs.exists(target) or not self._fs.rename(self._path, target):
            raise FileExistsError(f"{self.uri()} could not be moved to {path}")

    def remove_on_exit(self) -> None:
        """Delete the path on application exit. Use only for directories the application created."""
        self._fs.deleteOnExit(self._path)

    def read_text(self) -> str:
        """Read the entire file as UTF-8 text."""
        with closing(self._fs.open(self._path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def create_text(self, text: str) -> None:
        """Create the file atomically by renaming a staging file. It must not exist yet."""
        staging_path = self._path.suffix(f".{uuid4().hex}.draft")
        with closing(self._fs.create(staging_path, False)) as stream:
            stream.write(text.encode())
        if self.exists() or not self._fs.rename(staging_path, self._path):
            raise FileExistsError(f"{self.uri()} was written by another job first")
