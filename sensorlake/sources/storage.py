"""File operations on any Hadoop-compatible file system available to the Spark session."""

import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


class Storage:
    """Wrapper around the Hadoop file system that contains ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._path(path).getFileSystem(spark._jsc.hadoopConfiguration())

    def uri(self, path: str) -> str:
        """Return ``path`` as a fully qualified, percent-encoded URI."""
        return self._files.makeQualified(self._path(path)).toUri().toASCIIString()

    def qualified(self, path: str) -> str:
        """Return the fully qualified ``path``, which is independent of the working directory."""
        return self._files.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._files.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        return self._files.isFile(self._path(path))

    def names(self, directory: str) -> list[str]:
        """Return the sorted, non-hidden entries of ``directory``, or an empty list if it does not exist."""
        if not self.exists(directory):
            return []
        names = (
            status.getPath().getName()
            for status in self._files.listStatus(self._path(directory))
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def make_folder(self, directory: str) -> None:
        self._files.mkdirs(self._path(directory))

    @contextmanager
    def temporary_folder(self, parent: str, prefix: str) -> Iterator[str]:
        """Create a temporary directory under ``parent`` and delete it recursively on exit."""
        temp_dir = f"{parent}/{prefix}-{uuid.uuid4().hex}"
        self.make_folder(temp_dir)
        try:
            yield temp_dir
        finally:
            self._files.delete(self._path(temp_dir), True)

    def read_text(self, path: str) -> str:
        stream = self._files.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        stream = self._files.create(self._path(path), True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def set_modified(self, path: str, epoch_millis: int) -> None:
        self._files.setTimes(self._path(path), epoch_millis, -1)

    def publish(self, staging_dir: str, target: str) -> bool:
        """Rename the non-empty ``staging_dir`` to ``target``. Return False if ``target`` already exists.

        The existence check and rename are atomic on HDFS and POSIX file systems, so exactly one of two
        concurrent writers succeeds. Hadoop's default rename would move the source inside the target.
        """
        staging_dir = self.qualified(staging_dir)
        target = self.qualified(target)
        try:
            if target.startswith("file:"):
                os.rename(
                    staging_dir.removeprefix("file:"), target.removeprefix("file:")
                )
            else:
                self._rename_without_overwrite(staging_dir, target)
        except (OSError, Py4JJavaError):
            if not (self.exists(target) and self.exists(staging_dir)):
                raise
            return False
        return True

    def _rename_without_overwrite(self, source: str, target: str) -> None:
        hadoop_fs = self._spark._jvm.org.apache.hadoop.fs
        no_options = self._spark.sparkContext._gateway.new_array(
            hadoop_fs.Options.Rename, 0
        )
        context = hadoop_fs.FileContext.getFileContext(
            self._files.getUri(), self._files.getConf()
        )
        context.rename(self._path(source), self._path(target), no_options)
