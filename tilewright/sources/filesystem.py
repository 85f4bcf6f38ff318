"""File operations that Spark's readers and writers do not provide, for any Hadoop-compatible file system."""

from __future__ import annotations

import re
import uuid

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


class FileSystem:
    """A wrapper around the Hadoop file system for ``location``."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._gateway = spark.sparkContext._gateway
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        self._settings = spark._jsc.hadoopConfiguration()
        self._path = self._hadoop.Path
        self._fs = self._path(location).getFileSystem(self._settings)

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def list_names(self, folder: str) -> list[str]:
        """Return the sorted entry names in a folder, excluding those that Spark treats as hidden."""
        if not self.exists(folder):
            raise FileNotFoundError(folder)
        names = (
            status.getPath().getName()
            for status in self._fs.listStatus(self._path(folder))
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, path: str, text: str) -> None:
        """Atomically create a file containing ``text``. Raises ``FileExistsError`` if ``path`` already exists."""
        target = self._path(path)
        temp_path = self._draft_beside(target)
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if self._fs.exists(target) or not self._fs.rename(temp_path, target):
            raise FileExistsError(path)

    def copy_in(self, source: str, target: str) -> None:
        """Copy a file from any file system to ``target``, which may be an existing file but not a folder.

        The data is copied to a temporary sibling and then renamed, so an interruption leaves the existing file intact.
        """
        src, dst = self._path(source), self._path(target)
        if self._fs.isDirectory(dst):
            raise IsADirectoryError(target)
        temp_path = self._draft_beside(dst)
        self._hadoop.FileUtil.copy(
            src.getFileSystem(self._settings),
            src,
            self._fs,
            temp_path,
            False,
            self._settings,
        )
        self._rename_over(temp_path, dst)

    def make_temporary_folder(self, parent: str, prefix: str) -> str:
        """Create a uniquely named folder that is deleted when the application exits."""
        folder = f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
        self._fs.mkdirs(self._path(folder))
        self._fs.deleteOnExit(self._path(folder))
        return folder

    def _draft_beside(self, target: JavaObject) -> JavaObject:
        return self._path(
            self._fs.makeQualified(target).getParent(), f"_{uuid.uuid4().hex}"
        )

    def _rename_over(self, source: JavaObject, target: JavaObject) -> None:
        """Rename over ``target``. A local rename replaces it atomically; HDFS and object stores need ``OVERWRITE``."""
        if self._fs.getUri().getScheme() == "file" and self._fs.rename(source, target):
            return
        options = self._gateway.new_array(self._hadoop.Options.Rename, 1)
        options[0] = self._hadoop.Options.Rename.OVERWRITE
        self._hadoop.FileContext.getFileContext(
            self._fs.getUri(), self._settings
        ).rename(source, target, options)
