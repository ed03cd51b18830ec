"""File system helpers for listings, marker files, metadata files and renames on HDFS, object stores or local disk."""

from __future__ import annotations

from collections.abc import Iterable
from contextlib import closing
from functools import cached_property

from pyspark.sql import SparkSession


class HadoopFiles:
    """Wrapper around Spark's Hadoop client for file operations that the DataFrame API does not provide."""

    def __init__(self, spark: SparkSession):
        sc = spark.sparkContext
        self._gateway = sc._gateway
        self._hadoop = sc._jvm.org.apache.hadoop.fs
        self._jvm = sc._jvm
        self._path = self._hadoop.Path
        self._conf = sc._jsc.hadoopConfiguration()

    def _open(self, path: str):
        hadoop_path = self._path(path)
        return hadoop_path.getFileSystem(self._conf), hadoop_path

    def _open_plain(self, path: str):
        """Like :meth:`_open`, but bypass local checksum files, which would make a manually edited file unreadable."""
        fs, hadoop_path = self._open(path)
        return self._plain_disk if fs.getScheme() == "file" else fs, hadoop_path

    def uri(self, path: str) -> str:
        """Return the normalized, fully qualified URI in Spark's format, so that paths can be compared."""
        fs, hadoop_path = self._open(path)
        return self._path(fs.makeQualified(hadoop_path).toString()).toUri().toString()

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self._open(path)
        return fs.exists(hadoop_path)

    def read_text(self, path: str) -> str:
        fs, hadoop_path = self._open_plain(path)
        with closing(fs.open(hadoop_path)) as stream:
            return stream.readAllBytes().decode()

    def write_text(self, path: str, text: str) -> None:
        """Create or replace a small file via a temporary file and rename, so readers never see a partial write."""
        fs, temp_path = self._open_plain(f"{path}.new")
        with closing(fs.create(temp_path)) as stream:
            stream.write(text.encode())
        self.move(f"{path}.new", path)

    def names_in(self, folder: str) -> list[str]:
        """Return the sorted entry names in a directory, or an empty list if it does not exist."""
        fs, hadoop_path = self._open(folder)
        if not fs.exists(hadoop_path):
            return []
        return sorted(
            status.getPath().getName() for status in fs.listStatus(hadoop_path)
        )

    def make_folder(self, folder: str) -> None:
        fs, hadoop_path = self._open(folder)
        fs.mkdirs(hadoop_path)

    def mark(self, path: str) -> None:
        """Create an empty marker file. Creation is atomic, so it can signal that a step is complete."""
        fs, hadoop_path = self._open(path)
        fs.create(hadoop_path).close()

    def move(self, source: str, target: str) -> None:
        """Rename a file, overwriting the target. The rename is atomic where the file system supports it."""
        fs, target_path = self._open_plain(target)
        self._hadoop.FileUtil.rename(
            fs, self._path(source), target_path, self._overwriting
        )

    @cached_property
    def _overwriting(self):
        options = self._gateway.new_array(self._hadoop.Options.Rename, 1)
        options[0] = self._hadoop.Options.Rename.OVERWRITE
        return options

    @cached_property
    def _plain_disk(self):
        return self._hadoop.FileSystem.getLocal(self._conf).getRawFileSystem()

    def new_folder(self, path: str) -> OwnedFolder:
        """Create a directory that this run owns and may delete. Raise ``FileExistsError`` if the path exists."""
        if self.exists(path):
            raise FileExistsError(path)
        self.make_folder(path)
        return OwnedFolder(path, *self._open(path))


class OwnedFolder:
    """A directory created by :meth:`HadoopFiles.new_folder` in this run. The library deletes only such directories."""

    def __init__(self, path: str, fs, hadoop_path):
        self.path = path
        self._system = fs
        self._located = hadoop_path

    def discard(self) -> None:
        self._system.delete(self._located, True)

    def discard_inside(self, names: Iterable[str]) -> None:
        """Recursively delete the named entries that this run wrote to the directory."""
        for name in names:
            self._system.delete(self._located.suffix(f"/{name}"), True)
