"""Basic file operations for any Hadoop-compatible file system that Spark can access.

Deletion is limited to this process's own marker files and the contents of its scratch directories.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from farebox.session import find_owned_scratch_dirs


class FileSystemClient:
    def __init__(self, spark: SparkSession):
        self._jvm = spark._jvm
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._conf = spark._jsparkSession.sessionState().newHadoopConf()

    def _open(self, path: str):
        hadoop_path = self._path(path)
        return hadoop_path.getFileSystem(self._conf), hadoop_path

    def qualified(self, path: str) -> str:
        """Return the fully qualified form of ``path``, including its scheme."""
        fs, hadoop_path = self._open(path)
        return fs.makeQualified(hadoop_path).toString()

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self._open(path)
        return fs.exists(hadoop_path)

    def is_file(self, path: str) -> bool:
        fs, hadoop_path = self._open(path)
        return fs.isFile(hadoop_path)

    def names(self, directory: str) -> list[str]:
        """Return the sorted entry names in a directory, or an empty list if it doesn't exist."""
        fs, hadoop_path = self._open(directory)
        if not fs.exists(hadoop_path):
            return []
        # Fetch the listing as a single "{path,path}" string: one Py4J call per entry is slow for large directories.
        paths = self._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
            fs.listStatus(hadoop_path)
        )
        listing = self._jvm.org.apache.commons.lang3.ArrayUtils.toString(paths)
        return sorted(
            f",{listing[1:-1]}".split(f",{fs.makeQualified(hadoop_path)}/")[1:]
        )

    def times(self, directory: str) -> dict[str, float]:
        """Return the modification time of each entry in a small directory, in seconds by the file system's clock."""
        fs, hadoop_path = self._open(directory)
        return {
            status.getPath().getName(): status.getModificationTime() / 1000
            for status in fs.listStatus(hadoop_path)
        }

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of everything under a directory."""
        fs, hadoop_path = self._open(path)
        return fs.getContentSummary(hadoop_path).getLength()

    def make_folder(self, path: str) -> None:
        fs, hadoop_path = self._open(path)
        if not fs.mkdirs(hadoop_path):
            raise OSError(f"Could not create {path}.")

    def rename(self, source: str, target: str) -> None:
        fs, hadoop_path = self._open(source)
        if not fs.rename(hadoop_path, self._path(target)):
            raise OSError(f"Could not move {source} to {target}.")

    def remove_scratch(self, path: str) -> None:
        """Delete a directory inside one of this process's scratch directories; otherwise raise ``PermissionError``."""
        target = self.qualified(path)
        if not any(
            target.startswith(f"{self.qualified(scratch_dir)}/")
            for scratch_dir in find_owned_scratch_dirs(target)
        ):
            raise PermissionError(
                f"{path} wasn't made by this run, so it is left for its owner to remove."
            )
        fs, hadoop_path = self._open(target)
        if not fs.delete(hadoop_path, True):
            raise OSError(f"Could not remove {path}.")

    def touch(self, path: str, again: bool = False) -> None:
        """Create an empty marker file. If it already exists, overwrite it when ``again`` is set and fail otherwise."""
        fs, hadoop_path = self._open(path)
        fs.create(hadoop_path, again).close()

    @contextmanager
    def marker(self, directory: str, prefix: str) -> Iterator[str]:
        """Create a uniquely named empty marker file, yield its name, and delete it on exit."""
        name = f"{prefix}-{uuid.uuid4().hex}"
        fs, hadoop_path = self._open(f"{directory}/{name}")
        fs.create(hadoop_path, False).close()
        try:
            yield name
        finally:
            fs.delete(hadoop_path, False)

    def write_text(self, path: str, text: str) -> None:
        """Create a small text file atomically by writing a temporary file and renaming it."""
        directory, _, name = path.rpartition("/")
        fs, hadoop_path = self._open(
            temp_path := f"{directory}/.{name}.{uuid.uuid4().hex}"
        )
        stream = fs.create(hadoop_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(temp_path, path)

    def read_text(self, path: str) -> str:
        fs, hadoop_path = self._open(path)
        stream = fs.open(hadoop_path)
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    def numbers(self, directory: str) -> list[int]:
        """Return the numeric entry names in a directory as integers, in ascending order."""
        return sorted(map(int, filter(str.isdigit, self.names(directory))))
