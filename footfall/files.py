"""File system operations that Spark's readers and writers do not provide."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class HadoopFileSystem:
    """Wrapper around the Hadoop file system for ``location`` (local, HDFS or an object store)."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._jvm = spark._jvm
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def uri(self, path: str) -> str:
        """Return the normalised, fully qualified URI of a path."""
        qualified_path = self._system.makeQualified(self._path(path)).toString()
        return self._path(qualified_path).toUri().toASCIIString()

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at ``path``."""
        return self._system.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        """Return whether ``path`` is an existing regular file."""
        return self._system.isFile(self._path(path))

    def names(self, directory: str) -> list[str]:
        """List entry names in a constant number of JVM calls; empty if the directory is missing."""
        if not self.exists(directory):
            return []
        statuses = self._system.listStatus(self._path(directory))
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        listing = getattr(self._jvm, "org.apache.commons.lang3.ArrayUtils").toString(
            paths
        )
        return (
            f",{listing[1:-1]}".split(f",{paths[0].getParent()}/")[1:]
            if len(paths)
            else []
        )

    def parquet_rows(self, path: str) -> int:
        """Return the row count from a Parquet file's footer."""
        input_file_cls = getattr(
            self._jvm, "org.apache.parquet.hadoop.util.HadoopInputFile"
        )
        input_file = input_file_cls.fromPath(self._path(path), self._system.getConf())
        reader = getattr(self._jvm, "org.apache.parquet.hadoop.ParquetFileReader").open(
            input_file
        )
        try:
            return reader.getRecordCount()
        finally:
            reader.close()

    def make_folder(self, directory: str) -> None:
        """Create a directory and any missing parents."""
        self._system.mkdirs(self._path(directory))

    def make_temporary(self, directory: str) -> None:
        """Create a new directory that is deleted when the application exits."""
        if self.exists(directory):
            raise FileExistsError(directory)
        self.make_folder(directory)
        self._system.deleteOnExit(self._path(directory))

    def remove_own(self, directory: str) -> None:
        """Recursively delete a directory. The caller must have created it during this run."""
        self._system.delete(self._path(directory), True)

    def move(self, source: str, target: str) -> None:
        """Rename a directory to an unused path. If two writers race for the path, one fails.

        File systems never rename over a non-empty directory: they either reject the rename or
        nest the source inside the target.
        """
        nested_path = f"{target}/{source.rpartition('/')[2]}"
        if (
            self.exists(target)
            or not self._system.rename(self._path(source), self._path(target))
            or self.exists(nested_path)
        ):
            error_cls = FileExistsError if self.exists(target) else OSError
            raise error_cls(f"Could not move {source} to {target}.")

    def read_text(self, path: str) -> str:
        """Read text written by ``publish_text``."""
        stream = self._system.open(self._path(f"{path}/content"))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, directory: str, name: str, text: str) -> None:
        """Atomically write a short text under a new name, so readers never see a partial write."""
        staging_dir = f"{directory}/_draft-{uuid.uuid4().hex}"
        stream = self._system.create(self._path(f"{staging_dir}/content"), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(staging_dir, f"{directory}/{name}")
