"""Small-file operations on any Hadoop-compatible file system."""

from uuid import uuid4

from pyspark.sql import SparkSession


class HadoopPath:
    """A path, such as ``hdfs://`` or ``s3a://``, resolved with the session's Hadoop config."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def uri_path(self) -> str:
        """Return the absolute, URI-encoded path without the scheme or host."""
        return self._fs.makeQualified(self._path).toUri().getRawPath()

    def child_names(self) -> list[str]:
        """Return the entry names in this directory, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return [
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        ]

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, text: str) -> None:
        """Write a new file, failing if it already exists."""
        stream = self._fs.create(self._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def rename(self, target: "HadoopPath") -> None:
        """Rename this file, failing if ``target`` already exists."""
        if target.exists() or not self._fs.rename(self._path, target._path):
            raise FileExistsError(target._path.toString())


class ManagedDirectory(HadoopPath):
    """A new, uniquely named directory. Only managed directories are ever deleted."""

    def __init__(self, spark: SparkSession, parent: str, label: str = "scratch"):
        self.path = f"{parent}/{label}-{uuid4().hex}"
        super().__init__(spark, self.path)

    def remove(self) -> None:
        self._fs.delete(self._path, True)

    def remove_on_exit(self) -> None:
        self._fs.mkdirs(self._path)
        self._fs.deleteOnExit(self._path)
