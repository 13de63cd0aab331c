"""Small-file I/O through the Hadoop FileSystem API, so paths resolve as they do in `spark.read`."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory on any file system that the session is configured for."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path.rstrip("/")
        self._spark = spark
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._location = self._hadoop_path(self.path)
        self._fs = self._location.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self._spark, f"{self.path}/{name}")

    def qualified(self) -> str:
        """Return the fully qualified path, which is independent of the working directory."""
        return self._fs.makeQualified(self._location).toString()

    def create_temporary(self) -> None:
        """Create the directory, which must not exist, and delete it when the application exits."""
        if self._fs.exists(self._location):
            raise FileExistsError(self.path)
        self._fs.mkdirs(self._location)
        self._fs.deleteOnExit(self._location)

    def names(self) -> list[str]:
        """Return sorted non-hidden entry names, or an empty list if the directory is missing."""
        if not self._fs.exists(self._location):
            return []
        names = (
            status.getPath().getName() for status in self._fs.listStatus(self._location)
        )
        return sorted(name for name in names if not name.startswith((".", "_")))

    def contains(self, name: str) -> bool:
        return self._fs.exists(self._hadoop_path(self._location, name))

    def modified(self, name: str) -> float:
        """Return an entry's modification time in seconds since the epoch."""
        status = self._fs.getFileStatus(self._hadoop_path(self._location, name))
        return status.getModificationTime() / 1000

    def size(self) -> int:
        """Return the total size in bytes of all files in the directory."""
        return self._fs.getContentSummary(self._location).getLength()

    def delete(self) -> tuple[int, int]:
        """Recursively delete a directory the caller created; return its file and byte counts."""
        if not self._fs.exists(self._location):
            return 0, 0
        summary = self._fs.getContentSummary(self._location)
        self._fs.delete(self._location, True)
        return summary.getFileCount(), summary.getLength()

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._hadoop_path(self._location, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> bool:
        """Atomically create a text file. Return False if `name` already exists."""
        temp_path = self._hadoop_path(self._location, f"_{uuid.uuid4().hex}")
        target_path = self._hadoop_path(self._location, name)
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        return not self.contains(name) and self._fs.rename(temp_path, target_path)
