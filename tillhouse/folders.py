"""Small-file I/O and directory listing on any file system that Spark can read (HDFS, object stores, local)."""

from uuid import uuid4

from pyspark.sql import SparkSession

from tillhouse.session import new_shared_path


class Folder:
    """A directory accessed using the session's Hadoop configuration. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._hadoop_path(path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        self._path = self._fs.makeQualified(self._hadoop_path(path))
        self.uri: str = self._path.toString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def names(self) -> list[str]:
        """Return sorted entry names. As in Spark, names starting with a dot or underscore are skipped as hidden."""
        return sorted(self.sizes())

    def sizes(self) -> dict[str, int]:
        """Return the size in bytes of each non-hidden entry. Directory sizes are not meaningful."""
        statuses = self._fs.listStatus(self._path) if self.exists() else ()
        entries = ((status.getPath().getName(), status) for status in statuses)
        return {
            name: status.getLen()
            for name, status in entries
            if not name.startswith((".", "_"))
        }

    def outermost_files(self) -> set[str]:
        """Return the URIs of the first and last non-hidden entries by name, if they are files.

        Avoids fetching the full listing into Python. If the path is itself a file, returns only its URI.
        """
        if self._fs.isFile(self._path):
            return {self.uri}
        statuses = self._fs.globStatus(self._hadoop_path(self._path, "[^._]*"))
        first_and_last = (statuses[0], statuses[len(statuses) - 1]) if statuses else ()
        return {
            status.getPath().toString() for status in first_and_last if status.isFile()
        }

    def size(self) -> int:
        """Return the total size in bytes of all files under the path."""
        return self._fs.getContentSummary(self._path).getLength()

    def has(self, name: str) -> bool:
        return self._fs.exists(self._hadoop_path(self._path, name))

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._hadoop_path(self._path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically. An existing file is never overwritten."""
        temp_path = self._hadoop_path(self._path, f"_draft-{uuid4().hex}")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.has(name) or not self._fs.rename(
            temp_path, self._hadoop_path(self._path, name)
        ):
            raise FileExistsError(f"{self.uri}/{name}")


class ScratchFolder(Folder):
    """A temporary directory created by this run on shared storage. No other kind of folder is ever deleted."""

    def __init__(self, spark: SparkSession) -> None:
        super().__init__(spark, new_shared_path(spark, "scratch"))
        self._fs.mkdirs(self._path)
        self._fs.deleteOnExit(self._path)

    def remove(self) -> None:
        """Delete the directory now rather than on application exit."""
        self._fs.delete(self._path, True)
        self._fs.cancelDeleteOnExit(self._path)
