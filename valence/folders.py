"""Directory operations on any Hadoop-compatible file system available to Spark."""

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


class Folder:
    """A directory path, resolved the same way as in Spark reads and writes. It need not exist."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._location = spark._jvm.org.apache.hadoop.fs.Path(path)
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._files = self._location.getFileSystem(hadoop_conf)

    def entries(self) -> list[str]:
        """List the names of the files and subdirectories in this directory, non-recursively."""
        if not self._files.exists(self._location):
            return []
        return [
            entry.getPath().getName()
            for entry in self._files.listStatus(self._location)
        ]

    def holds(self, relative_path: str) -> bool:
        """Return whether ``relative_path`` exists under this directory."""
        return self._files.exists(self._location.suffix(f"/{relative_path}"))

    def create(self) -> bool:
        """Create the directory if it is missing and return whether it now exists."""
        try:
            return self._files.mkdirs(self._location)
        except Py4JJavaError:
            return False

    def add_file(self, name: str, content: bytes) -> str:
        """Create a small file in the directory and return its URI."""
        stream = self._files.create(self._location.suffix(f"/{name}"), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        return f"{self.uri()}/{name}"

    def uri(self) -> str:
        """Return the normalized, fully qualified URI."""
        return self._files.makeQualified(self._location).toString()
