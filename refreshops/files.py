"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class Folder:
    """A directory on the Hadoop file system resolved from its path or URI."""

    def __init__(self, spark: SparkSession, root: str):
        self._root = str(root).rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._files = self._hadoop_path(self._root).getFileSystem(conf)
        self._scratches: dict[str, JavaObject] = {}

    def path(self, *parts: str) -> str:
        """Join path components onto the root directory."""
        return "/".join((self._root, *parts))

    def uri(self, *parts: str) -> str:
        """Return the fully qualified URI of a path, regardless of how the root was specified."""
        return self._files.makeQualified(self._located(*parts)).toString()

    def exists(self, *parts: str) -> bool:
        """Return whether a file or subdirectory exists."""
        return self._files.exists(self._located(*parts))

    def is_file(self, *parts: str) -> bool:
        """Return whether the path is an existing file rather than a directory."""
        return self._files.isFile(self._located(*parts))

    def children(self, *parts: str) -> list[str]:
        """Return a subdirectory's sorted entry names, or an empty list if it does not exist."""
        if not self.exists(*parts):
            return []
        statuses = self._files.listStatus(self._located(*parts))
        return sorted(status.getPath().getName() for status in statuses)

    def size(self, *parts: str) -> int:
        """Return the size of a file or subdirectory in bytes."""
        return self._files.getContentSummary(self._located(*parts)).getLength()

    def create(self, name: str, content: bytes = b"") -> None:
        """Create a small file, failing if it already exists."""
        stream = self._files.create(self._located(name), False)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()

    def read(self, name: str) -> bytes:
        """Read a small file into memory."""
        stream = self._files.open(self._located(name))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file within the directory. The destination must not exist."""
        if not self._files.rename(self._located(name), self._located(new_name)):
            raise OSError(f"cannot rename {self.path(name)} to {new_name}")

    def new_scratch(self) -> str:
        """Return a relative output path in a new scratch directory that is deleted on exit."""
        name = f"scratch-{uuid4().hex}"
        scratch_dir = self._located(name)
        self._files.mkdirs(scratch_dir)
        self._files.deleteOnExit(scratch_dir)
        self._scratches[f"{name}/rows"] = scratch_dir
        return f"{name}/rows"

    def drop_scratch(self, name: str) -> None:
        """Immediately delete a scratch directory created by this instance's ``new_scratch``."""
        self._files.delete(scratch_dir := self._scratches.pop(name), True)
        self._files.cancelDeleteOnExit(scratch_dir)

    def _located(self, *parts: str) -> JavaObject:
        return self._hadoop_path(self.path(*parts))
