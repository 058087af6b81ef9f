"""File utilities for any Hadoop-compatible file system."""

from pyspark.sql import SparkSession


class Folder:
    """A handle to a folder that may not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._to_path = spark._jvm.org.apache.hadoop.fs.Path
        self._root = self._to_path(self.path)
        self._system = self._root.getFileSystem(spark._jsc.hadoopConfiguration())
        self._is_own = False

    @property
    def uri(self) -> str:
        """The fully qualified URI, including the file system scheme."""
        return self._system.makeQualified(self._root).toString()

    def create(self, temporary: bool = False) -> None:
        """Create the folder. A temporary folder must not exist yet and is deleted on exit."""
        if temporary and self._system.exists(self._root):
            raise FileExistsError(self.path)
        self._system.mkdirs(self._root)
        if temporary:
            self._system.deleteOnExit(self._root)
            self._is_own = True

    def discard(self) -> None:
        """Delete a temporary folder immediately. It must have been created by this instance."""
        if not self._is_own:
            raise PermissionError(
                f"{self.path} is no temporary folder of this object's making"
            )
        self._system.delete(self._root, True)

    def names(self, pattern: str) -> list[str]:
        """Return the sorted names of the entries that match a glob pattern."""
        return [entry.getPath().getName() for entry in self._matching(pattern)]

    def last_name(self, pattern: str) -> str | None:
        """Return the last result of :meth:`names`, or None, without fetching the other names."""
        entries = self._matching(pattern)
        return entries[-1].getPath().getName() if entries else None

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file."""
        stream = self._system.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Atomically write a new, small UTF-8 file."""
        self.publish_bytes(name, text.encode())

    def publish_bytes(self, name: str, content: bytes) -> None:
        """Atomically write bytes to a new file by renaming a temporary file."""
        temp_path = self._child(f"{name}.draft")
        stream = self._system.create(temp_path)
        try:
            stream.write(content)
        finally:
            stream.close()
        if not self._system.rename(temp_path, self._child(name)):
            raise OSError(f"could not publish {self.path}/{name}")

    def _child(self, name: str):
        return self._to_path(self._root, name)

    def _matching(self, pattern: str):
        escaped_path = "".join(
            f"\\{char}" if char in "*?[]{}" else char for char in self.path
        )
        return self._system.globStatus(self._to_path(f"{escaped_path}/{pattern}")) or []
