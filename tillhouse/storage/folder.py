"""Directory operations on any Hadoop-compatible file system."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession


class Folder:
    """Directory listing and small text file I/O under a root path. Names are relative to the root."""

    def __init__(self, spark: SparkSession, root: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())
        self.root = root.rstrip("/")
        self._made: set[str] = set()

    @property
    def uri(self) -> str:
        """The fully qualified URI of the root, including its scheme."""
        return self._fs.makeQualified(self._path(self.root)).toString()

    def locate(self, name: str) -> str:
        """Resolve a name against the root. Absolute paths and URIs are returned unchanged."""
        return name if name.startswith("/") or ":/" in name else f"{self.root}/{name}"

    def exists(self, name: str) -> bool:
        return self._fs.exists(self._at(name))

    def count(self, pattern: str) -> int:
        """Count the files and directories that match a glob pattern."""
        return len(self._glob(pattern))

    def names(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match a glob pattern."""
        depth = pattern.count("/") + 1
        paths = (status.getPath().toString() for status in self._glob(pattern))
        return sorted("/".join(path.split("/")[-depth:]) for path in paths)

    def size(self, name: str) -> int:
        """Return the total size of a file or directory in bytes."""
        return self._fs.getContentSummary(self._at(name)).getLength()

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Create a text file atomically. Raises ``FileExistsError`` if it already exists."""
        temp_path = self._at(f"{name}.{uuid4().hex}.draft")
        final_path = self._at(name)
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._fs.exists(final_path) or not self._fs.rename(temp_path, final_path):
            self._fs.delete(temp_path, False)
            raise FileExistsError(self.locate(name))

    def make_unique(self, prefix: str, *, temporary: bool = False) -> str:
        """Create a unique empty directory and return its name. If ``temporary``, delete it on application exit."""
        name = prefix + uuid4().hex
        self._fs.mkdirs(self._at(name))
        self._made.add(name)
        if temporary:
            self._fs.deleteOnExit(self._at(name))
        return name

    def remove_own(self, name: str) -> bool:
        """Delete a directory if this instance created it or one of its parents. Returns whether it was deleted."""
        parts = name.split("/")
        is_owned = ".." not in parts and any(
            "/".join(parts[:n]) in self._made for n in range(1, len(parts) + 1)
        )
        if is_owned:
            self._fs.delete(self._at(name), True)
        return is_owned

    def _at(self, name: str):
        return self._path(self.locate(name))

    def _glob(self, pattern: str):
        return self._fs.globStatus(self._at(pattern)) or []


def remove_checkpoint(df: DataFrame) -> None:
    """Delete the checkpoint files of a DataFrame returned by ``checkpoint`` in this application."""
    path = df._jdf.queryExecution().logical().rdd().getCheckpointFile().get()
    checkpoint_dir = Folder(df.sparkSession, path)
    checkpoint_dir._fs.delete(checkpoint_dir._path(path), True)
