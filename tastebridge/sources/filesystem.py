"""Small-file operations on any Hadoop-compatible file system (HDFS, object stores, local disks)."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A handle to a folder that may not exist yet. Used only for manifests and file metadata, never row data."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark.sparkContext._jvm
        root = self._jvm.org.apache.hadoop.fs.Path(str(path))
        self._files = root.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self._root = self._files.makeQualified(root)
        self.path: str = self._root.toString()

    def _entry(self, name: str):
        return self._root.suffix(f"/{name}")

    def has(self, name: str) -> bool:
        return self._files.exists(self._entry(name))

    def names(self) -> list[str]:
        """Return the sorted names of all non-hidden entries."""
        if not self._files.exists(self._root):
            return []
        names = (
            status.getPath().getName() for status in self._files.listStatus(self._root)
        )
        return sorted(name for name in names if not name.startswith((".", "_")))

    def size_in_bytes(self) -> int:
        return self._files.getContentSummary(self._root).getLength()

    def make_subfolder(self, name: str) -> str:
        self._files.mkdirs(self._entry(name))
        return f"{self.path}/{name}"

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a new file atomically, so readers never see a partial write."""
        temp_path = self._entry(f"_draft-{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.has(name) or not self._files.rename(temp_path, self._entry(name)):
            raise FileExistsError(f"{self.path}/{name} was created by another writer")

    def set_modified(self, name: str, epoch_millis: int) -> None:
        self._files.setTimes(self._entry(name), epoch_millis, -1)


class OwnedFolder(Folder):
    """A uniquely named folder owned by the current run. This is the only kind of folder that is ever deleted."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.name = f"{prefix}-{uuid.uuid4().hex}"
        super().__init__(spark, f"{parent}/{self.name}")

    def remove(self) -> None:
        self._files.delete(self._root, True)

    def remove_at_exit(self) -> None:
        self._files.deleteOnExit(self._root)
