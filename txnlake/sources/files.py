"""Small-file I/O and directory listing via the Hadoop FileSystem API (local, HDFS, S3, ABFS)."""

import json
import uuid
from typing import Any

from pyspark.sql import SparkSession


class Folder:
    """A directory that may not exist yet. Paths passed to its methods are relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._at().getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def _at(self, name: str = ""):
        return self._hadoop_path(f"{self.path}/{name}")

    def exists(self, name: str = "") -> bool:
        return self._fs.exists(self._at(name))

    def names(self, name: str = "") -> list[str]:
        """Return a subdirectory's sorted entry names, excluding those Spark treats as hidden."""
        if not self.exists(name):
            return []
        entries = (
            status.getPath().getName() for status in self._fs.listStatus(self._at(name))
        )
        return sorted(entry for entry in entries if not entry.startswith(("_", ".")))

    def make(self, name: str) -> None:
        self._fs.mkdirs(self._at(name))

    def move(self, src: str, dst: str) -> None:
        """Move a file or subdirectory into an existing directory, raising if ``dst`` exists."""
        if self.exists(dst) or not self._fs.rename(self._at(src), self._at(dst)):
            raise FileExistsError(
                f"Cannot create {self.path}/{dst}; is another job writing?"
            )

    def move_once(self, src: str, dst: str) -> bool:
        """Like :meth:`move`, but return False if this or another job already created ``dst``."""
        try:
            self.move(src, dst)
        except FileExistsError:
            if not self.exists(dst):
                raise
            return False
        return True

    def read_json(self, name: str) -> Any:
        return json.loads(self.read_bytes(name))

    def read_bytes(self, name: str) -> bytes:
        if not self.exists(name):
            raise FileNotFoundError(f"{name} not found in {self.path}")
        stream = self._fs.open(self._at(name))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def write_json(self, name: str, content: Any) -> None:
        self.write_bytes(name, json.dumps(content, indent=1).encode())

    def write_bytes(self, name: str, content: bytes) -> None:
        stream = self._fs.create(self._at(name), True)
        try:
            stream.write(content)
        finally:
            stream.close()

    def create_json(self, name: str, content: Any) -> None:
        """Create a JSON file atomically. The file must not already exist."""
        temp_name = generate_temp_name()
        self.write_json(temp_name, content)
        self.move(temp_name, name)


def generate_temp_name() -> str:
    """Return a unique name for uncommitted output, prefixed so that readers ignore it."""
    return f"_draft-{uuid.uuid4().hex}"


def split_path(spark: SparkSession, file_path: str) -> tuple[Folder, str]:
    parent, separator, name = str(file_path).rpartition("/")
    return Folder(spark, parent if separator else "."), name


def require_path(spark: SparkSession, path: str, description: str) -> None:
    """Fail fast with a descriptive error if an input path does not exist."""
    if not Folder(spark, path).exists():
        raise FileNotFoundError(f"{description} not found at {path}")
