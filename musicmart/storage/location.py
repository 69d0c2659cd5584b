"""Path utilities for any file system that Spark is configured to use."""

import json
import uuid

from pyspark.sql import SparkSession


class Location:
    """A file or folder path. Direct I/O is only for small control files; data is read and written through Spark."""

    def __init__(self, spark: SparkSession, uri: str):
        self.spark = spark
        self.uri = str(uri)

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.uri.rstrip('/')}/{name}")

    def is_same_as(self, other: "Location") -> bool:
        fs, path = self._resolve()
        other_fs, other_path = other._resolve()
        return fs.makeQualified(path).equals(other_fs.makeQualified(other_path))

    def exists(self) -> bool:
        fs, path = self._resolve()
        return fs.exists(path)

    def make_folder(self) -> None:
        fs, path = self._resolve()
        fs.mkdirs(path)

    def glob(self, pattern: str) -> list["Location"]:
        fs, path = (self / pattern)._resolve()
        return [
            Location(self.spark, status.getPath().toString())
            for status in fs.globStatus(path) or []
        ]

    def read_bytes(self) -> bytes:
        fs, path = self._resolve()
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def read_json(self) -> dict | None:
        """Parse a JSON control file, or return None if it does not exist."""
        return json.loads(self.read_bytes()) if self.exists() else None

    def write_json(self, content: dict) -> None:
        """Write a control file to a hidden temporary path and rename it, so readers never see a partial write."""
        fs, path = self._resolve()
        sc = self.spark.sparkContext
        hadoop = sc._jvm.org.apache.hadoop.fs
        temp_path = hadoop.Path(path.getParent(), f".{uuid.uuid4().hex}.draft")
        stream = fs.create(temp_path)
        try:
            stream.write(json.dumps(content).encode())
        finally:
            stream.close()
        options = sc._gateway.new_array(hadoop.Options.Rename, 1)
        options[0] = hadoop.Options.Rename.OVERWRITE
        hadoop.FileContext.getFileContext(fs.getUri(), fs.getConf()).rename(
            temp_path, path, options
        )

    def _resolve(self):
        sc = self.spark.sparkContext
        path = getattr(sc._jvm, "org.apache.hadoop.fs.Path")(self.uri)
        return path.getFileSystem(sc._jsc.hadoopConfiguration()), path


class ManagedFolder:
    """A folder with a unique random name. Only these folders may be deleted, since no one else can own them."""

    def __init__(self, parent: Location, label: str):
        self.name = f"{label}-{uuid.uuid4().hex}"
        self.location = parent / self.name

    def remove(self) -> None:
        fs, path = self.location._resolve()
        fs.delete(path, True)
