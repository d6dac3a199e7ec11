"""Folder operations and small JSON metadata files on any Hadoop-compatible file system."""

import json
import tempfile
import threading
import uuid
from typing import Any

from pyspark.sql import SparkSession

from cinderline.session import is_local_mode

# Rename overwrites the destination on some file systems, so the existence check and rename run under one lock.
_RENAME_LOCK = threading.Lock()


class Folder:
    """A folder accessed through the session's Hadoop configuration. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    def child(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    def unique_child(self, prefix: str) -> "Folder":
        """Return a subfolder with a UUID suffix to avoid collisions between runs."""
        return self.child(f"{prefix}-{uuid.uuid4().hex}")

    def hadoop_path(self, name: str = "") -> tuple[Any, Any]:
        """Return the Hadoop `FileSystem` and `Path` for this folder or a named entry in it."""
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(
            f"{self.path}/{name}"
        )
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def create(self) -> None:
        file_system, path = self.hadoop_path()
        file_system.mkdirs(path)

    def move_to(self, target: "Folder") -> None:
        """Rename this folder to `target`, which must not already exist."""
        (file_system, source_path), (_, target_path) = (
            self.hadoop_path(),
            target.hadoop_path(),
        )
        if file_system.exists(target_path) or not file_system.rename(
            source_path, target_path
        ):
            raise OSError(f"cannot move {self.path} to {target.path}")

    def has(self, name: str) -> bool:
        file_system, path = self.hadoop_path(name)
        return file_system.exists(path)

    def names(self, pattern: str) -> list[str]:
        """Return the sorted names of the entries matching a glob pattern."""
        file_system, path = self.hadoop_path(pattern)
        return sorted(
            status.getPath().getName() for status in file_system.globStatus(path) or ()
        )

    def read_record(self, name: str) -> Any:
        file_system, path = self.hadoop_path(name)
        stream = file_system.open(path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write_record(self, name: str, record: Any) -> None:
        """Create a JSON file atomically. Raise `FileExistsError` if it already exists."""
        file_system, target_path = self.hadoop_path(name)
        _, temp_path = self.hadoop_path(f".draft-{uuid.uuid4().hex}")
        stream = file_system.create(temp_path, False)
        try:
            stream.write(json.dumps(record, indent=1).encode())
        finally:
            stream.close()
        with _RENAME_LOCK:
            if not file_system.exists(target_path) and file_system.rename(
                temp_path, target_path
            ):
                return
        file_system.delete(temp_path, False)
        raise (FileExistsError if self.has(name) else OSError)(
            f"cannot create {self.path}/{name}"
        )


def get_shared_folder(spark: SparkSession) -> Folder:
    """The folder that all executors can reach and that outlives them: the one named in `spark.checkpoint.dir`."""
    sc = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not path:
        if not is_local_mode(spark):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that every executor can read and write"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="cinderline-"))
        path = sc.getCheckpointDir()
    return Folder(spark, path)


def resolve_target_folder(spark: SparkSession, target: str | None) -> Folder:
    """Return a job's output folder: `target` if given, otherwise a unique subfolder of the shared folder."""
    return (
        Folder(spark, target)
        if target
        else get_shared_folder(spark).unique_child("output")
    )
