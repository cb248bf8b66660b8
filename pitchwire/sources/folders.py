"""Directory access on any Hadoop-compatible file system, and scratch space for intermediate results."""

from __future__ import annotations

import re
import tempfile
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession


class Folder:
    """A directory accessed through the Hadoop FileSystem API. Names are relative to it. Files are never deleted."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._java = partial(getattr, spark._jvm)
        self._hadoop_path = self._java("org.apache.hadoop.fs.Path")
        self._files = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def _at(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def exists(self, name: str = "") -> bool:
        return self._files.exists(self._at(name))

    def glob(self, pattern: str) -> list[str]:
        """Return the relative paths matching a glob pattern such as `load=*/day=*`."""
        depth = pattern.count("/") + 1
        statuses = self._files.globStatus(self._at(pattern))
        if not statuses:
            return []
        # Py4J calls are slow, so fetch all paths as a single string of the form {folder/a,folder/b}.
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        joined_paths = self._java("org.apache.commons.lang3.ArrayUtils").toString(paths)
        base_path = paths[0].toString().rsplit("/", depth)[0]
        return f",{joined_paths[1:-1]}".split(f",{base_path}/")[1:]

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, content: str) -> None:
        """Create a text file, failing if it exists. Local writes skip the checksum file to allow manual edits."""
        fs = (
            self._files.getRawFileSystem()
            if self._files.getUri().getScheme() == "file"
            else self._files
        )
        stream = fs.create(self._at(name), False)
        try:
            stream.write(content.encode())
        finally:
            stream.close()

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file or directory, failing if the destination exists."""
        if self.exists(new_name) or not self._files.rename(
            self._at(name), self._at(new_name)
        ):
            raise OSError(f"Could not rename {name} to {new_name} in {self.path}")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new path in this application's part of the shared folder that `spark.checkpoint.dir` names."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="pitchwire-"))
        checkpoint_dir = sc.getCheckpointDir()
    return f"{checkpoint_dir.rstrip('/')}/{sc.applicationId}/{name}-{uuid4().hex}"


def materialize(rows: DataFrame, name: str) -> DataFrame:
    """Truncate lineage by writing the DataFrame to shared scratch space, where it survives executor loss."""
    path = scratch_path(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
