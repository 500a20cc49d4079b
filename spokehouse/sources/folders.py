"""Path and folder operations on the cluster's Hadoop-compatible file system. File contents are never read."""

import re
from collections.abc import Iterator
from contextlib import contextmanager
from copy import copy
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def literal_path(path: str) -> str:
    """Escape glob characters in a path so that Spark readers treat it literally."""
    return re.sub(r"([\\{}\[\]*?])", r"\\\1", path)


def source_file_uri() -> Column:
    """Return the URI of each row's source file, percent-decoded into the form that Spark readers accept."""
    uri = F.col("_metadata.file_path")
    return F.when(
        uri.contains("%"), F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))
    ).otherwise(uri)


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """Recursively list the files at a path, one row per file, without opening them."""
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(literal_path(path))
    )
    return files_df.selectExpr(
        "path AS uri", "length AS stored_bytes", "modificationTime AS modified_at"
    )


class Location:
    """A Hadoop file system path to a file or folder, which may not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_path = self._new_path(str(path))
        self._fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._fs.makeQualified(hadoop_path)
        self.uri: str = self._path.toString()

    def __truediv__(self, name: str) -> "Location":
        child = copy(self)
        child.uri = f"{self.uri}/{name}"
        child._path = self._new_path(child.uri)
        return child

    @property
    def depth(self) -> int:
        return self._path.depth()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def _visible_names(self) -> Iterator[str]:
        names = (
            (entry.getPath().getName() for entry in self._fs.listStatus(self._path))
            if self.exists()
            else ()
        )
        return (name for name in names if not name.startswith(("_", ".")))

    def names(self) -> list[str]:
        """Return the sorted names of the folder's entries, excluding those that Spark treats as hidden."""
        return sorted(self._visible_names())

    def has_entries(self) -> bool:
        return any(self._visible_names())

    def size(self) -> int:
        """Return the total size in bytes of all files under this path, including hidden files."""
        return self._fs.getContentSummary(self._path).getLength()

    def create(self) -> "Location":
        self._fs.mkdirs(self._path)
        return self

    def move_to(self, target: "Location") -> None:
        """Move this path to ``target`` with a single rename. An existing target is never overwritten."""
        if target.exists():
            raise FileExistsError(target.uri)
        self._fs.mkdirs(target._path.getParent())
        if not self._fs.rename(self._path, target._path):
            raise OSError(f"Could not move {self.uri} to {target.uri}")

    @contextmanager
    def work_folder(self, prefix: str) -> Iterator["Location"]:
        """Create a temporary subfolder and delete it when the context exits."""
        temp_dir = (self / f"{prefix}-{uuid4().hex}").create()
        try:
            yield temp_dir
        finally:
            self._fs.delete(temp_dir._path, True)

    def application_folder(self, prefix: str) -> "Location":
        """Create a temporary subfolder that is deleted when the application exits."""
        temp_dir = (self / f"{prefix}-{uuid4().hex}").create()
        self._fs.deleteOnExit(temp_dir._path)
        return temp_dir
