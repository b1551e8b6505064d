"""Directory utilities for the cluster's shared file system."""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import cached_property
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from holdfast.session import shared_path


class Folder:
    """A path on a Hadoop-compatible file system that is accessible to all executors."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    def __repr__(self) -> str:
        return f"Folder({self.path!r})"

    @property
    def name(self) -> str:
        """The final path component."""
        return self.path.rpartition("/")[2]

    def sibling(self, name: str) -> Folder:
        """Return the path to ``name`` in the same parent directory."""
        return Folder(self.spark, self.absolute().path.rpartition("/")[0]) / name

    def absolute(self) -> Folder:
        """Return the fully qualified path, independent of the working directory."""
        return Folder(self.spark, self._files.makeQualified(self._location).toString())

    def exists(self) -> bool:
        """Return whether this path exists."""
        return self._files.exists(self._location)

    def create(self) -> None:
        """Create the directory and its parents if they do not exist."""
        self._files.mkdirs(self._location)

    def labels(self, key: str) -> list[str]:
        """Return the sorted partition values of the entries named ``key=value``."""
        if not self.exists():
            return []
        names = (
            entry.getPath().getName()
            for entry in self._files.listStatus(self._location)
        )
        return sorted(
            name.removeprefix(f"{key}=") for name in names if name.startswith(f"{key}=")
        )

    def change_suffixes(self, old_suffix: str, new_suffix: str) -> None:
        """Rename files in this directory, replacing ``old_suffix`` with ``new_suffix``."""
        for entry in self._files.listStatus(self._location):
            if (name := entry.getPath().getName()).endswith(old_suffix):
                self._files.rename(
                    entry.getPath(),
                    (self / (name.removesuffix(old_suffix) + new_suffix))._location,
                )

    def size(self) -> int:
        """Return the total size in bytes of all files under this path."""
        return self._files.getContentSummary(self._location).getLength()

    def fingerprint(self) -> str:
        """Return a fingerprint of modification time and size, for change detection."""
        return f"{self._files.getFileStatus(self._location).getModificationTime()}-{self.size()}"

    def store(self, df: DataFrame) -> DataFrame:
        """Write ``df`` to this path as a new Parquet table and read it back."""
        df.write.parquet(self.path)
        return self.spark.read.schema(df.schema).parquet(self.path)

    def scan(
        self, ddl: str, folders: Sequence[Folder], partitioned: bool = False
    ) -> DataFrame:
        """Read Parquet from the given subdirectories, or return an empty DataFrame if none.

        With ``partitioned``, ``key=value`` directories are discovered as partition columns.
        """
        if not folders:
            return self.spark.sql(
                f"SELECT inline(CAST(NULL AS array<struct<{ddl}>>)) WHERE false"
            )
        reader = self.spark.read.schema(ddl)
        if partitioned:
            reader = reader.option("basePath", self.path)
        return reader.parquet(*(folder.path for folder in folders))

    def write_note(self, name: str, metadata: dict) -> None:
        """Write a JSON metadata file next to the data, prefixed so table readers ignore it."""
        stream = self._files.create((self / f"_{name}.json")._location, False)
        try:
            stream.write(json.dumps(metadata, indent=1).encode())
        finally:
            stream.close()

    def read_note(self, name: str) -> dict:
        """Read a JSON metadata file written by ``write_note``."""
        stream = self._files.open((self / f"_{name}.json")._location)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    @contextmanager
    def publishing(self) -> Iterator[Folder]:
        """Yield a hidden staging directory and commit it to this path by rename on success.

        Readers never see a partial write. Like a streaming checkpoint, this requires a file system
        with atomic directory renames. If another writer commits first, its output is preserved
        and ``FileExistsError`` is raised.
        """
        name = f"_staging-{uuid4().hex}"
        staging = self.sibling(name)
        staging.create()
        try:
            yield staging
            renamed = not self.exists() and self._files.rename(
                staging._location, self._location
            )
            # Renaming onto an existing directory moves the source into it, where it stays hidden.
            if not renamed or (self / name).exists():
                raise FileExistsError(f"{self.path} was published by another writer")
        except BaseException:
            self._files.delete(staging._location, True)
            raise

    @contextmanager
    def workspace(self) -> Iterator[Folder]:
        """Yield a temporary subdirectory and delete it on exit."""
        temp_dir = self / f"holdfast-work-{uuid4().hex}"
        temp_dir.create()
        try:
            yield temp_dir
        finally:
            self._files.delete(temp_dir._location, True)

    @cached_property
    def _location(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _files(self):
        return self._location.getFileSystem(self.spark._jsc.hadoopConfiguration())


def scratch_folder(spark: SparkSession, purpose: str) -> Folder:
    """Return a unique scratch path on shared storage for the tables of a single run."""
    return Folder(spark, shared_path(spark)) / f"holdfast-{purpose}-{uuid4().hex}"
