"""File sets backed by either a table or a directory tree.

Both implementations separate listing from reading, so a job can filter files by path before
reading their contents.
"""

import math
import os
import posixpath
import re
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from datetime import UTC
from functools import cached_property
from typing import Self

from pyarrow.fs import FileInfo, FileSelector, FileSystem, FileType, LocalFileSystem
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lit, substr

from spindlewatch.operators.expand import expand_rows
from spindlewatch.operators.joins import semi_join
from spindlewatch.storage import Location, materialize

# The partition count is based on total file size plus a fixed cost in bytes to open each file.
BYTES_PER_TASK = 512 << 20
OPEN_COST_BYTES = 256 << 10

FILE_ENTRY_SCHEMA = (
    "path string, n_bytes bigint, modified_at timestamp_ntz, is_folder boolean"
)

# Parses a file's bytes (None if it could not be opened) into zero or more rows.
FileReader = Callable[[bytes | None], Iterable[tuple]]


@dataclass(frozen=True)
class FileSet(ABC):
    """A set of files uniquely identified by relative path."""

    rows: DataFrame

    def where(self, condition: Column) -> Self:
        """Filter the files by a predicate on ``path``."""
        return replace(self, rows=self.rows.where(condition))

    def among(self, paths_df: DataFrame) -> Self:
        """Return the files whose ``path`` appears in ``paths_df``."""
        return replace(
            self, rows=materialize(self.rows.join(paths_df, "path", "left_semi"))
        )

    @abstractmethod
    def listing(self) -> DataFrame:
        """Return file metadata: ``path``, ``n_bytes`` and, if available, ``modified_at``."""

    @abstractmethod
    def contents(self) -> DataFrame:
        """Return each file's ``path`` and ``content`` (null if the file could not be opened)."""

    @abstractmethod
    def read_with(self, reader: FileReader, schema: str) -> DataFrame:
        """Parse each file with ``reader`` and return ``path`` plus the columns in ``schema``."""


@dataclass(frozen=True)
class TableFiles(FileSet):
    """Files stored in a table with ``path`` and ``content`` columns."""

    def among(self, paths_df: DataFrame) -> Self:
        """Filter to the given paths, first scanning only ``path`` to prune Parquet files."""
        requested_paths_df = materialize(paths_df.select("path"))
        files_df = self.rows
        if len(files_df.inputFiles()) > 1 and _is_plain_scan(files_df):
            parquet_path = col("_metadata.file_path")
            matched_df = (
                files_df.select("path", parquet_path)
                .join(requested_paths_df, "path", "left_semi")
                .drop("path")
            )
            files_df = files_df.where(
                parquet_path.isin([uri for (uri,) in matched_df.distinct().collect()])
            )
        return replace(self, rows=semi_join(files_df, requested_paths_df, "path"))

    def under(self, directory: str) -> Self:
        """Return the files under a top-level directory, with paths relative to it."""
        filtered_df = self.rows.where(col("path").startswith(f"{directory}/"))
        relative_path = substr("path", lit(len(directory) + 2))
        return replace(self, rows=filtered_df.withColumn("path", relative_path))

    def listing(self) -> DataFrame:
        return self.rows.withColumn("n_bytes", length("content").cast("long")).drop(
            "content"
        )

    def contents(self) -> DataFrame:
        return self.rows.select("path", "content")

    def read_with(self, reader: FileReader, schema: str) -> DataFrame:
        return expand_rows(self.contents(), "content", reader, schema)


@dataclass(frozen=True)
class FolderFiles(FileSet):
    """Files under a directory accessible to all executors: a mounted path or a storage URI.

    Both listing and reading run on the executors. Spark's ``binaryFile`` source would hold the
    full listing on the driver, skip empty files and names that start with ``_`` or ``.``, and
    read files that a downstream join discards.
    """

    root: str

    @classmethod
    def scan(cls, spark: SparkSession, root: str) -> Self:
        """List the tree breadth-first, distributing each level's directories across tasks.

        On mounted filesystems, entry names are streamed and then repartitioned so that file sizes
        and modification times are fetched in parallel.
        """
        fs = _LazyFileSystem(re.sub("^file:/+", "/", Location(spark, root).qualified()))
        fs.check_root()
        parallelism = spark.sparkContext.defaultParallelism
        dirs_df = spark.range(1, numPartitions=1).select(lit("").alias("folder"))
        entries_df, n_dirs = None, 1
        while n_dirs:
            dirs_df = dirs_df.repartition(min(n_dirs, parallelism), "folder")
            if fs.is_mounted:
                names_df = expand_rows(dirs_df, "folder", fs.names, "name string")
                level_df = expand_rows(
                    names_df.repartition(parallelism, "name"),
                    "name",
                    fs.describe,
                    FILE_ENTRY_SCHEMA,
                )
            else:
                level_df = expand_rows(
                    dirs_df, "folder", fs.children, FILE_ENTRY_SCHEMA
                )
            level_df = materialize(level_df)
            entries_df = (
                level_df if entries_df is None else entries_df.unionByName(level_df)
            )
            dirs_df = level_df.where("is_folder").select(col("path").alias("folder"))
            n_dirs = dirs_df.count()
        return cls(entries_df.where("not is_folder").drop("is_folder"), fs.root)

    def listing(self) -> DataFrame:
        return self.rows

    def contents(self) -> DataFrame:
        return self.read_with(lambda content: [(content,)], "content binary")

    def read_with(self, reader: FileReader, schema: str) -> DataFrame:
        """Pass each file's bytes directly from storage to ``reader``, bypassing the JVM."""
        fs = _LazyFileSystem(self.root)
        total_cost_bytes = (
            self.rows.agg(F.sum(col("n_bytes") + OPEN_COST_BYTES)).first()[0] or 0
        )
        parallelism = self.rows.sparkSession.sparkContext.defaultParallelism
        tasks_per_core = max(
            1, math.ceil(total_cost_bytes / BYTES_PER_TASK / parallelism)
        )
        paths_df = self.rows.select("path", col("path").alias("wanted"))
        paths_df = paths_df.repartition(tasks_per_core * parallelism, "path")
        return expand_rows(
            paths_df, "wanted", lambda path: reader(fs.read(path)), schema
        )


@dataclass
class _LazyFileSystem:
    """Filesystem client for use inside Spark tasks. Connects lazily on first access."""

    root: str

    @property
    def is_mounted(self) -> bool:
        return "://" not in self.root

    @cached_property
    def _connection(self) -> tuple[FileSystem, str]:
        fs, base_path = LocalFileSystem(), self.root
        if not self.is_mounted:
            fs, base_path = FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", self.root))
        return fs, base_path.rstrip("/") + "/"

    def check_root(self) -> None:
        fs, prefix = self._connection
        if fs.get_file_info(prefix).type != FileType.Directory:
            raise FileNotFoundError(f"there is no folder at {self.root}")

    def names(self, directory: str) -> Iterator[tuple[str]]:
        with os.scandir(os.path.join(self.root, directory)) as entries:
            for entry in entries:
                # Skip directory symlinks, which can create cycles.
                if not (entry.is_symlink() and entry.is_dir()):
                    yield (posixpath.join(directory, entry.name),)

    def describe(self, path: str) -> list[tuple]:
        fs, prefix = self._connection
        info = fs.get_file_info(prefix + path)
        if info.type == FileType.NotFound:
            self.check_root()
            return []
        return [_to_file_entry(path, info)]

    def children(self, directory: str) -> Iterator[tuple]:
        """Yield directory entries; remote listings already include size and modification time."""
        fs, prefix = self._connection
        for info in fs.get_file_info(FileSelector(prefix + directory)):
            yield _to_file_entry(posixpath.join(directory, info.base_name), info)

    def read(self, path: str) -> bytes | None:
        """Return the file's bytes, or None if it is missing or permission is denied.

        A missing root directory or any other error fails the task.
        """
        fs, prefix = self._connection
        try:
            with fs.open_input_file(prefix + path) as file:
                return file.read()
        except (FileNotFoundError, PermissionError):
            self.check_root()
            return None


def _is_plain_scan(df: DataFrame) -> bool:
    try:
        df.metadataColumn("_metadata")
    except AnalysisException:
        return False
    return True


def _to_file_entry(path: str, info: FileInfo) -> tuple:
    modified_at = info.mtime and info.mtime.astimezone(UTC).replace(tzinfo=None)
    return path, info.size, modified_at, info.type == FileType.Directory
