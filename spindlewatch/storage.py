"""Shared storage: file system utilities, temporary directories and intermediate tables.

All I/O goes through the Hadoop FileSystem API, so a location may be any URI that Spark can
write to. Existing data is never overwritten.
"""

import logging
import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar
from functools import partial

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from spindlewatch.session import run_concurrently

log = logging.getLogger(__name__)

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_WORKING_SCOPE: ContextVar[list["Location"] | None] = ContextVar(
    "working_scope", default=None
)


class Location:
    """A file or directory on a Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, uri: str):
        self.uri = uri
        self._spark = spark
        self._path = spark._jvm.org.apache.hadoop.fs.Path(uri)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Location":
        return Location(self._spark, f"{self.uri.rstrip('/')}/{name}")

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def qualified(self) -> str:
        """Return the fully qualified URI; paths without a scheme use the default file system."""
        return self._fs.makeQualified(self._path).toString()

    def last_match(self, pattern: str) -> "Location | None":
        """Return the lexicographically last child matching a glob pattern, if any."""
        matches = self._fs.globStatus((self / pattern)._path)
        return self / matches[-1].getPath().getName() if matches else None

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Atomically create a new text file."""
        temp_file = self._draft()
        stream = self._fs.create(temp_file._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_file.move_to(self)

    def create_table(self, rows: DataFrame) -> None:
        """Create a Parquet directory that becomes visible only after all rows are written."""
        temp_dir = self._draft()
        rows.write.parquet(temp_dir.uri)
        temp_dir.move_to(self)

    def move_to(self, target: "Location") -> None:
        """Rename to ``target``, which must not exist yet."""
        if target.exists():
            raise FileExistsError(target.uri)
        if not self._fs.rename(self._path, target._path):
            raise OSError(f"could not move {self.uri} to {target.uri}")

    def _draft(self) -> "Location":
        """Return a unique sibling path, hidden from Spark readers by its leading underscore."""
        return Location(
            self._spark, f"{self._path.getParent()}/_draft-{unique_token()}"
        )


def unique_token() -> str:
    return uuid.uuid4().hex[:16]


def shared_root(spark: SparkSession) -> str:
    """The folder that the cluster shares for working data: ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="spindlewatch-"))
    return sc.getCheckpointDir()


def new_folder_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique directory path under the shared root for persistent results."""
    folder = _unique_folder_path(spark, prefix)
    log.info("New %s folder: %s", prefix, folder)
    return folder


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate; for a plain scan, this is the total file size."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def save(rows: DataFrame, folder: str) -> DataFrame:
    """Write ``rows`` to a new Parquet directory and return a DataFrame that reads from it."""
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def save_all(tables: Mapping[str, DataFrame], folder: str) -> dict[str, DataFrame]:
    """Concurrently ``save`` each table to ``<folder>/<name>``."""
    spark = next(iter(tables.values())).sparkSession
    jobs = (partial(save, rows, f"{folder}/{name}") for name, rows in tables.items())
    return dict(zip(tables, run_concurrently(spark, *jobs)))


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as a temporary Parquet table.

    Unlike a cache, the table survives executor loss, supports column pruning, and gives the
    optimizer an accurate size. It is deleted when the enclosing ``working_scope`` exits or, if
    there is none, when the application does.
    """
    folder = Location(
        rows.sparkSession, _unique_folder_path(rows.sparkSession, "working")
    )
    saved_df = save(rows, folder.uri)
    temp_dirs = _WORKING_SCOPE.get()
    if temp_dirs is None:
        folder._fs.deleteOnExit(folder._path)
    else:
        temp_dirs.append(folder)
    return saved_df


def materialize_with_metrics(
    rows: DataFrame, *metrics: Column
) -> tuple[DataFrame, list]:
    """Materialize ``rows`` and collect aggregate metrics in the same job.

    Retried tasks may be counted twice, so min, max and zero checks are exact, but sums are not.
    """
    obs = Observation()
    names = [f"total_{index}" for index in range(len(metrics))]
    saved_df = materialize(
        rows.observe(obs, *(m.alias(name) for m, name in zip(metrics, names)))
    )
    return saved_df, [obs.get[name] for name in names]


@contextmanager
def working_scope() -> Iterator[None]:
    """Delete the block's temporary tables on exit so long-running jobs don't accumulate them."""
    temp_dirs: list[Location] = []
    token = _WORKING_SCOPE.set(temp_dirs)
    try:
        yield
    finally:
        _WORKING_SCOPE.reset(token)
        for folder in temp_dirs:
            folder._fs.delete(folder._path, True)


def _unique_folder_path(spark: SparkSession, prefix: str) -> str:
    return f"{shared_root(spark).rstrip('/')}/spindlewatch/{prefix}-{unique_token()}"
