"""Versioned, append-only Parquet store for the file ledger and the window features table.

    <root>/source_files/<part>/     ledger entries
    <root>/signal_windows/<part>/   windows
    <root>/journal/<part>/          write-ahead log of a commit's ledger entries
    <root>/versions/<n>.json        manifest listing the parts and files of version n

A commit adds parts and takes effect when its manifest is published, so it is atomic across both
tables even if the writer fails. Updates are copy-on-write: affected Parquet files are rewritten
without the replaced rows and dropped from the manifest, so every read is a plain scan. Nothing is
overwritten or deleted. Only one writer is supported at a time; a concurrent writer fails.
"""

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace
from datetime import datetime
from functools import partial
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, lit, substring_index
from pyspark.sql.types import StructType

from spindlewatch.functions.columns import time_literal
from spindlewatch.operators.admission import (
    AdmittedWindows,
    admit_windows,
    validate_entries,
)
from spindlewatch.operators.joins import lookup_join
from spindlewatch.operators.ledger import ENTRY_SCHEMA, prepare_upsert, with_defaults
from spindlewatch.schemas import LEDGER_SCHEMA, WINDOWS_SCHEMA
from spindlewatch.session import run_concurrently
from spindlewatch.sources.tables import empty_dataframe
from spindlewatch.storage import Location, save, unique_token, working_scope


@dataclass(frozen=True)
class Manifest:
    """The part paths of one version, relative to the root, and the highest ids assigned so far."""

    version: int
    ledger: Sequence[str]
    windows: Sequence[str]
    last_file_id: int
    last_window_id: int
    journal: str | None = None


@dataclass(frozen=True)
class Snapshot:
    """An immutable view of both tables at one version, which stays valid after later commits."""

    spark: SparkSession
    root: str
    manifest: Manifest

    def ledger(self) -> DataFrame:
        """Return the ledger, with one row per filename."""
        return self.entries().select(*StructType.fromDDL(LEDGER_SCHEMA).names)

    def entries(self) -> DataFrame:
        """Return the ledger including its provenance columns."""
        return self.read(self.manifest.ledger, ENTRY_SCHEMA)

    def windows(self) -> DataFrame:
        """Return the latest windows for each file."""
        return self.read(self.manifest.windows, WINDOWS_SCHEMA)

    def last_window_id(self) -> int:
        return self.manifest.last_window_id

    def register_views(self) -> None:
        """Register the tables as the temporary views ``source_files`` and ``signal_windows``."""
        self.ledger().createOrReplaceTempView("source_files")
        self.windows().createOrReplaceTempView("signal_windows")

    def read(self, parts: Sequence[str], schema: str) -> DataFrame:
        if not parts:
            return empty_dataframe(self.spark, schema)
        return self.spark.read.schema(schema).parquet(
            *(f"{self.root}/{part}" for part in parts)
        )

    def split(
        self, parts: Sequence[str], schema: str, keys: DataFrame
    ) -> tuple[Sequence[str], DataFrame]:
        """Return the paths containing none of ``keys``, and all rows of the remaining files."""
        df, affected = self.read(parts, schema), set()
        if parts:
            file_path = substring_index("_metadata.file_path", "/", -3).alias("name")
            matched_df = (
                df.select(*keys.columns, file_path).distinct().join(keys, keys.columns)
            )
            affected = {
                row.name for row in matched_df.select("name").distinct().collect()
            }
        if affected:
            parts = sorted(
                {"/".join(uri.split("/")[-3:]) for uri in df.inputFiles()} - affected
            )
        return parts, self.read(sorted(affected), schema)


class Store:
    """Reads and writes the store at ``root``. Callers supply filenames; the store assigns ids."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._versions = Location(spark, self.root) / "versions"

    def create(
        self, ledger: DataFrame | None = None, windows: DataFrame | None = None
    ) -> Self:
        """Create both tables, empty or as copies of existing ones, unless the store exists."""
        if self._version_file(0, "json").exists():
            return self

        def init_table(
            table: str, df: DataFrame | None, schema: str
        ) -> tuple[list[str], int]:
            if df is None:
                self._write(table, 0, empty_dataframe(self.spark, schema))
                return [], 0
            part, saved_df = self._write(table, 0, df.to(StructType.fromDDL(schema)))
            return [part], saved_df.agg(greatest(F.max(saved_df[0]), lit(0))).first()[0]

        (ledger_parts, last_file_id), (window_parts, last_window_id) = run_concurrently(
            self.spark,
            partial(
                init_table,
                "source_files",
                None if ledger is None else with_defaults(ledger),
                ENTRY_SCHEMA,
            ),
            partial(init_table, "signal_windows", windows, WINDOWS_SCHEMA),
        )
        self._save(
            Manifest(0, ledger_parts, window_parts, last_file_id, last_window_id),
            "json",
        )
        return self

    def snapshot(self) -> Snapshot:
        """Return the latest published snapshot.

        Versions are contiguous, so an exponential search finds it without a directory listing.
        """
        latest, step = -1, 1
        while step:
            if self._version_file(latest + step, "json").exists():
                latest, step = latest + step, 2 * step
            else:
                step //= 2
        if latest < 0:
            raise FileNotFoundError(f"there is no store at {self.root}")
        return self._load(self._version_file(latest, "json"))

    def commit(
        self,
        entries: DataFrame | None = None,
        windows: DataFrame | None = None,
        run_time: datetime | None = None,
    ) -> Snapshot:
        """Stage and publish a single commit."""
        self.stage(entries, windows, run_time)
        return self.publish()

    def stage(
        self,
        entries: DataFrame | None = None,
        windows: DataFrame | None = None,
        run_time: datetime | None = None,
    ) -> None:
        """Validate a commit and write its windows, deferring the ledger update to ``publish``.

        ``entries`` are upserted into the ledger by filename. ``windows``, in the format accepted by
        ``admit_windows``, replace all existing windows for their files. Those files must be in
        ``entries`` or, if ``entries`` is omitted, in the ledger.
        """
        base = self.snapshot()
        now = time_literal(run_time)
        manifest = replace(
            base.manifest, version=base.manifest.version + 1, journal=None
        )
        if self._version_file(manifest.version, "staged").exists():
            raise FileExistsError(
                f"{self.root} has a staged change; publish that first"
            )
        ledger = base.ledger()
        if entries is not None:
            entries = prepare_upsert(entries, ledger, manifest.last_file_id, now)
            journal, ledger = self._write("journal", manifest.version, entries)
            last_file_id = max(manifest.last_file_id, validate_entries(ledger))
            manifest = replace(manifest, journal=journal, last_file_id=last_file_id)
        if windows is not None:
            with working_scope():
                admitted = admit_windows(windows, ledger, manifest.last_window_id, now)
                manifest = self._add_windows(base, manifest, admitted)
        self._save(manifest, "staged")

    def publish(self) -> Snapshot:
        """Apply the staged commit, if any, to the ledger and make it visible to readers.

        This depends only on the store's own files, so it also recovers an interrupted commit.
        """
        current = self.snapshot()
        staged = self._version_file(current.manifest.version + 1, "staged")
        if not staged.exists():
            return current
        manifest = self._load(staged).manifest
        if manifest.journal:
            updates = current.read([manifest.journal], ENTRY_SCHEMA)
            unchanged_paths, existing = current.split(
                manifest.ledger, ENTRY_SCHEMA, updates.select("filename")
            )
            entries = updates.unionByName(
                existing.join(updates, "filename", "left_anti")
            )
            part, _ = self._write("source_files", manifest.version, entries)
            manifest = replace(manifest, ledger=[*unchanged_paths, part], journal=None)
        self._save(manifest, "json")
        return replace(current, manifest=manifest)

    def compact(self) -> Snapshot:
        """Compact each table into one part, clustered by file. Useful after many small loads.

        Files the new manifest does not reference can be archived once no reader uses an older one.
        """
        current = self.publish()
        version = current.manifest.version + 1
        sorted_windows = current.windows().orderBy("file_id", "window_index")
        windows, _ = self._write("signal_windows", version, sorted_windows)
        ledger, _ = self._write(
            "source_files", version, current.entries().orderBy("filename")
        )
        manifest = replace(
            current.manifest, version=version, ledger=[ledger], windows=[windows]
        )
        self._save(manifest, "staged")
        return self.publish()

    def _add_windows(
        self, base: Snapshot, manifest: Manifest, admitted: AdmittedWindows
    ) -> Manifest:
        """Write new windows, copying over the remaining rows of any Parquet files they affect."""
        if admitted.last_window_id is None:
            return manifest
        df = admitted.rows
        unchanged_paths = manifest.windows
        if admitted.first_file_id <= base.manifest.last_file_id:
            unchanged_paths, existing = base.split(
                manifest.windows, WINDOWS_SCHEMA, admitted.file_ids
            )
            df = df.unionByName(
                lookup_join(
                    existing, admitted.file_ids, "file_id", "window_index", "anti"
                )
            )
        part, _ = self._write("signal_windows", manifest.version, df)
        return replace(
            manifest,
            windows=[*unchanged_paths, part],
            last_window_id=admitted.last_window_id,
        )

    def _write(self, table: str, version: int, df: DataFrame) -> tuple[str, DataFrame]:
        """Write a new part and return its relative path and a DataFrame that reads from it."""
        part = f"{table}/{version:010d}-{unique_token()}"
        return part, save(df, f"{self.root}/{part}")

    def _version_file(self, version: int, suffix: str) -> Location:
        return self._versions / f"{version:010d}.{suffix}"

    def _save(self, manifest: Manifest, suffix: str) -> None:
        text = json.dumps(asdict(manifest), indent=2)
        self._version_file(manifest.version, suffix).create_text(text)

    def _load(self, file: Location) -> Snapshot:
        return Snapshot(self.spark, self.root, Manifest(**json.loads(file.read_text())))
