"""Shared query inputs."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from spindlewatch.models.detector import Detector
from spindlewatch.sources.files import TableFiles
from spindlewatch.sources.tables import read_table
from spindlewatch.storage import new_folder_path
from spindlewatch.store import Store

# Use a fixed timestamp instead of the current time so query results are reproducible.
RUN_TIME = datetime(2026, 1, 1)


def windows(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "signal_windows")


def ledger(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "source_files")


def catalog(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "recording_catalog")


def forest(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "forest_nodes")


def deployed_detector(spark: SparkSession, sf_dir: str) -> Detector:
    """Load the deployed forest and calibrate its threshold on the stored normal windows."""
    return Detector.calibrate(forest(spark, sf_dir), windows(spark, sf_dir))


def raw_files(spark: SparkSession, sf_dir: str) -> TableFiles:
    return TableFiles(read_table(spark, sf_dir, "raw_files"))


def create_empty_store(spark: SparkSession) -> Store:
    return Store(spark, new_folder_path(spark, "store")).create()


def copy_store(spark: SparkSession, sf_dir: str) -> Store:
    """Create a store initialized with a copy of the ledger and windows in ``sf_dir``."""
    store = Store(spark, new_folder_path(spark, "store"))
    return store.create(ledger(spark, sf_dir), windows(spark, sf_dir))
