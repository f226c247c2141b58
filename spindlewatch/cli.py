"""Command-line interface. Run with ``python -m spindlewatch <command> ...`` or spark-submit."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from spindlewatch.models.backbone import (
    load_onnx_backbone,
    build_patch_backbone,
    read_patch_layer,
)
from spindlewatch.models.detector import CONTAMINATION, Detector
from spindlewatch.models.finetune import DEFAULT_SCHEDULE, TrainingSchedule
from spindlewatch.operators.sampling import SAMPLE_FRACTION, SEED
from spindlewatch.operators.validation import audit_integrity
from spindlewatch.plans import experiments, pictures, reports, screening
from spindlewatch.plans.ingest import LoadOptions, ingest, run_totals
from spindlewatch.queries import named_queries
from spindlewatch.session import build_session
from spindlewatch.settings import DEFAULT_SPEC, WindowSpec
from spindlewatch.sources.catalog import standard_catalog
from spindlewatch.sources.files import FileSet, FolderFiles, TableFiles
from spindlewatch.sources.sqlite import open_database
from spindlewatch.storage import Location, save
from spindlewatch.store import Store
from spindlewatch.streaming.loads import watch_folder
from spindlewatch.streaming.replay import run_available_now

Arguments = argparse.Namespace
Parser = argparse.ArgumentParser


class NoTrainingDataError(ValueError):
    """Raised when the dataset has no valid training images."""


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and print the first rows of its result."""
    arguments = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("spindlewatch").setLevel(logging.INFO)
    arguments.command(build_session(), arguments).show(truncate=False)


def run(spark: SparkSession, argv: Sequence[str]) -> DataFrame:
    """Run one command in an existing session and return its result."""
    arguments = build_parser().parse_args(argv)
    return arguments.command(spark, arguments)


def ingest_command(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Load recordings into a store or a relational database and report the totals."""
    options = LoadOptions(
        _resolve_window_spec(arguments),
        arguments.run_time,
        _read_catalog(spark, arguments),
    )
    files = _scan_files(spark, arguments)
    store_root = arguments.store
    db_url = arguments.db_url
    store = Store(spark, store_root) if store_root else open_database(spark, db_url)
    last_id = store.create().publish().last_window_id()
    return run_totals(
        files, last_id, ingest(files, store, options, arguments.full_reload)
    )


def watch_command(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Incrementally ingest recordings as they arrive in a directory."""
    options = LoadOptions(
        _resolve_window_spec(arguments), catalog=_read_catalog(spark, arguments)
    )
    store = Store(spark, arguments.store)
    stream_writer = watch_folder(
        arguments.data_dir, store, arguments.checkpoint, options
    )
    if arguments.every:
        stream_writer.trigger(processingTime=arguments.every).start().awaitTermination()
    else:
        run_available_now(stream_writer)
    return reports.load_health(store.snapshot().ledger())


def query_command(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Run a named query on a directory of Parquet tables."""
    result = named_queries()[arguments.name](spark, arguments.tables)
    return save(result, arguments.output) if arguments.output else result


def report_command(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Write the five standard reports on a store."""
    snapshot = Store(spark, arguments.store).snapshot()
    reports_by_name = reports.write_standard_reports(
        snapshot.windows(), snapshot.ledger(), arguments.output
    )
    return reports_by_name["condition_profile"].orderBy("label")


def export_command(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Export a store's two tables to a relational database, replacing any existing rows."""
    snapshot = Store(spark, arguments.store).snapshot()
    open_database(spark, arguments.db_url).export_store(
        snapshot.ledger(), snapshot.windows()
    )
    return reports.store_totals(snapshot.windows(), snapshot.ledger())


def audit_command(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Count a store's violations of each constraint."""
    snapshot = Store(spark, arguments.store).snapshot()
    return audit_integrity(snapshot.ledger(), snapshot.windows())


def compact_command(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Compact the small files produced by repeated loads."""
    snapshot = Store(spark, arguments.store).compact()
    return reports.store_totals(snapshot.windows(), snapshot.ledger())


def detect_command(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Fit an anomaly detector on healthy recordings and report on held-out windows."""
    experiments.detection_experiment(
        _scan_files(spark, arguments),
        arguments.output,
        _resolve_window_spec(arguments),
        arguments.fraction,
        arguments.contamination,
        arguments.seed,
        _read_catalog(spark, arguments),
    )
    return spark.read.parquet(f"{arguments.output}/report")


def screen_command(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Count the anomalous windows of each recording with a saved detector."""
    detector = Detector.load(spark, arguments.model)
    if _resolve_window_spec(arguments, detector.spec) != detector.spec:
        raise ValueError(
            f"the model only suits the settings it was trained with: {detector.spec}"
        )
    anomaly_counts = screening.screen_files(_scan_files(spark, arguments), detector)
    return save(anomaly_counts, arguments.output).orderBy("n_flagged", ascending=False)


def classify_command(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Train and validate an image classifier on a directory with train and test splits."""
    if arguments.backbone.endswith(".onnx"):
        if arguments.fine_tune:
            raise ValueError("an ONNX backbone can only be used frozen")
        backbone = load_onnx_backbone(spark, arguments.backbone)
    else:
        layer = read_patch_layer(spark.read.parquet(arguments.backbone))
        backbone = layer if arguments.fine_tune else build_patch_backbone(spark, layer)
    schedule = TrainingSchedule(
        arguments.epochs, arguments.size, arguments.batch_size, arguments.shards
    )
    files = _scan_files(spark, arguments, arguments.dataset)
    pictures.train_classifier(
        files, backbone, arguments.output, schedule, split_level=0
    )
    accuracy_path = Location(spark, arguments.output) / "accuracy"
    if not accuracy_path.exists():
        raise NoTrainingDataError("found no usable picture at train/<class>/<name>")
    return spark.read.parquet(accuracy_path.uri)


def build_parser() -> Parser:
    input_parser, window_parser, model_window_parser, store_parser, output_parser = (
        Parser(add_help=False) for _ in range(5)
    )
    source_group = input_parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--data-dir", help="folder tree with the input files")
    source_group.add_argument(
        "--data-table", help="Parquet table with path and content columns"
    )
    for option, default, unit in (
        ("--window-size", DEFAULT_SPEC.size, "samples"),
        ("--stride", DEFAULT_SPEC.stride, "samples"),
        ("--sampling-rate", DEFAULT_SPEC.rate_hz, "Hz"),
    ):
        window_parser.add_argument(
            option, type=positive, default=default, help=f"{default} {unit}"
        )
        model_window_parser.add_argument(
            option, type=positive, help="if given, must be the model's"
        )
    store_parser.add_argument("--store", required=True, help="root folder of the store")
    output_parser.add_argument(
        "--output", required=True, help="new folder for the results"
    )

    parser = Parser(prog="spindlewatch")
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, command: Callable, *parents: Parser) -> Parser:
        subparser = subparsers.add_parser(name, parents=parents, help=command.__doc__)
        subparser.set_defaults(command=command)
        return subparser

    ingest_parser = add_command("ingest", ingest_command, input_parser, window_parser)
    target_group = ingest_parser.add_mutually_exclusive_group(required=True)
    target_group.add_argument("--store", help="root folder of the store")
    target_group.add_argument(
        "--db-url", help="database to load instead: JDBC URL, or sqlite:<path>"
    )
    ingest_parser.add_argument(
        "--full-reload", action="store_true", help="do not skip loaded files"
    )
    ingest_parser.add_argument(
        "--run-time", type=datetime.fromisoformat, help="time to record; now in UTC"
    )
    watch_parser = add_command("watch", watch_command, store_parser, window_parser)
    watch_parser.add_argument("--data-dir", required=True, help="folder tree to watch")
    watch_parser.add_argument(
        "--checkpoint", required=True, help="folder for the stream's progress"
    )
    watch_parser.add_argument(
        "--every", help="interval such as '1 minute'; else stop when caught up"
    )
    add_command("report", report_command, store_parser, output_parser)
    export_parser = add_command("export", export_command, store_parser)
    export_parser.add_argument(
        "--db-url", required=True, help="JDBC URL, or sqlite:<path>"
    )
    add_command("audit", audit_command, store_parser)
    add_command("compact", compact_command, store_parser)
    detect_parser = add_command(
        "detect", detect_command, input_parser, output_parser, window_parser
    )
    detect_parser.add_argument(
        "--fraction", type=share, default=SAMPLE_FRACTION, help="of all windows"
    )
    detect_parser.add_argument("--contamination", type=share, default=CONTAMINATION)
    detect_parser.add_argument("--seed", type=int, default=SEED)
    for command_parser in (ingest_parser, watch_parser, detect_parser):
        command_parser.add_argument(
            "--catalog", help="label by this Parquet catalogue, or by 'standard'"
        )
    screen_parser = add_command(
        "screen", screen_command, input_parser, output_parser, model_window_parser
    )
    screen_parser.add_argument(
        "--model", required=True, help="the model folder that detect wrote"
    )
    classify_parser = add_command(
        "classify", classify_command, input_parser, output_parser
    )
    classify_parser.add_argument(
        "--backbone", required=True, help=".onnx file, or table of patch units"
    )
    classify_parser.add_argument(
        "--fine-tune", action="store_true", help="train the patch units too"
    )
    classify_parser.add_argument(
        "--dataset", help="subfolder of the input that holds train and test"
    )
    for option, default, unit in (
        ("--epochs", DEFAULT_SCHEDULE.epochs, "passes"),
        ("--size", DEFAULT_SCHEDULE.side, "pixels a side"),
        ("--batch-size", DEFAULT_SCHEDULE.batch_size, "pictures"),
    ):
        classify_parser.add_argument(
            option, type=positive, default=default, help=f"{default} {unit}"
        )
    classify_parser.add_argument(
        "--shards", type=positive, help="copies that train side by side"
    )
    query_parser = add_command("query", query_command)
    query_parser.add_argument(
        "name", choices=named_queries(), metavar="name", help="one of %(choices)s"
    )
    query_parser.add_argument("--tables", required=True, help="folder with the tables")
    query_parser.add_argument("--output", help="new folder for the whole result")
    return parser


def positive(text: str) -> int:
    if int(text) <= 0:
        raise argparse.ArgumentTypeError(f"must be positive, got {text}")
    return int(text)


def share(text: str) -> float:
    if not 0 < float(text) <= 1:
        raise argparse.ArgumentTypeError(f"must be above 0 and at most 1, got {text}")
    return float(text)


def _scan_files(
    spark: SparkSession, arguments: Arguments, subdir: str | None = None
) -> FileSet:
    if arguments.data_table:
        files = TableFiles(spark.read.parquet(arguments.data_table))
        return files if subdir is None else files.under(subdir)
    return FolderFiles.scan(spark, f"{arguments.data_dir}/{subdir or ''}")


def _read_catalog(spark: SparkSession, arguments: Arguments) -> DataFrame | None:
    if arguments.catalog == "standard":
        return standard_catalog(spark)
    return spark.read.parquet(arguments.catalog) if arguments.catalog else None


def _resolve_window_spec(
    arguments: Arguments, defaults: WindowSpec = DEFAULT_SPEC
) -> WindowSpec:
    return WindowSpec(
        arguments.window_size or defaults.size,
        arguments.stride or defaults.stride,
        arguments.sampling_rate or defaults.rate_hz,
    )
