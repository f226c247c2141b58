"""Read-only reports on the ledger and the stored windows."""

from pyspark.sql import DataFrame, SparkSession

from spindlewatch.plans import catalogued, energy, reports
from spindlewatch.queries.inputs import catalog, ledger, windows


def condition_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare normal and fault windows by count, kurtosis, crest factor and energy."""
    return reports.condition_profile(windows(spark, sf_dir))


def class_distribution(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count stored windows per class, to check class balance before training."""
    return reports.class_distribution(windows(spark, sf_dir))


def fault_share_by_file(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return files with fault windows, ordered by descending fault percentage."""
    return reports.fault_share_by_file(windows(spark, sf_dir), ledger(spark, sf_dir))


def high_energy_normal_windows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 20 normal windows by energy that exceed their class's 95th percentile."""
    return energy.high_energy_normal_windows(
        windows(spark, sf_dir), ledger(spark, sf_dir)
    )


def high_energy_windows_approx(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return all normal windows above a single-pass estimate of their 95th energy percentile."""
    return energy.high_energy_windows(
        windows(spark, sf_dir), ledger(spark, sf_dir), exact=False
    )


def high_energy_runs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find runs of high-energy windows labelled normal."""
    return energy.high_energy_runs(windows(spark, sf_dir))


def per_file_energy_outliers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find high-energy outliers using a per-recording baseline instead of a global one."""
    return energy.per_file_energy_outliers(windows(spark, sf_dir))


def energy_change(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the energy change between consecutive windows in each file."""
    return energy.energy_change(windows(spark, sf_dir))


def largest_energy_jumps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the three largest energy changes in each file."""
    return energy.largest_energy_jumps(windows(spark, sf_dir), ledger(spark, sf_dir))


def load_health(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count files and windows per load status."""
    return reports.load_health(ledger(spark, sf_dir))


def load_failures_by_reason(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count failed files by error type and machine condition."""
    return reports.load_failures_by_reason(ledger(spark, sf_dir))


def store_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count loaded files and stored windows across all runs."""
    return reports.store_totals(windows(spark, sf_dir), ledger(spark, sf_dir))


def window_preview(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return a deterministic preview of five feature rows."""
    return reports.window_preview(windows(spark, sf_dir), ledger(spark, sf_dir))


def file_feature_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return feature statistics and the highest-energy window index for each file."""
    return reports.file_feature_summary(windows(spark, sf_dir), ledger(spark, sf_dir))


def peak_frequency_distribution(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute a histogram of peak frequencies for each sampling rate and label."""
    return reports.peak_frequency_distribution(
        windows(spark, sf_dir), ledger(spark, sf_dir)
    )


def feature_percentiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute exact percentiles of each feature per label, as baselines for alarm thresholds."""
    return reports.feature_percentiles(windows(spark, sf_dir))


def feature_percentiles_approx(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute approximate percentiles of each feature per label in a single pass."""
    return reports.feature_percentiles(windows(spark, sf_dir), exact=False)


def label_rule_comparison(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report mismatches between the two filename labelling rules and the catalog."""
    return catalogued.compare_label_rules(catalog(spark, sf_dir))


def catalog_relabel_windows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Relabel windows from the catalog to identify faults in files with numeric names."""
    return catalogued.relabel_windows(
        windows(spark, sf_dir), ledger(spark, sf_dir), catalog(spark, sf_dir)
    )


def fault_type_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize features by fault location, fault size and motor load."""
    return catalogued.fault_type_profile(
        windows(spark, sf_dir), ledger(spark, sf_dir), catalog(spark, sf_dir)
    )
