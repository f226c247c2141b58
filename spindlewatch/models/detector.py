"""Detect anomalous windows with an isolation forest and a calibrated score threshold."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from fractions import Fraction
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from spindlewatch.functions.columns import evaluate_once
from spindlewatch.models.forest import fit_forest
from spindlewatch.models.scoring import anomaly_score
from spindlewatch.operators.percentiles import compute_percentile
from spindlewatch.operators.sampling import SEED
from spindlewatch.schemas import FOREST_NODES_SCHEMA, NORMAL
from spindlewatch.settings import DEFAULT_SPEC, WindowSpec
from spindlewatch.storage import materialize, save_all

CONTAMINATION = 0.05


def is_healthy() -> Column:
    return col("label") == NORMAL


def compute_score_threshold(
    healthy_df: DataFrame, contamination: float = CONTAMINATION, exact: bool = True
) -> float | None:
    """Return the ``1 - contamination`` quantile of ``score``, or None if there are no scores."""
    return compute_percentile(
        healthy_df, "score", float(1 - Fraction(str(contamination))), exact
    )


def flag_anomalies(scored_df: DataFrame, threshold: float | None) -> DataFrame:
    """Add ``y_pred``: 1 if ``score > threshold``, else 0; null if either value is missing."""
    is_anomaly = col("score") > lit(threshold).cast("double")
    return scored_df.withColumn("y_pred", is_anomaly.cast("int"))


@dataclass(frozen=True)
class Detector:
    """An isolation forest and its score threshold.

    Features depend on the window settings, so a detector is only valid for its own ``spec``.
    """

    nodes: DataFrame
    threshold: float | None
    spec: WindowSpec = DEFAULT_SPEC

    @classmethod
    def fit(
        cls,
        windows: DataFrame,
        key_cols: Sequence[str],
        contamination: float = CONTAMINATION,
        seed: int = SEED,
        spec: WindowSpec = DEFAULT_SPEC,
    ) -> Self:
        """Fit and calibrate on the windows labelled normal; ``key_cols`` identify a window."""
        nodes = materialize(
            fit_forest(windows.where(is_healthy()), key_cols, seed=seed)
        )
        return replace(cls.calibrate(nodes, windows, contamination), spec=spec)

    @classmethod
    def calibrate(
        cls, nodes: DataFrame, windows: DataFrame, contamination: float = CONTAMINATION
    ) -> Self:
        """Calibrate an existing forest to flag a ``contamination`` fraction of normal windows."""
        scores = windows.where(is_healthy()).select(anomaly_score(nodes).alias("score"))
        return cls(nodes, compute_score_threshold(materialize(scores), contamination))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        settings = spark.read.parquet(f"{path}/settings").first().asDict()
        nodes = spark.read.schema(FOREST_NODES_SCHEMA).parquet(f"{path}/nodes")
        return cls(nodes, settings.pop("threshold"), WindowSpec(**settings))

    def save(self, path: str) -> None:
        settings = self.nodes.sparkSession.range(1, numPartitions=1).select(
            lit(self.threshold).cast("double").alias("threshold"),
            *(lit(value).alias(name) for name, value in vars(self.spec).items()),
        )
        save_all({"nodes": self.nodes, "settings": settings}, path)

    def predict(self, windows: DataFrame) -> DataFrame:
        """Add ``score`` and ``y_pred`` to a batch or streaming DataFrame, without a shuffle."""
        scored_df = windows.withColumn(
            "score", evaluate_once(anomaly_score(self.nodes))
        )
        return flag_anomalies(scored_df, self.threshold)
