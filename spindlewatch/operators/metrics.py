"""Classification metrics, computed for any number of models at once.

Predictions have ``model_name``, ``true_class`` and either ``guessed_class`` or ``scores``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    array_size,
    avg,
    ceil,
    col,
    count,
    count_if,
    exists,
    explode,
    inline,
    isnan,
    isnotnull,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from spindlewatch.functions.columns import ratio_or_zero

SCORE_COLUMNS = ("precision_score", "recall_score", "f1_score")

# A large confusion matrix is built in bands of about this many rows, each with its own join key.
CLASSES_PER_BAND = 64


def classification_report(predictions: DataFrame) -> DataFrame:
    """Compute per-class precision, recall, F1 and support, plus accuracy and macro/weighted means."""
    true_positives = col("hits")
    support = col("support")
    n_predicted = col("guesses")
    class_metrics = _aggregate_class_counts(
        _build_confusion_matrix(predictions)
    ).withColumns(
        {
            "precision_score": ratio_or_zero(true_positives, n_predicted),
            "recall_score": ratio_or_zero(true_positives, support),
            "f1_score": ratio_or_zero(2 * true_positives, support + n_predicted),
        }
    )
    aggregations = {
        "macro_avg": lambda score: avg(score),
        "weighted_avg": lambda score: F.sum(score * support) / F.sum(support),
        "accuracy": lambda _: F.sum(true_positives) / F.sum(support),
    }
    summary_rows = [
        struct(
            lit(kind).alias("row_kind"),
            lit("").alias("class_name"),
            *(aggregate(col(name)).alias(name) for name in SCORE_COLUMNS),
            F.sum(support).alias("support"),
        )
        for kind, aggregate in aggregations.items()
    ]
    model_metrics = class_metrics.groupBy("model_name").agg(
        array(*summary_rows).alias("rows")
    )
    return class_metrics.select(
        "model_name",
        lit("class").alias("row_kind"),
        "class_name",
        *SCORE_COLUMNS,
        "support",
    ).unionByName(model_metrics.select("model_name", inline("rows")))


def confusion_matrix(predictions: DataFrame) -> DataFrame:
    """Return each model's dense confusion matrix, including zero-count cells.

    Cells are generated from the class lists only, never from the predictions. A model with many
    classes is partitioned into bands that are expanded in separate tasks.
    """
    cells = _build_confusion_matrix(predictions)
    classes = _aggregate_class_counts(cells)
    n_bands = ceil(count("*") / CLASSES_PER_BAND).alias("n_bands")
    classes = classes.join(classes.groupBy("model_name").agg(n_bands), "model_name")
    matrix_rows = classes.select(
        "model_name",
        pmod(xxhash64("class_name"), "n_bands").alias("band"),
        col("class_name").alias("true_class"),
        "support",
    )
    matrix_columns = classes.select(
        "model_name",
        explode(sequence(lit(0), col("n_bands") - 1)).alias("band"),
        col("class_name").alias("guessed_class"),
    )
    join_keys = ["model_name", "true_class", "guessed_class"]
    return (
        matrix_rows.join(matrix_columns, ["model_name", "band"])
        .join(cells, join_keys, "left")
        .fillna({"n_items": 0})
        .select(
            *join_keys,
            "n_items",
            ratio_or_zero("n_items", "support").alias("share_of_true"),
        )
    )


def rank_true_class(predictions: DataFrame) -> DataFrame:
    """Replace ``scores`` with the ``rank`` of the true class, or null if that class has no score.

    ``scores`` is an array of ``class_name`` and ``score`` structs. Entries with a null or NaN are
    ignored, duplicate classes use their highest score, and ties are broken by ascending class name.
    Rows without a true class or any valid entry are dropped.
    """
    true_class = col("true_class")
    true_score = col("own_score")

    def is_valid(entry: Column) -> Column:
        return (
            entry.class_name.isNotNull() & entry.score.isNotNull() & ~isnan(entry.score)
        )

    def ranks_higher(entry: Column) -> Column:
        return (entry.score > true_score) | (
            (entry.score == true_score) & (entry.class_name < true_class)
        )

    true_class_entries = F.filter(
        "scores", lambda entry: entry.class_name == true_class
    )
    higher_ranked = array_distinct(F.filter("scores", ranks_higher).class_name)
    return (
        predictions.where(true_class.isNotNull() & exists("scores", is_valid))
        .withColumn("scores", F.filter("scores", is_valid))
        .withColumn("own_score", array_max(true_class_entries.score))
        .withColumn("rank", when(true_score.isNotNull(), array_size(higher_ranked) + 1))
        .drop("scores", "own_score")
    )


def top_k_accuracy(ranked: DataFrame, ks: Sequence[int] = (1, 5)) -> DataFrame:
    """Compute, per model and k, the fraction of predictions with a true-class ``rank`` <= k."""
    return ranked.groupBy("model_name").agg(
        count("*").alias("n_items"),
        *((count_if(col("rank") <= k) / count("*")).alias(f"top{k}") for k in ks),
    )


def _build_confusion_matrix(predictions: DataFrame) -> DataFrame:
    return (
        predictions.where(isnotnull("true_class") & isnotnull("guessed_class"))
        .groupBy("model_name", "true_class", "guessed_class")
        .agg(count("*").alias("n_items"))
    )


def _aggregate_class_counts(cells: DataFrame) -> DataFrame:
    """Count each class's ``support``, predictions (``guesses``) and true positives (``hits``)."""
    is_actual = col("class_name") == col("true_class")
    is_predicted = col("class_name") == col("guessed_class")
    conditions = {
        "support": is_actual,
        "guesses": is_predicted,
        "hits": is_actual & is_predicted,
    }
    cell_classes = array_distinct(array("true_class", "guessed_class"))
    return (
        cells.withColumn("class_name", explode(cell_classes))
        .groupBy("model_name", "class_name")
        .agg(
            *(
                F.sum(when(condition, col("n_items")).otherwise(0)).alias(name)
                for name, condition in conditions.items()
            )
        )
    )
