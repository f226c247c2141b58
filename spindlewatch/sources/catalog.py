"""Catalog of the 40 standard bearing test recordings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    explode,
    format_string,
    isnull,
    lit,
    sequence,
    when,
)

from spindlewatch.schemas import FAULT, NORMAL

# One entry per series: (first recording ID, fault location, fault diameter in inches).
SERIES = (
    (97, None, None),
    (105, "inner_race", 0.007),
    (118, "ball", 0.007),
    (130, "outer_race", 0.007),
    (169, "inner_race", 0.014),
    (185, "ball", 0.014),
    (197, "outer_race", 0.014),
    (209, "inner_race", 0.021),
    (222, "ball", 0.021),
    (234, "outer_race", 0.021),
)
RECORDINGS_PER_SERIES = 4


def standard_catalog(spark: SparkSession) -> DataFrame:
    """Build a ``recording_catalog`` for files named ``<id>.mat``, with null motor loads."""
    series_df = spark.createDataFrame(
        SERIES, "first_id bigint, fault_location string, fault_diameter_in double"
    )
    recording_ids = sequence("first_id", col("first_id") + RECORDINGS_PER_SERIES - 1)
    return series_df.withColumn("recording_id", explode(recording_ids)).select(
        "recording_id",
        format_string("%d.mat", "recording_id").alias("filename"),
        when(isnull("fault_location"), NORMAL)
        .otherwise(FAULT)
        .alias("machine_condition"),
        "fault_location",
        "fault_diameter_in",
        lit(None).cast("int").alias("load_hp"),
    )
