"""Streaming reports over windows that may arrive out of order."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit, shiftright
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from spindlewatch.operators.sequences import BLOCK_BITS
from spindlewatch.plans.reports import condition_profile
from spindlewatch.streaming.sinks import for_each_batch, publish_batch

CHANGE_FIELDS = (
    "file_id bigint, window_index int, spectral_energy double, energy_delta double"
)

# One member of a pair of adjacent windows. Pairs are keyed by the index of the later window.
PAIR_MEMBER_DTYPE = np.dtype(
    [("file_id", "<i8"), ("pair", "<i8"), ("is_later", "?"), ("energy", "<f8")]
)

# Most files are short, so 2**FILE_BITS consecutive file ids share a state entry.
FILE_BITS = 5


def publish_condition_profile(
    windows: DataFrame, folder: str, checkpoint: str
) -> DataStreamWriter:
    """Build a job that publishes the cumulative condition profile after each micro-batch."""

    def publish(profile: DataFrame, batch_id: int) -> None:
        publish_batch(profile, folder, batch_id)

    return for_each_batch(condition_profile(windows), publish, checkpoint).outputMode(
        "complete"
    )


def live_energy_change(windows: DataFrame) -> DataFrame:
    """Emit the energy delta between windows with adjacent indexes once both have arrived.

    A stream-stream join without a watermark would keep every window in state forever. Here matched
    pairs are evicted, so only windows next to a gap or a file boundary remain in state.
    """

    def match_pairs(
        key: tuple, batches: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        buffered = np.frombuffer(
            state.get[0] if state.exists else b"", PAIR_MEMBER_DTYPE
        )
        incoming = (
            np.rec.fromarrays(
                [pdf[name] for name in PAIR_MEMBER_DTYPE.names], PAIR_MEMBER_DTYPE
            )
            for pdf in batches
        )
        members = np.concatenate([buffered, *incoming])
        members = members[
            np.lexsort((members["is_later"], members["pair"], members["file_id"]))
        ]

        earlier, later = members[:-1], members[1:]
        is_match = (earlier["file_id"] == later["file_id"]) & (
            earlier["pair"] == later["pair"]
        )
        is_match &= later["is_later"] & ~earlier["is_later"]
        unmatched = members[~(np.append(is_match, False) | np.append(False, is_match))]
        if len(unmatched):
            state.update((unmatched.tobytes(),))
        else:
            state.remove()
        yield pd.DataFrame(
            {
                "file_id": later["file_id"][is_match],
                "window_index": later["pair"][is_match],
                "spectral_energy": later["energy"][is_match],
                "energy_delta": later["energy"][is_match] - earlier["energy"][is_match],
            }
        )

    pair_index = col("window_index").cast("long") + (~col("is_later")).cast("int")
    return (
        windows.withColumn("is_later", explode(lit([False, True])))
        .select(
            shiftright("file_id", FILE_BITS).alias("files"),
            shiftright(pair_index, BLOCK_BITS).alias("block"),
            "file_id",
            pair_index.alias("pair"),
            "is_later",
            col("spectral_energy").alias("energy"),
        )
        .groupBy("files", "block")
        .applyInPandasWithState(
            match_pairs,
            CHANGE_FIELDS,
            "halves binary",
            "append",
            GroupStateTimeout.NoTimeout,
        )
    )
