"""Infer a recording's machine condition label from its filename."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import upper, when

from spindlewatch.functions.columns import any_of
from spindlewatch.functions.paths import get_stem
from spindlewatch.schemas import FAULT, NORMAL

# Filename substrings that indicate a fault: one list for the store, one for the modelling dataset.
STORE_MARKERS = ("IR", "OR", "BALL", "INNER", "OUTER")
DATASET_MARKERS = ("IR", "OR", "B")


def label_from_name(
    filename: Column | str, markers: Sequence[str] = STORE_MARKERS
) -> Column:
    """Apply ``label_from_text`` to the filename without its extension."""
    return label_from_text(get_stem(filename), markers)


def label_from_text(
    name: Column | str, markers: Sequence[str] = STORE_MARKERS
) -> Column:
    """Return ``fault`` if the upper-cased name contains a marker and has no ``NORMAL`` prefix.

    Markers match as substrings, and a purely numeric name is always ``normal``. Prefer labels from
    a catalogue when one is available.
    """
    upper_name = upper(name)
    has_marker = any_of(upper_name.contains(marker) for marker in markers)
    return when(has_marker & ~upper_name.startswith("NORMAL"), FAULT).otherwise(NORMAL)
