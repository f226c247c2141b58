"""Column expressions for parsing ``/``-separated file paths."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    endswith,
    lit,
    regexp_extract,
    regexp_replace,
    rlike,
    substring_index,
)


def get_filename(path: Column | str) -> Column:
    return substring_index(path, "/", -1)


def get_folder(path: Column | str) -> Column:
    """Return the parent directory, or an empty string for a top-level path."""
    return regexp_extract(path, r"(?s)^(.*)/", 1)


def get_stem(filename: Column | str) -> Column:
    """Return the filename without its last extension."""
    return regexp_replace(filename, r"\.[^.]*\z", "")


def is_recording(path: Column | str) -> Column:
    """Check whether the path has a ``.mat`` extension (case-sensitive)."""
    return endswith(path, lit(".mat"))


def is_image(path: Column | str) -> Column:
    """Check whether the path has a PNG or JPEG extension (case-insensitive)."""
    return rlike(path, lit(r"(?i)\.(png|jpe?g)\z"))
