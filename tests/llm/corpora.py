"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo zu é ñá".split()
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = """
    owner variant row score spans size bytes runs lines dropped kept start serial symbols kind value
    swaps tile pivot count parent n_words findings _word
""".split()


def random_text(n_words: int, seed: int, syllables: list[str] = SYLLABLES) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n_words)
    )


def corpus(
    spark: SparkSession, rows: Iterable[tuple], extra_fields: str = ""
) -> DataFrame:
    """Build a corpus of ``doc_id``, ``text`` and ``extra_fields``, plus columns to be ignored."""
    docs = table(spark, rows, f"doc_id long, text string{extra_fields}")
    return docs.withColumns(
        dict.fromkeys([*CONFLICTING_COLUMN_NAMES, "a.b c"], lit("ignored"))
    )


def table(spark: SparkSession, rows: Iterable[tuple], schema_ddl: str) -> DataFrame:
    schema = StructType.fromDDL(schema_ddl)
    columns = [*zip(*rows)] or [[] for _ in schema]
    arrow_table = pa.table([*map(list, columns)], schema=to_arrow_schema(schema))
    return spark.createDataFrame(arrow_table, schema).coalesce(3)


def edge_case_rows(first_id: int = 1000) -> list[tuple]:
    """Return rows covering null, empty, blank and very long texts, duplicates, and null ids."""
    duplicate = (first_id + 4, random_text(60, 9001))
    texts = [None, "", " \t\n\x0b\x0c\r", random_text(30_000, 9002)]
    return [
        *enumerate(texts, first_id),
        duplicate,
        duplicate,
        (None, random_text(50, 9003)),
        (None, None),
    ]


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    return sort_rows(map(tuple, df.select(*columns or df.columns).collect()))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=repr)
