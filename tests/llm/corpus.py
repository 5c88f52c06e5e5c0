"""Synthetic documents and DataFrame helpers for the text operator tests."""

from collections.abc import Iterable
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_SYLLABLES = [consonant + vowel for consonant in "klmnprstvz" for vowel in "aeiouy"]


def table(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def make_documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return table(spark, "doc_id long, text string", enumerate(texts))


def add_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names collide with those an operator uses."""
    return df.withColumns(dict.fromkeys(names, lit("clash")))


def words(random: Random, count: int) -> list[str]:
    return [
        "".join(random.choices(_SYLLABLES, k=random.randint(2, 3)))
        for _ in range(count)
    ]


def random_text(random: Random, count: int) -> str:
    return " ".join(words(random, count))


def apply_random_edits(random: Random, text: str, num_edits: int) -> str:
    """Apply random word substitutions, deletions and insertions to the text."""
    result = text.split()
    for _ in range(num_edits):
        position = random.randrange(len(result))
        num_removed, num_added = random.choice([(1, 1), (1, 0), (0, 1)])
        result[position : position + num_removed] = words(random, num_added)
    return " ".join(result)


def collect_records(df: DataFrame, *sort_columns: str) -> list[dict]:
    return df.orderBy(*sort_columns).toArrow().to_pylist()
