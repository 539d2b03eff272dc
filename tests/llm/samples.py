"""Small synthetic texts and DataFrames for the text operator tests."""

from __future__ import annotations

from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_SYLLABLES = "ba ko ri mu te lo sa ni vé dü pra sto".split()

# Names that the operators use for their intermediate and output columns.
_CONFLICTING_COLUMN_NAMES = """
    key row words template hash start spans fingerprint root grade is_toxic features host path rule
    verdict position number parent n_tokens decoded redacted count _host __0
""".split()


def generate_text(random: Random, n_words: int) -> str:
    """Generate a text of ``n_words`` random lowercase pseudowords."""
    return " ".join(
        "".join(random.choices(_SYLLABLES, k=random.randint(1, 4)))
        for _ in range(n_words)
    )


def table(spark: SparkSession, schema: str, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame, adding columns whose names collide with those the operators use."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    df = spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
        )
    )
    extra_columns = (
        lit("extra").alias(name)
        for name in _CONFLICTING_COLUMN_NAMES
        if name not in arrow_schema.names
    )
    return df.select("*", *extra_columns)


def create_documents_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text)`` rows."""
    return table(spark, "doc_id long, text string", rows)


def make_edge_case_documents(first_id: int = 900) -> list[tuple]:
    """Return null, empty, blank and very long texts, a duplicate row, and duplicate and null ids."""
    return [
        (first_id, None),
        (first_id + 1, ""),
        (first_id + 2, " \n\t"),
        (first_id + 3, generate_text(Random(3), 40_000)),
        (first_id + 4, "x" * 100_000),
        (first_id + 5, "twice the very same row"),
        (first_id + 5, "twice the very same row"),
        (first_id + 5, "the same id on another text 😀"),
        (None, "a text that has no id at all"),
    ]


def sort_rows(rows) -> list[tuple]:
    """Return the rows as deterministically sorted tuples for order-independent comparison."""
    return sorted(map(tuple, rows), key=repr)
