"""Helpers for building small document DataFrames. All text in these tests is synthetic."""

import random
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tests.helpers import table

# Names that could collide with the operators' temporary or output columns.
CONFLICTING_COLUMNS = [
    "doc",
    "DOC_",
    "_doc",
    "found",
    "hash",
    "words",
    "score",
    "start",
    "shard",
    "a.b",
]


def create_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a multi-partition DataFrame of ``doc_id``, ``text`` and ``CONFLICTING_COLUMNS``."""
    docs_df = table(spark, "doc_id long, text string", rows).repartition(3)
    return docs_df.withColumns({name: lit("extra") for name in CONFLICTING_COLUMNS})


def assert_columns_preserved(
    result_df: DataFrame, replaced: Iterable[str] = ()
) -> None:
    preserved_columns = [
        col(f"`{name}`") for name in CONFLICTING_COLUMNS if name not in replaced
    ]
    assert {dtype for _, dtype in result_df.select(*preserved_columns).dtypes} == {
        "string"
    }


def generate_sentence(rng: random.Random, num_words: int) -> str:
    syllables = [
        "an",
        "ber",
        "co",
        "del",
        "en",
        "fi",
        "ge",
        "ho",
        "in",
        "lu",
        "mé",
        "or",
        "ta",
    ]
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    ]
    sentence = " ".join(word + rng.choice(["", "", "", "", ","]) for word in words)
    return f"{sentence.capitalize()}."


def read_stored_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    arrow_table = pq.read_table(
        f"{data_dir}/{table_name}.parquet", columns=list(columns)
    )
    return list(
        zip(*(arrow_table[column].to_pylist() for column in columns), strict=True)
    )
