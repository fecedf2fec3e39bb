"""Readers for Parquet tables with explicit schemas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tagflow import schemas
from tagflow.session import configure


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the plant table ``<folder>/<name>.parquet``, which may be a file or a directory."""
    return read_parquet(spark, f"{folder}/{name}.parquet", schemas.TABLES[name])


def read_tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, folder, name) for name in names]


def empty_table(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return an empty DataFrame that the optimiser prunes from any query plan."""
    return spark.createDataFrame([], schema).limit(0)


def read_parquet(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read Parquet data with the given schema. Timezone-naive timestamps are treated as UTC."""
    return configure(spark).read.schema(schema).parquet(str(path))
