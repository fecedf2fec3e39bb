"""Tables that hold the latest row per key, maintained by upserting daily loads.

Deduplication keeps the maximum row per key under a total order. Merging is therefore idempotent
and commutative: loads can be replayed or arrive out of order without changing the result.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, greatest, struct, xxhash64

from tagflow import schemas
from tagflow.functions.times import (
    DAY,
    TimeLike,
    as_datetime,
    period_index,
    time_literal,
)
from tagflow.session import new_work_folder
from tagflow.sinks.snapshots import SnapshotTable
from tagflow.sinks.tables import overwrite_table, report_rejected


class CurrentHistory(SnapshotTable):
    """The latest stored value per tag and timestamp, with ties broken by greatest ``raw_value``.

    The table is partitioned by reading date, so a load rewrites only the affected partitions.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        schema = f"{schemas.TAG_HISTORY}, first_stored_at timestamp"
        super().__init__(spark, path, schema, partition=period_index(col("ts"), DAY))

    def upsert(self, load: DataFrame, day: int | None = None) -> None:
        self.merge(
            load.withColumn("first_stored_at", col("stored_at")), self._winners, day
        )

    @staticmethod
    def _winners(df: DataFrame) -> DataFrame:
        return (
            df.groupBy("tag", "ts")
            .agg(
                F.max(struct("stored_at", "raw_value")).alias("winner"),
                F.min("first_stored_at").alias("first_stored_at"),
            )
            .select("tag", "ts", "winner.*", "first_stored_at")
        )


class LatestResults(SnapshotTable):
    """The latest laboratory result per sample and parameter. Retests supersede earlier results.

    A retest can update a result of any age, so partitioning cannot limit a load to part of the
    table. Loads are therefore appended as Parquet and deduplicated by key on read (merge-on-read).
    Stored rows are rewritten only by :meth:`compact`.

    ``entered`` is the timestamp used to split results into daily loads. Results created before
    ``first_day``, or with a null timestamp, are assigned to the day before ``first_day``.
    """

    def __init__(self, spark: SparkSession, path: str, first_day: TimeLike) -> None:
        super().__init__(spark, path, schemas.LAB_ITEMS)
        self.entered = greatest("created", time_literal(as_datetime(first_day) - DAY))

    def read(self) -> DataFrame:
        return self._winners(super().read()).select(*self._schema.names)

    def upsert(self, load: DataFrame, day: int | None = None) -> None:
        """Deduplicate a load and append it atomically."""
        self.append(self._winners(load), day)

    def compact(self) -> None:
        """Rewrite the table without superseded results to speed up reads."""
        self.replace(self.read())

    @staticmethod
    def _winners(df: DataFrame) -> DataFrame:
        latest_result = F.max(
            struct("created", "item_id", "num_value", "unit", "remark")
        )
        deduplicated = df.groupBy("sample_id", "param").agg(
            latest_result.alias("winner")
        )
        return deduplicated.select("sample_id", "param", "winner.*")


def filter_keyed_results(
    items: DataFrame, report_folder: str | None = None
) -> DataFrame:
    """Return results with a non-null sample and parameter; report the rest as ``quarantine``."""
    has_key = col("sample_id").isNotNull() & col("param").isNotNull()
    report_rejected(items.where(~has_key), report_folder, "quarantine")
    return items.where(has_key)


def split_daily_loads(df: DataFrame, arrival_time: Column) -> dict[int, DataFrame]:
    """Split rows into loads keyed by the day number of a non-null timestamp, scanning them once."""
    with_load_day = df.withColumn("load_day", period_index(arrival_time, DAY))
    staged = overwrite_table(
        with_load_day, new_work_folder(df.sparkSession, "loads"), ["load_day"]
    )
    load_days = sorted(day for (day,) in staged.select("load_day").distinct().collect())
    return {
        day: staged.where(col("load_day") == day).drop("load_day") for day in load_days
    }


def merge_loads(
    table: CurrentHistory | LatestResults, loads: Mapping[int, DataFrame]
) -> None:
    """Upsert loads in day order, skipping those already merged with the same count and checksum.

    Days can therefore arrive in any order across calls, and a day with new rows is merged again.
    """
    for day, load in sorted(loads.items()):
        checksum = F.sum(xxhash64(*load.columns).cast("decimal(38, 0)"))
        fingerprint = load.agg(concat_ws(":", count("*"), checksum)).first()[0]
        if not table.has_receipt(day, fingerprint):
            table.upsert(load, day)
            table.add_receipt(day, fingerprint)
