"""Write text files with exact names and sorted lines from the executors.

Rows are range-partitioned by file key and sort order, so the load is balanced whether there are a
million small files or one huge one. Each task writes its portion of a file as a part file (a
*piece*) in a hidden staging folder. A second stage renames each file into place, concatenating
its parts first if there are several.

Each file is therefore published atomically. Part files have unique names and only those reported
by a successful task are used, so task failures, retries and speculative execution are safe.
"""

import shutil
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from uuid import uuid4

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from tagflow.batches import iter_consecutive_groups
from tagflow.operators.numbering import Order, sort_balanced
from tagflow.session import checkpoint
from tagflow.storage import Folder

_COPY_BUFFER_BYTES = 8 * 1024 * 1024


@dataclass(frozen=True)
class TextFormat:
    """Text serialization options. Characters the encoding cannot represent are written as ``?``.

    ``time_format`` is a Spark datetime pattern for the CSV sinks. By default, timestamps are
    written at full precision.
    """

    encoding: str = "utf-8"
    line_sep: str = "\n"
    preamble: Sequence[str] = ()
    time_format: str | None = None

    def __post_init__(self) -> None:
        if "".encode(self.encoding):
            raise ValueError(
                f"{self.encoding} would put a byte order mark before every piece"
            )

    def encode(self, lines: pa.Array) -> bytes:
        list_array = pa.ListArray.from_arrays([0, len(lines)], lines)
        text = pc.binary_join(list_array, pa.scalar(self.line_sep, lines.type))[
            0
        ].as_py()
        return (text + self.line_sep).encode(self.encoding, "replace")

    @property
    def head(self) -> bytes:
        return "".join(line + self.line_sep for line in self.preamble).encode(
            self.encoding
        )


def write_named_files(
    rows: DataFrame,
    folder: str,
    *,
    key: str,
    file_name: Column,
    line: Column,
    order_by: Order | None,
    all_keys: DataFrame | None = None,
    text_format: TextFormat = TextFormat(),
) -> DataFrame:
    """Write one file per value of the ``key`` column, overwriting any file of the same name.

    ``file_name`` must depend only on the key and be unique per key. ``line`` renders a row as
    text. ``order_by`` sorts the lines within each file; pass None if ``rows`` are already sorted
    by key and line order. Keys in ``all_keys`` get a file even if they have no rows.

    Returns the manifest, one row per written file: the key, ``file_name`` and ``row_count``.
    """
    spark = rows.sparkSession
    target = Folder.at(spark, folder)
    key_type = rows.schema[key].dataType.simpleString()
    sorted_df = rows if order_by is None else sort_balanced(rows, [key, *order_by])
    with target.staging() as staging:
        writer = _PartFileWriter(staging, target, text_format)
        parts_df = sorted_df.select(
            col(key).alias("key"), line.alias("line")
        ).mapInArrow(
            writer.write_pieces,
            f"key {key_type}, partition bigint, name string, size bigint, row_count bigint",
        )
        if all_keys is not None:
            parts_df = parts_df.unionByName(
                all_keys.select(key).toDF("key"), allowMissingColumns=True
            )
        part_metadata = when(
            col("name").isNotNull(), struct("partition", "name", "size")
        )
        # These metadata rows are tiny but trigger heavy I/O, so partitions must not be coalesced.
        files_df = (
            parts_df.repartition(spark.sparkContext.defaultParallelism, "key")
            .groupBy(col("key").alias(key))
            .agg(
                zeroifnull(F.sum("row_count")).alias("row_count"),
                sort_array(collect_list(part_metadata)).alias("pieces"),
            )
            .withColumn("file_name", file_name)
        )
        return checkpoint(
            files_df.mapInArrow(writer.publish, files_df.drop("pieces").schema)
        )


@dataclass(frozen=True)
class _PartFileWriter:
    """Write and publish part files on the executors.

    Every part starts with the preamble, so a single part is already a complete output file.
    """

    staging: Folder
    target: Folder
    text_format: TextFormat

    def write_pieces(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        preamble = self.text_format.head
        for _, key_batches in iter_consecutive_groups(batches, "key"):
            part_name, row_count = uuid4().hex, 0
            with self.staging.create(part_name) as part_file:
                part_file.write(preamble)
                for batch in key_batches:
                    part_file.write(self.text_format.encode(batch["line"]))
                    row_count += batch.num_rows
                size_bytes = part_file.tell()
            yield pa.record_batch(
                [
                    batch["key"][:1],
                    [partition_id],
                    [part_name],
                    [size_bytes],
                    [row_count],
                ],
                names=["key", "partition", "name", "size", "row_count"],
            )

    def publish(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file_info in batch.select(["file_name", "pieces"]).to_pylist():
                self._publish(file_info["file_name"], file_info["pieces"])
            yield batch.drop_columns("pieces")

    def _publish(self, file_name: str, pieces: list[dict]) -> None:
        if len(pieces) != 1:
            self.staging.move(self._join(pieces), self.target, file_name)
            return
        try:
            self.staging.move(pieces[0]["name"], self.target, file_name)
        except OSError:
            # A previous task attempt may have moved the part file before failing.
            already_moved = self.staging.size_of(pieces[0]["name"]) is None
            if not already_moved or self.target.size_of(file_name) != pieces[0]["size"]:
                raise

    def _join(self, pieces: list[dict]) -> str:
        merged_name = uuid4().hex
        preamble = self.text_format.head
        with self.staging.create(merged_name) as merged_file:
            merged_file.write(preamble)
            for piece in pieces:
                with self.staging.open(piece["name"]) as part_file:
                    part_file.seek(len(preamble))
                    shutil.copyfileobj(
                        part_file, merged_file, min(piece["size"], _COPY_BUFFER_BYTES)
                    )
        return merged_name
