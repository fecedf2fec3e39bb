"""Parquet tables with atomic append and merge commits."""

import json
from collections.abc import Callable, Iterable
from dataclasses import asdict, dataclass, field
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from tagflow.functions.text import column
from tagflow.session import scaled_shuffle_partitions
from tagflow.sources.tables import empty_table
from tagflow.storage import Folder

Transform = Callable[[DataFrame], DataFrame]

# Commits alternate between these files, so the last valid state survives a non-atomic overwrite.
_STATE_FILES = ("_state-even.json", "_state-odd.json")
_PARTITION_COL = "_partition"
_DEFAULT_PARTITION = "all"


@dataclass
class _SnapshotState:
    """Table metadata as of a commit, including the Parquet folders of each partition."""

    folders: dict[str, list[str]] = field(default_factory=dict)
    progress: int | None = None
    steps: int = 0
    receipts: dict[str, str] = field(default_factory=dict)


class SnapshotTable:
    """A single-writer Parquet table with atomic commits.

    Each commit writes new data folders, then swaps a small state file that lists the active
    folders and a ``progress`` marker, such as a day or a streaming batch ID. If a commit fails,
    readers still see the previous snapshot; after a restart, ``progress`` indicates where to
    resume. Unreferenced folders remain until the caller deletes them; see :meth:`retired_folders`.

    ``partition`` is a non-null, low-cardinality integer expression, such as the day of a row.
    When it is set, a merge rewrites only the affected partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        partition: Column | None = None,
    ) -> None:
        self._spark = spark
        self._path = str(path)
        self._folder = Folder.at(spark, path)
        self._schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._partition = partition

    @property
    def progress(self) -> int | None:
        return self._state().progress

    def has_reached(self, progress: int) -> bool:
        """Return whether the committed progress is at least ``progress``."""
        committed = self.progress
        return committed is not None and committed >= progress

    def has_receipt(self, load_id: int, fingerprint: str) -> bool:
        """Return whether this load was already applied with the same content fingerprint."""
        return self._state().receipts.get(str(load_id)) == fingerprint

    def add_receipt(self, load_id: int, fingerprint: str) -> None:
        state = self._state()
        state.receipts[str(load_id)] = fingerprint
        self._commit(state, None)

    def read(self) -> DataFrame:
        """Return the current snapshot, or an empty DataFrame if the table was never written."""
        state = self._state()
        return self._read(state, state.folders)

    def append(self, rows: DataFrame, progress: int | None = None) -> None:
        state = self._state()
        for partition, folder in self._write(rows).items():
            state.folders.setdefault(partition, []).append(folder)
        self._commit(state, progress)

    def replace(self, rows: DataFrame, progress: int | None = None) -> None:
        """Overwrite the table with ``rows``. Pass the table's own rows to compact it."""
        state = self._state()
        folders = {
            partition: [folder] for partition, folder in self._write(rows).items()
        }
        self._commit(_SnapshotState(folders, state.progress, state.steps), progress)

    def merge(
        self,
        source_df: DataFrame,
        deduplicate: Transform,
        progress: int | None = None,
        involving: Transform | None = None,
    ) -> None:
        """Upsert ``source_df``, using ``deduplicate`` to keep one row per key.

        ``deduplicate`` receives the source rows plus the existing rows of every affected
        partition: those in ``source_df`` and those of the existing rows that ``involving``
        selects. The number of shuffle partitions scales with the row count.
        """
        state = self._state()
        affected_counts = {_DEFAULT_PARTITION: 0}
        if self._partition is not None:
            partitions = source_df.select(self._partition.alias(_PARTITION_COL))
            if involving is not None:
                partitions = partitions.union(
                    involving(self.read()).select(self._partition)
                )
            counts = partitions.groupBy(_PARTITION_COL).count().collect()
            affected_counts = {str(value): row_count for value, row_count in counts}
        existing_df = self._read(state, affected_counts)
        # Keep the source on the left of the union so that a streaming merge runs in the stream's
        # cloned session and the config changes do not affect other queries.
        combined_df = source_df.unionByName(existing_df).select(
            *map(column, existing_df.columns)
        )
        with scaled_shuffle_partitions(
            combined_df.sparkSession,
            sum(affected_counts.values()) + existing_df.count(),
        ):
            new_folders = self._write(deduplicate(combined_df))
        if unexpected := new_folders.keys() - affected_counts:
            raise ValueError(
                f"The merge moved rows into partitions it did not read: {unexpected}"
            )
        for partition in affected_counts:
            state.folders[partition] = (
                [new_folders[partition]] if partition in new_folders else []
            )
        self._commit(state, progress)

    def retired_folders(self) -> list[str]:
        """List folders from superseded or failed commits, safe to delete once no longer in use."""
        active = {
            folder for folders in self._state().folders.values() for folder in folders
        }
        return sorted(
            f"{self._path}/{name}" for name in _list_data_folders(self._folder) - active
        )

    def _state(self) -> _SnapshotState:
        states = [_SnapshotState()]
        for name in filter(self._folder.size_of, _STATE_FILES):
            with self._folder.open(name) as file:
                states.append(_SnapshotState(**json.load(file)))
        return max(states, key=lambda state: state.steps)

    def _read(self, state: _SnapshotState, partitions: Iterable[str]) -> DataFrame:
        names = (
            name
            for partition in partitions
            for name in state.folders.get(partition, [])
        )
        if paths := [f"{self._path}/{name}" for name in names]:
            return self._spark.read.schema(self._schema).parquet(*paths)
        return empty_table(self._spark, self._schema)

    def _write(self, rows: DataFrame) -> dict[str, str]:
        """Write rows to a new folder and return the relative path of each partition."""
        write_id = uuid4().hex
        rows = rows.select(
            *(column(item.name).cast(item.dataType) for item in self._schema)
        )
        if self._partition is None:
            rows.write.parquet(f"{self._path}/{write_id}")
            return {_DEFAULT_PARTITION: write_id}
        partitioned_df = rows.withColumn(_PARTITION_COL, self._partition)
        partitioned_df.write.partitionBy(_PARTITION_COL).parquet(
            f"{self._path}/{write_id}"
        )
        names = _list_data_folders(self._folder / write_id)
        return {
            name.removeprefix(f"{_PARTITION_COL}="): f"{write_id}/{name}"
            for name in names
        }

    def _commit(self, state: _SnapshotState, progress: int | None) -> None:
        if progress is not None:
            state.progress = (
                progress if state.progress is None else max(progress, state.progress)
            )
        state.steps += 1
        name = _STATE_FILES[state.steps & 1]
        with self._folder.staging() as staging:
            with staging.create(name) as file:
                file.write(json.dumps(asdict(state)).encode())
            staging.move(name, self._folder, name)


def _list_data_folders(root: Folder) -> set[str]:
    files = root.file_names(recursive=True)
    return {name.rpartition("/")[0] for name in files if name.endswith(".parquet")}
