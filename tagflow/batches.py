"""A helper for functions that receive a sorted partition as a stream of Arrow batches."""

from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter
from typing import Any

import pyarrow as pa
import pyarrow.compute as pc


def iter_consecutive_groups(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[tuple[Any, Iterator[pa.RecordBatch]]]:
    """Yield each value of the sorted column ``key`` with its rows, streaming batch by batch."""
    for value, runs in groupby(_iter_key_runs(batches, key), itemgetter(0)):
        yield value, map(itemgetter(1), runs)


def _iter_key_runs(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[tuple[Any, pa.RecordBatch]]:
    for batch in batches:
        runs = pc.run_end_encode(batch.column(key))
        start = 0
        for value, end in zip(
            runs.values.to_pylist(), runs.run_ends.to_pylist(), strict=True
        ):
            yield value, batch.slice(start, end - start)
            start = end
