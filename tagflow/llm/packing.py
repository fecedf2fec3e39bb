"""Pack tokenized documents into training sequences by concatenating and chunking them.

The first pass tokenizes the documents and computes token offsets within each partition. The second
adds the token totals of the preceding partitions to get global offsets. The resulting token stream
is split into fixed-length sequences, so only the last sequence can need padding.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    explode,
    greatest,
    least,
    lit,
    rpad,
    sequence,
    sort_array,
    struct,
    substring,
    when,
)

from tagflow.functions.numbers import floor_div
from tagflow.llm.documents import select_keyed_texts
from tagflow.llm.offsets import with_block_offsets
from tagflow.llm.text_batches import iter_slices_by_size
from tagflow.llm.tokens import BYTES_PER_ID, BroadcastTokenizer, pack_ids
from tagflow.operators.numbering import sort_balanced
from tagflow.session import materialize

SEQUENCE_LENGTH = 1024

_TOKENIZED_SCHEMA = (
    "doc_id long, ids binary, doc_tokens long, block int, block_start long"
)
_MAX_BATCH_BYTES = 12 * 2**20


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    eos_token_id: int,
    sequence_length: int = SEQUENCE_LENGTH,
) -> DataFrame:
    """Split documents at sequence boundaries and return one boundary record per segment.

    Each document is encoded as its token ids followed by ``eos_token_id``, so null or empty text
    yields only that id. Documents are ordered by ``doc_id``, nulls last, regardless of input
    partitioning. Every row is packed, including duplicates. Other columns are dropped, and empty
    input returns no rows.

    Each record contains the ``doc_id``, the segment's ``start`` within the document, its
    ``length``, its ``ids`` as little-endian 32-bit integers, the document's ``doc_tokens``, the
    ``sequence_id`` and the segment's ``offset`` in that sequence.
    """
    if sequence_length < 1:
        raise ValueError(f"A sequence needs at least one token, not {sequence_length}")
    tokenized = materialize(_tokenize_documents(docs, tokenizer_path, eos_token_id))
    doc_start = col("block_offset") + col("block_start")
    with_offsets = with_block_offsets(tokenized, "doc_tokens").withColumn(
        "first", doc_start
    )

    doc_start = col("first")
    sequence_id = col("sequence_id")
    doc_end = doc_start + col("doc_tokens")
    sequence_ids = sequence(
        floor_div(doc_start, sequence_length), floor_div(doc_end - 1, sequence_length)
    )
    sequence_start = sequence_id * sequence_length
    segment_start = greatest(doc_start, sequence_start)
    start = segment_start - doc_start
    length = least(doc_end, sequence_start + sequence_length) - segment_start
    ids = substring(
        "ids",
        (start * BYTES_PER_ID + 1).cast("int"),
        (length * BYTES_PER_ID).cast("int"),
    )
    return with_offsets.withColumn("sequence_id", explode(sequence_ids)).select(
        "doc_id",
        start.alias("start"),
        length.alias("length"),
        ids.alias("ids"),
        "doc_tokens",
        "sequence_id",
        (segment_start - sequence_start).alias("offset"),
    )


def assemble_sequences(
    segments: DataFrame, pad_token_id: int, sequence_length: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Return one row per ``sequence_id`` with its ``ids``, ``n_tokens`` and ``boundaries``.

    A short sequence is padded with ``pad_token_id`` unless its length is a power of two, which a
    trainer can already batch. ``n_tokens`` excludes padding.
    """
    boundary = struct("offset", "doc_id", "start", "length").alias("boundary")
    grouped = segments.groupBy("sequence_id").agg(
        sort_array(collect_list(struct(boundary, "ids"))).alias("pieces"),
        F.sum("length").alias("n_tokens"),
    )
    n_tokens = col("n_tokens")
    ids = aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x))
    padded = rpad(ids, sequence_length * BYTES_PER_ID, lit(pack_ids([pad_token_id])))
    return grouped.select(
        "sequence_id",
        when(bit_count(n_tokens) == 1, ids).otherwise(padded).alias("ids"),
        n_tokens,
        col("pieces.boundary").alias("boundaries"),
    )


def _tokenize_documents(
    docs: DataFrame, tokenizer_path: str, eos_token_id: int
) -> DataFrame:
    """Return each document's ``ids``, partition id (``block``) and offset in that partition."""
    tokenizer = BroadcastTokenizer(docs.sparkSession, tokenizer_path)
    eos_bytes = pack_ids([eos_token_id])

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        token_offset = 0
        for batch in batches:
            for chunk in iter_slices_by_size(batch["text"], _MAX_BATCH_BYTES):
                ids = pc.binary_join_element_wise(
                    tokenizer.encode(batch["text"][chunk]), eos_bytes, b""
                )
                counts = (
                    pc.binary_length(ids).to_numpy().astype(np.int64) // BYTES_PER_ID
                )
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][chunk],
                        "ids": ids,
                        "doc_tokens": counts,
                        "block": np.full(len(ids), partition_id, np.int32),
                        "block_start": token_offset + np.cumsum(counts) - counts,
                    }
                )
                token_offset += counts.sum()

    sorted_docs = sort_balanced(select_keyed_texts(docs), ["doc"])
    return sorted_docs.select("doc.doc_id", "text").mapInArrow(
        tokenize, _TOKENIZED_SCHEMA
    )
