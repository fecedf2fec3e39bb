"""From raw documents to packed training sequences, in five stages.

Each stage consumes the full output of the previous one. Stage outputs are materialized to Parquet,
so losing an executor only requires recomputing the current stage.

    spark-submit corpus_pipeline.py DATA_DIR OUT_DIR
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from tagflow.llm.decontamination import decontaminate
from tagflow.llm.line_dedup import dedup_lines
from tagflow.llm.queries import (
    QUALITY_THRESHOLD,
    pack_with_checksums,
    read_corpus_table,
    with_quality_score,
)
from tagflow.llm.simhash import drop_near_duplicates
from tagflow.session import build_session, configure, materialize

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents below the quality threshold, including those with null, empty or blank text.

    Duplicate rows are either all kept or all dropped. As in every stage, extra columns are dropped
    and empty input produces empty output.
    """
    scored = with_quality_score(docs, read_corpus_table(spark, sf_dir, "labels"))
    return scored.where(col("score") >= QUALITY_THRESHOLD).select(*DOCUMENT_COLUMNS)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines within edit distance 1 of an earlier line, then drop blank documents.

    Edits are word-level or character-level, as defined by :func:`dedup_lines`.
    ``n_chars`` is recomputed. Rows with the same id and text are deduplicated in the next stage.
    """
    configure(spark)
    deduplicated = dedup_lines(docs).where(col("text").rlike(r"\S"))
    with_char_count = deduplicated.withColumn("n_chars", length("text").cast("long"))
    return with_char_count.select(*DOCUMENT_COLUMNS)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate exact and near duplicates, keeping one row with the lowest id per group.

    Null and empty texts form one group.
    """
    configure(spark)
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2).select(
        *DOCUMENT_COLUMNS
    )


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that quote a benchmark item. All other rows pass through unvalidated."""
    benchmark = read_corpus_table(spark, sf_dir, "benchmark")
    return decontaminate(docs, benchmark, remove="documents").select(*DOCUMENT_COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into 1,024-token sequences and return the segments with their token ids."""
    configure(spark)
    return pack_with_checksums(docs)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in the corpus directory ``sf_dir``."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="holds documents, labels and benchmark as Parquet"
    )
    parser.add_argument("out_dir", help="a new folder for the packed pieces")
    arguments = parser.parse_args()
    run(build_session("corpus-pipeline"), arguments.data_dir).write.parquet(
        arguments.out_dir
    )
