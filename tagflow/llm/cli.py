"""Run one corpus operator, from a Parquet table to a new folder."""

import argparse
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from tagflow.llm.decontamination import NGRAM_SIZE, decontaminate
from tagflow.llm.fingerprints import compare_snapshots, fingerprint_documents
from tagflow.llm.html_extraction import extract_main_text
from tagflow.llm.line_dedup import dedup_lines
from tagflow.llm.model_files import load_quality_model, load_secret_model, save_model
from tagflow.llm.packing import SEQUENCE_LENGTH, assemble_sequences, pack_documents
from tagflow.llm.pii import mask_personal_data
from tagflow.llm.quality import fit_quality_model, score_quality
from tagflow.llm.queries import QUALITY_THRESHOLD
from tagflow.llm.secret_scan import (
    find_candidates,
    fit_secret_model,
    mask_secrets,
    scan_secrets,
)
from tagflow.llm.sharding import shard_documents, write_shards
from tagflow.llm.simhash import drop_near_duplicates
from tagflow.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    spark = build_session(f"tagflow.llm {args.command}")
    args.job(_Run(spark, spark.read.parquet(args.source), args))


@dataclass
class _Run:
    """One command: its source table, its arguments and the operator to call."""

    spark: SparkSession
    source: DataFrame
    args: argparse.Namespace

    def extract_html(self) -> None:
        """Turn pages into documents that hold their articles."""
        articles = extract_main_text(self.source).withColumn("doc_id", col("page_id"))
        self._write(articles.drop("page_id", "html"))

    def fit_quality(self) -> None:
        """Fit a quality model to labelled documents."""
        labels = self.spark.read.parquet(self.args.labels)
        save_model(self.spark, fit_quality_model(self.source, labels), self.args.out)

    def filter_quality(self) -> None:
        """Keep the documents that a quality model accepts, with their score."""
        scored = score_quality(
            self.source, load_quality_model(self.spark, self.args.model)
        )
        self._write(
            scored.where(col("score") >= self.args.threshold).drop("line_scores")
        )

    def dedup_lines(self) -> None:
        """Take out the lines that nearly or exactly repeat an earlier one."""
        self._write_edited(dedup_lines(self.source, self.args.max_edits))

    def dedup_documents(self) -> None:
        """Keep the first document of each group of near duplicates."""
        args = self.args
        self._write(
            drop_near_duplicates(self.source, args.shingle_words, args.max_distance)
        )

    def decontaminate(self) -> None:
        """Remove passages of a benchmark, or the documents that hold them."""
        args = self.args
        benchmark = self.spark.read.parquet(args.benchmark)
        self._write_edited(
            decontaminate(self.source, benchmark, args.remove, args.window_words)
        )

    def fingerprint(self) -> None:
        """Store each document's Merkle tree, as a snapshot to compare later ones with."""
        self._write(
            fingerprint_documents(self.source).select("doc_id", "fingerprint", "tree")
        )

    def locate_edits(self) -> None:
        """List the paragraphs in which a snapshot of trees differs from an earlier one."""
        self._write(
            compare_snapshots(self.spark.read.parquet(self.args.since), self.source)
        )

    def mask_personal_data(self) -> None:
        """Mask personal data, found by its form or by the words around it."""
        seeds = self.spark.read.parquet(self.args.seeds) if self.args.seeds else None
        self._write_edited(mask_personal_data(self.source, seeds))

    def secret_candidates(self) -> None:
        """List what could be secrets, in the clear, for someone to label."""
        self._write(find_candidates(self.source, self.args.path_column))

    def fit_secrets(self) -> None:
        """Fit a forest to candidates that have been given a column is_secret."""
        save_model(self.spark, fit_secret_model(self.source), self.args.out)

    def scan_secrets(self) -> None:
        """Report where the secrets are, without showing them."""
        model = load_secret_model(self.spark, self.args.model)
        self._write(scan_secrets(self.source, model, self.args.path_column))

    def mask_secrets(self) -> None:
        """Mask the candidates that a forest takes for secrets."""
        model = load_secret_model(self.spark, self.args.model)
        self._write_edited(mask_secrets(self.source, model, self.args.path_column))

    def shard(self) -> None:
        """Write the documents as shards of nearly equal size."""
        write_shards(
            self.source, shard_documents(self.source, self.args.shards), self.args.out
        )

    def pack(self) -> None:
        """Tokenize the documents and write them as training sequences."""
        args = self.args
        pieces = pack_documents(self.source, args.tokenizer, args.end_id, args.tokens)
        self._write(assemble_sequences(pieces, args.end_id, args.tokens))

    def _write(self, rows: DataFrame) -> None:
        rows.write.parquet(self.args.out)

    def _write_edited(self, docs: DataFrame) -> None:
        self._write(docs.withColumn("n_chars", length("text").cast("long")))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="python -m tagflow.llm", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)

    def command(job: Callable[[_Run], None]) -> Callable[..., object]:
        name = job.__name__.replace("_", "-")
        options = commands.add_parser(name, help=job.__doc__, description=job.__doc__)
        options.add_argument("source", help="a Parquet table")
        options.add_argument("out", help="a folder that does not exist yet")
        options.set_defaults(job=job)
        return options.add_argument

    command(_Run.extract_html)

    option = command(_Run.fit_quality)
    option("--labels", required=True, help="a table of doc_id and quality, 1 or 0")

    option = command(_Run.filter_quality)
    option("--model", required=True, help="what fit-quality wrote")
    option("--threshold", type=float, default=QUALITY_THRESHOLD)

    option = command(_Run.dedup_lines)
    option("--max-edits", type=int, default=1)

    option = command(_Run.dedup_documents)
    option("--shingle-words", type=int, default=3)
    option("--max-distance", type=int, default=2, help="in bits of the fingerprint")

    option = command(_Run.decontaminate)
    option("--benchmark", required=True, help="a table of item_id and text")
    option("--remove", choices=["documents", "spans"], default="documents")
    option("--window-words", type=int, default=NGRAM_SIZE)

    command(_Run.fingerprint)

    option = command(_Run.locate_edits)
    option(
        "--since", required=True, help="what fingerprint wrote for the earlier corpus"
    )

    option = command(_Run.mask_personal_data)
    option("--seeds", help="a table of known identifiers, in a column value")

    command(_Run.fit_secrets)
    for job in (_Run.secret_candidates, _Run.scan_secrets, _Run.mask_secrets):
        option = command(job)
        option("--path-column", help="the column that holds each document's file path")
        if job is not _Run.secret_candidates:
            option("--model", required=True, help="what fit-secrets wrote")

    option = command(_Run.shard)
    option("--shards", type=int, required=True)

    option = command(_Run.pack)
    option("--tokenizer", required=True, help="a JSON file of the tokenizers library")
    option("--end-id", type=int, required=True, help="ends each document, and pads")
    option("--tokens", type=int, default=SEQUENCE_LENGTH)
    return parser
