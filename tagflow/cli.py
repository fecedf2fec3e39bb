"""Run a job from the command line.

A TABLE is the path of a Parquet table, or db:NAME for a table in the database at --jdbc-url. If
its columns have other names there, list them: db:readings:tag=sensor,ts=taken_at.
"""

import argparse
import getpass
import logging
import os
import sys
import tomllib
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date, timedelta
from functools import cached_property
from pathlib import Path
from typing import get_args

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tagflow import schemas
from tagflow.export_log import DatabaseExportLog, ExportLog, ParquetExportLog
from tagflow.functions.text import column
from tagflow.functions.times import as_datetime
from tagflow.jobs import archive, history_export
from tagflow.jobs.chunked_extract import Extract, SourceQuery, run_chunked_extract
from tagflow.jobs.gap_fill import fill_gaps
from tagflow.jobs.interval_export import interval_export
from tagflow.jobs.interval_load import load_interval_files
from tagflow.jobs.workbooks import workbook_merge
from tagflow.operators.numbering import CHUNK_ROWS
from tagflow.operators.windows import WindowGrid
from tagflow.plans.catalog import all_plans
from tagflow.session import build_session, materialize
from tagflow.sinks.csv_files import PREAMBLE
from tagflow.sinks.named_files import TextFormat
from tagflow.sources.archive import PruneMode, QuotingMode
from tagflow.sources.database import Database, scan_table, scan_time_windows
from tagflow.sources.history import DatabaseHistory, History, TableHistory
from tagflow.sources.tables import read_parquet

PASSWORD_ENV_VAR = "TAGFLOW_DB_PASSWORD"
_DB_LOCATION_PREFIX = "db:"


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("tagflow").setLevel(logging.INFO)
    result = args.job(_Run(build_session(f"tagflow {args.command}"), args))
    result.show(args.show, truncate=60)


@dataclass
class _Run:
    """One command: its inputs, opened as its arguments describe them, and the job to call."""

    spark: SparkSession
    args: argparse.Namespace

    def interval_export(self) -> DataFrame:
        """Export flagged tags under their long names to one numbered file per window."""
        args = self.args
        if args.readings.startswith(_DB_LOCATION_PREFIX):
            grid = WindowGrid(args.start, args.end, args.minutes, clamp=False)
            source = _parse_db_location(args.readings, schemas.PROCESS_VALUES)
            readings = materialize(
                scan_time_windows(self.spark, self._database, *source, grid)
            )
        else:
            readings = self._table(args.readings, schemas.PROCESS_VALUES)
        return interval_export(
            readings,
            self._table(args.dictionary, schemas.TAG_DICTIONARY),
            args.start,
            args.end,
            args.out,
            step=args.minutes,
            first_index=args.first_index,
            closed="neither" if args.skip_boundaries else "left",
            keep_existing=args.keep_existing,
            text_format=self._text_format(PREAMBLE),
            report_folder=args.reports,
        ).orderBy("window_no")

    def backfill(self) -> DataFrame:
        """Export the changes in the window before the earliest logged one."""
        args = self.args
        return history_export.backfill_export(
            self._history(),
            self._log(),
            args.export_type,
            args.out,
            step=args.minutes,
            now=args.now,
            until=args.until,
            text_format=self._text_format(),
        ).orderBy("window_start")

    def range_export(self) -> DataFrame:
        """Export the changes in every window of a range that is not logged yet."""
        args = self.args
        return history_export.range_export(
            self._history(),
            self._log(),
            args.export_type,
            args.start,
            args.end,
            args.out,
            step=args.minutes,
            text_format=self._text_format(),
        ).orderBy("window_start")

    def filter(self) -> DataFrame:
        """Filter an archive folder by time and tag, and normalise each tag."""
        args = self.args
        return archive.filter_and_normalize(
            self.spark,
            args.archive,
            args.start,
            args.end,
            args.tag or self._table(args.tags, schemas.EXPORT_TAGS),
            args.out,
            args.normalized_out,
            args.series_out,
            prune=args.prune,
            quoting=args.quoting,
            keep_text=args.keep_text,
            single_file=args.single_file,
            report_folder=args.reports,
        )

    def compact(self) -> DataFrame:
        """Rewrite an archive folder as one sorted file per day."""
        args = self.args
        return archive.compact_archive(
            self.spark, args.archive, args.out, args.reports, args.quoting
        ).orderBy("file_name")

    def fill_gaps(self) -> DataFrame:
        """Export the changes that the log counts as done but the archive lacks."""
        args = self.args
        return fill_gaps(
            self._table(args.history, schemas.TAG_HISTORY),
            self._table(args.tags, schemas.EXPORT_TAGS),
            self._log().read(),
            args.export_type,
            args.archive,
            args.out,
            quoting=args.quoting,
            report_folder=args.reports,
        ).manifest.orderBy("file_name")

    def interval_load(self) -> DataFrame:
        """Load numbered files into a table, and list the windows to export again."""
        args = self.args
        return load_interval_files(
            self.spark,
            args.files,
            args.start,
            args.end,
            args.out,
            step=args.minutes,
            first_index=args.first_index,
            encoding=args.encoding,
            line_sep="\r\n" if args.crlf else "\n",
            report_folder=args.reports,
        ).failed_windows.orderBy("window_no")

    def extract(self) -> DataFrame:
        """Write the results of queries, or whole tables, as sorted and numbered CSV chunks."""
        args = self.args
        extracts = []
        for name, entry in tomllib.loads(
            args.extracts.read_text(encoding="utf-8")
        ).items():
            if "query" in entry:
                source = SourceQuery(
                    self._database, entry["query"], entry.get("split_by")
                )
            else:
                source = self.spark.read.parquet(entry["path"])
            extracts.append(
                Extract(name, source, entry["order_by"], entry.get("unwritten", ()))
            )
        return run_chunked_extract(
            self.spark,
            extracts,
            args.out,
            run_date=args.run_date,
            chunk_size=args.chunk_size,
            text_format=self._text_format(),
        ).orderBy("extract_name", "chunk_no")

    def merge_workbooks(self) -> DataFrame:
        """Enrich every sheet's flagged rows from a lookup sheet, one workbook per sheet."""
        args = self.args
        return workbook_merge(
            self.spark,
            args.workbooks,
            args.lookup,
            args.lookup_sheet,
            args.out,
            flag_column=args.flag_column,
            key_column=args.key_column,
            lookup_key=args.lookup_key,
            continue_long_sheets=args.continue_long_sheets,
            report_folder=args.reports,
        ).orderBy("file_name")

    def plan(self) -> DataFrame:
        """Run a ready-made plan on a folder of plant tables."""
        result = all_plans()[self.args.name](self.spark, self.args.data)
        if self.args.out is None:
            return result
        result.write.parquet(self.args.out)
        return self.spark.read.parquet(self.args.out)

    @cached_property
    def _database(self) -> Database:
        args = self.args
        if args.jdbc_url is None:
            sys.exit("Reading from a database needs --jdbc-url")
        password = os.environ.get(PASSWORD_ENV_VAR)
        if args.user and password is None and sys.stdin.isatty():
            password = getpass.getpass(f"Password for {args.user}: ")
        return Database(
            args.jdbc_url,
            args.user,
            password,
            session_statement=args.session_statement,
            max_connections=args.connections,
        )

    def _table(self, location: str, schema: str) -> DataFrame:
        if not location.startswith(_DB_LOCATION_PREFIX):
            return read_parquet(self.spark, location, schema)
        table, columns = _parse_db_location(location, schema)
        typed = (
            column(columns[f.name]).cast(f.dataType) for f in StructType.fromDDL(schema)
        )
        return (
            scan_table(self.spark, self._database, table).select(*typed).toDF(*columns)
        )

    def _history(self) -> History:
        args = self.args
        tag_list = self._table(args.tags, schemas.EXPORT_TAGS)
        if not args.history.startswith(_DB_LOCATION_PREFIX):
            return TableHistory(
                self._table(args.history, schemas.TAG_HISTORY), tag_list
            )
        source = _parse_db_location(args.history, history_export.RAW_RECORD_SCHEMA)
        return DatabaseHistory(
            self._database, *source, tag_list, args.changes_condition
        )

    def _log(self) -> ExportLog:
        if not self.args.log.startswith(_DB_LOCATION_PREFIX):
            return ParquetExportLog(self.spark, self.args.log)
        table, columns = _parse_db_location(self.args.log, schemas.EXPORT_LOG)
        return DatabaseExportLog(
            self.spark, self._database, table, tuple(columns.values())
        )

    def _text_format(self, preamble: Sequence[str] = ()) -> TextFormat:
        args = self.args
        return TextFormat(
            args.encoding, "\r\n" if args.crlf else "\n", preamble, args.time_format
        )


def _parse_db_location(location: str, schema: str) -> tuple[str, dict[str, str]]:
    """The table in ``db:TABLE:name=source,...`` and the source's name for each column."""
    table, _, renamed = location.removeprefix(_DB_LOCATION_PREFIX).partition(":")
    same = {name: name for name in StructType.fromDDL(schema).fieldNames()}
    return table, same | dict(pair.split("=", 1) for pair in renamed.split(",") if pair)


def _minutes(text: str) -> timedelta:
    return timedelta(minutes=float(text))


def _build_parser() -> argparse.ArgumentParser:
    database = argparse.ArgumentParser(add_help=False)
    database.add_argument("--jdbc-url")
    database.add_argument(
        "--user", help=f"its password is asked for, or read from {PASSWORD_ENV_VAR}"
    )
    database.add_argument(
        "--session-statement", help="SQL to run on each connection first"
    )
    database.add_argument(
        "--connections", type=int, default=8, help="most connections at a time"
    )

    files = argparse.ArgumentParser(add_help=False)
    files.add_argument("--out", required=True, metavar="FOLDER")
    files.add_argument("--encoding", default="utf-8")
    files.add_argument("--crlf", action="store_true", help="end lines the Windows way")
    files.add_argument(
        "--time-format", help="a pattern such as yyyy-MM-dd; exact by default"
    )

    period = argparse.ArgumentParser(add_help=False)
    period.add_argument("--start", required=True, type=as_datetime)
    period.add_argument("--end", required=True, type=as_datetime)

    reports = argparse.ArgumentParser(add_help=False)
    reports.add_argument(
        "--reports", metavar="FOLDER", help="where to list rejected input"
    )

    archived = argparse.ArgumentParser(add_help=False)
    archived.add_argument("--archive", required=True, metavar="FOLDER")
    archived.add_argument("--quoting", choices=get_args(QuotingMode), default="auto")

    logged = argparse.ArgumentParser(add_help=False)
    for name in ("--history", "--tags", "--log"):
        logged.add_argument(name, required=True, metavar="TABLE")
    logged.add_argument(
        "--export-type", required=True, help="this export's key in the log"
    )
    logged.add_argument("--minutes", type=_minutes, default="60", help="window length")
    logged.add_argument(
        "--changes-condition", help="SQL that makes the source send only changes"
    )

    parser = argparse.ArgumentParser("tagflow", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)

    def add(
        job: Callable[[_Run], DataFrame], *shared: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        name = job.__name__.replace("_", "-")
        added = commands.add_parser(
            name, parents=shared, help=job.__doc__, description=job.__doc__
        )
        added.add_argument(
            "--show", type=int, default=20, help="rows of the result to print"
        )
        added.set_defaults(job=job)
        return added

    command = add(_Run.interval_export, period, files, database, reports)
    command.add_argument("--readings", required=True, metavar="TABLE")
    command.add_argument("--dictionary", required=True, metavar="TABLE")
    command.add_argument("--minutes", type=_minutes, default="10", help="window length")
    command.add_argument(
        "--first-index", type=int, default=0, help="number of the first file"
    )
    command.add_argument(
        "--keep-existing", action="store_true", help="write only missing files"
    )
    command.add_argument(
        "--skip-boundaries", action="store_true", help="open both window ends"
    )

    command = add(_Run.backfill, logged, files, database)
    command.add_argument(
        "--now", type=as_datetime, help="where to begin if nothing is logged"
    )
    command.add_argument(
        "--until", type=as_datetime, help="go on backwards to this time"
    )

    add(_Run.range_export, logged, period, files, database)

    command = add(_Run.filter, archived, period, database, reports)
    tags = command.add_mutually_exclusive_group(required=True)
    tags.add_argument("--tag", action="append", help="a tag to keep; may be repeated")
    tags.add_argument("--tags", metavar="TABLE")
    command.add_argument("--out", required=True)
    command.add_argument("--normalized-out")
    command.add_argument(
        "--series-out", help="where to write both series of each tag, for a chart"
    )
    command.add_argument(
        "--keep-text", action="store_true", help="write values as they were read"
    )
    command.add_argument("--prune", choices=get_args(PruneMode), default="overlap")
    command.add_argument(
        "--single-file", action="store_true", help="write files, not folders"
    )

    command = add(_Run.compact, archived, reports)
    command.add_argument("--out", required=True, metavar="FOLDER")

    command = add(_Run.fill_gaps, archived, database, reports)
    for name in ("--history", "--tags", "--log"):
        command.add_argument(name, required=True, metavar="TABLE")
    command.add_argument(
        "--export-type", required=True, help="the export's key in the log"
    )
    command.add_argument("--out", required=True, metavar="FOLDER")

    command = add(_Run.interval_load, period, reports)
    command.add_argument("--files", required=True, metavar="FOLDER")
    command.add_argument("--out", required=True, metavar="FOLDER")
    command.add_argument("--minutes", type=_minutes, default="10", help="window length")
    command.add_argument(
        "--first-index", type=int, default=0, help="number of the first file"
    )
    command.add_argument("--encoding", default="utf-8")
    command.add_argument(
        "--crlf", action="store_true", help="lines end the Windows way"
    )

    command = add(_Run.extract, files, database)
    command.add_argument("--extracts", required=True, type=Path, metavar="TOML")
    command.add_argument("--run-date", type=date.fromisoformat, help="today by default")
    command.add_argument("--chunk-size", type=int, default=CHUNK_ROWS)

    command = add(_Run.merge_workbooks, reports)
    command.add_argument(
        "--workbooks", required=True, help="a workbook or a folder of them"
    )
    command.add_argument("--lookup", required=True, metavar="WORKBOOK")
    command.add_argument(
        "--continue-long-sheets", action="store_true", help="go on in further workbooks"
    )
    for name in ("--lookup-sheet", "--lookup-key", "--flag-column", "--key-column"):
        command.add_argument(name, required=True, metavar="NAME")
    command.add_argument("--out", required=True, metavar="FOLDER")

    command = add(_Run.plan)
    command.add_argument(
        "name", choices=sorted(all_plans()), metavar="PLAN", help="%(choices)s"
    )
    command.add_argument("--data", required=True, metavar="FOLDER")
    command.add_argument(
        "--out", metavar="FOLDER", help="keep the result as a new Parquet table"
    )
    return parser
