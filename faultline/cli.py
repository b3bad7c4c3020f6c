"""Load equipment failure logs, maintain the equipment log and run reports on it."""

from __future__ import annotations

import argparse
import inspect
import logging
import time
from collections.abc import Callable, Sequence
from datetime import date, datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from faultline.functions.clock import as_utc
from faultline.functions.fields import (
    STANDARD_FIELDS,
    TOLERANT_FIELDS,
    Field,
    fields_from_json,
)
from faultline.operators.enrich import Lookups
from faultline.plans import maintenance, views
from faultline.plans.inbox import ingest_inbox, rebuild_from_archive
from faultline.plans.ingest import ingest_batch, ingest_named_table
from faultline.plans.quarantine import Quarantine
from faultline.registry import discover_queries
from faultline.schemas import UPLOAD_SCHEMA
from faultline.session import build_session, local_session
from faultline.sources.day_table import DayTable
from faultline.sources.inbox import Archive
from faultline.sources.logs import read_log_lines
from faultline.sources.lookups import read_lookups
from faultline.streaming.batches import run_available_now
from faultline.streaming.inbox import watch_inbox
from faultline.workspace import temporary_scratch

Command = Callable[[SparkSession, argparse.Namespace], DataFrame | None]


def ingest(spark: SparkSession, options: argparse.Namespace) -> None:
    """Append log files to the equipment log."""
    job = ingest_named_table if options.table_name else ingest_batch
    paths = (
        options.logs,
        options.sensor_map,
        options.equipment,
        options.table_name or options.table,
    )
    job(
        spark,
        *paths,
        fields=options.fields,
        further_attributes=options.further_attributes,
    )


def inbox(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load each upload in an inbox once, and move it to the archive as processed or failed."""
    paths = (
        options.folder,
        options.sensor_map,
        options.equipment,
        options.table,
        options.archive,
    )
    while True:
        with temporary_scratch(spark):
            ingest_inbox(
                spark,
                *paths,
                fields=options.fields,
                further_attributes=options.further_attributes,
            )
        if options.every is None:
            return
        time.sleep(options.every)


def watch(spark: SparkSession, options: argparse.Namespace) -> None:
    """Like inbox, but as a stream that works in batches and can quarantine the lines that it drops."""
    writer = watch_inbox(
        spark,
        *(
            options.folder,
            options.sensor_map,
            options.equipment,
            options.table,
            options.archive,
            options.checkpoint,
        ),
        fields=options.fields,
        further_attributes=options.further_attributes,
        quarantine=(
            Quarantine(spark, options.quarantine, options.fields)
            if options.quarantine
            else None
        ),
        max_files=options.max_files,
    )
    if options.every is None:
        run_available_now(writer)
    else:
        writer.trigger(
            processingTime=f"{options.every} seconds"
        ).start().awaitTermination()


def backfill(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load the quarantined lines that the lookups now have a machine for."""
    lookups = _load_lookups(spark, options)
    Quarantine(spark, options.quarantine, options.fields).backfill(
        lookups, DayTable(spark, options.table)
    )


def rebuild(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Replace the equipment log by the rows of the archived uploads."""
    lookups = _load_lookups(spark, options)
    archive = Archive(spark, options.archive)
    table = DayTable(spark, options.table)
    return rebuild_from_archive(
        archive,
        lookups,
        table,
        fields=options.fields,
        include_replaced=options.include_replaced,
    )


def retract(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Remove the rows that one upload added to the equipment log."""
    upload = spark.createDataFrame(
        [(options.file_name, as_utc(options.uploaded_at))], UPLOAD_SCHEMA
    )
    return maintenance.retract_uploads(DayTable(spark, options.table), upload).filter(
        "n_removed > 0"
    )


def register(spark: SparkSession, options: argparse.Namespace) -> DataFrame | None:
    """Give the equipment log a name in the catalog, by which plain SQL can read it."""
    DayTable(spark, options.table).register(options.name)
    return spark.sql(options.statement) if options.statement else None


def compact(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Rewrite the equipment log without duplicate rows and small files."""
    return maintenance.compact(
        DayTable(spark, options.table), options.days, options.keep_duplicates
    )


def unused(spark: SparkSession, options: argparse.Namespace) -> None:
    """List the folders that the equipment log no longer needs. Nothing is removed."""
    for folder in DayTable(spark, options.table).unused_folders():
        print(folder)


def read(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Fetch the stored readings of a time range."""
    return DayTable(spark, options.table).read_range(options.start, options.end)


def sql(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run SQL over the views cleaned_logs, equipment_sensors and equipment."""
    lookups = _load_lookups(spark, options)
    return views.run_sql(
        read_log_lines(spark, options.logs), lookups, options.statement
    )


def query(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run a named report, analysis or model on a data folder."""
    function = discover_queries()[options.name]
    return function(spark, options.data_dir, **_date_arguments(function, options.dates))


def _date_defaults(function: Callable) -> dict[str, date]:
    parameters = inspect.signature(function).parameters.values()
    return {
        parameter.name: parameter.default
        for parameter in parameters
        if isinstance(parameter.default, date)
    }


def _date_arguments(function: Callable, assignments: Sequence[str]) -> dict[str, date]:
    defaults = _date_defaults(function)
    given = dict(assignment.partition("=")[::2] for assignment in assignments)
    if unknown := given.keys() - defaults.keys():
        raise SystemExit(
            f"{function.__name__} has no date called {' or '.join(sorted(unknown))}"
        )
    return {
        name: type(defaults[name]).fromisoformat(text) for name, text in given.items()
    }


def _describe(function: Callable) -> str:
    dates = "".join(
        f" [{name}={default:%Y-%m-%d}]"
        for name, default in _date_defaults(function).items()
    )
    return f"  {function.__name__}{dates}\n      {inspect.getdoc(function)}"


def _load_lookups(spark: SparkSession, options: argparse.Namespace) -> Lookups:
    return read_lookups(
        spark, options.sensor_map, options.equipment, options.further_attributes
    )


def log_format(name_or_file: str) -> Sequence[Field]:
    known = {"standard": STANDARD_FIELDS, "tolerant": TOLERANT_FIELDS}
    return known.get(name_or_file) or fields_from_json(
        Path(name_or_file).read_text(encoding="utf-8")
    )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="faultline", description=__doc__)
    parser.add_argument(
        "--local",
        type=int,
        metavar="CORES",
        help="run on this machine and not on a cluster",
    )
    parser.set_defaults(save_to=None)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    lookups, fields, table, logs, arrivals, result = (
        argparse.ArgumentParser(add_help=False) for _ in range(6)
    )
    lookups.add_argument(
        "--sensor-map",
        required=True,
        help="';'-separated CSV with equipment_id and sensor_id",
    )
    lookups.add_argument("--equipment", required=True, help="JSON array of machines")
    lookups.add_argument(
        "--further-attributes",
        action=argparse.BooleanOptionalAction,
        default=True,
        help="keep all machine attributes",
    )
    fields.add_argument(
        "--fields",
        type=log_format,
        default="standard",
        help="standard, tolerant or a JSON file",
    )
    table.add_argument("--table", required=True, help="folder of the equipment log")
    logs.add_argument("logs", nargs="+", help="log files, folders or glob patterns")
    arrivals.add_argument("folder", help="where uploads arrive")
    arrivals.add_argument(
        "--every",
        type=int,
        metavar="SECONDS",
        help="keep running, and look for uploads this often",
    )
    result.add_argument(
        "--save-to",
        metavar="FOLDER",
        help="write the result as Parquet instead of showing it",
    )

    def add(
        command: Command, *shared: argparse.ArgumentParser, **details
    ) -> argparse.ArgumentParser:
        text = command.__doc__
        subparser = commands.add_parser(
            command.__name__, parents=shared, help=text, description=text, **details
        )
        subparser.set_defaults(command=command)
        return subparser

    target = add(ingest, logs, lookups, fields).add_mutually_exclusive_group(
        required=True
    )
    target.add_argument("--table", help="folder of the equipment log")
    target.add_argument(
        "--table-name", help="its name in the catalog, such as raw_logs.equipment_logs"
    )

    add(inbox, arrivals, lookups, fields, table).add_argument(
        "--archive", required=True, help="where uploads are kept"
    )

    own = add(watch, arrivals, lookups, fields, table)
    own.add_argument("--archive", required=True, help="where uploads are kept")
    own.add_argument(
        "--checkpoint", required=True, help="where the stream keeps its progress"
    )
    own.add_argument("--quarantine", help="table for the lines that reach no machine")
    own.add_argument("--max-files", type=int, help="the most files in one batch")

    add(backfill, lookups, fields, table).add_argument(
        "quarantine", help="table of dropped lines"
    )

    own = add(rebuild, lookups, fields, table, result)
    own.add_argument("archive")
    own.add_argument(
        "--include-replaced",
        action="store_true",
        help="also load uploads replaced on the same day",
    )

    own = add(retract, table, result)
    own.add_argument("file_name")
    own.add_argument(
        "uploaded_at", type=datetime.fromisoformat, help="UTC unless it names a zone"
    )

    own = add(register, table)
    own.add_argument("name", help="such as raw_logs.equipment_logs")
    own.add_argument("--statement", help="SQL to run afterwards")

    own = add(compact, table, result)
    own.add_argument("--days", nargs="+", metavar="YYYY-MM-DD", help="only these days")
    own.add_argument(
        "--keep-duplicates", action="store_true", help="only merge small files"
    )

    add(unused, table)

    own = add(read, table, result)
    own.add_argument(
        "start",
        type=datetime.fromisoformat,
        help="included; UTC unless it names a zone",
    )
    own.add_argument("end", type=datetime.fromisoformat, help="excluded")

    add(sql, logs, lookups, result).add_argument(
        "--statement", help="by default, the join of the three views"
    )

    listing = "\n".join(map(_describe, discover_queries().values()))
    own = add(
        query,
        result,
        epilog=f"queries:\n{listing}",
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    own.add_argument("name", choices=discover_queries(), metavar="name")
    own.add_argument("data_dir", help="folder with the Parquet tables")
    own.add_argument(
        "dates",
        nargs="*",
        default=[],
        metavar="NAME=DATE",
        help="another cutoff or period",
    )
    return parser


def run(spark: SparkSession, options: argparse.Namespace) -> None:
    result = options.command(spark, options)
    if options.save_to:
        result.write.parquet(options.save_to)
    elif result is not None:
        result.show(truncate=60)


def main(arguments: Sequence[str] | None = None) -> None:
    options = build_parser().parse_args(arguments)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    with local_session(options.local) if options.local else build_session() as spark:
        run(spark, options)
