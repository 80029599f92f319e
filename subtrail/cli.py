"""Count reports, a versioned history and analyses for tab-separated subscriber logs."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from subtrail.functions.times import instant_ms
from subtrail.jobs import (
    cumulative,
    dumps,
    exports,
    full_run,
    intake,
    loads,
    maintenance,
    numbering,
    reports,
    summaries,
)
from subtrail.jobs.erasure import erase
from subtrail.plans.catalog import QUERIES
from subtrail.session import start_session
from subtrail.settings import file_stream_settings
from subtrail.sketches.distinct import estimate_active
from subtrail.sketches.membership import candidate_loads
from subtrail.sources import files
from subtrail.sources.dataset import SCHEMAS
from subtrail.sources.history import History
from subtrail.sources.parquet import read_validated_parquet
from subtrail.sources.scratch import scratch_scope
from subtrail.sources.store import Store
from subtrail.sources.text import split_inputs, stream_lines
from subtrail.streaming import alerts, counts, distinct, versions
from subtrail.streaming.replay import stream_log_lines

# Exit status for an erasure that leaves obsolete files in storage.
OLD_FILES_REMAIN = 3

# Map each streaming job to its start function and output reader. Jobs in TEXT_STREAMS only need
# the line text, so they can also consume raw log files.
TEXT_STREAMS = {
    "subscriber-report": (counts.start_subscriber_counts, counts.read_current_counts),
    "daily-report": (counts.start_day_counts, counts.read_current_counts),
    "history-load": (versions.start_history_load, exports.history_report),
    "drop-resent-lines": (distinct.start_cleaned_log, distinct.read_cleaned_log),
}
STREAMS = TEXT_STREAMS | {
    "newest-versions": (versions.start_newest_versions, versions.read_newest_versions),
    "hourly-volume": (distinct.start_hourly_volume, distinct.read_hourly_volume),
    "silence-alerts": (alerts.start_silence_alerts, alerts.read_silence_alerts),
    "error-rate": (counts.start_error_rate, counts.read_error_rate),
}


def create_history(
    spark: SparkSession,
    table: str,
    ranges: DataFrame | None = None,
    cells: DataFrame | None = None,
) -> None:
    """Create a history table, optionally with key ranges and cells from previous loads."""
    History.create(spark, table, ranges=ranges, cells=cells)


def erase_records(spark: SparkSession, table: str, requests: DataFrame) -> None:
    """Delete records matching erase requests from a history's loads, archive and rejected lines.

    Files written by previous runs are dropped from the history but never deleted. If any remain,
    print their paths and exit with status 3: the erasure is complete once they are removed.
    """
    if remaining_paths := erase(spark, table, requests):
        print(*remaining_paths, sep="\n")
        raise SystemExit(OLD_FILES_REMAIN)


def list_unused(spark: SparkSession, table: str) -> None:
    """Print the unreferenced paths of a history table or streaming output, for cleanup."""
    for path in Store(spark, table).unused_paths():
        print(path)


def run_stream(
    spark: SparkSession,
    stream: str,
    landing: str,
    table: str,
    text: bool = False,
    every: str | None = None,
    max_files: int | None = None,
) -> None:
    """Run a streaming job on a landing directory, resuming from its last checkpoint."""
    if text and stream not in TEXT_STREAMS:
        raise ValueError(
            f"{stream} needs batch ids or arrival times, which raw text lacks"
        )
    lines = (stream_lines if text else stream_log_lines)(spark, landing, max_files)
    start_query, _ = STREAMS[stream]
    with file_stream_settings(spark):
        start_query(lines, table, every).awaitTermination()


def export_stream(spark: SparkSession, stream: str, table: str) -> DataFrame:
    """Export the current output of a streaming job."""
    Store.open(spark, table)
    _, read_output = STREAMS[stream]
    return read_output(spark, table)


def run_query(spark: SparkSession, query: str, dataset: str) -> DataFrame:
    """Run a predefined query on a dataset directory."""
    return QUERIES[query](spark, dataset)


# Each command takes its arguments from the function signature and its help from the docstring.
# Functions that return a DataFrame get an extra argument for the output directory.
COMMANDS: dict[str, Callable[..., Any]] = {
    "subscriber-report": reports.subscriber_report,
    "daily-report": reports.daily_report,
    "both-reports": reports.both_reports,
    "resort-report": reports.resort_report,
    "resort-archive": reports.resort_archive,
    "merge-reports": cumulative.merge_reports,
    "restate-daily-report": cumulative.restate_daily_report,
    "export-restatements": cumulative.read_restatements,
    "create-history": create_history,
    "load-history": loads.load_history,
    "load-batches": loads.load_batches,
    "export-history": exports.export_history,
    "export-timelines": exports.export_timelines,
    "export-periods": exports.export_periods,
    "dump-history": dumps.dump_history,
    "import-dump": dumps.import_dump,
    "export-rejected": exports.rejected_by_loads,
    "restore-log": exports.restore_log,
    "look-up": exports.answer_requests,
    "run-all": full_run.run_all,
    "compact": maintenance.compact,
    "recluster": maintenance.recluster,
    "rebalance": maintenance.rebalance,
    "refile": maintenance.refile,
    "apply-retention": maintenance.apply_retention,
    "roll-back": maintenance.roll_back,
    "erase": erase_records,
    "list-unused": list_unused,
    "structure-log": intake.write_records_table,
    "validate-log": intake.validate_lines,
    "recover-lines": intake.recover_lines,
    "number-subscribers": numbering.number_subscribers,
    "learn-segments": summaries.learn_segments,
    "assign-segments": summaries.assign_segments,
    "train-inactivity": summaries.train_inactivity,
    "score-inactivity": summaries.score_inactivity,
    "sketch-days": summaries.sketch_days,
    "estimate-active": estimate_active,
    "sketch-loads": summaries.sketch_loads,
    "find-loads": candidate_loads,
    "stream": run_stream,
    "export-stream": export_stream,
    "query": run_query,
}

# Parameters passed as Parquet table paths, mapped to their keys in SCHEMAS.
TABLE_PARAMETERS = {
    "lines": "log_lines",
    "report_lines": "report_lines",
    "cells": "history_cells",
    "ranges": "history_ranges",
    "requests": "history_requests",
}

PARAMETERS: dict[str, dict[str, Any]] = {
    "inputs": {
        "nargs": "+",
        "help": "text files, folders or patterns; commas also separate them",
    },
    "out": {"help": "the folder to write"},
    "subscriber_out": {"help": "the new folder for the subscriber report"},
    "daily_out": {"help": "the new folder for the daily report"},
    "single_file": {
        "action": "store_true",
        "help": "write a report as one file, by one task",
    },
    "archive": {
        "help": "a folder of text reports in run_id=<n>/kind=<kind> subfolders"
    },
    "log_name": {
        "help": "a name for this log; a log whose name is known is not added again"
    },
    "totals": {"help": "the folder that keeps the totals between runs"},
    "report": {"help": "the folder that keeps the report between runs"},
    "register": {
        "help": "the folder that keeps the keys and their numbers between runs"
    },
    "table": {"help": "the folder of the stored table"},
    "tz": {
        "help": "the time zone of the times in the text; UTC where it may be left out"
    },
    "n": {"type": int, "help": "the most versions per column (default: %(default)s)"},
    "range_count": {"type": int, "help": "the number of key ranges to aim for"},
    "keep_from_ms": {
        "type": instant_ms,
        "metavar": "keep_from",
        "help": "an ISO date or time",
    },
    "as_of": {
        "action": "store_true",
        "help": "give the last record before each request's end",
    },
    "load_id": {"type": int, "help": "the load to withdraw"},
    "model": {"help": "the folder of the stored model"},
    "k": {"type": int, "help": "the number of groups (default: %(default)s)"},
    "cutoff_ms": {
        "type": instant_ms,
        "metavar": "cutoff",
        "help": "an ISO date or time",
    },
    "sketches": {"help": "the folder of the stored sketches"},
    "trailing_days": {
        "type": int,
        "help": "the length of the span (default: %(default)s)",
    },
    "filters": {"help": "the folder of the stored filters"},
    "stream": {
        "choices": STREAMS,
        "metavar": "stream",
        "help": "one of the jobs below",
    },
    "landing": {"help": "the folder in which Parquet files of collected lines land"},
    "text": {
        "action": "store_true",
        "help": "raw log files land instead of Parquet files",
    },
    "every": {"help": "keep running at this interval, such as '5 minutes'"},
    "max_files": {"type": int, "help": "the most files per delivery"},
    "query": {
        "choices": QUERIES,
        "metavar": "query",
        "help": "one of the queries below",
    },
    "dataset": {"help": "the folder that holds log_lines.parquet and the other tables"},
} | {
    name: {"help": f"Parquet with {SCHEMAS[kind]}"}
    for name, kind in TABLE_PARAMETERS.items()
}


def build_parser() -> argparse.ArgumentParser:
    """Build the command-line argument parser."""
    parser = argparse.ArgumentParser(prog="subtrail", description=__doc__)
    commands = parser.add_subparsers(dest="command", metavar="command", required=True)
    catalogs = {
        "query": QUERIES,
        "stream": {key: start for key, (start, _) in STREAMS.items()},
    }
    for name, job in COMMANDS.items():
        parameters = inspect.signature(job).parameters
        choices = next(
            (catalog for key, catalog in catalogs.items() if key in parameters), {}
        )
        command = commands.add_parser(
            name,
            help=_summary(job),
            description=inspect.getdoc(job),
            epilog="\n".join(
                f"{key}\n    {_summary(choice)}" for key, choice in choices.items()
            ),
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        for parameter in parameters.values():
            if parameter.name != "spark":
                _add_argument(command, parameter)
        if inspect.signature(job).return_annotation is DataFrame:
            command.add_argument(
                "result", help="the new folder for the result, as Parquet"
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command. Exit with status 2 for invalid arguments, or 1 if the job fails."""
    arguments = vars(build_parser().parse_args(argv))
    job = COMMANDS[arguments.pop("command")]
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("subtrail").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or start_session()
    if "spark" in inspect.signature(job).parameters:
        arguments["spark"] = spark
    if "inputs" in arguments:
        arguments["inputs"] = [
            path for text in arguments["inputs"] for path in split_inputs(text)
        ]
    for name, kind in TABLE_PARAMETERS.items():
        if arguments.get(name) is not None:
            arguments[name] = read_validated_parquet(
                spark, arguments[name], SCHEMAS[kind]
            )
    result_path = arguments.pop("result", None)
    if result_path is None:
        job(**arguments)
    else:
        with scratch_scope(), files.new_output(spark, result_path) as staging_dir:
            job(**arguments).write.parquet(staging_dir)


def _add_argument(
    command: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    options = PARAMETERS[parameter.name]
    if parameter.default is parameter.empty:
        command.add_argument(parameter.name, **options)
    else:
        prefix = "-" if len(parameter.name) == 1 else "--"
        flag = prefix + parameter.name.replace("_", "-")
        command.add_argument(flag, default=parameter.default, **options)


def _summary(function: Callable[..., Any]) -> str:
    return inspect.getdoc(function).splitlines()[0].replace("``", "")
