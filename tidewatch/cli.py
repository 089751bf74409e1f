"""Run any job or query from the command line: ``python -m tidewatch --help``."""

from __future__ import annotations

import argparse
import importlib
import inspect
import pkgutil
import typing
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

import tidewatch.queries
from tidewatch.jobs import (
    orders,
    sensor_clock,
    sensor_io,
    sensor_levels,
    sensor_windows,
    shop_logs,
    text,
    topics,
    traffic,
)
from tidewatch.session import build_session
from tidewatch.sinks.files import save
from tidewatch.streaming.job import StreamJob, read_output


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public ``(spark, data_dir)`` functions in ``tidewatch.queries``, keyed by name."""
    queries = {}
    for module_info in pkgutil.iter_modules(
        tidewatch.queries.__path__, "tidewatch.queries."
    ):
        for name, function in inspect.getmembers(
            importlib.import_module(module_info.name)
        ):
            is_local = (
                inspect.isfunction(function) and function.__module__ == module_info.name
            )
            if (
                is_local
                and not name.startswith("_")
                and _get_parameter_names(function) == ["data_dir"]
            ):
                queries[name] = function
    return queries


def query(
    spark: SparkSession, name: str, data_dir: str, *, output: str | None = None
) -> None:
    """Run a built-in query on a directory of tables and save the result or print its first rows."""
    queries = discover_queries()
    if name not in queries:
        raise SystemExit(
            f"unknown query {name!r}; choose from {', '.join(sorted(queries))}"
        )
    result_df = queries[name](spark, data_dir)
    if output:
        save(result_df, output)
    else:
        result_df.show(truncate=False)


def show(spark: SparkSession, table: str, *, rows: int = 20) -> None:
    """Print the first rows of a table that a job appends or upserts to."""
    read_output(spark, table).show(rows, truncate=False)


COMMANDS = (
    query,
    show,
    text.count_word_files,
    text.live_word_counts,
    text.word_count_trace,
    text.keep_even_numbers,
    text.sum_by_parity,
    text.running_parity_sums,
    text.merge_feeds,
    text.switch_lines,
    shop_logs.ingest_logs,
    shop_logs.trace_unique_visitors,
    shop_logs.follow_unique_visitors,
    shop_logs.reconcile_logs,
    traffic.live_channel_counts,
    traffic.live_hourly_traffic,
    traffic.summarize_visitors,
    traffic.login_failure_alerts,
    orders.order_timeouts,
    orders.reconcile_payments,
    orders.merge_order_delivery,
    sensor_io.ingest_sensor_lines,
    sensor_io.continuous_query,
    sensor_io.query_csv_files,
    topics.ingest_json_topic,
    topics.insert_into_topic,
    topics.archive_topic,
    sensor_io.publish_json,
    sensor_io.publish_json_stream,
    sensor_io.export_delimited,
    sensor_io.split_by_level,
    sensor_io.shard_readings,
    sensor_io.load_daily_table,
    sensor_levels.running_level_sums,
    sensor_levels.running_level_means,
    sensor_levels.running_reduction,
    sensor_levels.running_level_peaks,
    sensor_levels.running_top_levels,
    sensor_levels.level_sum_changelog,
    sensor_levels.level_jump_alerts,
    sensor_levels.reading_per_level,
    sensor_levels.merge_reading_delivery,
    sensor_windows.window_counts,
    sensor_windows.periodic_window_counts,
    sensor_windows.window_counts_with_lateness,
    sensor_windows.window_firings,
    sensor_windows.filter_resends,
    sensor_windows.session_counts,
    sensor_windows.event_time_markers,
    sensor_windows.trailing_level_totals,
    sensor_windows.store_live_counts,
    sensor_windows.repair_counts,
    sensor_clock.rising_level_alarms,
    sensor_clock.sensor_outages,
    sensor_clock.live_sensor_clock,
    sensor_clock.live_line_counts,
)


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per function. Keyword-only parameters become options."""
    parser = argparse.ArgumentParser(prog="tidewatch", description=tidewatch.__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for function in COMMANDS:
        docstring = inspect.getdoc(function)
        type_hints = typing.get_type_hints(function)
        command = subparsers.add_parser(
            function.__name__.replace("_", "-"),
            help=docstring.splitlines()[0],
            description=docstring,
        )
        command.set_defaults(function=function)
        for name in _get_parameter_names(function):
            _add_parameter(
                command, inspect.signature(function).parameters[name], type_hints[name]
            )
        if type_hints["return"] is StreamJob:
            command.add_argument(
                "--until",
                choices=("stopped", "drained", "ended"),
                default="stopped",
                help="keep running; stop after what has landed; or also flush, for good",
            )
            command.add_argument(
                "--every", default="1 second", help="time between micro-batches"
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = vars(build_parser().parse_args(argv))
    function, until, trigger_interval = (
        args.pop(name, None) for name in ("function", "until", "every")
    )
    job = function(build_session(f"tidewatch {function.__name__}"), **args)
    if until == "stopped":
        job.start(processingTime=trigger_interval).awaitTermination()
    elif until == "drained":
        job.drain()
    elif until == "ended":
        job.finish()


def _get_parameter_names(function: Callable) -> list[str]:
    """Return the parameter names, excluding the leading SparkSession parameter."""
    return list(inspect.signature(function).parameters)[1:]


def _add_parameter(
    command: argparse.ArgumentParser, parameter: inspect.Parameter, type_hint: type
) -> None:
    arg_type = int if int in (type_hint, *typing.get_args(type_hint)) else str
    option = f"--{parameter.name.replace('_', '-')}"
    if parameter.kind is not parameter.KEYWORD_ONLY:
        command.add_argument(parameter.name, type=arg_type)
    elif parameter.default is parameter.empty:
        command.add_argument(option, type=arg_type, required=True)
    else:
        command.add_argument(
            option, type=arg_type, default=parameter.default, help="%(default)s"
        )
