"""Jobs that process lines of text: word counts, feed merging and command-driven routing."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.functions.records import REASON_COL, select_invalid_rows, valid
from tidewatch.functions.text import parse_integer, words
from tidewatch.operators.joins import asof_join_controls
from tidewatch.operators.routing import union_all
from tidewatch.operators.running import running, cumulative_count, total
from tidewatch.sinks.files import save
from tidewatch.sources.files import read_lines, read_log
from tidewatch.sources.tables import stream_rows
from tidewatch.streaming.history import HistoryTable
from tidewatch.streaming.job import (
    MicroBatch,
    StreamJob,
    create_append_job,
    create_upsert_job,
)
from tidewatch.streaming.ordered import (
    enforce_arrival_order,
    update_running_aggregates,
    update_high_water_marks,
)

BRANCH_BY_COMMAND = {"1": 1, "2": 2}
DEFAULT_BRANCH = 3


def word_counts(lines: DataFrame) -> DataFrame:
    """Return each ``word`` and its count ``n`` from a batch or streaming DataFrame of lines."""
    return words(lines).groupBy("word").agg(F.count("*").alias("n"))


def count_word_files(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Count the words in a directory of text files and write the counts."""
    return save(word_counts(read_lines(spark, source)), output)


def live_word_counts(
    spark: SparkSession, landing: str, output: str, state: str
) -> StreamJob:
    """Upsert word counts into ``counts`` as text files arrive."""
    counts_df = word_counts(read_lines(spark, landing, streaming=True))
    return create_upsert_job(counts_df, "counts", ["word"], output, state)


def word_count_trace(
    spark: SparkSession, landing: str, output: str, state: str
) -> StreamJob:
    """Append each word occurrence to ``trace`` with that word's running count."""

    def process_batch(batch: MicroBatch) -> None:
        enforce_arrival_order(batch, ["seq"])
        words_df = words(batch.rows)
        counts_df = update_running_aggregates(
            batch, words_df, ["word"], ["seq", "pos"], {"n": cumulative_count()}
        )
        batch.output.append("trace", counts_df)

    lines_df = stream_rows(spark, landing, "text_lines").select("seq", "line")
    return StreamJob(lines_df, process_batch, output, state)


def parse_numbers(lines: DataFrame) -> DataFrame:
    """Parse each line as a 32-bit integer ``n``, adding a rejection reason if parsing fails."""
    numbers_df = lines.select("seq", "line", parse_integer(F.col("line")).alias("n"))
    return numbers_df.withColumn(
        REASON_COL, F.when(F.col("n").isNull(), "no 32-bit integer")
    )


def load_numbers(
    spark: SparkSession, source: str, output: str, file_format: str
) -> DataFrame:
    """Return lines that parse as a 32-bit integer ``n`` and write the rest to ``quarantine``."""
    parsed_df = parse_numbers(read_log(spark, source, file_format))
    save(select_invalid_rows(parsed_df, "seq", "line"), f"{output}/quarantine")
    return valid(parsed_df)


def keep_even_numbers(
    spark: SparkSession, source: str, output: str, *, file_format: str = "text"
) -> DataFrame:
    """Write lines that parse as an even integer to ``even``, unchanged."""
    numbers_df = load_numbers(spark, source, output, file_format)
    return save(numbers_df.filter(F.col("n") % 2 == 0).drop("n"), f"{output}/even")


def sum_by_parity(
    spark: SparkSession, source: str, output: str, *, file_format: str = "text"
) -> DataFrame:
    """Write running sums to ``totals``, keyed by the signed remainder ``n % 2``."""
    keyed_df = _with_parity(load_numbers(spark, source, output, file_format))
    return save(
        running(keyed_df, ["parity"], ["seq"], {"total": total("n")}),
        f"{output}/totals",
    )


def running_parity_sums(
    spark: SparkSession, landing: str, output: str, state: str
) -> StreamJob:
    """Run ``sum_by_parity`` as a stream, appending to ``totals`` and ``quarantine``."""

    def process_batch(batch: MicroBatch) -> None:
        enforce_arrival_order(batch, ["seq"])
        parsed_df = batch.cache(parse_numbers(batch.rows))
        batch.output.append("quarantine", select_invalid_rows(parsed_df, "seq", "line"))
        keyed_df = _with_parity(valid(parsed_df))
        aggregates = {"total": total("n")}
        batch.output.append(
            "totals",
            update_running_aggregates(batch, keyed_df, ["parity"], ["seq"], aggregates),
        )

    return StreamJob(
        stream_rows(spark, landing, "number_lines"), process_batch, output, state
    )


def apply_feed_rules(lines: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Compute ``result`` with each feed's rule and union the feeds, in batch or streaming mode."""
    return union_all(
        lines.filter(F.col("feed") == feed).select("seq", "feed", rule.alias("result"))
        for feed, rule in rules.items()
    )


def connect_feeds(
    spark: SparkSession,
    landing: str,
    output: str,
    state: str,
    *,
    rules: Mapping[str, Column],
) -> StreamJob:
    """Append the lines of several feeds to ``results``, each transformed by its feed's rule."""
    results_df = apply_feed_rules(stream_rows(spark, landing, "text_lines"), rules)
    return create_append_job(results_df, "results", output, state)


def merge_feeds(
    spark: SparkSession, landing: str, output: str, state: str, *, feeds: str = "a,b,c"
) -> StreamJob:
    """Append the lines of the comma-separated ``feeds`` to ``merged``, including duplicates.

    Each feed is a separate stream, so an idle feed does not block the others. If feeds arrive in
    separate directories, use ``{feed}`` in ``landing`` as a placeholder for the feed name.
    """
    streams = []
    for feed in feeds.split(","):
        lines_df = stream_rows(spark, landing.replace("{feed}", feed), "number_lines")
        streams.append(lines_df.filter(F.col("feed") == feed))
    return create_append_job(union_all(streams), "merged", output, state)


def switch_lines(
    spark: SparkSession, lines: str, commands: str, output: str, state: str
) -> StreamJob:
    """Assign each line a branch by an as-of join with ``commands`` and upsert into ``routed``.

    Lines and commands may arrive in any order. A late command reroutes the lines it applies to,
    reading only the history time ranges up to the next command.
    """
    epoch_seconds = F.unix_seconds("proc_time")

    def process_batch(batch: MicroBatch) -> None:
        history = HistoryTable(batch, "lines", epoch_seconds)
        is_command = F.col("command_seq").isNotNull()
        new_commands_df = batch.rows.filter(is_command).select(
            "proc_time", "command_seq", "command"
        )
        all_commands_df = batch.cache(
            new_commands_df.unionByName(batch.carried("commands", new_commands_df))
        )
        batch.carry("commands", all_commands_df)
        pending_df = batch.rows.filter(~is_command).select("seq", "line", "proc_time")
        history.add(pending_df)

        routed_until = batch.marks.get("routed_until")
        command_ts = F.when(is_command, epoch_seconds)
        high_water_mark_exprs = {"routed_until": F.when(~is_command, epoch_seconds)}
        min_command_ts, max_command_ts = update_high_water_marks(
            batch, high_water_mark_exprs, F.min(command_ts), F.max(command_ts)
        )
        if (
            None not in (min_command_ts, routed_until)
            and min_command_ts <= routed_until
        ):
            next_command_ts = F.min(
                F.when(epoch_seconds > max_command_ts, epoch_seconds)
            )
            [reroute_until] = all_commands_df.agg(
                F.least(next_command_ts, F.lit(routed_until))
            ).first()
            pending_df = pending_df.union(
                history.between(min_command_ts, reroute_until, pending_df)
            )

        joined_df = asof_join_controls(
            pending_df, all_commands_df, "proc_time", ["command_seq", "command"]
        )
        branch_cases = [
            F.when(F.col("command") == command, branch_id)
            for command, branch_id in BRANCH_BY_COMMAND.items()
        ]
        branch = F.coalesce(*branch_cases, F.lit(DEFAULT_BRANCH)).alias("branch")
        batch.output.upsert(
            "routed", joined_df.select("seq", "command_seq", branch, "line"), ["seq"]
        )

    commands_df = stream_rows(spark, commands, "switch_commands")
    commands_df = commands_df.withColumnRenamed("seq", "command_seq")
    combined_df = stream_rows(spark, lines, "text_lines").unionByName(
        commands_df, allowMissingColumns=True
    )
    return StreamJob(combined_df, process_batch, output, state)


def _with_parity(numbers_df: DataFrame) -> DataFrame:
    return numbers_df.select("seq", "n", (F.col("n") % 2).alias("parity"))
