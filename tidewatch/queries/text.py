"""Queries over lines of text and numbers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.functions.text import words
from tidewatch.jobs import text as jobs
from tidewatch.operators.running import running, cumulative_count
from tidewatch.operators.sketches import find_frequent_items
from tidewatch.operators.windows import TimeWindows, count_by_processing_time
from tidewatch.plans.scratch import scratch_path
from tidewatch.queries import sql_parts
from tidewatch.sinks.files import save
from tidewatch.sources.tables import read_table, table_path
from tidewatch.streaming.replay import (
    ReplayFeed,
    split_unordered,
    split_in_order,
    replay,
    replay_in_order,
)

SUFFIX_BY_FEED = {"a": "9999", "b": "8888"}

_WORDS = f"""
    SELECT seq, unnest(parts) AS word, CAST(generate_subscripts(parts, 1) - 1 AS INTEGER) AS pos
    FROM (SELECT seq, {sql_parts.tokens("line", " ")} AS parts FROM text_lines)"""
_NUMBERS = f"""
    SELECT seq, line, {sql_parts.parse_integer("line", "INTEGER")} AS n
    FROM number_lines WHERE n IS NOT NULL"""

WORD_COUNTS_SQL = f"SELECT word, count(*) AS n FROM ({_WORDS}) GROUP BY word"


def word_count_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the lines to a directory of text files and run a batch word count on it."""
    input_dir = scratch_path(spark)
    save(
        _read_text_lines(spark, data_dir).select("line"), input_dir, file_format="text"
    )
    return jobs.count_word_files(spark, input_dir, scratch_path(spark))


def word_count_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the lines as a stream of text files and return the final word counts."""
    lines = _read_text_lines(spark, data_dir)
    feed = ReplayFeed(lines, split_in_order(lines, F.col("seq")), text_column="line")
    return replay(jobs.live_word_counts, [feed]).read("counts")


WORD_COUNT_TRACE_SQL = f"""
    SELECT seq, pos, word, row_number() OVER (PARTITION BY word ORDER BY seq, pos) AS n
    FROM ({_WORDS})"""


def rolling_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each word occurrence with that word's running count in arrival order."""
    occurrences = words(_read_text_lines(spark, data_dir).select("seq", "line"))
    return running(occurrences, ["word"], ["seq", "pos"], {"n": cumulative_count()})


def rolling_word_count_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming version of ``rolling_word_count``."""
    return replay_in_order(
        jobs.word_count_trace, _read_text_lines(spark, data_dir)
    ).read("trace")


def approx_frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent words (0.1% minimum support) using a fixed-size sketch."""
    return find_frequent_items(
        words(_read_text_lines(spark, data_dir)), "word", share=0.001
    )


LINE_COUNTS_BY_PROCESSING_TIME_SQL = f"""
    SELECT line, make_timestamp(start) AS window_start,
           make_timestamp(start + 100000000) AS window_end, count(*) AS n
    FROM (
        SELECT line,
               {sql_parts.floor_to("epoch_us(proc_time)", 50_000_000)} - unnest([0, 50000000])
                   AS start
        FROM text_lines)
    GROUP BY line, start"""


def line_count_sliding_clock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count identical lines in 100-second processing-time windows that slide every 50 seconds."""
    return count_by_processing_time(
        _read_text_lines(spark, data_dir), ["line"], "proc_time", TimeWindows(100, 50)
    )


SUFFIXED_FEEDS_SQL = """
    SELECT seq, feed, line || CASE feed WHEN 'a' THEN '9999' ELSE '8888' END AS result
    FROM text_lines WHERE feed IN ('a', 'b')"""


def feed_connect_suffix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine two feeds, appending a feed-specific suffix to each line."""
    return jobs.apply_feed_rules(_read_text_lines(spark, data_dir), _suffix_rules())


def feed_connect_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming version of ``feed_connect_suffix``."""
    job = replay_in_order(
        jobs.connect_feeds, _read_text_lines(spark, data_dir), rules=_suffix_rules()
    )
    return job.read("results")


SWITCHED_LINES_SQL = """
    SELECT l.seq, c.seq AS command_seq,
           CASE c.command WHEN '1' THEN 1 WHEN '2' THEN 2 ELSE 3 END AS branch
    FROM text_lines l ASOF LEFT JOIN (
        SELECT proc_time, max(seq) AS seq, arg_max(command, seq) AS command
        FROM switch_commands GROUP BY proc_time) c ON l.proc_time >= c.proc_time"""


def broadcast_switch_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route each line to a branch, with commands arriving out of order relative to the lines."""
    lines = _read_text_lines(spark, data_dir)
    commands = read_table(spark, data_dir, "switch_commands")
    time_split = split_in_order(lines, F.unix_micros("proc_time"))
    feeds = [
        ReplayFeed(lines, time_split),
        ReplayFeed(commands, split_unordered(commands)),
    ]
    return replay(jobs.switch_lines, feeds).read("routed").drop("line")


EVEN_NUMBERS_SQL = f"SELECT seq, line FROM ({_NUMBERS}) WHERE n % 2 = 0"


def even_number_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines that parse as an even integer."""
    input_path = table_path(data_dir, "number_lines")
    return jobs.keep_even_numbers(
        spark, input_path, scratch_path(spark), file_format="parquet"
    )


PARITY_SUMS_SQL = f"""
    SELECT seq, n, n % 2 AS parity,
           CAST(sum(n) OVER (PARTITION BY n % 2 ORDER BY seq) AS BIGINT) AS total
    FROM ({_NUMBERS})"""


def rolling_sum_by_parity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute running sums of the integers, partitioned by the signed remainder ``n % 2``."""
    input_path = table_path(data_dir, "number_lines")
    return jobs.sum_by_parity(
        spark, input_path, scratch_path(spark), file_format="parquet"
    )


def rolling_sum_by_parity_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming version of ``rolling_sum_by_parity``."""
    lines = read_table(spark, data_dir, "number_lines")
    return replay_in_order(jobs.running_parity_sums, lines).read("totals")


MERGED_FEEDS_SQL = (
    "SELECT seq, feed, line FROM number_lines WHERE feed IN ('a', 'b', 'c')"
)


def feed_union_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union three streams into one."""
    lines = read_table(spark, data_dir, "number_lines")
    return replay_in_order(jobs.merge_feeds, lines).read("merged")


def _read_text_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "text_lines")


def _suffix_rules() -> dict[str, Column]:
    return {
        feed: F.concat("line", F.lit(suffix)) for feed, suffix in SUFFIX_BY_FEED.items()
    }
