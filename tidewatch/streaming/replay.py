"""Backfill utilities that replay a stored table, unchanged, as input to a streaming job."""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import ExitStack

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.plans.scratch import scratch_folder, scratch_path
from tidewatch.sinks.files import save
from tidewatch.streaming.job import StreamJob

DEFAULT_DELIVERY_COUNT = 2

JobBuilder = Callable[..., StreamJob]


def split_in_order(
    rows: DataFrame, order_col: Column, deliveries: int = DEFAULT_DELIVERY_COUNT
) -> list[Column]:
    """Return one filter predicate per delivery, covering consecutive ranges of ``order_col``.

    The ranges have roughly equal row counts. ``order_col`` must not contain nulls.
    """
    percentiles = [index / deliveries for index in range(1, deliveries)]
    boundaries = (
        rows.agg(F.percentile_approx(order_col, percentiles, 100)).first()[0]
        if percentiles
        else None
    )
    lower_bounds = [
        F.lit(True),
        *(order_col > boundary for boundary in boundaries or []),
    ]
    upper_bounds = [
        *(order_col <= boundary for boundary in boundaries or []),
        F.lit(True),
    ]
    return [lower & upper for lower, upper in zip(lower_bounds, upper_bounds)]


def split_unordered(
    rows: DataFrame, deliveries: int = DEFAULT_DELIVERY_COUNT
) -> list[Column]:
    """Return one hash-based filter predicate per delivery, for when row order does not matter.

    Each row matches exactly one predicate.
    """
    bucket = F.pmod(F.hash(*rows.columns), F.lit(deliveries))
    return [bucket == index for index in range(deliveries)]


class ReplayFeed:
    """Writes ``rows`` to a landing directory one delivery at a time.

    A delivery is a set of Parquet files, or text files containing only ``text_column`` if it is set.
    """

    def __init__(
        self,
        rows: DataFrame,
        deliveries: Sequence[Column],
        text_column: str | None = None,
    ) -> None:
        self.landing = scratch_folder(rows.sparkSession).path
        self.deliveries = [
            rows.filter(predicate).select(text_column or "*")
            for predicate in deliveries
        ]
        self._file_format = "text" if text_column else "parquet"

    def hand_in(self, delivery_index: int) -> str:
        """Write one delivery, publishing all its files at once, and return its directory path."""
        path = f"{self.landing}/{delivery_index:05d}"
        save(self.deliveries[delivery_index], path, file_format=self._file_format)
        return path


def run_to_end(
    spark: SparkSession, build_job: JobBuilder, landing_path: str, **job_options: object
) -> StreamJob:
    """Run a job to completion on existing input files, using scratch paths for output and state."""
    return build_job(
        spark, landing_path, scratch_path(spark), scratch_path(spark), **job_options
    ).finish()


def replay(
    build_job: JobBuilder, feeds: Sequence[ReplayFeed], **job_options: object
) -> StreamJob:
    """Replay ``feeds`` through a streaming job and run it to completion.

    The job is created with ``build_job(spark, *landing_paths, output, state, **job_options)``.
    It stops after each delivery, and a new instance resumes from the saved state.
    """
    spark = feeds[0].deliveries[0].sparkSession
    paths = [
        *(feed.landing for feed in feeds),
        scratch_path(spark),
        scratch_path(spark),
    ]
    for delivery_index in range(max(len(feed.deliveries) for feed in feeds)):
        if delivery_index:
            build_job(spark, *paths, **job_options).drain()
        for feed in feeds:
            if delivery_index < len(feed.deliveries):
                feed.hand_in(delivery_index)
    return build_job(spark, *paths, **job_options).finish()


def replay_live(
    feeds: Mapping[StreamJob, ReplayFeed],
    silence: float,
    trigger_interval: str = "1 second",
) -> None:
    """Run processing-time jobs while their deliveries are written, then for ``silence`` more seconds."""
    with ExitStack() as stack:
        delivery_iterators = {}
        for job, feed in feeds.items():
            query = job.start(processingTime=trigger_interval)
            stack.callback(query.stop)
            delivery_iterators[query] = _deliver_live(
                job, feed, round(silence * 1_000_000)
            )
        while delivery_iterators:
            for query, iterator in list(delivery_iterators.items()):
                if query.awaitTermination(0.01) or not next(iterator, False):
                    query.stop()
                    del delivery_iterators[query]


def _deliver_live(job: StreamJob, feed: ReplayFeed, silence: int) -> Iterator[bool]:
    """Write deliveries one at a time, waiting for a micro-batch to run after each.

    Finishes once the job has been idle for ``silence`` microseconds. Yields ``True`` while waiting.
    """
    last_delivery_us = 0
    for delivery_index in range(len(feed.deliveries)):
        feed.hand_in(delivery_index)
        last_delivery_us = time.time_ns() // 1000
        while job.marks.get("clock", 0) < last_delivery_us:
            yield True
    while job.marks["clock"] < max(last_delivery_us, job.marks["last_input"]) + silence:
        yield True


def replay_in_order(
    build_job: JobBuilder, rows: DataFrame, **job_options: object
) -> StreamJob:
    """Replay one table in arrival order, as given by its ``seq`` column."""
    return replay(
        build_job, [ReplayFeed(rows, split_in_order(rows, F.col("seq")))], **job_options
    )


def replay_unordered(
    build_job: JobBuilder, *tables: DataFrame, **job_options: object
) -> StreamJob:
    """Replay tables without preserving row order."""
    return replay(
        build_job, [ReplayFeed(df, split_unordered(df)) for df in tables], **job_options
    )
