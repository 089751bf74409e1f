"""A streaming query with its output tables and explicit end-of-input handling.

Order-independent aggregates use Spark's own state store. Jobs that need arrival order or a
per-row watermark cannot: a keyed state function sends all of a hot key's rows to one task and
cannot see other keys' event times. Their ``step`` therefore applies the batch operators to each
micro-batch and saves the few rows that the next one needs as a table.

Every write is keyed by batch number, so replaying a batch after a restart does not change
anything it has already written.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import Future, ThreadPoolExecutor, wait
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidewatch.folders import Folder
from tidewatch.plans.scratch import scratch_scope
from tidewatch.sinks.tables import AppendTable, KeyedTable

ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
CONCURRENT_WRITES = 4

# A write returns False if an earlier attempt at the batch had already completed it.
WriteAction = Callable[[], bool]


class BatchTables:
    """A micro-batch's view of the tables in one folder. Reads see only earlier batches."""

    def __init__(
        self, folder: Folder, number: int, submit: Callable[[WriteAction], None]
    ) -> None:
        self.folder = folder
        self.number = number
        self._submit = submit

    def append(self, name: str, rows: DataFrame) -> None:
        self._submit(lambda: self._log(name).append(rows, self.number))

    def upsert(
        self,
        name: str,
        rows: DataFrame,
        keys: Sequence[str],
        delete: Column | None = None,
    ) -> None:
        table = KeyedTable(self.folder.spark, (self.folder / name).path, keys)
        self._submit(lambda: table.upsert(rows, self.number, delete=delete))

    def lookup(self, name: str, probe_df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return the upserted rows that match ``probe_df`` on ``keys``.

        ``probe_df`` must have the table's schema. If ``keys`` is empty, the whole table is read.
        """
        if self._log(name).latest(self.number) is None:
            return probe_df.limit(0)
        keys_df = probe_df.select(*keys) if keys else None
        return KeyedTable(self.folder.spark, (self.folder / name).path).read(
            self.number, keys_df
        )

    def _log(self, name: str) -> AppendTable:
        return AppendTable(self.folder.spark, (self.folder / name).path)


class MicroBatch:
    """The context passed to a step for one micro-batch.

    ``output`` and ``state`` hold the job's output and internal tables. ``marks`` are small JSON
    values, such as a watermark, saved for the next batch. The ``final`` batch has no rows and
    tells the step to flush its buffers. ``idle`` is true once a batch is known to be empty.
    ``name`` is unique across all jobs and batches, and stable when a batch is replayed.
    """

    def __init__(
        self, rows: DataFrame, number: int, final: bool, output: Folder, state: Folder
    ) -> None:
        self.rows = rows
        self.number = number
        self.final = final
        self.idle = final
        self.name = f"{state.read_note('job')}-{number:010d}"
        self.output = BatchTables(output, number, self.submit)
        self.state = BatchTables(state / "tables", number, self.submit)
        self._handovers = state / "handover"
        self.marks: dict[str, Any] = (
            self._handover(-1).read_note("marks") if number else {}
        )
        self._cached: list[DataFrame] = []
        self._writers = ThreadPoolExecutor(CONCURRENT_WRITES)
        self._writes: list[Future[bool]] = []
        if self.marks is None:
            raise FileNotFoundError(
                f"{state} lacks the state that batch {number - 1} left"
            )

    def cache(self, rows: DataFrame) -> DataFrame:
        """Cache ``rows`` until this batch ends."""
        self._cached.append(rows.persist())
        return rows

    def carry(self, name: str, rows: DataFrame) -> None:
        """Save ``rows`` for the next batch, replacing the previous state under ``name``."""
        if not self.final:
            target = self._handover(0).create() / name
            self.submit(lambda: _write_once(rows, target))

    def carried(self, name: str, template_df: DataFrame) -> DataFrame:
        """Read the rows saved by the previous batch, using the schema of ``template_df``."""
        if not self.number:
            return template_df.limit(0)
        return template_df.sparkSession.read.schema(template_df.schema).parquet(
            (self._handover(-1) / name).path
        )

    def run(self, step: Callable[[MicroBatch], None]) -> None:
        input_df = self.rows
        try:
            with scratch_scope(), self._writers:
                step(self)
            if False in [write.result() for write in self._writes]:
                # Spark commits its own state only for the partitions that were read.
                input_df.write.format("noop").mode("append").save()
        finally:
            for cached_df in reversed(self._cached):
                cached_df.unpersist()
        self._handover(0).create().write_note("marks", self.marks)
        self._handover(-2).discard()

    def submit(self, write: WriteAction) -> None:
        """Schedule a write. Writes are independent, so they run concurrently until the step ends."""
        inherit_context = inheritable_thread_target(self.rows.sparkSession)
        self._writes.append(self._writers.submit(inherit_context(write)))

    def await_writes(self) -> None:
        """Wait for the submitted writes so that later reads reuse the caches they populated.

        Concurrent queries on a cold cache each compute it, on different executors.
        """
        wait(self._writes)

    def _handover(self, offset: int) -> Folder:
        return self._handovers / f"{self.number + offset:010d}"


class StreamJob:
    """Runs ``step`` on every micro-batch of ``source``.

    Tables are written under ``output``, and the checkpoint and all state under ``state``. A new
    job with the same two paths resumes where the last one stopped. Set ``waits`` if the step
    buffers rows, to call it once more at end of input. ``marks`` come from the last batch run.
    """

    def __init__(
        self,
        source: DataFrame,
        step: Callable[[MicroBatch], None],
        output: str,
        state: str,
        *,
        mode: str = "append",
        waits: bool = False,
    ) -> None:
        self.spark = source.sparkSession
        self.source = source
        self.step = step
        self.mode = mode
        self.waits = waits
        self.output, self.state = Folder(self.spark, output), Folder(self.spark, state)
        self.marks: dict[str, Any] = {}

    def start(self, **trigger: Any) -> StreamingQuery:
        """Start the query in the background, passing ``trigger`` to ``writeStream.trigger``."""
        if self.state.read_note("ended") is not None:
            raise RuntimeError(
                f"the input of the job at {self.state.path} was declared ended"
            )
        self._claim_output()
        writer = (
            self.source.writeStream.outputMode(self.mode)
            .option("checkpointLocation", (self.state / "checkpoint").path)
            .foreachBatch(self._process)
        )
        with _streaming_defaults(self.spark):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def drain(self) -> StreamJob:
        """Process all available input, then stop."""
        self.start(availableNow=True).awaitTermination()
        return self

    def finish(self) -> StreamJob:
        """Process all available input, mark the input as ended, and flush buffered rows."""
        if self.state.read_note("ended") is None:
            self.drain()
            completed_batches = (self.state / "handover").names()
            self.state.write_note(
                "ended", int(completed_batches[-1]) + 1 if completed_batches else 0
            )
        number = self.state.read_note("ended")
        if self.waits or number == 0:
            self._process(_empty_like(self.source), number, final=True)
        return self

    def read(self, name: str) -> DataFrame:
        """Read the current contents of the output table ``name``."""
        return read_output(self.spark, (self.output / name).path)

    def _claim_output(self) -> None:
        """Bind the output to this job's ID so another job's batches are not mistaken for its own."""
        self.state.write_note("job", uuid.uuid4().hex)
        job_id = self.state.read_note("job")
        self.output.write_note("job", job_id)
        if self.output.read_note("job") != job_id:
            raise FileExistsError(
                f"{self.output.path} belongs to a job with other state"
            )

    def _process(self, rows: DataFrame, number: int, final: bool = False) -> None:
        output, state = (
            Folder(rows.sparkSession, folder.path)
            for folder in (self.output, self.state)
        )
        batch = MicroBatch(rows, number, final, output, state)
        batch.run(self.step)
        self.marks = batch.marks


def read_output(spark: SparkSession, path: str) -> DataFrame:
    """Read a table that a job appends or upserts to."""
    layout = Folder(spark, path).read_note("layout", {})
    return (AppendTable if layout.get("keys") is None else KeyedTable)(
        spark, path
    ).read()


def create_append_job(
    source: DataFrame, name: str, output: str, state: str
) -> StreamJob:
    """Create a job that appends an insert-only stream to the table ``name``."""
    return StreamJob(
        source, lambda batch: batch.output.append(name, batch.rows), output, state
    )


def create_upsert_job(
    aggregated_df: DataFrame, name: str, keys: Sequence[str], output: str, state: str
) -> StreamJob:
    """Create a job that upserts a streaming aggregate's changed rows into the table ``name``."""

    def upsert_batch(batch: MicroBatch) -> None:
        batch.output.upsert(name, batch.rows, keys)

    return StreamJob(aggregated_df, upsert_batch, output, state, mode="update")


def _write_once(rows: DataFrame, target: Folder) -> bool:
    if target.exists():
        return False
    with target.staged() as staging:
        rows.write.mode("append").parquet(staging.path)
    return True


def _empty_like(source: DataFrame) -> DataFrame:
    null_cols = [
        F.lit(None).cast(field.dataType).alias(field.name) for field in source.schema
    ]
    return source.sparkSession.range(0).select(*null_cols).limit(0)


@contextmanager
def _streaming_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily default any unset session configs for a query started inside the block.

    State is stored off-heap, so it can exceed memory, and has one partition per core. Cached
    plans may be coalesced so that a small batch writes few files.
    """
    defaults = {
        "spark.sql.streaming.stateStore.providerClass": ROCKSDB_PROVIDER,
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
        "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism),
    }
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
