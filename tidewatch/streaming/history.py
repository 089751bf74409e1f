"""Job state that never expires, partitioned by event time to limit how much each batch reads."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewatch.functions.times import floor_div
from tidewatch.streaming.job import MicroBatch

PERIOD_SECONDS = 6 * 3600
# Periods wrap around so that outlier event times cannot create an unbounded number of partitions.
MAX_FOLDERS = 4096


class HistoryTable:
    """An append-only Parquet table in the job's state, partitioned by period of ``time``."""

    def __init__(
        self, batch: MicroBatch, name: str, time: Column, period: int = PERIOD_SECONDS
    ) -> None:
        self.batch = batch
        self.time = time
        self.period = period
        self.folder = batch.state.folder / name

    def near(self, rows: DataFrame, tolerance: int = 0) -> DataFrame:
        """Read earlier batches' rows from the periods within ``tolerance`` of ``rows``."""
        period_index = floor_div(self.time, self.period)
        remainder = F.pmod(self.time, F.lit(self.period))
        bounds = (
            period_index + floor_div(remainder + offset, self.period)
            for offset in (-tolerance, tolerance)
        )
        periods_df = rows.select(F.explode(F.sequence(*bounds)).alias("period"))
        partitions_df = periods_df.select(
            F.pmod("period", F.lit(MAX_FOLDERS))
        ).distinct()
        return self._read(
            [n for (n,) in partitions_df.collect()] if self.folder.exists() else [],
            rows,
        )

    def between(self, start: int, end: int, template_df: DataFrame) -> DataFrame:
        """Read earlier batches' rows in ``[start, end]``, using the schema of ``template_df``."""
        periods = range(start // self.period, end // self.period + 1)[:MAX_FOLDERS]
        return self._read(periods, template_df).filter(self.time.between(start, end))

    def everything(self, template_df: DataFrame) -> DataFrame:
        return self._read(range(MAX_FOLDERS), template_df)

    def add(self, rows: DataFrame) -> None:
        """Append this batch's rows. A replayed batch skips the partitions it already wrote."""
        self.batch.submit(lambda: self._write(rows))

    def _write(self, rows: DataFrame) -> bool:
        partitioned_df = rows.withColumn(
            "period", F.pmod(floor_div(self.time, self.period), MAX_FOLDERS)
        )
        with self.folder.workspace() as staging:
            writer = partitioned_df.hint("rebalance", "period").write.partitionBy(
                "period"
            )
            writer.mode("append").parquet(staging.path)
            for partition in staging.names():
                target = self.folder / partition / f"batch={self.batch.number}"
                if not target.exists():
                    (staging / partition).move_to(target)
        return True

    def _read(self, periods: Iterable[int], template_df: DataFrame) -> DataFrame:
        partitions = {f"period={n % MAX_FOLDERS}" for n in periods}.intersection(
            self.folder.names()
        )
        if not partitions:
            return template_df.limit(0)
        schema_ddl = f"{template_df.schema.toDDL()}, period int, batch long"
        reader = template_df.sparkSession.read.schema(schema_ddl).option(
            "basePath", self.folder.path
        )
        rows = reader.parquet(
            *((self.folder / partition).path for partition in partitions)
        )
        return rows.filter(F.col("batch") < self.batch.number).select(
            *template_df.columns
        )
