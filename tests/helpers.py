from __future__ import annotations

import random
from collections import Counter
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.awkward_rows import at
from tidewatch.schemas import TABLE_SCHEMAS

READINGS_SCHEMA = "seq bigint, id string, ts bigint, vc int"


def make_arrow_table(rows: Iterable[tuple], schema: StructType) -> pa.Table:
    records = [dict(zip(schema.names, row)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str = READINGS_SCHEMA
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, StructType.fromDDL(schema)))


def to_multiset(rows: DataFrame | Iterable[tuple], *columns: str) -> Counter:
    """Return rows as a multiset, for comparisons that ignore order but count duplicates."""
    if isinstance(rows, DataFrame):
        rows = rows.select(*columns or "*").collect()
    return Counter(tuple(row) for row in rows)


def random_readings(seed: int, count: int, disorder: int = 9) -> list[tuple]:
    """Generate out-of-order readings with ties, null ids and levels, and about half on one hot key."""
    rng = random.Random(seed)
    rows, seq, now = [], -50, -10
    for _ in range(count):
        seq += rng.choice((1, 1, 1000))
        now += rng.choice((0, 0, 1, 1, 2))
        sensor_id = rng.choice(("hot", "hot", "hot", "b", "", None))
        lag = rng.choice((0, 0, rng.randint(0, disorder)))
        rows.append((seq, sensor_id, now - lag, rng.choice((None, *range(0, 60, 5)))))
    return rows


def split_rows(rows: Sequence, *boundaries: int) -> list[Sequence]:
    return [
        rows[start:end]
        for start, end in zip((0, *boundaries), (*boundaries, len(rows)))
    ]


def with_proc_time(readings: Iterable[tuple]) -> list[tuple]:
    return [(*row, at(0)) for row in readings]


class StreamJobHarness:
    """Run a streaming job under test and manage its landing, output and state directories."""

    def __init__(
        self, spark: SparkSession, root: Path, job_factory, *tables: str, **settings
    ) -> None:
        self.spark = spark
        self.root = root
        self.build = job_factory
        self.settings = settings
        self.tables = tables or ("sensor_readings",)
        self.landed = 0
        for table in self.tables:
            (root / table).mkdir(exist_ok=True)

    def job(self):
        paths = [str(self.root / name) for name in (*self.tables, "output", "state")]
        return self.build(self.spark, *paths, **self.settings)

    def land(self, *rows_per_table: Iterable[tuple]) -> StreamJobHarness:
        """Write one Parquet file to the landing directory of each input table."""
        self.landed += 1
        for table, rows in zip(self.tables, rows_per_table):
            path = self.root / table / f"{self.landed}.parquet"
            pq.write_table(make_arrow_table(rows, TABLE_SCHEMAS[table]), path)
        return self

    def deliver(self, *rows_per_table: Iterable[tuple]):
        """Write the input rows and process them with a new job instance."""
        return self.land(*rows_per_table).job().drain()

    def passes_over(self, rows: Sequence[tuple]) -> float:
        """Process ``rows`` and return how many times the job read them from the landing directory."""
        query = self.land(rows).job().start(availableNow=True)
        query.awaitTermination()
        return sum(progress.numInputRows for progress in query.recentProgress) / len(
            rows
        )

    def carried(self, name: str) -> int:
        """Return the row count of the state ``name`` that the latest batch saved for the next."""
        latest_batch_dir = max((self.root / "state" / "handover").iterdir())
        return pq.read_table(latest_batch_dir / name).num_rows

    def spoil_history(self, name: str, but: Iterable[int]) -> None:
        """Corrupt every period partition not in ``but``, so any batch that reads one fails."""
        intact_partitions = {f"period={period}" for period in but}
        files = (self.root / "state" / "tables" / name).glob("*/*/*.parquet")
        corrupted = [
            file.write_bytes(b"spoilt")
            for file in files
            if file.parts[-3] not in intact_partitions
        ]
        assert len(corrupted) > 2 * len(intact_partitions)

    def run(self, batches: Iterable[Iterable[tuple]]):
        for rows in batches:
            self.deliver(rows)
        return self.job().finish()
