"""A date-partitioned catalog table that is loaded and overwritten one partition at a time."""

from __future__ import annotations

import uuid
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tidewatch.folders import Folder


class DailyTable:
    """The catalog table ``database.table``, partitioned by the date column ``day``.

    Works with any session catalog, including a Hive metastore.
    """

    def __init__(
        self, spark: SparkSession, database: str, table: str, day: str
    ) -> None:
        self.spark = spark
        self.database = database
        self.table = table
        self.day = day
        self.name = f"{_quote_identifier(database)}.{_quote_identifier(table)}"

    def create(self, schema: StructType, location: str) -> DailyTable:
        """Create the database (at ``location``) and the table if they do not exist."""
        partition_col = _quote_identifier(self.day)
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(self.database)} LOCATION {_quote_literal(location)}"
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} ({schema.toDDL()}, {partition_col} DATE) "
            f"USING parquet PARTITIONED BY ({partition_col})"
        )
        return self

    def load(self, df: DataFrame) -> list[date]:
        """Overwrite only the partitions present in ``df`` and return their dates.

        Data is written to a new directory before each partition's location is updated, so readers
        see either the old or the new partition, never a missing one. Replaced files are kept.
        """
        load_dir = Folder(self.spark, self._location()) / f"load-{uuid.uuid4().hex}"
        df.to(self.read().schema).write.partitionBy(self.day).parquet(load_dir.path)
        existing_partitions = {
            row[0] for row in self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()
        }
        partition_dates = {
            name: date.fromisoformat(name.partition("=")[2])
            for name in load_dir.names()
        }
        for name, day in partition_dates.items():
            partition_spec = f"PARTITION ({_quote_identifier(self.day)} = '{day}')"
            alter_clause = (
                f"{partition_spec} SET"
                if name in existing_partitions
                else f"ADD {partition_spec}"
            )
            location = _quote_literal((load_dir / name).path)
            self.spark.sql(
                f"ALTER TABLE {self.name} {alter_clause} LOCATION {location}"
            )
        self.spark.catalog.refreshTable(self.name)
        return sorted(partition_dates.values())

    def read(self) -> DataFrame:
        return self.spark.table(self.name)

    def _location(self) -> str:
        details = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.name}").collect()
        return [row.data_type for row in details if row.col_name == "Location"][-1]


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _quote_literal(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
