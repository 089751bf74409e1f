from __future__ import annotations

import os
from pathlib import Path

import duckdb
import pytest

from tests.awkward_rows import write_edge_case_tables
from tidewatch.plans import slicing
from tidewatch.schemas import TABLE_SCHEMAS
from tidewatch.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "4",
        "spark.default.parallelism": "4",
        "spark.driver.memory": "4g",
        # The tests run thousands of tiny tasks, which do not benefit from higher JIT tiers.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Use a time zone far from UTC to expose results that depend on the session time zone.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    session = build_session("tidewatch tests", "local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(autouse=True)
def plan_as_if_large(monkeypatch):
    """Force large-table query plans on small inputs, so keys span slice boundaries."""
    monkeypatch.setattr(slicing, "MIN_ROWS_PER_SLICE", 1)


@pytest.fixture(scope="session")
def data_dir(tmp_path_factory) -> str:
    """Return a directory of tables at the smallest scale factor, with edge-case rows added."""
    tables_dir = tmp_path_factory.mktemp("tables")
    write_edge_case_tables(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001", tables_dir)
    return str(tables_dir)


@pytest.fixture(scope="session")
def duck(data_dir):
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        connection.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    return connection
