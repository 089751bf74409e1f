from __future__ import annotations

import os
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import EDGE_CASE_ROWS


def write_corpus(output_dir: Path, *, empty: bool) -> str:
    for name, rows in EDGE_CASE_ROWS.items():
        base_table = pq.read_table(
            Path(os.environ["TEST_DATA_DIR"], "sf0.001", f"{name}.parquet")
        )
        records = [dict(zip(base_table.column_names, row)) for row in rows]
        edge_cases = pa.Table.from_pylist(records, base_table.schema)
        table = (
            base_table.slice(0, 0)
            if empty
            else pa.concat_tables([base_table, edge_cases])
        )
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


@pytest.fixture(scope="session")
def corpus_dir(tmp_path_factory) -> str:
    """Return a directory of corpus tables at the smallest scale factor, with edge-case rows added."""
    return write_corpus(tmp_path_factory.mktemp("corpus"), empty=False)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_corpus(tmp_path_factory.mktemp("empty"), empty=True)


@pytest.fixture(scope="session")
def corpus_duck(corpus_dir):
    connection = duckdb.connect()
    for name in EDGE_CASE_ROWS:
        connection.execute(f"CREATE VIEW {name} AS FROM '{corpus_dir}/{name}.parquet'")
    return connection


@pytest.fixture(scope="session")
def texts(corpus_duck) -> dict[int, str]:
    """Map each document id to its text, replacing null with an empty string."""
    return dict(
        corpus_duck.sql("SELECT doc_id, coalesce(text, '') FROM documents").fetchall()
    )
