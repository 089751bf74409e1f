"""End-to-end CLI tests that run the jobs on plain text files. The malformed lines are synthetic."""

from __future__ import annotations

import pytest

from tests.helpers import to_multiset
from tidewatch import cli
from tidewatch.streaming.job import read_output


@pytest.fixture
def run(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)
    return lambda *args: cli.main([str(arg) for arg in args])


def write(path, *lines):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines))


def test_ingest_output_feeds_downstream_job(spark, run, tmp_path):
    landing_dir = tmp_path / "landing"
    typed_dir = tmp_path / "typed"
    alerts_dir = tmp_path / "alerts"
    for name, lines in (("1.txt", ["a,1,10", "oops", "a,2,12"]), ("2.txt", ["a,3,16"])):
        write(landing_dir / name, *lines)
        run(
            "ingest-sensor-lines",
            landing_dir,
            typed_dir,
            tmp_path / "s1",
            "--until=drained",
        )
        job_paths = typed_dir / "readings", alerts_dir, tmp_path / "s2"
        run("level-jump-alerts", *job_paths, "--threshold=3", "--until=drained")
    assert to_multiset(read_output(spark, f"{alerts_dir}/alerts")) == to_multiset(
        [(3, "a", 12, 16)]
    )
    assert to_multiset(read_output(spark, f"{typed_dir}/quarantine")) == to_multiset(
        [(1, "oops", "too few fields")]
    )


def test_shop_log_jobs(spark, run, tmp_path):
    logs_dir = tmp_path / "logs"
    write(
        logs_dir / "behavior" / "log",
        "7,1,1,pv,1",
        "7,2,1,pv,2",
        "8,2,1,buy,3",
        "9,2,1,pv,4",
        "?",
    )
    write(logs_dir / "order" / "log", "1,create,,5", "1,pay,x,6", "2,pay,y,7")
    write(logs_dir / "receipt" / "log", "x,card,8", "z,card,never")

    def read_rows(path, *columns):
        return to_multiset(spark.read.parquet(str(tmp_path / path)), *columns)

    for _ in range(2):
        run("ingest-logs", logs_dir, tmp_path / "typed")
        assert read_rows("typed/quarantine", "line") == to_multiset(
            [("?",), ("z,card,never",)]
        )
    run("trace-unique-visitors", logs_dir / "behavior", tmp_path / "trace")
    assert read_rows("trace/visitors", "seq", "visitors") == to_multiset(
        [(0, 1), (1, 1), (3, 2)]
    )
    run("reconcile-logs", logs_dir / "order", logs_dir / "receipt", tmp_path / "books")
    assert read_rows("books/report", "tx_id", "status") == to_multiset(
        [("x", "matched"), ("y", "order_only")]
    )


def test_queries_run_by_name(run, data_dir, capsys):
    run("query", "page_view_count", data_dir)
    assert "page_views" in capsys.readouterr().out
    with pytest.raises(SystemExit, match="hot_items_sliding"):
        run("query", "flood_onset", data_dir)
