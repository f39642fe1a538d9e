"""Tests for the shared directory, concurrent actions and the CLI."""

import json
from unittest.mock import Mock

import pytest

from marketvane import cli
from marketvane.runtime import run_concurrently, get_shared_dir
from marketvane.sources.output import JobOutput


def make_cluster_session(conf):
    session = Mock(conf=conf)
    session.sparkContext.master = "yarn"
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(make_cluster_session({}))


def test_job_output_defaults_to_shared_dir():
    session = make_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"})
    assert JobOutput(session).folder.startswith("hdfs:///shared/marketvane-")


def test_run_concurrently_preserves_result_order_and_local_properties(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("owner", "test")
    results = run_concurrently(
        spark, spark.range(3).count, lambda: sc.getLocalProperty("owner")
    )
    assert results == [3, "test"]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1 / 0)


def test_read_report_returns_none_for_truncated_or_missing_report(spark, tmp_path):
    output = JobOutput(spark, tmp_path)
    output.report("whole", {"rows": 1})
    output.text("cut.json", '{"rows":')
    assert [output.read_report(name) for name in ("whole", "cut", "absent")] == [
        {"rows": 1},
        None,
        None,
    ]


def test_cli_saves_result_of_job_without_own_outputs(spark, odd_dir, tmp_path):
    cli.main(
        [
            "multi_horizon_labels",
            odd_dir,
            "--output-dir",
            str(tmp_path),
            "--horizons",
            "2",
            "3",
        ]
    )
    saved_df = spark.read.parquet(f"{tmp_path}/multi_horizon_labels")
    assert saved_df.columns == ["market_id", "trade_date", "target_2", "target_3"]
