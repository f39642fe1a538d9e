"""Tests for upserts, batch replays and snapshots of the stored tables."""

import shutil

import pytest
from pyspark.sql.types import StructType

from marketvane.sources.batched_tables import UpsertTable
from marketvane.sources.tables import create_small_table

SCHEMA = "name string, value int"


@pytest.fixture
def table(spark, tmp_path):
    return UpsertTable(
        spark, str(tmp_path), StructType.fromDDL(SCHEMA), ["name"], snapshot_every=3
    )


def upsert(table, batch=None, **values):
    table.upsert(create_small_table(table.spark, list(values.items()), SCHEMA), batch)


def collect_as_dict(df):
    return dict(df.collect())


def test_upsert_overwrites_existing_rows_even_with_null(table):
    assert collect_as_dict(table.read()) == {}
    upsert(table, a=1, b=2)
    upsert(table, b=None, c=3)
    assert collect_as_dict(table.read()) == {"a": 1, "b": None, "c": 3}
    assert collect_as_dict(table.read(before=1)) == {"a": 1, "b": 2}


def test_committed_batch_is_not_rewritten(table):
    upsert(table, batch=0, a=1)
    upsert(table, batch=0, a=2)
    assert collect_as_dict(table.read()) == {"a": 1}


def test_batches_covered_by_snapshot_can_be_deleted(table, tmp_path):
    for n in range(4):
        upsert(table, shared=n, **{f"own_{n}": n})
    for n in range(3):
        shutil.rmtree(tmp_path / f"batch-{n}")
    assert collect_as_dict(table.read()) == {"shared": 3} | {
        f"own_{n}": n for n in range(4)
    }


def test_incomplete_snapshot_is_ignored(table, tmp_path):
    for n in range(3):
        upsert(table, **{f"own_{n}": n})
    for snapshot_file in (tmp_path / "snapshot-2").iterdir():
        snapshot_file.unlink()
    upsert(table, own_3=3)
    assert collect_as_dict(table.read()) == {f"own_{n}": n for n in range(4)}


def test_snapshots_are_compacted_only_after_enough_accumulate(table, tmp_path):
    for n in range(9):
        upsert(table, **{f"own_{n}": n})
    row_counts = [
        table.spark.read.parquet(f"{tmp_path}/snapshot-{n}").count() for n in (2, 5, 8)
    ]
    assert row_counts == [3, 3, 9]
    assert collect_as_dict(table.read(before=8)) == {f"own_{n}": n for n in range(8)}


def test_batches_are_committed_when_success_markers_are_disabled(table, settings):
    settings({"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"})
    upsert(table, a=1)
    assert collect_as_dict(table.read()) == {"a": 1}
