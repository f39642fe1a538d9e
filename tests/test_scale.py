"""Tests for query plans and skew handling that keep jobs efficient on large, skewed data."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from marketvane.columns import LEVELS
from marketvane.operators import ordering, scenarios
from marketvane.operators.relational import broadcast_if_small, left_join_skewed
from marketvane.plans import datasets, indicators, panels, predictions
from marketvane.sources.stored_readings import (
    open_readings_table,
    make_start_date_filter,
)
from marketvane.sources.tables import create_small_table


@pytest.fixture
def plan(capsys, settings):
    settings({"spark.sql.maxMetadataStringLength": "5000"})

    def explain(df, mode="simple"):
        df.explain(mode)
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    return explain


def make_skewed_df(spark, num_rows=30_000):
    """Return a DataFrame in which a third of the rows have key 0."""
    return spark.range(0, num_rows, 1, 8).selectExpr(
        "id", "IF(id % 3 = 0, 0, id) AS key"
    )


@pytest.mark.parametrize(
    ("job", "columns"),
    [
        (datasets.stratified_split, "study_id trade_date target"),
        (
            indicators.period_returns,
            "line_id market_id series date_text price_text received_at",
        ),
    ],
)
def test_scans_prune_unused_columns(spark, small_dir, plan, job, columns):
    schemas = set(re.findall(r"ReadSchema: struct<(.*)>", plan(job(spark, small_dir))))
    assert [re.findall(r"(\w+):", schema) for schema in schemas] == [columns.split()]


@pytest.mark.parametrize(
    ("job", "pushed"),
    [
        (panels.align_core_series, "In(series"),
        (datasets.purged_time_split, "LessThan(trade_date,2021-01-01)"),
    ],
)
def test_filters_are_pushed_down(spark, small_dir, plan, job, pushed):
    assert pushed in plan(job(spark, small_dir))


def test_readings_table_prunes_partitions_and_pushes_down_market_ids(
    spark, tmp_path, plan
):
    date_literal = "DATE '2020-03-02'"
    table = open_readings_table(spark, str(tmp_path))
    column_exprs = (
        "id",
        "'gold'",
        date_literal,
        "1D",
        "TIMESTAMP_NTZ '2020-03-02'",
        "id",
    )
    table.upsert(spark.range(200).selectExpr(*column_exprs).toDF(*table.schema.names))
    start_dates_df = spark.range(77, 79).selectExpr(
        "id AS market_id", f"{date_literal} AS start"
    )
    df = table.read(only=make_start_date_filter(start_dates_df))
    assert sorted(row.market_id for row in df.collect()) == [77, 78]
    assert re.search(r"PartitionFilters: \[[^\]]*bucket", plan(df))
    assert (
        "And(GreaterThanOrEqual(market_id,77),LessThanOrEqual(market_id,77))"
        in plan(df)
    )


def test_payloads_are_parsed_once(spark, small_dir, plan):
    assert plan(predictions.align_features(spark, small_dir)).count("from_json") == 1


def test_skew_join_splits_hot_key_when_broadcast_is_disabled(spark, settings, plan):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
            "spark.sql.shuffle.partitions": "64",
        }
    )
    skewed_df = make_skewed_df(spark)
    joined_df = left_join_skewed(skewed_df, skewed_df.groupBy("key").count(), ["key"])
    assert len(joined_df.collect()) == 30_000
    assert "skew=true" in plan(joined_df)


@pytest.mark.parametrize(("max_bytes", "broadcast"), [(10**7, True), (10**3, False)])
def test_aggregate_is_broadcast_only_within_size_limit(
    spark, settings, plan, max_bytes, broadcast
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    counts_df = broadcast_if_small(
        make_skewed_df(spark).groupBy("key").count(), max_bytes
    )
    assert (
        "BroadcastHashJoin"
        in plan(left_join_skewed(make_skewed_df(spark), counts_df, ["key"]))
    ) == broadcast


def test_large_upload_is_repartitioned_and_preserves_row_numbers(spark):
    csv_text = "\n".join(
        [",".join(LEVELS), *(f"{n},2,3,4,5,6,7,8" for n in range(1, 80_001))]
    )
    uploads_df = create_small_table(
        spark, [(1, csv_text)], "upload_id bigint, csv_text string"
    )
    df = scenarios.check_uploads(uploads_df).filter("gold_price = row_no")
    partition_sizes = [
        size for _, size in df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 80_000
    assert max(partition_sizes) < 80_000 / 3


def test_hot_key_spans_range_partitions_with_consecutive_row_numbers(
    spark, many_slices
):
    sizes_df = (
        ordering.assign_range_partitions(make_skewed_df(spark), ["key", "id"])
        .groupBy(ordering.RANGE_ID_COL)
        .count()
    )
    assert sizes_df.agg(F.max("count")).first()[0] < 30_000 / 5
    numbered_df = ordering.add_row_number(make_skewed_df(spark), ["key"], ["id"], "n")
    assert numbered_df.filter("n = IF(key = 0, id div 3 + 1, 1)").count() == 30_000
