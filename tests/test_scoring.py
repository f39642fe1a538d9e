"""Tests for scenario parsing and for forest model persistence and scoring."""

import json
import math
import random
import re

import numpy as np
import pytest

from marketvane.columns import LEVELS
from marketvane.operators import scenarios
from marketvane.plans import predictions, predictions_sql
from marketvane.sources import model_store
from marketvane.sources.tables import read_table, create_small_table
from tests.odd_tables import SCENARIO
from tests.support import (
    assert_same_rows,
    get_column_values,
    run_sql,
    read_sample_table,
)


def parse_level(value):
    if isinstance(value, str) and re.fullmatch(
        r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *", value
    ):
        value = float(value)
    return value if type(value) in (int, float) and math.isfinite(value) else None


def parse_levels_in_python(payload):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        fields = json.loads(payload, parse_constant=reject_constant)
    except ValueError:
        return None
    return (
        [parse_level(fields.get(name)) for name in LEVELS]
        if isinstance(fields, dict)
        else None
    )


def test_payload_parsing_matches_strict_json_parser(spark):
    # Fuzz the parser with synthetic, deliberately corrupted payloads.
    valid_json = json.dumps(SCENARIO | {"note": {"list": [1, "x"]}})
    rng = random.Random(4)
    tokens = [
        *"{}[]\",:' \n\\0e-.",
        "null",
        "NaN",
        "true",
        "1e999",
        "//",
        '"oil_price": null,',
        "",
    ]
    payloads = {
        valid_json + suffix
        for suffix in (" ", "x", ",", "]}", ",{}", ',{"payload_hash":"0"}]}')
    }
    payloads |= {
        valid_json.replace('"', "'"),
        '""',
        '"text"',
        "[]",
        " ",
        "true",
        "{},{}",
    }
    for _ in range(4000):
        pos = rng.randrange(len(valid_json) + 1)
        payloads.add(
            valid_json[:pos]
            + rng.choice(tokens)
            + valid_json[pos + rng.choice([0, 0, 1, 4]) :]
        )
    requests_df = create_small_table(
        spark, [(payload,) for payload in payloads], "payload string"
    )
    for row in scenarios.check_requests(requests_df).collect():
        actual = None if row.status == "malformed" else [row[name] for name in LEVELS]
        assert actual == parse_levels_in_python(row.payload), row.payload


def test_valid_and_rejected_requests_are_written_separately(spark, odd_dir, tmp_path):
    checked_df = predictions.validate_requests(spark, odd_dir, tmp_path)
    valid_df, rejected_df = (
        spark.read.parquet(f"{tmp_path}/{name}") for name in ("valid", "rejected")
    )
    assert valid_df.count() == checked_df.filter("status = 'valid'").count()
    assert valid_df.count() + rejected_df.count() == checked_df.count()
    assert rejected_df.filter("payload = '{}'").first().bad_fields == ",".join(LEVELS)


def test_csv_uploads_are_scored_summarized_and_quarantined(spark, small_dir, tmp_path):
    header = ",".join(SCENARIO)
    line = ",".join(map(str, SCENARIO.values()))
    (tmp_path / "in").mkdir()
    (tmp_path / "in/good.csv").write_text(f"{header}\n{line}\n{line}x\n{line}\n")
    (tmp_path / "in/short.csv").write_text(
        f"{header.removesuffix(',oil_price')}\n{line}\n"
    )
    output_dir = tmp_path / "out"
    predictions_df = predictions.score_scenario_uploads(
        spark, tmp_path / "in", output_dir, model_dir=small_dir
    )
    assert get_column_values(predictions_df, "row_no", "row_no") == [1, 3]
    quarantine = dict(
        spark.read.parquet(f"{output_dir}/quarantine")
        .select("row_no", "reason")
        .collect()
    )
    assert quarantine == {
        None: "missing columns: oil_price",
        2: "not a number: oil_price",
    }
    summary = (
        spark.read.parquet(f"{output_dir}/summary")
        .select("status", "scored", "rejected")
        .collect()
    )
    assert sorted(summary) == [("completed", 2, 1), ("failed", 0, 1)]
    assert (output_dir / "template.csv").read_text() == header + "\n"


def test_forest_load_save_round_trip_is_lossless(spark, odd_dir, tmp_path):
    model_store.save_forest(spark, model_store.load_forest(spark, odd_dir), tmp_path)
    assert_same_rows(
        read_table(spark, tmp_path, "model_features"),
        read_sample_table("model_features"),
    )
    scores_df = predictions.score_feature_table(spark, odd_dir, model_dir=tmp_path)
    assert_same_rows(scores_df, run_sql(predictions_sql.FEATURE_ROW_SCORES, odd_dir))


def test_predictions_are_independent_of_batch_size(spark, small_dir):
    forest = model_store.load_forest(spark, small_dir)
    noise = np.random.default_rng(5).normal(size=(40, 5000))
    features = forest.scaling.center[:, None] + forest.scaling.spread[:, None] * noise
    assert (
        forest.predict(features[:, :3]).tolist()
        == forest.predict(features)[:3].tolist()
    )
    assert forest.predict(features[:, :0]).tolist() == []


def test_load_forest_rejects_model_over_node_limit(spark, small_dir, monkeypatch):
    monkeypatch.setattr(model_store, "MAX_NODES", 100)
    with pytest.raises(ValueError, match="1 to 100 nodes"):
        model_store.load_forest(spark, small_dir)
