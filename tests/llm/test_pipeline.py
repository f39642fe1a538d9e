"""Tests that pipeline stages run in order and handle empty tables and conflicting column names."""

from collections import Counter

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from tests.llm.support import (
    LABEL_SCHEMA,
    DOCUMENT_WITH_SOURCE_SCHEMA,
    create_documents_df,
    replace_words,
    to_multiset,
    generate_text,
)

CONFLICTING_COLUMNS = (
    "input_row document id key size draw rate copies target col features probability score digest"
    " node class_id n_links leaks block bit secrets spans removed kept point place host path rule"
    " Verdict a.b"
).split()
BENCHMARK_ITEM = generate_text(9000, 30)


def add_conflicting_columns(docs_df):
    return docs_df.select("*", *(lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def make_corpus():
    """Return 100 clean documents plus toxic, duplicate, leaked and edge-case rows. The insults are synthetic."""
    rows = [(n, generate_text(n, 100 + n)) for n in range(100)]
    rows += [
        (n, f"{generate_text(n, 50)} you stupid idiot {generate_text(n + 1000, 30)}")
        for n in range(100, 140)
    ]
    rows += [(140, rows[0][1]), (141, replace_words(rows[1][1], 90)), rows[2]]
    rows += [
        (142, f"{generate_text(142, 70)} {BENCHMARK_ITEM}"),
        (143, None),
        (144, ""),
        (None, generate_text(145, 40_000)),
    ]
    return [(*row, (None, "web", "web", "books")[n % 4]) for n, row in enumerate(rows)]


def write_inputs(spark, input_dir, rows):
    tables = {
        "documents": add_conflicting_columns(
            create_documents_df(spark, rows, DOCUMENT_WITH_SOURCE_SCHEMA)
        ),
        "labels": create_documents_df(
            spark, [(n, int(n >= 100)) for n in range(130)], LABEL_SCHEMA
        ),
        "benchmark": create_documents_df(
            spark, [(1, BENCHMARK_ITEM)], "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{input_dir}/{name}.parquet")
    return tables["documents"].columns


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    columns = write_inputs(spark, tmp_path, make_corpus())
    result_df = corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out")
    stage_names = [name for name, _ in corpus_pipeline.STAGES]
    stage_dfs = {
        name: spark.read.parquet(f"{tmp_path}/out/{name}") for name in stage_names
    }
    id_counts = {
        name: Counter(row.doc_id for row in df.collect())
        for name, df in stage_dfs.items()
    }

    clean_ids = [*range(100), 143, None]
    assert id_counts["toxicity"] == Counter([*clean_ids, 2, 140, 141, 142, 144])
    assert id_counts["near_duplicates"] == Counter([*clean_ids, 142])
    assert id_counts["decontamination"] == Counter(clean_ids)
    assert (
        set(id_counts["mixing"]) <= set(clean_ids)
        and max(id_counts["mixing"].values()) == 3
    )
    assert all(stage_dfs[name].columns == columns for name in stage_names[:-1])
    assert result_df.columns == [*columns, "shard", "slot"]
    assert to_multiset(result_df.drop("shard", "slot")) == to_multiset(
        stage_dfs["mixing"]
    )
    assert {row[3:-2] for row in result_df.collect()} == {tuple(CONFLICTING_COLUMNS)}


def test_empty_input_produces_empty_output(spark, tmp_path):
    columns = write_inputs(spark, tmp_path, [])
    result_df = corpus_pipeline.run(spark, str(tmp_path))
    assert (
        result_df.columns == [*columns, "shard", "slot"] and result_df.collect() == []
    )
