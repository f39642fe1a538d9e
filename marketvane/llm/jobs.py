"""Jobs that run the corpus operators on a data directory with production settings.

The directory contains the tables `documents` (doc_id, text, source), `labels` (doc_id, toxic),
`benchmark` (item_id, text), `pages` (page_id, url) and `embeddings` (vec_id, embedding).
"""

import os
from collections.abc import Sequence
from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    coalesce,
    col,
    concat_ws,
    crc32,
    expr,
    inline,
    lit,
    octet_length,
    sha2,
    size,
    transform,
)

from marketvane.llm.decontamination import find_leaks
from marketvane.llm.expressions import constant_array, text_or_empty
from marketvane.llm.jaccard_join import cluster_near_duplicates
from marketvane.llm.mixing import Source, build_mixing_plan
from marketvane.llm.repeated_text import remove_repeats
from marketvane.llm.secret_scan import GENERIC_RULES, find_secrets
from marketvane.llm.sharding import assign_shards
from marketvane.llm.token_counts import length_histogram, with_truncation_stats
from marketvane.llm.top_k import quantize, top_inner_products
from marketvane.llm.toxicity import ToxicityModel, fit_toxicity_model
from marketvane.llm.url_filter import apply_url_rules
from marketvane.sources.tables import table_path

NUM_SHARDS = 8
DEFAULT_VOCABULARY_FILE = "byte_bpe_50k.tiktoken"
URL_RULES = (
    {"host": "net", "path": "/", "verdict": "block"},
    {"host": "example.net", "path": "/en/", "verdict": "allow"},
    {"host": "example.com", "path": "/de/", "verdict": "block"},
    {"host": "org", "path": "/fr/", "verdict": "allow"},
)


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read all columns of the named Parquet table in `folder`."""
    return spark.read.parquet(table_path(folder, name))


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated spans of 100+ bytes and return per-document counts and a digest of the rest."""
    removed_bytes = expr(
        "aggregate(removed, 0L, (total, run) -> total + run.end - run.start)"
    )
    return remove_repeats(
        read(spark, data_dir, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        (octet_length("kept") + removed_bytes).alias("n_bytes"),
        removed_bytes.alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 neighbours by inner product for each embedding whose id is a multiple of 100."""
    embeddings = read(spark, data_dir, "embeddings")
    vectors = embeddings.select("vec_id", quantize(col("embedding")).alias("vector"))
    return top_inner_products(vectors.filter("vec_id % 100 = 0"), vectors, k=10)


def token_lengths(
    spark: SparkSession, data_dir: str, vocabulary: str | None = None
) -> DataFrame:
    """Return a histogram of document token counts, with totals, quantiles and truncation statistics.

    The default vocabulary is read from the directory in the `TOKENIZER_DIR` environment variable.
    """
    vocabulary = vocabulary or os.path.join(
        os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY_FILE
    )
    return with_truncation_stats(
        length_histogram(read(spark, data_dir, "documents"), vocabulary)
    )


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot across eight shards whose row counts differ by at most one.

    The `law` column names this balance guarantee. Full shards overflow into other shards, so an
    assignment depends on the other rows. As a result `grown_shard`, the assignment among nine
    shards based on the id alone, is null.
    """
    text_bytes = text_or_empty().cast("binary")
    return assign_shards(read(spark, data_dir, "documents"), NUM_SHARDS).select(
        "doc_id",
        (octet_length(text_bytes).cast("long") + 1).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability. `held_out` labels are excluded from training."""
    docs = read(spark, data_dir, "documents")
    scored = toxicity_model(spark, docs, data_dir).score(docs.select("doc_id", "text"))
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return scored.select("doc_id", _is_held_out().alias("held_out"), "score", predicted)


def toxicity_model(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> ToxicityModel:
    """Train a model on `docs` and the labels in `data_dir`, holding out 20% for testing."""
    return fit_toxicity_model(
        docs, read(spark, data_dir, "labels").filter(~_is_held_out())
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, with counts and a digest for the generic secret kinds."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        formatted = transform(
            secrets, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    generic_kinds = [rule.kind for rule in GENERIC_RULES]
    return find_secrets(
        read(spark, data_dir, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in generic_kinds
        ),
        sha2(format_spans(filter_by_kind(*generic_kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's `copies` and sampled word count (`taken`) in a corpus-sized mixture."""
    plan = build_mixing_plan(read(spark, data_dir, "documents"), rotating_weights)
    sampled_words = (col("size") * col("copies")).alias("taken")
    return plan.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        "source",
        "rate",
        "copies",
    )


def rotating_weights(sources: Sequence[Source]) -> dict[Source, float]:
    """Assign the weights 1, 2 and 3 to the sources in round-robin order."""
    return dict(zip(sources, cycle((1, 2, 3))))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark each page as allowed or blocked by `URL_RULES`. Pages that match no rule are allowed."""
    rules_array = constant_array(
        URL_RULES, "struct<host: string, path: string, verdict: string>"
    )
    rules = spark.range(0, 1, 1, 1).select(inline(rules_array))
    return apply_url_rules(
        read(spark, data_dir, "pages").select("page_id", "url"), rules
    ).drop("url")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's `contaminated` flag, leaked item ids and highest `common_share`."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    return find_leaks(docs, read(spark, data_dir, "benchmark")).select(
        "doc_id",
        (size("leaks") > 0).alias("contaminated"),
        col("leaks.item_id").alias("item_ids"),
        coalesce(array_max("leaks.common_share"), lit(0.0)).alias("common_share"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster id and link count at Jaccard threshold 0.8 on 5-word shingles."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    return cluster_near_duplicates(docs).drop("text")


def _is_held_out() -> Column:
    fold = crc32(col("doc_id").cast("string").cast("binary")) % 5
    return fold.eqNullSafe(0)
