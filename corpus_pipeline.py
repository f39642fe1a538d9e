"""Corpus preparation pipeline, from raw documents to shuffled training shards.

Each stage takes the session, the previous stage's output and the data directory, which contains
the labels and the benchmark. Every stage except the last preserves the input columns.

Edge cases are documented on the operators. In short: null text is treated as empty, texts with no
words are deduplicated to one row, as are duplicate rows, extra columns pass through unchanged
unless they are named `shard` or `slot`, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from marketvane.llm import jobs
from marketvane.llm.decontamination import drop_leaks
from marketvane.llm.jaccard_join import drop_near_duplicates
from marketvane.llm.mixing import mix_sources
from marketvane.llm.sharding import assign_shards
from marketvane.sources.output import JobOutput


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a predicted toxicity probability above 0.5."""
    return jobs.toxicity_model(spark, docs, sf_dir).keep_clean(docs)


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of exact and near duplicates."""
    return drop_near_duplicates(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that quote or paraphrase a benchmark item."""
    return drop_leaks(docs, jobs.read(spark, sf_dir, "benchmark"))


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero to three times to match the target source weights."""
    return mix_sources(docs, jobs.rotating_weights)


def sharded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row a `shard` and a position (`slot`) within that shard."""
    return assign_shards(docs, jobs.NUM_SHARDS)


STAGES = [
    ("toxicity", without_toxic),
    ("near_duplicates", without_near_duplicates),
    ("decontamination", without_benchmark),
    ("mixing", mixed),
    ("sharding", sharded),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, writing each result as a Parquet table."""
    output = JobOutput(spark, output_dir)
    docs = jobs.read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = output.table(name, stage(spark, docs, sf_dir))
    return docs
