"""Tests that shards are balanced, slots are contiguous and assignments are stable."""

import zlib
from collections import Counter, defaultdict

from marketvane.llm import jobs
from marketvane.llm.sharding import assign_shards, write_shards
from tests.llm.support import create_documents_df, to_multiset, read_sample_rows


def group_by_shard(rows):
    """Return the row count of each shard, asserting that its slots are contiguous from zero."""
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    return [len(slots_by_shard[shard]) for shard in sorted(slots_by_shard)]


def get_shard_assignments(spark, num_rows, num_shards, **options):
    sharded_df = assign_shards(
        spark.range(num_rows).toDF("doc_id"), num_shards, **options
    )
    return dict(sharded_df.select("doc_id", "shard").collect())


def test_manifest_lists_shard_and_metadata_for_every_document(spark, medium_dir):
    rows = jobs.shard_manifest(spark, medium_dir).collect()
    assert group_by_shard(rows) == [125] * 8
    assert to_multiset((*row[:4], row.grown_shard) for row in rows) == to_multiset(
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()), "rows", None)
        for doc_id, text in read_sample_rows(medium_dir, "documents", "doc_id", "text")
    )


def test_hot_key_overflow_is_balanced_and_independent_of_partitioning(
    spark, many_slices
):
    rows = [(7, "same")] * 200 + [(None, str(n)) for n in range(200)]
    rows += [(n, None) for n in range(203)]
    input_dfs = (create_documents_df(spark, rows, partitions=n) for n in (1, 6))
    result_rows, repartitioned_rows = (
        assign_shards(docs_df, 5).collect() for docs_df in input_dfs
    )
    assert group_by_shard(result_rows) == [121, 121, 121, 120, 120]
    assert to_multiset(result_rows) == to_multiset(repartitioned_rows)
    assert to_multiset(row[:2] for row in result_rows) == to_multiset(rows)


def test_hot_key_spanning_many_shards_triggers_no_extra_spark_jobs(spark):
    def get_shard_sizes_and_job_count(key_expr, job_group):
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", job_group)
        try:
            rows = assign_shards(
                spark.range(9000).selectExpr(f"{key_expr} AS doc_id"), 300
            ).collect()
        finally:
            spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        return group_by_shard(rows), len(
            spark.sparkContext.statusTracker().getJobIdsForGroup(job_group)
        )

    baseline = get_shard_sizes_and_job_count("id", "even keys")
    assert baseline[0] == [30] * 300
    assert (
        get_shard_sizes_and_job_count("IF(id % 3 = 0, 0, id)", "one hot key")
        == baseline
    )


def test_rows_overflow_only_when_preferred_shard_is_full_of_its_own_rows(spark):
    preferred = get_shard_assignments(spark, 4000, 8, slack=9.0)
    assigned = get_shard_assignments(spark, 4000, 8)
    unmoved_counts = Counter(
        shard for doc_id, shard in preferred.items() if assigned[doc_id] == shard
    )
    assert unmoved_counts == {
        shard: min(num_rows, 500)
        for shard, num_rows in Counter(preferred.values()).items()
    }


def test_fewer_rows_than_shards(spark):
    assert group_by_shard(
        assign_shards(create_documents_df(spark, [(1, "a"), (2, "")]), 8).collect()
    ) == [1, 1]


def test_few_rows_move_when_shards_or_rows_are_added(spark):
    before = get_shard_assignments(spark, 8000, 8)
    for after, max_moved_fraction in (
        (get_shard_assignments(spark, 8000, 9), 0.18),
        (get_shard_assignments(spark, 8800, 8), 0.03),
    ):
        assert (
            sum(after[doc_id] != shard for doc_id, shard in before.items())
            < max_moved_fraction * 8000
        )


def test_rows_move_only_to_new_shard_given_spare_capacity(spark):
    before, after = (
        get_shard_assignments(spark, 3000, num_shards, slack=1.0)
        for num_shards in (8, 9)
    )
    assert {after[doc_id] for doc_id in before if after[doc_id] != before[doc_id]} == {
        8
    }


def test_output_is_partitioned_by_shard_and_part(spark, tmp_path):
    write_shards(
        assign_shards(spark.range(50).toDF("doc_id"), 2), f"{tmp_path}/out", 10
    )
    part_df = spark.read.parquet(f"{tmp_path}/out/shard=1/part=2")
    assert [row.slot for row in part_df.collect()] == [20, 21, 22, 23, 24]


def test_manifest_matches_document_shard_assignments(spark, tmp_path):
    docs_df = create_documents_df(spark, [(n % 3, f"text {n}") for n in range(40)])
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    manifest = jobs.shard_manifest(spark, str(tmp_path)).collect()
    checksums = {(row.shard, row.slot): row.text_crc32 for row in manifest}
    sharded_rows = assign_shards(docs_df, jobs.NUM_SHARDS).collect()
    num_matches = sum(
        checksums[row.shard, row.slot] == zlib.crc32(row.text.encode())
        for row in sharded_rows
    )
    assert num_matches == len(manifest) == 40
