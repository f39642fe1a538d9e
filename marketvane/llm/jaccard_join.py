"""Self-join texts on the Jaccard similarity of their word shingles.

1. Identical texts are deduplicated, and each distinct text gets a MinHash signature.
2. Texts whose signatures match on an LSH band share a bucket. Large buckets are split into
   blocks, and each pair of blocks forms a size-bounded tile that any task can process.
3. Within a tile, Bayesian pruning drops the pairs that cannot reach the threshold. Each pair is
   processed only in its first matching band, so it is never counted twice.
4. Only texts with a remaining candidate pair are fetched, and those pairs are verified exactly.

Pairs are never materialized as rows. Each tile emits a link count per text and a spanning forest,
from which the clusters are derived. In a large group of near-duplicates, the core members are
already known to be linked (see `crowds`) and are never compared with each other. Comparisons
involving the group's other members still run, and are distributed across all tasks.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    md5,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
)

from marketvane.llm.arrays import (
    to_binary_array,
    counts_to_offsets,
    to_byte_buffer,
    concat_ranges,
    mix64,
    is_run_start,
    rebatch_by_key,
)
from marketvane.llm.components import connected_components
from marketvane.llm.crowds import crowd_cores, crowd_stars
from marketvane.llm.expressions import (
    pack_input_columns,
    unpack_input_columns,
    text_or_empty,
)
from marketvane.llm.minhash import SimilarityConfig, prune_candidate_pairs
from marketvane.llm.sparse_joins import sparse_join
from marketvane.operators.relational import repartition_by_keys
from marketvane.runtime import checkpoint_to_shared_dir
from marketvane.sources.tables import create_small_table, spread

CROWD_TEXTS = 256
BLOCK_TEXTS = 1024
BLOCK_BYTES = 2**24
PAIRS_AT_ONCE = 2**17
BUCKET_KEYS = ["band", "bucket"]
LINKS_SCHEMA = "node long, root long, links long"


def cluster_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Add each row's cluster id (`class_id`) and the number of other rows similar to it (`n_links`).

    A cluster is a connected component of similar rows, identified by its smallest `doc_id`. Texts
    are lowercased and split on whitespace. A text shorter than one shingle counts as a single
    shingle, so null, empty and blank texts are all linked. Duplicate rows are preserved and linked
    to each other. Rows with a null id are included; a cluster of only such rows has a null id.
    """
    clusters = _cluster_texts(docs, similarity, crowd_cores)
    rows = sparse_join(
        pack_input_columns(docs, **_identity_columns()), clusters, ["digest"], "left"
    )
    cluster_columns = {
        "class_id": coalesce("class_id", "id"),
        "n_links": coalesce("n_links", lit(0)),
    }
    return unpack_input_columns(rows.withColumns(cluster_columns), *cluster_columns)


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one row, with the smallest `doc_id`, per `cluster_near_duplicates` cluster.

    Link counts are not needed, so the near-duplicates of a text are not compared with each other.
    """
    clusters = checkpoint_to_shared_dir(
        _cluster_texts(docs, similarity, crowd_stars).drop("n_links")
    )
    rows = pack_input_columns(docs, **_identity_columns())
    representatives = clusters.filter("leads").select(
        "digest", col("class_id").alias("first_id")
    )
    singletons = sparse_join(rows, clusters.select("digest"), ["digest"], "anti")
    return unpack_input_columns(
        singletons.unionByName(
            _select_representative_rows(rows, representatives, "digest")
        )
    )


def _identity_columns() -> dict[str, Column]:
    return {"id": col("doc_id"), "digest": unhex(md5(text_or_empty()))}


def _select_representative_rows(
    rows: DataFrame, texts: DataFrame, key: str
) -> DataFrame:
    """Select one row per `key` in `texts`, using a null-safe match on `digest` and `first_id`."""
    join_key = struct("digest", col("first_id").alias("id"))
    lookup = texts.withColumn("original", join_key).drop("digest", "first_id")
    matched = sparse_join(
        rows.withColumn("original", struct("digest", "id")), lookup, ["original"]
    )
    return matched.drop("original").dropDuplicates([key])


def _cluster_texts(
    docs: DataFrame,
    similarity: SimilarityConfig,
    find_cores: Callable[[DataFrame, SimilarityConfig], DataFrame],
) -> DataFrame:
    """Return `digest`, `class_id`, `n_links` and `leads` for each text with an exact or near duplicate.

    `leads` marks the representative text of each cluster.
    """

    @arrow_udf("binary")
    def compute_signatures(texts: pa.Array) -> pa.Array:
        return to_binary_array(similarity.signatures(texts))

    rows = docs.select(
        *(c.alias(n) for n, c in _identity_columns().items()),
        text_or_empty().alias("text"),
    )
    texts = checkpoint_to_shared_dir(
        spread(rows)
        .withColumns(
            {"size": octet_length("text"), "hashes": compute_signatures("text")}
        )
        .groupBy("digest", "size", "hashes")
        .agg(count("*").alias("copies"), F.min("id").alias("first_id"))
        .withColumn("node", monotonically_increasing_id())
    )

    def with_texts(nodes: DataFrame) -> DataFrame:
        required_texts = texts.drop("size", "hashes").join(nodes, "node", "semi")
        fetched = _select_representative_rows(rows, required_texts, "node")
        return nodes.join(fetched.select("node", "copies", "text"), "node")

    members = checkpoint_to_shared_dir(_bucket_members(texts, similarity))
    nodes = checkpoint_to_shared_dir(
        members.groupBy("node").agg(F.min("crowd").alias("crowd"))
    )
    cores = create_small_table(docs.sparkSession, [], LINKS_SCHEMA)
    if not (large_bucket_nodes := nodes.filter("crowd IS NOT NULL")).isEmpty():
        cores = find_cores(with_texts(large_bucket_nodes), similarity)
    signed = (
        nodes.join(cores, "node", "left")
        .join(texts, "node")
        .select("node", "root", "hashes")
    )
    candidates = checkpoint_to_shared_dir(
        _prune(_build_tiles(members, checkpoint_to_shared_dir(signed)), similarity)
    )
    links = checkpoint_to_shared_dir(
        _verify_candidates(with_texts(candidates), similarity)
    ).union(cores)

    components = connected_components(links.selectExpr("node AS a", "root AS b"))
    linked_texts = checkpoint_to_shared_dir(
        texts.drop("size", "hashes")
        .join(links.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
        .withColumn("n_links", coalesce("links", lit(0)) + col("copies") - 1)
        .filter("n_links > 0")
        .join(components, "node", "left")
        .withColumn("component", coalesce("component", "node"))
    )
    sort_key = struct(isnull("first_id"), "first_id", "digest")
    representatives = checkpoint_to_shared_dir(
        linked_texts.groupBy("component").agg(F.min(sort_key).alias("leader"))
    )
    return linked_texts.join(representatives, "component").selectExpr(
        "digest",
        "leader.first_id AS class_id",
        "n_links",
        "digest = leader.digest AS leads",
    )


def _bucket_members(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return the members of each LSH bucket that has more than one node.

    For buckets larger than `CROWD_TEXTS`, `crowd` holds the bucket's smallest node id.
    """
    num_bands, band_width = similarity.banding
    band_hashes = substring("hashes", col("band") * 2 * band_width + 1, 2 * band_width)
    banded = texts.withColumn("band", explode(sequence(lit(0), lit(num_bands - 1))))
    members = banded.select(
        "node", "band", xxhash64(band_hashes).alias("bucket"), "size"
    )
    shared_buckets = (
        members.groupBy(*BUCKET_KEYS)
        .agg(count("*").alias("texts"), F.min("node").alias("least"))
        .filter("texts > 1")
        .select(
            *BUCKET_KEYS, when(col("texts") > CROWD_TEXTS, col("least")).alias("crowd")
        )
    )
    return sparse_join(members, shared_buckets, BUCKET_KEYS)


def _build_tiles(members: DataFrame, signed: DataFrame) -> DataFrame:
    """Assign signatures to tiles. `side` is 1 or 2 in a two-block tile and 0 in a single-block tile.

    A bucket's largest core gets its own (`tight`) blocks, which are numbered after the other
    members' (`loose`) blocks and paired only with those. Signatures are joined last because they
    dominate the row size.
    """
    load = greatest(count("*") / BLOCK_TEXTS, F.sum("size") / BLOCK_BYTES).alias("load")
    largest_core = F.max(when(isnotnull("root"), struct("load", "root")))
    core_load = coalesce(largest_core["load"], lit(0.0))
    layout = (
        members.join(signed, "node")
        .groupBy(*BUCKET_KEYS, "root")
        .agg(load)
        .groupBy(*BUCKET_KEYS)
        .agg(
            largest_core["root"].alias("largest"),
            ceil(core_load).alias("tight"),
            ceil(F.sum("load") - core_load).alias("loose"),
        )
        .filter("loose > 0")
    )
    own_block, other_block, non_core_blocks, core_blocks = map(
        col, ("own", "other", "loose", "tight")
    )
    in_core = col("root") == col("largest")
    salt = xxhash64("node")
    block = when(in_core, non_core_blocks + pmod(salt, core_blocks)).otherwise(
        pmod(salt, non_core_blocks)
    )
    num_paired_blocks = when(in_core, non_core_blocks).otherwise(
        non_core_blocks + core_blocks
    )
    return (
        sparse_join(members, layout, BUCKET_KEYS)
        .join(signed, "node")
        .withColumn("own", block)
        .withColumn("other", explode(sequence(lit(0), num_paired_blocks - 1)))
        .select(
            xxhash64(
                *BUCKET_KEYS,
                least(own_block, other_block),
                greatest(own_block, other_block),
            ).alias("tile"),
            when(own_block == other_block, 0)
            .when(own_block < other_block, 1)
            .otherwise(2)
            .alias("side"),
            *("band", coalesce("root", "node").alias("core"), "node", "hashes"),
        )
    )


def _prune(tiles: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Prune each tile's pairs and return the remaining nodes with a `partners` bitmap indexed by `place`."""
    (num_bands, band_width), min_agreements = (
        similarity.banding,
        similarity.least_agreements(),
    )

    def prune(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _iter_tile_batches(batches):
            signatures = (
                to_byte_buffer(rows["hashes"])[0].view(np.uint16).reshape(len(rows), -1)
            )
            band_keys = np.zeros((num_bands, len(rows)), np.uint64)
            for values in signatures.reshape(len(rows), num_bands, band_width).T:
                band_keys = mix64(band_keys + values)
            tile, side, band, core = (column.to_numpy() for column in rows.columns[:4])
            remaining_pairs = [
                prune_candidate_pairs(
                    signatures,
                    *_filter_first_band_pairs(band_keys, band, core, *pairs),
                    min_agreements,
                )
                for pairs in _iter_candidate_pairs(tile, side)
            ]
            yield _build_candidate_batch(
                rows, *map(np.concatenate, zip(*remaining_pairs))
            )

    sorted_tiles = repartition_by_keys(tiles, ["tile"]).sortWithinPartitions(
        "tile", "side", "node"
    )
    return sorted_tiles.mapInArrow(
        prune, "tile long, node long, place long, partners binary"
    )


def _iter_tile_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield batches of complete tiles, grouping small tiles together."""
    for rows in rebatch_by_key(batches, "tile"):
        tile_starts = np.flatnonzero(is_run_start(rows["tile"].to_numpy()))
        cumulative_pairs = counts_to_offsets(
            np.diff(tile_starts, append=len(rows)) ** 2
        )[:-1]
        batch_starts = tile_starts[
            is_run_start(cumulative_pairs // PAIRS_AT_ONCE)
        ].tolist()
        yield from (
            rows[start:stop]
            for start, stop in zip(batch_starts, [*batch_starts[1:], len(rows)])
        )


def _iter_candidate_pairs(
    tile: np.ndarray, side: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of (left, right) row indices for the candidate pairs in sorted tiles."""
    row_idx = np.arange(len(tile))
    tile_key = 3 * np.cumsum(is_run_start(tile))
    first_partner = np.where(
        side == 0,
        row_idx + 1,
        np.searchsorted(tile_key + side, tile_key + side, "right"),
    )
    counts = np.searchsorted(tile_key, tile_key, "right") - first_partner
    batch_starts = np.flatnonzero(
        is_run_start(counts_to_offsets(counts)[:-1] // PAIRS_AT_ONCE)
    )
    for rows in np.split(row_idx, batch_starts[1:]):
        yield np.repeat(rows, counts[rows]), concat_ranges(
            first_partner[rows], counts[rows]
        )


def _filter_first_band_pairs(
    band_keys: np.ndarray,
    band: np.ndarray,
    core: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Drop pairs that belong to the same core or already matched in an earlier band."""
    different_core = core[left] != core[right]
    left = left[different_core]
    right = right[different_core]
    for earlier_band, key in enumerate(band_keys[: band.max()]):
        is_new = (key[left] != key[right]) | (band[left] <= earlier_band)
        left, right = left[is_new], right[is_new]
    return left, right


def _build_candidate_batch(
    rows: pa.RecordBatch, left: np.ndarray, right: np.ndarray
) -> pa.RecordBatch:
    is_paired = np.zeros(len(rows), bool)
    is_paired[left] = is_paired[right] = True
    members = rows.select(["tile", "node"]).filter(is_paired)
    member_idx = np.cumsum(is_paired) - 1
    tile_sizes = np.diff(
        np.flatnonzero(is_run_start(members["tile"].to_numpy())), append=len(members)
    )
    positions = concat_ranges(0, tile_sizes)
    offsets = counts_to_offsets(np.repeat((tile_sizes + 7) // 8, tile_sizes))
    bits = np.zeros(8 * offsets[-1], bool)
    bits[8 * offsets[member_idx[left]] + positions[member_idx[right]]] = True
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int32)),
        pa.py_buffer(np.packbits(bits)),
    ]
    partners = pa.Array.from_buffers(pa.binary(), len(members), buffers)
    return members.append_column("place", pa.array(positions)).append_column(
        "partners", partners
    )


def _verify_candidates(
    candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Verify candidate pairs exactly and return one row per tile and linked `node`.

    `links` is the node's link count, including exact duplicates of its neighbours. `root` is the
    smallest node in its connected component within the tile.
    """

    def verify_tile(rows: pa.RecordBatch) -> np.ndarray:
        bitmaps = to_byte_buffer(rows["partners"])[0].reshape(len(rows), -1)
        left, right = np.unpackbits(bitmaps, axis=1).nonzero()
        is_similar = similarity.reached(rows["text"], left, right)
        left, right = left[is_similar], right[is_similar]
        src = np.concatenate([left, right])
        dst = np.concatenate([right, left])
        links = np.bincount(src, rows["copies"].to_numpy()[dst], len(rows)).astype(
            np.int64
        )
        node = rows["node"].to_numpy()
        root = node.copy()
        while (root[left] != root[right]).any():
            np.minimum.at(root, src, root[dst])
        return np.stack([node, root, links])[:, links > 0]

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in rebatch_by_key(batches, "tile"):
            tile_starts = np.flatnonzero(is_run_start(rows["tile"].to_numpy())).tolist()
            tiles = (
                rows[start:stop]
                for start, stop in zip(tile_starts, [*tile_starts[1:], len(rows)])
            )
            results = np.hstack([verify_tile(tile) for tile in tiles])
            yield pa.record_batch(list(results), ["node", "root", "links"])

    sorted_candidates = repartition_by_keys(candidates, ["tile"]).sortWithinPartitions(
        "tile", "place"
    )
    return sorted_candidates.mapInArrow(verify, LINKS_SCHEMA)
