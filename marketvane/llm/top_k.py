"""Exact maximum inner product search (MIPS) using dual-tree search over cover trees.

All tasks share the top level of the data tree: a bounded set of centres, each with the covering
radius of its cell. Each cell is hash-partitioned into blocks of bounded size, even if it holds many
identical vectors. Within a block, the query and data cover trees are traversed together.

Each query first searches one block of its nearest cell. The k-th score found there is a lower
bound (`floor`), and the query then probes only the cells whose upper bound is at least that high.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    coalesce,
    col,
    count,
    desc,
    explode,
    flatten,
    floor,
    forall,
    get,
    lit,
    pmod,
    row_number,
    sequence,
    transform,
    when,
    xxhash64,
)

from marketvane.llm.arrays import counts_to_offsets
from marketvane.llm.cover_tree import (
    NO_SCORE,
    CoverTree,
    build_covering_net,
    dual_tree_search,
    lengths,
    score_upper_bounds,
)
from marketvane.llm.expressions import constant_array
from marketvane.operators.relational import repartition_by_keys
from marketvane.runtime import checkpoint_to_shared_dir
from marketvane.sources.tables import create_small_table

MAX_CELLS = 1024
SAMPLE_PER_CELL = 8
# Inner products of vectors up to this squared norm fit in 64 bits.
MAX_SQUARED_NORM = 9e18
MATCHES_SCHEMA = "query_id long, vec_id long, score long"


def quantize(vector: Column, scale: int = 1024) -> Column:
    """Quantize components to `floor(scale * x)`; return null if any is null, non-finite or too large."""
    scaled = transform(vector, lambda x: x.cast("double") * scale)
    in_range = forall(scaled, lambda x: F.abs(x) < 2.0**63)
    return when(in_range, transform(scaled, lambda x: floor(x)))


def top_inner_products(
    queries_df: DataFrame, data_df: DataFrame, k: int = 10, *, block_rows: int = 8192
) -> DataFrame:
    """Return up to `k` top-scoring matches per query: `query_id`, `rank`, `vec_id` and `score`.

    Both inputs have a `vec_id` and an integer `vector`. A query never matches the row with its own
    id, and ties go to the smaller id. Shorter vectors are zero-padded. Rows are deduplicated by id,
    keeping the lexicographically greatest vector. A row is dropped if its id, its vector or any
    component is null, or if its norm is large enough for scores to overflow.
    """
    if k < 1 or block_rows < 1:
        raise ValueError("k and block_rows must be positive")
    queries_df = checkpoint_to_shared_dir(_clean_vectors(queries_df))
    data_df = checkpoint_to_shared_dir(_clean_vectors(data_df))
    query_count = queries_df.count()
    data_count = data_df.count()
    if not query_count or not data_count:
        return _rank_top_k(
            create_small_table(data_df.sparkSession, [], MATCHES_SCHEMA), k
        )

    top_level, blocks_df = _TopLevel.over(data_df, data_count, block_rows)
    num_query_blocks = math.ceil(query_count / block_rows)
    assigned_queries_df = top_level.with_blocks(
        _assign_cells(queries_df, top_level.centres)
    )
    initial_probes_df = assigned_queries_df.withColumn("floor", lit(int(NO_SCORE)))
    initial_matches_df = checkpoint_to_shared_dir(
        _search_blocks(initial_probes_df, blocks_df, k, num_query_blocks)
    )

    lower_bounds_df = initial_matches_df.groupBy(col("query_id").alias("vec_id")).agg(
        when(count("*") == k, F.min("score")).alias("floor")
    )
    remaining_probes_df = (
        assigned_queries_df.withColumnRenamed("block", "home")
        .join(lower_bounds_df, "vec_id", "left")
        .withColumn("floor", coalesce("floor", lit(int(NO_SCORE))))
        .withColumn("block", explode(top_level.promising_blocks("vector", "floor")))
        .filter("block != home")
    )
    return _rank_top_k(
        initial_matches_df.union(
            _search_blocks(remaining_probes_df, blocks_df, k, num_query_blocks)
        ),
        k,
    )


def _clean_vectors(df: DataFrame) -> DataFrame:
    typed_df = df.select(col("vec_id").cast("long"), col("vector").cast("array<long>"))
    squared_norm = aggregate(
        "vector", lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    valid_df = typed_df.filter(
        col("vec_id").isNotNull() & (squared_norm < MAX_SQUARED_NORM)
    )
    return valid_df.groupBy("vec_id").agg(F.max("vector").alias("vector"))


def _rank_top_k(matches_df: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return matches_df.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        f"rank <= {k}"
    )


@dataclass(frozen=True)
class _TopLevel:
    """The centre, covering radius and block count of each top-level cell."""

    centres: np.ndarray
    radii: np.ndarray
    blocks: np.ndarray

    @classmethod
    def over(
        cls, data_df: DataFrame, row_count: int, block_rows: int
    ) -> tuple["_TopLevel", DataFrame]:
        """Return the top level (sampled centres, exact radii) and the rows with their blocks."""
        target_cell_count = min(MAX_CELLS, math.ceil(row_count / block_rows))
        sample = (
            data_df.orderBy(xxhash64("vec_id"))
            .limit(SAMPLE_PER_CELL * target_cell_count)
            .toArrow()
        )
        points = _to_matrix(sample["vector"].combine_chunks()).astype(float)
        centres = points[build_covering_net(points, 0, target_cell_count)[0]]

        assigned_df = checkpoint_to_shared_dir(_assign_cells(data_df, centres))
        radii = np.zeros(len(centres))
        block_counts = np.ones(len(centres), int)
        for cell, cell_size, radius in (
            assigned_df.groupBy("cell").agg(count("*"), F.max("gap")).collect()
        ):
            radii[cell], block_counts[cell] = radius, math.ceil(cell_size / block_rows)
        top_level = cls(centres, radii, block_counts)
        return top_level, top_level.with_blocks(assigned_df)

    def with_blocks(self, assigned_df: DataFrame) -> DataFrame:
        """Assign each row to one of its cell's blocks by hashing its id."""
        first_block = get(
            constant_array(counts_to_offsets(self.blocks).tolist(), "long"), col("cell")
        )
        block_count = get(constant_array(self.blocks.tolist(), "long"), col("cell"))
        block = first_block + pmod(xxhash64("vec_id"), block_count)
        return assigned_df.select("vec_id", "vector", block.alias("block"))

    def promising_blocks(self, vector_col: str, lower_bound_col: str) -> Column:
        """Return the blocks of every cell in which a query could score at least its lower bound."""

        @arrow_udf("array<long>")
        def find_candidate_cells(vectors: pa.Array, lower_bounds: pa.Array) -> pa.Array:
            points, centres = _pad_to_same_width(
                _to_matrix(vectors).astype(float), self.centres
            )
            is_candidate = (
                score_upper_bounds(points, 0.0, centres, self.radii)
                >= lower_bounds.to_numpy()[:, None]
            )
            return pa.ListArray.from_arrays(
                counts_to_offsets(is_candidate.sum(axis=1)), is_candidate.nonzero()[1]
            )

        block_offsets = constant_array(counts_to_offsets(self.blocks).tolist(), "long")
        cells = find_candidate_cells(vector_col, lower_bound_col)
        return flatten(
            transform(
                cells, lambda c: sequence(block_offsets[c], block_offsets[c + 1] - 1)
            )
        )


def _assign_cells(df: DataFrame, centres: np.ndarray) -> DataFrame:
    """Add the index of the nearest centre as `cell` and the distance to it as `gap`."""

    def assign_nearest_centre(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points, padded_centres = _pad_to_same_width(
                _to_matrix(batch["vector"]).astype(float), centres
            )
            cell = (
                lengths(padded_centres) ** 2 - 2 * points @ padded_centres.T
            ).argmin(axis=1)
            batch = batch.append_column("cell", pa.array(cell, pa.int32()))
            yield batch.append_column(
                "gap", pa.array(lengths(points - padded_centres[cell]))
            )

    return df.mapInArrow(
        assign_nearest_centre, "vec_id long, vector array<long>, cell int, gap double"
    )


def _search_blocks(
    probes_df: DataFrame, blocks_df: DataFrame, k: int, num_query_blocks: int
) -> DataFrame:
    """Return the top `k` matches for each query in each block it probes."""

    def search_block(queries: pa.Table, data: pa.Table) -> pa.Table:
        match_columns = [np.empty(0, np.int64)] * 3
        if len(queries) and len(data):
            vectors = _pad_to_same_width(
                *(_to_matrix(t["vector"].combine_chunks()) for t in (queries, data))
            )
            trees = [
                CoverTree(t["vec_id"].to_numpy(), v)
                for t, v in zip((queries, data), vectors)
            ]
            top_matches = dual_tree_search(*trees, k, queries["floor"].to_numpy())
            has_match = top_matches.scores > NO_SCORE
            match_columns = [
                trees[0].ids[has_match.nonzero()[0]],
                top_matches.ids[has_match],
                top_matches.scores[has_match],
            ]
        return pa.table(match_columns, ["query_id", "vec_id", "score"])

    group_keys = ["block", "query_block"]
    query_block = pmod(F.hash("vec_id"), lit(num_query_blocks))
    queries_df = checkpoint_to_shared_dir(
        probes_df.withColumn("query_block", query_block)
    )
    data_df = blocks_df.join(
        checkpoint_to_shared_dir(
            queries_df.select(*group_keys).distinct().toDF(*group_keys)
        ),
        "block",
    )
    groups = [
        repartition_by_keys(df, group_keys).groupBy(*group_keys)
        for df in (queries_df, data_df)
    ]
    return groups[0].cogroup(groups[1]).applyInArrow(search_block, MATCHES_SCHEMA)


def _to_matrix(vectors: pa.Array) -> np.ndarray:
    sizes = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(sizes), sizes.max(initial=1)), np.int64)
    matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = vectors.flatten().to_numpy()
    return matrix


def _pad_to_same_width(*matrices: np.ndarray) -> list[np.ndarray]:
    width = max(matrix.shape[1] for matrix in matrices)
    return [
        np.pad(matrix, ((0, 0), (0, width - matrix.shape[1]))) for matrix in matrices
    ]
