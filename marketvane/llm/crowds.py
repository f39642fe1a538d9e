"""Link texts in a candidate group of near duplicates (a `crowd`) without pairwise comparison.

Jaccard distance satisfies the triangle inequality, so all texts within half the maximum distance
of a given shingle set are near duplicates of each other. Using the group's consensus shingles as
that set puts most of a dense group into such a core, at the cost of one comparison per text. A
poor consensus only makes the core smaller.

When only connected components are needed, not link counts, the radius doubles: all texts linked
to the same group member are in its component, regardless of their distance from each other.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, max_by, struct

from marketvane.llm.minhash import SimilarityConfig, iter_shingle_sets
from marketvane.llm.sparse_joins import sparse_join
from marketvane.runtime import checkpoint_to_shared_dir

CONSENSUS_SAMPLE_SIZE = 9


def crowd_cores(members: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each core `node`, its core's smallest node (`root`) and its in-core `links` count.

    `members` has one row per `node`, with its `text`, its number of `copies` and its `crowd`.
    """
    members = checkpoint_to_shared_dir(members)
    scored = _with_consensus_similarity(
        members, _compute_consensus_shingles(members, similarity), similarity
    )
    return _assign_roots(
        scored.filter(col("overlap") >= (1 + similarity.threshold) / 2)
    )


def crowd_stars(members: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Like `crowd_cores`, but select all texts linked to their group's hub.

    The hub is the text most similar to the consensus. Texts are connected through it, so here
    `links` counts rows in the same component, whether or not they are directly linked.
    """
    members = checkpoint_to_shared_dir(members)
    scored = _with_consensus_similarity(
        members, _compute_consensus_shingles(members, similarity), similarity
    )
    hub_node = max_by("node", struct("overlap", "node")).alias("node")
    hubs = sparse_join(
        members, scored.groupBy("crowd").agg(hub_node).select("node"), ["node"]
    )
    hub_scored = _with_consensus_similarity(
        members, _compute_consensus_shingles(hubs, similarity), similarity
    )
    return _assign_roots(hub_scored.filter(col("overlap") >= similarity.threshold))


def _compute_consensus_shingles(
    members: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the consensus shingles (`agreed`) for each `crowd`.

    These are the shingles present in a majority of its first `CONSENSUS_SAMPLE_SIZE` texts.
    """

    def majority_vote(sample: pa.Table) -> pa.Table:
        shingle_sets = iter_shingle_sets(
            sample["text"].combine_chunks(), similarity.shingle_words
        )
        hashes, counts = np.unique(
            np.concatenate(list(shingle_sets)), return_counts=True
        )
        consensus = hashes[2 * counts > len(sample)].tobytes()
        return pa.table({"crowd": sample["crowd"][:1], "agreed": [consensus]})

    row_number = F.row_number().over(Window.partitionBy("crowd").orderBy("node"))
    sample_df = members.withColumn("turn", row_number).filter(
        col("turn") <= CONSENSUS_SAMPLE_SIZE
    )
    return checkpoint_to_shared_dir(
        sample_df.groupBy("crowd").applyInArrow(
            majority_vote, "crowd long, agreed binary"
        )
    )


def _with_consensus_similarity(
    members: DataFrame, consensus_df: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Add `overlap`, each text's exact Jaccard similarity to its group's consensus shingles."""

    @arrow_udf("double")
    def jaccard_similarity(texts: pa.Array, consensus_sets: pa.Array) -> pa.Array:
        scores = []
        for shingles, encoded in zip(
            iter_shingle_sets(texts, similarity.shingle_words), consensus_sets
        ):
            consensus = np.frombuffer(encoded.as_py(), np.uint64)
            intersection_size = len(
                np.intersect1d(shingles, consensus, assume_unique=True)
            )
            scores.append(
                intersection_size / (len(shingles) + len(consensus) - intersection_size)
            )
        return pa.array(scores, pa.float64())

    return members.join(consensus_df, "crowd").withColumn(
        "overlap", jaccard_similarity("text", "agreed")
    )


def _assign_roots(core_members: DataFrame) -> DataFrame:
    core = checkpoint_to_shared_dir(core_members.select("crowd", "node", "copies"))
    totals = core.groupBy("crowd").agg(
        F.min("node").alias("root"), F.sum("copies").alias("total")
    )
    with_totals = core.join(checkpoint_to_shared_dir(totals), "crowd")
    return checkpoint_to_shared_dir(
        with_totals.selectExpr("node", "root", "total - copies AS links")
    )
