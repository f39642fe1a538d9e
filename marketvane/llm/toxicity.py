"""Toxicity scoring with gradient-boosted trees on dense features and isotonic calibration.

In addition to the built-in word lists, a lexicon is learned from the labelled texts to support
any language. Training features use an out-of-fold lexicon; otherwise a text's own label would leak
into its features. One fold is held out from the trees to calibrate their scores. Scoring is a
single pass over the corpus without a shuffle.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    arrow_udf,
    broadcast,
    col,
    lit,
    pmod,
    struct,
    xxhash64,
)

from marketvane.llm.arrays import to_list_array, iter_text_slices
from marketvane.llm.expressions import (
    pack_input_columns,
    unpack_input_columns,
    text_or_empty,
)
from marketvane.llm.toxicity_features import (
    SCORE_TIERS,
    Lexicon,
    build_feature_matrix,
    tokenize_normalized,
    extract_terms,
)
from marketvane.runtime import cached, checkpoint_to_shared_dir
from marketvane.sources.tables import create_small_table, spread

NUM_FOLDS = 5
CALIBRATION_FOLD = 0
MAX_LEXICON_TERMS = 20_000
# Each occurrence of a term is a vote for its text's label, capped per text. Occurrences in longer
# than typical texts are down-weighted, since those contain many rare words by chance. Votes are
# fixed-point integers (millionths), so their sums do not depend on the order of addition.
VOTE, MAX_VOTES, TYPICAL_WORDS = 10**6, 3, 300
# Additive smoothing: a term's strength is computed as if it had this many extra neutral votes.
SMOOTHING_COUNT = 4
EXAMPLES_PER_TASK = 10_000
# Weight of the raw score in the final score. It breaks ties between equal calibrated scores.
TIE_BREAK_WEIGHT = 1e-3
TERM_SLICE_BYTES = 2**22


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted toxicity model. If `trees` is None, every text is scored as `base_rate`."""

    base_rate: float
    lexicon: Lexicon | None = None
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None

    def score(self, docs: DataFrame) -> DataFrame:
        """Add `score`, the probability that a row's `text` is toxic. Null is treated as empty.

        The score depends only on the text, so identical texts and duplicate rows get the same score.
        """
        if self.trees is None:
            return unpack_input_columns(
                pack_input_columns(docs, score=lit(self.base_rate)), "score"
            )
        features_df = pack_input_columns(
            spread(docs), features=_feature_vector([self.lexicon], lit(0))
        )
        calibrated_df = self.calibration.transform(
            _with_raw_scores(features_df, self.trees)
        )
        score = col("calibrated") + TIE_BREAK_WEIGHT * (col("raw") - col("calibrated"))
        return unpack_input_columns(calibrated_df.withColumn("score", score), "score")

    def keep_clean(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return the rows that score below `threshold`, preserving the input schema."""
        scored_df = self.score(docs.select(struct("*").alias("document"), "text"))
        return scored_df.filter(col("score") < threshold).select("document.*")


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = 30_000,
    trees: int = 30,
    depth: int = 3,
) -> ToxicityModel:
    """Fit a model on the documents whose `doc_id` has a `toxic` label of 0 or 1 in `labels`.

    At most `max_examples` labelled ids are sampled by hash. Identical texts are deduplicated, and
    a text or id with conflicting labels counts as toxic. Other labels and null ids are ignored.
    Unless both classes are present, the model predicts the base rate, or 0 if there are no examples.
    """
    examples = checkpoint_to_shared_dir(
        _build_training_examples(docs, labels, max_examples)
    )
    class_counts = (
        examples.groupBy("toxic", col("fold") == CALIBRATION_FOLD).count().collect()
    )
    total = sum(count for *_, count in class_counts)
    base_rate = sum(toxic * count for toxic, _, count in class_counts) / max(total, 1)
    if base_rate in (0, 1):
        return ToxicityModel(base_rate)

    *fold_lexicons, lexicon = _fit_fold_lexicons(examples, base_rate)
    features_df = spread(examples).withColumn(
        "features", _feature_vector(fold_lexicons, col("fold"))
    )
    # MLlib samples split candidates by row position, so partitioning must not depend on the input's.
    num_examples = min(total, max_examples)
    sorted_df = (
        checkpoint_to_shared_dir(features_df.drop("text"))
        .orderBy("key")
        .limit(num_examples)
    )
    with cached(
        sorted_df.repartition(math.ceil(num_examples / EXAMPLES_PER_TASK))
    ) as df:
        is_holdout = col("fold") == CALIBRATION_FOLD
        can_hold_out = (
            len({toxic for toxic, in_holdout, _ in class_counts if not in_holdout}) == 2
        )
        classifier = GBTClassifier(
            labelCol="toxic",
            maxIter=trees,
            maxDepth=depth,
            maxBins=128,
            stepSize=0.2,
            minInstancesPerNode=3,
            subsamplingRate=0.7,
            featureSubsetStrategy="0.5",
            seed=0,
        )
        gbt_model = classifier.fit(df.filter(~is_holdout) if can_hold_out else df)
        return ToxicityModel(
            base_rate,
            lexicon,
            gbt_model,
            _fit_calibrator(df.filter(is_holdout), gbt_model),
        )


def _build_training_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    sampled_labels = (
        labels.select("doc_id", col("toxic").cast("int"))
        .filter("toxic IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .join(docs.select("doc_id").distinct(), "doc_id")
        .orderBy(xxhash64("doc_id"))
        .limit(max_examples)
    )
    return (
        docs.select("doc_id", text_or_empty().alias("text"))
        .join(broadcast(checkpoint_to_shared_dir(sampled_labels)), "doc_id")
        .groupBy("text")
        .agg(F.max("toxic").alias("toxic"))
        .withColumn("key", xxhash64("text"))
        .withColumn("fold", pmod("key", lit(NUM_FOLDS)))
    )


def _fit_fold_lexicons(examples: DataFrame, base_rate: float) -> list[Lexicon]:
    """Return one out-of-fold lexicon per fold, followed by a lexicon fitted on all folds."""

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_text_slices(batch["text"], TERM_SLICE_BYTES):
                rows = batch[row_slice]
                words = tokenize_normalized(rows["text"])
                word_rows = np.repeat(np.arange(len(rows)), words.counts)
                vote_col_idx = 2 * rows["fold"].to_numpy() + rows["toxic"].to_numpy()
                for terms in extract_terms(words):
                    encoded = pa.array(terms).dictionary_encode()
                    pairs = encoded.indices.to_numpy() * np.int64(len(rows)) + word_rows
                    pairs, term_counts = np.unique(pairs, return_counts=True)
                    term_idx, row_idx = np.divmod(pairs, len(rows))
                    weights = (
                        VOTE
                        * TYPICAL_WORDS
                        // np.maximum(words.counts[row_idx], TYPICAL_WORDS)
                    )
                    votes = np.minimum(term_counts * weights, MAX_VOTES * VOTE)
                    vote_totals = np.zeros(
                        (2 * NUM_FOLDS, len(encoded.dictionary)), np.int64
                    )
                    np.add.at(vote_totals, (vote_col_idx[row_idx], term_idx), votes)
                    yield pa.record_batch(
                        [encoded.dictionary, *vote_totals], ["term", *vote_cols]
                    )

    def term_strength(excluded_fold: int) -> Column:
        clean, toxic = (
            sum(
                F.sum(f"{label}_{fold}")
                for fold in range(NUM_FOLDS)
                if fold != excluded_fold
            )
            for label in ("clean", "toxic")
        )
        return (toxic - clean * base_rate / (1 - base_rate)) / (
            toxic + clean + SMOOTHING_COUNT * VOTE
        )

    vote_cols = [
        f"{label}_{fold}" for fold in range(NUM_FOLDS) for label in ("clean", "toxic")
    ]
    top_terms = (
        spread(examples)
        .mapInArrow(
            count_terms, ", ".join(f"{name} long" for name in ["term", *vote_cols])
        )
        .groupBy("term")
        .agg(array(*map(term_strength, range(NUM_FOLDS + 1))).alias("strengths"))
        .filter(array_max("strengths") >= SCORE_TIERS[0])
        .orderBy(array_max("strengths").desc(), "term")
        .take(MAX_LEXICON_TERMS)
    )
    terms = np.array([row["term"] for row in top_terms], np.int64)
    strengths = np.array([row["strengths"] for row in top_terms]).reshape(
        -1, NUM_FOLDS + 1
    )
    return [
        Lexicon(terms[scores >= SCORE_TIERS[0]], scores[scores >= SCORE_TIERS[0]])
        for scores in strengths.T
    ]


def _feature_vector(lexicons: list[Lexicon], lexicon_index: Column) -> Column:
    """Return the feature vector of each text, computed with the lexicon at `lexicon_index`."""

    @arrow_udf("array<double>")
    def featurize(texts: pa.Array, lexicon_indices: pa.Array) -> pa.Array:
        indices = lexicon_indices.to_numpy()
        matrices = [
            build_feature_matrix(texts.filter(indices == i), lexicons[i])
            for i in np.unique(indices)
        ]
        return to_list_array(
            np.vstack(matrices)[np.argsort(np.argsort(indices, kind="stable"))]
        )

    return array_to_vector(featurize(text_or_empty(), lexicon_index))


def _with_raw_scores(df: DataFrame, trees: GBTClassificationModel) -> DataFrame:
    return trees.transform(df).withColumn("raw", vector_to_array(col("probability"))[1])


def _fit_calibrator(
    holdout_df: DataFrame, trees: GBTClassificationModel
) -> IsotonicRegressionModel:
    """Fit a mapping from raw scores to observed rates. Fixed endpoints stabilize it on tiny samples."""
    endpoints_df = create_small_table(
        holdout_df.sparkSession, [(0.0, 0), (1.0, 1)], "raw double, toxic int"
    )
    calibration_df = (
        _with_raw_scores(holdout_df, trees).select("raw", "toxic").union(endpoints_df)
    )
    regression = IsotonicRegression(
        featuresCol="raw", labelCol="toxic", predictionCol="calibrated"
    )
    return regression.fit(calibration_df)
