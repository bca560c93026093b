"""Toxicity scoring using gradient-boosted trees over dense features, with isotonic calibration.

The lexicon is learned from the same labels as the trees. To prevent target leakage, the training
rows are split into folds, and each fold's features use a lexicon learned from the other folds.
The calibration is likewise fitted only on out-of-fold predictions.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    arrow_udf,
    broadcast,
    col,
    count_if,
    lit,
    pmod,
    sqrt,
    try_divide,
    when,
    xxhash64,
)

from lakeproducts.llm.batches import to_list_array, iter_text_chunk_slices
from lakeproducts.llm.boosting import BoostedTrees, Calibration, fit_isotonic, fit_trees
from lakeproducts.llm.frames import text_or_empty, workspace
from lakeproducts.llm.toxicity_features import WEIGHT_THRESHOLDS, Tokens, features
from lakeproducts.storage.scratch import materialize

NUM_FOLDS = 5
MIN_TOXIC_TEXTS = 2

# Number of standard errors used for the Wilson lower bound on a term's toxic rate.
_WILSON_Z_SCORE = 2.0
_COUNT_COLUMNS = [
    f"{label}_{fold}" for fold in range(NUM_FOLDS) for label in ("clean", "toxic")
]


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon of words and stems with weights from 0 to 1, the trees, and their calibration."""

    terms: pa.Array
    weights: np.ndarray
    trees: BoostedTrees
    calibration: Calibration

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic. `texts` must not contain nulls."""
        feature_matrix = _build_feature_matrix(texts, self.terms, self.weights)
        return self.calibration.probability(self.trees.log_odds(feature_matrix))


def train_toxicity(
    docs: DataFrame, labels: DataFrame, max_rows: int = 50_000, max_terms: int = 50_000
) -> ToxicityModel:
    """Fit a model to at most `max_rows` of the documents in `labels` (`doc_id`, `toxic` 0 or 1).

    Rows are sampled by hash, and the lexicon keeps the top `max_terms` terms by weight. Null ids
    and labels are ignored. Duplicate texts count once, as toxic if any copy is labelled toxic. If
    there are no toxic labels, the model scores everything 0.
    """
    with workspace(docs.sparkSession) as work_dir:
        sample = materialize(
            _sample_training_data(docs, labels, max_rows),
            work_dir,
            toxic=count_if("toxic"),
        )
        base_rate = (sample.measures["toxic"] + 1) / (sample.row_count + 2)
        terms, weights = _fit_lexicons(sample.rows, base_rate, max_terms)
        features_df = sample.rows.mapInArrow(
            partial(_out_of_fold_features, terms, weights),
            "digest long, fold long, toxic boolean, features array<double>",
        )
        table = features_df.toArrow().sort_by("digest")

    num_features = _build_feature_matrix(
        pa.array([""]), terms, weights[NUM_FOLDS]
    ).shape[1]
    x = (
        table["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, num_features)
    )
    y = table["toxic"].to_numpy().astype(float)
    fold_ids = table["fold"].to_numpy()
    oof_log_odds = np.zeros(len(x))
    for held_out in (fold_ids == fold for fold in range(NUM_FOLDS)):
        oof_log_odds[held_out] = fit_trees(x[~held_out], y[~held_out]).log_odds(
            x[held_out]
        )
    return ToxicityModel(
        terms, weights[NUM_FOLDS], fit_trees(x, y), fit_isotonic(oof_log_odds, y)
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a `score` from 0 to 1 based only on each row's text. Null text is treated as empty."""
    return docs.withColumn("score", _score_column(model))


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float) -> DataFrame:
    """Return the rows whose toxicity score is below `threshold`, with their columns unchanged."""
    return docs.filter(_score_column(model) < threshold)


def _score_column(model: ToxicityModel) -> Column:
    @arrow_udf("double")
    def toxicity(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate(
                [
                    model.scores(texts[chunk_slice])
                    for chunk_slice in iter_text_chunk_slices(texts)
                ]
            )
        )

    return toxicity(text_or_empty())


def _build_feature_matrix(
    texts: pa.Array, terms: pa.Array, weights: np.ndarray
) -> np.ndarray:
    return np.column_stack(list(features(texts, terms, weights).values()))


def _sample_training_data(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Sample distinct labelled texts, selecting on hashes so only sampled texts are shuffled."""
    doc_labels = labels.groupBy("doc_id").agg(
        F.max(col("toxic").cast("boolean")).alias("toxic")
    )
    sampled_keys = (
        docs.select("doc_id", xxhash64(text_or_empty()).alias("digest"))
        .distinct()
        .join(doc_labels.dropna(), "doc_id")
        .groupBy("digest")
        .agg(F.max("toxic").alias("toxic"))
        .orderBy("digest")
        .limit(max_rows)
    )
    return (
        docs.select(
            text_or_empty().alias("text"), xxhash64(text_or_empty()).alias("digest")
        )
        .join(broadcast(sampled_keys), "digest")
        .distinct()
        .withColumn("fold", pmod("digest", lit(NUM_FOLDS)))
    )


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each term's document frequency by fold and label, as partial counts per chunk."""
    for batch in batches:
        for chunk in (
            batch[chunk_slice] for chunk_slice in iter_text_chunk_slices(batch["text"])
        ):
            tokens = Tokens(chunk["text"])
            column_idx = 2 * np.asarray(chunk["fold"]) + np.asarray(chunk["toxic"])
            for encoded in (terms.dictionary_encode() for terms in tokens.terms()):
                vocab_size = len(encoded.dictionary)
                token_term_ids = np.asarray(encoded.indices)[tokens.spelling_of]
                pair_keys = np.sort(tokens.text_of * vocab_size + token_term_ids)
                text_ids, term_ids = np.divmod(
                    pair_keys[np.diff(pair_keys, prepend=-1) > 0], vocab_size
                )
                counts = np.bincount(
                    column_idx[text_ids] * vocab_size + term_ids,
                    minlength=len(_COUNT_COLUMNS) * vocab_size,
                )
                columns = [encoded.dictionary, *counts.reshape(-1, vocab_size)]
                yield pa.record_batch(columns, ["term", *_COUNT_COLUMNS])


def _fit_lexicons(
    sample: DataFrame, base_rate: float, max_terms: int
) -> tuple[pa.Array, np.ndarray]:
    """Return terms and their weights: one row per held-out fold, then one fitted on all folds.

    A weight measures how far the Wilson lower bound on the term's toxic rate exceeds `base_rate`.
    """

    def compute_weight(held_out_fold: int) -> Column:
        clean, toxic = (
            sum(
                F.sum(f"{label}_{fold}")
                for fold in range(NUM_FOLDS)
                if fold != held_out_fold
            )
            for label in ("clean", "toxic")
        )
        margin = _WILSON_Z_SCORE * sqrt(
            try_divide(toxic * clean, toxic + clean) + _WILSON_Z_SCORE**2 / 4
        )
        lower_bound = (toxic + _WILSON_Z_SCORE**2 / 2 - margin) / (
            toxic + clean + _WILSON_Z_SCORE**2
        )
        excess = (lower_bound - base_rate) / (1 - base_rate)
        return when(
            (toxic >= MIN_TOXIC_TEXTS) & (excess >= WEIGHT_THRESHOLDS[0]), excess
        ).otherwise(0.0)

    schema = ", ".join(["term string", *(f"{name} long" for name in _COUNT_COLUMNS)])
    table = (
        sample.mapInArrow(_count_terms, schema)
        .groupBy("term")
        .agg(array(*map(compute_weight, range(NUM_FOLDS + 1))).alias("weights"))
        .filter(array_max("weights") > 0)
        .orderBy(array_max("weights").desc(), "term")
        .limit(max_terms)
        .toArrow()
    )
    weights = (
        table["weights"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, NUM_FOLDS + 1)
    )
    return table["term"].combine_chunks(), weights.T.copy()


def _out_of_fold_features(
    terms: pa.Array, weights: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for fold in range(NUM_FOLDS):
            fold_batch = batch.filter(np.asarray(batch["fold"]) == fold)
            for chunk in (
                fold_batch[chunk_slice]
                for chunk_slice in iter_text_chunk_slices(fold_batch["text"])
            ):
                matrix = _build_feature_matrix(chunk["text"], terms, weights[fold])
                feature_vectors = to_list_array(
                    matrix.ravel(), np.full(len(matrix), matrix.shape[1])
                )
                yield chunk.select(["digest", "fold", "toxic"]).append_column(
                    "features", feature_vectors
                )
