"""Score document toxicity using weak supervision.

Lexicon and regex labeling functions (LFs) are applied to every document. A generative `label_model`
estimates their accuracies and correlations from the votes and assigns each document a posterior label.
A linear classifier is trained on these soft labels, so it also learns cues that no LF covers.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from molkin.llm.columns import apply_text_kernel, text_or_empty, with_struct_fields
from molkin.llm.label_model import LabelModel, fit_label_model, sigmoid
from molkin.llm.lexicon_mining import mine_lexicons, observe, select_predictive_cues
from molkin.llm.toxicity_voters import LabelingFunctions
from molkin.operators.staging import stage

MAX_EXAMPLES = 10_000

_STEPS, _STEP_SIZE = 600, 1.0
_RIDGE, _LASSO = 0.5, 0.1
_INITIAL_BIAS, _HIGHEST_BIAS = -3.0, -1.0


class ToxicityModel(NamedTuple):
    """A linear toxicity classifier and the label model that produced its training labels.

    ``weights`` holds one weight per labeling function, followed by one per cue.
    """

    voters: LabelingFunctions
    cues: list[str]
    weights: np.ndarray
    bias: float
    label_model: LabelModel

    def scores(self, texts: pa.Array) -> np.ndarray:
        row_indices, feature_indices = _build_sparse_features(
            *self.voters.observe(texts, self.cues)
        )
        return sigmoid(
            self.bias
            + np.bincount(row_indices, self.weights[feature_indices], len(texts))
        )


def train_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    lfs: LabelingFunctions = LabelingFunctions(),
    max_examples: int = MAX_EXAMPLES,
) -> ToxicityModel:
    """Train a classifier on ``documents`` and a possibly empty ``labels`` table of ``doc_id, toxic``.

    The label model is fitted on vote counts from all documents. Two steps use a sample selected by id
    hash: additional lexicons are mined from up to ``max_examples`` labeled documents, which also anchor
    the label model, and the classifier is trained on those plus up to ``max_examples`` other documents.

    Null labels and labels with no matching document are ignored; conflicting labels resolve to toxic.
    Training examples are deduplicated by text. With no labels, training relies only on ``lfs``. With no
    documents, the model predicts every text as non-toxic.
    """
    sample_df = stage(_sample_training_texts(documents, labels, max_examples))
    labeled_df = sample_df.filter("label is not null")
    lfs = lfs._replace(lexicons={**lfs.lexicons, **mine_lexicons(labeled_df, lfs)})
    label_model = _fit_label_model(documents, labeled_df, lfs)

    posterior = apply_text_kernel(
        lambda texts: {"label": label_model.posterior(lfs.observe(texts)[0])},
        "label double",
    )
    training_df = stage(with_struct_fields(sample_df, posterior))
    cues = select_predictive_cues(training_df)
    observed = observe(training_df, lfs, cues)
    weights, bias = _fit_logistic(
        *_build_sparse_features(observed.votes, observed.rows, observed.cues),
        observed.labels,
        len(lfs.names + cues),
    )
    return ToxicityModel(lfs, cues, weights, bias, label_model)


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add the columns ``score`` (0 to 1) and ``predicted`` (1 if the score is at least 0.5, otherwise 0).

    The score depends only on the full text, so duplicate texts get the same score. Null or empty text
    gets the model's minimum score. Empty input returns no rows. Existing columns with the same names
    are overwritten.
    """
    scored_df = with_struct_fields(
        documents,
        apply_text_kernel(lambda texts: {"score": model.scores(texts)}, "score double"),
    )
    return scored_df.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def _sample_training_texts(
    documents: DataFrame, labels: DataFrame, limit: int
) -> DataFrame:
    """Sample up to ``2 * limit`` distinct texts, each with a nullable ``label``."""

    def sample_by_id_hash(df: DataFrame) -> DataFrame:
        id_hash = F.pmod(F.xxhash64("doc_id"), F.lit(2**40))
        candidates_df = df.filter(
            F.isnotnull("doc_id") & (id_hash < 2**41 * limit / max(df.count(), 1))
        )
        return (
            candidates_df.groupBy("doc_id")
            .agg(F.max("label").alias("label"))
            .orderBy(id_hash, "doc_id")
            .limit(limit)
        )

    labeled_df = labels.filter("toxic is not null").select(
        "doc_id", (F.col("toxic") > 0).cast("double").alias("label")
    )
    sample_df = sample_by_id_hash(labeled_df).union(
        sample_by_id_hash(documents.selectExpr("doc_id", "double(null) as label"))
    )
    texts_df = documents.select("doc_id", text_or_empty().alias("text")).join(
        F.broadcast(sample_df), "doc_id"
    )
    deduplicated_df = texts_df.groupBy("doc_id").agg(
        F.max("text").alias("text"), F.max("label").alias("label")
    )
    return deduplicated_df.groupBy("text").agg(F.max("label").alias("label"))


def _fit_label_model(
    documents: DataFrame, labeled_df: DataFrame, lfs: LabelingFunctions
) -> LabelModel:
    """Fit the label model on aggregated vote counts.

    Only distinct vote patterns are collected to the driver. Their number depends on the labeling
    functions, not on the corpus size.
    """
    texts_df = documents.select(text_or_empty().alias("text")).unionByName(
        labeled_df, allowMissingColumns=True
    )
    votes_struct = apply_text_kernel(
        lambda batch: {"votes": lfs.observe(batch)[0].tolist()}, "votes array<boolean>"
    )
    vote_patterns = sorted(
        with_struct_fields(texts_df, votes_struct)
        .groupBy("votes", "label")
        .count()
        .collect(),
        key=str,
    )
    votes = np.array([row["votes"] for row in vote_patterns], bool).reshape(
        len(vote_patterns), len(lfs.names)
    )
    counts, labels = (
        np.array([row[name] for row in vote_patterns], float)
        for name in ("count", "label")
    )
    # Give the labeled sample the same total weight as the corpus, so its influence is independent of corpus size.
    is_labeled = ~np.isnan(labels)
    counts[is_labeled] *= counts[~is_labeled].sum() / max(counts[is_labeled].sum(), 1)
    return fit_label_model(votes, counts, labels)


def _build_sparse_features(
    votes: np.ndarray, cue_rows: np.ndarray, cue_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and column indices of the nonzero entries in the binary feature matrix."""
    vote_rows, lf_indices = np.nonzero(votes)
    return np.concatenate([vote_rows, cue_rows]), np.concatenate(
        [lf_indices, votes.shape[1] + cue_indices]
    )


def _fit_logistic(
    row_indices: np.ndarray, feature_indices: np.ndarray, targets: np.ndarray, size: int
) -> tuple[np.ndarray, float]:
    """Fit an elastic-net logistic regression with RMSProp and return the weights and bias.

    Weights are constrained to be non-negative, so padding a text cannot hide abuse. The bias is kept
    negative, so a text with no active features is non-toxic even if most labels are toxic.
    """
    params = np.append(np.zeros(size), _INITIAL_BIAS)
    squared_gradients = np.full(size + 1, 1e-8)
    for _ in range(_STEPS):
        errors = (
            sigmoid(
                params[-1]
                + np.bincount(row_indices, params[feature_indices], len(targets))
            )
            - targets
        )
        gradients = np.append(
            np.bincount(feature_indices, errors[row_indices], size)
            + _RIDGE * params[:-1]
            + _LASSO,
            errors.sum(),
        )
        squared_gradients = 0.98 * squared_gradients + gradients**2
        params -= _STEP_SIZE * gradients / np.sqrt(squared_gradients)
        params = np.append(params[:-1].clip(0), min(params[-1], _HIGHEST_BIAS))
    return params[:-1], float(params[-1])
