"""Mine cues correlated with a label to build labeling functions for languages and slang that have no lexicon."""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from molkin.llm.columns import (
    Fields,
    apply_text_kernel,
    text_slices,
    with_struct_fields,
)
from molkin.llm.toxicity_voters import LabelingFunctions, extract_cues
from molkin.llm.words import group_into_lists

_MAX_CUES = 4_096
_N_LEXICONS = 3
_MIN_PRECISION = 0.7

# Minimum log-likelihood ratio for a cue, set so that few of the thousands of candidates pass by chance.
# There are far fewer dense cues, so they use a lower threshold.
_MIN_EVIDENCE, _MIN_DENSE_EVIDENCE = 10.0, 5.5


class SampleFeatures(NamedTuple):
    """Features of a sample: per-row votes and labels, plus cue matches as (row index, cue index) pairs."""

    votes: np.ndarray
    labels: np.ndarray
    rows: np.ndarray
    cues: np.ndarray


def observe(
    sample: DataFrame, labeling_functions: LabelingFunctions, cues: Sequence[str]
) -> SampleFeatures:
    """Collect the features of a ``text, label`` sample to the driver. The sample must be bounded in size."""

    def extract_features(texts: pa.Array) -> Fields:
        votes, rows, cue_ids = labeling_functions.observe(texts, cues)
        return {
            "votes": votes.tolist(),
            "cues": group_into_lists(rows, cue_ids, len(texts)),
        }

    features = with_struct_fields(
        sample,
        apply_text_kernel(extract_features, "votes array<boolean>, cues array<int>"),
    )
    features = (
        features.select(F.xxhash64("text").alias("order"), "label", "votes", "cues")
        .toArrow()
        .sort_by("order")
    )
    cue_lists = features["cues"].combine_chunks()
    votes = np.array(features["votes"].to_pylist(), bool).reshape(
        len(features), len(labeling_functions.names)
    )
    return SampleFeatures(
        votes,
        features["label"].to_numpy(),
        np.array(cue_lists.value_parent_indices()),
        np.array(cue_lists.flatten()),
    )


def select_predictive_cues(sample: DataFrame) -> list[str]:
    """Return up to 4,096 cues that best predict ``label`` (from 0 to 1) in a ``text, label`` sample."""
    base_rate = sample.agg(F.avg("label")).first()[0]
    if not base_rate:
        return []
    partial_sums = sample.select("text", "label").mapInArrow(
        _aggregate_cue_stats, "cue string, positive double, n bigint"
    )
    cue_stats = partial_sums.groupBy("cue").agg(
        F.sum("positive").alias("positive"), F.sum("n").alias("n")
    )
    lift = F.col("positive") * F.log(F.col("positive") / F.col("n") / base_rate)
    top_cues = (
        cue_stats.filter("positive >= 1.5 and positive >= n / 2")
        .orderBy(lift.desc(), "cue")
        .limit(_MAX_CUES)
    )
    return [row.cue for row in top_cues.collect()]


def _aggregate_cue_stats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in text_slices(batch["text"]):
            matches = extract_cues(batch["text"][rows])
            matches = pa.table(
                {
                    "cue": matches["cue"].cast(pa.string()),
                    "label": batch["label"][rows].take(matches["row"]),
                }
            )
            cue_stats = matches.group_by("cue", use_threads=False).aggregate(
                [("label", "sum"), ("label", "count")]
            )
            yield from cue_stats.to_batches()


def mine_lexicons(
    labelled: DataFrame, labeling_functions: LabelingFunctions
) -> dict[str, list[str]]:
    """Mine lexicons with disjoint stems, each covering the positive rows on which ``labeling_functions`` abstain."""
    candidates = sorted(
        select_predictive_cues(labelled),
        key=lambda cue: (cue.endswith("+"), -len(cue.rstrip("*+")), cue),
    )
    features = observe(labelled, labeling_functions, candidates)
    stems = [cue.rstrip("*+") for cue in candidates]
    thresholds = np.array(
        [
            _MIN_DENSE_EVIDENCE if cue.endswith("+") else _MIN_EVIDENCE
            for cue in candidates
        ]
    )
    lexicons = {}
    while len(lexicons) < _N_LEXICONS and (
        selected_ids := list(_greedy_set_cover(features, thresholds))
    ):
        lexicons[f"mined {len(lexicons) + 1}"] = [
            candidates[cue_id] for cue_id in selected_ids
        ]
        for used_stem in (stems[cue_id] for cue_id in selected_ids):
            thresholds[
                [
                    stem.startswith(used_stem) or used_stem.startswith(stem)
                    for stem in stems
                ]
            ] = np.inf
    return lexicons


def _greedy_set_cover(
    features: SampleFeatures, thresholds: np.ndarray
) -> Iterator[int]:
    """Repeatedly yield the best cue for the uncovered rows, so cues that only co-occur with selected ones are skipped."""
    is_uncovered = ~features.votes.any(axis=1)
    base_rate = (features.labels[is_uncovered].sum() + 1) / (is_uncovered.sum() + 2)
    while True:
        n = np.bincount(features.cues, is_uncovered[features.rows], len(thresholds))
        positive = np.bincount(
            features.cues,
            (is_uncovered * features.labels)[features.rows],
            len(thresholds),
        )
        precision = ((positive + 1e-9) / (n + 1e-6)).clip(1e-9, 1 - 1e-9)
        evidence = positive * np.log(precision / base_rate) + (n - positive) * np.log(
            (1 - precision) / (1 - base_rate)
        )
        evidence[
            (evidence < thresholds) | (precision < max(_MIN_PRECISION, base_rate))
        ] = 0
        if not evidence.any():
            return
        yield (best_cue_id := int(evidence.argmax()))
        is_uncovered[features.rows[features.cues == best_cue_id]] = False
