"""Test toxicity training and scoring. The abusive texts and the "zork" slang are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest

from molkin.frames import create_local_df
from molkin.llm.label_model import fit_label_model
from molkin.llm.toxicity import score_toxicity, train_toxicity
from molkin.llm.toxicity_voters import LabelingFunctions, extract_cues
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    generate_text,
    with_clashing_columns,
)


def make_labels_df(spark, rows):
    return with_clashing_columns(
        create_local_df(spark, rows, "doc_id bigint, toxic int")
    )


def make_toxicity_corpus(generate_abuse):
    """Return 600 texts and their labels, inserting the output of ``generate_abuse`` into every seventh text."""
    rng = random.Random(13)
    labels = [int(doc_id % 7 == 0) for doc_id in range(600)]
    return [
        f"{generate_text(rng, 40)} {generate_abuse(rng) if is_toxic else ''} {generate_text(rng, 40)}"
        for is_toxic in labels
    ], labels


def test_extract_cues_returns_words_stems_and_dense_stems():
    cues = extract_cues(pa.array(["“Éabcd”, éabc!", ""])).to_pydict()
    assert set(cues["row"]) == {0} and sorted(cues["cue"]) == [
        "éabc",
        "éabc*",
        "éabc*+",
        "éabcd",
        "éabcd*",
    ]


def test_dense_stem_detection_is_independent_of_document_length():
    passage = "zorka zorkb zorkc zorkd zorke"
    cases = {
        passage: True,
        f"{LONG_TEXT} {passage} {LONG_TEXT}": True,
        f"{'so ' * 250} zorka {'so ' * 398} zorkb": True,
        f"zorka {'so ' * 399} zorkb": False,
        "zorka zorka": False,
        "zorkb": False,
    }
    votes, _, _ = LabelingFunctions({"slang": ["zork*+"]}, {}).observe(
        pa.array(list(cases))
    )
    assert votes[:, 0].tolist() == list(cases.values())


def test_labeling_functions_match_only_their_own_category():
    cases = {
        "What IDIOTS.": "stupidity",
        "you are a liar": "personal attack",
        "sh*t": "masked profanity",
    }
    votes, _, _ = LabelingFunctions().observe(
        pa.array([*cases, "Scunthorpe has shiitake and a trashcan."])
    )
    assert [list(np.array(LabelingFunctions().names)[row]) for row in votes] == [
        *([name] for name in cases.values()),
        [],
    ]


def test_label_model_estimates_accuracies_and_correlations_without_labels():
    rng = np.random.default_rng(0)
    true_labels = rng.random(200_000) < 0.2
    vote_rates = np.array([[0.01, 0.02, 0.01, 0.03, 0.08], [0.7, 0.6, 0.8, 0.5, 0.4]])
    votes = rng.random((len(true_labels), 5)) < vote_rates[true_labels.astype(int)]
    votes = np.column_stack([votes, votes[:, 4] & (rng.random(len(true_labels)) < 0.9)])
    patterns, counts = np.unique(votes, axis=0, return_counts=True)

    model = fit_label_model(patterns, counts, np.full(len(counts), np.nan))
    assert model.prior == pytest.approx(0.2, abs=0.01)
    assert model.accuracies == pytest.approx(
        [true_labels[vote_mask].mean() for vote_mask in votes.T], abs=0.02
    )
    assert model.correlations[4, 5] > 0.8 > 0.05 > abs(model.correlations[0, 1])
    correlated_posterior, independent_posterior = model.posterior(
        np.array([[0, 0, 0, 0, 1, 1], [1, 0, 1, 0, 0, 0]])
    )
    assert correlated_posterior < 0.1 and independent_posterior > 0.9


def test_learns_unknown_slang_from_labels_and_detects_it_in_held_out_texts(spark):
    texts, labels = make_toxicity_corpus(
        lambda rng: rng.choice(["idiot", f"zork{rng.randrange(999)}"])
    )
    label_rows = [
        *list(enumerate(labels))[:400],
        (0, 1),
        (1, None),
        (None, 1),
        (10**6, 1),
    ]
    model = train_toxicity(
        make_documents_df(spark, texts + EDGE_CASE_TEXTS),
        make_labels_df(spark, label_rows),
        max_examples=300,
    )
    assert model.voters.lexicons["mined 1"] == ["zork*"]

    held_out = (
        dict(zip(texts[400:], labels[400:]))
        | dict.fromkeys([*EDGE_CASE_TEXTS, LONG_TEXT], 0)
        | {f"{LONG_TEXT} idiot": 1}
    )
    predictions = collect_by_id(
        score_toxicity(make_documents_df(spark, list(held_out)), model),
        "predicted",
        "score",
    )
    assert [predictions[doc_id][0] for doc_id in range(len(held_out))] == list(
        held_out.values()
    )
    assert all(0 <= score <= 1 for _, score in predictions.values())


def test_classifier_learns_out_of_lexicon_word_without_labels(spark):
    known_insults = ["moron", "loser", "scum", "shut up", "you fool"]
    texts, _ = make_toxicity_corpus(
        lambda rng: " ".join(["zorkish", *rng.sample(known_insults, rng.randint(1, 3))])
    )
    model = train_toxicity(make_documents_df(spark, texts), make_labels_df(spark, []))
    scored_df = score_toxicity(
        make_documents_df(spark, ["so zorkish"] * 3 + ["so kind"], [None, 1, 1, 2]),
        model,
    )
    benign_score, *slang_scores = (
        row.score for row in scored_df.orderBy("text").collect()
    )
    assert (
        len(slang_scores) == 3
        and len(set(slang_scores)) == 1
        and slang_scores[0] > 20 * benign_score
    )


def test_model_trained_on_empty_input_predicts_non_toxic(spark):
    model = train_toxicity(make_documents_df(spark, []), make_labels_df(spark, []))
    assert collect_by_id(
        score_toxicity(make_documents_df(spark, ["hello"]), model), "predicted"
    ) == {0: 0}
    assert score_toxicity(make_documents_df(spark, []), model).collect() == []
