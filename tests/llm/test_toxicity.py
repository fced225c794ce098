"""The abusive texts in these tests are synthetic; "zorgle" is a placeholder for an unlisted slur."""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    random_text,
    read_parquet_rows,
    with_clashing_columns,
)
from tests.support import row_multiset, create_df, collect_tuples
from tillboard.llm import queries
from tillboard.llm.label_model import UNLABELLED, fit_label_model
from tillboard.llm.toxicity import drop_toxic, score_toxicity, train_toxicity
from tillboard.llm.voters import LabelingFunctions


def labels(spark, rows):
    return with_clashing_columns(create_df(spark, rows, doc_id="bigint", toxic="int"))


def test_label_model_estimates_accuracies_and_correlations_without_labels():
    rng = np.random.default_rng(1)
    is_toxic = rng.random(200_000) < 0.3
    vote_probabilities = [
        (0.8, 0.05),
        (0.7, 0.02),
        (0.6, 0.1),
        (0.75, 0.08),
        (0.5, 0.2),
        (0.1, 0.7),
    ]
    vote_masks = [
        rng.random(len(is_toxic)) < np.where(is_toxic, *pair)
        for pair in vote_probabilities
    ]
    vote_masks.append(vote_masks[4] ^ (rng.random(len(is_toxic)) < 0.03))
    label_by_function = dict(
        zip(["a", "b", "c", "d", "noisy", "clean", "echo"], [1, 1, 1, 1, 1, 0, 1])
    )
    votes, counts = np.unique(
        np.column_stack(vote_masks) @ (1 << np.arange(7)), return_counts=True
    )

    model = fit_label_model(
        label_by_function, votes, np.full(len(votes), UNLABELLED), counts
    )
    for (name, label), mask in zip(label_by_function.items(), vote_masks):
        assert model.accuracies()[name] == pytest.approx(
            np.mean(is_toxic[mask] == label), abs=0.02
        )
    correlations = model.correlations()
    assert [set(pair) for pair in correlations if correlations[pair] > 0.01] == [
        {"noisy", "echo"}
    ]


def test_classifier_learns_unlisted_words_without_labels(spark):
    insults = ["stupid idiot", "pathetic scum", "shut up you worthless loser"]
    rows = [
        (n, random_text(n, 80) + f" {insults[n % 3]} zorgle" * (n < 60))
        for n in range(400)
    ]
    model = train_toxicity(documents(spark, rows), labels(spark, []))
    test_rows = [
        (1, random_text(901, 80)),
        (2, random_text(902, 80) + " Zorgle, ZORGLE!"),
        (3, "You moron, scum"),
    ]
    scores = dict(collect_tuples(score_toxicity(documents(spark, test_rows), model)))
    assert scores[1] < 0.1 and scores[2] > 0.5 and scores[3] > 0.5


def test_labeling_functions_detect_passage_at_any_position_in_long_text():
    def build_text(overrides):
        return " ".join(overrides.get(position, "İé") for position in range(5000))

    cases = [
        (build_text({4999: "I will kill you"}), {"hostile_passage"}),
        (build_text({0: "idiot", 1: "scum"}), {"dense_passage"}),
        (build_text({1277: "idiot", 1376: "scum"}), {"dense_passage"}),
        (build_text({1277: "idiot", 1377: "scum", 4999: "moron"}), {"quiet"}),
        (build_text({0: "idiot"}), {"quiet"}),
        ("", {"quiet"}),
    ]
    labeling_functions = LabelingFunctions({})
    for votes, (_, expected) in zip(
        labeling_functions.votes(pa.array([text for text, _ in cases])), cases
    ):
        assert {
            name
            for bit, name in enumerate(labeling_functions.says_toxic)
            if votes >> bit & 1
        } == expected
    hits = labeling_functions.hits(
        pa.array(["", build_text(dict.fromkeys([5, 3000, 3090], "Go die"))])
    )
    threat_index = labeling_functions.signals.index("threat")
    assert (hits.counts[1, threat_index], hits.peaks[1, threat_index]) == (3, 2)


def test_long_text_with_abusive_passage_scores_as_toxic(spark):
    abuse = " shut up you stupid idiot, you worthless scum, I will kill you "
    rows = [
        (n, random_text(n, 80 + 20 * (n % 50)) + abuse * (n < 60)) for n in range(400)
    ]
    model = train_toxicity(documents(spark, rows), labels(spark, []))
    test_rows = [
        (n, random_text(901, 10_000) + f"{abuse * n} " + random_text(902, 10_000))
        for n in (0, 1)
    ]
    scores = dict(collect_tuples(score_toxicity(documents(spark, test_rows), model)))
    assert scores[0] < 0.1 and scores[1] > 0.5


def test_learns_new_words_from_labels_and_keeps_edge_case_rows(cluster):
    rows = [
        (n, random_text(n, 80) + " zorgle zorgle" * (n % 5 == 0)) for n in range(300)
    ] + EDGE_CASE_ROWS
    label_rows = [(n, int(n % 5 == 0)) for n in range(150)] + [
        (0, 0),
        (1, 0),
        (None, 1),
        (151, None),
    ]
    df = documents(cluster, rows)
    model = train_toxicity(df, labels(cluster, label_rows))
    filtered_df = drop_toxic(df, model)
    assert filtered_df.columns == df.columns
    expected = [row for row in rows if "zorgle" not in (row[1] or "")]
    assert row_multiset(filtered_df.select("doc_id", "text")) == row_multiset(expected)
    assert all(
        0 <= score <= 1 for _, score in collect_tuples(score_toxicity(df, model))
    )


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_empty_or_null_training_data_drops_no_rows(spark, rows):
    df = documents(spark, rows)
    assert drop_toxic(df, train_toxicity(df, labels(spark, []))).count() == len(rows)


def test_accuracy_on_held_out_labels(spark, large_sample):
    result = collect_tuples(queries.toxicity_scores(spark, large_sample))
    assert all(
        is_held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, is_held_out, *_ in result
    )
    true_labels = dict(read_parquet_rows(large_sample, "labels", "doc_id", "toxic"))
    confusion_matrix = row_multiset(
        (true_labels.get(doc_id), predicted)
        for doc_id, is_held_out, _, predicted in result
        if is_held_out
    )
    assert (
        confusion_matrix[1, 0] < 0.1 * confusion_matrix[1, 1]
        and confusion_matrix[0, 1] < 0.01 * confusion_matrix[0, 0]
    )
