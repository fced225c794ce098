"""Toxicity scoring with weak supervision (Ratner et al., "Data Programming", 2016).

1. Lexicon and regex labeling functions vote on every document. Ground-truth labels, if available,
   are used to mine additional lexicons.
2. A label model estimates the accuracies and dependencies of the labeling functions from their
   votes on the whole corpus, and assigns each document a probabilistic label.
3. A logistic regression is trained on those labels. Its vocabulary is also mined from them, so it
   generalizes to terms that no labeling function covers.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillboard.llm.frames import (
    Batches,
    ColumnBatches,
    select_keyed_texts,
    map_batches,
    select_texts,
    sanitize_text,
    workspace,
)
from tillboard.llm.label_model import UNLABELLED, LabelModel, fit_label_model
from tillboard.llm.learning import SparseMatrix, fit_logistic, sigmoid
from tillboard.llm.texts import split_batches, to_list_array
from tillboard.llm.voters import LabelingFunctions, mine_lexicons
from tillboard.operators.joins import count_copies

DEFAULT_THRESHOLD = 0.5

_MAX_RATE = 2.0


@dataclass(frozen=True)
class ToxicityModel:
    """A trained classifier: its feature ``vocabulary``, feature ``weights`` and label model."""

    vocabulary: LabelingFunctions
    weights: np.ndarray
    label_model: LabelModel

    def score(self) -> Column:
        """Return the probability that the ``text`` column is toxic, treating null as empty."""

        @F.arrow_udf("double")
        def probability(texts: pa.Array) -> pa.Array:
            batches = (
                chunk["text"]
                for chunk in split_batches([pa.record_batch({"text": texts})])
            )
            logits = [
                _extract_features(self.vocabulary, batch).times(self.weights)
                for batch in batches
            ]
            return pa.array(sigmoid(np.concatenate([[], *logits])))

        return probability(sanitize_text())


def train_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    max_labels: int = 40_000,
    max_examples: int = 40_000,
) -> ToxicityModel:
    """Train a toxicity model on partially labelled or unlabelled documents.

    ``labels`` has the columns ``doc_id`` and ``toxic`` (0 or 1) and may be empty. Null labels are
    ignored, and conflicting labels resolve to toxic.

    At most ``max_labels`` ground-truth labels are used, and the classifier is fitted on at most
    ``max_examples`` documents with probabilistic labels. Both are sampled by hash, and the limits
    bound the amount of data broadcast and collected.
    """
    with workspace(documents.sparkSession) as persist:
        known_labels = persist(
            labels.select("doc_id", F.col("toxic").cast("int"))
            .dropna()
            .groupBy("doc_id")
            .agg(F.max("toxic").alias("label"))
            .orderBy(F.xxhash64("doc_id"))
            .limit(max_labels)
        )
        texts = select_keyed_texts(documents).withColumn(
            "draw", F.xxhash64("doc_id", "text_hash")
        )
        with_labels = texts.join(F.broadcast(known_labels), "doc_id", "left").fillna(
            {"label": UNLABELLED}
        )
        labelled = with_labels.filter(F.col("label") != UNLABELLED)
        lexicons = mine_lexicons(
            labelled.select("text", (F.col("label") > 0).alias("toxic")), "known"
        )

        labeling_functions = LabelingFunctions(lexicons)

        def apply_labeling_functions(batches: Batches) -> ColumnBatches:
            for chunk in split_batches(batches):
                yield chunk.append_column(
                    "votes", pa.array(labeling_functions.votes(chunk["text"]))
                )

        document_votes = persist(
            map_batches(
                with_labels,
                apply_labeling_functions,
                "draw long, label int, votes long",
            )
        )
        # The collected size is bounded by the number of labeling functions, not of documents.
        vote_counts = count_copies(document_votes, "votes", "label").toArrow()
        vote_counts = vote_counts.sort_by(
            [("votes", "ascending"), ("label", "ascending")]
        )
        label_model = fit_label_model(
            labeling_functions.says_toxic, *map(np.asarray, vote_counts.columns)
        )

        @F.arrow_udf("double")
        def posterior(votes: pa.Array) -> pa.Array:
            return pa.array(label_model.posterior(votes.to_numpy()))

        soft_label = F.coalesce(
            F.nullif(F.col("label"), F.lit(UNLABELLED)), posterior("votes")
        )
        sampled_votes = document_votes.distinct().orderBy("draw").limit(max_examples)
        soft_labels = persist(sampled_votes.select("draw", soft_label.alias("belief")))
        examples = persist(
            texts.join(F.broadcast(soft_labels), "draw").dropDuplicates(["draw"])
        )

        pseudo_labelled = examples.select(
            "text", (F.col("belief") >= DEFAULT_THRESHOLD).alias("toxic")
        )
        vocabulary = LabelingFunctions(
            lexicons | mine_lexicons(pseudo_labelled, "inferred")
        )
        return ToxicityModel(
            vocabulary, _fit_classifier(examples, vocabulary), label_model
        )


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id`` and a ``score`` in [0, 1] for each input row, based only on its text."""
    return select_texts(documents).select("doc_id", model.score().alias("score"))


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Keep documents that score below ``threshold``, preserving all columns."""
    return documents.filter(model.score() < threshold)


def _extract_features(vocabulary: LabelingFunctions, texts: pa.Array) -> SparseMatrix:
    """Build the feature matrix: intercept, signal rates, repeated-signal rates and term rates.

    Each signal is measured over the whole text and over its densest passage, so surrounding text
    cannot dilute it.
    """
    counts, terms, scale, peaks, peak_scale = vocabulary.hits(texts)
    rates = np.minimum(
        np.hstack([counts * scale[:, None], peaks * peak_scale[:, None]]), _MAX_RATE
    )
    is_repeated = np.hstack([counts, peaks]) > 1
    signals = SparseMatrix.of(
        np.column_stack([np.ones(len(texts)), rates, rates * is_repeated])
    )
    n_features = signals.shape[1] + terms.shape[1]
    flat_indices, term_counts = np.unique(
        terms.rows * n_features + terms.columns, return_counts=True
    )
    rows, columns = np.divmod(flat_indices, n_features)
    return SparseMatrix(
        np.append(signals.rows, rows),
        np.append(signals.columns, signals.shape[1] + columns),
        np.append(signals.values, np.minimum(term_counts * scale[rows], _MAX_RATE)),
        (len(texts), n_features),
    )


def _fit_classifier(examples: DataFrame, vocabulary: LabelingFunctions) -> np.ndarray:
    def featurize(batches: Batches) -> ColumnBatches:
        for chunk in split_batches(batches):
            rows, columns, values, _ = _extract_features(vocabulary, chunk["text"])
            order = np.argsort(rows, kind="stable")
            offsets = np.searchsorted(rows[order], np.arange(len(chunk) + 1))
            yield {
                **{name: chunk[name] for name in ("draw", "belief")},
                "columns": to_list_array(columns[order], offsets),
                "values": to_list_array(values[order], offsets),
            }

    schema = "draw long, belief double, columns array<int>, values array<double>"
    table = map_batches(examples, featurize, schema).toArrow().sort_by("draw")
    features = SparseMatrix(
        pc.list_parent_indices(table["columns"]).to_numpy(),
        *(pc.list_flatten(table[name]).to_numpy() for name in ("columns", "values")),
        (len(table), _extract_features(vocabulary, pa.array([""])).shape[1]),
    )
    return fit_logistic(features, table["belief"].to_numpy())
