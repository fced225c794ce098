"""PII detection and redaction using boosted trees, without Python UDFs.

High-recall generators produce candidate spans. Well-formed email addresses, IPv4 addresses, card
numbers and international phone numbers are always accepted. The remaining candidates are scored by
trees compiled to SQL, so each document is processed by a single expression with no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillboard.llm.frames import unique_column_name, sanitize_text
from tillboard.llm.learning import (
    SparseMatrix,
    SplitNode,
    fit_boosted_trees,
    fit_logistic,
    predict_tree,
    sigmoid,
    tree_to_sql,
)
from tillboard.llm.pii_candidates import (
    PII_KINDS,
    extract_features,
    kind_index,
    propose,
)
from tillboard.llm.pii_examples import generate_synthetic_examples
from tillboard.llm.spans import evaluate_once, replace_spans, with_previous_max_end


@dataclass(frozen=True)
class PiiDetector:
    """A boosted tree ensemble with Platt scaling coefficients and a threshold per PII kind."""

    trees: list[SplitNode | float]
    slope: float
    intercept: float
    thresholds: list[float]

    def probability_sql(self, features_sql: str) -> str:
        """Return a SQL expression for a span's calibrated PII probability, given its features."""
        score_sql = " + ".join(tree_to_sql(tree, features_sql) for tree in self.trees)
        return (
            f"1 / (1 + exp(-({self.slope!r}D * ({score_sql}) + {self.intercept!r}D)))"
        )


def train_detector(
    examples: DataFrame, max_candidates: int = 50_000, false_negative_cost: float = 3.0
) -> PiiDetector:
    """Train a detector on texts with ground-truth ``spans`` (``start``, ``end`` and ``kind``).

    Samples up to ``max_candidates`` candidates by hash, fits the trees on 75% and holds out the
    rest for Platt scaling. Each kind gets the threshold that minimizes cost on the holdout set,
    where a false negative costs ``false_negative_cost`` times as much as a false positive. With no
    training data, the detector accepts only ``certain`` spans.
    """
    candidate = F.col("candidate")

    def matches_candidate(span: Column) -> Column:
        same_offsets = (span["start"] == candidate["start"]) & (
            span["end"] == candidate["end"]
        )
        return same_offsets & (span["kind"] == candidate["kind"])

    label = F.coalesce(F.exists("spans", matches_candidate), F.lit(False)).cast("int")
    labelled_features = F.concat(
        F.array(label, kind_index(candidate["kind"])), extract_features(candidate)
    )
    sample = (
        examples.select(
            "text",
            "spans",
            F.explode(evaluate_once(sanitize_text(), propose)).alias("candidate"),
        )
        .filter(~candidate["certain"])
        .select(
            F.xxhash64("text", "candidate").alias("draw"),
            labelled_features.alias("row"),
        )
        .orderBy("draw")
        .take(max_candidates)
    )
    if not sample:
        return PiiDetector([0.0], 0.0, 0.0, [1.0] * len(PII_KINDS))
    rows = np.array([record["row"] for record in sample])
    train, holdout = np.split(rows, [3 * len(rows) // 4])

    trees = fit_boosted_trees(train[:, 2:], train[:, 0])
    raw_scores = sum(predict_tree(tree, holdout[:, 2:]) for tree in trees)
    design_matrix = SparseMatrix.of(
        np.column_stack([raw_scores, np.ones(len(holdout))])
    )
    weights = fit_logistic(design_matrix, holdout[:, 0])
    probabilities = sigmoid(design_matrix.times(weights))
    thresholds = [
        _min_cost_threshold(
            probabilities[kind_mask], holdout[kind_mask, 0] == 1, false_negative_cost
        )
        for kind_mask in (holdout[:, 1] == kind for kind in range(len(PII_KINDS)))
    ]
    return PiiDetector(trees, *weights.tolist(), thresholds)


def default_detector(spark: SparkSession, num_examples: int = 12_000) -> PiiDetector:
    """Train a detector on ``num_examples`` synthetic examples."""
    return train_detector(generate_synthetic_examples(spark, num_examples))


def detect_pii(documents: DataFrame, detector: PiiDetector) -> DataFrame:
    """Return each input row's ``doc_id`` and ``spans``, sorted by start, then ``PII_KINDS`` order.

    Each span has ``start`` and exclusive ``end`` offsets in code points, a ``kind``, a
    ``probability`` and a ``certain`` flag. Spans may overlap, but a model-predicted span is never
    contained in another span. Null and empty texts have no spans.
    """
    annotated = _with_spans(documents.select("doc_id", "text"), detector, "spans")
    return annotated.select(F.col("doc_id").cast("long"), "spans")


def redact(documents: DataFrame, detector: PiiDetector) -> DataFrame:
    """Replace PII in ``text`` with placeholders such as ``<EMAIL>``, keeping all rows and columns.

    Overlapping spans share one placeholder. Texts without PII, including nulls, are unchanged.
    """
    spans_col = unique_column_name(documents)

    def format_placeholder(span: Column) -> Column:
        return F.format_string("<%s>", F.upper(span["kind"]))

    def redact_text(spans: Column) -> Column:
        replaced = replace_spans(
            F.split(sanitize_text(), ""), spans, format_placeholder
        )
        return F.when(F.size(spans) > 0, replaced).otherwise(F.col("text"))

    annotated = _with_spans(documents, detector, spans_col)
    return annotated.withColumn(
        "text", evaluate_once(F.col(spans_col), redact_text)
    ).drop(spans_col)


def _with_spans(
    documents: DataFrame, detector: PiiDetector, spans_col: str
) -> DataFrame:
    def add_features(candidate: Column) -> Column:
        return candidate.withField(
            "features", F.when(~candidate["certain"], extract_features(candidate))
        )

    # The leading struct fields set the sort order: by start, longest first, then certain first.
    scored = F.expr(
        f"""transform({spans_col}, c -> struct(
            c.start, -c.end AS longest, NOT c.certain AS doubtful, c.end, c.kind, c.certain,
            if(c.certain, 1D, {detector.probability_sql("c.features")}) AS probability))"""
    )

    def meets_threshold(span: Column) -> Column:
        return (
            span["probability"] >= F.lit(detector.thresholds)[kind_index(span["kind"])]
        )

    def to_sortable_span(span: Column) -> Column:
        fields = (
            span[field].alias(field)
            for field in ("end", "kind", "probability", "certain")
        )
        return F.struct(
            span["start"].alias("start"), kind_index(span["kind"]).alias("n"), *fields
        )

    sorted_spans = with_previous_max_end(
        F.sort_array(F.filter(scored, meets_threshold))
    )
    retained_spans = F.filter(
        sorted_spans, lambda span: span["certain"] | (span["end"] > span["reach"])
    )
    spans = F.sort_array(F.transform(retained_spans, to_sortable_span))
    with_candidates = documents.withColumn(
        spans_col, F.transform(evaluate_once(sanitize_text(), propose), add_features)
    )
    return with_candidates.withColumn(
        spans_col, F.transform(spans, lambda span: span.dropFields("n"))
    )


def _min_cost_threshold(
    probabilities: np.ndarray, y_true: np.ndarray, false_negative_cost: float
) -> float:
    """Return the lowest-cost threshold, breaking ties by distance to the Bayes-optimal one."""
    bayes_threshold = 1 / (1 + false_negative_cost)

    def compute_cost(threshold: float) -> tuple[float, float]:
        y_pred = probabilities >= threshold
        return false_negative_cost * np.sum(y_true & ~y_pred) + np.sum(
            y_pred & ~y_true
        ), abs(threshold - bayes_threshold)

    return min(
        [bayes_threshold, *np.linspace(0.05, 0.95, 19).tolist()], key=compute_cost
    )
