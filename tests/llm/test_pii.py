"""PII detection and redaction tests. All addresses, numbers and accounts are synthetic."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import EDGE_CASE_ROWS, documents, read_parquet_rows
from tests.support import row_multiset, get_physical_plan, collect_tuples
from tillboard.llm import queries
from tillboard.llm.pii import default_detector, detect_pii, redact, train_detector
from tillboard.llm.pii_examples import generate_synthetic_examples


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value):
    luhn_products = (
        digit * (1 + i % 2) for i, digit in enumerate(extract_digits(value)[::-1])
    )
    return (
        12 <= len(extract_digits(value)) <= 19
        and sum(sum(divmod(n, 10)) for n in luhn_products) % 10 == 0
    )


RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(float, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def brute_force_pii_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return tuple(sorted(spans, key=lambda span: span[1]))


def spans_to_tuples(spans):
    return tuple((span["kind"], span["start"], span["end"]) for span in spans)


@pytest.fixture(scope="module")
def detector(spark):
    return default_detector(spark)


def test_rule_based_spans_match_reference_regexes(spark, detector):
    fragments = [
        "a",
        "é",
        "😀",
        "@",
        ".",
        "-",
        "_",
        " ",
        "+",
        "(",
        "\n",
        "0",
        "1",
        "255",
        "256",
        "007",
    ]
    fragments += ["a@b.c", "1.2.3.4", "4111 1111 1111 1111", "+1 (202) 555-0100"]
    rng = random.Random(1)
    rows = [
        (n, "".join(rng.choices(fragments, k=rng.randrange(25)))) for n in range(1500)
    ]
    rows += [(-1, "a@b.c_d@e.f"), (-2, "1.1.1.1 é a@b.co, " * 3000), *EDGE_CASE_ROWS]
    result = detect_pii(documents(spark, rows), detector)
    rule_spans = [
        (doc_id, spans_to_tuples(s for s in spans if s["certain"]))
        for doc_id, spans in collect_tuples(result)
    ]
    assert row_multiset(rule_spans) == row_multiset(
        (doc_id, brute_force_pii_spans(text)) for doc_id, text in rows
    )
    assert not re.search("Python|Pandas|InArrow|Exchange", get_physical_plan(result))


def test_long_repeats_avoid_regex_backtracking_and_stack_overflow(spark, detector):
    fragments = ["1", "1 ", "1.", "a", "a.", "+1", "a@", "f:", "1a "]
    rows = [
        (n, fragment * 100_000 + " ; @ (at) x@y.z")
        for n, fragment in enumerate(fragments)
    ]
    for doc_id, spans in collect_tuples(detect_pii(documents(spark, rows), detector)):
        text_length = len(rows[doc_id][1])
        assert spans_to_tuples(spans)[-1] == ("email", text_length - 5, text_length)


def test_tree_model_detects_additional_spans_by_format_and_context(spark, detector):
    redactions = {
        "Ring (415) 555-0132 today": "Ring <PHONE> today",
        "My mobile is 4155550132.": "My mobile is <PHONE>.",
        "jane [at] example [dot] com 😀 jane@example.com": "<EMAIL> 😀 <EMAIL>",
        "SSN 078-05-1120, IBAN DE89 3704 0044 0532 0130 00": "SSN <SSN>, IBAN <IBAN>",
        "from 2001:db8:85a3:8d3:1319:8a2e:370:7348": "from <IP>",
        "card 4111 1111 1111 1112": "card <CARD>",
        "+1 202 555 0100@example.com": "<PHONE>",
    }
    non_pii_texts = [
        "order 41555501",
        "on 2024-01-15 at 12:30:45",
        "ISBN 978-3-16-148410-0",
    ]
    non_pii_texts += ["3.1415926"]
    rows = [*enumerate([*redactions, *non_pii_texts]), *EDGE_CASE_ROWS]
    docs = documents(spark, rows)
    result = redact(docs, detector)
    assert result.columns == docs.columns
    expected = [(doc_id, redactions.get(text, text)) for doc_id, text in rows]
    assert row_multiset(result.select("doc_id", "text")) == row_multiset(expected)


def test_precision_recall_and_calibration_on_holdout_set(spark, detector):
    holdout_df = generate_synthetic_examples(spark, 15_000).exceptAll(
        generate_synthetic_examples(spark, 12_000)
    )
    holdout_df = holdout_df.withColumn("doc_id", F.xxhash64("text"))
    expected = {
        (doc_id, *span)
        for _, spans, doc_id in collect_tuples(holdout_df)
        for span in spans_to_tuples(spans)
    }
    predicted = {
        (doc_id, *spans_to_tuples([span])[0]): span["probability"]
        for doc_id, spans in collect_tuples(detect_pii(holdout_df, detector))
        for span in spans
    }
    precision, recall = (
        len(expected & set(predicted)) / len(spans) for spans in (predicted, expected)
    )
    assert precision > 0.9 and recall > 0.95
    assert sum(predicted.values()) / len(predicted) == pytest.approx(
        precision, abs=0.05
    )


def test_empty_tables(spark, detector):
    assert collect_tuples(redact(documents(spark, []), detector)) == []
    untrained_detector = train_detector(generate_synthetic_examples(spark, 0))
    result = redact(
        documents(spark, [(1, "a@b.org (415) 555-0132")]), untrained_detector
    )
    assert result.first()["text"] == "<EMAIL> (415) 555-0132"


def test_counts_and_digests_match_brute_force_on_sample(spark, sample):
    texts = dict(read_parquet_rows(sample, "documents", "doc_id", "text"))
    result = collect_tuples(queries.personal_data(spark, sample))
    assert len(result) == len(texts)
    for doc_id, *counts, digest, spans in result:
        expected_spans = brute_force_pii_spans(texts[doc_id])
        serialized_spans = [":".join(map(str, span)) for span in expected_spans]
        assert counts == [
            Counter(kind for kind, *_ in expected_spans)[kind] for kind in RULES
        ]
        assert digest == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        assert [
            span for span in spans.split(",") if span in serialized_spans
        ] == serialized_spans
        assert re.search("[0-9@]", texts[doc_id]) or not spans
