"""Candidate span generation and feature extraction for PII detection.

Patterns use possessive quantifiers and match only from the start of a character run, so matching
takes linear time and constant stack space on any input.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillboard.llm.spans import evaluate_once, find_matches

PII_KINDS = ["email", "ip", "card", "phone", "iban", "ssn"]


class CandidateGenerator(NamedTuple):
    """A regex for candidates of one PII kind, run only if the cheap ``sign`` prefilter matches.

    Matches of a ``strict`` pattern that pass validation for their kind are PII in any context.
    """

    kind: str
    sign: str
    pattern: str
    strict: bool = False


_DIGIT = "[0-9]"
_AT = "@"
_SPELLED = r"[\[(][aA][tT][\])]| (?:dot|DOT) "
_EMAIL_LOCAL_CHAR = "[A-Za-z0-9._%+-]"
_DOMAIN_LABEL = "[A-Za-z0-9-]++"

GENERATORS = [
    CandidateGenerator(
        "email",
        _AT,
        rf"(?:\G|(?<!{_EMAIL_LOCAL_CHAR})){_EMAIL_LOCAL_CHAR}++@{_DOMAIN_LABEL}(?:\.{_DOMAIN_LABEL})++",
        True,
    ),
    CandidateGenerator("ip", _DIGIT, r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", True),
    CandidateGenerator("card", _DIGIT, r"[0-9](?:[ -]?+[0-9])++", True),
    CandidateGenerator("phone", _DIGIT, r"\+[0-9][ ().0-9-]+[0-9]", True),
    CandidateGenerator(
        "email", _AT, r"(?U)(?<![\w.%+-])[\w.%+-]++ ?@ ?[\w-]++(?:\.[\w-]++)*+"
    ),
    CandidateGenerator(
        "email",
        _SPELLED,
        rf"(?i)(?<!{_EMAIL_LOCAL_CHAR}){_EMAIL_LOCAL_CHAR}++(?: ?[\[(]at[\])] ?| at ){_DOMAIN_LABEL}"
        rf"(?:(?:\.| dot | ?[\[(]dot[\])] ?){_DOMAIN_LABEL})++",
    ),
    CandidateGenerator(
        "ip", _DIGIT, r"(?i)(?<![\w:])[0-9a-f]{1,4}+(?:::?+[0-9a-f]{1,4}+){2,7}+"
    ),
    CandidateGenerator(
        "card", _DIGIT, r"(?<![0-9])[0-9]{4}(?:[ .-]?+[0-9]{3,6}+){2,3}(?![0-9])"
    ),
    CandidateGenerator(
        "phone", _DIGIT, r"\(?(?<![0-9])[0-9](?:[ ()./-]{0,2}+[0-9]){6,}+"
    ),
    CandidateGenerator(
        "iban", _DIGIT, r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}+(?: ?[0-9]{1,3})?+"
    ),
    CandidateGenerator(
        "ssn", _DIGIT, r"(?<![0-9])[0-9]{3}[ -]?[0-9]{2}[ -]?[0-9]{4}(?![0-9])"
    ),
]

# Format features: the number of matches of each pattern in the span.
_COUNT_FEATURE_PATTERNS = [
    *("[0-9]", "[0-9]+", r"\p{L}", " ", r"\.", "-", "/", ":", "::", r"\(", "(?i)dot"),
    *(
        "^0",
        "^1",
        "^[3-6]",
        "[0-9]{4,}+",
        "(?i)[0-9a-f]{3,}+",
        r"(?i)\W(?:com|org|net|[a-z]{2})$",
    ),
    r"(?:19|20)[0-9]{2}[./-][01][0-9][./-]|[0-3]?[0-9][./-](?:19|20)[0-9]{2}\b",
]

# Format features: the length of each pattern's first match in the span.
_LENGTH_FEATURE_PATTERNS = [".*", "[0-9]+", "(?<![0-9])[0-9]++$"]

# Context features: keywords and adjacent characters before and after the span.
_LEFT_CONTEXT_PATTERNS = [
    r"(?i)mail|write to|contact|courriel|correo",
    r"(?i)\bip|client|host|logged|connect",
    r"(?i)card|visa|amex|karte|carte|tarjeta|paid|payment",
    r"(?i)phone|\bt[eé]l\b|tel[eé]f|call|mobile|fax|cell|handy",
    r"(?i)iban|account|konto|transfer|cuenta|compte",
    r"(?i)ssn|social security|taxpayer",
    r"(?i)order|invoice|track|isbn|serial|\bref|build|version|total|price|date|time|page|part\b",
    r"[\p{L}_]\z",
    r"[$€£#=/]\z",
]
_RIGHT_CONTEXT_PATTERNS = [
    r"^[\p{L}_]",
    r"(?i)^ ?(?:%|€|usd|eur|km|kg|ms|bytes|people|items)",
]


def propose(text: Column) -> Column:
    """Return all candidate spans with their ``kind`` and ``certain`` flag. Spans may overlap."""
    prefilters = sorted({generator.sign for generator in GENERATORS})
    generators = F.array(
        *(
            F.struct(
                *(
                    F.lit(value).alias(name)
                    for name, value in generator._asdict().items()
                )
            )
            for generator in GENERATORS
        )
    )

    def find_candidates(generator: Column) -> Column:
        def annotate_match(match: Column) -> Column:
            is_certain = generator["strict"] & _passes_validation(
                generator["kind"], match["value"]
            )
            return match.withField("kind", generator["kind"]).withField(
                "certain", is_certain
            )

        return F.transform(find_matches(text, generator["pattern"]), annotate_match)

    def run_generators(matched_prefilters: Column) -> Column:
        active_generators = F.filter(
            generators,
            lambda generator: F.array_contains(matched_prefilters, generator["sign"]),
        )
        return F.flatten(F.transform(active_generators, find_candidates))

    return evaluate_once(
        F.array(*(F.when(text.rlike(pattern), pattern) for pattern in prefilters)),
        run_generators,
    )


def kind_index(kind: Column) -> Column:
    """Return the zero-based index of ``kind`` in ``PII_KINDS``."""
    return F.array_position(F.lit(PII_KINDS), kind).cast("int") - 1


def extract_features(candidate: Column) -> Column:
    """Return a candidate's format and context features as an array of integers from 0 to 63."""
    value = candidate["value"]
    features = [
        *(candidate["kind"] == kind for kind in PII_KINDS),
        _is_card_number(value),
        *(F.regexp_count(value, F.lit(pattern)) for pattern in _COUNT_FEATURE_PATTERNS),
        *(
            F.length(F.regexp_extract(value, pattern, 0))
            for pattern in _LENGTH_FEATURE_PATTERNS
        ),
        *(candidate["before"].rlike(pattern) for pattern in _LEFT_CONTEXT_PATTERNS),
        *(candidate["after"].rlike(pattern) for pattern in _RIGHT_CONTEXT_PATTERNS),
    ]
    int_features = F.array(*(feature.cast("int") for feature in features))
    return F.transform(int_features, lambda feature: F.least(feature, F.lit(63)))


def _passes_validation(kind: Column, value: Column) -> Column:
    has_valid_octets = F.forall(
        F.split(value, r"\."), lambda octet: octet.try_cast("double") <= 255
    )
    return (
        F.when(kind == "ip", has_valid_octets)
        .when(kind == "card", _is_card_number(value))
        .when(kind == "phone", F.length(_extract_digits(value)).between(9, 15))
        .otherwise(True)
    )


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]+", "")


def _is_card_number(value: Column) -> Column:
    """Return whether the value has 12 to 19 digits and passes the Luhn check."""

    def compute_luhn_term(digit: Column, index: Column) -> Column:
        product = digit.cast("int") * (index % 2 + 1)
        return F.when(product > 9, product - 9).otherwise(product)

    terms = F.transform(
        F.split(F.reverse(_extract_digits(value)), ""), compute_luhn_term
    )
    checksum = F.aggregate(terms, F.lit(0), lambda acc, x: acc + x)
    return F.when(
        F.length(_extract_digits(value)).between(12, 19), checksum % 10 == 0
    ).otherwise(False)
