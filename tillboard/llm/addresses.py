"""Extract and normalize URL components. The URL scheme is optional."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_URL_PATTERN = (
    r"(?s)^\s*+(?:(?:[A-Za-z][A-Za-z0-9+.-]*+:)?//)?(?:[^/?#]*@)?([^/?#]*+)([^?#]*+)"
)

# Common second-level domains under country-code TLDs, such as "co" in example.co.uk.
_SECOND_LEVEL_DOMAINS = "ac|co|com|edu|go|gob|gov|ne|net|or|org"
_PUBLIC_SUFFIX_PATTERN = rf"(?:(?:{_SECOND_LEVEL_DOMAINS})\.[a-z]{{2}}|[^.]++)$"


def extract_host(url: Column) -> Column:
    """Return the lowercase host without user info, port or trailing dot, or null if missing."""
    authority = F.lower(F.regexp_extract(url, _URL_PATTERN, 1))
    return F.nullif(
        F.regexp_replace(F.trim(authority), r"\.?(?::[0-9]*+)?$", ""), F.lit("")
    )


def extract_path_segments(url: Column) -> Column:
    """Return the percent-decoded path segments, with empty and dot segments resolved."""
    path = F.replace(
        F.trim(F.regexp_extract(url, _URL_PATTERN, 2)), F.lit("+"), F.lit("%2B")
    )

    def resolve_segment(segments: Column, segment: Column) -> Column:
        return (
            F.when(segment.isin("", "."), segments)
            .when(
                segment == "..",
                F.slice(segments, 1, F.greatest(F.size(segments) - 1, F.lit(0))),
            )
            .otherwise(F.array_append(segments, segment))
        )

    decoded = F.coalesce(F.try_url_decode(path), path)
    return F.aggregate(
        F.split(decoded, "/"), F.array().cast("array<string>"), resolve_segment
    )


def extract_registered_domain(host: Column) -> Column:
    """Return the registered domain, such as example.co.uk for www.example.co.uk."""
    return F.coalesce(
        F.regexp_substr(host, F.lit(rf"(?<![^.])[^.]++\.{_PUBLIC_SUFFIX_PATTERN}")),
        host,
    )


def extract_tld(host: Column) -> Column:
    """Return the top-level domain (the last label) of a host."""
    return F.substring_index(host, ".", -1)
