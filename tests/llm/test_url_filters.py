"""The URLs and blocklists in these tests are synthetic."""

from __future__ import annotations

import random
from datetime import datetime

from pyspark.sql import functions as F

from tests.llm.corpus import with_clashing_columns
from tests.support import row_multiset, create_df, collect_tuples
from tillboard.llm.addresses import (
    extract_registered_domain,
    extract_host,
    extract_path_segments,
)
from tillboard.llm.url_filters import (
    ACTIONS,
    flag_blocked_captures,
    build_validity_intervals,
)

TIMESTAMP_TYPE = "timestamp_ntz"
ENTRY_SCHEMA = dict(
    list_name="string",
    pattern="string",
    action="string",
    listed_at=TIMESTAMP_TYPE,
    expires_at=TIMESTAMP_TYPE,
)


def day(number):
    return number and datetime(2024, 3, number, 2, 30)


def create_captures_df(spark, rows):
    return with_clashing_columns(
        create_df(spark, rows, url="string", fetched_at=TIMESTAMP_TYPE)
    )


def create_entries_df(spark, rows):
    return with_clashing_columns(create_df(spark, rows, **ENTRY_SCHEMA))


def brute_force_match_url(url, fetched_at, changelog):
    """Replay the changelog up to ``fetched_at`` and select the most specific active match."""
    fetched_at = fetched_at or datetime(9000, 1, 1)
    host = (url or "").split("/")[0]
    state = {}

    def sort_key(entry):
        return (
            entry[3] or datetime.min,
            ACTIONS.index(entry[2]),
            entry[4] or datetime.max,
        )

    for name, pattern, action, start, end in sorted(changelog, key=sort_key):
        is_match = f".{host}".endswith(f".{pattern}") or f"{url}/".startswith(
            f"{pattern}/"
        )
        if is_match and (start or datetime.min) <= fetched_at:
            state[name or "", pattern] = (
                action if fetched_at < (end or datetime.max) else "remove"
            )
    active_entries = [
        (*key, action) for key, action in state.items() if action != "remove"
    ]
    best_match = min(
        active_entries,
        key=lambda e: (-len(e[1]), e[2] != "block", e[0]),
        default=(None,) * 3,
    )
    return best_match[2] == "block", *best_match


def test_normalizes_url_components(spark):
    cases = {
        " HTTPS://me:pw@WWW.Ex.co.uk.:8080/a//%62+/./x/../c?d/e#f": (
            "www.ex.co.uk",
            "ex.co.uk",
            ["a", "b+", "c"],
        ),
        "ex.com/100%/@me": ("ex.com", "ex.com", ["100%", "@me"]),
        "//localhost?q=a@b": ("localhost", "localhost", []),
        "http:///..": (None, None, []),
    }
    url = F.col("url")
    df = create_df(spark, [(case,) for case in cases], url="string")
    components_df = df.select(
        extract_host(url),
        extract_registered_domain(extract_host(url)),
        extract_path_segments(url),
    )
    assert collect_tuples(components_df) == list(cases.values())


def test_builds_validity_intervals_from_changelog(cluster):
    changelog = [
        ("spam", "http://Ex.com/", "block", day(1), None),
        ("spam", "ex.com", " Block", day(1), None),
        ("spam", "ex.com", "remove", day(4), None),
        ("spam", "ex.com", "block", day(6), day(8)),
        ("spam", None, "block", day(1), None),
        ("spam", "ex.com", None, day(2), None),
    ]
    assert sorted(
        row[2:]
        for row in collect_tuples(
            build_validity_intervals(create_entries_df(cluster, changelog))
        )
    ) == [
        (1, "block", day(1), day(4)),
        (2, "remove", day(4), day(6)),
        (3, "block", day(6), day(8)),
    ]


def test_blocked_flags_match_changelog_replay(cluster):
    rng = random.Random(1)
    days = [None, *range(1, 14)]
    patterns = [
        "ex.com",
        "a.ex.com",
        "b.a.ex.com",
        "ex.com/p",
        "ex.com/p/q",
        "a.ex.com/p",
        "org",
    ]
    column_choices = [
        ["ads", "spam", None],
        patterns,
        ACTIONS,
        *[list(map(day, days))] * 2,
    ]
    changelog = [tuple(map(rng.choice, column_choices)) for _ in range(90)]
    urls = [
        *patterns,
        "ex.com/pq",
        "flex.com",
        "x.org/p",
        "ex.com" + "/p" * 5000,
        "",
        None,
        None,
    ]
    rows = [(url, day(number)) for url in urls for number in days]

    captures_df = create_captures_df(cluster, rows).withColumn("blocked", F.lit("old"))
    result = flag_blocked_captures(
        captures_df, create_entries_df(cluster, changelog + changelog[:9])
    )
    assert result.columns == [*captures_df.columns, "decided_by"]
    actual = result.select("url", "fetched_at", "blocked", "decided_by.*")
    expected = [(*row, *brute_force_match_url(*row, changelog)) for row in rows]
    assert row_multiset(row[:6] for row in collect_tuples(actual)) == row_multiset(
        expected
    )
    assert {row[5] for row in expected} == {"allow", "block", None}


def test_skewed_host_does_not_cause_join_explosion(cluster):
    timestamp = F.timestamp_add(
        "SECOND", F.col("id"), F.lit("2024-01-01").cast(TIMESTAMP_TYPE)
    )
    action = F.when(F.col("id") % 4 == 0, "block").otherwise("remove")
    ids_df = cluster.range(200_000)
    entries_df = ids_df.select(
        F.lit("spam"), F.lit("ex.com"), action, timestamp, F.lit(None)
    ).toDF(*ENTRY_SCHEMA)
    captures_df = ids_df.select(F.concat(F.lit("ex.com/"), "id"), timestamp).toDF(
        "url", "fetched_at"
    )
    assert (
        flag_blocked_captures(captures_df, entries_df).filter("blocked").count()
        == 50_000
    )


def test_empty_tables(spark):
    entries_df = create_entries_df(spark, [("spam", "ex.com", "block", None, None)])
    assert (
        collect_tuples(flag_blocked_captures(create_captures_df(spark, []), entries_df))
        == []
    )
    result = flag_blocked_captures(
        create_captures_df(spark, [("ex.com", day(1))]), create_entries_df(spark, [])
    )
    assert collect_tuples(result.select("blocked", "decided_by")) == [(False, None)]
