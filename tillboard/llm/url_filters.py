"""Point-in-time matching of web captures against the blocklists and allowlists active at fetch time.

Each list is a change log of timestamped entries with these columns:

* ``list_name`` and ``pattern``. A host such as ``example.com`` also matches its subdomains. A host
  with a path, such as ``example.com/forum``, matches that host's URLs by whole-segment prefix.
* ``action``: ``block``, ``allow``, or ``remove`` to delete the pattern from the list.
* ``listed_at``, when the entry takes effect, and a nullable ``expires_at``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillboard.llm.addresses import extract_host, extract_path_segments
from tillboard.llm.frames import persist_result, unique_column_name, workspace
from tillboard.llm.spans import evaluate_once
from tillboard.operators.joins import salted_join, union_by_name
from tillboard.operators.ordered import (
    range_partition,
    with_adjacent_row,
    with_running_sums,
)

# In ascending order of priority, used to break ties between entries.
ACTIONS = ["remove", "allow", "block"]

_RULE_KEY = ["list_name", "pattern"]
_TIMESTAMP_TYPE = "timestamp_ntz"
_BEGINNING, _END = "0001-01-01", "9999-12-31"


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Convert a change log into half-open validity intervals ``[valid_from, valid_to)``.

    An entry is valid until it expires or a newer entry for the same list and pattern supersedes it;
    ``valid_to`` is null if neither happens. ``version`` numbers the entries per list and pattern.
    A null ``listed_at`` defaults to the minimum timestamp, and a null list name to an empty string.
    Entries without a host or a recognized action are dropped, and the rest are deduplicated.
    """
    pattern = F.col("pattern")
    priority = F.array_position(F.lit(ACTIONS), F.lower(F.trim("action")))
    expiry = F.col("expires_at").cast(_TIMESTAMP_TYPE)
    entry = F.struct(
        priority.alias("strength"), expiry.isNull(), expiry.alias("expires_at")
    )
    deduplicated = (
        entries.filter(extract_host(pattern).isNotNull() & (priority > 0))
        .groupBy(
            F.coalesce("list_name", F.lit("")).alias("list_name"),
            F.concat_ws(
                "/", extract_host(pattern), extract_path_segments(pattern)
            ).alias("pattern"),
            _coalesce_timestamp("listed_at", _BEGINNING).alias("valid_from"),
        )
        .agg(F.max(entry).alias("entry"))
    )
    partitioned = range_partition(deduplicated, *_RULE_KEY, "valid_from")
    versioned = with_running_sums(partitioned, _RULE_KEY, version=F.lit(1))
    return with_adjacent_row(
        versioned, ["valid_from"], "newer", _RULE_KEY, following=True
    ).select(
        *_RULE_KEY,
        "version",
        F.element_at(F.lit(ACTIONS), F.col("entry.strength").cast("int")).alias(
            "action"
        ),
        "valid_from",
        F.least("newer.valid_from", "entry.expires_at").alias("valid_to"),
    )


def flag_blocked_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Add ``blocked`` and ``decided_by`` to each capture, based on ``url`` and ``fetched_at``.

    Among entries active at fetch time, the longest matching pattern takes precedence. Ties resolve
    to block, then to the first list by name. ``decided_by`` holds that entry's ``list_name``,
    ``pattern``, ``action``, ``valid_from`` and ``valid_to``. If no entry matches or the URL has no
    host, it is null and the capture is not blocked. A null fetch time is treated as later than any
    date. Existing columns with the two output names are overwritten; all others are preserved.
    """
    with workspace(captures.sparkSession) as persist:
        intervals = persist(build_validity_intervals(entries))
        fetches = captures.select(
            "url", _coalesce_timestamp("fetched_at", _END).alias("time")
        ).distinct()
        candidates = persist(
            salted_join(
                fetches.withColumn(
                    "pattern", F.explode(_candidate_patterns(F.col("url"), intervals))
                ),
                intervals.filter(F.col("version") == 1).select(*_RULE_KEY),
                ["pattern"],
            )
        )
        is_active = F.col("valid_to").isNull() | (F.col("time") < F.col("valid_to"))
        entry = F.struct(*_RULE_KEY, "action", "valid_from", "valid_to")
        precedence = F.struct(
            -F.length("pattern"), F.col("action") != "block", "list_name"
        )
        decisions = persist_result(
            _as_of_join(candidates, intervals)
            .filter(is_active & (F.col("action") != "remove"))
            .groupBy("url", "time")
            .agg(F.min_by(entry, precedence).alias("entry"))
        )

    temp_column = unique_column_name(captures)
    decision = F.col(temp_column)
    join_condition = [
        F.col("url") == decision["url"],
        _coalesce_timestamp("fetched_at", _END) == decision["time"],
    ]
    is_blocked = decision["entry"]["action"].eqNullSafe("block")
    return (
        captures.join(
            decisions.select(F.struct("*").alias(temp_column)), join_condition, "left"
        )
        .withColumns({"blocked": is_blocked, "decided_by": decision["entry"]})
        .drop(temp_column)
    )


def _coalesce_timestamp(column: str, default: str) -> Column:
    return F.coalesce(
        F.col(column).cast(_TIMESTAMP_TYPE), F.lit(default).cast(_TIMESTAMP_TYPE)
    )


def _candidate_patterns(url: Column, intervals: DataFrame) -> Column:
    """Return a URL's host suffixes and path prefixes, up to the maximum listed pattern depth."""
    max_depth = (
        intervals.agg(F.max(F.regexp_count("pattern", F.lit("[./]")) + 1)).first()[0]
        or 1
    )
    depths = F.sequence(F.lit(1), F.lit(max_depth))

    def build_patterns(parsed_url: Column) -> Column:
        host = parsed_url["host"]
        path = parsed_url["path"]
        dot = F.lit(".")
        host_suffixes = F.transform(
            depths, lambda n: F.call_function("substring_index", host, dot, -n)
        )
        path_prefixes = F.transform(
            depths, lambda n: F.concat_ws("/", host, F.slice(path, 1, n))
        )
        return F.when(host.isNotNull(), F.array_union(host_suffixes, path_prefixes))

    return evaluate_once(
        F.struct(
            extract_host(url).alias("host"), extract_path_segments(url).alias("path")
        ),
        build_patterns,
    )


def _as_of_join(candidates: DataFrame, intervals: DataFrame) -> DataFrame:
    """Join each candidate to its rule's latest interval starting at or before the fetch time.

    Candidates and interval starts are unioned and sorted, and the running count of starts gives the
    version to join on. This spreads a skewed host across range partitions and avoids a cross product
    of its captures and entries.
    """
    starts = intervals.select(
        *_RULE_KEY, F.col("valid_from").alias("time"), F.lit(1).alias("begins")
    )
    events = union_by_name([starts, candidates.withColumn("begins", F.lit(0))])
    partitioned = range_partition(events, *_RULE_KEY, "time", F.desc("begins"), "url")
    versioned = with_running_sums(partitioned, _RULE_KEY, version="begins").filter(
        F.col("begins") == 0
    )
    return versioned.join(intervals, [*_RULE_KEY, "version"])
