"""Column expressions for finding and replacing text spans using only built-in Spark functions."""

from __future__ import annotations

import operator
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Maximum number of context characters returned on each side of a match.
CONTEXT_CHARS = 32


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` once however often it is referenced.

    Spark does not eliminate common subexpressions inside lambdas. It may even inline a named column
    into one, where it would be re-evaluated for every element.
    """
    return F.transform(F.array(value), func)[0]


def exclusive_scan(
    values: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """Compute the exclusive prefix scan of an integer array, with an initial value of 0.

    Each append copies the array, so the values are processed in blocks of about sqrt(n).
    """

    def scan(items: Column, initial: Column) -> Column:
        def accumulate(acc: Column, x: Column) -> Column:
            return F.array_append(acc, combine(F.element_at(acc, -1), x))

        return F.slice(
            F.aggregate(items, F.array(initial), accumulate), 1, F.size(items)
        )

    def split_into_blocks(items: Column) -> Column:
        block_size = F.sqrt(F.size(items)).cast("int") + 1
        starts = F.sequence(F.lit(1), F.size(items) + 1, block_size)
        return F.transform(starts, lambda start: F.slice(items, start, block_size))

    def scan_blocks(blocks: Column) -> Column:
        totals = F.transform(
            blocks, lambda block: F.aggregate(block, F.lit(0), combine)
        )
        return F.flatten(F.zip_with(blocks, scan(totals, F.lit(0)), scan))

    return evaluate_once(evaluate_once(values, split_into_blocks), scan_blocks)


def find_matches(text: Column, pattern: Column) -> Column:
    """Return the leftmost non-overlapping matches of a regex, which must not match an empty string.

    Each match is a struct with ``start`` and ``end`` offsets in code points, the matched ``value``,
    and the context ``before`` and ``after`` it, which never extends into an adjacent match.
    """

    def locate_matches(parts: Column) -> Column:
        values, gaps = parts["values"], parts["gaps"]

        def build_match(gap_start: Column, i: Column) -> Column:
            start = gap_start + F.length(gaps[i])
            return F.struct(
                start.alias("start"),
                (start + F.length(values[i])).alias("end"),
                values[i].alias("value"),
                F.right(gaps[i], F.lit(CONTEXT_CHARS)).alias("before"),
                F.left(gaps[i + 1], F.lit(CONTEXT_CHARS)).alias("after"),
            )

        lengths = F.transform(
            values, lambda value, i: F.length(gaps[i]) + F.length(value)
        )
        return F.transform(exclusive_scan(lengths, operator.add), build_match)

    values = F.regexp_extract_all(text, pattern, 0)
    gaps = F.split(text, pattern)
    return evaluate_once(
        F.struct(values.alias("values"), gaps.alias("gaps")), locate_matches
    )


def with_previous_max_end(spans: Column) -> Column:
    """Add a ``reach`` field, the maximum ``end`` of preceding spans, to spans sorted by ``start``."""

    def add_max_end(sorted_spans: Column) -> Column:
        max_ends = exclusive_scan(
            sorted_spans["end"], lambda acc, x: F.greatest(acc, x)
        )
        return F.zip_with(
            sorted_spans,
            max_ends,
            lambda span, max_end: span.withField("reach", max_end),
        )

    return evaluate_once(spans, add_max_end)


def replace_spans(
    tokens: Column, spans: Column, replacement: Callable[[Column], Column]
) -> Column:
    """Concatenate an array of strings, substituting ``replacement(span)`` for each span.

    Spans must be sorted by ``start``. Overlapping spans are replaced once, using the first span.
    """

    def rebuild_text(items: Column) -> Column:
        def join_slice(start: Column, end: Column) -> Column:
            return F.array_join(F.slice(items, start + 1, end - start), "")

        def render_span(span: Column) -> Column:
            fragment = F.concat(
                join_slice(span["reach"], span["start"]), replacement(span)
            )
            return F.when(span["start"] >= span["reach"], fragment)

        tail = join_slice(
            F.coalesce(F.array_max(spans["end"]), F.lit(0)), F.size(items)
        )
        return F.concat(
            F.array_join(F.transform(with_previous_max_end(spans), render_span), ""),
            tail,
        )

    return evaluate_once(tokens, rebuild_text)
