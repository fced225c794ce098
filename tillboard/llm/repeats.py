"""Exact substring deduplication using a sparse suffix array built by prefix doubling.

Ranking every suffix would shuffle on the order of 100x the corpus size. For a 200-byte threshold:

1. Each 200-byte window selects its minimizer, the 100-byte substring with the smallest hash, as its
   *core*. Identical windows select identical cores and adjacent windows usually share one, so about
   one suffix in 50 is sampled. Cores with a unique hash are dropped.
2. Prefix doubling ranks the remaining suffixes by their first 25, 50 and 100 bytes.
3. The final doubling, to 200 bytes, extends the cores in both directions. For each split of the
   remaining 100 bytes between the left and right flanks, equal pairs of flank ranks identify
   duplicate windows. All suffixes with the same core are processed in one task. To handle skew, hot
   cores are first extended and reranked, which spreads their suffixes across tasks.

Identical texts are detected by SHA-256 and processed once. Otherwise, hashes are used only for
sampling and pruning, and every match is verified by comparing bytes.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillboard.llm.frames import (
    Batches,
    ColumnBatches,
    Store,
    persist_result,
    map_batches,
    select_texts,
    workspace,
)
from tillboard.llm.spans import evaluate_once
from tillboard.llm.suffix_ranks import rank_prefixes, rerank
from tillboard.llm.texts import (
    PackedTexts,
    lengths_to_bounds,
    split_batches,
    hash_spans,
    is_duplicated,
    to_list_array,
    get_segment_ids,
    concat_ranges,
    is_run_start,
    rebatch_by_group,
)
from tillboard.operators.joins import salted_join, union_by_name, count_copies
from tillboard.session import get_shuffle_partitions

# A core is a hot key if its suffix count exceeds this or half the average partition size.
GROUP_ROWS = 100_000
# Lower bound on the hot key threshold, unless the caller passes a smaller ``group_rows``.
SMALL_GROUP_ROWS = 128
# Maximum number of classes that the windows around a hot core are split into.
NUM_WINDOW_CLASSES = 11

SEGMENT_BYTES = 2**16

_CORES_SCHEMA = "digest binary, offset int, lead int, trail int, hash long"
_POSITIONS_TYPE = "array<struct<offset:int,lead:int,trail:int,settled:boolean>>"
_SPANS_SCHEMA = "digest binary, start int, end int"
_RESULT_SCHEMA = (
    "doc_id long, n_bytes long, spans array<struct<start:long,end:long>>, kept binary"
)


def remove_repeats(
    documents: DataFrame,
    length: int = 200,
    doublings: int = 3,
    group_rows: int = GROUP_ROWS,
) -> DataFrame:
    """Remove every byte covered by a ``length``-byte substring that occurs more than once.

    All occurrences are removed, within and across documents, including overlapping ones. Matches
    never cross document boundaries. Returns one row per input row with ``doc_id``, ``n_bytes``, the
    merged removed ``spans`` (``start`` and exclusive ``end``) and the ``kept`` bytes. A span
    boundary may split a multi-byte character.

    Nothing is removed from null or short texts. Ids are ignored, so duplicate rows count as
    duplicate texts. ``doublings`` and ``group_rows`` affect performance only, not the result.
    """
    seed_length = length >> doublings
    if doublings < 1 or seed_length < 1:
        raise ValueError(f"{length} bytes cannot be reached in {doublings} doublings")
    core = seed_length << (doublings - 1)
    flank = length - core

    text = F.col("text").cast("binary")
    digest = F.substring(F.unhex(F.sha2(text, 256)), 1, 16)
    texts = select_texts(documents).withColumns({"text": text, "digest": digest})

    with workspace(documents.sparkSession) as store:
        sampled = _sample_suffixes(texts, core, flank, store)
        suffixes = sampled.filter(F.col("context").isNotNull())
        lead = F.col("lead")
        cores = suffixes.select(
            "position", F.substring("context", lead + 1, core).alias("bytes")
        )
        ranks = rank_prefixes(cores, seed_length, doublings - 1, store)
        contexts = suffixes.join(ranks, "position").select(
            "digest",
            "offset",
            "rank",
            F.substring("context", 1, lead).alias("left"),
            F.substring("context", lead + core + 1, flank).alias("right"),
        )
        confirmed_spans = sampled.filter(F.col("context").isNull()).select(
            "digest", "start", "end"
        )
        spans = union_by_name(
            [
                confirmed_spans,
                _find_repeated_spans(contexts, ranks, core, flank, group_rows, store),
            ]
        )
        span_list = F.collect_list(F.struct("start", "end")).alias("spans")
        spans_by_digest = persist_result(spans.groupBy("digest").agg(span_list))

    return map_batches(
        texts.join(spans_by_digest, "digest", "left"), _remove_spans, _RESULT_SCHEMA
    )


def _sample_suffixes(
    texts: DataFrame, core: int, flank: int, store: Store
) -> DataFrame:
    """Return candidate duplicate cores, each with a ``context`` covering the windows that chose it.

    Rows with a null context are confirmed repeats: a duplicate text or a periodic region.
    """
    with workspace(texts.sparkSession) as temp_store:
        # Split long texts into overlapping segments so that each window falls in exactly one.
        segment_starts = F.explode(
            F.sequence(F.lit(0), F.length("text"), F.lit(SEGMENT_BYTES))
        )
        segment = F.substring(
            "text", F.col("origin") + 1, SEGMENT_BYTES + core + flank - 1
        )
        segments = texts.withColumn("origin", segment_starts).withColumn(
            "text", segment
        )
        cores = temp_store(
            map_batches(
                segments, partial(_select_cores, core=core, flank=flank), _CORES_SCHEMA
            )
        )
        is_periodic = F.col("hash").isNull()
        location = F.struct(
            "offset", "lead", "trail", F.col("rank").isNull().alias("settled")
        )
        candidates = (
            union_by_name(
                [
                    rerank(cores.filter(~is_periodic), ["hash"], temp_store),
                    cores.filter(is_periodic),
                ]
            )
            .groupBy("digest")
            .agg(F.sort_array(F.collect_set(location)).alias("places"))
        )
        # Deduplicate the texts and attach their core locations in a single shuffle.
        first_values = (
            F.first(name, ignorenulls=True).alias(name) for name in ("text", "places")
        )
        distinct_texts = (
            union_by_name([texts, candidates])
            .groupBy("digest")
            .agg(*first_values, F.count("text").alias("n"))
        )

        text_length = F.length("text")
        full_span = F.array(
            F.struct(F.lit(0), F.lit(0), text_length - core, F.lit(True))
        ).cast(_POSITIONS_TYPE)
        duplicate_span = F.when(
            (F.col("n") > 1) & (text_length >= core + flank), full_span
        )
        locations = F.flatten(F.array_compact(F.array("places", duplicate_span)))
        # Extract contexts before exploding, otherwise every row would carry the full text.
        contexts = evaluate_once(
            F.col("text"), partial(_extract_contexts, locations, core)
        )
        position = F.monotonically_increasing_id()
        return store(
            distinct_texts.select("digest", F.inline(contexts)).withColumn(
                "position", position
            )
        )


def _extract_contexts(places: Column, core: int, text: Column) -> Column:
    def extract_context(location: Column) -> Column:
        offset = location["offset"]
        is_confirmed = location["settled"]
        start = offset - location["lead"]
        end = offset + core + location["trail"]
        return F.struct(
            offset.alias("offset"),
            location["lead"].alias("lead"),
            F.when(is_confirmed, start).alias("start"),
            F.when(is_confirmed, end).alias("end"),
            F.when(~is_confirmed, F.substring(text, start + 1, end - start)).alias(
                "context"
            ),
        )

    return F.transform(places, extract_context)


def _select_cores(batches: Batches, core: int, flank: int) -> ColumnBatches:
    """Select each window's core, with its context length before (``lead``) and after (``trail``)."""
    for chunk in split_batches(batches, SEGMENT_BYTES):
        data, bounds = PackedTexts.of(chunk["text"])
        window_starts = concat_ranges(
            bounds[:-1], np.maximum(np.diff(bounds) - core - flank + 1, 0)
        )
        if not len(window_starts):
            continue
        starts = np.arange(len(data) - core + 1)
        hashes = hash_spans(data, starts, starts + core).view(np.int64)
        # Pack the start offset into the low 32 bits so the sliding minimum also gives the argmin.
        minima, width = hashes >> 32 << 32 | starts, 1
        while width <= flank:
            step = min(width, flank + 1 - width)
            minima = np.minimum(minima[:-step], minima[step:])
            width = width + step
        core_starts = minima[window_starts] & 0xFFFFFFFF
        first_windows = np.flatnonzero(is_run_start(core_starts))
        last_windows = np.append(first_windows[1:], len(core_starts)) - 1
        core_starts = core_starts[first_windows]
        row_indices = np.searchsorted(bounds, core_starts, "right") - 1
        lead = core_starts - window_starts[first_windows]
        trail = window_starts[last_windows] + flank - core_starts

        # Periodic text has one core per period. Keep the first and cover them all with one span.
        keep_mask = np.ones(len(core_starts), bool)
        is_periodic = np.zeros(len(core_starts), bool)
        period = np.diff(core_starts, prepend=0)
        for first, last in _duplicate_run_bounds(
            row_indices, hashes[core_starts], lead, trail, period
        ):
            start = core_starts[first] - lead[first]
            end = core_starts[last] + core + trail[last]
            if np.array_equal(
                data[start:end], data[start - period[first] : end - period[first]]
            ):
                lead[first] += period[first]
                trail[first], is_periodic[first] = end - core_starts[first] - core, True
                keep_mask[first + 1 : last + 1] = False
        yield {
            "digest": chunk["digest"].take(row_indices[keep_mask]),
            "offset": (
                core_starts - (bounds[:-1] - chunk["origin"].to_numpy())[row_indices]
            )[keep_mask],
            "lead": lead[keep_mask],
            "trail": trail[keep_mask],
            "hash": pa.array(
                hashes[core_starts[keep_mask]], mask=is_periodic[keep_mask]
            ),
        }


def _duplicate_run_bounds(*columns: np.ndarray) -> np.ndarray:
    """Return the first and last index of each run of rows that equal their previous row."""
    equals_previous = ~np.any([is_run_start(column) for column in columns], axis=0)
    return np.flatnonzero(np.diff(equals_previous, append=False)).reshape(-1, 2) + [
        1,
        0,
    ]


def _find_repeated_spans(
    contexts: DataFrame,
    ranks: DataFrame,
    core: int,
    flank: int,
    group_rows: int,
    store: Store,
) -> DataFrame:
    """Return spans covering all duplicate windows around the cores of the given suffixes."""

    def match_by_partition(df: DataFrame) -> DataFrame:
        match_fn = partial(_match_contexts, core=core, flank=flank)
        return map_batches(
            df.repartition("rank").sortWithinPartitions("rank"), match_fn, _SPANS_SCHEMA
        )

    rows_per_partition = ranks.count() // get_shuffle_partitions(ranks.sparkSession)
    skew_threshold = min(group_rows, max(rows_per_partition // 2, SMALL_GROUP_ROWS))
    hot_ranks = store(
        count_copies(ranks, "rank")
        .filter(F.col("copies") > skew_threshold)
        .select("rank")
    )
    if hot_ranks.isEmpty():
        return match_by_partition(contexts)

    contexts = store(contexts)
    non_skewed, skewed = (
        contexts.join(hot_ranks, "rank", how) for how in ("left_anti", "left_semi")
    )
    duplicate_spans, distinct_contexts = _deduplicate_contexts(skewed, core, store)
    new_flank = flank // NUM_WINDOW_CLASSES
    extended = rerank(
        _extend_cores(distinct_contexts, flank, new_flank),
        ["parent", "lead", "added"],
        store,
    )
    new_core = core + flank - new_flank
    if new_flank:
        remaining_spans = _find_repeated_spans(
            extended, extended, new_core, new_flank, group_rows, store
        )
    else:
        remaining_spans, _ = _deduplicate_contexts(extended, new_core, store)
    return union_by_name(
        map(store, [match_by_partition(non_skewed), duplicate_spans, remaining_spans])
    )


def _deduplicate_contexts(
    contexts: DataFrame, core: int, store: Store
) -> tuple[DataFrame, DataFrame]:
    """Return the spans of fully duplicated contexts, and one suffix per distinct context."""
    context_keys = ["rank", "left", "right"]
    first_occurrence = F.min(F.struct("digest", "offset")).alias("first")
    distinct_contexts = store(
        contexts.groupBy(context_keys).agg(
            F.count("*").alias("copies"), first_occurrence
        )
    )
    duplicate_spans = salted_join(
        contexts, distinct_contexts.filter(F.col("copies") > 1), context_keys
    ).select(
        "digest",
        (F.col("offset") - F.length("left")).alias("start"),
        (F.col("offset") + core + F.length("right")).alias("end"),
    )
    return duplicate_spans, distinct_contexts.select(*context_keys, "first.*")


def _extend_cores(contexts: DataFrame, flank: int, new_flank: int) -> DataFrame:
    """Split each suffix's windows into classes of adjacent windows that share an extended core.

    The core gains the ``added`` bytes, ``lead`` of them on the left, and its flanks shrink to at
    most ``new_flank`` bytes.
    """
    added_length = flank - new_flank
    leads = sorted(
        {min(lead, added_length) for lead in range(0, flank + 1, new_flank + 1)}
    )
    flanks = F.concat("left", "right")
    added_start = F.length("left") - F.col("lead")
    left_length = F.least(added_start, F.lit(new_flank))
    lead_range = added_length - F.length("right"), F.length("left")
    valid_leads = F.explode(
        F.filter(F.lit(leads), lambda lead: lead.between(*lead_range))
    )
    return contexts.withColumn("lead", valid_leads).select(
        "digest",
        (F.col("offset") - F.col("lead")).alias("offset"),
        F.col("rank").alias("parent"),
        "lead",
        F.substring(flanks, added_start + 1, added_length).alias("added"),
        F.substring(flanks, added_start - left_length + 1, left_length).alias("left"),
        F.substring(flanks, added_start + added_length + 1, new_flank).alias("right"),
    )


def _match_contexts(batches: Batches, core: int, flank: int) -> ColumnBatches:
    for batch in rebatch_by_group(batches, ["rank"]):
        left = PackedTexts.of(batch["left"])
        n_rows = len(batch)
        reversed_left = PackedTexts(
            left.data[::-1], left.bounds[-1] - left.bounds[::-1]
        ).to_arrow()[::-1]
        left_positions, left_lcp = _sort_contexts(batch["rank"], reversed_left, flank)
        right_positions, right_lcp = _sort_contexts(
            batch["rank"], batch["right"], flank
        )

        min_lead = np.full(n_rows, -1)
        max_lead = np.full(n_rows, -1)
        for lead in range(flank + 1):
            left_ranks = np.cumsum(left_lcp < lead)[left_positions]
            right_ranks = np.cumsum(right_lcp < flank - lead)[right_positions]
            max_lead = np.where(
                is_duplicated(left_ranks << 32 | right_ranks), lead, max_lead
            )
            min_lead = np.where(min_lead < 0, max_lead, min_lead)

        has_match = max_lead >= 0
        offsets = batch["offset"].to_numpy()[has_match]
        yield {
            "digest": batch["digest"].filter(has_match),
            "start": offsets - max_lead[has_match],
            "end": offsets - min_lead[has_match] + core + flank,
        }


def _sort_contexts(
    ranks: pa.Array, flanks: pa.Array, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort by core rank and flank, and return each row's sorted position and the LCP array.

    The longest common prefix (LCP) with the previous row is set to -1 where the core changes.
    """
    batch = pa.record_batch({"rank": ranks, "flank": flanks})
    order = pc.sort_indices(
        batch, [("rank", "ascending"), ("flank", "ascending")]
    ).to_numpy()
    data, bounds = PackedTexts.of(flanks)
    rows = sliding_window_view(np.pad(data, (0, width + 1)), width + 1)[
        bounds[:-1][order]
    ]
    mismatches = rows != np.roll(rows, 1, axis=0)
    mismatches[:, width] = True
    lengths = np.diff(bounds)[order]
    lcp = np.minimum(
        mismatches.argmax(axis=1), np.minimum(lengths, np.roll(lengths, 1))
    )
    return np.argsort(order), np.where(is_run_start(ranks.to_numpy()[order]), -1, lcp)


def _remove_spans(batches: Batches) -> ColumnBatches:
    """Merge overlapping or adjacent spans and remove their bytes from each text."""
    for chunk in split_batches(batches):
        data, bounds = PackedTexts.of(chunk["text"])
        spans = chunk["spans"].flatten()
        row_indices = get_segment_ids(
            lengths_to_bounds(chunk["spans"].value_lengths().fill_null(0).to_numpy())
        )
        starts, ends = (
            np.sort(offsets.to_numpy() + bounds[row_indices])
            for offsets in spans.flatten()
        )
        is_new_span = is_run_start(row_indices) | (starts > np.roll(ends, 1))
        starts, ends, row_indices = (
            starts[is_new_span],
            ends[np.roll(is_new_span, -1)],
            row_indices[is_new_span],
        )

        span_bounds = np.searchsorted(row_indices, np.arange(len(bounds)))
        output_bounds = bounds - lengths_to_bounds(ends - starts)[span_bounds]
        span_offsets = [starts - bounds[row_indices], ends - bounds[row_indices]]
        yield {
            "doc_id": chunk["doc_id"],
            "n_bytes": np.diff(bounds),
            "spans": to_list_array(
                pa.StructArray.from_arrays(span_offsets, ["start", "end"]), span_bounds
            ),
            "kept": PackedTexts(
                np.delete(data, concat_ranges(starts, ends - starts)), output_bounds
            ).to_arrow(),
        }
