"""Near-duplicate document detection using MinHash LSH and odd sketches.

Documents with identical shingle sets collapse into one graph *node*. Nodes in the same LSH bucket
are candidates; the Hamming distance between their sketches determines whether their exact Jaccard
similarity is computed. No step materializes all pairs in a bucket:

1. Compare each node with one of its bucket leaders. This alone connects a highly similar group of
   any size.
2. Merge overlapping buckets and split those that still span several groups into tiles of bounded
   size. Each tile compares only nodes from different groups and emits only the edges that merge
   two groups.
3. Compute the connected components of all the resulting edges.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache, partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillboard.llm.frames import (
    DOCUMENT_KEY,
    Batches,
    ColumnBatches,
    Store,
    persist_result,
    select_keyed_texts,
    map_batches,
    sanitize_text,
    join_document_results,
    workspace,
)
from tillboard.llm.minhash import SKETCHES_SCHEMA, MinHashConfig
from tillboard.llm.texts import is_group_start, rebatch_by_group
from tillboard.operators.components import connected_components
from tillboard.operators.joins import salted_join, count_copies
from tillboard.session import get_shuffle_partitions

# A tile is a pair of blocks from one bucket. Block size is the average number of nodes per task,
# clamped to these bounds. Blocks hold fewer long texts, which count as one node per NODE_BYTES.
FEW_NODES, BLOCK_NODES = 128, 1024
NODE_BYTES = 2048

_TILE_KEY = ["bucket", "low", "high"]
_EDGES_SCHEMA = "node long, label long"


def find_near_duplicates(
    documents: DataFrame,
    similarity: MinHashConfig = MinHashConfig(),
    block_nodes: int = BLOCK_NODES,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    ``component_id`` is the smallest ID in the connected component, and that document is marked as
    ``kept``. Null texts and texts without words never match. A null ID is used only if the
    component has no other. ``block_nodes`` affects performance but not the result.
    """
    is_kept = F.col("doc_id").eqNullSafe(F.col("component_id"))
    groups = _find_duplicate_groups(documents, similarity, block_nodes)
    return groups.select("doc_id", "n_shingles", "component_id", is_kept.alias("kept"))


def drop_near_duplicates(
    documents: DataFrame, similarity: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Keep the row with the smallest ID in each near-duplicate group, preserving all columns.

    Ties on ID are broken by text hash. Rows with the same ID and text are deduplicated.
    """
    groups = _find_duplicate_groups(documents, similarity, BLOCK_NODES)
    representatives = persist_result(
        count_copies(groups.filter("first"), *DOCUMENT_KEY)
    )
    joined, result_col = join_document_results(documents, representatives)
    deduplicated = joined.filter(result_col.isNotNull())
    if not representatives.filter(F.col("copies") > 1).isEmpty():
        deduplicated = deduplicated.dropDuplicates(joined.columns[-1:])
    return deduplicated.drop(result_col)


def _find_duplicate_groups(
    documents: DataFrame, similarity: MinHashConfig, block_nodes: int
) -> DataFrame:
    with workspace(documents.sparkSession) as store:
        sketches = store(
            map_batches(
                select_keyed_texts(documents), similarity.sketch, SKETCHES_SCHEMA
            )
        )
        # Sort null IDs last so each node or component is represented by its smallest non-null ID.
        sort_key = F.struct(F.col("doc_id").isNull().alias("unnamed"), *DOCUMENT_KEY)
        summary = F.struct(sort_key.alias("document"), "n_bytes", "bands", "sketch")
        nodes = store(
            sketches.filter(F.col("n_shingles") > 0)
            .groupBy("digest")
            .agg(F.min_by(summary, sort_key).alias("set"))
            .select(F.monotonically_increasing_id().alias("node"), "digest", "set.*")
        )
        components = connected_components(
            _find_edges(documents, nodes, similarity, block_nodes, store)
        )

        node_components = nodes.join(components, "node", "left").select(
            "digest", "document", F.coalesce("component", "node").alias("component")
        )
        representatives = node_components.groupBy("component").agg(
            F.min("document").alias("first")
        )
        by_digest = salted_join(node_components, representatives, ["component"]).select(
            "digest", "first"
        )
        representative = F.coalesce("first", sort_key)
        return persist_result(
            salted_join(sketches, by_digest, ["digest"], "left").select(
                *DOCUMENT_KEY,
                "n_shingles",
                representative["doc_id"].alias("component_id"),
                (representative == sort_key).alias("first"),
            )
        )


def _find_edges(
    documents: DataFrame,
    nodes: DataFrame,
    similarity: MinHashConfig,
    block_nodes: int,
    store: Store,
) -> DataFrame:
    """Return enough verified edges to span each connected component of the similarity graph."""
    weight = F.ceil(F.col("n_bytes") / NODE_BYTES).alias("weight")
    node_buckets = nodes.select("node", weight, F.explode("bands").alias("bucket"))
    shared_buckets = (
        node_buckets.groupBy("bucket")
        .agg(F.min("node").alias("leader"), F.count("*").alias("size"))
        .filter(F.col("size") > 1)
    )
    members = store(salted_join(node_buckets, shared_buckets, ["bucket"]))

    candidate_nodes = nodes.join(members, "node", "left_semi").select(
        "node", "document.*"
    )
    joined, result_col = join_document_results(
        documents.select("doc_id", "text"), candidate_nodes
    )
    texts = store(
        joined.filter(result_col.isNotNull())
        .select(
            result_col["node"].alias("node"),
            sanitize_text().cast("binary").alias("text"),
        )
        .dropDuplicates(["node"])
    )

    leader_edges = store(_link_to_leaders(members, nodes, texts, similarity))
    labelled = _merge_overlapping_buckets(members, store).join(
        leader_edges, "node", "left"
    )
    labelled = store(labelled.withColumn("label", F.coalesce("label", "node")))
    rows_per_partition = labelled.count() // get_shuffle_partitions(
        labelled.sparkSession
    )
    block_nodes = min(block_nodes, max(rows_per_partition, FEW_NODES))
    tiles = _assign_tiles(
        labelled, nodes.select("node", "bands", "sketch"), block_nodes
    )
    # Filter on sketches first so a text is only shuffled to tiles where it has a candidate match.
    prefilter, verify = (
        partial(func, similarity=similarity)
        for func in (_filter_candidates, _verify_candidates)
    )
    candidates = map_batches(_repartition_by_tile(tiles), prefilter, tiles.schema).join(
        texts, "node"
    )
    return leader_edges.unionByName(
        map_batches(_repartition_by_tile(candidates), verify, _EDGES_SCHEMA)
    )


def _link_to_leaders(
    members: DataFrame, nodes: DataFrame, texts: DataFrame, similarity: MinHashConfig
) -> DataFrame:
    """Set each node's ``label`` to the lowest-ID bucket leader with a similar sketch.

    Only edges whose exact Jaccard similarity meets the threshold are returned.
    """
    xor_bit_counts = F.zip_with(
        "sketch", "other", lambda left, right: F.bit_count(left.bitwiseXOR(right))
    )
    hamming_distance = F.aggregate(xor_bit_counts, F.lit(0), lambda acc, x: acc + x)
    sketches = nodes.select("node", "sketch")
    candidate_edges = (
        members.filter(F.col("node") != F.col("leader"))
        .select("node", "leader")
        .distinct()
        .join(sketches, "node")
        .join(sketches.toDF("leader", "other"), "leader")
        .filter(hamming_distance <= similarity.likely_distance)
        .groupBy("node")
        .agg(F.min("leader").alias("label"))
    )

    def verify_pairs(batches: Batches) -> ColumnBatches:
        for batch in batches:
            is_match = [
                similarity.links(*(similarity.shingles(text.as_py()) for text in pair))
                for pair in zip(batch["text"], batch["other"])
            ]
            yield batch.filter(pa.array(is_match, pa.bool_()))

    pairs = candidate_edges.join(texts, "node").join(
        texts.toDF("label", "other"), "label"
    )
    return map_batches(pairs, verify_pairs, _EDGES_SCHEMA)


def _merge_overlapping_buckets(members: DataFrame, store: Store) -> DataFrame:
    """Merge overlapping buckets when doing so does not increase the number of candidate pairs.

    A loosely similar group produces nearly the same bucket in every band. To detect this, find each
    node's largest bucket, then group buckets by the largest of those among their nodes.
    """
    largest_buckets = members.groupBy("node").agg(
        F.max(F.struct("size", "leader")).alias("home")
    )
    merge_key = F.xxhash64(F.max("home")).alias("pool")
    merge_groups = (
        members.join(largest_buckets, "node").groupBy("bucket").agg(merge_key)
    )
    members = store(salted_join(members, merge_groups, ["bucket"]))
    merge_decisions = (
        members.groupBy("pool", "node")
        .agg(F.sum("size").alias("pairs"))
        .groupBy("pool")
        .agg((F.pow(F.count("*"), 2) <= F.sum("pairs")).alias("pooled"))
    )
    bucket = (
        F.when(F.col("pooled"), F.col("pool"))
        .otherwise(F.col("bucket"))
        .alias("bucket")
    )
    return (
        salted_join(members, merge_decisions, ["pool"])
        .select(bucket, "node", "weight")
        .distinct()
    )


def _assign_tiles(
    members: DataFrame, sketches: DataFrame, block_nodes: int
) -> DataFrame:
    """Assign the members of each multi-label bucket to tiles of blocks ``low`` and ``high``.

    The label with the largest weight gets dedicated blocks, which are never paired with each other.
    This keeps the cost linear rather than quadratic for a large group with a few outliers.
    """

    def count_blocks(weight: Column) -> Column:
        return F.ceil(weight / block_nodes)

    layout = (
        members.groupBy("bucket", "label")
        .agg(F.sum(F.least("weight", F.lit(block_nodes))).alias("weight"))
        .groupBy("bucket")
        .agg(
            F.max(F.struct("weight", "label"))["label"].alias("main"),
            count_blocks(F.max("weight")).alias("main_blocks"),
            count_blocks(F.sum("weight") - F.max("weight")).alias("other_blocks"),
        )
        .filter(F.col("other_blocks") > 0)
    )
    in_main = F.col("label") == F.col("main")
    node_hash = F.xxhash64("node")
    other_blocks = F.col("other_blocks")
    main_blocks = F.col("main_blocks")
    block = F.when(in_main, other_blocks + F.pmod(node_hash, main_blocks)).otherwise(
        F.pmod(node_hash, other_blocks)
    )
    paired_blocks = F.sequence(
        F.lit(0),
        F.when(in_main, other_blocks).otherwise(other_blocks + main_blocks) - 1,
    )
    return (
        salted_join(members, layout, ["bucket"])
        .select(
            "bucket",
            "node",
            "label",
            block.alias("block"),
            paired_blocks.alias("meets"),
        )
        .join(sketches, "node")
        .withColumn("meets", F.explode("meets"))
        .withColumns(
            {"low": F.least("block", "meets"), "high": F.greatest("block", "meets")}
        )
        .drop("meets")
    )


def _repartition_by_tile(df: DataFrame) -> DataFrame:
    """Repartition and sort by tile, spreading each bucket's tiles round-robin across partitions."""
    num_partitions = get_shuffle_partitions(df.sparkSession)
    high = F.col("high")
    tile_index = F.hash("bucket") + F.shiftright(high * (high + 1), 1) + F.col("low")
    partitioned = df.repartitionById(
        num_partitions, F.pmod(tile_index, F.lit(num_partitions)).cast("int")
    )
    return partitioned.sortWithinPartitions(*_TILE_KEY, "block", "node")


def _iter_tiles(batch: pa.RecordBatch) -> Iterator[tuple[int, pa.RecordBatch]]:
    for start, end in pairwise(
        [*np.flatnonzero(is_group_start(batch, _TILE_KEY)), len(batch)]
    ):
        yield start, batch[start:end]


def _iter_candidate_pairs(
    tile: pa.RecordBatch, max_distance: float
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield row indices, each with the later rows that have a different label and a similar sketch.

    Pairs that also collide in an earlier band are skipped, since that band's bucket handles them.
    A merged bucket belongs to no band, so it skips no pairs.
    """
    labels = tile["label"].to_numpy()
    blocks = tile["block"].to_numpy()
    bands, sketches = (
        tile[name].flatten().to_numpy().reshape(len(tile), -1)
        for name in ("bands", "sketch")
    )
    bucket, low, high = (tile[name][0].as_py() for name in _TILE_KEY)
    earlier_bands = bands[:, : np.argmax(bands[0] == bucket)]
    sketches = sketches.view(np.uint64)
    high_block_start = np.searchsorted(blocks, high)
    for row in range(min(np.searchsorted(blocks, low, "right"), len(tile) - 1)):
        start = max(row + 1, high_block_start)
        is_close = (
            np.bitwise_count(sketches[start:] ^ sketches[row]).sum(axis=1)
            <= max_distance
        )
        candidates = start + np.flatnonzero(is_close & (labels[start:] != labels[row]))
        if len(candidates):
            yield row, candidates[
                (earlier_bands[candidates] != earlier_bands[row]).all(axis=1)
            ]


def _filter_candidates(batches: Batches, similarity: MinHashConfig) -> ColumnBatches:
    max_distance = similarity.possible_distance
    for batch in rebatch_by_group(batches, _TILE_KEY):
        is_candidate = np.zeros(len(batch), bool)
        for start, tile in _iter_tiles(batch):
            for row, candidates in _iter_candidate_pairs(tile, max_distance):
                is_candidate[start + candidates] = True
                is_candidate[start + row] |= len(candidates) > 0
        yield batch.filter(is_candidate)


def _verify_candidates(batches: Batches, similarity: MinHashConfig) -> ColumnBatches:
    for batch in rebatch_by_group(batches, _TILE_KEY):
        edges = [
            edge
            for _, tile in _iter_tiles(batch)
            for edge in _build_spanning_forest(tile, similarity)
        ]
        yield dict(zip(["node", "label"], np.array(edges, np.int64).reshape(-1, 2).T))


def _build_spanning_forest(
    tile: pa.RecordBatch, similarity: MinHashConfig
) -> Iterator[tuple[int, int]]:
    """Yield spanning forest edges over a tile's labels, skipping pairs already connected."""
    get_shingles = cache(lambda row: similarity.shingles(tile["text"][row].as_py()))
    labels = tile["label"].to_numpy().copy()
    for row, candidates in _iter_candidate_pairs(tile, similarity.possible_distance):
        for other in candidates[labels[candidates] != labels[row]].tolist():
            if labels[other] != labels[row] and similarity.links(
                get_shingles(row), get_shingles(other)
            ):
                yield labels[other], labels[row]
                labels[labels == labels[other]] = labels[row]
