"""Style recommendations based on basket co-occurrence."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillboard.functions.measures import zero_if_null
from tillboard.operators.itemsets import SMALL_GROUP_THRESHOLD, find_frequent_itemsets
from tillboard.operators.joins import (
    CATALOG_SALTS,
    salted_join,
    semi_join,
    union_by_name,
    count_copies,
)
from tillboard.operators.ordered import top_n_per_group
from tillboard.plans import facts
from tillboard.session import materialize
from tillboard.sources import Source, Warehouse
from tillboard.sources.schemas import ORDER_KEY, STYLE

# Weight of the popularity prior, in baskets. Above this count, a style's own history dominates.
PRIOR_BASKETS = 100


def recommend_styles(
    entries: DataFrame, count: int, size_threshold: int = SMALL_GROUP_THRESHOLD
) -> DataFrame:
    """Return the ``count`` styles most likely to be bought together with each ``style``.

    The score is the share of the style's baskets that contain the candidate, smoothed towards the
    candidate's share of all baskets. Styles with little history fall back to the best-sellers.

    Pairs are enumerated only for baskets of up to ``size_threshold`` styles. Styles that appear in
    the same set of larger baskets form a group (the ``kin`` column), and those baskets are counted
    once per pair of groups. Among candidates that share no small basket with a style, only the top
    ``count`` + 1 for its group can be recommended, so the rest are pruned. The result is equivalent
    to scoring all pairs, regardless of ``size_threshold``.
    """
    large_baskets = materialize(
        count_copies(entries, *ORDER_KEY).filter(F.col("copies") > size_threshold)
    )
    large_entries = semi_join(entries, large_baskets.select(ORDER_KEY))
    hash_parts = (F.bit_xor(F.xxhash64(F.lit(seed), *ORDER_KEY)) for seed in (0, 1))
    baskets_digest = F.concat_ws(":", *hash_parts)
    total_baskets = entries.agg(F.count_distinct(*ORDER_KEY)).scalar()
    styles = materialize(
        count_copies(entries, "style")
        .withColumn("prior", PRIOR_BASKETS * (F.col("copies") / total_baskets))
        .join(
            large_entries.groupBy("style").agg(baskets_digest.alias("kin")),
            "style",
            "left",
        )
    )
    style_groups = styles.select("style", "kin").dropna()
    priors = styles.select(
        F.col("style").alias("other"), F.col("kin").alias("other_kin"), "prior"
    )

    group_entries = materialize(
        large_entries.join(style_groups, "style").select(*ORDER_KEY, "kin").distinct()
    )
    self_pairs = count_copies(group_entries, "kin").select("kin", "kin", "copies")
    group_pairs = materialize(
        _count_cooccurrences(group_entries, "kin")
        .union(self_pairs)
        .toDF("kin", "other_kin", "large")
    )

    def prune_candidates(df: DataFrame, group_col: str, score: Column) -> DataFrame:
        return top_n_per_group(
            df, [group_col], [score.desc(), "other"], count + 1, "place"
        ).drop("place")

    large_pairs = group_pairs.join(
        prune_candidates(priors.dropna(), "other_kin", F.col("prior")), "other_kin"
    )
    large_pairs = style_groups.join(
        prune_candidates(large_pairs, "kin", F.col("large") + F.col("prior")), "kin"
    )

    small_pairs = _count_cooccurrences(
        entries.join(large_baskets, ORDER_KEY, "left_anti"), "style"
    ).toDF("style", "other", "small")
    small_pairs = salted_join(
        small_pairs, priors, ["other"], spread_by=["style"], salts=CATALOG_SALTS
    )
    overlapping_pairs = (
        small_pairs.dropna()
        .join(style_groups, "style")
        .join(group_pairs, ["kin", "other_kin"])
    )

    best_sellers = priors.orderBy(F.desc("prior"), "other").limit(count + 1)
    fallback_pairs = styles.select(
        "style",
        best_sellers.agg(F.collect_list(F.struct("other", "prior")))
        .scalar()
        .alias("best"),
    ).select("style", F.inline("best"))

    smoothed_count = (
        zero_if_null(F.max("small")) + zero_if_null(F.max("large")) + F.max("prior")
    )
    candidates = (
        union_by_name([small_pairs, overlapping_pairs, large_pairs, fallback_pairs])
        .filter(F.col("style") != F.col("other"))
        .groupBy("style", "other")
        .agg(smoothed_count.alias("evidence"))
    )
    ranked = top_n_per_group(
        candidates, ["style"], [F.desc("evidence"), "other"], count, "suggestion_rank"
    )
    return ranked.join(styles, "style").select(
        F.col("style").alias(STYLE),
        "suggestion_rank",
        F.col("other").alias("suggested_style"),
        (F.col("evidence") / (F.col("copies") + PRIOR_BASKETS)).alias("score"),
    )


def _count_cooccurrences(entries: DataFrame, item_col: str) -> DataFrame:
    """Count the baskets shared by each pair of items, returning each pair in both directions."""
    left_col = f"{item_col}_1"
    right_col = f"{item_col}_2"
    pairs = find_frequent_itemsets(
        entries, ORDER_KEY, item_col, min_baskets=1, max_size=2
    )[2]
    return pairs.select(
        F.stack(F.lit(2), left_col, right_col, right_col, left_col), "baskets"
    )


def basket_recommendations(
    spark: SparkSession, source: Source, learn_until: date, count: int = 5
) -> DataFrame:
    """Recommend related styles using baskets up to and including business date ``learn_until``."""
    entries = facts.get_basket_styles(Warehouse.open(spark, source))
    training = entries.filter(F.col("business_date") <= learn_until).drop(
        "business_date"
    )
    return recommend_styles(materialize(training), count)
