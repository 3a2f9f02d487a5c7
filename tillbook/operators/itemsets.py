"""Exact frequent itemset counts that avoid enumerating every pair in a large basket.

Items below the minimum support are pruned first.

Baskets of up to ``PIECE_SIZE`` items generate their pairs directly, which bounds the work per item. Larger baskets
are split into chunks and prefix filtered first: a pair that occurs in n baskets still occurs in at least one after
each item is removed from its n - 1 largest baskets. An outlier basket thus only verifies candidates from other baskets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.operators.joins import salted_join
from tillbook.operators.key_sets import KeySet
from tillbook.operators.relations import union_by_name
from tillbook.storage.scratch import materialize

PIECE_SIZE = 256

# Spark pushes rank limits of up to 1,000 rows below the shuffle. Exempting fewer baskets is slower but still exact.
_MAX_EXEMPT_ITEMS = 1000


def pack_baskets(basket_items: DataFrame) -> DataFrame:
    """Aggregate (basket, item, size) rows into materialized (basket, pieces, piece, items) rows.

    ``size`` is an upper bound on the basket's item count. Each basket is split into ``pieces`` chunks of about
    ``PIECE_SIZE`` distinct, sorted items.
    """
    chunked = basket_items.selectExpr(
        "basket",
        "item",
        f"int(ceil(size / {PIECE_SIZE})) AS pieces",
        "pmod(hash(item), pieces) AS piece",
    )
    return _collect_basket_items(chunked)


def _collect_basket_items(basket_items: DataFrame) -> DataFrame:
    items = F.sort_array(F.collect_set("item")).alias("items")
    return materialize(basket_items.groupBy("basket", "pieces", "piece").agg(items))


def count_baskets(baskets: DataFrame) -> int:
    """Count the packed baskets. Only those with multiple chunks need a distinct count."""
    return baskets.selectExpr(
        "count_if(pieces = 1) + count(DISTINCT IF(pieces > 1, basket, NULL))"
    ).first()[0]


def item_counts(baskets: DataFrame) -> DataFrame:
    """Return each ``item`` with the ``count`` of packed baskets that contain it."""
    return baskets.select(F.explode("items").alias("item")).groupBy("item").count()


def frequent_pairs(baskets: DataFrame, min_count: int) -> DataFrame:
    """Return the item pairs ``a`` < ``b`` found in at least ``min_count`` packed baskets, with their ``count``."""
    _, counts = _generate_candidate_pairs(baskets, min_count)
    return counts.filter(F.col("count") >= min_count)


def frequent_sets(baskets: DataFrame, min_count: int, max_size: int) -> DataFrame:
    """Return the sorted itemsets of 2 to ``max_size`` ``items`` whose basket ``count`` is at least ``min_count``.

    Itemsets grow level by level, as in Eclat: when two frequent itemsets share a basket and differ only in their last
    item, their union becomes a candidate. Each prefix group is bounded by the number of frequent items, which for a
    minimum support of 1/k is at most k times the mean basket size.
    """
    pairs, counts = _generate_candidate_pairs(baskets, min_count)
    candidates = pairs.selectExpr("basket", "array(a, b) AS items")
    counts = counts.selectExpr("array(a, b) AS items", "count")
    levels = []
    for size in range(2, max_size + 1):
        frequent = materialize(counts.filter(F.col("count") >= min_count))
        levels.append(frequent)
        if size == max_size or frequent.count() <= size:
            break
        prefix_groups = (
            KeySet(frequent.select("items"))
            .matching(candidates)
            .groupBy("basket", F.slice("items", 1, size - 1).alias("prefix"))
            .agg(F.sort_array(F.collect_list(F.element_at("items", -1))).alias("items"))
        )
        candidates = materialize(
            _explode_pairs(prefix_groups).selectExpr(
                "basket", "concat(prefix, array(a, b)) AS items"
            )
        )
        counts = candidates.groupBy("items").count()
    return union_by_name(levels)


def _prune_infrequent_items(baskets: DataFrame, min_count: int) -> DataFrame:
    """Drop baskets too small to contain a pair, then items that occur in fewer than ``min_count`` baskets."""
    frequent_items = KeySet(
        materialize(
            item_counts(baskets).filter(F.col("count") >= min_count).select("item")
        )
    )
    basket_items = baskets.filter("size(items) > 1 OR pieces > 1").selectExpr(
        "* EXCEPT (items)", "explode(items) AS item"
    )
    return _collect_basket_items(frequent_items.matching(basket_items))


def _explode_pairs(df: DataFrame) -> DataFrame:
    """Explode the sorted ``items`` array into one row per pair ``a`` < ``b``."""
    return (
        df.filter("size(items) > 1")
        .selectExpr("*", "posexplode(items) AS (position, a)")
        .selectExpr(
            "* EXCEPT (items, position)",
            "explode(slice(items, position + 2, size(items))) AS b",
        )
    )


def _generate_candidate_pairs(
    baskets: DataFrame, min_count: int
) -> tuple[DataFrame, DataFrame]:
    """Return (basket, a, b) and (a, b, count) DataFrames, both complete for every pair that can reach ``min_count``."""
    baskets = _prune_infrequent_items(baskets, min_count)
    pairs = _explode_pairs(baskets.filter("pieces = 1").select("basket", "items"))
    large_basket_items = baskets.filter("pieces > 1").selectExpr(
        "basket", "pieces", "piece", "explode(items) AS item"
    )
    if large_basket_items.isEmpty():
        return pairs, pairs.groupBy("a", "b").count()

    largest_first = Window.partitionBy("item").orderBy(F.desc("pieces"), "basket")
    ranked = large_basket_items.withColumn("place", F.row_number().over(largest_first))
    exempt = materialize(
        ranked.filter(F.col("place") <= min(min_count - 1, _MAX_EXEMPT_ITEMS)).select(
            "basket", "item"
        )
    )
    pairs = pairs.unionByName(
        _pairs_across_pieces(
            large_basket_items.join(exempt, ["basket", "item"], "left_anti")
        )
    )
    candidates = materialize(pairs.groupBy("a", "b").count())

    verified = materialize(
        salted_join(
            candidates.selectExpr("a", "b", "explode(array(a, b)) AS item"),
            exempt,
            ["item"],
        )
        .selectExpr("basket", "a", "b", "IF(item = a, b, a) AS item")
        .join(large_basket_items, ["basket", "item"], "left_semi")
        .select("basket", "a", "b")
        .distinct()
    )
    counts = (
        candidates.union(verified.selectExpr("a", "b", "1L"))
        .groupBy("a", "b")
        .agg(F.sum("count").alias("count"))
    )
    return pairs.unionByName(verified), counts


def _pairs_across_pieces(basket_items: DataFrame) -> DataFrame:
    """Generate the item pairs of prefix-filtered large baskets by self-joining their chunks."""
    chunks = basket_items.groupBy("basket", "pieces", "piece").agg(
        F.collect_list("item").alias("items")
    )
    replicated_chunks = chunks.selectExpr(
        "basket",
        "piece AS home",
        "items AS visitors",
        "explode(sequence(piece, pieces - 1)) AS piece",
    )
    return (
        replicated_chunks.join(chunks, ["basket", "piece"])
        .selectExpr(
            "basket", "home = piece AS same_piece", "items", "explode(visitors) AS one"
        )
        .selectExpr("basket", "same_piece", "one", "explode(items) AS other")
        .filter("one < other OR NOT same_piece")
        .selectExpr("basket", "least(one, other) AS a", "greatest(one, other) AS b")
    )
