"""Market basket analysis. A basket is the set of distinct products in a non-conflicted order with a non-null id."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.model.mart import has_multiple_customers
from tillbook.operators import itemsets
from tillbook.operators.joins import salted_join
from tillbook.operators.skew import estimate_hot_keys
from tillbook.storage.scratch import materialize

MIN_ORDERS = 5
MIN_SUPPORT = Fraction(1, 2000)


def build_baskets(lines: DataFrame) -> DataFrame:
    """Build non-empty baskets from the staged lines, in the format described by ``itemsets.pack_baskets``."""
    orders = (
        lines.filter("transaction_id IS NOT NULL")
        .groupBy("transaction_id")
        .agg(
            F.count("product_sku").alias("size"),
            has_multiple_customers().alias("is_conflicted"),
        )
        .filter("NOT is_conflicted")
    )
    order_items = salted_join(
        lines.select("transaction_id", "product_sku").dropna(),
        orders,
        ["transaction_id"],
    )
    return itemsets.pack_baskets(
        order_items.selectExpr(
            "transaction_id AS basket", "product_sku AS item", "size"
        )
    )


def affinity_pairs(lines: DataFrame, min_orders: int = MIN_ORDERS) -> DataFrame:
    """Return product pairs found in at least ``min_orders`` baskets, with confidence in both directions and lift."""
    baskets = build_baskets(lines)
    pairs = frequent = materialize(itemsets.frequent_pairs(baskets, min_orders)).toDF(
        "sku_a", "sku_b", "pair_orders"
    )
    for side in "ab":
        join_key = [f"sku_{side}"]
        item_counts = itemsets.item_counts(baskets).toDF(
            f"sku_{side}", f"orders_{side}"
        )
        pairs = salted_join(
            pairs, item_counts, join_key, hot=estimate_hot_keys(frequent, join_key)
        )
    return pairs.selectExpr(
        *frequent.columns,
        "orders_a",
        "orders_b",
        "pair_orders / orders_a AS confidence_a_to_b",
        "pair_orders / orders_b AS confidence_b_to_a",
        f"double(pair_orders) * {itemsets.count_baskets(baskets)} / (double(orders_a) * orders_b) AS lift",
    )


def frequent_sets(
    lines: DataFrame,
    max_size: int = 5,
    min_orders: int = MIN_ORDERS,
    min_support: Fraction = MIN_SUPPORT,
) -> DataFrame:
    """Return frequent itemsets of 2 to ``max_size`` products that meet both ``min_orders`` and ``min_support``."""
    baskets = build_baskets(lines)
    basket_count = itemsets.count_baskets(baskets)
    frequent = itemsets.frequent_sets(
        baskets, max(min_orders, math.ceil(basket_count * min_support)), max_size
    )
    return frequent.selectExpr(
        "items AS products",
        "size(items) AS set_size",
        "count AS orders",
        f"count / {max(basket_count, 1)} AS support",
    )
