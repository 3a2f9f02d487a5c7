"""Recommend new products to each customer, ranked by the probability of being their next purchase.

The probability is P(category | customer) x P(product | category). A customer's category affinity is their own purchase
distribution smoothed with the global one, with a prior strength learned from the data (a Dirichlet-multinomial model).

Products are ranked by popularity per category and overall, and these rankings are the same for every customer. So if
a customer owns k products in a ranking, their best n new ones are among its first k + n. The result is the exact top n
under the model, at a cost that scales with purchases instead of customers times products.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.learning import CUTOFF
from tillbook.model.mart import filter_customer_orders
from tillbook.operators.joins import can_broadcast, salted_join
from tillbook.operators.key_sets import KeySet
from tillbook.operators.ordering import with_running_totals
from tillbook.operators.skew import estimate_hot_keys
from tillbook.storage.scratch import materialize

# Staged labels are never empty or padded, so these sentinels cannot collide with a category or an order id.
_MISSING_KEY = ""
_ALL_CATEGORIES = " "

# Rankings are split into blocks of this size, so that a 64-bit mask has one bit for each product in a block.
_BLOCK = 64

_CANDIDATES_PER_TASK = 1_000_000


def build_purchase_flags(
    lines: DataFrame, orders: DataFrame, cutoff: date
) -> DataFrame:
    """Flag whether each customer-product pair is ``owned`` at the cutoff and whether it is bought in the next quarter.

    The customer and date come from the order header. ``category`` comes from purchases before the cutoff.
    """
    headers = filter_customer_orders(orders).filter(
        f"transaction_date < add_months(DATE '{cutoff}', 3)"
    )
    headers = headers.selectExpr(
        "transaction_id",
        "customer_id",
        f"transaction_date < DATE '{cutoff}' AS is_earlier",
    )
    line_items = lines.select(
        "transaction_id", "product_sku", "product_category"
    ).filter("product_sku IS NOT NULL")
    return (
        salted_join(
            line_items.fillna(_MISSING_KEY),
            headers.fillna(_MISSING_KEY),
            ["transaction_id"],
        )
        .groupBy("customer_id", "product_sku")
        .agg(
            F.expr("bool_or(is_earlier) AS owned"),
            F.expr("bool_or(NOT is_earlier) AS bought_later"),
            F.expr("max(product_category) FILTER (WHERE is_earlier) AS category"),
        )
    )


def recommend(
    lines: DataFrame, orders: DataFrame, cutoff: date = CUTOFF, top: int = 10
) -> DataFrame:
    """Return each customer's ``top`` new products among those sold before the cutoff, with a ``bought_later`` flag."""
    purchases = materialize(build_purchase_flags(lines, orders, cutoff))
    recommendations = _top_products(
        _generate_candidates(purchases.filter("owned"), top), top
    )
    return recommendations.join(
        purchases.filter("bought_later"), ["customer_id", "product_sku"], "left"
    ).selectExpr(
        "customer_id",
        "rank AS recommendation_rank",
        "product_sku",
        "bought_later IS NOT NULL AS bought_later",
    )


def _top_products(candidates: DataFrame, top: int) -> DataFrame:
    """Return each customer's ``top`` distinct products, with their highest ``score`` and their ``rank``."""
    rank = F.row_number().over(
        Window.partitionBy("customer_id").orderBy(F.desc("score"), "product_sku")
    )
    # A product appears in two rankings, so twice as many candidates always leave enough after deduplication.
    shortlist = candidates.withColumn("rank", rank).filter(F.col("rank") <= 2 * top)
    deduplicated = shortlist.groupBy("customer_id", "product_sku").agg(
        F.max("score").alias("score")
    )
    return deduplicated.withColumn("rank", rank).filter(F.col("rank") <= top)


def _build_category_rankings(owned: DataFrame) -> DataFrame:
    """Rank products overall and in their most common category, as a ``block`` and offset (``place``) per ``shelf``."""
    products = (
        owned.groupBy("product_sku", "category")
        .count()
        .groupBy("product_sku")
        .agg(
            F.expr("max_by(category, (count, category)) AS category"),
            F.sum("count").alias("buyers"),
        )
    )
    return with_running_totals(
        products.selectExpr(
            f"explode(array(category, '{_ALL_CATEGORIES}')) AS shelf",
            "product_sku",
            "buyers",
        ),
        order=[F.desc("buyers"), "product_sku"],
        amounts={"products": F.lit(1), "buyers": F.col("buyers")},
        within=["shelf"],
    ).selectExpr(
        "shelf",
        f"(running_products - 1) div {_BLOCK} AS block",
        f"int((running_products - 1) % {_BLOCK}) AS place",
        "product_sku",
        "buyers",
        "total_buyers AS shelf_buyers",
    )


def _generate_candidates(owned: DataFrame, top: int) -> DataFrame:
    """Return unowned candidate products with their ``score``, guaranteed to include each customer's ``top`` best.

    Most customers only need the first block of each ranking. Unless there are very many categories, these blocks
    are broadcast, so that only the highest-scoring candidates are shuffled.
    """
    rankings = materialize(_build_category_rankings(owned))
    block_keys = ["shelf", "block"]
    owned = owned.select("customer_id", "product_sku")
    ownership = materialize(
        salted_join(owned, rankings, ["product_sku"])
        .groupBy("customer_id", "shelf")
        .agg(
            F.count("*").alias("held"),
            F.expr("bit_or(IF(block = 0, shiftleft(1L, place), 0L)) AS taken"),
        )
    )
    product_blocks = rankings.groupBy(*block_keys, "shelf_buyers").agg(
        F.sort_array(F.collect_list(F.struct("place", "product_sku", "buyers"))).alias(
            "products"
        )
    )
    affinity = F.expr(
        f"IF(shelf = '{_ALL_CATEGORIES}', 0, held / shelf_buyers)"
    ) + _shop_taste(ownership)

    def score_candidates(customer_blocks: DataFrame) -> DataFrame:
        return (
            customer_blocks.selectExpr(
                "*", f"inline(slice(products, 1, bit_count(taken) + {top}))"
            )
            .filter("getbit(taken, place) = 0")
            .select(
                "customer_id",
                "product_sku",
                (F.col("buyers") * affinity).alias("score"),
            )
        )

    if can_broadcast(rankings.filter("block = 0").count()):
        # Candidates are exploded after the shuffle, so Spark cannot infer the partition count from the shuffle size.
        num_partitions = max(
            ownership.count() * top // _CANDIDATES_PER_TASK,
            owned.sparkSession.sparkContext.defaultParallelism,
        )
        first_blocks = ownership.repartition(num_partitions, "customer_id").join(
            F.broadcast(product_blocks.filter("block = 0")), "shelf"
        )
    else:
        first_blocks = salted_join(
            ownership, product_blocks.filter("block = 0"), ["shelf"]
        )

    heavy_buyers = ownership.filter(f"held + {top} > {_BLOCK}").drop("taken")
    lookups = heavy_buyers.selectExpr(
        "*", f"explode(sequence(1L, (held + {top - 1}) div {_BLOCK})) AS block"
    )
    owned_masks = (
        salted_join(
            KeySet(heavy_buyers.select("customer_id")).matching(owned),
            rankings.filter("block > 0"),
            ["product_sku"],
        )
        .groupBy("customer_id", *block_keys)
        .agg(F.expr("bit_or(shiftleft(1L, place)) AS taken"))
    )
    masked_lookups = lookups.join(
        owned_masks, ["customer_id", *block_keys], "left"
    ).fillna(0, "taken")
    later_blocks = salted_join(
        masked_lookups,
        product_blocks,
        block_keys,
        hot=estimate_hot_keys(lookups, block_keys),
    )
    return (
        _top_products(score_candidates(first_blocks), top)
        .drop("rank")
        .unionByName(score_candidates(later_blocks))
    )


def _shop_taste(ownership: DataFrame) -> float:
    """Estimate the weight of the global category distribution: the prior strength divided by total purchases.

    The strength is a method-of-moments estimate, based on how much more often two purchases by one customer share a
    category than two random purchases do. If it cannot be estimated, the prior counts as one purchase.
    """
    by_category = ownership.filter(F.col("shelf") != _ALL_CATEGORIES)
    per_customer = by_category.groupBy("customer_id").agg(
        F.expr(
            "try_divide(sum(held * (held - 1D)), sum(held) * (sum(held) - 1D)) AS agreement"
        )
    )
    per_category = by_category.groupBy("shelf").agg(F.expr("double(sum(held)) AS held"))
    observed_agreement, total_purchases, expected_agreement = (
        per_customer.unionByName(per_category, allowMissingColumns=True)
        .selectExpr(
            "round(avg(agreement), 9)",
            "sum(held)",
            "round(sum(held * held) / pow(sum(held), 2), 9)",
        )
        .first()
    )
    if observed_agreement is None or observed_agreement == 1:
        return 1 / (total_purchases or 1)
    return (
        (1 - observed_agreement)
        / max(observed_agreement - expected_agreement, 0.01)
        / total_purchases
    )
