"""Test distributed operators against brute-force results, using inputs that trigger their hot-key code paths."""

import random
from collections import Counter
from itertools import accumulate, combinations

import pytest
from pyspark.sql import functions as F

from tests.support import sorted_rows, rows
from tillbook.operators import itemsets, joins, key_sets, relations, skew
from tillbook.operators.components import connected_components
from tillbook.operators.joins import salted_join
from tillbook.operators.ordering import with_running_totals
from tillbook.operators.relations import repeat_rows, create_small_df

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame where a third of the rows are identical and about a tenth have a null key."""
    key_expr = "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 10 != 1 THEN id END"
    return spark.range(0, 600, numPartitions=6).selectExpr(
        f"{key_expr} AS key", "IF(key = 0, 0, id) AS value"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, how):
    lookup = create_small_df(
        spark,
        [(0, "x"), (0, "y"), (2, "z"), (None, "null"), (-1, "unused")],
        "key long, name string",
    )
    assert rows(salted_join(skewed, lookup, ["key"], how)) == rows(
        skewed.join(lookup, "key", how)
    )


def test_salted_join_spreads_duplicates_across_partitions(spark, skewed):
    joined_df = salted_join(skewed, spark.range(600).toDF("key"), ["key"])
    partition_counts = Counter(
        row.task
        for row in joined_df.withColumn("task", F.spark_partition_id()).collect()
        if row.key == 0
    )
    assert len(partition_counts) > 1


def test_salted_join_spreads_duplicates_after_repartition_by_key(spark, skewed):
    joined_df = salted_join(
        skewed.repartition("key"), spark.range(600).toDF("key"), ["key"]
    )
    partition_counts = Counter(
        row.task
        for row in joined_df.withColumn("task", F.spark_partition_id()).collect()
        if row.key == 0
    )
    assert (
        partition_counts.total() == 200
        and len(partition_counts) == 7
        and max(partition_counts.values()) <= 100
    )


@pytest.mark.parametrize("broadcast_rows", [joins.BROADCAST_ROWS, 0])
def test_key_set_splits_matched_and_unmatched_rows(
    spark, skewed, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", broadcast_rows)
    key_values = [None, 0, 0, 2, -1]
    keys = key_sets.KeySet(create_small_df(spark, zip(key_values), "key long"))
    input_rows = rows(skewed)
    assert rows(keys.matching(skewed)) == [
        row for row in input_rows if row[0] in key_values
    ]
    assert rows(keys.others(skewed)) == [
        row for row in input_rows if row[0] not in key_values
    ]


def test_rows_are_repeated_in_batches(spark, monkeypatch):
    monkeypatch.setattr(relations, "_COPIES_AT_ONCE", 3)
    counts_df = create_small_df(
        spark, [("none", 0), ("three", 3), ("seven", 7)], "name string, copies long"
    )
    assert Counter(rows(repeat_rows(counts_df, "copies"))) == {
        ("three",): 3,
        ("seven",): 7,
    }


def test_all_keys_are_treated_as_hot_above_max_hot_keys(skewed, monkeypatch):
    assert (
        skewed.filter(
            skew.estimate_hot_keys(skewed, ["key"]).may_include(["key"])
        ).count()
        == 240
    )
    monkeypatch.setattr(skew, "MAX_HOT_KEYS", 1)
    assert (
        skewed.filter(
            skew.estimate_hot_keys(skewed, ["key"]).may_include(["key"])
        ).count()
        == 600
    )


def test_running_totals_match_cumulative_sum(spark):
    rng = random.Random(3)
    amounts = {
        group: [rng.randint(-9, 9) for _ in range(size)]
        for group, size in (("large", 500), ("small", 3))
    }
    input_rows = [
        (group, position, amount)
        for group in amounts
        for position, amount in enumerate(amounts[group])
    ]
    df = create_small_df(
        spark,
        rng.sample(input_rows, len(input_rows)),
        "part string, place int, amount int",
    )
    totals_df = with_running_totals(
        df, ["place"], {"amount": F.col("amount")}, within=["part"]
    )
    assert rows(totals_df, "part", "place", "running_amount", "total_amount") == [
        (group, position, running_total, sum(amounts[group]))
        for group in amounts
        for position, running_total in enumerate(accumulate(amounts[group]))
    ]


def test_connected_components_of_shuffled_path_star_and_cycle_graphs(spark):
    ids = random.Random(4).sample([str(number) for number in range(100)], 100)
    path = ids[:40]
    star = ids[40:95]
    cycle = ids[95:99]
    edges = [
        *zip(path, path[1:]),
        *((max(star), node) for node in star),
        *zip(cycle, cycle[1:] + cycle[:1]),
    ]
    edges += [(ids[99], ids[99]), (ids[99], None), edges[0]]
    components_df = connected_components(
        create_small_df(spark, edges, "one string, other string")
    )
    assert rows(components_df) == sorted_rows(
        (node, min(nodes), len(nodes))
        for nodes in (path, star, cycle)
        for node in nodes
    )


@pytest.mark.parametrize("min_count", [1, 3])
def test_frequent_itemsets_are_exact_for_chunked_baskets(spark, monkeypatch, min_count):
    monkeypatch.setattr(itemsets, "PIECE_SIZE", 4)
    rng = random.Random(min_count)
    baskets = [
        sorted(rng.sample("abcdefghijklmnopqrst", size))
        for size in [1, 2, 3, 4] * 5 + [5, 7, 9, 12, 13]
    ]
    item_rows = [
        (basket_id, item, len(basket))
        for basket_id, basket in enumerate(baskets)
        for item in basket
    ]
    packed = itemsets.pack_baskets(
        create_small_df(
            spark, item_rows + item_rows[:9], "basket int, item string, size int"
        )
    )

    counts = Counter(
        subset
        for basket in baskets
        for size in (2, 3, 4)
        for subset in combinations(basket, size)
    )
    expected = {subset: count for subset, count in counts.items() if count >= min_count}
    assert rows(itemsets.frequent_sets(packed, min_count, 4)) == sorted(
        (list(s), n) for s, n in expected.items()
    )
    assert rows(itemsets.frequent_pairs(packed, min_count)) == sorted(
        (*s, n) for s, n in expected.items() if len(s) == 2
    )
    assert itemsets.count_baskets(packed) == len(baskets)


def test_large_basket_adds_pair_support_without_enumerating_its_pairs(spark):
    large_basket = spark.range(50_000).selectExpr(
        "-1L AS basket", "id AS item", "50000 AS size"
    )
    pair_baskets = spark.range(8).selectExpr(
        "id div 2 AS basket", "id % 2 AS item", "2 AS size"
    )
    singletons = spark.range(200_000).selectExpr(
        "id + 10 AS basket", "id div 4 AS item", "1 AS size"
    )
    assert rows(
        itemsets.frequent_pairs(
            itemsets.pack_baskets(large_basket.union(pair_baskets).union(singletons)), 5
        )
    ) == [(0, 1, 5)]


def test_infrequent_items_generate_no_candidate_pairs(spark):
    packed = itemsets.pack_baskets(
        spark.range(5000).selectExpr(
            "id div 250 AS basket", "id AS item", "250 AS size"
        )
    )
    pairs, _ = itemsets._generate_candidate_pairs(packed, 5)
    assert pairs.isEmpty()
