"""Near-duplicate document detection using MinHash LSH with tensored banding.

Each document gets two small collections of half keys, where a half key combines a few MinHash values. Every pair of
half keys, one from each collection, is the bucket key of one LSH table, so 2m half keys yield m * m tables.
See Christiani, "Fast locality-sensitive hashing frameworks for approximate near neighbor search" (2019).

Buckets are never expanded into all pairs. Identical shingle sets are deduplicated first, then each bucket member is
compared with a single pivot, which resolves most buckets. Members of buckets that still span several connected
components go through an exact prefix filter that generates only cross-component candidate pairs. Every edge is
verified against the two full sets of 64-bit shingle hashes.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.llm.frames import select_id_and_text, filter_groups, unpack_row, pack_row
from tillbook.llm.shingles import shingle_sets, minhash_sketches
from tillbook.operators.components import component_links
from tillbook.operators.joins import broadcast_if_small, salted_join
from tillbook.operators.skew import hot_keys_from_counts
from tillbook.storage.scratch import materialize


@dataclass(frozen=True)
class MinHashConfig:
    """MinHash LSH settings. ``words`` is the shingle size and ``percent`` is the Jaccard similarity threshold.

    The defaults build 256 tables from 64 MinHash values, where standard banding would need 1,024.
    """

    words: int = 5
    percent: int = 75
    halves_per_collection: int = 16
    hashes_per_half: int = 2

    def __post_init__(self) -> None:
        if (
            min(self.words, self.halves_per_collection, self.hashes_per_half) < 1
            or not 0 < self.percent <= 100
        ):
            raise ValueError("sizes must be positive, and the percentage from 1 to 100")

    def miss_probability(self, similarity: float) -> float:
        """Return the probability that a pair with this similarity shares no bucket (4e-6 at 0.75 by default)."""
        collection_miss_prob = (
            1 - similarity**self.hashes_per_half
        ) ** self.halves_per_collection
        return collection_miss_prob * (2 - collection_miss_prob)


def near_duplicate_groups(
    documents: DataFrame, config: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Group near-duplicate documents into connected components.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the component's smallest id) and a ``kept`` flag for each row.

    Texts are split on ASCII whitespace, A to Z are lowercased, and nothing is truncated. A text shorter than the
    shingle size has a single shingle. Null or blank texts have no shingles and never match. Rows with a null id never
    match either, and are kept. Rows that share an id each get a result, and a match on one applies to all of them.
    Other columns are ignored.
    """
    texts = select_id_and_text(documents)
    sketches = materialize(
        minhash_sketches(
            texts,
            config.words,
            2 * config.halves_per_collection,
            config.hashes_per_half,
        )
    )
    unique_sketches, duplicate_edges = _deduplicate_shingle_sets(
        sketches.filter("doc_id IS NOT NULL AND n_shingles > 0")
    )

    buckets = materialize(_shared_buckets(unique_sketches, config))
    candidate_texts = texts.join(
        buckets.select("doc_id").distinct(), "doc_id", "left_semi"
    ).distinct()
    doc_shingles = materialize(shingle_sets(candidate_texts, config.words))

    non_pivots = buckets.filter("doc_id != pivot")
    pivot_edges = component_links(
        _verify_candidates(
            non_pivots.select("doc_id", "pivot"), doc_shingles, config.percent
        )
    )
    unresolved = materialize(
        _cross_component_bucket_members(non_pivots, pivot_edges).join(
            doc_shingles, "doc_id"
        )
    )
    cross_edges = _verify_candidates(
        _pairs_across_components(unresolved, config.percent),
        doc_shingles,
        config.percent,
    )

    components = component_links(
        pivot_edges.union(cross_edges).union(duplicate_edges)
    ).toDF("doc_id", "least")
    return (
        sketches.select("doc_id", "n_shingles")
        .join(components, "doc_id", "left")
        .selectExpr(
            "doc_id",
            "n_shingles",
            "coalesce(least, doc_id) AS component_id",
            "least IS NULL AS kept",
        )
    )


def drop_near_duplicates(
    documents: DataFrame, config: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Return the rows with the smallest id in each group found by ``near_duplicate_groups``, unchanged."""
    duplicate_ids = materialize(
        near_duplicate_groups(documents, config).filter("NOT kept").select("doc_id")
    )
    packed = documents.select(pack_row(), "doc_id")
    return unpack_row(
        packed.join(
            broadcast_if_small(duplicate_ids, duplicate_ids.count()),
            "doc_id",
            "left_anti",
        )
    )


def _deduplicate_shingle_sets(sketches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Deduplicate identical shingle sets, using the smallest id as each set's representative.

    Returns the representatives' ``doc_id`` and ``half_keys``, and the edges from duplicates to their representative.
    """
    distinct_sets = materialize(
        sketches.groupBy("fingerprint").agg(
            F.min("doc_id").alias("original"),
            F.count("*").alias("members"),
            F.first("half_keys").alias("half_keys"),
        )
    )
    duplicated_sets = distinct_sets.filter("members > 1").select(
        "fingerprint", "original"
    )
    hot_keys = hot_keys_from_counts(distinct_sets, ["fingerprint"], "members")
    duplicates = salted_join(
        sketches.select("doc_id", "fingerprint"),
        duplicated_sets,
        ["fingerprint"],
        hot=hot_keys,
    )
    return distinct_sets.selectExpr(
        "original AS doc_id", "half_keys"
    ), duplicates.select("doc_id", "original")


def _shared_buckets(unique_sketches: DataFrame, config: MinHashConfig) -> DataFrame:
    """Return (bucket, doc_id, pivot) rows for every LSH bucket with more than one member.

    Bucket keys can only collide if both halves do, so only shared half keys are combined. The pivot is the member
    with the most frequent half keys, which tends to be the least edited document in a group of near duplicates.
    """
    shared_halves = filter_groups(
        unique_sketches.selectExpr("doc_id", "posexplode(half_keys) AS (number, half)"),
        "half",
    )
    collections = materialize(
        shared_halves.groupBy("doc_id")
        .agg(
            F.expr(
                f"collect_list(half) FILTER (WHERE number < {config.halves_per_collection}) AS firsts"
            ),
            F.expr(
                f"collect_list(half) FILTER (WHERE number >= {config.halves_per_collection}) AS seconds"
            ),
            F.expr(
                "sum(members) + pmod(xxhash64(doc_id), 65536) / 65536 AS popularity"
            ),
        )
        .filter("size(firsts) > 0 AND size(seconds) > 0")
    )
    entries = (
        collections.selectExpr(
            "doc_id", "popularity", "seconds", "explode(firsts) AS first"
        )
        .selectExpr("doc_id", "popularity", "first", "explode(seconds) AS second")
        .selectExpr("doc_id", "popularity", "xxhash64(first, second) AS bucket")
    )
    return filter_groups(
        entries, "bucket", "max_by(doc_id, popularity) AS pivot"
    ).select("bucket", "doc_id", "pivot")


def _verify_candidates(
    candidates: DataFrame, doc_shingles: DataFrame, threshold_pct: int
) -> DataFrame:
    """Return the id pairs whose exact Jaccard similarity meets the threshold. The second id may be a hot key."""
    pairs = materialize(candidates.toDF("one", "other").distinct())
    joined = salted_join(pairs, doc_shingles.toDF("other", "theirs"), ["other"]).join(
        doc_shingles.toDF("one", "ours"), "one"
    )
    # Writing the union size as |A| + |B| - |intersection| means the intersection is computed only once.
    is_similar = f"{100 + threshold_pct}L * size(array_intersect(ours, theirs)) >= {threshold_pct}L * (size(ours) + size(theirs))"
    return joined.filter(is_similar).select("one", "other")


def _cross_component_bucket_members(
    non_pivots: DataFrame, edges: DataFrame
) -> DataFrame:
    """Return ``doc_id`` and ``component`` of documents sharing a bucket with unchecked members of another component."""
    labelled = non_pivots.join(edges.toDF("doc_id", "least"), "doc_id", "left")
    members = materialize(
        labelled.selectExpr("bucket", "doc_id", "coalesce(least, doc_id) AS component")
    )
    return (
        _filter_cross_component_groups(members, "bucket")
        .select("doc_id", "component")
        .distinct()
    )


def _filter_cross_component_groups(df: DataFrame, key: str) -> DataFrame:
    return filter_groups(
        df, key, "min(component) < max(component) AS is_split", having="is_split"
    )


def _pairs_across_components(doc_shingles: DataFrame, threshold_pct: int) -> DataFrame:
    """Generate all cross-component candidate pairs that pass the prefix and positional filters.

    With shingles ordered by descending frequency, the overlap of two sets is bounded by the position of their rarest
    shared shingle in either set. A document with enough unique text therefore generates no candidates, however many
    others share a passage with it. See Xiao et al., "Efficient similarity joins for near duplicate detection" (2008).
    """

    def build_overlap_predicate(overlap: str, other_size: str) -> str:
        return f"{other_size} <= size AND {100 + threshold_pct}L * {overlap} >= {threshold_pct}L * (size + {other_size})"

    with_size = doc_shingles.withColumn("size", F.size("shingles"))
    shingles = with_size.selectExpr(
        "doc_id", "component", "size", "explode(shingles) AS shingle"
    )
    frequency_window = Window.partitionBy("doc_id").orderBy(
        F.desc("members"), "shingle"
    )
    ranked = _filter_cross_component_groups(shingles, "shingle").withColumn(
        "overlap", F.row_number().over(frequency_window)
    )
    prefixes = materialize(
        ranked.filter(f"100L * overlap >= {threshold_pct}L * size").select(
            "shingle", "component", "doc_id", "size", "overlap"
        )
    )

    prefix_index = prefixes.filter(build_overlap_predicate("overlap", "size")).toDF(
        "shingle", "host", "other", "other_size", "other_overlap"
    )
    min_sizes = prefix_index.groupBy("shingle", "host").agg(
        F.min("other_size").alias("least_size")
    )
    probes = salted_join(prefixes, min_sizes, ["shingle"]).filter("host != component")
    candidates = salted_join(
        prefix_index,
        probes.filter(build_overlap_predicate("overlap", "least_size")),
        ["shingle", "host"],
    )
    return candidates.filter(
        build_overlap_predicate("least(overlap, other_overlap)", "other_size")
    ).select("other", "doc_id")
