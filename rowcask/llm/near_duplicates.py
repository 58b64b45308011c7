"""Exact and near-duplicate document detection with locality-sensitive hashing (LSH).

1. Compute a sketch of every text. Texts with identical shingle sets collapse into one *node*.
2. Nodes whose sketches match in a band share a bucket. Each is compared only with the bucket's
   leader (its minimum node), so the cost is linear in the bucket size. This resolves most buckets.
3. If a bucket's other members (its followers) still span several components, edges may be missing.
   Instead of comparing all pairs, a lossless prefix filter generates the candidate pairs that
   could still merge two components.

Every edge is verified on the full shingle sets. Each step is materialized to the shared folder.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, struct, xxhash64

from rowcask.errors import OptionError
from rowcask.llm.arrays import RaggedArray, struct_array
from rowcask.llm.components import connected_components
from rowcask.llm.selection import prepare_join_keys
from rowcask.llm.sketches import band_buckets, shingle_sets, similarity_sketches
from rowcask.llm.tasks import iter_blocks, map_texts, valid_text
from rowcask.operators.frames import aggregate
from rowcask.operators.keyed import lookup_join
from rowcask.storage.workspace import materialize


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Attributes:
        shingle_words: Number of words per shingle.
        percent: Minimum Jaccard similarity, as a percentage, for two shingle sets to match.
        bands: Number of LSH bands per sketch.
        band_size: Number of sketch values per band. With the defaults, a pair exactly at the
            threshold shares no bucket about once in four million times, and more similar pairs
            far less often.
    """

    shingle_words: int = 5
    percent: int = 75
    bands: int = 40
    band_size: int = 4

    def __post_init__(self) -> None:
        if (
            not 0 < self.percent <= 100
            or min(self.shingle_words, self.bands, self.band_size) < 1
        ):
            raise OptionError(
                f"sizes must be positive and the percentage at most 100: {self}"
            )

    def sketch(self, texts: pa.Array) -> pa.Array:
        """Return the size, 128-bit digest and LSH buckets of each text's shingle set."""
        sets = shingle_sets(texts, self.shingle_words)
        buckets = band_buckets(
            similarity_sketches(sets, self.bands * self.band_size), self.bands
        )
        return struct_array(
            size=sets.lengths(),
            digest=pa.array([xxhash.xxh3_128_digest(row) for row in sets]),
            buckets=RaggedArray(
                buckets.ravel(), np.arange(len(sets) + 1) * self.bands
            ).to_arrow(),
        )

    def shingles(self, texts: pa.Array) -> pa.Array:
        """Return each text's shingle set."""
        return shingle_sets(texts, self.shingle_words).to_arrow()

    def links(self, texts: pa.Array, other_texts: pa.Array) -> pa.Array:
        """Return whether each row's pair of texts meets the Jaccard similarity threshold."""
        matches = []
        for block in iter_blocks(texts):
            encoded = pa.concat_arrays(
                [texts[block], other_texts[block]]
            ).dictionary_encode()
            sets = list(shingle_sets(encoded.dictionary, self.shingle_words))
            for left, right in encoded.indices.to_numpy().reshape(2, -1).T:
                intersection_size = len(
                    np.intersect1d(sets[left], sets[right], assume_unique=True)
                )
                union_size = len(sets[left]) + len(sets[right]) - intersection_size
                matches.append(100 * intersection_size >= self.percent * union_size)
        return pa.array(matches, pa.bool_())


def find_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster documents into the connected components of their similarity graph.

    Null texts and texts without words match nothing. Rows that share an id are each evaluated on
    their own text, so duplicate rows get identical results. A row with a null id matches nothing,
    has a null ``component_id`` and is kept.

    Returns:
        One row per input row with ``doc_id``, ``n_shingles``, ``component_id`` (the minimum id in
        its component) and ``kept`` (whether that id is its own).
    """
    texts = docs.select("doc_id", valid_text("text").alias("text"))
    texts = texts.withColumn("text_hash", xxhash64("text"))
    sketch = map_texts(
        "text", config.sketch, "size bigint, digest binary, buckets array<bigint>"
    )
    sketches = texts.select("doc_id", "text_hash", sketch.alias("sketch"))
    sketches = materialize(sketches.select("doc_id", "text_hash", "sketch.*"))

    valid_sketches = sketches.where("size > 0 AND doc_id IS NOT NULL")
    canonical_expr = (
        "min_by(struct(doc_id, text_hash, buckets), struct(doc_id, text_hash)) AS copy"
    )
    nodes = aggregate(valid_sketches, ["digest"], canonical_expr)
    node_id_expr = "monotonically_increasing_id() AS node"
    nodes = materialize(nodes.selectExpr(node_id_expr, "digest", "copy.*"))

    clustered = _with_component(
        nodes.drop("buckets"), _cluster_nodes(nodes, texts, config)
    )
    clustered = materialize(clustered.select("digest", "doc_id", "component"))
    min_ids = aggregate(clustered, ["component"], "min(doc_id) AS least_id")
    min_id_by_digest = lookup_join(
        clustered.drop("doc_id"), min_ids, ["component"], ["digest"]
    )
    doc_digests = sketches.select("doc_id", "size", "digest")
    return lookup_join(
        doc_digests, min_id_by_digest, ["digest"], ["doc_id"], "left"
    ).selectExpr(
        "doc_id",
        "size AS n_shingles",
        "IF(least_id < doc_id, least_id, doc_id) AS component_id",
        "(least_id < doc_id) IS NOT TRUE AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Deduplicate documents, keeping the one with the minimum id in each component.

    All columns are preserved. If several rows share a kept id, the one whose text sorts first is
    retained. Rows with a null id and rows without words are all retained.
    """
    results = find_near_duplicates(docs, config).where("doc_id IS NOT NULL")
    doc_flags = aggregate(
        results, ["doc_id"], "bool_or(kept) AS kept", "count(*) > 1 AS repeated"
    )
    duplicate_ids = prepare_join_keys(
        doc_flags.where("repeated OR NOT kept").drop("repeated")
    )
    rows = docs.select("doc_id", struct("*").alias("row"))
    duplicate_rows = rows.join(duplicate_ids.where("kept"), "doc_id", "left_semi")
    deduplicated = aggregate(
        duplicate_rows, ["doc_id"], "min_by(row, struct(row.text)) AS row"
    )
    return (
        rows.join(duplicate_ids, "doc_id", "left_anti")
        .union(deduplicated)
        .select("row.*")
    )


def _cluster_nodes(
    nodes: DataFrame, all_texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return the ``component`` of each ``node`` that has at least one edge."""
    members = nodes.selectExpr("node", "explode(buckets) AS bucket")
    leaders = aggregate(
        members, ["bucket"], "min(node) AS other", "count(*) AS n_members"
    )
    leaders = leaders.where("n_members > 1").drop("n_members")
    followers = lookup_join(members, leaders, ["bucket"], ["node"]).where(
        "node <> other"
    )
    followers = materialize(followers)

    candidates = followers.selectExpr("explode(array(node, other)) AS node").distinct()
    join_keys = nodes.join(candidates, "node").select("doc_id", "text_hash", "node")
    texts = all_texts.join(prepare_join_keys(join_keys), ["doc_id", "text_hash"])
    texts = materialize(texts.select("node", "text").dropDuplicates(["node"]))

    edges = _verify_candidate_pairs(followers, texts, config)
    components = connected_components(edges)

    unresolved = prepare_join_keys(
        _find_unresolved_followers(_with_component(followers.drop("other"), components))
    )
    texts = texts.join(unresolved, "node")
    prefixes = _build_prefixes(texts, config)
    for generate_pairs in (_pair_with_best_candidate, _find_cross_group_candidates):
        pairs = generate_pairs(materialize(_with_component(prefixes, components)))
        new_edges = _verify_candidate_pairs(pairs, texts.select("node", "text"), config)
        if not new_edges.isEmpty():
            edges = edges.union(new_edges)
            components = connected_components(edges)
    return components


def _verify_candidate_pairs(
    pairs: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return the (``node``, ``other``) pairs that meet the similarity threshold.

    Both sides of each join come directly from a shuffle, so adaptive query execution can split the
    skewed partition of a leader with many followers across several tasks.
    """

    def are_similar(left: pa.Array, right: pa.Array) -> pa.Array:
        return config.links(left, right)

    text_pairs = pairs.select("node", "other").distinct().join(texts, "node")
    text_pairs = text_pairs.join(texts.toDF("other", "other_text"), "other")
    is_match = arrow_udf(are_similar, "boolean")("text", "other_text")
    return materialize(text_pairs.where(is_match).select("node", "other"))


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    joined = df.join(components, "node", "left")
    return joined.withColumn("component", coalesce("component", "node"))


def _find_unresolved_followers(followers: DataFrame) -> DataFrame:
    """Return the followers that share a bucket with a follower from another component."""
    followers = materialize(followers)
    buckets = aggregate(
        followers, ["bucket"], "min(component) <> max(component) AS mixed"
    )
    unresolved = lookup_join(followers, buckets.where("mixed"), ["bucket"], ["node"])
    return unresolved.select("node", "component").distinct()


def _build_prefixes(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Build each node's prefix for prefix filtering.

    A prefix holds the shingles that could be the rarest one shared with a match in another
    component. Shingles that occur in only one component are dropped first. This prunes most nodes
    that share only boilerplate, because too few of their shingles remain.

    Returns:
        ``node``, its ``size``, ``shingle`` and ``reach``: the maximum size of a set that the node
        can match if they share no rarer shingle.
    """
    shingles = map_texts("text", config.shingles, "array<bigint>").alias("shingles")
    node_shingles = materialize(texts.select("node", "component", shingles))
    postings = node_shingles.selectExpr(
        "node",
        "component",
        "bigint(size(shingles)) AS size",
        "explode(shingles) AS shingle",
    )
    counts = aggregate(
        postings,
        ["shingle"],
        "count(*) AS n_uses",
        "min(component) <> max(component) AS shared",
    )
    counts = counts.where("shared").drop("shared")
    ranked = lookup_join(
        postings.drop("component"), counts, ["shingle"], ["node"]
    ).selectExpr(
        "*",
        "row_number() OVER (PARTITION BY node ORDER BY n_uses DESC, shingle) AS n_left",
    )
    percent = config.percent
    prefixes = ranked.where(f"100L * n_left >= {percent} * size").selectExpr(
        "node",
        "size",
        "shingle",
        f"{100 + percent}L * n_left div {percent} - size AS reach",
    )
    return materialize(prefixes)


def _select_index_prefixes(prefixes: DataFrame) -> DataFrame:
    """Return the shorter index prefixes, which suffice for the smaller node of a pair."""
    return prefixes.where("reach >= size").selectExpr(
        "shingle",
        "node AS other",
        "component AS other_component",
        "size AS other_size",
        "reach AS other_reach",
    )


def _pair_with_best_candidate(prefixes: DataFrame) -> DataFrame:
    """Pair each node, per shingle, with the single node that has the fewest rarer shingles.

    In a large cluster of near duplicates that node is the original, so the cluster merges into one
    component at linear cost.
    """
    candidate = "struct(other, other_component, other_size, other_reach)"
    sort_key = "struct(other_reach / other_size, -other_size, other)"
    best = aggregate(
        _select_index_prefixes(prefixes),
        ["shingle"],
        f"max_by({candidate}, {sort_key}) AS it",
    )
    pairs = lookup_join(prefixes, best.select("shingle", "it.*"), ["shingle"], ["node"])
    return pairs.where(
        "component <> other_component AND other_size <= reach AND size <= other_reach"
    )


def _find_cross_group_candidates(prefixes: DataFrame) -> DataFrame:
    """Return all cross-component pairs that pass the prefix filter.

    Nodes are first joined to per-component size bounds, so pairs within a component are never
    generated.
    """
    prefix_index = _select_index_prefixes(prefixes)
    keys = ["shingle", "other_component"]
    bounds = aggregate(
        prefix_index, keys, "min(other_size) AS least", "max(other_reach) AS furthest"
    )
    candidates = lookup_join(prefixes, bounds, ["shingle"], ["node"]).where(
        "component <> other_component AND least <= least(reach, size) AND size <= furthest"
    )
    return candidates.join(prefix_index, keys).where(
        "other_size <= reach AND size <= other_reach "
        "AND (other_size < size OR other_size = size AND other < node)"
    )
