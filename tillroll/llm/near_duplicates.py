"""Near-duplicate document clustering with DartMinHash and LSH banding.

Each text is represented as a multiset of word shingles, weighted by count. Two texts share an edge
if their weighted Jaccard similarity meets the threshold, and each connected component is a cluster.

1. Collapse identical texts into one node and split its signature into bands. Each band hashes to a
   bucket.
2. Compare every node with the most central node in its bucket. This resolves a group of near
   duplicates of any size in a linear number of comparisons.
3. Resolve buckets that still contain multiple clusters, with no loss of recall. Prefix, positional
   and bitmap filters prune most pairs, such as texts that only share a passage. Each node is
   compared with its remaining candidates in rounds of increasing size until it joins their cluster.

Every comparison is exact, so there are no false positives. Banding misses a pair exactly at the
threshold with a probability of at most ``MISS_PROBABILITY``.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    floor,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from tillroll.llm.components import connected_components
from tillroll.llm.expressions import (
    document_id,
    document_text,
    unique_column_name,
    text_digest,
)
from tillroll.llm.kernels import darts
from tillroll.llm.kernels.arrays import Lists, mix64, sizes_to_offsets, to_struct_array
from tillroll.llm.kernels.shingles import SHINGLE_WORDS, Bags, shingles
from tillroll.llm.tasks import Columns, make_arrow_udf, map_chunks
from tillroll.operators.lookups import SparseLookup, as_lookup
from tillroll.sources.workspace import Scratch

MIN_SIMILARITY = 0.8
MISS_PROBABILITY = 5e-6
CHUNK_BYTES = 256 * 1024
FIRST_WAVE = 1024
WAVE_GROWTH = 16
PARTNERS_PER_SALT = 256
PARITY_WORDS = 16
# Tolerance on similarity bounds, so that rounding errors cannot drop a valid edge.
EPSILON = 1e-9


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate similarity settings and the LSH banding derived from them."""

    threshold: float = MIN_SIMILARITY
    shingle_words: int = SHINGLE_WORDS
    rows_per_band: int = 5

    def __post_init__(self):
        if not 0 < self.threshold <= 1:
            raise ValueError("The similarity threshold must be above 0 and at most 1")

    @property
    def bands(self) -> int:
        """Number of bands needed to keep the false negative rate within ``MISS_PROBABILITY``."""
        band_miss_prob = max(1 - self.threshold**self.rows_per_band, MISS_PROBABILITY)
        return math.ceil(math.log(MISS_PROBABILITY) / math.log(band_miss_prob))

    def sign(self, texts: pa.Array) -> pa.Array:
        """Return each text's shingle count as ``weight`` and its LSH ``buckets`` (empty if 0)."""
        bags = Bags.of(texts, self.shingle_words)
        non_empty = bags.shingles.sizes > 0
        signatures = darts.compute_signatures(
            bags.shingles, bags.counts.values, self.bands * self.rows_per_band
        )
        buckets = np.arange(self.bands, dtype=np.uint64)
        for row in np.hsplit(signatures[non_empty].view(np.uint64), self.rows_per_band):
            buckets = mix64(buckets + row)
        buckets = Lists(
            buckets.ravel().view(np.int64), sizes_to_offsets(non_empty * self.bands)
        )
        return to_struct_array(weight=bags.counts.sums(), buckets=buckets.to_arrow())

    def confirm(self, pairs: pa.RecordBatch) -> Columns:
        """Keep the node pairs whose ``text`` and ``other_text`` meet the similarity threshold."""
        texts = pa.concat_arrays(
            [pairs["text"], pairs["other_text"]]
        ).dictionary_encode()
        bags = Bags.of(texts.dictionary, self.shingle_words)
        similarities = map(bags.similarity, *texts.indices.to_numpy().reshape(2, -1))
        return pairs.filter(np.fromiter(similarities, float) >= self.threshold)

    def spell_out(self, nodes: pa.RecordBatch) -> Columns:
        """Explode each node into one row per distinct ``shingle``, with its ``count``."""
        bags = Bags.of(nodes["text"], self.shingle_words)
        row_indices = bags.shingles.owners()
        return {
            **{
                name: nodes[name].take(row_indices)
                for name in ("node", "root", "weight")
            },
            "shingle": bags.shingles.values.view(np.int64),
            "count": bags.counts.values,
        }

    def parities(self, texts: pa.Array) -> pa.Array:
        """Build a bitmap per text where each shingle flips a bit (Sandes, Teodoro and Melo, 2020).

        The Hamming distance between two bitmaps is a lower bound on the number of differing
        shingles.
        """
        hashes = shingles(texts, self.shingle_words)
        num_bits = 64 * PARITY_WORDS
        bit_indices = hashes.owners() * num_bits + (hashes.values % num_bits).view(
            np.int64
        )
        flip_counts = np.bincount(bit_indices, minlength=len(texts) * num_bits)
        words = np.packbits(flip_counts & 1).view(np.int64)
        return Lists(words, np.arange(len(texts) + 1) * PARITY_WORDS).to_arrow()

    def could_link(
        self, overlap: Column, weight: Column, other_weight: Column
    ) -> Column:
        """Check whether texts with these weights and this overlap would meet the threshold."""
        return overlap * (1 + self.threshold) >= (self.threshold - EPSILON) * (
            weight + other_weight
        )


def _build_nodes(documents: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Return one row per distinct text. ``node`` ids are stable only once the rows are written."""
    return_type = "struct<weight: long, buckets: array<long>>"
    signature_udf = make_arrow_udf(
        documents.sparkSession, likeness.sign, return_type, CHUNK_BYTES
    )
    return (
        documents.select(document_id(), text_digest(), signature_udf(document_text()))
        .toDF("doc_id", "digest", "signature")
        .groupBy("digest", "signature.weight", "signature.buckets")
        .agg(F.min("doc_id").alias("doc_id"), count("*").alias("rows"))
        .withColumn("node", monotonically_increasing_id())
    )


def _get_bucket_members(nodes: DataFrame) -> DataFrame:
    """Return the members of multi-node buckets. ``centrality`` sums those bucket sizes per node."""
    members = nodes.select("node", "weight", explode("buckets").alias("bucket"))
    shared_buckets = as_lookup(
        members.groupBy("bucket").count().filter(col("count") > 1)
    )
    centrality = F.sum("count").over(Window.partitionBy("node"))
    return (
        members.join(shared_buckets, "bucket")
        .withColumn("centrality", centrality)
        .drop("count")
    )


def _build_star_edges(members: DataFrame) -> DataFrame:
    """Pair each member with its bucket's most central node as ``other``, excluding self-pairs."""
    hub_columns = col("node").alias("other"), col("weight").alias("other_weight")
    hubs = members.groupBy("bucket").agg(
        F.max(struct("centrality", *hub_columns)).alias("hub")
    )
    edges = members.join(
        as_lookup(hubs.select("bucket", "hub.*").drop("centrality")), "bucket"
    )
    return edges.filter(col("node") != col("other")).drop("centrality")


def _get_candidate_texts(
    documents: DataFrame, nodes: DataFrame, members: DataFrame
) -> DataFrame:
    """Return the ``text`` of every ``node`` that shares a bucket."""
    candidates = nodes.join(members.select("node").distinct(), "node").select(
        "digest", "node"
    )
    texts = documents.select(text_digest().alias("digest"), document_text())
    return (
        SparseLookup(candidates, "digest")
        .join(texts, "inner")
        .select("node", "text")
        .distinct()
    )


def _links(pairs: DataFrame, texts: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    pairs = pairs.select("node", "other").distinct()
    texts = texts.select("node", "text")
    text_pairs = pairs.join(texts, "node").join(
        texts.toDF("other", "other_text"), "other"
    )
    return map_chunks(text_pairs, likeness.confirm, "node long, other long")


def _with_roots(df: DataFrame, roots: DataFrame) -> DataFrame:
    return df.join(roots, "node", "left").withColumn("root", coalesce("root", "node"))


def _filter_unresolved_groups(members: DataFrame, key: str) -> DataFrame:
    """Keep the members of groups that span multiple clusters and add group statistics."""
    group_stats = (
        members.groupBy(key, "root")
        .agg(count("*").alias("size"), F.min("weight").alias("lightest"))
        .groupBy(key)
        .agg(
            count("*").alias("classes"),
            F.max(struct("size", "root"))["root"].alias("main_root"),
            F.min("lightest").alias("lightest"),
            F.sum("size").alias("size"),
        )
    )
    return members.join(
        as_lookup(group_stats.filter(col("classes") > 1).drop("classes")), key
    )


def _compute_prefix_shingles(nodes: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Return each ``shingle`` that could be the rarest a node shares with a cross-cluster match.

    ``rest`` is the node's total weight on that shingle and all more frequent ones shared with other
    clusters, which is an upper bound on the overlap of such a match.
    """
    schema = "node long, root long, weight long, shingle long, count long"
    node_shingles = map_chunks(nodes.drop("parity"), likeness.spell_out, schema)
    frequencies = (
        node_shingles.groupBy("shingle")
        .agg(
            count("*").alias("frequency"),
            (F.min("root") < F.max("root")).alias("spread"),
        )
        .filter("spread")
    )
    frequency_window = Window.partitionBy("node").orderBy(desc("frequency"), "shingle")
    return (
        node_shingles.join(as_lookup(frequencies.drop("spread")), "shingle")
        .select(
            "shingle",
            "node",
            "weight",
            F.sum("count").over(frequency_window).alias("rest"),
        )
        .filter(col("rest") >= (likeness.threshold - EPSILON) * col("weight"))
    )


def _build_cross_cluster_pairs(
    members: DataFrame, reach: int, likeness: SimilarityConfig
) -> DataFrame:
    """Pair nodes outside a shingle's largest cluster with up to about ``reach`` of its members."""
    slot = floor(pmod(xxhash64("node"), lit(1 << 32)) / (1 << 32) * col("size"))
    sampled = members.filter(slot < reach).withColumn(
        "salt", floor(slot / PARTNERS_PER_SALT)
    )
    max_salt = floor((least("size", lit(reach)) - 1) / PARTNERS_PER_SALT)
    probes = members.filter(col("root") != col("main_root")).select(
        "shingle",
        explode(sequence(lit(0), max_salt)).alias("salt"),
        col("node").alias("other"),
        *(
            col(name).alias(f"other_{name}")
            for name in ("root", "weight", "rest", "parity")
        ),
    )
    is_canonical_pair = (col("root") == col("main_root")) | (
        col("root") < col("other_root")
    )
    weights = col("weight"), col("other_weight")
    hamming_distance = sum(
        expr(f"bit_count(parity[{n}] ^ other_parity[{n}])") for n in range(PARITY_WORDS)
    )
    max_overlap = least("rest", "other_rest", (sum(weights) - hamming_distance) / 2)
    pairs = sampled.join(probes, ["shingle", "salt"])
    return pairs.filter(is_canonical_pair & likeness.could_link(max_overlap, *weights))


def _merge_remaining_clusters(
    roots: DataFrame, nodes: DataFrame, likeness: SimilarityConfig, scratch: Scratch
) -> DataFrame:
    """Merge these nodes' clusters along any remaining edges and return the updated roots."""
    parity_udf = make_arrow_udf(
        nodes.sparkSession, likeness.parities, "array<long>", CHUNK_BYTES
    )
    nodes = scratch.stage(nodes.withColumn("parity", parity_udf("text")))
    prefixes = scratch.stage(_compute_prefix_shingles(nodes, likeness))
    reach = FIRST_WAVE
    is_candidate = likeness.could_link(col("rest"), col("weight"), col("lightest"))
    while not prefixes.isEmpty():
        members = _filter_unresolved_groups(
            _with_roots(prefixes, roots), "shingle"
        ).filter(is_candidate)
        members = scratch.stage(members.join(nodes.select("node", "parity"), "node"))
        edges = scratch.stage(
            _links(
                _build_cross_cluster_pairs(members, reach, likeness), nodes, likeness
            )
        )
        if not edges.isEmpty():
            roots = connected_components(roots.union(edges))
        prefixes = members.filter(col("size") > reach).select(*prefixes.columns)
        reach *= WAVE_GROWTH
    return roots


def _compute_roots(
    documents: DataFrame, nodes: DataFrame, likeness: SimilarityConfig, scratch: Scratch
) -> DataFrame:
    """Return the cluster ``root`` of every non-root ``node``."""
    members = scratch.stage(_get_bucket_members(nodes))
    texts = scratch.stage(_get_candidate_texts(documents, nodes, members))
    star_edges = scratch.stage(_build_star_edges(members))
    weights = col("weight"), col("other_weight")
    candidate_pairs = star_edges.filter(likeness.could_link(least(*weights), *weights))
    roots = connected_components(
        scratch.stage(_links(candidate_pairs, texts, likeness))
    )
    unresolved = _filter_unresolved_groups(
        _with_roots(star_edges, roots), "bucket"
    ).select("node", "root", "weight")
    return _merge_remaining_clusters(
        roots, texts.join(unresolved.distinct(), "node"), likeness, scratch
    )


def _build_cluster_lookup(
    documents: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Build a lookup of the texts in multi-row clusters. ``first`` flags each representative."""
    with Scratch(documents.sparkSession, "near-duplicates") as scratch:
        nodes = scratch.stage(_build_nodes(documents, likeness))
        nodes = _with_roots(nodes, _compute_roots(documents, nodes, likeness, scratch))
        representative = F.min(struct(isnull("doc_id"), "doc_id", "digest"))
        clusters = nodes.groupBy("root").agg(
            representative.alias("first"), F.sum("rows").alias("class_size")
        )
        return as_lookup(
            nodes.join(
                as_lookup(clusters.filter(col("class_size") > 1)), "root"
            ).select(
                "digest",
                col("first.doc_id").alias("class_id"),
                "class_size",
                (col("digest") == col("first.digest")).alias("first"),
            )
        )


def near_duplicate_classes(
    documents: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``class_id`` (its cluster's smallest id) and ``class_size``.

    Texts without words, such as null and empty ones, match only if they are equal. Long texts are
    compared in full, and the threshold is inclusive. Duplicate rows and rows with null ids are
    preserved and clustered by their text. Other columns are ignored, and empty input returns no
    rows.
    """
    digests = documents.select(document_id(), text_digest().alias("digest"))
    return digests.join(
        _build_cluster_lookup(documents, likeness), "digest", "left"
    ).select(
        "doc_id",
        coalesce("class_id", "doc_id").alias("class_id"),
        coalesce("class_size", lit(1)).alias("class_size"),
    )


def drop_near_duplicates(
    documents: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest id in each cluster, with all its columns.

    Null ids sort last. Ties resolve to the same text in every run.
    """
    cluster_col = unique_column_name(documents, "class")
    clusters = _build_cluster_lookup(documents, likeness).select(
        struct("*").alias(cluster_col)
    )
    cluster = col(cluster_col)
    joined = documents.join(clusters, text_digest() == cluster["digest"], "left")
    representatives = joined.filter(
        cluster["first"] & cluster["class_id"].eqNullSafe(col("doc_id"))
    )
    return (
        joined.filter(cluster.isNull())
        .union(representatives.dropDuplicates([cluster_col]))
        .drop(cluster_col)
    )
