"""Algorithms on an undirected graph, given as an edge list of ``node``, ``neighbour``, ``weight``.

Each edge appears once, and node ids are integers.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    col,
    count,
    count_if,
    expr,
    inline,
    least,
    lit,
    min_by,
    shiftright,
    struct,
    when,
)

from tillroll.operators.lookups import BYTES_PER_VALUE, as_lookup, broadcast_if_small
from tillroll.sources.workspace import cached, checkpoint, checkpoint_and_measure

STEPS_PER_CHECKPOINT = 2
# Per-node lookup tables have at most three columns.
BYTES_PER_NODE = 3 * BYTES_PER_VALUE


def _symmetrise_edges(edges: DataFrame) -> DataFrame:
    forward = struct("node", "neighbour")
    backward = struct(col("neighbour").alias("node"), col("node").alias("neighbour"))
    return edges.select(inline(array(forward, backward)), "weight")


def _as_node_lookup(df: DataFrame, num_nodes: int) -> DataFrame:
    """Broadcast a numeric DataFrame with at most one row per node, if it is small enough."""
    return broadcast_if_small(df, num_nodes * BYTES_PER_NODE)


def _build_bitmaps(df: DataFrame, key_col: str, member_col: str) -> DataFrame:
    """Encode each key's members as a sparse bitmap, with 64 ``bits`` per non-empty ``word``."""
    bits = expr(f"bit_or(shiftleft(1L, int({member_col} & 63)))").alias("bits")
    return df.groupBy(key_col, shiftright(member_col, 6).alias("word")).agg(bits)


def _degrees(edges: DataFrame, cliques: DataFrame) -> DataFrame:
    """Return each node's count of distinct ``neighbours`` and ``strength`` (weighted degree)."""
    strength = F.sum("weight").alias("strength")
    # A neighbour can appear in several cliques and in an edge, so OR the bitmaps to deduplicate.
    clique_bitmaps = cliques.join(
        as_lookup(_build_bitmaps(cliques, "clique", "node")), "clique"
    )
    neighbour_counts = (
        _build_bitmaps(edges, "node", "neighbour")
        .union(clique_bitmaps.select("node", "word", "bits"))
        .groupBy("node", "word")
        .agg(bit_count(bit_or("bits")).alias("reached"))
    )
    includes_self = (count("clique") > 0).cast("int")
    return (
        neighbour_counts.unionByName(edges, allowMissingColumns=True)
        .unionByName(cliques, allowMissingColumns=True)
        .groupBy("node")
        .agg((F.sum("reached") - includes_self).alias("neighbours"), strength)
    )


def page_rank(
    edges: DataFrame, steps: int, damping: float, cliques: DataFrame | None = None
) -> DataFrame:
    """Return each ``node`` with its number of ``neighbours`` and its weighted PageRank ``score``.

    ``cliques`` adds implicit edges without materialising them: every pair of nodes in a ``clique``
    is connected with weight 1. It has one row per member ``node``, whose ``weight`` is the number
    of other members. Node and clique ids must be non-negative.

    Each iteration has two phases. First, scores propagate along the edges and into a virtual node
    per clique, which has a negative id. Then each member receives its clique's total, minus its own
    contribution.
    """
    if cliques is None:
        cliques = edges.toDF("clique", "node", "weight").limit(0)
    node = col("node")
    virtual_node = -1 - col("clique")
    unit_weight = lit(1)
    # A node has at most one incoming edge from each other node, so partitioning by node is safe.
    forward_edges = (
        _symmetrise_edges(edges)
        .union(cliques.select(virtual_node, node, unit_weight))
        .union(cliques.groupBy(node).count().select(node, node, -col("count")))
        .repartition(node)
    )
    with cached(forward_edges, fill=True):
        explicit_edges = forward_edges.filter((node >= 0) & (node != col("neighbour")))
        degrees, metrics = checkpoint_and_measure(
            _degrees(explicit_edges, cliques), n=count("*")
        )
        num_nodes = max(metrics["n"], 1)
        num_senders = num_nodes + cliques.select("clique").distinct().count()
        return_edges = degrees.select(node, node.alias("neighbour")).union(
            cliques.select(node, virtual_node)
        )
        return_edges = return_edges.withColumn("weight", unit_weight).join(
            _as_node_lookup(degrees, num_nodes), "node"
        )

        def aggregate_messages(
            adjacency: DataFrame, messages: DataFrame, *extra_cols: str
        ) -> DataFrame:
            joined = adjacency.join(
                _as_node_lookup(messages.toDF("neighbour", "offer"), num_senders),
                "neighbour",
            )
            return joined.groupBy(node, *extra_cols).agg(
                expr("sum(weight * offer) AS score")
            )

        ranks = degrees.withColumn("score", lit(1 / num_nodes))
        damped_score = (1 - damping) / num_nodes + damping * col("score")
        with cached(return_edges.repartition(node), fill=True) as return_edges:
            for step in range(1, steps + 1):
                partial_scores = aggregate_messages(
                    forward_edges, ranks.selectExpr("node", "score / strength")
                )
                ranks = aggregate_messages(
                    return_edges, partial_scores, "neighbours", "strength"
                )
                ranks = ranks.withColumn("score", damped_score)
                if step % STEPS_PER_CHECKPOINT == 0 or step == steps:
                    ranks = checkpoint(ranks)
    return ranks.drop("strength")


def strongest_edge_components(edges: DataFrame) -> DataFrame:
    """Find the connected components formed by each node's highest-weight edge.

    Returns ``node``, its strongest ``neighbour`` (ties go to the smaller id), the ``smallest`` node
    id in its component and the component's number of ``members``.

    Following the strongest edges always ends at two nodes that point to each other. The smaller
    becomes the root, and pointer jumping resolves every node to it in a number of iterations
    logarithmic in the length of the longest chain.
    """
    strongest = min_by("neighbour", struct(-col("weight"), "neighbour")).alias(
        "neighbour"
    )
    strongest_edges, metrics = checkpoint_and_measure(
        _symmetrise_edges(edges).groupBy("node").agg(strongest), n=count("*")
    )
    num_nodes = num_updated = metrics["n"]

    pointers = strongest_edges.withColumn("root", col("neighbour"))
    is_mutual = col("onward") == col("node")
    next_root = when(is_mutual, least("node", "root")).otherwise(col("onward"))
    while num_updated:
        next_hops = pointers.select(
            col("node").alias("root"), col("root").alias("onward")
        )
        updated, metrics = checkpoint_and_measure(
            pointers.join(_as_node_lookup(next_hops, num_nodes), "root").withColumn(
                "target", next_root
            ),
            moved=count_if(col("target") != col("root")),
        )
        pointers = updated.select("node", "neighbour", col("target").alias("root"))
        num_updated = metrics["moved"]

    components = pointers.groupBy("root").agg(
        F.min("node").alias("smallest"), count("*").alias("members")
    )
    return pointers.join(
        _as_node_lookup(checkpoint(components), num_nodes), "root"
    ).drop("root")
