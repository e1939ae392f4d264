"""Connected components and PageRank as iterative joins, with a checkpoint after every pass."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelake.operators.joins import (
    counted_lookup,
    lookup_join,
    salted_lookup_join,
    get_shuffle_partitions,
)
from cinelake.scratch import materialize

EDGES_PER_PART = 100_000
_STEPS_PER_PASS = 4


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to ``root``, the minimum node in its component; roots are omitted.

    ``edges`` has the columns ``source`` and ``target``. Uses the large-star/small-star algorithm
    of Kiveris et al. (2014). Each pass shortens every path, so the number of passes is
    logarithmic in the component size, and the edge count never exceeds that of the input.
    """
    links = materialize(
        edges.filter(F.col("source") != F.col("target")).select(
            F.greatest("source", "target").alias("node"),
            F.least("source", "target").alias("root"),
        )
    )
    while True:
        links = materialize(_merge_roots(_compress_paths(links)))
        if links.filter("moved").isEmpty():
            return links.drop("moved")


def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-8
) -> DataFrame:
    """Compute the weighted PageRank of each ``node`` as ``rank``, normalized to sum to 1.

    ``edges`` has one row per ``source`` and ``target``, with a ``weight``. The random walk follows
    an edge with probability ``damping``; otherwise, or from a dangling node, it teleports to a
    random node. Iteration stops once the relative L1 change in one step is within ``tolerance``.

    Edges are partitioned once, with a hub's edges split into several parts. After that, only the
    ranks are shuffled.
    """
    transitions = materialize(_build_transition_links(nodes, edges, damping))
    node_count, teleport_mass, edge_count = transitions.agg(
        F.count("jump"), F.sum("jump"), F.count("*")
    ).first()
    num_partitions = min(
        get_shuffle_partitions(transitions), 2 + edge_count // EDGES_PER_PART
    )
    # Unlike a checkpoint, a cache preserves partitioning. Lost blocks are rebuilt from the checkpoint.
    links = transitions.repartition(num_partitions, "source", "part").persist()
    try:
        ranks = links.dropna(subset="jump").select(
            "source", "parts", F.lit(1.0).alias("rank")
        )
        ranks, rank, total_rank, delta = (
            materialize(ranks),
            F.col("rank"),
            node_count,
            node_count,
        )
        while delta > tolerance * total_rank:
            # Compute the teleport mass once per pass, so that the pass's steps run as a single job.
            for _ in range(_STEPS_PER_PASS):
                ranks = _propagate_ranks(
                    ranks, links, num_partitions, teleport_mass / node_count
                )
            ranks = materialize(ranks)
            metrics = rank, rank * F.col("jump"), F.abs(rank - F.col("before"))
            total_rank, teleport_mass, delta = ranks.agg(*map(F.sum, metrics)).first()
    finally:
        links.unpersist()
    return ranks.select(
        F.col("source").alias("node"), (rank / (total_rank or 1)).alias("rank")
    )


def _min_root_per_node(links: DataFrame) -> DataFrame:
    return links.groupBy("node").agg(F.min("root").alias("lowest"))


def _compress_paths(links: DataFrame) -> DataFrame:
    parent_roots = _min_root_per_node(links).withColumnRenamed("node", "root")
    # Salt the join: all nodes in a component converge on one root, which becomes a hot key.
    return salted_lookup_join(links, parent_roots, ["root"], "left").select(
        "node",
        F.coalesce("lowest", "root").alias("root"),
        F.col("lowest").isNotNull().alias("moved"),
    )


def _merge_roots(links: DataFrame) -> DataFrame:
    """Keep each node's minimum root and reparent its other roots to that minimum."""
    is_extra_root = F.col("root") != F.col("lowest")
    return (
        lookup_join(links, _min_root_per_node(links), ["node"])
        .select(
            F.when(is_extra_root, F.col("root")).otherwise(F.col("node")).alias("node"),
            F.col("lowest").alias("root"),
            (F.col("moved") | is_extra_root).alias("moved"),
        )
        .groupBy("node", "root")
        .agg(F.bool_or("moved").alias("moved"))
    )


def _build_transition_links(
    nodes: DataFrame, edges: DataFrame, damping: float
) -> DataFrame:
    """Compute each edge's damped transition probability (``share``) and salt (``part``)."""
    outgoing_stats = edges.groupBy("source").agg(
        F.sum("weight").alias("leaving"),
        F.ceil(F.count("*") / EDGES_PER_PART).alias("parts"),
    )
    transitions = counted_lookup(edges, outgoing_stats, ["source"]).select(
        "source",
        F.pmod(F.xxhash64("target"), F.col("parts")).alias("part"),
        "target",
        (damping * F.col("weight") / F.col("leaving")).alias("share"),
    )
    # Zero-weight self-loops keep every node in the output of each step.
    self_loops = nodes.join(
        outgoing_stats, F.col("node") == F.col("source"), "left"
    ).select(
        F.col("node").alias("source"),
        F.lit(0).alias("part"),
        F.col("node").alias("target"),
        F.lit(0.0).alias("share"),
        F.when(F.col("leaving").isNull(), 1.0).otherwise(1 - damping).alias("jump"),
        F.coalesce("parts", F.lit(1)).alias("parts"),
    )
    return self_loops.unionByName(transitions, allowMissingColumns=True)


def _propagate_ranks(
    ranks: DataFrame, links: DataFrame, num_partitions: int, teleport_per_node: float
) -> DataFrame:
    salt = F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part")
    replicated_ranks = ranks.select("source", salt, "rank").repartition(
        num_partitions, "source", "part"
    )
    return (
        links.join(replicated_ranks.hint("shuffle_hash"), ["source", "part"])
        .groupBy(F.col("target").alias("source"))
        .agg(
            (F.sum(F.col("rank") * F.col("share")) + teleport_per_node).alias("rank"),
            F.max(F.when(F.col("jump").isNotNull(), F.col("rank"))).alias("before"),
            F.max("jump").alias("jump"),
            F.max("parts").alias("parts"),
        )
    )
