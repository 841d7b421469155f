"""Iterative graph algorithms on DataFrames.

Each iteration is materialized as a table in the shared work directory. This truncates lineage,
limits recomputation after executor loss, and makes join inputs cheap to count. Small lookups are
broadcast, and large ones are salted on hot nodes.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storytide.operators.relational import first_per_key, union_all
from storytide.operators.skew import (
    lookup_join,
    prepartitioned_join,
    broadcast_or_salted_join,
)
from storytide.session import materialize, materialize_with_metric


def resolve_roots(links: DataFrame) -> DataFrame:
    """Add `root`, `depth` and a `descendants` count to rows of `node` and `parent`.

    A root is an id with no row of its own. All three columns are null if the ancestor chain reaches
    a cycle. Pointer jumping doubles the distance covered in each iteration, so the number of
    iterations is logarithmic in the depth.
    """
    initial_state = links.select(
        "node",
        "parent",
        F.col("parent").alias("ancestor"),
        F.lit(1).cast("long").alias("depth"),
        F.lit(1).cast("long").alias("size"),
        F.lit(True).alias("climbing"),
    )
    active, unresolved_count = materialize_with_metric(initial_state, F.count("*"))
    resolved_dfs, node_count = [], unresolved_count
    while True:
        state, new_unresolved_count = materialize_with_metric(
            _jump_pointers(active, node_count), F.count_if("climbing")
        )
        # Each jump resolves a node while any acyclic chain remains, so no progress means only cycles.
        if new_unresolved_count in (0, unresolved_count):
            break
        is_active = F.col("climbing") | F.col("is_target")
        resolved_dfs.append(state.filter(~is_active))
        active = state.filter(is_active)
        unresolved_count = new_unresolved_count
    is_resolved = ~F.col("climbing")
    return union_all([*resolved_dfs, state]).select(
        "node",
        "parent",
        F.when(is_resolved, F.col("ancestor")).alias("root"),
        F.when(is_resolved, F.col("depth")).alias("depth"),
        F.when(is_resolved, F.col("size") - 1).alias("descendants"),
    )


def _jump_pointers(state: DataFrame, node_count: int) -> DataFrame:
    """Add each unresolved node's subtree size to its ancestor and copy that ancestor's pointer."""
    unresolved = state.filter("climbing")
    pointers = state.select(
        F.col("node").alias("ancestor"),
        F.struct("ancestor", "depth", "climbing").alias("above"),
    )
    advanced = broadcast_or_salted_join(
        unresolved, pointers, node_count, ["ancestor"], "left"
    ).select(
        "node",
        "parent",
        "size",
        F.coalesce("above.ancestor", "ancestor").alias("ancestor"),
        (F.col("depth") + F.coalesce("above.depth", F.lit(0))).alias("depth"),
        F.coalesce("above.climbing", F.lit(False)).alias("climbing"),
    )
    size_increments = unresolved.groupBy(F.col("ancestor").alias("node")).agg(
        F.sum("size").alias("gain")
    )
    updated_columns = {
        "size": F.col("size") + F.coalesce("gain", F.lit(0)),
        "is_target": F.col("gain").isNotNull(),
    }
    nodes = advanced.unionByName(
        state.filter(~F.col("climbing")).select(*advanced.columns)
    )
    return (
        nodes.join(size_increments, "node", "left")
        .withColumns(updated_columns)
        .drop("gain")
    )


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return each edge between `source` and `target` in both directions."""
    forward = F.struct("source", "target")
    reverse = F.struct(F.col("target").alias("source"), F.col("source").alias("target"))
    other_columns = [name for name in edges.columns if name not in ("source", "target")]
    return edges.select(F.inline(F.array(forward, reverse)), *other_columns)


class NodeLabels(NamedTuple):
    """A materialized mapping from `node` to `label`, with its row count."""

    rows: DataFrame
    size: int

    @classmethod
    def store(cls, df: DataFrame) -> NodeLabels:
        """Materialize the DataFrame and count its rows."""
        return cls(*materialize_with_metric(df, F.count("*")))


def relabel_edges(edges: DataFrame, labels: NodeLabels) -> DataFrame:
    """Replace both endpoints of each edge with their node labels."""
    for endpoint in ("source", "target"):
        lookup = labels.rows.select(F.col("node").alias(endpoint), "label")
        joined = broadcast_or_salted_join(edges, lookup, labels.size, [endpoint])
        edges = joined.withColumn(endpoint, F.col("label")).drop("label")
    return edges


def compose_label_maps(levels: list[NodeLabels]) -> DataFrame:
    """Compose mappings from `node` to `label`, where each level remaps the previous one's labels."""
    labels = levels[-1].rows.select("node", "label")
    for parent_level, level in pairwise(reversed(levels)):
        lookup = labels.select(
            F.col("node").alias("label"), F.col("label").alias("final")
        )
        joined = broadcast_or_salted_join(
            level.rows, lookup, parent_level.size, ["label"], "left"
        )
        labels = joined.select("node", F.coalesce("final", "label").alias("label"))
    return labels


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign each non-isolated `node` its component's `label`, which is the id of a member node.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): every node merges into the
    neighbour with the smallest hash. Each iteration shrinks the graph by a constant factor,
    regardless of its topology.
    """
    levels = []
    remaining = materialize(edges.filter(F.col("source") != F.col("target")).distinct())
    while True:
        endpoints = F.explode(F.array("source", "target")).alias("option")
        candidates = symmetrize_edges(remaining).select(
            F.col("source").alias("node"), endpoints
        )
        representative = F.min_by("option", F.xxhash64("option", F.lit(len(levels))))
        levels.append(
            NodeLabels.store(
                candidates.groupBy("node").agg(representative.alias("label"))
            )
        )
        contracted = relabel_edges(remaining, levels[-1]).filter(
            F.col("source") != F.col("target")
        )
        remaining, edge_count = materialize_with_metric(
            contracted.distinct(), F.count("*")
        )
        if edge_count == 0:
            return compose_label_maps(levels)


def page_rank(
    edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute weighted PageRank, returning each `node` with its `rank` and total `weight_in`.

    The rank of dangling nodes (no outgoing edges) is redistributed evenly, so ranks always sum to 1.
    """
    edges = materialize(edges)
    endpoints = union_all(
        [
            edges.select(
                F.col("source").alias("node"), F.col("weight").alias("weight_out")
            ),
            edges.select(
                F.col("target").alias("node"), F.col("weight").alias("weight_in")
            ),
        ]
    )
    weights = endpoints.groupBy("node").agg(
        F.sum("weight_out").alias("weight_out"),
        F.coalesce(F.sum("weight_in"), F.lit(0)).alias("weight_in"),
    )
    nodes, node_count = materialize_with_metric(weights, F.count("*"))
    uniform_rank = 1 / max(node_count, 1)
    dangling_mass_expr = F.sum(F.when(F.col("weight_out").isNull(), F.col("rank")))
    ranks, dangling_mass = materialize_with_metric(
        nodes.withColumn("rank", F.lit(uniform_rank)), dangling_mass_expr
    )
    with prepartitioned_join(
        edges.withColumnRenamed("source", "node"), ["node"]
    ) as join_edges:
        for _ in range(iterations):
            base_rank = (1 - damping + damping * dangling_mass) * uniform_rank
            inflows = _compute_inflows(nodes, join_edges(ranks))
            updated = inflows.withColumn(
                "rank", F.col("inflow") * damping + base_rank
            ).drop("inflow")
            ranks, dangling_mass = materialize_with_metric(updated, dangling_mass_expr)
    return ranks


def _compute_inflows(nodes: DataFrame, ranked_edges: DataFrame) -> DataFrame:
    """Sum each node's incoming rank contributions as `inflow`, which is 0 if there are none."""
    contributions = ranked_edges.select(
        F.col("target").alias("node"),
        (F.col("rank") * F.col("weight") / F.col("weight_out")).alias("inflow"),
    )
    return (
        union_all([nodes.withColumn("inflow", F.lit(0.0)), contributions])
        .groupBy("node")
        .agg(
            F.max("weight_out").alias("weight_out"),
            F.max("weight_in").alias("weight_in"),
            F.sum("inflow").alias("inflow"),
        )
    )


def detect_communities(edges: DataFrame, sweeps: Sequence[int] = (5, 3)) -> DataFrame:
    """Return each `node` with its `degree` and community `label`.

    Expects an undirected graph with integer weights. Uses the Louvain method (Blondel et al., 2008)
    with synchronous moves: nodes join the neighbouring community with the highest modularity gain,
    then each community is collapsed into a node. `sweeps` sets the number of iterations at each
    level. Labels propagate only along edges and ties are broken by label, so the result is
    deterministic and never merges disconnected nodes.
    """
    graph, levels = symmetrize_edges(edges), []
    for sweep_count in sweeps:
        if levels:
            merged = relabel_edges(graph, levels[-1]).groupBy("source", "target")
            graph = merged.agg(F.sum("weight").alias("weight"))
        graph, total_weight = materialize_with_metric(graph, F.sum("weight"))
        degrees = graph.groupBy(F.col("source").alias("node")).agg(
            F.sum("weight").alias("degree")
        )
        state = NodeLabels.store(degrees.withColumn("label", F.col("node")))
        for sweep in range(sweep_count):
            state = NodeLabels.store(_move_nodes(graph, state, total_weight, sweep))
        levels.append(state)
    return compose_label_maps(levels).join(
        levels[0].rows.select("node", "degree"), "node"
    )


def _move_nodes(
    graph: DataFrame, labels: NodeLabels, total_weight: float, sweep: int
) -> DataFrame:
    state = labels.rows
    # Freeze a different quarter of the nodes in each sweep so neighbours do not swap labels forever.
    can_move = F.pmod(F.xxhash64("source", F.lit(sweep)), F.lit(4)) > 0
    outgoing = graph.filter(can_move & (F.col("source") != F.col("target")))
    target_labels = state.select(F.col("node").alias("target"), "label")
    neighbour_labels = broadcast_or_salted_join(
        outgoing, target_labels, labels.size, ["target"]
    ).select(F.col("source").alias("node"), "label", "weight")
    current_labels = state.select("node", "label", F.lit(0).alias("weight"))
    label_weights = (
        neighbour_labels.union(current_labels)
        .groupBy("node", "label")
        .agg(F.sum("weight").alias("weight"))
    )
    volumes = state.groupBy("label").agg(F.sum("degree").alias("volume"))
    degree = F.col("degree")
    volume_without_node = F.col("volume") - F.when(
        F.col("label") == F.col("own"), degree
    ).otherwise(0)
    modularity_gain = F.col("weight") - degree * (volume_without_node / total_weight)
    nodes = state.withColumnRenamed("label", "own")
    candidates = lookup_join(label_weights, volumes, ["label"]).join(nodes, "node")
    return first_per_key(
        candidates, ["node"], [modularity_gain.desc(), "label"]
    ).select(*state.columns)
