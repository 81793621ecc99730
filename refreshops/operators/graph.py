"""Graph algorithms implemented as iterative joins and aggregations, with no depth limit.

Every loop truncates its lineage by staging tables in the shared folder, so losing an executor
recomputes at most a few supersteps.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from refreshops.operators.joins import skew_join
from refreshops.session import (
    ROWS_PER_TASK,
    get_fanout_partitions,
    stage,
    stage_and_count,
    unstage,
)

# Number of supersteps per query plan and staging table. Steps after convergence are wasted, which
# is negligible as long as planning dominates their cost.
STEPS_IF_BROADCAST = 8
STEPS_IF_SHUFFLED = 3
# Bounds on the number of random node orderings per cycle detection pass. Each ordering adds a row
# per node but reduces the number of passes, so smaller graphs use more of them.
_FEWEST_ORDERS, _MOST_ORDERS = 3, 64
# Below this edge count, trimming costs more than it saves.
_SMALL_GRAPH_EDGES = 500

# Aggregates the messages sent to each ``dst`` into the next state; see ``Graph.advance``.
MergeFunction = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Graph:
    """A directed graph of ``nodes``, keyed by ``node``, and ``edges`` from ``src`` to ``dst``.

    The graph is broadcast if nodes and edges total at most ``broadcast_limit`` rows, and shuffled
    otherwise. ``is_large`` means that it, or its parent graph, is known to exceed that limit.
    """

    nodes: DataFrame
    edges: DataFrame
    broadcast_limit: int
    is_large: bool = False

    def join(
        self,
        df: DataFrame,
        other: DataFrame,
        on: str | Sequence[str],
        how: str = "inner",
    ) -> DataFrame:
        """Join graph-sized tables with ``skew_join``, disabling broadcast for a large graph.

        Node IDs compress so well that Spark would treat a million of them as a small table and
        collect it to the driver again for every join.
        """
        return skew_join(df, other, on, how, may_broadcast=not self.is_large)

    def spanned_by(self, edges: DataFrame) -> "Graph":
        """Return a graph with the same settings, built from ``edges`` and their endpoints."""
        endpoints = edges.selectExpr("explode(array(src, dst)) AS node").distinct()
        return replace(self, nodes=endpoints, edges=edges)

    def reversed(self) -> "Graph":
        """Return the graph with every edge reversed."""
        return replace(self, edges=self.edges.selectExpr("dst AS src", "src AS dst"))

    def all_active(self, *columns: str) -> DataFrame:
        """Return a state with every node active and the given SQL expressions as columns."""
        links, _ = self._links
        return links.filter("stays").selectExpr("node", *columns, "true AS active")

    def advance(
        self, state: DataFrame, merge_fn: MergeFunction, apart: Sequence[str] = ()
    ) -> tuple[DataFrame, int]:
        """Run a batch of supersteps and return the new state and its ``active`` row count.

        In each superstep, every row of ``state`` is sent to its own ``node``, flagged ``stays``,
        and active rows are also sent along the node's outgoing edges. Carrying state over
        self-loops lets each superstep read the state only once, so query plans grow linearly.

        ``apart`` lists the columns that distinguish rows of the same node. Such a state can
        outgrow the graph in any superstep, so it is repartitioned before each one, even if small.
        """
        links, link_count = self._links
        fanout_expr = "explode(if(active, array(true, false), array(true))) AS stays"
        join_keys = ["node", "stays"]
        num_partitions = get_fanout_partitions(state.sparkSession)
        if link_count > self.broadcast_limit:
            for _ in range(STEPS_IF_SHUFFLED):
                outgoing = state.selectExpr("*", fanout_expr)
                state = merge_fn(
                    skew_join(links, outgoing, join_keys, may_broadcast=False)
                )
        else:
            if apart or link_count > ROWS_PER_TASK:
                state = state.repartition(num_partitions, "node", *apart)
            links = broadcast(links)
            for _ in range(STEPS_IF_BROADCAST):
                messages = state.selectExpr("*", fanout_expr).join(links, join_keys)
                state = merge_fn(
                    messages.repartition(num_partitions, "dst", *apart)
                    if apart
                    else messages
                )
        return stage_and_count(state, "active")

    def settle(
        self, state: DataFrame, merge_fn: MergeFunction, apart: Sequence[str] = ()
    ) -> DataFrame:
        """Iterate until no row is active, keeping at most two states in the shared folder."""
        state, active_count = self.advance(state, merge_fn, apart)
        while active_count:
            previous_state, (state, active_count) = state, self.advance(
                state, merge_fn, apart
            )
            unstage(previous_state)
        return state.drop("active")

    @cached_property
    def _links(self) -> tuple[DataFrame, int]:
        self_loops = self.nodes.selectExpr("node", "node AS dst", "true AS stays")
        return stage_and_count(
            self_loops.union(self.edges.selectExpr("src", "dst", "false"))
        )


def compute_shortest_distances(
    graph: Graph, sources: DataFrame, per: Sequence[str] = (), dst_filter: str = "true"
) -> DataFrame:
    """Compute the shortest ``distance`` to each node reachable from ``sources``.

    ``sources`` holds each source ``node`` and its initial ``distance``. Each group of the ``per``
    columns is searched independently; without them, all sources share one search. A search only
    visits a ``dst`` that satisfies the SQL predicate ``dst_filter``.
    """
    state = sources.selectExpr("node", *per, "distance", "true AS active")
    merge_min = _make_min_merger("distance", per, cost=1)
    return graph.settle(
        state, lambda messages: merge_min(messages.filter(dst_filter)), per
    )


def find_min_upstream_node(graph: Graph) -> DataFrame:
    """Return the minimum of each node and all its ancestors as ``least``."""
    return graph.settle(graph.all_active("node AS least"), _make_min_merger("least"))


def compute_earliest_finishes(graph: Graph, tasks: DataFrame) -> DataFrame:
    """Compute each node's earliest ``finish``, given that its upstream nodes must finish first.

    ``tasks`` provides the ``duration`` and ``held`` flag of each ``node``. The finish is null for
    nodes that are held or on a cycle, and for everything downstream of them.
    """
    blockers = tasks.selectExpr("node", "duration", "int(held) AS waiting").union(
        graph.edges.selectExpr("dst", "0", "1")
    )
    state = blockers.groupBy("node").agg(
        expr("max(duration) AS duration"),
        expr("0 AS start"),
        expr("sum(waiting) AS waiting"),
        expr("sum(waiting) = 0 AS active"),
    )
    agg_exprs = (
        expr("max(if(stays, duration, 0)) AS duration"),
        expr("max(if(stays, start, start + duration)) AS start"),
        expr("sum(if(stays, waiting, -1)) AS waiting"),
        expr("sum(if(stays, waiting, -1)) = 0 AND count(*) > 1 AS active"),
    )
    node = expr("dst AS node")
    final_state = graph.settle(
        state, lambda messages: messages.groupBy(node).agg(*agg_exprs)
    )
    return final_state.selectExpr(
        "node", "if(waiting = 0, start + duration, NULL) AS finish"
    )


def connected_components(graph: Graph) -> DataFrame:
    """Label each ``bigint`` node with its weakly connected ``component``.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): nodes with the same minimum
    label in their neighbourhood are merged, and the contracted graph is relabelled. This takes a
    logarithmic number of passes even on a long chain. ``xxhash64`` of a single ``bigint`` is
    one-to-one, so labels never collide.
    """
    members = graph.nodes.selectExpr("node AS member", "node")
    contracted = replace(graph, edges=graph.edges.union(graph.reversed().edges))
    while True:
        initial_state = contracted.all_active("xxhash64(node) AS label")
        labels = contracted.advance(initial_state, _make_min_merger("label"))[0].drop(
            "active"
        )
        members = graph.join(members, labels, "node", "left").selectExpr(
            "member", "coalesce(label, xxhash64(node)) AS node"
        )
        labelled_edges = _with_labels(graph, contracted.edges, labels)
        contracted_edges = labelled_edges.selectExpr("src_label src", "dst_label dst")
        edges, edge_count = stage_and_count(
            contracted_edges.filter("src != dst").distinct()
        )
        if not edge_count:
            return members.toDF("node", "component")
        contracted = graph.spanned_by(edges)


def find_cyclic_components(graph: Graph) -> DataFrame:
    """Return the ``bigint`` nodes on cycles, each with its strongly connected ``component``.

    Each node is labelled with its lowest-ranked upstream and downstream node in a random ordering.
    If both are the same pivot, the node belongs to that pivot's component. An edge whose endpoints
    have different labels cannot be on a cycle, so each pass resolves some components and splits
    the rest of the graph into subgraphs.
    """
    edges = graph.edges
    components = edges.limit(0).selectExpr("src AS node", "array(dst) AS component")
    while True:
        edges, edge_count = _trim_dangling_edges(graph, edges)
        if not edge_count:
            break
        num_orderings = min(
            max(ROWS_PER_TASK // (5 * edge_count), _FEWEST_ORDERS), _MOST_ORDERS
        )
        labels = _propagate_min_ranks(graph, edges, num_orderings)
        candidates = _with_labels(graph, edges, labels).filter("src_label = dst_label")
        pivots = (
            "zip_with(src_label.above, src_label.below, (a, b) -> if(a = b, a, NULL))"
        )
        is_unresolved = "array_max(component) IS NULL"
        candidates, edge_count = stage_and_count(
            candidates.selectExpr("src", "dst", f"{pivots} AS component"), is_unresolved
        )
        components = components.union(
            candidates.filter(f"NOT {is_unresolved}").select("src", "component")
        )
        if not edge_count:
            break
        edges = candidates.filter(is_unresolved).select("src", "dst")
    return components.distinct()


def remove_cycle_edges(graph: Graph) -> Graph:
    """Return the graph without the edges that are part of a cycle."""
    labelled_edges = _with_labels(graph, graph.edges, find_cyclic_components(graph))
    acyclic_edges = labelled_edges.filter("(src_label = dst_label) IS NOT TRUE").select(
        "src", "dst"
    )
    return replace(graph, edges=stage(acyclic_edges))


def _trim_dangling_edges(graph: Graph, edges: DataFrame) -> tuple[DataFrame, int]:
    """Repeatedly drop edges from sources or into sinks until another pass is not worth its cost."""
    previous_count = math.inf
    while True:
        internal_flags = (
            edges.selectExpr("stack(2, src, true, dst, false) AS (node, leaves)")
            .groupBy("node")
            .agg(expr("bool_or(leaves) AND NOT bool_and(leaves)"))
        )
        internal_edges = _with_labels(graph, edges, internal_flags).filter(
            "src_label AND dst_label"
        )
        edges, edge_count = stage_and_count(internal_edges.select("src", "dst"))
        if edge_count < _SMALL_GRAPH_EDGES or 2 * edge_count > previous_count:
            return edges, edge_count
        previous_count = edge_count


def _propagate_min_ranks(graph: Graph, edges: DataFrame, orderings: int) -> DataFrame:
    """Find each node's minimum rank upstream (``above``) and downstream (``below``) per ordering."""
    # Even IDs encode the graph and odd IDs its reverse, so one search covers both directions.
    encoded_edges = edges.selectExpr(
        "stack(2, 2 * src, 2 * dst, 2 * dst + 1, 2 * src + 1)"
    )
    combined_graph = graph.spanned_by(encoded_edges.toDF("src", "dst"))
    orderings = combined_graph.all_active(f"explode(sequence(1, {orderings})) AS draw")
    ranked = orderings.withColumn("rank", expr("xxhash64(draw, node div 2)"))
    min_ranks = combined_graph.settle(ranked, _make_min_merger("rank", per=["draw"]))
    upstream, downstream = (
        f"sort_array(collect_list(if(node & 1 = {parity}, struct(draw, rank), NULL))).rank"
        for parity in (0, 1)
    )
    return min_ranks.groupBy(expr("node div 2")).agg(
        expr(f"struct({upstream} above, {downstream} below)")
    )


def _with_labels(graph: Graph, edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Add ``src_label`` and ``dst_label`` from a table of nodes and their labels."""
    for endpoint in ("src", "dst"):
        edges = graph.join(
            edges, labels.toDF(endpoint, f"{endpoint}_label"), endpoint, "left"
        )
    return edges


def _make_min_merger(
    value_col: str, per: Sequence[str] = (), cost: int = 0
) -> MergeFunction:
    """Build a merge function that keeps the minimum ``value_col``, adding ``cost`` per edge.

    Only rows whose value is new or has improved are marked active.
    """
    new_min = f"min(if(stays, {value_col}, {value_col} + {cost}))"
    old_min = f"min(if(stays, {value_col}, NULL))"
    node = expr("dst AS node")
    agg_exprs = expr(f"{new_min} AS {value_col}"), expr(
        f"{new_min} IS DISTINCT FROM {old_min} AS active"
    )
    return lambda messages: messages.groupBy(node, *per).agg(*agg_exprs)
