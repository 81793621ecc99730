"""Exact multi-source shortest distances in a graph that may contain hubs (high-degree nodes).

If a hub has hundreds of upstream and downstream nodes, one row per origin and reachable node
would produce their cross product. To avoid this, each origin's search stops at hubs. Its *route* is
the hubs it reached and their distances; origins with the same route share one downstream search.
"""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from refreshops.operators.graph import Graph, compute_shortest_distances
from refreshops.operators.joins import skew_join
from refreshops.session import stage, stage_and_count

# A node with outgoing edges is a hub if (in-degree + 1) * (out-degree + 1) reaches this threshold.
# The choice of hubs affects performance only, not the result.
MIN_HUB_WAYS = 128


@dataclass(frozen=True)
class Reach:
    """The nodes of ``graph`` that each origin can reach from its ``starts``.

    ``direct`` holds ``node``, ``origin`` and ``distance`` for paths that do not pass through a hub.
    ``routes`` maps ``origin`` to ``route``; ``beyond`` holds ``node``, ``route`` and ``distance``.
    """

    graph: Graph
    starts: DataFrame
    direct: DataFrame
    routes: DataFrame
    beyond: DataFrame

    @classmethod
    def explore(cls, graph: Graph, starts: DataFrame) -> "Reach":
        """Traverse one or more edges from rows of ``node``, ``origin`` and initial ``distance``.

        If every edge points to a greater node, an optional ``horizon`` column can give the greatest
        node of interest for each origin, so that the search can be pruned past it.
        """
        horizon_cols = [name for name in starts.columns if name == "horizon"]
        hubs, hub_count = stage_and_count(_find_hubs(graph))
        if not hub_count:
            direct = _search_after_first_hop(
                graph, graph, starts, ["origin", *horizon_cols]
            ).drop(*horizon_cols)
            empty = direct.limit(0).withColumn("route", col("origin"))
            routes = empty.select("origin", "route")
            return cls(graph, starts, direct, routes, empty.drop("origin"))

        # If only one origin starts at a hub, advance it past the hub so that it can share a route.
        shared_hubs = (
            starts.groupBy("node")
            .count()
            .filter("count > 1")
            .join(hubs, "node", "left_semi")
        )
        direct_starts = skew_join(starts, shared_hubs, "node", "left_anti")
        non_hub_edges = skew_join(graph.edges, hubs.toDF("src"), "src", "left_anti")
        pruned_graph = replace(graph, edges=non_hub_edges)
        direct = _search_after_first_hop(
            graph, pruned_graph, direct_starts, ["origin", *horizon_cols]
        )
        reached_hubs = skew_join(direct, hubs, "node", "left_semi")
        hub_distances = stage(
            reached_hubs.unionByName(
                skew_join(starts, shared_hubs, "node", "left_semi")
            )
        )

        # An origin can reach any number of hubs, so fingerprint the set with sums of hashes.
        hash_sums = (
            f"sum(shiftright(xxhash64({seed}, node, distance), 32))"
            for seed in range(4)
        )
        fingerprint = expr(f"array({', '.join(hash_sums)}) AS stops")
        horizon_aggs = [F.max(name).alias(name) for name in horizon_cols]
        origin_fingerprints = hub_distances.groupBy("origin").agg(
            fingerprint, *horizon_aggs
        )
        unique_routes = stage(
            origin_fingerprints.groupBy("stops").agg(
                F.min("origin").alias("route"), *horizon_aggs
            )
        )
        routes = stage(
            graph.join(origin_fingerprints, unique_routes, "stops").select(
                "origin", "route"
            )
        )
        route_starts = hub_distances.selectExpr("node", "origin AS route", "distance")
        beyond = _search_after_first_hop(
            graph,
            graph,
            graph.join(route_starts, unique_routes, "route"),
            ["route", *horizon_cols],
        )
        return cls(
            graph,
            starts,
            direct.drop(*horizon_cols),
            routes,
            beyond.drop(*horizon_cols),
        )

    def distances_of(self, pairs: DataFrame) -> DataFrame:
        """Return the shortest ``distance`` for each reachable ``origin`` and ``node`` pair given."""
        pair_cols = ["origin", "node"]
        join = self.graph.join
        via_hubs = join(
            join(pairs, self.routes, "origin"), self.beyond, ["route", "node"]
        )
        paths = join(pairs, self.direct, pair_cols).unionByName(via_hubs.drop("route"))
        return paths.groupBy(*pair_cols).agg(F.min("distance").alias("distance"))

    def counts_by_distance(self) -> DataFrame:
        """Count the ``nodes`` per ``origin`` and ``distance``, including the start nodes."""
        direct_distances = self._own.groupBy("origin", "node").agg(
            F.min("distance").alias("distance")
        )
        route_distances = self.beyond.withColumnRenamed("distance", "by_route")
        joined = skew_join(
            skew_join(direct_distances, self.routes, "origin", "left"),
            route_distances,
            ["route", "node"],
            "left",
        )
        # Start from the route's counts and adjust for each node that has a shorter direct path.
        adjustments = joined.filter(
            "by_route IS NULL OR distance < by_route"
        ).selectExpr(
            "origin", "stack(2, distance, 1L, by_route, -1L) AS (distance, count)"
        )
        route_counts = skew_join(
            self.routes, self.beyond.groupBy("route", "distance").count(), "route"
        )
        counts = (
            adjustments.dropna()
            .unionByName(route_counts.drop("route"))
            .groupBy("origin", "distance")
        )
        return counts.agg(F.sum("count").alias("nodes")).filter("nodes > 0")

    def values_met(self, nodes: DataFrame, value: str) -> DataFrame:
        """Return a column's ``distinct`` count and minimum (``least``) over each origin's nodes."""

        def get_distinct_values(reached: DataFrame, key_col: str) -> DataFrame:
            return skew_join(reached, nodes, "node").select(key_col, value).distinct()

        route_values = get_distinct_values(self.beyond, "route")
        aggs = (F.count("*"), F.min(value))
        direct_values = skew_join(
            get_distinct_values(self._own, "origin"), self.routes, "origin", "left"
        )
        direct_only = skew_join(
            direct_values, route_values, ["route", value], "left_anti"
        ).groupBy("origin")
        route_stats = skew_join(
            self.routes, route_values.groupBy("route").agg(*aggs), "route"
        )
        partial_stats = (
            direct_only.agg(*aggs)
            .union(route_stats.drop("route"))
            .toDF("origin", "count", "least")
        )
        final_aggs = F.sum("count").alias("distinct"), F.min("least").alias("least")
        return partial_stats.groupBy("origin").agg(*final_aggs)

    @property
    def _own(self) -> DataFrame:
        return self.direct.union(self.starts.select(*self.direct.columns))


def _find_hubs(graph: Graph) -> DataFrame:
    endpoints = graph.edges.selectExpr(
        "stack(2, src, true, dst, false) AS (node, leaves)"
    )
    degrees = endpoints.groupBy("node").agg(
        expr("count_if(NOT leaves) AS ins"), expr("count_if(leaves) AS outs")
    )
    return degrees.filter(
        f"outs > 0 AND (ins + 1) * (outs + 1) >= {MIN_HUB_WAYS}"
    ).select("node")


def _search_after_first_hop(
    first_hop_graph: Graph, search_graph: Graph, starts: DataFrame, key_cols: list[str]
) -> DataFrame:
    """Find shortest distances, using ``first_hop_graph`` for one hop and then ``search_graph``."""
    horizon_filter = "dst <= horizon" if "horizon" in key_cols else "true"
    first_hops = first_hop_graph.join(
        first_hop_graph.edges, starts.withColumnRenamed("node", "src"), "src"
    ).filter(horizon_filter)
    frontier = first_hops.groupBy(col("dst").alias("node"), *key_cols).agg(
        expr("min(distance) + 1 AS distance")
    )
    frontier, count = stage_and_count(frontier)
    return (
        compute_shortest_distances(search_graph, frontier, key_cols, horizon_filter)
        if count
        else frontier
    )
