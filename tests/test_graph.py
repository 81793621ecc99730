"""Test graph algorithms against brute-force results and on deep graphs that need multiple passes."""

from collections import Counter, defaultdict
from itertools import pairwise, product
from random import Random

import pytest
from pyspark.sql.functions import input_file_name

from refreshops.operators import dependencies, reach
from refreshops.operators.graph import (
    Graph,
    connected_components,
    find_cyclic_components,
    compute_earliest_finishes,
    find_min_upstream_node,
    compute_shortest_distances,
)
from tests.support import make_input_df, collect_sorted_rows

NODES = range(60)
_rng = Random(3)
# Random edges, a self-loop, a long cycle, and a chain of two-node cycles; some nodes are isolated.
EDGES = {(_rng.randrange(30), _rng.randrange(30)) for _ in range(34)} | {(7, 7)}
EDGES |= {(30 + n, 30 + (n + 1) % 11) for n in range(11)}
EDGES |= {(n, n + 1) for n in range(42, 55)} | {(n + 1, n) for n in range(42, 55, 2)}


def distances_from(start, edges=EDGES):
    distances, frontier, depth = {}, {start}, 0
    while frontier:
        distances |= dict.fromkeys(frontier, depth)
        frontier, depth = {
            b for a, b in edges if a in frontier
        } - distances.keys(), depth + 1
    return distances


def on_cycle(node):
    return any(b == node and a in distances_from(node) for a, b in EDGES)


def group_nodes_by_component(components_df):
    members = defaultdict(set)
    for node, component in components_df.collect():
        members[str(component)].add(node)
    return set(map(frozenset, members.values()))


@pytest.fixture(params=[1000, 0], ids=["broadcast", "shuffled"])
def graph(spark, request):
    if not request.param:
        request.getfixturevalue("as_if_large")
    edges_df = spark.createDataFrame(sorted(EDGES), "src bigint, dst bigint")
    return Graph(
        spark.range(len(NODES)).toDF("node"), edges_df, broadcast_limit=request.param
    )


def test_shortest_distances_per_origin(graph):
    origins_df = graph.nodes.selectExpr("node", "node AS origin", "0 AS distance")
    expected = [(b, a, hops) for a in NODES for b, hops in distances_from(a).items()]
    assert collect_sorted_rows(
        compute_shortest_distances(graph, origins_df, per=["origin"])
    ) == sorted(expected)


@pytest.mark.parametrize("min_hub_ways", [6, 1000], ids=["hubs", "no hubs"])
def test_hub_optimization_preserves_distances(graph, monkeypatch, min_hub_ways):
    monkeypatch.setattr(reach, "MIN_HUB_WAYS", min_hub_ways)
    origins_df = graph.nodes.selectExpr("node", "node AS origin", "0 AS distance")
    reachability = reach.Reach.explore(graph, origins_df)
    counts = Counter((a, hops) for a in NODES for hops in distances_from(a).values())
    assert collect_sorted_rows(reachability.counts_by_distance()) == sorted(
        (*k, n) for k, n in counts.items()
    )
    pairs_df = origins_df.selectExpr(
        "origin", f"explode(sequence(0, {NODES[-1]})) AS node"
    )
    expected = [
        (a, b, hops) for a in NODES for b, hops in distances_from(a).items() if hops
    ]
    assert collect_sorted_rows(
        reachability.distances_of(pairs_df.filter("node != origin"))
    ) == sorted(expected)
    reachable_values = {a: {b % 7 for b in distances_from(a)} for a in NODES}
    summary_df = reachability.values_met(
        graph.nodes.selectExpr("node", "node % 7 AS value"), "value"
    )
    assert collect_sorted_rows(summary_df) == [
        (a, len(values), min(values)) for a, values in reachable_values.items()
    ]


def test_find_min_upstream_node(graph):
    expected = [(b, min(a for a in NODES if b in distances_from(a))) for b in NODES]
    assert collect_sorted_rows(find_min_upstream_node(graph)) == expected


def test_finish_times_are_null_downstream_of_cycles_and_held_nodes(graph):
    blocked = {b for a in NODES if on_cycle(a) or a == 4 for b in distances_from(a)}

    def compute_finish_time(node):
        return node + max(
            (compute_finish_time(a) for a, b in EDGES if b == node), default=0
        )

    tasks_df = graph.nodes.selectExpr("node", "node AS duration", "node = 4 AS held")
    expected = [
        (node, None if node in blocked else compute_finish_time(node)) for node in NODES
    ]
    assert collect_sorted_rows(compute_earliest_finishes(graph, tasks_df)) == expected


def test_connected_components(graph):
    undirected = EDGES | {(b, a) for a, b in EDGES}
    expected = {frozenset(distances_from(node, undirected)) for node in NODES}
    assert group_nodes_by_component(connected_components(graph)) == expected


def test_cyclic_components(graph):
    expected = {
        frozenset(b for b in distances_from(a) if a in distances_from(b))
        for a in filter(on_cycle, NODES)
    }
    assert group_nodes_by_component(find_cyclic_components(graph)) == expected


def configuration(spark, names, edges):
    jobs = [{"job_name": name, "object_name": name} for name in names]
    precedence = [{"precedent_job_name": a, "job_name": b} for a, b in edges]
    return make_input_df(spark, "refresh_jobs", jobs), make_input_df(
        spark, "refresh_job_precedence", precedence
    )


def test_tree_paths_have_no_depth_limit_and_match_visited_names_exactly(spark):
    # Each name is a substring of the previous one.
    names = ["%" + "x" * length for length in range(110, -1, -1)]
    paths_df = dependencies.build_tree_paths(
        *configuration(spark, names, pairwise(names))
    )
    expected = [
        (n, "  · " * n + name, " > ".join(names[: n + 1]))
        for n, name in enumerate(names)
    ]
    assert (
        collect_sorted_rows(paths_df, "level", "indented_name", "full_path") == expected
    )


def test_long_chain_forms_one_connected_component(spark):
    names = [f"job {i:04}" for i in range(3000)]
    groups_df = dependencies.find_independent_groups(
        *configuration(spark, names, pairwise(names))
    )
    assert collect_sorted_rows(groups_df) == [
        (name, names[0], len(names)) for name in names
    ]


def test_barrier_job_does_not_cross_join_upstream_and_downstream_jobs(spark):
    size = 20_000
    upstream, downstream = (
        [f"{side} {n:05}" for n in range(size)] for side in ("before", "after")
    )
    edges = [
        *((name, "barrier") for name in upstream),
        *(("barrier", name) for name in downstream),
    ]
    edges += [(upstream[0], downstream[0])]
    jobs_df, precedence_df = configuration(
        spark, [*upstream, "barrier", *downstream], edges
    )

    impact_df = dependencies.count_blocked_jobs(
        jobs_df.filter("job_name LIKE 'before%'"), jobs_df, precedence_df
    )
    assert collect_sorted_rows(impact_df) == [
        (name, size + 1, 1 + (name == upstream[0]), 2) for name in upstream
    ]
    assert collect_sorted_rows(
        dependencies.find_redundant_dependencies(precedence_df)
    ) == [(downstream[0], upstream[0], 2)]


def test_small_graph_with_many_paths_is_balanced_across_cores(spark):
    layers = [[f"{layer}{i}" for i in range(6)] for layer in range(7)]
    edges = [
        edge
        for parents, children in pairwise(layers)
        for edge in product(parents, children)
    ]
    paths_df = dependencies.build_tree_paths(
        *configuration(spark, sum(layers, []), edges)
    )
    written_df = spark.read.parquet(*paths_df.inputFiles())
    rows_per_task = [
        size
        for (size,) in collect_sorted_rows(
            written_df.groupBy(input_file_name()).count(), "count"
        )
    ]
    assert (
        sum(rows_per_task)
        == paths_df.count()
        == sum(6**length for length in range(1, 8))
    )
    assert (
        max(rows_per_task)
        < 1.1 * sum(rows_per_task) / spark.sparkContext.defaultParallelism
    )


def test_stages_between_barriers_share_traversal_results(spark):
    stages = [[f"{stage} {i:03}" for i in range(400)] for stage in range(4)]
    layers = [
        layer for n, stage in enumerate(stages) for layer in (stage, [f"barrier {n}"])
    ]
    edges = [
        edge
        for parents, children in pairwise(layers)
        for edge in product(parents, children)
    ]
    jobs_df, precedence_df = configuration(spark, sum(layers, []), edges)

    graph = dependencies.build_job_graph(jobs_df.select("job_name"), precedence_df)
    reachability = reach.Reach.explore(
        graph, graph.nodes.selectExpr("node", "node origin", "0 distance")
    )
    assert (
        reachability.direct.count() + reachability.beyond.count() < 6 * jobs_df.count()
    )
    expected = [
        (
            name,
            sum(map(len, downstream)),
            sum(map(len, downstream[:1])),
            len(downstream),
        )
        for depth, layer in enumerate(layers)
        for name, downstream in product(layer, [layers[depth + 1 :]])
    ]
    assert collect_sorted_rows(
        dependencies.count_blocked_jobs(jobs_df, jobs_df, precedence_df)
    ) == sorted(expected)


def test_traversal_stops_at_horizon(spark):
    nodes_df = spark.range(500).toDF("node")
    chain = Graph(
        nodes_df,
        nodes_df.filter("node > 0").selectExpr("node - 1 src", "node dst"),
        10_000,
    )
    origins_df = nodes_df.selectExpr(
        "node", "node AS origin", "0 AS distance", "node + 2 AS horizon"
    )
    assert reach.Reach.explore(chain, origins_df).direct.count() == 499 + 498


@pytest.mark.parametrize("min_hub_ways", [6, 1000], ids=["hubs", "no hubs"])
def test_redundant_dependencies_match_brute_force(spark, monkeypatch, min_hub_ways):
    monkeypatch.setattr(reach, "MIN_HUB_WAYS", min_hub_ways)
    names = Random(1).sample([f"job {i}" for i in range(30)], 30)
    rng = Random(2)
    edges = {tuple(sorted(rng.sample(names, 2), key=names.index)) for _ in range(70)}
    indirect_distances = (
        (b, a, distances_from(a, edges - {(a, b)}).get(b)) for a, b in edges
    )
    redundant_df = dependencies.find_redundant_dependencies(
        configuration(spark, names, edges)[1]
    )
    assert collect_sorted_rows(redundant_df) == sorted(
        row for row in indirect_distances if row[2]
    )
